"""Tests for the gold tables and the transform job that validates silver and publishes gold."""

from datetime import date, timedelta
from decimal import Decimal

import pytest

from rowtide import CUSTOMERS, ORDERS, Lake
from rowtide.jobs.quality import CHECK_RESULTS_TABLE
from rowtide.jobs.transform import summarize_published_gold, run_transform
from rowtide.layers.gold import (
    DAILY_REVENUE,
    FACT_ORDERS,
    LAST_CHANGED_COLUMN,
    IncrementalFactTable,
    IncrementalRevenueTable,
)
from rowtide.plans.gold import customer_order_detail, compute_daily_revenue, fact_orders
from tests.made_up import START, generate_edge_case_tables
from tests.support import collect_multiset, get_data_file_mtimes, event, table

NEXT_DAY = START + timedelta(days=1)


def order(op, ts_ms, order_id, amount, batch_id=0, customer_id=1, order_date=START):
    values = {"customer_id": customer_id, "amount": amount, "order_date": order_date}
    return event(op, ts_ms, batch_id, order_id=order_id, **values)


def customer(op, ts_ms, customer_id, name):
    return event(op, ts_ms, customer_id=customer_id, customer_name=name)


def make_cdc_logs(spark, *order_events):
    return {
        ORDERS: table(spark, "order_log", list(order_events)),
        CUSTOMERS: table(spark, "customer_log", [customer("c", 1, 1, "Ann")]),
    }


def test_order_with_null_amount_is_counted_but_excluded_from_average(spark, lake):
    amounts = ["0.01", "0.01", "0.00", None]
    run_transform(
        lake,
        make_cdc_logs(spark, *(order("c", 1, *pair) for pair in enumerate(amounts))),
    )
    totals = (4, Decimal("0.02"), Decimal("0.006667"))
    assert collect_multiset(lake.table("gold", DAILY_REVENUE).read()) == {
        (date(2024, 1, 1), *totals): 1
    }
    detail_df = customer_order_detail(lake.table("gold", FACT_ORDERS).read())
    assert collect_multiset(detail_df) == {(1, "Ann", *totals, date(2024, 1, 1)): 1}


def test_quality_gate_blocks_gold_until_silver_checks_pass(spark, lake):
    events = [
        order("c", 1, 1, "5.00"),
        order("c", 2, 2, "-1.00", 1),
        order("u", 3, 2, "1.00", 2),
    ]
    assert run_transform(
        lake, make_cdc_logs(spark, *events[:1]), gated=True
    ).gold_published
    mtimes = get_data_file_mtimes((lake.root / "gold").path)

    assert not run_transform(
        lake, make_cdc_logs(spark, *events[:2]), gated=True
    ).gold_published
    assert get_data_file_mtimes((lake.root / "gold").path) == mtimes
    failed_df = lake.table("quality", CHECK_RESULTS_TABLE).read().filter("NOT passed")
    assert set(collect_multiset(failed_df, "run_no", "check_name")) == {
        (2, "expression_is_true"),
        (2, "no_negative_amounts"),
    }

    assert run_transform(lake, make_cdc_logs(spark, *events), gated=True).gold_published
    assert collect_multiset(summarize_published_gold(lake)) == {
        (3, 2, 1, Decimal("6.00")): 1
    }


def test_transform_is_idempotent(spark, lake):
    bronze = make_cdc_logs(spark, order("c", 1, 1, "5.00"), order("c", 1, 2, None))
    tables = [
        ("quality", CHECK_RESULTS_TABLE),
        ("gold", FACT_ORDERS),
        ("gold", DAILY_REVENUE),
    ]
    first_run = run_transform(lake, bronze)
    before = [collect_multiset(lake.table(*name).read()) for name in tables]
    assert run_transform(lake, bronze) == first_run
    assert [collect_multiset(lake.table(*name).read()) for name in tables] == before
    assert first_run.gold_published and not first_run.checks_passed


def test_revenue_refresh_handles_order_date_change_and_drops_empty_day(spark, lake):
    revenue = IncrementalRevenueTable(lake)
    undated_order = order("c", 1, 2, "7.00", order_date=None)
    batches = [
        [order("c", 1, 1, "5.00"), undated_order],
        [order("u", 2, 1, None, order_date=NEXT_DAY)],
    ]
    for run_no, rows in enumerate(batches, start=1):
        revenue.orders.merge(table(spark, "order_log", rows))
        revenue.refresh(run_no)
    revenue.refresh(run_no=3)
    assert set(collect_multiset(revenue.read())) == {
        (None, 1, 7, 7, 1),
        (NEXT_DAY.date(), 1, None, None, 2),
    }


def test_fact_refresh_writes_only_changed_rows(spark, lake):
    fact = IncrementalFactTable(lake)

    def merge_and_refresh(run_no, order_events, customer_events):
        fact.orders.merge(table(spark, "order_log", order_events))
        fact.customers.merge(table(spark, "customer_log", customer_events))
        fact.refresh(run_no)

    initial_orders = [
        order("c", 1, key, "1.00", customer_id=key // 10)
        for key in (10, 11, 20, 30, 40)
    ]
    merge_and_refresh(
        1, initial_orders, [customer("c", 1, key, "Ann") for key in (1, 2, 3)]
    )
    start_version = fact.table.latest().number
    customer_changes = [
        customer("u", 2, 1, "Bo"),
        customer("u", 2, 2, "Ann"),
        customer("d", 2, 3, "Ann"),
    ]
    merge_and_refresh(
        2, [order("d", 2, 11, "1.00")], [*customer_changes, customer("c", 2, 4, "Cy")]
    )

    expected = {(10, "Bo", 2), (20, "Ann", 1), (30, None, 2), (40, "Cy", 2)}
    assert (
        set(
            collect_multiset(
                fact.read(), "order_id", "customer_name", LAST_CHANGED_COLUMN
            )
        )
        == expected
    )
    assert set(
        collect_multiset(fact.table.changes_since(start_version), "order_id")
    ) == {(10,), (11,), (30,), (40,)}


@pytest.mark.parametrize(
    "refreshed_after", [(0, 2, 3), (0, 3)], ids=["in step", "left behind"]
)
def test_incremental_gold_matches_full_rebuild_after_lagging_silver(
    as_if_large, tmp_path, refreshed_after
):
    lake = Lake(as_if_large, str(tmp_path))
    rows_by_table = generate_edge_case_tables(seed=4)
    fact = IncrementalFactTable(lake)
    revenue = IncrementalRevenueTable(lake)
    for batch_id in range(4):
        for silver, name in (
            (fact.orders, "order_log"),
            (fact.customers, "customer_log"),
        ):
            silver.merge(table(as_if_large, name, rows_by_table[name][batch_id::4]))
        if batch_id in refreshed_after:
            fact.refresh(batch_id)
            revenue.refresh(batch_id)
    orders_df = fact.orders.current()
    customers_df = fact.customers.current()
    assert collect_multiset(fact.read().drop(LAST_CHANGED_COLUMN)) == collect_multiset(
        fact_orders(orders_df, customers_df)
    )
    assert collect_multiset(
        revenue.read().drop(LAST_CHANGED_COLUMN)
    ) == collect_multiset(compute_daily_revenue(orders_df))
