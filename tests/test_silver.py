"""Tests for merging CDC events into current-state silver tables."""

import random
from dataclasses import replace
from datetime import timedelta
from decimal import Decimal

import pytest
from pyspark.sql.types import DecimalType, StructField

from rowtide import ORDERS, Lake
from rowtide.layers.silver import SilverTable, UpsertOnlySilverTable
from rowtide.plans.bronze import as_of_version
from rowtide.plans.silver import get_current_rows
from tests.made_up import START, generate_edge_case_tables
from tests.support import collect_multiset, get_data_file_mtimes, event, table

# Each case holds one order's events as `operation@time`, with `/` between batches, then the
# 1-based index of the current event (None if no row) after a correct merge and in upsert-only mode.
LIFECYCLE_CASES = {
    "update": ("c@10 / u@20", 2, 2),
    "delete in the same batch": ("c@10 d@20", None, None),
    "delete in a later batch": ("c@10 / d@20", None, 1),
    "late, older update": ("u@30 / u@20", 1, 2),
    "late update after a delete": ("c@10 / d@30 / u@20", None, 3),
    "delete before its create": ("d@20 / c@10", None, 2),
    "created again": ("c@10 / d@20 / c@30", 3, 3),
    "tie within a batch": ("u@20 u@20", 2, 2),
    "tie across batches": ("u@20 / u@20", 2, 2),
    "no operation": ("c@10 @20", None, None),
    "no time": ("c@10 / u@", 1, 2),
    "never a time": ("c@ / u@", 2, 2),
    "unknown operation": ("c@10 / D@20", 2, 2),
}


@pytest.fixture(scope="module")
def life_cycles(spark):
    """The change log for `LIFECYCLE_CASES`. An event's amount is its 1-based index in its order."""
    rows = []
    for order_id, (spec, *_) in enumerate(LIFECYCLE_CASES.values()):
        steps = [
            (batch_id, step)
            for batch_id, batch in enumerate(spec.split("/"))
            for step in batch.split()
        ]
        for seq, (batch_id, step) in enumerate(steps, start=1):
            op, ts = step.split("@")
            values = {"order_id": order_id, "amount": seq}
            rows.append(
                event(op or None, int(ts) if ts else None, batch_id, seq, **values)
            )
    return table(spark, "order_log", rows)


def get_amounts_by_case(current_df):
    amounts = dict(collect_multiset(current_df, "order_id", "amount").elements())
    return {
        name: amounts.get(order_id) for order_id, name in enumerate(LIFECYCLE_CASES)
    }


def make_order_log(spark, *rows):
    return table(spark, "order_log", list(rows))


def test_full_build_and_incremental_merge_keep_latest_event(lake, life_cycles):
    expected = {
        name: merge_amount for name, (_, merge_amount, _) in LIFECYCLE_CASES.items()
    }
    assert get_amounts_by_case(get_current_rows(life_cycles, ORDERS)) == expected
    for version in range(3):
        SilverTable(lake, ORDERS).catch_up(as_of_version(life_cycles, version))
    assert get_amounts_by_case(SilverTable(lake, ORDERS).current()) == expected


def test_upsert_only_table_preserves_known_defects(lake, life_cycles):
    silver = UpsertOnlySilverTable(lake, ORDERS)
    for version in range(3):
        silver.catch_up(as_of_version(life_cycles, version))
    assert get_amounts_by_case(silver.current()) == {
        name: upsert_amount for name, (*_, upsert_amount) in LIFECYCLE_CASES.items()
    }


def test_empty_table_loads_all_rows_unless_upsert_only(lake, life_cycles):
    empty_df = life_cycles.limit(0)
    merged = SilverTable(lake, ORDERS).catch_up(empty_df).catch_up(life_cycles)
    assert collect_multiset(merged.current()) == collect_multiset(
        get_current_rows(life_cycles, ORDERS)
    )
    upserted = (
        UpsertOnlySilverTable(lake, ORDERS).catch_up(empty_df).catch_up(life_cycles)
    )
    assert upserted.current().isEmpty()


@pytest.mark.parametrize("seed", [2, 3])
def test_out_of_order_and_replayed_batches_match_full_build(
    as_if_large, tmp_path, seed
):
    rows = generate_edge_case_tables(seed)["order_log"]
    random.Random(seed).shuffle(rows)
    batches = [rows[index::4] for index in range(4)]
    silver = SilverTable(Lake(as_if_large, str(tmp_path)), ORDERS)
    for batch in [*batches, batches[1]]:
        silver.merge(make_order_log(as_if_large, *batch))
    assert collect_multiset(silver.current()) == collect_multiset(
        get_current_rows(make_order_log(as_if_large, *rows), ORDERS)
    )


def test_rerun_writes_no_data_files(lake, life_cycles):
    SilverTable(lake, ORDERS).catch_up(life_cycles)
    mtimes_before = get_data_file_mtimes(lake.root.path)
    SilverTable(lake, ORDERS).catch_up(life_cycles)
    assert get_data_file_mtimes(lake.root.path) == mtimes_before


def test_catch_up_skips_rows_at_or_before_cursor(spark, lake):
    silver = SilverTable(lake, ORDERS).catch_up(
        make_order_log(spark, event("c", 1, batch=5, order_id=1))
    )
    silver.catch_up(
        make_order_log(
            spark, *(event("c", 1, batch, order_id=batch) for batch in (4, 5, 6))
        )
    )
    assert set(collect_multiset(silver.current(), "order_id")) == {(1,), (6,)}
    assert silver.cursor("_batch_id") == 6


def test_changes_since_returns_net_changes_across_merges(spark, lake):
    first_batch = [event("c", 1, order_id=key, amount=1) for key in (1, 2, 3, 4)]
    silver = SilverTable(lake, ORDERS).merge(make_order_log(spark, *first_batch))
    start_version = silver.version()
    silver.merge(
        make_order_log(
            spark, *(event("u", 2, order_id=key, amount=2) for key in (1, 2, 5, 6))
        )
    )
    final_events = [
        event("d", 3, order_id=2),
        event("d", 3, order_id=6),
        event("u", 0, order_id=3),
    ]
    silver.merge(
        make_order_log(spark, event("u", 3, order_id=1, amount=3), *final_events)
    )
    changes_df = silver.changes_since(start_version)
    amounts_df = changes_df.selectExpr(
        "order_id", "before.amount AS old", "after.amount AS new"
    )
    assert set(collect_multiset(amounts_df)) == {(1, 1, 3), (2, 1, None), (5, None, 2)}


def test_only_expired_delete_markers_are_purged(spark, lake):
    rows = [
        event("d", 9, 0, order_id=1),
        event("d", 9, 2, order_id=2),
        event("c", 9, order_id=3),
    ]
    silver = SilverTable(lake, ORDERS).merge(make_order_log(spark, *rows))
    silver.forget_deletes(ingested_before=START + timedelta(hours=1))
    silver.merge(make_order_log(spark, event("u", 1, 3, order_id=2)))
    assert set(collect_multiset(silver.state.read(), "order_id", "_cdc_op")) == {
        (2, "d"),
        (3, "c"),
    }


def test_schema_syncs_with_entity_without_new_rows(spark, lake):
    log_df = make_order_log(spark, event("c", 1, order_id=1, amount="1.25"))
    SilverTable(lake, ORDERS).catch_up(log_df)
    evolved_entity = replace(
        ORDERS, fields=(StructField("amount", DecimalType(14, 4)),)
    )
    current_df = SilverTable(lake, evolved_entity).catch_up(log_df).current()
    assert current_df.dtypes[:2] == [
        ("order_id", "bigint"),
        ("amount", "decimal(14,4)"),
    ]
    assert "customer_id" not in current_df.columns
    assert collect_multiset(current_df, "amount") == {(Decimal("1.25"),): 1}


def test_full_refresh_backfills_new_column(spark, lake):
    log_df = make_order_log(spark, event("c", 1, batch=4, order_id=1, amount=2))
    SilverTable(lake, replace(ORDERS, fields=ORDERS.fields[:1])).catch_up(log_df)
    silver = SilverTable(lake, ORDERS)
    assert collect_multiset(silver.catch_up(log_df).current(), "amount") == {(None,): 1}
    assert collect_multiset(
        silver.catch_up(log_df, full_refresh=True).current(), "amount"
    ) == {(2,): 1}
    assert silver.cursor("_batch_id") == 4
