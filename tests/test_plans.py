"""Check that physical plans scale to large tables: pushdown, pruning, shuffles and joins."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from rowtide import ORDERS, Lake
from rowtide.layers.silver import SilverTable
from rowtide.plans.bronze import decode_messages
from rowtide.queries import audits, exports, gold, history, quality, silver, source
from rowtide.queries.shared import current
from rowtide.session import clone_session
from rowtide.sources.datasets import read_table
from tests.support import get_physical_plan


@pytest.fixture(scope="module")
def session(as_if_large):
    return clone_session(as_if_large, {"spark.sql.maxMetadataStringLength": "2000"})


@pytest.fixture(scope="module")
def folder(datasets):
    return datasets["awkward"]


@pytest.fixture
def actions(session, monkeypatch):
    """Record the physical plan of every DataFrame collected or written during the test."""
    plans = []

    def patch_action(cls, method_name, get_df):
        original = getattr(cls, method_name)

        def wrapper(self, *args, **kwargs):
            plans.append(get_physical_plan(get_df(self)))
            return original(self, *args, **kwargs)

        monkeypatch.setattr(cls, method_name, wrapper)

    for method_name in ("collect", "approxQuantile"):
        patch_action(type(session.range(0)), method_name, lambda df: df)
    for method_name in ("parquet", "saveAsTable"):
        patch_action(DataFrameWriter, method_name, lambda writer: writer._df)
    return plans


def extract_shuffle_keys(plan):
    return re.findall(r"Exchange hashpartitioning\((\w+)", plan)


@pytest.mark.parametrize(
    ("query", "pushed"),
    [
        (history.bronze_as_of_version, "LessThanOrEqual(_batch_id,3)"),
        (history.bronze_as_of_timestamp, "LessThanOrEqual(_ingested_at,"),
        (silver.incremental_filter, "GreaterThan(_ingested_at,"),
        (gold.order_point_lookup, "EqualTo(order_id,"),
        (audits.binlog_column_changes, "EqualTo(src_table,orders)"),
        (source.source_database_scan, "GreaterThanOrEqual(order_id,"),
    ],
)
def test_filters_are_pushed_down(session, folder, query, pushed):
    assert pushed in get_physical_plan(query(session, folder))


def test_scan_prunes_unused_columns(session, folder):
    plan = get_physical_plan(quality.dq_no_negative_amounts(session, folder))
    scanned_columns = re.findall(
        r"(\w+):", " ".join(re.findall(r"ReadSchema: struct<(.*)>", plan))
    )
    assert set(scanned_columns) == {
        "order_id",
        "amount",
        "_cdc_op",
        "_cdc_ts_ms",
        "_seq",
    }


def test_latest_event_dedup_uses_partial_limit_and_single_shuffle(session, folder):
    plan = get_physical_plan(current(session, folder, ORDERS))
    assert extract_shuffle_keys(plan) == ["order_id"]
    assert re.search(r"Exchange.*\n.*WindowGroupLimit .* Partial", plan)


def test_merge_shuffles_changes_but_not_target_table(session, folder, actions):
    log_df = read_table(session, folder, "order_log")
    silver_table = (
        SilverTable(Lake.scratch(session), ORDERS)
        .merge(log_df.limit(50))
        .merge(log_df.limit(99))
    )
    assert not re.search(
        "Exchange|Window|Sort|spark_catalog", get_physical_plan(silver_table.current())
    )
    assert not extract_shuffle_keys(get_physical_plan(silver_table.changes_since(0)))
    actions.clear()
    silver_table.merge(log_df)
    table_plans = [plan for plan in actions if "spark_catalog" in plan]
    assert len(table_plans) == 2
    for plan in table_plans:
        assert "Bucketed: true" in plan and "SortMergeJoin" not in plan
        assert not re.search(
            r"Exchange.*\n(.*(Project|Filter).*\n)*.*spark_catalog", plan
        )


@pytest.mark.parametrize(
    ("query", "scans"),
    [
        (quality.dq_relationships, 1),
        (exports.customer_order_detail_export, 1),
        (gold.order_point_lookup, 1),
        (quality.orders_awaiting_customer, 1),
        (history.orders_version_history, 2),
        (audits.late_event_report, 2),
    ],
)
def test_skew_handling_adds_at_most_one_sample_and_one_scan(
    session, folder, actions, query, scans
):
    query(session, folder).collect()
    sample_plans = [plan for plan in actions if "Sample" in plan]
    assert sum(plan.count("order_log.parquet") for plan in sample_plans) <= 1
    assert (
        sum(
            plan.count("order_log.parquet")
            for plan in actions
            if plan not in sample_plans
        )
        == scans
    )


def test_message_json_is_parsed_once(session, folder):
    events_df = decode_messages(read_table(session, folder, "order_messages"), ORDERS)
    assert get_physical_plan(events_df.where("amount > 0")).count("from_json") == 1


def test_join_salts_large_dimension_and_broadcasts_small_dimension(
    spark, session, folder
):
    assert "BroadcastHashJoin" in get_physical_plan(
        quality.dq_relationships(spark, folder)
    )
    plan = get_physical_plan(quality.dq_relationships(session, folder))
    assert "_salt" in plan and "Broadcast" not in plan


@pytest.mark.parametrize(
    "query",
    [
        audits.tombstone_audit,
        audits.late_event_report,
        audits.message_schema_drift,
        gold.daily_revenue_trend,
        history.fact_orders_point_in_time,
        history.live_totals_by_version,
        source.source_full_reconciliation,
    ],
)
def test_plan_has_no_cross_joins_or_python_udfs(session, folder, query):
    plan = get_physical_plan(query(session, folder))
    assert not re.search("Cartesian|NestedLoop|EvalPython|InPandas|InArrow", plan)
