"""Tests for clustering, compaction and the sort order of exports."""

import csv
from decimal import Decimal
from itertools import pairwise
from math import ceil
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from rowtide import CUSTOMERS, ORDERS, Lake
from rowtide.jobs.clustering import ClusteredSilver
from rowtide.jobs.compaction import CompactionResult, list_streaming_tables, compact
from rowtide.jobs.exports import daily_revenue_summary, export, run_exports
from rowtide.layers.gold import rebuild_gold
from rowtide.queries import maintenance
from rowtide.queries.shared import current
from rowtide.sources.datasets import SCHEMAS
from rowtide.sources.topics import read_parquet_stream
from rowtide.streaming.first_seen import NewCustomerOrders
from tests.made_up import START
from tests.support import collect_multiset, event, table


def count_rows_by_file(df):
    return {name: count for (name,), count in collect_multiset(df, "file_name").items()}


def assert_clustered(files, limit):
    """Assert that the files are sorted and their key ranges overlap only at the boundaries.

    Also check that no file exceeds `limit` rows and that the file count is bounded.
    """

    def read_sort_keys(file_uri):
        rows = (
            pq.ParquetFile(urlparse(file_uri).path)
            .read(["customer_id", "order_date"])
            .to_pylist()
        )
        return [[(value is not None, value) for value in row.values()] for row in rows]

    keys_per_file = sorted(
        map(read_sort_keys, files), key=lambda keys: (keys[0], keys[-1])
    )
    assert all(keys == sorted(keys) and len(keys) <= limit for keys in keys_per_file)
    assert all(
        prev_keys[-1] <= next_keys[0]
        for prev_keys, next_keys in pairwise(keys_per_file)
    )
    assert len(keys_per_file) <= 2 * ceil(sum(map(len, keys_per_file)) / limit) + 1


def test_clustering_writes_sorted_non_overlapping_files(spark, datasets):
    files = count_rows_by_file(maintenance.cluster_by_rewrite(spark, datasets["sf0.1"]))
    assert len(files) > 1
    assert_clustered(files, maintenance.CLUSTERED_FILE_ROWS)


def test_skewed_clustering_key_is_split_across_files(spark, lake):
    rows = [
        event("c", 1, order_id=key, customer_id=5, order_date=START)
        for key in range(80)
    ]
    rows += [
        event("c", 1, order_id=-key, customer_id=key % 9 or None)
        for key in range(1, 20)
    ]
    clustered = ClusteredSilver(
        lake, ORDERS, maintenance.CLUSTER_COLUMNS, rows_per_file=7
    )
    clustered.silver.merge(table(spark, "order_log", rows))
    clustered.refresh()
    assert_clustered(count_rows_by_file(clustered.read(file_name="file_path")), limit=7)


def test_reclustering_rewrites_only_affected_files(spark, lake):
    def merge_events(*events):
        clustered.silver.merge(table(spark, "order_log", events))

    def refresh_and_map_orders_to_files():
        clustered.refresh()
        return dict(
            list(
                collect_multiset(
                    clustered.read(file_name="file_path"), "order_id", "file_name"
                )
            )
        )

    clustered = ClusteredSilver(
        lake, ORDERS, maintenance.CLUSTER_COLUMNS, rows_per_file=20
    )
    merge_events(*(event("c", 1, order_id=key, customer_id=key) for key in range(140)))
    before = refresh_and_map_orders_to_files()
    for ts_ms in range(2, 19):
        merge_events(event("u", ts_ms, order_id=30, customer_id=30, amount=ts_ms))
    merge_events(
        event("u", 2, order_id=31, customer_id=500), event("d", 2, order_id=70)
    )
    merge_events(event("c", 2, order_id=-1, customer_id=70, order_date=START))
    after = refresh_and_map_orders_to_files()

    assert set(before.values()) - set(after.values()) == {
        before[key] for key in (30, 31, 70, 139)
    }
    assert_clustered(set(after.values()), limit=20)
    assert collect_multiset(clustered.read()) == collect_multiset(
        clustered.silver.current()
    )

    clustered_by_date = ClusteredSilver(lake, ORDERS, ["order_date"], rows_per_file=20)
    clustered_by_date.refresh()
    assert clustered_by_date.files.marks()["order"] == ["order_date", "order_id"]
    assert collect_multiset(clustered_by_date.read()) == collect_multiset(
        clustered.silver.current()
    )


def test_compaction_bounds_file_count_and_rows_per_file(spark, datasets):
    row_counts = count_rows_by_file(
        maintenance.compact_files(spark, datasets["sf0.1"])
    ).values()
    assert max(row_counts) <= maintenance.COMPACTED_FILE_ROWS
    assert len(row_counts) <= 2 * ceil(
        sum(row_counts) / maintenance.COMPACTED_FILE_ROWS
    )


def test_compaction_rewrites_only_files_added_since_last_compaction(spark, lake):
    bronze = lake.table("bronze", "numbers").append(spark.range(0, 40, numPartitions=8))
    assert compact(bronze, 100) == CompactionResult(
        rows=40, files_before=8, files_after=1
    )
    bronze.append(spark.range(40, 50, numPartitions=5))
    assert compact(bronze, 100) == CompactionResult(
        rows=10, files_before=5, files_after=1
    )
    assert compact(bronze, 100) == CompactionResult(
        rows=0, files_before=0, files_after=0
    )
    assert collect_multiset(bronze.read()) == collect_multiset(spark.range(50))


@pytest.mark.parametrize("value", ["id", "map('a', id)"])
def test_compaction_does_not_split_skewed_partition_that_fits_in_one_file(
    as_if_large, value
):
    df = as_if_large.range(3_000).selectExpr(
        "id", "least(id % 10, 2) AS day", f"{value} AS v"
    )
    bronze = (
        Lake.scratch(as_if_large)
        .table("bronze", "days")
        .replace(df, partition_by=["day"])
    )
    bronze.append(df)
    assert compact(bronze, rows_per_file=10_000).files_after == 3
    assert bronze.read().count() == 6_000


def test_streaming_deduplication_state_survives_compaction(spark, lake, tmp_path):
    new_customer_orders = NewCustomerOrders(lake)
    for batch_id in range(3):
        if batch_id == 2:
            results = [
                compact(lake_table, rows_per_file=100)
                for lake_table in list_streaming_tables(lake)
            ]
            assert [result.files_after for result in results] == [1, 1, 1]
        events_by_table = {
            "order_log": [
                event("c", 5, order_id=key, customer_id=1)
                for key in range(batch_id + 1)
            ],
            "customer_log": [event("c", 1, customer_id=1)],
        }
        for name, rows in events_by_table.items():
            table(spark, name, rows).write.mode("append").parquet(str(tmp_path / name))
        streams = [
            read_parquet_stream(spark, str(tmp_path / name), SCHEMAS[name])
            for name in events_by_table
        ]
        new_customer_orders.follow(*streams).drain()
    assert collect_multiset(new_customer_orders.read(), "order_id") == {
        (0,): 1,
        (1,): 1,
        (2,): 1,
    }


@pytest.fixture(scope="module")
def exported(as_if_large, datasets, tmp_path_factory):
    """Export gold for the edge-case dataset and return a reader yielding rows in file name order."""
    lake = Lake.scratch(as_if_large)
    output_dir = tmp_path_factory.mktemp("exports")
    silver_dfs = (
        current(as_if_large, datasets["awkward"], entity)
        for entity in (ORDERS, CUSTOMERS)
    )
    rebuild_gold(lake, *silver_dfs)
    run_exports(lake, str(output_dir))
    export(
        daily_revenue_summary(lake, newest_first=True), str(output_dir), "newest_first"
    )

    def read_export(name):
        paths = sorted((output_dir / name).glob("*.csv"))
        assert len(paths) > 1
        for path in paths:
            with path.open(newline="", encoding="utf-8") as csv_file:
                yield from csv.DictReader(csv_file)

    return read_export


def test_revenue_export_is_sorted_by_date_with_null_as_oldest(exported):
    days = [row["order_date_day"] for row in exported("daily_revenue_summary")]
    assert days == sorted(days) and days[0] == ""
    assert [row["order_date_day"] for row in exported("newest_first")] == days[::-1]


def test_customer_export_is_sorted_by_spend_descending_with_nulls_last(exported):
    sort_keys = [
        (
            -Decimal(row["total_spent"] or "-Infinity"),
            Decimal(row["customer_id"] or "Infinity"),
        )
        for row in exported("customer_order_detail")
    ]
    assert sort_keys == sorted(sort_keys)
