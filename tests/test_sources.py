"""Tests for the JDBC and Kafka sources that run without a live database or broker."""

from itertools import pairwise
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

from rowtide.operators.combine import union_all
from rowtide.queries.source import source_database_scan
from rowtide.sources.database import JdbcTable, scan_in_ranges
from rowtide.sources.topics import (
    MESSAGE_SCHEMA,
    from_kafka_records,
    build_kafka_options,
)
from tests.support import collect_multiset, numbers

IDS = [*range(-5, 60), *range(2**32, 2**32 + 15), None]


def database(spark, df):
    """Return a fake session whose JDBC reader runs its queries against `df` using Spark SQL."""
    df.createOrReplaceTempView("live_orders")

    def jdbc(url, table, predicates=("true",), properties=None):
        return union_all(
            spark.sql(f"SELECT * FROM {table} WHERE {predicate}")
            for predicate in predicates
        )

    return SimpleNamespace(read=SimpleNamespace(jdbc=jdbc))


def get_partition_ranges(df, column):
    range_stats_df = df.groupBy("range_no").agg(
        F.min(column), F.max(column), count("*")
    )
    return sorted(collect_multiset(range_stats_df))


@pytest.mark.parametrize("ranges", [1, 4])
def test_jdbc_scan_reads_each_row_once_in_balanced_ranges_despite_id_gaps(
    spark, ranges
):
    df = numbers(spark, "id", [(key,) for key in IDS])
    source = JdbcTable(database(spark, df), "jdbc:made-up", "live_orders", "id bigint")
    scanned_df = scan_in_ranges(source, "id", ranges)
    assert collect_multiset(scanned_df, "id") == collect_multiset(df)
    sizes = [size for *_, size in get_partition_ranges(scanned_df, "id")]
    assert len(sizes) == ranges and max(sizes) - min(sizes) <= 1


def test_jdbc_scan_handles_empty_table(spark):
    source = JdbcTable(
        database(spark, spark.range(0)), "jdbc:made-up", "live_orders", "id bigint"
    )
    assert scan_in_ranges(source, "id", 8).isEmpty()


def test_jdbc_scan_rejects_sql_injection_in_identifiers(spark):
    source = JdbcTable(spark, "jdbc:made-up", "orders; DROP TABLE orders", "id bigint")
    with pytest.raises(ValueError, match="identifier"):
        scan_in_ranges(source, "id", 2)


def test_jdbc_table_repr_omits_credentials(spark):
    # The URL and password are dummy test values.
    source = JdbcTable(
        spark, "jdbc:x://me:hidden@db", "orders", "id int", {"password": "hidden"}
    )
    assert "hidden" not in repr(source)


def test_dump_scan_ranges_are_ordered_and_balanced(spark, datasets):
    range_stats = get_partition_ranges(
        source_database_scan(spark, datasets["sf0.01"]), "order_id"
    )
    assert [range_no for range_no, *_ in range_stats] == list(range(8))
    assert all(
        prev_range[2] < next_range[1]
        for prev_range, next_range in pairwise(range_stats)
    )
    sizes = [size for *_, size in range_stats]
    assert max(sizes) < 1.5 * min(sizes)


def test_kafka_records_map_to_message_schema(spark):
    kafka_schema = (
        "key binary, value binary, topic string, partition int, offset bigint, "
        "timestamp timestamp, timestampType int"
    )
    messages_df = from_kafka_records(spark.createDataFrame([], kafka_schema))
    assert messages_df.schema == StructType.fromDDL(MESSAGE_SCHEMA)


def test_kafka_options_start_at_earliest_offset_and_tolerate_data_loss():
    options = build_kafka_options("broker:9094", "cdc.source_db.orders")
    assert (options["startingOffsets"], options["failOnDataLoss"]) == (
        "earliest",
        "false",
    )
