"""Tests for atomic table writes, upserts and CSV exports of arbitrary text."""

import csv
import os
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, isnull, raise_error, when
from pyspark.sql.types import LongType, StringType, StructField, StructType

from rowtide import Lake
from rowtide.jobs.bootstrap import seed_if_empty
from rowtide.session import clone_session
from rowtide.storage import scratch
from rowtide.storage.csv_files import read_csv, write_csv
from rowtide.storage.keyed import REMOVED_COL
from rowtide.storage.tables import RowCountMismatch
from rowtide.storage.versions import TableNotFound
from tests.made_up import CUSTOMER_NAMES
from tests.support import (
    collect_multiset,
    get_data_file_mtimes,
    numbers,
    get_physical_plan,
    table,
)


def make_failing_df(spark):
    """Return a DataFrame that raises an error partway through evaluation."""
    value = when(col("id") < 90, col("id")).otherwise(raise_error("stopped"))
    return spark.range(100, numPartitions=2).select(
        col("id").alias("k"), value.alias("v")
    )


def test_reading_missing_table_raises(lake):
    with pytest.raises(TableNotFound):
        lake.table("gold", "absent").read()


@pytest.mark.parametrize("write", ["replace", "append", "upsert"])
def test_failed_write_leaves_rows_and_marks_unchanged(spark, lake, write):
    target = (
        lake.keyed_table("a", "b", ["k"]) if write == "upsert" else lake.table("a", "b")
    )
    target.replace(numbers(spark, "k v", [(1, 1)]), marks={"cursor": 1})
    with pytest.raises(SparkRuntimeException, match="stopped"):
        getattr(target, write)(make_failing_df(spark), marks={"cursor": 2})
    assert collect_multiset(target.read()) == {(1, 1): 1}
    assert target.marks() == {"cursor": 1}
    getattr(target, write)(numbers(spark, "k v", [(2, 2)]))
    assert (2, 2) in collect_multiset(target.read())


def test_replace_is_not_committed_on_row_count_mismatch(spark, lake):
    target = lake.table("a", "b").replace(spark.range(5))
    with pytest.raises(RowCountMismatch):
        target.replace(target.read().filter("id > 0"), expected_rows=5)
    assert target.read().count() == 5


def test_reader_keeps_snapshot_when_table_is_replaced(spark, lake):
    target = lake.table("a", "b").replace(spark.range(2))
    snapshot_df = target.read()
    target.replace(snapshot_df.selectExpr("id + 10 AS id"))
    assert (
        set(collect_multiset(snapshot_df)),
        set(collect_multiset(target.read())),
    ) == ({(0,), (1,)}, {(10,), (11,)})
    assert lake.superseded_folders() == [f"{lake.root.path}/a/b/_version=0"]


def test_add_columns_is_metadata_only_and_idempotent(spark, lake):
    target = lake.table("a", "b").replace(numbers(spark, "k", [(1,)]))
    mtimes = get_data_file_mtimes(lake.root.path)
    new_fields = [StructField("v", LongType())]
    version = target.add_columns(new_fields).latest()
    assert target.add_columns(new_fields).latest() == version
    assert get_data_file_mtimes(lake.root.path) == mtimes
    target.append(numbers(spark, "k v w", [(2, 3, 4)]))
    assert set(collect_multiset(target.read())) == {(1, None, None), (2, 3, 4)}


@pytest.mark.parametrize(
    "field", [StructField("id", StringType()), StructField("ID", LongType())]
)
def test_add_columns_rejects_conflicting_column(spark, lake, field):
    with pytest.raises(ValueError, match=field.name):
        lake.table("a", "b").replace(spark.range(1)).add_columns([field])


def test_upsert_updates_inserts_and_deletes(spark, tmp_path):
    target = Lake(spark, str(tmp_path / "o'd 100% lake")).keyed_table(
        "a", "b", ["k"], buckets=2
    )
    expected = {}
    for changes in [{1: 1, 2: 1}, {2: 2, 3: 2}, {1: None}, {1: 4, 3: None}, {5: 5}]:
        target.upsert(
            numbers(spark, "k v", changes.items()).withColumn(REMOVED_COL, isnull("v"))
        )
        expected = {key: value for key, value in (expected | changes).items() if value}
        assert sorted(collect_multiset(target.read()).elements()) == sorted(
            expected.items()
        )
    assert (
        "Window" not in get_physical_plan(target.read())
        and len(target.read().inputFiles()) <= 4
    )


def test_keyed_table_reads_any_path_format_without_catalog(spark, tmp_path):
    for key, root in enumerate(
        [os.path.relpath(tmp_path), str(tmp_path), tmp_path.as_uri()]
    ):
        target = Lake(spark, root).keyed_table("a", "b", ["k"])
        target.upsert(numbers(spark, "k", [(key,)]))
        assert target.read().count() == key + 1
        assert "spark_catalog" not in get_physical_plan(target.read())


def test_new_bucket_count_applies_on_next_upsert(spark, lake):
    bucket_counts = []
    for buckets in (2, 3, 5):
        target = lake.keyed_table("a", "b", ["id"], buckets)
        bucket_counts.append(
            target.upsert(spark.range(10 * buckets)).latest().layout["buckets"]
        )
    assert bucket_counts == [2, 3, 5]
    assert collect_multiset(target.read()) == collect_multiset(spark.range(50))


def test_upsert_rejects_schema_mismatch(spark, lake):
    target = lake.keyed_table("a", "b", ["k"]).replace(numbers(spark, "k v", [(1, 1)]))
    with pytest.raises(ValueError, match="don't fit"):
        target.upsert(numbers(spark, "k w", [(1, 1)]))


def test_noop_upsert_does_not_rewrite_files(spark, lake):
    target = lake.keyed_table("a", "b", ["k"]).replace(numbers(spark, "k v", [(1, 5)]))
    files = target.read().inputFiles()
    target.upsert(
        numbers(spark, "k v", [(1, 4)]), only_if="v > _previous.v", marks={"at": 1}
    )
    assert target.read().inputFiles() == files and target.marks() == {"at": 1}
    assert target.changes_since(0).isEmpty() and not target.superseded_folders()


def test_files_have_timestamp_statistics_regardless_of_session_config(spark, tmp_path):
    conf_key = "spark.sql.parquet.outputTimestampType"
    lake = Lake(clone_session(spark, {conf_key: "INT96"}), str(tmp_path))
    df = lake.spark.range(1, numPartitions=1).selectExpr(
        "id", "timestamp_seconds(id) AS at"
    )
    lake.table("a", "plain").replace(df)
    lake.keyed_table("a", "keyed", ["id"], buckets=1).replace(df)
    row_groups = [
        pq.ParquetFile(path).metadata.row_group(0)
        for path in get_data_file_mtimes(tmp_path)
    ]
    assert [group.column(1).statistics.has_min_max for group in row_groups] == [
        True,
        True,
    ]
    assert lake.spark.conf.get(conf_key) == "INT96"


def test_seed_if_empty_skips_populated_table(lake):
    target = lake.table("source", "people")
    schema = StructType.fromDDL("id bigint, name string")
    assert seed_if_empty(target, schema, [(1, "Ann"), (2, None)]) == 2
    assert seed_if_empty(target, schema, [(3, "Cy")]) == 0
    assert set(collect_multiset(target.read())) == {(1, "Ann"), (2, None)}


def test_materialize_writes_to_checkpoint_dir(spark):
    files = scratch.materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch.create_scratch_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_csv_export_round_trips_names_through_stdlib_reader(spark, tmp_path):
    customers = [
        {"customer_id": key, "customer_name": name}
        for key, name in enumerate(CUSTOMER_NAMES)
    ]
    df = table(spark, "source_customers", customers).select(
        "customer_id", "customer_name"
    )
    assert write_csv(df, str(tmp_path), "people") == len(CUSTOMER_NAMES)
    names_by_id = {}
    for path in (tmp_path / "people").glob("*.csv"):
        with path.open(newline="", encoding="utf-8") as csv_file:
            names_by_id |= {
                int(row["customer_id"]): row["customer_name"]
                for row in csv.DictReader(csv_file)
            }
    assert names_by_id == {key: name or "" for key, name in enumerate(CUSTOMER_NAMES)}


def test_csv_export_replaces_previous_export_only_on_success(spark, tmp_path):
    first_df, second_df = (numbers(spark, "k v", [(key, key)]) for key in (1, 2))
    output_dir = str(tmp_path / "new folder")
    write_csv(first_df, output_dir, "rows")
    with pytest.raises(SparkRuntimeException, match="stopped"):
        write_csv(make_failing_df(spark), output_dir, "rows")
    assert collect_multiset(
        read_csv(spark, output_dir, "rows", first_df.schema)
    ) == collect_multiset(first_df)
    write_csv(second_df, output_dir, "rows")
    assert collect_multiset(
        read_csv(spark, output_dir, "rows", first_df.schema)
    ) == collect_multiset(second_df)
    assert list(Path(output_dir, "_replaced").rglob("*.csv"))
