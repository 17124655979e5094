"""Tests for bronze ingestion, schema evolution and end-to-end message processing."""

import json
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.types import StructType

from rowtide import CUSTOMERS, ORDERS, Entity, Lake
from rowtide.cli import main
from rowtide.jobs import transform
from rowtide.jobs.compaction import compact
from rowtide.jobs.ingestion import load_history, run_ingestion
from rowtide.jobs.pipeline import refresh_revenue, run_cycle
from rowtide.layers.gold import FACT_ORDERS
from rowtide.layers.silver import SilverTable
from rowtide.plans.history import build_scd2_history
from rowtide.queries import ingestion
from rowtide.queries.shared import MESSAGE_TABLES
from rowtide.queries.sql_parts import MESSAGES
from rowtide.sources.datasets import stream_table
from rowtide.sources.topics import TopicFolder
from rowtide.streaming.bronze import (
    DISCOVERED_COLUMNS_KEY,
    UNMAPPED_FIELDS_COL,
    ingest,
    ingest_evolving,
)
from tests.made_up import START
from tests.support import (
    assert_matches_sql,
    collect_multiset,
    get_data_file_mtimes,
    event,
    make_messages_df,
    collect_dicts,
    table,
)


@pytest.fixture
def topic(spark, tmp_path):
    return TopicFolder(spark, str(tmp_path), "orders")


def send(topic, order_id, **fields):
    """Append an order create event to the topic, using `order_id` as its offset."""
    payload = json.dumps({"order_id": order_id, "__op": "c", "__ts_ms": 1} | fields)
    topic.append(make_messages_df(topic.spark, [payload], first_offset=order_id))


def test_orders_are_partitioned_by_utc_date(lake, topic):
    send(topic, 1, order_date="2024-01-15T23:30:00-02:00")
    send(topic, 2, order_date="unknown")
    ingest(lake, ORDERS, topic.stream()).drain()
    assert {path.parent.name for path in get_data_file_mtimes(lake.root.path)} == {
        "order_date_day=2024-01-16",
        "order_date_day=__HIVE_DEFAULT_PARTITION__",
    }


def test_ingests_orders_before_customers_with_separate_checkpoints(
    spark, tmp_path, topic
):
    lake = Lake(spark, str(tmp_path / "lake"), progress_root=str(tmp_path / "progress"))
    send(topic, 1, customer_id=1)
    topics = {ORDERS: topic.stream(), CUSTOMERS: topic.stream()}

    def interrupt(_):
        raise InterruptedError

    with pytest.raises(StreamingQueryException):
        run_ingestion(lake, topics, after_batch=interrupt)
    assert not lake.table("bronze", CUSTOMERS.name).exists()
    run_ingestion(lake, topics)
    assert [lake.table("bronze", entity.name).read().count() for entity in topics] == [
        1,
        1,
    ]
    checkpoint_dirs = {
        path.name for path in Path(tmp_path, "progress", "bronze").iterdir()
    }
    assert checkpoint_dirs == {"orders", "customers"}


def test_new_batches_append_after_backfill_without_rewriting_it(spark, lake, topic):
    backfill_event = event(
        "c", 1, batch=7, seq=99, order_id=1, amount="1.00", order_date=START
    )
    bronze = load_history(lake, ORDERS, table(spark, "order_log", [backfill_event]))
    refresh_revenue(lake)
    backfill_mtimes = get_data_file_mtimes(bronze.folder.path)
    send(topic, 1, amount="2.00")
    for _ in range(2):
        revenue_df = refresh_revenue(lake, topic.stream()).read()
        assert collect_multiset(revenue_df, "order_date_day", "total_revenue") == {
            (None, 2): 1
        }
    assert collect_multiset(bronze.read(), "_batch_id") == {(7,): 1, (8,): 1}
    assert backfill_mtimes.items() <= get_data_file_mtimes(bronze.folder.path).items()


def test_silver_merge_skips_no_batches_after_bronze_compaction(lake, topic):
    bronze = lake.table("bronze", ORDERS.name)
    for order_id in (1, 2, 3):
        send(topic, order_id)
        ingest(lake, ORDERS, topic.stream()).drain()
        if order_id == 2:
            compact(bronze, rows_per_file=10)
        else:
            transform.merge_stored_bronze(lake, ORDERS)
    assert collect_multiset(bronze.read(), "order_id") == {(1,): 1, (2,): 1, (3,): 1}
    assert collect_multiset(
        SilverTable(lake, ORDERS).current(), "order_id"
    ) == collect_multiset(bronze.read(), "order_id")


def test_cycle_recovers_from_failure_at_each_step(lake, datasets, monkeypatch):
    dataset_dir = datasets["awkward"]
    topics = {
        entity: stream_table(lake.spark, dataset_dir, name)
        for entity, name in MESSAGE_TABLES.items()
    }

    def interrupt(*_):
        raise InterruptedError

    for step in ("merge_stored_bronze", "run_checks", "rebuild_gold"):
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(transform, step, interrupt)
            run_cycle(lake, topics)
    assert run_cycle(lake, topics).run_no == 1
    fact_df = lake.table("gold", FACT_ORDERS).read()
    assert_matches_sql(
        fact_df, ingestion.FACT_FROM_TOPICS_SQL, dataset_dir, ["_ingested_at"]
    )


def test_schema_evolution_adds_columns_and_preserves_unmapped_fields(lake, topic):
    send(topic, 1, coupon="A")
    topic.append(
        make_messages_df(lake.spark, ['{"only_in_a_reject":1}'], first_offset=100)
    )
    ingest_evolving(lake, ORDERS, topic.stream()).drain()
    initial_mtimes = get_data_file_mtimes(lake.root.path)
    send(topic, 2, coupon=5, gift=True, Amount="1", _seq=0, **{"odd name": "x"})
    send(topic, 3, gift={"to": "Bo"}, GIFT="y")
    ingest_evolving(lake, ORDERS, topic.stream()).drain()

    bronze = lake.table("bronze", ORDERS.name)
    rows = collect_dicts(bronze.read().orderBy("_seq"))
    actual = [
        (row["_seq"], row["coupon"], row["gift"], dict(row[UNMAPPED_FIELDS_COL] or {}))
        for row in rows
    ]
    assert actual == [
        (1, "A", None, {}),
        (2, "5", "true", {"Amount": "1", "_seq": "0", "odd name": "x"}),
        (3, None, '{"to":"Bo"}', {"GIFT": "y"}),
    ]
    assert bronze.marks()[DISCOVERED_COLUMNS_KEY] == {"coupon": 1, "gift": 2}
    assert initial_mtimes.items() <= get_data_file_mtimes(lake.root.path).items()


def test_schema_evolution_adds_all_valid_fields_despite_many_invalid_names(lake, topic):
    valid_fields = {f"field_{n}": n for n in range(249)} | {"long" * 100: 1}
    invalid_fields = {f"a-{n}": n for n in range(300)}
    send(topic, 1, **invalid_fields, **valid_fields)
    send(topic, 2, **invalid_fields)
    with pytest.raises(StreamingQueryException, match="over 200 columns"):
        ingest_evolving(lake, ORDERS, topic.stream(), max_columns=200).drain()
    ingest_evolving(lake, ORDERS, topic.stream()).drain()
    first_row, _ = collect_dicts(
        lake.table("bronze", ORDERS.name).read().orderBy("_seq")
    )
    assert {name: int(first_row[name]) for name in valid_fields} == valid_fields
    assert dict(first_row[UNMAPPED_FIELDS_COL]).keys() == invalid_fields.keys()


def test_recovery_from_lost_checkpoint_does_not_duplicate_messages(lake, topic):
    for key in (1, 2, 3):
        send(topic, key)
    run_ingestion(lake, {ORDERS: topic.stream()})
    transform.merge_stored_bronze(lake, ORDERS)
    send(topic, 4)
    lake_without_checkpoint = Lake(
        lake.spark, lake.root.path, (lake.root / "new_progress").path
    )
    rate_limited_streams = {ORDERS: topic.stream(maxFilesPerTrigger="1")}
    with pytest.raises(StreamingQueryException):
        run_ingestion(
            lake_without_checkpoint,
            rate_limited_streams,
            recover=True,
            after_batch=lambda batch_id: 1 / 0,
        )
    run_ingestion(lake_without_checkpoint, rate_limited_streams)
    expected = dict.fromkeys([(1,), (2,), (3,), (4,)], 1)
    assert (
        collect_multiset(lake.table("bronze", ORDERS.name).read(), "_seq") == expected
    )
    assert (
        collect_multiset(
            transform.merge_stored_bronze(lake, ORDERS).current(), "order_id"
        )
        == expected
    )


def test_manually_added_column_is_populated_with_declared_type(lake, topic):
    send(topic, 1)
    ingest_evolving(lake, ORDERS, topic.stream()).drain()
    assert (
        main(
            ["add-columns", lake.root.path, "orders", "discount decimal(5,2)"],
            lake.spark,
        )
        == 0
    )
    send(topic, 2, discount="1.005")
    ingest_evolving(lake, ORDERS, topic.stream()).drain()
    bronze_df = lake.table("bronze", ORDERS.name).read()
    assert set(collect_multiset(bronze_df, "discount", UNMAPPED_FIELDS_COL)) == {
        (None, None),
        (Decimal("1.01"), None),
    }


@pytest.mark.parametrize("dataset", ["sf0.01", "empty"])
def test_all_undeclared_field_values_are_loaded_into_columns(spark, datasets, dataset):
    column_stats_df = ingestion.bronze_auto_schema_evolution(spark, datasets[dataset])
    discovered_df = column_stats_df.dropna(subset="discovered_in_batch")
    sql = f"""
        SELECT table_name, column_name, count(doc ->> column_name) AS filled_rows
        FROM (SELECT *, unnest(json_keys(doc)) AS column_name FROM {MESSAGES})
        WHERE record_id IS NOT NULL AND (column_name IN ('updated_at', 'discount', 'note')
            OR (table_name, column_name) = ('customers', '__deleted'))
        GROUP BY 1, 2"""
    non_null_counts_df = discovered_df.select(
        "table_name", "column_name", "filled_rows"
    )
    assert_matches_sql(non_null_counts_df, sql, datasets[dataset])


def test_new_source_table_requires_only_an_entity_definition(lake, topic):
    schema = StructType.fromDDL("stock int, listed boolean, weight double, since date")
    products = Entity("products", "product_id", tuple(schema))
    changes = [
        {
            "product_id": 1,
            "stock": 5,
            "listed": True,
            "weight": 0.5,
            "since": "2024-01-02",
        },
        {"product_id": 1, "stock": 2**40, "listed": False},
    ]
    payloads = [
        json.dumps(row | {"__op": "u", "__ts_ms": ts_ms})
        for ts_ms, row in enumerate(changes)
    ]
    topic.append(make_messages_df(lake.spark, payloads))
    run_ingestion(lake, {products: topic.stream()})

    first_version = (5, True, 0.5, date(2024, 1, 2))
    latest_version = (None, False, None, None)
    silver = transform.merge_stored_bronze(lake, products)
    assert collect_multiset(silver.current(), *products.values) == {latest_version: 1}
    history_df = build_scd2_history(lake.table("bronze", "products").read(), products)
    assert set(collect_multiset(history_df, "version_no", *products.values)) == {
        (1, *first_version),
        (2, *latest_version),
    }
