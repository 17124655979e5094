"""Tests for publishing CDC events to topics and loading snapshots, replays and repairs."""

import json
from collections import defaultdict
from functools import partial

import pytest

from rowtide import CUSTOMERS, ORDERS, Lake
from rowtide.jobs.capture import publish_changes
from rowtide.jobs.ingestion import load_history, run_ingestion
from rowtide.jobs.pipeline import reload_snapshot
from rowtide.jobs.transform import merge_stored_bronze
from rowtide.plans.capture import build_topic_messages
from rowtide.plans.snapshots import find_rows_missing_from_snapshot
from rowtide.queries import capture, ingestion, source
from rowtide.sources.datasets import read_table
from rowtide.sources.topics import TopicFolder, to_kafka_records
from rowtide.streaming.rejects import MessageQuarantine
from tests.support import (
    collect_multiset,
    get_data_file_mtimes,
    event,
    make_messages_df,
    numbers,
    collect_dicts,
    table,
)


@pytest.fixture
def binlog(as_if_large, datasets):
    return read_table(as_if_large, datasets["awkward"], "binlog_changes")


def test_publishing_overlapping_binlog_ranges_sends_each_change_once(binlog, tmp_path):
    def publish_and_read(subdir, *batches, **options):
        topic_factory = partial(
            TopicFolder, binlog.sparkSession, str(tmp_path / subdir)
        )
        for batch_df in batches:
            topics = publish_changes(batch_df, topic_factory, [ORDERS], **options)
        return topics[ORDERS].read()

    full_df = publish_and_read("whole", binlog)
    mtimes = get_data_file_mtimes(tmp_path)
    publish_and_read("whole", binlog)
    assert get_data_file_mtimes(tmp_path) == mtimes
    batches = (
        binlog.filter("log_pos < 1000000"),
        binlog.filter("log_pos > 500000"),
        binlog.limit(0),
    )
    assert collect_multiset(publish_and_read("in parts", *batches)) == collect_multiset(
        full_df
    )
    no_tombstones_df = publish_and_read(
        "bare", binlog, prefix="shop", keep_tombstones=False
    )
    assert collect_multiset(no_tombstones_df, "topic") == {
        ("shop.source_db.orders",): full_df.dropna().count()
    }

    publish_and_read("resized", batches[0])
    with pytest.raises(ValueError, match="3 partitions"):
        publish_and_read("resized", binlog, partitions=5)


def test_offsets_start_at_zero_and_follow_binlog_order(as_if_large, datasets):
    rows = collect_dicts(capture.topic_delivery_job(as_if_large, datasets["sf0.01"]))
    offsets = defaultdict(list)
    partitions_by_key = defaultdict(set)
    for row in sorted(rows, key=lambda row: (row["log_pos"], row["is_tombstone"])):
        offsets[row["topic"], row["msg_partition"]].append(row["msg_offset"])
        partitions_by_key[row["topic"], row["record_id"]].add(row["msg_partition"])
    assert len(offsets) == 6 and all(
        values == list(range(len(values))) for values in offsets.values()
    )
    assert all(len(partitions) == 1 for partitions in partitions_by_key.values())


def test_kafka_records_preserve_per_key_order(binlog):
    messages_df = build_topic_messages(binlog, ORDERS)
    expected = defaultdict(list)
    actual = defaultdict(list)
    for row in collect_dicts(messages_df.orderBy("place")):
        expected[row["msg_key"], row["msg_partition"]].append(row["msg_value"])
    for row in collect_dicts(to_kafka_records(messages_df)):
        actual[row["key"], row["partition"]].append(row["value"])
    assert actual == expected


@pytest.mark.parametrize(
    "query",
    [
        capture.cdc_replica_build,
        capture.snapshot_reload_job,
        ingestion.rejects_replay,
        source.reconciliation_repair,
    ],
)
def test_full_refresh_preserves_snapshots_replays_and_repairs(
    lake, datasets, monkeypatch, query
):
    monkeypatch.setattr(Lake, "scratch", lambda spark: lake)
    query(lake.spark, datasets["awkward"])
    merged = collect_multiset(merge_stored_bronze(lake, ORDERS).current())
    assert (
        merged
        and collect_multiset(
            merge_stored_bronze(lake, ORDERS, full_refresh=True).current()
        )
        == merged
    )


def test_snapshot_reload_wins_ties_deletes_nothing_and_is_idempotent(spark, lake):
    events = [
        event("c", ts_ms, order_id=ts_ms, customer_id=1) for ts_ms in (4, 5, 6, 3)
    ]
    load_history(lake, ORDERS, table(spark, "order_log", events))
    orders_df = table(
        spark, "source_orders", [{"order_id": n, "customer_id": 2} for n in (4, 5, 6)]
    )
    sources = {ORDERS: orders_df, CUSTOMERS: table(spark, "source_customers", [])}
    reload_snapshot(lake, sources, (lake.root / "topics").path, ts_ms=5)
    mtimes = get_data_file_mtimes((lake.root / "bronze").path)
    reload_snapshot(lake, sources, (lake.root / "topics").path, ts_ms=5)
    assert get_data_file_mtimes((lake.root / "bronze").path) == mtimes
    fact_df = lake.table("gold", "fact_orders").read()
    assert set(collect_multiset(fact_df, "order_id", "customer_id")) == {
        (3, 1),
        (4, 2),
        (5, 2),
        (6, 1),
    }


def test_rejected_message_is_replayed_once_without_advancing_resume_offset(spark, lake):
    topic = TopicFolder(spark, lake.root.path, "topic")
    topic.append(make_messages_df(spark, ['{"order_id":1}', '{"order_id":"2"}']))
    quarantine = MessageQuarantine(lake)
    quarantine.follow({ORDERS: topic.stream()}).drain()
    quarantine.replay(ORDERS)
    quarantine.replay(ORDERS)
    run_ingestion(lake, {ORDERS: topic.stream()}, recover=True)
    bronze_df = lake.table("bronze", ORDERS.name).read()
    assert collect_multiset(bronze_df, "order_id", "_origin") == {
        (1, None): 1,
        (2, "replay"): 1,
    }


def snapshot(snapshot_ms, overrides):
    """Build snapshot messages for customers 1, 2 and 3 in one partition and 4 in another.

    `overrides` replaces fields in customer 2's message; None omits that message.
    """

    def make_message(key):
        payload = json.dumps({"customer_id": key}).encode()
        metadata = {
            "msg_partition": key // 4,
            "msg_offset": snapshot_ms + key,
            "snapshot_ms": snapshot_ms,
        }
        markers = {"is_first": key in (1, 4), "is_last": key in (3, 4)}
        return metadata | markers | {"msg_key": payload, "msg_value": payload}

    return [make_message(key) for key in (1, 3, 4)] + (
        [] if overrides is None else [make_message(2) | overrides]
    )


# The corrupted messages are synthetic test data.
@pytest.mark.parametrize(
    "sent, flaw",
    [
        (snapshot(100, {}), None),
        (snapshot(100, {"msg_value": b"cut o"}), None),
        (snapshot(100, {}) + snapshot(200, None), None),
        (
            snapshot(100, {"msg_value": b"cut o", "msg_key": None}),
            (2, "unreadable_message"),
        ),
        (snapshot(100, None), (2, "lost_offset")),
        (
            [m for m in snapshot(100, {}) if m["msg_offset"] != 103],
            (3, "unfinished_snapshot"),
        ),
    ],
)
def test_only_confirmed_deletes_are_classified_as_missed_deletes(spark, sent, flaw):
    silver_df = numbers(
        spark, "customer_id _cdc_ts_ms", [(1, 1), (2, 1), (3, None), (5, 1), (6, 150)]
    )
    source_df = numbers(spark, "customer_id", [(1,), (2,), (3,), (4,), (6,)])

    def collect_causes(live_df):
        topic_df = table(spark, "customer_snapshots", sent)
        missing_df = find_rows_missing_from_snapshot(
            silver_df, topic_df, CUSTOMERS, live_df
        )
        return set(collect_multiset(missing_df, "customer_id", "cause"))

    assert collect_causes(source_df) == {(5, "missed_delete"), flaw} - {None}
    assert collect_causes(None) == (
        {flaw, (5, flaw[1])} if flaw else {(5, "missed_delete")}
    )


@pytest.mark.parametrize("dataset", ["sf0.1", "empty"])
def test_customers_present_in_source_are_not_flagged_as_deleted(
    spark, datasets, dataset
):
    deleted_df = source.customers_missing_from_snapshot(
        spark, datasets[dataset]
    ).filter("is_deleted")
    source_df = read_table(spark, datasets[dataset], "source_customers")
    assert deleted_df.join(source_df, "customer_id").isEmpty()
    assert deleted_df.isEmpty() == (dataset == "empty")
