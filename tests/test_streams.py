"""Tests that each stream matches its batch query despite out-of-order rows and a mid-run restart."""

import random
import time

import pytest
from pyspark.errors import StreamingQueryException

from rowtide import ORDERS, Lake
from rowtide.layers.gold import (
    LAST_CHANGED_COLUMN,
    IncrementalFactTable,
    IncrementalRevenueTable,
)
from rowtide.layers.silver import SilverTable
from rowtide.queries import gold, ingestion, streams
from rowtide.queries.shared import MESSAGE_TABLES
from rowtide.session import clone_session
from rowtide.sources.datasets import SCHEMAS
from rowtide.sources.topics import read_parquet_stream
from rowtide.streaming.bronze import ingest
from rowtide.streaming.first_seen import DistinctEvents, NewCustomerOrders
from rowtide.streaming.live_tables import (
    live_fact,
    live_revenue,
    create_silver_stream_job,
)
from rowtide.streaming.monitors import (
    ChangeRateMonitor,
    MessageHealth,
    create_monitoring_session,
)
from rowtide.streaming.rejects import MessageQuarantine
from rowtide.streaming.sessions import EditSessions
from tests import made_up
from tests.support import assert_matches_sql, collect_multiset, event

NUM_BATCHES = 3


@pytest.fixture
def lake(as_if_large, tmp_path):
    return Lake(as_if_large, str(tmp_path / "lake"))


@pytest.fixture(scope="module")
def stream(as_if_large, tmp_path_factory):
    """Return a function that streams an edge-case table in micro-batches, in random row order."""
    input_dir = tmp_path_factory.mktemp("arrivals")
    for name, rows in made_up.generate_edge_case_tables().items():
        random.Random(0).shuffle(rows)
        (input_dir / name).mkdir()
        for batch in range(NUM_BATCHES):
            made_up.write_table(
                input_dir / name / f"{batch}.parquet", name, rows[batch::NUM_BATCHES]
            )

    def read_stream(name):
        return read_parquet_stream(
            as_if_large, str(input_dir / name), SCHEMAS[name], maxFilesPerTrigger="1"
        )

    return read_stream


@pytest.fixture
def expect(datasets):
    return lambda df, sql, *ignored_columns: assert_matches_sql(
        df, sql, datasets["awkward"], ignored_columns
    )


def drain_with_restart(job):
    """Fail between writing and committing the second batch, restart, then rerun with no new data."""
    batch_ids = []

    def fail_once(batch_id):
        batch_ids.append(batch_id)
        if batch_ids == [0, 1]:
            raise InterruptedError

    with pytest.raises(StreamingQueryException, match="InterruptedError"):
        job.drain(fail_once)
    job.drain(fail_once)
    job.drain(fail_once)
    assert batch_ids == [0, 1, 1, 2]


def test_bronze(lake, stream, expect):
    drain_with_restart(ingest(lake, ORDERS, stream("order_messages")))
    bronze_df = lake.table("bronze", ORDERS.name).read()
    expect(bronze_df, ingestion.BRONZE_ORDERS_SQL, "_batch_id", "_ingested_at")
    batches = sorted(collect_multiset(bronze_df, "_ingested_at", "_batch_id"))
    assert [batch_id for _, batch_id in batches] == [1, 2, 3]


def test_rejects(lake, stream, expect):
    quarantine = MessageQuarantine(lake)
    drain_with_restart(
        quarantine.follow(
            {entity: stream(name) for entity, name in MESSAGE_TABLES.items()}
        )
    )
    message_columns = [
        "msg_offset",
        "msg_partition",
        "topic",
        "msg_time",
        "msg_key",
        "msg_value",
    ]
    input_rows = [
        row
        for name in MESSAGE_TABLES.values()
        for row in made_up.generate_edge_case_tables()[name]
    ]
    assert set(collect_multiset(quarantine.read(), *message_columns)) < {
        tuple(row.values()) for row in input_rows
    }
    report_columns = (
        "table_name",
        "msg_partition",
        "msg_offset",
        "msg_time",
        "reason",
        "value_bytes",
    )
    expect(quarantine.read().select(*report_columns), ingestion.MESSAGE_REJECTS_SQL)


def test_silver(lake, stream, expect):
    drain_with_restart(create_silver_stream_job(lake, ORDERS, stream("order_messages")))
    expect(
        SilverTable(lake, ORDERS).current(),
        streams.ORDERS_FROM_TOPIC_SQL,
        "_ingested_at",
    )


def test_revenue(lake, stream, expect):
    drain_with_restart(live_revenue(lake, stream("order_log")))
    expect(
        IncrementalRevenueTable(lake).read(),
        gold.DAILY_REVENUE_SQL,
        LAST_CHANGED_COLUMN,
    )


def test_fact(lake, stream, expect):
    drain_with_restart(live_fact(lake, stream("order_log"), stream("customer_log")))
    expect(IncrementalFactTable(lake).read(), gold.FACT_ORDERS_SQL, LAST_CHANGED_COLUMN)


def test_distinct_events(lake, stream, expect):
    events = DistinctEvents(lake, ORDERS)
    drain_with_restart(events.follow(stream("order_log")))
    expect(events.read(), streams.DISTINCT_EVENTS_SQL)


def test_new_customer_orders(lake, stream, expect):
    matches = NewCustomerOrders(lake)
    drain_with_restart(matches.follow(stream("order_log"), stream("customer_log")))
    assert not matches.read().isEmpty()
    expect(matches.read(), streams.NEW_CUSTOMER_ORDERS_SQL)


def test_change_rates(lake, stream, expect):
    monitor = ChangeRateMonitor(lake)
    drain_with_restart(monitor.follow(stream("order_log")))
    expect(monitor.read(), streams.CHANGE_RATES_SQL)


def test_message_health(lake, stream, expect):
    monitor = MessageHealth(lake)
    drain_with_restart(
        monitor.follow(
            {entity: stream(name) for entity, name in MESSAGE_TABLES.items()}
        )
    )
    expect(monitor.read(), streams.MESSAGE_HEALTH_SQL)


def test_edit_sessions(lake, stream, expect):
    sessions = EditSessions(lake, ORDERS)
    drain_with_restart(sessions.follow(stream("order_log")))
    expect(sessions.read(), streams.EDIT_SESSIONS_SQL)


def test_late_event_merges_two_sessions_in_running_stream(lake, tmp_path):
    input_dir = tmp_path / "arrivals"
    input_dir.mkdir()
    sessions = EditSessions(lake, ORDERS, gap_ms=10)
    job = sessions.follow(
        read_parquet_stream(lake.spark, str(input_dir), SCHEMAS["order_log"])
    )
    query = job.start("100 milliseconds")

    def ingest_and_collect(*rows):
        made_up.write_table(tmp_path / "next", "order_log", list(rows))
        (tmp_path / "next").rename(input_dir / f"{time.monotonic_ns()}.parquet")
        query.processAllAvailable()
        return set(collect_multiset(sessions.read()))

    try:
        initial_sessions = ingest_and_collect(
            event("c", 0, order_id=1), event("d", 20, order_id=1)
        )
        assert initial_sessions == {(1, 0, 0, 1, False), (1, 20, 20, 1, True)}
        assert ingest_and_collect(event("u", 10, order_id=1)) == {(1, 0, 20, 3, True)}
    finally:
        query.stop()


def test_monitoring_session_overrides_only_shuffle_partitions(as_if_large):
    base_session = clone_session(as_if_large, {"spark.sql.shuffle.partitions": "4000"})
    expected = as_if_large.conf.getAll | {"spark.sql.shuffle.partitions": "8"}
    assert create_monitoring_session(base_session).conf.getAll == expected
