"""Boundary-case query tests on small synthetic inputs with hand-computed expected results."""

from collections import Counter
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal

import pytest

from rowtide.queries import audits, capture, gold, history, quality, source
from rowtide.queries.capture import RESTORE_POINT_MS
from tests.made_up import START, START_MS, write_dataset
from tests.support import collect_multiset, event

# Batch IDs for which `event` sets the ingestion time to 15 January 12:00 and 22 January 00:00.
MID_MONTH, WEEK_4 = 14 * 24 + 12, 21 * 24


@pytest.fixture
def expect(spark, tmp_path):
    """Return a function that checks a query on the given tables. Expected floats become decimals."""

    def assert_query_result(query, expected_rows, **tables):
        decimal_rows = [
            tuple(Decimal(str(v)) if isinstance(v, float) else v for v in row)
            for row in expected_rows
        ]
        assert collect_multiset(
            query(spark, write_dataset(tmp_path, tables))
        ) == Counter(decimal_rows)

    return assert_query_result


def january_datetime(day, hour=0):
    return datetime(2024, 1, day, hour, tzinfo=UTC)


def order(order_id, amount=None, **values):
    return {"order_id": order_id, "amount": amount and Decimal(amount)} | values


def binlog(*changes):
    """Build CDC envelopes at log positions 1, 2, ... from (op, before, after[, overrides]) tuples."""
    defaults = {
        "db_name": "source_db",
        "src_table": "orders",
        "ts_ms": RESTORE_POINT_MS,
    }
    return [
        defaults
        | {"log_pos": log_pos, "op": op, "row_before": before, "row_after": after}
        | dict(*overrides)
        for log_pos, (op, before, after, *overrides) in enumerate(changes, start=1)
    ]


def message(partition, offset, key=None, value=None):
    metadata = {
        "msg_partition": partition,
        "msg_offset": offset,
        "msg_time": january_datetime(offset + 1),
    }
    return metadata | {"topic": "made-up", "msg_key": key, "msg_value": value}


def test_restore_applies_changes_up_to_and_including_restore_point(expect):
    changes = binlog(
        ("u", None, order(1, "2")),
        ("u", None, order(1, "3"), {"ts_ms": RESTORE_POINT_MS + 1}),
        ("d", order(2), None),
        ("d", order(3), None, {"db_name": "staging_db"}),
        ("u", None, order(4)),
        ("t", None, None),
    )
    expect(
        capture.binlog_point_in_time_restore,
        [
            (1, None, 2.0, None, None),
            (3, 7, 1.0, None, None),
            (4, None, None, None, None),
        ],
        backup_orders=[order(key, "1", customer_id=7) for key in (1, 2, 3)],
        binlog_changes=changes,
    )


def test_continuity_audit_classifies_missed_changes(expect):
    changes = binlog(
        ("u", order(1, "9"), order(1)),
        ("u", order(1), order(1, "1")),
        ("u", None, order(1, "2")),
        ("d", order(1, "2.01"), None),
        ("u", order(1), order(1)),
        ("c", None, order(1)),
        ("r", None, order(1, "5")),
    )
    expected = [
        (4, 1, 3, "missed_update"),
        (5, 1, 4, "missed_create"),
        (6, 1, 5, "missed_delete"),
    ]
    expect(audits.binlog_continuity_audit, expected, binlog_changes=changes)


def test_column_changes_detect_case_null_and_subsecond_differences(expect):
    customer_versions = [
        {"customer_id": 5, "customer_name": name} for name in ("Ann", "ann")
    ]
    changes = binlog(
        (
            "u",
            order(1, order_date=START),
            order(1, "0.5", order_date=START + timedelta(0, 0, 1)),
        ),
        ("u", *customer_versions, {"src_table": "customers"}),
        ("u", None, order(2, "1")),
        ("u", order(3), order(3, updated_at=START)),
    )
    midnight = "2024-01-01T00:00:00Z"
    expected = [
        (1, "amount", "orders", RESTORE_POINT_MS, 1, None, "0.50"),
        (1, "order_date", "orders", RESTORE_POINT_MS, 1, midnight, midnight),
        (2, "customer_name", "customers", RESTORE_POINT_MS, 5, "Ann", "ann"),
    ]
    expect(audits.binlog_column_changes, expected, binlog_changes=changes)


def test_reconciliation_tolerates_one_cent_difference(expect):
    amounts = {1: "10.01", 2: "10.02", 3: "9.99", 4: "9.98", 5: None, 6: "50"}
    expect(
        source.source_reconciliation,
        [(2, 10.02, 10.0, 0.02), (4, 9.98, 10.0, -0.02)],
        order_log=[
            event("c", 1, order_id=key, amount=amount)
            for key, amount in amounts.items()
        ],
        source_orders=[order(key, "10") for key in (1, 2, 3, 4, 5, 7)],
    )


def test_mismatch_is_pending_only_if_source_changed_after_last_event(expect):
    after_last_event = START + timedelta(milliseconds=1)
    expect(
        source.source_full_reconciliation,
        [
            ("orders", 2, "different", "customer_id,amount", False),
            ("orders", 3, "silver_only", None, False),
            ("orders", 4, "source_only", None, True),
            ("customers", 1, "different", "customer_name", False),
        ],
        order_log=[event("c", START_MS, order_id=key, amount="1") for key in (1, 2, 3)],
        source_orders=[
            order(1, "1", updated_at=after_last_event),
            order(2, "1.01", customer_id=1, updated_at=START),
            order(4, "1", updated_at=after_last_event),
        ],
        customer_log=[event("c", 1, customer_id=1, customer_name="Ann")],
        source_customers=[{"customer_id": 1, "customer_name": "Ann "}],
    )


def test_range_drilldown_flags_offsetting_differences(expect):
    silver_amounts = {14: "1", 15: "2", 16: "5", -1: "1"}
    source_amounts = {14: "2", 15: "1", 16: "5"}
    ranges = [(width, 0, 3, 3) for width in (2**24, 2**16, 256)] + [(16, 0, 2, 2)]
    expect(
        source.reconciliation_range_drilldown,
        ranges + [(width, -width, 1, 0) for width in (2**24, 2**16, 256, 16)],
        order_log=[
            event("c", 1, order_id=key, amount=amount)
            for key, amount in silver_amounts.items()
        ],
        source_orders=[order(*item) for item in source_amounts.items()],
    )


def test_offset_gaps_are_detected_per_partition(expect):
    expect(
        audits.topic_offset_gaps,
        [
            ("orders", 0, 5, 5, 1, january_datetime(7)),
            ("orders", 0, 7, 9, 3, january_datetime(11)),
        ],
        order_messages=[message(0, offset) for offset in (3, 4, 6, 10)]
        + [message(1, 5)],
        customer_messages=[message(0, 8)],
    )


def test_key_audit_flags_missing_mismatched_and_multi_partition_keys(expect):
    json_1, json_2, json_3, json_4 = (b'{"order_id":%d}' % key for key in (1, 2, 3, 4))
    messages = [
        (0, json_1, json_1),
        (0, None, json_2),
        (0, json_1, json_3),
        (0, json_4, json_4),
        (1, json_4, json_4),
    ]
    flagged = [(2, 1, 1, 0, False), (3, 1, 0, 1, False), (4, 2, 0, 0, True)]
    expect(
        audits.topic_key_audit,
        [("orders", *row) for row in flagged],
        order_messages=[
            message(partition, offset, *key_value)
            for offset, (partition, *key_value) in enumerate(messages)
        ],
    )


def test_sequence_anomalies_ignore_duplicates_and_unknown_operations(expect):
    event_args = [
        ("u", 1),
        ("c", 2),
        ("c", 2),
        ("D", 3),
        ("d", 4),
        ("u", 5),
        ("d", 6),
        ("c", 7),
    ]
    expect(
        audits.operation_sequence_anomalies,
        [
            (1, 0, 1, "u", None, "no_create"),
            (1, 1, 2, "c", "u", "double_create"),
            (1, 5, 5, "u", "d", "after_delete"),
        ],
        order_log=[
            event(*args, seq=seq, order_id=1) for seq, args in enumerate(event_args)
        ],
    )


ORDER_REPLICA_TABLES = {
    "backup_orders": [order(1, "1"), order(2, "1", updated_at=START), order(3, "3")],
    "source_orders": [order(1, "1"), order(2, "1"), order(4, "4")],
}


def test_snapshot_diff_emits_events_only_for_changed_rows(expect):
    null_image = (None,) * 4
    events = [
        (2, "u", None, 1.0, None, START, None, 1.0, None, None),
        (3, "d", None, 3.0, None, None, *null_image),
        (4, "c", *null_image, None, 4.0, None, None),
    ]
    expect(capture.cdc_snapshot_diff, events, **ORDER_REPLICA_TABLES)


def test_upsert_overwrites_with_nulls_and_keeps_unmatched_rows(expect):
    merged = [
        (1, 1.0, "updated"),
        (2, 1.0, "updated"),
        (3, 3.0, "kept"),
        (4, 4.0, "inserted"),
    ]
    expected = [
        (key, None, amount, None, None, action) for key, amount, action in merged
    ]
    expect(source.merge_upsert, expected, **ORDER_REPLICA_TABLES)


MID_MONTH_EVENTS = [
    event(
        "c", 1, MID_MONTH, order_id=1, amount="1", order_date=january_datetime(14, 23)
    ),
    event(
        "u", 2, MID_MONTH + 1, order_id=1, amount="1", order_date=january_datetime(15)
    ),
    event("c", 1, 0, order_id=2, amount="2", order_date=january_datetime(2)),
    event(
        "u", 2, MID_MONTH + 1, order_id=2, amount="9", order_date=january_datetime(2)
    ),
    event(
        "u", 3, MID_MONTH + 2, order_id=2, amount="2", order_date=january_datetime(2)
    ),
    event("c", 1, MID_MONTH + 1, order_id=3, order_date=january_datetime(3)),
    event("c", 5, 0, order_id=4, amount="0"),
    event("d", 6, MID_MONTH + 2, order_id=4),
    event("u", 4, MID_MONTH + 3, order_id=4, amount="7"),
]


def test_change_feed_omits_reverted_changes(expect):
    expected = [
        (
            1,
            "update",
            None,
            1.0,
            january_datetime(14, 23),
            None,
            1.0,
            january_datetime(15),
        ),
        (3, "insert", None, None, None, None, None, january_datetime(3)),
        (4, "delete", None, 0.0, None, None, None, None),
    ]
    expect(history.silver_change_feed, expected, order_log=MID_MONTH_EVENTS)


def test_restatement_includes_only_closed_days_that_changed(expect):
    expected = [
        (date(2024, 1, 14), 1, 0, 1.0, 0.0, -1.0),
        (date(2024, 1, 3), 0, 1, 0.0, 0.0, 0.0),
    ]
    expect(history.daily_revenue_restatement, expected, order_log=MID_MONTH_EVENTS)


def test_totals_include_versions_with_only_stale_events(expect):
    later_totals = [(3, 3.0, 1), (4, 10.0, 2), (3, 3.0, 1), (3, 3.0, 1)]
    expected = [
        (0, 2, 2.0, 1),
        *((MID_MONTH + n, *totals) for n, totals in enumerate(later_totals)),
    ]
    expect(history.live_totals_by_version, expected, order_log=MID_MONTH_EVENTS * 2)


def test_retention_keeps_latest_event_before_cutoff_and_events_from_cutoff_on(expect):
    event_args = [
        ("c", 1, 0),
        ("d", 5, 1),
        ("u", 3, WEEK_4 - 1),
        ("u", 2, WEEK_4),
        ("u", 2, WEEK_4),
    ]
    retained = [
        ("d", 5, january_datetime(1, 1), 1_005, 1),
        ("u", 2, january_datetime(22), 1_000 * WEEK_4 + 2, WEEK_4),
    ]
    expect(
        history.change_log_retention,
        [(1, None, None, None, None, *row) for row in retained],
        order_log=[event(*args, order_id=1) for args in event_args],
    )


def test_quarantine_lists_all_failure_reasons(expect):
    orders = [("c", 1, "0.01"), ("U", 2, "0"), ("r", None, None)]
    expect(
        quality.orders_quarantine,
        [
            (0, 1, 0.01, False, ""),
            (1, 2, 0.0, True, "unknown_customer,not_positive,bad_operation"),
            (2, None, None, True, "null_customer,null_amount"),
        ],
        order_log=[
            event(op, 1, order_id=key, customer_id=customer_id, amount=amount)
            for key, (op, customer_id, amount) in enumerate(orders)
        ],
        customer_log=[event("c", 1, customer_id=1), event("d", 1, customer_id=2)],
    )


def test_revenue_trend_fills_missing_days_and_uses_seven_day_lookback(expect):
    orders = [
        (january_datetime(1), "5"),
        (january_datetime(8), "7"),
        (january_datetime(8), None),
        (None, "100"),
    ]
    zero_filled_rows = [
        (date(2024, 1, day), 0, 0.0, 5.0, 5.0, None) for day in range(2, 8)
    ]
    jan_8_row = (date(2024, 1, 8), 2, 7.0, 7.0, 12.0, 2.0)
    expect(
        gold.daily_revenue_trend,
        [(date(2024, 1, 1), 1, 5.0, 5.0, 5.0, None), *zero_filled_rows, jan_8_row],
        order_log=[
            event("c", 1, order_id=key, order_date=day, amount=amount)
            for key, (day, amount) in enumerate(orders)
        ],
    )


def test_cohort_includes_customers_without_orders_and_orders_before_join_date(expect):
    end_of_december = START - timedelta(seconds=1)
    join_dates = {1: january_datetime(31, 23), 2: january_datetime(1), 3: None}
    orders = [
        (1, january_datetime(2), "1"),
        (1, january_datetime(3), "2"),
        (1, end_of_december, None),
        (3, january_datetime(2), "9"),
    ]
    month = date(2024, 1, 1)
    expect(
        gold.customer_cohort_revenue,
        [(month, month, 2, 1, 2, 3.0), (month, date(2023, 12, 1), 2, 1, 1, None)],
        customer_log=[
            event("c", 1, customer_id=key, join_date=day)
            for key, day in join_dates.items()
        ],
        order_log=[
            event(
                "c",
                1,
                order_id=key,
                customer_id=customer_id,
                order_date=day,
                amount=amount,
            )
            for key, (customer_id, day, amount) in enumerate(orders)
        ],
    )
