"""Test the generic operators against brute force on skewed data (a third of rows share a key)."""

import random
from collections import Counter
from itertools import groupby, pairwise

import pytest
from pyspark.sql.functions import col, spark_partition_id

from rowtide.operators.checks import (
    AcceptedValues,
    Relationship,
    RowRule,
    Unique,
    check_report,
    not_null,
)
from rowtide.operators.components import connected_components
from rowtide.operators.frequent import find_frequent_values
from rowtide.operators.intervals import interval_join
from rowtide.operators.latest import get_top_k_distinct
from rowtide.operators.numbering import assign_sequence_numbers
from rowtide.operators.skew import HotKeys, semi_join, lookup_join
from rowtide.operators.timelines import Timeline, as_of_join
from rowtide.session import clone_session
from tests.support import collect_multiset, numbers, get_physical_plan, collect_dicts


@pytest.fixture(params=["spark", "as_if_large"])
def session(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def events():
    """Sorted (key, position, value) rows, unique by (key, position), with long equal-value runs."""
    rng = random.Random(5)
    positions = [*rng.sample(range(-900, 900), 600), -(2**62), 2**62, 2**62 + 1]
    return sorted(
        (
            1 if rng.random() < 1 / 3 or abs(pos) > 900 else rng.randrange(2, 60),
            pos,
            value,
        )
        for pos in positions
        for value in [
            rng.choice([None, 1, 2]) if pos > 400 else [1, None, 2, 1][pos // 330 % 4]
        ]
    )


def group_events_by_key(events):
    return [list(rows) for _, rows in groupby(events, key=lambda row: row[0])]


def get_max_partition_fraction(df):
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_with_neighbours_adds_previous_and_next_values(session, events):
    result_df = Timeline(["k"], "at").apply(
        numbers(session, "k at v", events),
        lambda df, timeline: timeline.with_neighbours(df, "at"),
    )
    expected = Counter()
    for rows in group_events_by_key(events):
        padded = [None, *(pos for _, pos, _ in rows), None]
        expected.update(zip(padded, padded[1:], padded[2:]))
    assert (
        collect_multiset(
            result_df.selectExpr("previous.at AS a", "at AS b", "next.at AS c")
        )
        == expected
    )


def test_stretches_collapses_consecutive_equal_values(session, events):
    result_df = Timeline(["k"], "at").apply(
        numbers(session, "k at v", events),
        lambda df, timeline: timeline.stretches(df, "v"),
    )
    expected = Counter()
    for rows in group_events_by_key(events):
        run_starts = [next(run) for _, run in groupby(rows, key=lambda row: row[2])]
        runs = [
            (*run_start, end)
            for run_start, (_, end, _) in pairwise([*run_starts, (None, None, None)])
        ]
        for run_number, (key, start, value, end) in enumerate(
            (r for r in runs if r[2]), start=1
        ):
            expected[key, value, run_number, start, end] += 1
    assert collect_multiset(result_df) == expected


def test_earlier_max_with_many_events_per_position(session, events):
    batched = [(key, pos % 7, pos) for key, pos, _ in events]
    result_df = Timeline(["k"], "batch").apply(
        numbers(session, "k batch v", batched),
        lambda df, timeline: timeline.with_earlier_max(df, "v", "earlier"),
    )
    assert collect_multiset(result_df) == Counter(
        (
            key,
            batch,
            value,
            max((v for k, b, v in batched if k == key and b < batch), default=None),
        )
        for key, batch, value in batched
    )


def test_as_of_join(session, events):
    probes = [(key, pos + shift) for key, pos, _ in events for shift in (-1, 0)]
    probes += [(1, 17)] * 300 + [(1, None), (None, 5), (77, 5)]
    probes_df = numbers(
        session, "n k at", [(n, *probe) for n, probe in enumerate(probes)]
    )
    result_df = as_of_join(probes_df, numbers(session, "k at v", events), ["k"], "at")

    def get_value_as_of(key, time):
        prior_values = [
            v for k, pos, v in events if k == key and time is not None and pos <= time
        ]
        return prior_values[-1] if prior_values else None

    assert collect_multiset(result_df, "k", "at", "v") == Counter(
        (*probe, get_value_as_of(*probe)) for probe in probes
    )


def test_interval_join(session, events):
    event_times = [row[:2] for row in events]
    triggers = [row[:2] for row in events[::7]]
    input_dfs = numbers(session, "k at", event_times), numbers(
        session, "k since", triggers
    )
    assert collect_multiset(
        interval_join(*input_dfs, ["k"], "at", "since", span=40)
    ) == Counter(
        (key, event_time, trigger_time)
        for key, event_time in event_times
        for trigger_key, trigger_time in triggers
        if trigger_key == key and 0 <= event_time - trigger_time <= 40
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(as_if_large, events, how):
    fact_df = numbers(
        as_if_large, "k at v", events + [(None, pos, 0) for pos in range(300)]
    )
    dim_df = numbers(
        as_if_large, "k name", [(1, 0), *((key, key) for key in range(0, 70, 2))]
    )
    salted_df = lookup_join(
        fact_df, dim_df.withColumn("k", col("k").cast("int")), ["k"], how
    )
    assert collect_multiset(salted_df) == collect_multiset(
        fact_df.join(dim_df, "k", how)
    )


def test_lookup_join_rejects_full_outer_join(spark):
    with pytest.raises(ValueError, match="full"):
        lookup_join(spark.range(1), spark.range(1), ["id"], "full")


@pytest.fixture(scope="module")
def crowded(spark):
    """A skewed DataFrame for 16 shuffle partitions: 600,000 rows, a third of them on one key."""
    conf = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    df = clone_session(spark, conf).range(600_000)
    return df.selectExpr("if(id % 3 = 0, 1, id) AS k", "id * 1000 AS at")


def test_only_skewed_key_is_detected_as_hot(crowded):
    hot_keys = HotKeys.find(crowded, ["k"])
    assert collect_multiset(
        crowded.filter(hot_keys.is_hot()).select("k").distinct()
    ) == {(1,): 1}
    assert not HotKeys.find(crowded, ["at"])


def test_hot_key_is_split_across_partitions(crowded):
    if crowded.sparkSession.sparkContext.defaultParallelism < 4:
        pytest.skip("a third of the rows is no more than a task's share here")
    joined_df = lookup_join(crowded, crowded.select("k").distinct(), ["k"], "inner")
    runs_df = Timeline(["k"], "at").apply(
        crowded.withColumn("v", col("at")),
        lambda df, timeline: timeline.stretches(df, "v"),
    )
    assert get_max_partition_fraction(joined_df) < 0.25
    assert get_max_partition_fraction(runs_df) < 0.25


def test_connected_components_handles_chain_star_and_edge_cases(session):
    chain = random.Random(6).sample(range(100, 400), 150)
    edges = [*pairwise(chain), *((7, leaf) for leaf in range(1_000, 1_100))]
    edges += [(-(2**63), 2**63 - 1), (2, 3), (3, 2), (2, 3), (5, 5), (6, None)]
    expected = {(node, min(chain), 150) for node in chain}
    expected |= {(node, 7, 101) for node in (7, *range(1_000, 1_100))}
    expected |= {
        (2, 2, 2),
        (3, 2, 2),
        (-(2**63), -(2**63), 2),
        (2**63 - 1, -(2**63), 2),
    }
    assert collect_multiset(
        connected_components(numbers(session, "left right", edges))
    ) == Counter(expected)


def test_frequent_values_threshold_is_inclusive(spark):
    values = [1] * 50 + [2] * 10 + [3] * 9 + list(range(100, 1_031)) + [None] * 500
    result_df = find_frequent_values(
        numbers(spark, "v", [(value,) for value in values]), ["v"], 0.01
    )
    assert set(collect_multiset(result_df)) == {("v", 1, 50), ("v", 2, 10)}


def test_semi_join_with_few_keys_avoids_shuffle(spark):
    keys_df = (
        spark.range(10_000_000)
        .filter("id < 300")
        .selectExpr("int(id % 100 * 10) AS id")
    )
    matched_df = semi_join(spark.range(1_000_000), keys_df, ["id"])
    assert collect_multiset(matched_df) == collect_multiset(spark.range(0, 1_000, 10))
    assert "hashpartitioning" not in get_physical_plan(matched_df)


def test_sequence_numbers_are_contiguous_across_partitions(as_if_large):
    df = as_if_large.range(900).selectExpr("least(id % 9, 1) AS g", "-id AS at")
    result_df, end_offsets = assign_sequence_numbers(
        df, "g", ["at"], "n", starts={1: 50, 7: 3}
    )
    assert end_offsets == {0: 100, 1: 850, 7: 3}
    sorted_rows = collect_dicts(result_df.orderBy("g", "at"))
    assert [row["n"] for row in sorted_rows] == [*range(100), *range(50, 850)]


@pytest.mark.parametrize("k", [1, 3, 9])
def test_top_k_distinct_counts_duplicates_once(spark, k):
    rows = [(3, 1), (3, 1), (3, 1), (2, 9), (2, 8), (1, 9)]
    result_df = get_top_k_distinct(numbers(spark, "a b", rows), ["a", "b"], k)
    assert collect_multiset(result_df) == Counter(sorted(set(rows), reverse=True)[:k])


def test_check_report_failure_counts_match_violations(session):
    tables = {
        "child": numbers(
            session, "k v", [(1, 0), (1, 0), (2, 7), (3, 8), *[(None, None)] * 3]
        ),
        "parent": numbers(session, "id", [(2,), (2,), (None,)]),
    }
    expected_failures = {
        Unique("child", "k"): 1,
        not_null("child", "k"): 3,
        Relationship("child", "k", "parent", "id"): 3,
        RowRule("child", "v", "v > 0"): 2,
        AcceptedValues("child", "v", (8,)): 2,
    }
    assert {
        check: check.violations(tables).count() for check in expected_failures
    } == expected_failures
    report = collect_multiset(
        check_report(tables, list(expected_failures)),
        "check_name",
        "failures",
        "passed",
    )
    assert set(report) == {
        (check.name, count, False) for check, count in expected_failures.items()
    }
