"""Validate approximations against exact results, and models against brute force or holdout data."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest

from rowtide.learning.segments import segment_customers
from rowtide.queries import insights
from rowtide.queries.gold import DAILY_REVENUE_SQL
from rowtide.queries.sql_parts import (
    COMBINED_LOGS,
    CURRENT_ORDERS,
    ORDER_DAY,
    to_date_sql,
)
from tests.made_up import START
from tests.support import (
    assert_matches_sql,
    collect_multiset,
    connect_duckdb,
    event,
    collect_dicts,
    table,
)

INGEST_DAY_SQL = to_date_sql("_ingested_at")


@pytest.fixture(params=["sf0.1", "awkward", "empty"])
def folder(request, datasets):
    return datasets[request.param]


def query_exact_values(dataset_dir, sql):
    """Run `sql` in DuckDB and return each row's last column, keyed by the preceding columns."""
    return {
        tuple(row[:-1]): row[-1]
        for row in connect_duckdb(dataset_dir).sql(sql).fetchall()
    }


def assert_counts_are_close(estimates, exact_counts):
    assert estimates.keys() == exact_counts.keys()
    assert all(
        abs(estimates[key] - count) <= max(2, 0.05 * count)
        for key, count in exact_counts.items()
    )


def assert_is_percentile(value, quantile, sorted_values):
    lower_rank = bisect_left(sorted_values, value)
    upper_rank = bisect_right(sorted_values, value)
    assert lower_rank < upper_rank
    assert (
        lower_rank / len(sorted_values) <= quantile + 0.005
        and upper_rank / len(sorted_values) >= quantile - 0.005
    )


def test_active_customers(spark, folder):
    exact_counts = query_exact_values(
        folder,
        f"""SELECT grain, date_trunc(grain, {ORDER_DAY})::DATE, count(DISTINCT customer_id)
        FROM (SELECT *, unnest(['day', 'week', 'month']) AS grain FROM {CURRENT_ORDERS})
        WHERE customer_id IS NOT NULL AND order_date IS NOT NULL GROUP BY 1, 2""",
    )
    rows = collect_multiset(insights.approx_active_customers(spark, folder))
    assert_counts_are_close({row[:2]: row[2] for row in rows}, exact_counts)


def test_order_value_percentiles(spark, folder):
    amounts = query_exact_values(
        folder,
        f"""SELECT {ORDER_DAY}, list(amount ORDER BY amount) FROM {CURRENT_ORDERS}
        WHERE amount IS NOT NULL GROUP BY 1""",
    )
    rows = collect_multiset(insights.approx_order_value_percentiles(spark, folder))
    assert len(rows) == len(amounts)
    for day, count, *percentiles in rows:
        assert count == len(amounts[day,])
        for value, quantile in zip(percentiles, (0.5, 0.9, 0.99), strict=True):
            assert_is_percentile(value, quantile, amounts[day,])


def test_ingest_lag(spark, folder):
    lags_by_table_day = query_exact_values(
        folder,
        f"""SELECT table_name, {INGEST_DAY_SQL}, list_sort(list(epoch_ms(_ingested_at) - _cdc_ts_ms))
        FROM {COMBINED_LOGS} WHERE _cdc_ts_ms IS NOT NULL GROUP BY 1, 2""",
    )
    rows = collect_multiset(insights.approx_ingest_lag(spark, folder))
    assert len(rows) == len(lags_by_table_day)
    for table_name, day, count, max_lag, late_count, p50, p99 in rows:
        lags = lags_by_table_day[table_name, day]
        assert (count, max_lag) == (len(lags), lags[-1])
        assert late_count == sum(lag > 3 * 3_600_000 for lag in lags)
        assert_is_percentile(p50, 0.5, lags)
        assert_is_percentile(p99, 0.99, lags)


def test_column_profile(spark, folder):
    columns_by_table = {
        "orders": ["order_id", "customer_id", "amount", "order_date", "_cdc_op"],
        "customers": ["customer_id", "customer_name", "join_date", "_cdc_op"],
    }
    sql = " UNION ALL ".join(
        f"""SELECT table_name, {INGEST_DAY_SQL}, '{column}', count(*), count(*) - count({column}),
            count(DISTINCT {column}) FROM {COMBINED_LOGS} WHERE table_name = '{table_name}' GROUP BY 1, 2"""
        for table_name, columns in columns_by_table.items()
        for column in columns
    )
    rows = collect_multiset(insights.bronze_column_profile(spark, folder))
    assert_counts_are_close(
        {row[:5]: row[5] for row in rows}, query_exact_values(folder, sql)
    )


def test_linked_accounts(spark, folder):
    customers_by_order = query_exact_values(
        folder,
        """SELECT order_id, list(DISTINCT customer_id) FROM order_log
        WHERE customer_id IS NOT NULL GROUP BY 1""",
    )
    components = {
        customer: {customer}
        for customers in customers_by_order.values()
        for customer in customers
    }
    for customers in customers_by_order.values():
        if len(customers) > 1:
            merged = set().union(*(components[customer] for customer in customers))
            components |= dict.fromkeys(merged, merged)
    expected = Counter(
        (customer, min(members), len(members))
        for customer, members in components.items()
    )
    assert (
        collect_multiset(insights.linked_customer_accounts(spark, folder)) == expected
    )


def test_revenue_forecast_matches_least_squares_fit(spark, folder):
    today = query_exact_values(folder, f"SELECT max({INGEST_DAY_SQL}) FROM order_log")[
        ()
    ]
    revenue_by_day = query_exact_values(
        folder, f"SELECT order_date_day, total_revenue FROM ({DAILY_REVENUE_SQL})"
    )
    observed = {
        (day - today).days: float(revenue)
        for (day,), revenue in revenue_by_day.items()
        if day and day < today and revenue is not None
    }
    forecast = dict(
        collect_multiset(insights.daily_revenue_forecast(spark, folder)).elements()
    )
    if len({day % 7 for day in observed}) < 7 or len(observed) < 8:
        assert not forecast
        return

    def build_design_matrix(days):
        return np.array(
            [[day, *(day % 7 == weekday for weekday in range(7))] for day in days]
        )

    coefficients, *_ = np.linalg.lstsq(
        build_design_matrix(observed), list(observed.values())
    )
    predictions = build_design_matrix(range(14)) @ coefficients
    assert forecast == pytest.approx(
        {today + timedelta(n): y for n, y in enumerate(predictions)}
    )


CREATE_EVENTS_SQL = """(
    SELECT order_id, amount, if(_cdc_ts_ms < epoch_ms(DATE '2024-01-22'), 'train', 'test') AS split,
        order_id IN (SELECT order_id FROM order_log WHERE _cdc_op = 'd') AS was_deleted
    FROM order_log WHERE _cdc_op = 'c' AND _cdc_ts_ms IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY _cdc_ts_ms, _seq) = 1)"""


def compute_roc_auc(scores, labels):
    """Return the probability that a deleted order outscores a non-deleted one; ties count as 0.5."""
    scores, labels = np.array(scores), np.array(labels)
    negative_scores = np.sort(scores[~labels])
    ranks = [
        np.searchsorted(negative_scores, scores[labels], side)
        for side in ("left", "right")
    ]
    return np.mean(ranks) / len(negative_scores)


def test_deletion_risk(spark, folder):
    result_df = insights.order_deletion_risk(spark, folder)
    assert_matches_sql(
        result_df,
        f"SELECT * EXCLUDE (amount) FROM {CREATE_EVENTS_SQL}",
        folder,
        ["risk"],
    )
    splits = defaultdict(lambda: defaultdict(list))
    amounts = query_exact_values(
        folder,
        f"SELECT order_id, coalesce(amount::DOUBLE, -1e12) FROM {CREATE_EVENTS_SQL}",
    )
    for row in collect_dicts(result_df):
        assert 0 <= row["risk"] <= 1
        for column, value in (row | {"amount": amounts[row["order_id"],]}).items():
            splits[row["split"]][column].append(value)

    train, test = splits["train"], splits["test"]
    if train:
        assert np.mean(train["risk"]) == pytest.approx(
            np.mean(train["was_deleted"]), abs=0.01
        )
    if sum(test["was_deleted"]) >= 50:
        baseline_auc = compute_roc_auc(test["amount"], test["was_deleted"])
        assert compute_roc_auc(test["risk"], test["was_deleted"]) > max(
            baseline_auc, 0.6
        )


def test_customer_segments_converge_with_low_within_cluster_variance(spark, folder):
    result_df = insights.customer_segments(spark, folder)
    sql = f"""
        SELECT customer_id, count(*) AS total_orders,
            coalesce(sum(amount), 0)::DECIMAL(20, 2) AS total_spent,
            (max(max({ORDER_DAY})) OVER () - max({ORDER_DAY}))::INT AS recency_days
        FROM {CURRENT_ORDERS} WHERE customer_id IS NOT NULL AND order_date IS NOT NULL GROUP BY 1"""
    assert_matches_sql(result_df, sql, folder, ["segment"])
    if not (rows := list(collect_multiset(result_df))):
        return

    _, total_orders, total_spent, recency, segments = np.array(rows, dtype=float).T
    features = np.column_stack(
        [recency, np.log1p(total_orders), np.log1p(total_spent.clip(0))]
    )
    features /= features.std(axis=0)
    assert set(segments) == set(range(5))
    centroids = np.array(
        [features[segments == segment].mean(axis=0) for segment in range(5)]
    )
    sq_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(features)), segments.astype(int)]
    assert np.mean(assigned_sq_distances <= sq_distances.min(axis=1) + 1e-9) >= 0.97
    assert (
        assigned_sq_distances.sum()
        <= 0.6 * ((features - features.mean(axis=0)) ** 2).sum()
    )


@pytest.mark.parametrize("kinds", [1, 3, 5])
def test_few_distinct_customer_profiles_get_one_segment_each(spark, kinds):
    amounts = [10**exponent for exponent in range(kinds)] + [1] * 200
    orders = [
        event("c", 1, order_id=key, customer_id=key, amount=amount, order_date=START)
        for key, amount in enumerate(amounts)
    ]
    assignments = collect_multiset(
        segment_customers(table(spark, "order_log", orders)), "total_spent", "segment"
    )
    assert len(assignments) == len({segment for _, segment in assignments}) == kinds


def test_raises_when_segment_is_still_empty_after_retries(spark, monkeypatch):
    monkeypatch.setattr("pyspark.ml.clustering.KMeansSummary.clusterSizes", [2, 0])
    orders = [
        event("c", 1, order_id=key, customer_id=key, amount=key, order_date=START)
        for key in (1, 2)
    ]
    with pytest.raises(RuntimeError, match="empty in 5 attempts"):
        segment_customers(table(spark, "order_log", orders))
