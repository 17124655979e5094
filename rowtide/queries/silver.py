"""Queries that build current-state silver tables by full refresh or incremental merge."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rowtide.entities import CUSTOMERS, ORDERS, Entity
from rowtide.layers.silver import SilverTable, UpsertOnlySilverTable
from rowtide.plans.reconciliation import find_merge_drift
from rowtide.plans.silver import get_current_rows, get_pending_rows
from rowtide.queries.shared import (
    LOG_TABLES,
    WEEK_2,
    WEEK_4,
    as_seen_by_three_runs,
    current,
    materialize_silver,
)
from rowtide.queries.sql_parts import (
    CURRENT_CUSTOMERS,
    CURRENT_ORDERS,
    current_rows_sql,
    timestamp_literal_sql,
)
from rowtide.sources.datasets import read_table
from rowtide.storage.lake import Lake


def _silver_sql(entity: Entity, latest_rows: str) -> str:
    columns = ", ".join([entity.key, *entity.values])
    return (
        f"SELECT {columns}, last_operation, _cdc_ts_ms, _ingested_at FROM {latest_rows}"
    )


def _upsert_only_sql(entity: Entity) -> str:
    log_table, key = LOG_TABLES[entity], entity.key

    def build_upsert_sql(target: str, cutoff_filter: str) -> str:
        incremental_predicate = f"{cutoff_filter} AND _ingested_at > (SELECT max(_ingested_at) FROM {target})"
        latest_rows = current_rows_sql(log_table, key, incremental_predicate)
        return f"FROM {latest_rows} UNION ALL FROM {target} ANTI JOIN {latest_rows} w USING ({key})"

    return f"""
        WITH run_1 AS {current_rows_sql(log_table, key, f"_ingested_at < {timestamp_literal_sql(WEEK_2)}")},
        run_2 AS ({build_upsert_sql("run_1", f"_ingested_at < {timestamp_literal_sql(WEEK_4)}")}),
        run_3 AS ({build_upsert_sql("run_2", "true")})
        {_silver_sql(entity, "run_3")}"""


def orders_silver(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build and store the current state of every order from the full change log.

    Each order takes the values of its latest event, and is excluded if that event is a delete.
    """
    return materialize_silver(Lake.scratch(spark), sf_dir, ORDERS)


def orders_silver_incremental(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return current orders after three incremental merges of rows past the stored cursor.

    A scheduled run processes only new changes, while still applying deletes and ignoring stale,
    late-arriving events.
    """
    return _merge_in_three_runs(spark, sf_dir, ORDERS)


ORDERS_SILVER_SQL = _silver_sql(ORDERS, CURRENT_ORDERS)


def customers_silver(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build and store the current state of every customer from the full change log.

    Each customer takes the values of their latest event, and is excluded if that event is a delete.
    """
    return materialize_silver(Lake.scratch(spark), sf_dir, CUSTOMERS)


def customers_silver_incremental(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return current customers after three incremental merges of rows past the stored cursor."""
    return _merge_in_three_runs(spark, sf_dir, CUSTOMERS)


CUSTOMERS_SILVER_SQL = _silver_sql(CUSTOMERS, CURRENT_CUSTOMERS)


def orders_silver_incremental_compat(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return orders after three upsert-only runs (no deletes, last write wins).

    Intended for migrations that must first match a legacy table maintained this way.
    """
    return _upsert_in_three_runs(spark, sf_dir, ORDERS)


UPSERT_ONLY_ORDERS_SQL = _upsert_only_sql(ORDERS)


def customers_silver_incremental_compat(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return customers after three upsert-only runs (no deletes, last write wins)."""
    return _upsert_in_three_runs(spark, sf_dir, CUSTOMERS)


UPSERT_ONLY_CUSTOMERS_SQL = _upsert_only_sql(CUSTOMERS)


def silver_compat_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return orders that upsert-only runs get wrong: `ghost` (not deleted), `missing` or `stale`.

    Run this before switching to the full CDC merge to see which metrics will change.
    """
    upserted_df = _upsert_in_three_runs(spark, sf_dir, ORDERS)
    return find_merge_drift(upserted_df, true=current(spark, sf_dir, ORDERS))


MERGE_DRIFT_SQL = f"""
    SELECT coalesce(s.order_id, t.order_id) AS order_id,
        CASE WHEN t.order_id IS NULL THEN 'ghost' WHEN s.order_id IS NULL THEN 'missing'
            ELSE 'stale' END AS drift,
        s.amount AS stored_amount, t.amount AS true_amount
    FROM ({UPSERT_ONLY_ORDERS_SQL}) s FULL JOIN {CURRENT_ORDERS} t ON s.order_id = t.order_id
    WHERE (s.order_id, s.customer_id, s.amount, s.order_date)
        IS DISTINCT FROM (t.order_id, t.customer_id, t.amount, t.order_date)"""


def incremental_filter(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return bronze rows past the high watermark of a silver table built from weeks 1 to 3.

    These rows are the backlog for the next merge.
    """
    log_df = read_table(spark, sf_dir, "order_log")
    return get_pending_rows(
        log_df,
        target=get_current_rows(log_df.filter(col("_ingested_at") < WEEK_4), ORDERS),
    )


PENDING_ROWS_SQL = f"""
    WITH target AS {current_rows_sql("order_log", "order_id", f"_ingested_at < {timestamp_literal_sql(WEEK_4)}")}
    FROM (SELECT *, (SELECT max(_ingested_at) FROM target) AS high_watermark FROM order_log)
    WHERE high_watermark IS NULL OR _ingested_at > high_watermark"""


def silver_delete_expiry(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Purge tombstones ingested before week 4; return silver state, including remaining ones."""
    log_df = read_table(spark, sf_dir, "order_log")
    silver = SilverTable(Lake.scratch(spark), ORDERS).rebuild(log_df)
    state_df = silver.forget_deletes(ingested_before=WEEK_4).state.read()
    return state_df.select("order_id", "_cdc_op", "_cdc_ts_ms", "_ingested_at")


LATEST_EVENTS_SQL = f"""
    SELECT order_id, _cdc_op, _cdc_ts_ms, _ingested_at FROM order_log
    QUALIFY row_number() OVER (
        PARTITION BY order_id ORDER BY _cdc_ts_ms DESC NULLS LAST, _seq DESC) = 1
        AND (_cdc_op <> 'd' OR _ingested_at >= {timestamp_literal_sql(WEEK_4)})"""


def _merge_in_three_runs(spark: SparkSession, sf_dir: str, entity: Entity) -> DataFrame:
    silver = SilverTable(Lake.scratch(spark), entity)
    for bronze_df in as_seen_by_three_runs(
        read_table(spark, sf_dir, LOG_TABLES[entity])
    ):
        silver.catch_up(bronze_df, cursor_column="_ingested_at")
    return silver.current()


def _upsert_in_three_runs(
    spark: SparkSession, sf_dir: str, entity: Entity
) -> DataFrame:
    silver = UpsertOnlySilverTable(Lake.scratch(spark), entity)
    for bronze_df in as_seen_by_three_runs(
        read_table(spark, sf_dir, LOG_TABLES[entity])
    ):
        silver.catch_up(bronze_df)
    return silver.current()
