"""Helpers for building inputs and comparing results."""

from collections import Counter
from datetime import timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa

from rowtide.sources.datasets import SCHEMAS
from tests.made_up import ARROW_SCHEMAS, START


def table(spark, table_name, rows):
    """Build a DataFrame from dicts using an input table's schema. Missing values are null."""
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, pa.schema(ARROW_SCHEMAS[table_name]))
    )


def numbers(spark, column_names, rows):
    """Build a DataFrame from integer tuples and space-separated `column_names`."""
    schema = pa.schema(dict.fromkeys(column_names.split(), pa.int64()))
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def event(op, ts_ms, batch=0, seq=None, **values):
    """Build a bronze CDC row. Batches are an hour apart; the default `seq` increases with `batch`."""
    if values.get("amount") is not None:
        values["amount"] = Decimal(values["amount"])
    return values | {
        "_cdc_op": op,
        "_cdc_ts_ms": ts_ms,
        "_ingested_at": START + timedelta(hours=batch),
        "_seq": 1_000 * batch + (ts_ms or 0) if seq is None else seq,
        "_batch_id": batch,
    }


def make_messages_df(spark, values, first_offset=0):
    """Build a single-partition topic DataFrame from strings, bytes and tombstones (None)."""
    rows = [
        {
            "msg_offset": offset,
            "msg_partition": 0,
            "topic": "made-up",
            "msg_time": START,
            "msg_value": value.encode() if isinstance(value, str) else value,
        }
        for offset, value in enumerate(values, first_offset)
    ]
    return table(spark, "order_messages", rows)


def collect_dicts(df):
    """Collect a DataFrame's rows as dicts, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def collect_multiset(df, *columns):
    """Collect a DataFrame's rows as a multiset of tuples, optionally selecting only `columns`."""
    selected_df = df.select(*columns) if columns else df
    return Counter(tuple(row.values()) for row in collect_dicts(selected_df))


def get_data_file_mtimes(directory):
    """Return the modification time of each Parquet file under `directory`, keyed by path."""
    return {
        path: path.stat().st_mtime_ns for path in Path(directory).rglob("*.parquet")
    }


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def connect_duckdb(data_dir):
    """Open a DuckDB connection with a view for each table in `data_dir`."""
    connection = duckdb.connect(config={"threads": 2})
    for table_name in SCHEMAS:
        connection.sql(
            f"CREATE VIEW {table_name} AS FROM '{data_dir}/{table_name}.parquet'"
        )
    return connection


def assert_matches_sql(result_df, sql, data_dir, ignored_columns=()):
    """Assert that `result_df`, without `ignored_columns`, has the same schema and rows as `sql`."""
    assert set(ignored_columns) <= set(result_df.columns)
    connection = connect_duckdb(data_dir)
    connection.register("actual", result_df.drop(*ignored_columns).toArrow())
    connection.sql(f"CREATE TABLE expected AS {sql}")

    def get_schema(table_name):
        return [row[:2] for row in connection.sql(f"DESCRIBE {table_name}").fetchall()]

    def get_rows_only_in(left, right):
        rows = connection.sql(
            f"FROM {left} EXCEPT ALL FROM {right} ORDER BY ALL LIMIT 5"
        )
        return pa.table(rows).to_pylist()

    assert get_schema("actual") == get_schema("expected")
    extra = get_rows_only_in("actual", "expected")
    missing = get_rows_only_in("expected", "actual")
    assert not extra and not missing, f"surplus rows {extra}, missing rows {missing}"
