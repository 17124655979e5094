"""Union, diff and upsert operations on DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, create_map, explode, lit, struct, when


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(
    label_column: str, dfs: Mapping[str | int, DataFrame]
) -> DataFrame:
    """Union DataFrames, prepending a `label_column` that holds each one's key in `dfs`."""
    return union_all(
        df.select(lit(key).alias(label_column), "*") for key, df in dfs.items()
    )


def join_before_after(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Full outer join two tables on `keys`, nesting `columns` in `before` and `after` structs.

    Both tables must be unique on `keys`. A struct is null if the key is missing from that side.
    """
    before = old_df.select(*keys, struct(*columns).alias("before"))
    after = new_df.select(*keys, struct(*columns).alias("after"))
    return before.join(after, list(keys), "full_outer")


def filter_changed(diff_df: DataFrame) -> DataFrame:
    """Keep the rows where `before` and `after` differ, using null-safe comparison."""
    return diff_df.filter(~col("before").eqNullSafe(col("after")))


def to_signed_rows(diff_df: DataFrame) -> DataFrame:
    """Expand each non-null `before` into a row with `sign` -1, and each `after` with `sign` 1."""
    sides = explode(create_map(lit(-1), "before", lit(1), "after")).alias("sign", "row")
    return diff_df.select(sides).dropna(subset="row").select("row.*", "sign")


def label_by_presence(only_before: str, only_after: str, both: str) -> Column:
    """Label each row according to which of `before` and `after` are non-null."""
    return (
        when(col("after").isNull(), only_before)
        .when(col("before").isNull(), only_after)
        .otherwise(both)
    )


def flatten_struct(
    struct_column: str, prefix: str, fields: Sequence[str]
) -> list[Column]:
    """Return the given fields of a struct as columns named `<prefix><field>`."""
    return [col(struct_column)[name].alias(prefix + name) for name in fields]


def upsert(target: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Update matched rows and insert new keys, without deleting any rows.

    The result has the columns of `updates` plus `merge_action`: updated, inserted or kept.
    """
    value_columns = [name for name in updates.columns if name not in keys]
    merged_row = coalesce("after", "before")
    return join_before_after(target, updates, keys, value_columns).select(
        *keys,
        *(merged_row[name].alias(name) for name in value_columns),
        label_by_presence("kept", "inserted", "updated").alias("merge_action"),
    )
