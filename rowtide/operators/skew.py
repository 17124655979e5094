"""Hot key detection and salting for skewed joins and writes."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    isnull,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType, StringType, StructField

from rowtide.operators.sizes import can_broadcast
from rowtide.session import get_shuffle_partitions
from rowtide.storage.scratch import materialize

ROWS_PER_SALT_CONF = "spark.rowtide.skew.pieceRows"
_DEFAULT_ROWS_PER_SALT = 10_000
_SAMPLES_PER_SALT = 16


@dataclass(frozen=True)
class HotKeys:
    """Skewed keys whose rows should be spread across several tasks. Falsy if there are none.

    Hot keys are estimated from a sample. This affects only partitioning, never query results.

    Attributes:
        keys: The key columns, with the types used for hashing.
        pieces: The number of salt buckets for each hot key, by key hash.
        values: The hot key values for each integer or string key column.
        row_count: The estimated total row count of all hot keys.
    """

    keys: Sequence[StructField]
    pieces: dict[int, int]
    values: dict[str, list]
    row_count: int

    @classmethod
    def find(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        pieces_per_task: int = 64,
        piece_rows: int = 0,
    ) -> Self:
        """Detect hot keys in one scan of the key columns, shuffling only a small sample.

        A key is hot if it fills at least two salt buckets and half of an average shuffle partition.

        Args:
            pieces_per_task: Target salt buckets per task. Higher values balance tasks better.
            piece_rows: Minimum rows per salt bucket, used if greater than the session setting.
        """
        key_fields = [df.schema[key] for key in keys]
        num_partitions = get_shuffle_partitions(df.sparkSession)
        configured_rows = df.sparkSession.conf.get(
            ROWS_PER_SALT_CONF, str(_DEFAULT_ROWS_PER_SALT)
        )
        piece_rows = max(piece_rows, int(configured_rows))
        fraction = min(_SAMPLES_PER_SALT / piece_rows, 1.0)
        sample = df.select(struct(*keys).alias("_key")).sample(fraction, seed=0)
        # The rollup adds the grand total under a null key. At most 2 * num_partitions keys can
        # each fill half an average partition, so the top counts include every hot key.
        counts = sample.rollup("_key").agg((count("*") / fraction).alias("_rows"))
        pushdown_cols = [
            key.name
            for key in key_fields
            if isinstance(key.dataType, IntegralType | StringType)
        ]
        top_counts = (
            counts.select("_key.*", "_rows", isnull("_key").alias("_is_total"))
            .select(
                *pushdown_cols, "_rows", "_is_total", _hash(key_fields).alias("_hash")
            )
            .orderBy(desc("_rows"))
            .take(2 * num_partitions + 1)
        )
        avg_partition_rows = (
            top_counts[0]["_rows"] / num_partitions if top_counts else 0
        )
        threshold = max(2 * piece_rows, avg_partition_rows / 2)
        hot_keys = [
            row
            for row in top_counts
            if row["_rows"] >= threshold and not row["_is_total"]
        ]
        rows_per_salt = max(piece_rows, avg_partition_rows / pieces_per_task)
        return cls(
            key_fields,
            pieces={
                row["_hash"]: int(row["_rows"] / rows_per_salt) for row in hot_keys
            },
            values={name: [row[name] for row in hot_keys] for name in pushdown_cols},
            row_count=round(sum(row["_rows"] for row in hot_keys)),
        )

    def __bool__(self) -> bool:
        return bool(self.pieces)

    def is_hot(self) -> Column:
        return _hash(self.keys).isin(list(self.pieces))

    def rows_of(self, df: DataFrame) -> DataFrame:
        """Filter to rows with a hot key. The predicates on key values enable file skipping."""
        for name, values in self.values.items():
            df = df.filter(col(name).isin(values) | isnull(name))
        return df.filter(self.is_hot())

    def piece_count(self) -> Column:
        """Return the number of salt buckets for each row's key, or 1 if the key is not hot."""
        salt_counts = map_from_arrays(
            lit(list(self.pieces)), lit(list(self.pieces.values()))
        )
        return when(self.is_hot(), salt_counts[_hash(self.keys)]).otherwise(1)

    def with_salt(self, df: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
        """Add `_salt`, each row's salt bucket.

        The salt is a deterministic hash of `columns` (by default, all hashable columns), so a
        retried task sends each row to the same partition.
        """
        hash_cols = columns or [
            name for name, dtype in df.dtypes if "map<" not in dtype
        ]
        return df.withColumn("_salt", pmod(F.hash(*hash_cols), self.piece_count()))


def lookup_join(
    df: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    skewed_like: DataFrame | None = None,
    salt_by: Sequence[str] = (),
) -> DataFrame:
    """Join a potentially skewed `df` to a `dimension` that has few rows per join key.

    A dimension below the broadcast threshold is left for Spark to broadcast. Otherwise, rows with a
    hot key (including null) are salted, and only those keys' dimension rows are replicated once per
    salt. Identical rows get the same salt, so aggregate duplicates first.

    Args:
        how: One of inner, left, left_semi and left_anti.
        skewed_like: The stored DataFrame upstream of the shuffle that produces `df`. Hot keys are
            detected on its key columns to avoid running that shuffle twice.
        salt_by: Columns that distinguish rows with the same key. If omitted, the salt depends on
            all columns, which prevents column pruning.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would repeat unmatched dimension rows")
    if can_broadcast(dimension) or not (
        hot_keys := HotKeys.find(skewed_like or df, keys)
    ):
        return df.join(dimension, list(keys), how)
    salts = explode(sequence(lit(0), hot_keys.piece_count() - 1))
    replicated_dim = dimension.withColumn("_salt", salts)
    return (
        hot_keys.with_salt(df, salt_by)
        .join(replicated_dim, [*keys, "_salt"], how)
        .drop("_salt")
    )


def semi_join(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str], salt_by: Sequence[str] = ()
) -> DataFrame:
    """Return the rows of `df` whose keys appear in `keys_df`.

    The distinct keys are materialized first so that Spark knows their actual size and can avoid
    shuffling `df` when they are small enough to broadcast.
    """
    distinct_keys = materialize(keys_df.select(*keys).distinct())
    return lookup_join(df, distinct_keys, keys, "left_semi", salt_by=salt_by).select(
        *df.columns
    )


def repartition_with_salt(
    df: DataFrame, keys: Sequence[str], piece_rows: int = 0
) -> DataFrame:
    """Repartition by `keys`, splitting hot keys into salt buckets of at least `piece_rows` rows."""
    if not keys:
        return df
    if not (
        hot_keys := HotKeys.find(df, keys, pieces_per_task=4, piece_rows=piece_rows)
    ):
        return df.hint("rebalance", *keys)
    return hot_keys.with_salt(df).hint("rebalance", *keys, "_salt").drop("_salt")


def _hash(keys: Sequence[StructField]) -> Column:
    return xxhash64(*(col(key.name).try_cast(key.dataType) for key in keys))
