"""Parallel reads of a live source table, partitioned by key range.

Spark's built-in JDBC partitioning splits the span between the min and max key into equal strides.
Large gaps in the IDs leave most of those partitions empty, so this module splits on quantiles instead.
"""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import pairwise
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, percentile_approx, size
from pyspark.sql.types import StructType

from rowtide.operators.combine import union_all


class RangeSource(Protocol):
    """A table that supports range-partitioned reads on an integer column."""

    def cut_points(self, column: str, ranges: int) -> list[int]:
        """Return up to `ranges - 1` lower bounds that split the table into roughly equal ranges."""

    def read(self, column: str, boundaries: Sequence[int]) -> DataFrame:
        """Read every row exactly once, split into ranges at `boundaries`."""


@dataclass(frozen=True)
class JdbcTable:
    """A read-only table accessed over JDBC.

    Attributes:
        url: JDBC URL. For MySQL, add `useCursorFetch=true`, or each task buffers its whole range in memory.
        schema: Column names and Spark types as a DDL string.
        properties: Connection properties, such as user and password.
    """

    spark: SparkSession
    url: str = field(repr=False)
    table: str
    schema: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)

    def cut_points(self, column: str, ranges: int) -> list[int]:
        # The database serves this query from the column's index and returns one row per range.
        column = _validate_identifier(column)
        table = _validate_identifier(self.table)
        ntile_query = (
            f"SELECT {column}, NTILE({ranges:d}) OVER (ORDER BY {column}) AS tile "
            f"FROM {table} WHERE {column} IS NOT NULL"
        )
        query = f"(SELECT MIN({column}) AS range_start FROM ({ntile_query}) tiles GROUP BY tile) starts"
        range_starts_df = self.spark.read.jdbc(
            self.url, query, properties=dict(self.properties)
        )
        return sorted(int(start) for (start,) in range_starts_df.collect())[1:]

    def read(self, column: str, boundaries: Sequence[int]) -> DataFrame:
        df = self.spark.read.jdbc(
            self.url,
            _validate_identifier(self.table),
            predicates=build_range_predicates(_validate_identifier(column), boundaries),
            properties={
                "fetchsize": "10000",
                **self.properties,
                "customSchema": self.schema,
            },
        )
        return df.to(StructType.fromDDL(self.schema))


@dataclass(frozen=True)
class DataFrameSource:
    """A DataFrame-backed substitute for the database, read with the same range predicates."""

    rows: DataFrame

    def cut_points(self, column: str, ranges: int) -> list[int]:
        quantiles = [index / ranges for index in range(ranges)]
        (range_starts,) = self.rows.agg(
            percentile_approx(column, quantiles, 10 * ranges)
        ).first()
        return (range_starts or [])[1:]

    def read(self, column: str, boundaries: Sequence[int]) -> DataFrame:
        return union_all(
            map(
                self.rows.where,
                build_range_predicates(_validate_identifier(column), boundaries),
            )
        )


def scan_in_ranges(source: RangeSource, split_column: str, ranges: int) -> DataFrame:
    """Read all rows of `source`, adding a `range_no` column with the index of each row's key range."""
    if ranges < 1:
        raise ValueError("ranges must be at least 1")
    boundaries = sorted(set(source.cut_points(split_column, ranges)))
    range_no = _get_range_number(col(split_column), boundaries)
    return source.read(split_column, boundaries).withColumn("range_no", range_no)


def build_range_predicates(column: str, boundaries: Sequence[int]) -> list[str]:
    """Build one predicate per range. The outer ranges are unbounded, so each row matches exactly one."""
    if not boundaries:
        return ["1 = 1"]
    inner_predicates = [
        f"{column} >= {low} AND {column} < {high}" for low, high in pairwise(boundaries)
    ]
    return [
        f"{column} < {boundaries[0]} OR {column} IS NULL",
        *inner_predicates,
        f"{column} >= {boundaries[-1]}",
    ]


def _get_range_number(value: Column, boundaries: Sequence[int]) -> Column:
    range_starts = lit(list(boundaries)).cast("array<bigint>")
    return size(F.filter(range_starts, lambda start: start <= value))


def _validate_identifier(name: str) -> str:
    if not re.fullmatch(r"\w+(\.\w+)*", name):
        raise ValueError(f"not a plain SQL identifier: {name!r}")
    return name
