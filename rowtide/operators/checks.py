"""Declarative data-quality checks. Each can list its violations or be summarized in a report."""

import tomllib
from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    inline,
    lit,
    struct,
    when,
)

from rowtide.operators.combine import union_all
from rowtide.operators.skew import lookup_join

Tables = Mapping[str, DataFrame]


@dataclass(frozen=True)
class Check(ABC):
    """An expectation about one column of one table."""

    table: str
    column: str

    def tables_read(self) -> set[str]:
        return {self.table}

    @abstractmethod
    def violations(self, tables: Tables) -> DataFrame:
        """Return one row per violation. The check passes if the result is empty."""

    def failures(self, tables: Tables) -> DataFrame:
        """Return a single row with the number of violations."""
        return self.violations(tables).agg(count("*").alias("failures"))


@dataclass(frozen=True)
class RowCheck(Check):
    """A row-level check. Rows are tested independently, so a table's row checks share one scan."""

    @abstractmethod
    def is_broken(self) -> Column:
        """Return a predicate that is true for rows that violate the check."""

    @abstractmethod
    def failure_count(self) -> Column:
        """Return an aggregate expression that counts the violations."""


@dataclass(frozen=True)
class RowRule(RowCheck):
    """Fails for each row where the SQL condition `rule` is false. A null result passes."""

    rule: str
    name: str = "expression_is_true"

    def is_broken(self) -> Column:
        return ~expr(self.rule)

    def violations(self, tables: Tables) -> DataFrame:
        return tables[self.table].filter(self.is_broken())

    def failure_count(self) -> Column:
        return count_if(self.is_broken())


def not_null(table: str, column: str, name: str = "not_null") -> RowRule:
    """Build a check that fails for each row where `column` is null."""
    return RowRule(table, column, f"`{column}` IS NOT NULL", name)


@dataclass(frozen=True)
class Unique(Check):
    """Fails for each non-null value that occurs more than once."""

    name: str = "unique"

    def violations(self, tables: Tables) -> DataFrame:
        return _count_by_value(tables[self.table], self.column).filter(
            col("n_records") > 1
        )


@dataclass(frozen=True)
class AcceptedValues(RowCheck):
    """Fails for each distinct non-null value that is not in `values`."""

    values: Sequence[str]
    name: str = "accepted_values"

    def is_broken(self) -> Column:
        return ~col(self.column).isin(*self.values)

    def violations(self, tables: Tables) -> DataFrame:
        return _count_by_value(tables[self.table].filter(self.is_broken()), self.column)

    def failure_count(self) -> Column:
        return count_distinct(when(self.is_broken(), col(self.column)))


@dataclass(frozen=True)
class Relationship(Check):
    """Fails for each row whose non-null foreign key has no match in `parent_column` of `parent`."""

    parent: str
    parent_column: str
    name: str = "relationships"

    def tables_read(self) -> set[str]:
        return {self.table, self.parent}

    def violations(self, tables: Tables) -> DataFrame:
        children = tables[self.table].dropna(subset=self.column)
        orphans = lookup_join(
            children, self._parents(tables), [self.column], "left_anti"
        )
        return orphans.select(*children.columns)

    def failures(self, tables: Tables) -> DataFrame:
        # Pre-aggregate to one row per join key so that hot keys can't skew the join.
        counts = _count_by_value(tables[self.table], self.column)
        orphans = counts.join(self._parents(tables), self.column, "left_anti")
        return orphans.agg(coalesce(F.sum("n_records"), lit(0)).alias("failures"))

    def _parents(self, tables: Tables) -> DataFrame:
        return (
            tables[self.parent]
            .select(col(self.parent_column).alias(self.column))
            .distinct()
        )


_KINDS = {
    "unique": Unique,
    "not_null": not_null,
    "accepted_values": AcceptedValues,
    "relationships": Relationship,
    "expression_is_true": RowRule,
}


def load_checks(path: Path | str) -> dict[str, list[Check]]:
    """Load each layer's checks from a TOML file. See `plans/silver_checks.toml` for the format."""

    def parse_check(table: str, config: dict) -> Check:
        try:
            factory = _KINDS[config["kind"]]
            return factory(
                table, **{name: config[name] for name in config.keys() - {"kind"}}
            )
        except (KeyError, TypeError) as error:
            raise ValueError(
                f"{path}: {table} has an invalid check {config}"
            ) from error

    layers = tomllib.loads(Path(path).read_text(encoding="utf-8"))
    return {
        layer: [
            parse_check(table, config)
            for table, checks in tables.items()
            for config in checks
        ]
        for layer, tables in layers.items()
    }


def check_report(tables: Tables, checks: Sequence[Check]) -> DataFrame:
    """Return one row per check with its number of `failures` and whether it `passed`.

    A failing check doesn't stop the others.
    """
    result_dfs = []
    row_checks_by_table = defaultdict(list)
    for check in checks:
        if isinstance(check, RowCheck):
            row_checks_by_table[check.table].append(check)
        else:
            result = _build_result_struct(check, col("failures"))
            result_dfs.append(
                check.failures(tables).select(array(result).alias("results"))
            )
    for table, row_checks in row_checks_by_table.items():
        results = [
            _build_result_struct(check, check.failure_count()) for check in row_checks
        ]
        result_dfs.append(tables[table].agg(array(*results).alias("results")))
    return (
        union_all(result_dfs)
        .select(inline("results"))
        .withColumn("passed", col("failures") == 0)
    )


def _build_result_struct(check: Check, failures: Column) -> Column:
    return struct(
        lit(check.table).alias("table_name"),
        lit(check.column).alias("column_name"),
        lit(check.name).alias("check_name"),
        failures.alias("failures"),
    )


def _count_by_value(df: DataFrame, column: str) -> DataFrame:
    non_null_df = df.filter(col(column).isNotNull())
    return non_null_df.groupBy(column).agg(count("*").alias("n_records"))
