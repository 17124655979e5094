"""Versioned Parquet tables that support append and overwrite."""

import dataclasses
from collections.abc import Iterable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructField, StructType

from rowtide.operators.schemas import widened
from rowtide.operators.skew import repartition_with_salt
from rowtide.session import enable_timestamp_statistics
from rowtide.storage.versions import CommitMetadata, Version, VersionedFolder


class RowCountMismatch(RuntimeError):
    """Raised when a rewrite produces an unexpected row count. The write is not committed."""


class Table(VersionedFolder):
    """A table containing the rows of the last `replace` and of every subsequent `append`."""

    def create(self, schema: StructType, partition_by: Sequence[str] = ()) -> Self:
        """Create an empty table with the given schema if it doesn't exist."""
        if not self.exists():
            self._record(
                Version(0, [], schema, {"partition_by": list(partition_by)}, marks={})
            )
        return self

    def read(self, after: int | None = None, **metadata_columns: str) -> DataFrame:
        """Return the current snapshot. Later writes don't affect the returned DataFrame.

        Args:
            after: Skip files written up to and including this version, without listing them.
            metadata_columns: Columns to add from Spark's file metadata, such as `path="file_path"`.
        """
        latest = self.latest()
        version_numbers = [
            number for number in latest.folders if after is None or number > after
        ]
        reader = self.spark.read.schema(latest.schema).option(
            "basePath", self.folder.path
        )
        scan_df = reader.parquet(
            *(self._folder_of(n).path for n in version_numbers or [latest.number])
        )
        metadata_exprs = [
            col("_metadata")[field].alias(name)
            for name, field in metadata_columns.items()
        ]
        df = scan_df.select(*latest.schema.names, *metadata_exprs)
        return df if version_numbers else df.limit(0)

    def location(self) -> str:
        """Return the single folder holding exactly the current rows of an overwrite-only table."""
        (number,) = self.latest().folders
        return self._folder_of(number).absolute().path

    def partition_columns(self) -> list[str]:
        return self.latest().layout["partition_by"]

    def replace(
        self,
        rows: DataFrame,
        *,
        marks: CommitMetadata | None = None,
        partition_by: Sequence[str] = (),
        rows_per_file: int = 0,
        expected_rows: int | None = None,
        least_number: int = 0,
    ) -> Self:
        """Overwrite the table with `rows`.

        Args:
            marks: Commit metadata to store atomically with the rows.
            partition_by: Partition columns, which also apply to later appends.
            rows_per_file: Maximum number of rows per file; 0 means no limit.
            expected_rows: Commit only if the written files contain exactly this many rows.
            least_number: Minimum version number, used to continue an existing version history.
        """
        number = max(self.next_number(), least_number)
        layout = {"partition_by": list(partition_by)}
        version = Version(number, [number], rows.schema, layout, dict(marks or {}))
        rows = repartition_with_salt(rows, partition_by, piece_rows=rows_per_file // 2)
        return self._write(rows, version, rows_per_file, expected_rows)

    def replacing(
        self, rows: DataFrame, marks: CommitMetadata
    ) -> AbstractContextManager[None]:
        """Stage `rows` on entering the block, and commit the overwrite only if it succeeds."""
        number = self.next_number()
        layout = {"partition_by": []}
        return self._staged(
            rows, Version(number, [number], rows.schema, layout, dict(marks))
        )

    def replace_after(
        self,
        number: int,
        rows: DataFrame,
        *,
        marks: CommitMetadata | None = None,
        rows_per_file: int = 0,
        expected_rows: int | None = None,
    ) -> Self:
        """Like `replace`, but overwrite only the files written after version `number`."""
        latest = self.latest()
        base_version = dataclasses.replace(
            latest, folders=[n for n in latest.folders if n <= number]
        )
        rows = repartition_with_salt(
            rows, self.partition_columns(), piece_rows=rows_per_file // 2
        )
        return self._write(
            rows, base_version.extended(marks), rows_per_file, expected_rows
        )

    def append(self, rows: DataFrame, *, marks: CommitMetadata | None = None) -> Self:
        """Append `rows` without rewriting existing files. New columns are added to the schema."""
        if not self.exists():
            return self.replace(rows, marks=marks)
        if partition_by := self.partition_columns():
            # Let Spark split skewed partitions by size, rather than scan a micro-batch twice to
            # detect hot keys.
            rows = rows.hint("rebalance", *partition_by)
        return self._write(rows, self.latest().extended(marks))

    def add_columns(self, fields: Iterable[StructField]) -> Self:
        """Add missing columns without rewriting any files. Existing rows read them as null."""
        latest = self.latest()
        schema = widened(latest.schema, fields)
        if schema != latest.schema:
            self._record(
                dataclasses.replace(latest, number=latest.number + 1, schema=schema)
            )
        return self

    def _write(self, rows: DataFrame, version: Version, *limits: int | None) -> Self:
        with self._staged(rows, version, *limits):
            return self

    @contextmanager
    def _staged(
        self,
        rows: DataFrame,
        version: Version,
        rows_per_file: int = 0,
        expected_rows: int | None = None,
    ) -> Iterator[None]:
        version = dataclasses.replace(
            version, schema=widened(version.schema, rows.schema)
        )
        writer = rows.write.partitionBy(*version.layout["partition_by"])
        if rows_per_file:
            writer = writer.option("maxRecordsPerFile", rows_per_file)
        with self._writing(version) as path:
            with enable_timestamp_statistics(rows.sparkSession):
                writer.parquet(path)
            if expected_rows is not None:
                actual_rows = self.spark.read.schema(rows.schema).parquet(path).count()
                if actual_rows != expected_rows:
                    raise RowCountMismatch(
                        f"{path} holds {actual_rows} rows, not {expected_rows}"
                    )
            yield

    def _record(self, version: Version) -> None:
        """Commit a metadata-only version."""
        with self._writing(version):
            pass
