"""Tables with one row per key that support upserts without shuffling the stored data.

Each version is a full snapshot in plain Parquet, bucketed by key. An upsert shuffles only the
changes, and each task rewrites its bucket as the union of the unchanged stored rows and the changed
rows.
"""

import dataclasses
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, first, lit, struct
from pyspark.sql.types import StructType

from rowtide.operators.latest import get_latest_per_key
from rowtide.operators.schemas import SchemaChanges, align_to_schema, diff_schemas
from rowtide.operators.sizes import estimate_size_bytes
from rowtide.session import get_shuffle_partitions, enable_timestamp_statistics
from rowtide.storage.folders import Folder
from rowtide.storage.versions import (
    VERSION_COL,
    CommitMetadata,
    Version,
    VersionedFolder,
)

REMOVED_COL = "_removed"
PREVIOUS_COL = "_previous"

_ROWS, _CHANGES = "rows", "changes"
_MIN_BUCKET_BYTES = 2**24
_MAX_HASH_JOIN_BYTES = 2**24


class KeyedTable(VersionedFolder):
    """A table with primary key `keys`, bucketed by the first key column.

    Args:
        buckets: Number of buckets. By default it scales with the table size, from one per core up
            to the session's shuffle partition count, and increases whenever the table doubles.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        buckets: int | None = None,
    ):
        # The catalog would resolve a relative path against its warehouse directory.
        super().__init__(spark, Folder(spark, path).absolute().path)
        self.keys = list(keys)
        self.buckets = buckets

    def read(self) -> DataFrame:
        """Return the current snapshot. Later writes don't affect the returned DataFrame."""
        latest = self.latest()
        return self.spark.read.schema(latest.schema).parquet(self._rows_of(latest))

    def changes_since(self, version_number: int | None) -> DataFrame | None:
        """Return the latest change per key after `version_number`.

        `_previous` holds the row as it was before the key's first change in that range. Returns
        None if the table has since been replaced or an intermediate version has expired.
        """
        latest = self.latest()
        if version_number is None:
            return None
        folders = [
            self._folder_of(n) / _CHANGES
            for n in range(version_number + 1, latest.number + 1)
        ]
        if not all(folder.exists() for folder in folders):
            return None
        changes_df = self._read_changes(latest, *(folder.path for folder in folders))
        if len(folders) > 1:
            first_previous = first(PREVIOUS_COL).over(
                Window.partitionBy(*self.keys).orderBy(VERSION_COL)
            )
            changes_df = get_latest_per_key(
                changes_df.withColumn(PREVIOUS_COL, first_previous),
                self.keys,
                [VERSION_COL],
            )
        return changes_df.drop(VERSION_COL)

    def replace(self, rows: DataFrame, *, marks: CommitMetadata | None = None) -> Self:
        """Overwrite the table with `rows`, which must not contain duplicate keys."""
        with self._replacing(rows, marks or {}):
            return self

    def upsert(
        self,
        changes_df: DataFrame,
        *,
        marks: CommitMetadata | None = None,
        only_if: Column | str = "true",
    ) -> Self:
        """Insert or update one row per key, creating the table if it doesn't exist.

        Args:
            changes_df: The table's columns, plus an optional `_removed` flag that deletes the key.
            only_if: Condition a change must satisfy to be applied. It can reference the stored row
                as `_previous`.
        """
        if REMOVED_COL not in changes_df.columns:
            changes_df = changes_df.withColumn(REMOVED_COL, lit(False))
        if not self.exists():
            return self.replace(_drop_removed_rows(changes_df), marks=marks)
        latest = self.latest()
        if schema_diff := diff_schemas(
            latest.schema, changes_df.drop(REMOVED_COL).schema
        ):
            raise ValueError(f"the changes don't fit {self.folder.path}: {schema_diff}")

        # The data folder and bucket count are filled in once the applied changes are known.
        layout = dict(latest.layout)
        version = dataclasses.replace(latest.extended(marks), folders=[], layout=layout)
        with self._writing(version) as path, self._bucketed(latest) as target_df:
            previous_df = target_df.select(*self.keys, struct("*").alias(PREVIOUS_COL))
            joined_df = self._dealt_out(changes_df, latest).join(
                previous_df, self.keys, "left"
            )
            applied_df = joined_df.filter(only_if).withColumn(
                VERSION_COL, lit(version.number).cast("long")
            )
            applied_df.write.parquet(f"{path}/{_CHANGES}")
            applied_df = self._read_changes(latest, f"{path}/{_CHANGES}")
            if applied_df.isEmpty():
                version.folders.extend(latest.folders)
            else:
                version.folders.append(version.number)
                layout["buckets"] = self._write_merged(
                    target_df, applied_df, latest, path
                )
        return self

    def prune(self, keep: Column) -> Self:
        """Delete rows that don't satisfy `keep`, without recording them in the change feed."""
        with self._replacing(self.read().filter(keep), self.marks()) as path:
            (Folder(self.spark, path) / _CHANGES).create()
        return self

    def sync_columns(self, schema: StructType) -> SchemaChanges:
        """Add, drop and cast stored columns to match `schema`, and return the schema changes."""
        latest = self.latest()
        schema_diff = diff_schemas(latest.schema, schema)
        if schema_diff:
            self.replace(align_to_schema(self.read(), schema), marks=latest.marks)
        return schema_diff

    @contextmanager
    def _replacing(self, rows: DataFrame, marks: CommitMetadata) -> Iterator[str]:
        version_number = self.next_number()
        buckets = self._buckets_for(estimate_size_bytes(rows))
        version = Version(
            version_number,
            [version_number],
            rows.schema,
            {"buckets": buckets},
            dict(marks),
        )
        with self._writing(version) as path:
            self._write_buckets(rows.repartition(buckets, self.keys[0]), buckets, path)
            yield path

    def _write_merged(
        self, target_df: DataFrame, changes_df: DataFrame, latest: Version, path: str
    ) -> int:
        """Merge the changes into the stored rows, write the result and return the bucket count."""
        changed_keys_df = self._dealt_out(changes_df.select(*self.keys), latest)
        unchanged_df = target_df.join(changed_keys_df, self.keys, "left_anti").select(
            *target_df.columns
        )
        upserts_df = _drop_removed_rows(changes_df).select(*target_df.columns)
        buckets = latest.layout["buckets"]
        desired_buckets = self._buckets_for(
            estimate_size_bytes(self.read()) + estimate_size_bytes(upserts_df)
        )
        if desired_buckets >= 2 * buckets or self.buckets not in (None, buckets):
            merged_df = unchanged_df.union(upserts_df).repartition(
                desired_buckets, self.keys[0]
            )
            buckets = desired_buckets
        else:
            merged_df = unchanged_df.union(
                upserts_df.repartition(buckets, self.keys[0])
            )
        self._write_buckets(merged_df, buckets, path)
        return buckets

    def _dealt_out(self, rows: DataFrame, version: Version) -> DataFrame:
        """Repartition `rows` to match the table's buckets.

        Small inputs get a shuffle hash join hint so that the join doesn't sort the table.
        """
        buckets = version.layout["buckets"]
        repartitioned_df = rows.repartition(buckets, self.keys[0])
        use_hash_join = estimate_size_bytes(rows) <= buckets * _MAX_HASH_JOIN_BYTES
        return (
            repartitioned_df.hint("shuffle_hash") if use_hash_join else repartitioned_df
        )

    def _buckets_for(self, size_bytes: int) -> int:
        max_buckets = int(self.spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
        buckets_by_size = max(
            size_bytes // _MIN_BUCKET_BYTES, self.spark.sparkContext.defaultParallelism
        )
        return self.buckets or min(
            buckets_by_size, get_shuffle_partitions(self.spark), max_buckets
        )

    def _write_buckets(self, rows: DataFrame, buckets: int, path: str) -> None:
        writer = rows.write.bucketBy(buckets, self.keys[0]).sortBy(*self.keys)
        with self._catalog_entry() as table_name, enable_timestamp_statistics(
            rows.sparkSession
        ):
            writer.saveAsTable(table_name, format="parquet", path=f"{path}/{_ROWS}")

    @contextmanager
    def _bucketed(self, version: Version) -> Iterator[DataFrame]:
        """Read a version through a temporary catalog table so that Spark can use its bucketing."""
        with self._catalog_entry() as table_name:
            self.spark.sql(
                f"""CREATE TABLE {table_name} ({version.schema.toNullable().toDDL()}) USING parquet
                CLUSTERED BY (`{self.keys[0]}`) INTO {version.layout["buckets"]} BUCKETS
                LOCATION {{location}}""",
                location=self._rows_of(version),
            )
            yield self.spark.table(table_name)

    @contextmanager
    def _catalog_entry(self) -> Iterator[str]:
        # Spark only supports bucketing for catalog tables. Dropping an external table keeps its files.
        table_name = f"rowtide_{uuid.uuid4().hex}"
        try:
            yield table_name
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {table_name}")

    def _rows_of(self, version: Version) -> str:
        return (self._folder_of(version.folders[0]) / _ROWS).path

    def _read_changes(self, version: Version, *paths: str) -> DataFrame:
        schema = StructType(list(version.schema)).add(REMOVED_COL, "boolean")
        schema.add(PREVIOUS_COL, version.schema).add(VERSION_COL, "long")
        return self.spark.read.schema(schema).parquet(*paths)


def _drop_removed_rows(rows: DataFrame) -> DataFrame:
    return rows.filter(~col(REMOVED_COL).eqNullSafe(True)).drop(REMOVED_COL)
