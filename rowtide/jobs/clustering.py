"""Maintain a clustered copy of a silver table, with non-overlapping key ranges across files."""

import logging
from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    get,
    lit,
    sort_array,
    struct,
    substring_index,
    when,
)

from rowtide.entities import Entity
from rowtide.layers.silver import SilverTable
from rowtide.operators.combine import to_signed_rows
from rowtide.session import get_shuffle_partitions, enable_timestamp_statistics
from rowtide.storage.lake import Lake
from rowtide.storage.scratch import materialize

log = logging.getLogger(__name__)

# Range boundaries are estimated by sampling. Targeting less than the row limit keeps a partition
# from overflowing into a second, tiny file.
_RANGE_FILL_FACTOR = 0.9
_FILE, _GAP = "_file", "gap"


class ClusteredSilver:
    """A copy of a silver table sorted by `columns` across and within files, for data skipping.

    The `files` table is a manifest of the current files with their min and max sort keys. A refresh
    rewrites only the files whose ranges cover the old or new version of a changed row. The primary
    key is appended to the sort order so that rows with equal `columns` can be split across files.
    """

    def __init__(
        self, lake: Lake, entity: Entity, columns: Sequence[str], rows_per_file: int
    ):
        self.spark = lake.spark
        self.key = entity.key
        self.order = list(dict.fromkeys([*columns, entity.key]))
        self.rows_per_file = rows_per_file
        self.silver = SilverTable(lake, entity)
        self.files = lake.table("silver", f"{entity.silver_name}_clustered_files")
        self.folder = lake.root / "silver" / f"{entity.silver_name}_clustered"

    def read(self, **file_columns: str) -> DataFrame:
        """Read the silver rows as of the last refresh. See `Table.read` for `file_columns`."""
        return self._rows_in(self._paths(), **file_columns)

    def refresh(self) -> None:
        """Incrementally apply silver changes to the clustered copy.

        After the initial build, a full rewrite happens only if the clustering columns change or
        silver is rebuilt.
        """
        current_metadata = self.files.marks()
        target_metadata = {"silver": self.silver.version(), "order": self.order}
        if current_metadata == target_metadata:
            return
        changes_df = None
        if current_metadata.get("order") == self.order:
            changes_df = self.silver.changes_since(current_metadata["silver"])
        if changes_df is None:
            manifest_df = self._write(self.silver.current().withColumn(_GAP, lit(0)))
        else:
            manifest_df = self._rewrite_overlapping(
                materialize(to_signed_rows(changes_df))
            )
        self.files.replace(manifest_df, marks=target_metadata)

    def _rewrite_overlapping(self, changes_df: DataFrame) -> DataFrame:
        """Rewrite files affected by the before and after images, and return the new manifest."""
        paths = self._paths()
        affected_files_df = (
            self._with_file(changes_df, len(paths)).select(_FILE).distinct()
        )
        affected_indices = sorted(index for (index,) in affected_files_df.collect())
        if not affected_indices:
            return self.files.read()
        replaced_paths = [paths[index] for index in affected_indices if paths]
        log.info("reclustering %d of %d files", len(replaced_paths), len(paths))
        df = self._rows_in(replaced_paths).join(changes_df, self.key, "left_anti")
        df = df.unionByName(changes_df.filter("sign > 0").drop("sign"))
        # Adjacent rewritten files share a gap ID. New files must not span gaps, or their ranges
        # would overlap those of the unchanged files.
        gap_id_by_file = {
            index: index - rank for rank, index in enumerate(affected_indices)
        }
        gap_id = lit(
            [gap_id_by_file.get(index, 0) for index in range(affected_indices[-1] + 1)]
        )[col(_FILE)]
        new_files_df = self._write(
            self._with_file(df, len(paths)).withColumn(_GAP, gap_id).drop(_FILE)
        )
        return (
            self.files.read()
            .filter(~col("path").isin(replaced_paths))
            .unionByName(new_files_df)
        )

    def _with_file(self, df: DataFrame, file_count: int) -> DataFrame:
        """Add the index of the last file whose min key is <= each row's key, by binary search."""
        min_keys = self.files.read().agg(sort_array(collect_list("least"))).scalar()
        df = df.withColumns({"_starts": min_keys, _FILE: lit(0)})
        for power in reversed(range(file_count.bit_length())):
            candidate_index = col(_FILE) + 2**power
            should_advance = get("_starts", candidate_index) <= self._sort_key()
            df = df.withColumn(
                _FILE, when(should_advance, candidate_index).otherwise(col(_FILE))
            )
        return df.drop("_starts")

    def _write(self, df: DataFrame) -> DataFrame:
        """Write `df` to new files and return each file's path, key range and row count."""
        file_count = ceil(df.count() / (self.rows_per_file * _RANGE_FILL_FACTOR))
        partitioned_df = df.repartitionByRange(
            max(1, min(file_count, get_shuffle_partitions(self.spark))), *self.order
        )
        writer = partitioned_df.sortWithinPartitions(
            _GAP, *self.order
        ).write.partitionBy(_GAP)
        output_path = self.folder.fresh_child().path
        with enable_timestamp_statistics(self.spark):
            writer.option("maxRecordsPerFile", self.rows_per_file).parquet(output_path)
        relative_path = substring_index("_metadata.file_path", "/", -3).alias("path")
        written_df = self.spark.read.schema(df.schema).parquet(output_path)
        return written_df.groupBy(relative_path).agg(
            F.min(self._sort_key()).alias("least"),
            F.max(self._sort_key()).alias("greatest"),
            count("*").alias("row_count"),
        )

    def _paths(self) -> list[str]:
        """Return the current file paths relative to `folder`, ordered by min sort key."""
        return [
            path
            for (path,) in self.files.read().orderBy("least").select("path").collect()
        ]

    def _rows_in(self, paths: Sequence[str], **file_columns: str) -> DataFrame:
        schema = self.silver.current().schema
        full_paths = [(self.folder / path).path for path in paths]
        df = self.spark.read.schema(schema).parquet(*full_paths)
        metadata_columns = [
            col("_metadata")[field].alias(name) for name, field in file_columns.items()
        ]
        return df.select(*schema.names, *metadata_columns)

    def _sort_key(self) -> Column:
        return struct(*self.order)
