"""Directory layout of the data lake: `<root>/<layer>/<table>`."""

from collections.abc import Sequence
from typing import Self

from pyspark.sql import SparkSession

from rowtide.storage.folders import Folder
from rowtide.storage.keyed import KeyedTable
from rowtide.storage.scratch import create_scratch_folder
from rowtide.storage.tables import Table
from rowtide.storage.versions import VersionedFolder


class Lake:
    """Resolves tables by layer and name.

    Args:
        root: Root folder, which must be accessible to all executors.
        progress_root: Root folder for streaming checkpoints. Defaults to `<root>/progress`.
    """

    def __init__(
        self, spark: SparkSession, root: str, progress_root: str | None = None
    ):
        self.spark = spark
        self.root = Folder(spark, root)
        self.progress_root = Folder(
            spark, progress_root or f"{self.root.path}/progress"
        )

    @classmethod
    def scratch(cls, spark: SparkSession) -> Self:
        """Create an empty lake in the shared scratch space."""
        return cls(spark, create_scratch_folder(spark).path)

    def table(self, layer: str, name: str) -> Table:
        return Table(self.spark, (self.root / layer / name).path)

    def keyed_table(
        self, layer: str, name: str, keys: Sequence[str], buckets: int | None = None
    ) -> KeyedTable:
        return KeyedTable(self.spark, (self.root / layer / name).path, keys, buckets)

    def progress(self, layer: str, name: str) -> str:
        """Return the checkpoint location of the stream that writes the given table."""
        return (self.progress_root / layer / name).path

    def superseded_folders(self) -> list[str]:
        """List the folders that no table references anymore. The library never deletes them."""
        layers = (self.root / layer for layer in self.root.names())
        table_paths = (
            (layer / name).path for layer in layers for name in layer.names()
        )
        tables = (VersionedFolder(self.spark, path) for path in sorted(table_paths))
        return [
            path
            for table in tables
            if table.exists()
            for path in table.superseded_folders()
        ]
