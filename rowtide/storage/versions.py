"""Atomic commits: each write goes to a staging folder that is then renamed to `_version=N`.

A job that fails midway therefore leaves the previous version readable, and a query can read the
table it overwrites. Like a streaming checkpoint, this requires a file system with atomic renames
and a single writer per table.
"""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, replace
from typing import Any, Self

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from rowtide.storage.folders import Folder

VERSION_COL = "_version"
_METADATA_FILE = "_table.json"

CommitMetadata = Mapping[str, Any]


class TableNotFound(LookupError):
    """Raised when reading a table that has no committed version."""


@dataclass(frozen=True)
class Version:
    """Metadata describing a table's state after one commit.

    Attributes:
        number: Version number, which identifies the folder added by the commit.
        folders: Version numbers of the folders that hold the table's rows, in ascending order.
        schema: Table schema. Columns missing from a file are read as null.
        layout: Partitioning or bucketing spec of the files.
        marks: Commit metadata that tracks the writer's progress, such as cursors. It is stored
            atomically with the rows.
    """

    number: int
    folders: list[int]
    schema: StructType
    layout: dict[str, Any]
    marks: dict[str, Any]

    def extended(self, marks: CommitMetadata | None) -> Self:
        """Return the next version, with its folder appended and `marks` merged in."""
        next_number = self.number + 1
        merged_marks = self.marks | dict(marks or {})
        return replace(
            self,
            number=next_number,
            folders=[*self.folders, next_number],
            marks=merged_marks,
        )


class VersionedFolder:
    """Base class for all table types. Resolves the latest version and commits new ones."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)

    def exists(self) -> bool:
        return bool(self._numbers())

    def latest(self) -> Version:
        version_numbers = self._numbers()
        if not version_numbers:
            raise TableNotFound(f"there is no table at {self.folder.path}")
        metadata = self._folder_of(version_numbers[-1]).read_json(_METADATA_FILE)
        return Version(**metadata | {"schema": StructType.fromJson(metadata["schema"])})

    def next_number(self) -> int:
        return max(self._numbers(), default=-1) + 1

    def marks(self) -> dict[str, Any]:
        """Return the latest commit metadata, or an empty dict if the table doesn't exist."""
        return self.latest().marks if self.exists() else {}

    def superseded_folders(self) -> list[str]:
        """List the folders that new readers no longer need, for use in storage lifecycle rules."""
        latest = self.latest()
        older_versions = {
            number for number in self._numbers() if number < latest.number
        }
        return [
            self._folder_of(number).path
            for number in sorted(older_versions - set(latest.folders))
        ]

    @contextmanager
    def _writing(self, version: Version) -> Iterator[str]:
        """Yield a staging path, and commit it as `version` only if the block succeeds."""
        staging = (self.folder / "_staging").fresh_child()
        yield staging.path
        staging.write_json(
            _METADATA_FILE, vars(version) | {"schema": version.schema.jsonValue()}
        )
        staging.move_to(self._folder_of(version.number))

    def _numbers(self) -> list[int]:
        prefix = f"{VERSION_COL}="
        names = self.folder.names()
        return sorted(
            int(name.removeprefix(prefix)) for name in names if name.startswith(prefix)
        )

    def _folder_of(self, version_number: int) -> Folder:
        return self.folder / f"{VERSION_COL}={version_number}"
