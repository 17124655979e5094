"""Directory operations on any file system that Spark supports."""

import json
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from functools import cached_property
from typing import Any, Self

from pyspark.sql import SparkSession


class Folder:
    """A directory accessed through the Hadoop FileSystem API. Only deletes directories it created."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Self:
        return type(self)(self.spark, f"{self.path}/{name}")

    def fresh_child(self) -> Self:
        """Return a unique child path without creating it."""
        return self / uuid.uuid4().hex

    @contextmanager
    def temporary_child(self) -> Iterator[Self]:
        """Create a temporary subdirectory and delete it when the context exits."""
        child = self.fresh_child()
        child.create()
        try:
            yield child
        finally:
            fs, path = child._location
            recursive = True
            fs.delete(path, recursive)

    def absolute(self) -> Self:
        """Return this directory with a fully qualified path, including the file system scheme."""
        fs, path = self._location
        return type(self)(self.spark, fs.makeQualified(path).toString())

    def exists(self) -> bool:
        fs, path = self._location
        return fs.exists(path)

    def is_file(self) -> bool:
        fs, path = self._location
        return fs.exists(path) and fs.getFileStatus(path).isFile()

    def create(self) -> None:
        fs, path = self._location
        fs.mkdirs(path)

    def names(self) -> list[str]:
        """Return the names of the direct children, or an empty list if the directory is missing."""
        fs, path = self._location
        if not fs.exists(path):
            return []
        # Concatenate the paths in the JVM to avoid one Py4J call per entry.
        children = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(
            fs.listStatus(path)
        )
        listing = self._java("scala.Predef").genericWrapArray(children).mkString("\n")
        return [child.rpartition("/")[2] for child in listing.splitlines()]

    def read_json(self, name: str) -> Any:
        fs, path = (self / name)._location
        with closing(fs.open(path)) as stream:
            return json.loads(stream.readAllBytes())

    def write_json(self, name: str, content: Any) -> None:
        fs, path = (self / name)._location
        overwrite = False
        with closing(fs.create(path, overwrite)) as stream:
            stream.write(json.dumps(content).encode())

    def move_to(self, target: Self) -> None:
        """Rename this directory to `target`, which must not already exist."""
        fs, source = self._location
        _, destination = target._location
        if fs.exists(destination):
            raise FileExistsError(
                f"{target.path} already exists; is another writer running?"
            )
        fs.mkdirs(destination.getParent())
        if not fs.rename(source, destination):
            raise OSError(f"could not rename {self.path} to {target.path}")

    @cached_property
    def _location(self) -> tuple[Any, Any]:
        """The Hadoop `FileSystem` and `Path` JVM objects for this directory."""
        path = self._java("org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def _java(self, class_name: str) -> Any:
        return getattr(self.spark._jvm, class_name)
