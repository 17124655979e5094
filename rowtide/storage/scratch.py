"""Scratch storage for intermediate results that must survive executor loss."""

import atexit
import shutil
import tempfile
from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from rowtide.session import is_local_mode
from rowtide.storage.folders import Folder


def create_scratch_folder(spark: SparkSession) -> Folder:
    """Return a new, unique folder under the scratch root (see `get_scratch_root`)."""
    return get_scratch_root(spark).fresh_child()


def get_scratch_root(spark: SparkSession) -> Folder:
    """A folder that all executors share, below the one named by `spark.checkpoint.dir`.

    Only a single-machine session without that setting falls back on a temporary folder, which
    lasts as long as the process.
    """
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if not is_local_mode(spark):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = _get_process_temp_dir()
    return Folder(spark, root) / "rowtide"


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to the scratch space and read them back.

    This truncates the lineage in a way that survives executor loss, and gives Spark accurate size
    statistics for choosing the next join strategy.
    """
    path = create_scratch_folder(rows.sparkSession).path
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@cache
def _get_process_temp_dir() -> str:
    temp_dir = tempfile.mkdtemp(prefix="rowtide-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return Path(temp_dir).absolute().as_uri()
