"""Read and write RFC 4180-compatible CSV exports."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

from rowtide.storage.folders import Folder

# Escape quotes by doubling them and preserve surrounding whitespace, so any text round-trips.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, output_dir: str, name: str) -> int:
    """Export `df` to `<output_dir>/<name>` and return the row count.

    Each task writes one file; sort order is preserved across files in filename order. Any previous
    export stays in place until the new one is complete, and is then archived under `_replaced`.
    """
    output_folder = Folder(df.sparkSession, output_dir)
    staging = (output_folder / "_staging").fresh_child()
    target = output_folder / name
    observation = Observation()
    observed_df = df.observe(observation, count("*").alias("rows"))
    observed_df.write.options(**_CSV_OPTIONS, emptyValue="").csv(staging.path)
    if target.exists():
        target.move_to((output_folder / "_replaced" / name).fresh_child())
    staging.move_to(target)
    return observation.get["rows"]


def read_csv(
    spark: SparkSession, output_dir: str, name: str, schema: StructType
) -> DataFrame:
    """Read a CSV export. Nulls and empty strings are both read as null."""
    reader = spark.read.schema(schema).options(
        **_CSV_OPTIONS, multiLine=True, mode="FAILFAST"
    )
    return reader.csv((Folder(spark, output_dir) / name).path)
