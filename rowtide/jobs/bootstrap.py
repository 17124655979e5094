"""Initialize and refresh copies of source tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from rowtide.operators.combine import upsert
from rowtide.storage.tables import Table


def seed_if_empty(
    table: Table, schema: StructType, seed_data: DataFrame | Sequence[tuple]
) -> int:
    """Create `table` if it does not exist, and load `seed_data` only if the table is empty.

    Returns:
        The number of rows inserted.
    """
    if not table.create(schema).read().isEmpty():
        return 0
    seed_df = (
        seed_data
        if isinstance(seed_data, DataFrame)
        else table.spark.createDataFrame(seed_data, schema)
    )
    return table.append(seed_df.to(schema)).read().count()


def merge_extract(table: Table, extract_df: DataFrame, keys: Sequence[str]) -> Table:
    """Upsert a newer extract into `table`, recording each row's outcome in `merge_action`.

    A full extract touches nearly every row, so the table is rewritten with a single join. For small
    updates to a large table, use a `KeyedTable`.
    """
    return table.replace(upsert(table.read(), extract_df, keys))
