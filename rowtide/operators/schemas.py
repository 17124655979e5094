"""Schema comparison, evolution and alignment."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructField, StructType


@dataclass(frozen=True)
class SchemaChanges:
    """Names of the columns that differ between two schemas. Falsy if there are none."""

    added: list[str]
    removed: list[str]
    retyped: list[str]

    def __bool__(self) -> bool:
        return bool(self.added or self.removed or self.retyped)


def diff_schemas(
    old: Iterable[StructField], new: Iterable[StructField]
) -> SchemaChanges:
    """Compare two schemas by column name and type, ignoring column order and nullability."""
    old_types = {field.name: field.dataType.simpleString() for field in old}
    new_types = {field.name: field.dataType.simpleString() for field in new}
    return SchemaChanges(
        added=[name for name in new_types if name not in old_types],
        removed=[name for name in old_types if name not in new_types],
        retyped=[
            name
            for name in new_types
            if name in old_types and old_types[name] != new_types[name]
        ],
    )


def widened(schema: StructType, fields: Iterable[StructField]) -> StructType:
    """Return `schema` with any new `fields` appended. Existing columns must keep their type."""
    fields_by_name = {field.name: field for field in fields}
    changes = diff_schemas(schema, fields_by_name.values())
    if changes.retyped:
        raise ValueError(
            f"stored columns can't change their type in place: {changes.retyped}"
        )
    existing_names = {name.lower() for name in schema.names}
    if case_conflicts := [
        name for name in changes.added if name.lower() in existing_names
    ]:
        raise ValueError(
            f"new columns differ from stored ones only in case: {case_conflicts}"
        )
    new_fields = [
        StructField(name, fields_by_name[name].dataType) for name in changes.added
    ]
    return StructType([*schema, *new_fields])


def align_to_schema(df: DataFrame, schema: Iterable[StructField]) -> DataFrame:
    """Select and cast exactly the columns of `schema`, filling missing columns with null."""
    existing_cols = set(df.columns)
    return df.select(
        *(
            (col(field.name) if field.name in existing_cols else lit(None))
            .cast(field.dataType)
            .alias(field.name)
            for field in schema
        )
    )
