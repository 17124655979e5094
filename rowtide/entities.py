"""Definitions of the CDC source tables.

Capture, ingestion and the silver merge are all driven by an `Entity`, so adding a source table
requires only a new declaration, not a new job.
"""

from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql.types import (
    DecimalType,
    LongType,
    StringType,
    StructField,
    TimestampType,
)

CREATE = "c"
UPDATE = "u"
DELETE = "d"
SNAPSHOT_READ = "r"
LIVE_OPERATIONS = (CREATE, UPDATE, SNAPSHOT_READ)
ROW_OPERATIONS = (*LIVE_OPERATIONS, DELETE)

TOPIC_PREFIX = "cdc"


@dataclass(frozen=True)
class Entity:
    """A source table with a 64-bit integer primary key.

    Attributes:
        name: The table name in the source database and in bronze.
        key: The primary key column.
        fields: The non-key columns stored in the lake, with their types.
        database: The source database.
        partition_time: Optional timestamp field whose UTC date is used to partition bronze.
        keeps_delete_flag: Whether bronze keeps the message's `__deleted` flag.
    """

    name: str
    key: str
    fields: tuple[StructField, ...]
    database: str = "source_db"
    partition_time: str | None = None
    keeps_delete_flag: bool = False

    @property
    def key_field(self) -> StructField:
        return StructField(self.key, LongType())

    @property
    def values(self) -> list[str]:
        """The names of the non-key columns."""
        return [field.name for field in self.fields]

    @property
    def silver_name(self) -> str:
        return f"{self.name}_silver"

    @property
    def partition_columns(self) -> list[str]:
        """The bronze date partition column, or an empty list if unpartitioned."""
        return [f"{self.partition_time}_day"] if self.partition_time else []

    def topic(self, prefix: str = TOPIC_PREFIX) -> str:
        return f"{prefix}.{self.database}.{self.name}"

    def with_fields(self, *fields: StructField) -> Self:
        """Return a copy of this entity with `fields` appended to its schema."""
        return replace(self, fields=self.fields + fields)


ORDERS = Entity(
    name="orders",
    key="order_id",
    fields=(
        StructField("customer_id", LongType()),
        StructField("amount", DecimalType(10, 2)),
        StructField("order_date", TimestampType()),
    ),
    partition_time="order_date",
    keeps_delete_flag=True,
)

CUSTOMERS = Entity(
    name="customers",
    key="customer_id",
    fields=(
        StructField("customer_name", StringType()),
        StructField("join_date", TimestampType()),
    ),
)

ENTITIES = (ORDERS, CUSTOMERS)
