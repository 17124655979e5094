"""Change data capture (CDC) pipelines and analytics on vanilla Apache Spark."""

import logging

from rowtide.entities import CUSTOMERS, ORDERS, Entity
from rowtide.storage.lake import Lake

__all__ = ["CUSTOMERS", "ORDERS", "Entity", "Lake"]

logging.getLogger(__name__).addHandler(logging.NullHandler())
