"""Bronze ingestion: scheduled loads from topics and a one-time historical backfill."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.entities import Entity
from rowtide.plans.bronze import with_partition_date
from rowtide.storage.lake import Lake
from rowtide.storage.tables import Table
from rowtide.streaming.bronze import ingest, ingest_evolving
from rowtide.streaming.runner import AfterBatchCallback

log = logging.getLogger(__name__)


def run_ingestion(
    lake: Lake,
    topics: Mapping[Entity, DataFrame],
    *,
    evolve: bool = False,
    recover: bool = False,
    after_batch: AfterBatchCallback | None = None,
) -> None:
    """Append each topic's new messages to its bronze table, processing topics sequentially.

    Each table has its own checkpoint. A failure aborts the run, and the next run resumes from there.

    Args:
        topics: The message stream for each entity, in ingestion order.
        evolve: Enable schema evolution, adding undeclared fields as columns instead of dropping them.
        recover: Resume from the offsets stored in bronze when the checkpoint has been lost.
        after_batch: See `StreamJob.drain`.
    """
    create_job = ingest_evolving if evolve else ingest
    for entity, messages in topics.items():
        create_job(lake, entity, messages, recover).drain(after_batch)
        log.info("bronze %s is up to date", entity.name)


def load_history(lake: Lake, entity: Entity, history: DataFrame) -> Table:
    """Backfill a bronze table from an existing change log, unless the table already exists.

    Rows keep their `_batch_id`, and later batch IDs continue from the highest one.
    """
    bronze = lake.table("bronze", entity.name)
    if bronze.exists():
        return bronze
    (max_batch_id,) = history.agg(F.max("_batch_id")).first()
    return bronze.replace(
        with_partition_date(history, entity),
        partition_by=entity.partition_columns,
        least_number=max_batch_id or 0,
    )
