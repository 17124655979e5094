"""DataFrame previews for job logs."""

import logging

from pyspark.sql import DataFrame, Row

log = logging.getLogger(__name__)


def log_preview(title: str, df: DataFrame, limit: int = 20) -> list[Row]:
    """Log and return up to `limit` arbitrary rows. Spark stops scanning once it has enough."""
    preview_rows = df.take(limit)
    lines = "\n".join(f"  {row.asDict()}" for row in preview_rows)
    log.info("%s (a preview of up to %d rows):\n%s", title, limit, lines)
    return preview_rows
