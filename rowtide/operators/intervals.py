"""Time-based range joins and sessionization."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, lit, when

from rowtide.functions.numbers import floor_to
from rowtide.operators.skew import lookup_join


def interval_join(
    events: DataFrame,
    triggers: DataFrame,
    keys: Sequence[str],
    event_time_col: str,
    trigger_time_col: str,
    span: int,
) -> DataFrame:
    """Join each event to the triggers with the same key that precede it by 0 to `span`, inclusive.

    Time is bucketed into bins of width `span`, and each trigger is replicated to its own bin and
    the next. An event is therefore compared only with nearby triggers, not all those for its key.
    """
    time_bin = floor_to(col(trigger_time_col), span)
    binned_triggers = triggers.withColumn(
        "_slot", explode(array(time_bin, time_bin + span))
    )
    binned_events = events.withColumn("_slot", floor_to(col(event_time_col), span))
    joined = lookup_join(binned_events, binned_triggers, [*keys, "_slot"], "inner")
    return joined.filter(
        (col(event_time_col) - col(trigger_time_col)).between(0, span)
    ).drop("_slot")


def with_session_start(
    intervals: DataFrame, keys: Sequence[str], start: str, end: str, max_gap: int
) -> DataFrame:
    """Add `chain_start`, the start of each session of intervals at most `max_gap` apart.

    A key's intervals are sorted in one task, so pre-aggregate raw events to one interval per bin of
    width `max_gap`. The interval count then depends on the time range, not on the event count.
    """
    window = Window.partitionBy(*keys).orderBy(start, end)
    prior_max_end = F.max(end).over(window.rowsBetween(Window.unboundedPreceding, -1))
    is_new_session = coalesce(col(start) - prior_max_end > max_gap, lit(True))
    flagged = intervals.withColumn("chain_start", when(is_new_session, col(start)))
    return flagged.withColumn("chain_start", F.max("chain_start").over(window))
