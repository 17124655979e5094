"""Skew-tolerant window functions over each key's ordered events.

A standard window sorts all rows of a key in one task. Regular keys take that path, with a single
shuffle. Events of hot keys are instead split at quantiles into blocks of roughly equal size. Each
block is processed independently, and only one or two rows per block are shuffled to a single task
per key to reconcile results across block boundaries.
"""

from collections.abc import Callable, Sequence
from functools import cached_property, reduce
from math import inf
from operator import and_

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    greatest,
    isnotnull,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    pmod,
    row_number,
    struct,
    when,
)

from rowtide.operators.combine import union_all
from rowtide.operators.skew import HotKeys, lookup_join
from rowtide.session import get_shuffle_partitions
from rowtide.storage.scratch import materialize

_BLOCK_COL = "_block"
_SAMPLES_PER_BOUNDARY = 16
_UNBOUNDED_PRECEDING = Window.unboundedPreceding


class Timeline:
    """A partitioning and ordering of events, with window operations over them.

    Unless a method states otherwise, each key must have few events per position, so aggregate
    duplicates first.

    Args:
        keys: The partition key columns. Must not be null.
        position_col: A numeric ordering column, such as a time or an offset. Must not be null.
        ties: Tiebreaker columns for events at the same position.
    """

    def __init__(
        self, keys: Sequence[str], position_col: str, ties: Sequence[str] = ()
    ):
        self.keys = list(keys)
        self.position = position_col
        self.ties = list(ties)
        self.window = Window.partitionBy(*keys).orderBy(position_col, *ties)

    def apply(
        self, events: DataFrame, transform: Callable[[DataFrame, "Timeline"], DataFrame]
    ) -> DataFrame:
        """Run `transform` separately on regular keys and any hot keys, and union the results.

        Each call receives the timeline implementation suited to its events.
        """
        hot_keys = HotKeys.find(events, self.keys)
        if not hot_keys:
            return transform(events.repartition(*self.keys), self)
        # Hot key events are read several times, so filter and materialize them once.
        regular_df = events.filter(~hot_keys.is_hot())
        hot_df = materialize(hot_keys.rows_of(events))
        hot_result = transform(hot_df, _BlockedTimeline(self, hot_df, hot_keys))
        return transform(regular_df.repartition(*self.keys), self).unionByName(
            hot_result
        )

    def with_neighbours(self, events: DataFrame, *columns: str) -> DataFrame:
        """Add `previous` and `next` structs with the lag and lead of `columns`, or null if none."""
        return events.withColumns(self._neighbours(columns))

    def with_running_max(
        self, events: DataFrame, column: str, output_col: str
    ) -> DataFrame:
        """Add the running maximum of `column` per key, including the current row."""
        return events.withColumn(
            output_col,
            F.max(column).over(self.window.rowsBetween(_UNBOUNDED_PRECEDING, 0)),
        )

    def with_earlier_max(
        self, events: DataFrame, column: str, output_col: str
    ) -> DataFrame:
        """Add the maximum of `column` over the key's events at strictly earlier positions.

        Intended for low-cardinality positions, such as batch IDs, each with any number of events.
        """
        window = Window.partitionBy(*self.keys).orderBy(self.position)
        return events.withColumn(
            output_col,
            F.max(column).over(window.rangeBetween(_UNBOUNDED_PRECEDING, -1)),
        )

    def stretches(self, events: DataFrame, state_col: str) -> DataFrame:
        """Return one row per run of a key's consecutive events with the same non-null state.

        Returns:
            The keys, `state_col`, the run's 1-based `number`, `start` (its first position) and
            `end` (the position of the next state change, if any, including a change to null).
        """
        return self._runs(events.filter(_all_not_null(self.keys)), state_col).dropna(
            subset=state_col
        )

    def _neighbours(self, columns: Sequence[str]) -> dict[str, Column]:
        value = struct(*columns)
        return {
            "previous": lag(value).over(self.window),
            "next": lead(value).over(self.window),
        }

    def _runs(self, events: DataFrame, state_col: str) -> DataFrame:
        """Like `stretches`, but include null runs, which don't increment `number`."""
        is_first = row_number().over(self.window) == 1
        state_changed = ~col(state_col).eqNullSafe(lag(state_col).over(self.window))
        transitions = events.withColumn("_is_turn", is_first | state_changed).filter(
            "_is_turn"
        )
        return transitions.select(
            *self.keys,
            state_col,
            count(state_col)
            .over(self.window.rowsBetween(_UNBOUNDED_PRECEDING, 0))
            .alias("number"),
            col(self.position).alias("start"),
            lead(self.position).over(self.window).alias("end"),
        )


class _BlockedTimeline(Timeline):
    """A timeline for the events of hot keys that computes the same windows block by block."""

    def __init__(self, timeline: Timeline, events: DataFrame, hot_keys: HotKeys):
        super().__init__(timeline.keys, timeline.position, timeline.ties)
        self.events = events
        self.row_count = hot_keys.row_count
        self.blocks = sum(hot_keys.pieces.values())
        self.within = Timeline([*self.keys, _BLOCK_COL], self.position, self.ties)
        self.across = Timeline(self.keys, _BLOCK_COL)

    def with_neighbours(self, events: DataFrame, *columns: str) -> DataFrame:
        local_df = self.within.with_neighbours(self._dealt_out(events), *columns)
        is_boundary = col("previous").isNull() | col("next").isNull()
        filled_cols = {
            name: coalesce(name, fallback)
            for name, fallback in self._neighbours(columns).items()
        }
        boundary_df = local_df.filter(is_boundary).withColumns(filled_cols)
        return local_df.filter(~is_boundary).unionByName(boundary_df).drop(_BLOCK_COL)

    def with_running_max(
        self, events: DataFrame, column: str, output_col: str
    ) -> DataFrame:
        block_max = (
            self._blocked(events)
            .groupBy(*self.within.keys)
            .agg(F.max(column).alias(column))
        )
        prior_max = self.across.with_earlier_max(block_max, column, "_carry").drop(
            column
        )
        local_df = self.within.with_running_max(
            self._dealt_out(events), column, output_col
        )
        joined_df = local_df.join(prior_max, self.within.keys, "left")
        return joined_df.withColumn(output_col, greatest(output_col, "_carry")).drop(
            _BLOCK_COL, "_carry"
        )

    def with_earlier_max(
        self, events: DataFrame, column: str, output_col: str
    ) -> DataFrame:
        join_keys = [*self.keys, self.position]
        position_max = events.groupBy(*join_keys).agg(F.max(column).alias(column))
        prior_max = (
            super().with_earlier_max(position_max, column, output_col).drop(column)
        )
        return lookup_join(events, materialize(prior_max), join_keys)

    def _runs(self, events: DataFrame, state_col: str) -> DataFrame:
        """Compute runs per block, then correct `number` and `end` using per-block summaries."""
        local_runs = self.within._runs(self._dealt_out(events), state_col)
        block_stats = local_runs.groupBy(*self.within.keys).agg(
            min_by(struct(state_col, "start", "end"), "start").alias("first"),
            max_by(state_col, "start").alias("last_state"),
            F.max("number").alias("counted"),
        )
        # A block's first run may just be a continuation of the previous block's last run.
        first_run = col("first")
        block_window = self.across.window
        is_continuation = first_run[state_col].eqNullSafe(
            lag("last_state").over(block_window)
        )
        double_counted = (col("continues") & first_run[state_col].isNotNull()).cast(
            "int"
        )
        cumulative_runs = F.sum(col("counted") - double_counted).over(block_window)
        first_transition = when(col("continues"), first_run["end"]).otherwise(
            first_run["start"]
        )
        later_blocks = (
            Window.partitionBy(*self.keys)
            .orderBy(desc(_BLOCK_COL))
            .rowsBetween(_UNBOUNDED_PRECEDING, -1)
        )
        corrections = block_stats.withColumn("continues", is_continuation).select(
            *self.within.keys,
            when(col("continues"), first_run["start"]).alias("_false_start"),
            (cumulative_runs - col("counted")).alias("_earlier_runs"),
            F.min(first_transition).over(later_blocks).alias("_next_turn"),
        )
        return (
            local_runs.join(corrections, self.within.keys, "left")
            .filter(~col("start").eqNullSafe(col("_false_start")))
            .withColumn("number", col("number") + col("_earlier_runs"))
            .withColumn("end", coalesce("end", "_next_turn"))
            .select(*self.keys, state_col, "number", "start", "end")
        )

    @cached_property
    def _cutter(self) -> Bucketizer:
        """The Bucketizer that assigns block IDs. Splits are sampled, as in range partitioning."""
        fraction = min(self.blocks * _SAMPLES_PER_BOUNDARY / self.row_count, 1.0)
        sample = self.events.select(self.position).sample(fraction, seed=0)
        quantiles = [index / self.blocks for index in range(1, self.blocks)]
        boundaries = sample.approxQuantile(
            self.position, quantiles, relativeError=0.25 / self.blocks
        )
        splits = [-inf, *sorted(set(boundaries) or {0.0}), inf]
        return Bucketizer(splits=splits, inputCol=self.position, outputCol=_BLOCK_COL)

    def _blocked(self, events: DataFrame) -> DataFrame:
        return self._cutter.transform(events).withColumn(
            _BLOCK_COL, col(_BLOCK_COL).cast("int")
        )

    def _dealt_out(self, events: DataFrame) -> DataFrame:
        # Set the partition count explicitly: one key's rows compress so well that AQE would
        # otherwise coalesce the blocks again.
        num_partitions = min(get_shuffle_partitions(events.sparkSession), self.blocks)
        return self._blocked(events).repartition(num_partitions, *self.within.keys)


def as_of_join(
    probes: DataFrame, versions: DataFrame, keys: Sequence[str], time_col: str
) -> DataFrame:
    """Join each probe row to the latest version of its key at or before the probe's time.

    Both sides must have `keys` and the integer column `time_col`, and `versions` must be unique on
    them. The remaining version columns are added, and are null for unmatched probes. Both sides are
    unioned into one sorted timeline, so a probe is never paired with more than one version.
    """
    join_cols = [*keys, time_col]
    value_cols = [name for name in versions.columns if name not in join_cols]
    version_structs = versions.select(
        *join_cols, struct(time_col, *value_cols).alias("_offer")
    )
    # Add fractional jitter so that many probes at the same time can be split across blocks.
    jitter = pmod(F.hash(*probes.columns), lit(1024)) / 1024
    events = union_all(
        [
            version_structs.withColumns(
                {"_position": col(time_col).cast("double"), "_asks": lit(False)}
            ),
            probes.withColumns(
                {"_position": col(time_col) + jitter, "_asks": lit(True)}
            ),
        ]
    )
    matched = Timeline(keys, "_position", ties=[time_col, "_asks"]).apply(
        events.filter(_all_not_null(join_cols)),
        lambda df, timeline: timeline.with_running_max(df, "_offer", "_match"),
    )
    null_key_probes = probes.filter(~_all_not_null(join_cols))
    matched_cols = (col("_match")[name].alias(name) for name in value_cols)
    return union_all(
        [
            matched.filter("_asks").select(*probes.columns, *matched_cols),
            null_key_probes,
        ]
    )


def _all_not_null(columns: Sequence[str]) -> Column:
    return reduce(and_, map(isnotnull, columns))
