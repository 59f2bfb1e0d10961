"""Per-key window functions that stay parallel under heavy key skew.

A plain window sorts all rows of a key in one task. That is the cheapest plan for ordinary keys, so
they use it. Hot keys are split into time *slices* (see ``slices``), and the window runs per slice.
Cross-slice state (a running count, the last ride start, whether the session has a later booking)
is computed from one aggregated row per slice. It is passed in through a *seed* row that sorts
first in the slice, where the same window function reads it.

Rows are therefore shuffled and sorted once, with no joins or broadcasts. Results are exact
regardless of the slice boundaries.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from operator import attrgetter

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kickstand.functions.ordering import nulls_last, sort_key_struct
from kickstand.functions.times import MINUTE_US, micros_between
from kickstand.operators.slices import SLICE, slice_hot_keys
from kickstand.runtime import materialize

# True on seed rows, otherwise null.
_SEED = "_seed"
# Whether the row starts a new session; null on the first row of a key or slice.
_SESSION_START_FLAG = "_opens"
# On seed rows, the number of the key's sessions that ended before the slice; otherwise 0.
_SESSION_BREAKS = "_breaks"
_MAX_SLICE_US = 15 * MINUTE_US


class WindowFrames:
    """Window specs that share one partitioning and ordering, over either rows or slices."""

    def __init__(
        self, partition_cols: Sequence[str], order_cols: Sequence[str]
    ) -> None:
        self.in_order = Window.partitionBy(*partition_cols).orderBy(
            *nulls_last(order_cols)
        )
        self.so_far = self.in_order.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        self.before = self.in_order.rowsBetween(Window.unboundedPreceding, -1)


WindowFunction = Callable[[str, WindowFrames], Column]


@dataclass(frozen=True)
class WindowMeasure:
    """A window function over a value, decomposed so its state can be carried across slices."""

    value: Column
    # Aggregates one slice's values, given the sort keys of the non-null ones.
    fold: Callable[[Column, Column], Column]
    # Computes each slice's seed value from the key's slice aggregates.
    carry: WindowFunction
    # Computes the final result from the data rows and their seed row, if any.
    result: WindowFunction
    per_session: bool = False


def running_total(value: Column) -> WindowMeasure:
    """Compute a running sum, or a running count for a condition, including the current row."""
    return WindowMeasure(
        value.cast("bigint"),
        fold=lambda values, _: F.sum(values),
        carry=lambda name, frames: F.sum(name).over(frames.before),
        result=lambda name, frames: F.sum(name).over(frames.so_far),
    )


def max_before(value: Column) -> WindowMeasure:
    """Get the maximum value in the preceding rows."""

    def window(name: str, frames: WindowFrames) -> Column:
        return F.max(name).over(frames.before)

    return WindowMeasure(value, lambda values, _: F.max(values), window, window)


def first_before(value: Column) -> WindowMeasure:
    """Get the first non-null value in the preceding rows."""

    def window(name: str, frames: WindowFrames) -> Column:
        return F.first(name, ignorenulls=True).over(frames.before)

    return WindowMeasure(value, F.min_by, window, window)


def previous_value(value: Column) -> WindowMeasure:
    """Get the last non-null value in the preceding rows."""

    def window(name: str, frames: WindowFrames) -> Column:
        return F.last(name, ignorenulls=True).over(frames.before)

    return WindowMeasure(value, F.max_by, window, window)


def next_value(value: Column) -> WindowMeasure:
    """Get the first non-null value in the following rows."""

    def lookahead(name: str, frames: WindowFrames) -> Column:
        return _next_not_null(f"`{name}`", frames)

    return WindowMeasure(value, F.min_by, lookahead, _with_seed_fallback(lookahead))


# Partitioning a window by session would require a second sort. The measures below reuse the
# existing sort order to find the nearest row that either has a value or starts a session.


def any_in_session(condition: Column) -> WindowMeasure:
    """Check whether any row in the session matches ``condition``. The result is never null."""

    def window(name: str, frames: WindowFrames) -> Column:
        lookback = F.when(F.col(name), True).when(F.col(_SESSION_START_FLAG), False)
        lookahead = (
            f"CASE WHEN {_SESSION_START_FLAG} THEN false WHEN `{name}` THEN true END"
        )
        found = F.last(lookback, ignorenulls=True).over(frames.so_far) | _next_not_null(
            lookahead, frames
        )
        return found.eqNullSafe(True)

    return WindowMeasure(
        condition, lambda values, _: F.max(values), window, window, per_session=True
    )


def first_in_session(value: Column) -> WindowMeasure:
    """Get the value from the session's first row. ``value`` must never be null."""

    def window(name: str, frames: WindowFrames) -> Column:
        start_value = F.when(F.coalesce(_SESSION_START_FLAG, F.lit(True)), F.col(name))
        return F.last(start_value, ignorenulls=True).over(frames.so_far)

    return WindowMeasure(value, F.min_by, window, window, per_session=True)


def previous_in_session(value: Column) -> WindowMeasure:
    """Get the previous non-null value within the session."""

    def window(name: str, frames: WindowFrames) -> Column:
        candidate = F.when(
            F.col(_SESSION_START_FLAG) | F.isnotnull(name), F.struct(name)
        )
        nearest = F.last(candidate, ignorenulls=True).over(frames.before)
        return F.when(~F.col(_SESSION_START_FLAG), nearest[name])

    return WindowMeasure(value, F.max_by, window, window, per_session=True)


def next_in_session(value: Column) -> WindowMeasure:
    """Get the next non-null value within the session."""

    def lookahead(name: str, frames: WindowFrames) -> Column:
        candidate = f"if({_SESSION_START_FLAG} OR `{name}` IS NOT NULL, struct({_SESSION_START_FLAG}, `{name}`), NULL)"
        nearest = _next_not_null(candidate, frames)
        return F.when(~nearest[_SESSION_START_FLAG], nearest[name])

    return WindowMeasure(
        value, F.min_by, lookahead, _with_seed_fallback(lookahead), per_session=True
    )


def _next_not_null(sql: str, frames: WindowFrames) -> Column:
    return F.expr(f"lead({sql}) IGNORE NULLS").over(frames.in_order)


def _with_seed_fallback(lookahead: WindowFunction) -> WindowFunction:
    """Fall back to the seed's value from later slices when the lookahead finds none in this one."""

    def window(name: str, frames: WindowFrames) -> Column:
        seed_value = F.first(F.when(F.col(_SEED), F.col(name))).over(frames.so_far)
        return F.coalesce(lookahead(name, frames), seed_value)

    return window


@dataclass(frozen=True)
class Timeline:
    """Rows partitioned by ``keys`` and sorted by ``order``, which starts with a non-null timestamp.

    ``rows`` holds the input columns plus ``SLICE``, which is non-decreasing within a hot key and
    null for all other keys.
    """

    rows: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    gap_us: int | None
    has_slices: bool

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_cols: Sequence[str],
        gap_us: int | None = None,
    ) -> Timeline:
        """Build a timeline with hot keys sliced. Detecting them runs one job over a sample."""
        width_us = min(gap_us or _MAX_SLICE_US, _MAX_SLICE_US)
        df, has_slices = slice_hot_keys(df, keys, order_cols, width_us)
        return cls(df, tuple(keys), tuple(order_cols), gap_us, has_slices)

    def where(self, condition: Column) -> Timeline:
        """Filter the timeline so that subsequent measures see only matching rows.

        On a sliced timeline every measure reads its input twice, so the result is materialized.
        """
        filtered = self.rows.where(condition)
        return replace(
            self,
            rows=materialize(filtered, "timeline") if self.has_slices else filtered,
        )

    def measure(self, **measures: WindowMeasure) -> Timeline:
        """Add a column for each measure."""
        if any(measure.per_session for measure in measures.values()):
            raise ValueError("measures over a session need with_sessions()")
        return self._extend(self.rows, measures)

    def with_sessions(self, **measures: WindowMeasure) -> Timeline:
        """Add the measures and ``sess_count``, a zero-based session index per key."""
        if self.gap_us is None:
            raise ValueError("this timeline was made without a session gap")
        return self._extend(self.rows.withColumn(_SESSION_BREAKS, F.lit(0)), measures)

    def _extend(self, df: DataFrame, measures: Mapping[str, WindowMeasure]) -> Timeline:
        values = {name: measure.value for name, measure in measures.items()}
        df = df.withColumns({**values, _SEED: F.lit(None).cast("boolean")})
        if self.has_slices:
            seeds = self._seeds(df.where(F.col(SLICE).isNotNull()), measures)
            df = df.unionByName(seeds, allowMissingColumns=True)
            frames = WindowFrames((*self.keys, SLICE), (_SEED, *self.order))
        else:
            frames = WindowFrames(self.keys, self.order)
        df = self._apply(
            df, frames, measures, attrgetter("result"), end_time=self.order[0]
        )
        return replace(self, rows=df.where(F.col(_SEED).isNull()).drop(_SEED))

    def _seeds(self, df: DataFrame, measures: Mapping[str, WindowMeasure]) -> DataFrame:
        """Build one seed row per slice, with its earliest timestamp and its cross-slice state.

        No slice is wider than the session gap, so each falls within a single session.
        """
        time_col = self.order[0]
        sort_key = sort_key_struct(self.order)
        aggs = [
            measure.fold(F.col(name), F.when(F.col(name).isNotNull(), sort_key)).alias(
                name
            )
            for name, measure in measures.items()
        ]
        if _SESSION_BREAKS in df.columns:
            aggs.append(F.lit(0).alias(_SESSION_BREAKS))
        slices = df.groupBy(*self.keys, SLICE).agg(
            F.min(time_col).alias(time_col),
            F.max(time_col).alias("_until"),
            F.lit(True).alias(_SEED),
            *aggs,
        )
        frames = WindowFrames(self.keys, (SLICE,))
        seeds = self._apply(
            slices, frames, measures, attrgetter("carry"), end_time="_until"
        )
        return seeds.drop("_until").withColumnRenamed("sess_count", _SESSION_BREAKS)

    def _apply(
        self,
        df: DataFrame,
        frames: WindowFrames,
        measures: Mapping[str, WindowMeasure],
        get_window_func: Callable[[WindowMeasure], WindowFunction],
        end_time: str,
    ) -> DataFrame:
        """Evaluate per-key measures, then per-session ones once session boundaries are known."""
        per_key, per_session = {}, {}
        for name, measure in measures.items():
            (per_session if measure.per_session else per_key)[name] = get_window_func(
                measure
            )(name, frames)
        if _SESSION_BREAKS not in df.columns:
            return df.withColumns(per_key)
        idle_us = micros_between(F.lag(end_time).over(frames.in_order), self.order[0])
        session_index = F.sum(
            F.when(F.col(_SESSION_START_FLAG), 1).otherwise(F.col(_SESSION_BREAKS))
        ).over(frames.so_far)
        return (
            df.withColumns({**per_key, _SESSION_START_FLAG: idle_us >= self.gap_us})
            .withColumns({**per_session, "sess_count": session_index})
            .drop(_SESSION_START_FLAG, _SESSION_BREAKS)
        )
