"""Running aggregates over ordered rows per key, with support for skewed keys.

A plain window sends all rows of a key to one task. ``add_running_aggregates`` splits hot keys into slices,
runs the window on each slice, and merges in the partial aggregates of the preceding or following slices.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    bit_xor,
    coalesce,
    col,
    desc,
    greatest,
    isnotnull,
    last,
    least,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    struct,
    when,
)

from postroom.functions.times import to_micros, micros_between
from postroom.operators.skew import SLICE, UNSLICED, slice_hot_keys
from postroom.scratch import materialize

_ROW = "_row"
_AGGREGATES = {
    "sum": F.sum,
    "xor": bit_xor,
    "min": F.min,
    "max": F.max,
    "nearest": lambda value: last(value, ignorenulls=True),
}
_MERGES = {
    "sum": lambda local, carry: local + coalesce(carry, lit(0)),
    "xor": lambda local, carry: local.bitwiseXOR(coalesce(carry, lit(0))),
    "min": least,
    "max": greatest,
    "nearest": coalesce,
}


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over the rows preceding or following each row."""

    value: Column | str
    fold: str
    backward: bool = False
    inclusive: bool = False

    def over(self, keys: Sequence[str], order_by: Sequence[str]) -> Column:
        """Return the running aggregate as a window expression."""
        # Spark sorts by a short prefix of the first column where it can, so the most granular key goes first.
        window = Window.partitionBy(*reversed(keys)).orderBy(
            *map(desc if self.backward else asc, order_by)
        )
        frame = window.rowsBetween(
            Window.unboundedPreceding, 0 if self.inclusive else -1
        )
        return _AGGREGATES[self.fold](self.value).over(frame)

    def summary(self, order_by: Sequence[str]) -> Column:
        """Return a slice's partial aggregate, to be merged into the other slices."""
        if self.fold != "nearest":
            return _AGGREGATES[self.fold](self.value)
        sort_key = when(isnotnull(self.value), struct(*order_by))
        return (min_by if self.backward else max_by)(self.value, sort_key)


def total(value: Column | str) -> RunningAggregate:
    """Return the cumulative sum, including the current row. The value must not be null."""
    return RunningAggregate(value, "sum", inclusive=True)


def suffix_sum(value: Column | str) -> RunningAggregate:
    """Return the sum of the current row and all following rows. The value must not be null."""
    return RunningAggregate(value, "sum", backward=True, inclusive=True)


def previous(value: Column | str) -> RunningAggregate:
    """Return the last non-null value before the current row."""
    return RunningAggregate(value, "nearest")


def following(value: Column | str) -> RunningAggregate:
    """Return the first non-null value after the current row."""
    return RunningAggregate(value, "nearest", backward=True)


def greatest_before(value: Column | str) -> RunningAggregate:
    """Return the maximum value before the current row."""
    return RunningAggregate(value, "max")


def least_after(value: Column | str) -> RunningAggregate:
    """Return the minimum value after the current row."""
    return RunningAggregate(value, "min", backward=True)


def add_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *passes: Mapping[str, RunningAggregate],
    skewed: bool = True,
    stored: bool = False,
) -> DataFrame:
    """Add running aggregates as columns. Each pass may reference columns from earlier passes.

    Keys that can be hot must not be null. The order of rows that tie on ``order_by`` is
    nondeterministic and may differ between forward and backward aggregates.

    Hot key detection materializes the input. To avoid this, pass ``skewed=False`` if there are no
    hot keys, or ``stored=True`` if the input is cheap to re-read and has no ties.
    """
    if skewed and not stored:
        # Add a row ID as a tiebreaker so large groups of tied rows can be split across slices.
        df, order_by = materialize(
            df.withColumn(_ROW, monotonically_increasing_id())
        ), [*order_by, _ROW]
    sliced = slice_hot_keys(df, keys, order_by) if skewed else None
    if sliced is None:
        for aggregates in passes:
            df = df.withColumns(
                {name: agg.over(keys, order_by) for name, agg in aggregates.items()}
            )
        return df.drop(_ROW)
    for pass_index, aggregates in enumerate(passes):
        sliced = _aggregate_across_slices(
            materialize(sliced) if pass_index else sliced, keys, order_by, aggregates
        )
    return sliced.drop(SLICE, _ROW)


def _aggregate_across_slices(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    slice_key = [SLICE, *keys]
    carry_columns = {name: f"_carried_{name}" for name in aggregates}
    partial_aggregates = (
        df.filter(col(SLICE) != UNSLICED)
        .groupBy(*slice_key)
        .agg(
            *(
                agg.summary(order_by).alias(carry_columns[name])
                for name, agg in aggregates.items()
            )
        )
    )
    carry_values = partial_aggregates.withColumns(
        {
            carry_columns[name]: RunningAggregate(
                carry_columns[name], agg.fold, agg.backward
            ).over(keys, [SLICE])
            for name, agg in aggregates.items()
        }
    )
    local_aggregates = df.withColumns(
        {name: agg.over(slice_key, order_by) for name, agg in aggregates.items()}
    )
    merged_columns = {
        name: _MERGES[agg.fold](col(name), col(carry_columns[name]))
        for name, agg in aggregates.items()
    }
    return (
        local_aggregates.join(carry_values, slice_key, "left")
        .withColumns(merged_columns)
        .drop(*carry_columns.values())
    )


def sessionize_intervals(
    intervals: DataFrame, keys: Sequence[str], max_gap: timedelta = timedelta(0)
) -> DataFrame:
    """Assign the same ``period_start`` to intervals (``from_ts`` to ``to_ts``) at most ``max_gap`` apart."""
    is_session_start = coalesce(
        micros_between("_reach", "from_ts") > to_micros(max_gap), lit(True)
    )
    return add_running_aggregates(
        intervals,
        keys,
        ["from_ts"],
        {"_reach": greatest_before("to_ts")},
        {
            "period_start": RunningAggregate(
                when(is_session_start, col("from_ts")), "max", inclusive=True
            )
        },
    ).drop("_reach")
