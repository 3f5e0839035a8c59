"""Skew-resistant window operations that avoid sending all rows of a key to one task.

A window partitioned by device would send a gateway's entire history to a single task. Instead, each
key's rows are range-partitioned into slices by sort order. Each slice is processed independently,
and a second window over one or two rows per slice propagates results across slice boundaries.
Results match those of a plain window.

A sliced DataFrame has a non-null `slice` column that is non-decreasing in each key's sort order.
`assign_time_slices` sizes slices adaptively; to order by anything but time, add the column directly.
"""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cellmeter.functions.clock import add_seconds
from cellmeter.operators.skew import find_hot_key_hashes, max_hot_keys

# The widest time slices span 2^36 microseconds, about 19 hours.
_WIDE_SLICE_BITS = 36


def assign_time_slices(
    rows: DataFrame,
    keys: Sequence[str],
    sums: Sequence[str] = (),
    typical: DataFrame | None = None,
) -> DataFrame:
    """Add a `slice` column based on the non-null `timestamp`, adapting the width to each key.

    Most keys get wide slices, which minimizes the state propagated across boundaries. A hot wide
    slice is split into narrow ones, and a narrow slice that is still hot is split again. Such a
    burst may consist of duplicates, which no split can separate, so in that case rows that differ
    only in the `sums` columns are first pre-aggregated by summing those columns.

    If given, `typical` is used to detect hot slices. It should be a cheaper DataFrame with the same
    keys and timestamps.
    """
    slicer = _TimeSlicer(rows if typical is None else typical, keys)
    return slicer.of(rows, sums)


def with_previous_row(
    sliced: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    where: Column,
) -> DataFrame:
    """Add a `previous` column, then filter by the `where` condition.

    `previous` is a struct of the non-key columns of the key's preceding row, or null for its first
    row. Rows of a key that tie on `order_by` must be exact duplicates.
    """
    row = F.struct(*sliced.drop(*keys, "slice").columns)
    slice_window = _within_slice_window(keys, *order_by)
    is_boundary = F.col("previous").isNull() | F.col("_ends_slice")
    # Only boundary rows share one partition. Interior rows are resolved and stay partitioned by slice.
    boundary_window = Window.partitionBy(
        *keys, F.when(~is_boundary, F.col("slice"))
    ).orderBy(*order_by, "_ends_slice")
    return (
        sliced.select(
            "*",
            F.lag(row).over(slice_window).alias("previous"),
            F.lead(F.lit(False), default=True).over(slice_window).alias("_ends_slice"),
        )
        .filter(is_boundary | where)
        .withColumn(
            "previous", F.coalesce("previous", F.lag(row).over(boundary_window))
        )
        .filter(where)
        .drop("slice", "_ends_slice")
    )


def with_running_total(
    sliced: DataFrame, keys: Sequence[str], order_by: Sequence[str], value_col: str
) -> DataFrame:
    """Add `running_total`: the cumulative sum of `value_col` per key, including tied rows."""
    slice_offsets = (
        sliced.groupBy(*keys, "slice")
        .agg(F.sum(value_col).alias(value_col))
        .withColumns(
            {
                value_col: F.sum(value_col).over(_preceding_slices_window(keys)),
                "_opening": F.lit(True),
            }
        )
        .dropna(subset=value_col)
    )
    running_window = _within_slice_window(
        keys, F.col("_opening").asc_nulls_last(), *order_by
    )
    return (
        sliced.unionByName(slice_offsets, allowMissingColumns=True)
        .withColumn("running_total", F.sum(value_col).over(running_window))
        .filter(F.col("_opening").isNull())
        .drop("slice", "_opening")
    )


def compute_peak_running_total(
    deltas: DataFrame, keys: Sequence[str], typical: DataFrame | None = None
) -> DataFrame:
    """Return each key's maximum running total (`peak`) and when it is first reached (`peak_at`).

    `deltas` has `timestamp`, `step` and `measured` columns. Deltas with the same timestamp are
    applied together, and the total is evaluated only at timestamps with a `measured` row. For
    `typical`, see `assign_time_slices`.
    """
    slice_stats = (
        assign_time_slices(deltas, keys, ["step"], typical)
        .withColumn(
            "level", F.sum("step").over(_within_slice_window(keys, "timestamp"))
        )
        .withColumn("earliness", -F.unix_micros("timestamp"))
        .groupBy(*keys, "slice")
        .agg(
            F.sum("step").alias("step"),
            F.max(F.when(F.col("measured"), F.struct("level", "earliness"))).alias(
                "best"
            ),
        )
    )
    offset = F.coalesce(F.sum("step").over(_preceding_slices_window(keys)), F.lit(0))
    return (
        slice_stats.select(
            *keys, (offset + F.col("best.level")).alias("level"), "best.earliness"
        )
        .dropna(subset="level")
        .groupBy(*keys)
        .agg(F.max(F.struct("level", "earliness")).alias("best"))
        .select(
            *keys,
            F.col("best.level").alias("peak"),
            F.timestamp_micros(-F.col("best.earliness")).alias("peak_at"),
        )
    )


def as_of_join(
    events: DataFrame,
    changes: DataFrame,
    key: str,
    sums: Sequence[str],
    max_age: int | None = None,
) -> DataFrame:
    """Add `change`: the key's latest change at or before each event, or null if there is none.

    Both sides must have non-null `key` and `timestamp`. `change` is a struct of the change's
    `timestamp` and its other columns; timestamp ties are broken by the greatest struct.
    Events that differ only in the `sums` columns may be pre-aggregated into one row.

    If `max_age` is given, a change expires after that many seconds. The slices it applies to can
    then be derived from its own timestamp, which saves a scan of the events.
    """
    change = F.struct("timestamp", *changes.drop(key, "timestamp").columns).alias(
        "change"
    )
    combined = events.withColumn("_event", F.lit(True)).unionByName(
        changes.select(key, "timestamp", change, F.lit(False).alias("_event")),
        allowMissingColumns=True,
    )
    slicer = _TimeSlicer(combined, [key])
    sliced = slicer.of(combined, sums)
    # Key each slice's last change by `slice + 1`, so that it is visible only to later slices.
    last_changes = (
        sliced.filter(~F.col("_event"))
        .groupBy(key, (F.col("slice") + 1).alias("slice"))
        .agg(F.max("change").alias("change"))
    )
    if max_age is None:
        target_slices = sliced.filter("_event").select(key, "slice").distinct()
        is_effective = F.lit(True)
    else:
        target_slices = slicer.within(
            last_changes.select(key, "change.timestamp"), max_age
        )
        is_effective = F.col("timestamp") <= add_seconds("change.timestamp", max_age)
    initial_states = (
        target_slices.withColumn("_event", F.lit(True))
        .unionByName(last_changes, allowMissingColumns=True)
        .withColumn(
            "change", F.max("change").over(Window.partitionBy(key).orderBy("slice"))
        )
        .filter(F.col("_event") & F.col("change").isNotNull())
        .drop("_event")
    )
    # An initial-state row has a null timestamp, so it sorts first in its slice.
    return (
        sliced.unionByName(initial_states, allowMissingColumns=True)
        .withColumn(
            "change", F.max("change").over(_within_slice_window([key], "timestamp"))
        )
        .filter("_event")
        .withColumn("change", F.when(is_effective, F.col("change")))
        .drop("slice", "_event")
    )


class _TimeSlicer:
    """Assigns time slices at three granularities, based on which wide and narrow slices are hot."""

    def __init__(self, rows: DataFrame, keys: Sequence[str]):
        bits_per_level = max_hot_keys(rows.sparkSession).bit_length() - 1
        self._keys = keys
        self._bits = [_WIDE_SLICE_BITS - level * bits_per_level for level in range(3)]
        hashes = (
            F.xxhash64(*keys, self._start("timestamp", level)) for level in range(2)
        )
        self._hot = find_hot_key_hashes(rows, *hashes)

    def of(self, rows: DataFrame, sums: Sequence[str]) -> DataFrame:
        """Add the `slice` column to `rows`, pre-aggregating first if any narrow slice is hot."""
        wide, narrow, finest = (self._start("timestamp", level) for level in range(3))
        if self._hot[1]:
            rows = _pre_aggregate(rows, sums)
        subslice = F.when(self._is_hot(narrow, 1), finest).otherwise(narrow)
        return rows.withColumn(
            "slice", F.when(self._is_hot(wide, 0), subslice).otherwise(wide)
        )

    def within(self, rows: DataFrame, seconds: int) -> DataFrame:
        """Return distinct (keys, slice) rows covering at least the `seconds` after each input row."""
        start = F.col("slice")
        bounds = (
            self._start(add_seconds("timestamp", offset), 0) for offset in (0, seconds)
        )
        wide = F.explode(F.sequence(*bounds, F.lit(2 ** self._bits[0])))
        slices = rows.select(*self._keys, wide.alias("slice")).distinct()
        for level, (bits, next_bits) in enumerate(pairwise(self._bits)):
            end = F.when(self._is_hot(start, level), start + 2**bits - 1).otherwise(
                start
            )
            slices = slices.withColumn(
                "slice", F.explode(F.sequence(start, end, F.lit(2**next_bits)))
            )
        return slices

    def _start(self, time_col: Column | str, level: int) -> Column:
        return F.shiftleft(
            F.shiftright(F.unix_micros(time_col), self._bits[level]), self._bits[level]
        )

    def _is_hot(self, start: Column, level: int) -> Column:
        return F.xxhash64(*self._keys, start).isin(self._hot[level])


def _pre_aggregate(rows: DataFrame, sums: Sequence[str]) -> DataFrame:
    if not sums:
        return rows.distinct()
    return rows.groupBy(*rows.drop(*sums).columns).agg(
        *(F.sum(name).alias(name) for name in sums)
    )


def _within_slice_window(keys: Sequence[str], *order_by: Column | str) -> WindowSpec:
    return Window.partitionBy(*keys, "slice").orderBy(*order_by)


def _preceding_slices_window(keys: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
