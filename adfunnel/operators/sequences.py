"""Skew-tolerant window functions over sequences too long for one task.

A standard window sends all rows of a key to one task, which a high-volume visitor, job or topic partition would
overload. Here each sequence is split into consecutive slices that are processed in parallel. Only one or two rows
per slice enter a per-key window, which propagates results across slice boundaries. Results match a standard window.

When most slices hold a single row, nearly every row is a boundary row and slicing multiplies the shuffle volume.
In that case, use `split_by_length` to isolate the few sequences that need slicing.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    lag,
    lead,
    least,
    lit,
    pmod,
    posexplode,
    struct,
    unix_seconds,
    when,
    xxhash64,
)

from adfunnel.functions.event_time import time_bucket
from adfunnel.operators.keyed import grand_total, join_lookup

SLICE_SECONDS = 600


@dataclass(frozen=True)
class Sequences:
    """A window specification with one sequence per value of `keys`, sorted by `order` with nulls first.

    `slice_by` assigns slice numbers and must be non-decreasing within a sequence. If it is None, each sequence is
    processed by a single task.
    """

    keys: Sequence[str]
    order: Sequence[str]
    slice_by: Column | None

    @classmethod
    def in_time(
        cls, keys: Sequence[str], time_col: str = "ts", *tie_breakers: str
    ) -> "Sequences":
        """Create sequences ordered by a timestamp, in ten-minute slices."""
        return cls(
            keys, [time_col, *tie_breakers], time_bucket(time_col, SLICE_SECONDS)
        )

    @classmethod
    def of_events(cls, *keys: str, slice_seconds: int = SLICE_SECONDS) -> "Sequences":
        """Create event sequences ordered by `ts`, then `create_time`. Keys shared by all visitors need short slices."""
        return cls(keys, ["ts", "create_time"], time_bucket("ts", slice_seconds))

    def uncut(self) -> "Sequences":
        """Return a copy with slicing disabled, so operations on the same rows share one shuffle and sort."""
        return replace(self, slice_by=None)

    def split_by_length(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split `df` into short sequences, which can use `uncut`, and long ones. Counts the rows eagerly.

        A sequence is long if it exceeds half of an average shuffle partition, so there are fewer than two long
        sequences per partition regardless of the row count.
        """
        # Hashing handles null and composite keys uniformly. A collision only puts both keys in the same output.
        key_hash = xxhash64(*self.keys)
        lengths = df.groupBy(key_hash.alias("sequence")).count()
        num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        hot_keys = lengths.filter(
            col("count") > grand_total(lengths, F.sum("count")) / (2 * num_partitions)
        )
        is_hot_key = key_hash.isin([row.sequence for row in hot_keys.collect()])
        return df.filter(~is_hot_key), df.filter(is_hot_key)

    def with_previous(self, df: DataFrame, *columns: str) -> DataFrame:
        """Add `previous`, a struct of `columns` from the preceding row; null on a sequence's first row."""
        return self._with_neighbour(df, columns, "previous", lag, lead)

    def with_next(self, df: DataFrame, *columns: str) -> DataFrame:
        """Add `next`, a struct of `columns` from the following row; null on a sequence's last row."""
        return self._with_neighbour(df, columns, "next", lead, lag)

    def with_running(
        self, df: DataFrame, agg_func: Callable[[str], Column], **inputs: str
    ) -> DataFrame:
        """Add a running aggregate for each `output=column`, including the current row and its ties.

        `agg_func` must be able to merge its own partial results: `F.sum`, `F.max` or `F.min`.
        """
        if self.slice_by is None:
            return df.withColumns(
                {
                    output: agg_func(name).over(self._whole())
                    for output, name in inputs.items()
                }
            )
        sliced = df.withColumn("_slice", self.slice_by)
        columns = list(inputs.values())
        preceding_slices = (
            Window.partitionBy(*self.keys)
            .orderBy("_slice")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        # A carry row aggregates all preceding slices. Its order columns are null, so it sorts first in its slice.
        carry_rows = (
            sliced.groupBy(*self.keys, "_slice")
            .agg(*[agg_func(name).alias(name) for name in columns])
            .withColumns(
                {name: agg_func(name).over(preceding_slices) for name in columns}
            )
            .dropna("all", subset=columns)
            .withColumn("_carry", lit(True))
        )
        slice_window = Window.partitionBy(*self.keys, "_slice").orderBy(*self.order)
        return (
            sliced.unionByName(carry_rows, allowMissingColumns=True)
            .withColumns(
                {
                    output: agg_func(name).over(slice_window)
                    for output, name in inputs.items()
                }
            )
            .filter(col("_carry").isNull())
            .drop("_slice", "_carry")
        )

    def with_position(self, df: DataFrame, name: str) -> DataFrame:
        """Add a 1-based row number within each sequence. The ordering must have no ties."""
        return self.with_running(df.withColumn(name, lit(1)), F.sum, **{name: name})

    def _whole(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(*self.order)

    def _with_neighbour(
        self,
        df: DataFrame,
        columns: Sequence[str],
        name: str,
        offset_func: Callable,
        reverse_func: Callable,
    ) -> DataFrame:
        values = struct(*columns)
        if self.slice_by is None:
            return df.withColumn(name, offset_func(values).over(self._whole()))
        window = Window.partitionBy(*self.keys, "_slice").orderBy(*self.order)
        flagged = df.withColumn("_slice", self.slice_by).withColumns(
            {
                name: offset_func(values).over(window),
                "_far_end": reverse_func(lit(True)).over(window).isNull(),
            }
        )
        boundary_rows = (
            flagged.withColumn("_near_end", col(name).isNull())
            .filter(col("_near_end") | col("_far_end"))
            .withColumn(name, offset_func(values).over(self._whole()))
            .filter("_near_end")
        )
        output_cols = [*df.columns, name]
        return (
            flagged.filter(col(name).isNotNull())
            .select(output_cols)
            .union(boundary_rows.select(output_cols))
        )


def with_previous_visitor_event(
    events: DataFrame, columns: Sequence[str], *keys: str
) -> DataFrame:
    """Add `previous`, a struct of `columns` from the preceding event with the same `uid` and `keys`.

    Anonymous events (null `uid`) get a null `previous` and bypass the shuffle and sort.
    """
    lagged = Sequences.of_events("uid", *keys).with_previous(
        events.filter(col("uid").isNotNull()), *columns
    )
    return lagged.unionByName(
        events.filter(col("uid").isNull()), allowMissingColumns=True
    )


def join_as_of(
    df: DataFrame, history: DataFrame, join_keys: Sequence[str], time_col: str = "ts"
) -> DataFrame:
    """Add `latest`, a struct of the most recent `history` row with the same keys at or before each row's time.

    Timestamp ties go to the history row with the greatest values in the remaining columns, compared in order. Null
    timestamps sort first. Both sides are unioned and sorted into one sequence, which avoids a pairwise range join.
    """
    value_cols = [
        name for name in history.columns if name not in (*join_keys, time_col)
    ]
    versions = history.filter(
        least(lit(True), *[col(key).isNotNull() for key in join_keys])
    ).select(*join_keys, time_col, struct(time_col, *value_cols).alias("_version"))
    timeline = df.unionByName(versions, allowMissingColumns=True)
    forward_filled = Sequences.in_time(join_keys, time_col).with_running(
        timeline, F.max, latest="_version"
    )
    return forward_filled.filter(col("_version").isNull()).drop("_version")


def rank_by_size(df: DataFrame, key_col: str, size_col: str, name: str) -> DataFrame:
    """Rank rows with distinct keys consecutively from 1 by descending `size_col`, breaking ties by key hash."""
    salted = df.withColumn(
        "_tier", -col(size_col) * 256 + pmod(xxhash64(key_col), lit(256))
    )
    return (
        Sequences([], ["_tier", key_col], col("_tier"))
        .with_position(salted, name)
        .drop("_tier")
    )


def with_follow_up_flag(
    df: DataFrame, events: DataFrame, keys: Sequence[str], seconds: int, name: str
) -> DataFrame:
    """Add the flag `name`: whether `events` has a row with the same keys and a `ts` 0 to `seconds` later.

    Timestamps are grouped into buckets of that length. Only the last event in a row's bucket and the first in the next
    affect the result, so each row joins a single summary row regardless of the number of follow-up events.
    """
    bucket = time_bucket("ts", seconds)
    epoch_seconds = unix_seconds("ts")
    summaries = (
        events.select(
            *keys, "ts", posexplode(array(bucket, bucket - 1)).alias("_ahead", "_slot")
        )
        .groupBy(*keys, "_slot")
        .agg(
            F.max(when(col("_ahead") == 0, epoch_seconds)).alias("_last_here"),
            F.min(when(col("_ahead") == 1, epoch_seconds)).alias("_first_next"),
        )
    )
    has_follow_up = (col("_last_here") >= epoch_seconds) | (
        col("_first_next") <= epoch_seconds + seconds
    )
    joined = join_lookup(df.withColumn("_slot", bucket), summaries, [*keys, "_slot"])
    return joined.select(*df.columns, has_follow_up.eqNullSafe(True).alias(name))
