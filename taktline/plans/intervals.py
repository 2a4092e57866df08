"""Count or join the timestamped events within intervals without comparing every interval to every event."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_set,
    count_if,
    explode,
    greatest,
    inline,
    lit,
    log,
    sequence,
    struct,
    when,
    xxhash64,
)

from taktline.functions.clock import HOUR, period_index, seconds_between
from taktline.functions.numeric import null_to_zero
from taktline.plans.running import running_min, running_sum, with_running_aggregates
from taktline.plans.scratch import checkpoint_result

_BEFORE_EVENTS, _EVENTS, _AFTER_EVENTS = 0, 1, 2

# Range join bin sizes start at one hour and grow by this factor.
_PERIOD_RATIO = 16.0


def count_events_between(
    intervals: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    start: Column,
    end: Column,
    counts: Mapping[str, Column],
    include_end: bool,
) -> DataFrame:
    """Add event counts between ``start`` and ``end`` to each row of ``intervals``, whose rows must be distinct.

    Events are matched on ``keys`` with null-safe equality and timestamped by ``ts``. ``counts`` maps each output
    column to the condition it counts; ``first_event`` is the timestamp of the earliest event, if any.

    Uses a sweep line: interval endpoints are sorted with the events, and each count is the difference between the
    running counts at both endpoints. The cost is linear in events plus intervals, regardless of length or overlap.
    """
    event_counts = events.groupBy(*keys, "ts").agg(
        lit(_EVENTS).alias("_turn"),
        *(count_if(condition).alias(name) for name, condition in counts.items()),
    )
    endpoints = [
        (start, _BEFORE_EVENTS, -1),
        (end, _AFTER_EVENTS if include_end else _BEFORE_EVENTS, 1),
    ]
    endpoint_structs = [
        struct(ts.alias("ts"), lit(tiebreaker).alias("_turn"), lit(sign).alias("_sign"))
        for ts, tiebreaker, sign in endpoints
    ]
    interval = struct(*intervals.columns)
    endpoint_rows = intervals.select(
        *keys,
        interval.alias("_interval"),
        xxhash64(interval).alias("_spread"),
        inline(array(*endpoint_structs)),
    )
    aggregates = {name: running_sum(null_to_zero(name)) for name in counts}
    aggregates["_next"] = running_min(
        when(col("_turn") == _EVENTS, col("ts"))
    ).backward()
    timeline = checkpoint_result(
        event_counts.unionByName(endpoint_rows, allowMissingColumns=True)
    )
    running_counts = with_running_aggregates(
        timeline, keys, ["ts", "_turn", "_spread"], aggregates
    )

    next_at_start, next_at_end = (
        F.min(when(col("_sign") == sign, col("_next"))) for sign in (-1, 1)
    )
    return (
        running_counts.filter(col("_turn") != _EVENTS)
        .groupBy("_interval")
        .agg(
            *(F.sum(col("_sign") * col(name)).alias(name) for name in counts),
            when(~next_at_start.eqNullSafe(next_at_end), next_at_start).alias(
                "first_event"
            ),
        )
        .select("_interval.*", *counts, "first_event")
    )


def join_events_to_intervals(
    events: DataFrame, intervals: DataFrame, keys: Sequence[str], start: str, end: str
) -> DataFrame:
    """Range join each event to every interval with the same ``keys`` that contains its ``ts``, both ends inclusive.

    Each interval is assigned to the one or two time bins it overlaps, using the smallest bin size that covers its
    duration. Each event probes one bin per size in use. This spreads a hot key over time bins, and neither very long
    intervals nor many short ones produce candidate pairs that are far apart.
    """
    duration_hours = greatest(seconds_between(start, end) / HOUR, lit(1.0))
    bin_size = (
        HOUR * F.pow(_PERIOD_RATIO, ceil(log(_PERIOD_RATIO, duration_hours)))
    ).cast("bigint")
    sized_intervals = intervals.filter(col(start) <= col(end)).withColumn(
        "_length", bin_size
    )
    interval_bins = sequence(
        *(period_index(endpoint, col("_length")) for endpoint in (start, end))
    )
    bin_sizes = lit(sized_intervals.agg(collect_set("_length")).first()[0]).cast(
        "array<bigint>"
    )
    binned_events = events.withColumn("_length", explode(bin_sizes)).withColumn(
        "_period", period_index("ts", col("_length"))
    )
    candidates = binned_events.join(
        sized_intervals.withColumn("_period", explode(interval_bins)),
        [*keys, "_length", "_period"],
    )
    return candidates.filter(col("ts").between(col(start), col(end))).drop(
        "_length", "_period"
    )
