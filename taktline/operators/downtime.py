"""Stoppage detection and downtime metrics. A stoppage is a run of consecutive DOWN readings.

Each machine's rows are ordered by timestamp, then id. Only a row with another status ends a run; missing minutes,
day boundaries and shift boundaries do not. Durations are row counts, not elapsed time.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    call_function,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    lag,
    lead,
    lit,
    pmod,
    struct,
    try_divide,
    when,
)

from taktline.functions.clock import DAY, calendar_day, period_index
from taktline.functions.numeric import indicator, null_to_zero, round_half_away
from taktline.functions.readings import is_down, is_planned, is_running
from taktline.plans.lookup import LookupTable
from taktline.plans.running import running_count, running_sum, with_running_aggregates
from taktline.plans.runs import collapse_runs
from taktline.plans.scratch import checkpoint_result
from taktline.plans.slices import DeferredSlices, Slices
from taktline.schema import DOWNTIME_EVENTS

# Periods per day, chosen so that a bitmask with one bit per period fits in a bigint.
_PERIODS = 60


def find_stoppages(
    readings: DataFrame,
    slices: Slices | DeferredSlices | None = None,
    weight: str | None = None,
) -> DataFrame:
    """Return one row per stoppage, keyed by its first reading's id. ``is_open`` is 1 if no reading follows it.

    Each reading counts as one minute, unless ``weight`` names a column holding the minutes per reading.
    """
    timeline = readings.select(
        "machine_id", "ts", "id", is_down().alias("down"), *([weight] if weight else [])
    )
    minutes = col(weight) if weight else lit(1)
    runs = collapse_runs(
        timeline,
        ["machine_id"],
        "down",
        {"duration_min": minutes},
        col("down"),
        slices=slices,
    )
    return _runs_to_stoppages(runs)


def _runs_to_stoppages(down_runs: DataFrame) -> DataFrame:
    return down_runs.select(
        col("first_id").alias("stop_id"),
        *DOWNTIME_EVENTS,
        indicator(col("is_last")).alias("is_open")
    )


def downtime_events(readings: DataFrame) -> DataFrame:
    """Return the machine, start time, end time and duration in minutes of each stoppage."""
    return find_stoppages(readings).select(*DOWNTIME_EVENTS)


def filter_stoppage_context(readings: DataFrame) -> DataFrame:
    """Filter to the readings that :func:`find_stoppages` needs, without sorting or shuffling the rest.

    For each machine-day, keep the first period, every period with downtime, and the next non-empty period after each
    of those with downtime. This covers every DOWN reading and the first reading of every run between stoppages.
    """
    day_keys = {"_machine": col("machine_id"), "_day": calendar_day()}
    bit_index = pmod(period_index("ts", DAY // _PERIODS), lit(_PERIODS)).cast("int")
    keyed = readings.withColumns(
        {
            **day_keys,
            "_period": call_function("shiftleft", lit(1).cast("bigint"), bit_index),
        }
    )
    period_bit = col("_period")
    seen_mask = col("_seen")
    down_mask = col("_down")
    daily_masks = keyed.groupBy(*day_keys).agg(
        bit_or(period_bit).alias("_seen"),
        bit_or(when(~is_down(), 0).otherwise(period_bit)).alias("_down"),
    )
    # The two bitmasks of earlier periods are disjoint, so the larger one contains the most recent period.
    follows_downtime = down_mask.bitwiseAND(period_bit - 1) >= (
        seen_mask - down_mask
    ).bitwiseAND(period_bit - 1)
    is_relevant = coalesce(
        (down_mask.bitwiseAND(period_bit) != 0) | follows_downtime, lit(True)
    )
    return (
        LookupTable(daily_masks, *day_keys)
        .join(keyed, "left")
        .filter(is_relevant)
        .select(*readings.columns)
    )


def compute_daily_downtime_runs(readings: DataFrame) -> DataFrame:
    """Collapse each machine's readings into alternating ``down`` and not-down runs, split at midnight."""
    timeline = readings.select(
        "machine_id",
        calendar_day().alias("day"),
        "ts",
        "id",
        is_down().alias("down"),
        "planned",
    )
    sums = {"duration_min": lit(1), "planned_min": indicator(is_planned())}
    return collapse_runs(timeline, ["machine_id", "day"], "down", sums)


def merge_boundary_stoppages(boundary_runs: DataFrame) -> DataFrame:
    """Merge each day's first and last runs into the stoppages that include a day's first or last reading.

    The output has the same columns as :func:`find_stoppages`.
    """
    window = Window.partitionBy("machine_id").orderBy("day", desc("is_first"))
    is_continuation = col("is_first") & lag("down", default=False).over(window)
    runs = (
        boundary_runs.withColumns(
            {"_starts": ~is_continuation, "is_last": lead("down").over(window).isNull()}
        )
        .filter("down")
        .withColumn("_run", count_if("_starts").over(window))
        .groupBy("machine_id", "_run")
        .agg(
            F.min(when(col("_starts"), col("first_id"))).alias("first_id"),
            F.min("start_time").alias("start_time"),
            F.max("end_time").alias("end_time"),
            F.sum("duration_min").alias("duration_min"),
            F.max("is_last").alias("is_last"),
        )
    )
    return _runs_to_stoppages(runs)


def summarize_downtime(events: DataFrame) -> DataFrame:
    """Return the stoppage count and the total, mean and maximum duration for each machine with downtime."""
    return events.groupBy("machine_id").agg(
        *_summary_aggregates(F.count("*"), F.sum("duration_min"))
    )


def build_retractable_summary(duration_counts: DataFrame) -> DataFrame:
    """Build the :func:`summarize_downtime` output from stoppage counts (``times``) per machine and ``duration_min``.

    Each row stores its duration histogram in ``lengths``, so the summary can be updated incrementally without
    rereading the stoppages. Negative counts retract stoppages, and the maximum stays correct when the longest is
    retracted. A machine with ``m`` minutes of downtime has fewer than ``sqrt(2 m)`` distinct durations.
    """
    count = col("times")
    histogram = (
        duration_counts.groupBy("machine_id", "duration_min")
        .agg(F.sum(count).alias("times"))
        .filter(count > 0)
    )
    aggs = _summary_aggregates(F.sum(count), F.sum(count * col("duration_min")))
    return histogram.groupBy("machine_id").agg(
        *aggs, collect_list(struct("duration_min", count)).alias("lengths")
    )


def _summary_aggregates(count: Column, total: Column) -> list[Column]:
    return [
        count.alias("stoppages"),
        total.alias("total_downtime_min"),
        (round_half_away(total * 10 / count, 0) / 10).alias("avg_stoppage_min"),
        F.max("duration_min").alias("longest_stoppage_min"),
    ]


def aggregate_stoppages_by_start_day(events: DataFrame) -> DataFrame:
    """Return the stoppage count and downtime minutes per machine and start day."""
    by_start_day = events.groupBy("machine_id", calendar_day("start_time").alias("day"))
    return by_start_day.agg(
        F.count("*").alias("stoppages"), F.sum("duration_min").alias("downtime_min")
    )


def compute_downtime_totals(readings: DataFrame) -> DataFrame:
    """Return ``total_downtime_min`` for each machine with downtime. Unlike the full summary, this needs no sort."""
    return (
        readings.filter(is_down())
        .groupBy("machine_id")
        .agg(F.count("*").alias("total_downtime_min"))
    )


def downtime_pareto(totals: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Rank machines by descending ``total_downtime_min`` and add the cumulative percentage, per ``within`` group."""
    minutes = col("total_downtime_min")
    machines = checkpoint_result(
        totals.select(*within, "machine_id", minutes, (-minutes).alias("_falling"))
    )
    aggs = {
        "position": running_count(),
        "_so_far": running_sum(minutes),
        "_from_here": running_sum(minutes).backward(),
    }
    ranked = with_running_aggregates(machines, within, ["_falling", "machine_id"], aggs)
    cumulative_pct = (
        col("_so_far") * 100 / (col("_so_far") + col("_from_here") - minutes)
    )
    return ranked.select(
        *within,
        "machine_id",
        "position",
        minutes,
        cumulative_pct.alias("cumulative_pct")
    )


def downtime_by_day(readings: DataFrame) -> DataFrame:
    """Return downtime minutes (total and in planned time) and started and active stoppage counts per machine-day."""
    down = col("down")
    daily = (
        compute_daily_downtime_runs(readings)
        .groupBy("machine_id", "day")
        .agg(
            F.sum(when(down, col("duration_min"))).alias("down_min"),
            F.sum(when(down, col("planned_min"))).alias("planned_down_min"),
            count_if(down).alias("stoppages_active"),
            F.max(down & col("is_first")).alias("_opens_down"),
            F.max(down & col("is_last")).alias("_ends_down"),
        )
    )
    has_carryover = col("_opens_down") & lag("_ends_down").over(
        Window.partitionBy("machine_id").orderBy("day")
    )
    return daily.select(
        "machine_id",
        "day",
        "down_min",
        "planned_down_min",
        (col("stoppages_active") - indicator(has_carryover)).alias("stoppages_started"),
        "stoppages_active",
    ).filter(col("stoppages_active") > 0)


def status_runs(readings: DataFrame) -> DataFrame:
    """Collapse each machine's consecutive readings with the same status into numbered runs.

    ``grp`` is the gaps-and-islands group key: the count of the machine's earlier readings with a different status.
    """
    timeline = readings.select("machine_id", "ts", "id", "status")
    runs = checkpoint_result(
        collapse_runs(timeline, ["machine_id"], "status", {"duration_min": lit(1)})
    )
    order_by = ["start_time", "first_id"]
    cum_min = running_sum(col("duration_min"))
    numbered = with_running_aggregates(
        runs, ["machine_id"], order_by, {"run_no": running_count(), "_all": cum_min}
    )
    status_slices = Slices.of(runs, ["machine_id", "status", *order_by])
    numbered = with_running_aggregates(
        numbered, ["machine_id", "status"], order_by, {"_alike": cum_min}, status_slices
    )
    grp = (col("_all") - col("_alike")).alias("grp")
    return numbered.select(
        "machine_id", "run_no", "status", grp, "start_time", "end_time", "duration_min"
    )


def machine_reliability(readings: DataFrame) -> DataFrame:
    """Compute mean running time between failures, mean time to repair and repair-time percentiles per machine.

    Percentiles are computed from a duration histogram. ``n`` readings produce fewer than ``sqrt(2n)`` distinct
    durations, so each machine's window partition stays small.
    """
    machine_window = Window.partitionBy("machine_id")
    histogram = (
        downtime_events(readings)
        .groupBy("machine_id", "duration_min")
        .agg(F.count("*").alias("_n"))
        .withColumn("_up_to", F.sum("_n").over(machine_window.orderBy("duration_min")))
        .withColumn("_all", F.sum("_n").over(machine_window))
    )

    def percentile(pct: int) -> Column:
        return F.min(
            when(col("_up_to") * 100 >= col("_all") * pct, col("duration_min"))
        )

    repair_stats = histogram.groupBy("machine_id").agg(
        F.sum("_n").alias("stoppages"),
        (F.sum(col("_n") * col("duration_min")) / F.sum("_n")).alias("mttr_min"),
        percentile(50).alias("median_repair_min"),
        percentile(90).alias("p90_repair_min"),
    )
    uptime = readings.groupBy("machine_id").agg(
        count_if(is_running()).alias("running_min")
    )
    return uptime.join(repair_stats, "machine_id", "left").select(
        "machine_id",
        "running_min",
        null_to_zero("stoppages").alias("stoppages"),
        try_divide("running_min", "stoppages").alias("mtbf_min"),
        "mttr_min",
        "median_repair_min",
        "p90_repair_min",
    )
