"""Overall equipment effectiveness (OEE): availability times performance times quality."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat,
    count,
    count_if,
    grouping,
    least,
    lit,
    row_number,
    try_divide,
    unix_date,
    when,
)

from taktline.functions.clock import (
    HOUR,
    reading_day,
    calendar_day,
    period_index,
    period_start,
)
from taktline.functions.columns import named
from taktline.functions.numeric import (
    BASIS_POINTS,
    to_basis_points,
    mean_per_mille,
    mean_ratio,
    null_to_zero,
    nan_to_null,
    round_half_away,
)
from taktline.functions.readings import is_down, is_planned, is_running
from taktline.rules import (
    OEE_TARGET_PCT,
    SHIFT_CHANGE_HOUR,
    SHIFT_END_HOUR,
    SHIFT_START_HOUR,
)
from taktline.schema import OEE_FACTORS, OEE_RATIOS

_TOTAL_COLUMNS = ("running_min", "planned_min", "total_units", "good_units")


def aggregate_production(
    readings: DataFrame, *periods: Column, also: Sequence[Column] = ()
) -> DataFrame:
    """Aggregate minutes, units and the maximum ideal cycle time per machine and period. Supports streaming input.

    ``running_min`` is null rather than 0 when the machine never ran, so the period's ratios are also null
    and are excluded from averages. ``also`` lists additional aggregates to compute in the same pass.
    """
    return readings.groupBy("machine_id", *periods).agg(
        F.sum(when(is_running(), 1)).alias("running_min"),
        F.sum("planned").alias("planned_min"),
        F.sum("units_produced").alias("total_units"),
        F.sum("good_units").alias("good_units"),
        F.max(nan_to_null("ideal_cycle_time_sec")).alias("ideal_cycle_sec"),
        count_if(is_down()).alias("down_min"),
        count_if(is_down() & is_planned()).alias("breakdown_min"),
        count("*").alias("readings"),
        *also,
    )


def aggregate_production_daily(readings: DataFrame) -> DataFrame:
    """Apply :func:`aggregate_production` per calendar day."""
    return aggregate_production(readings, reading_day(readings))


def aggregate_production_hourly(readings: DataFrame) -> DataFrame:
    """Apply :func:`aggregate_production` per clock hour, indexed by ``hour_no``."""
    return aggregate_production(readings, period_index("ts", HOUR).alias("hour_no"))


def _oee_ratio_columns() -> dict[str, Column]:
    availability = try_divide("running_min", "planned_min")
    performance = try_divide(
        col("ideal_cycle_sec") * col("total_units"), col("running_min") * 60
    )
    quality = try_divide("good_units", "total_units")
    return dict(
        zip(
            OEE_RATIOS,
            (availability, performance, quality, availability * performance * quality),
        )
    )


def daily_figures(readings: DataFrame, *also: Column) -> DataFrame:
    """Compute the daily metrics for reports: :func:`aggregate_production_daily` plus OEE ratios to four decimals."""
    return _with_oee_ratios(
        aggregate_production(readings, reading_day(readings), also=also)
    )


def compute_daily_metrics_from_hourly(hourly: DataFrame) -> DataFrame:
    """Roll up :func:`aggregate_production_hourly` output to :func:`daily_figures` without rescanning the readings."""
    metric_cols = [
        name for name in hourly.columns if name not in ("machine_id", "hour_no")
    ]
    aggs = {
        name: F.max(name) if name == "ideal_cycle_sec" else F.sum(name)
        for name in metric_cols
    }
    day = calendar_day(period_start("hour_no", HOUR)).alias("day")
    return _with_oee_ratios(hourly.groupBy("machine_id", day).agg(*named(aggs)))


def _with_oee_ratios(daily: DataFrame) -> DataFrame:
    return daily.withColumns(
        {
            name: round_half_away(ratio, 4)
            for name, ratio in _oee_ratio_columns().items()
        }
    )


def oee_daily(readings: DataFrame) -> DataFrame:
    """Compute OEE and its factors per machine and day. Division by zero gives null; ratios are not capped at 1."""
    return daily_figures(readings).select(
        "machine_id", "day", *_TOTAL_COLUMNS, *OEE_RATIOS
    )


def compute_oee_by_shift(
    readings: DataFrame,
    start_hour: int = SHIFT_START_HOUR,
    change_hour: int = SHIFT_CHANGE_HOUR,
    end_hour: int = SHIFT_END_HOUR,
) -> DataFrame:
    """Compute unrounded OEE per machine, day and shift (``EARLY``, ``LATE``, or ``OFF`` outside shift hours)."""
    hour = F.hour("ts")
    shift = when((hour < start_hour) | (hour >= end_hour), "OFF").when(
        hour < change_hour, "EARLY"
    )
    totals = aggregate_production(
        readings, calendar_day().alias("day"), shift.otherwise("LATE").alias("shift")
    )
    return totals.select(
        "machine_id", "day", "shift", *_TOTAL_COLUMNS, *named(_oee_ratio_columns())
    )


def compute_oee_losses(readings: DataFrame) -> DataFrame:
    """Split each machine-day's planned minutes into four loss categories and productive minutes."""
    running_min = null_to_zero("running_min")
    ideal_cycle_sec = col("ideal_cycle_sec")
    total_units = col("total_units")
    good_units = col("good_units")
    return aggregate_production_daily(readings).select(
        "machine_id",
        "day",
        "planned_min",
        "breakdown_min",
        (col("planned_min") - running_min - col("breakdown_min")).alias(
            "other_stop_min"
        ),
        (running_min - ideal_cycle_sec * total_units / 60).alias("speed_loss_min"),
        (ideal_cycle_sec * (total_units - good_units) / 60).alias("quality_loss_min"),
        (ideal_cycle_sec * good_units / 60).alias("productive_min"),
    )


def oee_rollup(readings: DataFrame, machines: DataFrame) -> DataFrame:
    """Compute time-weighted OEE per line and for the plant, by day and overall.

    Unlike a mean of daily ratios, this includes days spent fully down. Machines without a line are grouped together.
    """
    required_cols = ["planned_min", "total_units", "good_units", "ideal_cycle_sec"]
    daily = aggregate_production_daily(readings).dropna(subset=required_cols)
    running_min = F.sum(null_to_zero("running_min"))
    planned_min = F.sum("planned_min")
    ideal_sec = F.sum(col("ideal_cycle_sec") * col("total_units"))
    good_sec = F.sum(col("ideal_cycle_sec") * col("good_units"))
    level = concat(
        when(grouping("line_id") == 0, "LINE").otherwise("PLANT"),
        when(grouping("day") == 0, "_DAY").otherwise(""),
    )
    return (
        daily.join(machines.select("machine_id", "line_id"), "machine_id", "left")
        .cube("line_id", "day")
        .agg(
            level.alias("level"),
            count("*").alias("machine_days"),
            try_divide(running_min, planned_min).alias("availability"),
            try_divide(ideal_sec, running_min * 60).alias("performance"),
            try_divide(good_sec, ideal_sec).alias("quality"),
            try_divide(good_sec, planned_min * 60).alias("oee"),
        )
        .select("level", "line_id", "day", "machine_days", *OEE_RATIOS)
    )


def compute_oee_by_machine(daily: DataFrame) -> DataFrame:
    """Compute the unweighted mean of each of the four daily ratios per machine, rounded to three decimals."""
    return daily.groupBy("machine_id").agg(
        *((mean_per_mille(r) / 1000).alias(r) for r in OEE_RATIOS)
    )


def oee_components(daily: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Compute mean daily availability, performance and quality percentages, grouped by ``within`` and machine."""
    return daily.groupBy(*within, "machine_id").agg(
        *((mean_ratio(r) * 100).alias(f"{r}_pct") for r in OEE_FACTORS)
    )


def oee_trend(
    daily: DataFrame, target_pct: float = OEE_TARGET_PCT, within: Sequence[str] = ()
) -> DataFrame:
    """Return daily OEE and its target as percentages, passing through the ``within`` columns."""
    return daily.select(
        *within,
        "machine_id",
        "day",
        (col("oee") * 100).alias("oee_pct"),
        lit(float(target_pct)).alias("target_pct"),
    )


def compute_oee_moving_trend(
    daily: DataFrame, window_days: int = 3, target_pct: float = OEE_TARGET_PCT
) -> DataFrame:
    """Return daily OEE with the previous day's value, a calendar-day moving average and the below-target streak."""
    date_window = Window.partitionBy("machine_id").orderBy("_date_no")
    moving_avg = (
        avg(to_basis_points("oee")).over(date_window.rangeBetween(1 - window_days, 0))
        / BASIS_POINTS
    )
    on_target = col("oee").isNull() | (col("oee") >= target_pct / 100)
    last_on_target = F.max(when(on_target, col("_row"))).over(date_window)
    return (
        daily.withColumn("_date_no", unix_date("day"))
        .withColumn("_row", count("*").over(date_window))
        .select(
            "machine_id",
            "day",
            "oee",
            F.max("oee").over(date_window.rangeBetween(-1, -1)).alias("previous_oee"),
            moving_avg.alias("moving_oee"),
            (col("_row") - null_to_zero(last_on_target)).alias("days_below_target"),
        )
    )


def find_lowest_oee_machines(daily: DataFrame, k: int = 5) -> DataFrame:
    """Return the ``k`` machines with the lowest OEE per day, along with each machine's lowest OEE factor.

    Spark also applies the limit before the shuffle, so a day's task receives at most ``k`` rows per input partition.
    """
    position = row_number().over(Window.partitionBy("day").orderBy("oee", "machine_id"))
    lowest_value = least(*OEE_FACTORS)
    lowest_factor = coalesce(
        *(when(col(factor) == lowest_value, factor) for factor in OEE_FACTORS)
    )
    return (
        daily.filter(col("oee").isNotNull())
        .select(
            "day",
            position.alias("position"),
            "machine_id",
            "oee",
            lowest_factor.alias("weakest"),
            lowest_value.alias("weakest_value"),
        )
        .filter(col("position") <= k)
    )
