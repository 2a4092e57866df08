"""Statistical process control (SPC): control limits from each machine's own readings, and out-of-control points.

Limits come from RUNNING readings only and use the population standard deviation. Null and NaN values are
skipped, and a constant signal is never out of control.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    greatest,
    inline,
    lag,
    lit,
    signum,
    sqrt,
    struct,
    var_pop,
    when,
)

from taktline.functions.clock import (
    HOUR,
    reading_day,
    period_index,
    period_start,
    interval_seconds,
)
from taktline.functions.columns import any_of, with_pushdown_barrier, named
from taktline.functions.numeric import (
    ROUNDING_TOLERANCE,
    clamp,
    indicator,
    nan_to_null,
    round_half_away,
    stable_mean,
    stable_stddev,
)
from taktline.functions.readings import (
    has_valid_defect_count,
    is_running,
    out_of_control,
    per_sensor_structs,
)
from taktline.operators.readings import plan_running_slices, select_running_values
from taktline.plans.lookup import LookupTable
from taktline.plans.running import (
    merge_moments,
    running_count,
    running_moments,
    with_running_aggregates,
    with_trailing_window,
)
from taktline.plans.salted import join_salted
from taktline.plans.slices import Slices
from taktline.rules import CHART_STEP, CONTROL_SIGMAS
from taktline.schema import SENSORS

CONTROL_LINE_COLUMNS = ("center_line", "ucl", "lcl")

# Western Electric rules as (n, k, s): at least k of the last n points are more than s sigmas out on the same side.
_RUN_RULES = {
    "rule1": (1, 1, 3),
    "rule2": (3, 2, 2),
    "rule3": (5, 4, 1),
    "rule4": (8, 8, 0),
}


def limit_aggregates(
    value: Column | str, sigmas: float = CONTROL_SIGMAS
) -> dict[str, Column]:
    """Return unrounded aggregates for a group's count, centre line, sigma, and upper and lower control limits."""
    center = stable_mean(value)
    sigma = stable_stddev(value)
    return {
        "n": count(value),
        "center_line": center,
        "sigma": sigma,
        "ucl": center + sigmas * sigma,
        "lcl": center - sigmas * sigma,
    }


def control_limits(
    readings: DataFrame, sensor: str = "temperature", sigmas: float = CONTROL_SIGMAS
) -> DataFrame:
    """Compute a sensor's control limits and the timestamp of its latest value per machine. Supports streaming input."""
    return (
        select_running_values(readings, [sensor])
        .filter(col(sensor).isNotNull())
        .groupBy("machine_id")
        .agg(*named(limit_aggregates(sensor, sigmas)), F.max("ts").alias("last_ts"))
    )


def moment_aggregates(value: Column) -> list[Column]:
    """Return aggregates for the ``n``, ``mean``, population ``variance``, ``low`` and ``high`` of a group's values."""
    agg_funcs = {
        "n": count,
        "mean": avg,
        "variance": var_pop,
        "low": F.min,
        "high": F.max,
    }
    return [func(value).alias(name) for name, func in agg_funcs.items()]


def compute_daily_moments(
    readings: DataFrame, sensor: str = "temperature"
) -> DataFrame:
    """Compute a sensor's :func:`moment_aggregates` for each day a machine ran, including days with no sensor values."""
    return (
        readings.filter(is_running())
        .groupBy("machine_id", reading_day(readings))
        .agg(*moment_aggregates(nan_to_null(sensor)))
    )


def compute_pooled_limits(
    daily_moments: DataFrame, sigmas: float = CONTROL_SIGMAS
) -> DataFrame:
    """Pool the output of :func:`compute_daily_moments` into the limits that :func:`control_limits` gives.

    For a constant signal, the centre line is exactly its value and sigma is zero.
    """
    machine_window = Window.partitionBy("machine_id")
    n = col("n")
    with_mean = daily_moments.filter(n > 0).withColumn(
        "_mean",
        F.sum(n * col("mean")).over(machine_window) / F.sum(n).over(machine_window),
    )
    sum_of_squares = F.sum(n * (col("variance") + (col("mean") - col("_mean")) ** 2))
    has_variation = F.min("low") < F.max("high")
    pooled = with_mean.groupBy("machine_id").agg(
        F.sum(n).alias("n"),
        when(has_variation, F.min("_mean"))
        .otherwise(F.min("low"))
        .alias("center_line"),
        when(has_variation, sqrt(sum_of_squares / F.sum(n)))
        .otherwise(0.0)
        .alias("sigma"),
    )
    center = col("center_line")
    half_width = sigmas * col("sigma")
    return pooled.withColumns({"ucl": center + half_width, "lcl": center - half_width})


def build_chart_lines(limits: DataFrame, *extra_cols: str) -> DataFrame:
    """Round ``CONTROL_LINE_COLUMNS`` to three decimals, keeping the unrounded limits for :func:`flag_out_of_control`."""
    unrounded = col("lcl").alias("_low"), col("ucl").alias("_high")
    return limits.select(
        "machine_id",
        *extra_cols,
        *unrounded,
        *(round_half_away(col(line), 3).alias(line) for line in CONTROL_LINE_COLUMNS),
    )


def flag_out_of_control(points: DataFrame, sensor: str = "temperature") -> DataFrame:
    """Add ``out_of_control`` to readings that have been joined to the output of :func:`build_chart_lines`."""
    is_violation = out_of_control(nan_to_null(sensor), col("_low"), col("_high"))
    return points.withColumns(
        {sensor: nan_to_null(sensor), "out_of_control": indicator(is_violation)}
    ).drop("_low", "_high")


def join_stored_limits(readings: DataFrame, limits: DataFrame) -> DataFrame:
    """Join readings to precomputed limits formatted by :func:`build_chart_lines`. Only the requested rows are read."""
    salting_keys = readings.select("machine_id", "id")
    row_counts = limits.select("machine_id", "n")
    return join_salted(
        readings,
        build_chart_lines(limits),
        "machine_id",
        "left",
        salting_keys,
        row_counts,
    )


def with_control_limits(
    readings: DataFrame,
    sensor: str = "temperature",
    sigmas: float = CONTROL_SIGMAS,
    deferred: bool = False,
) -> DataFrame:
    """Return the RUNNING readings with their machine's limits, rounded to three decimals, and ``out_of_control``.

    The flag uses the unrounded limits. By default the limits are computed eagerly so that they can be broadcast.
    With ``deferred`` they are evaluated lazily, as a view requires, at the cost of shuffling the readings.
    """
    chart_lines = build_chart_lines(control_limits(readings, sensor, sigmas))
    running = readings.filter(is_running())
    if deferred:
        points = join_salted(
            running,
            chart_lines,
            "machine_id",
            "left",
            counted=running.select("machine_id", "id"),
        )
    else:
        points = LookupTable(chart_lines, "machine_id").join(running, "left")
    return flag_out_of_control(points, sensor)


def select_control_chart_columns(
    points: DataFrame, sensor: str = "temperature"
) -> DataFrame:
    """Select the control chart columns from the output of :func:`with_control_limits`."""
    return points.select(
        "machine_id", "ts", sensor, *CONTROL_LINE_COLUMNS, "out_of_control"
    )


def count_violations(points: DataFrame) -> DataFrame:
    """Return a single row with the count ``n`` of a chart's out-of-control points."""
    return points.agg(count_if(col("out_of_control") == 1).alias("n"))


def sample_chart_series(
    readings: DataFrame, sensor: str = "temperature", step: int = CHART_STEP
) -> DataFrame:
    """Downsample each machine's control chart to every ``step``-th point. Limits are computed before downsampling."""
    points = with_control_limits(readings, sensor)
    numbered = with_running_aggregates(
        points,
        ["machine_id"],
        ["ts", "id"],
        {"_n": running_count()},
        plan_running_slices(readings),
    )
    return (
        numbered.withColumn("position", col("_n") - 1)
        .filter(col("position") % step == 0)
        .select(
            "machine_id",
            "position",
            "ts",
            sensor,
            *CONTROL_LINE_COLUMNS,
            "out_of_control",
        )
    )


def compute_all_sensor_limits(
    readings: DataFrame, sigmas: float = CONTROL_SIGMAS
) -> DataFrame:
    """Compute control limits and the number of ``violations`` for every machine and sensor that has a value."""
    values = select_running_values(readings)
    limits = LookupTable(
        values.groupBy("machine_id").agg(
            *(
                struct(*named(limit_aggregates(s, sigmas))).alias(f"_{s}")
                for s in SENSORS
            )
        ),
        "machine_id",
    )
    is_violation = {
        s: out_of_control(col(s), col(f"_{s}.lcl"), col(f"_{s}.ucl")) for s in SENSORS
    }
    violations = (
        limits.join(values)
        .groupBy("machine_id")
        .agg(*(count_if(is_violation[s]).alias(s) for s in SENSORS))
    )
    sensor_structs = per_sensor_structs(
        lambda sensor: {"limits": col(f"_{sensor}"), "violations": col(sensor)}
    )
    return (
        limits.join(violations)
        .select("machine_id", inline(sensor_structs))
        .select("machine_id", "sensor", "limits.*", "violations")
        .filter(col("n") > 0)
    )


def apply_run_rules(readings: DataFrame, sensor: str = "temperature") -> DataFrame:
    """Return points that trigger any of the four Western Electric rules, which also detect drift within three sigma."""
    points = select_running_values(readings, [sensor]).filter(col(sensor).isNotNull())
    limits = control_limits(readings, sensor).filter(col("sigma") > 0)
    deviation = col(sensor) - col("center_line")
    tolerance = ROUNDING_TOLERANCE * (F.abs("center_line") + col("sigma"))
    z_score = (
        signum(deviation)
        * greatest(F.abs(deviation) - tolerance, lit(0.0))
        / col("sigma")
    )
    scored = (
        LookupTable(limits, "machine_id")
        .join(points)
        .select(*points.columns, z_score.alias("_z"))
    )
    lookback = max(window_size for window_size, _, _ in _RUN_RULES.values()) - 1

    def build_rule_flags(window: WindowSpec) -> dict[str, Column]:
        recent_z = [
            col("_z"),
            *(lag("_z", offset + 1).over(window) for offset in range(lookback)),
        ]
        sign_aligned_z = [z * signum("_z") for z in recent_z]
        flags = {}
        for name, (window_size, min_count, sigmas) in _RUN_RULES.items():
            # A missing lagged point makes the sum null, so a rule only triggers once its window is full.
            exceedances = sum(
                (z > sigmas).cast("int") for z in sign_aligned_z[:window_size]
            )
            flags[name] = indicator(
                (sign_aligned_z[0] > sigmas) & (exceedances >= min_count)
            )
        return flags

    return (
        with_trailing_window(
            scored,
            ["machine_id"],
            ["ts", "id"],
            lookback,
            build_rule_flags,
            plan_running_slices(readings),
        )
        .filter(any_of(col(rule) == 1 for rule in _RUN_RULES))
        .drop("_z")
    )


def find_trailing_limit_violations(
    readings: DataFrame,
    sensor: str = "temperature",
    hours: int = 8,
    min_points: int = 30,
    sigmas: float = CONTROL_SIGMAS,
) -> DataFrame:
    """Return points outside limits computed from the preceding ``hours``, so that historical flags never change.

    A sliding window would re-aggregate the whole baseline for each point. Instead, time is bucketed into blocks of
    the baseline length, and each value emits two events: one when it enters the baseline, and one a block later when
    it exits. A point's baseline then merges the earlier entries in its block with the exits still to come.
    """
    evaluate_event, enter_event, exit_event = 0, 1, 2
    baseline_sec = hours * HOUR
    events = [
        struct(lit(event_type).alias("_role"), event_ts.alias("_at"))
        for event_type, event_ts in (
            (evaluate_event, col("ts")),
            (enter_event, col("ts")),
            (exit_event, col("ts") + interval_seconds(baseline_sec)),
        )
    ]
    timeline = (
        select_running_values(readings, [sensor])
        .filter(col(sensor).isNotNull())
        .select("id", "machine_id", sensor, inline(array(*events)))
        .withColumn("_block", period_index("_at", baseline_sec))
    )
    event_type = col("_role")
    value = col(sensor)
    order_by = ["_at", "_role", "id"]
    aggregates = {
        "_joined": running_moments(when(event_type == enter_event, value)),
        "_staying": running_moments(when(event_type == exit_event, value)).backward(),
    }
    baseline = col("_baseline")
    half_width = sigmas * sqrt(baseline["variance"])
    return (
        with_running_aggregates(
            timeline,
            ["machine_id", "_block"],
            order_by,
            aggregates,
            Slices.of(timeline, ["machine_id", *order_by]),
        )
        .filter(event_type == evaluate_event)
        .withColumn(
            "_baseline",
            with_pushdown_barrier(merge_moments(col("_staying"), col("_joined"))),
        )
        .filter((baseline["n"] >= min_points) & (baseline["low"] < baseline["high"]))
        .select(
            "id",
            "machine_id",
            col("_at").alias("ts"),
            sensor,
            baseline["n"].alias("baseline_n"),
            baseline["mean"].alias("center_line"),
            (baseline["mean"] + half_width).alias("ucl"),
            (baseline["mean"] - half_width).alias("lcl"),
        )
        .filter(out_of_control(value, col("lcl"), col("ucl")))
    )


def defect_p_chart(readings: DataFrame, sigmas: float = CONTROL_SIGMAS) -> DataFrame:
    """Build a p-chart of each machine's hourly defect rate, with limits that widen for hours of low output."""
    hourly = (
        readings.filter(has_valid_defect_count())
        .groupBy("machine_id", period_index("ts", HOUR).alias("hour_no"))
        .agg(
            F.sum("units_produced").alias("units"),
            F.sum("defective_units").alias("defective"),
        )
    )
    machine_window = Window.partitionBy("machine_id")
    center = col("center_line")
    half_width = sigmas * sqrt(center * (1 - center) / col("units"))
    return (
        hourly.select(
            "machine_id",
            period_start("hour_no", HOUR).alias("hour_start"),
            "units",
            "defective",
            (col("defective") / col("units")).alias("defect_rate"),
            (
                F.sum("defective").over(machine_window)
                / F.sum("units").over(machine_window)
            ).alias("center_line"),
        )
        .withColumns(
            {
                "ucl": clamp(center + half_width, 0.0, 1.0),
                "lcl": clamp(center - half_width, 0.0, 1.0),
            }
        )
        .withColumn(
            "out_of_control",
            indicator(out_of_control(col("defect_rate"), col("lcl"), col("ucl"))),
        )
    )
