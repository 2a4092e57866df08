"""Build the alert log and relate its alerts to each other, to stoppages, to reported drifts and to defects."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    lag,
    lit,
    struct,
    try_divide,
    when,
)

from taktline.functions.clock import (
    MINUTE,
    reading_day,
    period_index,
    seconds_between,
    interval_seconds,
)
from taktline.functions.columns import named
from taktline.functions.numeric import indicator
from taktline.functions.readings import (
    breaches_any_spec,
    breaches_spec,
    has_valid_defect_count,
    is_running,
    out_of_control,
    sensor_values,
)
from taktline.operators.spc import with_control_limits
from taktline.plans.intervals import count_events_between
from taktline.plans.lookup import LookupTable
from taktline.plans.scratch import checkpoint_result
from taktline.rules import SPEC_LIMITS, ALERT_CANDIDATE_SIGMAS, SpecLimits
from taktline.schema import ALERTS, MACHINE_DAY_KEYS, SENSORS

SPEC_BREACH = "SPEC_BREACH"
SPC_OUT_OF_CONTROL = "SPC_OUT_OF_CONTROL"
SEVERITY = {SPEC_BREACH: "HIGH", SPC_OUT_OF_CONTROL: "MEDIUM"}

_ALERT_FIELDS = ("type", "sensor", "value", "limit_low", "limit_high", "severity")


def _build_alert_struct(
    alert_type: str, sensor: str, low: Column, high: Column
) -> Column:
    field_values = (
        lit(alert_type),
        lit(sensor),
        col(sensor),
        low,
        high,
        lit(SEVERITY[alert_type]),
    )
    return struct(*named(dict(zip(_ALERT_FIELDS, field_values))))


def _spec_checks(limits: SpecLimits) -> list[Column]:
    return [
        when(
            breaches_spec(sensor, limits),
            _build_alert_struct(
                SPEC_BREACH, sensor, *(lit(float(limit)) for limit in limits[sensor])
            ),
        )
        for sensor in SENSORS
        if sensor in limits
    ]


def _is_out_of_control() -> Column:
    return col("out_of_control") == 1


def _control_check() -> Column:
    return when(
        _is_out_of_control(),
        _build_alert_struct(SPC_OUT_OF_CONTROL, "temperature", col("lcl"), col("ucl")),
    )


def _explode_alerts(readings: DataFrame, checks: list[Column]) -> DataFrame:
    """Evaluate the checks on each reading and return one row per non-null alert."""
    field_ddl = ", ".join(f"{name}: {ALERTS[name]}" for name in _ALERT_FIELDS)
    alert = explode(array(*checks).cast(f"array<struct<{field_ddl}>>"))
    return (
        readings.select("id", "ts", "machine_id", alert.alias("_alert"))
        .filter(col("_alert").isNotNull())
        .select("id", "ts", "machine_id", "_alert.*")
    )


def spec_alerts(readings: DataFrame, limits: SpecLimits = SPEC_LIMITS) -> DataFrame:
    """Return an alert for each RUNNING reading and sensor outside its spec limits. Supports streaming input."""
    return _explode_alerts(
        readings.filter(is_running() & breaches_any_spec(limits)), _spec_checks(limits)
    )


def build_spc_alerts(readings: DataFrame) -> DataFrame:
    """Return an alert for each temperature outside its machine's control limits."""
    return _explode_alerts(
        with_control_limits(readings).filter(_is_out_of_control()), [_control_check()]
    )


def build_alert_log_from_points(
    points: DataFrame, limits: SpecLimits = SPEC_LIMITS
) -> DataFrame:
    """Like :func:`build_alert_log`, but for readings already joined with their control limits."""
    violations = points.filter(_is_out_of_control() | breaches_any_spec(limits))
    return _explode_alerts(violations, [*_spec_checks(limits), _control_check()])


def build_alert_log(readings: DataFrame, limits: SpecLimits = SPEC_LIMITS) -> DataFrame:
    """Return all spec and SPC alerts, each with its reading's ``id``. One reading can raise up to six."""
    return build_alert_log_from_points(with_control_limits(readings), limits)


def find_alert_candidates(
    readings: DataFrame,
    control_limits: LookupTable,
    limits: SpecLimits = SPEC_LIMITS,
    sigmas: float = ALERT_CANDIDATE_SIGMAS,
) -> DataFrame:
    """Return RUNNING readings that breach a spec limit or whose temperature is over ``sigmas`` from the center line.

    Two rows with a null ``id`` hold the min and max of each machine-day's remaining temperatures. As long as that
    range stays within ``control_limits``, the candidates include every reading of that day that raises an alert.
    """
    running = readings.filter(is_running()).select(
        "id", "ts", "machine_id", reading_day(readings), *sensor_values()
    )
    is_outlier = F.abs(col("temperature") - col("center_line")) > sigmas * col("sigma")
    points = control_limits.join(running, "left")
    is_candidate = (is_outlier | breaches_any_spec(limits)).eqNullSafe(True)
    non_candidates_by_day = points.filter(
        ~is_candidate & col("temperature").isNotNull()
    ).groupBy(*MACHINE_DAY_KEYS)
    ranges = non_candidates_by_day.agg(
        array(F.min("temperature"), F.max("temperature")).alias("ends")
    )
    extremes = ranges.select(*MACHINE_DAY_KEYS, explode("ends").alias("temperature"))
    return (
        points.filter(is_candidate)
        .select(*running.columns)
        .unionByName(extremes, allowMissingColumns=True)
    )


def build_alert_log_from_candidates(
    candidates: DataFrame, control_limits: LookupTable, limits: SpecLimits = SPEC_LIMITS
) -> DataFrame:
    """Build the alert log from :func:`find_alert_candidates` output. SPC limits keep changing, so they are left null."""
    points = control_limits.join(candidates.filter(col("id").isNotNull()), "left")
    out_of_control_flag = indicator(
        out_of_control(col("temperature"), col("lcl"), col("ucl"))
    )
    null_limit = lit(None).cast("double")
    return build_alert_log_from_points(
        points.withColumns(
            {
                "out_of_control": out_of_control_flag,
                "lcl": null_limit,
                "ucl": null_limit,
            }
        ),
        limits,
    )


def filter_by_type(alerts: DataFrame, alert_type: str) -> DataFrame:
    """Return the alerts of the given type."""
    if alert_type not in SEVERITY:
        raise ValueError(
            f"Unknown alert type {alert_type!r}; the types are {list(SEVERITY)}"
        )
    return alerts.filter(col("type") == alert_type)


def find_alert_hotspots(alerts: DataFrame, per_mille: int = 5) -> DataFrame:
    """Return the machine and sensor pairs that account for at least ``per_mille`` per thousand alerts.

    Partial aggregation runs before the shuffle, so exact counts cost no more than a sketch would.
    """
    pair_counts = checkpoint_result(
        alerts.groupBy("machine_id", "sensor").agg(count("*").alias("breaches"))
    )
    with_total = pair_counts.withColumn(
        "total_breaches", pair_counts.agg(F.sum("breaches")).scalar()
    )
    return with_total.filter(
        col("breaches") * 1000 >= col("total_breaches") * per_mille
    )


def _alert_type_conditions() -> dict[str, Column]:
    return {
        "spec_count": col("type") == SPEC_BREACH,
        "spc_count": col("type") == SPC_OUT_OF_CONTROL,
    }


def sessionize_alerts(alerts: DataFrame, gap_min: int = 10) -> DataFrame:
    """Group alerts into episodes per machine and sensor, with at most ``gap_min`` minutes between alerts.

    Alerts in the same time bucket of that length always share an episode. They are pre-aggregated, so the window
    processes one row per bucket regardless of how many alerts a machine raises.
    """
    gap_sec = gap_min * MINUTE
    keys = ["machine_id", "sensor"]
    periods = alerts.groupBy(*keys, period_index("ts", gap_sec)).agg(
        F.min("ts").alias("start_time"),
        F.max("ts").alias("end_time"),
        *(
            count_if(condition).alias(name)
            for name, condition in _alert_type_conditions().items()
        ),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )
    window = Window.partitionBy(*keys).orderBy("start_time")
    severity = when(col("spec_count") > 0, SEVERITY[SPEC_BREACH]).otherwise(
        SEVERITY[SPC_OUT_OF_CONTROL]
    )
    return (
        periods.withColumn(
            "_breaks",
            col("start_time")
            > lag("end_time").over(window) + interval_seconds(gap_sec),
        )
        .withColumn("_episode", count_if("_breaks").over(window))
        .groupBy(*keys, "_episode")
        .agg(
            F.min("start_time").alias("start_time"),
            F.max("end_time").alias("end_time"),
            *(F.sum(name).alias(name) for name in _alert_type_conditions()),
            F.min("min_value").alias("min_value"),
            F.max("max_value").alias("max_value"),
        )
        .withColumn("severity", severity)
        .drop("_episode")
    )


def summarize_alerts_before_stoppage(
    stoppages: DataFrame, alerts: DataFrame, lead_min: int = 30
) -> DataFrame:
    """Summarize a machine's alerts in the ``lead_min`` minutes before each stoppage: count, first time, top sensor."""
    alert_counts = count_events_between(
        stoppages.select("stop_id", "machine_id", "start_time", "duration_min"),
        alerts,
        ["machine_id"],
        start=col("start_time") - interval_seconds(lead_min * MINUTE),
        end=col("start_time"),
        counts={sensor: col("sensor") == sensor for sensor in SENSORS},
        include_end=False,
    )
    max_count = greatest(lit(1), *SENSORS)
    return alert_counts.select(
        "stop_id",
        "machine_id",
        "start_time",
        "duration_min",
        sum(col(sensor) for sensor in SENSORS).alias("warnings"),
        col("first_event").alias("first_warning"),
        coalesce(
            *(when(col(sensor) == max_count, sensor) for sensor in sorted(SENSORS))
        ).alias("top_sensor"),
    )


def drift_alert_coverage(labels: DataFrame, alerts: DataFrame) -> DataFrame:
    """Count the alerts raised during each reported drift and compute the delay until the first.

    A label with a null sensor matches alerts on any sensor. Labels without a valid end time are dropped.
    """
    alerts_with_wildcard = alerts.withColumn(
        "sensor", explode(array("sensor", lit(None)))
    )
    alert_counts = count_events_between(
        labels.filter(col("end_ts") >= col("start_ts")).drop("remark"),
        alerts_with_wildcard,
        ["machine_id", "sensor"],
        start=col("start_ts"),
        end=col("end_ts"),
        counts=_alert_type_conditions(),
        include_end=True,
    )
    return alert_counts.select(
        "label_id",
        "machine_id",
        "sensor",
        *_alert_type_conditions(),
        col("first_event").alias("first_alert"),
        (seconds_between("start_ts", "first_event") / MINUTE).alias("delay_min"),
    )


def defects_by_condition(
    readings: DataFrame, limits: SpecLimits = SPEC_LIMITS
) -> DataFrame:
    """Compute each machine's defect rate while out of spec, out of control and normal, with its lift over normal."""
    state = when(breaches_any_spec(limits), "OUT_OF_SPEC").when(
        _is_out_of_control(), "OUT_OF_CONTROL"
    )
    rates = (
        with_control_limits(readings)
        .filter(has_valid_defect_count())
        .groupBy("machine_id", state.otherwise("NORMAL").alias("process_state"))
        .agg(
            count("*").alias("minutes"),
            F.sum("units_produced").alias("units"),
            F.sum("defective_units").alias("defective"),
        )
        .withColumn("defect_rate", col("defective") / col("units"))
    )
    normal_rate = F.max(when(col("process_state") == "NORMAL", col("defect_rate")))
    return rates.withColumn(
        "lift",
        try_divide("defect_rate", normal_rate.over(Window.partitionBy("machine_id"))),
    )
