"""Detect sensor drift without labels or nominal levels by comparing each machine with its own baseline."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    explode,
    floor,
    inline,
    lag,
    median,
    percentile,
    posexplode,
    sequence,
    signum,
    size,
    sort_array,
    stddev,
    struct,
    try_divide,
    when,
)

from taktline.functions.clock import MINUTE, period_index, period_start
from taktline.functions.numeric import clamp, varies
from taktline.functions.readings import per_sensor_structs
from taktline.operators.readings import select_running_values
from taktline.plans.running import (
    running_sum,
    with_running_aggregates,
    with_trailing_window,
)
from taktline.plans.scratch import Scratch
from taktline.plans.slices import Slices, get_min_slice_rows, repartition_by_keys
from taktline.schema import SENSORS

# Running minutes on each side of the centred moving average.
_SMOOTHING_WINDOW = 4

# Cap each minute's z-score so that a spike or a broken probe can't trigger an episode.
_MAX_SIGMAS = 4.0

# Minimum number of minutes needed to estimate an hour's noise.
_MIN_MINUTES = 5

_MACHINE_HOUR_KEYS = ["machine_id", "hour_no"]
_SERIES_KEYS = ["machine_id", "sensor", "side"]


def detect_drift_episodes(
    readings: DataFrame,
    context_hours: int = 5,
    edge_sigmas: float = 1.25,
    peak_sigmas: float = 2.5,
    min_minutes: int = 8,
    max_pause_min: int = 60,
) -> DataFrame:
    """Return one row per machine, sensor and drift episode, with its first and last minute, direction and magnitude.

    The baseline is the median of the hourly medians within ``context_hours`` running hours. It tracks wear and
    permanent level shifts but not transient drift. Noise is the machine's median hourly standard deviation.

    An episode is at least ``min_minutes`` running minutes whose smoothed level stays ``edge_sigmas`` to one side
    of the baseline and reaches ``peak_sigmas``. It continues across stops of up to ``max_pause_min`` minutes.

    Readings are first averaged per minute, so the number of stations reporting under an id doesn't matter. Minutes are
    then processed in blocks and slices to spread a long history across tasks; only hourly aggregates are partitioned
    by machine alone.
    """
    spark = readings.sparkSession
    running = select_running_values(readings)
    row_count = running.count()
    with Scratch(spark) as scratch:
        hourly = scratch.stage(_hourly_stats(running, row_count))
        baseline = _rolling_baseline(hourly.drop("means"), context_hours)
        deviations = _baseline_deviations(
            hourly.select(*_MACHINE_HOUR_KEYS, "means"), baseline, row_count
        )
        flagged = deviations.filter(F.abs("smoothed") > edge_sigmas).withColumn(
            "side", signum("smoothed").cast("int")
        )
        episodes = (
            _assign_episode_ids(scratch.stage(flagged), max_pause_min, scratch)
            # Smoothing blurs episode boundaries, so keep only minutes whose raw z-score also exceeds the threshold.
            .filter(col("sigmas") * col("side") > edge_sigmas)
            .groupBy(*_SERIES_KEYS, "episode")
            .agg(
                period_start(F.min("minute_no"), MINUTE).alias("start_time"),
                period_start(F.max("minute_no"), MINUTE).alias("end_time"),
                count("*").alias("minutes"),
                when(col("side") > 0, "UP").otherwise("DOWN").alias("direction"),
                avg("normal").alias("normal_level"),
                median("value").alias("drift_level"),
                median("sigmas").alias("shift_sigmas"),
                F.max(F.abs("smoothed")).alias("peak"),
            )
            .filter((col("minutes") >= min_minutes) & (col("peak") >= peak_sigmas))
        )
        return Scratch(spark).stage(episodes.drop("side", "episode", "peak"))


def _hourly_stats(running: DataFrame, row_count: int) -> DataFrame:
    """Compute each machine-hour's median and standard deviation, plus a time-ordered array of per-minute ``means``.

    Packing minutes into one array per hour avoids repeating the keys and hourly statistics for each minute downstream.
    """
    minute_means = (
        running.groupBy("machine_id", period_index("ts", MINUTE).alias("minute_no"))
        .agg(*(avg(s).alias(s) for s in SENSORS))
        .withColumn("hour_no", floor(col("minute_no") / 60))
    )
    # Repartition before aggregating: a partial median buffer is larger to shuffle than the values it holds.
    return (
        repartition_by_keys(minute_means, _MACHINE_HOUR_KEYS, row_count)
        .groupBy(*_MACHINE_HOUR_KEYS)
        .agg(
            sort_array(collect_list(struct("minute_no", *SENSORS))).alias("means"),
            count("*").alias("minutes"),
            *(median(s).alias(f"{s}_normal") for s in SENSORS),
            *(
                when(varies(s) & (count(s) >= _MIN_MINUTES), stddev(s)).alias(
                    f"{s}_noise"
                )
                for s in SENSORS
            ),
        )
    )


def _rolling_baseline(hourly: DataFrame, context_hours: int) -> DataFrame:
    """Compute ``<sensor>_normal``, ``<sensor>_noise`` and the cumulative ``minutes_before`` for each machine-hour."""
    window = Window.partitionBy("machine_id").orderBy("hour_no")
    frames = {
        "normal": window.rowsBetween(-context_hours, context_hours),
        "noise": window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        ),
    }
    medians = {
        f"{sensor}_{stat}": percentile(f"{sensor}_{stat}", 0.5).over(frame)
        for sensor in SENSORS
        for stat, frame in frames.items()
    }
    minutes_before = F.sum("minutes").over(window) - col("minutes")
    return hourly.withColumns({**medians, "minutes_before": minutes_before}).drop(
        "minutes"
    )


def _baseline_deviations(
    hourly: DataFrame, baseline: DataFrame, row_count: int
) -> DataFrame:
    """Return one row per minute and sensor with its raw (``sigmas``) and ``smoothed`` z-score against the baseline.

    Smoothing is partitioned into blocks of a machine's running minutes. Hours near a block boundary are replicated
    into the adjacent block so that windows are complete.
    """
    block_rows = max(get_min_slice_rows(hourly.sparkSession), 2 * _SMOOTHING_WINDOW)
    offset = col("minutes_before")
    window = (
        Window.partitionBy("machine_id", "block")
        .orderBy("row_no")
        .rowsBetween(-_SMOOTHING_WINDOW, _SMOOTHING_WINDOW)
    )

    def block_index(row_no: Column) -> Column:
        return floor(row_no / block_rows)

    def build_sensor_fields(sensor: str) -> dict[str, Column]:
        z_score = try_divide(col(sensor) - col(f"{sensor}_normal"), f"{sensor}_noise")
        return {
            "value": col(sensor),
            "normal": col(f"{sensor}_normal"),
            "sigmas": z_score,
            "smoothed": avg(clamp(z_score, -_MAX_SIGMAS, _MAX_SIGMAS)).over(window),
        }

    blocks = sequence(
        block_index(offset + 1 - _SMOOTHING_WINDOW),
        block_index(offset + size("means") + _SMOOTHING_WINDOW),
    )
    with_blocks = (
        repartition_by_keys(hourly, _MACHINE_HOUR_KEYS, row_count)
        .join(baseline, _MACHINE_HOUR_KEYS)
        .withColumn("block", explode(blocks))
    )
    return (
        repartition_by_keys(with_blocks, ["machine_id", "block"], row_count)
        .select("*", posexplode("means").alias("index", "minute"))
        .select(
            *baseline.columns,
            "block",
            "minute.*",
            (offset + col("index") + 1).alias("row_no"),
        )
        .withColumn("sensors", per_sensor_structs(build_sensor_fields))
        .filter(col("block") == block_index(col("row_no")))
        .select("machine_id", "minute_no", "row_no", inline("sensors"))
    )


def _assign_episode_ids(
    flagged: DataFrame, max_pause_min: int, scratch: Scratch
) -> DataFrame:
    """Sessionize flagged minutes into episodes in which a sensor stays on one side of its baseline."""

    def flag_episode_starts(window: WindowSpec) -> dict[str, Column]:
        has_row_gap = col("row_no") - lag("row_no").over(window) > _SMOOTHING_WINDOW
        has_time_gap = col("minute_no") - lag("minute_no").over(window) > max_pause_min
        return {"breaks": when(has_row_gap | has_time_gap, 1).otherwise(0)}

    slices = Slices.of(flagged, [*_SERIES_KEYS, "minute_no"])
    with_breaks = scratch.stage(
        with_trailing_window(
            flagged, _SERIES_KEYS, ["minute_no"], 1, flag_episode_starts, slices
        )
    )
    return with_running_aggregates(
        with_breaks,
        _SERIES_KEYS,
        ["minute_no"],
        {"episode": running_sum(col("breaks"))},
        slices,
    )
