"""Data quality checks for problems in the readings that would silently distort the metrics."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    call_function,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    floor,
    getbit,
    greatest,
    inline,
    isnan,
    lag,
    least,
    lit,
    minute,
    sequence,
    shiftleft,
    shiftright,
    struct,
    try_add,
    when,
    xxhash64,
)

from taktline.functions.clock import DAY, HOUR, MINUTE, period_index, period_start
from taktline.functions.columns import any_of
from taktline.functions.numeric import null_to_zero, nan_to_null
from taktline.functions.readings import per_sensor_structs
from taktline.operators.readings import plan_running_slices, select_running_values
from taktline.plans.lookup import LookupTable
from taktline.plans.running import running_max, with_running_aggregates
from taktline.plans.runs import collapse_runs
from taktline.plans.scratch import checkpoint_result
from taktline.plans.slices import SLICE_COL
from taktline.rules import SHIFT_END_HOUR, SHIFT_START_HOUR
from taktline.schema import READING_FIELDS, RUNNING, SENSORS, STATUSES, UNIT_COUNTS


def _row_quality_checks() -> dict[str, Column]:
    missing_count = any_of(col(count_col).isNull() for count_col in UNIT_COUNTS)
    counts_match = try_add("good_units", "defective_units").eqNullSafe(
        col("units_produced")
    )
    return {
        "unknown_status": ~col("status").isin(*STATUSES),
        "missing_sensor": any_of(nan_to_null(sensor).isNull() for sensor in SENSORS),
        "missing_count": missing_count,
        "negative_count": least(*UNIT_COUNTS) < 0,
        "count_mismatch": ~missing_count & ~counts_match,
        "units_while_stopped": (col("units_produced") > 0) & (col("status") != RUNNING),
    }


def readings_audit(readings: DataFrame) -> DataFrame:
    """Count the readings that fail each data quality check, per machine.

    ``repeated_ts`` counts rows that duplicate an earlier row's timestamp, and ``late_rows`` those that
    arrived after a row with a later timestamp.
    """
    failure_counts = readings.groupBy("machine_id").agg(
        count("*").alias("readings"),
        *(
            count_if(condition).alias(name)
            for name, condition in _row_quality_checks().items()
        ),
    )
    arrivals = readings.select("machine_id", "id", "ts")
    duplicate_counts = arrivals.groupBy("machine_id").agg(
        (count("*") - count_distinct("ts")).alias("repeated_ts")
    )
    late_counts = (
        with_running_aggregates(
            arrivals, ["machine_id"], ["id"], {"_latest": running_max(col("ts"))}
        )
        .groupBy("machine_id")
        .agg(count_if(col("ts") < col("_latest")).alias("late_rows"))
    )
    return failure_counts.join(duplicate_counts, "machine_id").join(
        late_counts, "machine_id"
    )


def find_duplicate_readings(readings: DataFrame) -> DataFrame:
    """Return readings that duplicate an earlier one in every field but ``id``, each with the ``original_id``.

    A content hash narrows the search to candidate duplicates, which are then compared on all fields.
    """
    content_cols = [
        nan_to_null(name) if dtype == "double" else col(name)
        for name, dtype in READING_FIELDS.items()
    ]
    hashed = readings.withColumn("_hash", xxhash64(*content_cols))
    duplicate_hashes = (
        hashed.groupBy("_hash").count().filter(col("count") > 1).select("_hash")
    )
    reading = struct(
        *(value.alias(name) for name, value in zip(READING_FIELDS, content_cols))
    )
    candidates = checkpoint_result(
        LookupTable(duplicate_hashes, "_hash")
        .join(hashed, "semi")
        .select("id", reading.alias("reading"))
    )
    originals = candidates.groupBy("reading").agg(F.min("id").alias("original_id"))
    return (
        LookupTable(originals, "reading")
        .join(candidates)
        .filter(col("id") > col("original_id"))
        .select(
            "id",
            "reading.machine_id",
            "reading.ts",
            "reading.units_produced",
            "original_id",
        )
    )


def find_reading_gaps(
    readings: DataFrame,
    start_hour: int = SHIFT_START_HOUR,
    end_hour: int = SHIFT_END_HOUR,
) -> DataFrame:
    """Find gaps in each machine's readings, with the minutes missing in total and within shift hours.

    The covered minutes of a machine-hour are shuffled as one 60-bit bitmask rather than one row per minute.
    """
    minute_bit = call_function("shiftleft", lit(1).cast("bigint"), minute("ts"))
    hourly_masks = readings.groupBy(
        "machine_id", period_index("ts", HOUR).alias("hour_no")
    ).agg(bit_or(minute_bit).alias("covered"))
    follows_covered = getbit(shiftleft("covered", 1), "offset") == 1
    precedes_covered = getbit(shiftright("covered", 1), "offset") == 1
    boundaries = (
        hourly_masks.withColumn("offset", explode(sequence(lit(0), lit(59))))
        .filter(
            (getbit("covered", "offset") == 1) & ~(follows_covered & precedes_covered)
        )
        .select(
            "machine_id",
            (col("hour_no") * 60 + col("offset")).alias("resumed"),
            follows_covered.alias("follows_covered"),
        )
    )

    def shift_minutes_before(minute_index: Column) -> Column:
        minutes_per_shift = (end_hour - start_hour) * 60
        minutes_per_day = DAY // MINUTE
        elapsed_in_shift = least(
            greatest(minute_index % minutes_per_day - start_hour * 60, lit(0)),
            lit(minutes_per_shift),
        )
        return (
            floor(minute_index / minutes_per_day) * minutes_per_shift + elapsed_in_shift
        )

    first_missing = col("first")
    resumed_at = col("resumed")
    return (
        boundaries.withColumn(
            "first",
            lag(resumed_at).over(Window.partitionBy("machine_id").orderBy(resumed_at))
            + 1,
        )
        .filter(~col("follows_covered") & (first_missing < resumed_at))
        .select(
            "machine_id",
            period_start(first_missing, MINUTE).alias("gap_start"),
            period_start(resumed_at - 1, MINUTE).alias("gap_end"),
            (resumed_at - first_missing).alias("missing_min"),
            (
                shift_minutes_before(resumed_at) - shift_minutes_before(first_missing)
            ).alias("missing_shift_min"),
        )
    )


def detect_stuck_sensors(readings: DataFrame, min_readings: int = 15) -> DataFrame:
    """Find runs of at least ``min_readings`` consecutive identical values from a running machine's sensor.

    Nearly every value differs from both of its neighbors and so can't be part of a run. A single window over all
    five sensors filters those out, and only the rest are unpivoted to one row per sensor.
    """
    if min_readings < 2:
        raise ValueError("It takes at least two readings for a sensor to be stuck")
    slices = plan_running_slices(readings)
    window = Window.partitionBy(SLICE_COL, "machine_id").orderBy("ts", "id")

    def mask_non_repeating(sensor: str) -> dict[str, Column]:
        value = col(sensor)
        next_value = expr(f"lead({sensor}) IGNORE NULLS").over(window)
        prev_value, second_prev_value = (
            expr(f"lag({sensor}, {offset}) IGNORE NULLS").over(window)
            for offset in (1, 2)
        )
        may_repeat = coalesce((value == prev_value) | (value == next_value), lit(True))
        # Replace the first filtered value with a NaN sentinel so that equal runs on either side don't merge.
        follows_candidate = coalesce(prev_value == second_prev_value, lit(True))
        return {"value": when(may_repeat, value).when(follows_candidate, float("nan"))}

    candidates = (
        slices.label(select_running_values(readings))
        .withColumn("sensors", per_sensor_structs(mask_non_repeating))
        .select(SLICE_COL, "machine_id", "ts", "id", inline("sensors"))
        .filter(col("value").isNotNull())
    )
    stuck_runs = collapse_runs(
        candidates,
        ["machine_id", "sensor"],
        "value",
        {"readings": lit(1)},
        states=~isnan("value"),
        having=col("readings") >= min_readings,
        slices=slices,
    )
    return stuck_runs.select(
        "machine_id",
        "sensor",
        "first_id",
        "start_time",
        "end_time",
        "value",
        "readings",
    )


def machine_config_audit(readings: DataFrame, machines: DataFrame) -> DataFrame:
    """Reconcile machine config with the readings: non-reporting machines, unlisted ids and cycle time mismatches."""
    configured = machines.select(
        "machine_id", nan_to_null("ideal_cycle_time_sec").alias("configured_cycle_sec")
    )
    reported = (
        LookupTable(configured, "machine_id")
        .join(
            readings.groupBy(
                "machine_id", nan_to_null("ideal_cycle_time_sec").alias("cycle")
            ).agg(count("*").alias("readings"), F.max("ts").alias("last_ts")),
            "left",
        )
        .groupBy("machine_id")
        .agg(
            F.sum("readings").alias("readings"),
            F.max("last_ts").alias("last_ts"),
            F.sum(
                when(col("cycle") != col("configured_cycle_sec"), col("readings"))
            ).alias("differing"),
        )
    )
    state = when(col("readings").isNull(), "SILENT").when(col("listed"), "REPORTING")
    return reported.join(
        configured.withColumn("listed", lit(True)), "machine_id", "full"
    ).select(
        "machine_id",
        state.otherwise("UNLISTED").alias("state"),
        null_to_zero("readings").alias("readings"),
        "last_ts",
        "configured_cycle_sec",
        null_to_zero("differing").alias("cycle_mismatches"),
    )
