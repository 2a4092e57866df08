"""Sensor reading queries: profiling, flags, data quality checks and repairs."""

from pyspark.sql import DataFrame, SparkSession

from taktline.operators import audit, readings, repair, sketches
from taktline.operators.resample import resample
from taktline.queries.alerts import SPEC_BREACHES_SQL
from taktline.queries.oee import DAILY_FIGURES_SQL
from taktline.queries.sensors import RUNNING_VALUES_SQL
from taktline.schema import DOWN, SENSORS
from taktline.sources.tables import read_readings, read_spec_limits, read_table

_NAN_AS_NULL = ", ".join(
    f"if(isnan({c}), NULL, {c}) AS {c}" for c in (*SENSORS, "ideal_cycle_time_sec")
)

READINGS_CONFORM_SQL = f"SELECT * REPLACE ({_NAN_AS_NULL}) FROM sensor_data"


def readings_conform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform readings to the fact schema, enforcing required fields and replacing NaN with null."""
    return readings.conform_to_schema(read_readings(spark, data_dir))


LOAD_PROFILE_SQL = "SELECT count(*) AS n_rows, count(DISTINCT machine_id) AS n_machines FROM sensor_data"


def load_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and distinct machines in the readings table."""
    return readings.load_profile(read_readings(spark, data_dir))


def coverage_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct machines and covered minutes, per day and overall, as a cheap check on a data load."""
    return sketches.estimate_coverage(read_readings(spark, data_dir))


READINGS_WITH_ID_SQL = """
SELECT id, machine_id, ts, row_number() OVER (ORDER BY machine_id, ts, id) AS new_id FROM sensor_data
"""


def readings_with_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive IDs to all readings, ordered by machine and timestamp."""
    return readings.assign_sequential_ids(
        read_readings(spark, data_dir).select("id", "machine_id", "ts")
    )


READINGS_BY_STATUS_SQL = "SELECT * FROM sensor_data WHERE status = 'DOWN'"


def readings_by_status(
    spark: SparkSession, data_dir: str, status: str = DOWN
) -> DataFrame:
    """Filter readings by status (DOWN by default)."""
    return readings.filter_by_status(read_readings(spark, data_dir), status)


SHIFT_FLAG_SQL = """
SELECT id, machine_id, ts, (hour(ts) BETWEEN 6 AND 21)::INT AS planned,
    (sensor_data.planned IS DISTINCT FROM (hour(ts) BETWEEN 6 AND 21)::INT)::INT AS differs
FROM sensor_data
"""


def shift_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the planned-production flag from shift hours and mark mismatches with the stored flag."""
    return readings.derive_shift_flag(read_readings(spark, data_dir))


OUT_OF_SPEC_FLAG_SQL = f"""
SELECT id, machine_id, ts, (id IN (SELECT id FROM ({SPEC_BREACHES_SQL})))::INT AS out_of_spec FROM sensor_data
"""


def out_of_spec_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag production minutes in which any sensor was outside its spec limits."""
    flagged_df = readings.out_of_spec_flag(
        read_readings(spark, data_dir), read_spec_limits(spark, data_dir)
    )
    return flagged_df.select("id", "machine_id", "ts", "out_of_spec")


READINGS_AUDIT_SQL = f"""
SELECT machine_id, count(*) AS readings,
    count(*) FILTER (status NOT IN ('RUNNING', 'IDLE', 'DOWN')) AS unknown_status,
    count(*) FILTER (temperature + pressure + motor_current + flow_rate + energy IS NULL) AS missing_sensor,
    count(*) FILTER (units_produced + good_units + defective_units IS NULL) AS missing_count,
    count(*) FILTER (units_produced < 0 OR good_units < 0 OR defective_units < 0) AS negative_count,
    count(*) FILTER (good_units + defective_units <> units_produced) AS count_mismatch,
    count(*) FILTER (units_produced > 0 AND status <> 'RUNNING') AS units_while_stopped,
    count(*) FILTER (first_at_ts < id) AS repeated_ts, count(*) FILTER (latest_so_far > ts) AS late_rows
FROM (
    SELECT *, min(id) OVER (PARTITION BY machine_id, ts) AS first_at_ts,
        max(ts) OVER (PARTITION BY machine_id ORDER BY id) AS latest_so_far
    FROM ({READINGS_CONFORM_SQL})
) GROUP BY machine_id
"""


def readings_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per machine, the readings that fail each data quality check the metrics rely on."""
    return audit.readings_audit(read_readings(spark, data_dir))


RESENT_READINGS_SQL = f"""
SELECT id, machine_id, ts, units_produced, min(id) OVER (
    PARTITION BY ts, machine_id, status, temperature, pressure, motor_current, flow_rate, energy,
        units_produced, good_units, defective_units, planned, ideal_cycle_time_sec
) AS original_id
FROM ({READINGS_CONFORM_SQL}) QUALIFY original_id < id
"""


def resent_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate readings redelivered under a new ID, which inflate minute and unit counts."""
    return audit.find_duplicate_readings(read_readings(spark, data_dir))


READING_GAPS_SQL = """
SELECT *, date_diff('minute', gap_start, gap_end) + 1 AS missing_min,
    len([m FOR m IN generate_series(gap_start, gap_end, INTERVAL 1 MINUTE) IF hour(m) BETWEEN 6 AND 21])
        AS missing_shift_min
FROM (
    SELECT machine_id, covered + INTERVAL 1 MINUTE AS gap_start,
        lead(covered) OVER (PARTITION BY machine_id ORDER BY covered) - INTERVAL 1 MINUTE AS gap_end
    FROM (SELECT DISTINCT machine_id, date_trunc('minute', ts) AS covered FROM sensor_data)
) WHERE gap_start <= gap_end
"""


def reading_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each machine's per-minute readings, which metrics based on row counts would miss."""
    return audit.find_reading_gaps(read_readings(spark, data_dir))


STUCK_SENSORS_SQL = f"""
WITH marked AS (
    SELECT *, value IS DISTINCT FROM lag(value) OVER (PARTITION BY machine_id, sensor ORDER BY ts, id) AS moved
    FROM ({RUNNING_VALUES_SQL})
), numbered AS (
    SELECT *, sum(moved::INT) OVER (PARTITION BY machine_id, sensor ORDER BY ts, id) AS stretch FROM marked
)
SELECT machine_id, sensor, min(id) FILTER (moved) AS first_id, min(ts) AS start_time, max(ts) AS end_time, value,
    count(*) AS readings
FROM numbered GROUP BY machine_id, sensor, stretch, value HAVING readings >= 15
"""


def stuck_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect sensors stuck at a constant value, which spec and control alerts would miss."""
    return audit.detect_stuck_sensors(read_readings(spark, data_dir))


MACHINE_CONFIG_AUDIT_SQL = f"""
SELECT machine_id,
    CASE WHEN count(id) = 0 THEN 'SILENT' WHEN count(m.machine_id) = 0 THEN 'UNLISTED' ELSE 'REPORTING' END AS state,
    count(id) AS readings, max(ts) AS last_ts, configured AS configured_cycle_sec,
    count(*) FILTER (ideal_cycle_time_sec <> configured) AS cycle_mismatches
FROM ({READINGS_CONFORM_SQL}) r
FULL JOIN (
    SELECT machine_id, if(isnan(ideal_cycle_time_sec), NULL, ideal_cycle_time_sec) AS configured FROM machines
) m USING (machine_id) GROUP BY ALL
"""


def machine_config_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile machine config with readings to find non-reporting machines, unknown IDs and cycle time mismatches."""
    return audit.machine_config_audit(
        read_readings(spark, data_dir), read_table(spark, data_dir, "machines")
    )


MACHINE_ALIASES_SQL = r"""
SELECT alias, min(machine_id) AS machine_id, readings
FROM (SELECT machine_id AS alias, count(*) AS readings FROM sensor_data GROUP BY ALL)
JOIN machines m ON regexp_replace(upper(trim(alias, ' ')), '\p{Pd}', '-', 'g')
    = regexp_replace(upper(trim(machine_id, ' ')), '\p{Pd}', '-', 'g')
GROUP BY alias, readings HAVING count(*) = 1 AND min(m.machine_id) <> alias
"""


def machine_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map misspelled machine IDs in the readings to their configured IDs."""
    return repair.find_machine_aliases(
        read_readings(spark, data_dir), read_table(spark, data_dir, "machines")
    )


READINGS_REPAIRED_SQL = f"""
SELECT min(id) AS id, ts, coalesce(a.machine_id, r.machine_id) AS machine_id,
    if(upper(trim(status, ' ')) IN ('RUNNING', 'IDLE', 'DOWN'), upper(trim(status, ' ')), status) AS status,
    nullif(COLUMNS(['temperature', 'pressure', 'motor_current', 'flow_rate', 'energy']), -999),
    units_produced, good_units, defective_units, planned, ideal_cycle_time_sec
FROM ({READINGS_CONFORM_SQL}) r LEFT JOIN ({MACHINE_ALIASES_SQL}) a ON a.alias = r.machine_id GROUP BY ALL
"""


def readings_repaired(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize machine IDs and statuses, replace broken-probe sentinels with null and deduplicate readings."""
    return repair.repair_readings(
        read_readings(spark, data_dir), read_table(spark, data_dir, "machines")
    )


OEE_REPAIR_IMPACT_SQL = f"""
WITH repaired AS ({READINGS_REPAIRED_SQL})
SELECT machine_id, day, coalesce(s.readings, 0) AS sent_readings, s.oee AS sent_oee,
    coalesce(r.readings, 0) AS repaired_readings, r.oee AS repaired_oee
FROM ({DAILY_FIGURES_SQL}) s
FULL JOIN (WITH sensor_data AS (FROM repaired) {DAILY_FIGURES_SQL}) r USING (machine_id, day)
WHERE sent_readings <> repaired_readings OR sent_oee IS DISTINCT FROM repaired_oee
"""


def oee_repair_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw and repaired reading counts and OEE for the machine-days where either differs."""
    return repair.compute_repair_impact(
        read_readings(spark, data_dir), readings_repaired(spark, data_dir)
    )


READINGS_RESAMPLED_SQL = f"""
WITH minutes AS (
    SELECT machine_id, date_trunc('minute', ts) AS measured, count(*) AS n, last(status ORDER BY ts, id) AS status
    FROM sensor_data GROUP BY ALL
), means AS (
    SELECT machine_id, sensor, measured, minutes.status, avg(value) AS value
    FROM (FROM sensor_data UNPIVOT (value FOR sensor IN ({", ".join(SENSORS)}))) r JOIN minutes USING (machine_id)
    WHERE measured = date_trunc('minute', ts) AND NOT isnan(value) GROUP BY ALL
), grid AS (
    SELECT machine_id, measured + to_minutes(step) AS minute_start, if(step = 0, n, 0) AS readings, status,
        unnest({list(SENSORS)}) AS sensor
    FROM (
        SELECT *, unnest(range(if(gap <= 10, gap, 1))) AS step
        FROM (
            SELECT *, date_diff('minute', measured, lead(measured) OVER along) AS gap
            FROM minutes WINDOW along AS (PARTITION BY machine_id ORDER BY measured)
        )
    )
), filled AS (
    SELECT g.*, date_diff('minute', a.measured, b.measured) AS gap, CASE
        WHEN gap = 0 THEN a.value
        WHEN gap <= 10 AND a.status = g.status AND b.status = g.status
        THEN a.value + (b.value - a.value) * date_diff('minute', a.measured, minute_start) / gap
    END AS filled
    FROM grid g
    ASOF LEFT JOIN means a ON a.machine_id = g.machine_id AND a.sensor = g.sensor AND a.measured <= minute_start
    ASOF LEFT JOIN means b ON b.machine_id = g.machine_id AND b.sensor = g.sensor AND b.measured >= minute_start
)
SELECT machine_id, minute_start, readings, status,
    {", ".join(f"max(filled) FILTER (sensor = '{sensor}') AS {sensor}" for sensor in SENSORS)},
    count(filled) FILTER (gap > 0)::INT AS interpolated
FROM filled GROUP BY ALL
"""


def readings_resampled(
    spark: SparkSession, data_dir: str, reach_min: int = 10
) -> DataFrame:
    """Resample readings to one row per machine and minute, merging duplicates and interpolating short gaps."""
    return resample(read_readings(spark, data_dir), reach_min)
