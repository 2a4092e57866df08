"""Queries for the alert log and the metrics derived from it."""

from pyspark.sql import DataFrame, SparkSession

from taktline.operators import alerts as alerting
from taktline.operators import downtime
from taktline.queries.downtime import STOPPAGES_SQL
from taktline.queries.sensors import RUNNING_VALUES_SQL
from taktline.queries.spc import CHART_POINTS_SQL
from taktline.sources.tables import read_readings, read_spec_limits, read_table

SPEC_BREACHES_SQL = f"""
SELECT id, ts, machine_id, 'SPEC_BREACH' AS type, sensor, value, limit_low, limit_high, 'HIGH' AS severity
FROM ({RUNNING_VALUES_SQL}) JOIN spec_limits USING (sensor) WHERE value NOT BETWEEN limit_low AND limit_high
"""

CONTROL_VIOLATIONS_SQL = f"""
SELECT id, ts, machine_id, 'SPC_OUT_OF_CONTROL' AS type, 'temperature' AS sensor, temperature AS value,
    lcl AS limit_low, ucl AS limit_high, 'MEDIUM' AS severity
FROM ({CHART_POINTS_SQL}) WHERE out_of_control = 1
"""

ALERT_LOG_SQL = f"{SPEC_BREACHES_SQL} UNION ALL {CONTROL_VIOLATIONS_SQL}"

ALERTS_SQL = f"SELECT * EXCLUDE (id) FROM ({ALERT_LOG_SQL})"


def alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alert log: the union of spec breaches for all sensors and out-of-control temperatures."""
    return alerting.build_alert_log(
        read_readings(spark, data_dir), read_spec_limits(spark, data_dir)
    ).drop("id")


SPEC_ALERTS_SQL = f"SELECT * EXCLUDE (id) FROM ({SPEC_BREACHES_SQL})"


def spec_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a high-severity alert for each sensor value outside its spec limits in a RUNNING reading."""
    return alerting.spec_alerts(
        read_readings(spark, data_dir), read_spec_limits(spark, data_dir)
    ).drop("id")


SPC_ALERTS_SQL = f"SELECT * EXCLUDE (id) FROM ({CONTROL_VIOLATIONS_SQL})"


def spc_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a medium-severity alert for each out-of-control temperature."""
    return alerting.build_spc_alerts(read_readings(spark, data_dir)).drop("id")


ALERTS_BY_TYPE_SQL = f"SELECT * FROM ({ALERTS_SQL}) WHERE type = 'SPC_OUT_OF_CONTROL'"


def alerts_by_type(
    spark: SparkSession, data_dir: str, kind: str = alerting.SPC_OUT_OF_CONTROL
) -> DataFrame:
    """Filter the alert log by type, defaulting to the out-of-control alerts shown on the control chart."""
    return alerting.filter_by_type(alerts(spark, data_dir), kind)


ALERT_EPISODES_SQL = f"""
WITH log AS ({ALERT_LOG_SQL}), starts AS (
    SELECT machine_id, sensor, ts AS start_time FROM (SELECT DISTINCT machine_id, sensor, ts FROM log)
    QUALIFY coalesce(ts > lag(ts) OVER (PARTITION BY machine_id, sensor ORDER BY ts) + INTERVAL 10 MINUTE, true)
)
SELECT a.machine_id, a.sensor, start_time, max(ts) AS end_time,
    count(*) FILTER (type = 'SPEC_BREACH') AS spec_count, count(*) FILTER (type <> 'SPEC_BREACH') AS spc_count,
    min(value) AS min_value, max(value) AS max_value, min(severity) AS severity
FROM log a ASOF JOIN starts s ON a.machine_id = s.machine_id AND a.sensor = s.sensor AND a.ts >= s.start_time
GROUP BY ALL
"""


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize per-minute alerts into episodes that an operator can act on."""
    return alerting.sessionize_alerts(alerts(spark, data_dir))


ALERTS_BEFORE_STOPPAGE_SQL = f"""
SELECT stop_id, machine_id, start_time, duration_min, sum(n)::BIGINT AS warnings, min(earliest) AS first_warning,
    first(sensor ORDER BY n DESC, sensor) AS top_sensor
FROM (
    SELECT stop_id, s.machine_id, start_time, duration_min, sensor, count(ts) AS n, min(ts) AS earliest
    FROM ({STOPPAGES_SQL}) s LEFT JOIN ({ALERT_LOG_SQL}) a
        ON a.machine_id = s.machine_id AND ts >= start_time - INTERVAL 30 MINUTE AND ts < start_time
    GROUP BY ALL
) GROUP BY ALL
"""


def alerts_before_stoppage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the alerts that a machine raised in the 30 minutes before each of its stoppages."""
    stoppages = downtime.find_stoppages(read_readings(spark, data_dir))
    return alerting.summarize_alerts_before_stoppage(stoppages, alerts(spark, data_dir))


DRIFT_ALERT_COVERAGE_SQL = f"""
SELECT label_id, l.machine_id, l.sensor, count(*) FILTER (type = 'SPEC_BREACH') AS spec_count,
    count(*) FILTER (type <> 'SPEC_BREACH') AS spc_count, min(ts) AS first_alert,
    min(epoch_us(ts) - epoch_us(start_ts)) / 6e7 AS delay_min
FROM drift_labels l LEFT JOIN ({ALERT_LOG_SQL}) a
    ON a.machine_id = l.machine_id AND ts BETWEEN start_ts AND end_ts AND a.sensor = coalesce(l.sensor, a.sensor)
WHERE end_ts >= start_ts GROUP BY ALL
"""


def drift_alert_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alert counts and detection delay for each drift reported by technicians."""
    return alerting.drift_alert_coverage(
        read_table(spark, data_dir, "drift_labels"), alerts(spark, data_dir)
    )


DEFECTS_BY_CONDITION_SQL = f"""
WITH rates AS (
    SELECT machine_id,
        CASE WHEN id IN (SELECT id FROM ({SPEC_BREACHES_SQL})) THEN 'OUT_OF_SPEC'
            WHEN id IN (SELECT id FROM ({CONTROL_VIOLATIONS_SQL})) THEN 'OUT_OF_CONTROL'
            ELSE 'NORMAL' END AS process_state,
        count(*) AS minutes, sum(units_produced)::BIGINT AS units, sum(defective_units)::BIGINT AS defective,
        defective / units AS defect_rate
    FROM sensor_data
    WHERE status = 'RUNNING' AND units_produced > 0 AND defective_units BETWEEN 0 AND units_produced
    GROUP BY 1, 2
)
SELECT r.*, r.defect_rate / nullif(n.defect_rate, 0) AS lift
FROM rates r LEFT JOIN rates n ON n.machine_id = r.machine_id AND n.process_state = 'NORMAL'
"""


def defects_by_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each machine's defect rate while out of spec, out of control and running normally."""
    return alerting.defects_by_condition(
        read_readings(spark, data_dir), read_spec_limits(spark, data_dir)
    )


ALERT_HOTSPOTS_APPROX_SQL = f"""
SELECT machine_id, sensor, count(*) AS breaches, (sum(count(*)) OVER ())::BIGINT AS total_breaches
FROM ({SPEC_BREACHES_SQL}) GROUP BY machine_id, sensor QUALIFY 200 * breaches >= total_breaches
"""


def alert_hotspots_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the machine and sensor pairs that each account for at least 0.5% of all spec alerts."""
    return alerting.find_alert_hotspots(spec_alerts(spark, data_dir))
