"""Statistical process control (SPC) queries: control limits and control charts."""

from pyspark.sql import DataFrame, SparkSession

from taktline.operators import downsampling, spc
from taktline.queries.sensors import RUNNING_VALUES_SQL
from taktline.rules import CHART_POINTS
from taktline.sources.tables import read_readings

CONTROL_LIMITS_SQL = f"""
SELECT machine_id, sensor, count(*) AS n, if(min(value) < max(value), avg(value), min(value)) AS center_line,
    if(min(value) < max(value), stddev_pop(value), 0) AS sigma,
    center_line + 3 * sigma AS ucl, center_line - 3 * sigma AS lcl, max(ts) AS last_ts
FROM ({RUNNING_VALUES_SQL}) GROUP BY machine_id, sensor
"""

TEMPERATURE_LIMITS_SQL = f"SELECT * EXCLUDE (sensor) FROM ({CONTROL_LIMITS_SQL}) WHERE sensor = 'temperature'"

TEMPERATURES_SQL = """
SELECT id, machine_id, ts, temperature FROM sensor_data WHERE status = 'RUNNING' AND NOT isnan(temperature)
"""

CHART_POINTS_SQL = f"""
SELECT id, machine_id, ts, if(isnan(r.temperature), NULL, r.temperature) AS temperature,
    round(COLUMNS(['center_line', 'ucl', 'lcl']) * 1e3) / 1e3,
    if(NOT isnan(r.temperature) AND r.temperature NOT BETWEEN l.lcl AND l.ucl, 1, 0) AS out_of_control
FROM sensor_data r LEFT JOIN ({TEMPERATURE_LIMITS_SQL}) l USING (machine_id) WHERE status = 'RUNNING'
"""

SPC_LIMITS_SQL = f"""
SELECT machine_id, sensor, n, center_line, sigma, ucl, lcl,
    count(*) FILTER (value NOT BETWEEN lcl AND ucl) AS violations
FROM ({CONTROL_LIMITS_SQL}) JOIN ({RUNNING_VALUES_SQL}) USING (machine_id, sensor) GROUP BY ALL
"""


def spc_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute three-sigma control limits and violation counts per machine and sensor."""
    return spc.compute_all_sensor_limits(read_readings(spark, data_dir))


SPC_TEMPERATURE_SQL = f"SELECT * EXCLUDE (id) FROM ({CHART_POINTS_SQL})"


def spc_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each running reading's temperature with its machine's control limits and an out-of-control flag."""
    return spc.select_control_chart_columns(
        spc.with_control_limits(read_readings(spark, data_dir))
    )


SPC_VIOLATION_COUNT_SQL = (
    f"SELECT count(*) FILTER (out_of_control = 1) AS n FROM ({CHART_POINTS_SQL})"
)


def spc_violation_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count out-of-control temperature readings across the plant."""
    return spc.count_violations(spc_temperature(spark, data_dir))


SPC_CHART_SERIES_SQL = f"""
SELECT machine_id, row_number() OVER (PARTITION BY machine_id ORDER BY ts, id) - 1 AS position,
    * EXCLUDE (id, machine_id)
FROM ({CHART_POINTS_SQL}) QUALIFY position % 15 = 0
"""


def spc_chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample every 15th point of each machine's temperature chart for plotting."""
    return spc.sample_chart_series(read_readings(spark, data_dir))


SPC_CHART_DOWNSAMPLED_SQL = f"""
WITH RECURSIVE series AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY machine_id ORDER BY ts, id) - 1 AS position,
        count(*) OVER (PARTITION BY machine_id) AS n,
        CASE WHEN n <= 500 THEN position WHEN position = n - 1 THEN 499 ELSE ceil(498 * position / (n - 2)) END::INT
            AS bucket
    FROM ({CHART_POINTS_SQL}) WHERE temperature IS NOT NULL
), buckets AS MATERIALIZED (
    SELECT machine_id, bucket, list({{x: position, y: temperature}} ORDER BY position) AS points,
        sum(out_of_control)::BIGINT AS violations,
        lead({{x: avg(position), y: avg(temperature)}}) OVER (PARTITION BY machine_id ORDER BY bucket) AS c
    FROM series GROUP BY machine_id, bucket
), walk AS (
    SELECT machine_id, bucket, violations, points[1] AS a FROM buckets WHERE bucket = 0
    UNION ALL
    SELECT machine_id, bucket, violations, points[list_position([s >= list_max(areas) - 1e-6 FOR s IN areas], true)]
    FROM (
        SELECT b.*,
            [coalesce(abs((a.x - c.x) * (p.y - a.y) - (a.x - p.x) * (c.y - a.y)) / 2, 0) FOR p IN points] AS areas
        FROM walk w JOIN buckets b ON b.machine_id = w.machine_id AND b.bucket = w.bucket + 1
    )
)
SELECT machine_id, bucket, position, id, ts, temperature, center_line, ucl, lcl, out_of_control, violations
FROM walk JOIN series USING (machine_id, bucket) WHERE position = a.x
"""


def spc_chart_downsampled(
    spark: SparkSession, data_dir: str, points: int = CHART_POINTS
) -> DataFrame:
    """Downsample each machine's temperature chart to at most `points` points.

    Uses Largest-Triangle-Three-Buckets (LTTB) to preserve the chart's shape. Violation counts include dropped points.
    """
    return downsampling.downsample_chart(read_readings(spark, data_dir), points=points)


SPC_RUN_RULES_SQL = f"""
WITH scored AS (
    SELECT t.*, (temperature - center_line) / sigma AS z
    FROM ({TEMPERATURES_SQL}) t JOIN ({TEMPERATURE_LIMITS_SQL}) USING (machine_id) WHERE sigma > 0
), recent AS (
    SELECT *, list_reverse(list(z) OVER (PARTITION BY machine_id ORDER BY ts, id ROWS 7 PRECEDING)) AS zs
    FROM scored
)
SELECT id, machine_id, ts, temperature, (abs(z) > 3)::INT AS rule1,
    (abs(z) > 2 AND len(zs) >= 3 AND len([x FOR x IN zs[:3] IF x * sign(z) > 2]) >= 2)::INT AS rule2,
    (abs(z) > 1 AND len(zs) >= 5 AND len([x FOR x IN zs[:5] IF x * sign(z) > 1]) >= 4)::INT AS rule3,
    (len([x FOR x IN zs IF x * sign(z) > 0]) = 8)::INT AS rule4
FROM recent WHERE rule1 + rule2 + rule3 + rule4 > 0
"""


def spc_run_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find temperature readings that trigger any of the four Western Electric run rules."""
    return spc.apply_run_rules(read_readings(spark, data_dir))


SPC_TRAILING_LIMITS_SQL = f"""
SELECT *, count(*) OVER baseline AS baseline_n, avg(temperature) OVER baseline AS center_line,
    center_line + 3 * stddev_pop(temperature) OVER baseline AS ucl,
    center_line - 3 * stddev_pop(temperature) OVER baseline AS lcl
FROM ({TEMPERATURES_SQL})
WINDOW baseline AS (
    PARTITION BY machine_id ORDER BY ts RANGE BETWEEN INTERVAL 8 HOUR PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING
)
QUALIFY baseline_n >= 30 AND min(temperature) OVER baseline < max(temperature) OVER baseline
    AND temperature NOT BETWEEN lcl AND ucl
"""


def spc_trailing_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find temperature readings outside control limits computed over the preceding eight hours."""
    return spc.find_trailing_limit_violations(read_readings(spark, data_dir))


DEFECT_P_CHART_SQL = """
WITH hourly AS (
    SELECT machine_id, date_trunc('hour', ts) AS hour_start, sum(units_produced)::BIGINT AS units,
        sum(defective_units)::BIGINT AS defective
    FROM sensor_data WHERE units_produced > 0 AND defective_units BETWEEN 0 AND units_produced GROUP BY ALL
)
SELECT hourly.*, defective / units AS defect_rate, p AS center_line,
    least(1, p + 3 * sqrt(p * (1 - p) / units)) AS ucl, greatest(0, p - 3 * sqrt(p * (1 - p) / units)) AS lcl,
    (defect_rate NOT BETWEEN lcl AND ucl)::INT AS out_of_control
FROM hourly JOIN (SELECT machine_id, sum(defective) / sum(units) AS p FROM hourly GROUP BY ALL) USING (machine_id)
"""


def defect_p_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a p-chart of each machine's hourly defect rate."""
    return spc.defect_p_chart(read_readings(spark, data_dir))
