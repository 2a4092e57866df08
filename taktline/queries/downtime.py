"""Queries for stoppages, reliability and outages."""

from pyspark.sql import DataFrame, SparkSession

from taktline.operators import downtime, outages
from taktline.sources.tables import read_readings, read_table

READINGS_WITH_RUN_SQL = """
SELECT *, (sum(changed::INT) OVER (PARTITION BY machine_id ORDER BY ts, id))::BIGINT AS run_no
FROM (
    SELECT *, status IS DISTINCT FROM lag(status) OVER along AS changed, lead(id) OVER along IS NULL AS is_last
    FROM sensor_data WINDOW along AS (PARTITION BY machine_id ORDER BY ts, id)
)
"""

STOPPAGES_SQL = f"""
SELECT min(id) FILTER (changed) AS stop_id, machine_id, min(ts) AS start_time, max(ts) AS end_time,
    count(*) AS duration_min, bool_or(is_last)::INT AS is_open
FROM ({READINGS_WITH_RUN_SQL}) WHERE status = 'DOWN' GROUP BY machine_id, run_no
"""

DOWNTIME_EVENTS_SQL = f"SELECT * EXCLUDE (stop_id, is_open) FROM ({STOPPAGES_SQL})"


def downtime_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one stoppage per run of consecutive DOWN minutes, with its start, end and duration."""
    return downtime.downtime_events(read_readings(spark, data_dir))


DOWNTIME_SUMMARY_SQL = f"""
SELECT machine_id, count(*) AS stoppages, sum(duration_min)::BIGINT AS total_downtime_min,
    ((20 * total_downtime_min + stoppages) // (2 * stoppages)) / 10 AS avg_stoppage_min,
    max(duration_min) AS longest_stoppage_min
FROM ({STOPPAGES_SQL}) GROUP BY machine_id
"""


def downtime_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stoppage count and the total, mean and maximum stoppage duration per machine."""
    return downtime.summarize_downtime(downtime_events(spark, data_dir))


DOWNTIME_PARETO_SQL = """
SELECT machine_id, row_number() OVER ranking AS position, count(*) AS total_downtime_min,
    100 * sum(count(*)) OVER ranking / sum(count(*)) OVER () AS cumulative_pct
FROM sensor_data WHERE status = 'DOWN' GROUP BY machine_id
WINDOW ranking AS (ORDER BY count(*) DESC, machine_id)
"""


def downtime_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Machines ranked by downtime, with the cumulative share of all downtime."""
    return downtime.downtime_pareto(
        downtime.compute_downtime_totals(read_readings(spark, data_dir))
    )


DOWNTIME_BY_DAY_SQL = f"""
SELECT machine_id, ts::DATE AS day, count(*) AS down_min, count(*) FILTER (planned = 1) AS planned_down_min,
    count(*) FILTER (changed) AS stoppages_started, count(DISTINCT run_no) AS stoppages_active
FROM ({READINGS_WITH_RUN_SQL}) WHERE status = 'DOWN' GROUP BY ALL
"""


def downtime_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate downtime by machine and calendar day, so that it can be filtered by date."""
    return downtime.downtime_by_day(read_readings(spark, data_dir))


STATUS_RUNS_SQL = f"""
SELECT machine_id, run_no, status,
    (sum(count(*)) OVER (PARTITION BY machine_id ORDER BY run_no)
        - sum(count(*)) OVER (PARTITION BY machine_id, status ORDER BY run_no))::BIGINT AS grp,
    min(ts) AS start_time, max(ts) AS end_time, count(*) AS duration_min
FROM ({READINGS_WITH_RUN_SQL}) GROUP BY machine_id, run_no, status
"""


def status_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse each machine's consecutive readings with the same status into numbered runs."""
    return downtime.status_runs(read_readings(spark, data_dir))


MACHINE_RELIABILITY_SQL = f"""
SELECT machine_id, running_min, coalesce(len(durations), 0) AS stoppages,
    running_min / len(durations) AS mtbf_min, list_avg(durations) AS mttr_min,
    durations[(len(durations) + 1) // 2] AS median_repair_min,
    durations[(9 * len(durations) + 9) // 10] AS p90_repair_min
FROM (SELECT machine_id, count(*) FILTER (status = 'RUNNING') AS running_min FROM sensor_data GROUP BY ALL)
LEFT JOIN (SELECT machine_id, list_sort(list(duration_min)) AS durations FROM ({STOPPAGES_SQL}) GROUP BY ALL)
USING (machine_id)
"""


def machine_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean time between failures (MTBF), mean time to repair (MTTR) and repair-time percentiles per machine."""
    return downtime.machine_reliability(read_readings(spark, data_dir))


STOPPAGES_WITH_LINE_SQL = f"SELECT s.*, line_id FROM ({STOPPAGES_SQL}) s LEFT JOIN machines USING (machine_id)"

LINE_OUTAGES_SQL = f"""
WITH stops AS ({STOPPAGES_WITH_LINE_SQL}), met AS (
    SELECT s.*, count(DISTINCT o.machine_id) AS machines_down, bool_and(o.start_time = s.start_time) AS begins
    FROM stops s JOIN stops o ON o.line_id = s.line_id AND s.start_time BETWEEN o.start_time AND o.end_time
    GROUP BY ALL
), placed AS (
    SELECT *, max(start_time) FILTER (begins) OVER (PARTITION BY line_id ORDER BY start_time) AS began FROM met
)
SELECT line_id, began AS start_time, max(end_time) AS end_time, count(*) AS stoppages,
    count(DISTINCT machine_id) AS machines_hit, sum(duration_min)::BIGINT AS down_min,
    max(machines_down) AS peak_machines
FROM placed GROUP BY line_id, began
"""


def line_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge overlapping stoppages on a production line into outages and count the affected machines."""
    stoppages = downtime.find_stoppages(read_readings(spark, data_dir))
    return outages.find_line_outages(stoppages, read_table(spark, data_dir, "machines"))


STOPPAGE_ROOT_CAUSES_SQL = f"""
WITH RECURSIVE stops AS ({STOPPAGES_WITH_LINE_SQL}), linked AS (
    SELECT s.stop_id, s.machine_id, s.start_time, s.duration_min,
        first(p.stop_id ORDER BY p.start_time DESC, p.stop_id) AS parent_id
    FROM stops s LEFT JOIN stops p ON p.line_id = s.line_id AND p.machine_id <> s.machine_id
        AND p.start_time < s.start_time AND p.start_time >= s.start_time - INTERVAL 5 MINUTE
        AND p.end_time >= s.start_time
    GROUP BY ALL
), chains AS (
    SELECT stop_id, stop_id AS root_id, 0 AS depth FROM linked WHERE parent_id IS NULL
    UNION ALL
    SELECT l.stop_id, c.root_id, c.depth + 1 FROM chains c JOIN linked l ON l.parent_id = c.stop_id
)
SELECT stop_id, machine_id, start_time, parent_id, root_id, depth,
    (sum(duration_min) OVER (PARTITION BY root_id))::BIGINT AS chain_down_min
FROM linked JOIN chains USING (stop_id)
"""


def stoppage_root_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace cascading stoppages on a production line back to their root stoppage."""
    stoppages = downtime.find_stoppages(read_readings(spark, data_dir))
    return outages.trace_stoppage_root_causes(
        stoppages, read_table(spark, data_dir, "machines")
    )
