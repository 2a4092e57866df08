"""Queries that upsert corrections and late-arriving readings and incrementally update the derived tables."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from taktline.jobs import incremental, stored_alerts
from taktline.jobs.corrections import apply_changes
from taktline.jobs.warehouse import Warehouse
from taktline.queries.alerts import ALERT_LOG_SQL
from taktline.queries.downtime import DOWNTIME_EVENTS_SQL, DOWNTIME_SUMMARY_SQL
from taktline.queries.oee import OEE_DAILY_SQL
from taktline.schema import DOWNTIME_EVENTS, DOWNTIME_SUMMARY, READINGS
from taktline.sources.tables import read_readings, read_spec_limits, read_table

MERGE_CHANGES_SQL = """
SELECT * FROM (
    SELECT * FROM sensor_data
    UNION ALL BY NAME
    SELECT * EXCLUDE (batch_no) FROM sensor_changes WHERE COLUMNS(['id', 'ts', 'machine_id', 'status']) IS NOT NULL
) QUALIFY row_number() OVER (PARTITION BY id ORDER BY change_id DESC NULLS LAST) = 1
"""


def merge_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the readings, upsert the corrections batch by batch and return the final table."""
    warehouse = Warehouse.temporary(spark)
    warehouse.readings.replace(read_readings(spark, data_dir))
    apply_changes(warehouse, read_table(spark, data_dir, "sensor_changes"))
    return warehouse.readings.read().select(*READINGS, "change_id")


def _build_incremental_warehouse(
    spark: SparkSession, data_dir: str, update: Callable[[Warehouse], None]
) -> Warehouse:
    """Build a warehouse of corrected readings, calling ``update`` after the initial load and after each batch."""
    warehouse = Warehouse.temporary(spark, read_readings(spark, data_dir))
    update(warehouse)
    apply_changes(warehouse, read_table(spark, data_dir, "sensor_changes"), update)
    return warehouse


OEE_INCREMENTAL_SQL = f"""
WITH merged AS ({MERGE_CHANGES_SQL}), touched AS (
    SELECT machine_id, ts::DATE AS day, 1 AS revised FROM merged WHERE change_id IS NOT NULL
    UNION
    SELECT machine_id, ts::DATE, 1 FROM sensor_data WHERE id IN (SELECT id FROM merged WHERE change_id IS NOT NULL)
)
SELECT * REPLACE (coalesce(revised, 0) AS revised)
FROM (WITH sensor_data AS (FROM merged) {OEE_DAILY_SQL}) LEFT JOIN touched USING (machine_id, day)
"""


def oee_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the daily OEE table after each batch of corrections, and flag the revised days."""
    return incremental.oee_with_revision_flag(
        _build_incremental_warehouse(spark, data_dir, incremental.update_oee), since=0
    )


DOWNTIME_INCREMENTAL_SQL = f"""
WITH merged AS ({MERGE_CHANGES_SQL}) SELECT * FROM (WITH sensor_data AS (FROM merged) {DOWNTIME_EVENTS_SQL})
"""


def downtime_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the stoppages and their summary after each batch of corrections; return the stoppages."""
    warehouse = _build_incremental_warehouse(
        spark, data_dir, incremental.update_downtime
    )
    return incremental.stoppages_table(warehouse).read().select(*DOWNTIME_EVENTS)


DOWNTIME_SUMMARY_INCREMENTAL_SQL = f"""
WITH merged AS ({MERGE_CHANGES_SQL}) SELECT * FROM (WITH sensor_data AS (FROM merged) {DOWNTIME_SUMMARY_SQL})
"""


def downtime_summary_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the incrementally updated downtime summary. Batches may add or retract stoppages, even the longest."""
    warehouse = _build_incremental_warehouse(
        spark, data_dir, incremental.update_downtime
    )
    return (
        incremental.downtime_summary_table(warehouse).read().select(*DOWNTIME_SUMMARY)
    )


ALERT_LOG_INCREMENTAL_SQL = f"""
WITH merged AS ({MERGE_CHANGES_SQL}) SELECT * FROM (WITH sensor_data AS (FROM merged) {ALERT_LOG_SQL})
"""


def alert_log_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full alert log with current limits, updated incrementally as each batch shifts the control limits."""
    update = partial(
        stored_alerts.update_alerts, limits=read_spec_limits(spark, data_dir)
    )
    return stored_alerts.read_alerts(
        _build_incremental_warehouse(spark, data_dir, update)
    ).drop("day")


ALERTS_INCREMENTAL_SQL = f"""
WITH merged AS ({MERGE_CHANGES_SQL})
SELECT id, type, sensor, change, machine_id, ts, value FROM (
    SELECT *, 'WITHDRAWN' AS change FROM ({ALERT_LOG_SQL})
    UNION ALL
    SELECT *, 'RAISED' FROM (WITH sensor_data AS (FROM merged) {ALERT_LOG_SQL})
) QUALIFY count(*) OVER (PARTITION BY id, type, sensor) = 1
"""


def alerts_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the stored alert log after corrections, and return the alerts that they raised or withdrew."""
    warehouse = Warehouse.temporary(spark, read_readings(spark, data_dir))
    limits = read_spec_limits(spark, data_dir)
    stored_alerts.update_alerts(warehouse, limits)
    apply_changes(warehouse, read_table(spark, data_dir, "sensor_changes"))
    stored_alerts.update_alerts(warehouse, limits)
    return stored_alerts.alert_changes(warehouse, since=0)
