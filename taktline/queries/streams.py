"""Streaming queries, each run until all available input has been processed."""

from pyspark.sql import DataFrame, SparkSession

from taktline.jobs.warehouse import Warehouse
from taktline.queries.alerts import SPEC_BREACHES_SQL
from taktline.queries.downtime import STOPPAGES_SQL
from taktline.queries.loading import ACCEPTED_LINES_SQL
from taktline.queries.oee import CYCLE_TIME_HOURLY_SQL, OEE_DAILY_SQL
from taktline.queries.sensors import PROFILED_VALUES_SQL
from taktline.queries.spc import TEMPERATURE_LIMITS_SQL
from taktline.sources.tables import read_spec_limits, read_table, stream_table
from taktline.streaming import ingest, machines, metrics


def _stream_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "sensor_data")


STREAM_INGEST_SQL = ACCEPTED_LINES_SQL


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate CSV files as they arrive and append their readings to a stored table exactly once."""
    files = stream_table(spark, data_dir, "sensor_files")
    return ingest.live_readings(Warehouse.temporary(spark), files).catch_up()


STREAM_SPEC_ALERTS_SQL = SPEC_BREACHES_SQL


def stream_spec_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for each spec limit breach as readings arrive."""
    limits = read_spec_limits(spark, data_dir)
    return ingest.live_spec_alerts(
        Warehouse.temporary(spark), _stream_readings(spark, data_dir), limits
    ).catch_up()


STREAM_OEE_DAILY_SQL = OEE_DAILY_SQL


def stream_oee_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update daily OEE from a stream, revising past days when late readings arrive."""
    return metrics.live_oee_daily(
        Warehouse.temporary(spark), _stream_readings(spark, data_dir)
    ).catch_up()


STREAM_CYCLE_TIME_SQL = CYCLE_TIME_HOURLY_SQL


def stream_cycle_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update hourly cycle times from a stream."""
    return metrics.live_cycle_time(
        Warehouse.temporary(spark), _stream_readings(spark, data_dir)
    ).catch_up()


STREAM_SPC_LIMITS_SQL = TEMPERATURE_LIMITS_SQL


def stream_spc_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update temperature control limits from a stream without rereading history."""
    return metrics.live_control_limits(
        Warehouse.temporary(spark), _stream_readings(spark, data_dir)
    ).catch_up()


STREAM_DRIFT_WINDOWS_SQL = f"""
SELECT machine_id, sensor, window_start, count(*) AS n, avg(value) AS mean_value,
    (mean_value - nominal_mean) / nominal_std AS shift_sigmas
FROM (
    SELECT *, time_bucket(INTERVAL 10 MINUTE, ts) - to_minutes(unnest([0, 10, 20])) AS window_start
    FROM ({PROFILED_VALUES_SQL})
)
GROUP BY machine_id, sensor, window_start, nominal_mean, nominal_std
HAVING n >= 10 AND abs(shift_sigmas) > 2 + 1e-9
"""


def stream_drift_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit warnings for 30-minute sliding windows in which a sensor's mean drifts from its nominal value."""
    profiles = read_table(spark, data_dir, "sensor_profiles")
    return metrics.live_drift_warnings(
        Warehouse.temporary(spark), _stream_readings(spark, data_dir), profiles
    ).catch_up()


STREAM_DOWNTIME_EVENTS_SQL = STOPPAGES_SQL


def stream_downtime_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track downtime events from a stream, flagging open events and revising past ones when late readings arrive."""
    return machines.live_stoppages(
        Warehouse.temporary(spark), _stream_readings(spark, data_dir)
    ).catch_up()


STREAM_MACHINE_STATE_SQL = """
SELECT machine_id, last_ts, last(status ORDER BY ts, id) AS status,
    last(temperature ORDER BY ts, id) FILTER (NOT isnan(temperature)) AS temperature,
    coalesce(sum(units_produced) FILTER (ts::DATE = last_ts::DATE), 0)::BIGINT AS day_units,
    (last_ts < (SELECT max(ts) FROM sensor_data) - INTERVAL 10 MINUTE)::INT AS silent
FROM (SELECT *, max(ts) OVER (PARTITION BY machine_id) AS last_ts FROM sensor_data) GROUP BY machine_id, last_ts
"""


def stream_machine_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each machine's latest status, temperature and daily unit count, and whether it has stopped reporting."""
    status_board = machines.live_status_board(
        Warehouse.temporary(spark), _stream_readings(spark, data_dir)
    )
    return status_board.catch_up().select(*machines.STATUS_BOARD)
