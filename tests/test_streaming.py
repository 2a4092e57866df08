"""Live tables are correct after every micro-batch regardless of arrival order, and recover from interruptions."""

import pytest
from taktline.jobs.warehouse import Warehouse
from taktline.queries import streams
from taktline.sources.tables import read_spec_limits, read_table, stream_table
from taktline.streaming import ingest, machines, metrics
from tests.compare import assert_same_rows, run_sql
from tests.failures import stopping_at
from tests.odd_plant import generate_edge_case_tables
from tests.rows import (
    at,
    make_df,
    make_reading,
    make_temperature_readings,
    make_status_readings,
    write_tables,
)


def with_limits(warehouse, stream):
    return ingest.live_spec_alerts(
        warehouse, stream, read_spec_limits(warehouse.spark, warehouse.path("in"))
    )


def with_profiles(warehouse, stream):
    profiles_df = read_table(warehouse.spark, warehouse.path("in"), "sensor_profiles")
    return metrics.live_drift_warnings(warehouse, stream, profiles_df)


LIVE_TABLES = {
    "live_spec_alerts": (with_limits, streams.STREAM_SPEC_ALERTS_SQL),
    "live_oee_daily": (metrics.live_oee_daily, streams.STREAM_OEE_DAILY_SQL),
    "live_cycle_time": (metrics.live_cycle_time, streams.STREAM_CYCLE_TIME_SQL),
    "live_control_limits": (metrics.live_control_limits, streams.STREAM_SPC_LIMITS_SQL),
    "live_drift_warnings": (with_profiles, streams.STREAM_DRIFT_WINDOWS_SQL),
    "live_stoppages": (machines.live_stoppages, streams.STREAM_DOWNTIME_EVENTS_SQL),
    "live_status_board": (machines.live_status_board, streams.STREAM_MACHINE_STATE_SQL),
}


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path))


@pytest.fixture
def deliver(warehouse):
    """Provide a helper that appends input rows, restarts a live table and returns its contents once it has caught up."""

    def append_and_process(build_live_table, rows, table_name="sensor_data"):
        data_dir = write_tables(warehouse.path("in"), {table_name: rows})
        return build_live_table(
            warehouse, stream_table(warehouse.spark, data_dir, table_name)
        ).catch_up()

    return append_and_process


@pytest.mark.parametrize("name", LIVE_TABLES)
def test_handles_out_of_order_readings_and_failures_before_and_after_write(
    warehouse, deliver, name
):
    build_live_table, sql = LIVE_TABLES[name]
    tables = generate_edge_case_tables()
    readings = tables["sensor_data"]
    data_dir = write_tables(
        warehouse.path("in"),
        {table: tables[table] for table in ("spec_limits", "sensor_profiles")},
    )

    def assert_up_to_date(actual_df):
        expected = run_sql(data_dir, sql)
        assert_same_rows(actual_df.select(expected.column_names), expected)

    assert_up_to_date(deliver(build_live_table, readings[2::3]))
    with stopping_at(name):
        deliver(build_live_table, readings[0::3])
    with stopping_at(name, once_written=True):
        deliver(build_live_table, [])
    assert_up_to_date(deliver(build_live_table, readings[1::3]))


def test_hourly_row_is_deleted_at_zero_units_and_reinserted(deliver):
    for batch, (units, expected) in enumerate([(12, [(12,)]), (-12, []), (5, [(5,)])]):
        cycle_time_df = deliver(
            metrics.live_cycle_time,
            [make_reading("A", batch, units_produced=units, id=batch)],
        )
        assert_same_rows(cycle_time_df.select("units"), expected)


def test_late_reading_splits_an_open_stoppage(deliver):
    assert_same_rows(
        deliver(machines.live_stoppages, make_status_readings("A", "DD.D")),
        [(1, "A", at(0), at(3), 3, 1)],
    )
    updated_df = deliver(machines.live_stoppages, [make_reading("A", 2, id=4)])
    assert_same_rows(
        updated_df, [(1, "A", at(0), at(1), 2, 0), (3, "A", at(3), at(3), 1, 1)]
    )


def test_stoppages_are_not_rewritten_for_machine_that_keeps_running(warehouse, deliver):
    deliver(
        machines.live_stoppages,
        make_status_readings("A", "DR") + make_status_readings("B", "RD"),
    )
    stoppages_df = deliver(
        machines.live_stoppages,
        [make_reading("A", 2, id=5), make_reading("B", 24 * 60, id=6)],
    )
    assert_same_rows(stoppages_df.select("machine_id", "is_open"), [("A", 0), ("B", 0)])
    table = machines.live_stoppages(warehouse, make_df(warehouse.spark, [])).table
    assert_same_rows(
        table.keys_changed_since(0).select("machine_id").distinct(), [("B",)]
    )


def test_late_readings_retract_drift_warning(spark, deliver):
    profile = {
        "machine_id": "A",
        "sensor": "temperature",
        "nominal_mean": 60.0,
        "nominal_std": 1.0,
    }

    def build_live_table(warehouse, stream):
        return metrics.live_drift_warnings(
            warehouse, stream, make_df(spark, [profile], "sensor_profiles")
        )

    warnings_df = deliver(build_live_table, make_temperature_readings("A", [63] * 10))
    assert_same_rows(
        warnings_df.select("window_start", "shift_sigmas"),
        [(at(minute), 3.0) for minute in (-20, -10, 0)],
    )
    assert (
        deliver(
            build_live_table,
            [make_reading("A", 0, temperature=60, id=20 + i) for i in range(5)],
        ).count()
        == 0
    )
