"""The plant's business rules are configurable, and non-default values take effect."""

import pytest

from taktline.jobs.warehouse import Warehouse
from taktline.models.ewma import ewma_signals
from taktline.operators import alerts, audit, downtime, oee, readings, spc
from taktline.sources.tables import stream_table
from taktline.streaming.machines import live_status_board
from tests.compare import assert_same_rows
from tests.rows import (
    at,
    make_df,
    make_reading,
    make_temperature_readings,
    make_status_readings,
    write_tables,
)


def test_custom_shift_hours(spark):
    df = make_df(
        spark, [make_reading("A", minute, planned=1) for minute in (119, 120, 360, 600)]
    )
    flags = (
        readings.derive_shift_flag(df, start_hour=8, end_hour=16)
        .orderBy("id")
        .collect()
    )
    assert [(row.planned, row.differs) for row in flags] == [
        (0, 1),
        (1, 0),
        (1, 0),
        (0, 1),
    ]
    shifts_df = oee.compute_oee_by_shift(df, start_hour=8, change_hour=12, end_hour=16)
    assert_same_rows(
        shifts_df.select("shift", "running_min"),
        [("OFF", 2), ("EARLY", 1), ("LATE", 1)],
    )
    gaps_df = audit.find_reading_gaps(df, start_hour=8, end_hour=13)
    assert_same_rows(
        gaps_df.select("missing_min", "missing_shift_min"), [(239, 239), (239, 59)]
    )


def test_custom_control_limit_sigmas_and_sampling_step(spark):
    df = make_df(spark, make_temperature_readings("A", [60] * 9 + [70]))
    violations_df = spc.with_control_limits(df, sigmas=2).filter("out_of_control = 1")
    assert_same_rows(violations_df.select("temperature", "ucl"), [(70.0, 67.0)])
    assert_same_rows(
        spc.sample_chart_series(df, step=4).select("position"), [(0,), (4,), (8,)]
    )


def test_custom_warning_lead_time(spark):
    df = make_df(
        spark,
        make_temperature_readings("A", [99] * 10)
        + make_status_readings("A", "D", start=10),
    )
    summary_df = alerts.summarize_alerts_before_stoppage(
        downtime.find_stoppages(df), alerts.spec_alerts(df), lead_min=3
    )
    assert_same_rows(summary_df.select("warnings", "first_warning"), [(3, at(7))])


def test_stuck_sensor_min_readings_lower_bound(strained):
    df = make_df(
        strained,
        make_temperature_readings("A", [1, 2, 1, 1, 3, 4, 1, 1, 5, None, 5, 6, 5]),
    )
    assert_same_rows(
        audit.detect_stuck_sensors(df, min_readings=2).select("first_id"),
        [(3,), (7,), (9,)],
    )
    with pytest.raises(ValueError, match="at least two"):
        audit.detect_stuck_sensors(df, min_readings=1)


def test_ewma_weight_also_affects_control_limit(spark):
    profile = {
        "machine_id": "A",
        "sensor": "temperature",
        "nominal_mean": 60.0,
        "nominal_std": 1.0,
    }
    readings_df = make_df(spark, make_temperature_readings("A", [63, 63]))
    profiles_df = make_df(spark, [profile], "sensor_profiles")
    assert_same_rows(
        ewma_signals(readings_df, profiles_df, weight=0.5).select("id", "ewma"),
        [(2, 62.25)],
    )


def test_running_stream_detects_silent_machine(spark, tmp_path):
    data_dir = write_tables(tmp_path / "in", {"sensor_data": [make_reading("A", 0)]})
    stream = stream_table(spark, data_dir, "sensor_data")
    board = live_status_board(Warehouse(spark, str(tmp_path)), stream, silent_min=2)
    query = board.start(every="1 second")
    try:
        query.processAllAvailable()
        write_tables(tmp_path / "upload", {"sensor_data": [make_reading("B", 3, id=2)]})
        (uploaded_file,) = tmp_path.glob("upload/*/*.parquet")
        uploaded_file.rename(
            tmp_path / "in" / "sensor_data.parquet" / uploaded_file.name
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(
        board.table.read().select("machine_id", "silent"), [("A", 1), ("B", 0)]
    )
