"""Tests for control limits, alerts and audits, using inputs small enough to verify by hand."""

import math

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit

from taktline.models.healthy_limits import sigma_clipped_limits
from taktline.operators import alerts, audit, readings, repair, spc
from taktline.schema import ALERTS, SENSORS
from tests.compare import assert_same_rows
from tests.rows import (
    at,
    make_df,
    make_reading,
    make_temperature_readings,
    make_status_readings,
)


def test_control_limits_include_outliers_and_preserve_rows_with_missing_values(spark):
    rows = make_temperature_readings("A", [60] * 10 + [93, None, math.nan])
    chart_df = spc.select_control_chart_columns(
        spc.with_control_limits(make_df(spark, rows))
    )
    control_lines = (63.0, 91.46, 34.54)
    expected = (
        [(60.0, *control_lines, 0)] * 10
        + [(93.0, *control_lines, 1)]
        + [(None, *control_lines, 0)] * 2
    )
    assert_same_rows(chart_df.drop("machine_id", "ts"), expected)


@pytest.mark.parametrize(
    "values", [[60] * 9 + [70], [62.1] * 7], ids=["on the limit", "constant"]
)
def test_in_control_values_produce_no_spc_alerts(spark, values):
    assert (
        alerts.build_spc_alerts(
            make_df(spark, make_temperature_readings("A", values))
        ).count()
        == 0
    )


def test_value_on_limit_is_in_control_despite_floating_point_error(spark):
    # With nine equal values, a different tenth value is always exactly three standard deviations from the overall mean.
    levels = [60 + step / 100 for step in range(200)]
    df = make_df(
        spark,
        [
            row
            for level in levels
            for row in make_temperature_readings(str(level), [71.3] + [level] * 9)
        ],
    )
    assert alerts.build_spc_alerts(df).count() == 0
    assert spc.compute_all_sensor_limits(df).filter("violations > 0").count() == 0
    assert spc.apply_run_rules(df).filter("rule1 = 1").count() == 0
    for max_distinct in (1, 2):
        assert (
            sigma_clipped_limits(df, max_distinct_per_task=max_distinct)
            .filter("rounds > 0")
            .count()
            == 0
        )


def test_control_limits_support_other_sensors(spark):
    rows = [
        make_reading("A", minute, pressure=9.0 if minute == 3 else 5.0)
        for minute in range(20)
    ]
    violations_df = spc.with_control_limits(make_df(spark, rows), "pressure").filter(
        "out_of_control = 1"
    )
    assert_same_rows(violations_df.select("ts"), [(at(3),)])


def test_spec_limits_are_inclusive_and_apply_only_while_running(spark):
    rows = make_temperature_readings("A", [44.99, 45, 78, 78.01, None, math.nan]) + [
        make_reading("A", 9, "DOWN", temperature=200)
    ]
    assert_same_rows(
        alerts.spec_alerts(make_df(spark, rows)).select("value"), [(44.99,), (78.01,)]
    )
    flags = readings.out_of_spec_flag(make_df(spark, rows)).orderBy("id").collect()
    assert [row.out_of_spec for row in flags] == [1, 0, 0, 1, 0, 0, 0]


@pytest.mark.parametrize(
    "limits", [{}, {"temperature": (math.nan, math.nan)}], ids=["none", "not a number"]
)
def test_sensor_without_limits_produces_no_alerts(spark, limits):
    alerts_df = alerts.spec_alerts(
        make_df(spark, make_temperature_readings("A", [0, 200])), limits
    )
    assert alerts_df.columns == ["id", *ALERTS]
    assert alerts_df.count() == 0


def test_one_reading_can_produce_six_alerts(spark):
    rows = [
        *make_temperature_readings("A", [60] * 10),
        make_reading("A", 11, **dict.fromkeys(SENSORS, 93)),
    ]
    alerts_df = alerts.build_alert_log(make_df(spark, rows))
    assert_same_rows(
        alerts_df.select("id", "severity"), [(11, "HIGH")] * 5 + [(11, "MEDIUM")]
    )
    assert alerts.filter_by_type(alerts_df, alerts.SPEC_BREACH).count() == 5
    with pytest.raises(ValueError, match="Unknown alert type"):
        alerts.filter_by_type(alerts_df, "spec_breach")


def test_alerts_exactly_ten_minutes_apart_share_an_episode(spark):
    rows = [make_reading("A", minute, temperature=99) for minute in (1, 11, 21.001)]
    episodes_df = alerts.sessionize_alerts(alerts.spec_alerts(make_df(spark, rows)))
    assert_same_rows(
        episodes_df.select("start_time", "spec_count"), [(at(1), 2), (at(21.001), 1)]
    )


def test_downsampling_runs_after_computing_limits_and_can_drop_violations(spark):
    sampled_df = spc.sample_chart_series(
        make_df(spark, make_temperature_readings("A", [60, 91] + [60] * 29))
    )
    assert_same_rows(
        sampled_df.select("position", "center_line", "out_of_control"),
        [(p, 61.0, 0) for p in (0, 15, 30)],
    )


def test_trailing_limits_are_numerically_stable_for_large_values(spark):
    level = 1e9
    violations_df = spc.find_trailing_limit_violations(
        make_df(
            spark,
            make_temperature_readings("A", [level - 1, level + 1] * 100 + [level + 4]),
        )
    )
    assert_same_rows(
        violations_df.select("id", "baseline_n", col("ucl") - level),
        [(201, 200, 3.0)],
        tolerance=1e-6,
    )


def test_baseline_lookback_is_exactly_eight_hours(spark):
    baseline_rows = [make_reading("A", 0, temperature=60 + i % 2) for i in range(30)]
    outlier_rows = [
        make_reading("A", minute, temperature=99) for minute in (480, 480, 480.001)
    ]
    assert_same_rows(
        spc.find_trailing_limit_violations(
            make_df(spark, baseline_rows + outlier_rows)
        ).select("id", "baseline_n"),
        [(31, 30), (32, 30)],
    )


def test_overnight_gap_excludes_off_shift_time_from_missing_shift_minutes(spark):
    gaps_df = audit.find_reading_gaps(
        make_df(
            spark,
            make_status_readings("A", "RR.R", start=955)
            + make_status_readings("A", "R", start=1442.5),
        )
    )
    assert_same_rows(
        gaps_df, [("A", at(957), at(957), 1, 1), ("A", at(959), at(1441), 483, 3)]
    )


def test_stuck_sensor_detection_ignores_missing_values(strained):
    values = [61] * 14 + [60] + [61] * 7 + [None, math.nan] + [61] * 8 + [60, 61, 61]
    stuck_df = audit.detect_stuck_sensors(
        make_df(strained, make_temperature_readings("A", values))
    )
    assert_same_rows(stuck_df, [("A", "temperature", 16, at(15), at(31), 61.0, 15)])


def test_duplicate_detection_compares_values_per_column(spark):
    rows = [
        make_reading("A", 0, pressure=5),
        make_reading("A", 0, energy=5),
        make_reading("A", 0, pressure=5, energy=math.nan),
    ]
    assert_same_rows(
        audit.find_duplicate_readings(make_df(spark, rows)).select("id", "original_id"),
        [(3, 1)],
    )


def test_conform_to_schema_matches_columns_by_name(spark):
    df = spark.sql(
        "SELECT 'IDLE' status, 'NaN' energy, '2024-01-01 06:00:00' timestamp, 'A' machine_id, '7' planned"
    )
    assert_same_rows(
        readings.conform_to_schema(df), [(at(0), "A", "IDLE", *[None] * 8, 7, None)]
    )
    with pytest.raises(ValueError, match="humidity"):
        readings.conform_to_schema(df.withColumn("humidity", lit(1)))
    with pytest.raises(PySparkException, match="has no status"):
        readings.conform_to_schema(
            make_df(spark, [make_reading("A", 0, None)])
        ).collect()


def test_repair_fixes_only_unambiguous_errors(spark):
    machines_df = make_df(
        spark,
        [{"machine_id": name} for name in ("FRÄSE-1", "Mold-2", "MOLD-2")],
        "machines",
    )
    rows = [
        make_reading("FRÄSE-1", 0, pressure=None),
        make_reading("fräse–1 ", 0, " running", pressure=-999.0),
        make_reading("fräse-1", 1, "Down", pressure=5.0),
        make_reading("mold-2", 0, "setup"),
    ]
    repaired_df = repair.repair_readings(make_df(spark, rows), machines_df).select(
        "id", "machine_id", "status", "pressure"
    )
    expected = [
        (1, "FRÄSE-1", "RUNNING", None),
        (3, "FRÄSE-1", "DOWN", 5.0),
        (4, "mold-2", "setup", None),
    ]
    assert_same_rows(repaired_df, expected)
