"""Query tests on small, hand-calculated datasets that cover each boundary condition and null-handling rule."""

import math
from datetime import date

import pytest

from taktline.queries.catalog import QUERIES
from taktline.schema import SENSORS
from taktline.sources.tables import create_selection_df
from tests.compare import assert_same_rows
from tests.rows import (
    at,
    make_reading,
    make_temperature_readings,
    make_status_readings,
    write_tables,
)

MINUTES_PER_DAY = 24 * 60
MONDAY, TUESDAY, WEDNESDAY = (date(2024, 1, day) for day in (1, 2, 3))
SPEC_LIMITS = [{"sensor": "temperature", "limit_low": 45.0, "limit_high": 75.0}]


@pytest.fixture
def plant(spark, tmp_path):
    """Provide a factory that writes a plant's input tables and returns a query runner for them."""

    def make_query_runner(readings, **tables):
        data_dir = write_tables(
            tmp_path, {"sensor_data": readings, "spec_limits": SPEC_LIMITS, **tables}
        )
        return lambda query_name, *args: QUERIES[query_name](spark, data_dir, *args)

    return make_query_runner


def make_production_reading(
    machine: str,
    minute: float,
    status: str = "RUNNING",
    units: int = 0,
    good: int = 0,
    **columns
) -> dict:
    """Build a reading for one planned production minute, with a default ideal rate of ten units per minute."""
    counts = {
        "units_produced": units,
        "good_units": good,
        "defective_units": units - good,
    }
    return make_reading(
        machine,
        minute,
        status,
        **{"planned": 1, "ideal_cycle_time_sec": 6.0, **counts, **columns}
    )


# Machine A's availability, performance and quality are 0.5, 0.8 and 0.75 on Monday,
# and 1, 1 and 0.5 on Wednesday. Machine B never runs.
PRODUCTION_READINGS = [
    make_production_reading("A", 0, units=8, good=6, temperature=76),
    make_production_reading("A", 1, "DOWN"),
    make_production_reading("A", 2 * MINUTES_PER_DAY, units=10, good=5, temperature=75),
    make_production_reading("B", 0, "DOWN"),
    make_production_reading("B", 1, "DOWN "),
]


def test_reports_use_daily_oee(plant):
    run_query = plant(PRODUCTION_READINGS)
    assert_same_rows(
        run_query("oee_components"), [("A", 75.0, 90.0, 62.5), ("B", None, None, None)]
    )
    expected_trend = [
        ("A", MONDAY, 30.0, 85.0),
        ("A", WEDNESDAY, 50.0, 85.0),
        ("B", MONDAY, None, 85.0),
    ]
    assert_same_rows(run_query("oee_trend"), expected_trend)
    assert_same_rows(
        run_query("report_measures"), [(0.4, 0.75, 0.9, 0.625, 18, 2 / 60, 1)]
    )


def test_oee_rollup_is_time_weighted_and_includes_downtime_only_days(plant):
    run_query = plant(
        [*PRODUCTION_READINGS, make_reading("UNCOUNTED", 0)],
        machines=[{"machine_id": "A", "line_id": "L"}],
    )
    assert_same_rows(
        run_query("oee_rollup").filter("day IS NULL").drop("day"),
        [
            ("LINE", "L", 2, 2 / 3, 0.9, 11 / 18, 11 / 30),
            ("LINE", None, 1, 0.0, None, None, 0.0),
            ("PLANT", None, 3, 0.4, 0.9, 11 / 18, 0.22),
        ],
    )


def test_worst_machines_break_ties_by_name(plant):
    tied_readings = [
        make_production_reading(machine, 0, units=5, good=5) for machine in "aFEDC"
    ]
    run_query = plant(
        [
            *tied_readings,
            make_production_reading("Z", 0, units=6, good=3),
            make_production_reading("Z", 1, "IDLE"),
            make_production_reading("NEVER", 0, "DOWN"),
        ]
    )
    expected_ties = [
        (position, machine, 0.5, "performance", 0.5)
        for position, machine in enumerate("CDEF", 2)
    ]
    assert_same_rows(
        run_query("oee_worst_machines").drop("day"),
        [(1, "Z", 0.15, "availability", 0.5), *expected_ties],
    )


def test_selection_filters_propagate_through_model_relationships(spark, plant):
    selections = [
        (["A", "A", None], TUESDAY, None),
        (None, None, TUESDAY),
        ([], WEDNESDAY, MONDAY),
        (["?"], None, None),
    ]
    columns = ("slice_id", "machine_ids", "from_day", "to_day")
    run_query = plant(
        PRODUCTION_READINGS,
        report_slices=[
            dict(zip(columns, (slice_id, *selection)))
            for slice_id, selection in enumerate(selections)
        ],
    )
    assert_same_rows(
        run_query("sliced_measures").selectExpr(
            "slice_id", "avg_oee", "total_units", "readings", "downtime_hours * 60"
        ),
        [
            (0, 0.5, 10, 1, 1.0),
            (1, 0.3, 8, 4, 2.0),
            (2, None, 0, 0, 2.0),
            (3, None, 0, 0, 0.0),
        ],
    )
    panels_df = run_query("sliced_panels", create_selection_df(spark, from_day=TUESDAY))
    assert_same_rows(
        panels_df.selectExpr(
            "panel", "machine_id", "coalesce(oee_pct, quality_pct, cumulative_pct)"
        ),
        [
            ("trend", "A", 50.0),
            ("components", "A", 50.0),
            ("pareto", "A", 50.0),
            ("pareto", "B", 100.0),
        ],
    )


def test_star_schema_dimensions_and_joins(plant):
    run_query = plant([*PRODUCTION_READINGS[:3], make_reading("0", 0, "running")])
    assert_same_rows(run_query("first_machine"), [("A",)])
    assert_same_rows(run_query("machine_dim"), [("0", 0), ("A", 1)])
    expected_joined = [
        (1, "Jan 01", "Mon", 1),
        (2, "Jan 01", "Mon", 1),
        (3, "Jan 03", "Wed", 1),
        (4, "Jan 01", "Mon", 0),
    ]
    assert_same_rows(
        run_query("star_join").select("id", "day_label", "weekday", "is_default"),
        expected_joined,
    )
    expected_no_production = [
        ("0", day, readings, None, None, None)
        for day, readings in ((MONDAY, 1), (TUESDAY, 0), (WEDNESDAY, 0))
    ]
    assert_same_rows(
        run_query("report_star_model").drop("day_label", "weekday"),
        [
            *expected_no_production,
            ("A", MONDAY, 2, 8, 0.3, 1),
            ("A", TUESDAY, 0, None, None, 1),
            ("A", WEDNESDAY, 1, 10, 0.5, 1),
        ],
    )


def test_status_runs_ignore_gaps_and_match_statuses_exactly(plant):
    run_query = plant(
        [
            *make_status_readings("A", "R.RDDR"),
            make_reading("A", 5, "DOWN "),
            make_reading("A", 6, "DOWN"),
        ]
    )
    assert_same_rows(
        run_query("status_runs").drop("machine_id"),
        [
            (1, "RUNNING", 0, at(0), at(2), 2),
            (2, "DOWN", 2, at(3), at(4), 2),
            (3, "RUNNING", 2, at(5), at(5), 1),
            (4, "DOWN ", 5, at(5), at(5), 1),
            (5, "DOWN", 4, at(6), at(6), 1),
        ],
    )
    assert_same_rows(run_query("readings_by_status").select("id"), [(3,), (4,), (7,)])


def test_stoppage_spanning_midnight_starts_once_and_is_active_on_both_days(plant):
    run_query = plant(
        [
            make_production_reading("A", -1, "DOWN"),
            *make_status_readings("A", "RD"),
            *make_status_readings("A", "DRD", 2 * MINUTES_PER_DAY),
            *make_status_readings("B", "R"),
        ]
    )
    assert_same_rows(
        run_query("downtime_by_day"),
        [("A", MONDAY, 2, 1, 2, 2), ("A", WEDNESDAY, 2, 0, 1, 2)],
    )


def test_machine_reliability_and_uptime_survival(plant):
    run_query = plant(
        make_status_readings("A", "RDRIRDDIDDDRRDDDDRRR")
        + make_status_readings("B", "RR")
    )
    expected_reliability = [
        ("A", 8, 4, 2.0, 2.5, 2, 4),
        ("B", 2, 0, None, None, None, None),
    ]
    assert_same_rows(run_query("machine_reliability"), expected_reliability)
    assert_same_rows(run_query("uptime_survival"), [(1, 5, 1, 0.8), (2, 4, 2, 0.4)])


def test_spc_run_rules_count_points_strictly_beyond_threshold_on_same_side(plant):
    # After zero-padding, the mean is 0 and the sum of squares equals the point count, so each value is its own z-score.
    pattern = [3, 0, 3, -3, 2, 0, 0, 0, 0, -2, -2, -1, -2, -2, 0, 0, 0, 0, *[1] * 8, -4]
    z_scores = pattern + [0] * (sum(z * z for z in pattern) - len(pattern))
    run_query = plant(
        make_temperature_readings("A", [60 + z for z in z_scores])
        + make_temperature_readings("CONSTANT", [62.1] * 9)
    )
    expected_violations = [
        (3, 0, 1, 0, 0),
        (14, 0, 0, 1, 0),
        (26, 0, 0, 0, 1),
        (27, 1, 0, 0, 0),
    ]
    assert_same_rows(
        run_query("spc_run_rules").drop("machine_id", "ts", "temperature"),
        expected_violations,
    )
    assert_same_rows(run_query("spc_violation_count"), [(1,)])


def test_defect_p_chart_excludes_invalid_counts(plant):
    valid_readings = [
        make_production_reading("A", 59, units=100, good=100),
        make_production_reading("A", 60, units=100, good=80),
    ]
    run_query = plant(
        [
            *valid_readings,
            make_production_reading("A", 61, units=5, good=-1),
            make_production_reading("A", 120),
            make_production_reading("B", 0, units=1),
        ]
    )
    assert_same_rows(
        run_query("defect_p_chart").drop("units", "defective"),
        [
            ("A", at(0), 0.0, 0.1, 0.19, 0.01, 1),
            ("A", at(60), 0.2, 0.1, 0.19, 0.01, 1),
            ("B", at(0), 1.0, 1.0, 1.0, 1.0, 0),
        ],
    )


def test_defect_rates_alert_hotspots_and_drift_coverage(plant):
    normal_readings = [
        make_production_reading("A", minute, units=10, good=9, temperature=60)
        for minute in range(40)
    ]
    outlier_readings = [
        make_production_reading("A", 40, units=10, good=8, temperature=75),
        make_production_reading("A", 41, units=10, good=5, temperature=76),
    ]
    drift_intervals = [
        (None, 38.5, 41),
        ("temperature", 41, 41),
        ("energy", 0, 50),
        (None, 41, 40),
    ]
    labels = [
        {
            "label_id": label_id,
            "machine_id": "A",
            "sensor": sensor,
            "start_ts": at(start),
            "end_ts": at(end),
        }
        for label_id, (sensor, start, end) in enumerate(drift_intervals)
    ]
    run_query = plant(
        normal_readings + outlier_readings + make_temperature_readings("B", [44] * 199),
        drift_labels=labels,
    )
    expected_defect_rates = [
        ("NORMAL", 40, 0.1, 1.0),
        ("OUT_OF_CONTROL", 1, 0.2, 2.0),
        ("OUT_OF_SPEC", 1, 0.5, 5.0),
    ]
    assert_same_rows(
        run_query("defects_by_condition").select(
            "process_state", "minutes", "defect_rate", "lift"
        ),
        expected_defect_rates,
    )
    assert_same_rows(
        run_query("alert_hotspots_approx").drop("sensor"),
        [("A", 1, 200), ("B", 199, 200)],
    )
    expected_coverage = [
        (0, 1, 2, at(40), 1.5),
        (1, 1, 1, at(41), 0.0),
        (2, 0, 0, None, None),
    ]
    assert_same_rows(
        run_query("drift_alert_coverage").drop("machine_id", "sensor"),
        expected_coverage,
    )


def test_correcting_outlier_moves_alert_to_unchanged_reading(plant):
    changes = [
        {
            "change_id": 2,
            "batch_no": 1,
            "id": 12,
            **make_reading("A", 11, temperature=60),
        },
        {
            "change_id": 1,
            "batch_no": 2,
            "id": 12,
            **make_reading("A", 11, temperature=500),
        },
        {
            "change_id": 3,
            "batch_no": 2,
            "id": 13,
            **make_reading("B", 0, temperature=81),
        },
    ]
    run_query = plant(
        make_temperature_readings("A", [60] * 10 + [61, 99])
        + make_temperature_readings("B", [80]),
        sensor_changes=changes,
    )
    assert_same_rows(
        run_query("alerts_incremental").select("id", "type", "change", "value"),
        [
            (11, "SPC_OUT_OF_CONTROL", "RAISED", 61.0),
            (12, "SPC_OUT_OF_CONTROL", "WITHDRAWN", 99.0),
            (12, "SPEC_BREACH", "WITHDRAWN", 99.0),
        ],
    )


def test_moving_average_spans_eight_clock_hours(plant):
    temperature_by_minute = {
        0: 50,
        59: 60,
        7 * 60: 70,
        7 * 60 + 1: math.nan,
        8 * 60: 80,
    }
    run_query = plant(
        [
            *(
                make_reading("A", minute, temperature=value)
                for minute, value in temperature_by_minute.items()
            ),
            make_reading("A", 1, "IDLE", temperature=9),
        ]
    )
    expected_trend = [
        (at(0), 2, 55.0, 50.0, 60.0, 55.0),
        (at(420), 1, *[70.0] * 3, 60.0),
        (at(480), 1, *[80.0] * 3, 75.0),
    ]
    assert_same_rows(
        run_query("sensor_trend_hourly").drop("machine_id", "sensor"), expected_trend
    )


def test_process_capability_can_be_negative_and_requires_nonzero_variance(plant):
    run_query = plant(
        [
            *make_temperature_readings("A", [75, 85, None]),
            *make_temperature_readings("B", [62.1] * 7),
            make_reading("C", 0, energy=1.0),
        ]
    )
    assert_same_rows(
        run_query("process_capability").drop("sensor"),
        [("A", 2, 1.0, -1 / 3, 5e5), ("B", 7, None, None, 0.0)],
    )


def test_correlation_uses_pairwise_complete_rows(plant):
    rows = [(1, 1), (2, 3), (3, 2), (99, math.nan)]
    run_query = plant(
        [make_reading("A", 0, temperature=t, pressure=p, energy=0.1) for t, p in rows]
    )
    correlations_df = run_query("sensor_correlations")
    assert correlations_df.count() == 15
    expected_pairs = [
        ("energy", "pressure", 3, None),
        ("energy", "temperature", 4, None),
        ("pressure", "temperature", 3, 0.5),
    ]
    assert_same_rows(correlations_df.filter("n > 0").drop("machine_id"), expected_pairs)


def test_energy_counts_only_metered_minutes(plant):
    metered_readings = [
        make_production_reading("A", 0, units=5, good=4, energy=9.0),
        make_production_reading("A", 1, "SETUP", energy=1.0),
    ]
    run_query = plant(
        [
            *metered_readings,
            make_production_reading("A", 2, units=9, good=9, energy=math.nan),
            make_production_reading("B", 0, units=1, good=1),
        ]
    )
    assert_same_rows(
        run_query("energy_per_unit").drop("day"),
        [("A", 2, 10.0, 1.0, 4, 2.5), ("B", 0, 0.0, 0.0, 0, None)],
    )


def test_wear_trend_requires_thirty_values_spanning_a_full_day(plant):
    def make_trend_readings(
        machine: str, count: int, span_minutes: int, increase: float
    ) -> list[dict]:
        return [
            make_reading(
                machine, span_minutes * (n % 2), temperature=60 + increase * (n % 2)
            )
            for n in range(count)
        ]

    insufficient_readings = make_trend_readings(
        "C", 29, MINUTES_PER_DAY, 2
    ) + make_trend_readings("D", 30, MINUTES_PER_DAY - 1, 2)
    trends_df = plant(
        make_trend_readings("A", 30, MINUTES_PER_DAY, 2)
        + make_trend_readings("B", 30, MINUTES_PER_DAY, 0)
        + insufficient_readings
    )("sensor_wear_trend")
    assert_same_rows(
        trends_df.drop("sensor", "n"),
        [("A", 2.0, 62.0, 76.0, 1), ("B", 0.0, 60.0, 60.0, 0)],
    )


def test_audits_report_data_quality_and_machine_config_issues(plant):
    valid_sensor_values = dict.fromkeys(SENSORS, 1.0)
    rows = [
        make_production_reading("A", 1, **valid_sensor_values),
        make_production_reading(
            "A", 1, "running", units=1, **valid_sensor_values, ideal_cycle_time_sec=7.0
        ),
        make_production_reading(
            "A",
            0,
            units=1,
            good=2,
            **valid_sensor_values,
            ideal_cycle_time_sec=math.nan
        ),
        make_production_reading(
            "A", 2, defective_units=3, **valid_sensor_values | {"energy": math.nan}
        ),
        make_reading("a", 0),
    ]
    machines = [
        {"machine_id": "A", "ideal_cycle_time_sec": 6.0},
        {"machine_id": "S", "ideal_cycle_time_sec": math.nan},
    ]
    run_query = plant(rows, machines=machines)
    assert_same_rows(
        run_query("readings_audit"),
        [("A", 4, 1, 1, 0, 1, 1, 1, 1, 1), ("a", 1, 0, 1, 1, 0, 0, 0, 0, 0)],
    )
    expected_configured = [
        ("A", "REPORTING", 4, at(2), 6.0, 1),
        ("S", "SILENT", 0, None, None, 0),
    ]
    assert_same_rows(
        run_query("machine_config_audit"),
        [*expected_configured, ("a", "UNLISTED", 1, at(0), None, 0)],
    )


def test_resampling_interpolates_up_to_max_gap_including_across_midnight(plant):
    midnight = 18 * 60
    samples = [
        (-2, "IDLE", 50),
        (-1.5, "RUNNING", 70),
        (1, "RUNNING", 66),
        (3, "DOWN", 40),
        (7, "DOWN", None),
    ]
    run_query = plant(
        [
            make_reading("A", midnight + minute, status, temperature=value)
            for minute, status, value in samples
        ]
    )
    expected_grid = [
        (-2, 2, 60.0, 0),
        (-1, 0, 62.0, 1),
        (0, 0, 64.0, 1),
        (1, 1, 66.0, 0),
        (2, 0, None, 0),
    ]
    assert_same_rows(
        run_query("readings_resampled", 3).select(
            "minute_start", "status", "readings", "temperature", "interpolated"
        ),
        [(at(midnight + minute), "RUNNING", *rest) for minute, *rest in expected_grid]
        + [
            (at(midnight + 3), "DOWN", 1, 40.0, 0),
            (at(midnight + 7), "DOWN", 1, None, 0),
        ],
    )
