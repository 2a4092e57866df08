"""Tests for the shuffle volume of resampling."""

from taktline.plans.slices import MIN_SLICE_ROWS_CONF
from taktline.queries.readings import READINGS_RESAMPLED_SQL, readings_resampled
from tests.compare import assert_matches_sql
from tests.costs import count_shuffled_rows, new_session_with_conf
from tests.rows import make_reading, make_temperature_readings, write_tables


def test_shuffles_readings_once_and_preaggregates_skewed_days_by_minute(
    spark, tmp_path
):
    session = new_session_with_conf(spark, {MIN_SLICE_ROWS_CONF: 1500})
    before_midnight = [
        make_reading("B", 1074 + n % 8 / 2, temperature=float(n % 7))
        for n in range(2000)
    ]
    rows = (
        make_temperature_readings("A", [60.0, None, 62.0] * 1000)
        + before_midnight
        + [make_reading("B", 1083, temperature=9.0)]
    )
    data_dir = write_tables(tmp_path, {"sensor_data": rows})

    def run_query() -> None:
        assert_matches_sql(
            readings_resampled(session, data_dir), data_dir, READINGS_RESAMPLED_SQL
        )

    assert 3000 <= count_shuffled_rows(session, run_query) < 3500
