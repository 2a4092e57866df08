"""Tests for the shuffle volume of drift detection."""

from taktline.models.drift_discovery import detect_drift_episodes
from taktline.plans.slices import MIN_SLICE_ROWS_CONF
from tests.costs import count_shuffled_rows, new_session_with_conf
from tests.rows import at, make_df, make_temperature_readings


def test_shuffles_hourly_batches_and_detects_drift_across_blocks(spark):
    session = new_session_with_conf(spark, {MIN_SLICE_ROWS_CONF: 500})
    readings = make_df(
        session,
        make_temperature_readings(
            "A", [60.0 + n % 2 + 9 * (1490 <= n < 1510) for n in range(3000)]
        ),
    )
    episodes = []
    assert (
        count_shuffled_rows(
            session, lambda: episodes.extend(detect_drift_episodes(readings).collect())
        )
        < 2.5 * 3000
    )
    assert [(row.start_time, row.end_time, row.direction) for row in episodes] == [
        (at(1490), at(1509), "UP")
    ]
