"""Tests that archived days are removed from stored results and daily feeds without a full rebuild."""

import pytest

from taktline.jobs import incremental, retention
from taktline.jobs.warehouse import Warehouse
from taktline.operators import alerts, downtime, oee
from taktline.schema import DOWNTIME_EVENTS, DOWNTIME_SUMMARY
from tests.compare import assert_same_rows
from tests.failures import stopping_at
from tests.rows import make_df, make_reading, make_status_readings
from tests.scans import only_days_readable

MINUTES_PER_DAY = 24 * 60


@pytest.fixture
def warehouse(spark, tmp_path):
    """Build a warehouse where machine A's longest stoppage spans days 1-2, B has only day 1, and C has only day 3."""
    rows = (
        make_status_readings("A", "RRDDD")
        + make_status_readings("A", "DRDDR", MINUTES_PER_DAY)
        + make_status_readings("B", "RDR")
        + make_status_readings("C", "RDR", 2 * MINUTES_PER_DAY)
    )
    rows = [
        {**row, "temperature": 77.0 + i % 3, "planned": 1} for i, row in enumerate(rows)
    ]
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.readings.replace(make_df(spark, rows))
    return warehouse


def append_to_day_four(warehouse) -> None:
    warehouse.readings.append(
        make_df(
            warehouse.spark,
            [make_reading("A", 3 * MINUTES_PER_DAY, "DOWN", id=100, planned=1)],
        )
    )


def assert_oee_is_current(warehouse) -> None:
    assert_same_rows(
        incremental.oee_table(warehouse).read(),
        oee.oee_daily(warehouse.current_readings()),
    )


def test_update_after_archiving_reads_only_new_partition(warehouse):
    updates = incremental.update_oee, incremental.update_downtime
    for update in updates:
        update(warehouse)
    retention.archive_old_days(warehouse, keep_days=2)
    append_to_day_four(warehouse)
    with only_days_readable(warehouse.readings, "2024-01-04"):
        for update in updates:
            update(warehouse)

    assert_oee_is_current(warehouse)
    events = downtime.downtime_events(warehouse.current_readings())
    stoppages = incremental.stoppages_table(warehouse)
    summary = incremental.downtime_summary_table(warehouse)
    assert_same_rows(
        stoppages.read().select(*DOWNTIME_EVENTS), events.select(*DOWNTIME_EVENTS)
    )
    assert_same_rows(
        summary.read().select(*DOWNTIME_SUMMARY), downtime.summarize_downtime(events)
    )


def test_stale_result_is_rebuilt_after_archiving(warehouse):
    incremental.update_oee(warehouse)
    append_to_day_four(warehouse)
    retention.archive_old_days(warehouse, keep_days=3)
    incremental.update_oee(warehouse)
    assert_oee_is_current(warehouse)


def test_result_is_rebuilt_if_archiving_fails_before_recording_expired_days(warehouse):
    incremental.update_oee(warehouse)
    with stopping_at("sensor_data_expired"):
        retention.archive_old_days(warehouse, keep_days=2)
    incremental.update_oee(warehouse)
    assert_oee_is_current(warehouse)
