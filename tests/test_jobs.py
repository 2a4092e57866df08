"""Jobs reach the same final state regardless of interruptions, reruns or batching."""

import pytest
from taktline.jobs.warehouse import Warehouse
from taktline.operators import alerts
from taktline.queries.corrections import (
    DOWNTIME_INCREMENTAL_SQL,
    MERGE_CHANGES_SQL,
    OEE_INCREMENTAL_SQL,
)
from taktline.sources.tables import read_readings, read_table
from tests.rows import at, make_df


@pytest.fixture
def warehouse(spark, odd_dir, tmp_path):
    return Warehouse(spark, str(tmp_path), read_readings(spark, odd_dir))


@pytest.fixture
def files(spark, odd_dir):
    return read_table(spark, odd_dir, "sensor_files")


@pytest.fixture
def changes(spark, odd_dir):
    return read_table(spark, odd_dir, "sensor_changes")


def test_current_readings_raises_if_not_loaded(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Warehouse(spark, str(tmp_path)).current_readings()


def make_single_line_files_df(spark, machine_ids: str):
    csv_template = (
        "timestamp,machine_id,status,units_produced\n2024-01-01 06:00:00,{},IDLE,7"
    )
    rows = [
        {"file_id": n, "file_name": "f", "body": csv_template.format(machine_id)}
        for n, machine_id in enumerate(machine_ids, 1)
    ]
    return make_df(spark, rows, "sensor_files")
