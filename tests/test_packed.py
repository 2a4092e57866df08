"""Shuffling rows in packed batches preserves their values and order, and produces the same feeds as an unpacked shuffle."""

import math
from pathlib import Path

import pytest
from taktline.operators import downtime
from taktline.plans.runs import thin_to_run_boundaries
from taktline.plans.slices import MIN_SLICE_ROWS_CONF, TASK_ROWS_CONF
from tests.compare import assert_same_rows
from tests.costs import new_session_with_conf
from tests.rows import at, make_df, make_status_readings


@pytest.fixture(scope="module")
def packing(spark):
    """Return a session in which even small inputs exceed the per-task row limit."""
    conf = {
        TASK_ROWS_CONF: 100,
        MIN_SLICE_ROWS_CONF: 20,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 17,
    }
    return new_session_with_conf(spark, conf)


def read_data_lines(directory: Path) -> list[tuple[str, bytes]]:
    part_files = sorted(directory.rglob("*.csv"))
    return [
        (part_file.parent.name, line)
        for part_file in part_files
        for line in part_file.read_bytes().split(b"\n")[1:-1]
    ]


def test_thinning_to_run_boundaries_preserves_stoppages(packing):
    null_ts_rows = [{"machine_id": "A", "status": "DOWN"}] * 3
    same_ts_rows = [
        {"machine_id": "B", "ts": at(0), "status": status}
        for status in ["DOWN"] * 90 + ["IDLE", "DOWN"]
    ]
    rows = (
        null_ts_rows
        + make_status_readings("A", "D" * 200 + "RID" * 5 + "R" * 100 + "DDD")
        + same_ts_rows
        + make_status_readings(None, "DDDRD")
    )
    readings_df = make_df(packing, rows)
    boundaries_df = thin_to_run_boundaries(
        readings_df, ["machine_id"], "status", len(rows)
    )
    assert boundaries_df.count() < len(rows) / 3
    assert_same_rows(
        downtime.find_stoppages(boundaries_df, weight="weight"),
        downtime.find_stoppages(readings_df),
    )
