"""Tests for exactly-once, line-by-line ingestion of large files. The files and their malformed lines are synthetic."""

import pytest

from taktline.cli import main
from taktline.jobs.growing_files import append_new_lines
from tests.rows import make_df

CSV_HEADER = "timestamp,machine_id,status,units_produced\n"


def make_csv_line(units: int) -> str:
    return f"2024-01-01 06:00:00,A,RUNNING,{units}\n"


def make_sensor_file_df(spark, file_name: str, body: str):
    return make_df(
        spark, [{"file_id": 1, "file_name": file_name, "body": body}], "sensor_files"
    )


@pytest.mark.parametrize(
    "options",
    [["--still-growing"], ["--blocks", "--still-growing", "--quoted-line-breaks"]],
)
def test_rejects_invalid_option_combinations(options):
    with pytest.raises(SystemExit):
        main(["append", "--data", "unused", "--warehouse", "unused", *options])
