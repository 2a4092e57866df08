"""End-to-end CLI tests, from CSV ingestion to feed exports and SQL queries."""

import pytest
from pyspark.sql import SparkSession

from taktline.cli import main
from taktline.jobs.warehouse import Warehouse
from taktline.queries.oee import OEE_DAILY_SQL
from tests.compare import assert_same_rows
from tests.odd_plant import CSV_HEADER
from tests.rows import make_df, make_reading, make_status_readings, write_tables

SAMPLE_CSV = f"""{CSV_HEADER}
2024-01-01 06:00:00,A,RUNNING,99.0,5.0,15.0,50.0,8.0,12,9,3,1,4.0
2024-01-01 06:01:00,A,DOWN,40.0,5.0,0.7,5.0,0.6,0,0,0,1,4.0
2024-01-01 06:02:00,A
"""


@pytest.fixture(autouse=True)
def main_session(spark, monkeypatch):
    """Pin the active session used by CLI commands, since other tests leave sessions with custom configs active."""
    monkeypatch.setattr(SparkSession, "getActiveSession", lambda: spark)


def test_stages_run_separately_on_persistent_warehouse(spark, tmp_path, capsys):
    (tmp_path / "raw.csv").write_text(SAMPLE_CSV)
    warehouse_args = ["--warehouse", str(tmp_path / "warehouse")]
    main(["load", "--csv", str(tmp_path / "raw.csv"), *warehouse_args])
    main(["analyse", *warehouse_args])
    (part_file,) = tmp_path.glob("warehouse/feeds/oee_daily/*.csv")
    assert part_file.read_text().splitlines()[1:] == [
        "A,2024-01-01,1,2,12,9,0.5,0.8,0.75,0.3"
    ]
    main(["dashboard", *warehouse_args])
    assert "plant_oee" in capsys.readouterr().out

    change = {"change_id": 1, "batch_no": 1, "id": 3, **make_reading("A", 2, "DOWN")}
    main(
        [
            "correct",
            "--data",
            write_tables(tmp_path / "in", {"sensor_changes": [change]}),
            *warehouse_args,
        ]
    )
    for command in ("update", "compact", "superseded"):
        main([command, *warehouse_args])
    assert capsys.readouterr().out.count("sensor_data/shelf=") == 2
    sql = "SELECT duration_min, severity FROM v_downtime_events JOIN alerts USING (machine_id)"
    main(["sql", sql, "--out", str(tmp_path / "answer"), *warehouse_args])
    assert_same_rows(spark.read.parquet(str(tmp_path / "answer")), [(2, "HIGH")])


def test_query_prints_result_rows(spark, odd_dir, capsys):
    main(["query", "load_profile", "--data", odd_dir])
    assert "n_machines" in capsys.readouterr().out


@pytest.mark.parametrize(
    "name", ["readings", "spec_alerts", "drift_warnings", "control_limits"]
)
def test_live_table_ingests_files_in_batches(spark, odd_dir, tmp_path, capsys, name):
    main(
        [
            "live",
            name,
            "--data",
            odd_dir,
            "--warehouse",
            str(tmp_path),
            "--files-per-batch",
            "2",
            "--rows",
            "999",
        ]
    )
    assert "|M3 " in capsys.readouterr().out
    table = "sensor_data" if name == "readings" else f"live_{name}"
    assert len(list(tmp_path.glob(f"tables/{table}/*/version=*"))) == 2


def test_panels_archive_and_history(spark, tmp_path, capsys):
    warehouse_args = ["--warehouse", str(tmp_path)]
    rows = (
        make_status_readings("A", "RD")
        + make_status_readings("A", "RD", start=24 * 60)
        + make_status_readings("B", "D")
    )
    Warehouse(spark, str(tmp_path)).readings.replace(make_df(spark, rows))
    main(
        [
            "panels",
            "--machine",
            "A",
            "--from-day",
            "2024-01-02",
            "--out",
            str(tmp_path / "panels"),
            *warehouse_args,
        ]
    )
    panels_df = spark.read.parquet(str(tmp_path / "panels")).select(
        "panel", "machine_id", "total_downtime_min"
    )
    assert_same_rows(
        panels_df, [("trend", "A", None), ("components", "A", None), ("pareto", "A", 2)]
    )
    main(["archive", "--keep-days", "1", *warehouse_args])
    main(["history", *warehouse_args])
    assert capsys.readouterr().out.count("ARCHIVED") == 2


def test_strict_load_then_append(spark, tmp_path, capsys):
    warehouse_args = ["--warehouse", str(tmp_path / "warehouse")]
    (tmp_path / "raw.csv").write_text(SAMPLE_CSV)
    main(["load", "--strict", "--csv", str(tmp_path / "raw.csv"), *warehouse_args])
    assert "FIELD_COUNT" in capsys.readouterr().out
    data_dir = write_tables(
        tmp_path / "in",
        {"sensor_files": [{"file_id": 1, "file_name": "raw.csv", "body": SAMPLE_CSV}]},
    )
    main(["append", "--data", data_dir, *warehouse_args])
    assert_same_rows(
        Warehouse(spark, warehouse_args[1]).current_readings().select("id"),
        [(1,), (2,)],
    )


def test_blocks_are_loaded_fetched_and_exported_by_day(spark, tmp_path, capsys):
    blocks = [
        {
            "block_id": offset,
            "file_name": "raw.csv",
            "content": SAMPLE_CSV[offset : offset + 50],
        }
        for offset in range(0, len(SAMPLE_CSV), 50)
    ]
    warehouse_args = ["--warehouse", str(tmp_path / "warehouse")]
    main(
        [
            "load",
            "--blocks",
            "--data",
            write_tables(tmp_path / "in", {"sensor_file_blocks": blocks}),
            *warehouse_args,
        ]
    )
    time_range_args = [
        "--machine",
        "A",
        "--start",
        "2024-01-01 06:01",
        "--end",
        "2024-01-01 07:00",
    ]
    for filter_args, expected_count in (
        (["--id", "2"], 1),
        (["--day", "2024-01-01"], 2),
        (time_range_args, 1),
    ):
        capsys.readouterr()
        main(["fetch", *filter_args, *warehouse_args])
        output = capsys.readouterr().out
        assert "DOWN" in output and output.count("2024-01-01") == expected_count
    main(["feeds", *warehouse_args])
    (part_file,) = tmp_path.glob(
        "warehouse/daily_feeds/oee_daily/feed_day=2024-01-01/*.csv"
    )
    assert part_file.read_text().splitlines()[1:] == [
        "A,2024-01-01,1,2,12,9,0.5,0.8,0.75,0.3"
    ]


def test_list_prints_query_descriptions(capsys):
    main(["list"])
    assert "Machines ranked by downtime" in capsys.readouterr().out


def test_load_requires_input():
    with pytest.raises(SystemExit):
        main(["load", "--warehouse", "unused"])
