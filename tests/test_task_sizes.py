"""Task count scales with table size, so the number of rows per task stays bounded."""

import pytest

from taktline.plans.slices import MIN_SLICE_ROWS_CONF, TASK_ROWS_CONF
from taktline.queries.catalog import QUERIES
from tests.compare import assert_matches_sql, get_reference_sql
from tests.costs import measure_max_rows_per_task, new_session_with_conf
from tests.rows import make_status_readings, write_tables

ROWS_PER_TASK = 200


@pytest.fixture
def assert_small_tasks(spark, tmp_path):
    """Check a query against its reference SQL and the per-task row limit, on input far too large for two shuffle partitions."""
    conf = {
        "spark.sql.shuffle.partitions": 2,
        TASK_ROWS_CONF: ROWS_PER_TASK,
        MIN_SLICE_ROWS_CONF: 100,
    }
    session = new_session_with_conf(spark, conf)
    rows = (
        make_status_readings("A", ("D" * 290 + "R" * 10) * 10)
        + make_status_readings("a", "DD")
        + make_status_readings("A", "RD", 9000)
    )
    tables = {
        "sensor_data": rows,
        "machines": [{"machine_id": "A"}],
        "sensor_changes": [],
    }
    data_dir = write_tables(tmp_path, tables)

    def check_query(name: str) -> None:
        def run_query() -> None:
            assert assert_matches_sql(
                QUERIES[name](session, data_dir),
                data_dir,
                get_reference_sql(QUERIES[name]),
            )

        assert measure_max_rows_per_task(session, run_query) <= ROWS_PER_TASK

    return check_query


def test_stoppage_sort_respects_task_row_limit(assert_small_tasks):
    assert_small_tasks("downtime_summary_incremental")


def test_deduplication_respects_task_row_limit(assert_small_tasks):
    assert_small_tasks("readings_repaired")


def test_repair_impact_respects_task_row_limit(assert_small_tasks):
    assert_small_tasks("oee_repair_impact")


@pytest.mark.parametrize("name", ["readings_repaired", "oee_repair_impact"])
def test_shuffle_partitions_are_not_coalesced_beyond_task_row_limit(
    spark, tmp_path, name
):
    session = new_session_with_conf(
        spark, {"spark.sql.shuffle.partitions": 20, TASK_ROWS_CONF: ROWS_PER_TASK}
    )
    rows = make_status_readings("A", "R" * 3000) + make_status_readings("a", "RR")
    data_dir = write_tables(
        tmp_path, {"sensor_data": rows, "machines": [{"machine_id": "A"}]}
    )

    def run_query() -> None:
        assert assert_matches_sql(
            QUERIES[name](session, data_dir), data_dir, get_reference_sql(QUERIES[name])
        )

    assert measure_max_rows_per_task(session, run_query) <= ROWS_PER_TASK
