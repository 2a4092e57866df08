"""Stoppage detection needs only the readings around each stoppage."""

import random

from taktline.jobs import incremental
from taktline.jobs.warehouse import Warehouse
from taktline.operators import downtime
from tests.compare import assert_same_rows
from tests.costs import count_shuffled_rows
from tests.rows import make_df, make_reading, make_status_readings


def test_context_filter_preserves_stoppages_and_status_intervals(spark):
    rng = random.Random(0)
    statuses = ["RUNNING"] * 30 + ["IDLE"] * 8 + ["DOWN"] * 3 + [None]
    rows = [
        make_reading(machine_id, rng.randrange(0, 4000, step), rng.choice(statuses))
        for machine_id, step, count in (
            ("A", 1, 900),
            ("B", 24, 300),
            ("C", 7, 40),
            (None, 1, 60),
        )
        for _ in range(count)
    ]
    readings_df = make_df(
        spark,
        rows
        + make_status_readings(
            "D", "R" * 70 + "D" * 60 + "." * 99 + "DD" + "." * 50 + "R" * 90, 1000
        ),
    )
    context_df = downtime.filter_stoppage_context(readings_df)
    assert context_df.count() < readings_df.count()
    assert_same_rows(
        downtime.find_stoppages(context_df), downtime.find_stoppages(readings_df)
    )
    assert_same_rows(
        incremental.build_status_intervals(context_df),
        incremental.build_status_intervals(readings_df),
    )


def test_first_update_does_not_shuffle_long_runs_without_a_stoppage(spark, tmp_path):
    warehouse = Warehouse(
        spark,
        str(tmp_path),
        make_df(spark, make_status_readings("A", ("R" * 995 + "D" * 5) * 3)),
    )
    assert (
        count_shuffled_rows(spark, lambda: incremental.update_downtime(warehouse))
        < 1000
    )
    assert [
        row.duration_min
        for row in incremental.stoppages_table(warehouse).read().collect()
    ] == [5, 5, 5]
