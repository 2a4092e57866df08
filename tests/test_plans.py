"""Sliced plans return the same results as a plain window or join, and distribute a hot key across many tasks."""

import statistics
from collections import defaultdict
from itertools import groupby
from types import SimpleNamespace

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, lit, rint, row_number, upper, var_pop

from taktline import folders
from taktline.functions.numeric import nan_to_null
from taktline.plans import scratch
from taktline.plans.intervals import count_events_between
from taktline.plans.lookup import LookupTable
from taktline.plans.medians import compute_exact_medians
from taktline.plans.running import (
    running_count,
    running_max,
    running_min,
    running_moments,
    with_running_aggregates,
    with_trailing_window,
)
from taktline.plans.runs import collapse_runs
from taktline.plans.slices import SLICE_COL, Slices
from taktline.sources.tables import read_readings
from tests.compare import assert_same_rows
from tests.rows import at, make_df, read_rows, make_reading

SORT_KEY = ["machine_id", "ts", "id"]


@pytest.fixture(scope="module")
def readings(strained, odd_dir):
    return read_readings(strained, odd_dir).select(
        *SORT_KEY, "status", nan_to_null("temperature").alias("value")
    )


@pytest.fixture
def whole_series(spark):
    return Window.partitionBy("machine_id").orderBy("ts", "id")


def test_slice_ids_are_monotonic_in_sort_key(readings):
    slice_ids = [
        row[SLICE_COL]
        for row in Slices.of(readings, SORT_KEY)
        .label(readings)
        .orderBy(SORT_KEY)
        .collect()
    ]
    assert slice_ids == sorted(slice_ids)
    assert len(set(slice_ids)) > 30


def test_slices_split_hot_key_with_identical_timestamps(strained):
    skewed_df = make_df(
        strained,
        [make_reading("HOT", 0.0001)] * 2000
        + [make_reading(f"M{i}", i) for i in range(1000)],
    )
    slice_sizes = (
        Slices.of(skewed_df, SORT_KEY)
        .label(skewed_df)
        .groupBy(SLICE_COL)
        .count()
        .collect()
    )
    assert max(row["count"] for row in slice_sizes) < 200


def test_small_table_is_not_sliced(spark, odd_dir):
    assert Slices.of(read_readings(spark, odd_dir), SORT_KEY).cuts == ()


def test_running_aggregates_match_plain_window(readings, whole_series):
    value = col("value")
    following_window = whole_series.rowsBetween(0, Window.unboundedFollowing)
    aggregates = {
        "n": running_count(),
        "high": running_max(value),
        "low": running_min(value).backward(),
        "moments": running_moments(value),
    }
    sliced_df = with_running_aggregates(
        readings, ["machine_id"], ["ts", "id"], aggregates
    )
    n, max_value, variance = (
        aggregate.over(whole_series)
        for aggregate in (count("*"), F.max(value), var_pop(value))
    )
    expected_cols = [n, max_value, F.min(value).over(following_window), variance]
    assert_same_rows(
        sliced_df.select("id", "n", "high", "low", "moments.variance"),
        readings.select("id", *expected_cols),
    )


def test_slice_boundaries_from_unrelated_table_do_not_affect_results(
    strained, readings
):
    unrelated_df = make_df(
        strained,
        [
            make_reading(machine_id, i)
            for i, machine_id in enumerate(["A", "M1", "M2", "Z"] * 50)
        ],
    )
    sliced_df = with_running_aggregates(
        readings,
        [],
        SORT_KEY,
        {"n": running_count()},
        Slices.of(unrelated_df, SORT_KEY),
    )
    assert_same_rows(
        sliced_df.select("id", "n"),
        readings.select("id", row_number().over(Window.orderBy(SORT_KEY))),
    )


@pytest.mark.parametrize("reach", [1, 150])
def test_trailing_window_spans_multiple_slices(readings, whole_series, reach):
    def build_columns(window):
        return {
            "back": lag("id", reach).over(window),
            "sum": F.sum("id").over(window.rowsBetween(-reach, 0)),
        }

    sliced_df = with_trailing_window(
        readings, ["machine_id"], ["ts", "id"], reach, build_columns
    )
    assert_same_rows(sliced_df, readings.withColumns(build_columns(whole_series)))


def test_runs_are_merged_across_slices(readings, odd_dir):
    expected = []
    rows = sorted(
        read_rows(odd_dir), key=lambda row: [row[column] for column in SORT_KEY]
    )
    for machine_id, series in groupby(rows, lambda row: row["machine_id"]):
        runs = [list(run) for _, run in groupby(series, lambda row: row["status"])]
        expected += [
            (
                machine_id,
                run[0]["status"],
                run[0]["id"],
                run[0]["ts"],
                run[-1]["ts"],
                len(run),
                i == 1,
                i == len(runs),
            )
            for i, run in enumerate(runs, 1)
        ]
    assert_same_rows(
        collapse_runs(readings, ["machine_id"], "status", {"n": lit(1)}), expected
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_too_large_to_broadcast_matches_plain_join(readings, how):
    lookup_df = (
        readings.filter(~col("machine_id").isin("M1", "#1"))
        .groupBy("machine_id")
        .count()
    )
    assert_same_rows(
        LookupTable(lookup_df, "machine_id").join(readings, how),
        readings.join(lookup_df, "machine_id", how),
    )


def test_lookup_self_join_works_without_aqe(spark, odd_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    facts_df = read_readings(session, odd_dir).select(
        upper("machine_id").alias("machine")
    )
    assert (
        LookupTable(facts_df.groupBy("machine").count(), "machine")
        .join(facts_df, "anti")
        .count()
        == 0
    )


def test_exact_medians(readings, odd_dir):
    values_by_group = defaultdict(list)
    for row in read_rows(odd_dir):
        if row["temperature"] is not None:
            values_by_group[row["machine_id"], row["status"]].append(
                round(row["temperature"] * 2) / 2
            )
    rounded_df = readings.withColumn("value", rint(col("value") * 2) / 2)
    expected = [
        (*group, statistics.median(values)) for group, values in values_by_group.items()
    ]
    assert_same_rows(
        compute_exact_medians(rounded_df, ["machine_id", "status"], ["value"]), expected
    )


@pytest.mark.parametrize(
    ("include_end", "expected"),
    [(True, [(3, at(0)), (1, at(5))]), (False, [(2, at(0)), (0, None)])],
)
def test_event_counts_at_interval_boundaries(spark, include_end, expected):
    events_df = make_df(
        spark,
        [make_reading("A", minute) for minute in (-1, 0, 0, 5, 6)]
        + [make_reading("B", 2)],
    )
    intervals = [
        {"machine_id": "A", "start_ts": at(start), "end_ts": at(5)} for start in (0, 1)
    ]
    counts_df = count_events_between(
        make_df(spark, intervals, "drift_labels"),
        events_df,
        ["machine_id"],
        col("start_ts"),
        col("end_ts"),
        {"n": lit(True)},
        include_end,
    )
    assert_same_rows(counts_df.select("n", "first_event"), expected)


def test_intermediate_results_are_staged_in_checkpoint_dir(spark):
    checkpoint_dir = scratch.get_checkpoint_dir(spark)
    assert checkpoint_dir == spark.conf.get("spark.checkpoint.dir", checkpoint_dir)
    assert all(
        checkpoint_dir.removeprefix("file:") in file
        for file in scratch.stage_to_parquet(spark.range(3)).inputFiles()
    )


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_create_temp_dir_rejects_existing_dir(spark, tmp_path):
    with pytest.raises(FileExistsError):
        folders.create_temp_dir(spark, str(tmp_path))
