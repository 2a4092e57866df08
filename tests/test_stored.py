"""Tests for StoredTable versioning, upserts, compaction and failed writes."""

from dataclasses import replace
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit

from taktline.jobs.incremental import catch_up, touched_groups
from taktline.jobs.warehouse import Warehouse
from taktline.sources import stored
from taktline.sources.stored import StoredTable
from taktline.sources.tables import create_small_df
from tests.compare import assert_same_rows
from tests.rows import make_df, make_reading

SCHEMA = {"key": "string", "value": "int"}


@pytest.fixture
def table(spark, tmp_path):
    return StoredTable(spark, str(tmp_path / "table"), SCHEMA, ["key"])


@pytest.fixture
def rows(spark):
    return lambda **values: create_small_df(spark, SCHEMA, list(values.items()))


def test_new_table_is_empty(table):
    assert table.version() is None
    assert table.read().dtypes == list(SCHEMA.items())
    assert table.read().count() == 0


def test_upserts_override_snapshot_and_appended_rows(table, rows):
    table.replace(rows(a=1, b=2))
    table.append(rows(c=3))
    table.upsert(rows(a=10, c=-1, d=4), delete_if=col("value") < 0)
    table.upsert(rows(d=None, c=30), delete_if=col("value") < 0)
    assert dict(table.read().collect()) == {"a": 10, "b": 2, "c": 30, "d": None}
    assert dict(table.read(version=2).collect()) == {"a": 10, "b": 2, "d": 4}
    preimage_df = table.gone_since(2)
    postimage_df = table.written_since(2)
    assert (dict(preimage_df.collect()), dict(postimage_df.collect())) == (
        {"d": 4},
        {"c": 30, "d": None},
    )
    assert_same_rows(table.written_since(0), [("a", 10), ("c", 30), ("d", None)])


@pytest.mark.parametrize("small_edits", [0, 2**20])
def test_replace_groups_overwrites_entire_groups(
    spark, table, rows, monkeypatch, small_edits
):
    monkeypatch.setattr(stored, "_SMALL_EDITS_BYTES", small_edits)
    table = replace(table, grouped=True)
    table.replace(
        create_small_df(spark, SCHEMA, [("a", 1), ("a", 2), ("b", 3), ("c", 4)])
    )
    table.replace_groups(
        rows(a=0, b=0).select("key"),
        create_small_df(spark, SCHEMA, [("b", 5), ("b", 5)]),
    )
    table.replace_groups(rows(a=0).select("key"), rows(a=6))
    assert_same_rows(table.read(), [("a", 6), ("b", 5), ("b", 5), ("c", 4)])
    assert_same_rows(table.keys_changed_since(1), [("a",)])


def test_append_with_same_version_is_idempotent(table, rows):
    for _ in range(2):
        table.append(rows(a=1), version=7)
    assert (table.version(), table.read().count()) == (7, 1)


def test_failed_write_leaves_table_unchanged(spark, table, rows):
    table.replace(rows(a=1))
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(8).select(
                lit("b").alias("key"), (1 / (col("id") - 7)).alias("value")
            )
        )
    assert_same_rows(table.read(), [("a", 1)])
    table.replace(rows(c=3))
    assert_same_rows(table.read(), [("c", 3)])
    assert len(table.superseded()) == 2


def count_rows_on_disk(table) -> int:
    return sum(
        pq.read_metadata(part_file).num_rows
        for part_file in Path(table.path).rglob("*.parquet")
    )


def test_small_upsert_cost_stays_bounded_as_history_grows(spark, table, rows):
    table = replace(table, merge_after=3)
    table.upsert(spark.range(500).selectExpr("string(id) AS key", "0 AS value"))
    table.compact()
    rows_written = []
    expected = dict.fromkeys(map(str, range(500)), 0)
    for batch in range(20):
        count_before = count_rows_on_disk(table)
        table.upsert(rows(**{str(batch % 7): batch}))
        expected[str(batch % 7)] = batch
        rows_written.append(count_rows_on_disk(table) - count_before)
        assert len({Path(file).parent for file in table.read().inputFiles()}) <= 7
    assert sorted(rows_written)[:14] == [1] * 14 and sum(rows_written) < 5 * 20
    assert dict(table.read().collect()) == expected


def test_merging_deltas_preserves_appends_deletes_and_old_versions(
    table, rows, monkeypatch
):
    monkeypatch.setattr(stored, "_VERSIONS_PER_SHELF", 2)
    table = replace(table, merge_after=2, initial=rows(a=0, b=0))
    table.append(rows(c=1))
    table.upsert(rows(a=-1, c=2), delete_if=col("value") < 0)
    table.append(rows(d=3))
    table.append(rows(e=4))
    table.upsert(rows(d=5))
    assert dict(table.read().collect()) == {"b": 0, "c": 2, "d": 5, "e": 4}
    assert dict(table.read(version=1).collect()) == {"a": 0, "b": 0, "c": 1}
    assert dict(table.gone_since(1).collect()) == {"a": 0, "c": 1}
    assert dict(table.written_since(1).collect()) == {"c": 2, "d": 5, "e": 4}
    assert len(table.superseded()) == 6


def test_merging_and_compaction_do_not_force_downstream_full_refresh(
    table, rows, tmp_path
):
    table = replace(table, merge_after=2, initial=rows(a=0, b=0))
    downstream = replace(table, path=str(tmp_path / "follower"), initial=None)
    processed_rows = []
    catch_up(downstream, table, lambda source_df: source_df)
    for value in (1, 2, 3):
        table.upsert(rows(a=value))
    table.compact()
    catch_up(
        downstream,
        table,
        lambda source_df: processed_rows.extend(source_df.collect()) or source_df,
    )
    assert dict(processed_rows) == {"a": 3}
    assert dict(downstream.read().collect()) == {"a": 3, "b": 0}


def test_missing_change_history_forces_downstream_full_refresh(table, rows):
    table.replace(rows(a=0, b=0))
    table.upsert(rows(a=1))
    table.compact()
    for directory in table.superseded():
        Path(directory, "_SUCCESS").unlink()
    assert table.replaced_since(0) and not table.replaced_since(1)
    assert dict(table.read().collect()) == {"a": 1, "b": 0}


def test_upsert_on_partitioned_table_tracks_previous_partition(spark, tmp_path):
    table = Warehouse(
        spark,
        str(tmp_path),
        make_df(spark, [make_reading("A", 0), make_reading("C", 0)]),
    ).readings
    table.upsert(make_df(spark, [make_reading("B", 24 * 60)]))
    affected_groups_df = touched_groups(table, 0, ["machine_id", "day"])
    assert_same_rows(
        affected_groups_df, [("A", date(2024, 1, 1)), ("B", date(2024, 1, 2))]
    )


def test_compaction_preserves_rows_and_version(table, rows):
    table.append(rows(a=1, b=2))
    table.upsert(rows(a=3))
    table.compact()
    assert (table.version(), len(table.superseded()), table.replaced_since(1)) == (
        1,
        2,
        False,
    )
    table.upsert(rows(b=4))
    assert dict(table.read().collect()) == {"a": 3, "b": 4}
    assert_same_rows(table.gone_since(1), [("b", 2)])


def test_day_filter_prunes_other_partitions(spark, tmp_path):
    table = Warehouse(spark, str(tmp_path)).readings
    table.replace(make_df(spark, [make_reading("A", 0), make_reading("A", 24 * 60)]))
    for part_file in tmp_path.glob("**/day=2024-01-01/*.parquet"):
        part_file.write_bytes(b"damaged on purpose for the test")
    assert [
        row.id for row in table.read().filter(col("day") == date(2024, 1, 2)).collect()
    ] == [2]
