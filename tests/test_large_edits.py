"""Edits too large to broadcast, and subsequent exports, avoid shuffling most readings."""

import pytest
from pyspark.sql.functions import col, lit
from taktline.jobs.warehouse import Warehouse
from taktline.plans.lookup import BROADCAST_BYTES_CONF
from taktline.plans.screen import split_by_bloom_filter
from taktline.sources import stored
from tests.costs import count_shuffled_rows, new_session_with_conf
from tests.rows import make_df, make_temperature_readings

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": -1}


def test_undersized_bloom_filter_preserves_rows_without_false_negatives(spark):
    df = spark.range(300).selectExpr("nullif(id % 100, 7) AS a", "string(id % 3) AS b")
    candidates_df, unmatched_df = split_by_bloom_filter(
        df, df.filter("a < 10"), ["a", "b"], expected=0
    )
    assert candidates_df.count() + unmatched_df.count() == 300
    assert unmatched_df.filter("a < 10").isEmpty() and not unmatched_df.isEmpty()


@pytest.mark.parametrize("broadcast_bytes", [0, 2**20])
def test_read_after_upserts_shuffles_few_rows(
    spark, tmp_path, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(stored, "_SMALL_EDITS_BYTES", 0)
    session = new_session_with_conf(
        spark, {**NO_BROADCAST_CONF, BROADCAST_BYTES_CONF: broadcast_bytes}
    )
    df = make_df(session, make_temperature_readings("A", [60.0] * 3000))
    table = Warehouse(session, str(tmp_path), df).readings
    table.upsert(df.filter("id <= 20").withColumn("temperature", lit(61.0)))
    table.upsert(
        df.filter("id <= 10").withColumn("temperature", lit(62.0)),
        delete_if=col("id") == 1,
    )
    actual = []
    assert (
        count_shuffled_rows(
            session,
            lambda: actual.extend(table.read().select("id", "temperature").collect()),
        )
        < 600
    )
    assert sorted(actual) == [
        (n, 62.0 if n <= 10 else 61.0 if n <= 20 else 60.0) for n in range(2, 3001)
    ]
