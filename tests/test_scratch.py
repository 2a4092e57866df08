"""Scratch tables are cleaned up after use, and cleanup never deletes anything else."""

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from taktline import folders
from taktline.plans.salted import ROWS_PER_SALT, find_hot_keys, join_salted
from taktline.plans.scratch import Scratch
from tests.compare import assert_same_rows


def test_staged_table_reports_metrics_and_is_deleted_on_context_exit(spark):
    with Scratch(spark) as scratch:
        staged_df, metrics = scratch.stage_measured(spark.range(5), total=F.sum("id"))
        files = [Path(urlparse(file).path) for file in staged_df.inputFiles()]
        assert (staged_df.count(), metrics) == (5, {"total": 10})
    assert files and not any(file.exists() for file in files)


def test_remove_temp_dir_rejects_unmanaged_dir(spark, tmp_path):
    with pytest.raises(ValueError):
        folders.remove_temp_dir(spark, str(tmp_path))
    assert tmp_path.exists()


def test_salted_join_salts_only_hot_keys_and_matches_plain_join(spark):
    facts_df = spark.range(4 * ROWS_PER_SALT).selectExpr(
        "id", "if(id % 4 = 0, id, -1) AS key"
    )
    lookup_df = spark.range(-1, 100).selectExpr("id AS key", "id * 2 AS value")
    assert find_hot_keys(facts_df, "key").collect() == [(-1, 3)]
    assert_same_rows(
        join_salted(facts_df, lookup_df, "key", "left"),
        facts_df.join(lookup_df, "key", "left"),
    )
