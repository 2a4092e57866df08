"""Readers for the input tables, each stored as a ``<table>.parquet`` file or folder in the data directory."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit, struct

from taktline import folders
from taktline.rules import SpecLimits
from taktline.schema import INPUT_TABLES, SENSORS, Schema, to_ddl

# Limit the files per micro-batch so that little work is lost if a stream stops while processing a backlog.
FILES_PER_BATCH = 10_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(to_ddl(INPUT_TABLES[name])).parquet(
        folders.join(data_dir, f"{name}.parquet")
    )


def read_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read sensor readings from the ``sensor_data`` table."""
    return read_table(spark, data_dir, "sensor_data")


def read_spec_limits(spark: SparkSession, data_dir: str) -> SpecLimits:
    """Collect the five sensors' spec limits as Python values to allow predicate pushdown."""
    rows = (
        read_table(spark, data_dir, "spec_limits")
        .filter(col("sensor").isin(*SENSORS))
        .collect()
    )
    return {row.sensor: (row.limit_low, row.limit_high) for row in rows}


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read an input table as a stream. Files added to its folder arrive as new micro-batches."""
    reader = spark.readStream.schema(to_ddl(INPUT_TABLES[name])).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # The streaming file source accepts a single file only if the path is a glob pattern.
    return reader.parquet(folders.join(data_dir, f"{{{name}.parquet}}"))


def create_small_df(
    spark: SparkSession, schema: Schema, rows: Sequence[tuple] = ()
) -> DataFrame:
    """Create a small or empty DataFrame from literals. Unlike ``createDataFrame``, this starts no Python workers."""
    values = array(*(struct(*map(lit, row)) for row in rows))
    return spark.tvf.inline(values.cast(f"array<struct<{to_ddl(schema)}>>")).limit(
        len(rows)
    )


def create_selection_df(
    spark: SparkSession,
    machine_ids: Sequence[str] = (),
    from_day: date | None = None,
    to_day: date | None = None,
) -> DataFrame:
    """Create a single ``report_slices`` row. Empty ``machine_ids`` means all machines; a ``None`` day is unbounded."""
    return create_small_df(
        spark, INPUT_TABLES["report_slices"], [(0, list(machine_ids), from_day, to_day)]
    )
