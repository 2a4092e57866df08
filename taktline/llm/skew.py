"""Helpers for partitioning work across tasks, including when keys are skewed."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, row_number, spark_partition_id, when


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def flag_one_per_key(df: DataFrame, keys: list[str], flag_col: str) -> DataFrame:
    """Flag exactly one row per key. To avoid skew, pick one candidate per partition, then choose among those."""
    is_first = (
        row_number().over(Window.partitionBy(*keys, "_lane").orderBy("_lane")) == 1
    )
    salted_df = df.withColumn("_lane", spark_partition_id()).withColumn(
        "_lane", when(~is_first, col("_lane"))
    )
    return salted_df.withColumn(flag_col, col("_lane").isNull() & is_first).drop(
        "_lane"
    )
