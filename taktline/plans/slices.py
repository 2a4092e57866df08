"""Range-partition an ordered table into slices of roughly equal size.

A window partitioned by machine sends a high-volume machine's entire history to one task, and fixed time buckets
only move the skew to a hot hour or timestamp. Slice boundaries are sampled from the full sort key, so they
follow the data distribution and split any hot range. Operators process each slice independently and then
propagate a small summary across the boundaries.

A row's slice depends only on its sort key. Task retries are therefore deterministic, and the sample affects
only load balancing, never the result.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    broadcast,
    col,
    collect_list,
    from_json,
    get,
    lit,
    sequence,
    size,
    sort_array,
    spark_partition_id,
    struct,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, StructType

SLICE_COL = "_slice"

# Maximum slices per table, which also bounds the row count of every per-slice summary.
MAX_SLICES = 32_768

# Minimum rows per slice; the session config overrides the default.
MIN_SLICE_ROWS_CONF = "spark.taktline.minSliceRows"
_DEFAULT_MIN_SLICE_ROWS = 20_000

# A task can sort or group about this many readings in a few hundred MB; the session config overrides the default.
TASK_ROWS_CONF = "spark.taktline.taskRows"
_DEFAULT_TASK_ROWS = 1_000_000

_SLICES_PER_TASK = 8
_SAMPLES_PER_SLICE = 8
_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}


def get_min_slice_rows(spark: SparkSession) -> int:
    """Return the configured minimum number of rows per slice."""
    return int(spark.conf.get(MIN_SLICE_ROWS_CONF, str(_DEFAULT_MIN_SLICE_ROWS)))


def get_max_task_rows(spark: SparkSession) -> int:
    """Return the configured maximum number of rows per task."""
    return int(spark.conf.get(TASK_ROWS_CONF, str(_DEFAULT_TASK_ROWS)))


def get_num_partitions(spark: SparkSession, num_rows: int) -> int:
    """Return the session's shuffle partition count, increased if ``num_rows`` would exceed the per-task row limit."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        -(-num_rows // get_max_task_rows(spark)),
    )


def get_min_balanced_partitions(spark: SparkSession, num_rows: int) -> int:
    """Return the smallest partition count that fits ``num_rows`` and distributes evenly across cores."""
    parallelism = min(
        get_num_partitions(spark, 0), spark.sparkContext.defaultParallelism
    )
    return parallelism * max(
        1, -(-num_rows // (parallelism * get_max_task_rows(spark)))
    )


def exceeds_shuffle_capacity(spark: SparkSession, num_rows: int) -> bool:
    """Return whether ``num_rows`` requires more partitions than ``spark.sql.shuffle.partitions``."""
    return get_num_partitions(spark, num_rows) > get_num_partitions(spark, 0)


def repartition_by_keys(df: DataFrame, keys: Sequence[str], num_rows: int) -> DataFrame:
    """Hash-partition by ``keys`` into enough partitions for ``num_rows``.

    Without an explicit partition count, AQE coalesces partitions by compressed size regardless of row count. The
    count is therefore omitted only when all rows fit in one task.
    """
    spark = df.sparkSession
    return (
        df.repartition(get_min_balanced_partitions(spark, num_rows), *keys)
        if num_rows > get_max_task_rows(spark)
        else df.repartition(*keys)
    )


def useful_pieces(spark: SparkSession) -> int:
    """Return the number of splits needed to balance work evenly across shuffle tasks."""
    num_tasks = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
    return min(MAX_SLICES, _SLICES_PER_TASK * num_tasks)


@dataclass(frozen=True)
class Slices:
    """Slice boundaries of a table with ``rows`` rows: the ascending, JSON-encoded sort keys that each start a slice."""

    sort_key: tuple[str, ...]
    cuts: tuple[str, ...]
    rows: int = 0

    @property
    def divides(self) -> bool:
        """Whether there is more than one slice."""
        return bool(self.cuts)

    @classmethod
    def of(
        cls, df: DataFrame, sort_key: Sequence[str], num_rows: int | None = None
    ) -> "Slices":
        """Compute slice boundaries from the row count and a bounded sample of ``df``, which should be cheap to scan."""
        spark = df.sparkSession
        num_rows = df.count() if num_rows is None else num_rows
        num_slices = min(
            MAX_SLICES,
            max(useful_pieces(spark), 2 * get_num_partitions(spark, num_rows)),
            num_rows // get_min_slice_rows(spark),
        )
        if num_slices < 2:
            return cls(tuple(sort_key), ())
        sample = df.select(*sort_key).sample(
            min(1.0, num_slices * _SAMPLES_PER_SLICE / num_rows), seed=0
        )
        sorted_sample = sample.agg(
            sort_array(collect_list(struct(*sort_key))).alias("keys")
        )

        def get_boundary(index: Column) -> Column:
            return to_json(
                get("keys", (index / num_slices * size("keys")).cast("int")),
                _JSON_OPTIONS,
            )

        boundaries = transform(sequence(lit(1), lit(num_slices - 1)), get_boundary)
        return cls(
            tuple(sort_key),
            tuple(
                sorted_sample.select(array_distinct(array_compact(boundaries))).first()[
                    0
                ]
            ),
            num_rows,
        )

    def merged(self, max_slices: int) -> "Slices":
        """Return a copy with adjacent slices merged so that at most ``max_slices`` remain."""
        num_slices = len(self.cuts) + 1
        target_slices = min(max_slices, num_slices)
        return replace(
            self,
            cuts=tuple(
                self.cuts[index * num_slices // target_slices - 1]
                for index in range(1, target_slices)
            ),
        )

    def label(self, df: DataFrame) -> DataFrame:
        """Add the slice ID as ``SLICE_COL``: the number of boundaries at or before the row, found by binary search.

        Existing slice IDs, such as those assigned before an ``explode``, are preserved.
        """
        if SLICE_COL in df.columns:
            return df
        sliced_df = df.withColumn(SLICE_COL, lit(0))
        if not self.cuts:
            return sliced_df
        sliced_df = sliced_df.withColumn("_key", struct(*self.sort_key))
        for level in reversed(range(len(self.cuts).bit_length())):
            midpoints = self._array(df, self.cuts[2**level - 1 :: 2 ** (level + 1)])
            in_upper_half = when(get(midpoints, SLICE_COL) <= col("_key"), 1).otherwise(
                0
            )
            sliced_df = sliced_df.withColumn(
                SLICE_COL, col(SLICE_COL) * 2 + in_upper_half
            )
        return sliced_df.drop("_key")

    def dealt(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Assign slice IDs and repartition if needed, so that a window over slice and ``keys`` has bounded task size."""
        sliced_df = self.label(df)
        return (
            repartition_by_keys(sliced_df, [SLICE_COL, *keys], self.rows)
            if exceeds_shuffle_capacity(df.sparkSession, self.rows)
            else sliced_df
        )

    def near_cuts(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Filter to series that may span a boundary and assign slice IDs. Other series have no state to carry over."""
        leading_col = self.sort_key[0]
        if leading_col in keys:
            boundary_keys = df.sparkSession.tvf.inline(
                self._array(df, self.cuts)
            ).select(col(leading_col).alias("_cut"))
            df = df.join(
                broadcast(boundary_keys),
                col(leading_col).eqNullSafe(col("_cut")),
                "semi",
            )
        return self.label(df)

    def _array(self, df: DataFrame, boundaries: Sequence[str]) -> Column:
        key_type = StructType([df.schema[name] for name in self.sort_key])
        return from_json(
            lit(f"[{','.join(boundaries)}]"), ArrayType(key_type), _JSON_OPTIONS
        )


@dataclass(frozen=True)
class DeferredSlices:
    """Slices whose boundaries Spark computes at execution time, as views require. They cost one extra shuffle."""

    sort_key: tuple[str, ...]
    divides = True

    def label(self, df: DataFrame) -> DataFrame:
        """Range-partition by the sort key and add the partition ID as ``SLICE_COL``."""
        return df.repartitionByRange(*self.sort_key).withColumn(
            SLICE_COL, spark_partition_id()
        )

    def dealt(self, df: DataFrame, _keys: Sequence[str]) -> DataFrame:
        """Assign slice IDs. The row count isn't known in advance, so windows use the session's shuffle partitions."""
        return self.label(df)


def join_carry_over(
    sliced_df: DataFrame, carry_over: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left-join sliced rows to the state that their series carries over from other slices; null if there is none.

    Only one series can span a boundary, so ``carry_over`` has at most two rows per boundary and is safe to broadcast.
    """
    join_key: Column = struct(SLICE_COL, *keys)
    lookup = carry_over.withColumn("_place", join_key).drop(SLICE_COL, *keys)
    return sliced_df.join(broadcast(lookup), join_key == col("_place"), "left").drop(
        "_place"
    )
