"""Many-to-one joins that handle skewed join keys.

Tables with one row per machine grow with the plant, so their size is checked before they are broadcast. Spark's
built-in skew handling is not a safe fallback: it doesn't apply when a join side is an aggregate on the join key, or
when a later step reuses the join's partitioning.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, octet_length, struct, to_json

from taktline.plans.scratch import checkpoint_result
from taktline.plans.slices import useful_pieces

# Maximum size of a broadcast table in bytes; the session config overrides the default.
BROADCAST_BYTES_CONF = "spark.taktline.broadcastBytes"
_DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024

_SAMPLES_PER_HOT_KEY = 20


def broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum size of a broadcast table, in bytes."""
    return int(spark.conf.get(BROADCAST_BYTES_CONF, str(_DEFAULT_BROADCAST_BYTES)))


class LookupTable:
    """A table with at most one row per key, materialized once with a size estimate for joining to fact tables."""

    def __init__(self, table: DataFrame, *keys: str):
        size_observation = Observation()
        row_bytes = octet_length(
            to_json(struct(*table.columns), {"ignoreNullFields": "false"})
        )
        self.rows = checkpoint_result(
            table.observe(size_observation, F.sum(row_bytes).alias("bytes"))
        )
        self.keys = list(keys)
        self.bytes: int = size_observation.get["bytes"] or 0

    def is_empty(self) -> bool:
        """Return whether the table has no rows."""
        return self.bytes == 0

    def join(self, facts: DataFrame, how: str = "inner") -> DataFrame:
        """Return the equivalent of ``facts.join(table, keys, how)`` for an inner, left, semi or anti join.

        A table that is too large to broadcast uses a sort-merge join, except for the few hot keys that would
        overload a task. Only the lookup rows for those keys are broadcast, so their fact rows avoid the shuffle.
        """
        if how == "anti" and self.is_empty():
            return facts.select(
                *self.keys, *(name for name in facts.columns if name not in self.keys)
            )
        if self.bytes <= broadcast_bytes(facts.sparkSession):
            return facts.join(broadcast(self.rows), self.keys, how)
        hot_keys = broadcast(_sample_hot_keys(facts, self.keys))
        hot_rows = broadcast(self.rows.join(hot_keys, self.keys, "semi"))
        broadcast_joined = facts.join(hot_keys, self.keys, "semi").join(
            hot_rows, self.keys, how
        )
        shuffle_joined = facts.join(hot_keys, self.keys, "anti").join(
            self.rows.hint("merge"), self.keys, how
        )
        return broadcast_joined.unionByName(shuffle_joined)


def _sample_hot_keys(facts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Find keys with roughly ``1 / useful_pieces`` or more of a sample, which caps their number at ``useful_pieces``."""
    sample_size = _SAMPLES_PER_HOT_KEY * useful_pieces(facts.sparkSession)
    sample = facts.select(*keys).sample(
        min(1.0, sample_size / max(facts.count(), 1)), seed=0
    )
    key_counts = sample.groupBy(*keys).agg(count("*").alias("_seen"))
    return checkpoint_result(
        key_counts.filter(col("_seen") >= _SAMPLES_PER_HOT_KEY).select(*keys)
    )
