"""A many-to-one join that salts hot keys to mitigate skew. Unlike ``LookupTable``, it is evaluated lazily."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
)

from taktline.plans.slices import useful_pieces

# Keys with more rows than this are spread over multiple salt buckets.
ROWS_PER_SALT = 256


def find_hot_keys(
    df: DataFrame, key: str, key_counts: DataFrame | None = None
) -> DataFrame:
    """Return the most frequent keys, each with its number of salt buckets in ``_lanes``.

    At most ``useful_pieces`` keys are returned, so the result is safe to broadcast, and no key cut off by that limit
    can hold more than ``1 / useful_pieces`` of the rows. ``df`` is not scanned if ``key_counts`` provides an
    approximate row count per key.
    """
    num_splits = useful_pieces(df.sparkSession)
    key_counts = df.groupBy(key).count() if key_counts is None else key_counts
    hot_keys = key_counts.toDF(key, "_rows").filter(col("_rows") > ROWS_PER_SALT)
    num_salts = least(ceil(col("_rows") / ROWS_PER_SALT), lit(num_splits)).cast("int")
    return broadcast(
        hot_keys.orderBy(desc("_rows"), key)
        .limit(num_splits)
        .select(key, num_salts.alias("_lanes"))
    )


def join_salted(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    how: str = "inner",
    counted: DataFrame | None = None,
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Inner- or left-join ``facts`` to a dimension table with one row per join key, salting hot keys.

    ``facts`` is scanned twice. If that is expensive, pass a narrower projection of the same rows as ``counted``.
    It is scanned only once if ``key_counts`` is provided.
    """
    counted = facts if counted is None else counted
    hot_keys = find_hot_keys(counted, key, key_counts)
    num_salts = coalesce("_lanes", lit(1))
    salted_facts = facts.join(hot_keys, key, "left").withColumn(
        "_lane", pmod(F.hash(*counted.columns), num_salts)
    )
    replicated_dim = dimension.join(hot_keys, key, "left").withColumn(
        "_lane", explode(sequence(lit(0), num_salts - 1))
    )
    return (
        salted_facts.drop("_lanes")
        .join(replicated_dim.drop("_lanes"), [key, "_lane"], how)
        .drop("_lane")
    )
