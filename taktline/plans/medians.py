"""Exact medians of groups that may be too large for one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, median

from taktline.plans.lookup import LookupTable
from taktline.plans.running import running_sum, with_running_aggregates
from taktline.plans.scratch import checkpoint_result
from taktline.plans.slices import get_min_slice_rows

# A group up to this multiple of the minimum slice size still fits easily in a task's memory.
_SLICES_IN_MEMORY = 5


def compute_exact_medians(
    df: DataFrame, keys: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Compute the exact median of each of ``value_cols`` for every group with at least one value.

    Nulls are skipped, and an even count takes the mean of the middle two. ``F.median`` collects a group's values in
    one task, so it is only used for groups whose row count shows that they fit in memory.
    """
    df = df.select(*keys, *value_cols).dropna(how="all", subset=list(value_cols))
    is_large = col("count") > _SLICES_IN_MEMORY * get_min_slice_rows(df.sparkSession)
    large_groups = LookupTable(
        df.groupBy(*keys).count().filter(is_large).select(*keys), *keys
    )
    medians = (
        large_groups.join(df, "anti")
        .groupBy(*keys)
        .agg(*(median(name).alias(name) for name in value_cols))
    )
    return (
        medians
        if large_groups.is_empty()
        else medians.unionByName(
            _medians_from_counts(large_groups.join(df, "semi"), keys, value_cols)
        )
    )


def _medians_from_counts(
    df: DataFrame, keys: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Compute medians by averaging the values with at least half their group at or below them, and half at or above."""
    value_counts = checkpoint_result(
        df.unpivot(list(keys), list(value_cols), "_name", "_value")
        .filter(col("_value").isNotNull())
        .groupBy(*keys, "_name", "_value")
        .agg(count("*").alias("_n"))
    )
    cumulative_count = running_sum(col("_n"))
    ranked = with_running_aggregates(
        value_counts,
        [*keys, "_name"],
        ["_value"],
        {"_up_to": cumulative_count, "_from": cumulative_count.backward()},
    )
    middle_values = ranked.filter(F.abs(col("_up_to") - col("_from")) <= col("_n"))
    return (
        middle_values.groupBy(*keys).pivot("_name", list(value_cols)).agg(avg("_value"))
    )
