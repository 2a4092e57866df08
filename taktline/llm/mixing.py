"""Mix sources to target weights by Poisson resampling.

A source's sampling rate is its target bytes divided by its input bytes. Each document's copy count is drawn from a
Poisson distribution with that mean, by inverse transform sampling on a hash of the document. Draws are independent,
so a large source needs no ranking or grouping, and deterministic, so a retried task produces the same result.
"""

import math
from collections.abc import Mapping

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    least,
    lit,
    map_from_arrays,
    octet_length,
    pandas_udf,
    sequence,
    shiftrightunsigned,
    size,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from taktline.functions.columns import with_pushdown_barrier
from taktline.llm.documents import (
    unwrap_input_columns,
    text_or_empty,
    wrap_input_columns,
)
from taktline.llm.skew import get_shuffle_partitions
from taktline.plans.lookup import LookupTable
from taktline.plans.scratch import checkpoint_result

# Approximate upper limit on the copies of one document that a single task generates.
_COPIES_PER_BLOCK = 256


def compute_sampling_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    *,
    smoothing: float = 0.5,
    epochs: float = 1.0
) -> DataFrame:
    """Return each ``source`` with its ``n_bytes``, ``target_weight`` and the sampling ``rate`` that meets the weight.

    ``weights`` are relative shares of the output bytes. Unlisted sources get zero weight, and listed sources without
    documents are excluded from the total. Without weights, shares are proportional to ``n_bytes ** smoothing``: 1
    preserves the input mix and 0 makes it uniform. The output is ``epochs`` times the size of the input. Null is
    treated as a regular source. A document's size is its UTF-8 byte length plus one, with null text treated as empty.
    """
    if not all(0 <= value < math.inf for value in [epochs, *(weights or {}).values()]):
        raise ValueError("Weights and epochs must be finite and not negative.")
    weight = (
        F.pow("n_bytes", smoothing) if weights is None else _configured_weight(weights)
    )
    sizes = docs.groupBy("source").agg(
        F.sum(octet_length(text_or_empty()) + 1).alias("n_bytes")
    )
    sizes = checkpoint_result(sizes.withColumn("weight", weight))
    total_bytes, total_weight = sizes.agg(F.sum("n_bytes"), F.sum("weight")).first()
    target_weight = col("weight") / (total_weight or 1.0)
    rate = target_weight * (epochs * (total_bytes or 0)) / col("n_bytes")
    return sizes.select(
        "source", "n_bytes", target_weight.alias("target_weight"), rate.alias("rate")
    )


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    *,
    seed: int = 0,
    **rate_options: float
) -> DataFrame:
    """Resample and globally shuffle rows, with each source's expected bytes set by :func:`compute_sampling_rates`.

    Adds ``target_weight``, ``rate``, ``copies`` (the copy count), ``copy`` (a zero-based index) and the ``shuffle_key``
    that the result is sorted by, overwriting any columns of the same names. A draw depends only on the seed, id and
    text, nulls included, so duplicate rows each get the same number of copies. Their copies with the same index tie on
    the key and are adjacent, in nondeterministic order.
    """
    rates = compute_sampling_rates(docs, weights, **rate_options)
    cdf_udf = pandas_udf(_poisson_tables, "fewest long, cumulative array<double>")
    # Wrap the source in a struct to make the join key null-safe.
    join_key = struct("source")
    lookup = LookupTable(
        rates.select(
            join_key.alias("key"), "target_weight", "rate", cdf_udf("rate").alias("law")
        ),
        "key",
    )

    rows = lookup.join(
        wrap_input_columns(
            docs,
            key=join_key,
            draw=xxhash64(lit(seed).cast("long"), "doc_id", text_or_empty()),
        )
    )
    rows = rows.withColumn("uniform", _hash_to_unit_interval(col("draw")))
    cdf_index = size(
        F.filter("law.cumulative", lambda probability: probability <= col("uniform"))
    )
    with_counts = rows.withColumn(
        "copies", with_pushdown_barrier(col("law.fewest") + cdf_index)
    ).drop("key", "law", "uniform")

    has_high_rate = not rates.where(col("rate") > _COPIES_PER_BLOCK).isEmpty()
    copies = _explode_copies(with_counts.where("copies > 0"), spread=has_high_rate)
    keyed = copies.withColumn(
        "shuffle_key", _hash_to_unit_interval(xxhash64("draw", "copy"))
    )
    # The keys are uniformly distributed, so equal-width ranges give balanced partitions without a sampling pass.
    n_partitions = get_shuffle_partitions(docs.sparkSession)
    shuffled = keyed.repartitionById(
        n_partitions, floor(col("shuffle_key") * n_partitions).cast("int")
    )
    ordered = shuffled.sortWithinPartitions("shuffle_key")
    return unwrap_input_columns(
        ordered, "target_weight", "rate", "copies", "copy", "shuffle_key"
    )


def _configured_weight(weights: Mapping[str | None, float]) -> Column:
    by_source = {
        source: float(weight)
        for source, weight in weights.items()
        if source is not None
    }
    lookup = map_from_arrays(lit(list(by_source)), lit(list(by_source.values()))).cast(
        "map<string,double>"
    )
    source_weight = coalesce(try_element_at(lookup, col("source")), lit(0.0))
    return when(col("source").isNull(), float(weights.get(None, 0))).otherwise(
        source_weight
    )


def _hash_to_unit_interval(hash_col: Column) -> Column:
    """Map a 64-bit hash to a double in [0, 1)."""
    return shiftrightunsigned(hash_col, 11) / float(2**53)


def _poisson_tables(rates: pd.Series) -> pd.DataFrame:
    return pd.DataFrame(map(poisson_table, rates), columns=["fewest", "cumulative"])


def poisson_table(rate: float) -> tuple[int, np.ndarray]:
    """Return the smallest count that a double-precision draw can produce, and the Poisson CDF from that count on."""
    if rate <= 0:
        return 0, np.ones(1)
    half_width = 9 * math.sqrt(rate) + 12
    counts = np.arange(
        max(0, math.floor(rate - half_width)), math.ceil(rate + half_width) + 1
    )
    log_pmf = np.cumsum(np.log(rate / np.maximum(counts, 1)))
    cumulative = np.cumsum(np.exp(log_pmf - log_pmf.max()))
    return int(counts[0]), cumulative / cumulative[-1]


def _explode_copies(df: DataFrame, spread: bool) -> DataFrame:
    """Explode to one row per copy, in blocks. With ``spread``, first repartition a document's blocks across tasks."""
    last_index = col("copies") - 1
    blocks = df.withColumn(
        "first", explode(sequence(lit(0), last_index, lit(_COPIES_PER_BLOCK)))
    )
    if spread:
        blocks = blocks.repartition(
            get_shuffle_partitions(df.sparkSession), "draw", "first"
        )
    copy_indices = sequence(
        "first", least(last_index, col("first") + _COPIES_PER_BLOCK - 1)
    )
    return blocks.withColumn("copy", explode(copy_indices)).drop("first")
