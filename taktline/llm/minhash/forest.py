"""An LSH forest (Bawa, Condie and Ganesan, 2005) implemented as sorted tables.

In each tree a text has a label of MinHash digits, and sorting by label places it next to the texts with the longest
common prefix. Texts that share the first few digits form a region (an LSH bucket). In a sparse region that is enough
to make them neighbours. In a dense region the prefix depth grows locally until only a few texts share the prefix.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    concat,
    explode,
    get,
    inline,
    lag,
    lit,
    shiftrightunsigned,
    size,
    struct,
    transform,
    when,
)

from taktline.llm.prefixes import ShingleConfig
from taktline.plans.running import with_trailing_window

# A label is a region key (a hash of this many full MinHash values) followed by one byte of each remaining value.
REGION_DIGITS = 5
_TAIL_DIGITS = 8

# A region with more texts than this is considered dense.
LEAF_CAPACITY = 6

_SHINGLE_BATCH_SIZE = 512


@dataclass(frozen=True)
class Forest:
    """LSH forest configuration: the number of trees and the seed of their hash functions."""

    trees: int
    seed: int = 0

    @classmethod
    def for_recall(
        cls, threshold: float, max_miss_rate: float, seed: int = 0
    ) -> "Forest":
        """Size a forest so that a pair at the threshold shares no region with probability at most ``max_miss_rate``."""
        tree_miss_rate = 1 - threshold**REGION_DIGITS
        return cls(
            (
                math.ceil(math.log(max_miss_rate) / math.log(tree_miss_rate))
                if tree_miss_rate
                else 1
            ),
            seed,
        )

    def sketch(self, text: Column, shingle_config: ShingleConfig) -> Column:
        """Compute a binary text's shingle set ``size`` and its ``regions`` and ``tails``, one of each per tree."""
        shape = self.trees, REGION_DIGITS + _TAIL_DIGITS
        multipliers = (
            np.random.default_rng(self.seed).integers(
                2**32, size=math.prod(shape), dtype=np.uint32
            )
            | 1
        )

        @arrow_udf("size long, regions array<long>, tails array<long>")
        def compute_sketches(texts: pa.Array) -> pa.Array:
            sizes = np.zeros(len(texts), np.int64)
            signatures = np.full((len(texts), len(multipliers)), 2**32 - 1, np.uint32)
            for i, (value, signature) in enumerate(zip(texts, signatures)):
                # Shingles are already hashed, so multiplying by an odd number is a good enough permutation.
                shingles = (shingle_config.shingles(value.as_py()) >> 32).astype(
                    np.uint32
                ) | 1
                sizes[i] = len(shingles)
                for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
                    permuted = (
                        shingles[start : start + _SHINGLE_BATCH_SIZE, None]
                        * multipliers
                    )
                    np.minimum(signature, permuted.min(axis=0), out=signature)
            labels = _split_signatures(signatures.reshape(len(texts), *shape))
            return pa.StructArray.from_arrays(
                [sizes, *labels], ["size", "regions", "tails"]
            )

        return compute_sketches(text)


def _split_signatures(signatures: np.ndarray) -> list[pa.Array]:
    """Split signatures of shape (texts, trees, digits) into region keys and tails."""
    n_texts, n_trees, _ = signatures.shape
    regions = np.arange(1, n_trees + 1, dtype=np.uint64)
    for depth in range(REGION_DIGITS):
        regions = (regions ^ regions >> 31) * np.uint64(
            0x9E3779B97F4A7C15
        ) + signatures[:, :, depth]
    tails = (signatures[:, :, REGION_DIGITS:] >> 1).astype(np.uint8).view(">i8")
    offsets = np.arange(n_texts + 1, dtype=np.int32) * n_trees
    return [
        pa.ListArray.from_arrays(offsets, labels.astype(np.int64).ravel())
        for labels in (regions, tails)
    ]


def build_sorted_trees(sketches: DataFrame) -> DataFrame:
    """Return each ``node`` except the first of its ``region``, with its predecessors in that tree's sort order.

    ``before`` holds up to ``LEAF_CAPACITY`` predecessors, nearest first, each with the ``depth`` of the common label
    prefix. ``more_before`` flags whether there are more. Trees are sorted in equal-sized slices, regardless of region
    skew.
    """
    labels = inline(arrays_zip("regions", "tails")).alias("region", "tail")
    # Break ties between equal labels differently in each tree, so that each tree yields different neighbours.
    leaves = sketches.select("node", "size", labels).withColumn(
        "draw", F.hash("node", "region").cast("long") % 2**15
    )

    def build_lag_columns(window: WindowSpec) -> dict[str, Column]:
        lags = {
            f"back{n}": lag(struct("node", "size", "tail"), n + 1).over(window)
            for n in range(LEAF_CAPACITY)
        }
        return {
            **lags,
            "more_before": lag("node", LEAF_CAPACITY + 1).over(window).isNotNull(),
        }

    def with_depth(other: Column) -> Column:
        diff_bits = other["tail"].bitwiseXOR(col("tail"))
        common_digits = sum(
            (shiftrightunsigned(diff_bits, 8 * n) == 0).cast("int")
            for n in range(_TAIL_DIGITS)
        )
        return other.withField("depth", REGION_DIGITS + common_digits).dropFields(
            "tail"
        )

    ordered = with_trailing_window(
        leaves,
        ["region"],
        ["tail", "draw", "node"],
        LEAF_CAPACITY + 1,
        build_lag_columns,
    )
    predecessors = transform(
        array_compact(array(*(f"back{n}" for n in range(LEAF_CAPACITY)))), with_depth
    )
    non_first_rows = ordered.filter(col("back0").isNotNull())
    return non_first_rows.select(
        "region", "node", "size", predecessors.alias("before"), "more_before"
    )


def is_leaf_full() -> Column:
    """Return whether the predecessors of a :func:`build_sorted_trees` row already fill a leaf."""
    return size("before") == LEAF_CAPACITY


def neighbour_pairs(trees: DataFrame) -> DataFrame:
    """Return node pairs ``a`` and ``b`` with their sizes and common prefix ``depth``, once per tree.

    Each text is paired with its immediate predecessor and with all predecessors under the shortest prefix that doesn't
    overflow a leaf at that position. That prefix covers the whole region unless the pair is flagged as ``crowded``.
    """
    overflow_depth = coalesce(get("before", LEAF_CAPACITY - 1)["depth"], lit(0))
    neighbours = F.filter(
        "before", lambda other, i: (i == 0) | (other["depth"] > overflow_depth)
    )
    node_cols = (
        col("node").alias("b"),
        col("size").alias("b_size"),
        is_leaf_full().alias("crowded"),
    )
    return trees.select(*node_cols, inline(neighbours).alias("a", "a_size", "depth"))


def dense_region_members(trees: DataFrame) -> DataFrame:
    """Return each ``node`` of each dense ``region`` once. The first row to overflow a leaf also emits its predecessors."""
    current_node = array("node")
    members = when(col("more_before"), current_node).otherwise(
        concat(current_node, "before.node")
    )
    return trees.filter(is_leaf_full()).select("region", explode(members).alias("node"))
