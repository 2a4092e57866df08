"""Recover missed links in dense regions (crowds) of an LSH forest, where texts were paired only with nearest neighbours.

Most dense regions need no further comparisons: near duplicates are already connected, and pages generated from the same
template are pruned by their unique shingle counts. The remaining texts outside a region's main component are compared
with the rest of the crowd in tiles of bounded size, so recall is no lower than in sparse regions.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from taktline.llm.components import with_component_roots
from taktline.llm.jaccard import max_partner_size, meets_threshold
from taktline.plans.lookup import LookupTable
from taktline.plans.scratch import Scratch

# Approximate number of shingles on each side of a tile. A text counts as at least 1 / _TILE_TEXTS of that budget.
TILE_SHINGLES = 2**19
_TILE_TEXTS = 2048

_SHINGLES_AT_ONCE = 2048


def profile_dense_regions(regions: DataFrame, sets: DataFrame) -> DataFrame:
    """Add each node's ``size`` and its number of shingles that are ``unique`` across all dense regions."""
    dense_sets = sets.join(regions, "node", "semi")
    shingles = dense_sets.select("node", explode("shingles").alias("shingle"))
    shingle_counts = shingles.groupBy("shingle").agg(
        F.min("node").alias("node"), count("*").alias("holders")
    )
    unique_counts = (
        shingle_counts.filter("holders = 1")
        .groupBy("node")
        .agg(count("*").alias("unique"))
    )
    return regions.join(
        dense_sets.select("node", "size")
        .join(unique_counts, "node", "left")
        .fillna(0, ["unique"]),
        "node",
    )


def _max_match_size(threshold: Fraction) -> Column:
    return max_partner_size(col("size") - col("unique"), col("size"), threshold)


def likely_pairs(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Pair each node ``b`` with its likeliest match ``a``: the node in its regions with the fewest unique shingles."""
    representatives = members.groupBy("region").agg(
        F.min(struct("unique", "size", "node")).alias("typical")
    )
    pairs = (
        LookupTable(representatives, "region")
        .join(members)
        .filter(col("typical.size") <= _max_match_size(threshold))
    )
    return (
        pairs.groupBy(col("node").alias("b"))
        .agg(F.min("typical")["node"].alias("a"))
        .filter("a != b")
    )


def find_unresolved_nodes(
    members: DataFrame, roots: DataFrame, threshold: Fraction, scratch: Scratch
) -> DataFrame:
    """Return the nodes that could still link to another component in their region, with their ``root`` and ``crowd``.

    ``crowd`` is the root of the region's largest component, so matching regions in different trees are processed once.
    """
    nodes = scratch.stage(
        with_component_roots(members, roots).withColumn(
            "reach", _max_match_size(threshold)
        )
    )
    components = nodes.groupBy("region", "root").count().groupBy("region")
    main_components = components.agg(
        F.max(struct("count", "root"))["root"].alias("crowd"),
        count("*").alias("components"),
    )
    split_region_nodes = LookupTable(
        main_components.filter("components > 1").drop("components"), "region"
    ).join(nodes)

    # A text can be the smaller one of a similar pair only if it could also match a text of its own size.
    is_outside = col("root") != col("crowd")
    may_be_smaller = col("size") <= col("reach")

    def size_bounds(condition: Column) -> Column:
        min_size = F.min(when(condition & may_be_smaller, col("size")))
        return struct(
            min_size.alias("size"), F.max(when(condition, col("reach"))).alias("reach")
        )

    bounds = split_region_nodes.groupBy("region").agg(
        size_bounds(lit(True)).alias("all"), size_bounds(is_outside).alias("outsiders")
    )
    match_bounds = when(is_outside, col("all")).otherwise(col("outsiders"))
    can_match = (match_bounds["size"] <= col("reach")) | (
        may_be_smaller & (col("size") <= match_bounds["reach"])
    )
    return (
        LookupTable(bounds, "region")
        .join(split_region_nodes)
        .filter(can_match)
        .select("crowd", "node", "root", "size")
        .distinct()
    )


def remaining_links(
    open_nodes: DataFrame, sets: DataFrame, threshold: Fraction, tile_shingles: int
) -> DataFrame:
    """Compare each crowd's nodes outside the main component with its ``open_nodes``; return linked roots ``a`` and ``b``."""
    is_outside = col("root") != col("crowd")
    weight = greatest("size", lit(tile_shingles // _TILE_TEXTS))
    grids = open_nodes.groupBy("crowd").agg(
        least(
            ceil(F.sum(when(is_outside, weight)) / tile_shingles), count_if(is_outside)
        ).alias("rows"),
        least(ceil(F.sum(weight) / tile_shingles), count("*")).alias("columns"),
    )
    node_sets = (
        LookupTable(grids.filter("rows > 0"), "crowd")
        .join(open_nodes.drop("size"))
        .join(sets, "node")
    )

    def group_by_tile(nodes: DataFrame, hash_axis: str, replicate_axis: str):
        nodes = nodes.withColumn(hash_axis, pmod(xxhash64("node"), col(hash_axis)))
        nodes = nodes.withColumn(
            replicate_axis, explode(sequence(lit(0), col(replicate_axis) - 1))
        )
        return nodes.toDF(*nodes.columns).groupBy("crowd", "rows", "columns")

    def compare_tile(left: pa.Table, right: pa.Table) -> pa.Table:
        size_sums = left["size"].to_numpy()[:, None] + right["size"].to_numpy()
        a, b = np.nonzero(
            meets_threshold(_count_overlaps(left, right), size_sums, threshold)
        )
        links = pa.table({"a": left["root"].take(a), "b": right["root"].take(b)})
        return links.group_by(["a", "b"], use_threads=False).aggregate([])

    tiles = group_by_tile(node_sets.filter(is_outside), "rows", "columns").cogroup(
        group_by_tile(node_sets, "columns", "rows")
    )
    return tiles.applyInArrow(compare_tile, "a long, b long")


def _count_overlaps(left: pa.Table, right: pa.Table) -> np.ndarray:
    """Count the shared shingles of each pair of texts with different roots by multiplying incidence matrices."""
    combined = pa.concat_tables(
        [side.select(["root", "shingles"]) for side in (left, right)]
    ).combine_chunks()
    overlaps = np.zeros((len(left), len(right)), np.int64)
    shingles = pc.list_flatten(combined["shingles"]).to_numpy()
    text_ids = pc.list_parent_indices(combined["shingles"]).to_numpy()
    order = np.argsort(shingles)
    text_ids = text_ids[order]
    shingle_ids = np.unique(shingles[order], return_inverse=True)[1]
    roots = combined["root"].to_numpy()[text_ids]
    spans_components = np.isin(
        shingle_ids,
        shingle_ids[1:][(np.diff(shingle_ids) == 0) & (np.diff(roots) != 0)],
    )
    text_ids = text_ids[spans_components]
    shingle_ids = np.unique(shingle_ids[spans_components], return_inverse=True)[1]
    for start in range(0, shingle_ids.max(initial=-1) + 1, _SHINGLES_AT_ONCE):
        batch = slice(*np.searchsorted(shingle_ids, [start, start + _SHINGLES_AT_ONCE]))
        incidence = np.zeros(
            (len(combined), shingle_ids[batch][-1] - start + 1), np.float32
        )
        incidence[text_ids[batch], shingle_ids[batch] - start] = 1
        overlaps += (incidence[: len(left)] @ incidence[len(left) :].T).astype(np.int64)
    return overlaps
