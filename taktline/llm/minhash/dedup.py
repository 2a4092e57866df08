"""Cluster near duplicates: generate candidate pairs with an LSH forest, verify them, and find connected components.

Texts are scanned twice and only their sketches are sorted. The second scan builds the full shingle sets used for
verification, and only for texts that have a neighbour.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    arrow_udf,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    first,
    get,
    greatest,
    least,
    monotonically_increasing_id,
    row_number,
    size,
    struct,
    xxhash64,
)

from taktline.llm.components import connected_components, with_component_roots
from taktline.llm.documents import select_listed_documents, text_or_empty, text_sha256
from taktline.llm.jaccard import meets_threshold
from taktline.llm.minhash import crowds, forest
from taktline.llm.prefixes import ShingleConfig
from taktline.plans.lookup import LookupTable
from taktline.plans.salted import join_salted
from taktline.plans.scratch import Scratch

# In dense regions, first verify this many of a text's deepest neighbours across all trees; ``crowds`` handles the rest.
_FIRST_PASS_CANDIDATES = 3


def find_minhash_duplicates(
    docs: DataFrame,
    *,
    words: int = 5,
    threshold: float = 0.8,
    miss: float = 1e-6,
    seed: int = 0,
    tile_shingles: int = crowds.TILE_SHINGLES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id``, ``kept`` and ``text_sha256`` for every row.

    Shingles are the distinct runs of ``words`` words, split on ASCII whitespace and with A-Z lowercased; a shorter
    text has one shingle of all its words. Two texts are linked when their Jaccard similarity is at least ``threshold``.
    Every link is verified on the full sets of 64-bit shingle hashes, regardless of text length, and the false negative
    probability per link is at most ``miss``. ``component_id`` is the smallest id in the row's connected component, and
    rows with that id are ``kept``. A threshold of 0.85 needs 24 trees and 0.7 needs 76; for much lower thresholds the
    exact join in :mod:`near_duplicates` is cheaper.

    A null or wordless text has an empty set and is never linked. Rows with duplicate or null ids are matched on text
    alone; a component whose ids are all null has a null id and keeps its rows. Other columns are ignored.
    """
    if words < 1 or not 0 < threshold <= 1 or not 0 < miss < 1:
        raise ValueError(
            "words must be positive, the threshold above 0 and at most 1, and miss between 0 and 1."
        )
    spark = docs.sparkSession
    shingle_config = ShingleConfig(words, Fraction(threshold).limit_denominator(10**6))
    text = text_or_empty().cast("binary").alias("text")
    rows = docs.select(
        col("doc_id").cast("long"), text_sha256().alias("text_sha256"), text
    )
    sketch = forest.Forest.for_recall(threshold, miss, seed).sketch(
        col("text"), shingle_config
    )
    with Scratch(spark) as scratch:
        sketches = scratch.stage(rows.withColumn("sketch", sketch).drop("text"))
        distinct = sketches.filter("sketch.size > 0").groupBy("text_sha256")
        distinct = distinct.agg(
            F.min("doc_id").alias("doc_id"), first("sketch").alias("sketch")
        )
        node_id = monotonically_increasing_id().alias("node")
        nodes = scratch.stage(
            distinct.select(node_id, "text_sha256", "doc_id", "sketch.*")
        )

        roots = _link(rows, nodes, shingle_config, tile_shingles, scratch)
        labelled = scratch.stage(
            with_component_roots(nodes, roots).select("text_sha256", "doc_id", "root")
        )
        component_ids = join_salted(
            labelled,
            labelled.groupBy("root").agg(F.min("doc_id").alias("first_id")),
            "root",
        )
        doc_sizes = sketches.select(
            "doc_id", "text_sha256", col("sketch.size").alias("n_shingles")
        )
        component_id = coalesce("first_id", "doc_id")
        result = join_salted(
            doc_sizes,
            component_ids.select("text_sha256", "first_id"),
            "text_sha256",
            "left",
        ).select(
            "doc_id",
            "n_shingles",
            component_id.alias("component_id"),
            col("doc_id").eqNullSafe(component_id).alias("kept"),
            "text_sha256",
        )
        return Scratch(spark).stage(result)


def drop_minhash_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Return the full rows that :func:`find_minhash_duplicates` keeps, deduplicated on id and text."""
    return select_listed_documents(
        docs, find_minhash_duplicates(docs, **options).filter("kept")
    )


def _link(
    rows: DataFrame,
    nodes: DataFrame,
    shingle_config: ShingleConfig,
    tile_shingles: int,
    scratch: Scratch,
) -> DataFrame:
    """Link similar texts and return the component ``root`` of each linked ``node``."""
    threshold = shingle_config.threshold
    trees, tree_metrics = scratch.stage_measured(
        forest.build_sorted_trees(nodes), crowded=count_if(forest.is_leaf_full())
    )
    candidate_nodes = trees.select(
        explode(array("node", get("before.node", 0))).alias("node")
    )
    sets = scratch.stage(
        _build_shingle_sets(
            rows, nodes.join(candidate_nodes, "node", "semi"), shingle_config
        )
    )
    candidates = _generate_candidate_pairs(trees, threshold)
    if not tree_metrics["crowded"]:
        return connected_components(
            _verify_pairs(scratch.stage(candidates), sets, threshold), scratch
        )

    members = scratch.stage(
        crowds.profile_dense_regions(forest.dense_region_members(trees), sets)
    )
    candidates = scratch.stage(
        candidates.unionByName(crowds.likely_pairs(members, threshold))
    )
    roots = connected_components(_verify_pairs(candidates, sets, threshold), scratch)
    unresolved_nodes, unresolved_metrics = scratch.stage_measured(
        crowds.find_unresolved_nodes(members, roots, threshold, scratch),
        outsiders=count_if(col("root") != col("crowd")),
    )
    if not unresolved_metrics["outsiders"]:
        return roots
    links = crowds.remaining_links(unresolved_nodes, sets, threshold, tile_shingles)
    return connected_components(links.union(roots.select("node", "root")), scratch)


def _build_shingle_sets(
    rows: DataFrame, nodes: DataFrame, shingle_config: ShingleConfig
) -> DataFrame:
    """Return each ``node``'s ``size`` and ``shingles``. Joining on the id too picks one row from many exact duplicates."""

    @arrow_udf("array<long>")
    def compute_shingles(texts: pa.Array) -> pa.Array:
        return pa.array(
            [shingle_config.shingles(text.as_py()).view(np.int64) for text in texts],
            pa.list_(pa.int64()),
        )

    join_key = struct("doc_id", "text_sha256").alias("key")
    node_texts = LookupTable(nodes.select(join_key, "node", "size"), "key").join(
        rows.select(join_key, "text")
    )
    return node_texts.dropDuplicates(["node"]).select(
        "node", "size", compute_shingles("text").alias("shingles")
    )


def _generate_candidate_pairs(trees: DataFrame, threshold: Fraction) -> DataFrame:
    """Return neighbour pairs that pass the size filter: all in sparse regions, and each text's deepest in dense ones."""
    size_filter = meets_threshold(
        least("a_size", "b_size"), col("a_size") + col("b_size"), threshold
    )
    pair_key = least("a", "b").alias("a"), greatest("a", "b").alias("b")
    pairs = forest.neighbour_pairs(trees).filter(size_filter).groupBy(*pair_key)
    pairs = pairs.agg(F.min("crowded").alias("crowded"), F.sum("depth").alias("depth"))
    rank = row_number().over(
        Window.partitionBy("b", "crowded").orderBy(desc("depth"), xxhash64("a", "b"))
    )
    return (
        pairs.withColumn("turn", rank)
        .filter(~col("crowded") | (col("turn") <= _FIRST_PASS_CANDIDATES))
        .select("a", "b")
    )


def _verify_pairs(pairs: DataFrame, sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the pairs whose full shingle sets meet the threshold. Only the ``a`` join key can be skewed."""
    a_sets, b_sets = (sets.toDF(side, f"{side}_size", f"{side}_set") for side in "ab")
    joined = join_salted(pairs.join(b_sets, "b"), a_sets, "a", counted=pairs)
    overlap = size(array_intersect("a_set", "b_set")).cast("long")
    return joined.filter(
        meets_threshold(overlap, col("a_size") + col("b_size"), threshold)
    ).select("a", "b")
