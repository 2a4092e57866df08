"""Batch ranked retrieval using pipelined term partitioning (Moffat, Webber, Zobel and Baeza-Yates, 2007).

The vocabulary is split into a few term partitions (owners), one per pipeline stage. Queries (items) are batched into
bundles. Each stage cogroups a bundle with that partition's postings for the bundle's terms and adds their contributions
to its sparse accumulators. The last stage selects the top documents. Scores are integers, so summation order doesn't
matter, and accumulators are never pruned.

Rare terms are processed first, so accumulators stay sparse while they are shuffled and become dense only in the last
stage, after which they aren't shuffled again. Each bundle runs through the pipeline once per document block, which
spreads a term that occurs in every document over as many tasks as there are blocks.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_list,
    dense_rank,
    desc,
    explode,
    floor,
    greatest,
    lit,
    log,
    octet_length,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from taktline.llm.arrays import pack_binary, unpack_binary
from taktline.llm.postings import (
    BLOCK_BYTES,
    FREQUENCY,
    PLACE,
    BlockIndex,
    build_index,
    distinct_terms,
)
from taktline.llm.skew import get_shuffle_partitions
from taktline.plans.lookup import LookupTable
from taktline.plans.scratch import Scratch

# Query terms are broadcast to the indexing tasks up to this size. Above it, all terms are indexed and joined.
VOCABULARY_BYTES = 16 * 2**20

# Ratio between the document frequencies of consecutive term partitions.
_PARTITION_RATIO = 16

_ACCUMULATOR_DDL = "block long, bundle long, doc_ids array<long>, lengths array<long>, cells binary, scores binary"


@dataclass(frozen=True)
class _Bm25:
    """Fixed-point BM25, with IDF weights in thousandths and saturated term frequencies in millionths."""

    n_documents: int
    n_terms: int
    k1_tenths: int
    b_percent: int

    def weight(self, doc_freq: Column) -> Column:
        return floor(1000 * log((2 * self.n_documents + 2) / (2 * doc_freq + 1)))

    def norms(self, lengths: list[int]) -> np.ndarray:
        b = self.b_percent
        return np.array(
            [
                100 - b + b * n * self.n_documents // max(self.n_terms, 1)
                for n in lengths
            ],
            np.int64,
        )

    def saturated(self, frequencies: np.ndarray, norms: np.ndarray) -> np.ndarray:
        frequencies = frequencies.astype(np.int64)
        return 10**9 * frequencies // (1000 * frequencies + self.k1_tenths * norms)


def rank_documents(
    docs: DataFrame | BlockIndex,
    items: DataFrame,
    *,
    k: int = 50,
    k1_tenths: int = 20,
    b_percent: int = 50,
    owners: int = 3,
    bundle_items: int = 256,
    block_bytes: int = BLOCK_BYTES,
    vocabulary_bytes: int = VOCABULARY_BYTES,
) -> DataFrame:
    """Return each item's top ``k`` documents with a positive score, as ``item_id``, ``rank``, ``doc_id`` and ``score``.

    Terms are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Texts are never truncated.
    The score is BM25 scaled by 10^9 in integer arithmetic, summed over the item's distinct terms and omitting the
    constant factor ``k1 + 1``. Ties are broken by ascending ``doc_id``, nulls last.

    A null or empty text has no terms: such a document isn't counted, and such an item has no results. Every row of
    ``docs`` is a separate document, including duplicate rows and ids. Rows of ``items`` with the same ``item_id``,
    including null, form one query with the union of their terms. Other columns are ignored. The last four parameters
    affect only performance.

    ``docs`` may also be a prebuilt index from :func:`postings.read_index`, which gives the same result without the texts.
    """
    if min(k, owners, bundle_items) < 1 or k1_tenths < 0 or not 0 <= b_percent <= 100:
        raise ValueError(
            "k, owners and bundle_items must be positive, k1_tenths not negative, b_percent 0 to 100."
        )
    spark = items.sparkSession
    with Scratch(spark) as scratch:
        n_bundles = 1 + items.count() // bundle_items
        query_terms, metrics = scratch.stage_measured(
            _bundle_query_terms(items, n_bundles), bytes=F.sum(octet_length("term") + 4)
        )
        if isinstance(docs, BlockIndex):
            query_postings = LookupTable(
                query_terms.select("term").distinct(), "term"
            ).join(docs.postings, "semi")
            index = replace(docs, postings=scratch.stage(query_postings))
        elif (metrics["bytes"] or 0) <= vocabulary_bytes:
            vocabulary = (
                query_terms.select("term")
                .distinct()
                .toArrow()["term"]
                .combine_chunks()
                .cast(pa.string())
            )
            index = build_index(docs, scratch, vocabulary, block_bytes)
        else:
            index = build_index(docs, scratch, None, block_bytes)
        bm25 = _Bm25(index.n_documents, index.n_terms, k1_tenths, b_percent)
        routes = scratch.stage(_build_term_routes(query_terms, index, bm25, owners))

        candidates = _top_k_per_block(index, routes, bm25, owners, n_bundles, k)
        rank_window = Window.partitionBy("bundle", "slot").orderBy(
            desc("score"), asc_nulls_last("doc_id")
        )
        top_k = candidates.withColumn("rank", row_number().over(rank_window)).filter(
            col("rank") <= k
        )
        results = top_k.join(
            query_terms.select("bundle", "slot", "item_id").distinct(),
            ["bundle", "slot"],
        )
        return Scratch(spark).stage(
            results.select("item_id", "rank", "doc_id", "score")
        )


def _bundle_query_terms(items: DataFrame, n_bundles: int) -> DataFrame:
    """Return one row per item and distinct ``term``, with the item's ``bundle`` and its ``slot`` in that bundle."""
    query_terms = items.select(
        "item_id", explode(distinct_terms()).alias("term")
    ).distinct()
    slot = dense_rank().over(Window.partitionBy("bundle").orderBy("item_id")) - 1
    return query_terms.withColumn(
        "bundle", pmod(xxhash64("item_id"), n_bundles)
    ).withColumn("slot", slot)


def _build_term_routes(
    query_terms: DataFrame, index: BlockIndex, bm25: _Bm25, owners: int
) -> DataFrame:
    """Return, per term and bundle, the term's ``weight`` and ``owner`` and the ``slots`` of the items containing it."""
    doc_freq = F.sum("df")
    owner = greatest(
        owners - 1 - floor(log(float(_PARTITION_RATIO), index.n_documents / doc_freq)),
        lit(0),
    )
    terms = index.postings.groupBy("term").agg(
        bm25.weight(doc_freq).alias("weight"), owner.alias("owner")
    )
    term_slots = query_terms.groupBy("term", "bundle").agg(
        collect_list("slot").alias("slots")
    )
    return term_slots.join(terms.filter("weight > 0"), "term")


def _top_k_per_block(
    index: BlockIndex,
    routes: DataFrame,
    bm25: _Bm25,
    owners: int,
    n_bundles: int,
    k: int,
) -> DataFrame:
    """Run all pipeline stages and return each block's top ``k`` documents per ``bundle`` and ``slot``."""

    def update_accumulators(bundle: pa.Table, postings: pa.Table) -> pa.Table:
        scores = _accumulate_scores(bundle, postings, bm25).ravel()
        cells = np.flatnonzero(scores)
        offsets = [0, len(cells)]
        # Delta-encode the cell indices, since deltas compress much better.
        deltas = np.diff(cells, prepend=0).astype(np.uint32)
        sparse = {
            "cells": pack_binary(deltas, offsets),
            "scores": pack_binary(scores[cells], offsets),
        }
        return pa.table(
            {name: sparse.get(name, bundle[name]) for name in bundle.column_names}
        )

    def select_top_k(bundle: pa.Table, postings: pa.Table) -> pa.Table:
        scores = _accumulate_scores(bundle, postings, bm25)
        top_k = np.argsort(-scores, axis=1, kind="stable")[:, :k]
        slots, ranks = np.nonzero(np.take_along_axis(scores, top_k, axis=1))
        doc_indices = top_k[slots, ranks]
        hits = {
            "slot": slots,
            "doc_id": bundle["doc_ids"][0].values.take(doc_indices),
            "score": scores[slots, doc_indices],
        }
        return pa.table({"bundle": pa.repeat(bundle["bundle"][0], len(slots)), **hits})

    def cogroup_with_postings(accumulators: DataFrame, owner: int):
        postings = index.postings.join(
            routes.filter(col("owner") == owner), "term"
        ).drop("term", "df", "owner")
        n_partitions = get_shuffle_partitions(routes.sparkSession)
        left, right = (
            df.repartition(n_partitions, "block", "bundle")
            for df in (accumulators, postings)
        )
        return left.groupBy("block", "bundle").cogroup(right.groupBy("block", "bundle"))

    bundle = explode(sequence(lit(0).cast("long"), lit(n_bundles - 1)))
    accumulators = index.blocks.select(
        "block", bundle, "doc_ids", "lengths", lit(b""), lit(b"")
    )
    accumulators = accumulators.toDF(
        "block", "bundle", "doc_ids", "lengths", "cells", "scores"
    )
    for owner in range(owners - 1):
        accumulators = cogroup_with_postings(accumulators, owner).applyInArrow(
            update_accumulators, _ACCUMULATOR_DDL
        )
    return cogroup_with_postings(accumulators, owners - 1).applyInArrow(
        select_top_k, "bundle long, slot long, doc_id long, score long"
    )


def _accumulate_scores(bundle: pa.Table, postings: pa.Table, bm25: _Bm25) -> np.ndarray:
    """Add one term partition's postings to a bundle's accumulators and return the block's slot-by-document scores."""
    norms = bm25.norms(bundle["lengths"][0].as_py())
    cells = np.cumsum(unpack_binary(bundle["cells"], np.uint32)[0], dtype=np.int64)
    term_slots = postings["slots"].to_pylist()
    last_slot = max([cells.max(initial=0) // len(norms), *map(max, term_slots)])
    scores = np.zeros((last_slot + 1, len(norms)), np.int64)
    scores.ravel()[cells] = unpack_binary(bundle["scores"], np.int64)[0]

    doc_indices, offsets = unpack_binary(postings["places"], PLACE)
    weights = postings["weight"].to_numpy().repeat(np.diff(offsets))
    contributions = weights * bm25.saturated(
        unpack_binary(postings["frequencies"], FREQUENCY)[0], norms[doc_indices]
    )
    for slots, start, end in zip(term_slots, offsets, offsets[1:]):
        for slot in slots:
            scores[slot, doc_indices[start:end]] += contributions[start:end]
    return scores
