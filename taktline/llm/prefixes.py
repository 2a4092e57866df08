"""Word shingles ordered by corpus frequency, and an adaptive prefix for each text.

If two shingle sets have a Jaccard similarity of at least ``t``, then under any global ordering their first ``k`` common
shingles lie among the first ``n - ceil(t * n) + k`` of each set of size ``n``. Ordering rare shingles first minimizes
prefix collisions. Each text chooses its own ``k``: a longer prefix has more posting lists to join, but requires more
matches and so leaves fewer candidate pairs to verify (Wang, Li and Feng, "Can We Beat the Prefix Filtering?", 2012).

Frequencies are counted over all texts without exploding to one row per shingle. Texts are hash-partitioned into chunks.
Each chunk sends its partial shingle counts to the owner of each hash range, which returns the global totals. A shingle
that occurs in every text is therefore shuffled only once per chunk.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pmod, sha2, xxhash64
from xxhash import xxh3_64_intdigest

from taktline.llm.arrays import lengths_to_offsets, pack_binary, unpack_binary
from taktline.llm.skew import get_shuffle_partitions

# Number of 64-bit words in a text's bitmap signature. Each shingle flips one bit.
SIGNATURE_WORDS = 8

# Cost model: verifying a pair costs one prefix match, plus one more per this many shingles.
_SHINGLES_PER_MATCH = 16

_PROFILE_SCHEMA = pa.schema(
    {
        "node": pa.int64(),
        "text_sha256": pa.string(),
        "first_id": pa.int64(),
        "size": pa.int64(),
        "unique": pa.int64(),
        "needed": pa.int32(),
        "prefix": pa.list_(pa.int64()),
        "frequencies": pa.list_(pa.int64()),
        "signature": pa.list_(pa.int64()),
        "shared": pa.list_(pa.int64()),
    }
)
_PROFILE_DDL = (
    "node long, text_sha256 string, first_id long, size long, unique long, needed int, "
    "prefix array<long>, frequencies array<long>, signature array<long>, shared array<long>"
)


@dataclass(frozen=True)
class ShingleConfig:
    """Shingle width in words, Jaccard threshold, and the maximum number of matches a prefix may require."""

    words: int
    threshold: Fraction
    max_matches: int = 1

    def shingles(self, text: bytes) -> np.ndarray:
        """Return a text's distinct shingles as sorted 64-bit hashes. A text with too few words forms one shingle."""
        word_hashes = np.fromiter(
            map(xxh3_64_intdigest, text.lower().split()), np.uint64
        )
        width = max(1, min(self.words, len(word_hashes)))
        hashes = word_hashes[: len(word_hashes) - width + 1]
        for i in range(1, width):
            hashes = (hashes ^ hashes >> 31) * np.uint64(
                0x9E3779B97F4A7C15
            ) + word_hashes[i : i + len(hashes)]
        hashes = np.sort(hashes)
        return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])

    def slack(self, size: int) -> int:
        """Return the maximum number of a text's shingles that can be missing from a similar text."""
        return (
            size
            * (self.threshold.denominator - self.threshold.numerator)
            // self.threshold.denominator
        )

    def matches_needed(self, frequencies: np.ndarray) -> int:
        """Return the required match count with the lowest estimated cost, given ascending shingle frequencies.

        A prefix with ``m`` collisions leaves at most ``m / k`` candidates with ``k`` matches to verify.
        """
        slack = self.slack(len(frequencies))
        collisions = np.cumsum(frequencies[: slack + self.max_matches] - 1)[slack:]
        candidates = collisions // np.arange(1, len(collisions) + 1)
        return 1 + int(
            np.argmin(
                collisions + candidates * (1 + len(frequencies) / _SHINGLES_PER_MATCH)
            )
        )


def profile_texts(
    texts_df: DataFrame, config: ShingleConfig, n_chunks: int
) -> DataFrame:
    """Return one profile row per distinct ``text``, given rows of ``doc_id`` and ``text``.

    Each row has a ``node`` id, ``text_sha256``, the ``first_id`` with that text, the ``size`` of its shingle set, and
    the number of shingles ``unique`` to it. The remaining columns are null if those alone rule out a similar text: the
    number of matches ``needed``, the ``prefix`` (excluding unique shingles) with its ``frequencies``, the
    ``signature``, and all shingles that may be ``shared``.
    """

    def count_shingles(key: tuple, chunk: pa.Table) -> pa.Table:
        hashes, counts = np.unique(
            np.concatenate(_build_shingle_sets(chunk, config)), return_counts=True
        )
        owners, starts = np.unique((hashes >> 32) * n_chunks >> 32, return_index=True)
        offsets = np.append(starts, len(hashes))
        # 32 bits suffice within an owner's range. A collision only overestimates a frequency, equally for all texts.
        return pa.table(
            {
                "owner": owners.astype(np.int64),
                "chunk": pa.repeat(key[0], len(owners)),
                "keys": pack_binary(hashes.astype(np.uint32), offsets),
                "counts": pack_binary(counts.astype(np.uint32), offsets),
            }
        )

    def profile_chunk(key: tuple, chunk: pa.Table, chunk_totals: pa.Table) -> pa.Table:
        chunk = chunk.sort_by("text_sha256")
        shingle_sets = _build_shingle_sets(chunk, config)
        totals, _ = unpack_binary(chunk_totals.sort_by("owner")["totals"], np.uint32)
        frequencies = totals[
            np.unique(np.concatenate(shingle_sets), return_inverse=True)[1]
        ].astype(np.int64)
        frequencies = np.split(
            frequencies,
            lengths_to_offsets([len(hashes) for hashes in shingle_sets])[1:-1],
        )
        rows = chunk.select(["text_sha256", "first_id"]).to_pylist()
        for i, row in enumerate(rows):
            row.update(
                _build_profile(shingle_sets[i], frequencies[i], config),
                node=i * n_chunks + key[0].as_py(),
            )
        return pa.Table.from_pylist(rows, _PROFILE_SCHEMA)

    # Deduplicate before and after the single shuffle of the texts. Both passes reuse that shuffle.
    deduped_df = texts_df.mapInArrow(_deduplicate_batches, "text binary, first_id long")
    chunked_df = deduped_df.withColumn("chunk", pmod(xxhash64("text"), n_chunks))
    distinct = chunked_df.repartition(
        get_shuffle_partitions(texts_df.sparkSession), "chunk"
    ).groupBy("chunk", "text")
    distinct = distinct.agg(F.min("first_id").alias("first_id")).withColumn(
        "text_sha256", sha2("text", 256)
    )

    counts_df = distinct.groupBy("chunk").applyInArrow(
        count_shingles, "owner long, chunk long, keys binary, counts binary"
    )
    totals_df = counts_df.groupBy("owner").applyInArrow(
        _lookup_key_totals, "chunk long, owner long, totals binary"
    )
    return (
        distinct.groupBy("chunk")
        .cogroup(totals_df.groupBy("chunk"))
        .applyInArrow(profile_chunk, _PROFILE_DDL)
    )


def _deduplicate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        deduped = (
            pa.table(batch)
            .group_by("text", use_threads=False)
            .aggregate([("doc_id", "min")])
        )
        yield from deduped.select(["text", "doc_id_min"]).rename_columns(
            ["text", "first_id"]
        ).to_batches(1000)


def _build_shingle_sets(chunk: pa.Table, config: ShingleConfig) -> list[np.ndarray]:
    return [config.shingles(text) for text in chunk["text"].to_pylist()]


def _lookup_key_totals(reports: pa.Table) -> pa.Table:
    """Sum the partial counts by key, and return the totals for each input row in its original key order."""
    keys, offsets = unpack_binary(reports["keys"], np.uint32)
    counts, _ = unpack_binary(reports["counts"], np.uint32)
    indices = np.unique(keys, return_inverse=True)[1]
    totals = np.minimum(np.bincount(indices, counts), 2**32 - 1).astype(np.uint32)
    return pa.table(
        {
            "chunk": reports["chunk"],
            "owner": reports["owner"],
            "totals": pack_binary(totals[indices], offsets),
        }
    )


def _build_profile(
    hashes: np.ndarray, frequencies: np.ndarray, config: ShingleConfig
) -> dict:
    size = len(hashes)
    n_unique = np.count_nonzero(frequencies == 1)
    if not size or n_unique > config.slack(size):
        return {"size": size, "unique": n_unique}
    frequency_order = np.argsort(frequencies, kind="stable")
    hashes = hashes[frequency_order].view(np.int64)
    frequencies = frequencies[frequency_order]
    required_matches = config.matches_needed(frequencies)
    prefix = slice(n_unique, config.slack(size) + required_matches)
    bit_flips = np.bincount(
        hashes % (64 * SIGNATURE_WORDS), minlength=64 * SIGNATURE_WORDS
    )
    return {
        "size": size,
        "unique": n_unique,
        "needed": required_matches,
        "prefix": hashes[prefix],
        "frequencies": frequencies[prefix],
        "signature": np.packbits(bit_flips % 2).view(np.int64),
        "shared": hashes[n_unique:],
    }
