"""An inverted index over blocks of documents, built locally within each partition.

Each block has one row that lists its documents, and one row per term with its packed postings. A term that occurs in
every document therefore produces only one row per block, and text is never shuffled.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_remove,
    array_size,
    arrow_udf,
    col,
    lit,
    monotonically_increasing_id,
)
from pyspark.sql.pandas.types import from_arrow_schema

from taktline import folders
from taktline.functions.columns import named
from taktline.llm.arrays import pack_binary, slice_by_size, unpack_binary
from taktline.llm.documents import text_or_empty
from taktline.llm.words import split_words
from taktline.plans.scratch import Scratch

# Dtypes of the packed postings: a document's index within its block, and the term frequency.
PLACE, FREQUENCY = np.uint16, np.uint32

BLOCK_BYTES = 8 * 2**20
_BLOCK_DOCUMENTS = 2**14

# Lowercases A-Z and maps non-alphanumeric ASCII bytes to spaces, which separate terms.
_TERM_TRANSLATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()

_INDEX_ROW_SCHEMA = pa.schema(
    {
        "block": pa.int64(),
        "term": pa.string(),
        "df": pa.int64(),
        "places": pa.binary(),
        "frequencies": pa.binary(),
        "doc_ids": pa.list_(pa.int64()),
        "lengths": pa.list_(pa.int64()),
    }
)


@dataclass(frozen=True)
class BlockIndex:
    """An index of ``blocks``, each with ascending ``doc_ids`` and their ``lengths``, and ``postings`` per block and term.

    ``n_documents`` is the number of documents with at least one term, and ``n_terms`` the total term occurrences.
    """

    blocks: DataFrame
    postings: DataFrame
    n_documents: int
    n_terms: int


def distinct_terms() -> Column:
    """Return the distinct terms in the ``text`` column."""

    @arrow_udf("array<string>")
    def extract_terms(texts: pa.Array) -> pa.Array:
        return pc.ascii_split_whitespace(_normalise_texts(texts))

    return array_remove(array_distinct(extract_terms(text_or_empty())), "")


def build_index(
    docs: DataFrame,
    scratch: Scratch,
    term_filter: pa.Array | None = None,
    block_bytes: int = BLOCK_BYTES,
) -> BlockIndex:
    """Index the full text of all documents. If ``term_filter`` is given, terms outside it count only towards lengths."""
    return _index_from_rows(
        *scratch.stage_measured(
            _build_index_rows(docs, term_filter, block_bytes),
            **_corpus_total_aggregates()
        )
    )


def write_index(docs: DataFrame, path: str, block_bytes: int = BLOCK_BYTES) -> None:
    """Write a full-text index of all terms to a new directory, so that later searches don't need the source text.

    Fails if the index already exists. The totals are written last, so a partially written index cannot be read.
    """
    index_df = _build_index_rows(docs, None, block_bytes)
    index_df.write.parquet(folders.join(path, "rows"), compression="zstd")
    written_df = docs.sparkSession.read.schema(index_df.schema).parquet(
        folders.join(path, "rows")
    )
    written_df.agg(*named(_corpus_total_aggregates())).write.parquet(
        folders.join(path, "totals")
    )


def read_index(spark: SparkSession, path: str, *more_paths: str) -> BlockIndex:
    """Read and union one or more saved indexes, so that a new crawl can be indexed incrementally."""
    paths = [path, *more_paths]

    def read_rows(path_index: int) -> DataFrame:
        index_df = spark.read.schema(from_arrow_schema(_INDEX_ROW_SCHEMA)).parquet(
            folders.join(paths[path_index], "rows")
        )
        return index_df.withColumn("block", col("block") * len(paths) + path_index)

    per_index_totals = [
        spark.read.parquet(folders.join(folder, "totals")).first() for folder in paths
    ]
    totals = {
        name: sum(row[name] or 0 for row in per_index_totals)
        for name in _corpus_total_aggregates()
    }
    return _index_from_rows(
        reduce(DataFrame.unionByName, map(read_rows, range(len(paths)))), totals
    )


def _build_index_rows(
    docs: DataFrame, term_filter: pa.Array | None, block_bytes: int
) -> DataFrame:
    broadcast_terms = docs.sparkSession.sparkContext.broadcast(term_filter)

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.maximum(
                pc.binary_length(batch["text"]).to_numpy(),
                -(-block_bytes // _BLOCK_DOCUMENTS),
            )
            for block_slice in slice_by_size(sizes, block_bytes):
                yield from _index_block(
                    batch[block_slice].sort_by("doc_id"), broadcast_terms.value
                )

    row_id = monotonically_increasing_id().alias("serial")
    texts_df = docs.select(
        col("doc_id").cast("long"), text_or_empty().alias("text"), row_id
    )
    return texts_df.mapInArrow(index_partition, from_arrow_schema(_INDEX_ROW_SCHEMA))


def _corpus_total_aggregates() -> dict[str, Column]:
    return {
        "documents": F.sum(array_size(array_remove("lengths", 0))),
        "terms": F.sum(
            aggregate("lengths", lit(0).cast("long"), lambda total, n: total + n)
        ),
    }


def _index_from_rows(index_df: DataFrame, totals: dict[str, int | None]) -> BlockIndex:
    return BlockIndex(
        index_df.where(col("term").isNull()).select("block", "doc_ids", "lengths"),
        index_df.where(col("term").isNotNull()).drop("doc_ids", "lengths"),
        totals["documents"] or 0,
        totals["terms"] or 0,
    )


def _normalise_texts(texts: pa.Array) -> pa.Array:
    data, offsets = unpack_binary(texts)
    return pack_binary(
        np.frombuffer(data.tobytes().translate(_TERM_TRANSLATION_TABLE), np.uint8),
        offsets,
    ).view(pa.string())


def _index_block(
    block: pa.RecordBatch, term_filter: pa.Array | None
) -> Iterator[pa.RecordBatch]:
    def build_batch(n_rows: int, **columns) -> pa.RecordBatch:
        columns["block"] = pa.repeat(block["serial"][0], n_rows)
        return pa.record_batch(
            [
                columns.get(field.name, pa.nulls(n_rows, field.type))
                for field in _INDEX_ROW_SCHEMA
            ],
            _INDEX_ROW_SCHEMA,
        )

    terms, doc_indices = split_words(_normalise_texts(block["text"]))
    yield build_batch(
        1,
        doc_ids=[block["doc_id"].to_pylist()],
        lengths=[np.bincount(doc_indices, minlength=len(block))],
    )

    vocabulary = pc.unique(terms) if term_filter is None else term_filter
    term_ids = pc.index_in(terms, vocabulary).fill_null(-1).to_numpy().astype(np.int64)
    term_doc_keys, frequencies = np.unique(
        (term_ids * len(block) + doc_indices)[term_ids >= 0], return_counts=True
    )
    term_ids, posting_starts = np.unique(term_doc_keys // len(block), return_index=True)
    offsets = np.append(posting_starts, len(term_doc_keys))
    yield build_batch(
        len(term_ids),
        term=vocabulary.take(term_ids),
        df=np.diff(offsets),
        places=pack_binary((term_doc_keys % len(block)).astype(PLACE), offsets),
        frequencies=pack_binary(frequencies.astype(FREQUENCY), offsets),
    )
