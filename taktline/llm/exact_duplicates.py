"""Exact deduplication with an extendible hash index on shared storage, using only DataFrame operations.

A first pass estimates the bytes per text hash, and the directory splits overflowing buckets. Each task then receives
the texts for one range of buckets, compares their bytes, chains hash collisions, and writes its partition of the
index. Finally, every document looks up its entry. Texts are shuffled once; all other data is a few numbers per row.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least, lit, octet_length, row_number, when

from taktline import folders
from taktline.llm.directory import Directory, key_hash
from taktline.llm.documents import select_listed_documents, text_or_empty, text_sha256
from taktline.llm.skew import flag_one_per_key
from taktline.plans.lookup import LookupTable
from taktline.plans.salted import ROWS_PER_SALT, find_hot_keys, join_salted
from taktline.plans.scratch import Scratch

BUCKET_BYTES = 16 * 2**20

# Per-row overhead in a bucket, excluding the text.
_ENTRY_BYTES = 48


def find_exact_duplicates(
    docs: DataFrame,
    *,
    bucket_bytes: int = BUCKET_BYTES,
    hash_of: Callable[[Column], Column] = key_hash,
    index_path: str | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for every input row.

    Texts of any length are compared byte for byte, and null is treated as empty. Each duplicate group keeps the row
    with the largest id; null ids sort lowest. Identical rows are all counted, but only one is ``kept``. Other columns
    are ignored. ``hash_of`` maps a text to a non-negative long; like ``bucket_bytes``, it never affects the result.

    The index is deleted afterwards. Pass a new ``index_path`` to persist its ``directory`` and ``entries`` there.
    """
    spark = docs.sparkSession
    texts = docs.select(
        "doc_id", text_or_empty().alias("text"), hash_of(text_or_empty()).alias("hash")
    )
    texts = texts.withColumn("text_sha256", text_sha256())
    columns = ["doc_id", "keep_id", "group_size", "text_sha256"]
    with Scratch(spark) as scratch:
        fingerprints = scratch.stage(
            texts.withColumn("bytes", octet_length("text") + _ENTRY_BYTES).drop("text")
        )
        directory = Directory.build(
            _estimate_hash_loads(fingerprints, bucket_bytes), bucket_bytes, scratch
        )
        entries = _build_index_entries(
            _preaggregate_hot_keys(texts, find_hot_keys(fingerprints, "hash")),
            directory,
        )
        index, metrics = scratch.stage_measured(entries, chained=count("text"))
        if index_path:
            directory.slots.write.parquet(folders.join(index_path, "directory"))
            index.write.parquet(folders.join(index_path, "entries"))

        # Texts were compared on insertion, so hashes without collisions can be joined on the hash alone.
        matches = join_salted(
            fingerprints, index.filter(col("text").isNull()), "hash"
        ).select(columns)
        if metrics["chained"]:
            collisions = LookupTable(
                index.filter(col("text").isNotNull()), "hash", "text"
            )
            matches = matches.unionByName(collisions.join(texts).select(columns))

        is_kept = col("first") & col("doc_id").eqNullSafe(col("keep_id"))
        flagged = flag_one_per_key(matches, ["doc_id", "text_sha256"], "first")
        return Scratch(spark).stage(
            flagged.select(*columns[:3], is_kept.alias("kept"), "text_sha256")
        )


def drop_exact_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Return the rows that :func:`find_exact_duplicates` marks as kept, with all their columns."""
    return select_listed_documents(
        docs, find_exact_duplicates(docs, **options).filter("kept")
    )


def _estimate_hash_loads(fingerprints: DataFrame, bucket_bytes: int) -> DataFrame:
    """Estimate the bytes each hash adds to its bucket. A single hash can't be split, so its load is capped."""
    estimated_bytes = when(count("*") > ROWS_PER_SALT, F.max("bytes")).otherwise(
        F.sum("bytes")
    )
    return fingerprints.groupBy("hash").agg(
        least(estimated_bytes, lit(bucket_bytes // 4)).alias("bytes")
    )


def _preaggregate_hot_keys(texts: DataFrame, hot_keys: DataFrame) -> DataFrame:
    """Return the rows to insert, with large duplicate groups aggregated map-side to avoid partition skew."""
    df = texts.select(
        "hash",
        "text",
        col("doc_id").alias("keep_id"),
        lit(1).cast("long").alias("group_size"),
    )
    return df.join(hot_keys, "hash", "anti").unionByName(
        _merge_duplicates(df.join(hot_keys, "hash", "semi"))
    )


def _merge_duplicates(df: DataFrame, *extra_keys: str) -> DataFrame:
    aggregates = F.max("keep_id").alias("keep_id"), F.sum("group_size").alias(
        "group_size"
    )
    return df.groupBy(*extra_keys, "hash", "text").agg(*aggregates)


def _build_index_entries(df: DataFrame, directory: Directory) -> DataFrame:
    """Build one entry per distinct text, with ``link`` as its position in the collision chain of its hash.

    Only entries with a hash collision retain their text, which is needed to tell them apart.
    """
    partitioned = directory.locate(df).repartitionById(directory.owners, "owner")
    chain_window = Window.partitionBy("owner", "hash").orderBy("text")
    chain_length = count("*").over(
        chain_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    entries = _merge_duplicates(partitioned, "owner", "local_depth", "prefix")
    return entries.withColumns(
        {
            "link": row_number().over(chain_window),
            "text": when(chain_length > 1, col("text")),
        }
    )
