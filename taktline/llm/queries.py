"""Predefined corpus queries over a data directory with the tables ``documents``, ``embeddings`` and ``benchmark``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from taktline import folders
from taktline.llm import packing
from taktline.llm.documents import held_out
from taktline.llm.exact_duplicates import find_exact_duplicates
from taktline.llm.language_id import identify_language, fit_language_profiles
from taktline.llm.language_model import score_documents
from taktline.llm.lexical_search import rank_documents
from taktline.llm.minhash.dedup import find_minhash_duplicates
from taktline.llm.mixing import mix_sources
from taktline.llm.near_duplicates import find_near_duplicates
from taktline.llm.neighbours import nearest_neighbours
from taktline.llm.pii.detector import detect_pii
from taktline.llm.pii.patterns import PII_KINDS
from taktline.llm.sharding import SHARD_BYTES, write_shards
from taktline.llm.token_shards import write_token_shards
from taktline.llm.tokens import resolve_tokenizer_path
from taktline.plans.scratch import create_scratch_dir

# End-of-document token ids for packed sequences and token shards, respectively.
PACKING_END_ID = 2
END_OF_TEXT_ID = 50256


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table."""
    return spark.read.parquet(folders.join(data_dir, "documents.parquet"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for each embedding whose id is divisible by 20."""
    embeddings_df = spark.read.parquet(folders.join(data_dir, "embeddings.parquet"))
    return nearest_neighbours(
        embeddings_df, embeddings_df.filter(col("vec_id") % 20 == 0), k=20
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best-fit pack document chunks into 1,024-token sequences; return each chunk's location and token checksum."""
    chunks_df = packing.chunk_documents(
        read_documents(spark, data_dir), resolve_tokenizer_path(), end_id=PACKING_END_ID
    )
    return packing.pack_pieces(
        chunks_df.withColumn("ids_crc32", crc32("ids")).drop("ids")
    )


NEAR_DUPLICATES_SQL = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), shingled AS (
    SELECT DISTINCT doc_id,
        concat_ws(' ', word, lead(word, 1) OVER w, lead(word, 2) OVER w, lead(word, 3) OVER w) AS shingle
    FROM (SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split)
    WINDOW w AS (PARTITION BY doc_id ORDER BY place) QUALIFY place <= greatest(n - 3, 1)
), postings AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS n_shingles FROM shingled
), sets AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingled USING (doc_id) GROUP BY doc_id
), links AS (
    SELECT a.doc_id AS a, b.doc_id AS b FROM postings a JOIN postings b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.n_shingles, b.n_shingles
    HAVING 100 * count(*) >= 85 * (a.n_shingles + b.n_shingles - count(*))
), reached AS (
    SELECT doc_id, doc_id AS other FROM documents UNION SELECT doc_id, b FROM reached JOIN links ON a = other
)
SELECT doc_id, n_shingles, min(other) AS component_id FROM sets JOIN reached USING (doc_id) GROUP BY ALL
"""


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using a Jaccard threshold of 0.85 on four-word shingles."""
    components_df = find_near_duplicates(
        read_documents(spark, data_dir), words=4, threshold=0.85
    )
    return components_df.select("doc_id", "n_shingles", "component_id")


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log probability under a language model trained on 90% of the documents."""
    docs_df = read_documents(spark, data_dir).select(
        "doc_id", held_out(10).alias("held_out"), "text"
    )
    return score_documents(docs_df, training=~col("held_out"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample one shuffled epoch of documents, weighting each source by the square root of its size."""
    return mix_sources(read_documents(spark, data_dir))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using profiles fitted on 80% of the documents."""
    docs_df = read_documents(spark, data_dir).select(
        "doc_id", "text", "lang", held_out(5).alias("held_out")
    )
    profiles = fit_language_profiles(docs_df.filter(~col("held_out")))
    return identify_language(docs_df, profiles).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def document_shards(
    spark: SparkSession, data_dir: str, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Write the documents as shards of at most ``shard_bytes`` (32 MiB by default) and return the manifest."""
    return write_shards(
        read_documents(spark, data_dir),
        create_scratch_dir(spark, "shards"),
        shard_bytes=shard_bytes,
    )


def training_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write binary token shards in training order, then read back each sequence's location and checksum."""
    path = folders.join(create_scratch_dir(spark, "tokens"), "shards")
    shards = write_token_shards(
        read_documents(spark, data_dir),
        path,
        resolve_tokenizer_path(),
        end_id=END_OF_TEXT_ID,
    )
    return shards.sequences(spark).withColumn("ids_crc32", crc32("ids")).drop("ids")


EXACT_DUPLICATES_SQL = """
WITH texts AS (SELECT doc_id, coalesce(text, '') AS text FROM documents)
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       row_number() OVER (copies ORDER BY doc_id DESC NULLS LAST) = 1 AS kept, sha256(text) AS text_sha256
FROM texts WINDOW copies AS (PARTITION BY text)
"""


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return, for each document, the id retained from its exact-duplicate group and the size of that group."""
    return find_exact_duplicates(read_documents(spark, data_dir))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's strict PII match counts by kind, a digest of those matches, and all spans to redact."""
    pii_df = detect_pii(read_documents(spark, data_dir).select("doc_id", "text"))
    pii_df = pii_df.withColumn("strict", F.filter("spans", lambda span: span["strict"]))

    def count_strict_matches(kind: str) -> Column:
        return (
            size(F.filter("strict", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans_col: str) -> Column:
        return array_join(
            transform(
                spans_col, lambda x: concat_ws(":", x["kind"], x["start"], x["end"])
            ),
            ",",
        )

    digest = sha2(format_spans("strict"), 256).alias("base_sha256")
    return pii_df.select(
        "doc_id",
        *map(count_strict_matches, PII_KINDS),
        digest,
        format_spans("spans").alias("spans"),
    )


MINHASH_DUPLICATES_SQL = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), shingled AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER w AS shingle
    FROM (SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split)
    WINDOW w AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY place <= greatest(n - 4, 1)
), sets AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingled USING (doc_id) GROUP BY doc_id
), links AS (
    SELECT a, b
    FROM (SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS shared FROM shingled x JOIN shingled y USING (shingle)
        GROUP BY ALL)
    JOIN sets x ON x.doc_id = a JOIN sets y ON y.doc_id = b
    WHERE 100 * shared >= 85 * (x.n_shingles + y.n_shingles - shared)
), reached AS (
    SELECT doc_id, doc_id AS other FROM documents UNION SELECT doc_id, b FROM reached JOIN links ON a = other
)
SELECT doc_id, n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM sets JOIN reached USING (doc_id) GROUP BY doc_id, n_shingles
"""


def minhash_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents with an LSH forest, using a Jaccard threshold of 0.85 on five-word shingles."""
    return find_minhash_duplicates(
        read_documents(spark, data_dir), words=5, threshold=0.85
    ).drop("text_sha256")


BENCHMARK_MATCHES_SQL = r"""
WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark UNION ALL SELECT false, doc_id, text FROM documents
), terms AS (
    SELECT is_item, id, term, count(*) AS tf FROM (
        SELECT is_item, id, unnest(regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'
        )) AS term FROM texts
    ) GROUP BY ALL
), postings AS (
    SELECT id AS doc_id, term, tf, count(*) OVER (PARTITION BY term) AS df, sum(tf) OVER (PARTITION BY id) AS n,
        count(DISTINCT id) OVER () AS n_documents, sum(tf) OVER () AS n_terms
    FROM terms WHERE NOT is_item
), scored AS (
    SELECT id AS item_id, doc_id, sum(floor(1000 * ln((2 * n_documents + 2) / (2 * df + 1)))::BIGINT
        * (1000000000 * p.tf // (1000 * p.tf + 20 * (50 + 50 * n * n_documents // n_terms))))::BIGINT AS score
    FROM terms JOIN postings p USING (term) WHERE is_item GROUP BY ALL
)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INT AS rank, doc_id, score
FROM scored WHERE score > 0 QUALIFY rank <= 50
"""


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 documents by BM25 for each benchmark item, as candidates for test set contamination."""
    benchmark_df = spark.read.parquet(folders.join(data_dir, "benchmark.parquet"))
    return rank_documents(read_documents(spark, data_dir), benchmark_df, k=50)
