"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output, and the data directory. All stages except the last return
rows with the ``documents`` schema.

:func:`run_pipeline` checkpoints each result as Parquet in the shared directory, so losing an executor recomputes only
part of one stage. :func:`write_stages` writes the results to durable output instead, so a failed application also
reruns at most one stage:

    spark-submit corpus_pipeline.py --data tables/ --output corpus/
"""

import argparse
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from taktline import folders
from taktline.llm.documents import unwrap_input_columns, wrap_input_columns
from taktline.llm.exact_duplicates import drop_exact_duplicates
from taktline.llm.language_id import filter_by_language, fit_language_profiles
from taktline.llm.mixing import mix_sources
from taktline.llm.near_duplicates import drop_near_duplicates
from taktline.llm.packing import chunk_documents, pack_pieces
from taktline.llm.queries import PACKING_END_ID, read_documents
from taktline.llm.tokens import resolve_tokenizer_path
from taktline.plans.scratch import Scratch, releasing_shuffles
from taktline.session import build_session


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents, labelled or not, whose text is classified as one of the labelled languages.

    Texts are scored without truncation. Drops texts that are null, empty, have almost no letters, or score far below
    their language's typical score. Duplicate rows are all kept or all dropped. Other columns are preserved, and empty
    input produces empty output.
    """
    return filter_by_language(docs, fit_language_profiles(docs), label=col("lang"))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping exactly one row with the largest id, even if that row is itself duplicated.

    Texts are compared without truncation, and null is treated as empty. Other columns are preserved, and empty input
    produces empty output.
    """
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row, with the smallest id, per near-duplicate cluster (Jaccard threshold 0.8 on five-word shingles).

    Texts are compared without truncation. Null texts and texts with no words are not clustered; one row is kept for
    each of their ids. Other columns are preserved, and empty input produces empty output.
    """
    return drop_near_duplicates(docs, words=5, threshold=0.8)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample one shuffled epoch, weighting each source (including null) by the square root of its size.

    Texts are copied without truncation, including null ones. Copies retain their id and all other columns. Each
    duplicate input row takes part in sampling, and empty input produces empty output.
    """
    return unwrap_input_columns(
        mix_sources(
            wrap_input_columns(
                docs, doc_id=col("doc_id"), text=col("text"), source=col("source")
            )
        )
    )


def pack(
    spark: SparkSession, docs: DataFrame, sf_dir: str, scratch: Scratch | None = None
) -> DataFrame:
    """Return each document chunk's token ``ids`` and its position in a packed sequence of at most 1,024 tokens.

    Sequence ids are assigned in shuffled order, so a trainer can consume them sequentially. Each copy of a document is
    packed separately. Longer texts are split into chunks, and a null or empty text yields only the end token. Other
    columns are ignored, and empty input produces empty output.
    """
    chunks = chunk_documents(docs, resolve_tokenizer_path(), end_id=PACKING_END_ID)
    packed = pack_pieces(chunks, shuffle_key="epoch", scratch=scratch)
    checksum = crc32("ids").alias("ids_crc32")
    return packed.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset", "ids"
    )


STAGES = [
    ("language_id", filter_languages),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("mixing", mix),
    ("packing", pack),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in a data directory."""
    docs = read_documents(spark, sf_dir)
    *upstream_stages, final_stage = (stage for _, stage in STAGES)
    with Scratch(spark) as scratch:
        for stage in upstream_stages:
            docs = scratch.stage(stage(spark, docs, sf_dir))
        return Scratch(spark).stage(final_stage(spark, docs, sf_dir, scratch))


def write_stages(
    spark: SparkSession, data_dir: str, output: str
) -> dict[str, DataFrame]:
    """Write each stage's result to its own subdirectory of ``output`` and return the results by stage name.

    Rerunning with the same ``output`` resumes from the first incomplete stage, so use a new ``output`` if the documents
    change. Each attempt writes to a separate directory prefixed with the id of the upstream attempt it read. Nothing is
    deleted or overwritten, and a result is only reused with the upstream attempt it was computed from.
    """
    docs = read_documents(spark, data_dir)
    upstream_id = "documents"
    results = {}
    for name, stage in STAGES:
        stage_dir = folders.join(output, name)
        attempt = next(
            folders.iter_child_names(spark, stage_dir, f"{upstream_id}-*/_SUCCESS"),
            None,
        )
        if attempt is None:
            attempt = f"{upstream_id}-{uuid.uuid4().hex}"
            with releasing_shuffles(spark):
                stage(spark, docs, data_dir).write.parquet(
                    folders.join(stage_dir, attempt), compression="zstd"
                )
        docs = results[name] = spark.read.parquet(folders.join(stage_dir, attempt))
        upstream_id = attempt.removeprefix(f"{upstream_id}-")
    return results


def main(argv: Sequence[str] | None = None) -> None:
    """Run or resume the pipeline and print each stage's row count."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "--data", required=True, help="the folder that holds documents.parquet"
    )
    parser.add_argument(
        "--output",
        required=True,
        help="the folder for all stages; give it again to resume",
    )
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    for name, result in write_stages(spark, args.data, args.output).items():
        print(f"{name}: {result.count()} rows")


if __name__ == "__main__":
    main()
