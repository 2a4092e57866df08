"""Tests for the built-in queries and the pipeline on the sample corpus."""

import base64
import hashlib
import json
import math
import string
import subprocess
import sys
import zlib
from collections import Counter, defaultdict
from pathlib import Path
from random import Random

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import xxhash64

import corpus_pipeline
from taktline.llm import queries
from taktline.plans.scratch import Scratch
from tests.compare import assert_same_rows
from tests.llm.corpus import Doc, documents, apply_random_edits, generate_text


@pytest.fixture(scope="module")
def sample(sample_dir) -> list[Doc]:
    return [
        Doc(**row)
        for row in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    ]


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.exact_copies, queries.EXACT_DUPLICATES_SQL),
        (queries.near_copies, queries.NEAR_DUPLICATES_SQL),
        (queries.minhash_copies, queries.MINHASH_DUPLICATES_SQL),
        (queries.benchmark_matches, queries.BENCHMARK_MATCHES_SQL),
    ],
    ids=["exact", "near", "minhash", "search"],
)
def test_queries_match_reference_sql(session, sample_dir, query, sql):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.read_parquet(f"{sample_dir}/{table}.parquet").create_view(table)
        assert_same_rows(
            query(session, sample_dir), connection.sql(sql).to_arrow_table()
        )


def test_embedding_neighbours_meet_recall_target(session, data_root):
    table = pq.read_table(data_root / "sf0.1" / "embeddings.parquet")
    ids = table["vec_id"].to_numpy()
    vectors = np.array(table["embedding"].to_pylist())
    expected = {
        (query_id, neighbour_id)
        for query_id, vector in zip(ids[ids % 20 == 0], vectors[ids % 20 == 0])
        for neighbour_id in ids[
            np.argsort(np.where(ids == query_id, np.inf, -vectors @ vector))[:20]
        ]
    }
    actual = (
        queries.embedding_neighbours(session, str(data_root / "sf0.1"))
        .select("query_id", "vec_id")
        .collect()
    )
    assert len(actual) == len(expected) and len(expected & set(actual)) >= 0.9 * len(
        expected
    )


def test_language_accuracy_on_held_out_documents(session, sample_dir):
    predictions_df = queries.document_languages(session, sample_dir).join(
        queries.read_documents(session, sample_dir), "doc_id"
    )
    rows = predictions_df.select("doc_id", "held_out", "lang_pred", "lang").collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) >= 0.95


def test_model_outperforms_unigram_baseline_on_held_out_documents(
    session, sample_dir, sample
):
    tokens_by_doc = {
        doc.doc_id: [*(doc.text or "").encode().lower().split(), b""] for doc in sample
    }
    held_out = {
        doc_id for doc_id in tokens_by_doc if zlib.crc32(str(doc_id).encode()) % 10 == 0
    }
    counts = Counter(
        token
        for doc_id, tokens in tokens_by_doc.items()
        if doc_id not in held_out
        for token in tokens
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    expected = [
        (
            doc_id,
            doc_id in held_out,
            len(tokens),
            sum(map(counts.__contains__, tokens)),
            counts.total(),
        )
        + (sum(math.log10((counts[token] + 0.1) / smoothed_total) for token in tokens),)
        for doc_id, tokens in tokens_by_doc.items()
    ]
    scores_df = queries.document_scores(session, sample_dir)
    assert_same_rows(scores_df.drop("score"), expected)
    score, base_score = (
        scores_df.filter("held_out").groupBy().sum("score", "base_score").first()
    )
    assert base_score < score < 0


def test_packing_preserves_all_tokens_with_near_minimal_sequence_count(
    session, sample_dir, sample, ids_of
):
    expected = []
    for doc in sample:
        ids = np.array([*ids_of(doc.text), 2], "<u4")
        boundaries = [0, *range((len(ids) - 1) % 1024 + 1, len(ids) + 1, 1024)]
        expected += [
            (doc.doc_id, n, start, end - start, zlib.crc32(ids[start:end]))
            for n, (start, end) in enumerate(zip(boundaries, boundaries[1:]))
        ]
    pieces = (
        queries.packed_pieces(session, sample_dir)
        .orderBy("sequence_id", "offset")
        .collect()
    )
    assert_same_rows(
        [(p.doc_id, p.piece, p.start, p.length, p.ids_crc32) for p in pieces], expected
    )
    sequence_lengths = Counter()
    for piece in pieces:
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= 1024 and len(
        sequence_lengths
    ) <= 1.01 * math.ceil(sequence_lengths.total() / 1024)


def test_pipeline_sequence_ids_are_uncorrelated_with_piece_length(
    session, sample, tokenizer_path
):
    with Scratch(session) as scratch:
        pieces_df = corpus_pipeline.pack(
            session, documents(session, sample), "unused", scratch
        )
        sequence_ids, piece_lengths = np.array(
            pieces_df.select("sequence_id", "length").collect()
        ).T
    sequence_lengths = np.bincount(sequence_ids, piece_lengths)
    assert (
        0 < sequence_lengths.min()
        and sequence_lengths.max() <= 1024
        and abs(np.corrcoef(sequence_ids, piece_lengths)[0, 1]) < 0.1
    )


def test_mix_samples_each_source_at_expected_rate(session, sample_dir, sample):
    source_bytes = Counter()
    for doc in sample:
        source_bytes[doc.source] += len((doc.text or "").encode()) + 1
    total_weight = sum(map(math.sqrt, source_bytes.values()))
    rates = {
        source: source_bytes.total() / total_weight / math.sqrt(size)
        for source, size in source_bytes.items()
    }
    rows = queries.source_mix(session, sample_dir).collect()
    assert {row.source: row.rate for row in rows} == pytest.approx(rates)
    assert [row.shuffle_key for row in rows] == sorted(row.shuffle_key for row in rows)
    assert {Doc(*row[:5]) for row in rows} <= set(sample)
    sampled_counts = Counter(row.source for row in rows)
    for source, count in Counter(doc.source for doc in sample).items():
        assert abs(sampled_counts[source] - count * rates[source]) < 4 * math.sqrt(
            count * rates[source]
        )


def test_mix_keeps_duplicate_rows_adjacent(session):
    rows = [Doc(n, generate_text(n, 5)) for n in range(40)] * 2
    sampled_rows = corpus_pipeline.mix(
        session, documents(session, rows), "unused"
    ).collect()
    assert sampled_rows and sampled_rows[0::2] == sampled_rows[1::2]


def test_shards_split_only_until_within_size_limit(session, sample_dir, sample):
    rows = queries.document_shards(session, sample_dir, shard_bytes=200_000).collect()
    bytes_by_prefix = defaultdict(int)
    expected_sizes = [
        (doc.doc_id, len((doc.text or "").encode()) + 8) for doc in sample
    ]
    assert_same_rows([(row.doc_id, row.n_bytes) for row in rows], expected_sizes)
    for row in rows:
        assert f"b{row.hash:063b}".startswith(row.shard)
        for depth in range(len(row.shard)):
            bytes_by_prefix[row.shard[: depth + 1]] += row.n_bytes
    assert all(
        bytes_by_prefix[row.shard] <= 200_000 < bytes_by_prefix[row.shard[:-1]]
        for row in rows
    )


def feistel_slot(index: int, size: int) -> int:
    """Compute the reference Feistel permutation for an empty key using Python integers."""
    half_bits = max(1, ((size - 1).bit_length() + 1) // 2)
    round_keys = hashlib.shake_256(b"").digest(64)
    while True:
        left, right = divmod(index, 2**half_bits)
        for round_index in range(8):
            mixed = right ^ int.from_bytes(
                round_keys[8 * round_index : 8 * round_index + 8], "little"
            )
            for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
                mixed = (mixed ^ mixed >> shift) * factor % 2**64
            left, right = right, left ^ mixed >> 64 - half_bits
        if (index := right * 2**half_bits + left) < size:
            return index


def test_training_sequences_match_permuted_token_stream(session, sample_dir, ids_of):
    sorted_docs = (
        queries.read_documents(session, sample_dir)
        .orderBy(xxhash64("doc_id", "text"))
        .collect()
    )
    stream = [
        token
        for doc in sorted_docs
        for token in (*ids_of(doc.text), queries.END_OF_TEXT_ID)
    ]
    sequences = np.array(
        stream + [queries.END_OF_TEXT_ID] * (-len(stream) % 2048), "<u2"
    ).reshape(-1, 2048)
    expected = [
        (feistel_slot(n, len(sequences)), n, zlib.crc32(ids))
        for n, ids in enumerate(sequences)
    ]
    actual_df = queries.training_sequences(session, sample_dir)
    assert_same_rows(actual_df.select("slot", "sequence_id", "ids_crc32"), expected)


def test_language_filter_drops_noise_and_keeps_valid_documents(session, sample):
    # Synthetic noise: random letters, base64, a language with no training labels, and digits.
    rng = Random(0)
    noise_texts = [
        "".join(rng.choices(string.ascii_lowercase + "    ", k=2000)),
        base64.b64encode(rng.randbytes(1500)).decode(),
        "Kylän järvellä kävi yöllä kova myrsky, ja aamulla kaikki kalastajat korjasivat hiljaa verkkojaan.",
        "".join(rng.choices(string.digits + " ", k=3000)) + "e",
    ]
    docs = documents(
        session, [*sample, *(Doc(-n, text) for n, text in enumerate(noise_texts, 1))]
    )
    retained_ids = [
        row.doc_id
        for row in corpus_pipeline.filter_languages(session, docs, "unused").collect()
    ]
    assert min(retained_ids) >= 0 and len(retained_ids) >= 0.99 * len(sample)


NO_WORKER_PACKAGE_SCRIPT = """
import inspect, json, os, sys
from concurrent.futures import ThreadPoolExecutor

os.environ.pop("PYTHONPATH", None)
sys.path.insert(0, sys.argv[1])
import corpus_pipeline
from taktline.llm import periodic_runs, queries
from taktline.session import build_session

spark = build_session("local[4]", json.loads(sys.argv[3]))
ready_made = [f for _, f in inspect.getmembers(queries, inspect.isfunction) if f.__module__ == queries.__name__]
work = [lambda query=query: query(spark, sys.argv[2]).collect() for query in ready_made]
work.append(lambda: periodic_runs.find_periodic_runs(queries.read_documents(spark, sys.argv[2])).collect())
work.insert(0, lambda: corpus_pipeline.main(["--data", sys.argv[2], "--output", os.path.abspath("corpus")]))
with ThreadPoolExecutor(4) as pool:
    print("finished", len(list(pool.map(lambda job: job(), work))))
"""


def test_queries_and_pipeline_command_run_on_workers_without_the_package(
    session, data_root, tokenizer_path, tmp_path
):
    args = [
        Path(corpus_pipeline.__file__).resolve().parent,
        (data_root / "sf0.001").resolve(),
    ]
    conf_keys = (
        "sql.shuffle.partitions",
        "buffer.pageSize",
        "driver.memory",
        "driver.extraJavaOptions",
    )
    conf = {f"spark.{key}": session.conf.get(f"spark.{key}") for key in conf_keys}
    command = [sys.executable, "-c", NO_WORKER_PACKAGE_SCRIPT, *args, json.dumps(conf)]
    result = subprocess.run(
        command, cwd=tmp_path, capture_output=True, text=True, timeout=900
    )
    assert (
        "finished 15" in result.stdout and "packing: " in result.stdout
    ), result.stderr[-3000:]


def test_personal_data_counts_spans_and_digests(session, tmp_path):
    # The email address is fictitious.
    docs = documents(session, [Doc(1, "é a@b.org or (212) 555-0147"), Doc(2, None)])
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    pii_df = queries.personal_data(session, str(tmp_path))
    actual_df = pii_df.selectExpr(
        "* EXCEPT (base_sha256)",
        "base_sha256 = sha2(if(doc_id = 1, 'email:2:9', ''), 256)",
    )
    assert_same_rows(
        actual_df,
        [(1, 1, 0, 0, 0, "email:2:9,phone:13:27", True), (2, 0, 0, 0, 0, "", True)],
    )


def test_pipeline_packs_documents_that_pass_filters(
    session, tokenizer_path, ids_of, tmp_path
):
    valid_docs = [
        Doc(n, generate_text(n, 100), source=("web", "web", "books")[n % 3])
        for n in range(100, 160)
    ]
    rejected_docs = [
        Doc(1, valid_docs[0].text),
        Doc(200, apply_random_edits(valid_docs[1].text, 0, 1)),
        Doc(2, "1234"),
        Doc(3, None),
    ]
    documents(session, valid_docs + rejected_docs).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    pieces = corpus_pipeline.run_pipeline(session, str(tmp_path)).collect()
    sampled_rows = corpus_pipeline.mix(
        session, documents(session, valid_docs), str(tmp_path)
    ).collect()
    checksums = [
        (row.doc_id, zlib.crc32(np.array([*ids_of(row.text), 2], "<u4")))
        for row in sampled_rows
    ]
    assert Counter((piece.doc_id, piece.ids_crc32) for piece in pieces) == Counter(
        checksums
    )


def test_pipeline_resumes_from_failed_stage(session, tmp_path, monkeypatch, capsys):
    stage_calls = []

    def make_filter_stage(condition: str):
        def stage(spark, docs, data_dir):
            stage_calls.append(condition)
            return docs.filter(condition)

        return stage

    documents(session, [Doc(n, "text") for n in range(5)]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    args = ["--data", str(tmp_path), "--output", f"{tmp_path}/corpus"]
    first_stage = ("first", make_filter_stage("doc_id > 0"))
    failing_condition = "assert_true(doc_id < 4, 'stopped halfway') IS NULL"
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [first_stage, ("second", make_filter_stage(failing_condition))],
    )
    with pytest.raises(Exception, match="stopped halfway"):
        corpus_pipeline.main(args)

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [first_stage, ("second", make_filter_stage("doc_id < 4"))],
    )
    for _ in range(2):
        corpus_pipeline.main(args)
        assert capsys.readouterr().out.endswith("first: 4 rows\nsecond: 3 rows\n")
    assert stage_calls == ["doc_id > 0", failing_condition, "doc_id < 4"]


@pytest.mark.parametrize("table", ["odd_docs", "no_docs"])
def test_each_stage_handles_edge_cases_and_empty_input(
    request, session, tokenizer_path, table
):
    docs = request.getfixturevalue(table)
    with Scratch(session) as scratch:
        for name, stage in corpus_pipeline.STAGES:
            result_df = scratch.stage(stage(session, docs, "unused"))
            assert result_df.isEmpty() == (table == "no_docs")
            assert name == "packing" or result_df.dtypes == docs.dtypes
