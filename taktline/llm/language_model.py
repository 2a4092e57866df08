"""Score whole documents with a recurrent language model trained on the corpus itself.

Every word in the training documents is counted. The most frequent words get their own network symbol (see :mod:`gru`).
All other words share one symbol per suffix bucket and split its probability in proportion to their counts. The model
therefore covers the full vocabulary, which stays in a table, while the network stays small.

Training runs for one epoch, split into phases. In each phase, tasks train replicas of the weights on their own shards,
and the replicas are then averaged. The numbers of phases and replicas both grow with the square root of the corpus size.
"""

import math
from collections.abc import Iterator
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    length,
    lit,
    log10,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from taktline.llm import gru
from taktline.llm.arrays import (
    lengths_to_offsets,
    pack_binary,
    slice_by_size,
    unpack_binary,
)
from taktline.llm.documents import (
    unwrap_input_columns,
    wrapped_column_names,
    text_or_empty,
    wrap_input_columns,
)
from taktline.llm.words import split_words
from taktline.plans.salted import join_salted
from taktline.plans.scratch import Scratch
from taktline.plans.slices import useful_pieces

# Additive smoothing constant, applied to every word count, including unseen words.
SMOOTHING = 0.1

_PORTION_BYTES = 8 * 2**20
_COMMON_WORD_BYTES = 64

# Average weights in _WEIGHT_BLOCKS blocks, plus one per _COPIES_PER_BLOCK replicas, to bound the data each task sums.
_WEIGHT_BLOCKS = 16
_COPIES_PER_BLOCK = 256

# Up to this many phases, each one scans and filters all documents. Beyond that, partitioning by phase first is cheaper.
_PHASES_BY_SCAN = 8


@dataclass(frozen=True)
class LanguageModelConfig:
    """Network size and training hyperparameters.

    The network has symbols for ``words`` words and ``endings`` suffix buckets, and a hidden state of size ``hidden``.
    Backpropagation is truncated to ``window`` steps. Weights are averaged at least ``phases`` times, after each replica
    has trained on about ``tokens_per_task`` tokens. Counts for up to ``common_words`` words are broadcast and the rest
    are joined; a very long word counts as several towards that limit.
    """

    words: int = 15_359
    endings: int = 1024
    hidden: int = 16
    window: int = 24
    phases: int = 4
    tokens_per_task: int = 2_000_000
    learning_rate: float = 0.02
    common_words: int = 2**18
    seed: int = 0


@dataclass(frozen=True)
class _Vocabulary:
    """The ``common`` words by descending count, and the total smoothed count of the words mapped to each symbol."""

    common: pa.Array
    counts: np.ndarray
    masses: np.ndarray
    n_ends: int
    n_tokens: int
    n_distinct: int

    @property
    def classes(self) -> gru.Classes:
        return gru.Classes.by_frequency(self.masses)


def score_documents(
    docs: DataFrame,
    training: Column,
    settings: LanguageModelConfig = LanguageModelConfig(),
) -> DataFrame:
    """Score every row with a model trained on the rows where ``training`` is true; null is treated as false.

    Texts are split on ASCII whitespace, with A-Z lowercased, and an end-of-text token is appended. A null or empty text
    has only that token. The output keeps every column except ``text`` and adds or replaces the following:

    - ``n_tokens``, and ``n_known`` for those that occur among the ``train_tokens`` of all training rows.
    - ``base_score``: the log10 probability under a smoothed unigram baseline.
    - ``score``: the model's log10 probability of the full text, without truncation.

    Every row is scored and every training row is counted, regardless of ids. With no training rows the model is uniform.
    """
    if 1 + settings.words + settings.endings > 2**16:
        raise ValueError("The network can have at most 65,536 symbols.")
    spark = docs.sparkSession
    rows = wrap_input_columns(
        docs, text=text_or_empty(), training=coalesce(training, lit(False))
    )
    rows = rows.select(
        *wrapped_column_names(wrap_input_columns(docs.drop("text"))), "text", "training"
    )
    with Scratch(spark) as scratch:
        partial_counts = (
            rows.filter("training")
            .select("text")
            .mapInArrow(_count_words, "word binary, n long")
        )
        counts = scratch.stage(
            partial_counts.groupBy("word").agg(F.sum("n").alias("n"))
        )
        vocabulary = _build_vocabulary(counts, settings)
        encoded = _encode_documents(rows, vocabulary, settings).withColumn(
            "number", monotonically_increasing_id()
        )
        encoded = scratch.stage(encoded)
        weights = _train(encoded.filter("training"), vocabulary, settings, scratch)

        rare_words = encoded.select("number", explode("rare").alias("word"))
        rare_by_doc = join_salted(rare_words, counts, "word", "left").groupBy("number")
        word_log_count = log10(coalesce("n", lit(0)) + SMOOTHING)
        rare_sums = rare_by_doc.agg(
            F.sum(word_log_count).alias("rare_logs"), count("n").alias("rare_known")
        )

        scored = encoded.withColumn(
            "network", _make_network_scorer(docs, weights, vocabulary)("symbols")
        )
        log_counts = col("common_logs") + coalesce("rare_logs", lit(0.0))
        total_mass = vocabulary.n_tokens + SMOOTHING * (vocabulary.n_distinct + 1)
        outputs = {
            "n_tokens": col("n_tokens"),
            "n_known": col("common_known") + coalesce("rare_known", lit(0)),
            "train_tokens": lit(vocabulary.n_tokens).cast("long"),
            "base_score": log_counts - col("n_tokens") * float(np.log10(total_mass)),
            "score": log_counts + col("network"),
        }
        joined = scored.drop("symbols", "rare").join(rare_sums, "number", "left")
        return Scratch(spark).stage(
            unwrap_input_columns(joined.withColumns(outputs), *outputs)
        )


def _split_lowercase_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the lowercased words of all texts, and the index of the text each word came from."""
    words, text_indices = split_words(pc.ascii_lower(texts))
    return words.view(pa.binary()), text_indices


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield word counts per batch. End-of-text tokens are counted as the empty word."""
    for batch in batches:
        texts = batch["text"]
        words = [
            _split_lowercase_words(texts[rows])[0]
            for rows in slice_by_size(pc.binary_length(texts), _PORTION_BYTES)
        ]
        word_counts = pc.value_counts(
            pa.chunked_array([*words, pa.repeat(b"", len(texts))])
        )
        yield pa.record_batch(
            {"word": word_counts.field("values"), "n": word_counts.field("counts")}
        )


def _suffix_buckets(words: pa.Array, n_buckets: int) -> np.ndarray:
    """Assign each word to a bucket by hashing its last three bytes."""
    data, offsets = unpack_binary(words)
    suffixes = sum(
        data[np.maximum(offsets[1:] - 1 - i, offsets[:-1])].astype(np.int64) << 8 * i
        for i in range(3)
    )
    return (suffixes * 0x9E3779B1 >> 20) % n_buckets


def _build_vocabulary(counts: DataFrame, settings: LanguageModelConfig) -> _Vocabulary:
    @arrow_udf("long")
    def suffix_bucket(words: pa.Array) -> pa.Array:
        return pa.array(_suffix_buckets(words, settings.endings))

    # Safe to collect: a corpus of N tokens has fewer than sqrt(2 N) distinct counts.
    is_end = length("word") == 0
    weight = ceil(length("word") / _COMMON_WORD_BYTES)
    histogram = (
        counts.groupBy("n").agg(count("*"), F.sum(weight), count_if(is_end)).toArrow()
    )
    n, n_words, weights, n_ends = (
        column.to_numpy() for column in histogram.sort_by([("n", "descending")]).columns
    )
    max_rare_count = int(n[np.cumsum(weights) > settings.common_words].max(initial=0))
    common = counts.filter(~is_end & (col("n") > max_rare_count)).toArrow()
    common = common.sort_by([("n", "descending"), ("word", "ascending")])
    words = common["word"].combine_chunks().cast(pa.binary())
    word_counts = common["n"].to_numpy()

    # Each suffix bucket reserves mass for one unseen word. Words with their own symbol are excluded from their bucket.
    top_counts = word_counts[: settings.words]
    top_buckets = _suffix_buckets(words[: settings.words], settings.endings)
    token_counts = -np.bincount(top_buckets, top_counts, settings.endings)
    distinct_counts = 1 - np.bincount(top_buckets, minlength=settings.endings)
    bucket_totals = (
        counts.filter(~is_end)
        .groupBy(suffix_bucket("word"))
        .agg(F.sum("n"), count("*"))
    )
    for bucket, bucket_tokens, bucket_words in bucket_totals.collect():
        token_counts[bucket] += bucket_tokens
        distinct_counts[bucket] += bucket_words
    masses = np.concatenate(
        [
            [n @ n_ends + SMOOTHING],
            top_counts + SMOOTHING,
            token_counts + SMOOTHING * distinct_counts,
        ]
    )
    return _Vocabulary(
        words,
        word_counts,
        masses,
        int(n @ n_ends),
        int(n @ n_words),
        int(n_words.sum()),
    )


def _encode_documents(
    rows: DataFrame, vocabulary: _Vocabulary, settings: LanguageModelConfig
) -> DataFrame:
    """Replace each text with its ``symbols``, aggregates over its common words and end token, and its ``rare`` words."""
    broadcast_vocab = rows.sparkSession.sparkContext.broadcast(
        (vocabulary.common, vocabulary.counts)
    )
    first_suffix_symbol = len(vocabulary.masses) - settings.endings
    n_ends = vocabulary.n_ends

    def encode_chunk(texts: pa.Array) -> pa.Array:
        common, counts = broadcast_vocab.value
        words, text_indices = _split_lowercase_words(texts)
        rank = pc.index_in(words, common).fill_null(len(common)).to_numpy()
        is_rare, symbols = rank == len(common), rank + 1
        is_bucketed = symbols >= first_suffix_symbol
        symbols[is_bucketed] = first_suffix_symbol + _suffix_buckets(
            words.filter(is_bucketed), settings.endings
        )
        n_words = np.bincount(text_indices, minlength=len(texts))
        n_rare = np.bincount(text_indices[is_rare], minlength=len(texts))
        log_counts = np.bincount(
            text_indices, np.log10(np.append(counts + SMOOTHING, 1))[rank], len(texts)
        )
        columns = {
            "symbols": pack_binary(
                np.insert(symbols.astype(np.uint16), np.cumsum(n_words), gru.END),
                lengths_to_offsets(n_words + 1),
            ),
            "n_tokens": n_words + 1,
            "common_known": n_words - n_rare + (n_ends > 0),
            "common_logs": log_counts + np.log10(n_ends + SMOOTHING),
            "rare": pa.ListArray.from_arrays(
                lengths_to_offsets(n_rare).astype(np.int32), words.filter(is_rare)
            ),
        }
        return pa.record_batch(columns).to_struct_array()

    @arrow_udf(
        "symbols binary, n_tokens long, common_known long, common_logs double, rare array<binary>"
    )
    def encode(texts: pa.Array) -> pa.Array:
        slices = slice_by_size(pc.binary_length(texts), _PORTION_BYTES)
        return pa.concat_arrays([encode_chunk(texts[rows]) for rows in slices])

    return rows.withColumn("encoded", encode("text")).select(
        *wrapped_column_names(rows), "training", "encoded.*"
    )


def plan_training(n_tokens: int, settings: LanguageModelConfig) -> tuple[int, int]:
    """Return the number of phases and of tasks per phase for one epoch over ``n_tokens`` tokens."""
    n_phases = max(settings.phases, math.isqrt(n_tokens // settings.tokens_per_task))
    return n_phases, 1 + n_tokens // (n_phases * settings.tokens_per_task)


def _train(
    encoded: DataFrame,
    vocabulary: _Vocabulary,
    settings: LanguageModelConfig,
    scratch: Scratch,
) -> gru.Weights:
    """Train the network, assigning documents to phases and tasks by row hash so partitioning doesn't affect the model."""
    weights = gru.init_weights(
        vocabulary.masses, vocabulary.classes, settings.hidden, settings.seed
    )
    n_phases, n_tasks = plan_training(vocabulary.n_tokens, settings)
    input_columns = (col(name).cast("string") for name in wrapped_column_names(encoded))
    hashed = encoded.select(
        "symbols", xxhash64("n_tokens", "common_logs", *input_columns).alias("draw")
    )
    assigned = hashed.withColumn("phase", pmod("draw", n_phases))
    if n_phases > _PHASES_BY_SCAN:
        assigned = scratch.stage(assigned.repartitionByRange("phase", "draw"), "phase")
    for phase in range(n_phases):
        learning_rate = settings.learning_rate * (1 - phase / n_phases)
        phase_docs = assigned.filter(col("phase") == phase)
        weights = _train_phase(
            phase_docs,
            n_tasks,
            weights,
            vocabulary.classes,
            settings.window,
            learning_rate,
        )
    return weights


def _train_phase(
    phase_docs: DataFrame,
    n_tasks: int,
    weights: gru.Weights,
    classes: gru.Classes,
    window: int,
    learning_rate: float,
) -> gru.Weights:
    """Train one replica per task and return their token-weighted mean, summing weight blocks in parallel as they arrive."""

    def train_replica(documents: pa.Table) -> pa.Table:
        symbols, _ = unpack_binary(documents.sort_by("draw")["symbols"], np.uint16)
        flat_weights = gru.flatten(
            gru.train(weights, classes, symbols, window, learning_rate)
        )
        offsets = np.linspace(
            0,
            len(flat_weights),
            _WEIGHT_BLOCKS + n_tasks // _COPIES_PER_BLOCK + 1,
            dtype=np.int64,
        )
        blocks = pack_binary(flat_weights, np.unique(offsets))
        return pa.table(
            {
                "block": range(len(blocks)),
                "tokens": [len(symbols)] * len(blocks),
                "weights": blocks,
            }
        )

    def average_block(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        weighted_sum = n_tokens = 0
        for batch in batches:
            weighted_sum += batch["tokens"].to_numpy() @ unpack_binary(
                batch["weights"], np.float32
            )[0].reshape(len(batch), -1)
            n_tokens += batch["tokens"].to_numpy().sum()
        mean = (weighted_sum / n_tokens).astype(np.float32)
        yield pa.record_batch(
            {"block": [key[0]], "weights": pack_binary(mean, [0, len(mean)])}
        )

    sharded = phase_docs.withColumn("task", pmod(xxhash64("draw"), n_tasks).cast("int"))
    sharded = sharded.repartitionById(
        min(n_tasks, useful_pieces(phase_docs.sparkSession)), "task"
    )
    replicas = sharded.groupBy("task").applyInArrow(
        train_replica, "block long, tokens long, weights binary"
    )
    mean = (
        replicas.groupBy("block")
        .applyInArrow(average_block, "block long, weights binary")
        .toArrow()
    )
    return (
        gru.unflatten(
            unpack_binary(mean.sort_by("block")["weights"], np.float32)[0], weights
        )
        if len(mean)
        else weights
    )


def _make_network_scorer(
    docs: DataFrame, weights: gru.Weights, vocabulary: _Vocabulary
):
    """Return a UDF that sums log10(probability / mass) over the symbols of each document."""
    # Broadcast only arrays, because a broadcast doesn't ship class definitions to the executors.
    model = weights, astuple(vocabulary.classes), np.log10(vocabulary.masses)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    @arrow_udf("double")
    def score(documents: pa.Array) -> pa.Array:
        weights, class_arrays, log_masses = broadcast_model.value
        classes, scores = gru.Classes(*class_arrays), []
        for rows in slice_by_size(pc.binary_length(documents), 2 * _PORTION_BYTES):
            symbols, offsets = unpack_binary(documents[rows], np.uint16)
            log_mass_sums = np.add.reduceat(log_masses[symbols], offsets[:-1])
            scores.append(
                gru.log_likelihoods(weights, classes, symbols, offsets) / np.log(10)
                - log_mass_sums
            )
        return pa.array(np.concatenate(scores))

    return score
