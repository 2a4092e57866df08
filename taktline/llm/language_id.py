"""Language identification by rank-order profiles (Cavnar and Trenkle, "N-Gram-Based Text Categorization", 1994).

A profile lists the most frequent character n-grams of a text or a language. The out-of-place distance sums, over a
document's profile, the difference between each n-gram's rank there and in the language's profile. Missing n-grams get
the maximum penalty. The language with the smallest distance is predicted.
"""

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    collect_list,
    desc,
    greatest,
    lit,
    make_valid_utf8,
    percentile,
    row_number,
    sort_array,
    sqrt,
    struct,
    try_divide,
)

from taktline.llm.arrays import slice_by_size
from taktline.llm.documents import (
    unwrap_input_columns,
    text_or_empty,
    text_sha256,
    wrap_input_columns,
)
from taktline.plans.lookup import LookupTable
from taktline.plans.scratch import Scratch

UNDETERMINED = "und"
MAX_LANGUAGES = 1024

# Number of characters whose n-grams are sorted at a time. Bounds memory use regardless of text length.
_WINDOW = 2**19

# N-grams are encoded as integers in this base: exact up to three characters, wrapping modulo 2**64 beyond that.
_BASE = np.uint64(0x110017)
_BOUNDARY = ord(" ")


@dataclass(frozen=True)
class LanguageProfiles:
    """The ranked n-grams of each language."""

    ranked: dict[str, np.ndarray]
    size: int
    longest_gram: int


def fit_language_profiles(
    labelled: DataFrame, *, size: int = 1000, longest_gram: int = 4
) -> LanguageProfiles:
    """Count n-grams over the full texts by ``lang`` and keep the ``size`` most frequent for each language.

    Rows whose ``lang`` is null or ``und``, or whose text has no letters, are ignored. Duplicate rows are counted each
    time. Ties are broken deterministically, shorter n-grams first. To bound the model size, more than
    ``MAX_LANGUAGES`` labels raise ``ValueError``.
    """

    def count_batch_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        letter_table = _letter_table()
        for batch in batches:
            for lang in pc.unique(batch["lang"]):
                texts = batch["text"].filter(pc.equal(batch["lang"], lang))
                chunks = (
                    " ".join(texts[rows].to_pylist())
                    for rows in slice_by_size(pc.utf8_length(texts), _WINDOW)
                )
                ngrams, counts = _merge_ngram_counts(
                    [count_ngrams(text, longest_gram, letter_table) for text in chunks]
                )
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(lang, len(ngrams)),
                        "gram": ngrams.view(np.int64),
                        "n": counts,
                    }
                )

    texts = labelled.select(col("lang").cast("string"), _valid_text().alias("text"))
    texts = texts.filter(col("lang") != UNDETERMINED)
    partial_counts = texts.mapInArrow(
        count_batch_ngrams, "lang string, gram long, n long"
    )
    totals = partial_counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    rank = row_number().over(
        Window.partitionBy("lang").orderBy(desc("n"), col("gram") < 0, "gram")
    )
    top_ngrams = totals.withColumn("rank", rank).filter(col("rank") <= size)
    ngrams_by_rank = sort_array(collect_list(struct("rank", "gram")))["gram"]
    rows = (
        top_ngrams.groupBy("lang")
        .agg(ngrams_by_rank)
        .orderBy("lang")
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(rows) > MAX_LANGUAGES:
        raise ValueError(f"The column lang has more than {MAX_LANGUAGES} values.")
    return LanguageProfiles(
        {lang: np.array(ngrams, np.int64).view(np.uint64) for lang, ngrams in rows},
        size,
        longest_gram,
    )


def identify_language(
    docs: DataFrame, profiles: LanguageProfiles, *, document_size: int = 300
) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to every row, replacing any existing columns with those names.

    The prediction uses only the ``document_size`` most frequent n-grams of the full ``text``. The score is 1 minus the
    out-of-place distance normalized by its maximum. Ties are broken by language name. The result is ``und`` with score
    0 if the text is null or has no letters, or if ``profiles`` is empty.
    """
    prediction = _predict_language(docs, profiles, document_size)
    return docs.withColumns(
        {"lang_pred": prediction["lang"], "score": prediction["score"]}
    )


def filter_by_language(
    docs: DataFrame,
    profiles: LanguageProfiles,
    *,
    label: Column | None = None,
    typical_share: float = 0.55,
    min_score: float = 0.2,
    min_letter_share: float = 0.1,
    document_size: int = 300,
) -> DataFrame:
    """Return, unchanged, the rows that score well enough for the language :func:`identify_language` predicts.

    A text must score at least ``min_score``, and at least ``min_letter_share`` of its characters must be letters. If
    ``label`` is given, the threshold is also calibrated per language, as ``typical_share`` times the median score of
    its correctly classified rows. Short texts have few n-grams, so a text may fall below the calibrated threshold by
    the standard error of its score.

    If ``profiles`` is empty, only texts without letters are dropped.
    """
    if not profiles.ranked:
        return docs.filter(text_or_empty().rlike(r"\p{L}"))
    prediction = _predict_language(docs, profiles, document_size).alias("guess")
    score = col("score")
    with Scratch(docs.sparkSession) as scratch:
        scored = docs.select(
            text_sha256().alias("digest"),
            lit(label).cast("string").alias("label"),
            prediction,
        )
        scored = scratch.stage(scored).select("digest", "label", "guess.*")
        histogram = (
            scored.filter("label = lang")
            .groupBy("lang", F.round(score, 3).alias("score"))
            .count()
        )
        medians = histogram.groupBy("lang").agg(
            percentile(score, 0.5, col("count")).alias("median")
        )
        threshold = greatest(
            typical_share * col("median") - try_divide(lit(0.5), sqrt("grams")),
            lit(min_score),
        )
        is_rejected = (
            (col("lang") == UNDETERMINED)
            | (score < threshold)
            | (col("letter_share") < min_letter_share)
        )
        rejected = scored.join(broadcast(medians), "lang", "left").filter(is_rejected)
        rejected_digests = LookupTable(rejected.select("digest").distinct(), "digest")
    return unwrap_input_columns(
        rejected_digests.join(wrap_input_columns(docs, digest=text_sha256()), "anti")
    )


def count_ngrams(
    text: str, longest: int, letter_table: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct n-grams of a text in ascending order, and their counts.

    Words are runs of letters, lowercased and padded with a boundary character at each end. N-grams never span words.
    """
    text = f" {text.lower()} "
    parts = []
    for start in range(0, len(text), _WINDOW):
        code_points = np.frombuffer(
            text[start : start + _WINDOW + longest - 1].encode("utf-32-le"), np.uint32
        )
        is_letter = letter_table.take(code_points)
        code_points = np.where(is_letter, code_points, _BOUNDARY).astype(np.uint64)
        window_ngrams = []
        ngrams = code_points
        in_word = is_letter
        for n in range(1, longest + 1):
            window_ngrams.append(ngrams[:_WINDOW].compress(in_word[:_WINDOW]))
            ngrams = ngrams[:-1] * _BASE + code_points[n:]
            in_word = (
                is_letter[:-1] | is_letter[1:]
                if n == 1
                else in_word[:-1] & is_letter[n - 1 : -1]
            )
        parts.append(np.unique(np.concatenate(window_ngrams), return_counts=True))
    return _merge_ngram_counts(parts)


def _merge_ngram_counts(
    parts: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    if len(parts) == 1:
        return parts[0]
    ngrams, inverse = np.unique(
        np.concatenate([ngrams for ngrams, _ in parts]), return_inverse=True
    )
    return ngrams, np.bincount(
        inverse, np.concatenate([counts for _, counts in parts])
    ).astype(np.int64)


def _letter_table() -> np.ndarray:
    """Return a boolean lookup table, indexed by code point, that is true for letters."""
    return np.char.isalpha(np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1"))


def _valid_text() -> Column:
    return make_valid_utf8(text_or_empty())


def _predict_language(
    docs: DataFrame, profiles: LanguageProfiles, document_size: int
) -> Column:
    languages = list(profiles.ranked)
    size = profiles.size
    longest = profiles.longest_gram
    vocabulary = np.unique(
        np.concatenate([np.zeros(1, np.uint64), *profiles.ranked.values()])
    )
    # Missing n-grams get rank 2 * size, which always incurs the maximum penalty. Row 0 represents all unknown n-grams.
    ranks = np.full(
        (len(vocabulary), len(languages)), 2 * size, np.min_scalar_type(2 * size)
    )
    for lang_index, ngrams in enumerate(profiles.ranked.values()):
        ranks[np.searchsorted(vocabulary, ngrams), lang_index] = np.arange(len(ngrams))
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (vocabulary, ranks, _letter_table())
    )

    def classify_text(text: str) -> dict:
        vocabulary, ranks, letter_table = broadcast_model.value
        ngrams, counts = count_ngrams(text, longest, letter_table)
        if not len(ngrams) or not languages:
            return {"lang": UNDETERMINED, "score": 0.0}
        sort_keys = np.sort(
            (counts.max() - counts) * len(ngrams) + np.arange(len(ngrams))
        )
        profile = ngrams[sort_keys[: min(document_size, size)] % len(ngrams)]
        indices = np.searchsorted(vocabulary, profile, "right") - 1
        lang_ranks = ranks[np.where(vocabulary[indices] == profile, indices, 0)].T
        distances = np.minimum(np.abs(lang_ranks - np.arange(len(profile))), size).sum(
            axis=1
        )
        best = distances.argmin()
        text_stats = {
            "grams": len(profile),
            "letter_share": counts[: ngrams.searchsorted(_BASE)].sum() / len(text),
        }
        return {
            "lang": languages[best],
            "score": 1 - distances[best] / (size * len(profile)),
            **text_stats,
        }

    @arrow_udf("lang string, score double, grams long, letter_share double")
    def predict(texts: pa.Array) -> pa.Array:
        predictions = [classify_text(text.as_py()) for text in texts]
        fields = {
            "lang": pa.string(),
            "score": pa.float64(),
            "grams": pa.int64(),
            "letter_share": pa.float64(),
        }
        return pa.array(predictions, pa.struct(fields))

    return predict(_valid_text())
