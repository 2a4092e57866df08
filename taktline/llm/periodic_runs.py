"""Detect and collapse periodic runs of repeated words, which are common in generated and badly scraped text.

Runs are found with a suffix automaton (see :mod:`suffix_automaton`). A prefilter skips words that cannot be in a run:
every short n-gram in a run recurs one period earlier or later, so a run cannot span an n-gram that occurs only once
in its text. No shuffle is required.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, arrow_udf, get, when

from taktline.llm.arrays import (
    lengths_to_offsets,
    pack_binary,
    slice_by_size,
    unpack_binary,
)
from taktline.llm.documents import text_or_empty
from taktline.llm.suffix_automaton import runs_of
from taktline.llm.words import split_words

_BATCH_BYTES = 2 * 2**20
_WHITESPACE_BYTES = list(b" \t\n\v\f\r")

_RUN_FIELDS = ("start", "length", "period")
_RESULT_DDL = (
    "runs array<struct<start: long, length: long, period: long>>, collapsed string"
)


@dataclass(frozen=True)
class _RunThresholds:
    """Minimum size for a repetition to count as a run."""

    min_words: int
    min_periods: int

    def admits(self, length: int, period: int) -> bool:
        return length >= max(self.min_words, self.min_periods * period)

    @property
    def echo_words(self) -> int:
        """An n-gram size at which every n-gram in a run occurs at least twice.

        This is one more than the minimum number of words that follow a run's first two periods.
        """
        periods = range(1, self.min_words + 1)
        return 1 + min(
            max(self.min_words, self.min_periods * period) - 2 * period
            for period in periods
        )


def find_periodic_runs(
    docs: DataFrame,
    *,
    min_words: int = 24,
    min_periods: int = 3,
    keep_spacing: bool = False
) -> DataFrame:
    """Add ``runs`` and the ``collapsed`` text to every row, replacing any columns of those names.

    Words are split on ASCII whitespace, indexed from 0 and compared exactly. A run is a maximal repetition of at least
    ``min_words`` words and ``min_periods`` periods, reported with its ``start``, ``length`` and smallest ``period``.
    Runs may overlap or nest, and are sorted by start and then period. ``collapsed`` drops every word after the first
    period of any run and joins the rest with spaces. With ``keep_spacing``, the original whitespace is preserved
    except before each dropped word, so a text without runs is unchanged.

    A null text is treated as empty, and a text without words has no runs. Texts are never truncated. Rows are
    processed independently, so null and duplicate ids have no effect, and other columns are preserved.
    """
    if min_words < 2 or min_periods < 2:
        raise ValueError("A run needs at least two words and two periods.")
    thresholds = _RunThresholds(min_words, min_periods)

    @arrow_udf(_RESULT_DDL)
    def detect_runs(texts: pa.Array) -> pa.Array:
        batch_slices = slice_by_size(pc.binary_length(texts), _BATCH_BYTES)
        return pa.concat_arrays(
            [
                _detect_and_collapse_runs(texts[rows], thresholds, keep_spacing)
                for rows in batch_slices
            ]
        )

    result = detect_runs(text_or_empty())
    return docs.withColumns({"runs": result["runs"], "collapsed": result["collapsed"]})


def most_repeated_run(runs: Column | str) -> Column:
    """Return the run with the most periods, or null if there is none. The comparison is exact; ties go to the first."""

    def pick_more_repeated(best: Column, run: Column) -> Column:
        return when(
            run["length"] * best["period"] > best["length"] * run["period"], run
        ).otherwise(best)

    return aggregate(runs, get(runs, 0), pick_more_repeated)


def _detect_and_collapse_runs(
    texts: pa.Array, thresholds: _RunThresholds, keep_spacing: bool
) -> pa.StructArray:
    words, text_indices = split_words(texts)
    word_ids = pc.dictionary_encode(words).indices.to_numpy()
    detected_runs = sorted(
        (begin + start, period, length)
        for begin, end in _find_candidate_ranges(word_ids, text_indices, thresholds)
        for start, length, period in runs_of(word_ids[begin:end].tolist())
        if thresholds.admits(length, period)
    )
    starts, periods, lengths = np.array(detected_runs, np.int64).reshape(-1, 3).T
    drop_starts, drop_ends = (
        np.bincount(starts + offsets, minlength=len(words) + 1)
        for offsets in (periods, lengths)
    )
    keep_mask = np.cumsum(drop_starts - drop_ends)[:-1] == 0

    def group_by_text(values: pa.Array, parent_indices: np.ndarray) -> pa.ListArray:
        return pa.ListArray.from_arrays(
            lengths_to_offsets(
                np.bincount(parent_indices, minlength=len(texts))
            ).astype(np.int32),
            values,
        )

    relative_starts = starts - np.searchsorted(text_indices, text_indices[starts])
    runs = group_by_text(
        pa.StructArray.from_arrays([relative_starts, lengths, periods], _RUN_FIELDS),
        text_indices[starts],
    )
    if keep_spacing:
        collapsed = _rebuild_with_spacing(texts, keep_mask)
    else:
        collapsed = pc.binary_join(
            group_by_text(words.filter(keep_mask), text_indices[keep_mask]),
            pa.scalar(" ", words.type),
        )
    return pa.StructArray.from_arrays([runs, collapsed], ["runs", "collapsed"])


def _rebuild_with_spacing(texts: pa.Array, keep_mask: np.ndarray) -> pa.Array:
    """Rebuild the texts from the words in ``keep_mask``. Each byte is kept or dropped with the next word to end.

    Trailing whitespace is therefore preserved: it maps to the first word of a later text, which is always kept.
    """
    data, offsets = unpack_binary(texts)
    in_word = ~np.isin(data, _WHITESPACE_BYTES)
    continues_word = np.append(in_word, False)
    continues_word[offsets] = False
    ends_word = in_word & ~continues_word[1:]
    byte_mask = np.append(keep_mask, True)[lengths_to_offsets(ends_word)[:-1]]
    return pack_binary(data[byte_mask], lengths_to_offsets(byte_mask)[offsets]).view(
        pa.string()
    )


def _find_candidate_ranges(
    word_ids: np.ndarray, text_indices: np.ndarray, thresholds: _RunThresholds
) -> list[list[int]]:
    """Return the ``[begin, end)`` ranges that are long enough for a run and whose n-grams all recur in their text.

    N-grams are compared by hash. A collision can only widen a range, so no run is missed.
    """
    ngram_size = thresholds.echo_words
    n_ngrams = max(len(word_ids) - ngram_size + 1, 0)
    ngram_text_indices = text_indices[:n_ngrams]
    unsigned_ids = word_ids.astype(np.uint64)
    hashes = ngram_text_indices.astype(np.uint64)
    for offset in range(ngram_size):
        hashes = (hashes ^ hashes >> 31) * np.uint64(0x9E3779B97F4A7C15) + unsigned_ids[
            offset : offset + n_ngrams
        ]
    order = np.argsort(hashes)
    duplicate_indices = np.flatnonzero(np.diff(hashes[order]) == 0)
    is_repeated = np.zeros(n_ngrams, bool)
    is_repeated[order[duplicate_indices]] = is_repeated[
        order[duplicate_indices + 1]
    ] = True
    positions = np.flatnonzero(
        is_repeated & (ngram_text_indices == text_indices[ngram_size - 1 :])
    )

    # Adding the text index creates a gap between adjacent positions from different texts.
    gapped_positions = positions + ngram_text_indices[positions]
    begins = positions[np.diff(gapped_positions, prepend=-2) != 1]
    ends = positions[np.diff(gapped_positions, append=-2) != 1] + ngram_size
    return np.column_stack([begins, ends])[
        ends - begins >= thresholds.min_words
    ].tolist()
