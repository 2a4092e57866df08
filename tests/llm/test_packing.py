"""Test tokenization against the underlying tokenizer, and packing against a best-fit decreasing reference."""

from collections import Counter, defaultdict
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from taktline.llm.packing import (
    assemble_sequences,
    chunk_documents,
    pack_pieces,
    plan_slots,
)
from taktline.llm.tokens import Encoding, encode, resolve_tokenizer_path
from tests.compare import assert_same_rows
from tests.llm.corpus import EDGE_CASE_DOCS


def reference_best_fit(lengths: list[int], capacity: int) -> list[int]:
    """Return the sorted sequence lengths produced by best-fit decreasing bin packing."""
    sequence_lengths = []
    for length in sorted(lengths, reverse=True):
        best_fit = max(
            (n for n in sequence_lengths if n + length <= capacity), default=0
        )
        if best_fit:
            sequence_lengths.remove(best_fit)
        sequence_lengths.append(best_fit + length)
    return sorted(sequence_lengths)


def get_sequence_lengths(placements) -> list[int]:
    """Return sorted sequence lengths from (sequence_id, offset, length) placements, asserting there are no gaps."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert list(sequence_lengths) == list(range(len(sequence_lengths)))
    return sorted(sequence_lengths.values())


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_word_deduplication_preserves_token_ids(tokenizer_path, name):
    fragments = [*"  \n\t\r.,'1aé日😀\x1c\x85\xa0 　", "the", "'s", "<|endoftext|>"]
    rng = Random(0)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(3000)]
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    encoding = Encoding.load(resolve_tokenizer_path(name))
    encoded = encode(
        [pa.array(texts[:900]), pa.array(texts[900:])],
        tokenizer,
        encoding.token_bytes,
        "<u4",
    )
    actual = [
        token_ids.tolist()
        for batch_ids, offsets in encoded
        for token_ids in np.split(batch_ids, offsets[1:-1])
    ]
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


@settings(database=None, deadline=None)
@given(st.lists(st.integers(1, 20), max_size=120))
def test_plan_from_length_histogram_matches_reference_best_fit(lengths):
    plan = plan_slots(Counter(lengths), 20)
    placements = [
        (
            s.first_sequence + n // s.per_sequence,
            s.first_offset + n % s.per_sequence * s.length,
            s.length,
        )
        for s in plan
        for n in range(s.n_pieces)
    ]
    assert Counter(length for *_, length in placements) == Counter(lengths)
    assert get_sequence_lengths(placements) == reference_best_fit(lengths, 20)


def test_plan_stays_small_for_a_trillion_pieces():
    rng = Random(0)
    assert (
        len(
            plan_slots(
                {length: rng.randrange(2 * 10**9) for length in range(1, 1025)}, 1024
            )
        )
        < 10_000
    )


def test_packing_matches_best_fit_with_skewed_lengths(session):
    lengths = [3 if n % 2 else 1 + n * 7 % 16 for n in range(600)]
    pieces = session.createDataFrame(
        [(n, "mine", "mine") for n in lengths], "length int, rank string, offset string"
    )
    packed = pack_pieces(pieces, 16)
    assert packed.columns == ["length", "rank", "sequence_id", "offset"]
    assert get_sequence_lengths(
        packed.select("sequence_id", "offset", "length").collect()
    ) == reference_best_fit(lengths, 16)


def test_edge_cases_are_chunked_packed_and_assembled_without_token_loss(
    odd_docs, tokenizer_path, ids_of
):
    expected = []
    for row in EDGE_CASE_DOCS:
        token_ids = [*ids_of(row.text), 2]
        ends = range(len(token_ids), 0, -64)[::-1]
        for piece_index, (start, end) in enumerate(zip([0, *ends], ends)):
            expected.append(
                (
                    row.doc_id,
                    piece_index,
                    start,
                    end - start,
                    np.array(token_ids[start:end], "<u4").tobytes(),
                )
            )
    packed = pack_pieces(
        chunk_documents(odd_docs, tokenizer_path, end_id=2, capacity=64), 64
    )
    pieces = packed.collect()
    assert_same_rows([piece[:5] for piece in pieces], expected)
    assert (
        max(
            get_sequence_lengths(
                (piece.sequence_id, piece.offset, piece.length) for piece in pieces
            )
        )
        == 64
    )
    sequences = dict(assemble_sequences(packed).select("sequence_id", "ids").collect())
    assert all(
        sequences[piece.sequence_id][4 * piece.offset :].startswith(piece.ids)
        for piece in pieces
    )


@pytest.mark.parametrize("length", [None, 0, 17])
def test_invalid_length_raises_value_error(session, length):
    with pytest.raises(ValueError):
        pack_pieces(session.createDataFrame([(length,)], "length int"), 16)


def test_empty_table(no_docs, tokenizer_path):
    assert (
        pack_pieces(chunk_documents(no_docs, tokenizer_path, end_id=2)).collect() == []
    )
