"""Token ids of whole documents from a ``tokenizers`` file, in pieces of bounded length."""

import json
import os
import string
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8
from tokenizers import Tokenizer

from taktline.llm.arrays import (
    lengths_to_offsets,
    pack_binary,
    slice_by_size,
    unpack_binary,
)
from taktline.llm.documents import text_or_empty

# Repeated words are encoded once among this many bytes of text. They are cut up in portions, and handed to the
# tokenizer in small calls, so that no step needs much memory.
_WORD_DEDUP_BYTES = 32 * 2**20
_BATCH_BYTES = 2**20
_ENCODE_CALL_BYTES = 2**16

_WORDS_PER_STRING = 64
_LETTERS = string.ascii_letters.encode()
_WORD_END_BYTES = b"\n.,"
# First bytes of characters that are never white space; that beyond ASCII begins with C2, E1, E2 or E3.
_WORD_START_BYTES = (
    _LETTERS + string.digits.encode() + bytes([*range(0xC3, 0xE1), *range(0xE4, 0xF5)])
)


def resolve_tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    """The path of a file in the folder that the environment variable ``TOKENIZER_DIR`` names."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(f"Set TOKENIZER_DIR to the folder that holds {name}.")
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@dataclass(frozen=True)
class Encoding:
    """A tokenizer in a form that can be sent to tasks.

    ``token_bytes`` has the bytes that each id stands for, if the tokenizer is known to treat words independently.
    """

    definition: str
    n_ids: int
    token_bytes: np.ndarray | None

    @classmethod
    def load(cls, path: str) -> "Encoding":
        """Read a ``tokenizers`` file on this machine. Any padding or truncation that it asks for is switched off."""
        spec = json.loads(Path(path).read_text(encoding="utf-8")) | {
            "padding": None,
            "truncation": None,
        }
        definition = json.dumps(spec)
        vocabulary = Tokenizer.from_str(definition).get_vocab()
        token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        token_bytes[list(vocabulary.values())] = [len(token) for token in vocabulary]
        for token in spec["added_tokens"]:
            token_bytes[token["id"]] = len(token["content"].encode())
        return cls(
            definition,
            len(token_bytes),
            token_bytes if _is_plain_byte_level(spec) else None,
        )


def tokenize(
    docs: DataFrame,
    encoding: Encoding,
    *,
    end_id: int,
    piece_length: int,
    dtype: str = "<u4",
) -> DataFrame:
    """Encode each whole text, add ``end_id`` and cut the ids into pieces of ``piece_length``; the first may be shorter.

    Returns ``doc_id``, ``piece`` (from 0), ``start`` (the document's ids before the piece), ``length`` and ``ids``
    as a binary of ``dtype``. ``part`` and ``part_start`` are the input partition and its ids before the piece. A null
    or empty text is the end id alone. Every row is encoded, whatever its id, and other columns are ignored.
    """
    if piece_length < 1:
        raise ValueError("A piece must hold at least one token.")
    if max(encoding.n_ids - 1, end_id) > np.iinfo(dtype).max:
        raise ValueError(f"The ids don't fit {dtype}.")
    shared = docs.sparkSession.sparkContext.broadcast(vars(encoding))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A task has one core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer, done = None, 0
        for batch in chain.from_iterable(
            _split_batch_by_size(whole, _WORD_DEDUP_BYTES) for whole in batches
        ):
            tokenizer = tokenizer or Tokenizer.from_str(shared.value["definition"])
            parts = _split_batch_by_size(batch, _BATCH_BYTES)
            encoded = encode(
                [part["text"] for part in parts],
                tokenizer,
                shared.value["token_bytes"],
                dtype,
            )
            for part, (ids, offsets) in zip(parts, encoded):
                ids = np.insert(ids, offsets[1:], end_id)
                yield _build_piece_batch(
                    part["doc_id"], ids, np.diff(offsets) + 1, piece_length, done
                )
                done += len(ids)

    texts = docs.select(
        col("doc_id").cast("long"), make_valid_utf8(text_or_empty()).alias("text")
    )
    columns = "doc_id long, piece int, start long, length long, ids binary, part int, part_start long"
    return texts.mapInArrow(cut, columns)


def encode(
    parts: list[pa.Array],
    tokenizer: Tokenizer,
    token_bytes: np.ndarray | None,
    dtype: str,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each array of texts, all their ids in one array and the offsets of the texts in it.

    Most words of a corpus are repeats. A byte-level tokenizer therefore sees only the distinct ones, which gives the
    same ids several times faster. Any other tokenizer sees whole texts.
    """
    if token_bytes is None:
        yield from (_encode_texts(texts, tokenizer, dtype) for texts in parts)
        return
    words, first_words = zip(*map(_split_words, parts))
    distinct = pc.dictionary_encode(pa.chunked_array(words)).combine_chunks()
    known = _encode_words(distinct.dictionary, tokenizer, token_bytes, dtype)
    for begin, firsts in zip(
        lengths_to_offsets([len(part) for part in words]), first_words
    ):
        ids, word_offsets = unpack_binary(
            known.take(distinct.indices.slice(begin, firsts[-1])), dtype
        )
        yield ids, word_offsets[firsts]


def _split_batch_by_size(batch: pa.RecordBatch, limit: int) -> list[pa.RecordBatch]:
    return [
        batch[rows] for rows in slice_by_size(pc.binary_length(batch["text"]), limit)
    ]


def _is_plain_byte_level(spec: dict) -> bool:
    """Whether tokens are runs of the text's bytes, and none crosses a cut of :func:`_split_words`."""
    splitter = spec["pre_tokenizer"] or {}
    return (
        spec["normalizer"] is None
        and splitter.get("type") == "ByteLevel"
        and splitter.get("use_regex", True)
        and not splitter["add_prefix_space"]
        and spec["model"].get("type") == "BPE"
        and sum(len(token) == 1 for token in spec["model"]["vocab"]) == 256
        and not any(
            spec["model"].get(key)
            for key in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and all(map(_respects_word_boundaries, spec["added_tokens"]))
    )


def _respects_word_boundaries(special: dict) -> bool:
    content = special["content"].encode()
    looks_around = special["lstrip"] or special["rstrip"] or special["single_word"]
    return (
        not looks_around
        and content[0] not in _WORD_START_BYTES
        and set(content).isdisjoint(b" " + _WORD_END_BYTES)
    )


def _byte_mask(data: np.ndarray, values: bytes) -> np.ndarray:
    return np.frombuffer(
        data.tobytes().translate(bytes(byte in values for byte in range(256))), bool
    )


def _word_start_mask(data: np.ndarray) -> np.ndarray:
    """Where a space stands before a word. The byte-level pattern splits there, whatever precedes."""
    opens = np.zeros(len(data) + 1, bool)
    opens[:-2] = (data[:-1] == ord(" ")) & _byte_mask(data[1:], _WORD_START_BYTES)
    return opens


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The texts cut into words, and the number of each text's first word.

    No token crosses a cut before a word's space or after its last letter.
    """
    data, offsets = unpack_binary(texts)
    is_cut = _word_start_mask(data)
    is_cut[1:-1] |= _byte_mask(data[:-1], _LETTERS) & _byte_mask(
        data[1:], _WORD_END_BYTES
    )
    is_cut[offsets] = True
    cuts = np.flatnonzero(is_cut)
    return pack_binary(data, cuts), np.searchsorted(cuts, offsets)


def _encode_words(
    words: pa.Array, tokenizer: Tokenizer, token_bytes: np.ndarray, dtype: str
) -> pa.Array:
    """The ids of each word. Words that begin with their space are strung together, which saves calls."""
    data, offsets = unpack_binary(words)
    joins = _word_start_mask(data)[offsets[:-1]] & (np.diff(offsets) > 1)
    joins[::_WORDS_PER_STRING] = False
    ids, _ = _encode_texts(
        pack_binary(data, np.append(offsets[:-1][~joins], len(data))), tokenizer, dtype
    )
    return pack_binary(
        ids, np.searchsorted(lengths_to_offsets(token_bytes[ids]), offsets)
    )


def _encode_texts(
    texts: pa.Array, tokenizer: Tokenizer, dtype: str
) -> tuple[np.ndarray, np.ndarray]:
    ids, lengths = [np.zeros(0, dtype)], []
    for rows in slice_by_size(pc.binary_length(texts).to_numpy(), _ENCODE_CALL_BYTES):
        strings = texts[rows].cast(pa.string()).to_pylist()
        encoded = [
            text.ids
            for text in tokenizer.encode_batch_fast(strings, add_special_tokens=False)
        ]
        ids.append(np.fromiter(chain.from_iterable(encoded), dtype))
        lengths += map(len, encoded)
    return np.concatenate(ids), lengths_to_offsets(lengths)


def _build_piece_batch(
    doc_ids: pa.Array, ids: np.ndarray, sizes: np.ndarray, piece_length: int, done: int
) -> pa.RecordBatch:
    counts = -(-sizes // piece_length)
    doc = np.repeat(np.arange(len(sizes)), counts)
    piece = np.arange(len(doc)) - lengths_to_offsets(counts)[doc]
    end = sizes[doc] - (counts[doc] - 1 - piece) * piece_length
    start = np.maximum(end - piece_length, 0)
    offsets = lengths_to_offsets(end - start)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc),
            "piece": piece.astype(np.int32),
            "start": start,
            "length": end - start,
            "ids": pack_binary(ids, offsets),
            "part": np.full(len(doc), TaskContext.get().partitionId(), np.int32),
            "part_start": done + offsets[:-1],
        }
    )
