"""Round-trip tests for binary token shards."""

import numpy as np
import pytest

from taktline.llm import token_shards
from taktline.llm.token_shards import TokenShards, permute, write_token_shards
from tests.compare import assert_same_rows
from tests.llm.corpus import EDGE_CASE_DOCS, Doc, documents, generate_text

EOS_TOKEN_ID = 50256


@pytest.mark.parametrize("size", [1, 2, 3, 4, 5, 17, 1000, 4097])
def test_permutation_is_one_to_one_and_invertible(size):
    slots = permute(np.arange(size), size, "key")
    assert sorted(slots) == list(range(size))
    assert permute(slots, size, "key", inverse=True).tolist() == list(range(size))


def test_permutation_is_uncorrelated_across_positions_and_keys():
    slots_a, slots_b = (permute(np.arange(5000), 10**15, key) for key in "ab")
    correlations = np.corrcoef([np.arange(5000), slots_a, slots_b, np.roll(slots_a, 1)])
    assert abs(correlations - np.eye(4)).max() < 0.05


def test_edge_case_documents_round_trip(
    session, odd_docs, tokenizer_path, ids_of, tmp_path, monkeypatch
):
    monkeypatch.setattr(token_shards, "useful_pieces", lambda _: 3)
    path = str(tmp_path / "shards")
    write_token_shards(
        odd_docs,
        path,
        tokenizer_path,
        end_id=EOS_TOKEN_ID,
        key="k",
        sequence_length=97,
        sequences_per_shard=100,
    )
    shards = TokenShards.open(path)
    sizes = [file.stat().st_size for file in sorted(tmp_path.glob("shards/*.bin"))]
    assert (
        len(sizes) > 8
        and set(sizes[:-1]) == {100 * 97 * 2}
        and sum(sizes) == shards.n_sequences * shards.stride
    )

    rows = shards.sequences(session).orderBy("sequence_id").collect()
    assert [row.slot for row in rows] == permute(
        range(len(rows)), len(rows), "k"
    ).tolist()
    stream = np.frombuffer(b"".join(row.ids for row in rows), "<u2").tolist()
    assert sum(row.n_tokens for row in rows) == shards.n_tokens and set(
        stream[shards.n_tokens :]
    ) == {EOS_TOKEN_ID}
    doc_ids, offsets = zip(*shards.documents(session).orderBy("position").collect())
    actual = [
        (doc_id, stream[start:end])
        for doc_id, start, end in zip(doc_ids, offsets, [*offsets[1:], shards.n_tokens])
    ]
    assert_same_rows(
        actual,
        [(row.doc_id, [*ids_of(row.text), EOS_TOKEN_ID]) for row in EDGE_CASE_DOCS],
    )

    all_sequences = np.concatenate(list(shards.read()))
    assert all(all_sequences[row.slot].tobytes() == row.ids for row in rows)
    assert (np.concatenate(list(shards.read(195, 420))) == all_sequences[195:420]).all()


def test_files_do_not_depend_on_partitioning(session, tokenizer_path, tmp_path):
    docs = documents(session, [Doc(n, generate_text(n, 20)) for n in range(40)])
    for name, df in (("a", docs), ("b", docs.orderBy("text"))):
        shards = write_token_shards(
            df, str(tmp_path / name), tokenizer_path, end_id=70_000, sequence_length=16
        )
    assert shards.dtype == "<u4"
    assert len({file.read_bytes() for file in tmp_path.glob("*/*.bin")}) == 1


def test_accepts_empty_input_and_rejects_existing_output(
    session, no_docs, tokenizer_path, tmp_path
):
    shards = write_token_shards(
        no_docs, str(tmp_path / "shards"), tokenizer_path, end_id=EOS_TOKEN_ID
    )
    assert shards.sequences(session).collect() == list(shards.read()) == []
    with pytest.raises(FileExistsError):
        write_token_shards(no_docs, shards.path, tokenizer_path, end_id=EOS_TOKEN_ID)


@pytest.fixture
def mounted(session, tmp_path):
    """Mount ``tmp_path`` in ViewFs and return a URI that resolves only through Hadoop's mount table."""
    mount_table = tmp_path.name.replace("_", "-")
    session.sparkContext._jsc.hadoopConfiguration().set(
        f"fs.viewfs.mounttable.{mount_table}.link./out", tmp_path.as_uri()
    )
    return f"viewfs://{mount_table}/out"


def test_output_path_is_resolved_through_hadoop(
    session, tokenizer_path, ids_of, mounted, tmp_path
):
    docs = documents(session, [Doc(1, "some words")])
    write_token_shards(
        docs,
        f"{mounted}/shards",
        tokenizer_path,
        end_id=EOS_TOKEN_ID,
        sequence_length=8,
    )
    written_ids = np.fromfile(
        tmp_path / "shards" / "tokens-0000000.bin", "<u2"
    ).tolist()
    assert written_ids == (ids_of("some words") + [EOS_TOKEN_ID] * 8)[:8]


@pytest.mark.parametrize(
    "resolved", ["unknown://store/shards", "file:/only/on/another/machine"]
)
def test_unreachable_output_path_fails_fast(no_docs, monkeypatch, resolved):
    monkeypatch.setattr(token_shards.folders, "make", lambda *_: resolved)
    with pytest.raises(ValueError, match=resolved):
        write_token_shards(
            no_docs, "shards", "no tokenizer is read", end_id=EOS_TOKEN_ID
        )
