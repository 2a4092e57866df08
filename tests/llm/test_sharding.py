"""Tests for extendible hashing against a recursive reference implementation."""

from collections import defaultdict

import pytest
from pyspark.errors import AnalysisException

from taktline.llm import directory, sharding
from taktline.llm.directory import HASH_BITS, Directory
from taktline.llm.sharding import (
    ID_BYTES,
    read_shard_directory,
    read_shards,
    write_shards,
)
from taktline.plans.scratch import Scratch
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    Doc,
    documents,
    generate_text,
    with_colliding_columns,
)


def reference_bucket_prefixes(
    bytes_by_hash: dict[int, int], capacity: int, prefix: str = ""
) -> dict[int, str]:
    """Map each hash to the bit prefix that identifies its bucket."""
    if sum(bytes_by_hash.values()) <= capacity:
        return dict.fromkeys(bytes_by_hash, prefix)
    children = (
        {
            h: size
            for h, size in bytes_by_hash.items()
            if f"{h:0{HASH_BITS}b}"[len(prefix)] == bit
        }
        for bit in "01"
    )
    return {
        h: leaf_prefix
        for bit, child in zip("01", children)
        for h, leaf_prefix in reference_bucket_prefixes(
            child, capacity, prefix + bit
        ).items()
    }


def test_only_oversized_buckets_split(session, tmp_path):
    rows = [Doc(n, generate_text(n % 40, 1 + n % 30)) for n in range(300)]
    write_shards(documents(session, rows), str(tmp_path), shard_bytes=4000)
    written_rows = read_shards(session, str(tmp_path)).collect()
    prefixes = reference_bucket_prefixes(
        {row.hash: len(row.text) + ID_BYTES for row in written_rows}, 4000
    )
    assert len(set(map(len, prefixes.values()))) > 1
    for row in written_rows:
        assert (row.shard, row.local_depth, row.prefix) == (
            "b" + (prefix := prefixes[row.hash]),
            len(prefix),
            int(prefix, 2),
        )
    assert_same_rows([row[:5] for row in written_rows], rows)
    assert (
        len(list(tmp_path.glob("documents/*/*/*.parquet")))
        == read_shard_directory(session, str(tmp_path)).count()
    )


def test_reading_one_shard_prunes_other_partitions(session, tmp_path, monkeypatch):
    monkeypatch.setattr(sharding, "SHELF_BITS", 1)
    docs = documents(session, [Doc(n, generate_text(n, 10)) for n in range(60)])
    manifest = write_shards(docs, str(tmp_path), shard_bytes=1000).collect()
    assert sorted(
        partition_dir.name for partition_dir in tmp_path.glob("documents/shelf=*")
    ) == ["shelf=b0", "shelf=b1"]
    shard_name = manifest[0].shard
    shard_df = read_shards(session, str(tmp_path), [shard_name, shard_name])
    assert len(shard_df.inputFiles()) == 1
    assert_same_rows(
        shard_df.select(*manifest[0].asDict()),
        [row for row in manifest if row.shard == shard_name],
    )
    assert read_shards(session, str(tmp_path), []).columns == shard_df.columns


def test_deep_directory_above_broadcast_threshold(session, monkeypatch):
    monkeypatch.setattr(directory, "BROADCAST_SLOTS", 0)
    monkeypatch.setattr(directory, "_DOUBLINGS_PER_PASS", 2)
    bytes_by_hash = {0: 6, 2**58: 6, 2**62: 3, 2**63 - 1: 7}
    sizes_df = session.createDataFrame(
        list(bytes_by_hash.items()), "hash long, bytes long"
    )
    with Scratch(session) as scratch:
        depths = dict(
            Directory.build(sizes_df, 10, scratch)
            .locate(sizes_df)
            .select("hash", "local_depth")
            .collect()
        )
    assert depths == {
        h: len(prefix)
        for h, prefix in reference_bucket_prefixes(bytes_by_hash, 10).items()
    }


def test_edge_case_and_duplicate_rows_overflow_into_size_limited_shards(
    session, tmp_path
):
    rows = EDGE_CASE_DOCS + [Doc(99, "again")] * 500
    manifest_df = write_shards(
        with_colliding_columns(documents(session, rows)),
        str(tmp_path),
        shard_bytes=1500,
    )
    directory_rows = (
        read_shard_directory(session, str(tmp_path))
        .select("shard", "n_documents", "n_bytes")
        .collect()
    )
    written_df = read_shards(
        session, str(tmp_path), [row.shard for row in directory_rows]
    )
    assert_same_rows(manifest_df, written_df.select(*manifest_df.columns))
    assert_same_rows(
        written_df.select(*Doc._fields, "`a.b`", "owner"),
        [(*row, "mine", "mine") for row in rows],
    )
    sizes_by_shard = defaultdict(list)
    for row in written_df.collect():
        sizes_by_shard[row.shard].append(len((row.text or "").encode()) + ID_BYTES)
    assert all(
        sum(sizes) <= 1500 or len(sizes) == 1 for sizes in sizes_by_shard.values()
    )
    assert_same_rows(
        directory_rows,
        [(name, len(sizes), sum(sizes)) for name, sizes in sizes_by_shard.items()],
    )
    assert len(list(tmp_path.glob("documents/*/*/*.parquet"))) == len(directory_rows)


def test_accepts_empty_input_and_rejects_existing_output(no_docs, tmp_path):
    assert write_shards(no_docs, str(tmp_path)).collect() == []
    assert read_shards(no_docs.sparkSession, str(tmp_path)).collect() == []
    with pytest.raises(AnalysisException, match="already exists"):
        write_shards(no_docs, str(tmp_path))
