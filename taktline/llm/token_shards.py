"""Binary shards of token ids, written in training order so that a trainer can read them sequentially.

Documents are concatenated into one token stream, which is split into fixed-length sequences. A keyed Feistel
permutation assigns each sequence a slot without sorting, and each range of slots becomes one binary file. All sequences
have the same size in bytes, so a reader can resume at any slot with a single seek.
"""

import hashlib
import json
import posixpath
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    explode,
    expr,
    from_json,
    greatest,
    least,
    lit,
    spark_partition_id,
    substring,
    xxhash64,
)

from taktline import folders
from taktline.llm.arrays import lengths_to_offsets, pack_binary, unpack_binary
from taktline.llm.documents import quoted
from taktline.llm.tokens import Encoding, tokenize
from taktline.plans.scratch import Scratch, releasing_shuffles
from taktline.plans.slices import useful_pieces

_FEISTEL_STEPS = 8
_SEQUENCES_PER_READ = 512
_LAYOUT_FILE = "layout.json"

# Maps Hadoop URI schemes to their PyArrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def permute(indices, size: int, key: str, inverse: bool = False) -> np.ndarray:
    """Apply a pseudorandom permutation of ``range(size)``, determined only by ``key``, to ``indices``.

    A balanced Feistel network permutes the range up to the next power of four. Out-of-range results are permuted again
    until they are back in range (cycle walking), which takes fewer than four iterations on average.
    """
    half_bits = max(1, -(-(size - 1).bit_length() // 2))
    round_keys = np.frombuffer(
        hashlib.shake_256(key.encode()).digest(8 * _FEISTEL_STEPS), "<u8"
    )
    values = np.array(indices, np.uint64, ndmin=1)
    if (values >= size).any():
        raise ValueError(f"Numbers must be below {size}.")
    pending = np.arange(len(values))
    while len(pending):
        left = values[pending] >> half_bits
        right = values[pending] & (2**half_bits - 1)
        for round_key in round_keys[::-1] if inverse else round_keys:
            left, right = right, left ^ (
                _splitmix64_mix(right ^ round_key) >> (64 - half_bits)
            )
        values[pending] = right << half_bits | left
        pending = pending[values[pending] >= size]
    return values.astype(np.int64)


def _splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the two xorshift-multiply steps of the SplitMix64 generator."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    return (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)


@dataclass(frozen=True)
class TokenShards:
    """A folder of token shards. ``path`` is a local path or a URI supported by ``pyarrow.fs``.

    Slot ``s`` is sequence ``s % sequences_per_shard`` of file ``s // sequences_per_shard``. The files have no header.
    """

    path: str
    key: str
    dtype: str
    end_id: int
    n_tokens: int
    sequence_length: int
    sequences_per_shard: int

    @classmethod
    def open(cls, path: str) -> "TokenShards":
        """Open the shards at ``path``. The layout file is written last, so incomplete output fails to open."""
        file_system, layout_path = _resolve_arrow_path(path, _LAYOUT_FILE)
        with file_system.open_input_stream(layout_path) as layout_file:
            return cls(path, **json.loads(layout_file.read()))

    @property
    def n_sequences(self) -> int:
        return -(-self.n_tokens // self.sequence_length)

    @property
    def n_shards(self) -> int:
        return -(-self.n_sequences // self.sequences_per_shard)

    @property
    def stride(self) -> int:
        """The size of one sequence in bytes."""
        return self.sequence_length * np.dtype(self.dtype).itemsize

    def read(self, start: int = 0, stop: int | None = None) -> Iterator[np.ndarray]:
        """Yield the sequences in slots ``[start, stop)`` as arrays with one row each. Does not require Spark."""
        stop = self.n_sequences if stop is None else min(stop, self.n_sequences)
        while start < stop:
            shard, slot_offset = divmod(start, self.sequences_per_shard)
            shard_stop = min(stop, (shard + 1) * self.sequences_per_shard)
            file_system, shard_path = _resolve_arrow_path(
                self.path, _shard_filename(shard)
            )
            with file_system.open_input_file(shard_path) as file:
                file.seek(slot_offset * self.stride)
                for slot in range(start, shard_stop, _SEQUENCES_PER_READ):
                    count = min(_SEQUENCES_PER_READ, shard_stop - slot)
                    yield np.frombuffer(
                        file.read(count * self.stride), self.dtype
                    ).reshape(count, self.sequence_length)
            start = shard_stop

    def sequences(self, spark: SparkSession) -> DataFrame:
        """Read the shards as rows of ``slot``, ``shard``, ``byte_offset``, ``sequence_id``, ``n_tokens`` and ``ids``.

        ``sequence_id`` is the sequence's index in the stream before the permutation; ``n_tokens`` excludes padding.
        """

        def scan_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for shard in chain.from_iterable(
                batch["id"].to_pylist() for batch in batches
            ):
                first_slot = shard * self.sequences_per_shard
                for block in self.read(
                    first_slot, first_slot + self.sequences_per_shard
                ):
                    slots = np.arange(first_slot, first_slot + len(block))
                    ids = pack_binary(
                        block.ravel(), np.arange(len(block) + 1) * self.sequence_length
                    )
                    sequence_ids = permute(
                        slots, self.n_sequences, self.key, inverse=True
                    )
                    yield pa.record_batch(
                        {"slot": slots, "sequence_id": sequence_ids, "ids": ids}
                    )
                    first_slot += len(block)

        sequences_df = spark.range(self.n_shards).mapInArrow(
            scan_shards, "slot long, sequence_id long, ids binary"
        )
        remaining_tokens = self.n_tokens - col("sequence_id") * self.sequence_length
        return sequences_df.select(
            "slot",
            expr(f"slot div {self.sequences_per_shard}").alias("shard"),
            (col("slot") % self.sequences_per_shard * self.stride).alias("byte_offset"),
            "sequence_id",
            least(remaining_tokens, lit(self.sequence_length)).alias("n_tokens"),
            "ids",
        )

    def documents(self, spark: SparkSession) -> DataFrame:
        """Return the ``doc_id`` of each written row and the ``position`` of its first token in the stream."""
        return spark.read.parquet(posixpath.join(self.path, "documents"))


def write_token_shards(
    docs_df: DataFrame,
    path: str,
    tokenizer_path: str,
    *,
    end_id: int,
    key: str = "",
    sequence_length: int = 2048,
    sequences_per_shard: int = 4096,
    identity: Sequence[str] = ("doc_id", "text"),
    waves: int = 3,
) -> TokenShards:
    """Tokenize all documents and write them in training order into the new shared folder ``path``.

    Each full text is followed by ``end_id``, which also pads the stream's last sequence; a null or empty text produces
    only ``end_id``. Token ids are little-endian, two bytes wide if they all fit and four otherwise.

    Documents are ordered by a hash of their ``identity`` columns, so the output depends on the rows and the key but
    not on partitioning. Null ids are hashed like any other value. Duplicate rows are preserved, and are adjacent unless
    an additional identity column distinguishes them. Other columns are ignored.

    Shards are written in up to ``waves`` passes. Each wave rereads the tokens but shuffles only those of its own
    shards, which reduces disk usage. ``path`` is resolved as Spark resolves it. Tasks write through PyArrow, and a
    folder they can't access that way is rejected before any text is read.
    """
    spark = docs_df.sparkSession
    if min(sequence_length, sequences_per_shard, waves) < 1:
        raise ValueError(
            "sequence_length, sequences_per_shard and waves must be positive."
        )
    path = folders.make(spark, path)
    _check_shared_filesystem(spark, path)
    encoding = Encoding.load(tokenizer_path)
    dtype = "<u2" if max(encoding.n_ids - 1, end_id) < 2**16 else "<u4"
    with Scratch(spark) as scratch, releasing_shuffles(spark):
        chunks_df = tokenize(
            _order_documents(docs_df, identity),
            encoding,
            end_id=end_id,
            piece_length=sequence_length,
            dtype=dtype,
        )
        chunks_df, n_tokens = _with_positions(scratch.stage(chunks_df))
        chunks_df.filter("piece = 0").select("doc_id", "position").write.parquet(
            folders.join(path, "documents")
        )

        shards = TokenShards(
            path, key, dtype, end_id, n_tokens, sequence_length, sequences_per_shard
        )
        fragments_df = _split_into_fragments(chunks_df, shards)
        shards_per_wave = max(
            -(-shards.n_shards // waves), spark.sparkContext.defaultParallelism
        )
        for first_shard in range(0, shards.n_shards, shards_per_wave):
            _write_wave(
                fragments_df,
                shards,
                range(shards.n_shards)[first_shard : first_shard + shards_per_wave],
            )
    layout = {name: value for name, value in asdict(shards).items() if name != "path"}
    _write_atomically(path, _LAYOUT_FILE, [json.dumps(layout, indent=2).encode()])
    return shards


def _order_documents(docs_df: DataFrame, identity_cols: Sequence[str]) -> DataFrame:
    """Sort documents into stream order. Duplicates are interchangeable, so the input partition id can salt hot keys."""
    sort_key = xxhash64(*map(quoted, identity_cols))
    keyed_df = docs_df.select(
        "doc_id", "text", sort_key.alias("order"), spark_partition_id().alias("origin")
    )
    return keyed_df.repartitionByRange(
        "order", "doc_id", "origin"
    ).sortWithinPartitions("order", "doc_id")


def _with_positions(chunks_df: DataFrame) -> tuple[DataFrame, int]:
    """Add each chunk's stream ``position`` using per-partition token counts; also return the total token count."""
    totals = dict(chunks_df.groupBy("part").agg(F.sum("length")).collect())
    offsets = lengths_to_offsets(
        [totals.get(part, 0) for part in range(max(totals, default=0) + 1)]
    ).tolist()
    position = from_json(lit(json.dumps(offsets)), "array<long>")[col("part")] + col(
        "part_start"
    )
    return chunks_df.withColumn("position", position), offsets[-1]


def _split_into_fragments(chunks_df: DataFrame, shards: TokenShards) -> DataFrame:
    """Split each chunk at sequence boundaries into one or two fragments, each with its ``slot`` and ``shard``."""
    length = shards.sequence_length
    itemsize = np.dtype(shards.dtype).itemsize

    @arrow_udf("long")
    def compute_slots(sequence_ids: pa.Array) -> pa.Array:
        return pa.array(
            permute(sequence_ids.to_numpy(), shards.n_sequences, shards.key)
        )

    spanned_sequences = expr(
        f"sequence(position div {length}, (position + length - 1) div {length})"
    )
    start = greatest(col("sequence") * length - col("position"), lit(0))
    end = (col("sequence") + 1) * length - col("position")
    ids = substring(
        "ids",
        (start * itemsize + 1).cast("int"),
        ((end - start) * itemsize).cast("int"),
    )
    exploded_df = chunks_df.withColumn("sequence", explode(spanned_sequences))
    # Mark the UDF as nondeterministic so that pushing down a shard filter doesn't evaluate the permutation twice.
    fragments_df = exploded_df.select(
        compute_slots.asNondeterministic()("sequence").alias("slot"),
        "position",
        ids.alias("ids"),
    )
    return fragments_df.withColumn(
        "shard", expr(f"slot div {shards.sequences_per_shard}")
    )


def _write_wave(fragments_df: DataFrame, shards: TokenShards, wave: range) -> None:
    """Write the shards in ``wave``. Each task streams the sorted fragments of one slot range to its shard files."""
    last_slot = permute(shards.n_sequences - 1, shards.n_sequences, shards.key)[0]
    padding = np.full(
        -shards.n_tokens % shards.sequence_length, shards.end_id, shards.dtype
    )

    def iter_padded_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in batches:
            ids, offsets = unpack_binary(batch["ids"], shards.dtype)
            in_last_sequence = batch["slot"].to_numpy() == last_slot
            starts = np.maximum(
                batch["position"].to_numpy(),
                (shards.n_sequences - 1) * shards.sequence_length,
            )
            for end in offsets[1:][
                in_last_sequence & (starts + np.diff(offsets) == shards.n_tokens)
            ]:
                ids = np.insert(ids, end, padding)
            yield ids

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (
            batch.filter(pc.equal(batch["shard"], n))
            for batch in batches
            for n in pc.unique(batch["shard"])
        )
        for shard, group in groupby(parts, lambda part: part["shard"][0].as_py()):
            yield pa.record_batch(
                {
                    "bytes": [
                        _write_atomically(
                            shards.path, _shard_filename(shard), iter_padded_ids(group)
                        )
                    ]
                }
            )

    n_tasks = min(len(wave), useful_pieces(fragments_df.sparkSession))
    wave_df = fragments_df.filter(col("shard").between(wave[0], wave[-1]))
    partitioned_df = wave_df.repartitionById(
        n_tasks, ((col("shard") - wave[0]) * n_tasks / len(wave)).cast("int")
    )
    sizes_df = partitioned_df.sortWithinPartitions("slot", "position").mapInArrow(
        write_partition, "bytes long"
    )
    slots = range(shards.n_sequences)[
        wave.start * shards.sequences_per_shard : wave.stop * shards.sequences_per_shard
    ]
    if (n_bytes := sizes_df.agg(F.sum("bytes")).first()[0]) != len(
        slots
    ) * shards.stride:
        raise OSError(
            f"Shards {wave[0]} to {wave[-1]} hold {n_bytes} bytes instead of {len(slots) * shards.stride}."
        )


def _write_atomically(path: str, name: str, buffers) -> int:
    """Write to a unique temporary file and then rename it, so that a failed task leaves no partial shard."""
    file_system, temp_path = _resolve_arrow_path(path, f".{name}.{uuid.uuid4().hex}")
    with file_system.open_output_stream(temp_path, compression=None) as file:
        size = sum(file.write(buffer) for buffer in buffers)
    file_system.move(temp_path, _resolve_arrow_path(path, name)[1])
    return size


def _shard_filename(shard: int) -> str:
    return f"tokens-{shard:07d}.bin"


def _check_shared_filesystem(spark: SparkSession, path: str) -> None:
    """Raise unless the folder Spark just created is visible through PyArrow to the driver and to one task per core."""

    def folder_exists() -> bool:
        file_system, folder_path = _resolve_arrow_path(path, "")
        return file_system.get_file_info(folder_path).type == fs.FileType.Directory

    try:
        exists_on_driver = folder_exists()
    except (pa.ArrowException, OSError) as error:
        raise ValueError(f"PyArrow can't open {path}: {error}") from error
    n_cores = spark.sparkContext.defaultParallelism
    exists_udf = arrow_udf(lambda ids: pa.repeat(folder_exists(), len(ids)), "boolean")
    if (
        not exists_on_driver
        or spark.range(n_cores, numPartitions=n_cores).filter(~exists_udf("id")).count()
    ):
        raise ValueError(f"{path} is not a folder that all executors share.")


def _resolve_arrow_path(path: str, name: str) -> tuple[fs.FileSystem, str]:
    scheme, separator, rest = posixpath.join(path, name).partition(":/")
    if not separator or scheme == "file":
        return fs.LocalFileSystem(), f"/{rest.lstrip('/')}" if separator else scheme
    return fs.FileSystem.from_uri(f"{_ARROW_SCHEMES.get(scheme, scheme)}:/{rest}")
