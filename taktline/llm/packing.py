"""Best-fit packing of documents into training sequences, planned on a histogram of lengths.

Pieces of equal length are interchangeable, so best-fit decreasing can run over counts: its cost depends on the
sequence length rather than the corpus size. The plan maps each (length, rank) pair to a slot, and pieces are assigned
to slots by joining on their length and their rank within that length.
"""

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Mapping
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    from_json,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

from taktline.llm.documents import unwrap_input_columns, wrap_input_columns
from taktline.llm.token_shards import permute
from taktline.llm.tokens import Encoding, tokenize
from taktline.plans.scratch import Scratch
from taktline.plans.slices import useful_pieces

SEQUENCE_CAPACITY = 1024


class SlotAllocation(NamedTuple):
    """Slots for ``n_pieces`` pieces of equal length, spread over consecutive sequences with ``per_sequence`` in each."""

    length: int
    first_rank: int
    n_pieces: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def chunk_documents(
    docs: DataFrame,
    tokenizer_path: str,
    *,
    end_id: int,
    capacity: int = SEQUENCE_CAPACITY,
) -> DataFrame:
    """Tokenize documents and split them into pieces that fit in a sequence.

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and little-endian 32-bit ``ids``. Only documents longer than
    ``capacity`` are split, and only their first piece can be shorter than that. A null or empty text yields just
    ``end_id``. Rows with null or duplicate ids are treated as separate documents; other columns are ignored.
    """
    pieces = tokenize(
        docs, Encoding.load(tokenizer_path), end_id=end_id, piece_length=capacity
    )
    return pieces.drop("part", "part_start")


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_CAPACITY,
    *,
    shuffle_key: str | None = None,
    scratch: Scratch | None = None,
) -> DataFrame:
    """Assign each row a ``sequence_id`` and ``offset`` based on its ``length``, replacing any columns of those names.

    Sequences are numbered from 0 and filled without gaps. Those with the longest pieces come first, unless
    ``shuffle_key`` is set, which orders them pseudo-randomly. Every row gets its own slot, including duplicates; ties
    on length are broken pseudo-randomly. Raises ``ValueError`` if a length is null or outside 1 to ``capacity``.

    The result reads a staged copy of the pieces, which lives as long as ``scratch`` or, by default, the application.
    """
    spark = pieces.sparkSession
    staged_df = wrap_input_columns(
        pieces, length=col("length"), draw=xxhash64(monotonically_increasing_id())
    )
    staged_df = (scratch or Scratch(spark)).stage(staged_df)
    histogram = dict(
        staged_df.groupBy(when(col("length").between(1, capacity), col("length")))
        .count()
        .collect()
    )
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length between 1 and {capacity}."
        )

    plan = [allocation._asdict() for allocation in plan_slots(histogram, capacity)]
    slots_df = spark.createDataFrame(
        pa.Table.from_pylist(
            plan, pa.schema(dict.fromkeys(SlotAllocation._fields, pa.int64()))
        )
    )
    slot_index = col("rank") - col("first_rank")
    packed_df = _rank_within_length(staged_df, histogram).join(
        broadcast(slots_df), "length"
    )
    packed_df = packed_df.filter(
        slot_index.between(0, col("n_pieces") - 1)
    ).withColumns(
        {
            "sequence_id": col("first_sequence")
            + expr("(rank - first_rank) div per_sequence"),
            "offset": col("first_offset")
            + slot_index % col("per_sequence") * col("length"),
        }
    )
    if shuffle_key is not None:
        n_sequences = max(
            (
                row["first_sequence"] + row["n_pieces"] // row["per_sequence"]
                for row in plan
            ),
            default=0,
        )
        permute_udf = arrow_udf(
            lambda ids: pa.array(permute(ids.to_numpy(), n_sequences, shuffle_key)),
            "long",
        )
        packed_df = packed_df.withColumn("sequence_id", permute_udf("sequence_id"))
    return unwrap_input_columns(packed_df, "sequence_id", "offset")


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its concatenated ``ids`` and its pieces' ``doc_ids`` and ``lengths``."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
        )
    )


def plan_slots(histogram: Mapping[int, int], capacity: int) -> list[SlotAllocation]:
    """Run best-fit decreasing bin packing for ``histogram[length]`` pieces of each length.

    Sequences with identical layouts form a run and are filled together. Each length splits at most one run into three,
    so there are at most ``2 * capacity`` runs, each with fewer than ``sqrt(2 * capacity)`` distinct lengths.
    """
    plan: list[SlotAllocation] = []
    runs_by_free_space = defaultdict(list, {capacity: [range(sum(histogram.values()))]})
    free_spaces = [capacity]

    def add_open_run(run: range, free_space: int) -> None:
        if run and free_space:
            runs_by_free_space[free_space].append(run)
            insort(free_spaces, free_space)

    for length, count in sorted(histogram.items(), reverse=True):
        rank = 0
        while rank < count:
            free_space = free_spaces.pop(bisect_left(free_spaces, length))
            run = runs_by_free_space[free_space].pop()
            # The best-fit sequence remains the best fit until it has no room for another piece.
            per_sequence = min(free_space // length, count - rank)
            filled = run[: (count - rank) // per_sequence]
            plan.append(
                SlotAllocation(
                    length,
                    rank,
                    len(filled) * per_sequence,
                    run.start,
                    per_sequence,
                    capacity - free_space,
                )
            )
            rank += len(filled) * per_sequence
            add_open_run(run[len(filled) :], free_space)
            add_open_run(filled, free_space - per_sequence * length)
    return plan


def _rank_within_length(df: DataFrame, histogram: Mapping[int, int]) -> DataFrame:
    """Rank the rows of each length from 0. To avoid skew, frequent lengths are salted into buckets with rank offsets."""
    parallelism = useful_pieces(df.sparkSession)
    total_rows = max(sum(histogram.values()), 1)
    n_buckets = [
        1 + histogram.get(length, 0) * parallelism // total_rows
        for length in range(max(histogram, default=0) + 1)
    ]
    salted_df = df.withColumn(
        "lane",
        pmod("draw", from_json(lit(str(n_buckets)), "array<long>")[col("length")]),
    )

    # Safe to broadcast: at most one row per length plus one per unit of parallelism, regardless of corpus size.
    bucket_sizes_df = salted_df.groupBy("length", "lane").count()
    bucket_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("lane")
    ) - col("count")
    offsets_df = broadcast(
        bucket_sizes_df.select("length", "lane", bucket_offset.alias("lane_start"))
    )

    rank_in_bucket = (
        row_number().over(Window.partitionBy("length", "lane").orderBy("draw")) - 1
    )
    return salted_df.join(offsets_df, ["length", "lane"]).withColumn(
        "rank", col("lane_start") + rank_in_bucket
    )
