"""The directory of an extendible hash table, built from the number of bytes stored per hash.

A directory of global depth ``g`` has a slot for each ``g``-bit hash prefix, and each slot points to a bucket.
A bucket of local depth ``d`` holds all hashes that share its ``d``-bit prefix. While a bucket overflows, the directory
doubles and that bucket splits on the next bit; the others just get twice the slots. Only non-empty slots are stored.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    explode,
    expr,
    floor,
    lit,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    when,
    xxhash64,
)

from taktline.plans.scratch import Scratch
from taktline.plans.slices import useful_pieces

HASH_BITS = 63

# Maximum number of slots for a broadcast join. A directory stores four numbers per slot.
BROADCAST_SLOTS = 2**20

# One aggregation of the loads by prefix is reused for this many doublings.
_DOUBLINGS_PER_PASS = 12


def key_hash(*columns: Column | str) -> Column:
    """Return a non-negative hash of the columns with ``HASH_BITS`` bits."""
    return shiftrightunsigned(xxhash64(*columns), 64 - HASH_BITS)


@dataclass(frozen=True)
class Directory:
    """Maps each non-empty ``slot`` to its bucket's ``local_depth`` and ``prefix``. ``owners`` is the partition count."""

    slots: DataFrame
    n_slots: int
    global_depth: int
    owners: int

    @classmethod
    def build(cls, loads: DataFrame, capacity: int, scratch: Scratch) -> "Directory":
        """Double the directory and split buckets until none holds more than ``capacity`` bytes.

        ``loads`` has one row per ``hash`` with its size in ``bytes``, which must not exceed the capacity.
        """
        histogram, metrics = scratch.stage_measured(
            _group_loads_by_prefix(loads, _DOUBLINGS_PER_PASS), total=F.sum("bytes")
        )
        total_bytes = max_load = metrics["total"] or 0
        slots = loads.sparkSession.range(0, 1, 1, 1).select(
            col("id").alias("slot"),
            lit(0).alias("local_depth"),
            lit(total_bytes).cast("long").alias("load"),
        )
        depth, n_slots = 0, 1
        while max_load > capacity:
            if depth and depth % _DOUBLINGS_PER_PASS == 0:
                histogram = scratch.stage(
                    _group_loads_by_prefix(
                        loads, min(depth + _DOUBLINGS_PER_PASS, HASH_BITS)
                    )
                )
            depth += 1
            doubled = _double_directory(slots, histogram, depth, capacity)
            slots, metrics = scratch.stage_measured(
                doubled, fullest=F.max("load"), n_slots=count("*")
            )
            max_load = metrics["fullest"]
            n_slots = metrics["n_slots"]
        prefix = expr(f"shiftright(slot, {depth} - local_depth)")
        num_partitions = min(
            2 ** min(depth, (total_bytes // capacity).bit_length()),
            useful_pieces(loads.sparkSession),
        )
        return cls(
            slots.select("slot", "local_depth", prefix.alias("prefix")),
            n_slots,
            depth,
            num_partitions,
        )

    def locate(self, rows: DataFrame) -> DataFrame:
        """Add the ``local_depth`` and ``prefix`` of each ``hash``'s bucket, and its range partition id as ``owner``."""
        slots = broadcast(self.slots) if self.n_slots <= BROADCAST_SLOTS else self.slots
        joined = (
            rows.withColumn("slot", _hash_prefix(self.global_depth))
            .join(slots, "slot")
            .drop("slot")
        )
        range_start = col("prefix") / F.pow(2.0, "local_depth")
        return joined.withColumn("owner", floor(range_start * self.owners).cast("int"))


def _hash_prefix(bits: int) -> Column:
    return shiftright("hash", HASH_BITS - bits)


def _group_loads_by_prefix(loads: DataFrame, bits: int) -> DataFrame:
    """Sum the loads by hash prefix, zeroing all but the leading ``bits`` bits of each hash."""
    return loads.groupBy(
        shiftleft(_hash_prefix(bits), HASH_BITS - bits).alias("hash")
    ).agg(F.sum("bytes").alias("bytes"))


def _double_directory(
    slots: DataFrame, histogram: DataFrame, depth: int, capacity: int
) -> DataFrame:
    """Replace each slot with two child slots, which become separate buckets only if their bucket overflowed."""
    child_slots = slots.withColumn(
        "slot", explode(array(col("slot") * 2, col("slot") * 2 + 1))
    )
    slot_loads = histogram.groupBy(_hash_prefix(depth).alias("slot")).agg(
        F.sum("bytes").alias("bytes")
    )
    needs_split = col("load") > capacity
    return child_slots.join(slot_loads, "slot").select(
        "slot",
        when(needs_split, depth).otherwise(col("local_depth")).alias("local_depth"),
        when(needs_split, col("bytes")).otherwise(col("load")).alias("load"),
    )
