"""Shards of bounded size by extendible hashing.

A shard is named after the hash prefix of its documents. Only oversized shards split, so as a corpus grows a document
either stays where it is or moves to a shard whose name extends the old one.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    concat,
    concat_ws,
    count,
    floor,
    greatest,
    lit,
    lpad,
    octet_length,
    row_number,
    spark_partition_id,
    substring,
    substring_index,
    when,
)

from taktline import folders
from taktline.llm.directory import Directory, key_hash
from taktline.llm.documents import (
    unwrap_input_columns,
    quoted,
    text_or_empty,
    wrap_input_columns,
)
from taktline.plans.lookup import LookupTable
from taktline.plans.scratch import Scratch, releasing_shuffles

SHARD_BYTES = 32 * 2**20

# A document counts with this many bytes for its id, so that a shard can't hold empty texts without end.
ID_BYTES = 8

# Shards are filed on shelves by so many leading bits. Four million shards thus make about 2,000 entries per folder.
SHELF_BITS = 11

_PLACE = ("shard", "local_depth", "prefix", "hash", "n_bytes")


def write_shards(
    docs: DataFrame, path: str, *, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Write all rows as Parquet shards of at most ``shard_bytes`` into the new folder ``path``; return the manifest.

    ``documents/`` gets a folder with one file per shard, ``manifest/`` each row's ``doc_id`` and place, and
    ``directory/`` a row per shard with its size. The latter two come from the sizes that the shards were planned with,
    so the shards are never listed. Rows gain these columns, which replace any of the same names:

    - ``n_bytes``: the UTF-8 bytes of the text, null counting as empty, plus ``ID_BYTES``.
    - ``hash``: 63 bits from id and text, so that neither copies nor null ids crowd one shard.
    - ``local_depth`` and ``prefix``: how many leading bits of the hash choose the bucket, and their value.
    - ``shard``: ``b`` followed by those bits.
    - ``shelf``: the same with at most ``SHELF_BITS`` bits, which names the folder above the shard's.

    Repeated rows are all written. Where the rows of one hash alone exceed the limit, no bit can divide them, and they
    fill overflow shards ``<bucket>-<hash>-<number>``. So the only shards over the limit hold a single long document.
    An empty table makes no shard.
    """
    if shard_bytes < 1:
        raise ValueError("shard_bytes must be positive.")
    spark = docs.sparkSession
    size = octet_length(text_or_empty()).cast("long") + ID_BYTES
    rows = wrap_input_columns(
        docs,
        doc_id=col("doc_id"),
        hash=key_hash("doc_id", text_or_empty()),
        n_bytes=size,
    )
    with Scratch(spark) as scratch, releasing_shuffles(spark):
        entries = scratch.stage(rows.select("doc_id", "hash", "n_bytes"))
        loads = scratch.stage(
            entries.groupBy("hash").agg(F.sum("n_bytes").alias("bytes"))
        )
        fits = col("bytes") <= shard_bytes
        bucket_loads = loads.withColumn("bytes", when(fits, col("bytes")).otherwise(0))
        directory = Directory.build(bucket_loads, shard_bytes, scratch)
        lanes = ceil(col("bytes") / shard_bytes).alias("lanes")
        overflowing = LookupTable(loads.filter(~fits).select("hash", lanes), "hash")

        def in_buckets(table: DataFrame) -> DataFrame:
            return directory.locate(table).withColumn("shard", _bucket_name())

        placed = overflowing.join(in_buckets(rows), "anti").repartitionById(
            directory.owners, "owner"
        )
        listed = overflowing.join(in_buckets(entries), "anti").select("doc_id", *_PLACE)
        if not overflowing.is_empty():
            # Staged, so that the shards and the manifest agree on which copy goes where.
            overflow = scratch.stage(
                _assign_overflow_shards(overflowing.join(in_buckets(rows)), shard_bytes)
            )
            placed = placed.unionByName(overflow.repartition("shard"))
            listed = listed.unionByName(overflow.select(*listed.columns))
        shelf = substring(substring_index("shard", "-", 1), 1, 1 + SHELF_BITS)
        sharded = unwrap_input_columns(
            placed.withColumn("shelf", shelf), *_PLACE, "shelf"
        )
        sharded.sortWithinPartitions("shelf", "shard", "hash").write.parquet(
            folders.join(path, "documents"),
            partitionBy=["shelf", "shard"],
            compression="zstd",
        )
        sharded.limit(0).write.parquet(folders.join(path, "columns"))
        listed.write.parquet(folders.join(path, "manifest"), compression="zstd")
    manifest = spark.read.parquet(folders.join(path, "manifest"))
    sizes = count("*").alias("n_documents"), F.sum("n_bytes").alias("n_bytes")
    manifest.groupBy("shard", "local_depth", "prefix").agg(*sizes).write.parquet(
        folders.join(path, "directory")
    )
    return manifest


def read_shards(
    spark: SparkSession, path: str, names: Iterable[str] | None = None
) -> DataFrame:
    """The rows of the shards with these names from the directory, listing no other folder; by default of all."""
    columns = spark.read.parquet(folders.join(path, "columns"))
    documents = folders.join(path, "documents")

    def folder_of(name: str) -> str:
        return folders.join(
            documents,
            f"shelf={name.partition('-')[0][: 1 + SHELF_BITS]}",
            f"shard={name}",
        )

    chosen = [documents] if names is None else [folder_of(name) for name in set(names)]
    if not chosen:
        return columns
    rows = (
        spark.read.schema(columns.schema).option("basePath", documents).parquet(*chosen)
    )
    return rows.select(*map(quoted, columns.columns))


def read_shard_directory(spark: SparkSession, path: str) -> DataFrame:
    """The shards in a folder: ``shard``, ``local_depth``, ``prefix``, ``n_documents`` and ``n_bytes``."""
    return spark.read.parquet(folders.join(path, "directory"))


def _bucket_name() -> Column:
    return concat(lit("b"), lpad(F.bin("prefix"), col("local_depth"), "0"))


def _assign_overflow_shards(rows: DataFrame, shard_bytes: int) -> DataFrame:
    """Fill numbered overflow shards with the rows of each hash, in as many ``lanes`` side by side as it needs."""
    lane = Window.partitionBy("hash", "lane")
    per_shard = greatest(floor(shard_bytes / F.max("n_bytes").over(lane)), lit(1))
    page = floor((row_number().over(lane.orderBy("n_bytes")) - 1) / per_shard)
    name = concat_ws(
        "-", "shard", F.hex("hash"), (page * col("lanes") + col("lane")).cast("string")
    )
    dealt = rows.withColumn("lane", spark_partition_id() % col("lanes"))
    return dealt.withColumn("shard", name).drop("lane", "lanes")
