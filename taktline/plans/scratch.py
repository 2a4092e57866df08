"""Materialize intermediate results in shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any
from urllib.parse import urlparse

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from taktline import folders

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without the setting."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="taktline-")
    if urlparse(checkpoint_dir).path not in (sc.getCheckpointDir() or ""):
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def create_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Create a unique subdirectory of the checkpoint directory. It is removed when the application exits."""
    path = folders.join(
        get_checkpoint_dir(spark), f"taktline-{purpose}-{uuid.uuid4().hex}"
    )
    folders.create_temp_dir(spark, path)
    return path


def checkpoint_result(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a small result for reuse and truncate its lineage."""
    get_checkpoint_dir(df.sparkSession)
    # toDF assigns new expression IDs to the columns; otherwise joining the result back to its source can fail.
    return df.toDF(*df.columns).checkpoint()


def stage_to_parquet(df: DataFrame) -> DataFrame:
    """Stage a large result as Parquet. Unlike :func:`checkpoint_result`, this allows column pruning and pushdown."""
    path = folders.join(create_scratch_dir(df.sparkSession, "stage"), "rows")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files as soon as each write in the block finishes, instead of at garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        # When blocks overlap, only the one that enabled the setting restores it.
        if previous_value != "true":
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


class Scratch:
    """Staging area for the intermediate tables of one operation.

    When used as a context manager, the tables are removed on exit; otherwise they remain until the application ends.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = create_scratch_dir(spark, "scratch")

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_exc_info) -> None:
        folders.remove_temp_dir(self._spark, self._folder)

    def stage(self, df: DataFrame, *partition_by: str) -> DataFrame:
        """Write ``df`` to Parquet and read it back, materializing it and truncating its lineage."""
        path = folders.join(self._folder, uuid.uuid4().hex)
        with releasing_shuffles(df.sparkSession):
            df.write.parquet(path, partitionBy=list(partition_by), compression="zstd")
        return self._spark.read.schema(df.schema).parquet(path)

    def stage_measured(
        self, df: DataFrame, **metrics: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Stage ``df`` and collect aggregate ``metrics`` in the same pass."""
        observation = Observation()
        staged = self.stage(
            df.observe(
                observation, *(metric.alias(name) for name, metric in metrics.items())
            )
        )
        return staged, observation.get


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, so that straggler tasks don't leave the cluster idle."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
