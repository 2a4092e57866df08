"""Directory operations missing from Spark's readers and writers, for any Hadoop-compatible file system."""

from collections.abc import Iterator

from pyspark.sql import SparkSession

_created_temp_dirs: set[str] = set()


def join(folder: str, *names: str) -> str:
    """Join path components onto a directory path or URI."""
    return "/".join([str(folder).rstrip("/"), *names])


def _resolve_hadoop_path(spark: SparkSession, path: str):
    sc = spark.sparkContext
    hadoop_path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def iter_child_names(
    spark: SparkSession, folder: str, pattern: str = "*"
) -> Iterator[str]:
    """Yield the name of the immediate child of ``folder`` for each path matching the glob, in reverse order.

    Names are fetched lazily from the JVM, so finding the latest of thousands is cheap.
    """
    file_system, glob_path = _resolve_hadoop_path(spark, join(folder, pattern))
    for status in reversed(file_system.globStatus(glob_path) or []):
        yield status.getPath().toString().split("/")[-1 - pattern.count("/")]


def size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under a directory."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    return file_system.getContentSummary(hadoop_path).getLength()


def make(spark: SparkSession, folder: str) -> str:
    """Create a new directory and return its full URI, resolved against the default file system and any mount table."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if file_system.exists(hadoop_path):
        raise FileExistsError(folder)
    file_system.mkdirs(hadoop_path)
    return file_system.resolvePath(hadoop_path).toString()


def create_temp_dir(spark: SparkSession, folder: str) -> None:
    """Create a directory that is deleted on application exit. Raise ``FileExistsError`` if it already exists."""
    make(spark, folder)
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    file_system.deleteOnExit(hadoop_path)
    _created_temp_dirs.add(folder)


def remove_temp_dir(spark: SparkSession, folder: str) -> None:
    """Delete a directory this application created with :func:`create_temp_dir`. Other paths raise ``ValueError``."""
    if folder not in _created_temp_dirs:
        raise ValueError(f"{folder} is not a temporary folder of this application")
    _created_temp_dirs.remove(folder)
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    file_system.cancelDeleteOnExit(hadoop_path)
    file_system.delete(hadoop_path, True)
