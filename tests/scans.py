"""Helpers for checking how much of a stored table a query or job scans."""

from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import DataFrame

from taktline.sources.stored import StoredTable


@contextmanager
def only_days_readable(table: StoredTable, *days: str) -> Iterator[None]:
    """Temporarily corrupt the files in all day partitions except ``days`` so that reading them fails."""
    backups = {
        f: f.read_bytes()
        for f in Path(table.path).glob("*/*/day=*/*.parquet")
        if f.parent.name[4:] not in days
    }
    assert backups, "the table should have other days"
    for file, contents in backups.items():
        file.write_bytes(bytes(len(contents)))
    try:
        yield
    finally:
        for file, contents in backups.items():
            file.write_bytes(contents)


def count_scanned_rows(df: DataFrame) -> int:
    """Execute a query and return the number of rows output by its file scans. The query must not shuffle."""
    df.collect()
    scans = df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        scans.apply(i).metrics().apply("numOutputRows").value()
        for i in range(scans.size())
    )
