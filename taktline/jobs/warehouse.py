"""The warehouse directory where jobs store their tables and exports."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from taktline import folders
from taktline.plans.scratch import create_scratch_dir
from taktline.schema import (
    DATE_DIM,
    FILE_LEDGER,
    MACHINE_DIM,
    READINGS,
    REJECTED_LINES,
    Schema,
)
from taktline.sources.stored import StoredTable

# Stored readings also record their source CSV line, whether they were streamed, and the last correction applied.
LINEAGE_SCHEMA: Schema = {
    "file_id": "bigint",
    "line_no": "bigint",
    "streamed": "boolean",
}
STORED_READINGS_SCHEMA: Schema = {**READINGS, **LINEAGE_SCHEMA, "change_id": "bigint"}

# Readings are sorted by machine and time, so row group statistics are of little use for pruning by id. An adaptively
# sized Bloom filter on each row group lets a point lookup by id skip nearly all of them.
ID_LOOKUP_WRITE_OPTIONS = {
    "parquet.block.row.count.limit": "1000000",
    "parquet.bloom.filter.enabled#id": "true",
    "parquet.bloom.filter.fpp#id": "0.001",
    "parquet.bloom.filter.max.bytes": str(2 * 2**20),
    "parquet.bloom.filter.adaptive.enabled": "true",
    "parquet.bloom.filter.candidates.number#id": "8",
}


@dataclass(frozen=True)
class Warehouse:
    """Tables and exports under ``root``. ``initial_readings`` are referenced in place rather than copied."""

    spark: SparkSession
    root: str
    initial_readings: DataFrame | None = None

    @classmethod
    def temporary(
        cls, spark: SparkSession, initial_readings: DataFrame | None = None
    ) -> "Warehouse":
        """Create a warehouse in the cluster's shared scratch directory for the lifetime of the application."""
        return cls(spark, create_scratch_dir(spark, "warehouse"), initial_readings)

    def path(self, *parts: str) -> str:
        """Return a path under the warehouse root."""
        return folders.join(self.root, *parts)

    def table(
        self, name: str, schema: Schema, keys: Sequence[str] = (), **options
    ) -> StoredTable:
        """Return the stored table with the given name."""
        return StoredTable(
            self.spark, self.path("tables", name), schema, keys, **options
        )

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a full-refresh table and return its new contents."""
        table = self.table(name, dict(df.dtypes))
        table.replace(df)
        return table.read()

    @property
    def feeds_dir(self) -> str:
        """The directory of the CSV feeds."""
        return self.path("feeds")

    @property
    def daily_feeds_dir(self) -> str:
        """The directory of the CSV feeds that are partitioned by day."""
        return self.path("daily_feeds")

    @property
    def readings(self) -> StoredTable:
        """The fact table."""
        return self._of_readings("sensor_data", self.initial_readings)

    @property
    def archive(self) -> StoredTable:
        """Readings moved out of the fact table, stored unchanged."""
        return self._of_readings("archived_readings")

    def _of_readings(
        self, name: str, initial_df: DataFrame | None = None
    ) -> StoredTable:
        return self.table(
            name,
            STORED_READINGS_SCHEMA,
            ["id"],
            daily_by="ts",
            initial=initial_df,
            parquet_options=ID_LOOKUP_WRITE_OPTIONS,
        )

    @property
    def rejected_lines(self) -> StoredTable:
        """The quarantine table for CSV lines that couldn't be loaded."""
        return self.table("rejected_lines", REJECTED_LINES, ["file_id", "line_no"])

    @property
    def file_ledger(self) -> StoredTable:
        """One row per file in the last load, and per file appended or skipped as a duplicate since then."""
        return self.table("file_ledger", FILE_LEDGER, ["file_id"])

    @property
    def dates(self) -> StoredTable:
        """The report's Date dimension. Its version matches the readings version it covers."""
        return self.table("dim_date", DATE_DIM)

    @property
    def machines(self) -> StoredTable:
        """The report's Machine dimension, versioned like the Date dimension."""
        return self.table("dim_machine", MACHINE_DIM)

    def current_readings(self, *extra_columns: str) -> DataFrame:
        """Return a snapshot of the readings, plus any stored ``extra_columns``. Later writes don't affect it."""
        if self.readings.version() is None:
            raise FileNotFoundError(f"No readings have been loaded into {self.root}")
        return self.readings.read().select(*READINGS, *extra_columns)

    def superseded(self) -> list[str]:
        """List the directories of superseded versions of all tables. The library never deletes them itself."""
        table_names = folders.iter_child_names(self.spark, self.path("tables"))
        tables = (
            self.readings if name == "sensor_data" else self.table(name, schema={})
            for name in table_names
        )
        return [folder for table in tables for folder in table.superseded()]
