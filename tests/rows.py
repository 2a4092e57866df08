"""Build small input tables from dictionaries."""

import uuid
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from taktline.schema import INPUT_TABLES, to_ddl

START_TIME = datetime(2024, 1, 1, 6, 0)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}


def at(minutes: float) -> datetime:
    """Return the timestamp ``minutes`` after the start of the early shift on 2024-01-01."""
    return START_TIME + timedelta(minutes=minutes)


def make_reading(
    machine_id: str, minutes: float, status: str = "RUNNING", **columns
) -> dict:
    """Build a sensor reading. Unspecified columns default to null."""
    return {"machine_id": machine_id, "ts": at(minutes), "status": status, **columns}


def make_status_readings(
    machine_id: str, statuses: str, start: float = 0
) -> list[dict]:
    """Build one reading per minute from status codes: R (running), D (down) or I (idle). A dot skips a minute."""
    status_by_code = {"R": "RUNNING", "D": "DOWN", "I": "IDLE"}
    return [
        make_reading(machine_id, start + i, status_by_code[code])
        for i, code in enumerate(statuses)
        if code != "."
    ]


def make_temperature_readings(
    machine_id: str, values: Iterable[float | None]
) -> list[dict]:
    """Build one RUNNING reading per temperature, at one-minute intervals."""
    return [
        make_reading(machine_id, minute, temperature=value)
        for minute, value in enumerate(values)
    ]


def make_arrow_table(table_name: str, rows: Sequence[Mapping]) -> pa.Table:
    """Build an Arrow table with an input table's schema. A reading's ``id`` defaults to its 1-based row number."""
    if table_name == "sensor_data":
        rows = [{"id": row_number, **row} for row_number, row in enumerate(rows, 1)]
    schema = pa.schema(
        {
            column: _ARROW_TYPES[data_type]
            for column, data_type in INPUT_TABLES[table_name].items()
        }
    )
    return pa.Table.from_pylist(list(rows), schema)


def make_df(
    spark: SparkSession, rows: Sequence[Mapping], table_name: str = "sensor_data"
) -> DataFrame:
    """Build a DataFrame with an input table's schema."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows),
        StructType.fromDDL(to_ddl(INPUT_TABLES[table_name])),
    )


def write_tables(
    data_dir: Path, tables: Mapping[str, Sequence[Mapping]], parts: int = 1
) -> str:
    """Append rows to each input table as ``parts`` new Parquet files and return the data directory."""
    for table_name, rows in tables.items():
        table = make_arrow_table(table_name, rows)
        path = Path(data_dir) / f"{table_name}.parquet"
        path.mkdir(parents=True, exist_ok=True)
        rows_per_file = -(-len(table) // parts)
        for part in range(parts):
            pq.write_table(
                table.slice(part * rows_per_file, rows_per_file),
                path / f"{uuid.uuid4().hex}.parquet",
            )
    return str(data_dir)


def read_rows(data_dir: str, table_name: str = "sensor_data") -> list[dict]:
    """Read an input table as dictionaries, converting NaN to ``None``."""
    rows = pq.read_table(Path(data_dir) / f"{table_name}.parquet").to_pylist()
    return [
        {column: value if value == value else None for column, value in row.items()}
        for row in rows
    ]
