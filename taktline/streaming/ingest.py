"""Append-only streams that ingest readings from CSV files and generate spec alerts from readings."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from taktline.jobs.append import append_new_files
from taktline.jobs.warehouse import Warehouse
from taktline.operators.alerts import spec_alerts
from taktline.rules import SPEC_LIMITS, SpecLimits
from taktline.schema import ALERTS, READING_FIELDS
from taktline.streaming.live import StreamingTable


def live_readings(
    warehouse: Warehouse,
    files: DataFrame,
    after_batch: Callable[[Warehouse], None] = lambda warehouse: None,
) -> StreamingTable:
    """Validate a stream of CSV files, append their readings to the fact table and quarantine invalid lines.

    The warehouse's file ledger makes batch retries idempotent, and other jobs can write between runs.
    """

    def ingest_batch(batch_df: DataFrame, _batch_id: int) -> None:
        append_new_files(warehouse, batch_df, streamed=True)
        after_batch(warehouse)

    return StreamingTable(
        warehouse.readings,
        files,
        ingest_batch,
        shown=("file_id", "line_no", *READING_FIELDS),
    )


def live_spec_alerts(
    warehouse: Warehouse, readings: DataFrame, limits: SpecLimits = SPEC_LIMITS
) -> StreamingTable:
    """Emit an alert as soon as an out-of-spec reading arrives, no matter how late it is."""
    table = warehouse.table(
        "live_spec_alerts", {"id": "bigint", **ALERTS}, ["id", "sensor"]
    )
    return StreamingTable(table, spec_alerts(readings, limits), table.append)
