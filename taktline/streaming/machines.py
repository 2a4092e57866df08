"""Streaming tables of current machine state: the status board and stoppages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, struct, when

from taktline.functions.clock import MINUTE, calendar_day, interval_seconds
from taktline.functions.numeric import indicator, null_to_zero, nan_to_null
from taktline.jobs import incremental
from taktline.jobs.deltas import altered_groups
from taktline.jobs.warehouse import Warehouse
from taktline.plans.scratch import checkpoint_result
from taktline.schema import DOWNTIME_EVENTS, MACHINE_DAY_KEYS, READINGS, Schema
from taktline.streaming.live import StreamingTable

STATUS_BOARD: Schema = {
    "machine_id": "string",
    "last_ts": "timestamp_ntz",
    "status": "string",
    "temperature": "double",
    "day_units": "bigint",
    "silent": "int",
}

# Track the readings behind each board row so that late data can't overwrite newer values.
_BOARD_STATE_SCHEMA: Schema = {
    "latest": "struct<ts: timestamp_ntz, id: bigint, status: string>",
    "measured": "struct<ts: timestamp_ntz, id: bigint, temperature: double>",
}

_TIMELINE_SCHEMA: Schema = {
    name: READINGS[name] for name in ("id", "ts", "machine_id", "status", "planned")
}


def live_status_board(
    warehouse: Warehouse, readings: DataFrame, silent_min: int = 10
) -> StreamingTable:
    """Track each machine's latest status and temperature, its units for that day, and whether it stopped reporting.

    The table itself holds the state: one row per machine, merged with each batch. It is fully overwritten because
    readings from other machines can change a machine's ``silent`` flag.
    """
    table = warehouse.table(
        "live_status_board", {**STATUS_BOARD, **_BOARD_STATE_SCHEMA}, ["machine_id"]
    )
    updates_df = readings.select(
        "machine_id",
        struct("ts", "id", "status").alias("latest"),
        when(
            nan_to_null("temperature").isNotNull(), struct("ts", "id", "temperature")
        ).alias("measured"),
        col("units_produced").alias("day_units"),
    )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        latest_aggs = [F.max(name).alias(name) for name in _BOARD_STATE_SCHEMA]
        state_df = checkpoint_result(
            table.read()
            .select(*batch_df.columns)
            .unionByName(batch_df)
            .groupBy("machine_id", calendar_day("latest.ts"))
            .agg(*latest_aggs, null_to_zero(F.sum("day_units")).alias("day_units"))
            .groupBy("machine_id")
            .agg(*latest_aggs, max_by("day_units", "latest").alias("day_units"))
        )
        max_event_time = state_df.agg(F.max("latest.ts")).scalar()
        output_columns = {
            "last_ts": col("latest.ts"),
            "status": col("latest.status"),
            "temperature": col("measured.temperature"),
            "silent": indicator(
                col("latest.ts") + interval_seconds(silent_min * MINUTE)
                < max_event_time
            ),
        }
        table.replace(state_df.withColumns(output_columns), batch_id)

    return StreamingTable(table, updates_df, merge_batch)


def live_stoppages(warehouse: Warehouse, readings: DataFrame) -> StreamingTable:
    """Track all stoppages, including open ones. A late reading can extend or split a published stoppage.

    Splitting a stoppage requires its underlying readings, so statuses are stored in a table rather than in
    streaming state. Each batch re-reads only the affected machine-days and republishes only those whose status
    intervals changed.
    """
    timeline = warehouse.table("live_timeline", _TIMELINE_SCHEMA, ["id"], daily_by="ts")
    interval_schema = incremental.status_interval_schema("bigint")
    stoppage_schema = incremental.stoppage_schema("bigint")
    status_intervals = warehouse.table(
        "live_stretches", interval_schema, MACHINE_DAY_KEYS, grouped=True
    )
    stoppages = warehouse.table(
        "live_stoppages", stoppage_schema, incremental.STOPPAGE_KEYS, grouped=True
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        timeline.append(batch_df, batch_id)
        incremental.update_status_intervals(status_intervals, timeline, lambda df: df)
        incremental.update_stoppages(stoppages, status_intervals, altered_groups)

    return StreamingTable(
        stoppages,
        readings.select(*_TIMELINE_SCHEMA),
        process_batch,
        shown=("stop_id", *DOWNTIME_EVENTS, "is_open"),
    )
