"""Incrementally maintain the stored OEE, stoppages and alerts as the readings change (see :mod:`deltas`)."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, inline, lit, struct, when

from taktline.functions.numeric import null_to_zero
from taktline.jobs.deltas import (
    Outdated,
    catch_up,
    needs_rebuild,
    revised_days,
    touched_groups,
    within,
)
from taktline.jobs.stored_alerts import update_alerts
from taktline.jobs.warehouse import Warehouse
from taktline.operators import downtime, oee
from taktline.plans.scratch import Scratch, run_concurrently
from taktline.rules import SPEC_LIMITS, SpecLimits
from taktline.schema import (
    DOWNTIME_EVENTS,
    DOWNTIME_SUMMARY,
    MACHINE_DAY_KEYS,
    OEE_DAILY,
    Schema,
)
from taktline.sources.stored import Scope, StoredTable

STOPPAGE_KEYS = (*MACHINE_DAY_KEYS, "at_edge")

# Tiebreaker for readings with the same timestamp: batch rows sort by id, then streamed rows by file and line.
_POSITION_TYPE = "struct<file_id: bigint, position: bigint>"

# Sentinel partition for stoppages at day boundaries, which may span several days.
_EDGE_PARTITION_DAY = date(1970, 1, 1)


def status_interval_schema(id_type: str = _POSITION_TYPE) -> Schema:
    """Return the output schema of :func:`build_status_intervals`."""
    flags = dict.fromkeys(("down", "is_first", "at_edge"), "boolean")
    return {"day": "date", "first_id": id_type, **DOWNTIME_EVENTS, **flags}


def stoppage_schema(id_type: str = _POSITION_TYPE) -> Schema:
    """Return the schema of a table maintained by :func:`update_stoppages` and keyed by ``STOPPAGE_KEYS``."""
    return {
        "stop_id": id_type,
        **DOWNTIME_EVENTS,
        "is_open": "int",
        "day": "date",
        "at_edge": "boolean",
    }


def oee_table(warehouse: Warehouse) -> StoredTable:
    """Return the daily OEE table."""
    return warehouse.table("oee_daily", OEE_DAILY, MACHINE_DAY_KEYS)


def stoppages_table(warehouse: Warehouse) -> StoredTable:
    """Return the stoppages table, partitioned by day."""
    return warehouse.table(
        "stoppages", stoppage_schema(), STOPPAGE_KEYS, grouped=True, daily_by="day"
    )


def downtime_summary_table(warehouse: Warehouse) -> StoredTable:
    """Return the table that stores the output of :func:`downtime.build_retractable_summary`."""
    histogram_type = "array<struct<duration_min: bigint, times: bigint>>"
    return warehouse.table(
        "stoppage_summary",
        {**DOWNTIME_SUMMARY, "lengths": histogram_type},
        ["machine_id"],
    )


def in_reading_order(stored: DataFrame) -> DataFrame:
    """Project stored readings with an ``id`` that breaks timestamp ties regardless of streamed file arrival order."""
    is_streamed = col("streamed")
    sort_key = struct(
        when(is_streamed, col("file_id")),
        when(is_streamed, col("line_no")).otherwise(col("id")),
    )
    return stored.select(
        "machine_id",
        "ts",
        sort_key.cast(_POSITION_TYPE).alias("id"),
        "status",
        "planned",
    )


def build_status_intervals(timeline: DataFrame) -> DataFrame:
    """Return each machine-day's status intervals that are down or at a day boundary (``at_edge``).

    Intervals that aren't down keep only their start, so extending them doesn't change the output. Prefiltering the
    readings with :func:`downtime.filter_stoppage_context` therefore produces the same intervals.
    """
    down_only_cols = {
        name: when(col("down"), col(name)) for name in ("end_time", "duration_min")
    }
    intervals = downtime.compute_daily_downtime_runs(timeline).withColumn(
        "at_edge", col("is_first") | col("is_last")
    )
    return (
        intervals.filter("down OR at_edge")
        .withColumns(down_only_cols)
        .select(*status_interval_schema())
    )


def build_stoppages(
    intervals: DataFrame, boundary_intervals: DataFrame | None = None
) -> DataFrame:
    """Build the intraday stoppages from ``intervals``, plus the day-boundary stoppages merged across midnight.

    Boundary stoppages are built from ``boundary_intervals`` if provided.
    """
    intraday = intervals.filter("NOT at_edge").withColumns(
        {"stop_id": col("first_id"), "is_open": lit(0)}
    )
    merged = downtime.merge_boundary_stoppages(
        (intervals if boundary_intervals is None else boundary_intervals).filter(
            "at_edge"
        )
    )
    merged = merged.withColumns({"day": lit(_EDGE_PARTITION_DAY), "at_edge": lit(True)})
    return intraday.select(*stoppage_schema()).unionByName(merged)


def update_status_intervals(
    intervals: StoredTable, source: StoredTable, to_timeline: Scope = in_reading_order
) -> None:
    """Recompute :func:`build_status_intervals`, sorting only the readings of changed machine-days."""
    with Scratch(source.spark) as scratch:

        def compute_intervals(df: DataFrame) -> DataFrame:
            timeline = to_timeline(df)
            # Prefiltering scans the source a second time, which is only worthwhile to avoid sorting all of it.
            if needs_rebuild(intervals, source):
                timeline = downtime.filter_stoppage_context(timeline)
            return build_status_intervals(scratch.stage(timeline))

        catch_up(intervals, source, compute_intervals)


def update_stoppages(
    stoppages: StoredTable,
    intervals: StoredTable,
    find_stale_keys: Outdated = touched_groups,
) -> None:
    """Replace the stoppages of changed machine-days, using only two boundary rows from each of a machine's other days."""
    processed_version = stoppages.version()
    latest_version = intervals.version()
    if processed_version == latest_version:
        return
    if needs_rebuild(stoppages, intervals):
        stoppages.replace(
            build_stoppages(intervals.read(latest_version)), latest_version
        )
        return
    changed_days, filter_days = within(
        find_stale_keys(intervals, processed_version, MACHINE_DAY_KEYS)
    )
    machines, filter_machines = within(changed_days.select("machine_id").distinct())
    changed_keys = changed_days.withColumn("at_edge", lit(False)).unionByName(
        machines.withColumns({"day": lit(_EDGE_PARTITION_DAY), "at_edge": lit(True)})
    )
    boundary_intervals = intervals.read(
        latest_version, lambda df: filter_machines(df.filter("at_edge"))
    )
    stoppages.replace_groups(
        changed_keys,
        build_stoppages(
            filter_days(intervals.written_since(processed_version)), boundary_intervals
        ),
        latest_version,
    )


def update_downtime_summary(summary: StoredTable, stoppages: StoredTable) -> None:
    """Retract replaced stoppages from their machines' summaries and add the new ones.

    Intraday stoppages of unchanged days aren't read, even when a machine's longest stoppage is retracted.
    """

    def with_weight(events: DataFrame, weight: int) -> DataFrame:
        return events.select(
            "machine_id", "duration_min", lit(weight).cast("bigint").alias("times")
        )

    processed_version = summary.version()
    latest_version = stoppages.version()
    if processed_version == latest_version:
        return
    if needs_rebuild(summary, stoppages):
        summary.replace(
            downtime.build_retractable_summary(
                with_weight(stoppages.read(latest_version), 1)
            ),
            latest_version,
        )
        return
    changed_keys, filter_changed = within(
        stoppages.keys_changed_since(processed_version)
    )
    machines = changed_keys.select("machine_id").distinct()
    existing_counts = (
        summary.read(processed_version)
        .join(machines, "machine_id", "semi")
        .select("machine_id", inline("lengths"))
    )
    changes = with_weight(
        stoppages.read(processed_version, filter_changed), -1
    ).unionByName(with_weight(stoppages.written_since(processed_version), 1))
    summary.replace_groups(
        machines,
        downtime.build_retractable_summary(existing_counts.unionByName(changes)),
        latest_version,
    )


def update_oee(warehouse: Warehouse) -> None:
    """Recompute OEE for changed machine-days and delete those with no remaining readings."""
    catch_up(oee_table(warehouse), warehouse.readings, oee.oee_daily)


def update_downtime(warehouse: Warehouse) -> None:
    """Recompute the stoppages of changed machine-days, then update the affected machines' summaries."""
    intervals = warehouse.table(
        "downtime_stretches", status_interval_schema(), MACHINE_DAY_KEYS, grouped=True
    )
    update_status_intervals(intervals, warehouse.readings)
    update_stoppages(stoppages_table(warehouse), intervals)
    update_downtime_summary(
        downtime_summary_table(warehouse), stoppages_table(warehouse)
    )


def update_all(warehouse: Warehouse, limits: SpecLimits = SPEC_LIMITS) -> None:
    """Incrementally update the stored OEE, stoppages and alerts."""
    run_concurrently(
        warehouse.spark,
        lambda: update_oee(warehouse),
        lambda: update_downtime(warehouse),
        lambda: update_alerts(warehouse, limits),
    )


def oee_with_revision_flag(warehouse: Warehouse, since: int) -> DataFrame:
    """Return the stored daily OEE with a ``revised`` flag.

    The flag is 1 if a reading written after version ``since`` belongs to the machine-day now or did at that version.
    """
    revised = revised_days(warehouse.readings, since).withColumn("revised", lit(1))
    flagged = oee_table(warehouse).read().join(revised, list(MACHINE_DAY_KEYS), "left")
    return flagged.withColumn("revised", null_to_zero("revised"))
