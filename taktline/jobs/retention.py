"""Retention job: archive old days from the fact table and keep daily summaries for historical reporting.

Readings are archived first, then summarised, and finally deleted. Each step is idempotent, so the next run completes
one that was interrupted at any point.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from taktline.functions.numeric import null_to_zero, nan_to_null
from taktline.functions.readings import is_running
from taktline.jobs import incremental
from taktline.jobs.deltas import catch_up, expire_days, touched_groups
from taktline.jobs.warehouse import Warehouse
from taktline.operators import downtime, oee, spc
from taktline.plans.scratch import checkpoint_result, run_concurrently
from taktline.schema import DAILY_MOMENTS, MACHINE_DAY_KEYS, Schema
from taktline.sources.stored import StoredTable
from taktline.sources.tables import create_small_df

RETENTION_DAYS = 3

# Statistical moments of the temperature while running, plus the daily metrics.
_SUMMARY_SCHEMA: Schema = {**DAILY_MOMENTS, "readings": "bigint", "oee": "double"}


class StaleArchiveError(RuntimeError):
    """Late readings or corrections affect archived days and are not yet reflected in their summaries."""


def _archive_runs_table(warehouse: Warehouse) -> StoredTable:
    """Return the checkpoint table, whose version is the latest readings version reflected in the summaries."""
    return warehouse.table("archive_runs", {"keep_days": "int"})


def _summary_tables(warehouse: Warehouse) -> tuple[StoredTable, StoredTable]:
    return (
        warehouse.table("archived_days", _SUMMARY_SCHEMA, MACHINE_DAY_KEYS),
        warehouse.table(
            "archived_stretches",
            incremental.status_interval_schema(),
            MACHINE_DAY_KEYS,
            grouped=True,
        ),
    )


def archive_old_days(warehouse: Warehouse, keep_days: int = RETENTION_DAYS) -> None:
    """Retain ``keep_days`` calendar days of readings, ending at the latest reading, and archive all earlier days.

    A late reading or a correction for an archived day is archived by the next run, which recomputes the summary of its
    machine-day. Stored results and daily feeds that are up to date only need to drop the archived days at their next
    update; those that are behind are rebuilt from the retained days.
    """
    if keep_days < 1:
        raise ValueError("At least one day must be kept")
    readings = warehouse.readings
    archive = warehouse.archive
    runs = _archive_runs_table(warehouse)
    summaries, intervals = _summary_tables(warehouse)
    last_archived = summaries.read().agg(F.max("day")).first()[0]
    days = sorted(row.day for row in readings.read().select("day").distinct().collect())
    old_days = [
        day
        for day in days
        if (days[-1] - day).days >= keep_days
        or (last_archived and day <= last_archived)
    ]
    if not old_days and (
        archive.version() is None or runs.version() == readings.version()
    ):
        return

    def record_progress() -> None:
        runs.replace(
            create_small_df(warehouse.spark, runs.schema, [(keep_days,)]),
            readings.version(),
        )

    is_old = col("day").isin(old_days)
    # Only a correction can move an archived id to another day, or back into the retention window.
    corrected_df = readings.read().filter(col("change_id").isNotNull())
    if not corrected_df.isEmpty():
        changes_df = archive.with_former(corrected_df).filter(
            is_old | col("former").isNotNull()
        )
        archive.upsert(changes_df, delete_if=~is_old)
    expired_df = readings.read().filter(is_old & col("change_id").isNull())
    archive.append(expired_df.join(archive.read().filter(is_old), "id", "anti"))

    run_concurrently(
        warehouse.spark,
        lambda: catch_up(summaries, archive, _summarise_days),
        lambda: incremental.update_status_intervals(intervals, archive),
    )
    record_progress()
    if old_days:
        expire_days(readings, old_days)
        record_progress()


def read_full_history(warehouse: Warehouse) -> DataFrame:
    """Return ``tier``, reading count, OEE and stoppages per machine-day, with each machine's temperature mean and sigma.

    Days up to the last archived day come from the summaries and later days from the fact table; the archive isn't
    read. A stoppage is attributed to the day on which it starts, even if it extends into the retained days.

    To avoid wrong counts, raises :class:`StaleArchiveError` if archived days changed since :func:`archive_old_days`.
    """
    summaries, intervals = _summary_tables(warehouse)
    versions = [table.version() for table in (summaries, intervals)]
    # After an interrupted run, one table may be ahead of the other.
    version = -1 if None in versions else min(versions)
    last_archived = summaries.read(version).agg(F.max("day")).first()[0]
    if last_archived and (stale_days := _find_changed_days(warehouse, last_archived)):
        raise StaleArchiveError(
            f"Archive again first: readings of {', '.join(map(str, stale_days))} have changed"
        )
    retained_df = warehouse.readings.read().filter(
        col("day") > last_archived if last_archived else lit(True)
    )

    daily_df = summaries.read(version).withColumn("tier", lit("ARCHIVED"))
    daily_df = checkpoint_result(
        daily_df.unionByName(
            _summarise_days(retained_df).withColumn("tier", lit("KEPT"))
        )
    )
    context_df = downtime.filter_stoppage_context(
        incremental.in_reading_order(retained_df)
    )
    intervals_df = intervals.read(version).unionByName(
        incremental.build_status_intervals(context_df)
    )
    stoppages_df = downtime.aggregate_stoppages_by_start_day(
        incremental.build_stoppages(checkpoint_result(intervals_df))
    )
    return (
        daily_df.join(stoppages_df, list(MACHINE_DAY_KEYS), "left")
        .join(spc.compute_pooled_limits(daily_df), "machine_id", "left")
        .select(
            *MACHINE_DAY_KEYS,
            "tier",
            "readings",
            "oee",
            null_to_zero("stoppages").alias("stoppages"),
            null_to_zero("downtime_min").alias("downtime_min"),
            "center_line",
            "sigma",
        )
    )


def _find_changed_days(warehouse: Warehouse, max_day: date) -> list[date]:
    """Return the days up to and including ``max_day`` whose readings have changed since the last run."""
    readings = warehouse.readings
    last_version = _archive_runs_table(warehouse).version()
    needs_full_scan = last_version is None or readings.replaced_since(last_version)
    days_df = (
        readings.read().select("day").distinct()
        if needs_full_scan
        else touched_groups(readings, last_version, ["day"])
    )
    return sorted(row.day for row in days_df.filter(col("day") <= max_day).collect())


def _summarise_days(readings: DataFrame) -> DataFrame:
    moments = spc.moment_aggregates(when(is_running(), nan_to_null("temperature")))
    return oee.daily_figures(readings, *moments).select(*_SUMMARY_SCHEMA)
