"""Ingest new lines from large CSV files exactly once, even while the files are still being written.

Each file, on disk or in blocks, is identified by name and is append-only. Its ledger entry holds a watermark: the last
line processed. A run marks the entries of files with new lines as pending, writes those lines, and finally advances
the watermarks. Rows from an interrupted run are found among the readings written since the entry became pending, so
other jobs may write before the run is resumed.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    format_string,
    greatest,
    lit,
    pmod,
    raise_error,
    sha2,
    struct,
    when,
    xxhash64,
)

from taktline.functions.numeric import null_to_zero
from taktline.jobs.ledger import LOADED, PENDING, count_lines, largest_id, unsettled
from taktline.jobs.load import numbered
from taktline.jobs.warehouse import Warehouse
from taktline.plans.lookup import LookupTable
from taktline.plans.scratch import Scratch, run_concurrently
from taktline.sources import raw_csv
from taktline.sources.file_blocks import lines_of_blocks

# New file ids are name hashes at or below -_NAME_HASH_RANGE, so they can't collide with ids from loads or uploads.
_NAME_HASH_RANGE = 2**62


def append_block_backlog(
    warehouse: Warehouse, blocks: DataFrame, num_runs: int, still_growing: bool = False
) -> None:
    """Append files in ``block_id`` order over several runs, so that an interruption loses at most one run's work."""
    if num_runs > 1:
        for max_block_id in blocks.approxQuantile(
            "block_id", [run / num_runs for run in range(1, num_runs)], 0.01
        ):
            cumulative_blocks = blocks.filter(col("block_id") <= int(max_block_id))
            append_new_lines(
                warehouse, lines_of_blocks(cumulative_blocks), still_growing=True
            )
    append_new_lines(warehouse, lines_of_blocks(blocks), still_growing)


def append_new_lines(
    warehouse: Warehouse, lines: DataFrame, still_growing: bool = False
) -> None:
    """Append or quarantine the ``lines`` not already processed by a load or an earlier run.

    With ``still_growing``, each file's last line may be partially written and is deferred to a later run; multiline
    records are not supported in this mode. Ids continue from the largest non-streaming id, ordered by file and line.
    """
    ledger = warehouse.file_ledger
    tracked_files = ledger.read().filter(col("file_id") < 0)
    if still_growing:
        lines = (
            _max_line_per_file(lines, "file_name")
            .join(lines)
            .filter("line_no < last_line")
            .drop("last_line")
        )
    new_lines = _filter_new_lines(_load_line_watermarks(tracked_files), lines)
    with Scratch(warehouse.spark) as scratch:
        parsed, metrics = scratch.stage_measured(
            raw_csv.parse(new_lines), rows=count("*")
        )
        if not metrics["rows"]:
            return
        last_id = _get_max_id(warehouse)
        pending_entries = LookupTable(
            _build_pending_entries(warehouse, parsed, tracked_files, last_id), "file_id"
        )
        ledger.upsert(pending_entries.rows)
        since_version = pending_entries.rows.agg(F.min("lines_version")).first()[0]

        file_ids = LookupTable(
            pending_entries.rows.select("file_name", "file_id"), "file_name"
        )
        parsed = file_ids.join(parsed.withColumnRenamed("file_id", "file_order"))
        _append_parsed_lines(warehouse, parsed, since_version, last_id)
        ledger.upsert(
            _build_committed_entries(
                warehouse,
                pending_entries,
                raw_csv.rejected(parsed),
                since_version,
                last_id,
            )
        )


def _load_line_watermarks(tracked_files: DataFrame) -> LookupTable:
    """Return each file's ``last_line``. Fail if a file has readings but no watermark, as they would be duplicated."""
    error_message = format_string(
        "The ledger doesn't say where %s ended; load the files again.", "file_name"
    )
    last_line = coalesce(
        "last_line", when(col("rows_loaded") > 0, raise_error(error_message))
    )
    return LookupTable(
        tracked_files.select("file_name", last_line.alias("last_line")), "file_name"
    )


def _max_line_per_file(lines: DataFrame, file_col: str) -> LookupTable:
    return LookupTable(
        lines.groupBy(file_col).agg(F.max("line_no").alias("last_line")), file_col
    )


def _filter_new_lines(watermarks: LookupTable, lines: DataFrame) -> DataFrame:
    if watermarks.is_empty():
        return lines
    return (
        watermarks.join(lines, "left")
        .filter(col("line_no") > null_to_zero("last_line"))
        .drop("last_line")
    )


def _get_max_id(warehouse: Warehouse) -> int:
    watermark_aggs = F.max(greatest("readings_version", "lines_version")), F.max(
        "last_id"
    )
    return largest_id(
        warehouse, *warehouse.file_ledger.read().agg(*watermark_aggs).first()
    ).first()[0]


def _build_pending_entries(
    warehouse: Warehouse, parsed: DataFrame, tracked_files: DataFrame, last_id: int
) -> DataFrame:
    """Build a pending ledger entry for each file with new lines. Entries already pending keep their version."""
    version = warehouse.readings.version()
    pending_version = when(col("state") == PENDING, col("lines_version"))
    updates = {
        "file_id": coalesce(
            "file_id",
            -_NAME_HASH_RANGE - pmod(xxhash64("file_name"), lit(_NAME_HASH_RANGE)),
        ),
        "digest": sha2("file_name", 256),
        "state": lit(PENDING),
        "lines_version": coalesce(
            pending_version, lit(-1 if version is None else version)
        ),
        "last_id": lit(last_id),
    }
    return (
        parsed.select("file_name")
        .distinct()
        .join(tracked_files, "file_name", "left")
        .withColumns(updates)
    )


def _append_parsed_lines(
    warehouse: Warehouse, parsed: DataFrame, since_version: int, last_id: int
) -> None:
    """Append lines to the readings or quarantine table, skipping those at or below that table's per-file watermark."""

    def append_accepted() -> None:
        watermarks = _max_line_per_file(
            unsettled(warehouse, since_version).filter(col("file_id") < 0), "file_id"
        )
        accepted = _filter_new_lines(watermarks, raw_csv.accepted(parsed, "file_order"))
        warehouse.readings.append(numbered(accepted, last_id, "file_order"))

    def append_rejected() -> None:
        watermarks = _max_line_per_file(
            warehouse.rejected_lines.read().filter(col("file_id") < 0), "file_name"
        )
        warehouse.rejected_lines.append(
            _filter_new_lines(watermarks, raw_csv.rejected(parsed))
        )

    run_concurrently(warehouse.spark, append_accepted, append_rejected)


def _build_committed_entries(
    warehouse: Warehouse,
    pending_entries: LookupTable,
    rejected: DataFrame,
    since_version: int,
    last_id: int,
) -> DataFrame:
    """Return the pending entries marked as loaded, with totals and watermarks updated for the new lines."""
    new_readings = pending_entries.join(unsettled(warehouse, since_version)).filter(
        col("line_no") > null_to_zero("last_line")
    )
    new_counts = count_lines(new_readings, rejected).select(
        "file_id", struct("*").alias("added")
    )
    totals = {
        name: null_to_zero(name) + col("added")[name]
        for name in ("rows_loaded", "rows_rejected", "units")
    }
    updates = {
        "first_id": coalesce("first_id", "added.first_id"),
        "last_line": col("added.last_line"),
        "state": lit(LOADED),
        "lines_version": lit(warehouse.readings.version()),
        "last_id": largest_id(warehouse, since_version, last_id).scalar(),
    }
    return pending_entries.rows.join(new_counts, "file_id").withColumns(
        totals | updates
    )
