"""Command-line interface for running jobs and queries against a warehouse directory."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from taktline import folders
from taktline.jobs import (
    analysis,
    append,
    corrections,
    daily_feeds,
    fetch,
    growing_files,
    incremental,
    load,
    refresh,
    reporting,
    retention,
    stored_alerts,
)
from taktline.jobs.warehouse import Warehouse
from taktline.operators import report
from taktline.queries.catalog import QUERIES
from taktline.rules import SPEC_LIMITS, SpecLimits
from taktline.schema import READINGS
from taktline.session import build_session
from taktline.sources import raw_csv
from taktline.sources.file_blocks import lines_of_blocks
from taktline.sources.quoted_breaks import join_quoted_lines
from taktline.sources.tables import (
    FILES_PER_BATCH,
    read_spec_limits,
    read_table,
    create_selection_df,
    stream_table,
)
from taktline.streaming import ingest, machines, metrics
from taktline.streaming.live import StreamingTable


class CommandRunner:
    """Run a single CLI invocation. Each public method implements the subcommand of the same name."""

    def __init__(self, spark: SparkSession, args: argparse.Namespace):
        self.spark, self.args = spark, args

    @property
    def _warehouse(self) -> Warehouse:
        return Warehouse(self.spark, self.args.warehouse)

    def _input(self, name: str) -> DataFrame:
        return read_table(self.spark, self.args.data, name)

    def _lines(self) -> DataFrame:
        if self.args.csv:
            lines = raw_csv.read_lines(self.spark, self.args.csv)
        elif self.args.blocks:
            lines = lines_of_blocks(self._input("sensor_file_blocks"))
        else:
            lines = raw_csv.lines_of_bodies(self._input("sensor_files"))
        return join_quoted_lines(lines) if self.args.quoted_line_breaks else lines

    def _limits(self) -> SpecLimits:
        data_dir = self.args.data
        if data_dir and folders.exists(
            self.spark, folders.join(data_dir, "spec_limits.parquet")
        ):
            return read_spec_limits(self.spark, data_dir)
        return SPEC_LIMITS

    def _analysis(self) -> analysis.Analysis:
        return analysis.Analysis.of(self._warehouse, self._limits())

    def _show(self, *results: DataFrame) -> None:
        for result in results:
            result.show(self.args.rows, truncate=False)

    def _deliver(self, result: DataFrame) -> None:
        if self.args.out:
            result.write.parquet(self.args.out)
        else:
            self._show(result)

    def refresh(self) -> None:
        """Run the load, analysis and dashboard jobs in sequence."""
        result = refresh.full_refresh(self._warehouse, self._lines(), self._limits())
        self._show(
            result.loaded, result.feeds, result.plant_summary.orderBy("machine_id")
        )

    def load(self) -> None:
        """Overwrite the stored readings with data from raw CSV files."""
        lines = self._lines()
        if self.args.strict:
            files = (
                lines
                if self.args.csv or self.args.blocks
                else self._input("sensor_files")
            )
            self._show(
                load.load_strict(self._warehouse, lines, files).orderBy(
                    "passed", "file_id"
                )
            )
        else:
            self._show(load.load(self._warehouse, lines))

    def analyse(self) -> None:
        """Export the seven CSV feeds and store the plant summary."""
        feeds, summary = analysis.run_analysis(self._warehouse, self._analysis())
        self._show(feeds.drop("header"), summary.orderBy("machine_id"))

    def dashboard(self) -> None:
        """Store the dashboard data and the report's Date and Machine dimension tables."""
        reporting.build_star_model(self._warehouse)
        self._show(
            reporting.run_dashboard(self._warehouse)
            .filter("panel = 'cards'")
            .select("series", "value")
        )

    def append(self) -> None:
        """Incrementally load new files from sensor_files, or new lines from large files."""
        args = self.args
        if args.blocks and args.runs > 1:
            blocks = self._input("sensor_file_blocks")
            growing_files.append_block_backlog(
                self._warehouse, blocks, args.runs, args.still_growing
            )
        elif args.blocks or args.csv:
            growing_files.append_new_lines(
                self._warehouse, self._lines(), args.still_growing
            )
        else:
            append.append_backlog(
                self._warehouse, self._input("sensor_files"), args.runs
            )
        self._show(
            self._warehouse.file_ledger.read()
            .groupBy("state")
            .sum("rows_loaded", "rows_rejected")
        )

    def correct(self) -> None:
        """Apply the corrections in sensor_changes to the stored readings."""
        corrections.apply_changes(self._warehouse, self._input("sensor_changes"))

    def update(self) -> None:
        """Incrementally update the stored OEE, stoppages and alerts."""
        incremental.update_all(self._warehouse, self._limits())

    def feeds(self) -> None:
        """Update the stored results and rewrite the daily CSV feeds for days that changed."""
        self._show(
            daily_feeds.update_feeds(self._warehouse, self._limits()).orderBy(
                "feed", "day"
            )
        )

    def fetch(self) -> None:
        """Fetch stored readings by id, by day, or by machine and time range, without a full table scan."""
        args = self.args
        table = self._warehouse.archive if args.archived else self._warehouse.readings
        if args.id:
            readings = fetch.with_ids(table, args.id)
        elif args.day:
            readings = fetch.on_day(table, args.day)
        else:
            readings = fetch.in_span(table, args.machine, args.start, args.end)
        self._deliver(readings.select(*READINGS))

    def sql(self) -> None:
        """Run a SQL query over the readings, the five views, the alert log and the Date and Machine tables."""
        self._deliver(self._analysis().answer(self.args.text))

    def panels(self) -> None:
        """Compute the OEE trend, OEE components and downtime Pareto for the selected machines and days."""
        selection = create_selection_df(
            self.spark, self.args.machine, self.args.from_day, self.args.to_day
        )
        self._deliver(
            report.sliced_panels(selection, self._analysis().daily_figures()).drop(
                "slice_id"
            )
        )

    def query(self) -> None:
        """Run a predefined query over the input tables."""
        self._deliver(QUERIES[self.args.name](self.spark, self.args.data))

    def live(self) -> None:
        """Keep a streaming table up to date as files are added to the input tables."""
        source = "sensor_files" if self.args.name == "readings" else "sensor_data"
        arg_factories = {
            "spec_alerts": self._limits,
            "drift_warnings": lambda: self._input("sensor_profiles"),
        }
        if self.args.update:
            arg_factories["readings"] = lambda: partial(
                incremental.update_all, limits=self._limits()
            )
        extra_args = (
            [arg_factories[self.args.name]()] if self.args.name in arg_factories else []
        )
        stream = stream_table(
            self.spark, self.args.data, source, self.args.files_per_batch
        )
        streaming_table = _LIVE_TABLES[self.args.name](
            self._warehouse, stream, *extra_args
        )
        if self.args.every:
            streaming_table.start(self.args.every).awaitTermination()
        else:
            self._show(streaming_table.catch_up())

    def archive(self) -> None:
        """Archive readings older than the retention period and keep their summaries."""
        retention.archive_old_days(self._warehouse, self.args.keep_days)

    def history(self) -> None:
        """Report every machine-day, archived or retained, without scanning the archive."""
        self._deliver(retention.read_full_history(self._warehouse))

    def compact(self) -> None:
        """Compact appended files and corrections into one full version of the readings."""
        self._warehouse.readings.compact()

    def superseded(self) -> None:
        """List the directories of old table versions, which can be deleted once they have no active readers."""
        for folder in self._warehouse.superseded() + stored_alerts.retired_tables(
            self._warehouse
        ):
            print(folder)


_LIVE_TABLES: dict[str, Callable[..., StreamingTable]] = {
    "readings": ingest.live_readings,
    "spec_alerts": ingest.live_spec_alerts,
    "oee_daily": metrics.live_oee_daily,
    "cycle_time": metrics.live_cycle_time,
    "control_limits": metrics.live_control_limits,
    "drift_warnings": metrics.live_drift_warnings,
    "status_board": machines.live_status_board,
    "stoppages": machines.live_stoppages,
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="taktline", description="Production-line analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the ready-made queries.")

    def add_command(
        name: str, warehouse: bool = True, data: bool = False
    ) -> argparse.ArgumentParser:
        help_text = getattr(CommandRunner, name).__doc__
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        if warehouse:
            subparser.add_argument(
                "--warehouse", required=True, help="folder for stored tables and feeds"
            )
        subparser.add_argument("--data", required=data, help="folder of input tables")
        subparser.add_argument(
            "--master", help="Spark master, if not given to spark-submit"
        )
        subparser.add_argument(
            "--rows", type=int, default=40, help="rows of a result to print"
        )
        return subparser

    load_parsers = [add_command("refresh"), add_command("load"), add_command("append")]
    for subparser in load_parsers:
        source_group = subparser.add_mutually_exclusive_group()
        source_group.add_argument(
            "--csv", help="raw CSV file or folder to load instead of sensor_files"
        )
        source_group.add_argument(
            "--blocks",
            action="store_true",
            help="load sensor_file_blocks instead of sensor_files",
        )
        subparser.add_argument(
            "--quoted-line-breaks",
            action="store_true",
            help="let quoted fields span lines",
        )
    load_parsers[1].add_argument(
        "--strict", action="store_true", help="refuse a whole file for one bad line"
    )
    load_parsers[2].add_argument(
        "--runs", type=int, default=1, help="split the backlog of --data into runs"
    )
    load_parsers[2].add_argument(
        "--still-growing",
        action="store_true",
        help="leave each file's last line for later",
    )
    for name in ("analyse", "dashboard", "update", "feeds", "compact", "superseded"):
        add_command(name)
    add_command("correct", data=True)

    sql_parser = add_command("sql")
    query_parser = add_command("query", warehouse=False, data=True)
    sql_parser.add_argument("text", help="the SQL query")
    query_parser.add_argument(
        "name", choices=QUERIES, metavar="name", help="see the list command"
    )
    panels_parser = add_command("panels")
    panels_parser.add_argument(
        "--machine",
        action="append",
        default=[],
        help="a machine to include; by default all",
    )
    for flag in ("--from-day", "--to-day"):
        panels_parser.add_argument(
            flag, type=date.fromisoformat, help="inclusive, as YYYY-MM-DD"
        )
    add_command("archive").add_argument(
        "--keep-days",
        type=int,
        default=retention.RETENTION_DAYS,
        help="calendar days to keep",
    )
    fetch_parser = add_command("fetch")
    filter_group = fetch_parser.add_mutually_exclusive_group(required=True)
    filter_group.add_argument(
        "--id", type=int, action="append", help="a reading's id; may be repeated"
    )
    filter_group.add_argument("--day", type=date.fromisoformat, help="as YYYY-MM-DD")
    filter_group.add_argument("--machine", help="a machine, with --start and --end")
    for flag in ("--start", "--end"):
        fetch_parser.add_argument(
            flag, type=datetime.fromisoformat, help='inclusive, as "YYYY-MM-DD HH:MM"'
        )
    fetch_parser.add_argument(
        "--archived", action="store_true", help="look in the archive instead"
    )
    for subparser in (
        sql_parser,
        query_parser,
        panels_parser,
        fetch_parser,
        add_command("history"),
    ):
        subparser.add_argument(
            "--out", help="new folder for the result as Parquet, instead of printing it"
        )

    live_parser = add_command("live", data=True)
    live_parser.add_argument("name", choices=_LIVE_TABLES)
    live_parser.add_argument(
        "--every", help='keep running with a batch this often, such as "1 minute"'
    )
    live_parser.add_argument(
        "--update",
        action="store_true",
        help="with readings: update stored results after each batch",
    )
    live_parser.add_argument(
        "--files-per-batch",
        type=int,
        default=FILES_PER_BATCH,
        help="most files to take at once",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the requested command."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, query in QUERIES.items():
            print(f"{name:31}{query.__doc__}")
        return
    if args.command in ("refresh", "load", "append") and not (args.csv or args.data):
        parser.error("give --csv or --data")
    if (
        args.command == "append"
        and (args.quoted_line_breaks or args.still_growing)
        and not (args.csv or args.blocks)
    ):
        parser.error("--quoted-line-breaks and --still-growing need --csv or --blocks")
    if (
        args.command == "append"
        and args.quoted_line_breaks
        and (args.still_growing or args.runs > 1)
    ):
        parser.error("--quoted-line-breaks needs complete files in one run")
    if (
        args.command == "fetch"
        and args.machine is not None
        and not (args.start and args.end)
    ):
        parser.error("--machine needs --start and --end")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("taktline").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(args.master)
    getattr(CommandRunner(spark, args), args.command)()
