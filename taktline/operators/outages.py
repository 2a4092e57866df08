"""Outage detection and root cause analysis for overlapping stoppages on a production line."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    asc,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    get,
    inline,
    least,
    lit,
    row_number,
    sort_array,
    struct,
    when,
)

from taktline.functions.clock import MINUTE, to_microseconds, interval_seconds
from taktline.functions.numeric import null_to_zero
from taktline.plans.lookup import LookupTable
from taktline.plans.running import running_max, running_sum, with_running_aggregates
from taktline.plans.scratch import checkpoint_result
from taktline.plans.slices import Slices


def _join_production_line(
    stoppages: DataFrame, machines: DataFrame, how: str
) -> DataFrame:
    machine_lines = machines.filter(col("line_id").isNotNull()).select(
        "machine_id", "line_id"
    )
    return LookupTable(machine_lines, "machine_id").join(
        checkpoint_result(stoppages), how
    )


def find_line_outages(stoppages: DataFrame, machines: DataFrame) -> DataFrame:
    """Merge each line's directly or transitively overlapping stoppages into outages. Endpoints are inclusive.

    Uses a sweep line over the start and end timestamps, keeping a running count of open stoppages.
    An outage begins at each timestamp where the preceding count is zero.
    """
    line_stoppages = _join_production_line(stoppages, machines, "inner")
    endpoints = [
        struct(col(time_col).alias("ts"), lit(delta).alias("step"))
        for time_col, delta in (("start_time", 1), ("end_time", -1))
    ]
    events = checkpoint_result(
        line_stoppages.select(
            "line_id", "machine_id", "start_time", inline(array(*endpoints))
        )
        .groupBy("line_id", "ts")
        .agg(
            F.sum("step").alias("step"),
            count_if(col("start_time") < col("ts")).alias("older_ending"),
            count_distinct("machine_id").alias("changing"),
        )
    )
    slices = Slices.of(events, ["line_id", "ts"])
    open_counts = with_running_aggregates(
        events, ["line_id"], ["ts"], {"open": running_sum(col("step"))}, slices
    )
    open_before = col("open") - col("step")
    outage_start = running_max(when(open_before == 0, col("ts")))
    # A machine's stoppages never overlap, so each stoppage spanning this timestamp adds one distinct machine.
    machines_down = col("changing") + open_before - col("older_ending")
    outage_lookup = LookupTable(
        with_running_aggregates(
            open_counts, ["line_id"], ["ts"], {"began": outage_start}, slices
        ).select(
            "line_id",
            col("ts").alias("start_time"),
            "began",
            machines_down.alias("machines_down"),
        ),
        "line_id",
        "start_time",
    )
    return (
        outage_lookup.join(line_stoppages)
        .groupBy("line_id", col("began").alias("start_time"))
        .agg(
            F.max("end_time").alias("end_time"),
            count("*").alias("stoppages"),
            count_distinct("machine_id").alias("machines_hit"),
            F.sum("duration_min").alias("down_min"),
            F.max("machines_down").alias("peak_machines"),
        )
    )


def trace_stoppage_root_causes(
    stoppages: DataFrame, machines: DataFrame, max_lag_min: int = 5
) -> DataFrame:
    """Trace each stoppage through its chain of parents to the root stoppage on the same line.

    A stoppage's parent is the latest stoppage of another machine on the line that started at most
    ``max_lag_min`` minutes earlier and was still active.
    """
    line_stoppages = _join_production_line(stoppages, machines, "left")
    candidates = _find_candidate_causes(
        line_stoppages.filter(col("line_id").isNotNull()), max_lag_min * MINUTE
    )
    eligible = F.filter(
        "suspects", lambda candidate: candidate["machine_id"] != col("machine_id")
    )
    parent_links = checkpoint_result(
        LookupTable(candidates, "line_id", "start_time")
        .join(line_stoppages, "left")
        .select(
            "stop_id",
            "machine_id",
            "start_time",
            "duration_min",
            get(eligible, 0)["stop_id"].alias("parent_id"),
        )
    )
    with_roots = parent_links.join(
        _resolve_roots(parent_links), "stop_id", "left"
    ).withColumns(
        {"root_id": coalesce("root_id", "stop_id"), "depth": null_to_zero("depth")}
    )
    chain_totals = with_roots.groupBy("root_id").agg(
        F.sum("duration_min").alias("chain_down_min")
    )
    return (
        LookupTable(chain_totals, "root_id")
        .join(with_roots)
        .select(
            "stop_id",
            "machine_id",
            "start_time",
            "parent_id",
            "root_id",
            "depth",
            "chain_down_min",
        )
    )


def _top_two_per_key(
    df: DataFrame, keys: list[str], order_by: list[Column]
) -> DataFrame:
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(col("rank") <= 2)


def _time_bucket(micros: Column) -> Column:
    return call_function("div", micros, col("size"))


def _find_candidate_causes(stoppages: DataFrame, max_lag_sec: int) -> DataFrame:
    """Return the top two candidate causes per line and stoppage start time, most recent first.

    Two are enough because at most one active stoppage can belong to the affected machine itself. The interval in
    which a stoppage can be a cause is split into aligned buckets of 1, 2, 4, ... microseconds (dyadic intervals), and
    each bucket keeps its top two candidates. A timestamp falls in one bucket of each size, so it joins to at most a
    few dozen candidates regardless of the number of stoppages.
    """
    until = least("end_time", col("start_time") + interval_seconds(max_lag_sec))
    size = explode(
        lit([2**level for level in range((max_lag_sec * 10**6).bit_length())]).cast(
            "array<bigint>"
        )
    )
    intervals = stoppages.filter(col("end_time") > col("start_time")).select(
        "line_id",
        "stop_id",
        "machine_id",
        col("start_time").alias("since"),
        until.alias("until"),
        size.alias("size"),
    )
    # Buckets ``first`` to ``last`` lie fully within the interval. Only the bucket at either end can be left unpaired;
    # the rest are covered by larger buckets.
    first = _time_bucket(to_microseconds("since")) + 1
    last = _time_bucket(to_microseconds("until") + 1) - 1
    boundary_buckets = array_compact(
        array(when(first % 2 == 1, first), when(last % 2 == 0, last))
    )
    bucketed = intervals.filter(first <= last).withColumn(
        "block", explode(boundary_buckets)
    )
    candidates = _top_two_per_key(
        bucketed, ["line_id", "size", "block"], [desc("since"), asc("stop_id")]
    )
    start_times = (
        stoppages.select("line_id", "start_time").distinct().withColumn("size", size)
    )
    start_times = start_times.withColumn(
        "block", _time_bucket(to_microseconds("start_time"))
    )
    active_candidates = start_times.join(candidates, ["line_id", "size", "block"])
    return (
        _top_two_per_key(
            active_candidates,
            ["line_id", "start_time"],
            [desc("since"), asc("stop_id")],
        )
        .groupBy("line_id", "start_time")
        .agg(
            sort_array(collect_list(struct("rank", "stop_id", "machine_id"))).alias(
                "suspects"
            )
        )
    )


def _resolve_roots(parent_links: DataFrame) -> DataFrame:
    """Resolve ``root_id`` and ``depth`` for each stoppage with a parent.

    Uses pointer jumping: each iteration doubles the number of links followed.
    """
    paths = parent_links.filter(col("parent_id").isNotNull()).select(
        "stop_id", col("parent_id").alias("root_id"), lit(1).alias("depth")
    )
    next_hop_renames = {
        "stop_id": "via",
        "root_id": "next_root_id",
        "depth": "next_depth",
    }
    while True:
        next_hops = LookupTable(paths.withColumnsRenamed(next_hop_renames), "via")
        paths = next_hops.rows.toDF(*next_hop_renames)
        extended_paths = next_hops.join(
            paths.withColumnRenamed("root_id", "via"), "left"
        )
        if extended_paths.filter(col("next_root_id").isNotNull()).isEmpty():
            return paths
        paths = extended_paths.select(
            "stop_id",
            coalesce("next_root_id", "via").alias("root_id"),
            (col("depth") + null_to_zero("next_depth")).alias("depth"),
        )
