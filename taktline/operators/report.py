"""Plant-wide metrics for reports and the dashboard.

Functions that take ``daily`` expect the output of :func:`taktline.operators.oee.daily_figures`. Averages are
unweighted means of its rounded ratios and ignore nulls, so a day spent fully down doesn't lower them.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_size,
    coalesce,
    col,
    concat,
    count,
    explode,
    explode_outer,
    format_number,
    greatest,
    inline,
    lead,
    least,
    lit,
    pmod,
    rint,
    sequence,
    struct,
    transform,
    try_divide,
    when,
)

from taktline.functions.columns import named
from taktline.functions.numeric import (
    BASIS_POINTS,
    to_basis_points,
    mean_per_mille,
    mean_ratio,
    null_to_zero,
    format_decimal,
)
from taktline.operators import downtime, oee, spc
from taktline.operators.dimensions import first_machine
from taktline.plans.lookup import LookupTable
from taktline.plans.scratch import checkpoint_result, run_concurrently
from taktline.plans.slices import useful_pieces
from taktline.schema import OEE_FACTORS, OEE_RATIOS


def plant_summary(daily: DataFrame, downtime_summary: DataFrame) -> DataFrame:
    """Join each machine's average OEE and factors with its downtime summary."""
    return oee.compute_oee_by_machine(daily).join(
        downtime_summary, "machine_id", "left"
    )


def _kpi_aggregates() -> dict[str, Column]:
    return {
        "plant_oee": mean_ratio("oee"),
        "plant_availability": mean_ratio("availability"),
        "downtime_min": null_to_zero(F.sum("down_min")),
        "total_units": null_to_zero(F.sum("total_units")),
    }


def compute_plant_kpis(daily: DataFrame) -> DataFrame:
    """Return a single row with the plant's mean OEE, mean availability, downtime minutes and total units."""
    return daily.agg(*named(_kpi_aggregates()))


def build_kpi_cards(daily: DataFrame) -> DataFrame:
    """Return the :func:`compute_plant_kpis` metrics with card labels such as ``85.0%``, ``11 h`` and ``349,009``."""
    kpis = _kpi_aggregates()

    def format_percent(ratio: str) -> Column:
        return concat(format_decimal(mean_per_mille(ratio) / 10, 1), lit("%"))

    return daily.agg(
        *named(kpis),
        format_percent("oee").alias("oee_card"),
        format_percent("availability").alias("availability_card"),
        concat(format_decimal(rint(kpis["downtime_min"] / 60), 0), lit(" h")).alias(
            "downtime_card"
        ),
        format_number(kpis["total_units"], 0).alias("units_card"),
    )


def _count_open_alerts(alerts: DataFrame) -> Column:
    return alerts.agg(count("*")).scalar()


def report_measures(daily: DataFrame, alerts: DataFrame) -> DataFrame:
    """Compute the report's seven measures for the whole plant. Alerts are never closed, so all count as open."""
    return daily.agg(
        *(mean_ratio(ratio).alias(f"avg_{ratio}") for ratio in ("oee", *OEE_FACTORS)),
        null_to_zero(F.sum("total_units")).alias("total_units"),
        (null_to_zero(F.sum("down_min")) / 60).alias("downtime_hours"),
    ).withColumn("open_alerts", _count_open_alerts(alerts))


def _scope_join_key(machine: Column) -> Column:
    """Build a null-safe join key for one machine, or for the whole plant if ``machine`` is null."""
    return struct(machine.cast("string").alias("machine_id"))


def _selects_all_machines() -> Column:
    return null_to_zero(array_size("machine_ids")) == 0


def _selected_machine_ids() -> Column:
    return array_distinct(array_compact("machine_ids"))


def _clamped_date_range() -> tuple[Column, Column]:
    """Return a selection's start and end dates, clamped to the ``first_day`` and ``last_day`` with readings."""
    return greatest("from_day", "first_day"), least("to_day", "last_day")


def sliced_measures(
    selections: DataFrame, daily: DataFrame, alerts: DataFrame
) -> DataFrame:
    """Return the :func:`report_measures` metrics and reading count for each selection of machines and dates.

    Filters follow the relationships in the report's data model: date filters don't apply to downtime, and alerts are
    never filtered. Daily prefix sums are computed per machine and for the plant. Each selection looks them up at the
    two ends of its date range, so its cost is independent of the length of the history.
    """
    aggs = {
        "total_units": null_to_zero(F.sum("total_units")),
        "readings": F.sum("readings"),
        **{
            f"{ratio}_sum": null_to_zero(F.sum(to_basis_points(ratio)))
            for ratio in OEE_RATIOS
        },
        **{f"{ratio}_days": count(ratio) for ratio in OEE_RATIOS},
    }
    window = Window.partitionBy("scope").orderBy("day")
    prefix_sums = LookupTable(
        daily.withColumn(
            "scope",
            explode(
                array(_scope_join_key(col("machine_id")), _scope_join_key(lit(None)))
            ),
        )
        .groupBy("scope", "day")
        .agg(F.sum("down_min").alias("down_min"), *named(aggs))
        .withColumns({name: F.sum(name).over(window) for name in ("down_min", *aggs)})
        # Forward-fill the totals over days without readings.
        .withColumn("until", coalesce(lead("day").over(window) - 1, "day")).select(
            "scope", explode(sequence("day", "until")).alias("day"), "down_min", *aggs
        ),
        "scope",
        "day",
    )
    bounds = prefix_sums.rows.groupBy("scope").agg(
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.max("down_min").alias("all_down_min"),
    )
    scopes = when(_selects_all_machines(), array(_scope_join_key(lit(None)))).otherwise(
        transform(_selected_machine_ids(), _scope_join_key)
    )
    selected = LookupTable(bounds, "scope").join(
        selections.withColumn("scope", explode_outer(scopes)), "left"
    )

    start, end = _clamped_date_range()
    signed_days = [(1, end), (-1, start - 1)]
    endpoints = (
        struct(lit(sign).alias("sign"), when(start <= end, day).alias("day"))
        for sign, day in signed_days
    )

    def sum_over_range(col_name: str) -> Column:
        return null_to_zero(F.sum(col("sign") * col(col_name)))

    return (
        prefix_sums.join(
            selected.select(
                "slice_id", "scope", "all_down_min", inline(array(*endpoints))
            ),
            "left",
        )
        .groupBy("slice_id")
        .agg(
            *(
                (
                    try_divide(
                        sum_over_range(f"{ratio}_sum"), sum_over_range(f"{ratio}_days")
                    )
                    / BASIS_POINTS
                ).alias(f"avg_{ratio}")
                for ratio in ("oee", *OEE_FACTORS)
            ),
            sum_over_range("total_units").alias("total_units"),
            sum_over_range("readings").alias("readings"),
            (
                null_to_zero(F.sum(when(col("sign") == 1, col("all_down_min")))) / 60
            ).alias("downtime_hours"),
        )
        .withColumn("open_alerts", _count_open_alerts(alerts))
    )


def sliced_panels(selections: DataFrame, daily: DataFrame) -> DataFrame:
    """Build the OEE ``trend``, OEE ``components`` and downtime ``pareto`` panels per selection, one row per point.

    Date filters don't apply to the Pareto, because the Date dimension has no relationship to downtime. All-machine
    selections with the same date range are deduplicated, keeping the smallest ``slice_id``.
    """
    daily_lookup = LookupTable(
        daily.select("machine_id", "day", "down_min", *OEE_RATIOS), "machine_id", "day"
    )
    machines = daily_lookup.rows.groupBy("machine_id").agg(
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.sum("down_min").alias("total_downtime_min"),
    )
    selected = checkpoint_result(_join_selected_machines(selections, machines))
    start, end = _clamped_date_range()
    selected_daily = daily_lookup.join(
        selected.withColumn("day", explode(when(start <= end, sequence(start, end))))
    )
    panels = {
        "trend": oee.oee_trend(selected_daily, within=["slice_id"]),
        "components": oee.oee_components(selected_daily, within=["slice_id"]),
        "pareto": downtime.downtime_pareto(
            selected.filter(col("total_downtime_min") > 0), within=["slice_id"]
        ),
    }
    panel_dfs = (
        df.select("slice_id", lit(name).alias("panel"), *df.columns[1:])
        for name, df in panels.items()
    )
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), panel_dfs)


def _join_selected_machines(selections: DataFrame, machines: DataFrame) -> DataFrame:
    """Return one row per selection and selected machine.

    All-machine selections are deduplicated by date range, then paired with every machine using a salted join.
    """
    explicit = selections.select(
        "slice_id",
        "from_day",
        "to_day",
        explode(_selected_machine_ids()).alias("machine_id"),
    )
    by_date_range = selections.filter(_selects_all_machines()).groupBy(
        "from_day", "to_day"
    )
    plant_selections = by_date_range.agg(F.min("slice_id").alias("slice_id"))
    num_salts = useful_pieces(selections.sparkSession)
    salted = plant_selections.withColumn(
        "lane", explode(sequence(lit(0), lit(num_salts - 1)))
    )
    all_pairs = salted.join(
        machines.withColumn("lane", pmod(F.hash("machine_id"), num_salts)), "lane"
    ).drop("lane")
    return LookupTable(machines, "machine_id").join(explicit).unionByName(all_pairs)


def _to_panel_rows(
    panel_name: str, df: DataFrame, series_cols: Sequence[str]
) -> DataFrame:
    id_types = {"machine_id": "string", "ts": "timestamp_ntz", "position": "bigint"}
    typed = df.select(
        *(
            (col(c) if c in df.columns else lit(None)).cast(dtype).alias(c)
            for c, dtype in id_types.items()
        ),
        *(col(column).cast("double") for column in series_cols),
    )
    unpivoted = typed.unpivot(list(id_types), list(series_cols), "series", "value")
    return unpivoted.select(
        lit(panel_name).alias("panel"), "series", *id_types, "value"
    )


def build_dashboard_data(
    readings: DataFrame, daily_metrics: DataFrame | None = None
) -> DataFrame:
    """Build the data for the dashboard's five panels, with one row per panel, series and point.

    ``daily_metrics`` is computed from the readings if not provided.
    """

    def build_plant_panels() -> list[DataFrame]:
        daily = (
            checkpoint_result(oee.daily_figures(readings))
            if daily_metrics is None
            else daily_metrics
        )
        downtime_days = daily.filter(col("down_min") > 0)
        totals = downtime_days.groupBy("machine_id").agg(
            F.sum("down_min").alias("total_downtime_min")
        )
        return [
            _to_panel_rows("cards", compute_plant_kpis(daily), list(_kpi_aggregates())),
            _to_panel_rows(
                "trend",
                oee.oee_trend(daily).withColumnRenamed("day", "ts"),
                ["oee_pct", "target_pct"],
            ),
            _to_panel_rows(
                "components",
                oee.oee_components(daily),
                [f"{factor}_pct" for factor in OEE_FACTORS],
            ),
            _to_panel_rows(
                "pareto",
                downtime.downtime_pareto(totals),
                ["total_downtime_min", "cumulative_pct"],
            ),
        ]

    def build_spc_panel() -> DataFrame:
        machine_ids = [row.machine_id for row in first_machine(readings).collect()]
        chart = spc.sample_chart_series(
            readings.filter(col("machine_id").isin(machine_ids))
        )
        return _to_panel_rows(
            "spc", chart, ["temperature", "center_line", "ucl", "lcl", "out_of_control"]
        )

    plant_panels, spc_panel = run_concurrently(
        readings.sparkSession, build_plant_panels, build_spc_panel
    )
    return reduce(DataFrame.unionByName, [*plant_panels, spc_panel])
