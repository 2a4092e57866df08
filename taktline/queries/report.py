"""Report and dashboard queries: dimensions, measures, KPI cards and panels."""

from pyspark.sql import DataFrame, SparkSession

from taktline.functions.clock import calendar_day
from taktline.jobs import reporting
from taktline.jobs.warehouse import Warehouse
from taktline.operators import dimensions, oee, report
from taktline.queries.alerts import ALERT_LOG_SQL, alerts
from taktline.queries.downtime import (
    DOWNTIME_PARETO_SQL,
    DOWNTIME_SUMMARY_SQL,
    downtime_summary,
)
from taktline.queries.oee import (
    DAILY_FIGURES_SQL,
    OEE_BY_MACHINE_SQL,
    OEE_COMPONENTS_SQL,
    OEE_TREND_SQL,
)
from taktline.queries.spc import SPC_CHART_SERIES_SQL
from taktline.schema import READINGS
from taktline.sources.tables import read_readings, read_table


def _load_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return oee.daily_figures(read_readings(spark, data_dir))


DATE_DIM_SQL = """
SELECT midnight::DATE AS date, strftime(midnight, '%b %d') AS day_label, strftime(midnight, '%a') AS weekday
FROM (SELECT unnest(generate_series(min(ts)::DATE, max(ts)::DATE, INTERVAL 1 DAY)) AS midnight FROM sensor_data)
"""


def date_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension with labels for every date from the first reading to the last."""
    return dimensions.date_dim(read_readings(spark, data_dir))


FIRST_MACHINE_SQL = """
SELECT min(machine_id) AS machine_id FROM sensor_data WHERE status = 'RUNNING' HAVING count(*) > 0
"""


def first_machine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lowest machine ID with running readings, used for the dashboard's control chart."""
    return dimensions.first_machine(read_readings(spark, data_dir))


MACHINE_DIM_SQL = f"""
SELECT DISTINCT machine_id AS machine, (machine_id IN ({FIRST_MACHINE_SQL}))::INT AS is_default FROM sensor_data
"""


def machine_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the machine dimension and flag the default machine."""
    return dimensions.machine_dim(read_readings(spark, data_dir))


STAR_JOIN_SQL = f"""
SELECT r.*, date, day_label, weekday, is_default
FROM sensor_data r JOIN ({DATE_DIM_SQL}) ON date = ts::DATE JOIN ({MACHINE_DIM_SQL}) ON machine = machine_id
"""


def star_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join readings to the date and machine dimensions."""
    model = dimensions.StarModel(
        date_dim(spark, data_dir), machine_dim(spark, data_dir)
    )
    joined_df = model.link(read_readings(spark, data_dir), calendar_day())
    return joined_df.select(*READINGS, "date", "day_label", "weekday", "is_default")


REPORT_STAR_MODEL_SQL = f"""
SELECT machine, date, day_label, weekday, coalesce(readings, 0) AS readings, total_units, oee, total_downtime_min
FROM (SELECT machine, unnest((SELECT list(date) FROM ({DATE_DIM_SQL}))) AS date FROM ({MACHINE_DIM_SQL}))
JOIN ({DATE_DIM_SQL}) USING (date)
LEFT JOIN ({DAILY_FIGURES_SQL}) d ON d.machine_id = machine AND d.day = date
LEFT JOIN ({DOWNTIME_SUMMARY_SQL}) s ON s.machine_id = machine
"""


def report_star_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and validate the report's star schema, and return a row for every machine and date combination."""
    return reporting.build_star_model(
        Warehouse.temporary(spark, read_readings(spark, data_dir))
    )


PLANT_SUMMARY_SQL = f"SELECT * FROM ({OEE_BY_MACHINE_SQL}) LEFT JOIN ({DOWNTIME_SUMMARY_SQL}) USING (machine_id)"


def plant_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each machine's average OEE and factors to its downtime summary."""
    return report.plant_summary(
        _load_daily_metrics(spark, data_dir), downtime_summary(spark, data_dir)
    )


PLANT_KPIS_SQL = f"""
SELECT avg(oee) AS plant_oee, avg(availability) AS plant_availability,
    coalesce(sum(down_min), 0)::BIGINT AS downtime_min, coalesce(sum(total_units), 0)::BIGINT AS total_units
FROM ({DAILY_FIGURES_SQL})
"""


def plant_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute plant-wide mean OEE and availability, total downtime minutes and total units."""
    return report.compute_plant_kpis(_load_daily_metrics(spark, data_dir))


KPI_CARDS_SQL = f"""
SELECT *, printf('%.1f%%', round_even(round(1e3 * plant_oee, 9), 0) / 10) AS oee_card,
    printf('%.1f%%', round_even(round(1e3 * plant_availability, 9), 0) / 10) AS availability_card,
    printf('%.0f h', round_even(downtime_min / 60, 0)) AS downtime_card, format('{{:,}}', total_units) AS units_card
FROM ({PLANT_KPIS_SQL})
"""


def kpi_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four plant KPIs as numbers and as formatted strings for the dashboard cards."""
    return report.build_kpi_cards(_load_daily_metrics(spark, data_dir))


REPORT_MEASURES_SQL = f"""
SELECT avg(oee) AS avg_oee, avg(availability) AS avg_availability, avg(performance) AS avg_performance,
    avg(quality) AS avg_quality, coalesce(sum(total_units), 0)::BIGINT AS total_units,
    coalesce(sum(down_min), 0) / 60 AS downtime_hours, (SELECT count(*) FROM ({ALERT_LOG_SQL})) AS open_alerts
FROM ({DAILY_FIGURES_SQL})
"""


def report_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the seven report measures for the whole plant."""
    return report.report_measures(
        _load_daily_metrics(spark, data_dir), alerts(spark, data_dir)
    )


SLICED_MEASURES_SQL = f"""
SELECT slice_id, avg(oee) FILTER (chosen) AS avg_oee, avg(availability) FILTER (chosen) AS avg_availability,
    avg(performance) FILTER (chosen) AS avg_performance, avg(quality) FILTER (chosen) AS avg_quality,
    coalesce(sum(total_units) FILTER (chosen), 0)::BIGINT AS total_units,
    coalesce(sum(readings) FILTER (chosen), 0)::BIGINT AS readings,
    coalesce(sum(down_min), 0) / 60 AS downtime_hours, (SELECT count(*) FROM ({ALERT_LOG_SQL})) AS open_alerts
FROM (
    SELECT *, coalesce(day >= from_day, true) AND coalesce(day <= to_day, true) AS chosen
    FROM report_slices LEFT JOIN ({DAILY_FIGURES_SQL})
        ON coalesce(len(machine_ids), 0) = 0 OR list_contains(machine_ids, machine_id)
) GROUP BY slice_id
"""


def sliced_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the seven report measures for each selection of machines and dates."""
    selections = read_table(spark, data_dir, "report_slices")
    return report.sliced_measures(
        selections, _load_daily_metrics(spark, data_dir), alerts(spark, data_dir)
    )


SLICED_PANELS_SQL = f"""
WITH answered AS (
    SELECT * FROM report_slices QUALIFY len(machine_ids) > 0
        OR slice_id = min(slice_id) OVER (PARTITION BY coalesce(len(machine_ids), 0) = 0, from_day, to_day)
), days AS (
    SELECT *, coalesce(day >= from_day, true) AND coalesce(day <= to_day, true) AS chosen
    FROM answered JOIN ({DAILY_FIGURES_SQL})
        ON coalesce(len(machine_ids), 0) = 0 OR list_contains(machine_ids, machine_id)
)
SELECT slice_id, 'trend' AS panel, machine_id, day, oee * 100 AS oee_pct, 85e0 AS target_pct FROM days WHERE chosen
UNION ALL BY NAME
SELECT slice_id, 'components' AS panel, machine_id, avg(availability) * 100 AS availability_pct,
    avg(performance) * 100 AS performance_pct, avg(quality) * 100 AS quality_pct
FROM days WHERE chosen GROUP BY ALL
UNION ALL BY NAME
SELECT slice_id, 'pareto' AS panel, machine_id, row_number() OVER ranked AS position, total_downtime_min,
    1e2 * sum(total_downtime_min) OVER ranked / sum(total_downtime_min) OVER (PARTITION BY slice_id) AS cumulative_pct
FROM (SELECT slice_id, machine_id, sum(down_min)::BIGINT AS total_downtime_min FROM days GROUP BY ALL)
WHERE total_downtime_min > 0 WINDOW ranked AS (PARTITION BY slice_id ORDER BY total_downtime_min DESC, machine_id)
"""


def sliced_panels(
    spark: SparkSession, data_dir: str, selections: DataFrame | None = None
) -> DataFrame:
    """Build the OEE trend, OEE components and downtime Pareto panels per selection (`report_slices` by default)."""
    selections = (
        read_table(spark, data_dir, "report_slices")
        if selections is None
        else selections
    )
    return report.sliced_panels(selections, _load_daily_metrics(spark, data_dir))


DASHBOARD_DATA_SQL = f"""
SELECT panel, series, machine_id, ts, position, value::DOUBLE AS value FROM (
    SELECT 'cards' AS panel, * FROM ({PLANT_KPIS_SQL})
    UNPIVOT INCLUDE NULLS (value FOR series IN (plant_oee, plant_availability, downtime_min, total_units))
    UNION ALL BY NAME
    SELECT 'trend' AS panel, day::TIMESTAMP AS ts, * FROM ({OEE_TREND_SQL})
    UNPIVOT INCLUDE NULLS (value FOR series IN (oee_pct, target_pct))
    UNION ALL BY NAME
    SELECT 'components' AS panel, * FROM ({OEE_COMPONENTS_SQL})
    UNPIVOT INCLUDE NULLS (value FOR series IN (availability_pct, performance_pct, quality_pct))
    UNION ALL BY NAME
    SELECT 'pareto' AS panel, * FROM ({DOWNTIME_PARETO_SQL})
    UNPIVOT INCLUDE NULLS (value FOR series IN (total_downtime_min, cumulative_pct))
    UNION ALL BY NAME
    SELECT 'spc' AS panel, * FROM ({SPC_CHART_SERIES_SQL})
    UNPIVOT INCLUDE NULLS (value FOR series IN (temperature, center_line, ucl, lcl, out_of_control))
    WHERE machine_id IN ({FIRST_MACHINE_SQL})
)
"""


def dashboard_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the data for the dashboard's five panels."""
    return reporting.run_dashboard(
        Warehouse.temporary(spark, read_readings(spark, data_dir))
    )
