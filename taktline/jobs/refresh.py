"""Full refresh job that runs the load, analysis and dashboard stages."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from taktline.jobs import analysis, load, reporting
from taktline.jobs.warehouse import Warehouse
from taktline.rules import SPEC_LIMITS, SpecLimits


@dataclass(frozen=True)
class RefreshResult:
    """Outputs of a full refresh."""

    loaded: DataFrame
    feeds: DataFrame
    plant_summary: DataFrame
    dashboard: DataFrame


def full_refresh(
    warehouse: Warehouse, lines: DataFrame, limits: SpecLimits = SPEC_LIMITS
) -> RefreshResult:
    """Rebuild all outputs from raw CSV lines.

    Each stage overwrites its entire output, so rerunning after an interruption leaves no partial or duplicate data.
    """
    loaded = load.load(warehouse, lines)
    results = analysis.Analysis.of(warehouse, limits)
    feeds, plant_summary = analysis.run_analysis(warehouse, results)
    dashboard = reporting.run_dashboard(warehouse, results.daily_figures())
    return RefreshResult(loaded, feeds.drop("header"), plant_summary, dashboard)
