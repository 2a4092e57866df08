"""Survival analysis: the probability that a machine runs a given number of minutes without a breakdown."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if

from taktline.functions.numeric import indicator
from taktline.functions.readings import is_down, is_running
from taktline.plans.running import running_product, running_sum, with_running_aggregates
from taktline.plans.runs import collapse_runs
from taktline.plans.scratch import checkpoint_result
from taktline.plans.slices import Slices


def uptime_survival(readings: DataFrame) -> DataFrame:
    """Estimate the Kaplan-Meier curve of uptime between stoppages across all machines, in running minutes.

    A machine's ongoing uptime interval is right-censored: it counts as at risk for its observed duration.
    """
    timeline = readings.select(
        "machine_id", "ts", "id", is_down().alias("down"), is_running().alias("running")
    )
    uptime_intervals = collapse_runs(
        timeline,
        ["machine_id"],
        "down",
        {"running_min": indicator(col("running"))},
        states=~col("down"),
        having=col("running_min") > 0,
    )
    duration_counts = checkpoint_result(
        uptime_intervals.groupBy("running_min").agg(
            count("*").alias("spells"), count_if(~col("is_last")).alias("failures")
        )
    )
    slices = Slices.of(duration_counts, ["running_min"])
    at_risk = running_sum(col("spells")).backward()
    risk_table = with_running_aggregates(
        duration_counts, [], ["running_min"], {"at_risk": at_risk}, slices
    )
    survival = running_product(1 - col("failures") / col("at_risk"))
    curve = with_running_aggregates(
        risk_table, [], ["running_min"], {"survival": survival}, slices
    )
    return curve.filter(col("failures") > 0).select(
        "running_min", "at_risk", "failures", "survival"
    )
