"""Forecast each machine's OEE one day ahead."""

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    lead,
    lit,
    percentile,
    percentile_approx,
)

from taktline.functions.numeric import BASIS_POINTS, to_basis_points, null_to_zero
from taktline.plans.scratch import checkpoint_result

# Candidate pairs of (weight of the latest day's pace, strength of the plant-wide availability prior in days).
_BLEND_PARAM_GRID = list(product((0.5, 0.0, 1.0), (3.0, 1.0, 8.0)))
_MEDIAN_DAYS = 7


def forecast_oee(daily: DataFrame) -> DataFrame:
    """Forecast OEE for the last day of ``daily`` from earlier days, alongside the historical mean and actual value.

    OEE is forecast as two components. Pace (performance times quality) is machine-specific and shifts permanently
    after a new setup, so the latest day gets extra weight. Availability is mostly noise, so the machine's median
    is shrunk towards the plant median. The blend with the lowest backtest error on the earlier days is used.
    """
    pace = (col("performance") * col("quality")).alias("pace")
    daily = checkpoint_result(
        daily.select("machine_id", "day", "oee", "availability", pace)
    )
    target_day = lit(daily.agg(F.max("day")).first()[0]).cast("date")
    training = daily.filter((col("day") < target_day) & col("oee").isNotNull())
    plant_median = lit(
        training.agg(percentile_approx("availability", 0.5)).first()[0]
    ).cast("double")

    window = Window.partitionBy("machine_id").orderBy("day")
    trailing = window.rowsBetween(1 - _MEDIAN_DAYS, 0)
    history = training.select(
        "machine_id",
        "pace",
        count("*").over(window).alias("history_days"),
        (avg(to_basis_points("oee")).over(window) / BASIS_POINTS).alias("baseline_oee"),
        *(
            percentile(metric, 0.5).over(trailing).alias(f"usual_{metric}")
            for metric in ("pace", "availability")
        ),
        lead("oee").over(window).alias("next_oee"),
    )

    def build_forecast(latest_weight: float, prior_days: float) -> Column:
        days = col("history_days")
        availability = (
            days * col("usual_availability") + prior_days * plant_median
        ) / (days + prior_days)
        return availability * (
            latest_weight * col("pace") + (1 - latest_weight) * col("usual_pace")
        )

    candidates = [
        *(build_forecast(*params) for params in _BLEND_PARAM_GRID),
        col("baseline_oee"),
    ]
    errors = history.agg(
        *(F.round(null_to_zero(avg(F.abs(c - col("next_oee")))), 9) for c in candidates)
    ).first()
    actuals = daily.filter(col("day") == target_day).select(
        "machine_id", col("oee").alias("actual_oee")
    )
    return (
        history.filter(col("next_oee").isNull())
        .join(actuals, "machine_id", "left")
        .select(
            "machine_id",
            target_day.alias("day"),
            "history_days",
            "baseline_oee",
            "actual_oee",
            candidates[errors.index(min(errors))].alias("forecast_oee"),
        )
    )
