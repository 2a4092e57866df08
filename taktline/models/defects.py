"""Estimate how much each sensor's deviation from its nominal level raises the odds of a defective unit."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from taktline.functions.numeric import clamp, nan_to_null
from taktline.functions.readings import has_valid_defect_count, is_running
from taktline.models.logistic import LogisticModel, fit_logistic
from taktline.operators.sensors import pivot_nominal_levels, nominal_z_score
from taktline.plans.lookup import LookupTable
from taktline.plans.scratch import stage_to_parquet
from taktline.schema import SENSORS
from taktline.sources.tables import create_small_df

# Cap absolute z-scores so that a broken probe can't dominate the fit.
_MAX_SIGMAS = 10.0


def fit_defect_model(readings: DataFrame, profiles: DataFrame) -> LogisticModel:
    """Fit a plant-wide logistic regression, treating each unit produced by a running machine as a trial."""
    abs_z_scores = [
        clamp(F.abs(nominal_z_score(s, nan_to_null(s))), 0.0, _MAX_SIGMAS).alias(s)
        for s in SENSORS
    ]
    examples = (
        LookupTable(pivot_nominal_levels(profiles), "machine_id")
        .join(readings.filter(is_running() & has_valid_defect_count()))
        .select(*abs_z_scores, "defective_units", "units_produced")
        .dropna()
    )
    return fit_logistic(
        stage_to_parquet(examples),
        SENSORS,
        col("defective_units"),
        col("units_produced"),
    )


def defect_odds_ratios(readings: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return the baseline defect odds and each sensor's odds ratio per sigma. Empty if no readings are usable."""
    model = fit_defect_model(readings, profiles)
    terms = (
        zip(("intercept", *model.features), model.coefficients) if model.rows else []
    )
    return create_small_df(
        readings.sparkSession,
        {
            "term": "string",
            "odds_ratio": "double",
            "readings": "bigint",
            "units": "bigint",
        },
        [
            (term, math.exp(coefficient), model.rows, model.trials)
            for term, coefficient in terms
        ],
    )
