"""Multivariate outlier detection: sensor values that are jointly unusual for a machine, even if each looks normal."""

from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    greatest,
    least,
    lit,
    try_divide,
)

from taktline.functions.numeric import varies
from taktline.operators.readings import select_running_values
from taktline.plans.lookup import LookupTable
from taktline.schema import SENSORS

# For five sensors, this squared distance has the same tail probability as three sigma has for one.
T2_LIMIT = 18.2

# A correlation matrix with a smaller determinant is treated as singular: the sensors are linearly dependent.
_SINGULARITY_TOLERANCE = 1e-9

_SENSOR_INDEXES = range(len(SENSORS))
_SENSOR_INDEX_PAIRS = list(combinations_with_replacement(_SENSOR_INDEXES, 2))


def _matrix_col_name(i: int, j: int) -> str:
    return f"_cell_{i}_{j}"


def _ldl_decompose(covariances: DataFrame) -> DataFrame:
    """Replace each row's covariance matrix with its LDL factors, reusing the same columns.

    Entry ``(i, i)`` becomes the residual variance of sensor ``i`` given the earlier sensors, and entry ``(i, j)``
    the loading of sensor ``j`` on that residual.
    """
    for k in _SENSOR_INDEXES[:-1]:
        loadings = {
            j: try_divide(_matrix_col_name(k, j), _matrix_col_name(k, k))
            for j in _SENSOR_INDEXES
            if j > k
        }
        schur_complement = {
            _matrix_col_name(i, j): col(_matrix_col_name(i, j))
            - col(_matrix_col_name(k, i)) * loadings[j]
            for i, j in _SENSOR_INDEX_PAIRS
            if i > k
        }
        covariances = covariances.withColumns(
            {
                **schur_complement,
                **{_matrix_col_name(k, j): loading for j, loading in loadings.items()},
            }
        )
    return covariances


def fit_multivariate_baseline(values: DataFrame, min_readings: int) -> DataFrame:
    """Compute sensor means and covariance LDL factors for each machine with enough readings and no constant sensor."""
    covariances = (
        values.groupBy("machine_id")
        .agg(
            ((count("*") >= min_readings) & least(*map(varies, SENSORS))).alias(
                "usable"
            ),
            *(avg(sensor).alias(f"{sensor}_mean") for sensor in SENSORS),
            *(
                covar_pop(SENSORS[i], SENSORS[j]).alias(_matrix_col_name(i, j))
                for i, j in _SENSOR_INDEX_PAIRS
            ),
        )
        .filter("usable")
        .withColumns(
            {f"_variance_{i}": col(_matrix_col_name(i, i)) for i in _SENSOR_INDEXES}
        )
    )
    determinant: Column = lit(1.0)
    for i in _SENSOR_INDEXES:
        determinant *= try_divide(
            greatest(_matrix_col_name(i, i), lit(0.0)), f"_variance_{i}"
        )
    return _ldl_decompose(covariances).select(
        "machine_id",
        determinant.alias("determinant"),
        *(f"{sensor}_mean" for sensor in SENSORS),
        *(_matrix_col_name(i, j) for i, j in _SENSOR_INDEX_PAIRS),
    )


def detect_multivariate_outliers(
    readings: DataFrame, limit: float = T2_LIMIT, min_readings: int = 50
) -> DataFrame:
    """Return RUNNING readings whose squared Mahalanobis distance ``t2`` from their machine's mean exceeds ``limit``."""
    values = select_running_values(readings).dropna()
    with_baseline = LookupTable(
        fit_multivariate_baseline(values, min_readings), "machine_id"
    ).join(values)
    residuals: list[Column] = []
    for j, sensor in enumerate(SENSORS):
        expected = sum(
            (
                col(_matrix_col_name(i, j)) * residual
                for i, residual in enumerate(residuals)
            ),
            col(f"{sensor}_mean"),
        )
        residuals.append(col(sensor) - expected)
    t2 = sum(
        try_divide(F.pow(residual, 2), _matrix_col_name(i, i))
        for i, residual in enumerate(residuals)
    )
    return (
        with_baseline.filter(col("determinant") >= _SINGULARITY_TOLERANCE)
        .select("id", "machine_id", "ts", t2.alias("t2"))
        .filter(col("t2") > limit)
    )
