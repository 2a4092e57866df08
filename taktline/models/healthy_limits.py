"""Compute control limits by iterative sigma clipping: drop out-of-control values and recompute until none remain."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from taktline.functions.columns import named
from taktline.functions.numeric import ROUNDING_TOLERANCE
from taktline.functions.readings import out_of_control
from taktline.operators.readings import select_running_values
from taktline.operators.spc import limit_aggregates
from taktline.plans.lookup import LookupTable
from taktline.plans.scratch import checkpoint_result
from taktline.rules import CONTROL_SIGMAS
from taktline.schema import Schema, to_ddl

_RESULT_SCHEMA: Schema = {
    "machine_id": "string",
    "n_total": "bigint",
    "n_kept": "bigint",
    "rounds": "int",
    "center_line": "double",
    "sigma": "double",
}


def sigma_clipped_limits(
    readings: DataFrame,
    sensor: str = "temperature",
    sigmas: float = CONTROL_SIGMAS,
    max_distinct_per_task: int = 100_000,
) -> DataFrame:
    """Return each machine's final limits, row counts before and after clipping, and the ``rounds`` that dropped rows.

    Sensors report few decimals, so even a high-volume machine has few distinct values and its value counts fit in one
    task. Machines with more than ``max_distinct_per_task`` distinct values are clipped by repeated aggregation instead.
    """
    values = (
        select_running_values(readings, [sensor])
        .select("machine_id", col(sensor).alias("value"))
        .dropna()
    )
    value_counts = checkpoint_result(
        values.groupBy("machine_id", "value").agg(count("*").alias("n"))
    )
    cardinalities = value_counts.groupBy("machine_id").count()
    high_cardinality = LookupTable(
        cardinalities.filter(col("count") > max_distinct_per_task).select("machine_id"),
        "machine_id",
    )
    clipped = _sigma_clip_counts(high_cardinality.join(value_counts, "anti"), sigmas)
    if not high_cardinality.is_empty():
        clipped = clipped.unionByName(
            _sigma_clip_by_aggregation(
                checkpoint_result(high_cardinality.join(values, "semi")), sigmas
            )
        )
    center = col("center_line")
    half_width = sigmas * col("sigma")
    return clipped.withColumns({"ucl": center + half_width, "lcl": center - half_width})


def _sigma_clip_counts(value_counts: DataFrame, sigmas: float) -> DataFrame:
    def clip_group(table: pa.Table) -> pa.Table:
        table = table.sort_by("value")
        values = table["value"].to_numpy()
        counts = table["n"].to_numpy()
        n_total, rounds = counts.sum(), 0
        while True:
            center = (
                np.average(values, weights=counts) if len(values) > 1 else values[0]
            )
            sigma = np.sqrt(np.average((values - center) ** 2, weights=counts))
            lcl = center - sigmas * sigma
            ucl = center + sigmas * sigma
            # Must match ``out_of_control`` so that both clipping paths produce the same limits.
            tolerance = ROUNDING_TOLERANCE * (abs(lcl) + abs(ucl))
            in_control = (values >= lcl - tolerance) & (values <= ucl + tolerance)
            if in_control.all():
                row = (
                    table["machine_id"][0],
                    n_total,
                    counts.sum(),
                    np.int32(rounds),
                    center,
                    sigma,
                )
                return pa.Table.from_pylist([dict(zip(_RESULT_SCHEMA, row))])
            values = values[in_control]
            counts = counts[in_control]
            rounds = rounds + 1

    return value_counts.groupBy("machine_id").applyInArrow(
        clip_group, to_ddl(_RESULT_SCHEMA)
    )


def _sigma_clip_by_aggregation(values: DataFrame, sigmas: float) -> DataFrame:
    agg_exprs = named(
        {
            **limit_aggregates("value", sigmas),
            "low": F.min("value"),
            "high": F.max("value"),
        }
    )
    in_control = {
        name: ~out_of_control(col(name), col("lcl"), col("ucl"))
        for name in ("low", "high", "value")
    }
    is_converged = in_control["low"] & in_control["high"]
    is_inlier = in_control["value"] & col("value").between(col("low"), col("high"))
    state = values.groupBy("machine_id").agg(
        count("*").alias("n_total"), lit(0).alias("rounds"), *agg_exprs
    )
    while True:
        state = checkpoint_result(state)
        unconverged = LookupTable(state.filter(~is_converged), "machine_id")
        if unconverged.is_empty():
            return state.withColumnRenamed("n", "n_kept").select(*_RESULT_SCHEMA)
        updated = (
            unconverged.join(values)
            .filter(is_inlier)
            .groupBy("machine_id", "n_total", (col("rounds") + 1).alias("rounds"))
            .agg(*agg_exprs)
        )
        state = state.filter(is_converged).unionByName(updated)
