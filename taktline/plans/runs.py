"""Collapse consecutive rows with the same state into runs (gaps and islands), for series of any length."""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lag, lead, lit, when

from taktline.plans.packed import sort_packed
from taktline.plans.slices import SLICE_COL, DeferredSlices, Slices


def collapse_runs(
    df: DataFrame,
    keys: Sequence[str],
    state_col: str,
    sums: Mapping[str, Column],
    states: Column | bool = True,
    having: Column | bool = True,
    end_col: str = "ts",
    slices: Slices | DeferredSlices | None = None,
) -> DataFrame:
    """Return one row per maximal run of equal, non-null ``state_col`` in each series, ordered by ``ts``, then ``id``.

    The output has the ``keys``, ``state_col``, ``first_id`` and ``start_time`` from the run's first row, the maximum
    ``end_col`` as ``end_time``, the ``sums`` over its rows, and ``is_first`` and ``is_last`` flags for its position in
    the series. Runs are filtered by ``states``, a predicate on the state, and ``having``, a predicate on the sums.

    Runs are computed per slice. Only the first and last run of a slice can cross a slice boundary, so only those are
    shuffled to a single task per series to be merged.
    """
    slices = slices or Slices.of(df, [*keys, "ts", "id"])
    run_filter = lit(states) & lit(having)
    runs = _collapse_runs_within_slices(
        slices.dealt(df, keys), keys, state_col, lit(states), sums, end_col
    )
    if slices.divides:
        runs = _merge_runs_across_slices(
            runs.filter(run_filter | col("is_first") | col("is_last")),
            keys,
            state_col,
            list(sums),
        )
    return runs.filter(run_filter).select(
        *keys,
        state_col,
        "first_id",
        "start_time",
        "end_time",
        *sums,
        "is_first",
        "is_last",
    )


def thin_to_run_boundaries(
    df: DataFrame, keys: Sequence[str], state_col: str, num_rows: int
) -> DataFrame:
    """Reduce a table of ``num_rows`` rows to the first and last row of each run within each Arrow batch.

    ``weight`` counts the row itself plus the dropped rows directly before it, which belong to the same run.
    :func:`collapse_runs` finds the same runs in the output as in the input, and the weights sum to the run lengths.
    """

    def keep_boundary_rows(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            encoded_cols = [
                batch[name].dictionary_encode("encode").indices
                for name in (*keys, state_col)
            ]
            # Null timestamps sort first, and a run's start time is its first non-null one, so keep that row too.
            changes = np.diff([*encoded_cols, batch["ts"].is_null()]).any(axis=0)
            indices = np.flatnonzero(np.r_[True, changes] | np.r_[changes, True])
            yield batch.take(indices).append_column(
                "weight", pa.array(np.diff(indices, prepend=-1), pa.int64())
            )

    output_schema = df.withColumn("weight", lit(1).cast("bigint")).schema
    return sort_packed(df, [*keys, "ts", "id"], num_rows).mapInArrow(
        keep_boundary_rows, output_schema
    )


def _collapse_runs_within_slices(
    df: DataFrame,
    keys: Sequence[str],
    state_col: str,
    states: Column,
    sums: Mapping[str, Column],
    end_col: str,
) -> DataFrame:
    window = Window.partitionBy(SLICE_COL, *keys).orderBy("ts", "id")
    boundary_flags = {
        "_starts": ~col(state_col).eqNullSafe(lag(state_col).over(window)),
        "_ends": lead(state_col).over(window).isNull(),
    }
    run_number = count_if("_starts").over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        df.withColumns(boundary_flags)
        # A run in an excluded state is only needed to separate adjacent runs, so its first row is enough.
        .filter(states | col("_starts") | col("_ends"))
        .withColumn("_piece", run_number)
        .groupBy(SLICE_COL, *keys, "_piece", state_col)
        .agg(
            F.min(when(col("_starts"), col("id"))).alias("first_id"),
            F.min("ts").alias("start_time"),
            F.max(end_col).alias("end_time"),
            *(F.sum(value).alias(name) for name, value in sums.items()),
            (col("_piece") == 1).alias("is_first"),
            F.max("_ends").alias("is_last"),
        )
    )


def _merge_runs_across_slices(
    partial_runs: DataFrame,
    keys: Sequence[str],
    state_col: str,
    sum_cols: Sequence[str],
) -> DataFrame:
    """Merge runs that span slice boundaries. Interior runs pass through in a separate window partition per slice."""
    is_interior = ~(col("is_first") | col("is_last"))
    window = Window.partitionBy(*keys, "_inside").orderBy(SLICE_COL, "_piece")
    continues_run = col("is_first") & col(state_col).eqNullSafe(
        lag(state_col).over(window)
    )
    return (
        partial_runs.withColumn("_inside", when(is_interior, col(SLICE_COL)))
        .withColumns(
            {
                "_starts": ~continues_run,
                "_ends": col("is_last") & lead(state_col).over(window).isNull(),
            }
        )
        .withColumn("_run", count_if("_starts").over(window))
        .groupBy(*keys, "_inside", "_run", state_col)
        .agg(
            F.min(when(col("_starts"), col("first_id"))).alias("first_id"),
            F.min("start_time").alias("start_time"),
            F.max("end_time").alias("end_time"),
            *(F.sum(name).alias(name) for name in sum_cols),
            (col("_inside").isNull() & (col("_run") == 1)).alias("is_first"),
            F.max("_ends").alias("is_last"),
        )
    )
