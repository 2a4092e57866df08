"""Running totals, row numbers and trailing windows over series of any length."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    col,
    collect_list,
    count,
    desc,
    greatest,
    inline,
    lag,
    least,
    lit,
    product,
    row_number,
    struct,
    var_pop,
    when,
)

from taktline.plans.slices import SLICE_COL, Slices, join_carry_over

Aggregate = Callable[[Column], Column]


@dataclass(frozen=True)
class Running:
    """A running aggregate that can be computed per slice and then merged.

    ``summarise`` builds the partial aggregate of one slice, applying its argument to each aggregate expression.
    ``merge`` combines two partial aggregates. ``merge_many`` is the aggregate function that combines any number
    of them, if one exists.
    """

    summarise: Callable[[Aggregate], Column]
    merge: Callable[[Column, Column], Column]
    merge_many: Aggregate | None = None
    from_end: bool = False

    def backward(self) -> "Running":
        """Return the same aggregate over the current and all following rows."""
        return replace(self, from_end=True)


def running_sum(value: Column) -> Running:
    """Return the cumulative sum of ``value``, which must not be null."""
    return Running(lambda over: over(F.sum(value)), lambda a, b: a + b, F.sum)


def running_count() -> Running:
    """Return the 1-based row number within the series."""
    return running_sum(lit(1))


def running_product(value: Column) -> Running:
    """Return the cumulative product of ``value``, which must not be null."""
    return Running(lambda over: over(product(value)), lambda a, b: a * b, product)


def running_min(value: Column) -> Running:
    """Return the cumulative minimum of ``value``, ignoring nulls."""
    return Running(lambda over: over(F.min(value)), lambda a, b: least(a, b), F.min)


def running_max(value: Column) -> Running:
    """Return the cumulative maximum of ``value``, ignoring nulls."""
    return Running(lambda over: over(F.max(value)), lambda a, b: greatest(a, b), F.max)


def running_moments(value: Column) -> Running:
    """Return the cumulative ``n``, ``mean``, ``variance``, ``low`` and ``high`` of ``value`` as a struct."""
    agg_funcs = {
        "n": count,
        "mean": avg,
        "variance": var_pop,
        "low": F.min,
        "high": F.max,
    }
    return Running(
        lambda over: struct(
            *(over(func(value)).alias(name) for name, func in agg_funcs.items())
        ),
        merge_moments,
    )


def merge_moments(a: Column, b: Column) -> Column:
    """Merge the moments of two sets of values, avoiding the catastrophic cancellation of the sum-of-squares formula."""
    n = a["n"] + b["n"]
    weight, delta = b["n"] / n, b["mean"] - a["mean"]
    merged = struct(
        n.alias("n"),
        (a["mean"] + weight * delta).alias("mean"),
        (
            (1 - weight) * (a["variance"] + weight * delta * delta)
            + weight * b["variance"]
        ).alias("variance"),
        least(a["low"], b["low"]).alias("low"),
        greatest(a["high"], b["high"]).alias("high"),
    )
    return when(a["n"] == 0, b).when(b["n"] == 0, a).otherwise(merged)


def _cumulative_window(
    keys: Sequence[str], order_by: Sequence[str], agg: Running, frame_end: int
) -> WindowSpec:
    direction = desc if agg.from_end else asc
    window = Window.partitionBy(*keys).orderBy(*map(direction, order_by))
    return window.rowsBetween(Window.unboundedPreceding, frame_end)


def _aggregate_within_slice(
    agg: Running, keys: Sequence[str], order_by: Sequence[str]
) -> Column:
    window = _cumulative_window([SLICE_COL, *keys], order_by, agg, Window.currentRow)
    return agg.summarise(lambda expr: expr.over(window))


def prefix_scan_slices(
    partials: DataFrame,
    window: WindowSpec,
    names: Sequence[str],
    merge: Callable[[Column, Column], Column],
    num_boundaries: int,
) -> DataFrame:
    """Replace each slice's partial aggregates with those of all preceding slices, merged in order, or null if none.

    This is an exclusive prefix scan. Each step merges a partial aggregate with the one 1, 2, 4, ... slices back,
    so no slice has to collect all of its predecessors.
    """
    partials = partials.withColumns({name: lag(name).over(window) for name in names})
    for level in range(max(num_boundaries - 1, 0).bit_length()):
        partials = partials.withColumn(
            "_back", lag(struct(*names), 2**level).over(window)
        )
        lagged = {name: col("_back")[name] for name in names}
        partials = partials.withColumns(
            {
                n: when(prev.isNull(), col(n)).otherwise(merge(prev, col(n)))
                for n, prev in lagged.items()
            }
        )
    return partials.drop("_back")


def _aggregate_preceding_slices(
    partials: DataFrame,
    name: str,
    agg: Running,
    keys: Sequence[str],
    num_boundaries: int,
) -> DataFrame:
    if agg.merge_many:
        return partials.withColumn(
            name,
            agg.merge_many(col(name)).over(
                _cumulative_window(keys, [SLICE_COL], agg, -1)
            ),
        )
    window = Window.partitionBy(*keys).orderBy(
        desc(SLICE_COL) if agg.from_end else SLICE_COL
    )
    return prefix_scan_slices(partials, window, [name], agg.merge, num_boundaries)


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: Mapping[str, Running],
    slices: Slices | None = None,
) -> DataFrame:
    """Add running aggregates within each series identified by ``keys``, ordered by ``order_by``.

    The result equals that of a window partitioned by ``keys``, but the rows are shuffled by slice, and each
    slice carries over the aggregate of the preceding slices. ``df`` is read several times: pass a scan or a
    materialized result, or ``slices`` derived from a cheaper table with a similar distribution over the same ordering.
    """
    slices = slices or Slices.of(df, [*keys, *order_by])
    within_slice = slices.label(df).withColumns(
        {
            name: _aggregate_within_slice(agg, keys, order_by)
            for name, agg in aggregates.items()
        }
    )
    if not slices.cuts:
        return within_slice.drop(SLICE_COL)

    partials = (
        slices.near_cuts(df, keys)
        .groupBy(SLICE_COL, *keys)
        .agg(
            *(
                agg.summarise(lambda expr: expr).alias(name)
                for name, agg in aggregates.items()
            )
        )
    )
    for name, agg in aggregates.items():
        partials = _aggregate_preceding_slices(
            partials, name, agg, keys, len(slices.cuts)
        )
    carry_over = (
        partials.select(
            SLICE_COL,
            *keys,
            struct(*aggregates).alias("_before"),
            count("*").over(Window.partitionBy(*keys)).alias("_slices"),
        )
        .filter(col("_slices") > 1)
        .drop("_slices")
    )
    merged = {}
    for name, agg in aggregates.items():
        prefix = col("_before")[name]
        merged[name] = when(prefix.isNull(), col(name)).otherwise(
            agg.merge(prefix, col(name))
        )
    return (
        join_carry_over(within_slice, carry_over, keys)
        .withColumns(merged)
        .drop(SLICE_COL, "_before")
    )


def with_trailing_window(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    lookback: int,
    build_columns: Callable[[WindowSpec], Mapping[str, Column]],
    slices: Slices | None = None,
) -> DataFrame:
    """Add window columns that use at most ``lookback`` preceding rows. ``order_by`` must be unique within a series.

    Each slice is padded with the ``lookback`` rows before it, so the result matches a window over the whole series.
    See :func:`with_running_aggregates` for ``slices``.
    """
    slices = slices or Slices.of(df, [*keys, *order_by])
    rows = slices.label(df).withColumn("_lent", lit(False))
    if slices.cuts:
        reverse_row_number = row_number().over(
            Window.partitionBy(SLICE_COL, *keys).orderBy(*map(desc, order_by))
        )
        tail_rows = (
            slices.near_cuts(df, keys)
            .withColumn("_from_end", reverse_row_number)
            .filter(col("_from_end") <= lookback)
        )
        # This window stays small: a series has at most ``lookback`` tail rows per slice, regardless of its length.
        series_window = Window.partitionBy(*keys).orderBy(*order_by)
        overlap_rows = (
            tail_rows.select(
                SLICE_COL,
                (lag(SLICE_COL).over(series_window) != col(SLICE_COL)).alias("_opens"),
                collect_list(struct(*df.columns))
                .over(series_window.rowsBetween(-lookback, -1))
                .alias("_rows"),
            )
            .filter("_opens")
            .select(inline("_rows"), SLICE_COL, lit(True).alias("_lent"))
        )
        rows = rows.unionByName(overlap_rows)
    slice_window = Window.partitionBy(SLICE_COL, *keys).orderBy(*order_by)
    return (
        rows.withColumns(dict(build_columns(slice_window)))
        .filter(~col("_lent"))
        .drop(SLICE_COL, "_lent")
    )
