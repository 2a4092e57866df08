"""Detect level shifts in a sensor's history by binary segmentation of its hourly medians."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from taktline.functions.clock import HOUR, period_index, period_start
from taktline.operators.readings import select_running_values
from taktline.plans.medians import compute_exact_medians
from taktline.schema import Schema, to_ddl

_SEGMENT_SCHEMA: Schema = {
    "machine_id": "string",
    **dict.fromkeys(("first_hour", "last_hour", "hours"), "bigint"),
    "level": "double",
}


def detect_level_shifts(
    readings: DataFrame,
    sensor: str = "temperature",
    min_hours: int = 6,
    min_gain: float = 60.0,
) -> DataFrame:
    """Segment each machine's series at change points that reduce the sum of squared errors by more than ``min_gain``.

    Each side of a split has at least ``min_hours`` points. Readings are aggregated first, so a task processes one
    point per machine-hour regardless of the number of readings.
    """
    values = select_running_values(readings, [sensor]).withColumn(
        "hour_no", period_index("ts", HOUR)
    )

    def segment_series(table: pa.Table) -> pa.Table:
        table = table.sort_by("hour_no")
        hours = table["hour_no"].to_numpy()
        levels = table[sensor].to_numpy()
        stack, segments = [(0, len(levels))], []
        while stack:
            start, stop = stack.pop()
            size = stop - start
            mean = levels[start:stop].mean()
            left_sizes = np.arange(min_hours, size - min_hours + 1)
            gains = (
                np.cumsum(levels[start:stop] - mean)[left_sizes - 1] ** 2
                * size
                / (left_sizes * (size - left_sizes))
            )
            # Treat gains that differ only by floating-point error as ties, and pick the earliest split.
            best_gain = gains.max(initial=0.0) * (1 - 1e-12)
            if best_gain > min_gain:
                split = start + left_sizes[np.argmax(gains >= best_gain)]
                stack += [(start, split), (split, stop)]
            else:
                segments.append(
                    (table["machine_id"][0], hours[start], hours[stop - 1], size, mean)
                )
        return pa.table(list(zip(*segments)), names=list(_SEGMENT_SCHEMA))

    return (
        compute_exact_medians(values, ["machine_id", "hour_no"], [sensor])
        .groupBy("machine_id")
        .applyInArrow(segment_series, to_ddl(_SEGMENT_SCHEMA))
        .withColumns(
            {
                name: period_start(col(name), HOUR)
                for name in ("first_hour", "last_hour")
            }
        )
    )
