"""Row-level predicates and reshaping expressions for sensor readings."""

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, isnan, lit, struct

from taktline.functions.columns import any_of, named
from taktline.functions.numeric import ROUNDING_TOLERANCE, nan_to_null
from taktline.rules import SpecLimits
from taktline.schema import DOWN, RUNNING, SENSORS


def is_running() -> Column:
    """Check whether the status is exactly ``RUNNING``."""
    return col("status") == RUNNING


def is_down() -> Column:
    """Check whether the status is exactly ``DOWN``."""
    return col("status") == DOWN


def is_planned() -> Column:
    """Check whether the minute is flagged as planned production time."""
    return col("planned") == 1


def has_valid_defect_count() -> Column:
    """Check that units were produced and the defect count is between zero and the number produced."""
    return (col("units_produced") > 0) & col("defective_units").between(
        0, col("units_produced")
    )


def is_outside_range(value: Column, low: Column, high: Column) -> Column:
    """Check whether a value is strictly outside ``[low, high]``."""
    return (value < low) | (value > high)


def out_of_control(value: Column, lcl: Column, ucl: Column) -> Column:
    """Check whether a value is outside the control limits, with a rounding tolerance so values on a limit are inside."""
    tolerance = ROUNDING_TOLERANCE * (F.abs(lcl) + F.abs(ucl))
    return is_outside_range(value, lcl - tolerance, ucl + tolerance)


def spec_bounds(sensor: str, limits: SpecLimits) -> tuple[Column, Column]:
    """Return a sensor's lower and upper spec limits as columns, with null for a missing limit."""
    low, high = limits.get(sensor, (None, None))
    return nan_to_null(lit(low).cast("double")), nan_to_null(lit(high).cast("double"))


def breaches_spec(sensor: str, limits: SpecLimits) -> Column:
    """Check whether the sensor has a non-NaN value outside its spec limits."""
    return is_outside_range(col(sensor), *spec_bounds(sensor, limits)) & ~isnan(sensor)


def breaches_any_spec(limits: SpecLimits) -> Column:
    """Check whether any sensor has a non-NaN value outside its spec limits."""
    out_of_range = {
        sensor: is_outside_range(col(sensor), *spec_bounds(sensor, limits))
        for sensor in SENSORS
        if sensor in limits
    }
    # The first predicate is implied by the second, but only the first can be pushed down to the Parquet scan.
    return any_of(out_of_range.values()) & any_of(
        condition & ~isnan(sensor) for sensor, condition in out_of_range.items()
    )


def sensor_values(sensors: Iterable[str] = SENSORS) -> list[Column]:
    """Return the sensor columns with NaN replaced by null, preserving their names."""
    return [nan_to_null(sensor).alias(sensor) for sensor in sensors]


def per_sensor_structs(
    build_fields: Callable[[str], Mapping[str, Column]],
    sensors: Iterable[str] = SENSORS,
) -> Column:
    """Build an array with one struct per sensor, holding its name and ``build_fields(sensor)``.

    Use ``F.inline`` to unpivot the array into rows. The fields may be aggregates: aggregating before
    unpivoting is five times cheaper than the reverse.
    """
    return array(
        *(
            struct(lit(name).alias("sensor"), *named(build_fields(name)))
            for name in sensors
        )
    )
