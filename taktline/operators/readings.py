"""Row-level transformations of readings: schema enforcement, id assignment, filtering and flagging."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    hour,
    lit,
    raise_error,
)

from taktline.functions.numeric import indicator, nan_to_null
from taktline.functions.readings import breaches_any_spec, is_running, sensor_values
from taktline.plans.running import running_count, with_running_aggregates
from taktline.plans.slices import Slices
from taktline.rules import SHIFT_END_HOUR, SHIFT_START_HOUR, SPEC_LIMITS, SpecLimits
from taktline.schema import (
    READINGS,
    READING_FIELDS,
    REQUIRED_FIELDS,
    SENSORS,
    csv_heading,
)


def conform_to_schema(df: DataFrame) -> DataFrame:
    """Conform a DataFrame from any source to the readings schema, matching columns by name.

    The timestamp column may be named ``ts`` or ``timestamp``, and ``id`` is kept if present. Missing optional
    columns and NaN values become null. Unknown columns or missing required columns raise ``ValueError``
    immediately; a null in a required column fails the job that writes the rows.
    """
    df = df.withColumnRenamed(csv_heading("ts"), "ts")
    unknown_cols = [name for name in df.columns if name not in READINGS]
    missing_cols = [name for name in REQUIRED_FIELDS if name not in df.columns]
    if unknown_cols or missing_cols:
        raise ValueError(
            f"Rows don't fit the readings schema: unknown columns {unknown_cols}, absent {missing_cols}"
        )
    source_types = dict(df.dtypes)

    def conform_column(name: str) -> Column:
        value = col(name) if name in source_types else lit(None)
        value = (
            nan_to_null(value)
            if source_types.get(name) in ("float", "double")
            else value
        ).cast(READINGS[name])
        if name in REQUIRED_FIELDS:
            return coalesce(value, raise_error(f"A reading has no {name}")).alias(name)
        return (nan_to_null(value) if READINGS[name] == "double" else value).alias(name)

    return df.select(
        *map(conform_column, READINGS if "id" in source_types else READING_FIELDS)
    )


def load_profile(readings: DataFrame) -> DataFrame:
    """Return a single row with the row count and distinct machine count."""
    return readings.agg(
        count("*").alias("n_rows"), count_distinct("machine_id").alias("n_machines")
    )


def assign_sequential_ids(readings: DataFrame) -> DataFrame:
    """Add ``new_id``, a global 1-based row number ordered by machine, timestamp and id."""
    return with_running_aggregates(
        readings, [], ["machine_id", "ts", "id"], {"new_id": running_count()}
    )


def filter_by_status(readings: DataFrame, status: str) -> DataFrame:
    """Return the readings whose status exactly matches ``status``."""
    return readings.filter(col("status") == status)


def select_running_values(
    readings: DataFrame, sensors: Sequence[str] = SENSORS
) -> DataFrame:
    """Select the id, machine, timestamp and given sensors from RUNNING readings, replacing NaN with null."""
    return readings.filter(is_running()).select(
        "id", "machine_id", "ts", *sensor_values(sensors)
    )


def plan_running_slices(readings: DataFrame) -> Slices:
    """Plan slices for operators that process each machine's RUNNING readings in time order."""
    return Slices.of(readings.filter(is_running()), ["machine_id", "ts", "id"])


def derive_shift_flag(
    readings: DataFrame,
    start_hour: int = SHIFT_START_HOUR,
    end_hour: int = SHIFT_END_HOUR,
) -> DataFrame:
    """Derive ``planned`` from the shift hours and flag mismatches with the stored value in ``differs``."""
    planned = indicator((hour("ts") >= start_hour) & (hour("ts") < end_hour))
    differs = indicator(~col("planned").eqNullSafe(planned))
    return readings.select(
        "id", "machine_id", "ts", planned.alias("planned"), differs.alias("differs")
    )


def out_of_spec_flag(
    readings: DataFrame, limits: SpecLimits = SPEC_LIMITS
) -> DataFrame:
    """Add ``out_of_spec``: 1 where the machine was running with any sensor outside its spec limits."""
    return readings.withColumn(
        "out_of_spec", indicator(is_running() & breaches_any_spec(limits))
    )
