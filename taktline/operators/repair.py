"""Repair the data quality issues found by the audits, where the correct value is unambiguous.

Metrics use readings exactly as received. Apply these repairs first to keep reporting errors from distorting
the results.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    regexp_replace,
    trim,
    upper,
    when,
)

from taktline.functions.numeric import nan_to_null
from taktline.operators.oee import daily_figures
from taktline.plans.lookup import LookupTable
from taktline.plans.slices import repartition_by_keys
from taktline.rules import BROKEN_PROBE_SENTINEL
from taktline.schema import READINGS, READING_FIELDS, SENSORS, STATUSES


def _normalize_machine_id(col_name: str) -> Column:
    """Trim and uppercase a machine id, and replace Unicode dashes with ASCII hyphens."""
    return regexp_replace(upper(trim(col_name)), r"\p{Pd}", "-")


def find_machine_aliases(readings: DataFrame, machines: DataFrame) -> DataFrame:
    """Find each misspelled id (``alias``) that matches exactly one configured ``machine_id`` after normalization."""
    canonical_ids = (
        machines.groupBy(_normalize_machine_id("machine_id").alias("spelling"))
        .agg(F.min("machine_id").alias("machine_id"), count("*").alias("namesakes"))
        .filter(col("namesakes") == 1)
    )
    return (
        readings.groupBy(col("machine_id").alias("alias"))
        .agg(count("*").alias("readings"))
        .join(canonical_ids, _normalize_machine_id("alias") == col("spelling"))
        .filter(col("alias") != col("machine_id"))
        .select("alias", "machine_id", "readings")
    )


def repair_readings(readings: DataFrame, machines: DataFrame) -> DataFrame:
    """Normalize machine ids and statuses, replace broken-probe sentinels and NaN with null, and deduplicate.

    Deduplication runs after the other repairs and keeps the reading with the smallest id.
    """
    aliases = find_machine_aliases(readings, machines).selectExpr(
        "alias AS machine_id", "machine_id AS meant"
    )
    normalized_status = upper(trim("status"))
    repairs = {
        "machine_id": coalesce("meant", "machine_id"),
        "status": when(normalized_status.isin(*STATUSES), normalized_status).otherwise(
            col("status")
        ),
        **{
            sensor: when(nan_to_null(sensor) != BROKEN_PROBE_SENTINEL, col(sensor))
            for sensor in SENSORS
        },
        "ideal_cycle_time_sec": nan_to_null("ideal_cycle_time_sec"),
    }
    repaired = (
        LookupTable(aliases, "machine_id").join(readings, "left").withColumns(repairs)
    )
    # Repartition first: nearly all readings are distinct, so map-side aggregation would only buffer a whole input
    # split in memory.
    shuffled = repartition_by_keys(
        repaired.withColumn("_digest", F.hash(*READING_FIELDS)),
        ["_digest"],
        readings.count(),
    )
    return (
        shuffled.groupBy("_digest", *READING_FIELDS)
        .agg(F.min("id").alias("id"))
        .select(*READINGS)
    )


def compute_repair_impact(readings: DataFrame, repaired: DataFrame) -> DataFrame:
    """Return the machine-days whose reading count or OEE changed after repair, with before and after values."""

    def compute_daily_metrics(df: DataFrame, prefix: str) -> DataFrame:
        return daily_figures(df).select(
            "machine_id",
            "day",
            *(col(name).alias(f"{prefix}_{name}") for name in ("readings", "oee")),
        )

    joined = compute_daily_metrics(readings, "sent").join(
        compute_daily_metrics(repaired, "repaired"), ["machine_id", "day"], "full"
    )
    return joined.fillna(0, ["sent_readings", "repaired_readings"]).filter(
        (col("sent_readings") != col("repaired_readings"))
        | ~col("sent_oee").eqNullSafe(col("repaired_oee"))
    )
