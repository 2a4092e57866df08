"""Schemas of the library's input and output tables."""

from collections.abc import Mapping

Schema = Mapping[str, str]

RUNNING = "RUNNING"
IDLE = "IDLE"
DOWN = "DOWN"
STATUSES = (RUNNING, IDLE, DOWN)

SENSORS = ("temperature", "pressure", "motor_current", "flow_rate", "energy")
UNIT_COUNTS = ("units_produced", "good_units", "defective_units")
OEE_FACTORS = ("availability", "performance", "quality")
OEE_RATIOS = (*OEE_FACTORS, "oee")

# A machine's reading for one minute. Timestamps are wall-clock time with no time zone.
READING_FIELDS: Schema = {
    "ts": "timestamp_ntz",
    "machine_id": "string",
    "status": "string",
    **dict.fromkeys(SENSORS, "double"),
    **dict.fromkeys(UNIT_COUNTS, "bigint"),
    "planned": "int",
    "ideal_cycle_time_sec": "double",
}
REQUIRED_FIELDS = ("ts", "machine_id", "status")
READINGS: Schema = {"id": "bigint", **READING_FIELDS}
MACHINE_DAY_KEYS = ("machine_id", "day")

INPUT_TABLES: Mapping[str, Schema] = {
    "sensor_data": READINGS,
    "sensor_files": {"file_id": "bigint", "file_name": "string", "body": "string"},
    "sensor_file_blocks": {
        "block_id": "bigint",
        "file_name": "string",
        "content": "string",
    },
    "sensor_changes": {"change_id": "bigint", "batch_no": "int", **READINGS},
    "spec_limits": {"sensor": "string", "limit_low": "double", "limit_high": "double"},
    "machines": {
        "machine_id": "string",
        "line_id": "string",
        "ideal_cycle_time_sec": "double",
    },
    "sensor_profiles": {
        "machine_id": "string",
        "sensor": "string",
        "nominal_mean": "double",
        "nominal_std": "double",
    },
    "drift_labels": {
        "label_id": "bigint",
        "machine_id": "string",
        "sensor": "string",
        "start_ts": "timestamp_ntz",
        "end_ts": "timestamp_ntz",
        "remark": "string",
    },
    "report_slices": {
        "slice_id": "bigint",
        "machine_ids": "array<string>",
        "from_day": "date",
        "to_day": "date",
    },
}

REJECTED_LINES: Schema = {
    "file_id": "bigint",
    "line_no": "bigint",
    **dict.fromkeys(("reason", "line", "file_name"), "string"),
}
FILE_OUTCOMES: Schema = {
    "file_id": "bigint",
    "state": "string",
    **dict.fromkeys(("rows_loaded", "rows_rejected", "first_id", "units"), "bigint"),
}
# Each entry also records the readings table's version and ID high-water marks at the time it was written.
FILE_LEDGER: Schema = {
    **FILE_OUTCOMES,
    **dict.fromkeys(("file_name", "digest"), "string"),
    **dict.fromkeys(
        (
            "readings_version",
            "last_id",
            "last_streamed_id",
            "last_line",
            "lines_version",
        ),
        "bigint",
    ),
}

# Daily count, mean, population variance and range for one sensor. These can be pooled to compute limits.
DAILY_MOMENTS: Schema = {
    "machine_id": "string",
    "day": "date",
    "n": "bigint",
    **dict.fromkeys(("mean", "variance", "low", "high"), "double"),
}
CONTROL_LIMITS: Schema = {
    "machine_id": "string",
    "n": "bigint",
    **dict.fromkeys(("center_line", "sigma", "ucl", "lcl"), "double"),
}

OEE_DAILY: Schema = {
    "machine_id": "string",
    "day": "date",
    **dict.fromkeys(
        ("running_min", "planned_min", "total_units", "good_units"), "bigint"
    ),
    **dict.fromkeys(OEE_RATIOS, "double"),
}
DOWNTIME_EVENTS: Schema = {
    "machine_id": "string",
    "start_time": "timestamp_ntz",
    "end_time": "timestamp_ntz",
    "duration_min": "bigint",
}
DOWNTIME_SUMMARY: Schema = {
    "machine_id": "string",
    "stoppages": "bigint",
    "total_downtime_min": "bigint",
    "avg_stoppage_min": "double",
    "longest_stoppage_min": "bigint",
}
CYCLE_TIME: Schema = {
    "machine_id": "string",
    "hour": "string",
    "units": "bigint",
    **dict.fromkeys(
        ("ideal_cycle_sec", "actual_cycle_sec", "cycle_loss_sec"), "double"
    ),
}
SPC_TEMPERATURE: Schema = {
    "machine_id": "string",
    "ts": "timestamp_ntz",
    **dict.fromkeys(("temperature", "center_line", "ucl", "lcl"), "double"),
    "out_of_control": "int",
}
DATE_DIM: Schema = {"date": "date", "day_label": "string", "weekday": "string"}
MACHINE_DIM: Schema = {"machine": "string", "is_default": "int"}
ALERTS: Schema = {
    "ts": "timestamp_ntz",
    "machine_id": "string",
    "type": "string",
    "sensor": "string",
    **dict.fromkeys(("value", "limit_low", "limit_high"), "double"),
    "severity": "string",
}


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark readers."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in schema.items())


def csv_heading(column: str) -> str:
    """Return the CSV header name for a column."""
    return "timestamp" if column == "ts" else column
