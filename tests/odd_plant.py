"""Generate a small synthetic plant dataset that covers edge cases in every input table."""

import math
from datetime import datetime, timedelta
from random import Random

from taktline.schema import READING_FIELDS, SENSORS, UNIT_COUNTS, csv_heading

FIRST_DAY = datetime(2025, 3, 28)
CSV_HEADER = ",".join(map(csv_heading, READING_FIELDS))

# The last two IDs sort in opposite orders by code point and by UTF-16 code unit.
EDGE_CASE_IDS = [
    "a,b",
    'say "hi"',
    " padded ",
    "",
    "two\r\nlines",
    "#1",
    "back\\slash",
    "ｚ",
    "𝒜",
]
MACHINES = [
    "HOT",
    "M1",
    "M2",
    "M3",
    "CONSTANT",
    "NO-TEMPERATURE",
    "NEVER-RUNS",
    "NEVER-STOPS",
    *EDGE_CASE_IDS,
]

_NOMINAL_LEVELS = dict(
    zip(SENSORS, [(70.0, 3.0), (5.0, 0.4), (15.0, 1.5), (50.0, 4.0), (12.0, 1.0)])
)

# Reporting window starts, in minutes after FIRST_DAY. The windows span shift changes, midnight and a DST transition.
_WINDOW_START_MINUTES = [
    5 * 60 + 40,
    13 * 60 + 45,
    21 * 60 + 40,
    23 * 60 + 40,
    49 * 60 + 45,
    85 * 60,
    107 * 60 + 30,
]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate rows for all input tables, keyed by table name."""
    rng = Random(seed)
    readings = _generate_readings(rng)
    files = _generate_files(rng, readings)
    return {
        "sensor_data": readings,
        "sensor_files": files,
        "sensor_changes": _generate_changes(rng, readings),
        "spec_limits": [
            {"sensor": "temperature", "limit_low": 45.0, "limit_high": 76.0},
            {"sensor": "pressure", "limit_low": 4.25, "limit_high": 9.5},
            {"sensor": "motor_current", "limit_low": 8.0, "limit_high": 18.0},
            {"sensor": "energy", "limit_low": 5.0, "limit_high": 14.0},
            {"sensor": "vibration", "limit_low": 0.0, "limit_high": 1.0},
        ],
        "machines": [
            {
                "machine_id": machine_id,
                "line_id": (
                    rng.choice(["L1", "L1", "L1", "L2", None]) if i > 3 else "L1"
                ),
                "ideal_cycle_time_sec": rng.choice([4.0, 4.0, 2.5, None, math.nan]),
            }
            for i, machine_id in enumerate(
                [*(name.strip() for name in MACHINES[:-2]), "SILENT"]
            )
        ],
        "sensor_profiles": _generate_profiles(rng),
        "drift_labels": _generate_labels(rng, readings),
        "report_slices": _random_slices(rng),
        "sensor_file_blocks": split_into_blocks(
            rng, {f"{n % 7}-{n}.csv": f["body"] for n, f in enumerate(files)}
        ),
    }


def split_into_blocks(
    rng: Random, bodies: dict[str, str | None], sizes=(0, 1, 7, 90, 400, 1500)
) -> list[dict]:
    """Split file bodies into shuffled ``sensor_file_blocks`` rows with non-contiguous IDs interleaved across files."""
    blocks_by_file = {}
    for name, body in bodies.items():
        remaining, blocks_by_file[name] = body or "", [
            rng.choice([None, ""])
        ] * rng.randint(not body, 1)
        while remaining:
            size = rng.choice([*sizes, remaining.find("\r") + 1])
            blocks_by_file[name].append(remaining[:size] or rng.choice([None, ""]))
            remaining = remaining[size:]
    file_order = [name for name, blocks in blocks_by_file.items() for _ in blocks]
    rng.shuffle(file_order)
    rows = [
        {"block_id": 3 * n - 40, "file_name": f, "content": blocks_by_file[f].pop(0)}
        for n, f in enumerate(file_order)
    ]
    return rng.sample(rows, len(rows))


def _generate_reading(rng: Random, machine_id: str, ts: datetime, status: str) -> dict:
    units = rng.randint(10, 15) if status == "RUNNING" or rng.random() < 0.03 else 0
    defective = sum(rng.random() < 0.05 for _ in range(units))
    row = {
        "ts": ts,
        "machine_id": machine_id,
        "status": status,
        **{sensor: rng.gauss(*_NOMINAL_LEVELS[sensor]) for sensor in SENSORS},
        **dict(zip(UNIT_COUNTS, (units, units - defective, defective))),
        "planned": int(6 <= ts.hour < 22),
        "ideal_cycle_time_sec": 4.0,
    }
    edge_case_values = {
        **{
            sensor: [None, math.nan, 1.6 * _NOMINAL_LEVELS[sensor][0] + rng.random()]
            for sensor in SENSORS
        },
        **dict.fromkeys(UNIT_COUNTS, [None, -300, 99]),
        "planned": [None, 0, 1],
        "ideal_cycle_time_sec": [None, math.nan, 4.5],
        "status": ["running", "DOWN ", "", "SETUP"],
    }
    row |= {
        column: rng.choice(values)
        for column, values in edge_case_values.items()
        if rng.random() < 0.015
    }
    machine_overrides = {
        "CONSTANT": {"temperature": 62.1, "motor_current": 15.1},
        "NO-TEMPERATURE": {"temperature": None, "ideal_cycle_time_sec": math.nan},
        "M2": (
            {"pressure": 5.125}
            if ts.hour in (13, 14, 21) and rng.random() < 0.98
            else {}
        ),
        "M3": dict.fromkeys(UNIT_COUNTS) if ts.day == 31 else {},
    }
    return row | machine_overrides.get(machine_id, {})


def _generate_machine_readings(
    rng: Random,
    machine_id: str,
    window_starts: list[int],
    window_minutes: int,
    offset_sec: float = 0,
) -> list[dict]:
    statuses = {"NEVER-RUNS": ["IDLE", "DOWN"], "NEVER-STOPS": ["RUNNING"]}.get(
        machine_id, ["RUNNING"] * 5 + ["DOWN", "DOWN", "IDLE"]
    )
    rows, status = [], statuses[0]
    for minute in (start + i for start in window_starts for i in range(window_minutes)):
        status = rng.choice(statuses) if rng.random() < 0.25 else status
        if rng.random() < 0.95:
            rows.append(
                _generate_reading(
                    rng,
                    machine_id,
                    FIRST_DAY + timedelta(minutes=minute, seconds=offset_sec),
                    status,
                )
            )
    return rows


def _generate_readings(rng: Random) -> list[dict]:
    rows = [
        row
        for offset_sec in (0, 0, 59.5)
        for row in _generate_machine_readings(
            rng, "HOT", _WINDOW_START_MINUTES, 35, offset_sec
        )
    ]
    skewed_ts = FIRST_DAY + timedelta(minutes=_WINDOW_START_MINUTES[1] + 10)
    rows += [
        _generate_reading(
            rng, "HOT", skewed_ts, "DOWN" if i // 7 % 3 == 0 else "RUNNING"
        )
        for i in range(200)
    ]
    for machine_id in MACHINES[1:8]:
        rows += _generate_machine_readings(
            rng, machine_id, _WINDOW_START_MINUTES, 40, rng.choice([0, 0, 10])
        )
    for machine_id in EDGE_CASE_IDS:
        rows += _generate_machine_readings(
            rng, machine_id, rng.sample(_WINDOW_START_MINUTES, 2), 12
        )
    rows += rng.sample(rows, 30) + [rows[5]] * 60
    rng.shuffle(rows)
    return [{"id": 3 * i - 500, **row} for i, row in enumerate(rows)]


def _format_csv_field(value) -> str:
    if isinstance(value, datetime):
        return f"{value:%Y-%m-%d %H:%M:%S}"
    if isinstance(value, str):
        return (
            '"{}"'.format(value.replace('"', '""')) if set(value) & set(',"') else value
        )
    return "" if value is None else "NaN" if value != value else str(value)


def _generate_files(rng: Random, readings: list[dict]) -> list[dict]:
    columns = list(READING_FIELDS)
    layouts = [columns] * 4 + [
        columns[::-1],
        columns[:5],
        columns[1:],
        [*columns, "energy"],
    ]
    corruptions = [
        lambda line: "",
        lambda line: line[: len(line) // 2].replace('"', ""),
        lambda line: f"{line},{line}",
        lambda line: line.replace("-03-", "-13-"),
        lambda line: line.replace(".", ".."),
        lambda line: CSV_HEADER,
    ]
    bodies = [None, "", CSV_HEADER, f"{CSV_HEADER}\n", None]
    for i in range(16):
        layout, line_ending = layouts[i % len(layouts)], rng.choice(["\n", "\r\n"])
        lines = [
            ",".join(_format_csv_field(row[c]) for c in layout)
            for row in rng.sample(readings, 5 + 4 * i)
        ]
        lines = [
            rng.choice(corruptions)(line) if i > 2 and rng.random() < 0.1 else line
            for line in lines
        ]
        text = line_ending.join([",".join(map(csv_heading, layout)), *lines])
        bodies.append(rng.choice(["", "\ufeff"]) + text + rng.choice(["", line_ending]))
    files = [
        {"file_name": f"upload-{i % 4}.csv", "body": body}
        for i, body in enumerate(bodies)
    ]
    files += [*files[6:9], {**files[5], "file_name": "renamed.csv"}]
    rng.shuffle(files)
    return [{"file_id": 10 * index - 20, **file} for index, file in enumerate(files)]


def _generate_changes(rng: Random, readings: list[dict]) -> list[dict]:
    candidates = [row for row in readings if row["machine_id"] in ("HOT", "M1")]
    targets = rng.sample(candidates, 40) + [
        {**row, "id": 100_000 + i} for i, row in enumerate(candidates[:15])
    ]
    changes = []
    for row in rng.choices(targets, k=110):
        updates = [
            {"status": "DOWN"},
            {"status": "RUNNING", "temperature": 140 * rng.random()},
            {"ts": row["ts"] + timedelta(days=rng.choice([-3, 1]))},
            {"machine_id": rng.choice(["M2", "NEW"])},
            {rng.choice(["id", "ts", "machine_id", "status"]): None},
        ]
        changes.append(row | rng.choice(updates))
    changes += [
        row | {"machine_id": "M1"} for row in readings if row["machine_id"] == "#1"
    ]
    changes = [
        {"change_id": i, "batch_no": rng.choice([1, 4]), **row}
        for i, row in enumerate(changes)
    ]
    return changes + rng.sample(changes, 10)


def _generate_profiles(rng: Random) -> list[dict]:
    def maybe_corrupt(
        value: float, machine_id: str, invalid_values: list
    ) -> float | None:
        return (
            rng.choice(invalid_values)
            if machine_id not in MACHINES[:3] and rng.random() < 0.1
            else value
        )

    return [
        {
            "machine_id": machine_id,
            "sensor": sensor,
            "nominal_mean": maybe_corrupt(
                mean + rng.choice([0, 0, 0, 2]) * std, machine_id, [None, math.nan]
            ),
            "nominal_std": maybe_corrupt(std, machine_id, [None, 0.0, -1.0, math.nan]),
        }
        for machine_id in MACHINES[:-1]
        for sensor, (mean, std) in _NOMINAL_LEVELS.items()
    ]


def _generate_labels(rng: Random, readings: list[dict]) -> list[dict]:
    durations = [timedelta(minutes=minutes) for minutes in (0, 5, 5, 10, 20, -5)]
    labels = [
        {
            "machine_id": row["machine_id"],
            "sensor": rng.choice([*SENSORS, "temperature", None, None, "vibration"]),
            "start_ts": row["ts"],
            "end_ts": row["ts"] + rng.choice(durations) if rng.random() < 0.9 else None,
        }
        for row in rng.sample(readings, 60)
    ]
    full_range_label = {
        "machine_id": "M3",
        "start_ts": datetime(1970, 1, 1),
        "end_ts": datetime(9999, 1, 1),
    }
    labels += [
        *labels[:3],
        full_range_label,
        full_range_label | {"machine_id": "UNKNOWN"},
    ]
    return [{"label_id": i, **label} for i, label in enumerate(labels)]


def _random_slices(rng: Random) -> list[dict]:
    days = [None, None, *((FIRST_DAY + timedelta(days=i)).date() for i in range(-1, 6))]
    machine_filters = [None, [], [None], ["UNKNOWN"]] * 3
    machine_filters += [
        rng.choices([*MACHINES, None, "UNKNOWN"], k=rng.randint(1, 12))
        for _ in range(30)
    ]
    return [
        {
            "slice_id": i,
            "machine_ids": ids,
            "from_day": rng.choice(days),
            "to_day": rng.choice(days),
        }
        for i, ids in enumerate(machine_filters)
    ]
