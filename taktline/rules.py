"""Default business rules for the plant. Operators that use a default also accept it as a parameter."""

from collections.abc import Mapping

SpecLimits = Mapping[str, tuple[float, float]]

# Lower and upper spec limits per sensor, shared by all machines.
SPEC_LIMITS: SpecLimits = {
    "temperature": (45.0, 78.0),
    "pressure": (4.0, 9.5),
    "motor_current": (8.0, 28.0),
    "flow_rate": (30.0, 72.0),
    "energy": (5.0, 14.0),
}

# Sentinel value that a sensor reports when its probe is broken.
BROKEN_PROBE_SENTINEL = -999.0

# Production is planned in two eight-hour shifts.
SHIFT_START_HOUR = 6
SHIFT_CHANGE_HOUR = 14
SHIFT_END_HOUR = 22

# Daily OEE target per machine, as a percentage.
OEE_TARGET_PCT = 85.0

# Distance from the center line to each control limit, in standard deviations.
CONTROL_SIGMAS = 3.0

# Readings beyond this many standard deviations are kept as alert candidates, since they may violate updated limits.
ALERT_CANDIDATE_SIGMAS = 2.5

# Stride for sampled control charts and maximum number of points for downsampled ones.
CHART_STEP = 15
CHART_POINTS = 500
