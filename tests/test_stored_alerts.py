"""The stored alert log matches a full recompute, and incremental updates read and write only the required data."""

from random import Random

import pytest
from taktline.operators import alerts, spc
from taktline.sources.tables import read_readings
from tests.compare import assert_same_rows

MINUTES_PER_DAY = 24 * 60

# With baseline values of 59 and 61, the upper control limit is about 63.3. Day 1 has a value just below it, day 2 one
# just above it, and day 3 one too far below it to be tracked as an alert candidate. Every day also has a spec breach.
OUTLIERS = [63.0, 63.5, 62.4]


def test_pooled_limits_match_limits_computed_from_all_readings(spark, odd_dir):
    readings_df = read_readings(spark, odd_dir)
    pooled_limits_df = spc.compute_pooled_limits(spc.compute_daily_moments(readings_df))
    assert_same_rows(
        pooled_limits_df, spc.control_limits(readings_df).drop("last_ts"), 1e-12
    )
