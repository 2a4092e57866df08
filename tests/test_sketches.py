"""Approximate results match the exact results within their stated error bounds."""

import math

import pytest

from taktline.queries import readings, sensors
from tests.compare import to_tuples, run_sql


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_within_rank_error(
    estimate: float, sorted_values: list[float], quantile: float, rank_error: float
) -> None:
    n = len(sorted_values)
    min_rank = max(1, math.floor((quantile - rank_error) * n))
    max_rank = min(n, math.ceil((quantile + rank_error) * n) + 1)
    assert (
        sorted_values[min_rank - 1] - 1e-9
        <= estimate
        <= sorted_values[max_rank - 1] + 1e-9
    )


def test_sensor_percentiles(spark, data_dir):
    sql = f"SELECT machine_id, sensor, list_sort(list(value)) FROM ({sensors.RUNNING_VALUES_SQL}) GROUP BY ALL"
    exact = {
        (machine_id, sensor): values
        for machine_id, sensor, values in to_tuples(run_sql(data_dir, sql))
    }
    estimates = sensors.sensor_percentiles_approx(spark, data_dir).collect()
    assert sorted(row[:3] for row in estimates) == sorted(
        (*key, len(values)) for key, values in exact.items()
    )
    for row in estimates:
        for value, quantile in ((row.p01, 0.01), (row.p50, 0.5), (row.p99, 0.99)):
            assert_within_rank_error(value, exact[row[:2]], quantile, 0.002)


def test_cycle_loss_percentiles(spark, data_dir):
    sql = """
        SELECT coalesce(day, 'ALL'), list_sort(list(60 / units_produced - ideal_cycle_time_sec))
        FROM (SELECT *, ts::DATE::TEXT AS day FROM sensor_data)
        WHERE status = 'RUNNING' AND units_produced > 0 AND NOT isnan(ideal_cycle_time_sec) GROUP BY ROLLUP (day)
    """
    exact = dict(to_tuples(run_sql(data_dir, sql)))
    estimates = sensors.cycle_loss_percentiles_approx(spark, data_dir).collect()
    assert sorted(row[:2] for row in estimates) == sorted(
        (period, len(values)) for period, values in exact.items()
    )
    for row in estimates:
        for value, quantile in ((row.p50, 0.5), (row.p90, 0.9), (row.p95, 0.95)):
            assert_within_rank_error(value, exact[row.period], quantile, 0.005)


def test_coverage(spark, data_dir):
    sql = """
        SELECT coalesce(day, 'ALL'), count(*), count(DISTINCT machine_id),
            count(DISTINCT (machine_id, date_trunc('minute', ts)))
        FROM (SELECT *, ts::DATE::TEXT AS day FROM sensor_data) GROUP BY ROLLUP (day) ORDER BY 1
    """
    estimates = sorted(to_tuples(readings.coverage_approx(spark, data_dir)))
    for estimate, exact in zip(
        estimates, to_tuples(run_sql(data_dir, sql)), strict=True
    ):
        assert estimate[:2] == exact[:2]
        assert estimate[2:] == pytest.approx(exact[2:], rel=0.02)
