"""Checks on the physical plans that keep the operators efficient on large tables."""

import re

import pytest

from taktline.queries.catalog import QUERIES


@pytest.fixture
def plan_of(spark, sample_dir, capsys):
    def explain(query_name: str, session=spark) -> str:
        QUERIES[query_name](session, sample_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def count_plan_nodes(plan: str, node_name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {node_name}\b", plan, re.MULTILINE))


@pytest.mark.parametrize(
    "name",
    [
        "oee_daily",
        "cycle_time_hourly",
        "process_capability",
        "sensor_correlations",
        "energy_baseline_model",
    ],
)
def test_aggregation_scans_once_and_shuffles_partial_aggregates_once(plan_of, name):
    plan = plan_of(name)
    assert [
        count_plan_nodes(plan, node)
        for node in ("Scan", "Exchange", "HashAggregate", "Sort")
    ] == [1, 1, 2, 0]


@pytest.mark.parametrize(
    "name",
    ["alerts", "spec_alerts", "spc_temperature", "out_of_spec_flag", "star_join"],
)
def test_readings_are_not_shuffled(plan_of, name):
    assert count_plan_nodes(plan_of(name), "Exchange") == 0


def test_scan_uses_column_pruning_and_predicate_pushdown(plan_of):
    assert "temperature" not in plan_of("oee_daily")
    pushed_filters = re.search(r"PushedFilters: .*", plan_of("spec_alerts")).group()
    assert (
        "EqualTo(status,RUNNING)" in pushed_filters
        and "GreaterThan(temperature,78.0)" in pushed_filters
    )


def test_downtime_events_shuffles_readings_once_by_slice(plan_of):
    plan = plan_of("downtime_events")
    assert count_plan_nodes(plan, "Scan") == 1
    assert re.search(r"hashpartitioning\((\w+)", plan).group(1) == "_slice"


def test_worst_machines_applies_window_group_limit_before_shuffle(plan_of):
    assert count_plan_nodes(plan_of("oee_worst_machines"), "WindowGroupLimit") == 2


def test_limits_too_large_to_broadcast_use_sort_merge_join(plan_of, strained):
    assert count_plan_nodes(plan_of("spc_temperature", strained), "SortMergeJoin") == 1


@pytest.mark.parametrize(
    "name",
    [
        "sliced_measures",
        "report_star_model",
        "downtime_pareto",
        "drift_alert_coverage",
        "spc_run_rules",
    ],
)
def test_plan_has_no_cross_joins_or_python_udfs(plan_of, name):
    assert not re.search("Cartesian|NestedLoop|Python|Pandas|Arrow", plan_of(name))
