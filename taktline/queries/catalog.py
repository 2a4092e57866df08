"""Registry of the built-in queries by name, used by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from taktline.queries import (
    alerts,
    corrections,
    downtime,
    exports,
    loading,
    models,
    oee,
    readings,
    report,
    sensors,
    spc,
    streams,
    warehouse,
)

Query = Callable[[SparkSession, str], DataFrame]

_METRIC_MODULES = (oee, downtime, spc, alerts, sensors, readings, report)
_JOB_MODULES = (loading, exports, corrections, streams, warehouse)

QUERIES: dict[str, Query] = {
    name: function
    for module in (*_METRIC_MODULES, *_JOB_MODULES, models)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
