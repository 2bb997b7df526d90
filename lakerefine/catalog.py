"""Registry of built-in queries: every public function that takes ``(spark, data_dir)``."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lakerefine.orders import jobs
from lakerefine.trips import (
    audits,
    exploration,
    gates,
    layers,
    marts,
    predictions,
    quality,
    repairs,
    runs,
    storage,
    streams,
    zones,
)

_JOB_MODULES = (runs, layers, repairs, gates, storage, streams, jobs)
_REPORT_MODULES = (marts, quality, audits, exploration, predictions, zones)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (*_JOB_MODULES, *_REPORT_MODULES)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__
    and not name.startswith("_")
    and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
}
