"""Helpers for counting a job's table scans using Spark's SQL execution history."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from tests.support import settings


@contextmanager
def executed_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list that is populated on exit with the final plan of each query run in the block."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    plans = []

    def iter_queries_newest_first() -> Iterator:
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        queries = status_store.executionsList().reverseIterator()
        while queries.hasNext():
            yield queries.next()

    last_execution_id = next(
        (query.executionId() for query in iter_queries_newest_first()), -1
    )
    explain_conf = {
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.maxMetadataStringLength": 10_000,
    }
    with settings(spark, explain_conf):
        yield plans
    for query in iter_queries_newest_first():
        if query.executionId() <= last_execution_id:
            break
        plans.insert(0, query.physicalPlanDescription().split("== Initial Plan ==")[0])


def count_parquet_scans(plans: list[str], path_fragment: str) -> int:
    """Count the Parquet scans in ``plans`` whose location contains ``path_fragment``."""
    locations = re.findall(
        r"FileScan parquet .*?Location: (.*?), PartitionFilters", "\n".join(plans)
    )
    return sum(path_fragment in location for location in locations)
