"""Helpers that use small inputs to check how a job would bucket its data at scale."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path
from shutil import copyfile
from unittest.mock import patch

import pytest
from pyspark.sql import SparkSession

from lakerefine import BucketedTable
from lakerefine.trips.data import RAW_TRIPS, WIDENED_TRIPS
from tests.support import physical_plan, settings, trip, write_trip_tables


def measure_mib_per_bucket(
    spark: SparkSession, query: Callable, data_dir: Path
) -> float:
    """Return raw Parquet MiB per bucket of the query's first table, simulating 512 MiB per core."""
    write_trip_tables(data_dir, [trip()])
    raw_path = data_dir / f"{RAW_TRIPS}.parquet"
    input_mib = 512 * spark.sparkContext.defaultParallelism
    copyfile(raw_path, data_dir / f"{WIDENED_TRIPS}.parquet")
    inflated_size_conf = {
        "spark.sql.sources.fileCompressionFactor": input_mib
        * 2**20
        / raw_path.stat().st_size
    }
    with (
        settings(spark, inflated_size_conf),
        patch.object(
            BucketedTable, "_register", side_effect=InterruptedError
        ) as mock_register,
        pytest.raises(InterruptedError),
    ):
        query(spark, str(data_dir))
    return input_mib / mock_register.call_args.args[0]


@contextmanager
def written_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Capture each bucketed write's physical plan, using more shuffle partitions than buckets."""
    plans, original_insert = [], BucketedTable._insert

    def record_plan_and_insert(table, df, name):
        plans.append(physical_plan(df))
        original_insert(table, df, name)

    shuffle_conf = {
        "spark.sql.shuffle.partitions": spark.sparkContext.defaultParallelism + 3
    }
    with (
        settings(spark, shuffle_conf),
        patch.object(BucketedTable, "_insert", record_plan_and_insert),
    ):
        yield plans


def count_downstream_shuffles(plan: str, node: str) -> list[int]:
    """Count the hash shuffles downstream of each plan line that contains ``node``."""
    ancestors, counts = {}, []
    for line in plan.splitlines():
        depth = len(line) - len(line.lstrip(" :+-"))
        ancestors = {level: text for level, text in ancestors.items() if level < depth}
        if node in line:
            counts.append(
                sum("Exchange hashpartitioning" in text for text in ancestors.values())
            )
        ancestors[depth] = line
    return counts
