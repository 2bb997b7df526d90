"""Materialize intermediate results as Parquet in the cluster's shared checkpoint directory.

A materialized result truncates lineage, survives executor loss and gives the optimizer accurate
size statistics. Each directory created here has a unique name, and the library deletes no others.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lakerefine.functions.columns import estimate_row_bytes
from lakerefine.sources.files import Location


class ManagedDirectory:
    """A uniquely named directory that this object creates and can therefore safely delete."""

    def __init__(self, parent: Location, prefix: str) -> None:
        self.location = parent / f"{prefix}-{uuid.uuid4().hex}"
        self.location.system.mkdirs(self.location.path)

    def remove(self) -> None:
        self.location.system.delete(self.location.path, True)

    def remove_at_exit(self) -> None:
        self.location.system.deleteOnExit(self.location.path)


def runs_in_one_process(spark: SparkSession) -> bool:
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_scratch_root(spark: SparkSession) -> Location:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not runs_in_one_process(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="lakerefine-"))
        checkpoint_dir = sc.getCheckpointDir()
    return Location(spark, checkpoint_dir)


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Create an empty shared directory that is deleted when the Spark application exits."""
    scratch_dir = ManagedDirectory(get_scratch_root(spark), label)
    scratch_dir.remove_at_exit()
    return scratch_dir.location.uri


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to scratch storage and return a scan valid until the application exits."""
    return _write_and_read(rows, create_scratch_dir(rows.sparkSession, "result"))


def materialize_with_size(rows: DataFrame) -> tuple[DataFrame, int]:
    """Like :func:`materialize`, but also return the in-memory size, estimated during the write."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(observation, F.sum(estimate_row_bytes(rows.schema)).alias("bytes"))
    )
    return materialized_df, observation.get["bytes"] or 0


@contextmanager
def staged(rows: DataFrame, *partition_by: str) -> Iterator[DataFrame]:
    """Materialize ``rows`` for a ``with`` block, optionally partitioned to allow pruning."""
    staging_dir = ManagedDirectory(get_scratch_root(rows.sparkSession), "staged")
    try:
        yield _write_and_read(rows, staging_dir.location.uri, *partition_by)
    finally:
        staging_dir.remove()


def _write_and_read(
    rows: DataFrame, empty_folder: str, *partition_by: str
) -> DataFrame:
    rows.write.mode("append").parquet(
        empty_folder, partitionBy=list(partition_by) or None
    )
    return rows.sparkSession.read.schema(rows.schema).parquet(empty_folder)
