"""JDBC access to the serving database that backs the dashboards."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakerefine.functions.columns import FLOAT_TYPES, all_finite
from lakerefine.sources.scratch import runs_in_one_process

log = logging.getLogger(__name__)

SETTINGS_PREFIX = "spark.lakerefine.serving."
_NON_FINITE = "_non_finite"
_ATTEMPTS = 3


class PublishError(RuntimeError):
    """Raised when a serving table cannot be reloaded. Safe to retry."""


@dataclass(frozen=True)
class ServingDatabase:
    """JDBC connection settings for the serving database.

    Attributes:
        properties: Credentials and any other Spark JDBC data source options.
        table_prefix: Prefix for every table name, e.g. a schema name followed by a dot.
        max_connections: Maximum number of tasks that write to a table concurrently.
    """

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    table_prefix: str = ""
    max_connections: int = 8

    @classmethod
    def from_session(cls, spark: SparkSession) -> ServingDatabase | None:
        """Return the database configured by ``spark.lakerefine.serving.url``, or ``None`` if unset.

        Every other setting with that prefix, such as ``user``, becomes a connection property.
        """
        settings = {
            name.removeprefix(SETTINGS_PREFIX): value
            for name, value in spark.conf.getAll.items()
            if name.startswith(SETTINGS_PREFIX)
        }
        url = settings.pop("url", None)
        return cls(url, settings) if url else None

    def reload(self, rows: DataFrame, table: str) -> None:
        """Truncate and reload a table, creating it if it does not exist.

        Truncating instead of dropping preserves indexes, grants and dependent views. The input is
        materialized first, so the table is incomplete only during the insert.

        Each task commits independently, so losing an executor just after a commit reruns the task
        and duplicates its rows. The row count is therefore validated after the write. The load is
        retried on a count mismatch or database error, for up to three attempts in total.
        """
        if self._rejects_non_finite:
            rows = _encode_non_finite(rows)
        name = self.table_prefix + table
        rows = rows.coalesce(self.max_connections).persist()
        try:
            expected_count = rows.count()
            for attempts_left in reversed(range(_ATTEMPTS)):
                try:
                    self._refill(rows, name, expected_count)
                    break
                except PublishError as exc:
                    if not attempts_left:
                        raise
                    log.warning("Trying again: %s", exc)
        finally:
            rows.unpersist()
        log.info("Published %d rows to %s", expected_count, name)

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        name = self.table_prefix + table
        rows = spark.read.jdbc(self.url, name, properties=dict(self.properties))
        return _decode_non_finite(rows) if self._rejects_non_finite else rows

    def _refill(self, rows: DataFrame, name: str, expected_count: int) -> None:
        properties = {"truncate": "true", **self.properties}
        count_query = f"(SELECT COUNT(*) AS row_count FROM {name}) counted"
        try:
            rows.write.jdbc(self.url, name, "overwrite", properties)
            (actual_count,) = rows.sparkSession.read.jdbc(
                self.url, count_query, properties=properties
            ).first()
        except (Py4JJavaError, PySparkException) as exc:
            raise PublishError(f"could not reload {name}") from exc
        if actual_count != expected_count:
            raise PublishError(
                f"{name} does not hold the {expected_count} rows written, but {actual_count}"
            )

    @property
    def _rejects_non_finite(self) -> bool:
        return self.url.startswith("jdbc:derby:")


def get_scratch_database(
    spark: SparkSession, *, required: bool = False
) -> ServingDatabase | None:
    """Return a database with a random table prefix to avoid collisions with live tables.

    Uses the session's serving database if configured, otherwise the in-memory Derby engine bundled
    with Spark. Embedded Derby opens no port, so remote executors cannot reach it. On a cluster with
    no configured database, returns ``None`` to skip publishing, or raises if ``required`` is set.
    """
    database = ServingDatabase.from_session(spark)
    if database is None and runs_in_one_process(spark):
        database = ServingDatabase("jdbc:derby:memory:lakerefine;create=true")
    if database is not None:
        return replace(database, table_prefix=f"trial_{uuid.uuid4().hex[:12]}_")
    message = f"set {SETTINGS_PREFIX}url to a database that executors can reach"
    if required:
        raise RuntimeError(message)
    log.warning("The marts will not be published: %s", message)
    return None


def _encode_non_finite(rows: DataFrame) -> DataFrame:
    """Move NaN and infinite values from each floating-point column to a companion string column."""
    encoded_columns = {}
    for name in (f.name for f in rows.schema if isinstance(f.dataType, FLOAT_TYPES)):
        encoded_columns[name] = F.when(all_finite(name), rows[name])
        encoded_columns[name + _NON_FINITE] = F.when(
            ~all_finite(name), rows[name].cast("string")
        )
    return rows.withColumns(encoded_columns)


def _decode_non_finite(rows: DataFrame) -> DataFrame:
    for companion_column in (
        name for name in rows.columns if name.endswith(_NON_FINITE)
    ):
        name = companion_column.removesuffix(_NON_FINITE)
        decoded = F.coalesce(
            rows[name], rows[companion_column].cast(rows.schema[name].dataType)
        )
        rows = rows.withColumn(name, decoded).drop(companion_column)
    return rows
