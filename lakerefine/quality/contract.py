"""Data quality contracts: the checks that a table must pass, defined in a TOML file::

table = "orders"
checks = [
    { metric = "row_count", op = ">", threshold = 0 },
    { metric = "min", columns = ["price"], op = ">=", threshold = 0 },
]
"""

from __future__ import annotations

import json
import logging
import math
import tomllib
from collections.abc import Sequence
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from lakerefine.functions.columns import quote_identifiers
from lakerefine.quality.metrics import COMPARISONS, PASSED_SQL, Metric, measure
from lakerefine.sources.literal import create_local_df

log = logging.getLogger(__name__)

_CHECK_SCHEMA = (
    "table_name string, metric string, column_names string, op string, threshold double"
)
REPORT_SCHEMA = f"{_CHECK_SCHEMA}, observed double, passed boolean"


class QualityError(ValueError):
    """Raised on a contract violation. ``report`` has one row per check, including passed ones."""

    def __init__(self, table: str, report: Sequence[Row]) -> None:
        failures = "; ".join(
            f"{row.metric}({row.column_names}) {row.op} {row.threshold:g} but is {row.observed}"
            for row in report
            if not row.passed
        )
        super().__init__(f"{table} failed its quality checks: {failures}")
        self.table = table
        self.report = list(report)


@dataclass(frozen=True)
class Check:
    metric: Metric
    op: str
    threshold: float

    def __post_init__(self) -> None:
        if self.op not in COMPARISONS:
            raise ValueError(
                f"{self.metric}: {self.op!r} is not one of {list(COMPARISONS)}"
            )
        if not isinstance(self.threshold, (int, float)) or math.isnan(self.threshold):
            raise ValueError(
                f"{self.metric}: the threshold {self.threshold!r} is not a number"
            )


@dataclass(frozen=True)
class Contract:
    table: str
    checks: tuple[Check, ...]

    def __post_init__(self) -> None:
        if not self.checks:
            raise ValueError(f"the contract of {self.table} has no checks")

    @classmethod
    def load(cls, path: str | Path) -> Contract:
        config = tomllib.loads(Path(path).read_text(encoding="utf-8"))
        return cls(
            config["table"], tuple(_check(**entry) for entry in config["checks"])
        )

    def evaluate(
        self, df: DataFrame, per: Sequence[str] = (), *, keyed_by: Sequence[str] = ()
    ) -> DataFrame:
        """Build a lazy report with one row for each check, or for each check and ``per`` group.

        Checks incompatible with the schema raise immediately. See :func:`measure` for ``keyed_by``.
        """
        for check in self.checks:
            if error := check.metric.problem(df.schema):
                raise ValueError(f"{self.table}: {check.metric}: {error}")
        check_definitions = F.from_json(
            F.lit(self._checks_as_json()), f"array<struct<{_CHECK_SCHEMA}>>"
        )
        return (
            measure(df, [check.metric for check in self.checks], per, keyed_by=keyed_by)
            .withColumn("_check", F.get(check_definitions, "position"))
            .select(*quote_identifiers(per), "_check.*", "observed")
            .withColumn("passed", F.expr(PASSED_SQL))
        )

    def enforce(self, df: DataFrame, *, keyed_by: Sequence[str] = ()) -> list[Row]:
        """Run the checks eagerly and return the report. Raise :class:`QualityError` if any fail."""
        report = self.evaluate(df, keyed_by=keyed_by).collect()
        if not all(row.passed for row in report):
            raise QualityError(self.table, report)
        log.info("%s passed %d quality checks", self.table, len(report))
        return report

    def audit(self, df: DataFrame) -> DataFrame:
        """Run the checks eagerly and return the full report. Failures are logged, not raised."""
        try:
            report = self.enforce(df)
        except QualityError as error:
            log.error("%s", error)
            report = error.report
        return create_local_df(df.sparkSession, report, REPORT_SCHEMA)

    def _checks_as_json(self) -> str:
        records = [
            {
                "table_name": self.table,
                "metric": check.metric.name,
                "column_names": ",".join(check.metric.columns),
                "op": check.op,
                "threshold": check.threshold,
            }
            for check in self.checks
        ]
        return json.dumps(records)


def _check(
    metric: str, op: str, threshold: float, columns: Sequence[str] = ()
) -> Check:
    return Check(Metric(metric, tuple(columns)), op, threshold)
