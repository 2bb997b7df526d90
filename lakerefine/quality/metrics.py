"""Metrics that quality checks compare against their thresholds.

``row_count``
    The number of rows.
``missing_count``
    The number of nulls in one column. NaN and empty strings do not count as missing.
``duplicate_count``
    The number of distinct value combinations of one or more columns that occur more than once.
    Combinations containing a null are ignored.
``min``
    The minimum of one numeric column, or null if it has no values. NaN sorts highest.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructType

from lakerefine.functions.columns import (
    quote_identifiers,
    all_not_null,
    quote_identifier,
)

AGGREGATES = {
    "row_count": "count(*)",
    "missing_count": "count_if({} IS NULL)",
    "duplicate_count": "count_if(_copies > 1)",
    "min": "min({})",
}
COMPARISONS = ("=", "!=", "<", "<=", ">", ">=")

_COMPARISON_CASES_SQL = " ".join(
    f"WHEN '{op}' THEN observed {op} threshold" for op in COMPARISONS
)
PASSED_SQL = f"coalesce(CASE op {_COMPARISON_CASES_SQL} END, false)"
"""SQL predicate on ``observed``, ``op`` and ``threshold``. A null observed value never passes."""


@dataclass(frozen=True)
class Metric:
    name: str
    columns: tuple[str, ...] = ()

    def __str__(self) -> str:
        return f"{self.name}({', '.join(map(str, self.columns))})"

    def problem(self, schema: StructType) -> str | None:
        """Return an error message if the metric is invalid for ``schema``. Names must match exactly."""
        if self.name not in AGGREGATES:
            return "unknown metric"
        if self.name == "row_count":
            return None
        if not self.columns:
            return "needs a column"
        if not set(self.columns) <= set(schema.names):
            return "unknown column"
        if self.name != "duplicate_count" and len(self.columns) > 1:
            return "takes only one column"
        if self.name == "min" and not isinstance(
            schema[self.columns[0]].dataType, NumericType
        ):
            return "needs a numeric column"
        return None


def measure(
    df: DataFrame,
    metrics: Sequence[Metric],
    group_by: Sequence[str] = (),
    *,
    keyed_by: Sequence[str] = (),
) -> DataFrame:
    """Return one row per metric, with its ``position`` in the list and its ``observed`` value.

    With ``group_by``, metrics are computed independently for each group.

    All counts and minimums share one scan. Each column set checked for duplicates adds a scan and
    a pre-aggregated shuffle of only those columns, within the same Spark query.

    Args:
        keyed_by: Columns without skew, such as the deduplication key. Duplicate checks on them
            need no pre-aggregation and share the scan used for counts and minimums.
    """
    exprs_by_key = defaultdict(list)
    for position, metric in enumerate(metrics):
        columns = () if metric.name == "row_count" else metric.columns
        agg_sql = AGGREGATES[metric.name].format(*quote_identifiers(columns))
        key = frozenset(columns if metric.name == "duplicate_count" else ())
        exprs_by_key[key].append(
            f"({position} AS position, double({agg_sql}) AS observed)"
        )

    shared_scan_key = frozenset(keyed_by)
    if shared_scan_key and shared_scan_key in exprs_by_key:
        exprs_by_key[shared_scan_key] = (
            exprs_by_key.pop(frozenset(), []) + exprs_by_key[shared_scan_key]
        )

    result_dfs = []
    for key, exprs in exprs_by_key.items():
        if not key:
            source_df = df
        elif key == shared_scan_key:
            null_flags_df = _reduce_to_null_flags(df, metrics, group_by)
            source_df = _count_value_occurrences(
                null_flags_df, keyed_by, group_by, keep_rows=True
            )
        else:
            source_df = _count_value_occurrences(df, sorted(key), group_by)
        totals_df = source_df.groupBy(quote_identifiers(group_by)).agg(
            F.expr(f"array({', '.join(exprs)}) AS _results")
        )
        result_dfs.append(
            totals_df.select(*quote_identifiers(group_by), F.inline("_results"))
        )
    return reduce(DataFrame.union, result_dfs)


def _count_value_occurrences(
    df: DataFrame,
    keys: Sequence[str],
    group_by: Sequence[str],
    *,
    keep_rows: bool = False,
) -> DataFrame:
    """Count the occurrences of each key within its group, as ``_copies``.

    Keys containing a null count as zero, since filtering them out could drop an entire group.
    With ``keep_rows``, all rows are retained and ``_copies`` is 2 on the second row of each
    non-null key and null elsewhere.
    """
    group_columns = quote_identifiers(dict.fromkeys([*keys, *group_by]))
    if not keep_rows:
        return df.groupBy(group_columns).agg(
            F.count_if(all_not_null(keys)).alias("_copies")
        )
    row_number = F.row_number().over(
        Window.partitionBy(group_columns).orderBy(F.lit(0))
    )
    return df.withColumn("_copies", F.when((row_number == 2) & all_not_null(keys), 2))


def _reduce_to_null_flags(
    df: DataFrame, metrics: Sequence[Metric], group_by: Sequence[str]
) -> DataFrame:
    """Replace columns used only in null checks with true or null, to reduce the data to sort."""
    null_check_columns = {
        name for m in metrics if m.name == "missing_count" for name in m.columns
    }
    value_columns = {
        name for m in metrics if m.name != "missing_count" for name in m.columns
    }
    flag_columns = sorted(null_check_columns - value_columns - set(group_by))
    return df.withColumns(
        {
            name: F.when(F.isnotnull(quote_identifier(name)), True)
            for name in flag_columns
        }
    )
