"""Outlier thresholds computed by sigma clipping on a log scale."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakerefine.functions.columns import (
    all_finite_positive,
    quote_identifiers,
    quote_identifier,
)
from lakerefine.operators.joins import GroupFacts
from lakerefine.sources.scratch import materialize

VALUES_PER_TASK = 200_000

# ``x`` is the log of a value and ``n`` its row count. Sums are centred on the group's previous mean
# to keep the variance numerically stable.
_SUMS = {
    "kept_rows": "sum(n)",
    "s1": "sum(n * (x - mean))",
    "s2": "sum(n * pow(x - mean, 2))",
}
_MOMENTS = {
    "mean": "mean + s1 / kept_rows",
    "deviation": "sqrt(greatest(s2 / kept_rows - pow(s1 / kept_rows, 2), 0))",
}
# Prevents floating-point error from clipping a group whose values are all equal.
_TOLERANCE = 1e-6


def sigma_clipped_limits(
    df: DataFrame,
    groups: Sequence[str],
    column: str,
    sigmas: float = 3.0,
    passes: int = 10,
    values_per_task: int = VALUES_PER_TASK,
) -> DataFrame:
    """Compute ``typical`` and ``upper_limit`` per group from a column's finite positive values.

    Each pass permanently drops values whose log is more than ``sigmas`` standard deviations from
    the mean of the remaining logs. ``kept_rows`` and ``dropped_rows`` hold the final row counts.

    The input is scanned once and aggregated to counts per distinct value. For low-cardinality data
    such as monetary amounts, all passes run in one stage. If any group has more than
    ``values_per_task`` distinct values, each pass uses an aggregation and a join instead, to
    distribute that group across the cluster.
    """
    counts_df = materialize(
        df.filter(all_finite_positive(column))
        .groupBy(*quote_identifiers(groups), quote_identifier(column))
        .agg(F.count("*").alias("n"))
        .select(
            *quote_identifiers(groups), F.log(quote_identifier(column)).alias("x"), "n"
        )
    )
    stats_df = counts_df.groupBy(quote_identifiers(groups)).agg(
        F.sum("n").alias("all_rows"),
        F.avg("x").alias("mean"),
        F.count("*").alias("values"),
    )
    stats_lookup = GroupFacts.of(stats_df, groups, "values")
    has_large_group = not stats_lookup.facts.filter(
        F.col("values") > values_per_task
    ).isEmpty()
    with_sums = _with_sums_by_join if has_large_group else _with_sums_by_window

    moments = {name: F.expr(sql) for name, sql in _MOMENTS.items()}
    inliers_df = stats_lookup.attach(counts_df)
    for _ in range(passes):
        inliers_df = (
            with_sums(inliers_df, groups)
            .withColumns(moments)
            .filter(f"abs(x - mean) <= {sigmas} * deviation + {_TOLERANCE}")
            .drop("deviation", *_SUMS)
        )
    return (
        _aggregate_sums(inliers_df, [*groups, "all_rows", "mean"])
        .withColumns(moments)
        .selectExpr(
            *quote_identifiers(groups),
            "kept_rows",
            "all_rows - kept_rows AS dropped_rows",
            "exp(mean) AS typical",
            f"exp(mean + {sigmas} * deviation) AS upper_limit",
        )
    )


def _aggregate_sums(values: DataFrame, groups: Sequence[str]) -> DataFrame:
    sums = [F.expr(f"{sql} AS {name}") for name, sql in _SUMS.items()]
    return values.groupBy(quote_identifiers(groups)).agg(*sums)


def _with_sums_by_window(values: DataFrame, groups: Sequence[str]) -> DataFrame:
    window = Window.partitionBy(quote_identifiers(groups))
    return values.withColumns(
        {name: F.expr(sql).over(window) for name, sql in _SUMS.items()}
    )


def _with_sums_by_join(values: DataFrame, groups: Sequence[str]) -> DataFrame:
    values = materialize(values)
    return GroupFacts.of(_aggregate_sums(values, groups), groups, "kept_rows").attach(
        values
    )
