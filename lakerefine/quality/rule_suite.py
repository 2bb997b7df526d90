"""Evaluate a table of user-defined quality rules. An invalid rule must not block the others."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakerefine.quality.metrics import (
    AGGREGATES,
    COMPARISONS,
    PASSED_SQL,
    Metric,
    measure,
)
from lakerefine.sources.literal import create_local_df


def evaluate_rules(rules_df: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each rule's ``observed`` value and ``status`` (passed, failed or error).

    ``rules_df`` has ``rule_id``, ``table_name``, ``metric``, ``column_names``, ``op`` and
    ``threshold``. Only the distinct metric definitions are collected to build the query plan, and
    each metric is computed once regardless of how many rules use it.
    """
    is_well_formed = (
        F.col("table_name").isin(*tables)
        & F.col("metric").isin(*AGGREGATES)
        & F.col("op").isin(*COMPARISONS)
        & F.col("threshold").isNotNull()
        & ~F.isnan("threshold")
    )
    metric_cols = ["table_name", "metric", "column_names"]
    tagged_df = rules_df.withColumn(
        "tag", F.when(is_well_formed, F.to_json(F.struct(*metric_cols)))
    )

    metrics_by_table = defaultdict(dict)
    for row in (
        tagged_df.filter(is_well_formed)
        .select("tag", *metric_cols)
        .distinct()
        .collect()
    ):
        metric = Metric(row.metric, tuple(row.column_names or ()))
        if metric.problem(tables[row.table_name].schema) is None:
            metrics_by_table[row.table_name][row.tag] = metric

    results_df = create_local_df(
        rules_df.sparkSession, [], "measured string, observed double"
    )
    for table_name, metrics in metrics_by_table.items():
        observed_df = measure(tables[table_name], list(metrics.values()))
        tag = F.get(F.lit(list(metrics)), "position")
        results_df = results_df.union(observed_df.select(tag, "observed"))

    return tagged_df.join(results_df, F.expr("tag = measured"), "left").selectExpr(
        "rule_id",
        "observed",
        f"if(measured IS NULL, 'error', if({PASSED_SQL}, 'passed', 'failed')) AS status",
    )
