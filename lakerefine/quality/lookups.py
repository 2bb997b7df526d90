"""Referential integrity checks: find IDs that are missing from their lookup tables."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakerefine.functions.columns import quote_identifier


def find_unknown_ids(
    df: DataFrame, known: Mapping[str, DataFrame], measures: Mapping[str, Column]
) -> DataFrame:
    """Return one row per ``column_name`` and non-null ``unknown_id``, with aggregated measures.

    ``known`` maps ID columns, all of the same type, to single-column lookup tables. The input is
    scanned once and aggregated by ID before the anti join, so frequent IDs do not skew the join.
    """
    id_structs = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.col(quote_identifier(name)).alias("unknown_id"),
        )
        for name in known
    ]
    observed_ids_df = (
        df.select("*", F.inline(F.array(*id_structs)))
        .filter(F.col("unknown_id").isNotNull())
        .groupBy("column_name", "unknown_id")
        .agg(*(expr.alias(name) for name, expr in measures.items()))
    )
    lookup_dfs = [
        lookup_df.toDF("unknown_id").withColumn("column_name", F.lit(name))
        for name, lookup_df in known.items()
    ]
    return observed_ids_df.join(
        reduce(DataFrame.union, lookup_dfs), ["column_name", "unknown_id"], "left_anti"
    )
