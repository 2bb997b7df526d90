"""Summary statistics that partially aggregate to a small, mergeable state before the shuffle."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakerefine.functions.columns import (
    all_finite,
    all_finite_positive,
    key_hash,
    quote_identifiers,
    quote_identifier,
)


def approx_distinct(columns: Sequence[str], precision: int = 14) -> Column:
    """Return an approximate distinct count aggregate over ``columns``, including nulls.

    The HyperLogLog sketch has ``2 ** precision`` registers. The default takes 16 KB per group and
    has a standard error of 0.8%; small counts are practically exact.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(key_hash(columns), precision))


def approx_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    column: str,
    quantiles: Mapping[str, float],
    rank_error: float = 0.0002,
) -> DataFrame:
    """Return the ``count`` and named approximate quantiles of a column's finite values per group.

    Each estimate is an input value whose rank is off by at most ``rank_error`` times the count.
    """
    value = F.col(quote_identifier(column))
    estimates = F.percentile_approx(
        value, list(quantiles.values()), int(1 / rank_error)
    )
    return (
        df.filter(all_finite(column))
        .groupBy(quote_identifiers(group_cols))
        .agg(
            F.count("*").alias("count"),
            *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
        )
    )


def binned_median(
    df: DataFrame, group_cols: Sequence[str], column: str, relative_error: float = 0.025
) -> DataFrame:
    """Return the ``count`` and approximate ``median`` of finite positive values per group.

    Uses a logarithmic histogram, which scales to many groups better than one sketch per group.
    """
    value = F.col(quote_identifier(column))
    bin_width = 2 * relative_error
    group_window = Window.partitionBy(quote_identifiers(group_cols))
    return (
        df.filter(all_finite_positive(column))
        .groupBy(
            *quote_identifiers(group_cols),
            F.rint(F.log(value) / bin_width).alias("bin"),
        )
        .agg(F.count("*").alias("in_bin"))
        .withColumn("count", F.sum("in_bin").over(group_window))
        .withColumn("so_far", F.sum("in_bin").over(group_window.orderBy("bin")))
        .filter("2 * so_far >= count AND 2 * (so_far - in_bin) < count")
        .select(
            *quote_identifiers(group_cols),
            "count",
            F.exp(F.col("bin") * bin_width).alias("median"),
        )
    )


def heavy_hitters(df: DataFrame, columns: Sequence[str], one_in: int) -> DataFrame:
    """Return value combinations found in at least ``1 / one_in`` of the rows, with ``count``."""
    counts_df = df.groupBy(quote_identifiers(columns)).count()
    return counts_df.filter(
        F.col("count") * one_in >= counts_df.agg(F.sum("count")).scalar()
    )
