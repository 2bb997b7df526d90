"""Reproducible stratified sampling with an exact sample size per stratum."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakerefine.functions.columns import key_hash, quote_identifiers
from lakerefine.operators.joins import GroupFacts

_BANDS = 4096


def stratified_sample(
    df: DataFrame, strata_cols: Sequence[str], one_in: int, seed: int = 0
) -> DataFrame:
    """Sample ``ceil(n / one_in)`` of each stratum's n distinct rows; add n as ``stratum_rows``.

    Rows with the lowest seeded hashes are selected, so the result is independent of input order.
    To avoid sorting a whole stratum, hashes are counted in buckets. Buckets below the cutoff are
    selected in full, and only the bucket containing the cutoff is ranked. Buckets are narrow near
    ``1 / one_in``, where the cutoff of any large stratum falls.
    """
    row_hash = key_hash(df.columns, seed)
    normalized_hash = row_hash / 2.0**64 + 0.5
    bucket = F.width_bucket(
        normalized_hash, F.lit(0.9 / one_in), F.lit(1.1 / one_in), F.lit(_BANDS)
    )

    stratum_window = Window.partitionBy(quote_identifiers(strata_cols))
    preceding_count = F.sum("count").over(stratum_window.orderBy("_band")) - F.col(
        "count"
    )
    cutoffs_df = (
        df.distinct()
        .withColumn("_band", bucket)
        .groupBy(*quote_identifiers(strata_cols), "_band")
        .count()
        .withColumn("stratum_rows", F.sum("count").over(stratum_window))
        .withColumn(
            "_places",
            F.expr(f"(stratum_rows + {one_in - 1}) DIV {one_in}") - preceding_count,
        )
        .filter(F.col("_places").between(1, F.col("count")))
        .select(
            *quote_identifiers(strata_cols),
            F.col("_band").alias("_cut"),
            "_places",
            "stratum_rows",
        )
    )

    bucket_window = Window.partitionBy(
        *quote_identifiers(strata_cols), "_band"
    ).orderBy(row_hash, *quote_identifiers(df.columns))
    return (
        GroupFacts.of(cutoffs_df, strata_cols, "stratum_rows")
        .attach(df.withColumn("_band", bucket))
        .filter("_band <= _cut")
        .distinct()
        # Give each row below the cutoff bucket its own window partition to avoid skew.
        .withColumn(
            "_band",
            F.when(F.expr("_band < _cut"), F.struct(*quote_identifiers(df.columns))),
        )
        .withColumn("_rank", F.row_number().over(bucket_window))
        .filter("_rank <= _places")
        .select(*quote_identifiers(df.columns), "stratum_rows")
    )
