"""Combine multiple anomaly signals into one score per row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakerefine.functions.columns import quote_identifier
from lakerefine.operators.estimates import binned_median
from lakerefine.sources.scratch import materialize

# Median absolute deviation (MAD) of the standard normal distribution.
_NORMAL_MAD = 0.6745


def score_signals(
    df: DataFrame, signal_columns: Sequence[str], min_scale: float = 0.05
) -> DataFrame:
    """Add ``anomaly_score`` and ``main_signal``, and replace each signal with ``<signal>_z``.

    Signals should be 0 for a typical row, e.g. log(actual / expected), and null when unavailable.
    Each is divided by its robust standard deviation, floored at ``min_scale`` for signals that are
    almost always 0. The score is the Euclidean norm of the resulting z-scores.
    """
    df = materialize(df)
    deviations_df = (
        df.unpivot([], list(signal_columns), "signal", "value")
        .filter("value IS NOT NULL")
        .withColumn("size", F.greatest(F.abs("value") / _NORMAL_MAD, F.lit(min_scale)))
    )
    scales = dict(
        binned_median(deviations_df, ["signal"], "size")
        .select("signal", "median")
        .collect()
    )
    z_scores = {
        f"{name}_z": F.col(quote_identifier(name)) / scales.get(name, min_scale)
        for name in signal_columns
    }

    abs_z_scores = [F.coalesce(F.abs(z), F.lit(0.0)) for z in z_scores.values()]
    main_signal = F.when(F.col("_strongest") == 0, None)
    for name, abs_z in zip(signal_columns, abs_z_scores):
        main_signal = main_signal.when(abs_z == F.col("_strongest"), name)
    score = F.sqrt(sum(abs_z * abs_z for abs_z in abs_z_scores))
    return (
        df.withColumn("_strongest", F.greatest(F.lit(0.0), *abs_z_scores))
        .withColumns({"anomaly_score": score, "main_signal": main_signal, **z_scores})
        .drop("_strongest", *signal_columns)
    )
