"""Robust regression for predicting a positive target from data with extreme outliers.

A model is a linear fit, optionally one per segment, multiplied by a learned factor for each
categorical column. Errors are measured as ratios, and a row with an extreme ratio gets zero weight,
whether the outlier is in its target or in one of its features.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakerefine.functions.columns import key_hash, quote_identifiers, quote_identifier
from lakerefine.operators.joins import GroupFacts

# The histogram range, which bounds the bin count. Values outside it are clamped to the edge bins.
SMALLEST, LARGEST = 1e-3, 1e7
_BINS_PER_LOG_UNIT = 6
# At this row count, a segment's own coefficients and the largest segment's have equal weight.
_EVEN_SEGMENT_ROWS = 5
# Rows whose absolute log residual exceeds this (about 4x) are excluded from category factors.
_OUTLIER_LOG_RATIO = 1.4
# Each category factor is shrunk towards 1 by this many pseudo-observations with zero residual.
_PRIOR_ROWS = 5


@dataclass(frozen=True)
class RobustModel:
    target: str
    features: tuple[str, ...]
    segments: tuple[str, ...]
    lines: GroupFacts
    default_line: list[float]
    factors: tuple[GroupFacts, ...] = ()

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        target: str,
        features: Sequence[str],
        segments: Sequence[str] = (),
        categories: Sequence[str] = (),
    ) -> RobustModel | None:
        """Fit on rows with a positive target and features; return ``None`` if there are none.

        One pass counts rows in logarithmic bins. Each segment's coefficients are then fitted to its
        bin centroids, whose number doesn't grow with the data. Smaller segments are shrunk more
        strongly towards the largest segment's coefficients. Each category takes one more pass.
        """
        clamped_exprs = [
            _clamp_sql(quote_identifier(name)) for name in (target, *features)
        ]
        bins = [
            F.expr(f"floor(ln({expr}) * {_BINS_PER_LOG_UNIT})")
            for expr in clamped_exprs
        ]
        centroid = F.expr(
            f"array({', '.join(f'avg({expr})' for expr in clamped_exprs)}) AS centroid"
        )
        histogram_df = train_df.groupBy(
            key_hash(segments).alias("_segment"), *bins
        ).agg(F.count("*").alias("rows"), centroid)
        coefs_df = (
            histogram_df.select("_segment", "rows", "centroid")
            .groupBy("_segment")
            .applyInPandas(
                _make_irls_fitter(), "_segment long, _rows long, _line array<double>"
            )
        )
        coef_lookup = GroupFacts.of(coefs_df, ["_segment"], "_rows")
        largest_segment = coef_lookup.facts.orderBy(F.desc("_rows"), "_segment").first()
        if largest_segment is None:
            return None
        model = cls(
            target,
            tuple(features),
            tuple(segments),
            coef_lookup,
            largest_segment["_line"],
        )
        for category in categories:
            model = model._with_factor(train_df, category)
        return model

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add predictions as ``output_col``, finite and positive even if features are null."""
        features = enumerate(quote_identifiers(self.features), start=1)
        terms = [f"_line[{index}] * coalesce({name}, 0)" for index, name in features]
        prediction = F.expr(" + ".join(["_line[0]", *terms]))
        clamped = F.when(prediction > 0, F.least(prediction, F.lit(1e300))).otherwise(
            SMALLEST
        )
        df = self._with_line(df).withColumn(output_col, clamped).drop("_line")
        adjusted = F.expr(f"{quote_identifier(output_col)} * coalesce(_factor, 1)")
        for factor in self.factors:
            df = (
                factor.attach(df, "left")
                .withColumn(output_col, adjusted)
                .drop("_rows", "_factor")
            )
        return df

    def _with_line(self, df: DataFrame) -> DataFrame:
        default_coefs = F.lit(self.default_line)
        if not self.segments:
            return df.withColumn("_line", default_coefs)
        shrinkage = 1 / (1 + (F.col("_rows") / _EVEN_SEGMENT_ROWS) ** 2)
        shrunk = F.zip_with(
            "_line", default_coefs, lambda x, prior: x + shrinkage * (prior - x)
        )
        coefs = F.coalesce(shrunk, default_coefs)
        segmented_df = df.withColumn("_segment", key_hash(self.segments))
        joined_df = self.lines.attach(segmented_df, "left")
        return joined_df.withColumn("_line", coefs).drop("_segment", "_rows")

    def _with_factor(self, train_df: DataFrame, category: str) -> RobustModel:
        log_residual = F.expr(f"ln({quote_identifier(self.target)} / _predicted)")
        inlier_filter = f"FILTER (WHERE abs(_miss) < {_OUTLIER_LOG_RATIO})"
        factor = F.expr(
            f"exp(sum(_miss) {inlier_filter} / (count(*) {inlier_filter} + {_PRIOR_ROWS})) AS _factor"
        )
        factors_df = (
            self.predict(train_df, "_predicted")
            .withColumn("_miss", log_residual)
            .groupBy(quote_identifier(category))
            .agg(F.count("*").alias("_rows"), factor)
        )
        return replace(
            self,
            factors=(*self.factors, GroupFacts.of(factors_df, [category], "_rows")),
        )


def _clamp_sql(expr: str) -> str:
    return f"least(greatest({expr}, {SMALLEST}D), {LARGEST}D)"


def _make_irls_fitter(iterations: int = 30) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Build an IRLS fitter with Tukey's biweight, as a closure so that it is pickled by value."""

    def weighted_median(values: np.ndarray, weights: np.ndarray) -> float:
        order = np.argsort(values)
        return values[order][
            np.searchsorted(np.cumsum(weights[order]), weights.sum() / 2)
        ]

    def fit_segment(bins_pdf: pd.DataFrame) -> pd.DataFrame:
        counts = bins_pdf["rows"].to_numpy()
        centroids = np.stack(bins_pdf["centroid"])
        target = centroids[:, 0]
        features = centroids[:, 1:]
        design = np.column_stack([np.ones(len(counts)), features])
        # Initialize from median ratios to down-weight feature outliers before they bias the fit.
        ratios = [
            weighted_median(target / feature, counts) / features.shape[1]
            for feature in features.T
        ]
        coefs = np.array([0.0, *ratios])
        for _ in range(iterations):
            predicted = np.clip(design @ coefs, SMALLEST, LARGEST)
            log_error = np.abs(np.log(target / predicted))
            cutoff = np.clip(
                6 * weighted_median(log_error, counts), 0.05, _OUTLIER_LOG_RATIO
            )
            sqrt_weight = (
                np.sqrt(counts)
                * np.clip(1 - (log_error / cutoff) ** 2, 0, None)
                / predicted
            )
            residual = sqrt_weight * (target - design @ coefs)
            coefs = (
                coefs
                + np.linalg.lstsq(design * sqrt_weight[:, None], residual, rcond=1e-9)[
                    0
                ]
            )
        return bins_pdf[["_segment"]].head(1).assign(_rows=counts.sum(), _line=[coefs])

    return fit_segment
