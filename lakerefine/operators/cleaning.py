"""Row-level validation: one rule set for filtering, explaining and counting rejected rows."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakerefine.functions.calendar import Period
from lakerefine.functions.columns import FLOAT_TYPES, all_of, quote_identifier

# Rejection reasons and funnel step names reserved for the required-column and period checks.
_BUILT_IN_NAMES = {"missing", "required", "period", "year", "month"}


@dataclass(frozen=True)
class Cleaning:
    """Row-level validation rules.

    Attributes:
        time_column: The timestamp column that must fall within ``period``.
        required: Columns that may be neither null nor NaN. NaN passes ``x > 0`` in Spark, so a
            rule alone does not exclude it.
        rules: SQL conditions by name, all of which must be true.
    """

    time_column: str
    period: Period
    required: tuple[str, ...] = ()
    rules: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if conflicts := _BUILT_IN_NAMES & set(self.rules):
            raise ValueError(f"these names of rules are taken: {sorted(conflicts)}")

    def is_valid(self, df: DataFrame) -> Column:
        """Return a non-null boolean column that is true for rows that pass every check."""
        return F.expr(f"coalesce({all_of(self._conditions(df).values())}, false)")

    def accepted(self, df: DataFrame) -> DataFrame:
        return df.filter(all_of(self._conditions(df).values()))

    def rejected(self, df: DataFrame) -> DataFrame:
        """Return the invalid rows, with the names of the failed rules in ``reasons``.

        A rule that evaluates to null is reported only as ``missing``.
        """
        conditions = self._conditions(df)
        not_null_checks = [
            f"({condition}) IS NOT NULL" for condition in conditions.values()
        ]
        conditions["missing"] = all_of([conditions["missing"], *not_null_checks])
        violations = [
            F.when(F.expr(f"NOT ({sql})"), name) for name, sql in conditions.items()
        ]
        return df.filter(~self.is_valid(df)).withColumn(
            "reasons", F.concat_ws(",", *violations)
        )

    def funnel(self, deduped_df: DataFrame, raw_count_col: str) -> DataFrame:
        """Count the rows remaining after deduplication and each successive rule, in one pass.

        ``raw_count_col`` holds the number of raw rows that each deduplicated row represents.
        """
        time_col = quote_identifier(self.time_column)
        steps = {
            "required": F.expr(self._is_complete(deduped_df)),
            **{name: F.expr(rule) for name, rule in self.rules.items()},
            "year": F.year(time_col).isin(*self.period.years),
            "month": F.month(time_col).isin(*self.period.months),
        }
        counts = [F.coalesce(F.sum(raw_count_col), F.lit(0)), F.count("*")]
        cumulative_condition = F.lit(True)
        for condition in steps.values():
            cumulative_condition = cumulative_condition & condition
            counts.append(F.count_if(cumulative_condition))
        return (
            deduped_df.agg(F.array(*counts).alias("counts"))
            .select("counts", F.posexplode("counts").alias("step_no", "rows_left"))
            .select(
                "step_no",
                F.lit(["raw", "dedupe", *steps])[F.col("step_no")].alias("step"),
                "rows_left",
                F.expr("counts[greatest(step_no - 1, 0)] - rows_left AS rows_dropped"),
            )
        )

    def _conditions(self, df: DataFrame) -> dict[str, str]:
        in_period = self.period.contains(self.time_column)
        return {"missing": self._is_complete(df), **self.rules, "period": in_period}

    def _is_complete(self, df: DataFrame) -> str:
        float_cols = [
            n for n in self.required if isinstance(df.schema[n].dataType, FLOAT_TYPES)
        ]
        return all_of(
            [f"{quote_identifier(name)} IS NOT NULL" for name in self.required]
            + [f"NOT isnan({quote_identifier(name)})" for name in float_cols]
        )
