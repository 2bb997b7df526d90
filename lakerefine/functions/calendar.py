"""Date and time expressions. For TIMESTAMP_NTZ inputs, none depends on the session time zone."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakerefine.functions.columns import quote_identifier

ALL_MONTHS = tuple(range(1, 13))


def with_date_parts(
    df: DataFrame, time_column: str, parts: Sequence[str] = ("year", "month")
) -> DataFrame:
    """Add a column named after each requested date part: ``year``, ``month`` or ``day``."""
    return df.withColumns(
        {part: F.expr(f"{part}({quote_identifier(time_column)})") for part in parts}
    )


def between_dates(time_column: str, start: date, end: date) -> str:
    """Build a SQL predicate for ``start <= time < end`` that supports Parquet data skipping."""
    return f"{quote_identifier(time_column)} >= '{start}' AND {quote_identifier(time_column)} < '{end}'"


def seconds_between(start_column: str, end_column: str) -> Column:
    """Return the wall-clock difference between two timestamp columns in fractional seconds."""
    return (
        _interval_to_micros(
            f"{quote_identifier(end_column)} - {quote_identifier(start_column)}"
        )
        / 1e6
    )


def wall_clock_micros(time_column: str) -> Column:
    """Return the wall-clock microseconds since 1970-01-01 00:00."""
    return _interval_to_micros(
        f"CAST({quote_identifier(time_column)} AS TIMESTAMP_NTZ) - TIMESTAMP_NTZ '1970-01-01'"
    )


def _interval_to_micros(interval: str) -> Column:
    return F.expr(f"({interval}) DIV INTERVAL '0.000001' SECOND")


@dataclass(frozen=True)
class Period:
    """A time period covering the given months in each of the given years."""

    years: tuple[int, ...]
    months: tuple[int, ...] = ALL_MONTHS

    def __post_init__(self) -> None:
        if not self.years or not self.months or not set(self.months) <= set(ALL_MONTHS):
            raise ValueError(
                f"a period needs at least one year and months from 1 to 12: {self}"
            )

    def spans(self) -> list[tuple[date, date]]:
        """Return the period as half-open ``[start, end)`` date ranges, merging adjacent months."""
        spans: list[tuple[date, date]] = []
        for year in sorted(set(self.years)):
            for month in sorted(set(self.months)):
                start = date(year, month, 1)
                end = date(year + month // 12, month % 12 + 1, 1)
                if spans and spans[-1][1] == start:
                    start = spans.pop()[0]
                spans.append((start, end))
        return spans

    def contains(self, time_column: str) -> str:
        """Build a SQL predicate that matches timestamps within the period."""
        return " OR ".join(
            f"({between_dates(time_column, *span)})" for span in self.spans()
        )
