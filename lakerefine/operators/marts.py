"""Dashboard aggregates: multiple single-key data marts computed in one scan, and cubes."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakerefine.functions.columns import quote_identifiers, quote_identifier


@dataclass(frozen=True)
class Mart:
    """An aggregate table with one key and one additive measure. Null keys form their own group.

    Attributes:
        key: The name of the key column.
        group_by: The SQL expression for the grouping key.
        measure: The name of the measure column.
        sum_of: The SQL expression to sum, ignoring nulls. If omitted, rows are counted.
    """

    name: str
    key: str
    group_by: str
    measure: str
    sum_of: str | None = None

    def __post_init__(self) -> None:
        if not (self.name.isascii() and self.name.isidentifier()):
            raise ValueError(f"{self.name!r} cannot name a folder and a database table")

    def totals(self, df: DataFrame) -> DataFrame:
        grouped = df.groupBy(
            F.expr(f"({self.group_by}) AS {quote_identifier(self.key)}")
        )
        return grouped.agg(
            F.expr(f"{self.aggregate} AS {quote_identifier(self.measure)}")
        )

    def report(self, df: DataFrame) -> DataFrame:
        """Return the totals sorted by key ascending, nulls first. Stored marts skip this sort."""
        return self.totals(df).orderBy(quote_identifier(self.key))

    @property
    def aggregate(self) -> str:
        return "count(*)" if self.sum_of is None else f"sum({self.sum_of})"

    def pick(self, summary_df: DataFrame) -> DataFrame:
        """Select this mart's rows from a :func:`summarize` result."""
        return summary_df.filter(f"mart = '{self.name}'").selectExpr(
            f"{self.name}_key AS {quote_identifier(self.key)}",
            f"{self.name}_measure AS {quote_identifier(self.measure)}",
        )


def summarize(
    df: DataFrame, marts: Sequence[Mart], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute all marts in one scan and one shuffle, optionally split by ``group_cols``."""
    keys = {f"{mart.name}_key": F.expr(mart.group_by) for mart in marts}
    when_clauses = " ".join(
        f"WHEN grouping({mart.name}_key) = 0 THEN '{mart.name}'" for mart in marts
    )
    measures = [F.expr(f"{mart.aggregate} AS {mart.name}_measure") for mart in marts]
    return (
        df.withColumns(keys)
        .groupingSets(
            [[*quote_identifiers(group_cols), key] for key in keys],
            *quote_identifiers(group_cols),
            *keys,
        )
        .agg(F.expr(f"CASE {when_clauses} END AS mart"), *measures)
    )


def merge_subtotals(subtotals_df: DataFrame, marts: Sequence[Mart]) -> DataFrame:
    """Roll up a :func:`summarize` result that was split by ``group_cols`` into overall totals."""
    dtypes = dict(subtotals_df.dtypes)
    measures = [f"{mart.name}_measure" for mart in marts]
    return subtotals_df.groupBy("mart", *(f"{mart.name}_key" for mart in marts)).agg(
        *(F.expr(f"CAST(sum({name}) AS {dtypes[name]}) AS {name}") for name in measures)
    )


def stack_marts(marts: Mapping[str, DataFrame]) -> DataFrame:
    """Union (key, measure) tables into ``mart``, ``group_key`` (string) and ``measure`` columns."""
    mart_dfs = [
        df.select(F.lit(name), *quote_identifiers(df.columns))
        .toDF("mart", "key", "measure")
        .selectExpr("mart", "string(key) AS group_key", "double(measure) AS measure")
        for name, df in marts.items()
    ]
    return reduce(DataFrame.union, mart_dfs)


def labelled_cube(
    df: DataFrame, dimensions: Mapping[str, str], measures: Mapping[str, Column]
) -> DataFrame:
    """Compute a cube of additive measures over ``dimensions``, which maps labels to columns.

    ``grouped_by`` lists the labels in each row's grouping set, or ``all`` for the grand total, to
    distinguish null values from rolled-up dimensions. The input is pre-aggregated at the finest
    grain, so its rows are not replicated for each grouping set.
    """
    columns = list(dimensions.values())
    aggregated_df = df.groupBy(*columns).agg(
        *(expr.alias(name) for name, expr in measures.items())
    )
    labels = [
        F.when(F.grouping(column) == 0, label) for label, column in dimensions.items()
    ]
    grouping_label = F.when(F.grouping_id() == 2 ** len(columns) - 1, "all").otherwise(
        F.concat_ws(",", *labels)
    )
    return (
        aggregated_df.cube(*columns)
        .agg(
            grouping_label.alias("grouped_by"),
            *(F.sum(name).alias(name) for name in measures),
        )
        .select("grouped_by", *columns, *measures)
    )
