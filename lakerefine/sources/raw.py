"""Read and append raw input files, and split them by delivery date."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakerefine.functions.columns import quote_identifier


def read_raw(
    spark: SparkSession, *patterns: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read the Parquet files that match the glob patterns, inferring the schema if none is given.

    A pattern such as ``raw/*.parquet`` excludes incomplete uploads named ``*.parquet.tmp``.
    """
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(*patterns)


def append_raw(df: DataFrame, path: str) -> None:
    """Append ``df`` to a raw directory as new ``*.parquet`` files, e.g. to replay history."""
    df.write.mode("append").parquet(path)


def split_by_date(df: DataFrame, date_column: str) -> dict[date | None, DataFrame]:
    """Split ``df`` into one DataFrame per date, in ascending order with null first.

    Only the distinct dates are collected, so the result size is bounded by the date range. Each
    DataFrame's filter is pushed down to the Parquet scan.
    """
    dates = [
        row[0] for row in df.select(quote_identifier(date_column)).distinct().collect()
    ]
    dates.sort(key=lambda day: (day is not None, day))
    return {
        day: df.filter(F.col(quote_identifier(date_column)).eqNullSafe(day))
        for day in dates
    }
