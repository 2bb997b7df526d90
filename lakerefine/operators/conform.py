"""Conform data with a legacy or external schema to a target schema, and detect schema drift."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType, IntegralType, StructField, StructType

from lakerefine.functions.columns import quote_identifier


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast columns to match ``schema``.

    Missing columns are filled with null and extra columns are dropped. A value that the target type
    cannot represent, such as 1.5 or NaN in an integer column, becomes null rather than changing.
    """
    return df.select(*(_cast_column(df, field).alias(field.name) for field in schema))


def detect_schema_drift(df: DataFrame, schema: StructType) -> DataFrame:
    """Dry-run :func:`conform_to_schema` in one scan, returning a row per column in either schema.

    ``change`` is ``none``, ``retyped``, ``absent`` or ``surplus``. ``value_count`` counts the
    column's non-null values, and ``lost_count`` those that conforming would drop or set to null.
    """
    expected_types = {field.name: field.dataType.simpleString() for field in schema}
    actual_types, column_reports = dict(df.dtypes), []
    for name in {**expected_types, **actual_types}:
        original = (
            F.col(quote_identifier(name)) if name in actual_types else F.lit(None)
        )
        conformed = (
            _cast_column(df, schema[name]) if name in expected_types else F.lit(None)
        )
        column_reports.append(
            F.struct(
                F.lit(name).alias("column_name"),
                F.lit(expected_types.get(name)).cast("string").alias("expected_type"),
                F.lit(actual_types.get(name)).cast("string").alias("found_type"),
                F.lit(
                    _classify_change(expected_types.get(name), actual_types.get(name))
                ).alias("change"),
                F.count(original).alias("value_count"),
                (F.count(original) - F.count(conformed)).alias("lost_count"),
            )
        )
    return df.agg(F.array(*column_reports).alias("columns")).select(F.inline("columns"))


def _classify_change(expected_type: str | None, actual_type: str | None) -> str:
    if expected_type is None:
        return "surplus"
    if actual_type is None:
        return "absent"
    return "none" if expected_type == actual_type else "retyped"


def _cast_column(df: DataFrame, field: StructField) -> Column:
    if field.name not in df.columns:
        return F.lit(None).cast(field.dataType)
    value = F.col(quote_identifier(field.name))
    source_type = df.schema[field.name].dataType
    if source_type == field.dataType:
        return value
    converted = value.try_cast(field.dataType)
    if isinstance(source_type, FractionalType) and isinstance(
        field.dataType, IntegralType
    ):
        # Casting 2^63 saturates to the maximum bigint, which still passes the equality check.
        return F.when((converted == value) & (value < 2.0**63), converted)
    return converted
