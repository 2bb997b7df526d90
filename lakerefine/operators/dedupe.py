"""Deterministic deduplication that keeps one whole row per key."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType, VariantType

from lakerefine.functions.columns import quote_identifiers, quote_identifier


def dedupe(
    df: DataFrame,
    keys: Sequence[str],
    prefer: Sequence[str] = (),
    *,
    values: Sequence[str] | None = None,
    measures: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Keep the maximum row per key, ordered by ``prefer`` and then by the remaining columns.

    Null keys compare equal. Null values sort lowest and NaN highest. The remaining columns act as
    tie-breakers, so a retried task selects the same row. Partial aggregation emits one row per key
    from each task, so the duplicates of a hot key are never all shuffled to one partition.

    Args:
        values: The non-key columns to return; defaults to all. Columns after the last of them in
            the sort order cannot affect the result, and are neither read nor shuffled.
        measures: Additional aggregates over all rows of a key, computed in the same shuffle.
    """
    order_cols = [
        name for name in dict.fromkeys([*prefer, *df.columns]) if name not in keys
    ]
    value_cols = set(order_cols if values is None else values) - set(keys)
    order_cols = order_cols[
        : max((order_cols.index(name) + 1 for name in value_cols), default=0)
    ]

    measures = measures or {}
    # Build the struct before Spark sorts by key, so rows are copied whole, not field by field.
    packed_df = df.selectExpr(
        "*", f"struct({', '.join(quote_identifiers(order_cols))}) AS _row"
    )
    aggregated_df = packed_df.groupBy(quote_identifiers(keys)).agg(
        F.expr(f"{_max_row_sql(df.schema, order_cols)} AS _best"),
        *(measure.alias(name) for name, measure in measures.items()),
    )
    select_exprs = [
        (
            quote_identifier(name)
            if name in keys
            else f"_best.{quote_identifier(name)} AS {quote_identifier(name)}"
        )
        for name in df.columns
        if name in keys or name in value_cols
    ]
    return aggregated_df.selectExpr(*select_exprs, *quote_identifiers(measures))


def _max_row_sql(schema: StructType, order_cols: Sequence[str]) -> str:
    """Build SQL for the maximum ``_row``. Maps and variants are retained but not compared."""
    columns = quote_identifiers(order_cols)
    orderable_cols = quote_identifiers(
        name for name in order_cols if _is_orderable(schema[name].dataType)
    )
    if orderable_cols != columns:
        return f"max_by(_row, struct({', '.join(orderable_cols)}))"
    if len(columns) > 1:
        return "max(_row)"
    # Without a struct inside the aggregate, Spark can use hash rather than sort aggregation.
    return f"struct({', '.join(f'max({column}) AS {column}' for column in columns)})"


def _is_orderable(data_type: DataType) -> bool:
    if isinstance(data_type, StructType):
        return all(_is_orderable(field.dataType) for field in data_type)
    if isinstance(data_type, ArrayType):
        return _is_orderable(data_type.elementType)
    return not isinstance(data_type, (MapType, VariantType))
