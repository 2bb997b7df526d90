"""Exact per-column statistics for choosing data quality thresholds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from lakerefine.functions.columns import quote_identifier
from lakerefine.sources.literal import create_local_df


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with null, NaN and distinct counts, plus min and max if numeric.

    A single scan unpivots each row into one record per column, with a slot for each data type, and
    pre-aggregates value counts before the shuffle. All statistics are derived from those counts.
    """
    data_types = dict.fromkeys(field.dataType for field in df.schema)
    slots = {
        data_type: f"slot_{position}" for position, data_type in enumerate(data_types)
    }
    column_structs = [
        F.struct(
            F.lit(position).alias("position"),
            *(
                (
                    F.col(quote_identifier(field.name))
                    if data_type == field.dataType
                    else F.lit(None).cast(data_type)
                ).alias(slot)
                for data_type, slot in slots.items()
            ),
        )
        for position, field in enumerate(df.schema)
    ]
    value_counts_df = (
        df.select(F.inline(F.array(*column_structs)))
        .groupBy("position", *slots.values())
        .count()
    )

    has_value = F.expr(" OR ".join(f"{slot} IS NOT NULL" for slot in slots.values()))
    numeric_cols = [
        F.col(slot)
        for data_type, slot in slots.items()
        if isinstance(data_type, NumericType)
    ]
    numeric_value = F.coalesce(
        *(value.cast("double") for value in [*numeric_cols, F.lit(None)])
    )
    stats_df = value_counts_df.groupBy("position").agg(
        F.sum(F.when(~has_value, F.col("count"))).alias("null_count"),
        F.sum(F.when(F.isnan(numeric_value), F.col("count"))).alias("nan_count"),
        F.count_if(has_value).alias("distinct_count"),
        F.min(F.when(~F.isnan(numeric_value), numeric_value)).alias("min_value"),
        F.max(F.when(~F.isnan(numeric_value), numeric_value)).alias("max_value"),
    )
    column_names_df = create_local_df(
        df.sparkSession, enumerate(df.columns), "position int, column_name string"
    )
    return (
        column_names_df.join(stats_df, "position", "left")
        .drop("position")
        .fillna(0, ["null_count", "nan_count", "distinct_count"])
    )
