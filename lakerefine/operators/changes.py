"""Change tracking: upsert previews, SCD Type 2 history and point-in-time totals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakerefine.functions.columns import quote_identifiers, quote_identifier
from lakerefine.operators.dedupe import dedupe


def preview_upsert(
    target_df: DataFrame, source_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Dry-run an upsert between two deduplicated tables, returning one row per merged row.

    The result has the keys, ``action`` (``kept``, ``inserted`` or ``updated``) and the structs
    ``old`` and ``new`` of the non-key columns. Keys that contain a null never match.
    """
    values = F.struct(
        *quote_identifiers(name for name in target_df.columns if name not in keys)
    )
    old_df = target_df.select(*quote_identifiers(keys), values.alias("old"))
    new_df = source_df.select(*quote_identifiers(keys), values.alias("new"))
    action = (
        F.when(F.col("new").isNull(), "kept")
        .when(F.col("old").isNull(), "inserted")
        .otherwise("updated")
    )
    return old_df.join(new_df, list(keys), "full").select(
        *quote_identifiers(keys),
        action.alias("action"),
        "old",
        F.coalesce("new", "old").alias("new"),
    )


def version_history(
    df: DataFrame,
    keys: Sequence[str],
    as_of_col: str,
    tracked_cols: Sequence[str],
    prefer: Sequence[str] = (),
) -> DataFrame:
    """Build each key's SCD Type 2 history, with ``version_no``, ``valid_from`` and ``valid_to``.

    A new version starts whenever a tracked column differs from the previous snapshot. The input is
    first deduplicated by key and ``as_of_col``, so if that column is a date, each key's window has
    at most one row per day, however many duplicates arrived.
    """
    snapshots_df = dedupe(df, [*keys, as_of_col], prefer, values=tracked_cols)
    key_window = Window.partitionBy(quote_identifiers(keys)).orderBy(as_of_col)
    state = F.struct(*quote_identifiers(tracked_cols))
    return (
        snapshots_df.withColumn(
            "_changed", ~state.eqNullSafe(F.lag(state).over(key_window))
        )
        .filter("_changed")
        .select(
            *quote_identifiers([*keys, *tracked_cols]),
            F.row_number().over(key_window).alias("version_no"),
            F.col(as_of_col).alias("valid_from"),
            F.lead(as_of_col).over(key_window).alias("valid_to"),
        )
    )


def totals_over_time(
    history_df: DataFrame, group_cols: Sequence[str], amount_col: str
) -> DataFrame:
    """Return each group's point-in-time ``count`` and ``total`` for every change date ``as_of``.

    ``history_df`` comes from :func:`version_history`. It is aggregated to one subtotal per group
    and validity interval, and each date sums the intervals that cover it. Nothing is subtracted,
    so a total is null, NaN, infinite or very large exactly when a direct sum would be.
    """
    intervals_df = history_df.groupBy(
        *quote_identifiers(group_cols), "valid_from", "valid_to"
    ).agg(
        F.count("*").alias("n"),
        F.sum(quote_identifier(amount_col)).cast("double").alias("part"),
    )
    change_dates = "array_compact(array_union(spans.valid_from, spans.valid_to))"
    active_intervals = "filter(spans, s -> s.valid_from <= as_of AND (s.valid_to > as_of) IS NOT FALSE)"
    return (
        intervals_df.groupBy(quote_identifiers(group_cols))
        .agg(
            F.expr(
                "sort_array(collect_list(struct(valid_from, valid_to, n, part))) AS spans"
            )
        )
        .selectExpr("*", f"explode({change_dates}) AS as_of")
        .selectExpr(
            *quote_identifiers(group_cols),
            "as_of",
            f"aggregate({active_intervals}.n, 0L, (a, b) -> a + b) AS count",
            f"aggregate({active_intervals}.part, double(NULL), (a, b) -> coalesce(a + b, a, b)) AS total",
        )
    )
