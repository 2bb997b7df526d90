"""DuckDB SQL builders that produce the expected contract report for tests."""

from __future__ import annotations

HAS_ROWS_SQL = "SELECT 'row_count', '', '>', 0, count(*), count(*) > 0 FROM checked"


def report(table_name: str, source_sql: str, *checks: str) -> str:
    return f"""
    WITH checked AS (FROM {source_sql})
    SELECT '{table_name}' AS table_name, metric, column_names, op, threshold::DOUBLE AS threshold,
           observed::DOUBLE AS observed, coalesce(passed, false) AS passed
    FROM ({" UNION ALL ".join(checks)})
        AS checks(metric, column_names, op, threshold, observed, passed)
    """


def none_missing(column: str) -> str:
    return f"""SELECT 'missing_count', '{column}', '=', 0, count(*) - count({column}),
                      count(*) = count({column}) FROM checked"""


def least(column: str, op: str, threshold: float) -> str:
    return f"""SELECT 'min', '{column}', '{op}', {threshold}, min({column}),
                      min({column}) {op} {threshold} FROM checked"""


def unique(*columns: str) -> str:
    column_list = ",".join(columns)
    not_null_sql = " AND ".join(f"{name} IS NOT NULL" for name in columns)
    return f"""SELECT 'duplicate_count', '{column_list}', '=', 0, count(*), count(*) = 0
               FROM (SELECT {column_list} FROM checked WHERE {not_null_sql}
                     GROUP BY ALL HAVING count(*) > 1)"""
