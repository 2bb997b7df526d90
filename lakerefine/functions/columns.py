"""Expressions for missing values, keys and row sizes.

They are built as SQL strings because every ``Column`` operator costs a dozen calls into the
JVM, which adds up to seconds in jobs that issue many small queries.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    FloatType,
    NumericType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

FLOAT_TYPES = (FloatType, DoubleType)
_FIXED_WIDTH_TYPES = (
    NumericType,
    BooleanType,
    DateType,
    TimestampType,
    TimestampNTZType,
)


def quote_identifier(name: str) -> str:
    """Quote a name as a SQL identifier so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def quote_identifiers(names: Iterable[str]) -> list[str]:
    """Quote each name so that it resolves to a top-level column."""
    return [quote_identifier(name) for name in names]


def all_of(conditions: Iterable[str]) -> str:
    """Combine SQL conditions with AND."""
    return " AND ".join(f"({condition})" for condition in conditions) or "true"


def all_not_null(columns: Iterable[str]) -> Column:
    """Return true where all columns are non-null. Supports Parquet predicate pushdown."""
    return F.expr(all_of(f"{name} IS NOT NULL" for name in quote_identifiers(columns)))


def all_finite(*columns: str) -> Column:
    """Return false where any column is null, NaN or infinite. The result is never null."""
    return _all_finite_above("double('-inf')", columns)


def all_finite_positive(*columns: str) -> Column:
    return _all_finite_above("0", columns)


def key_hash(columns: Sequence[str], seed: int = 0) -> Column:
    """Return a 64-bit hash that distinguishes (null, x) from (x, null), unlike plain xxhash64."""
    hash_args = [
        str(seed),
        *quote_identifiers(columns),
        *(f"{name} IS NULL" for name in quote_identifiers(columns)),
    ]
    return F.expr(f"xxhash64({', '.join(hash_args)})")


def estimate_row_bytes(fields: Iterable[StructField]) -> Column:
    """Estimate the in-memory size of these columns per row, using actual string lengths."""
    size_exprs = ["8L"]
    for field in fields:
        size_exprs.append("8")
        if not isinstance(field.dataType, _FIXED_WIDTH_TYPES):
            size_exprs.append(
                f"coalesce(octet_length(string({quote_identifier(field.name)})), 0)"
            )
    return F.expr(" + ".join(size_exprs))


def _all_finite_above(lower_bound: str, columns: Iterable[str]) -> Column:
    # Spark orders NaN above infinity, so the upper bound excludes both.
    return F.expr(
        all_of(
            f"{x} IS NOT NULL AND {x} > {lower_bound} AND {x} < double('inf')"
            for x in quote_identifiers(columns)
        )
    )
