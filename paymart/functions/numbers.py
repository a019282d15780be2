"""Numeric string parsing, and arithmetic that handles nulls, division by zero and overflow."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
FLOAT_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def locale_decimal(
    text: Column,
    dtype: str = "decimal(18,2)",
    *,
    group: str = ".",
    point: str = ",",
    strict: bool = False,
) -> Column:
    """Parse a locale-formatted number such as `1.234,56`, ignoring grouping separators and ASCII whitespace.

    Rounds half away from zero. Invalid or out-of-range values return null, or fail the job if `strict`.
    """
    normalized = F.replace(F.replace(text, F.lit(group)), F.lit(point), F.lit("."))
    # Embedded whitespace is rare, so only run the regex on values that fail the direct cast.
    parsed = F.coalesce(
        normalized.try_cast(dtype),
        F.regexp_replace(normalized, r"\s", "").try_cast(dtype),
    )
    if not strict:
        return parsed
    parse_error = F.raise_error(F.concat(F.lit(f"not readable as {dtype}: "), text))
    return F.when(text.isNotNull(), F.coalesce(parsed, parse_error))


def has_decimal_dot(text: Column) -> Column:
    """Check whether the text has no comma and ends in a dot and one or two digits, ignoring whitespace."""
    return ~text.contains(",") & text.rlike(r"\.\s*[0-9]\s*(?:[0-9]\s*)?\z")


def parse_strict_integer(text: Column, dtype: str) -> Column:
    """Parse an optionally signed digit string as `dtype`. Anything else, including padded text, returns null."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast(dtype))


def decimal_literal(value: float) -> Column:
    """Convert a float such as 0.07 to a decimal literal rather than the nearest double, for exact comparisons."""
    return F.lit(Decimal(str(value)))


def wide_type(dtype: str) -> str:
    """Return the maximum-precision decimal type with the same scale as an integer or decimal type."""
    scale = dtype.removesuffix(")").partition(",")[2] or 0
    return f"decimal(38,{scale})"


def wide_sum(values: Column, dtype: str) -> Column:
    """Sum `dtype` values as their `wide_type`, so that a large amount and its reversal cancel in any order."""
    decimals = values if dtype.startswith("decimal") else values.cast("decimal(19,0)")
    return F.try_sum(decimals).cast(wide_type(dtype))


def exact_sum(values: Column, dtype: str) -> Column:
    """Return the `wide_sum` cast to `dtype`, or null on overflow."""
    return wide_sum(values, dtype).try_cast(dtype)


def null_safe_add(left: Column, right: Column) -> Column:
    """Add two values with SQL SUM semantics: ignore nulls, and return null if both are null."""
    return F.coalesce(left + right, left, right)


def share(part: Column, total: Column) -> Column:
    """Return `part / total` as a double: 0 if `total` is 0, otherwise null if either is null."""
    return F.when(total == 0, 0.0).otherwise(part.cast("double") / total.cast("double"))


def per_unit(amount: Column, units: Column) -> Column:
    """Return `amount / units` as a double, or null if `units` is not positive."""
    return F.when(units > 0, amount.cast("double") / units)
