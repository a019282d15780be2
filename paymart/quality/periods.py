"""Scope, validity and coverage checks for the period column."""

import logging
from collections.abc import Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paymart.functions.periods import Scope, has_period_format, is_calendar_month
from paymart.model import SCOPE
from paymart.operators.frames import run_concurrently, literal_rows, union_tagged

logger = logging.getLogger(__name__)

_SCOPE_CHECK_TYPES = ("string", "string", "string", "bigint", "boolean")


class ScopeCheckResult(NamedTuple):
    """The range of periods found in a dataset, and whether it is in scope."""

    dataset: str
    min_anomes: str | None
    max_anomes: str | None
    row_count: int
    passed: bool


class OutOfScopeError(ValueError):
    """Raised when a dataset has no periods or has periods outside the scope."""

    def __init__(self, result: ScopeCheckResult, scope: Scope) -> None:
        found = (
            "no periods"
            if result.min_anomes is None
            else f"periods {result.min_anomes} to {result.max_anomes}"
        )
        super().__init__(
            f"{result.dataset} holds {found} in {result.row_count} rows; the scope is {scope}"
        )
        self.verdict = result


def count_rows_by_period(df: DataFrame) -> DataFrame:
    """Return the `row_count` per period (cast to string), so downstream checks run once per period, not per row."""
    counts = df.groupBy("anomes").agg(F.count("*").alias("row_count"))
    return counts.withColumn("anomes", F.col("anomes").cast("string"))


def validate_scope(
    dataset: str, df: DataFrame, scope: Scope = SCOPE
) -> ScopeCheckResult:
    """Validate periods before modelling, raising `OutOfScopeError` if there are none or any is out of scope."""
    min_period, max_period, count = (
        count_rows_by_period(df)
        .agg(F.min("anomes"), F.max("anomes"), F.sum("row_count"))
        .collect()[0]
    )
    passed = (
        min_period is not None
        and scope.first <= min_period
        and max_period <= scope.last
    )
    result = ScopeCheckResult(dataset, min_period, max_period, count or 0, passed)
    if not passed:
        raise OutOfScopeError(result, scope)
    return result


def run_scope_checks(
    datasets: Mapping[str, DataFrame], scope: Scope = SCOPE
) -> DataFrame:
    """Run `validate_scope` on every dataset. Failures are logged as errors and included in the results."""

    def check_dataset(dataset: str, df: DataFrame) -> ScopeCheckResult:
        try:
            return validate_scope(dataset, df, scope)
        except OutOfScopeError as error:
            logger.error("refused: %s", error)
            return error.verdict

    spark = next(iter(datasets.values())).sparkSession
    results = run_concurrently(
        spark, [partial(check_dataset, *dataset) for dataset in datasets.items()]
    )
    return literal_rows(
        spark,
        results,
        dict(zip(ScopeCheckResult._fields, _SCOPE_CHECK_TYPES, strict=True)),
    )


def check_period_validity(
    datasets: Mapping[str, DataFrame], scope: Scope = SCOPE
) -> DataFrame:
    """Count the rows in each dataset whose period is null, out of scope, malformed or not a valid calendar month."""
    period = F.col("anomes")
    conditions = {
        "row_count": F.lit(True),
        "null_periods": period.isNull(),
        "rows_outside_scope": ~scope.contains(period),
        "invalid_format": ~has_period_format(period),
        "invalid_month": has_period_format(period) & ~is_calendar_month(period),
    }

    def count_rows_where(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("row_count"))), F.lit(0))

    counts = [
        count_rows_where(condition).alias(name)
        for name, condition in conditions.items()
    ]
    return union_tagged(
        {name: count_rows_by_period(df).agg(*counts) for name, df in datasets.items()},
        "dataset",
    )


def check_period_coverage(
    time_dimension: DataFrame, clean_df: DataFrame, scope: Scope = SCOPE
) -> DataFrame:
    """Return a one-row summary of the time dimension's period range and its out-of-scope and missing period counts."""
    period = F.col("anomes")
    is_member = F.col("is_member")
    combined_df = union_tagged(
        {"dimension": time_dimension.select(period), "clean": clean_df.select(period)},
        "side",
    )
    periods = (
        combined_df.where(period.isNotNull())
        .groupBy(period)
        .agg(F.expr("any(side = 'dimension') AS is_member"))
    )
    months_covered = F.count_if(
        is_member & scope.contains(period) & is_calendar_month(period)
    )
    return periods.agg(
        F.min(F.when(is_member, period)).alias("min_anomes"),
        F.max(F.when(is_member, period)).alias("max_anomes"),
        F.count_if(is_member).alias("distinct_months"),
        F.count_if(is_member & ~scope.contains(period)).alias("outside_scope"),
        (scope.month_count - months_covered).alias("missing_months"),
        F.count_if(~is_member).alias("unmatched_clean_periods"),
    )
