"""Ticket size analytics. A row's *ticket* is its value divided by its number of payments."""

from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paymart.functions.keys import fingerprint
from paymart.model import CELL_KEYS, PROFILE
from paymart.operators.frames import with_columns_evaluated_once
from paymart.operators.joins import lookup_join
from paymart.operators.median import exact_median
from paymart.plans.silver import to_cells
from paymart.sources.scratch import materialize, materialize_scoped

_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
_FLOAT_TOLERANCE = 1e-12


def with_ticket(clean_rows: DataFrame) -> DataFrame:
    """Filter to rows with a positive value and quantity, and add the `ticket` column."""
    valid_rows = with_columns_evaluated_once(
        clean_rows, {"valor": F.col("valor")}
    ).where("valor > 0 AND quantidade > 0")
    return valid_rows.withColumn(
        "ticket", F.col("valor").cast("double") / F.col("quantidade")
    )


def find_outliers(
    clean_rows: DataFrame, factor: float = 10, min_rows: int = 10
) -> DataFrame:
    """Return rows whose ticket is more than `factor` times above or below their profile's exact median.

    Such outliers can indicate a misparsed decimal separator. Profiles with fewer than `min_rows` tickets are skipped.
    """
    profile_key = fingerprint("profile", *PROFILE)
    ratio = Fraction(str(factor))
    measure_cols = ["valor", "quantidade", "ticket"]

    def build_outliers() -> DataFrame:
        rows = materialize(
            to_cells(with_ticket(clean_rows), keep=measure_cols).withColumns(
                profile_key
            )
        )
        medians = exact_median(
            rows, list(profile_key), "ticket", min_rows, carry=["valor", "quantidade"]
        )
        return (
            lookup_join(rows, medians, list(profile_key), "inner")
            .where(
                (_compare_to_median(ratio) > 0) | (_compare_to_median(1 / ratio) < 0)
            )
            .select(*CELL_KEYS, *measure_cols, F.col("median").alias("median_ticket"))
        )

    return materialize_scoped(clean_rows.sparkSession, build_outliers)


def estimate_quantiles(clean_rows: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate the median and upper percentiles of ticket size per period and nature.

    Each estimate is an observed ticket whose rank is off by at most `rank_error` times the group's row count.
    """
    estimates = F.percentile_approx(
        "ticket", list(_QUANTILES.values()), round(1 / rank_error)
    )
    groups = with_ticket(clean_rows).groupBy("anomes", "natureza")
    return groups.agg(
        F.count("*").alias("row_count"),
        *[estimates[index].alias(name) for index, name in enumerate(_QUANTILES)],
    )


def _compare_to_median(ratio: Fraction) -> Column:
    """Return a column with the same sign as `ticket - ratio * median`.

    Floating-point comparison is unreliable near equality, such as 5.70 versus 10 * 0.57. In that case the three
    underlying fractions are cross-multiplied in integer cents, falling back to doubles if 38 digits overflow.
    """

    def decimal_product(*factors: Column) -> Column:
        return reduce(
            F.try_multiply, [factor.cast("decimal(38,0)") for factor in factors]
        )

    cents, lower_cents, upper_cents = (
        F.col(f"{prefix}valor") * 100 for prefix in ("", "lower.", "upper.")
    )
    count, lower_count, upper_count = (
        F.col(f"{prefix}quantidade") for prefix in ("", "lower.", "upper.")
    )
    median_numerator = F.try_add(
        decimal_product(lower_cents, upper_count),
        decimal_product(upper_cents, lower_count),
    )
    exact_diff = F.try_subtract(
        decimal_product(F.lit(2 * ratio.denominator), cents, lower_count, upper_count),
        decimal_product(F.lit(ratio.numerator), count, median_numerator),
    )
    approx_diff = F.col("ticket") - F.col("median") * float(ratio)
    return F.coalesce(
        F.when(
            F.abs(approx_diff) < _FLOAT_TOLERANCE * F.col("ticket"),
            exact_diff.cast("double"),
        ),
        approx_diff,
    )
