"""Decomposition of the growth in payment value between two years."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paymart.functions.keys import fingerprint
from paymart.functions.periods import is_calendar_month, year_of
from paymart.model import MEASURES, MONEY_TOTAL, PROFILE
from paymart.operators.frames import with_columns_evaluated_once
from paymart.plans.silver import to_cells

PAYER_SEGMENT = ("payer_region", "payer_age_group")


def decompose_value_growth(
    clean_rows: DataFrame,
    base_year: int,
    year: int,
    segment_cols: Sequence[str] = PAYER_SEGMENT,
) -> DataFrame:
    """Return each segment's value in both years and a price-volume-mix decomposition of the change.

    A profile is active in a year if its transaction count and value are both positive. Profiles active in only one
    year make up `lost_value` and `new_value`. The growth of retained profiles is the product of `volume_factor` (more
    payments), `mix_factor` (a shift to profiles with larger payments) and `ticket_factor` (larger payments within
    profiles, as a Paasche index). Rows with an invalid calendar month or a null measure are excluded.
    """
    period = F.col("anomes")
    profile_key = fingerprint("profile", *PROFILE)
    monthly = clean_rows.where(
        is_calendar_month(period) & year_of(period).isin(base_year, year)
    )
    rows = to_cells(
        with_columns_evaluated_once(monthly, {"valor": F.col("valor")}).dropna(
            subset=["valor", "quantidade"]
        )
    )

    def totals_if_active(target_year: int) -> Column:
        count, value = (
            F.sum(F.when(year_of(period) == target_year, F.col(name)))
            for name in MEASURES
        )
        return F.when(
            (count > 0) & (value > 0),
            F.struct(count.alias("count"), value.alias("value")),
        )

    def sum_value_where(totals_col: str, condition: Column) -> Column:
        return F.coalesce(
            F.sum(F.when(condition, F.col(f"{totals_col}.value"))), F.lit(0)
        ).cast(MONEY_TOTAL)

    def sum_retained(measure_expr: str) -> Column:
        return F.sum(F.when(was_active & is_active, F.expr(measure_expr))).cast(
            "double"
        )

    was_active = F.isnotnull("old")
    is_active = F.isnotnull("new")
    profiles = rows.withColumns(profile_key).groupBy(*segment_cols, *profile_key)
    active = profiles.agg(
        totals_if_active(base_year).alias("old"), totals_if_active(year).alias("new")
    ).where(was_active | is_active)
    volume_factor = sum_retained("new.count") / sum_retained("old.count")
    value_at_base_tickets = sum_retained("new.count * (double(old.value) / old.count)")
    return active.groupBy(*segment_cols).agg(
        sum_value_where("old", was_active).alias(f"value_{base_year}"),
        sum_value_where("new", is_active).alias(f"value_{year}"),
        sum_value_where("old", ~is_active).alias("lost_value"),
        sum_value_where("new", ~was_active).alias("new_value"),
        volume_factor.alias("volume_factor"),
        (value_at_base_tickets / sum_retained("old.value") / volume_factor).alias(
            "mix_factor"
        ),
        (sum_retained("new.value") / value_at_base_tickets).alias("ticket_factor"),
    )
