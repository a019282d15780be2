"""Time series reports on payment volume."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paymart.functions.numbers import share
from paymart.functions.periods import Scope, is_calendar_month, month_number, year_of
from paymart.functions.text import case_when
from paymart.model import MONEY_TOTAL, SCOPE
from paymart.operators.ranking import rank_within, share_within, total_within
from paymart.operators.star import Star
from paymart.reports.business import TRANSACTIONS, VALUE, totals_by

# Maps each time attribute to its rollup level, ordered from coarsest to finest grain.
_TIME_LEVELS = {"ano": "year", "trimestre": "quarter", "anomes": "month"}


def payer_age_by_month(star: Star, scope: Scope = SCOPE) -> DataFrame:
    """Return monthly totals per payer age group, ranked by transaction count within each month."""
    totals_df = totals_by(star, scope, "anomes", "payer_age_group")
    return totals_df.withColumn(
        "transaction_rank", rank_within(["anomes"], TRANSACTIONS)
    )


def monthly_growth(star: Star, scope: Scope = SCOPE) -> DataFrame:
    """Compute each payer region's MoM and YoY transaction growth, with rolling three-month and year-to-date totals.

    Windows use range frames over calendar months rather than row offsets, so missing months don't shift the lookback.
    """
    period = F.col("anomes")
    month_window = Window.partitionBy("payer_region").orderBy(month_number(period))
    ytd_window = Window.partitionBy("payer_region", year_of(period)).orderBy(period)

    def growth_rate(lag_months: int) -> Column:
        prior_transactions = F.sum(TRANSACTIONS).over(
            month_window.rangeBetween(-lag_months, -lag_months)
        )
        return F.try_divide(F.col(TRANSACTIONS), prior_transactions) - 1

    return totals_by(
        star.where("anomes", is_calendar_month), scope, "anomes", "payer_region"
    ).select(
        "anomes",
        "payer_region",
        TRANSACTIONS,
        growth_rate(1).alias("month_growth"),
        growth_rate(12).alias("year_growth"),
        F.sum(TRANSACTIONS)
        .over(month_window.rangeBetween(-2, 0))
        .alias("trailing_3_months"),
        F.sum(TRANSACTIONS).over(ytd_window).alias("year_to_date"),
    )


def period_rollup(star: Star, scope: Scope = SCOPE) -> DataFrame:
    """Compute in-scope monthly, quarterly, yearly and grand totals, per nature and across all natures."""
    time_cols = list(_TIME_LEVELS)
    grouping_sets = [
        [*time_cols[:depth], *nature]
        for depth in range(len(time_cols) + 1)
        for nature in (["nature"], [])
    ]
    time_level_cases = [
        (F.grouping(name) == 0, level) for name, level in reversed(_TIME_LEVELS.items())
    ]
    return (
        totals_by(star, scope, *time_cols, "nature")
        .groupingSets(grouping_sets, *time_cols, "nature")
        .agg(
            case_when(time_level_cases, F.lit("all")).alias("time_level"),
            (F.grouping("nature") == 1).alias("all_natures"),
            F.sum(TRANSACTIONS).alias(TRANSACTIONS),
            F.sum(VALUE).cast(MONEY_TOTAL).alias(VALUE),
        )
        .select("time_level", *time_cols, "all_natures", "nature", TRANSACTIONS, VALUE)
    )


def channel_adoption(star: Star, scope: Scope = SCOPE) -> DataFrame:
    """Compute each channel's monthly share of transactions, per payer age group and overall."""
    overall_share = share(
        total_within(["anomes", "channel"], TRANSACTIONS),
        total_within(["anomes"], TRANSACTIONS),
    )
    totals_df = totals_by(star, scope, "anomes", "payer_age_group", "channel").drop(
        VALUE
    )
    # Repartition by month so that all three windows share a single shuffle.
    return totals_df.repartition("anomes").withColumns(
        {
            "group_share": share_within(["anomes", "payer_age_group"], TRANSACTIONS),
            "overall_share": overall_share,
        }
    )
