"""Segment reports on payment flows, income and spending by region and age group."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paymart.functions.numbers import per_unit
from paymart.functions.periods import Scope
from paymart.functions.text import relabel
from paymart.model import AGE_GROUPS, MONEY_TOTAL, SCOPE
from paymart.operators.ranking import rank_within, share_within
from paymart.operators.star import ROLE, Star
from paymart.reports.business import TRANSACTIONS, VALUE, totals_by

# The source has no such classification; this one is an assumption that callers can override.
SPENDING_CLASSES = {
    "essential": ("ALIMENTAÇÃO", "MORADIA", "TRANSPORTE", "SAÚDE", "EDUCAÇÃO"),
    "non_essential": ("COMPRA", "LAZER"),
}

_MATRIX_COLUMNS = dict(
    zip(
        AGE_GROUPS,
        (
            "to_under_20",
            "to_20_29",
            "to_30_39",
            "to_40_49",
            "to_50_59",
            "to_60_plus",
            "to_not_informed",
        ),
        strict=True,
    )
)


def net_flows(star: Star, scope: Scope = SCOPE) -> DataFrame:
    """Compute outflows, inflows and net value (received minus paid) per region and age group."""

    def sum_for_role(role: str, measure: str) -> Column:
        return _sum_or_zero(F.col(ROLE) == role, measure)

    return (
        totals_by(star.per_role(), scope, "region", "age_group", ROLE)
        .groupBy("region", "age_group")
        .agg(
            sum_for_role("Payer", TRANSACTIONS).alias("paid_transactions"),
            sum_for_role("Receiver", TRANSACTIONS).alias("received_transactions"),
            sum_for_role("Payer", VALUE).cast(MONEY_TOTAL).alias("paid_value"),
            sum_for_role("Receiver", VALUE).cast(MONEY_TOTAL).alias("received_value"),
        )
        .withColumn(
            "net_value",
            (F.col("received_value") - F.col("paid_value")).cast(MONEY_TOTAL),
        )
    )


def age_flow_matrix(star: Star, scope: Scope = SCOPE) -> DataFrame:
    """Pivot monthly transaction counts with payer age groups as rows and receiver age groups as columns."""
    receiver_age = F.col("receiver_age_group")
    return (
        totals_by(star, scope, "anomes", "payer_age_group", "receiver_age_group")
        .groupBy("anomes", "payer_age_group")
        .agg(
            *[
                _sum_or_zero(receiver_age == group, TRANSACTIONS).alias(name)
                for group, name in _MATRIX_COLUMNS.items()
            ],
            _sum_or_zero(
                receiver_age.isNull() | ~receiver_age.isin(*AGE_GROUPS), TRANSACTIONS
            ).alias("to_other"),
        )
    )


def payer_segments_with_income(
    star: Star, indicators_df: DataFrame, scope: Scope = SCOPE
) -> DataFrame:
    """Rank each year's payer segments by transaction count and join the latest population and income as of that year."""
    year = F.col("ano")
    totals_df = totals_by(star, scope, "ano", "payer_region", "payer_age_group").drop(
        VALUE
    )
    ranked_df = totals_df.withColumn(
        "activity_rank", rank_within(["ano"], TRANSACTIONS)
    )
    indicator_history_df = indicators_df.select(
        "regiao",
        "faixa_etaria",
        year.alias("indicator_year"),
        F.lead(year)
        .over(Window.partitionBy("regiao", "faixa_etaria").orderBy(year))
        .alias("replaced_in"),
        F.col("populacao").alias("population"),
        F.col("renda_media").alias("mean_income"),
    )
    as_of_conditions = [
        F.col("payer_region") == F.col("regiao"),
        F.col("payer_age_group") == F.col("faixa_etaria"),
        year >= F.col("indicator_year"),
        F.isnull("replaced_in") | (year < F.col("replaced_in")),
    ]
    return ranked_df.join(indicator_history_df, as_of_conditions, "left").select(
        *ranked_df.columns,
        "indicator_year",
        "population",
        "mean_income",
        per_unit(F.col(TRANSACTIONS), F.col("population")).alias(
            "transactions_per_person"
        ),
    )


def spending_classes(
    star: Star,
    scope: Scope = SCOPE,
    classes: Mapping[str, Sequence[str]] = SPENDING_CLASSES,
) -> DataFrame:
    """Aggregate payments by payer age group and spending class. Unmapped purposes default to `unclassified`."""
    spending_class = relabel(F.col("purpose"), classes, otherwise=F.lit("unclassified"))
    return (
        totals_by(star, scope, "payer_age_group", "purpose")
        .groupBy("payer_age_group", spending_class.alias("spending_class"))
        .agg(
            F.sum(TRANSACTIONS).alias(TRANSACTIONS),
            F.sum(VALUE).cast(MONEY_TOTAL).alias(VALUE),
        )
        .withColumn("value_share", share_within(["payer_age_group"], VALUE))
    )


def _sum_or_zero(condition: Column, measure: str) -> Column:
    return F.coalesce(F.sum(F.when(condition, F.col(measure))), F.lit(0))
