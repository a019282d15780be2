"""Payment reports by payer, receiver, purpose and nature."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paymart.functions.numbers import per_unit
from paymart.functions.periods import Scope
from paymart.model import MEASURES, SCOPE, SNAPSHOT_MONTH
from paymart.operators.ranking import (
    ascending_order,
    descending_measure_order,
    bucket_minor_labels,
    top_k,
    filter_top_ranks,
)
from paymart.operators.star import ROLE, Star

TRANSACTIONS = "total_transactions"
VALUE = "total_value_brl"


def totals_by(star: Star, scope: Scope, *attributes: str) -> DataFrame:
    """Aggregate in-scope transaction count and value by the given dimension attributes."""
    return star.where("anomes", scope.contains).totals(*attributes)


def monthly_totals(star: Star, scope: Scope = SCOPE) -> DataFrame:
    """Return totals for each period with payments, in chronological order."""
    return totals_by(star, scope, "anomes").orderBy("anomes")


def payer_age_totals(star: Star, scope: Scope = SCOPE) -> DataFrame:
    """Return totals per payer age group, sorted by descending transaction count."""
    return totals_by(star, scope, "payer_age_group").orderBy(
        *descending_measure_order(TRANSACTIONS, "payer_age_group")
    )


def age_pair_flows(star: Star, scope: Scope = SCOPE, limit: int = 25) -> DataFrame:
    """Return the top payer-to-receiver age group pairs by transaction count."""
    group_cols = ("payer_age_group", "receiver_age_group")
    return top_k(totals_by(star, scope, *group_cols), TRANSACTIONS, group_cols, limit)


def usage_patterns(star: Star, scope: Scope = SCOPE, limit: int = 30) -> DataFrame:
    """Return the top combinations of payer age group, nature and purpose by transaction count."""
    group_cols = ("payer_age_group", "nature", "purpose")
    return top_k(totals_by(star, scope, *group_cols), TRANSACTIONS, group_cols, limit)


def purpose_by_age(
    star: Star, month: str = SNAPSHOT_MONTH, purposes: int = 6
) -> DataFrame:
    """Sum a month's transactions by payer age group and purpose, bucketing all but its top purposes as `Other`."""
    totals_df = totals_by(star, Scope.month(month), "payer_age_group", "purpose")
    return (
        bucket_minor_labels(totals_df, "purpose", TRANSACTIONS, purposes)
        .groupBy("payer_age_group", F.col("purpose").alias("purpose_group"))
        .agg(F.sum(TRANSACTIONS).alias(TRANSACTIONS))
        .orderBy(
            *ascending_order("payer_age_group"),
            *descending_measure_order(TRANSACTIONS, "purpose_group")
        )
    )


def top_labels_by_region(
    star: Star, attribute: str, month: str = SNAPSHOT_MONTH, ranks: int = 4
) -> DataFrame:
    """Return each payer region's top `attribute` labels by value for a month. Ties share a `value_rank`."""
    totals_df = totals_by(star, Scope.month(month), "payer_region", attribute)
    return filter_top_ranks(totals_df, ["payer_region"], VALUE, ranks, "value_rank")


def top_nature_by_region(
    star: Star, month: str = SNAPSHOT_MONTH, ranks: int = 4
) -> DataFrame:
    """Return each payer region's top natures by value for a month, in descending order."""
    top_natures_df = top_labels_by_region(star, "nature", month, ranks).select(
        "payer_region", "nature", VALUE
    )
    return top_natures_df.orderBy(
        *ascending_order("payer_region"), *descending_measure_order(VALUE, "nature")
    )


def role_comparison(
    star: Star, month: str = SNAPSHOT_MONTH, age_group: str = "30–39"
) -> DataFrame:
    """Compare an age group's transaction counts as payer and as receiver for a month, by its own region."""
    filtered_star = star.per_role().where("age_group", lambda label: label == age_group)
    totals_df = totals_by(filtered_star, Scope.month(month), "region", ROLE)
    return totals_df.select("region", ROLE, TRANSACTIONS).orderBy(
        *ascending_order("region", ROLE)
    )


def average_ticket(star: Star, scope: Scope = SCOPE) -> DataFrame:
    """Compute the average payment value by nature and person types, excluding fact rows with a null measure."""
    non_null_star = star.with_fact(star.fact.dropna(subset=list(MEASURES)))
    totals_df = totals_by(
        non_null_star, scope, "nature", "payer_person_type", "receiver_person_type"
    )
    return totals_df.withColumn(
        "average_ticket", per_unit(F.col(VALUE), F.col(TRANSACTIONS))
    )
