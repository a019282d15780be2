"""Ranks, top-k selection and shares over pre-aggregated data with one row per group and label.

Measures sort descending with nulls last. Where a tie-breaker is needed, labels sort ascending with nulls last,
so results never depend on input row order.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paymart.functions.numbers import share


def ascending_order(*labels: str) -> list[Column]:
    """Return sort expressions for the labels, ascending with nulls last."""
    return [F.asc_nulls_last(label) for label in labels]


def descending_measure_order(measure: str, *labels: str) -> list[Column]:
    """Return sort expressions for the measure descending, with the labels as tie-breakers."""
    return [F.desc_nulls_last(measure), *ascending_order(*labels)]


def rank_within(group_cols: Sequence[str], measure: str) -> Column:
    """Return the dense rank of the measure within its group; ties share a rank."""
    return F.dense_rank().over(
        Window.partitionBy(*group_cols).orderBy(*descending_measure_order(measure))
    )


def total_within(group_cols: Sequence[str], measure: str) -> Column:
    """Return the sum of the measure over the row's group."""
    return F.sum(measure).over(Window.partitionBy(*group_cols))


def share_within(group_cols: Sequence[str], measure: str) -> Column:
    """Return the row's share of its group total."""
    return share(F.col(measure), total_within(group_cols, measure))


def cumulative_share(
    group_cols: Sequence[str], measure: str, labels: Sequence[str]
) -> Column:
    """Return the running share of the group total, largest first. The sums are exact, so it ends at exactly 1."""
    running_total = F.sum(measure).over(
        Window.partitionBy(*group_cols).orderBy(
            *descending_measure_order(measure, *labels)
        )
    )
    return share(running_total, total_within(group_cols, measure))


def add_concentration_metrics(
    df: DataFrame, group_cols: Sequence[str], label: str, measures: Mapping[str, str]
) -> DataFrame:
    """Add `<name>_share`, `<name>_rank` and `cumulative_<name>_share` within the group for each named measure."""
    shares = {
        f"{name}_share": share_within(group_cols, measure)
        for name, measure in measures.items()
    }
    ranks = {
        f"{name}_rank": rank_within(group_cols, measure)
        for name, measure in measures.items()
    }
    cumulative_shares = {
        f"cumulative_{name}_share": cumulative_share(group_cols, measure, [label])
        for name, measure in measures.items()
    }
    return df.withColumns(shares | ranks | cumulative_shares)


def top_k(df: DataFrame, measure: str, labels: Sequence[str], k: int) -> DataFrame:
    """Return the top `k` rows by measure, in order. Each task keeps only its local top `k`, avoiding a full sort."""
    return df.orderBy(*descending_measure_order(measure, *labels)).limit(k)


def filter_top_ranks(
    df: DataFrame, group_cols: Sequence[str], measure: str, max_rank: int, rank_col: str
) -> DataFrame:
    """Keep rows with a dense rank of at most `max_rank`. Ties can yield more than `max_rank` rows per group."""
    return df.withColumn(rank_col, rank_within(group_cols, measure)).where(
        F.col(rank_col) <= max_rank
    )


def bucket_minor_labels(
    df: DataFrame, label: str, measure: str, k: int, other_label: str = "Other"
) -> DataFrame:
    """Keep the top `k` labels by the overall sum of the measure and replace the rest with `other_label`.

    A null label can count towards the top `k`, but is always replaced with `other_label`.
    """
    top_labels_df = top_k(
        df.groupBy(label).agg(F.sum(measure).alias(measure)), measure, [label], k
    )
    flagged_df = df.join(
        F.broadcast(top_labels_df.select(label, F.lit(True).alias("_leads"))),
        label,
        "left",
    )
    return flagged_df.withColumn(
        label, F.when(F.col("_leads"), F.col(label)).otherwise(other_label)
    ).select(*df.columns)
