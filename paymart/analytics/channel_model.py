"""Imputation of missing payment initiation channels.

The model is a frequency table: it predicts the most frequent channel among training rows with the same feature
values, and falls back to coarser groups when the sample is too small.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paymart.model import PLACEHOLDERS
from paymart.operators.joins import lookup_join
from paymart.sources.scratch import materialize
from paymart.sources.warehouse import Table

FILLED_ROWS = Table("analytics", "payments_with_channel")

FEATURES = ("natureza", "finalidade", "pag_age_group")

# (grouping columns, minimum training rows per group), in fallback order starting with the most specific.
_FALLBACK_LEVELS = (
    (FEATURES, 100),
    (("finalidade",), 10),
    (("natureza", "pag_age_group"), 100),
)


def predict_channels(clean_rows: DataFrame, test_from: str) -> DataFrame:
    """Return the `predicted_channel` for each combination of `FEATURES`, trained on periods before `test_from`.

    Labelled rows from `test_from` onwards are held out for evaluation, reported as `test_rows` and `test_hits`.
    """
    channel = F.col("formainiciacao")
    count = F.col("count")
    is_test = F.col("is_test")
    split = clean_rows.withColumn("is_test", F.col("anomes") >= test_from)
    counts = materialize(split.groupBy(*FEATURES, channel, is_test).count())
    train_counts = counts.where(~_is_missing(channel) & ~is_test)

    candidate_cols = []
    for level, (features, min_rows) in enumerate(_FALLBACK_LEVELS):
        modes = _most_frequent_channel(train_counts, features).where(
            F.col("evidence") >= min_rows
        )
        counts = lookup_join(
            counts,
            modes.select(*features, F.col("channel").alias(f"guess_{level}")),
            features,
        )
        candidate_cols.append(f"guess_{level}")
    predicted = F.coalesce(
        *candidate_cols,
        _most_frequent_channel(train_counts, []).select("channel").scalar(),
    )

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, count).otherwise(0))

    return (
        counts.withColumn("predicted_channel", predicted)
        .groupBy(*FEATURES, "predicted_channel")
        .agg(
            count_rows_where(_is_missing(channel)).alias("unlabelled_rows"),
            count_rows_where(is_test & ~_is_missing(channel)).alias("test_rows"),
            count_rows_where(is_test & (channel == F.col("predicted_channel"))).alias(
                "test_hits"
            ),
        )
    )


def fill_channels(clean_rows: DataFrame, predictions: DataFrame) -> DataFrame:
    """Impute missing channels from `predictions` and flag the affected rows with `channel_imputed`."""
    lookup = predictions.where("unlabelled_rows > 0").select(
        *FEATURES, "predicted_channel"
    )
    channel = F.col("formainiciacao")
    predicted = F.col("predicted_channel")
    is_imputed = _is_missing(channel) & predicted.isNotNull()
    updates = {
        "formainiciacao": F.when(is_imputed, predicted).otherwise(channel),
        "channel_imputed": is_imputed,
    }
    return (
        lookup_join(clean_rows, lookup, FEATURES)
        .withColumns(updates)
        .select(*clean_rows.columns, "channel_imputed")
    )


def _is_missing(channel: Column) -> Column:
    return channel.isin(*PLACEHOLDERS)


def _most_frequent_channel(
    train_counts: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Return each group's most frequent `channel` and total row count (`evidence`). Ties go to the lowest label."""
    channel_counts = train_counts.groupBy(*features, "formainiciacao").agg(
        F.sum("count").alias("votes")
    )
    mode = F.min_by("formainiciacao", F.struct(-F.col("votes"), "formainiciacao"))
    return channel_counts.groupBy(*features).agg(
        mode.alias("channel"), F.sum("votes").alias("evidence")
    )
