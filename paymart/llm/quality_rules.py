"""Document quality filtering using two fixed rules and a decision list learned from labelled documents."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paymart.llm.columns import quoted_col, sanitized_text
from paymart.llm.decision_list import DecisionList, learn_decision_list
from paymart.llm.text_statistics import with_statistics

MAX_TRAINING_ROWS = 20_000


@dataclass(frozen=True)
class BaseRules:
    """Quality thresholds that every document must meet, regardless of the labels."""

    min_words: int = 50
    max_repeat_percent: int = 50

    def failed(self) -> Column:
        """Return a predicate for statistics rows with too few words or too high a share of them in repeated n-grams."""
        n_words = F.col("n_words")
        return (n_words < self.min_words) | (
            100 * F.col("n_repeat_words") > self.max_repeat_percent * n_words
        )


def quality_features() -> dict[str, Column]:
    """Return the rule features: length-normalized, non-null ratios of the `with_statistics` counts."""

    def ratio(numerator: str, denominator: str) -> Column:
        return F.col(numerator) / F.greatest(F.col(denominator), F.lit(1))

    return {
        "symbols_per_word": ratio("n_symbols", "n_words"),
        "repeated_word_share": ratio("n_repeat_words", "n_words"),
        "repeated_line_share": ratio("n_dup_lines", "n_lines"),
        "capital_share": ratio("n_capitals", "word_chars"),
        "digit_share": ratio("n_digits", "word_chars"),
        "exclamations_per_word": ratio("n_exclamations", "n_words"),
        "mean_word_length": ratio("word_chars", "n_words"),
        "words_per_line": ratio("n_words", "n_lines"),
    }


def learn_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    base_rules: BaseRules = BaseRules(),
    max_rows: int = MAX_TRAINING_ROWS,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> DecisionList:
    """Train a decision list from `labels`, where 0 or false marks a document id as low quality.

    Samples at most `max_rows` labelled documents by id hash and collects only their features to the driver.
    Documents that fail the base rules are excluded because the list never classifies them. Null ids and labels are
    ignored. Ids are deduplicated, keeping the lowest label. If the training set is empty, the list keeps every
    document.
    """
    texts = docs.select(
        quoted_col(id_column).alias("id"), sanitized_text(text_column).alias("text")
    )
    valid_labels = labels.select(
        quoted_col(id_column).alias("id"),
        quoted_col(label_column).cast("boolean").alias("good"),
    ).dropna()
    matched_labels = (
        valid_labels.groupBy("id")
        .agg(F.min("good").alias("good"))
        .join(texts.select("id").distinct(), "id")
    )
    sampled_labels = matched_labels.orderBy(F.xxhash64("id"), "id").limit(max_rows)

    stats = with_statistics(texts.join(F.broadcast(sampled_labels), "id"))
    example = F.struct(
        "good", *[feature.alias(name) for name, feature in quality_features().items()]
    )
    # A filter on the base rules would be pushed down below the join, computing statistics for every document.
    examples = (
        stats.groupBy("id")
        .agg(F.min(F.when(~base_rules.failed(), example)).alias("example"))
        .dropna()
    )
    sample = (
        examples.select(F.xxhash64("id").alias("turn"), "example.*")
        .toArrow()
        .sort_by("turn")
    )
    return learn_decision_list(
        {name: sample[name].to_numpy() for name in quality_features()},
        np.asarray(sample["good"].to_numpy(), bool),
    )


def with_quality_verdict(
    docs: DataFrame,
    rules: DecisionList,
    base_rules: BaseRules = BaseRules(),
    text_column: str = "text",
) -> DataFrame:
    """Add full-text statistics, `base_failed`, `kept`, and the learned `rule` that matched, if any.

    Null or empty text fails the base rules. Rows are evaluated independently without a shuffle, so duplicate rows get
    the same result and empty input produces empty output. Existing columns with the same names are overwritten.
    """
    base_passed = ~base_rules.failed()
    return with_statistics(docs, text_column).withColumns(
        {
            "base_failed": base_rules.failed(),
            "kept": base_passed & rules.verdict(quality_features()),
            "rule": F.when(base_passed, rules.deciding_rule(quality_features())),
        }
    )


def filter_by_quality(
    docs: DataFrame,
    rules: DecisionList,
    base_rules: BaseRules = BaseRules(),
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that `with_quality_verdict` marks as kept, preserving all input columns regardless of name."""
    wrapped = docs.select(
        F.struct("*").alias("row"), quoted_col(text_column).alias("text")
    )
    return (
        with_quality_verdict(wrapped, rules, base_rules).where("kept").select("row.*")
    )
