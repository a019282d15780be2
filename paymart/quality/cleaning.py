"""Checks on how cleaning changes labels and measures, and on the issues it leaves in the data."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paymart.functions.numbers import has_decimal_dot
from paymart.functions.periods import Scope
from paymart.functions.text import plain_letters, classify_by_regex
from paymart.model import (
    CATEGORY_COLUMNS,
    CELL_KEYS,
    CORRECTED_AGE_RULES,
    MONEY_TOTAL,
    SCOPE,
    UNKNOWN_AGE,
    AgeRules,
)
from paymart.operators.frames import stack, union_all
from paymart.operators.joins import lookup_join
from paymart.operators.ranking import descending_measure_order
from paymart.plans import silver
from paymart.sources.scratch import materialize


def profile_category_spellings(extracts: Mapping[str, DataFrame]) -> DataFrame:
    """List each raw category value with its clean label and the number of `spellings` that map to that label."""
    categories_df = union_all(
        raw_df.select(*CATEGORY_COLUMNS) for raw_df in extracts.values()
    )
    values = categories_df.unpivot(
        [], list(CATEGORY_COLUMNS), "column_name", "raw_value"
    )
    counts = values.groupBy("column_name", "raw_value").count()
    labelled_df = counts.select(
        "column_name",
        "raw_value",
        silver.to_category_label(
            silver.normalize_category_text(F.col("raw_value"))
        ).alias("clean_value"),
        F.col("count").alias("row_count"),
    )
    return labelled_df.withColumn(
        "spellings", F.count("*").over(Window.partitionBy("column_name", "clean_value"))
    )


def find_label_variants(clean_df: DataFrame) -> DataFrame:
    """Find clean labels that differ from a more frequent `suggested_label` only in accents or whitespace.

    Cleaning does not merge these variants, so each becomes a separate dimension member and splits report totals.
    """
    labels = clean_df.unpivot([], list(CATEGORY_COLUMNS), "column_name", "label")
    counts = labels.groupBy("column_name", "label").agg(F.count("*").alias("row_count"))
    variant_window = Window.partitionBy(
        "column_name", silver.to_category_label(plain_letters(F.col("label")))
    )
    most_frequent_label = F.first("label").over(
        variant_window.orderBy(*descending_measure_order("row_count", "label"))
    )
    return counts.withColumn("suggested_label", most_frequent_label).where(
        "label != suggested_label"
    )


def compute_age_rule_impact(
    clean_df: DataFrame, proposed_rules: AgeRules = CORRECTED_AGE_RULES
) -> DataFrame:
    """Aggregate row counts and totals by role, current age group and age group under `proposed_rules`."""
    columns_by_role = {
        role: {"current_group": f"{prefix}_age_group", "age": f"{prefix}_idade"}
        for role, prefix in (("Payer", "pag"), ("Receiver", "rec"))
    }
    corrected_group = classify_by_regex(F.col("age"), proposed_rules, UNKNOWN_AGE)
    return (
        clean_df.select(stack("role", columns_by_role), "quantidade", "valor")
        .groupBy("role", "current_group", corrected_group.alias("corrected_group"))
        .agg(F.count("*").alias("row_count"), *silver.clean_total_aggregates())
    )


def audit_money_conversion(
    extracts: Mapping[str, DataFrame], scope: Scope = SCOPE
) -> DataFrame:
    """Return a one-row summary of amount parsing: null counts, parse failures and the min and max parsed values.

    Values counted in `suspect_decimal_dot` parse without error, but cleaning treats the dot as a thousands
    separator, inflating them by a factor of 10 or 100.
    """
    raw_df = union_all(
        scope.filter(extract, "anomes").select("valor") for extract in extracts.values()
    )
    raw_value = F.col("valor")
    parsed_value = F.col("money")
    return raw_df.withColumn("money", silver.parse_raw_value(raw_df)).agg(
        F.count("*").alias("row_count"),
        F.count_if(parsed_value.isNull()).alias("valor_null_after_cast"),
        F.count_if(raw_value.isNull()).alias("source_nulls"),
        F.count_if(parsed_value.isNull() & raw_value.isNotNull()).alias(
            "failed_parses"
        ),
        F.count_if(parsed_value.isNotNull() & has_decimal_dot(raw_value)).alias(
            "suspect_decimal_dot"
        ),
        F.min(parsed_value).alias("valor_min"),
        F.max(parsed_value).alias("valor_max"),
    )


def summarize_negative_rows(clean_df: DataFrame) -> DataFrame:
    """Count the clean rows with a negative measure per period, and how many of them are `reversals`.

    A reversal offsets a row in the same cell with exactly opposite measures; each row can be offset only once.
    The remaining negative rows reduce the totals without a matching row, so their measures are summed as unexplained.
    """
    value = F.col("valor_total")
    quantity = F.col("quantidade_transacoes")
    cells = silver.to_cells(clean_df)
    is_negative = F.least(value, quantity) < 0

    def build_join_key(sign: int) -> Column:
        """Build a struct join key so that null measures compare as equal."""
        return F.struct(
            *CELL_KEYS,
            (value * sign).alias("value"),
            (quantity * sign).alias("quantity"),
        ).alias("figures")

    negatives = materialize(
        cells.where(is_negative)
        .groupBy(build_join_key(-1))
        .agg(F.count("*").alias("negatives"))
    )
    candidates = lookup_join(
        cells.where(~is_negative).select(build_join_key(1)),
        negatives,
        ["figures"],
        "left_semi",
    )
    joined_df = negatives.join(candidates.groupBy("figures").count(), "figures", "left")
    unmatched_count = F.greatest(
        F.col("negatives") - F.coalesce("count", F.lit(0)), F.lit(0)
    )
    return joined_df.groupBy(F.col("figures.anomes").alias("anomes")).agg(
        F.sum("negatives").alias("negative_rows"),
        F.sum(F.col("negatives") - unmatched_count).alias("reversals"),
        F.coalesce(F.sum(-unmatched_count * F.col("figures.quantity")), F.lit(0)).alias(
            "unexplained_transactions"
        ),
        F.coalesce(F.sum(-unmatched_count * F.col("figures.value")), F.lit(0))
        .cast(MONEY_TOTAL)
        .alias("unexplained_value"),
    )
