"""Payment profile analytics: value ranking, heavy hitters, cardinality estimates and activity gaps."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paymart.functions.numbers import share
from paymart.functions.periods import is_calendar_month, month_number, period_of
from paymart.model import PROFILE
from paymart.operators.ordered import ordered_scan
from paymart.operators.ranking import descending_measure_order
from paymart.plans.silver import to_cells
from paymart.sources.warehouse import Table

PROFILE_SKETCHES = Table("analytics", "profile_sketches")

# HyperLogLog with 2**14 registers: at most 16 kB per period, and a standard error of 0.8%.
_SKETCH_BITS = 14
_TASKS_PER_MERGE = 256


def rank_profiles_by_value(clean_rows: DataFrame) -> DataFrame:
    """Rank profiles with a positive total by value, with their share and cumulative share of the grand total."""
    value_col = "total_value_brl"
    totals = (
        to_cells(clean_rows)
        .groupBy(*PROFILE)
        .agg(F.sum("valor_total").alias(value_col))
        .where(F.col(value_col) > 0)
    )
    ranked = ordered_scan(
        totals,
        [],
        descending_measure_order(value_col, *PROFILE),
        running_sum={"so_far": value_col},
        dense_rank={"value_rank": value_col},
    )
    return ranked.withColumn(
        "everything", ranked.agg(F.sum(value_col)).scalar()
    ).select(
        *PROFILE,
        value_col,
        "value_rank",
        share(F.col(value_col), F.col("everything")).alias("value_share"),
        share(F.col("so_far"), F.col("everything")).alias("cumulative_share"),
    )


def find_activity_gaps(clean_rows: DataFrame) -> DataFrame:
    """Return each range of consecutive calendar months missing between two months in which a profile has rows."""
    period = F.col("anomes")
    month = F.col("seen")
    next_month = F.col("seen_again")
    active_months = (
        to_cells(clean_rows)
        .select(*PROFILE, period)
        .distinct()
        .where(is_calendar_month(period))
    )
    # After deduplication, each window partition has one row per month regardless of the profile's row count.
    lead_month = F.lead(month).over(Window.partitionBy(*PROFILE).orderBy(month))
    month_pairs = active_months.withColumn("seen", month_number(period)).withColumn(
        "seen_again", lead_month
    )
    return month_pairs.where(next_month > month + 1).select(
        *PROFILE,
        period_of(month + 1).alias("gap_start"),
        period_of(next_month - 1).alias("gap_end"),
        (next_month - month - 1).alias("missing_months"),
    )


def build_period_sketches(clean_rows: DataFrame) -> DataFrame:
    """Return each period's row count and a HyperLogLog sketch of its profiles, mergeable across periods."""
    sketch = F.hll_sketch_agg(F.xxhash64(*PROFILE), _SKETCH_BITS)
    return (
        to_cells(clean_rows)
        .groupBy("anomes")
        .agg(F.count("*").alias("row_count"), sketch.alias("sketch"))
    )


def estimate_distinct_profiles(sketches: DataFrame) -> DataFrame:
    """Estimate distinct profiles per period and overall (`ALL`) using only the output of `build_period_sketches`."""
    per_period = sketches.select(
        "anomes",
        "row_count",
        F.hll_sketch_estimate("sketch").alias("distinct_profiles"),
    )
    overall = sketches.agg(
        F.lit("ALL"),
        F.coalesce(F.sum("row_count"), F.lit(0)),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")),
    )
    return per_period.union(overall)


def find_frequent_profiles(
    clean_rows: DataFrame, min_share: float = 0.001
) -> DataFrame:
    """Find profiles that account for at least `min_share` of the rows, in one pass with a frequent-items sketch.

    The count error is at most `min_share / 4` of all rows, so profiles with a share as low as `min_share / 2` may
    also appear. Sketches are merged in two stages so that no single task receives every partition's sketch.
    """
    max_error = min_share / 4
    # The sketch's error is at most 3.5 / slots of all rows, and it has more slots than tracked items.
    max_tracked = int(3.5 / max_error)
    sketches = (
        to_cells(clean_rows)
        .select(
            F.to_json(F.array(*PROFILE)).alias("profile"),
            F.spark_partition_id().alias("task"),
        )
        .groupBy(F.expr(f"task DIV {_TASKS_PER_MERGE}"))
        .agg(
            F.count("*").alias("row_count"),
            F.expr(f"approx_top_k_accumulate(profile, {max_tracked}) AS sketch"),
        )
    )
    # Group by a constant so that empty input yields no rows; Spark cannot combine zero sketches.
    merged = sketches.groupBy(F.lit("all")).agg(
        F.sum("row_count").alias("total_rows"),
        F.expr(
            f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_tracked}), {int(2 / min_share)}) AS top"
        ),
    )
    counts = merged.select("total_rows", F.inline("top")).where(
        f"count >= {min_share - max_error} * total_rows"
    )
    labels = F.from_json("item", "array<string>")
    profile_cols = [labels[index].alias(name) for index, name in enumerate(PROFILE)]
    return counts.select(
        *profile_cols, F.col("count").alias("estimated_rows"), "total_rows"
    )
