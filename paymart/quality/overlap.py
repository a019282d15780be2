"""Overlap checks between extracts, which can cover the same periods and are not deduplicated on load."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paymart.functions.numbers import share
from paymart.functions.periods import Scope
from paymart.model import CELL_KEYS, MONEY_TOTAL, RAW_TYPES, SCOPE
from paymart.operators.frames import union_tagged
from paymart.operators.joins import lookup_join
from paymart.plans import silver
from paymart.sources.scratch import materialize


def count_duplicate_rows(pair: Mapping[str, DataFrame]) -> DataFrame:
    """Count duplicate raw rows within and between two extracts, per period.

    The keys of `pair` are used as column name suffixes. A shared row is counted as many times as it occurs in both
    extracts, as in INTERSECT ALL.
    """
    combined_df = union_tagged(
        {side: df.select(*RAW_TYPES) for side, df in pair.items()}, "side"
    )
    counts_df = combined_df.groupBy(*RAW_TYPES).agg(
        *[F.count_if(F.col("side") == side).alias(f"in_{side}") for side in pair]
    )
    side_counts = {side: F.col(f"in_{side}") for side in pair}
    shared_count = F.least(*side_counts.values())
    return counts_df.groupBy("anomes").agg(
        *[F.sum(count).alias(f"rows_{side}") for side, count in side_counts.items()],
        *[
            F.sum(F.greatest(count - 1, F.lit(0))).alias(f"repeats_{side}")
            for side, count in side_counts.items()
        ],
        F.sum(shared_count).alias("shared_rows"),
        F.sum(shared_count * F.coalesce("quantidade", F.lit(0))).alias(
            "shared_transactions"
        ),
    )


def compute_overlap_inflation(
    extracts: Mapping[str, DataFrame], scope: Scope = SCOPE
) -> DataFrame:
    """Compare each period's loaded totals with its totals after deduplicating rows across extracts.

    Duplicates within one extract are treated as separate records and kept. `value_inflation` is the fraction by which
    the loaded value exceeds the deduplicated value: 1 means it is doubled.
    """
    combined_df = union_tagged(
        {name: df.select(*RAW_TYPES) for name, df in extracts.items()}, "source_table"
    )
    source_counts = F.array(
        *[F.count_if(F.col("source_table") == name) for name in extracts]
    )
    counts_df = combined_df.groupBy(*RAW_TYPES).agg(
        F.count("*").alias("loaded"), F.array_max(source_counts).alias("once")
    )
    totals = [
        F.sum(F.col(measure) * F.col(weight)).cast(dtype).alias(f"{weight}_{metric}")
        for weight in ("loaded", "once")
        for metric, measure, dtype in (
            ("transactions", "quantidade", "bigint"),
            ("value", "valor", MONEY_TOTAL),
        )
    ]
    period_totals = (
        silver.clean_extract(counts_df, scope, keep=["loaded", "once"])
        .groupBy("anomes")
        .agg(*totals)
    )
    excess_value = F.col("loaded_value") - F.col("once_value")
    return period_totals.withColumn(
        "value_inflation", share(excess_value, F.col("once_value"))
    )


def find_cell_differences(
    pair: Mapping[str, DataFrame], scope: Scope = SCOPE
) -> DataFrame:
    """Find the cells that differ between two extracts in the periods that both cover.

    The keys of `pair` are used as column name suffixes. Extracts usually share few periods, so non-overlapping
    periods are filtered out before the shuffle.
    """
    (left, left_df), (right, right_df) = (
        (side, silver.to_cells(silver.clean_extract(df, scope)))
        for side, df in pair.items()
    )
    combined_df = union_tagged({left: left_df, right: right_df}, "side")
    presence_flags = [
        F.bool_or(F.col("side") == side).alias(f"in_{side}") for side in pair
    ]
    in_left = F.col(f"in_{left}")
    in_right = F.col(f"in_{right}")
    common_periods = materialize(
        combined_df.groupBy("anomes")
        .agg(*presence_flags)
        .where(in_left & in_right)
        .select("anomes")
    )

    def differs(metric: str) -> Column:
        return ~F.col(f"{metric}_{left}").eqNullSafe(F.col(f"{metric}_{right}"))

    sums = {
        f"{metric}_{side}": F.sum(F.when(F.col("side") == side, F.col(measure)))
        for side in pair
        for metric, measure in (
            ("transactions", "quantidade_transacoes"),
            ("value", "valor_total"),
        )
    }
    difference = (
        F.when(~in_right, f"only_{left}")
        .when(~in_left, f"only_{right}")
        .when(differs("transactions") | differs("value"), "changed")
    )
    return (
        lookup_join(combined_df, common_periods, ["anomes"], "left_semi")
        .groupBy(*CELL_KEYS)
        .agg(*presence_flags, *[total.alias(name) for name, total in sums.items()])
        .select(*CELL_KEYS, difference.alias("difference"), *sums)
        .where("difference IS NOT NULL")
    )
