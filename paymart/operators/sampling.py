"""Deterministic sampling with exact sample sizes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paymart.operators.joins import lookup_join
from paymart.sources.scratch import materialize

_BUCKETS_PER_DRAW = 16
_UNIFORM_STEPS = 2**52


def stratified_sample(
    df: DataFrame,
    strata: Sequence[str],
    sample_size: int,
    seed: int,
    bucket_cols: Sequence[str] | None = None,
) -> DataFrame:
    """Sample `sample_size` rows per stratum, uniformly without replacement, adding the stratum size as `stratum_rows`.

    Smaller strata are returned in full. Randomness comes from hashing the seed and the row values, so the sample
    is independent of row order and partitioning.

    Each stratum is hashed into buckets, and draws are first allocated to the buckets, weighted by size. Only rows
    in selected buckets are shuffled. The sample is uniform for any bucketing; passing a few high-cardinality
    columns as `bucket_cols`, instead of hashing all columns, avoids reading the others twice.
    """
    bucket = F.pmod(
        F.xxhash64(*(bucket_cols or df.columns)), F.lit(sample_size * _BUCKETS_PER_DRAW)
    )
    bucketed_df = df.withColumn("_bucket", bucket)
    join_key = F.struct(*strata, "_bucket").alias("_place")

    bucket_counts_df = bucketed_df.groupBy(*strata, "_bucket").count()
    bucket_counts_df = bucket_counts_df.withColumn(
        "stratum_rows", F.sum("count").over(Window.partitionBy(*strata))
    )
    draws_df = _sample_without_replacement(
        bucket_counts_df, strata, F.lit(sample_size), sample_size, seed
    )
    quotas_df = draws_df.groupBy(join_key, "stratum_rows").agg(
        F.count("*").alias("_quota")
    )

    candidates_df = lookup_join(
        bucketed_df.select("*", join_key), materialize(quotas_df), ["_place"], "inner"
    ).drop("_place")
    row_counts_df = candidates_df.groupBy(*candidates_df.columns).count()
    return _sample_without_replacement(
        row_counts_df, [*strata, "_bucket"], F.col("_quota"), sample_size, seed
    ).select(*df.columns, "stratum_rows")


def _sample_without_replacement(
    counts_df: DataFrame,
    group_cols: Sequence[str],
    quota: Column,
    max_quota: int,
    seed: int,
) -> DataFrame:
    """Sample `quota` items per group, where each input row represents `count` items. Return one row per sampled item.

    Every item gets an exponential arrival time, and the earliest are selected. Each row's times are generated in
    ascending order from the spacings of their order statistics (Renyi, 1953), so it expands to only a few rows
    regardless of its count.
    """

    def draw_spacing(index: Column) -> Column:
        uniform = (
            F.pmod(F.xxhash64("_unit", index.cast("int")), F.lit(_UNIFORM_STEPS)) + 0.5
        ) / _UNIFORM_STEPS
        return -F.log(uniform) / (F.col("count") - index)

    def keep_earliest(df: DataFrame, time: Column, limit: Column | int) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*group_cols).orderBy("_time", "_unit")
        )
        return (
            df.withColumn("_time", time)
            .withColumn("_turn", row_number)
            .where(F.col("_turn") <= limit)
        )

    # xxhash64 skips nulls, so hash a null indicator for each column as well.
    row_hash = F.xxhash64(
        F.lit(seed), *counts_df.columns, *map(F.isnull, counts_df.columns)
    )
    candidates_df = keep_earliest(
        counts_df.withColumn("_unit", row_hash), draw_spacing(F.lit(0)), max_quota
    )
    items_df = candidates_df.withColumn(
        "_item", F.explode(F.sequence(F.lit(0), F.least("count", quota) - 1))
    )
    arrival_time = F.aggregate(
        F.sequence(F.lit(0), "_item"),
        F.lit(0.0),
        lambda acc, index: acc + draw_spacing(index),
    )
    return keep_earliest(items_df, arrival_time, quota).select(*counts_df.columns)
