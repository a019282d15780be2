"""Exact medians of groups that may be too large for one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paymart.operators.joins import lookup_join
from paymart.operators.ordered import ordered_scan
from paymart.sources.scratch import materialize, materialize_scoped

_BINS_PER_DOUBLING = 4

# True if the `count` rows ending at cumulative position `through` include either of the two middle positions.
_CONTAINS_MEDIAN = "through >= lower_middle AND through - count < upper_middle"


def exact_median(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    min_rows: int = 1,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Compute the `median` of a positive column for each group with at least `min_rows` rows. Keys must not be null.

    The `lower` and `upper` structs contain the value and the `carry` columns of the two middle rows. They are
    identical when the group has an odd row count.

    Spark's built-in exact median keeps all values of a group in one aggregation buffer. Here, the first pass builds a
    log-scale histogram to find the one or two bins containing the middle rows. The second pass filters to those bins
    and sorts them with `ordered_scan`, so even a bin containing a whole group is distributed across many tasks.
    Both passes read `df`, so materialize it first if it is expensive to compute.
    """
    return materialize_scoped(
        df.sparkSession,
        lambda: _aggregate_middle_rows(df, keys, value_col, min_rows, carry),
    )


def _aggregate_middle_rows(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    min_rows: int,
    carry: Sequence[str],
) -> DataFrame:
    binned = df.select(
        *keys,
        value_col,
        *carry,
        F.floor(F.log2(value_col) * _BINS_PER_DOUBLING).alias("bin"),
    )
    group_window = Window.partitionBy(*keys)
    histogram = binned.groupBy(*keys, "bin").count()
    median_bins = (
        histogram.withColumn("size", F.sum("count").over(group_window))
        .withColumn("through", F.sum("count").over(group_window.orderBy("bin")))
        .where(F.col("size") >= min_rows)
        .selectExpr(
            "*", "(size + 1) DIV 2 AS lower_middle", "size DIV 2 + 1 AS upper_middle"
        )
        .where(_CONTAINS_MEDIAN)
        .selectExpr(
            *keys,
            "bin",
            *[
                f"{name} - through + count AS {name}"
                for name in ("lower_middle", "upper_middle")
            ],
        )
    )
    candidates = lookup_join(binned, materialize(median_bins), [*keys, "bin"], "inner")
    value_counts = candidates.groupBy(*candidates.columns).count()
    running_counts = ordered_scan(
        value_counts,
        [*keys, "bin"],
        [value_col, *carry],
        running_sum={"through": "count"},
    )
    median = (F.min(value_col) + F.max(value_col)) / 2
    row = F.struct(value_col, *carry)
    middle_rows = running_counts.where(_CONTAINS_MEDIAN).groupBy(*keys)
    return middle_rows.agg(
        median.alias("median"), F.min(row).alias("lower"), F.max(row).alias("upper")
    )
