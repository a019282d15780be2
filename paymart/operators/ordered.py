"""Window calculations over groups that may be too large for one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paymart.operators.frames import shuffle_partitions
from paymart.sources.scratch import materialize

_BLOCK_COLUMN = "_block"


def ordered_scan(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    *,
    running_sum: Mapping[str, str] | None = None,
    next_value: Mapping[str, str] | None = None,
    dense_rank: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add window columns over `PARTITION BY keys ORDER BY order_by`, splitting large groups across tasks.

    Each mapping is from output column to input column: `running_sum` includes the current row, `next_value` looks
    one row ahead, and `dense_rank` ranks by the first column of `order_by`. With no keys, all rows form one group.
    `order_by` must be unique within each group.

    Rows are range-partitioned into equal-sized blocks by (keys, order_by), so a large group is split into segments,
    one per block. Window functions run on each segment and are then adjusted with carry values from the group's
    other segments. Only the first and last group of a block can span blocks, so at most two rows per block are
    broadcast.
    """
    sums = running_sum or {}
    leads = next_value or {}
    ranks = dense_rank or {}
    # The order of groups does not matter, and sorting by one hash is much cheaper than sorting by many keys.
    group_hash = {"_group": F.xxhash64(*keys)} if keys else {}
    window = Window.partitionBy(*group_hash, _BLOCK_COLUMN, *keys).orderBy(*order_by)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    blocks_df = (
        df.withColumns(group_hash)
        .repartitionByRange(*group_hash, *order_by)
        .withColumn(_BLOCK_COLUMN, F.spark_partition_id())
        .repartitionById(shuffle_partitions(df.sparkSession), F.col(_BLOCK_COLUMN))
    )
    # Range boundaries are sampled, so materialize to make both reads below see the same blocks.
    segments_df = materialize(
        blocks_df.select(
            "*",
            F.lead(_BLOCK_COLUMN).over(window).isNull().alias("_ends_piece"),
            *[
                F.sum(column).over(running_window).alias(name)
                for name, column in sums.items()
            ],
            *[
                F.lead(column).over(window).alias(name)
                for name, column in leads.items()
            ],
            *[
                F.first(column).over(running_window).alias(f"_first_{name}")
                for name, column in {**leads, **ranks}.items()
            ],
            *[
                F.dense_rank()
                .over(window.orderBy(order_by[0]))
                .cast("bigint")
                .alias(name)
                for name in ranks
            ],
        )
    )
    carries_df = _compute_block_carries(
        segments_df.where("_ends_piece"), keys, sums, leads, ranks
    )
    join_condition = [
        F.col(name).eqNullSafe(F.col(f"_carried_{name}"))
        for name in (_BLOCK_COLUMN, *keys)
    ]
    joined_df = segments_df.join(F.broadcast(carries_df), join_condition, "left")

    dtypes = dict(segments_df.dtypes)
    output_cols = []
    for name in (*sums, *leads, *ranks):
        local_value = F.col(name)
        carry = F.col(f"_carried_{name}")
        if name in leads:
            output_cols.append(
                F.when(F.col("_ends_piece"), carry).otherwise(local_value).alias(name)
            )
        else:
            output_cols.append(
                F.coalesce(local_value + carry, local_value, carry)
                .cast(dtypes[name])
                .alias(name)
            )
    return joined_df.select(*df.columns, *output_cols)


def _compute_block_carries(
    last_rows_df: DataFrame,
    keys: Sequence[str],
    sums: Mapping[str, str],
    leads: Mapping[str, str],
    ranks: Mapping[str, str],
) -> DataFrame:
    """Compute the sum offsets, rank offsets and lead values for each segment of a group that spans blocks.

    The input is the last row of every segment, so each window partition holds at most one row per block.
    """
    window = Window.partitionBy(*keys).orderBy(_BLOCK_COLUMN)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    has_prev = F.lag(_BLOCK_COLUMN).over(window).isNotNull()
    has_next = F.lead(_BLOCK_COLUMN).over(window).isNotNull()

    def count_ranks(name: str, column: str) -> Column:
        """Count a segment's dense ranks, excluding the last if it ties with the next segment's first value."""
        ties_with_next = has_next & F.lead(f"_first_{name}").over(window).eqNullSafe(
            F.col(column)
        )
        return F.col(name) - ties_with_next.cast("int")

    summary_df = last_rows_df.withColumns(
        {"_is_split": has_prev | has_next}
        | {name: count_ranks(name, column) for name, column in ranks.items()}
    )
    return summary_df.where("_is_split").select(
        *[F.col(name).alias(f"_carried_{name}") for name in (_BLOCK_COLUMN, *keys)],
        *[
            F.sum(name).over(preceding_window).alias(f"_carried_{name}")
            for name in (*sums, *ranks)
        ],
        *[
            F.lead(f"_first_{name}").over(window).alias(f"_carried_{name}")
            for name in leads
        ],
    )
