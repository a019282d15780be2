"""Incremental table updates that tolerate replayed batches and duplicate messages.

Without a watermark, `dropDuplicates` would keep every message ID in state indefinitely. The IDs are logged in a table
instead, partitioned by the day a message was first received, which is the same for all its duplicates.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paymart.sources import changes
from paymart.sources.scratch import materialize
from paymart.sources.warehouse import Table, Warehouse


def message_log_table(table: Table) -> Table:
    """Return the table that logs the messages seen by the job that maintains `table`."""
    return Table(
        table.layer, f"{table.name}_seen", partition="received_day", regroup=True
    )


def deduplicate_messages(
    warehouse: Warehouse, table: Table, messages_df: DataFrame, batch_id: int
) -> DataFrame:
    """Deduplicate messages within the batch and against earlier batches, and log the new IDs.

    Only the log partitions for the batch's days are read. A replayed batch returns the same result, because the log
    records which batch first saw each message.
    """
    log_table = message_log_table(table)
    received_day = F.col("received_at").cast("date").alias("received_day")
    deduped_df = messages_df.distinct()
    if warehouse.exists(log_table):
        seen_df = changes.stored_partitions(
            warehouse, log_table, messages_df.select(received_day)
        ).where(F.col("batch_id") < batch_id)
        deduped_df = deduped_df.join(seen_df, "revision_id", "left_anti")
    deduped_df = materialize(deduped_df)
    entries_df = deduped_df.select(
        "revision_id", F.lit(batch_id).cast("bigint").alias("batch_id"), received_day
    ).distinct()
    changes.append_unseen(warehouse, log_table, entries_df, ["revision_id"])
    return deduped_df


def merge_batch_aggregates(
    warehouse: Warehouse,
    table: Table,
    batch_id: int,
    aggregates_df: DataFrame,
    keys: Sequence[str],
    agg_fns: Mapping[str, Callable[[str], Column]] | None = None,
) -> DataFrame:
    """Idempotently merge a batch's aggregates into a summary table and return the table.

    Non-key columns are summed unless overridden in `agg_fns`. The batch ID is committed with the new table version,
    so a replayed batch is skipped.
    """
    combined_df = aggregates_df
    if warehouse.exists(table):
        if warehouse.version(table).note["batch_id"] >= batch_id:
            return warehouse.read(table)
        combined_df = warehouse.read(table).unionByName(aggregates_df)
    agg_exprs = [
        (agg_fns or {}).get(name, F.sum)(name).cast(dtype).alias(name)
        for name, dtype in aggregates_df.dtypes
        if name not in keys
    ]
    staged_version = warehouse.stage(table, combined_df.groupBy(*keys).agg(*agg_exprs))
    warehouse.commit({table: staged_version._replace(note={"batch_id": batch_id})})
    return warehouse.read(table)


def append_and_compact(
    warehouse: Warehouse,
    table: Table,
    df: DataFrame,
    compact_fn: Callable[[DataFrame], DataFrame],
) -> None:
    """Append to a merge-on-read table and compact it with `compact_fn` whenever its row count has more than doubled.

    Readers must apply the same logic as `compact_fn`. Each row is rewritten only a few times on average, regardless
    of the length of the history.
    """
    if not warehouse.exists(table):
        warehouse.commit(
            {table: warehouse.stage(table, df)._replace(note={"room": df.count()})}
        )
        return
    warehouse.append(table, df)
    version = warehouse.version(table)
    rows_until_compaction = version.note["room"] - df.count()
    if rows_until_compaction < 0:
        version = warehouse.stage(
            table, compacted_df := materialize(compact_fn(warehouse.read(table)))
        )
        rows_until_compaction = compacted_df.count()
    warehouse.commit({table: version._replace(note={"room": rows_until_compaction})})
