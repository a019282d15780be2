"""Compaction of the small files that loads, appends and streams leave in a table's partitions.

Compacted files go to the table's inactive directory, so readers are never blocked and an interrupted run has no
effect. This rewrites the whole table, so it only runs once the average file size falls below a threshold.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paymart.operators.frames import literal_rows, union_all
from paymart.plans.refresh import get_unpublished_run_id
from paymart.sources import changes
from paymart.sources.scratch import materialize
from paymart.sources.warehouse import Table, Warehouse

SMALL_FILE_BYTES = 4 * 1024 * 1024

_REPORT_TYPES = {
    "table_name": "string",
    "partition_value": "string",
    "row_count": "bigint",
    "files_before": "bigint",
    "files_after": "bigint",
}


def compact_warehouse(
    warehouse: Warehouse, small_bytes: int = SMALL_FILE_BYTES
) -> DataFrame:
    """Run `compact_table` on every partitioned table written by the warehouse and return the combined report."""
    tables = [table for table in warehouse.tables() if _can_compact(warehouse, table)]
    reports = [compact_table(warehouse, table, small_bytes) for table in tables]
    return union_all([literal_rows(warehouse.spark, [], _REPORT_TYPES), *reports])


def compact_table(
    warehouse: Warehouse, table: Table, small_bytes: int = SMALL_FILE_BYTES
) -> DataFrame:
    """Compact the table if any partition has multiple files and the table's average file size is below `small_bytes`.

    The data is unchanged. Returns each partition's row count and its file counts before and after. Large partitions
    are written by multiple tasks, sized by `spark.sql.adaptive.advisoryPartitionSizeInBytes`.
    """
    if not _can_compact(warehouse, table):
        raise ValueError(
            f"{table.layer}.{table.name} has no partitions, or its files belong to another loader"
        )
    if run_id := get_unpublished_run_id(warehouse):
        raise ValueError(
            f"finish the refresh {run_id} first: compacting would overwrite its unpublished star"
        )
    changes.finish_interrupted(warehouse, table)
    before_df = after_df = _get_partition_file_stats(warehouse, table)
    needs_compaction = (F.max("files") > 1) & (
        F.sum("bytes") < F.sum("files") * small_bytes
    )
    if before_df.select(needs_compaction).first()[0]:
        changes.rewrite_files(warehouse, replace(table, regroup=True))
        after_df = _get_partition_file_stats(warehouse, table)
    baseline_df = before_df.select(
        F.col("value").alias("earlier_value"), F.col("files").alias("files_before")
    )
    return after_df.join(
        baseline_df, F.col("value").eqNullSafe(F.col("earlier_value"))
    ).select(
        F.lit(f"{table.layer}.{table.name}").alias("table_name"),
        F.col("value").cast("string").alias("partition_value"),
        "row_count",
        "files_before",
        F.col("files").alias("files_after"),
    )


def _can_compact(warehouse: Warehouse, table: Table) -> bool:
    return table.partition is not None and not warehouse.version(table).is_attached


def _get_partition_file_stats(warehouse: Warehouse, table: Table) -> DataFrame:
    """Return each partition's `value`, `row_count`, `files` and `bytes`, reading only file footers."""
    partition_value = F.col(table.partition).alias("value")
    metadata_df = warehouse.read(table).select(
        partition_value, "_metadata.file_path", "_metadata.file_size"
    )
    file_stats_df = metadata_df.groupBy(*metadata_df.columns).count()
    agg_exprs = (
        F.sum("count").alias("row_count"),
        F.count("*").alias("files"),
        F.sum("file_size").alias("bytes"),
    )
    return materialize(file_stats_df.groupBy("value").agg(*agg_exprs))
