"""Shared source, trigger and checkpoint helpers for the streaming jobs."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from paymart.sources import files
from paymart.sources.inputs import to_ddl_schema
from paymart.sources.scratch import scratch_scope
from paymart.sources.warehouse import Table, Warehouse

# By default Spark silently skips files over a week older than the newest one, which can affect moved or restored files.
_NO_FILE_AGE_LIMIT = {"maxFileAge": "365000d"}
# Process a backlog in micro-batches of about this size, checkpointing each one.
_BATCH_LIMIT = {"maxBytesPerTrigger": 64 * 1024**3}


def read_text_stream(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """Stream lines from the files in `folder` that match a glob pattern. A file is never split across batches."""
    return spark.readStream.options(**_NO_FILE_AGE_LIMIT, **_BATCH_LIMIT).text(
        folder, pathGlobFilter=pattern
    )


def read_parquet_stream(
    spark: SparkSession, path: str, types: Mapping[str, str], cut_backlog: bool = True
) -> DataFrame:
    """Stream the Parquet files at `path` with an explicit schema. `cut_backlog` enables the batch size limit."""
    # Spark requires a plain path to be a directory, but a glob pattern can also match a single file.
    folder, _, name = files.qualify_path(spark, path).rpartition("/")
    reader = spark.readStream.options(
        **_NO_FILE_AGE_LIMIT, **(_BATCH_LIMIT if cut_backlog else {})
    )
    return reader.schema(to_ddl_schema(types)).parquet(f"{folder}/{{{name}}}")


def build_checkpointed_writer(
    stream_df: DataFrame, warehouse: Warehouse, table: Table, every: str | None
) -> DataStreamWriter:
    """Build a checkpointed stream writer for the job that maintains `table`.

    `every` is a trigger interval such as "5 minutes". Without one, the query processes all available data and stops.
    """
    checkpoint_dir = f"{warehouse.root}/_checkpoints/{table.layer}/{table.name}"
    writer = stream_df.writeStream.option("checkpointLocation", checkpoint_dir)
    return (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )


def start_foreach_batch(
    stream_df: DataFrame,
    warehouse: Warehouse,
    table: Table,
    every: str | None,
    process_batch: Callable[[DataFrame, int], None],
) -> StreamingQuery:
    """Start the job that maintains `table` by calling `process_batch` with each micro-batch and its ID."""

    def process_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(warehouse.spark):
            process_batch(batch_df, batch_id)

    return (
        build_checkpointed_writer(stream_df, warehouse, table, every)
        .foreachBatch(process_with_cleanup)
        .start()
    )
