"""Entry points that run a streaming job on a data folder to completion in a temporary warehouse and return its output."""

from pyspark.sql import DataFrame, SparkSession

from paymart.model import EXTRACT_TYPES, FEED_TYPES
from paymart.sources.inputs import read_mart, table_path
from paymart.sources.warehouse import Warehouse
from paymart.streaming import feed, loads
from paymart.streaming.runtime import read_parquet_stream


def stream_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each delivered file exactly once and return the per-file load ledger."""
    warehouse = Warehouse.temporary(spark)
    loads.start_file_ingest(warehouse, data_dir).awaitTermination()
    return warehouse.read(loads.LEDGER).drop("batch_id")


def stream_silver_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the 2024 extract, append its cleaned rows to the silver table and return that table."""
    warehouse = Warehouse.temporary(spark)
    loads.start_clean_append(
        warehouse, _read_extract_stream(spark, data_dir, "extract_2024")
    ).awaitTermination()
    return warehouse.read(loads.APPENDED_CLEAN)


def stream_regional_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both extracts and return regional totals and national shares."""
    warehouse = Warehouse.temporary(spark)
    extracts = [_read_extract_stream(spark, data_dir, name) for name in EXTRACT_TYPES]
    loads.start_regional_shares(warehouse, extracts).awaitTermination()
    return warehouse.read(loads.REGIONAL_SHARES)


def stream_latest_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply out-of-order corrections and withdrawals and return the latest measures for each remaining cell."""
    warehouse = Warehouse.temporary(spark)
    feed.start_latest_cells(
        warehouse, _read_feed_stream(spark, data_dir)
    ).awaitTermination()
    return warehouse.read_view(feed.LATEST_CELLS)


def stream_month_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's totals as of its closing date. Late revisions are written to a separate table."""
    warehouse = Warehouse.temporary(spark)
    feed.start_month_close(
        warehouse, _read_feed_stream(spark, data_dir)
    ).awaitTermination()
    return warehouse.read(feed.CLOSING_FIGURES)


def stream_daily_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the revision feed's volume, redeliveries, late arrivals and invalid messages per publication day."""
    warehouse = Warehouse.temporary(spark)
    feed.start_daily_quality(
        warehouse, _read_feed_stream(spark, data_dir)
    ).awaitTermination()
    return warehouse.read(feed.DAILY_QUALITY)


def stream_unknown_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report nature, purpose and channel labels in the revision feed that are missing from the dimension tables."""
    warehouse = Warehouse.temporary(spark)
    feed.start_unknown_labels(
        warehouse, _read_feed_stream(spark, data_dir), read_mart(spark, data_dir)
    ).awaitTermination()
    return warehouse.read(feed.UNKNOWN_LABELS)


def _read_extract_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_parquet_stream(spark, table_path(data_dir, name), EXTRACT_TYPES[name])


def _read_feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_parquet_stream(spark, table_path(data_dir, "revision_feed"), FEED_TYPES)
