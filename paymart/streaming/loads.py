"""Streaming ingestion of delivered files and extracts."""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from paymart.functions.periods import Scope
from paymart.model import AGE_RULES, SCOPE, AgeRules
from paymart.operators.frames import run_concurrently, stack, union_tagged
from paymart.operators.ranking import share_within
from paymart.plans import bronze, silver
from paymart.sources import deliveries
from paymart.sources.warehouse import Table, Warehouse
from paymart.streaming.ledger import merge_batch_aggregates
from paymart.streaming.runtime import (
    build_checkpointed_writer,
    start_foreach_batch,
    read_parquet_stream,
    read_text_stream,
)

LANDED_ROWS = Table("bronze", "landed_rows", partition="batch_id")
LANDED_REJECTS = Table("bronze", "landed_rejects", partition="batch_id")
LEDGER = Table("bronze", "load_ledger", partition="batch_id")
APPENDED_CLEAN = Table("silver", "payments_appended")
REGIONAL_TOTALS = Table("gold", "regional_totals")
REGIONAL_SHARES = Table("gold", "regional_shares")


def start_file_ingest(
    warehouse: Warehouse,
    source_dir: str,
    every: str | None = None,
    default_year: int | None = None,
) -> StreamingQuery:
    """Ingest each file that lands in `source_dir` exactly once, writing its rows, rejected lines and a ledger entry.

    As in the batch load, the source holds CSV files or a table of their lines. Files must land atomically. Each batch
    writes its own partition of the three tables, which is overwritten on replay. A file with no year in its name uses
    `default_year`; if that is unset, the file is recorded in the ledger with all its lines rejected.
    """
    spark = warehouse.spark
    lines_table = deliveries.lines_table(spark, source_dir)
    if lines_table:
        # One delivered file's lines can span several Parquet files, which must be processed in the same batch.
        stream_df = read_parquet_stream(
            spark, lines_table, deliveries.LINE_TYPES, cut_backlog=False
        )
    else:
        stream_df = deliveries.with_position(
            read_text_stream(spark, source_dir, deliveries.CSV_FILES)
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        def write_partition(table: Table, df: DataFrame) -> DataFrame:
            warehouse.replace_partitions(
                table, df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
            )
            return warehouse.read(table).where(F.col("batch_id") == batch_id)

        lines_df = (
            batch_df if lines_table else deliveries.number_lines(batch_df, default_year)
        )
        classified_df = bronze.classify_lines(lines_df)
        outputs = {
            LANDED_ROWS: bronze.loaded_rows(classified_df),
            LANDED_REJECTS: bronze.rejected_lines(classified_df),
        }
        loaded_df, rejected_df = run_concurrently(
            spark,
            [partial(write_partition, table, df) for table, df in outputs.items()],
        )
        write_partition(LEDGER, _build_ledger_entries(lines_df, loaded_df, rejected_df))

    return start_foreach_batch(stream_df, warehouse, LEDGER, every, process_batch)


def start_clean_append(
    warehouse: Warehouse,
    raw_df: DataFrame,
    scope: Scope = SCOPE,
    age_rules: AgeRules = AGE_RULES,
    every: str | None = None,
) -> StreamingQuery:
    """Clean and append raw rows, including late arrivals. The file sink's metadata log ensures exactly-once writes."""
    clean_df = silver.clean_extract(raw_df, scope, age_rules)
    warehouse.declare(APPENDED_CLEAN, dict(clean_df.dtypes))
    writer = build_checkpointed_writer(clean_df, warehouse, APPENDED_CLEAN, every)
    return writer.format(warehouse.file_format).start(
        warehouse.location(APPENDED_CLEAN)
    )


def start_regional_shares(
    warehouse: Warehouse,
    extracts: Iterable[DataFrame],
    scope: Scope = SCOPE,
    age_rules: AgeRules = AGE_RULES,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain each region's monthly totals and national shares, as payer and as receiver.

    Each batch is merged into a table with one row per period, role and region. That table is small enough to retain
    indefinitely, so late data is never dropped.
    """
    roles = stack(
        "papel",
        {"Pagador": {"regiao": "pag_regiao"}, "Recebedor": {"regiao": "rec_regiao"}},
    )
    unpivoted_df = silver.clean_extracts(extracts, scope, age_rules).select(
        "anomes", roles, "quantidade", "valor"
    )
    keys = ["anomes", "papel", "regiao"]
    shares = {
        "transaction_share": share_within(["anomes", "papel"], "total_transactions"),
        "value_share": share_within(["anomes", "papel"], "total_value_brl"),
    }

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        aggregates_df = batch_df.groupBy(*keys).agg(*silver.clean_total_aggregates())
        totals_df = merge_batch_aggregates(
            warehouse, REGIONAL_TOTALS, batch_id, aggregates_df, keys
        )
        warehouse.overwrite(REGIONAL_SHARES, totals_df.withColumns(shares))

    return start_foreach_batch(
        unpivoted_df, warehouse, REGIONAL_SHARES, every, process_batch
    )


def _build_ledger_entries(
    lines_df: DataFrame, loaded_df: DataFrame, rejected_df: DataFrame
) -> DataFrame:
    null_quantity = F.lit(None).cast("bigint").alias("quantidade")
    dfs_by_metric = {
        "line_count": lines_df.select("file_name", null_quantity),
        "loaded_rows": loaded_df.select("file_name", "quantidade"),
        "rejected_lines": rejected_df.select("file_name", null_quantity),
    }
    counts = [
        F.count_if(F.col("counts_as") == name).alias(name) for name in dfs_by_metric
    ]
    grouped_by_file = union_tagged(dfs_by_metric, "counts_as").groupBy("file_name")
    return grouped_by_file.agg(*counts, F.sum("quantidade").alias("total_transactions"))
