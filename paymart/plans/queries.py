"""Load and maintenance jobs over the tables in a data directory, each using its own temporary warehouse."""

from contextlib import suppress
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from paymart.functions.periods import Scope
from paymart.model import PAYMENTS, RAW_TYPES, REGION, TIME, USER
from paymart.operators.joins import lookup_join
from paymart.plans import (
    compaction,
    gold,
    incremental,
    maintenance,
    refresh,
    revisions,
    silver,
)
from paymart.plans.silver import read_clean
from paymart.quality import layers
from paymart.sources.inputs import (
    read_extracts,
    read_extracts_by_year,
    read_mart,
    read_raw_rows,
    read_table,
)
from paymart.sources.warehouse import Warehouse


def silver_clean_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the extracts' in-scope periods into one typed and standardized table."""
    return silver.load_clean(
        Warehouse.temporary(spark), [read_raw_rows(spark, data_dir)]
    )


def deduplicated_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the clean table from deduplicated raw rows, so that overlapping extracts aren't double-counted."""
    return silver.load_deduplicated(
        Warehouse.temporary(spark), [read_raw_rows(spark, data_dir)]
    )


def raw_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and write the valid raw rows, and return the quarantined rows with their failure reasons."""
    return silver.load_with_quarantine(
        Warehouse.temporary(spark), read_extracts(spark, data_dir)
    )


def gold_star_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the star schema, and return its denormalized fact table."""
    return gold.denormalize_fact(
        gold.build_star(Warehouse.temporary(spark), read_clean(spark, data_dir))
    )


def dim_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time dimension: each distinct period with its id, year, month and quarter."""
    return PAYMENTS.members(TIME, silver.to_cells(read_clean(spark, data_dir)))


def dim_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user dimension, whose members have the same id in the payer and receiver roles."""
    return PAYMENTS.members(USER, silver.to_cells(read_clean(spark, data_dir)))


def dim_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the region dimension, with one id per distinct combination of region and role."""
    return PAYMENTS.members(REGION, silver.to_cells(read_clean(spark, data_dir)))


def dim_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of the nature, purpose and channel dimensions."""
    return gold.extract_category_members(read_clean(spark, data_dir))


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh all layers from the delivered files, run the audit and reports, and return the concentration view."""
    return refresh.full_refresh(data_dir, Warehouse.temporary(spark)).concentration


def refresh_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a refresh before the fact table is written, resume it, and summarize the stored tables by period."""
    warehouse = Warehouse.temporary(spark)
    extracts = [read_raw_rows(spark, data_dir)]
    stopped_run = refresh.RefreshRun(warehouse, stop_before="fact")
    with suppress(refresh.RunStopped):
        refresh.refresh_model(stopped_run, extracts)
    refresh.refresh_model(refresh.RefreshRun(warehouse, stopped_run.run_id), extracts)
    return layers.summarize_periods(
        warehouse.read(silver.CLEAN), gold.read_star(warehouse)
    )


def month_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the older extract, reload the months of 2024 from the newer one, and report on each period."""
    warehouse = Warehouse.temporary(spark)
    older, newer = read_extracts(spark, data_dir).values()
    silver.load_clean(warehouse, [older])
    return incremental.reload_periods(warehouse, newer, Scope.year(2024))


def scope_roll_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all layers, roll their scope forward two months without a rebuild, and report on each period."""
    warehouse = Warehouse.temporary(spark)
    refresh.refresh_extracts(warehouse, read_extracts_by_year(spark, data_dir))
    return incremental.update_scope(warehouse, Scope("202303", "202502"))


def fact_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema from the older extract, merge in the newer one, and return each cell with its outcome."""
    warehouse = Warehouse.temporary(spark)
    (_, older), (load_id, newer) = read_extracts(spark, data_dir).items()
    gold.build_star_unchecked(warehouse, silver.clean_extract(older))
    incremental.merge_extract(warehouse, newer, load_id)
    return incremental.get_merge_outcomes(warehouse, load_id)


def fact_revision_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema, apply the revision feed, and return each cell with its last applied revision id."""
    warehouse = Warehouse.temporary(spark)
    gold.build_star_unchecked(warehouse, read_clean(spark, data_dir))
    incremental.apply_revisions(warehouse, read_table(spark, data_dir, "revision_feed"))
    return gold.denormalize_fact(gold.read_star(warehouse), "revision_id")


def revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every published version of each cell with its validity interval."""
    versions = revisions.build_revision_history(
        revisions.get_valid_revisions(read_table(spark, data_dir, "revision_feed"))
    )
    return Warehouse.temporary(spark).overwrite(revisions.HISTORY, versions)


def totals_as_published(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the revision feed's monthly totals as of each quarter end from March 2023 to June 2025."""
    cutoffs = revisions.get_quarter_starts(date(2023, 4, 1), date(2025, 7, 1))
    return revisions.compute_totals_as_of(
        revisions.get_valid_revisions(read_table(spark, data_dir, "revision_feed")),
        cutoffs,
    )


def dimension_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the extracts' new natures, purposes and channels to the stored dimensions, preserving existing ids."""
    star = read_mart(spark, data_dir)
    clean_rows = read_clean(spark, data_dir)
    return maintenance.upsert_categories(star, clean_rows, Warehouse.temporary(spark))


def mart_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a copy of the star schema without orphaned or duplicate keys, and return its fact table."""
    return maintenance.repair_star(
        read_mart(spark, data_dir), Warehouse.temporary(spark)
    ).fact


def warehouse_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the clean table, compact the small files in each monthly partition, and report on every month."""
    warehouse = Warehouse.temporary(spark)
    silver.load_clean(warehouse, read_extracts(spark, data_dir).values())
    return compaction.compact_warehouse(warehouse)


def star_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the star schema as one denormalized table, partitioned by month, with exactly one row per fact row."""
    return maintenance.flatten(read_mart(spark, data_dir), Warehouse.temporary(spark))
