"""Data profiling and quality check queries over the tables in a data directory."""

import logging

from pyspark.sql import DataFrame, SparkSession

from paymart.model import PAYMENTS, TIME
from paymart.operators.frames import union_tagged
from paymart.plans import gold, incremental, refresh, silver
from paymart.plans.silver import read_clean
from paymart.quality import (
    alerts,
    audit,
    cleaning,
    deliveries,
    extracts,
    integrity,
    layers,
    overlap,
    periods,
)
from paymart.reports import concentration
from paymart.sources.inputs import (
    read_extracts,
    read_extracts_by_year,
    read_mart,
    read_raw_rows,
    read_table,
)
from paymart.sources.warehouse import Table, Warehouse

logger = logging.getLogger(__name__)


def extract_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a ten-row preview of each raw extract."""
    return extracts.preview_extracts(read_extracts(spark, data_dir))


def extract_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw extract's columns: position, data type, null count and distinct count."""
    profiles = {
        name: extracts.profile_columns(raw_df)
        for name, raw_df in read_extracts(spark, data_dir).items()
    }
    return union_tagged(profiles, "source_table")


def age_pair_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count combinations of raw payer and receiver age values to find spellings that cleaning would miss."""
    return extracts.count_value_combinations(
        read_extracts(spark, data_dir), ["pag_idade", "rec_idade"]
    )


def category_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each raw spelling of a region, channel, nature or purpose with its normalized label."""
    return cleaning.profile_category_spellings(read_extracts(spark, data_dir))


def label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find normalized labels that are likely misspellings of a more frequent label and suggest a mapping."""
    return cleaning.find_label_variants(read_clean(spark, data_dir))


def negative_row_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize negative rows per period: reversals of another row, and totals for the unmatched rows."""
    return cleaning.summarize_negative_rows(read_clean(spark, data_dir))


def value_cast_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count monetary strings that are missing, unparseable or likely parsed incorrectly."""
    return cleaning.audit_money_conversion(read_extracts(spark, data_dir))


def age_rule_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the payment volume that the corrected age rules would reclassify as 60+."""
    return cleaning.compute_age_rule_impact(read_clean(spark, data_dir))


def extract_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate rows per period, within and across extracts, that a plain union would double-count."""
    return overlap.count_duplicate_rows(_read_extracts_by_year(spark, data_dir))


def overlap_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how much rows present in both extracts inflate each period's transaction count and value."""
    return overlap.compute_overlap_inflation(read_extracts(spark, data_dir))


def extract_cell_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cells that differ between the two extracts in their overlapping periods."""
    return overlap.find_cell_differences(_read_extracts_by_year(spark, data_dir))


def scope_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pre-modelling scope checks on the extracts and the clean table, listing the periods found in each."""
    return periods.run_scope_checks(_read_raw_and_clean(spark, data_dir))


def period_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for rows with missing, out-of-scope, malformed or invalid periods, before and after cleaning."""
    return periods.check_period_validity(_read_raw_and_clean(spark, data_dir))


def period_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the stored time dimension's month coverage against the scope and the clean table."""
    return periods.check_period_coverage(
        read_table(spark, data_dir, TIME.table), read_clean(spark, data_dir)
    )


def type_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each layer stores period, value and quantity with the expected data types."""
    fact_tables = {
        PAYMENTS.fact_table: read_table(spark, data_dir, PAYMENTS.fact_table)
    }
    row_results_df = layers.check_types(
        _read_raw_and_clean(spark, data_dir), layers.ROW_TYPES
    )
    return row_results_df.unionByName(
        layers.check_types(fact_tables, layers.FACT_TYPES)
    )


def layer_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each raw, clean and star schema table."""
    raw_dfs = read_extracts(spark, data_dir)
    return layers.count_layer_rows(
        raw_dfs, silver.clean_extracts(raw_dfs.values()), read_mart(spark, data_dir)
    )


def layer_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean table and the star schema, then reconcile per-period totals across layers."""
    warehouse = Warehouse.temporary(spark)
    raw_dfs = [read_raw_rows(spark, data_dir)]
    clean_df = silver.load_clean(warehouse, raw_dfs)
    return layers.reconcile_layers(
        raw_dfs, clean_df, gold.build_star_unchecked(warehouse, clean_df)
    )


def fact_grain_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate composite keys in the stored fact table and log their count."""
    violations_df = integrity.find_grain_violations(read_mart(spark, data_dir))
    stored_df = Warehouse.temporary(spark).overwrite(
        Table("quality", "repeated_grain"), violations_df
    )
    logger.info("%d id combinations stand on more than one fact row", stored_df.count())
    return stored_df


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned foreign keys in the fact table, with the payment volume that reports drop as a result."""
    return integrity.orphan_ids(read_mart(spark, data_dir))


def region_role_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find region keys that the fact table uses in the wrong role, with the affected payment volume."""
    return integrity.find_role_mismatches(read_mart(spark, data_dir))


def duplicate_dimension_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate dimension keys and count the fact table's references to them."""
    return integrity.compute_duplicate_id_impact(read_mart(spark, data_dir))


def age_domain_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the stored age groups against the allowed values, with dimension member and fact row counts for each."""
    return integrity.summarize_age_group_usage(read_mart(spark, data_dir))


def share_sum_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that regional shares sum to 1 per month and role, writing violations to a separate table."""
    warehouse = Warehouse.temporary(spark)
    view_df = concentration.view_rows(read_mart(spark, data_dir))
    share_sums_df = warehouse.overwrite(
        Table("quality", "share_sums"), integrity.check_share_sums(view_df)
    )
    warehouse.overwrite(
        Table("quality", "share_violations"),
        integrity.filter_share_violations(share_sums_df),
    )
    return share_sums_df


def quality_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the clean table's monthly error rates and write an alert for each rate above its threshold."""
    return alerts.monitor_fault_rates(
        Warehouse.temporary(spark), read_clean(spark, data_dir)
    )


def quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all checks on the clean table and the stored star schema, and return the saved results."""
    raw_dfs = read_extracts(spark, data_dir)
    star = read_mart(spark, data_dir)
    clean_df = silver.clean_extracts(raw_dfs.values())
    view_df = concentration.view_rows(star)
    return audit.run_audit(Warehouse.temporary(spark), raw_dfs, clean_df, star, view_df)


def warehouse_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all layers, apply the revision feed to the star schema, and audit the resulting warehouse."""
    warehouse = Warehouse.temporary(spark)
    refresh.refresh_extracts(warehouse, read_extracts_by_year(spark, data_dir))
    concentration.publish_view(warehouse)
    incremental.apply_revisions(warehouse, read_table(spark, data_dir, "revision_feed"))
    return audit.audit_warehouse(warehouse)


def _read_raw_and_clean(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    raw_dfs = read_extracts(spark, data_dir)
    return raw_dfs | {"clean": silver.clean_extracts(raw_dfs.values())}


def _read_extracts_by_year(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {
        str(year): raw_df
        for year, raw_df in read_extracts_by_year(spark, data_dir).items()
    }
