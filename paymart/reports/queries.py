"""Business report queries over a data directory's star schema, using the default scope and snapshot month."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from paymart.model import SCOPE
from paymart.plans import gold
from paymart.reports import business, concentration, export, segments, trends
from paymart.sources.inputs import read_mart, read_table, table_path
from paymart.sources.scratch import new_scratch_path
from paymart.sources.warehouse import Warehouse


def monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transaction count and value per month."""
    return business.monthly_totals(read_mart(spark, data_dir))


def payer_age_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals per payer age group, sorted by descending transaction count."""
    return business.payer_age_totals(read_mart(spark, data_dir))


def age_pair_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 25 payer-to-receiver age group pairs by transaction count."""
    return business.age_pair_flows(read_mart(spark, data_dir))


def purpose_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payer age group's transactions in the snapshot month, split into the top six purposes and `Other`."""
    return business.purpose_by_age(read_mart(spark, data_dir))


def top_nature_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payer region's top four natures by value in the snapshot month."""
    return business.top_nature_by_region(read_mart(spark, data_dir))


def top_purpose_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payer region's top four purposes by value in the snapshot month."""
    return business.top_labels_by_region(read_mart(spark, data_dir), "purpose")


def usage_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 30 combinations of payer age group, nature and purpose by transaction count."""
    return business.usage_patterns(read_mart(spark, data_dir))


def role_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the 30-39 age group's transaction counts as payer and as receiver in the snapshot month, by region."""
    return business.role_comparison(read_mart(spark, data_dir))


def regional_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transaction count and value by payer region and receiver region."""
    return business.totals_by(
        read_mart(spark, data_dir), SCOPE, "payer_region", "receiver_region"
    )


def channel_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transaction count and value by payment initiation channel."""
    return business.totals_by(read_mart(spark, data_dir), SCOPE, "channel")


def average_ticket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average payment value by nature, payer person type and receiver person type."""
    return business.average_ticket(read_mart(spark, data_dir))


def concentration_view_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the regional concentration view over the stored tables and return its rows."""
    warehouse = Warehouse.temporary(spark)
    for name, column_types in concentration.VIEW_INPUTS.items():
        warehouse.attach(
            replace(gold.TABLES[name], partition=None),
            table_path(data_dir, name),
            column_types,
        )
    return concentration.publish_view(warehouse)


def regional_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each region's share, rank and cumulative share of value and transactions, per month and role."""
    return concentration.regional_concentration(
        concentration.view_rows(read_mart(spark, data_dir))
    )


def purpose_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each purpose's monthly share, rank and cumulative share to show how little the long tail contributes."""
    return concentration.concentration_by(read_mart(spark, data_dir), "purpose")


def concentration_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the concentration index per month, role and measure, and the divergence between the two measures."""
    return concentration.concentration_index(
        concentration.view_rows(read_mart(spark, data_dir))
    )


def segment_net_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute outflows, inflows and net value per region and age group."""
    return segments.net_flows(read_mart(spark, data_dir))


def age_flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot monthly transaction counts with payer age groups as rows and receiver age groups as columns."""
    return segments.age_flow_matrix(read_mart(spark, data_dir))


def segment_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank payer segments by transaction count and enrich them with external population and income indicators."""
    return segments.payer_segments_with_income(
        read_mart(spark, data_dir), read_table(spark, data_dir, "region_indicators")
    )


def essential_spending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each age group's spending that is essential, non-essential or unclassified."""
    return segments.spending_classes(read_mart(spark, data_dir))


def payer_age_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank payer age groups by transaction count within each month."""
    return trends.payer_age_by_month(read_mart(spark, data_dir))


def monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each region's MoM and YoY transaction growth, with rolling and year-to-date totals."""
    return trends.monthly_growth(read_mart(spark, data_dir))


def period_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly, quarterly, yearly and grand totals, per nature and across all natures."""
    return trends.period_rollup(read_mart(spark, data_dir))


def channel_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each channel's monthly share of transactions, per payer age group and overall."""
    return trends.channel_adoption(read_mart(spark, data_dir))


def business_report_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the eight standard reports as CSV and return the manifest of the written files."""
    return export.build_manifest(
        export.export_reports(read_mart(spark, data_dir), new_scratch_path(spark))
    )
