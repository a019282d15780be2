"""Analytics queries over the cleaned extracts in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paymart.analytics import (
    channel_model,
    dependence,
    flows,
    growth,
    profiles,
    tickets,
    usage,
)
from paymart.analytics.ticket_model import predict_log_tickets
from paymart.operators.sampling import stratified_sample
from paymart.plans.silver import read_clean
from paymart.sources.warehouse import Table, Warehouse

FIRST_TEST_MONTH = "202401"


def profile_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank payment profiles by value, with cumulative shares for Pareto analysis."""
    return profiles.rank_profiles_by_value(read_clean(spark, data_dir))


def profile_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the gaps between each payment profile's active months."""
    return profiles.find_activity_gaps(read_clean(spark, data_dir))


def approx_distinct_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store one HyperLogLog sketch per period and estimate distinct profiles per period and overall."""
    sketches = profiles.build_period_sketches(read_clean(spark, data_dir))
    return profiles.estimate_distinct_profiles(
        Warehouse.temporary(spark).overwrite(profiles.PROFILE_SKETCHES, sketches)
    )


def approx_frequent_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which profiles account for at least 0.1% of rows, as a cheap check for data skew."""
    return profiles.find_frequent_profiles(read_clean(spark, data_dir))


def ticket_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows whose mean payment is over ten times, or under a tenth of, their profile's median."""
    return tickets.find_outliers(read_clean(spark, data_dir))


def approx_ticket_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of the mean payment per period and nature."""
    return tickets.estimate_quantiles(read_clean(spark, data_dir))


def ticket_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare 2024 ticket sizes with the predictions of a model trained on 2023."""
    return predict_log_tickets(read_clean(spark, data_dir), FIRST_TEST_MONTH)


def channel_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the channel model on 2023, store the clean rows with missing channels imputed, and evaluate on 2024."""
    warehouse = Warehouse.temporary(spark)
    clean_rows = read_clean(spark, data_dir)
    model = channel_model.predict_channels(clean_rows, FIRST_TEST_MONTH)
    predictions = warehouse.overwrite(Table("analytics", "channel_predictions"), model)
    warehouse.overwrite(
        channel_model.FILLED_ROWS, channel_model.fill_channels(clean_rows, predictions)
    )
    return predictions


def usage_association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine association rules between payer attributes, natures, purposes and channels."""
    return usage.mine_usage_rules(read_clean(spark, data_dir))


def attribute_dependence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the monthly association of payer age group and region with receiver and payment attributes."""
    return dependence.cramers_v(read_clean(spark, data_dir))


def value_growth_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each payer segment's 2023 to 2024 value growth into volume, mix, ticket size and profile turnover."""
    return growth.decompose_value_growth(read_clean(spark, data_dir), 2023, 2024)


def volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast next quarter's transactions per payer region and age group, fitting a growth rate to each series."""
    return usage.forecast(read_clean(spark, data_dir))


def segment_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score (region, age group) segments by PageRank on the payment graph."""
    return flows.rank_segments(read_clean(spark, data_dir))


def unknown_region_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly flows between the five regions, allocating the payments whose region is unknown."""
    return flows.estimate_regional_flows(read_clean(spark, data_dir))


def segment_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group payer-to-receiver corridors into five clusters by their purpose shares."""
    return flows.cluster_corridors(read_clean(spark, data_dir))


def audit_sample(
    spark: SparkSession, data_dir: str, size: int = 20, seed: int = 0
) -> DataFrame:
    """Draw a reproducible sample for manual review, stratified by period and payer region, with a sampling `weight`."""
    sample = stratified_sample(
        read_clean(spark, data_dir),
        ["anomes", "pag_regiao"],
        size,
        seed,
        ["quantidade"],
    )
    return sample.withColumn(
        "weight", F.col("stratum_rows") / F.least("stratum_rows", F.lit(size))
    )
