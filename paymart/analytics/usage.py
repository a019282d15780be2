"""Payer usage analytics: association rules and transaction volume forecasts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paymart.functions.periods import Scope, is_calendar_month, month_number, period_of
from paymart.model import SCOPE
from paymart.operators.associations import association_rules
from paymart.sources.scratch import materialize

BASKET_COLUMNS = (
    "finalidade",
    "formainiciacao",
    "natureza",
    "pag_age_group",
    "pag_regiao",
)
SERIES_KEYS = ("pag_regiao", "pag_age_group")


def mine_usage_rules(
    clean_rows: DataFrame, min_support: float = 0.01, min_confidence: float = 0.5
) -> DataFrame:
    """Mine association rules between purpose, channel, nature and payer age and region, weighted by transactions."""
    baskets = (
        clean_rows.groupBy(*BASKET_COLUMNS)
        .agg(F.sum("quantidade").alias("transactions"))
        .where("transactions > 0")
    )
    return association_rules(
        materialize(baskets),
        BASKET_COLUMNS,
        "transactions",
        min_support,
        min_confidence,
    )


def forecast(
    clean_rows: DataFrame,
    scope: Scope = SCOPE,
    months_ahead: int = 3,
    min_months: int = 12,
) -> DataFrame:
    """Forecast transactions per payer region and age group for the months after `scope`, assuming constant growth.

    The growth rate is the least-squares slope of the log monthly totals. Months without a positive total are
    excluded from the fit, and series with fewer than `min_months` observations are skipped.
    """
    period = F.col("anomes")
    last_month = month_number(F.lit(scope.last))
    totals = clean_rows.groupBy(*SERIES_KEYS, period).agg(
        F.sum("quantidade").alias("transactions")
    )
    observations = totals.where((F.col("transactions") > 0) & is_calendar_month(period))
    log_total = F.log("transactions")
    month_offset = month_number(period) - last_month
    trends = observations.groupBy(*SERIES_KEYS).agg(
        F.count("*").cast("int").alias("months_used"),
        F.regr_slope(log_total, month_offset).alias("slope"),
        F.regr_intercept(log_total, month_offset).alias("level"),
    )
    forecast_rows = trends.where(F.col("months_used") >= min_months).withColumn(
        "ahead", F.explode(F.sequence(F.lit(1), F.lit(months_ahead)))
    )
    return forecast_rows.select(
        *SERIES_KEYS,
        period_of(last_month + F.col("ahead")).alias("anomes"),
        "months_used",
        F.exp("slope").alias("growth_factor"),
        F.expr("exp(level + slope * ahead) AS forecast_transactions"),
    )
