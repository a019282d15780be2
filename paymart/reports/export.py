"""CSV export of the standard business reports."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paymart.functions.periods import Scope
from paymart.model import SCOPE, SNAPSHOT_MONTH
from paymart.operators.frames import run_concurrently, union_tagged
from paymart.operators.star import Star
from paymart.reports import business, concentration
from paymart.sources.exports import read_csv, write_csv
from paymart.sources.scratch import materialize, scratch_scope

_PARTY_ATTRIBUTES = (
    "anomes",
    "payer_age_group",
    "receiver_age_group",
    "payer_region",
    "receiver_region",
)
_USAGE_ATTRIBUTES = ("anomes", "payer_age_group", "payer_region", "nature", "purpose")


def build_standard_reports(
    star: Star, scope: Scope = SCOPE, month: str = SNAPSHOT_MONTH
) -> dict[str, DataFrame]:
    """Build the eight reports, keyed by name, from two small materialized rollups to avoid eight fact table scans."""
    tasks = [
        partial(materialize, star.rolled_up(*attributes))
        for attributes in (_PARTY_ATTRIBUTES, _USAGE_ATTRIBUTES)
    ]
    party_star, usage_star = map(
        star.with_fact, run_concurrently(star.fact.sparkSession, tasks)
    )
    return {
        "monthly_totals": business.monthly_totals(party_star, scope),
        "payer_age_totals": business.payer_age_totals(party_star, scope),
        "age_pair_flows": business.age_pair_flows(party_star, scope),
        "purpose_by_age": business.purpose_by_age(usage_star, month),
        "top_nature_by_region": business.top_nature_by_region(usage_star, month),
        "usage_patterns": business.usage_patterns(usage_star, scope),
        "role_comparison": business.role_comparison(party_star, month),
        "regional_concentration": concentration.regional_concentration(
            concentration.view_rows(party_star), scope
        ),
    }


def export_reports(
    star: Star, output_dir: str, scope: Scope = SCOPE, month: str = SNAPSHOT_MONTH
) -> dict[str, DataFrame]:
    """Write each standard report to `<output_dir>/<name>`, overwriting any previous export, and read it back."""
    spark = star.fact.sparkSession

    def export_report(name: str, report_df: DataFrame) -> tuple[str, DataFrame]:
        write_csv(report_df, f"{output_dir}/{name}")
        return name, read_csv(spark, f"{output_dir}/{name}", report_df.schema)

    with scratch_scope(spark):
        reports = build_standard_reports(star, scope, month)
        return dict(
            run_concurrently(
                spark,
                [partial(export_report, name, df) for name, df in reports.items()],
            )
        )


def build_manifest(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Compute each report's row count and control totals so that recipients can validate a transfer."""

    def control_total(report_df: DataFrame, column: str, dtype: str) -> Column:
        return (F.sum(column) if column in report_df.columns else F.lit(None)).cast(
            dtype
        )

    def summarize_report(report_df: DataFrame) -> DataFrame:
        return report_df.agg(
            F.count("*").alias("row_count"),
            control_total(report_df, business.TRANSACTIONS, "bigint").alias(
                "transactions_sum"
            ),
            control_total(report_df, business.VALUE, "decimal(38,2)").alias(
                "value_sum"
            ),
        )

    return union_tagged(
        {name: summarize_report(df) for name, df in reports.items()}, "report"
    )
