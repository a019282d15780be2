"""Run the full data quality audit and report a pass/fail result for each check."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paymart.functions.periods import Scope, has_period_format
from paymart.model import PROFILE_SOURCES, SCOPE, TIME, USER
from paymart.operators.frames import run_concurrently, literal_rows, union_all
from paymart.operators.star import Star
from paymart.plans import bronze, gold, silver
from paymart.quality import integrity, layers, periods
from paymart.reports import concentration
from paymart.sources.warehouse import Table, TableMissing, Warehouse

FINDINGS = Table("quality", "audit_findings")
ROW_COUNTS = Table("quality", "audit_row_counts")
PERIOD_COVERAGE = Table("quality", "audit_period_coverage")
COLUMN_TYPES = Table("quality", "audit_column_types")

_CLEAN_MEASURES = ("valor", "quantidade")
_CLEAN_REQUIRED = ("anomes", *PROFILE_SOURCES.values(), *_CLEAN_MEASURES)
_ROW_COUNT = "row_count"
_FINDING_TYPES = {
    "check_name": "string",
    "subject": "string",
    "failures": "bigint",
    "passed": "boolean",
}
_COUNT_TYPES = {"layer": "string", "table_name": "string", "row_count": "bigint"}

# Maps (check name, subject) to a predicate that matches failing rows, or to an aggregate that counts failures.
Checks = dict[tuple[str, str], Column]


def count_failures(df: DataFrame, checks: Checks) -> DataFrame:
    """Count the failing rows for all checks in a single pass, returning `check_name`, `subject` and `failures`."""
    return _aggregate_checks(
        df, {check: F.count_if(condition) for check, condition in checks.items()}
    )


def fact_figures(star: Star) -> DataFrame:
    """Compute the fact table's null, negative, orphan and row counts in one scan, in the `count_failures` format.

    The metrics are aggregated from the foreign key usage summary, which counts each fact row once per key column.
    """
    schema = star.schema
    conditions = _build_value_checks("fact", schema.measure_types, schema.measure_types)
    counts = [
        F.count_if(condition).alias("_".join(check))
        for check, condition in conditions.items()
    ]
    members = (
        integrity.get_member_ids(star).distinct().withColumn("is_member", F.lit(True))
    )
    usage = integrity.summarize_foreign_key_usage(star, further=counts).join(
        members, ["dimension", "member_id"], "left"
    )

    def sum_for_key(column: str, key: str, condition: Column = F.lit(True)) -> Column:
        return F.coalesce(
            F.sum(F.when((F.col("fk_column") == key) & condition, F.col(column))),
            F.lit(0),
        )

    metrics = {
        check: sum_for_key("_".join(check), schema.keys[0]) for check in conditions
    }
    metrics[_ROW_COUNT, schema.fact_table] = sum_for_key("fact_rows", schema.keys[0])
    for key in schema.keys:
        metrics["fact_null", key] = sum_for_key("fact_rows", key, F.isnull("member_id"))
        metrics["orphan", key] = F.count_if(
            (F.col("fk_column") == key) & F.isnull("is_member")
        )
    return _aggregate_checks(usage, metrics)


def count_non_fact_failures(
    clean_df: DataFrame, star: Star, view: DataFrame, scope: Scope = SCOPE
) -> DataFrame:
    """Count check failures in the clean table, the dimensions and the concentration view."""
    schema = star.schema
    period = F.col("anomes")
    age_group = F.col("faixa_etaria")
    period_checks = {
        ("period_scope", "anomes"): ~scope.contains(period),
        ("period_format", "anomes"): ~has_period_format(period),
    }
    tables = [dimension.table for dimension in schema.dimensions]
    dataset_checks = [
        (
            clean_df,
            period_checks
            | _build_value_checks("clean", _CLEAN_REQUIRED, _CLEAN_MEASURES),
        ),
        (
            integrity.find_duplicate_ids(star),
            {("duplicate_id", name): F.col("table_name") == name for name in tables},
        ),
        (star.dimensions[USER.table], {("age_null", USER.table): age_group.isNull()}),
        (
            integrity.check_age_group_domain(star),
            {("age_domain", USER.table): ~F.col("allowed")},
        ),
        (
            integrity.filter_share_violations(integrity.check_share_sums(view)),
            {("share_sum", schema.fact_table): F.lit(True)},
        ),
    ]
    return union_all(count_failures(df, checks) for df, checks in dataset_checks)


def run_audit(
    warehouse: Warehouse,
    extracts: Mapping[str, DataFrame],
    clean_df: DataFrame,
    star: Star,
    view: DataFrame,
    scope: Scope = SCOPE,
    extra_metrics: Iterable[DataFrame] = (),
) -> DataFrame:
    """Write the check results, row counts, period coverage and column types, and return the check results.

    The audited tables are not modified, and a failed check does not fail the job.
    """
    spark = warehouse.spark
    fact_table = star.schema.fact_table

    def write_coverage() -> None:
        warehouse.overwrite(
            PERIOD_COVERAGE,
            periods.check_period_coverage(star.dimensions[TIME.table], clean_df, scope),
        )

    # Safe to collect: each result has only one row per check or per table.
    fact_metrics, other_metrics, row_counts, *_ = run_concurrently(
        spark,
        [
            lambda: fact_figures(star).collect(),
            lambda: union_all(
                [count_non_fact_failures(clean_df, star, view, scope), *extra_metrics]
            ).collect(),
            lambda: layers.count_layer_rows(extracts, clean_df, star)
            .where(F.col("table_name") != fact_table)
            .collect(),
            lambda: warehouse.overwrite(
                COLUMN_TYPES, layers.check_types({"clean": clean_df}, layers.ROW_TYPES)
            ),
            write_coverage,
        ],
    )
    results = [
        (*metric, metric.failures == 0)
        for metric in fact_metrics + other_metrics
        if metric.check_name != _ROW_COUNT
    ]
    row_counts += [
        ("gold", fact_table, metric.failures)
        for metric in fact_metrics
        if metric.check_name == _ROW_COUNT
    ]
    findings, _ = run_concurrently(
        spark,
        [
            lambda: warehouse.overwrite(
                FINDINGS, literal_rows(spark, results, _FINDING_TYPES)
            ),
            lambda: warehouse.overwrite(
                ROW_COUNTS, literal_rows(spark, row_counts, _COUNT_TYPES)
            ),
        ],
    )
    return findings


def audit_warehouse(warehouse: Warehouse, scope: Scope = SCOPE) -> DataFrame:
    """Call `run_audit` on the stored tables, adding per-period checks from `layers.compute_cell_drift`.

    No data is ingested or rebuilt. Raises `TableMissing` with the name of a missing table or view.
    """
    extracts = bronze.stored_extracts(warehouse)
    if not extracts:
        raise TableMissing(
            f"there is no raw table bronze.extract_<year> in {warehouse.root}"
        )
    clean_df = warehouse.read(silver.CLEAN)
    star = gold.read_star(warehouse)
    view = warehouse.read_view(concentration.VIEW)
    drift = layers.compute_cell_drift(clean_df, star).withColumnRenamed(
        "anomes", "subject"
    )
    return run_audit(
        warehouse,
        extracts,
        clean_df,
        star,
        view,
        scope,
        [drift.unpivot("subject", None, "check_name", "failures")],
    )


def _aggregate_checks(df: DataFrame, aggregates: Checks) -> DataFrame:
    names, subjects = zip(*aggregates, strict=True)
    counts = df.agg(F.array(*aggregates.values()).alias("counts"))
    return counts.select(F.posexplode("counts").alias("index", "failures")).select(
        F.get(F.lit(list(names)), "index").alias("check_name"),
        F.get(F.lit(list(subjects)), "index").alias("subject"),
        "failures",
    )


def _build_value_checks(
    layer: str, required_columns: Iterable[str], measures: Iterable[str]
) -> Checks:
    null_checks = {
        (f"{layer}_null", column): F.isnull(column) for column in required_columns
    }
    return null_checks | {
        (f"{layer}_negative", column): F.col(column) < 0 for column in measures
    }
