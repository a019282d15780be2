"""Test that the data quality checks detect injected errors."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from paymart.model import EXTRACT_TYPES, PAYMENTS, RAW_TYPES
from paymart.plans import silver
from paymart.quality import (
    alerts,
    audit,
    cleaning,
    extracts,
    integrity,
    layers,
    overlap,
    periods,
    queries,
)
from paymart.reports import concentration
from paymart.sources.inputs import read_extracts
from tests.comparing import assert_rows_equal, collect_rows
from tests.samples import make_raw_extract, to_money, make_raw_row


def build_star_schema(clean_df):
    return PAYMENTS.star(silver.to_cells(clean_df))


def test_preview_returns_subset_of_each_extract(spark, odd_dir):
    preview_rows = collect_rows(queries.extract_preview(spark, odd_dir))
    for name, raw_df in read_extracts(spark, odd_dir).items():
        sample = Counter(row[1:] for row in preview_rows if row[0] == name)
        assert sample.total() == 10 and sample <= Counter(
            collect_rows(raw_df, *RAW_TYPES)
        )


def test_empty_table_profile_has_zero_counts(spark):
    profile_df = extracts.profile_columns(
        make_raw_extract(spark).select("valor", "anomes")
    )
    assert_rows_equal(
        profile_df, [("valor", 1, "string", 0, 0, 0), ("anomes", 2, "int", 0, 0, 0)]
    )


def test_label_variants_map_to_most_frequent_spelling(spark):
    spellings = [
        "Saúde",
        "Saúde",
        "Saude",
        "Saúde\t",
        "Lazer",
        "não disponível",
        "NAO DISPONIVEL",
        "Não disponivel",
    ]
    variants_df = cleaning.find_label_variants(
        silver.clean_extract(
            make_raw_extract(
                spark, *[make_raw_row(finalidade=text) for text in spellings]
            )
        )
    )
    assert dict(collect_rows(variants_df, "label", "suggested_label")) == {
        "SAUDE": "SAÚDE",
        "SAÚDE\t": "SAÚDE",
        "NÃO DISPONIVEL": "NOT AVAILABLE",
    }


def test_reversals_match_each_row_once_and_require_same_dimensions(spark):
    reversal = make_raw_row(valor="-10,00", quantidade=-1)
    raw_df = make_raw_extract(
        spark, make_raw_row(), reversal, reversal, reversal | {"natureza": "P2P"}
    )
    assert collect_rows(
        cleaning.summarize_negative_rows(silver.clean_extract(raw_df))
    ) == [("202301", 3, 1, -2, to_money(-20))]


def test_duplicate_extract_is_reported_as_doubled_totals(spark):
    raw_df = make_raw_extract(
        spark, make_raw_row(), make_raw_row(), make_raw_row(quantidade=None)
    )
    assert collect_rows(overlap.count_duplicate_rows({"a": raw_df, "b": raw_df})) == [
        (202301, 3, 3, 1, 1, 3, 2)
    ]
    assert collect_rows(
        overlap.compute_overlap_inflation({"a": raw_df, "b": raw_df})
    ) == [("202301", 4, to_money(60), 2, to_money(30), 1.0)]


def test_scope_checks_continue_after_failure(spark, caplog):
    out_of_scope_df = make_raw_extract(
        spark, make_raw_row(), make_raw_row(anomes=202501)
    )
    datasets = {
        "late": out_of_scope_df,
        "good": make_raw_extract(spark, make_raw_row()),
        "none": make_raw_extract(spark),
    }
    assert collect_rows(periods.run_scope_checks(datasets)) == [
        ("late", "202301", "202501", 2, False),
        ("good", "202301", "202301", 1, True),
        ("none", None, None, 0, False),
    ]
    assert "late holds periods 202301 to 202501" in caplog.text


class TestTypes:
    def test_only_clean_and_star_layers_satisfy_type_contract(self, spark, odd_dir):
        results_df = queries.type_contract(spark, odd_dir)
        assert results_df.count() == 11
        assert_rows_equal(
            results_df.where("NOT passed").select(
                "dataset", "column_name", "actual_dtype"
            ),
            [
                (name, *column)
                for name in EXTRACT_TYPES
                for column in [("anomes", "int"), ("valor", "string")]
            ],
        )

    def test_missing_column_fails_type_check(self, spark):
        df = (
            silver.clean_extract(make_raw_extract(spark))
            .withColumn("valor", F.lit(1.5))
            .drop("quantidade")
        )
        results_df = layers.check_types({"clean": df}, layers.ROW_TYPES)
        assert collect_rows(results_df, "actual_dtype", "passed") == [
            ("string", True),
            ("double", False),
            (None, False),
        ]


def test_reconciliation_detects_missing_and_duplicate_rows(spark):
    raw_df = make_raw_extract(
        spark,
        *[
            make_raw_row(anomes=period)
            for period in (202301, 202302, 202303, 202501, None)
        ]
    )
    clean_df = silver.clean_extract(raw_df).where("anomes != '202302'")
    star = build_star_schema(clean_df.union(clean_df.where("anomes = '202303'")))
    assert dict(
        collect_rows(
            layers.reconcile_layers([raw_df], clean_df, star), "anomes", "status"
        )
    ) == {
        "202301": "balanced",
        "202302": "differs",
        "202303": "differs",
        "202501": "out_of_scope",
        None: "out_of_scope",
    }


def test_missing_region_causes_share_violation(spark):
    view_df = concentration.view_rows(
        build_star_schema(
            silver.clean_extract(
                make_raw_extract(
                    spark, make_raw_row(), make_raw_row(pag_regiao="NORTE")
                )
            )
        )
    )
    violations_df = integrity.filter_share_violations(
        integrity.check_share_sums(view_df.where("regiao != 'SUL'"))
    )
    assert collect_rows(violations_df, "anomes", "papel", "sum_share_valor") == [
        ("202301", "Pagador", 0.5)
    ]


def test_alert_fires_once_and_only_above_threshold(spark, warehouse):
    def make_month_rows(period, null_count):
        return [
            make_raw_row(anomes=period, valor=None if n < null_count else "1")
            for n in range(100)
        ]

    rules = {"null_value": alerts.AlertRule("valor IS NULL", 0.29)}
    rows = make_month_rows(202301, 29) + make_month_rows(202302, 30)
    alerts.monitor_fault_rates(
        warehouse, silver.clean_extract(make_raw_extract(spark, *rows)), rules
    )
    alerts.monitor_fault_rates(
        warehouse,
        silver.clean_extract(
            make_raw_extract(spark, *rows, *make_month_rows(202303, 99))
        ),
        rules,
    )
    assert_rows_equal(
        warehouse.read(alerts.ALERTS).select("anomes"), [("202302",), ("202303",)]
    )


@pytest.mark.parametrize("rows", [[make_raw_row()], []], ids=["sound", "empty"])
def test_valid_tables_pass_all_audit_checks(spark, warehouse, rows):
    raw_df = make_raw_extract(spark, *rows)
    star = build_star_schema(silver.clean_extract(raw_df))
    findings_df = audit.run_audit(
        warehouse,
        {"raw": raw_df},
        silver.clean_extract(raw_df),
        star,
        concentration.view_rows(star),
    )
    assert collect_rows(findings_df, "failures", "passed") == [(0, True)] * 45
    audit_tables = (audit.ROW_COUNTS, audit.PERIOD_COVERAGE, audit.COLUMN_TYPES)
    assert [warehouse.read(table).count() for table in audit_tables] == [9, 1, 3]
