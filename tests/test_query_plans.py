"""Tests for the physical plan properties that determine job performance at scale."""

import re

import pytest
from pyspark.sql import Observation

from paymart.functions.periods import Scope
from paymart.model import PAYMENTS
from paymart.plans import gold, maintenance, silver
from paymart.quality import audit, integrity
from paymart.reports import business, concentration, segments
from paymart.sources.inputs import read_mart
from tests.comparing import assert_rows_equal, collect_rows
from tests.faults import list_data_files, unreadable


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="formatted"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.fixture
def mart(spark, odd_dir):
    return read_mart(spark, odd_dir)


def test_cleaning_uses_single_scan_with_scope_filter_pushdown(spark, odd_dir, plan_of):
    plan = plan_of(silver.read_clean(spark, odd_dir))
    assert plan.count("ReadSchema") == 1 and "GreaterThanOrEqual(anomes,202301)" in plan
    assert "Exchange" not in plan and "Python" not in plan


def test_validated_fact_and_dimension_labels_each_use_one_scan_and_one_shuffle(
    spark, odd_dir, plan_of
):
    cells_df = silver.to_cells(silver.read_clean(spark, odd_dir))
    fact_plan = plan_of(
        integrity.observe_key_violations(
            PAYMENTS.fact(cells_df), PAYMENTS.keys, Observation()
        )
    )
    for plan in (fact_plan, plan_of(PAYMENTS.label_list(cells_df))):
        assert plan.count("ReadSchema") == plan.count("hashpartitioning") == 1
    assert "hashpartitioning(id_tempo" in fact_plan


def test_wide_table_has_one_file_per_month_partition(warehouse, mart):
    maintenance.flatten(
        mart.with_fact(mart.fact.union(mart.fact).union(mart.fact)), warehouse
    )
    data_files = list_data_files(warehouse, maintenance.WIDE_TABLE)
    assert len(data_files) == len({path.parent for path in data_files})


def test_report_prunes_unused_fact_columns(mart, plan_of):
    plan = plan_of(business.top_nature_by_region(mart))
    assert (
        "struct<id_tempo:bigint,id_regiao_pagador:bigint,id_natureza:bigint,valor_total:decimal(18,2)>"
        in plan
    )
    assert "WindowGroupLimit" in plan


@pytest.mark.parametrize(
    "report",
    [
        concentration.view_rows,
        business.role_comparison,
        segments.net_flows,
        integrity.orphan_ids,
        audit.fact_figures,
    ],
)
def test_fact_is_scanned_once_for_all_roles_and_keys(mart, plan_of, report):
    plan = plan_of(report(mart))
    assert len(re.findall(r"Location: .*mart_fact", plan)) == 1
    assert "Cartesian" not in plan and "NestedLoop" not in plan


def test_single_month_report_prunes_fact_partitions(spark, warehouse, odd_dir, plan_of):
    star = gold.build_star_unchecked(warehouse, silver.read_clean(spark, odd_dir))
    month_id = star.dimensions["mart_time"].where("anomes = '202412'").first().id_tempo
    other_partition_files = {
        path
        for path in list_data_files(warehouse, gold.FACT)
        if path.parent.name != f"id_tempo={month_id}"
    }
    assert other_partition_files
    for star_variant in (star, star.per_role()):
        report_df = business.totals_by(star_variant, Scope.month("202412"), "nature")
        assert re.search(rf"PartitionFilters: .*{month_id}", plan_of(report_df))
        with unreadable(other_partition_files):
            assert report_df.collect()


def test_report_pushes_down_id_filter_and_aggregates_before_join(
    mart, plan_of, as_if_large
):
    report_df = business.role_comparison(mart)
    assert re.search(r"PushedFilters: .*(EqualTo|In)\(id_tempo", plan_of(report_df))
    downstream_plan = plan_of(report_df, "simple").partition("Generate")[0]
    assert downstream_plan.rindex("partial_sum") > downstream_plan.rindex("Join")


@pytest.mark.parametrize(
    "report",
    [business.monthly_totals, business.payer_age_totals, business.role_comparison],
)
def test_report_is_unchanged_when_id_list_limit_is_exceeded(mart, monkeypatch, report):
    expected = collect_rows(report(mart))
    monkeypatch.setattr("paymart.operators.star.MAX_LISTED_IDS", 0)
    assert expected
    assert_rows_equal(report(mart), expected)
