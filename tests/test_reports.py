import csv
from decimal import Decimal

import pytest

from paymart.crosscheck import statement
from paymart.functions.periods import Scope
from paymart.model import PAYMENTS, SCOPE
from paymart.plans import silver
from paymart.reports import business, concentration, export, segments, trends
from paymart.sources.inputs import read_mart
from tests.comparing import assert_rows_equal, connect_duckdb, collect_rows
from tests.samples import make_raw_extract, make_raw_row


@pytest.fixture
def star_of(spark):
    return lambda *rows: PAYMENTS.star(
        silver.to_cells(silver.clean_extract(make_raw_extract(spark, *rows)))
    )


class TestConcentration:
    @pytest.fixture
    def payers(self, star_of):
        def build_payer_view(*values):
            rows = [
                make_raw_row(pag_regiao=region, valor=value)
                for region, value in zip("ABCD", values, strict=False)
            ]
            return (
                concentration.view_rows(star_of(*rows))
                .where("papel = 'Pagador'")
                .orderBy("regiao")
            )

        return build_payer_view

    def test_ties_have_same_rank_but_different_cumulative_shares(self, payers):
        assert collect_rows(
            payers("50", "25", "25", None),
            "share_valor",
            "rank_valor",
            "cumulative_share_valor",
        ) == [
            (0.5, 1, 0.5),
            (0.25, 2, 0.75),
            (0.25, 2, 1.0),
            (None, 3, 1.0),
        ]

    def test_equal_shares_sum_to_exactly_one_and_minimize_concentration_index(
        self, payers
    ):
        view_df = payers("1", "1", "1")
        assert collect_rows(view_df, "cumulative_share_valor")[-1] == (1.0,)
        index_df = concentration.concentration_index(view_df)
        assert_rows_equal(
            index_df.select("value_index", "share_gap", "leading_region"),
            [(1 / 3, 0.0, "A")],
        )

    def test_zero_national_total_yields_zero_shares(self, payers):
        assert (
            collect_rows(
                payers("5", "-5", None), "share_valor", "cumulative_share_valor"
            )
            == [(0.0, 0.0)] * 3
        )


def test_minor_purposes_are_bucketed_without_losing_transactions(star_of):
    star = star_of(
        *[make_raw_row(finalidade=f"P{n}", quantidade=n) for n in range(1, 9)]
    )
    assert collect_rows(
        business.purpose_by_age(star, "202301", purposes=2),
        "purpose_group",
        "total_transactions",
    ) == [
        ("Other", 21),
        ("P8", 8),
        ("P7", 7),
    ]


def test_monthly_growth_is_null_after_missing_month(star_of):
    quantities = {202301: 10, 202302: 0, 202303: 30, 202312: 20, 202401: 15}
    growth_df = trends.monthly_growth(
        star_of(
            *[
                make_raw_row(anomes=month, quantidade=n)
                for month, n in quantities.items()
            ]
        )
    )
    assert_rows_equal(
        growth_df.drop("payer_region", "total_transactions"),
        [
            ("202301", None, None, 10, 10),
            ("202302", -1.0, None, 10, 10),
            ("202303", None, None, 40, 40),
            ("202312", None, None, 20, 60),
            ("202401", -0.25, 0.5, 35, 15),
        ],
    )


def test_spending_classes_are_configurable(star_of):
    star = star_of(make_raw_row(valor="30"), make_raw_row(finalidade="Saúde"))
    classes_df = segments.spending_classes(star, classes={"shopping": ["COMPRA"]})
    assert_rows_equal(
        classes_df.select("spending_class", "value_share"),
        [("shopping", 0.75), ("unclassified", 0.25)],
    )


def test_unknown_attribute_error_lists_valid_attributes(star_of):
    with pytest.raises(ValueError, match="'colour'.*payer_region"):
        business.totals_by(star_of(make_raw_row()), SCOPE, "colour")


def test_export_preserves_row_order_and_overwrites_previous_output(
    spark, odd_dir, tmp_path
):
    mart = read_mart(spark, odd_dir)
    empty_manifest_df = export.build_manifest(
        export.export_reports(mart, str(tmp_path), Scope.month("201001"), "201001")
    )
    assert collect_rows(empty_manifest_df.drop("report")) == [(0, None, None)] * 8

    manifest = export.build_manifest(
        export.export_reports(mart, str(tmp_path))
    ).collect()
    assert len(manifest) == 8
    for name, row_count, transactions, value in manifest:
        with connect_duckdb(odd_dir) as connection:
            expected = connection.sql(statement(name)).to_arrow_table().to_pylist()
        csv_records = [
            record
            for part_file in sorted((tmp_path / name).glob("*.csv"))
            for record in csv.DictReader(
                part_file.read_text(encoding="utf-8").splitlines()
            )
        ]
        parsed_rows = [
            [
                type(row[column])(text) if text else None
                for column, text in record.items()
            ]
            for record, row in zip(csv_records, expected, strict=True)
        ]
        assert_rows_equal(parsed_rows, [row.values() for row in expected], ordered=True)
        assert (row_count, transactions, value) == (
            len(expected),
            total(expected, "total_transactions"),
            total(expected, "total_value_brl"),
        )


def total(rows: list[dict], column: str) -> int | Decimal | None:
    values = [row[column] for row in rows if row.get(column) is not None]
    return sum(values) if values else None
