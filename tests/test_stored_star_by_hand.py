"""Tests for reports and key integrity checks on a star schema, with manually calculated expected values.

The seven synthetic fact rows cover a tie, null measures, a null label, a duplicate dimension ID, orphan keys
and a region role mismatch.
"""

import pytest
from pyspark.sql import Observation

from paymart.functions.periods import Scope
from paymart.model import PAYMENTS
from paymart.operators.star import Star
from paymart.plans import maintenance, silver
from paymart.quality import audit, integrity, periods
from paymart.reports import business, concentration, segments, trends
from tests.comparing import assert_rows_equal, collect_rows
from tests.samples import make_raw_extract, make_dataframe, to_money, make_raw_row

DECEMBER, NOVEMBER, NEXT_YEAR = 1, 2, 3
THIRTIES, COMPANY, MISSPELT = 1, 2, 3
SUL_PAYS = 1
SUL_RECEIVES = 2
NORTE_PAYS = 3
NORTE_NO_ROLE = 4
SUL_MISSPELT_ROLE = 5
P2P, P2B, TWICE_STORED = 1, 2, 3
RENT, NO_LABEL, ORPHAN = 1, 2, 99
KEY, CODE = 1, 2

DIMENSION_ROWS = {
    "mart_time": [
        (DECEMBER, "202412", 2024, 12, 4),
        (NOVEMBER, "202411", 2024, 11, 4),
        (NEXT_YEAR, "202501", 2025, 1, 1),
    ],
    "mart_user": [
        (THIRTIES, "PF", "30–39"),
        (COMPANY, "PJ", "Not informed"),
        (MISSPELT, "PF", "20-29"),
        (4, "PF", None),
    ],
    "mart_region": [
        (SUL_PAYS, "Pagador", "SUL"),
        (SUL_RECEIVES, "Recebedor", "SUL"),
        (NORTE_PAYS, "Pagador", "NORTE"),
        (NORTE_NO_ROLE, None, "NORTE"),
        (SUL_MISSPELT_ROLE, "pagador", "SUL"),
    ],
    "mart_nature": [
        (P2P, "P2P"),
        (P2B, "P2B"),
        (TWICE_STORED, "B2G"),
        (TWICE_STORED, "B2B"),
    ],
    "mart_purpose": [(RENT, "RENT"), (NO_LABEL, None)],
    "mart_channel": [(KEY, "KEY"), (CODE, "CODE"), (None, "LOST"), (None, "LOST")],
}
FACT_ROWS = [
    (
        DECEMBER,
        THIRTIES,
        COMPANY,
        SUL_PAYS,
        SUL_RECEIVES,
        P2P,
        RENT,
        KEY,
        2,
        to_money(10),
    ),
    (
        DECEMBER,
        THIRTIES,
        COMPANY,
        SUL_PAYS,
        SUL_RECEIVES,
        P2P,
        RENT,
        KEY,
        2,
        to_money(10),
    ),
    (
        DECEMBER,
        THIRTIES,
        THIRTIES,
        SUL_PAYS,
        NORTE_PAYS,
        P2B,
        NO_LABEL,
        CODE,
        4,
        to_money(20),
    ),
    (
        DECEMBER,
        COMPANY,
        MISSPELT,
        SUL_MISSPELT_ROLE,
        NORTE_NO_ROLE,
        TWICE_STORED,
        RENT,
        KEY,
        8,
        to_money(10),
    ),
    (DECEMBER, COMPANY, THIRTIES, NORTE_PAYS, None, P2P, ORPHAN, KEY, None, None),
    (
        NOVEMBER,
        THIRTIES,
        COMPANY,
        NORTE_PAYS,
        SUL_RECEIVES,
        P2B,
        RENT,
        CODE,
        0,
        to_money(5),
    ),
    (
        NEXT_YEAR,
        THIRTIES,
        COMPANY,
        SUL_PAYS,
        SUL_RECEIVES,
        P2P,
        ORPHAN,
        KEY,
        100,
        to_money(1000),
    ),
]


@pytest.fixture(scope="module")
def star(spark):
    dimensions = {
        dim.table: make_dataframe(spark, DIMENSION_ROWS[dim.table], **dim.types)
        for dim in PAYMENTS.dimensions
    }
    return Star(
        PAYMENTS, make_dataframe(spark, FACT_ROWS, **PAYMENTS.fact_types), dimensions
    )


class TestReports:
    def test_top_nature_keeps_ties_and_ranks_null_values(self, star):
        top_natures_df = business.top_nature_by_region(star, ranks=1)
        assert collect_rows(top_natures_df) == [
            ("NORTE", "P2P", None),
            ("SUL", "P2B", to_money(20)),
            ("SUL", "P2P", to_money(20)),
        ]

    def test_top_labels_include_null_purpose_and_exclude_orphans(self, star):
        top_labels_df = business.top_labels_by_region(star, "purpose")
        assert_rows_equal(
            top_labels_df,
            [("SUL", "RENT", 12, to_money(30), 1), ("SUL", None, 4, to_money(20), 2)],
        )

    def test_usage_patterns_break_ties_by_label_and_fan_out_on_duplicate_id(self, star):
        assert collect_rows(business.usage_patterns(star, limit=3)) == [
            ("Not informed", "B2B", "RENT", 8, to_money(10)),
            ("Not informed", "B2G", "RENT", 8, to_money(10)),
            ("30–39", "P2B", None, 4, to_money(20)),
        ]

    def test_role_comparison_uses_role_specific_age_and_region(self, star):
        assert collect_rows(business.role_comparison(star)) == [
            ("NORTE", "Receiver", 4),
            ("SUL", "Payer", 8),
        ]

    def test_average_ticket_is_null_for_zero_transactions(self, star):
        assert_rows_equal(
            business.average_ticket(star).drop("total_value_brl"),
            [
                ("P2P", "PF", "PJ", 4, 5.0),
                ("P2B", "PF", "PF", 4, 5.0),
                ("P2B", "PF", "PJ", 0, None),
                ("B2B", "PJ", "PF", 8, 1.25),
                ("B2G", "PJ", "PF", 8, 1.25),
            ],
        )

    def test_net_flows_treat_missing_inflow_or_outflow_as_zero(self, star):
        assert_rows_equal(
            segments.net_flows(star),
            [
                ("SUL", "30–39", 8, 0, to_money(40), to_money(0), to_money(-40)),
                ("SUL", "Not informed", 8, 4, to_money(10), to_money(25), to_money(15)),
                ("NORTE", "30–39", 0, 4, to_money(5), to_money(20), to_money(15)),
                ("NORTE", "20-29", 0, 8, to_money(0), to_money(10), to_money(10)),
                ("NORTE", "Not informed", 0, 0, to_money(0), to_money(0), to_money(0)),
            ],
        )

    def test_age_flow_matrix_maps_invalid_receiver_age_to_other(self, star):
        assert_rows_equal(
            segments.age_flow_matrix(star),
            [
                ("202412", "30–39", 0, 0, 4, 0, 0, 0, 4, 0),
                ("202412", "Not informed", 0, 0, 0, 0, 0, 0, 0, 8),
                ("202411", "30–39", 0, 0, 0, 0, 0, 0, 0, 0),
            ],
        )

    def test_income_lookup_uses_as_of_join_on_year(self, spark, star):
        income_rows = [
            ("SUL", "30–39", year, population, to_money(year))
            for year, population in ((2021, 1), (2023, 16), (2025, 2))
        ]
        income_rows += [
            ("NORTE", "30–39", 2024, 0, None),
            ("NORTE", "30–39", 2023, 5, to_money(5)),
        ]
        column_types = {
            "regiao": "string",
            "faixa_etaria": "string",
            "ano": "int",
            "populacao": "bigint",
        }
        assert_rows_equal(
            segments.payer_segments_with_income(
                star,
                make_dataframe(
                    spark, income_rows, **column_types, renda_media="decimal(18,2)"
                ),
            ),
            [
                (2024, "SUL", "30–39", 8, 1, 2023, 16, to_money(2023), 0.5),
                (2024, "SUL", "Not informed", 8, 1, None, None, None, None),
                (2024, "NORTE", "30–39", 0, 2, 2024, 0, None, None),
                (2024, "NORTE", "Not informed", None, 3, None, None, None, None),
            ],
        )

    def test_tied_age_groups_share_monthly_rank(self, star):
        assert_rows_equal(
            trends.payer_age_by_month(star),
            [
                ("202412", "30–39", 8, to_money(40), 1),
                ("202412", "Not informed", 8, to_money(10), 1),
                ("202411", "30–39", 0, to_money(5), 1),
            ],
        )

    def test_period_rollup_totals_reconcile_across_levels(self, star):
        rollup_df = trends.period_rollup(star)
        assert_rows_equal(
            rollup_df.where("all_natures").drop("all_natures", "nature"),
            [
                ("month", 2024, 4, "202412", 24, to_money(60)),
                ("month", 2024, 4, "202411", 0, to_money(5)),
                ("quarter", 2024, 4, None, 24, to_money(65)),
                ("year", 2024, None, None, 24, to_money(65)),
                ("all", None, None, None, 24, to_money(65)),
            ],
        )
        totals_by_nature = collect_rows(
            rollup_df.where("time_level = 'all' AND NOT all_natures"),
            "nature",
            "total_value_brl",
        )
        assert dict(totals_by_nature) == {"P2P": 20, "P2B": 25, "B2B": 10, "B2G": 10}

    def test_channel_shares_are_zero_for_month_without_transactions(self, star):
        assert_rows_equal(
            trends.channel_adoption(star),
            [
                ("202412", "30–39", "KEY", 4, 0.5, 0.75),
                ("202412", "30–39", "CODE", 4, 0.5, 0.25),
                ("202412", "Not informed", "KEY", 8, 1.0, 0.75),
                ("202411", "30–39", "CODE", 0, 0.0, 0.0),
            ],
        )

    def test_purpose_concentration(self, star):
        report_df = concentration.concentration_by(
            star, "purpose", Scope.month("202412")
        )
        assert_rows_equal(
            report_df.select(
                "purpose",
                "value_share",
                "value_rank",
                "cumulative_value_share",
                "transaction_share",
            ),
            [("RENT", 0.6, 1, 0.6, 0.75), (None, 0.4, 2, 1.0, 0.25)],
        )

    def test_flatten_preserves_row_count_and_uses_min_label_for_duplicate_id(
        self, star, warehouse
    ):
        assert_rows_equal(
            maintenance.flatten(star, warehouse).select(
                "anomes", "receiver_region", "nature", "purpose"
            ),
            [
                *[("202412", "SUL", "P2P", "RENT")] * 2,
                ("202412", "NORTE", "P2B", None),
                ("202412", "NORTE", "B2B", "RENT"),
                ("202412", None, "P2P", None),
                ("202411", "SUL", "P2B", "RENT"),
                ("202501", "SUL", "P2P", None),
            ],
        )


class TestChecks:
    def test_null_and_unknown_ids_are_orphans(self, star):
        assert_rows_equal(
            integrity.orphan_ids(star),
            [
                ("id_regiao_recebedor", "mart_region", None, 1, None, None),
                ("id_finalidade", "mart_purpose", ORPHAN, 2, 100, to_money(1000)),
            ],
        )

    def test_role_mismatches_only_include_regions_with_opposite_role(self, star):
        assert collect_rows(integrity.find_role_mismatches(star)) == [
            ("id_regiao_recebedor", NORTE_PAYS, 1, 4, to_money(20))
        ]

    def test_duplicate_id_impact_counts_variants_and_fact_references(self, star):
        assert_rows_equal(
            integrity.compute_duplicate_id_impact(star),
            [("mart_nature", TWICE_STORED, 2, 2, 1), ("mart_channel", None, 2, 1, 0)],
        )

    def test_age_groups_are_validated_against_allowed_values(self, star):
        assert_rows_equal(
            integrity.summarize_age_group_usage(star),
            [
                ("30–39", 1, True, 5, 2),
                ("Not informed", 1, True, 2, 4),
                ("20-29", 1, False, 0, 1),
                (None, 1, None, 0, 0),
            ],
        )

    def test_duplicate_rows_violate_fact_grain(self, star):
        assert collect_rows(integrity.find_grain_violations(star)) == [
            (*FACT_ROWS[0][:8], 2, 1)
        ]
        observation = Observation()
        assert len(
            integrity.observe_key_violations(
                star.fact, PAYMENTS.keys, observation
            ).collect()
        ) == len(FACT_ROWS)
        assert {metric for metric, count in observation.get.items() if count == 1} == {
            "repeated_combinations",
            "null_id_regiao_recebedor",
        }

    def test_fact_audit_counts_rows_nulls_and_orphans(self, star):
        assert_rows_equal(
            audit.fact_figures(star).where("failures > 0"),
            [
                ("row_count", "mart_fact", 7),
                *[
                    ("fact_null", column, 1)
                    for column in ("id_regiao_recebedor", *PAYMENTS.measure_types)
                ],
                *[
                    ("orphan", column, 1)
                    for column in ("id_regiao_recebedor", "id_finalidade")
                ],
            ],
        )

    def test_period_coverage(self, spark, star):
        clean_df = silver.clean_extract(
            make_raw_extract(
                spark, make_raw_row(), make_raw_row(), make_raw_row(anomes=202412)
            )
        )
        coverage_df = periods.check_period_coverage(
            star.dimensions["mart_time"], clean_df
        )
        assert collect_rows(coverage_df) == [("202411", "202501", 3, 1, 22, 1)]
