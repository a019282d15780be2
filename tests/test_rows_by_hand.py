"""Tests for analytics and quality checks on small synthetic datasets with manually calculated expected values."""

import pytest

from paymart.analytics import dependence, growth, profiles, tickets, usage
from paymart.plans import silver
from paymart.quality import cleaning, overlap, periods
from tests.comparing import assert_rows_equal, collect_rows
from tests.samples import make_raw_extract, to_money, make_raw_row


@pytest.fixture
def cleaned(spark):
    return lambda *rows: silver.clean_extract(make_raw_extract(spark, *rows))


class TestAnalyses:
    def test_outliers_exclude_tickets_exactly_at_thresholds(self, cleaned):
        odd_sized_group = [
            *[("0,57", 1)] * 9,
            ("5,70", 1),
            ("5,71", 1),
            ("0,57", 10),
            ("0,57", 11),
        ]
        even_sized_group = [
            *[("1,00", 3)] * 3,
            *[("2,00", 3)] * 3,
            ("5,00", 1),
            ("5,01", 1),
            ("0,05", 1),
            ("0,04", 1),
        ]
        groups = {
            "Odd": odd_sized_group,
            "Even": even_sized_group,
            "Too few": [*[("1,00", 1)] * 8, ("99,00", 1), ("0,00", 1)],
        }
        rows = [
            make_raw_row(finalidade=purpose, valor=v, quantidade=n)
            for purpose, group in groups.items()
            for v, n in group
        ]
        assert_rows_equal(
            tickets.find_outliers(cleaned(*rows)).select(
                "purpose", "valor", "quantidade", "median_ticket"
            ),
            [
                ("ODD", to_money("5.71"), 1, 0.57),
                ("ODD", to_money("0.57"), 11, 0.57),
                ("EVEN", to_money("5.01"), 1, 0.5),
                ("EVEN", to_money("0.04"), 1, 0.5),
            ],
        )

    def test_profile_ranking_keeps_ties_and_excludes_zero_or_null_totals(self, cleaned):
        values = [
            ("B", "25"),
            ("A", "25"),
            ("C", "20"),
            ("C", "30"),
            ("D", "5"),
            ("D", "-5"),
            ("E", None),
        ]
        ranked_df = profiles.rank_profiles_by_value(
            cleaned(
                *[
                    make_raw_row(finalidade=purpose, valor=value)
                    for purpose, value in values
                ]
            )
        )
        assert_rows_equal(
            ranked_df.select(
                "purpose", "value_rank", "value_share", "cumulative_share"
            ),
            [("C", 1, 0.5, 0.5), ("A", 2, 0.25, 0.75), ("B", 2, 0.25, 1.0)],
        )

    def test_activity_gaps_span_year_boundary_and_ignore_invalid_months(self, cleaned):
        rows = [
            make_raw_row(anomes=period, valor=None)
            for period in (202310, 202311, 202311, 202313, 202402, 202404)
        ]
        gaps_df = profiles.find_activity_gaps(cleaned(*rows)).select(
            "gap_start", "gap_end", "missing_months"
        )
        assert_rows_equal(gaps_df, [("202312", "202401", 2), ("202403", "202403", 1)])

    def test_forecast_extrapolates_exponential_growth_and_requires_twelve_points(
        self, cleaned
    ):
        doubling_series = [
            make_raw_row(anomes=202400 + month, quantidade=2**month)
            for month in range(1, 13)
        ]
        short_series = [
            row | {"pag_regiao": "NORTE"}
            for row in (*doubling_series[1:], make_raw_row(quantidade=0))
        ]
        assert_rows_equal(
            usage.forecast(
                cleaned(*doubling_series, make_raw_row(quantidade=0), *short_series)
            ),
            [
                ("SUL", "30–39", f"20250{horizon}", 12, 2.0, 4096.0 * 2**horizon)
                for horizon in (1, 2, 3)
            ],
        )

    def test_cramers_v_is_symmetric_and_ranges_from_zero_to_one(self, cleaned):
        contingency_tables = {
            202301: [1, 2, 3, 6],
            202302: [3, 1, 1, 3],
            202303: [5, 0, None, 9],
            202304: [4, 6, 0, -1],
        }
        category_pairs = [
            (region, nature) for region in ("SUL", "NORTE") for nature in ("P2P", "P2B")
        ]
        rows = [
            make_raw_row(
                anomes=period, pag_regiao=region, natureza=nature, quantidade=count
            )
            for period, counts in contingency_tables.items()
            for (region, nature), count in zip(category_pairs, counts, strict=True)
        ]
        result_df = dependence.cramers_v(
            cleaned(*rows), [("pag_regiao", "natureza"), ("natureza", "pag_regiao")]
        )
        assert_rows_equal(
            result_df.select("anomes", "transactions", "cramers_v"),
            [
                ("202301", 12, 0.0),
                ("202302", 8, 0.5),
                ("202303", 14, 1.0),
                ("202304", 10, None),
            ]
            * 2,
        )

    def test_growth_decomposes_into_volume_mix_and_ticket_effects(self, cleaned):
        activity = [
            *[(202301, "Small", 10, "10"), (202401, "Small", 10, "20")],
            *[
                (202301, "Large", 10, "30"),
                (202401, "Large", 30, "90"),
                (202402, "Large", None, "999"),
            ],
            *[
                (202301, "Gone", 1, "7"),
                (202401, "Gone", 1, "0"),
                (202313, "New", 1, "1"),
                (202412, "New", 1, "9"),
            ],
        ]
        rows = [
            make_raw_row(anomes=period, finalidade=purpose, quantidade=n, valor=value)
            for period, purpose, n, value in activity
        ]
        assert_rows_equal(
            growth.decompose_value_growth(
                cleaned(*rows, make_raw_row(pag_regiao="NORTE")), 2023, 2024
            ),
            [
                (
                    "SUL",
                    "30–39",
                    to_money(47),
                    to_money(119),
                    to_money(7),
                    to_money(9),
                    2.0,
                    1.25,
                    1.1,
                ),
                (
                    "NORTE",
                    "30–39",
                    to_money(10),
                    to_money(0),
                    to_money(10),
                    to_money(0),
                    None,
                    None,
                    None,
                ),
            ],
        )


class TestExtracts:
    def test_cell_differences_only_cover_overlapping_periods(self, spark):
        unchanged_row = make_raw_row(finalidade="Same", valor=None)
        old_df = make_raw_extract(
            spark,
            unchanged_row,
            make_raw_row(),
            make_raw_row(),
            make_raw_row(finalidade="Old"),
            make_raw_row(anomes=202302),
        )
        new_df = make_raw_extract(
            spark,
            unchanged_row,
            make_raw_row(quantidade=2, valor=None),
            make_raw_row(finalidade="New"),
        )
        assert_rows_equal(
            overlap.find_cell_differences({"a": old_df, "b": new_df})[
                "purpose", "difference", "value_a", "transactions_b"
            ],
            [
                ("COMPRA", "changed", to_money(20), 2),
                ("OLD", "only_a", to_money(10), None),
                ("NEW", "only_b", None, 1),
            ],
        )

    def test_money_audit_counts_missing_unparseable_and_ambiguous_values(self, spark):
        rows = [
            make_raw_row(valor=raw_value)
            for raw_value in (None, "", "n/d", "x.5", "12.5 ", "1.234", "-1,005")
        ]
        audit_df = cleaning.audit_money_conversion(
            {
                "extract": make_raw_extract(
                    spark, *rows, make_raw_row(anomes=202501, valor="9.999,0")
                )
            }
        )
        assert collect_rows(audit_df) == [
            (7, 4, 1, 3, 1, to_money("-1.01"), to_money(1234))
        ]

    def test_sixty_plus_age_rule_requires_exact_match(self, cleaned):
        ages = [
            "mais de 60 anos",
            "mais de 60 anos",
            "Mais de 60 anos",
            "60 anos ou mais",
        ]
        assert_rows_equal(
            cleaning.compute_age_rule_impact(
                cleaned(*[make_raw_row(pag_idade=age) for age in ages])
            ),
            [
                ("Payer", "Not informed", "60+", 2, 2, to_money(20)),
                ("Payer", "Not informed", "Not informed", 1, 1, to_money(10)),
                ("Payer", "60+", "60+", 1, 1, to_money(10)),
                ("Receiver", "Not informed", "Not informed", 4, 4, to_money(40)),
            ],
        )

    def test_period_can_fail_multiple_validity_checks(self, spark):
        raw_df = make_raw_extract(
            spark,
            *[
                make_raw_row(anomes=p)
                for p in (202301, 202412, None, 20237, 0, 202313, 202313, 202413)
            ],
        )
        assert collect_rows(periods.check_period_validity({"raw": raw_df})) == [
            ("raw", 8, 1, 2, 2, 3)
        ]
