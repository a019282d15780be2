"""Tests for loading the raw, clean (silver) and star schema (gold) layers."""

import logging
import math

import pytest
import xxhash
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from paymart.crosscheck import statement
from paymart.functions.periods import Scope
from paymart.model import CORRECTED_AGE_RULES
from paymart.plans import gold, queries, silver
from paymart.quality.integrity import validate_integrity
from paymart.quality.periods import OutOfScopeError
from paymart.sources import files
from tests.comparing import assert_rows_equal, connect_duckdb, collect_rows
from tests.memory import writer_memory
from tests.samples import make_raw_extract, to_money, make_raw_row, make_year_extract


class TestSilver:
    def test_normalizes_category_labels(self, spark):
        expected = dict.fromkeys(
            [None, "", "   ", "Nao informado", " não informado"], "NOT INFORMED"
        ) | {
            "não disponível": "NOT AVAILABLE",
            "nao se aplica": "NOT APPLICABLE",
            "Não disponivel": "NÃO DISPONIVEL",
            "  sul ": "SUL",
            "sul\t": "SUL\t",
        }
        raw_df = make_raw_extract(
            spark, *[make_raw_row(pag_regiao=text) for text in expected]
        ).withColumn("raw", F.col("pag_regiao"))
        assert (
            dict(
                collect_rows(
                    silver.clean_extract(raw_df, keep=["raw"]), "raw", "pag_regiao"
                )
            )
            == expected
        )

    def test_extracts_may_differ_in_column_case_order_and_amount_dtype(self, spark):
        string_df = make_raw_extract(spark, make_raw_row(valor="1.234,5"))
        reordered_columns = [name.upper() for name in reversed(string_df.columns)]
        inferred_df = string_df.withColumn("valor", F.lit(1234.5)).select(
            reordered_columns
        )
        first, second = silver.clean_extracts([string_df, inferred_df]).collect()
        assert first == second and first.valor == to_money("1234.50")

    def test_missing_column_raises(self, spark):
        with pytest.raises(AnalysisException, match="finalidade"):
            silver.clean_extract(
                make_raw_extract(spark, make_raw_row()).drop("finalidade")
            )

    def test_scope_and_age_rules_are_configurable(self, spark):
        raw_df = make_raw_extract(
            spark,
            make_raw_row(),
            make_raw_row(anomes=202507, pag_idade="mais de 60 anos"),
        )
        clean_df = silver.clean_extract(
            raw_df, Scope.month("202507"), CORRECTED_AGE_RULES
        )
        assert collect_rows(clean_df, "anomes", "pag_age_group") == [("202507", "60+")]

    def test_load_logs_row_count_and_value_ranges(self, spark, warehouse, caplog):
        raw_df = make_raw_extract(
            spark,
            make_raw_row(valor="-1,5"),
            make_raw_row(anomes=202402),
            make_raw_row(valor="?"),
            make_raw_row(anomes=None),
        )
        with caplog.at_level(logging.INFO, "paymart"):
            assert silver.load_clean(warehouse, [raw_df]).count() == 3
        assert "rows 3, min_anomes 202301, max_anomes 202402" in caplog.text
        assert "null_valor 1, min_valor -1.50, max_valor 10.00" in caplog.text

    def test_drops_only_exact_duplicates(self, spark, warehouse, caplog):
        raw_df = make_raw_extract(
            spark, make_raw_row(), make_raw_row(), make_raw_row(pag_regiao="sul")
        )
        with caplog.at_level(logging.INFO, "paymart"):
            deduplicated_df = silver.load_deduplicated(warehouse, [raw_df, raw_df])
        assert_rows_equal(
            deduplicated_df.select("pag_regiao", "copies"), [("SUL", 4), ("SUL", 2)]
        )
        assert "dropped 4 copies" in caplog.text

    def test_every_row_is_either_accepted_or_quarantined(self, spark, warehouse):
        valid_rows = make_raw_row(valor="0", quantidade=0), make_raw_row(
            valor="1.000,5"
        )
        invalid_rows = make_raw_row(
            anomes=202313, rec_pfpj=None, valor="-1", quantidade=None
        ), make_raw_row(anomes=202501)
        quarantined_df = silver.load_with_quarantine(
            warehouse, {"extract": make_raw_extract(spark, *valid_rows, *invalid_rows)}
        )
        assert_rows_equal(
            warehouse.read(silver.ACCEPTED),
            silver.clean_extract(make_raw_extract(spark, *valid_rows)),
        )
        assert_rows_equal(
            quarantined_df.select("reasons"),
            [
                ("bad_period,missing_person_type,negative_value,missing_quantity",),
                ("out_of_scope",),
            ],
        )

    def test_peak_memory_does_not_grow_with_accepted_row_count(
        self, spark, warehouse, tmp_path
    ):
        def measure_peak_memory(rows_per_month):
            extracts = {
                "sound": make_year_extract(spark, 2023, rows_per_month),
                "early": make_year_extract(spark, 2022, 1),
            }
            with writer_memory(spark, tmp_path) as peaks:
                quarantined_df = silver.load_with_quarantine(warehouse, extracts)
            assert (
                collect_rows(quarantined_df, "source_table", "reasons")
                == [("early", "out_of_scope")] * 12
            )
            assert warehouse.read(silver.ACCEPTED).count() == 12 * rows_per_month
            return peaks[12 * rows_per_month]

        assert measure_peak_memory(10_000) <= measure_peak_memory(10)


def hash_labels(*labels: str) -> int:
    seed = 42
    for label in labels:
        seed = xxhash.xxh64_intdigest(label.encode(), seed)
    return min(seed, 2**64 - seed)


@pytest.fixture(scope="module")
def cells(odd_dir):
    with connect_duckdb(odd_dir) as connection:
        return connection.sql(statement("star_cells")).to_arrow_table().to_pylist()


class TestGold:
    def test_time_dimension(self, spark, odd_dir, cells):
        months = {
            cell["anomes"]: int(cell["anomes"][4:6]) if cell["anomes"][4:] else None
            for cell in cells
        }
        expected = [
            (hash_labels(p), p, int(p[:4]), month, month and math.ceil(month / 3))
            for p, month in months.items()
        ]
        assert_rows_equal(queries.dim_period(spark, odd_dir), expected)

    def test_user_dimension_combines_payers_and_receivers(self, spark, odd_dir, cells):
        users = {
            (c[f"{role}_person_type"], c[f"{role}_age_group"])
            for c in cells
            for role in ("payer", "receiver")
        }
        assert_rows_equal(
            queries.dim_user(spark, odd_dir),
            [(hash_labels(*user), *user) for user in users],
        )

    def test_region_dimension_has_separate_rows_per_role(self, spark, odd_dir, cells):
        regions = {("Pagador", c["payer_region"]) for c in cells} | {
            ("Recebedor", c["receiver_region"]) for c in cells
        }
        assert_rows_equal(
            queries.dim_region(spark, odd_dir),
            [(hash_labels(*region), *region) for region in regions],
        )

    def test_category_dimensions(self, spark, odd_dir, cells):
        members = {
            (name, hash_labels(c[name]), c[name])
            for c in cells
            for name in ("nature", "purpose", "channel")
        }
        assert_rows_equal(queries.dim_categories(spark, odd_dir), members)

    def test_aggregates_to_fact_grain_with_deterministic_ids(self, spark, warehouse):
        rows = [
            make_raw_row(
                pag_pfpj=None, pag_idade="Não informado", quantidade=2_000_000_000
            ),
            make_raw_row(
                pag_pfpj="NOT INFORMED",
                pag_idade="Não se aplica",
                quantidade=2_000_000_000,
                valor=None,
            ),
        ]
        first_build_rows = collect_rows(
            gold.build_star(
                warehouse, silver.clean_extract(make_raw_extract(spark, *rows))
            ).fact
        )
        star = gold.build_star(
            warehouse, silver.clean_extract(make_raw_extract(spark, *reversed(rows)))
        )
        validate_integrity(star)
        assert collect_rows(star.fact) == first_build_rows
        assert [row[-2:] for row in first_build_rows] == [(4_000_000_000, to_money(10))]

    @pytest.mark.parametrize(
        ("period", "complaint"),
        [(202212, "periods 202212 to 202212"), (None, "no periods")],
    )
    def test_nothing_is_written_for_empty_or_out_of_scope_input(
        self, spark, warehouse, period, complaint
    ):
        clean_df = silver.clean_extract(
            make_raw_extract(spark, make_raw_row(anomes=period)),
            Scope("202201", "202412"),
        )
        with pytest.raises(OutOfScopeError, match=complaint):
            gold.build_star(warehouse, clean_df)
        assert not files.exists(spark, warehouse.root)
