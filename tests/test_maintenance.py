"""Tests for repairs and dimension upserts on a star schema populated by other loaders."""

import pytest
from pyspark.sql import functions as F

from paymart.crosscheck import statement
from paymart.model import CATEGORIES, NATURE, PAYMENTS
from paymart.plans import gold, maintenance, queries, silver
from paymart.quality.integrity import StarIntegrityError, validate_integrity
from paymart.sources.inputs import read_mart
from paymart.sources.warehouse import Warehouse
from tests.comparing import assert_rows_equal, connect_duckdb, collect_rows
from tests.samples import make_raw_extract, make_dataframe, make_raw_row


@pytest.fixture
def mart(spark, odd_dir):
    return read_mart(spark, odd_dir)


def test_repair_star_is_idempotent(spark, warehouse, mart):
    with pytest.raises(
        StarIntegrityError,
        match="orphaned ids and repeated dimension ids and repeated id combinations",
    ):
        validate_integrity(mart)
    repaired_once = maintenance.repair_star(mart, warehouse)
    repaired_twice = maintenance.repair_star(repaired_once, Warehouse.temporary(spark))
    for name, table_df in repaired_once.tables.items():
        assert_rows_equal(
            repaired_twice.tables[name].drop("source_rows"),
            table_df.drop("source_rows"),
        )
    assert (maintenance.UNKNOWN_ID, maintenance.UNKNOWN_LABEL) in collect_rows(
        repaired_once.dimensions[NATURE.table]
    )


def test_upsert_preserves_existing_rows_and_inserts_missing_labels_once(
    spark, odd_dir, mart
):
    members_df = queries.dimension_upsert(spark, odd_dir)
    for name in CATEGORIES:
        existing_rows = collect_rows(mart.members_of(PAYMENTS.link_of(name)))
        with connect_duckdb(odd_dir) as connection:
            labels = {
                label
                for (label,) in connection.sql(statement("star_cells"))
                .select(name)
                .fetchall()
            }
        rows = members_df.where(F.col("dimension") == name).collect()
        new_rows = [row for row in rows if row.is_new]

        assert_rows_equal(
            [(row.stored_id, row.label) for row in rows if not row.is_new],
            existing_rows,
        )
        assert all(
            row.stored_id == (None if row.is_new else row.member_id) for row in rows
        )
        assert sorted(row.label for row in new_rows) == sorted(
            labels - {label for _, label in existing_rows}
        )
        assert len(
            {row.member_id for row in new_rows if row.member_id >= 0}
            - {key for key, _ in existing_rows}
        ) == len(new_rows)


def test_upsert_avoids_id_collisions_and_is_idempotent(spark, warehouse, mart):
    clean_df = silver.clean_extract(
        make_raw_extract(spark, make_raw_row(natureza="New"))
    )
    [(default_id,)] = collect_rows(
        gold.extract_category_members(clean_df).where("label = 'NEW'"), "member_id"
    )
    colliding_df = make_dataframe(spark, [(default_id, "misspelt")], **NATURE.types)
    star = mart.with_dimensions({NATURE.table: colliding_df})

    inserted_df = maintenance.upsert_categories(star, clean_df, warehouse).where(
        "is_new"
    )
    [(label, new_id)] = collect_rows(inserted_df, "label", "member_id")
    assert label == "NEW" and 0 <= new_id != default_id

    updated_star = star.with_dimensions(
        {NATURE.table: warehouse.read(gold.TABLES[NATURE.table])}
    )
    assert (
        maintenance.upsert_categories(
            updated_star, clean_df, Warehouse.temporary(spark)
        )
        .where("is_new")
        .isEmpty()
    )
