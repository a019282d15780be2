"""Tests for interrupting and resuming a refresh."""

from pathlib import Path
from urllib.parse import urlparse

import pytest

from paymart.plans import gold, refresh, silver
from paymart.quality.periods import OutOfScopeError
from paymart.sources import files
from paymart.sources.warehouse import TableMissing, Warehouse
from tests.comparing import assert_rows_equal, collect_rows
from tests.faults import Stopped, stopping_at
from tests.samples import make_raw_extract, to_money, make_raw_row


@pytest.fixture
def extracts(spark):
    return [
        make_raw_extract(spark, make_raw_row(), make_raw_row()),
        make_raw_extract(spark, make_raw_row(anomes=202401)),
    ]


def list_data_files(warehouse: Warehouse, layer: str) -> set[Path]:
    return set(Path(urlparse(warehouse.root).path, layer).rglob("*.parquet"))


def test_run_interrupted_during_fact_write_resumes_without_rebuilding_clean_table(
    spark, warehouse, extracts
):
    refresh.refresh_model(refresh.RefreshRun(warehouse, "yesterday"), extracts[:1])
    with stopping_at(
        Warehouse, "stage", after=True, only_with=gold.FACT
    ), pytest.raises(Stopped):
        refresh.refresh_model(refresh.RefreshRun(warehouse, "today"), extracts)

    previous_star = gold.read_star(warehouse)
    assert collect_rows(previous_star.totals("anomes")) == [("202301", 2, to_money(20))]
    assert collect_rows(previous_star.dimensions["mart_time"], "anomes") == [
        ("202301",)
    ]
    with pytest.raises(TableMissing, match="mart_fact"):
        gold.publish(
            warehouse, refresh.RefreshRun(warehouse, "today").finished["dimensions"]
        )

    clean_files = list_data_files(warehouse, "silver")
    reopened_warehouse = Warehouse(spark, warehouse.root, warehouse.name)
    refresh.refresh_model(refresh.RefreshRun(reopened_warehouse, "today"), extracts)
    assert list_data_files(warehouse, "silver") == clean_files
    assert_rows_equal(
        gold.read_star(reopened_warehouse).totals("anomes"),
        [("202301", 2, to_money(20)), ("202401", 1, to_money(10))],
    )

    star_files = list_data_files(warehouse, "gold")
    refresh.refresh_model(refresh.RefreshRun(reopened_warehouse, "today"), extracts)
    assert list_data_files(warehouse, "gold") == star_files


def test_refresh_without_in_scope_rows_preserves_clean_table(
    spark, warehouse, extracts
):
    silver.load_clean(warehouse, extracts)
    with pytest.raises(OutOfScopeError):
        refresh.refresh_model(
            refresh.RefreshRun(warehouse),
            [make_raw_extract(spark, make_raw_row(anomes=201901))],
        )
    assert warehouse.read(silver.CLEAN).count() == 3 and not list_data_files(
        warehouse, "gold"
    )


class TestJournal:
    def test_completed_step_returns_recorded_result(self, warehouse):
        refresh.RefreshRun(warehouse, "a").step("raw", lambda: [2023])
        assert refresh.RefreshRun(warehouse, "a").step("raw", lambda: [2024]) == [2023]

    def test_intervening_run_invalidates_completed_steps(self, warehouse):
        refresh.RefreshRun(warehouse, "a").step("raw", list)
        refresh.RefreshRun(warehouse, "b")
        assert not refresh.RefreshRun(warehouse, "a").finished

    def test_interrupted_journal_write_preserves_completed_steps(self, warehouse):
        run = refresh.RefreshRun(warehouse, "a")
        run.step("raw", list)
        with stopping_at(files, "_put_in_place"), pytest.raises(Stopped):
            run.step("clean", list)
        assert refresh.RefreshRun(warehouse, "a").finished == {"raw": []}
