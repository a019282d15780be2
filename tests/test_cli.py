"""End-to-end CLI tests, from CSV files on disk to reports."""

import csv

import pyarrow.parquet as pq
import pytest

from paymart import cli
from paymart.model import FEED_TYPES, RAW_TYPES
from tests.samples import (
    HEADER,
    make_arrow_table,
    make_csv_line,
    make_revision_message,
    make_raw_row,
)


@pytest.fixture
def paymart(spark):
    return lambda *args: cli.main([str(arg) for arg in args])


def read_exported_csv(export_dir) -> list[list[str]]:
    records = [
        line
        for part in sorted(export_dir.glob("*.csv"))
        for line in part.read_text("utf-8").splitlines()[1:]
    ]
    return list(csv.reader(records))


def test_refresh_merge_revise_export_and_audit_end_to_end(paymart, tmp_path, caplog):
    landing = tmp_path / "landing"
    warehouse = tmp_path / "warehouse"
    landing.mkdir()
    unquoted_line = make_csv_line(pag_idade="mais de 60 anos").replace('"', "")
    records = [
        HEADER,
        unquoted_line,
        make_csv_line(anomes=202302, valor="n/d"),
        "cut short",
    ]
    for year in (2023, 2024):
        (landing / f"stats_{year}.csv").write_text("\n".join(records), encoding="utf-8")

    refresh_args = [
        "refresh",
        landing,
        warehouse,
        "--corrected-ages",
        "--own-years",
        "--mend-lines",
        "--run-id",
        "first",
    ]
    assert paymart(*refresh_args, "--stop-before", "publish") == 0
    assert paymart("totals", warehouse, "anomes") == paymart("audit", warehouse) == 1
    assert "there is no table gold.mart_fact" in caplog.text
    assert paymart(*refresh_args) == 0
    assert (
        "raw is already done" in caplog.text
        and "clean_null of valor: 1 failures" in caplog.text
    )
    assert read_exported_csv(warehouse / "reports" / "payer_age_totals") == [
        ["30–39", "1", ""],
        ["60+", "1", "10.00"],
    ]

    pq.write_table(
        make_arrow_table([make_raw_row(anomes=202302, quantidade=4)], RAW_TYPES),
        tmp_path / "late.parquet",
    )
    pq.write_table(
        make_arrow_table(
            [make_revision_message(1, "2023-05-01", anomes=202303)], FEED_TYPES
        ),
        tmp_path / "feed.parquet",
    )
    assert (
        paymart("merge", tmp_path / "late.parquet", warehouse, "--load-id", "late") == 0
    )
    assert paymart("revise", tmp_path / "feed.parquet", warehouse) == 0
    assert paymart("export", warehouse, tmp_path / "export") == 0
    assert read_exported_csv(tmp_path / "export" / "monthly_totals") == [
        ["202301", "1", "10.00"],
        ["202302", "5", "10.00"],
        ["202303", "1", "10.00"],
    ]
    assert paymart("audit", warehouse, "--output", tmp_path / "findings") == 0
    assert [
        (row["check_name"], row["subject"])
        for row in pq.read_table(tmp_path / "findings").to_pylist()
    ] == [
        ("cell_differs", "202302"),
        ("cell_extra", "202303"),
        ("clean_null", "valor"),
    ]


def test_loads_arbitrary_filename_and_queries_rebuilt_warehouse_by_name(
    paymart, tmp_path
):
    upload = tmp_path / "export [final]"
    warehouse = tmp_path / "warehouse"
    upload.write_text(f"{HEADER}\n{make_csv_line(quantidade=3)}", encoding="utf-8")
    assert (
        paymart("load", warehouse, upload, "--year", 2023)
        == paymart("rebuild", warehouse)
        == 0
    )
    statement = "SELECT sum(quantidade_transacoes_regiao) AS n FROM later_gold.regional_concentration"
    assert (
        paymart(
            "sql",
            warehouse,
            statement,
            "--name",
            "later",
            "--output",
            tmp_path / "answer",
        )
        == 0
    )
    assert pq.read_table(tmp_path / "answer").to_pylist() == [{"n": 6}]


@pytest.mark.parametrize("command", [["reload", "extract.parquet"], ["move"]])
def test_overwrite_commands_require_explicit_month_range(
    paymart, tmp_path, capsys, command
):
    with pytest.raises(SystemExit):
        paymart(*command, tmp_path)
    assert "required: --first, --last" in capsys.readouterr().err


def test_follow_appends_cleaned_rows(paymart, tmp_path):
    pq.write_table(
        make_arrow_table([make_raw_row()], RAW_TYPES), tmp_path / "raw.parquet"
    )
    assert (
        paymart(
            "follow", tmp_path / "raw.parquet", tmp_path / "warehouse", "--job", "clean"
        )
        == 0
    )
    appended = pq.read_table(tmp_path / "warehouse" / "silver" / "payments_appended")
    assert appended["finalidade"].to_pylist() == ["COMPRA"]


def test_run_writes_named_query_output(paymart, odd_dir, tmp_path):
    assert (
        paymart("run", "age_pair_flows", odd_dir, "--output", tmp_path / "pairs") == 0
    )
    assert len(pq.read_table(tmp_path / "pairs")) == 25


def test_lists_all_named_queries_with_descriptions(paymart, capsys):
    assert paymart("list") == 0
    entries = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in entries] == list(cli.named_queries())
    assert all(description.endswith(".") for _, description in entries)


def test_invalid_month_is_reported_without_traceback(paymart, tmp_path, caplog):
    assert (
        paymart("refresh", tmp_path, tmp_path / "warehouse", "--first", "202313") == 1
    )
    assert "'202313' is not a month" in caplog.text
