"""Tests that streaming jobs produce the same output regardless of input order, batch boundaries and restarts."""

import os
import random
import time
from datetime import date
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from paymart.crosscheck import statement
from paymart.model import EXTRACT_TYPES, FEED_TYPES, RAW_TYPES
from paymart.sources.inputs import read_mart
from paymart.sources.warehouse import Warehouse
from paymart.streaming import feed, ledger, loads
from paymart.streaming.runtime import read_parquet_stream
from tests.comparing import assert_matches_sql, assert_rows_equal, collect_rows
from tests.faults import list_data_files, stopping_at, unreadable
from tests.samples import (
    HEADER,
    make_arrow_table,
    make_csv_line,
    make_revision_message,
    to_money,
    make_raw_row,
)


class ShuffledFileSource:
    """Test source that shuffles a table's rows and writes them to a directory in two batches."""

    def __init__(self, source: Path, folder: Path) -> None:
        self.table = pq.read_table(source)
        self.folder = folder
        shuffled_indices = random.Random(5).sample(
            range(len(self.table)), len(self.table)
        )
        self.parts = [shuffled_indices[::2], shuffled_indices[1::2]]
        folder.mkdir()

    def deliver(self) -> None:
        pq.write_table(
            self.table.take(self.parts.pop()),
            self.folder / f"{len(self.parts)}.parquet",
        )


@pytest.fixture
def run_with_a_stop(spark, warehouse):
    """Process one batch, inject a failure in the second just after `table` is written, then restart the query."""

    def run(start_query, deliver_batch, table, write_method="replace_partitions"):
        def reopen_warehouse():
            return Warehouse(spark, warehouse.root, warehouse.name)

        deliver_batch()
        start_query(reopen_warehouse()).awaitTermination()
        deliver_batch()
        with stopping_at(Warehouse, write_method, after=True, only_with=table):
            with pytest.raises(StreamingQueryException, match="Stopped"):
                start_query(reopen_warehouse()).awaitTermination()
        start_query(reopen_warehouse()).awaitTermination()

    return run


@pytest.fixture
def follow_feed(spark, odd_dir, tmp_path, run_with_a_stop):
    source = ShuffledFileSource(
        Path(odd_dir, "revision_feed.parquet"), tmp_path / "feed"
    )

    def run(start_query, table, write_method):
        stream = read_parquet_stream(spark, str(source.folder), FEED_TYPES)
        run_with_a_stop(
            lambda warehouse: start_query(warehouse, stream),
            source.deliver,
            table,
            write_method,
        )

    return run


def test_latest_cells(warehouse, odd_dir, follow_feed):
    follow_feed(feed.start_latest_cells, feed.CELL_CHANGES, "append")
    assert_matches_sql(
        warehouse.read_view(feed.LATEST_CELLS), odd_dir, statement("latest_cells")
    )


def test_only_newer_revision_restores_deleted_cell(spark, warehouse, tmp_path):
    steps = [
        (make_revision_message(1, "2023-02-01"), [(1,)]),
        (make_revision_message(3, "2023-04-01", "D"), []),
        (make_revision_message(2, "2023-03-01"), []),
        (make_revision_message(4, "2023-04-01"), [(4,)]),
    ]
    query = feed.start_latest_cells(
        warehouse,
        read_parquet_stream(spark, str(tmp_path), FEED_TYPES),
        every="0 seconds",
    )
    try:
        for index, (message, expected) in enumerate(steps):
            pq.write_table(
                make_arrow_table([message], FEED_TYPES), tmp_path / "_incoming"
            )
            (tmp_path / "_incoming").rename(tmp_path / f"{index}.parquet")
            query.processAllAvailable()
            assert (
                collect_rows(warehouse.read_view(feed.LATEST_CELLS), "revision_id")
                == expected
            )
    finally:
        query.stop()
    assert (
        warehouse.read(feed.CELL_CHANGES).count() == 2
    ), "the first three changes were compacted to one"


class TestCostOfABatch:
    """Processing one message after a long history must not read or rewrite files for unrelated days or cells."""

    HISTORY = [
        make_revision_message(
            day, f"2023-01-{day:02}", quantidade=day, finalidade=f"New {day}"
        )
        for day in range(1, 25)
    ]
    LATEST = make_revision_message(
        99, "2023-01-05 12:00:00", quantidade=1000, valor=None, finalidade="New 5"
    )

    @pytest.fixture
    def deliver(self, spark, warehouse, tmp_path):
        def process_batch(start_query, messages):
            pq.write_table(
                make_arrow_table(messages, FEED_TYPES),
                tmp_path / f"{len(messages)}.parquet",
            )
            start_query(
                warehouse, read_parquet_stream(spark, str(tmp_path), FEED_TYPES)
            ).awaitTermination()

        return process_batch

    def other_days(self, warehouse, table):
        other_day_files = {
            path
            for path in list_data_files(warehouse, ledger.message_log_table(table))
            if "2023-01-05" not in str(path)
        }
        assert len(other_day_files) == 23
        return other_day_files

    def test_daily_quality(self, warehouse, deliver):
        deliver(feed.start_daily_quality, self.HISTORY)
        with unreadable(self.other_days(warehouse, feed.DAILY_QUALITY)):
            deliver(feed.start_daily_quality, [self.LATEST, self.HISTORY[4]])
        updated_df = warehouse.read(feed.DAILY_QUALITY).where("deliveries > 1")
        assert collect_rows(updated_df) == [(date(2023, 1, 5), 3, 2, 0, 0, 0, 1)]

    def test_unknown_labels(self, spark, warehouse, odd_dir, deliver):
        start_query = partial(feed.start_unknown_labels, star=read_mart(spark, odd_dir))
        deliver(start_query, self.HISTORY)
        with unreadable(self.other_days(warehouse, feed.UNKNOWN_LABELS)):
            deliver(start_query, [self.LATEST])
        updated_df = warehouse.read(feed.UNKNOWN_LABELS).where("revisions > 1")
        assert collect_rows(updated_df, "label", "revisions") == [("NEW 5", 2)]

    def test_month_close(self, warehouse, deliver):
        deliver(feed.start_month_close, self.HISTORY)
        [(bucket,)] = collect_rows(
            warehouse.read(feed.CLOSING_CELLS).where("revision_id = 5"), "cell_bucket"
        )
        other_bucket_files = {
            path
            for path in list_data_files(warehouse, feed.CLOSING_CELLS)
            if f"={bucket}/" not in str(path)
        }
        with unreadable(
            self.other_days(warehouse, feed.CLOSING_FIGURES) | other_bucket_files
        ):
            deliver(feed.start_month_close, [self.LATEST])
        assert len(other_bucket_files) > 4
        closing_figures_df = warehouse.read(feed.CLOSING_FIGURES)
        assert collect_rows(closing_figures_df) == [
            ("202301", date(2023, 4, 1), 25, 0, 24, 1295, to_money(230))
        ]

    def test_latest_cells(self, warehouse, deliver):
        deliver(feed.start_latest_cells, self.HISTORY)
        with unreadable(list_data_files(warehouse, feed.CELL_CHANGES)):
            deliver(feed.start_latest_cells, [self.LATEST])
        assert collect_rows(
            warehouse.read_view(feed.LATEST_CELLS).where("purpose = 'NEW 5'"),
            "revision_id",
        ) == [(99,)]


class TestLateFiles:
    def backdate(self, path):
        os.utime(path, (time.time() - 30 * 24 * 3600,) * 2)

    def test_loads_backdated_csv_once_and_rejects_filename_without_year(
        self, warehouse, tmp_path
    ):
        content = f"{HEADER}\n{make_csv_line()}\n"
        (tmp_path / "new_2023.csv").write_text(content, encoding="utf-8")
        loads.start_file_ingest(warehouse, str(tmp_path)).awaitTermination()
        for file_name in ("old_2023.csv", "stats_202401.csv"):
            (tmp_path / file_name).write_text(content, encoding="utf-8")
            self.backdate(tmp_path / file_name)
        for _ in range(2):
            loads.start_file_ingest(warehouse, str(tmp_path)).awaitTermination()
        assert_rows_equal(
            warehouse.read(loads.LEDGER).select(
                "file_name", "loaded_rows", "rejected_lines"
            ),
            [
                ("new_2023.csv", 1, 0),
                ("old_2023.csv", 1, 0),
                ("stats_202401.csv", 0, 2),
            ],
        )

    def test_loads_backdated_parquet_once(self, spark, warehouse, tmp_path):
        stream = read_parquet_stream(spark, str(tmp_path), RAW_TYPES)
        pq.write_table(
            make_arrow_table([make_raw_row()], RAW_TYPES), tmp_path / "new.parquet"
        )
        loads.start_clean_append(warehouse, stream).awaitTermination()
        pq.write_table(
            make_arrow_table([make_raw_row(quantidade=2)], RAW_TYPES),
            tmp_path / "old.parquet",
        )
        self.backdate(tmp_path / "old.parquet")
        for _ in range(2):
            loads.start_clean_append(warehouse, stream).awaitTermination()
        assert_rows_equal(
            warehouse.read(loads.APPENDED_CLEAN).select("quantidade"), [(1,), (2,)]
        )


def test_month_close(warehouse, odd_dir, follow_feed):
    follow_feed(feed.start_month_close, feed.CLOSING_CELLS, "replace_partitions")
    closing_figures_df = warehouse.read(feed.CLOSING_FIGURES)
    assert_matches_sql(closing_figures_df, odd_dir, statement("closing_figures"))
    late_ids = collect_rows(warehouse.read(feed.LATE_REVISIONS), "revision_id")
    assert (
        len(late_ids)
        == len(set(late_ids))
        == sum(count for (count,) in collect_rows(closing_figures_df, "late_revisions"))
        > 0
    )


def test_daily_quality(warehouse, odd_dir, follow_feed):
    follow_feed(feed.start_daily_quality, feed.DAILY_QUALITY, "stage")
    assert_matches_sql(
        warehouse.read(feed.DAILY_QUALITY), odd_dir, statement("feed_by_day")
    )


def test_unknown_labels(spark, warehouse, odd_dir, follow_feed):
    mart = read_mart(spark, odd_dir)
    follow_feed(
        partial(feed.start_unknown_labels, star=mart),
        ledger.message_log_table(feed.UNKNOWN_LABELS),
        "append",
    )
    assert_matches_sql(
        warehouse.read(feed.UNKNOWN_LABELS), odd_dir, statement("unknown_labels")
    )


def test_regional_shares(spark, warehouse, odd_dir, tmp_path, run_with_a_stop):
    sources = [
        ShuffledFileSource(Path(odd_dir, f"{name}.parquet"), tmp_path / name)
        for name in EXTRACT_TYPES
    ]
    streams = [
        read_parquet_stream(spark, str(tmp_path / name), column_types)
        for name, column_types in EXTRACT_TYPES.items()
    ]
    run_with_a_stop(
        lambda target_warehouse: loads.start_regional_shares(target_warehouse, streams),
        lambda: [source.deliver() for source in sources],
        loads.REGIONAL_SHARES,
        write_method="overwrite",
    )
    assert_matches_sql(
        warehouse.read(loads.REGIONAL_SHARES), odd_dir, statement("regional_shares")
    )


def test_clean_append_ignores_uncommitted_files(spark, warehouse, odd_dir, tmp_path):
    source = ShuffledFileSource(Path(odd_dir, "extract_2024.parquet"), tmp_path / "raw")
    stream = read_parquet_stream(spark, str(source.folder), RAW_TYPES)
    source.deliver()
    loads.start_clean_append(warehouse, stream).awaitTermination()
    committed_file = Path(
        warehouse.read(loads.APPENDED_CLEAN).inputFiles()[0].removeprefix("file:")
    )
    committed_file.with_name("part-left-by-a-stop.parquet").write_bytes(
        committed_file.read_bytes()
    )

    source.deliver()
    loads.start_clean_append(warehouse, stream).awaitTermination()
    assert_matches_sql(
        warehouse.read(loads.APPENDED_CLEAN), odd_dir, statement("appended_clean_rows")
    )
