"""Tests that compaction merges small files without changing any rows."""

import pytest

from paymart import cli
from paymart.plans import compaction, queries, refresh, silver
from paymart.sources.warehouse import Table, Warehouse
from tests.comparing import assert_rows_equal, collect_rows
from tests.faults import Stopped, list_data_files, stopping_at
from tests.samples import make_dataframe

PARTITIONED_TABLE = Table("silver", "figures", partition="month")
COLUMN_TYPES = {"month": "string", "value": "int"}
BATCHES = [
    [("jan", 1), ("feb", 2), (None, 3)],
    [("jan", 1), (None, 4)],
    [("jan", None)],
]
ROWS = [row for batch in BATCHES for row in batch]


@pytest.fixture
def scattered(spark, warehouse):
    for batch in BATCHES:
        warehouse.append(
            PARTITIONED_TABLE, make_dataframe(spark, batch, **COLUMN_TYPES)
        )
    return warehouse


def test_compaction_is_idempotent_and_does_not_affect_existing_readers(scattered):
    snapshot_df = scattered.read(PARTITIONED_TABLE)
    report = compaction.compact_table(scattered, PARTITIONED_TABLE)
    assert_rows_equal(
        report.drop("table_name"), [("jan", 3, 3, 1), ("feb", 1, 1, 1), (None, 2, 2, 1)]
    )
    assert_rows_equal(scattered.read(PARTITIONED_TABLE), ROWS)
    assert_rows_equal(snapshot_df, ROWS)

    compacted_files = list_data_files(scattered, PARTITIONED_TABLE)
    compaction.compact_table(scattered, PARTITIONED_TABLE)
    assert list_data_files(scattered, PARTITIONED_TABLE) == compacted_files


def test_skips_files_above_size_threshold(scattered):
    files_before = list_data_files(scattered, PARTITIONED_TABLE)
    compaction.compact_table(scattered, PARTITIONED_TABLE, small_bytes=1)
    assert list_data_files(scattered, PARTITIONED_TABLE) == files_before


@pytest.mark.parametrize("after", [False, True])
def test_preserves_rows_appended_after_interrupted_compaction(spark, scattered, after):
    with pytest.raises(Stopped), stopping_at(Warehouse, "commit", after=after):
        compaction.compact_table(scattered, PARTITIONED_TABLE)
    scattered.append(
        PARTITIONED_TABLE, make_dataframe(spark, [("jan", 5)], **COLUMN_TYPES)
    )
    compaction.compact_table(scattered, PARTITIONED_TABLE)
    assert_rows_equal(scattered.read(PARTITIONED_TABLE), [*ROWS, ("jan", 5)])


def test_preserves_columns_missing_from_declared_schema(scattered):
    scattered.commit(
        {
            PARTITIONED_TABLE: scattered.version(PARTITIONED_TABLE)._replace(
                columns={"month": "string", "other": "int"}
            )
        }
    )
    compaction.compact_table(scattered, PARTITIONED_TABLE)
    scattered.declare(PARTITIONED_TABLE, COLUMN_TYPES)
    assert_rows_equal(scattered.read(PARTITIONED_TABLE).select(*COLUMN_TYPES), ROWS)


def test_rejects_compaction_while_refresh_is_unpublished(scattered):
    refresh.RefreshRun(scattered, "paused").step("fact", dict)
    with pytest.raises(ValueError, match="finish the refresh paused first"):
        compaction.compact_warehouse(scattered)


def test_compact_command_skips_external_tables(spark, scattered, tmp_path):
    external_table = Table("silver", "foreign", partition="month")
    make_dataframe(spark, ROWS, **COLUMN_TYPES).write.partitionBy("month").parquet(
        str(tmp_path / "foreign")
    )
    scattered.attach(external_table, str(tmp_path / "foreign"), COLUMN_TYPES)
    with pytest.raises(ValueError, match="another loader"):
        compaction.compact_table(scattered, external_table)
    assert (
        cli.main(
            [
                "compact",
                scattered.root,
                "--name",
                scattered.name,
                "--output",
                str(tmp_path / "report"),
            ]
        )
        == 0
    )
    assert set(
        collect_rows(spark.read.parquet(str(tmp_path / "report")), "table_name")
    ) == {("silver.figures",)}


def test_query_compacts_all_clean_rows_into_one_file_per_period(spark, odd_dir):
    report = queries.warehouse_compaction(spark, odd_dir)
    period_counts = collect_rows(
        silver.read_clean(spark, odd_dir).groupBy("anomes").count()
    )
    assert_rows_equal(
        report.select("partition_value", "row_count", "files_after"),
        [(*row, 1) for row in period_counts],
    )
