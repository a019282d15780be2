import gzip
import shutil
from contextlib import ExitStack
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from paymart.operators.frames import run_concurrently
from paymart.sources import exports, files, scratch
from paymart.sources.inputs import read_raw_rows
from paymart.sources.partitioned import (
    MAX_OPEN_FILES,
    OPEN_FILES_SETTING,
    partitioned_writer,
)
from paymart.sources.warehouse import SchemaChangeError, Table, TableMissing, Warehouse
from tests.comparing import assert_rows_equal, collect_rows
from tests.faults import Stopped, list_data_files
from tests.samples import make_raw_extract, make_dataframe, make_raw_row

UNPARTITIONED_TABLE = Table("layer", "plain")
PARTITIONED_TABLE = Table("layer", "split", partition="part", regroup=True)
TOTAL_TABLE = Table("layer", "total")


@pytest.fixture
def rows(spark):
    return lambda *values: make_dataframe(spark, values, part="string", n="int")


class TestWarehouse:
    @pytest.mark.parametrize("file_format", ["parquet", "orc"])
    @pytest.mark.parametrize(
        "table", [UNPARTITIONED_TABLE, PARTITIONED_TABLE], ids=["plain", "split"]
    )
    def test_overwrite_replaces_all_existing_rows(
        self, spark, tmp_path, configure, rows, table, file_format
    ):
        configure("spark.sql.sources.partitionOverwriteMode", "dynamic")
        warehouse = Warehouse(spark, str(tmp_path / "it's here"), "shop", file_format)
        warehouse.overwrite(table, rows(("a", 1), ("b", 2)))
        warehouse.overwrite(table, rows(("b", 3)))
        assert collect_rows(
            spark.sql(f"SELECT part, n FROM shop_layer.{table.name}")
        ) == [("b", 3)]

    def test_rejects_schema_change_unless_allowed(self, spark, warehouse, rows):
        warehouse.overwrite(UNPARTITIONED_TABLE, rows(("a", 1)))
        new_schema_df = make_dataframe(spark, [(2, True)], n="bigint", flag="boolean")
        with pytest.raises(
            SchemaChangeError,
            match=r"part \(string -> absent\), n \(int -> bigint\), flag \(absent",
        ):
            warehouse.overwrite(UNPARTITIONED_TABLE, new_schema_df)
        with pytest.raises(SchemaChangeError):
            warehouse.append(UNPARTITIONED_TABLE, new_schema_df)
        assert collect_rows(warehouse.read(UNPARTITIONED_TABLE)) == [("a", 1)]
        assert collect_rows(
            warehouse.overwrite(
                UNPARTITIONED_TABLE, new_schema_df, allow_schema_change=True
            )
        ) == [(2, True)]

    @pytest.mark.parametrize(
        "values", [[("007", 1), (None, 2)], []], ids=["rows", "empty"]
    )
    def test_new_catalog_reads_same_schema_and_rows(
        self, spark, warehouse, rows, values
    ):
        warehouse.overwrite(PARTITIONED_TABLE, rows(*values))
        result_df = Warehouse(spark, warehouse.root, f"{warehouse.name}_later").read(
            PARTITIONED_TABLE
        )
        assert result_df.dtypes == [("part", "string"), ("n", "int")]
        assert_rows_equal(result_df, values)

    def test_warehouses_with_same_name_are_isolated(
        self, spark, warehouse, rows, tmp_path
    ):
        warehouse.overwrite(UNPARTITIONED_TABLE, rows(("mine", 1)))
        Warehouse(spark, str(tmp_path), warehouse.name).overwrite(
            UNPARTITIONED_TABLE, rows(("other", 2))
        )
        assert collect_rows(warehouse.read(UNPARTITIONED_TABLE)) == [("mine", 1)]

    @pytest.mark.parametrize(
        "table", [UNPARTITIONED_TABLE, PARTITIONED_TABLE], ids=["plain", "split"]
    )
    def test_failed_overwrite_preserves_previous_table_state(
        self, spark, warehouse, rows, table
    ):
        ids_df = spark.range(0, 8, 1, 4).where(F.assert_true(F.col("id") < 7).isNull())
        failing_df = ids_df.selectExpr("'new' AS part", "int(id) AS n")
        with pytest.raises(SparkRuntimeException):
            warehouse.overwrite(table, failing_df)
        with pytest.raises(TableMissing, match=f"layer.{table.name}"):
            warehouse.read(table)

        warehouse.overwrite(table, rows(("a", 1)))
        with pytest.raises(SparkRuntimeException):
            warehouse.overwrite(table, failing_df)
        assert collect_rows(spark.table(warehouse.identifier(table)), "part", "n") == [
            ("a", 1)
        ]
        assert collect_rows(warehouse.overwrite(table, rows(("b", 2)))) == [("b", 2)]

    def test_attach_raises_when_table_directory_is_missing(self, warehouse, tmp_path):
        with pytest.raises(TableMissing, match="files of layer.plain"):
            warehouse.attach(
                UNPARTITIONED_TABLE, str(tmp_path / "nowhere"), {"n": "int"}
            )

    def test_reader_keeps_snapshot_when_table_is_overwritten_from_itself(
        self, warehouse, rows
    ):
        original_df = warehouse.overwrite(UNPARTITIONED_TABLE, rows(("a", 1)))
        updated_df = warehouse.overwrite(
            UNPARTITIONED_TABLE, original_df.withColumn("n", original_df.n + 1)
        )
        assert (collect_rows(original_df), collect_rows(updated_df)) == (
            [("a", 1)],
            [("a", 2)],
        )

    def test_view_reflects_external_appends(self, warehouse, rows, tmp_path):
        rows(("a", 1)).write.parquet(str(tmp_path), mode="append", partitionBy="part")
        warehouse.attach(
            PARTITIONED_TABLE, str(tmp_path), {"part": "string", "n": "int"}
        )
        assert collect_rows(
            warehouse.publish_view(
                TOTAL_TABLE, "SELECT sum(n) AS n FROM {split}", [PARTITIONED_TABLE]
            )
        ) == [(1,)]
        rows(("a", 2), ("b", 4)).write.parquet(
            str(tmp_path), mode="append", partitionBy="part"
        )
        assert collect_rows(warehouse.read_view(TOTAL_TABLE)) == [(7,)]

    def test_open_registers_tables_and_views_from_copied_directory(
        self, spark, warehouse, rows, tmp_path
    ):
        with pytest.raises(TableMissing, match="no warehouse"):
            Warehouse.open(spark, warehouse.root)
        warehouse.overwrite(PARTITIONED_TABLE, rows(("a", 1), ("b", 2)))
        warehouse.publish_view(
            TOTAL_TABLE, "SELECT sum(n) AS n FROM {split}", [PARTITIONED_TABLE]
        )
        shutil.copytree(urlparse(warehouse.root).path, tmp_path / "copy")

        original_mtimes = {
            path: path.stat().st_mtime_ns for path in tmp_path.rglob("*")
        }
        for _ in range(2):
            Warehouse.open(spark, str(tmp_path / "copy"), "reopened")
            assert collect_rows(spark.sql("SELECT * FROM reopened_layer.total")) == [
                (3,)
            ]
            spark.sql("DROP VIEW reopened_layer.total")
        assert all(
            "/copy/" in uri for uri in spark.table("reopened_layer.split").inputFiles()
        )
        assert {
            path: path.stat().st_mtime_ns for path in tmp_path.rglob("*")
        } == original_mtimes

    def test_replace_partitions_preserves_files_in_other_partitions(
        self, warehouse, rows
    ):
        original_files = warehouse.overwrite(
            PARTITIONED_TABLE, rows(("a", 1), ("b", 2))
        ).inputFiles()
        warehouse.replace_partitions(PARTITIONED_TABLE, rows(("b", 3), ("c", 4)))
        result_df = warehouse.read(PARTITIONED_TABLE)
        assert_rows_equal(result_df, [("a", 1), ("b", 3), ("c", 4)])
        assert [
            Path(uri).parent.name
            for uri in set(original_files) & set(result_df.inputFiles())
        ] == ["part=a"]


class TestPartitionedWriter:
    @pytest.mark.parametrize("partitions", [3, MAX_OPEN_FILES + 5])
    def test_task_writes_one_file_per_partition(self, warehouse, rows, partitions):
        table = Table("layer", "mixed", partition="part")
        values = [
            (part, n)
            for n in range(3)
            for part in (None, *map(str, range(1, partitions)))
        ]
        assert_rows_equal(warehouse.overwrite(table, rows(*values).coalesce(1)), values)
        assert len(list_data_files(warehouse, table)) == partitions

    def test_open_files_config_stays_set_until_last_writer_exits(self, spark, rows):
        with pytest.raises(Stopped), ExitStack() as stack:
            with partitioned_writer(rows(), "part"):
                stack.enter_context(partitioned_writer(rows(), "part"))
            assert spark.conf.get(OPEN_FILES_SETTING) == str(MAX_OPEN_FILES)
            raise Stopped
        assert spark.conf.get(OPEN_FILES_SETTING, None) is None

    def test_preserves_existing_session_config(self, spark, configure, rows):
        configure(OPEN_FILES_SETTING, 0)
        with partitioned_writer(rows(), "part"):
            assert spark.conf.get(OPEN_FILES_SETTING) == "0"
        assert spark.conf.get(OPEN_FILES_SETTING, None) == "0"


class TestScratch:
    def test_materialize_writes_to_checkpoint_directory(self, spark):
        file_uris = scratch.materialize(spark.range(3)).inputFiles()
        assert file_uris and all(
            urlparse(uri).path.startswith(spark.conf.get("spark.checkpoint.dir"))
            for uri in file_uris
        )

    def test_cleanup_deletes_only_files_created_in_scope(self, spark):
        unscoped_df = scratch.materialize(spark.range(3))
        with scratch.scratch_scope(spark):
            (scoped_files,) = run_concurrently(
                spark, [lambda: scratch.materialize(unscoped_df).inputFiles()]
            )
        assert scoped_files and not any(
            files.exists(spark, uri) for uri in scoped_files
        )
        assert unscoped_df.count() == 3

    def test_scratch_root_requires_checkpoint_directory_on_cluster(self):
        fake_spark = SimpleNamespace(
            conf={},
            sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
        )
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            scratch.get_scratch_root(fake_spark)


def test_read_raw_rows_raises_on_missing_source_column(spark, tmp_path):
    make_raw_extract(spark, make_raw_row()).write.parquet(
        str(tmp_path / "extract_2023.parquet")
    )
    make_raw_extract(spark, make_raw_row()).drop("valor").write.parquet(
        str(tmp_path / "extract_2024.parquet")
    )
    with pytest.raises(ValueError, match="extract_2024 lacks the columns valor"):
        read_raw_rows(spark, str(tmp_path))


def test_csv_round_trip_preserves_special_characters_and_nulls(spark, tmp_path):
    labels = [
        " Sul ",
        'a "b", c',
        "ação\t",
        "two\nlines",
        "ends\\",
        "#hash",
        '""',
        "",
        None,
    ]
    report_df = make_dataframe(
        spark, [(label, n) for n, label in enumerate(labels)], label="string", n="int"
    )
    exports.write_csv(report_df, str(tmp_path / "report"))
    assert_rows_equal(
        exports.read_csv(spark, str(tmp_path / "report"), report_df.schema), report_df
    )
