"""Layered warehouse tables, stored under one root folder and registered in the session catalog.

Each table alternates between two folders. A full write is staged in the inactive one and committed by replacing a
small metadata record in `_catalog`. The last committed version therefore stays readable during a write, and output
from a failed write is never read and is overwritten by the next one. The metadata also lets later sessions discover
all tables and views. There is no transaction log or further version history.
"""

from __future__ import annotations

import threading
import uuid
from collections.abc import Collection, Iterable, Mapping
from contextlib import AbstractContextManager, nullcontext
from dataclasses import astuple, dataclass
from functools import partial
from typing import ClassVar, NamedTuple

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from paymart.operators.frames import run_concurrently
from paymart.sources import catalog, files
from paymart.sources.catalog import quoted
from paymart.sources.partitioned import partitioned_writer
from paymart.sources.scratch import new_scratch_path

DESTINATION = "destination"

_SLOTS = ("a", "b")


class TableMissing(LookupError):
    """The table was never committed or has been dropped."""


class SchemaChangeError(ValueError):
    """A write would change a table's schema, but schema changes were not allowed."""


@dataclass(frozen=True)
class Table:
    """A table's layer, name and optional partition column.

    Each write task creates a file in every partition it has rows for, which suits roughly sorted input. For shuffled
    input, set `regroup` to rebalance by the partition column first. Tables in the same `group` share a metadata
    record, so they can be replaced atomically.
    """

    layer: str
    name: str
    partition: str | None = None
    regroup: bool = False
    group: str | None = None


class TableVersion(NamedTuple):
    """The location, schema and storage layout of one version of a table.

    `folder` is relative to the warehouse root unless it has a URI scheme. `note` holds writer-defined metadata.
    """

    folder: str
    columns: Mapping[str, str]
    partition: str | None
    file_format: str
    note: Mapping[str, int] | None = None

    @property
    def is_attached(self) -> bool:
        """Whether the files lie outside the warehouse and belong to another loader."""
        return ":" in self.folder


class Warehouse:
    """Manages the tables under `root`, registered in Spark SQL as `<name>_<layer>.<table>`.

    All tables are external, so their files outlive a session-scoped catalog. Only one job at a time may write
    to a given table or group.
    """

    # Current definition per (application ID, identifier). Shared because two warehouses may have the same name.
    _registered: ClassVar[dict[tuple[str, str], object]] = {}
    _record_lock: ClassVar[threading.Lock] = threading.Lock()

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        name: str = "paymart",
        file_format: str = "parquet",
    ) -> None:
        self.spark = spark
        self.root = files.qualify_path(spark, root)
        self.name = name
        self.file_format = file_format
        self._application = spark.sparkContext.applicationId

    @classmethod
    def temporary(cls, spark: SparkSession) -> Warehouse:
        """Create an empty, uniquely named warehouse that lasts for the lifetime of the application."""
        return cls(spark, new_scratch_path(spark), f"paymart_{uuid.uuid4().hex[:12]}")

    @classmethod
    def open(cls, spark: SparkSession, root: str, name: str = "paymart") -> Warehouse:
        """Open an existing warehouse and register its tables and views in the catalog. Nothing is copied or rebuilt."""
        warehouse = cls(spark, root, name)
        tables = warehouse.tables()
        if not tables:
            raise TableMissing(f"there is no warehouse at {warehouse.root}")
        for table in tables:
            warehouse.refresh(table)
        for file_name in files.list_folder(spark, f"{warehouse.root}/_catalog/views"):
            warehouse.read_view(Table(*file_name.removesuffix(".json").split(".", 1)))
        return warehouse

    def tables(self) -> list[Table]:
        """List all committed tables."""
        tables = []
        for file_name in files.list_folder(self.spark, f"{self.root}/_catalog/tables"):
            layer, group = file_name.removesuffix(".json").split(".", 1)
            for name, version in self._record(Table(layer, group)).items():
                tables.append(
                    Table(
                        layer,
                        name,
                        version.partition,
                        group=None if group == name else group,
                    )
                )
        return tables

    def identifier(self, table: Table) -> str:
        """Return the table's quoted, schema-qualified SQL identifier."""
        return f"{quoted(self._schema(table))}.{quoted(table.name)}"

    def exists(self, table: Table) -> bool:
        """Return whether the table has a committed version."""
        return table.name in self._record(table)

    def version(self, table: Table) -> TableVersion:
        """Return the table's current version."""
        version = self._record(table).get(table.name)
        if version is None:
            raise TableMissing(
                f"there is no table {table.layer}.{table.name} in {self.root}"
            )
        return version

    def location(self, table: Table) -> str:
        """Return the folder containing the table's current data files."""
        return self._folder(self.version(table))

    def read(self, table: Table) -> DataFrame:
        """Read the table's current version through the catalog."""
        version = self.version(table)
        if not self._register(table, version):
            self.spark.catalog.refreshTable(self.identifier(table))
        return self.spark.table(self.identifier(table)).selectExpr(
            *map(quoted, version.columns)
        )

    def refresh(self, table: Table, partitions: Iterable[object] | None = None) -> None:
        """Sync the table's catalog entry with changes from any writer. New `partitions` are discovered unless given."""
        version = self.version(table)
        identifier = self.identifier(table)
        if self._register(table, version):
            return
        if version.partition and partitions is None:
            self.spark.catalog.recoverPartitions(identifier)
        elif version.partition:
            catalog.add_partitions(
                self.spark, identifier, version.partition, partitions
            )
        self.spark.catalog.refreshTable(identifier)

    def overwrite(
        self, table: Table, df: DataFrame, *, allow_schema_change: bool = False
    ) -> DataFrame:
        """Overwrite the table and read it back. Changing column names or types requires `allow_schema_change`."""
        if not allow_schema_change:
            self._require_same_columns(table, dict(df.dtypes))
        self.commit({table: self.stage(table, df)})
        return self.read(table)

    def stage(self, table: Table, df: DataFrame) -> TableVersion:
        """Write the table's next version, which is invisible to readers until it is passed to `commit`."""
        folder = self._idle_folder(table, table.name)
        with self._writer(table, df) as writer:
            self._save_as(writer, folder)
        return TableVersion(folder, dict(df.dtypes), table.partition, self.file_format)

    def stage_group(
        self, columns: Mapping[Table, Collection[str]], df: DataFrame
    ) -> dict[Table, TableVersion]:
        """Stage tables that share a group and partition column in a single pass over `df`.

        The `DESTINATION` column names each row's target table, and `columns` maps each table to its columns.
        """
        first_table = next(iter(columns))
        types = dict(df.dtypes)
        folder = self._idle_folder(first_table, first_table.group)
        partition_cols = (
            [DESTINATION, first_table.partition]
            if first_table.partition
            else [DESTINATION]
        )
        with partitioned_writer(df, *partition_cols) as writer:
            self._save_as(writer, folder)
        versions = {}
        for table, names in columns.items():
            table_folder = f"{folder}/{DESTINATION}={table.name}"
            table_types = {name: types[name] for name in names}
            files.make_folder(self.spark, f"{self.root}/{table_folder}")
            versions[table] = TableVersion(
                table_folder, table_types, table.partition, self.file_format
            )
        return versions

    def commit(self, versions: Mapping[Table, TableVersion | None]) -> None:
        """Atomically commit staged versions of tables in one group. A table mapped to None is dropped."""
        (path,) = {self._record_path(table) for table in versions}
        staged = {table: version for table, version in versions.items() if version}
        with self._record_lock:
            record = self._record(next(iter(versions))) | {
                table.name: version for table, version in versions.items()
            }
            files.write_json(
                self.spark,
                path,
                {
                    name: version._asdict()
                    for name, version in record.items()
                    if version
                },
            )
        for table in versions.keys() - staged.keys():
            self.spark.sql(f"DROP TABLE IF EXISTS {self.identifier(table)}")
        run_concurrently(
            self.spark,
            [
                partial(self._register, table, version)
                for table, version in staged.items()
            ],
        )

    def append(
        self, table: Table, df: DataFrame, partitions: Iterable[object] | None = None
    ) -> None:
        """Append rows, creating the table if needed. Pass the affected `partitions` to skip partition discovery."""
        self._write_into(table, df, "append", partitions)

    def replace_partitions(self, table: Table, df: DataFrame) -> None:
        """Overwrite only the partitions present in `df`, creating the table if needed."""
        self._write_into(table, df, "overwrite", None)

    def empty_partition(self, table: Table, value: str | int) -> None:
        """Truncate one partition."""
        nulls = ", ".join(
            "NULL" for name in self.read(table).columns if name != table.partition
        )
        partition = catalog.partition_clause(table.partition, value)
        self.spark.sql(
            f"INSERT OVERWRITE {self.identifier(table)} {partition} SELECT {nulls} WHERE false"
        )

    def declare(self, table: Table, types: Mapping[str, str]) -> None:
        """Create the table or add any missing columns. Files are not rewritten; columns they lack read as null."""
        empty_version = TableVersion(
            self._idle_folder(table, table.name), {}, table.partition, self.file_format
        )
        version = self._record(table).get(table.name, empty_version)
        new_columns = {
            name: dtype for name, dtype in types.items() if name not in version.columns
        }
        if new_columns:
            files.make_folder(self.spark, self._folder(version))
            self.commit(
                {table: version._replace(columns={**version.columns, **new_columns})}
            )

    def attach(self, table: Table, path: str, types: Mapping[str, str]) -> None:
        """Make the files at `path`, which another loader may go on writing, a table without copying them."""
        self.commit(
            {
                table: TableVersion(
                    files.qualify_path(self.spark, path),
                    types,
                    table.partition,
                    self.file_format,
                )
            }
        )

    def publish_view(
        self, view: Table, query: str, inputs: Iterable[Table]
    ) -> DataFrame:
        """Create or replace a view, save its definition in the warehouse and return its rows.

        `query` refers to input tables through `{name}` placeholders.
        """
        definition = {"query": query, "inputs": list(map(astuple, inputs))}
        df = self._view_rows(view, **definition)
        files.write_json(self.spark, self._view_path(view), definition)
        return df

    def read_view(self, view: Table) -> DataFrame:
        """Refresh a view's input tables and read it. Plain SQL would use Spark's cached file listings."""
        definition = files.read_json(self.spark, self._view_path(view))
        if definition is None:
            raise TableMissing(
                f"there is no view {view.layer}.{view.name} in {self.root}"
            )
        return self._view_rows(view, **definition)

    def _view_rows(self, view: Table, query: str, inputs: Iterable[tuple]) -> DataFrame:
        tables = [Table(*fields) for fields in inputs]
        identifier = self.identifier(view)
        for table in tables:
            self.refresh(table)
        if not self._is_registered(identifier, query):
            self._create_schema(view)
            input_identifiers = {table.name: self.identifier(table) for table in tables}
            self.spark.sql(
                f"CREATE OR REPLACE VIEW {identifier} AS {query.format(**input_identifiers)}"
            )
            self._registered[self._application, identifier] = query
        return self.spark.table(identifier)

    def _register(self, table: Table, version: TableVersion) -> bool:
        """Register this version of the table and return whether the catalog entry was created or updated."""
        identifier = self.identifier(table)
        folder = self._folder(version)
        if not files.exists(self.spark, folder):
            raise TableMissing(
                f"the files of {table.layer}.{table.name} are gone from {folder}"
            )
        definition = folder, version.columns, version.file_format, version.partition
        if self._is_registered(identifier, definition):
            return False
        self._create_schema(table)
        catalog.register_external_table(
            self.spark, self._schema(table), table.name, *definition
        )
        self._registered[self._application, identifier] = definition
        return True

    def _is_registered(self, identifier: str, definition: object) -> bool:
        is_latest = self._registered.get((self._application, identifier)) == definition
        return is_latest and self.spark.catalog.tableExists(identifier)

    def _schema(self, table: Table) -> str:
        return f"{self.name}_{table.layer}"

    def _create_schema(self, table: Table) -> None:
        folder = catalog.sql_string_literal(f"{self.root}/{table.layer}")
        self.spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {quoted(self._schema(table))} LOCATION {folder}"
        )

    def _record_path(self, table: Table) -> str:
        return f"{self.root}/_catalog/tables/{table.layer}.{table.group or table.name}.json"

    def _view_path(self, view: Table) -> str:
        return f"{self.root}/_catalog/views/{view.layer}.{view.name}.json"

    def _record(self, table: Table) -> dict[str, TableVersion]:
        metadata = files.read_json(self.spark, self._record_path(table)) or {}
        return {name: TableVersion(**fields) for name, fields in metadata.items()}

    def _folder(self, version: TableVersion) -> str:
        return (
            version.folder if version.is_attached else f"{self.root}/{version.folder}"
        )

    def _idle_folder(self, table: Table, name: str) -> str:
        slot_a, slot_b = (f"{table.layer}/{name}/{slot}" for slot in _SLOTS)
        slot_a_in_use = any(
            f"{version.folder}/".startswith(f"{slot_a}/")
            for version in self._record(table).values()
        )
        return slot_b if slot_a_in_use else slot_a

    def _writer(
        self, table: Table, df: DataFrame
    ) -> AbstractContextManager[DataFrameWriter]:
        if table.regroup:
            # Adaptive query execution splits skewed partitions across multiple tasks.
            df = df.hint("rebalance", table.partition)
        return (
            partitioned_writer(df, table.partition)
            if table.partition
            else nullcontext(df.write)
        )

    def _save_as(self, writer: DataFrameWriter, folder: str) -> None:
        writer.save(
            f"{self.root}/{folder}",
            self.file_format,
            mode="overwrite",
            partitionOverwriteMode="static",
        )

    def _write_into(
        self,
        table: Table,
        df: DataFrame,
        mode: str,
        partitions: Iterable[object] | None,
    ) -> None:
        if not self.exists(table):
            self.commit({table: self.stage(table, df)})
            return
        self._require_same_columns(table, dict(df.dtypes))
        version = self.version(table)
        with self._writer(table, df) as writer:
            writer.save(
                self._folder(version),
                version.file_format,
                mode=mode,
                partitionOverwriteMode="dynamic",
            )
        self.refresh(table, partitions)

    def _require_same_columns(self, table: Table, new_types: Mapping[str, str]) -> None:
        current_types = (
            version.columns
            if (version := self._record(table).get(table.name))
            else new_types
        )
        differences = [
            f"{name} ({current_types.get(name, 'absent')} -> {new_types.get(name, 'absent')})"
            for name in {**current_types, **new_types}
            if current_types.get(name) != new_types.get(name)
        ]
        if differences:
            raise SchemaChangeError(
                f"{table.layer}.{table.name} would change: {', '.join(differences)}"
            )
