"""Helpers for registering tables and views in Spark's session catalog. Data files are never modified."""

import json
import uuid
from collections.abc import Iterable, Mapping

from pyspark.sql import SparkSession


def quoted(name: str) -> str:
    """Quote and escape `name` as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def sql_string_literal(value: object) -> str:
    """Format `value` as an escaped SQL string literal."""
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def partition_clause(column: str, value: object) -> str:
    """Build the SQL `PARTITION` clause for a single partition."""
    return f"PARTITION ({quoted(column)} = {sql_string_literal(value)})"


def register_external_table(
    spark: SparkSession,
    schema: str,
    name: str,
    location: str,
    column_types: Mapping[str, str],
    file_format: str,
    partition_col: str | None,
) -> None:
    """Register the files at `location` as the external table `schema.name`.

    An existing table is dropped only after partition discovery completes for its replacement. An unpartitioned table
    with the same columns and file format only has its location updated, so its name always resolves.
    """
    identifier = f"{quoted(schema)}.{quoted(name)}"
    is_new = not spark.catalog.tableExists(identifier)
    if (
        not is_new
        and not partition_col
        and _layout(spark, identifier)
        == (list(column_types.items()), file_format, None)
    ):
        spark.sql(
            f"ALTER TABLE {identifier} SET LOCATION {sql_string_literal(location)}"
        )
        return
    new_table = identifier if is_new else f"{quoted(schema)}.draft_{uuid.uuid4().hex}"
    columns_ddl = ", ".join(
        f"{quoted(column)} {dtype}" for column, dtype in column_types.items()
    )
    partition_ddl = f"PARTITIONED BY ({quoted(partition_col)})" if partition_col else ""
    spark.sql(
        f"CREATE TABLE {new_table} ({columns_ddl}) USING {file_format} {partition_ddl} LOCATION {sql_string_literal(location)}"
    )
    if partition_col:
        spark.catalog.recoverPartitions(new_table)
    if not is_new:
        spark.sql(f"DROP TABLE {identifier}")
        spark.sql(f"ALTER TABLE {new_table} RENAME TO {identifier}")


def add_partitions(
    spark: SparkSession, identifier: str, column: str, values: Iterable[object]
) -> None:
    """Register the given partitions in the catalog without listing every partition directory."""
    clauses = " ".join(partition_clause(column, value) for value in values)
    if clauses:
        spark.sql(f"ALTER TABLE {identifier} ADD IF NOT EXISTS {clauses}")


def _layout(
    spark: SparkSession, identifier: str
) -> tuple[list[tuple[str, str]], str | None, list[str] | None]:
    metadata = json.loads(
        spark.sql(f"DESCRIBE EXTENDED {identifier} AS JSON").first()[0]
    )
    return (
        spark.table(identifier).dtypes,
        metadata.get("provider"),
        metadata.get("partition_columns"),
    )
