"""Readers for a data directory's input tables. Each is `<name>.parquet`, a single file or a directory of files."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from paymart.model import EXTRACT_TYPES, PAYMENTS, RAW_TYPES
from paymart.operators.star import Star


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in the data directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def to_ddl_schema(column_types: Mapping[str, str]) -> str:
    """Format column types as a DDL schema string for Spark readers."""
    return ", ".join(f"{name} {dtype}" for name, dtype in column_types.items())


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, inferring the schema from its Parquet files."""
    return spark.read.parquet(table_path(data_dir, name))


def read_extracts(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the raw yearly extracts, keyed by table name, oldest first."""
    return {name: read_table(spark, data_dir, name) for name in EXTRACT_TYPES}


def read_extracts_by_year(spark: SparkSession, data_dir: str) -> dict[int, DataFrame]:
    """Read the raw yearly extracts, keyed by the year each was requested for."""
    return {
        int(name.removeprefix("extract_")): df
        for name, df in read_extracts(spark, data_dir).items()
    }


def read_raw_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the source columns of all extracts in a single scan, which is cheaper to plan and compile than a union."""
    for name, extract_df in read_extracts(spark, data_dir).items():
        missing_cols = RAW_TYPES.keys() - {
            column.lower() for column in extract_df.columns
        }
        if missing_cols:
            raise ValueError(
                f"{name} lacks the columns {', '.join(sorted(missing_cols))}"
            )
    return spark.read.schema(to_ddl_schema(RAW_TYPES)).parquet(
        *[table_path(data_dir, name) for name in EXTRACT_TYPES]
    )


def read_mart(spark: SparkSession, data_dir: str) -> Star:
    """Read the fact and dimension tables with explicit schemas, so tables that a query doesn't use are never opened."""

    def read_with_schema(name: str, column_types: Mapping[str, str]) -> DataFrame:
        return spark.read.schema(to_ddl_schema(column_types)).parquet(
            table_path(data_dir, name)
        )

    dimensions = {
        dim.table: read_with_schema(dim.table, dim.types) for dim in PAYMENTS.dimensions
    }
    return Star(
        PAYMENTS, read_with_schema(PAYMENTS.fact_table, PAYMENTS.fact_types), dimensions
    )
