"""Exploratory profiling of raw extracts."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paymart.model import RAW_TYPES
from paymart.operators.frames import literal_rows, union_tagged


def preview_extracts(
    extracts: Mapping[str, DataFrame], num_rows: int = 10
) -> DataFrame:
    """Return up to `num_rows` arbitrary raw rows from each extract."""
    return union_tagged(
        {name: df.select(*RAW_TYPES).limit(num_rows) for name, df in extracts.items()},
        "source_table",
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Profile any DataFrame in one scan, returning each column's position, type, null count and exact distinct count."""
    values = [F.col(f"`{name}`").cast("string") for name in df.columns]
    counts = (
        df.select(F.posexplode(F.array(*values)).alias("index", "value"))
        .groupBy("index", "value")
        .count()
        .groupBy((F.col("index") + 1).alias("column_position"))
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(F.when(F.isnull("value"), F.col("count"))).alias("null_count"),
            F.count("value").alias("distinct_count"),
        )
    )
    schema_df = literal_rows(
        df.sparkSession,
        [
            (name, position, dtype)
            for position, (name, dtype) in enumerate(df.dtypes, start=1)
        ],
        {"column_name": "string", "column_position": "int", "data_type": "string"},
    )
    profile = schema_df.join(counts, "column_position", "left")
    return profile.select(
        *schema_df.columns, "row_count", "null_count", "distinct_count"
    ).fillna(0)


def count_value_combinations(
    extracts: Mapping[str, DataFrame], columns: Sequence[str]
) -> DataFrame:
    """Return the `row_count` of each distinct combination of raw values in `columns`, per extract."""
    combined_df = union_tagged(
        {name: df.select(*columns) for name, df in extracts.items()}, "source_table"
    )
    return combined_df.groupBy(*combined_df.columns).agg(
        F.count("*").alias("row_count")
    )
