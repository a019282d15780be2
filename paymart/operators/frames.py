"""Helpers for building and combining DataFrames and for running independent actions concurrently."""

import json
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import reduce
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

T = TypeVar("T")

_MAX_CONCURRENT_ACTIONS = 8


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates. A missing column raises an error."""
    return reduce(DataFrame.unionByName, dfs)


def union_tagged(
    dfs: Mapping[str, DataFrame] | Mapping[int, DataFrame], tag_col: str
) -> DataFrame:
    """Union DataFrames by column name, adding each one's key as the leading column `tag_col`."""
    return union_all(
        df.select(F.lit(key).alias(tag_col), "*") for key, df in dfs.items()
    )


def stack(tag_col: str, variants: Mapping[str, Mapping[str, Column | str]]) -> Column:
    """Return a generator expression that unpivots each row into one row per variant, in a single scan.

    The output has the variant's key in `tag_col`, followed by the variant's columns.
    """

    def build_struct(key: str, columns: Mapping[str, Column | str]) -> Column:
        values = [
            (F.col(value) if isinstance(value, str) else value).alias(name)
            for name, value in columns.items()
        ]
        return F.struct(F.lit(key).alias(tag_col), *values)

    return F.inline(
        F.array(*[build_struct(key, columns) for key, columns in variants.items()])
    )


def with_columns_evaluated_once(
    df: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Like `withColumns`, but evaluate each column once per row regardless of downstream transformations.

    Predicate pushdown through a projection inlines the column's expression at every reference. Spark cannot do
    that with the output of a generator.
    """
    passthrough = [name for name in df.columns if name not in columns]
    return df.select(
        *passthrough,
        F.inline(
            F.array(F.struct(*[value.alias(name) for name, value in columns.items()]))
        ),
    )


def literal_rows(
    spark: SparkSession, rows: Iterable[Sequence], schema: Mapping[str, str]
) -> DataFrame:
    """Create a DataFrame from a few rows of metadata. Unlike `createDataFrame`, this starts no Python workers."""
    records = json.dumps([dict(zip(schema, row, strict=True)) for row in rows])
    fields = ", ".join(f"`{name}`: {dtype}" for name, dtype in schema.items())
    return spark.range(0, 1, 1, 1).select(
        F.inline(F.from_json(F.lit(records), f"array<struct<{fields}>>"))
    )


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently, so that small jobs can use task slots left idle by large ones.

    Waits for all actions, then returns their results in order or raises the first failure.
    """
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
