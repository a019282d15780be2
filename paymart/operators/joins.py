"""Skew-tolerant joins between a large DataFrame and a lookup table."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from paymart.operators.frames import literal_rows, shuffle_partitions

BROADCAST_LIMIT_SETTING = "spark.paymart.broadcastLimitBytes"
_DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024

_KEY_BUCKETS_PER_PARTITION = 64
_SLICES_PER_PARTITION = 4


def lookup_join(
    df: DataFrame, table: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Equi-join `df` to `table`, using a broadcast join if the table is small enough and a salted join otherwise.

    `how` is inner, left, left_semi or left_anti. The size check evaluates `table` an extra time, so materialize it
    first if it is expensive to compute.
    """
    if fits_broadcast(table):
        return df.join(F.broadcast(table), list(on), how)
    return salted_join(df, table, on, how)


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether the table's `size_in_bytes` is within the session's broadcast limit."""
    limit = table.sparkSession.conf.get(
        BROADCAST_LIMIT_SETTING, str(_DEFAULT_BROADCAST_LIMIT)
    )
    return size_in_bytes(table) <= int(limit)


def size_in_bytes(table: DataFrame) -> int:
    """Estimate the table's uncompressed size by scanning its rows. File sizes can be hundreds of times smaller."""
    fixed_bytes = 16 * len(table.columns)
    variable_bytes = [
        f"coalesce(octet_length(CAST(`{field.name}` AS STRING)), 0)"
        for field in table.schema
        if not isinstance(field.dataType, NumericType)
    ]
    row_bytes = " + ".join([f"{fixed_bytes}L", *variable_bytes])
    return table.selectExpr(f"coalesce(sum({row_bytes}), 0)").collect()[0][0]


def salted_join(
    df: DataFrame, table: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Shuffle-join with salted keys, spreading each hot key across tasks in proportion to its row count.

    Join keys are counted in a fixed number of hash buckets. Rows in skewed buckets are salted, and only the lookup
    rows in those buckets are replicated for each salt. The salt is independent of row order, so a retried task
    sends every row to the same partition.
    """
    spark = df.sparkSession
    n_partitions = shuffle_partitions(spark)
    key_types = dict(df.dtypes)
    key_hash = F.xxhash64(*[F.col(key).cast(key_types[key]) for key in on])
    bucket = F.pmod(key_hash, F.lit(n_partitions * _KEY_BUCKETS_PER_PARTITION)).alias(
        "_key_bucket"
    )

    counts = dict(df.groupBy(bucket).count().collect())
    target_rows = max(1, sum(counts.values()) // (n_partitions * _SLICES_PER_PARTITION))
    skewed = [
        (bucket_id, math.ceil(count / target_rows))
        for bucket_id, count in counts.items()
        if count > target_rows
    ]
    salt_counts = F.broadcast(
        literal_rows(spark, skewed, {"_key_bucket": "bigint", "_salts": "bigint"})
    )

    def with_salt_count(input_df: DataFrame) -> DataFrame:
        return (
            input_df.select("*", bucket)
            .join(salt_counts, "_key_bucket", "left")
            .fillna({"_salts": 1})
        )

    # Include the partition id to spread duplicate rows, which would otherwise all get the same salt.
    salt = F.pmod(F.xxhash64(F.spark_partition_id(), *df.columns), "_salts")
    all_salts = F.explode(F.sequence(F.lit(0), F.col("_salts") - 1))
    salted_df = with_salt_count(df).select(*df.columns, salt.alias("_salt"))
    salted_table = with_salt_count(table).select(
        *table.columns, all_salts.alias("_salt")
    )
    return salted_df.join(salted_table.hint("merge"), [*on, "_salt"], how).drop("_salt")
