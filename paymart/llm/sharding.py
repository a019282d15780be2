"""Size-bounded sharding using extendible hashing (Fagin et al., 1979).

Each row has a hash address, and a shard holds the rows whose addresses share a bit prefix. Starting from the empty
prefix, a bucket is split on the next bit only while it exceeds the byte limit. As the corpus grows, only the shards
that overflow change, and a shard's name identifies the rows it holds.

The first 40 bits come from the hash of the row's key and the rest from the hash of its text. Rows with the same key
are therefore co-located unless they alone exceed the limit. Only built-in Spark functions are used.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paymart.llm.columns import (
    with_join_hint,
    quoted_col,
    unique_column_name,
    with_struct_fields,
)
from paymart.operators.frames import union_all
from paymart.sources import files
from paymart.sources.scratch import materialize, materialize_scoped

_ADDRESS_BITS = 62
_TEXT_BITS = 22
_BITS_PER_PASS = 8


@dataclass(frozen=True)
class ShardingConfig:
    """Settings for sharding rows by `key_column`, with at most `max_bytes` of UTF-8 `text_column` per shard."""

    max_bytes: int = 32 * 1024 * 1024
    key_column: str = "doc_id"
    text_column: str = "text"

    def __post_init__(self) -> None:
        if self.max_bytes < 1:
            raise ValueError("a shard must have room for a byte")

    def size(self) -> Column:
        """Return the row's text size in bytes, or 0 for null text."""
        return F.coalesce(F.octet_length(quoted_col(self.text_column)), F.lit(0)).cast(
            "bigint"
        )

    def address(self) -> Column:
        """Return the row's hash address as a non-negative integer."""
        key_bits = F.shiftrightunsigned(
            F.xxhash64(quoted_col(self.key_column)), 64 - _ADDRESS_BITS + _TEXT_BITS
        )
        text_bits = F.shiftrightunsigned(
            F.xxhash64(quoted_col(self.text_column)), 64 - _TEXT_BITS
        )
        return F.shiftleft(key_bits, _TEXT_BITS).bitwiseOR(text_bits)


def build_directory(
    docs: DataFrame, config: ShardingConfig = ShardingConfig()
) -> DataFrame:
    """Return one row per non-empty shard: `shard`, `depth`, `prefix`, `n_rows`, `n_bytes` and `oversized`.

    A shard's name is "s" followed by its prefix bits. A shard exactly at the limit is not split. A shard is oversized
    only if all its rows share one address, as with a single text above the limit or duplicates of one row; these rows
    are not dropped. Null is treated as a regular key, other columns are ignored, and empty input produces no shards.

    The text is scanned once. Each pass then sums narrow rows by prefix, using map-side partial aggregation, and
    resolves several bits at once. Only rows in buckets that still exceed the limit go on to the next pass.
    """

    def build() -> DataFrame:
        pending = materialize(
            docs.select(
                config.address().alias("address"), config.size().alias("n_bytes")
            )
        )
        min_shards = (pending.agg(F.sum("n_bytes")).first()[0] or 0) // config.max_bytes
        min_depth = 0
        max_depth = min_shards.bit_length() + 2
        shard_dfs = []
        while True:
            max_depth = min(max_depth, _ADDRESS_BITS)
            assignments = _resolve_shard_prefixes(
                pending, min_depth, max_depth, config.max_bytes
            )
            shard_dfs.append(
                assignments.where("home IS NOT NULL").select("home.*").distinct()
            )
            overflow_buckets = assignments.where("home IS NULL").select("cell")
            if overflow_buckets.isEmpty():
                break
            join_condition = _prefix(F.col("address"), F.lit(max_depth)) == F.col(
                "cell"
            )
            pending = materialize(
                pending.join(overflow_buckets, join_condition, "left_semi")
            )
            min_depth = max_depth + 1
            max_depth = max_depth + _BITS_PER_PASS
        shard_name = F.concat(F.lit("s"), F.lpad(F.bin("prefix"), F.col("depth"), "0"))
        return union_all(shard_dfs).select(
            shard_name.alias("shard"),
            "*",
            (F.col("n_bytes") > config.max_bytes).alias("oversized"),
        )

    return materialize_scoped(docs.sparkSession, build)


def with_shard(
    docs: DataFrame, directory: DataFrame, config: ShardingConfig = ShardingConfig()
) -> DataFrame:
    """Add or overwrite the `shard` column, which is null for rows with no matching prefix in the directory.

    The join key is the prefix at the directory's minimum depth; the few candidates are then matched on the full prefix.
    """
    return _join_directory(docs, directory, config, "shard")


def write_shards(
    docs: DataFrame, path: str, config: ShardingConfig = ShardingConfig()
) -> DataFrame:
    """Write one Parquet file per shard and the shard directory under a new `path`, and return the directory.

    An oversized shard of duplicates is split into up to one file per `max_bytes`, each written by a separate task.
    Its rows are distributed by source partition id, so the assignment is deterministic across task retries.
    """
    spark = docs.sparkSession
    directory = build_directory(docs, config)
    n_files_column = unique_column_name(docs, "pages")
    n_files = F.least(
        F.greatest(F.ceil(F.col("n_bytes") / config.max_bytes), F.lit(1)), "n_rows"
    )
    sharded = _join_directory(
        docs,
        directory.withColumn(n_files_column, n_files),
        config,
        "shard",
        n_files_column,
    )
    # Hash partitioning by shard name would cause skew. Using the leading prefix bits distributes shards evenly.
    partition_bits = max(
        (directory.agg(F.sum(n_files)).first()[0] or 0) - 1, 1
    ).bit_length()
    base_partition = F.conv(
        F.rpad(F.substring("shard", 2, partition_bits), partition_bits, "0"), 2, 10
    ).cast("int")
    partition_column = unique_column_name(docs, "task")
    assigned = sharded.withColumn(
        partition_column,
        (base_partition + F.spark_partition_id() % F.col(n_files_column)).cast("int"),
    ).drop(n_files_column)
    repartitioned = assigned.repartitionById(
        1 << partition_bits, F.col(partition_column)
    ).drop(partition_column)
    repartitioned.write.partitionBy("shard").parquet(f"{path}/shards")
    directory.write.parquet(f"{path}/directory")
    files.write_json(spark, f"{path}/schema.json", repartitioned.schema.jsonValue())
    return spark.read.parquet(f"{path}/directory")


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    """Read the rows written by `write_shards`. Filtering on `shard` prunes the scan to that shard's files."""
    schema = files.read_json(spark, f"{path}/schema.json")
    if schema is None:
        raise FileNotFoundError(f"there are no finished shards at {path}")
    return spark.read.schema(StructType.fromJson(schema)).parquet(f"{path}/shards")


def _join_directory(
    docs: DataFrame, directory: DataFrame, config: ShardingConfig, *columns: str
) -> DataFrame:
    """Left join each row to its directory entry and add the given columns from that entry."""
    slot_depth = F.lit(directory.agg(F.min("depth")).first()[0] or 0)
    slot = F.call_function(
        "shiftright", F.col("prefix"), F.col("depth") - slot_depth
    ).alias("slot")
    entry_column = unique_column_name(docs, "entry")
    address_column = unique_column_name(docs, "address")
    entries = directory.select(
        F.struct(slot, "depth", "prefix", *columns).alias(entry_column)
    )

    entry = F.col(entry_column)
    address = F.col(address_column)
    join_condition = (_prefix(address, slot_depth) == entry["slot"]) & (
        _prefix(address, entry["depth"]) == entry["prefix"]
    )
    joined = docs.withColumn(address_column, config.address()).join(
        with_join_hint(entries), join_condition, "left"
    )
    return with_struct_fields(
        joined, F.struct(*[entry[name].alias(name) for name in columns])
    ).drop(entry_column, address_column)


def _prefix(address: Column, depth: Column) -> Column:
    return F.call_function("shiftright", address, _ADDRESS_BITS - depth)


def _resolve_shard_prefixes(
    df: DataFrame, min_depth: int, max_depth: int, max_bytes: int
) -> DataFrame:
    """Map each `max_depth`-bit prefix (`cell`) to its shard (`home`), or to null if it must be split further.

    The shard is the shortest prefix of at least `min_depth` bits that fits the limit or cannot be split.
    """
    totals = [F.sum(name).alias(name) for name in ("n_rows", "n_bytes")]
    bounds = F.min("low").alias("low"), F.max("high").alias("high")
    row_stats = df.withColumns(
        {"n_rows": F.lit(1), "low": F.col("address"), "high": F.col("address")}
    )
    leaf_buckets = materialize(
        row_stats.groupBy(
            _prefix(F.col("address"), F.lit(max_depth)).alias("cell")
        ).agg(*totals, *bounds)
    )

    ancestors = leaf_buckets.withColumn(
        "depth", F.explode(F.sequence(F.lit(min_depth), F.lit(max_depth)))
    )
    ancestors = ancestors.withColumn("prefix", _prefix(F.col("low"), F.col("depth")))
    buckets = ancestors.groupBy("depth", "prefix").agg(*totals, *bounds)
    candidates = materialize(
        buckets.where((F.col("n_bytes") <= max_bytes) | (F.col("low") == F.col("high")))
    )
    joined = ancestors.select("cell", "depth", "prefix").join(
        candidates, ["depth", "prefix"], "left"
    )
    shard = F.when(
        F.col("n_rows").isNotNull(), F.struct("depth", "prefix", "n_rows", "n_bytes")
    )
    return materialize(joined.groupBy("cell").agg(F.min(shard).alias("home")))
