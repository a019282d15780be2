"""LSH bucketing of sketches by band, with candidate pruning and blocking for large buckets.

DataFrames joined on the bucket are materialized first, so that adaptive query execution can split skewed partitions.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paymart.llm.hyperminhash import REGISTER_TYPE
from paymart.llm.matching import JaccardMatcher, shingle_lists
from paymart.llm.workers import make_arrow_udf
from paymart.operators.joins import lookup_join
from paymart.sources.scratch import materialize

# Longer documents occupy multiple slots in a block, which bounds the memory used by the block's shingle sets.
_SHINGLES_PER_SLOT = 4096


def find_candidate_buckets(sketches: DataFrame, matcher: JaccardMatcher) -> DataFrame:
    """Return `bucket`, `band` and `doc_id` for buckets with multiple members, with the minimum id as `pivot`."""
    band_bytes = matcher.band_registers * REGISTER_TYPE.itemsize
    band_value = F.substring("registers", F.col("band") * band_bytes + 1, band_bytes)
    banded = sketches.withColumn(
        "band", F.explode(F.sequence(F.lit(0), F.lit(matcher.bands - 1)))
    )
    banded = banded.select(
        F.xxhash64("band", band_value).alias("bucket"), "band", "doc_id"
    )
    buckets = banded.groupBy("bucket").agg(
        F.min("doc_id").alias("pivot"), F.count("*").alias("members")
    )
    candidate_buckets = materialize(buckets.where("members > 1").drop("members"))
    return materialize(banded.join(candidate_buckets, "bucket"))


def find_multi_group_buckets(
    members: DataFrame, shingle_sets: DataFrame, groups: DataFrame, block_size: int
) -> DataFrame:
    """Return the members of buckets that span multiple groups, with their `group`, `block` and `blocks_to_meet`.

    If a bucket needs multiple blocks, the last ones are reserved for its largest group and need not be compared with
    each other. `is_crowded` marks buckets whose remaining groups also need more than one block.
    """
    doc_slots = shingle_sets.join(
        groups.toDF("doc_id", "root"), "doc_id", "left"
    ).select(
        "doc_id",
        F.coalesce("root", "doc_id").alias("group"),
        F.ceil(F.col("n_shingles") / _SHINGLES_PER_SLOT).alias("places"),
    )
    member_slots = materialize(
        members.select("bucket", "band", "doc_id").join(doc_slots, "doc_id")
    )
    total_slots = F.sum("places")
    max_slots = F.max("places")
    group_slots = member_slots.groupBy("bucket", "group").agg(
        total_slots.alias("places")
    )
    buckets = group_slots.groupBy("bucket").agg(
        F.max_by("group", "places").alias("main_group"),
        F.when(total_slots > block_size, F.ceil(max_slots / block_size))
        .otherwise(0)
        .alias("main_blocks"),
        F.ceil((total_slots - max_slots) / block_size).alias("other_blocks"),
    )
    in_main_block = (F.col("main_blocks") > 0) & (F.col("group") == F.col("main_group"))
    salt = F.xxhash64("doc_id")
    n_other = F.col("other_blocks")
    block_assignments = member_slots.join(
        materialize(buckets.where(n_other > 0)), "bucket"
    ).select(
        "bucket",
        "band",
        "doc_id",
        "group",
        F.when(in_main_block, n_other + F.pmod(salt, "main_blocks"))
        .otherwise(F.pmod(salt, n_other))
        .alias("block"),
        F.when(in_main_block, n_other)
        .otherwise(n_other + F.col("main_blocks"))
        .alias("blocks_to_meet"),
        (n_other > 1).alias("is_crowded"),
    )
    return materialize(block_assignments)


def prune_candidates(
    members: DataFrame, shingle_sets: DataFrame, matcher: JaccardMatcher
) -> DataFrame:
    """Filter members from `find_multi_group_buckets` to those that can match another group, and pick a better `pivot`.

    A private shingle, one found in no other group, adds to the union of a cross-group pair but never its intersection.
    So a member's Jaccard similarity is at most shared / (n_shingles + the bucket's minimum private count). This bound
    has no false negatives, and it prunes a bucket caused by a template or a common passage in linear time: the
    remaining members are similar to the one with the fewest private shingles, which becomes the pivot.
    """
    unpack_udf = make_arrow_udf(
        members.sparkSession, shingle_lists, pa.list_(pa.int64())
    )
    docs = materialize(
        members.select("doc_id", "group")
        .distinct()
        .join(shingle_sets, "doc_id")
        .drop("registers")
    )
    set_keys = ["doc_id", "n_shingles", "content"]
    doc_shingles = docs.withColumn("content", F.xxhash64("shingles")).select(
        *set_keys, "group", F.explode(unpack_udf("shingles")).alias("shingle")
    )
    shingles = doc_shingles.groupBy("shingle").agg(
        (F.min("group") < F.max("group")).alias("is_shared")
    )
    flagged = lookup_join(
        doc_shingles, materialize(shingles.where("is_shared")), ["shingle"]
    )
    counts = flagged.groupBy(*set_keys).agg(F.count("is_shared").alias("shared"))

    stats = materialize(
        members.join(counts, "doc_id").withColumn(
            "private", F.col("n_shingles") - F.col("shared")
        )
    )
    pivots = stats.groupBy("bucket").agg(
        F.min("private").alias("fewest"), F.min_by("doc_id", "private").alias("pivot")
    )
    numerator, denominator = matcher.exact_threshold
    can_match = (
        F.col("shared") * denominator
        >= (F.col("n_shingles") + F.col("fewest")) * numerator
    )
    candidates = stats.join(materialize(pivots), "bucket").where(can_match)
    return materialize(candidates.select("bucket", "band", "doc_id", "pivot"))
