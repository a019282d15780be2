"""Near-duplicate detection using LSH banding of HyperMinHash sketches, verified against full shingle sets.

1. Deduplicate documents with identical shingle sets, so exact duplicates add no further cost.
2. Bucket the sketches by band. Full shingle sets are stored only for documents that share a bucket.
3. Compare each member with one pivot, the most similar among the first documents of its buckets. This groups a
   large cluster of near-duplicates with one comparison per document.
4. Prune buckets that are still oversized and span multiple groups using an exact bound, then run a second pivot pass.
5. Compare all cross-group pairs in the remaining multi-group buckets. Large buckets are split into blocks, and each
   task processes a tile of two blocks. Sketches are compared first, and full sets are joined only to rows with a
   candidate match. Tasks emit only the edges that merge groups, never the candidate pairs.
6. Compute connected components over the edges.

Buckets are never capped and no candidate is dropped. Exact duplicates, near-duplicates and templated texts all take
linear time. Only texts that share nearly all their shingles with others without matching require many tiles.
"""

from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paymart.llm.buckets import (
    find_multi_group_buckets,
    find_candidate_buckets,
    prune_candidates,
)
from paymart.llm.columns import (
    filter_by_ids,
    quoted_col,
    sanitized_text,
    with_struct_fields,
)
from paymart.llm.components import connected_components, find_roots
from paymart.llm.matching import SKETCH_TYPE, SKETCH_WITH_SHINGLES_TYPE, JaccardMatcher
from paymart.llm.workers import make_arrow_udf
from paymart.operators.frames import union_all
from paymart.sources.scratch import materialize, materialize_scoped

BLOCK_DOCUMENTS = 128

_TILE_KEYS = ("bucket", "band", "low_block", "high_block")


def near_duplicate_groups(
    docs: DataFrame,
    matcher: JaccardMatcher = JaccardMatcher(),
    id_column: str = "doc_id",
    text_column: str = "text",
    block_documents: int = BLOCK_DOCUMENTS,
) -> DataFrame:
    """Assign each row to a near-duplicate group.

    Returns `doc_id`, `n_shingles`, `component_id` (the minimum id in the connected component) and `kept` (true for
    the document with that id).

    Ids must be integers, and texts are compared in full. Null texts and texts without words match nothing. Rows with
    a null id also match nothing; they have no component and are kept. Rows that share an id each produce an output
    row, but count as one document that can match through any of its texts. Other columns are ignored, and empty input
    gives empty output. `block_documents` controls task size and does not affect the result.
    """
    texts = docs.select(
        quoted_col(id_column).cast("bigint").alias("doc_id"),
        sanitized_text(text_column).alias("text"),
    )

    def build() -> DataFrame:
        sketches = materialize(_compute_sketches(texts, matcher, SKETCH_TYPE))
        valid_sketches = sketches.where("n_shingles > 0 AND doc_id IS NOT NULL")
        distinct_sketches = materialize(
            valid_sketches.groupBy("digest", "registers").agg(
                F.min("doc_id").alias("doc_id")
            )
        )
        canonical_ids = distinct_sketches.select(
            "digest", F.col("doc_id").alias("parent")
        )
        exact_edges = valid_sketches.join(canonical_ids, "digest").select(
            F.col("doc_id").alias("node"), "parent"
        )

        members = find_candidate_buckets(distinct_sketches, matcher)
        candidate_texts = filter_by_ids(
            texts, "doc_id", materialize(members.select("doc_id").distinct())
        )
        sets = materialize(
            _compute_sketches(candidate_texts, matcher, SKETCH_WITH_SHINGLES_TYPE)
        ).where("n_shingles > 0")
        groups = find_roots(_find_pivot_links(members, sets, matcher))
        unresolved = find_multi_group_buckets(members, sets, groups, block_documents)
        if not unresolved.where("is_crowded").isEmpty():
            pruned_members = prune_candidates(
                unresolved.where("is_crowded"), sets, matcher
            )
            groups = connected_components(
                groups.union(_find_pivot_links(pruned_members, sets, matcher))
            )
            members = unresolved.where("NOT is_crowded").unionByName(
                pruned_members, allowMissingColumns=True
            )
            unresolved = find_multi_group_buckets(
                members, sets, groups, block_documents
            )
        cross_group_edges = materialize(_tile_links(unresolved, sets, matcher))

        components = connected_components(
            union_all([exact_edges, groups, cross_group_edges])
        ).toDF("doc_id", "root")
        return sketches.join(components, "doc_id", "left").select(
            "doc_id",
            "n_shingles",
            F.coalesce("root", "doc_id").alias("component_id"),
            F.isnull("root").alias("kept"),
        )

    return materialize_scoped(docs.sparkSession, build)


def drop_near_duplicates(
    docs: DataFrame,
    matcher: JaccardMatcher = JaccardMatcher(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the row with the minimum id in each group from `near_duplicate_groups`, preserving all columns.

    If multiple rows share that id, keep a single row whose text sorts first. Rows with a null id are always kept.
    """
    groups = near_duplicate_groups(docs, matcher, id_column, text_column).where(
        "doc_id IS NOT NULL"
    )
    duplicates = materialize(
        groups.groupBy("doc_id", "kept").count().where("NOT kept OR count > 1")
    )
    unique_docs = filter_by_ids(
        docs, id_column, duplicates.select("doc_id"), "left_anti"
    )
    duplicate_ids = duplicates.where("kept").select("doc_id")
    if duplicate_ids.isEmpty():
        return unique_docs
    row = F.struct("*")
    ranked = filter_by_ids(docs, id_column, duplicate_ids).select(
        quoted_col(id_column).alias("id"),
        row.alias("row"),
        F.struct(sanitized_text(text_column), F.to_json(row)).alias("turn"),
    )
    return unique_docs.union(
        ranked.groupBy("id").agg(F.min_by("row", "turn").alias("row")).select("row.*")
    )


def _compute_sketches(
    texts: DataFrame, matcher: JaccardMatcher, fields: pa.StructType
) -> DataFrame:
    sketch_udf = make_arrow_udf(
        texts.sparkSession, partial(matcher.sketch, fields=fields), fields
    )
    return with_struct_fields(texts, sketch_udf("text")).drop("text")


def _find_pivot_links(
    members: DataFrame, sets: DataFrame, matcher: JaccardMatcher
) -> DataFrame:
    """Return an edge from each document to its most similar pivot by sketch, if their full shingle sets match."""
    estimate_udf = make_arrow_udf(members.sparkSession, matcher.estimate, pa.float64())
    confirm_udf = make_arrow_udf(members.sparkSession, matcher.confirm, pa.bool_())

    def join_both_sides(pairs: DataFrame, *columns: str) -> DataFrame:
        features = sets.select("doc_id", *columns)
        return pairs.join(features, "doc_id").join(
            features.toDF("pivot", *[f"pivot_{name}" for name in columns]), "pivot"
        )

    pairs = members.where("doc_id <> pivot").select("doc_id", "pivot").distinct()
    scored = join_both_sides(pairs, "registers", "n_shingles").withColumn(
        "estimate",
        estimate_udf("registers", "n_shingles", "pivot_registers", "pivot_n_shingles"),
    )
    best_pivots = scored.groupBy("doc_id").agg(
        F.max_by("pivot", "estimate").alias("pivot")
    )
    matches = join_both_sides(best_pivots, "shingles").where(
        confirm_udf("shingles", "pivot_shingles")
    )
    # Grouping by the pivot as well would prevent AQE from splitting the skewed join on a hot pivot key.
    return matches.groupBy(F.col("doc_id").alias("node")).agg(
        F.min("pivot").alias("parent")
    )


def _tile_links(
    members: DataFrame, sets: DataFrame, matcher: JaccardMatcher
) -> DataFrame:
    """Return edges that connect all groups with a matching pair in a shared bucket."""
    tiles = (
        members.join(sets.select("doc_id", "n_shingles", "registers"), "doc_id")
        .withColumn("met", F.explode(F.sequence(F.lit(0), F.col("blocks_to_meet") - 1)))
        .withColumns(
            {
                "low_block": F.least("block", "met"),
                "high_block": F.greatest("block", "met"),
            }
        )
        .drop("met", "blocks_to_meet", "is_crowded")
    )
    candidates = tiles.groupBy(*_TILE_KEYS).applyInArrow(
        lambda tile: matcher.narrow_tile(tile), tiles.schema.toNullable()
    )
    with_shingles = candidates.join(sets.select("doc_id", "shingles"), "doc_id")
    return with_shingles.groupBy(*_TILE_KEYS).applyInArrow(
        lambda tile: matcher.link_tile(tile), "node bigint, parent bigint"
    )
