import pyarrow.parquet as pq
import pytest

from paymart.llm import queries
from paymart.llm.sharding import (
    ShardingConfig,
    build_directory,
    read_shards,
    with_shard,
    write_shards,
)
from tests.comparing import assert_rows_equal, collect_rows
from tests.llm.corpus import (
    assert_conflicting_columns_unchanged,
    documents,
    add_conflicting_columns,
)

SMALL_SHARD_CONFIG = ShardingConfig(max_bytes=500)


def reference_split(rows: list[tuple[str, int]], prefix: str = "") -> list[tuple]:
    """Compute the expected shards by recursively splitting (address bits, size) rows on the next bit."""
    total_bytes = sum(size for _, size in rows)
    if (
        total_bytes <= SMALL_SHARD_CONFIG.max_bytes
        or len({bits for bits, _ in rows}) == 1
    ):
        return (
            [
                (
                    f"s{prefix}",
                    len(rows),
                    total_bytes,
                    total_bytes > SMALL_SHARD_CONFIG.max_bytes,
                )
            ]
            if rows
            else []
        )
    buckets = {bit: [row for row in rows if row[0][len(prefix)] == bit] for bit in "01"}
    return [
        shard
        for bit, bucket in buckets.items()
        for shard in reference_split(bucket, prefix + bit)
    ]


def test_only_oversized_buckets_are_split(spark, as_if_large):
    regular_rows = [(doc_id, "x" * (doc_id % 90)) for doc_id in range(300)]
    hot_key_rows = [(7, f"text {i:030}") for i in range(150)]
    edge_case_rows = [
        (None, None),
        (None, "no id"),
        (1000, "é" * 100_000),
        *[(1001, "r" * 300)] * 2,
    ]
    ids, texts = zip(*regular_rows, *hot_key_rows, *edge_case_rows, strict=True)
    docs = documents(spark, texts, ids)
    directory = build_directory(docs, SMALL_SHARD_CONFIG)

    assignments = collect_rows(
        with_shard(docs, directory, SMALL_SHARD_CONFIG),
        SMALL_SHARD_CONFIG.address(),
        SMALL_SHARD_CONFIG.size(),
        "shard",
    )
    expected = reference_split(
        [(f"{address:062b}", size) for address, size, _ in assignments]
    )
    assert_rows_equal(
        directory.select("shard", "n_rows", "n_bytes", "oversized"), expected
    )
    assert sorted(size for _, _, size, oversized in expected if oversized) == [
        600,
        200_000,
    ]
    assert len(assignments) == len(ids) and all(
        f"s{address:062b}".startswith(shard) for address, _, shard in assignments
    )


def test_adding_rows_reassigns_only_overflowing_shards(spark):
    def assign_shards(count):
        docs = documents(spark, ["x" * 50] * count)
        return dict(
            collect_rows(
                with_shard(
                    docs, build_directory(docs, SMALL_SHARD_CONFIG), SMALL_SHARD_CONFIG
                ),
                "doc_id",
                "shard",
            )
        )

    before = assign_shards(200)
    after = assign_shards(215)
    assert all(after[doc_id].startswith(shard) for doc_id, shard in before.items())
    assert 0 < sum(after[doc_id] != shard for doc_id, shard in before.items()) < 100


@pytest.mark.parametrize(
    ("count", "least_files"),
    [(0, 0), (10, 1), (30, 3)],
    ids=["empty", "exactly full", "several"],
)
def test_writes_one_file_per_shard_with_all_columns(
    spark, tmp_path, count, least_files
):
    docs = add_conflicting_columns(
        documents(spark, ["x" * 50] * count), "shard", "depth"
    )
    directory = write_shards(docs, str(tmp_path), SMALL_SHARD_CONFIG)
    rows = read_shards(spark, str(tmp_path)).collect()
    assert sorted(row.doc_id for row in rows) == list(range(count))
    partition_dirs = sorted(
        file.parent.name for file in tmp_path.glob("shards/*/*.parquet")
    )
    assert partition_dirs == sorted(
        f"shard={name}" for (name,) in collect_rows(directory, "shard")
    )
    assert len(partition_dirs) == least_files or len(partition_dirs) > least_files > 1
    if rows:
        assert_conflicting_columns_unchanged(rows, "depth")


def test_oversized_shard_of_duplicates_is_written_to_multiple_files(spark, tmp_path):
    text_expr = "IF(id % 3 = 0, repeat('x', 50), lpad(id, 50, '0')) AS text"
    source_df = spark.range(0, 300, 1, 10).selectExpr(
        "id AS doc_id", "'web' AS source", text_expr
    )
    docs = add_conflicting_columns(source_df, "_task", "_pages")
    directory = write_shards(
        docs, str(tmp_path), ShardingConfig(max_bytes=500, key_column="source")
    )
    ((oversized_shard, row_count),) = collect_rows(
        directory.where("oversized"), "shard", "n_rows"
    )
    assert row_count == 100
    assert [
        pq.read_metadata(file).num_rows
        for file in tmp_path.glob(f"shards/shard={oversized_shard}/*.parquet")
    ] == [10] * 10

    stored_df = read_shards(spark, str(tmp_path))
    assert stored_df.columns == [*docs.columns, "shard"]
    assert sorted(row[:-1] for row in stored_df.collect()) == sorted(
        map(tuple, docs.collect())
    )


def test_query_round_trips_all_documents(spark, data_dir, corpus):
    result_df = queries.document_shards(spark, data_dir).select("doc_id", "n_bytes")
    assert_rows_equal(
        result_df,
        [(doc_id, len(row["text"].encode())) for doc_id, row in corpus.items()],
    )
