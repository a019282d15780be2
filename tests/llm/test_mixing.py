import random
from collections import Counter

import pytest

from paymart.llm import queries
from paymart.llm.crosscheck import statement
from paymart.llm.mixing import MixConfig, assign_cyclic_weights, mix, plan_mix
from tests.comparing import assert_matches_sql, assert_rows_equal
from tests.llm.corpus import (
    assert_conflicting_columns_unchanged,
    add_conflicting_columns,
)
from tests.samples import make_dataframe

TOKEN_SIZE_RECIPE = MixConfig(size_column="tokens")


def weights(spark, *rows):
    return make_dataframe(spark, rows, source="string", weight="double")


def make_source_documents(spark, *rows):
    return make_dataframe(spark, rows, doc_id="bigint", source="string", text="string")


@pytest.fixture(scope="module")
def sized_rows():
    """Return documents of 5 or 15 tokens from three sources totalling 6000, 3000 and 1000 tokens."""
    sources = ["hot"] * 600 + ["mid"] * 300 + [None] * 100
    return [
        (doc_id, source, 5 + doc_id % 2 * 10) for doc_id, source in enumerate(sources)
    ]


def collect_mix_plan(spark, rows):
    docs_df = make_dataframe(
        spark, rows, doc_id="bigint", source="string", tokens="int"
    )
    return plan_mix(
        docs_df,
        weights(spark, ("hot", 2.0), ("mid", 1.0), (None, 5.0)),
        TOKEN_SIZE_RECIPE,
    ).collect()


@pytest.fixture(scope="module")
def plan(spark, sized_rows):
    return collect_mix_plan(spark, sized_rows)


def test_redistributes_capped_source_shortfall_by_weight(plan):
    targets = {row.source: row.target for row in plan}
    sampled_tokens = Counter()
    for row in plan:
        sampled_tokens[row.source] += row.taken
    assert targets == pytest.approx({None: 2000, "hot": 26_000 / 3, "mid": 13_000 / 3})
    assert dict(sampled_tokens) == pytest.approx(targets, abs=20)
    assert 15_000 - 15 < sampled_tokens.total() <= 15_000
    assert {row.taken / row.size for row in plan} == {1, 2}


def test_every_schedule_prefix_matches_target_proportions(plan):
    schedule = sorted((position, row) for row in plan for position in row.positions)
    assert [position for position, _ in schedule] == list(range(len(schedule)))
    cumulative_tokens, finish_times = Counter(), []
    for _, row in schedule:
        cumulative_tokens[row.source] += row.size
        finish_times.append(cumulative_tokens[row.source] / row.target)
        assert (
            abs(
                cumulative_tokens[row.source]
                - cumulative_tokens.total() * row.target / 15_000
            )
            < 30
        )
    assert finish_times == sorted(finish_times)

    hot_ids = [row.doc_id for _, row in schedule if row.source == "hot"]
    assert (
        sorted(hot_ids[:600]) == list(range(600)) != hot_ids[:600]
        and hot_ids[600:650] != hot_ids[:50]
    )


def test_plan_is_independent_of_row_order_and_partitioning(
    spark, plan, sized_rows, as_if_large
):
    assert_rows_equal(
        collect_mix_plan(spark, random.Random(1).sample(sized_rows, len(sized_rows))),
        plan,
    )


def test_mix_upsamples_edge_case_rows_and_preserves_columns(spark):
    long_text = "word " * 50_000
    included_rows = [
        (None, None, "no id"),
        *[(1, "a", "twice over")] * 2,
        (1, "a", "same id"),
        (2, "a", long_text),
    ]
    excluded_rows = [
        (3, "a", None),
        (4, "a", " \n"),
        (5, "unlisted", "text"),
        (6, "weightless", "text"),
    ]
    docs_df = add_conflicting_columns(
        make_source_documents(spark, *included_rows, *excluded_rows),
        "weight",
        "positions",
        "place",
    )
    weights_df = weights(
        spark,
        ("a", 1.0),
        ("a", 3.0),
        (None, 1.0),
        ("weightless", 0.0),
        ("absent", 9.0),
        ("b", None),
    )
    rows = mix(
        docs_df,
        weights_df,
        MixConfig(budget_share=9, max_epochs=3),
        position_column="place",
    ).collect()
    assert_rows_equal([row[:3] for row in rows], included_rows * 3)
    assert {row.place for row in rows} == set(range(12))
    assert_conflicting_columns_unchanged(rows, "weight", "positions")


def test_assigns_cyclic_weights_in_code_point_order_with_nulls_last(spark):
    docs_df = make_source_documents(
        spark,
        *[(1, source, "") for source in (None, "é", "b", "a", "Z", "a", "😀", "￮")],
    )
    assert_rows_equal(
        assign_cyclic_weights(docs_df, (3, 1, 2)),
        [
            ("Z", 3.0),
            ("a", 1.0),
            ("b", 2.0),
            ("é", 3.0),
            ("￮", 1.0),
            ("😀", 2.0),
            (None, 3.0),
        ],
    )


def test_handles_empty_input(spark):
    assert plan_mix(make_source_documents(spark), weights(spark)).collect() == []


def test_query_targets_match_iterative_redistribution(spark, data_dir):
    plan_df = queries.source_mix(spark, data_dir)
    assert_matches_sql(
        plan_df.select("doc_id", "size", "source_size", "target"),
        data_dir,
        statement("mix_targets"),
    )
