import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from paymart.llm import queries
from paymart.llm.crosscheck import statement
from paymart.llm.decision_list import Condition, DecisionList, Rule, learn_decision_list
from paymart.llm.quality_rules import (
    filter_by_quality,
    learn_quality_rules,
    with_quality_verdict,
)
from paymart.llm.text_statistics import COUNT_COLUMNS, with_statistics
from paymart.sources.inputs import read_table
from tests.comparing import assert_matches_sql, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_unchanged,
    documents,
    generate_text,
    add_conflicting_columns,
)
from tests.samples import make_dataframe

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def predict_with_rules(rules: DecisionList, features: dict) -> np.ndarray:
    rule_masks = [rule.covers(features) for rule, _ in rules.rules]
    return np.select(rule_masks, [label for _, label in rules.rules], rules.default)


def labels(spark, *rows):
    return make_dataframe(spark, rows, doc_id="bigint", quality="int")


class TestLearning:
    def sample(self, seed, num_rows):
        features = dict(
            zip("abcd", np.random.default_rng(seed).random((4, num_rows)), strict=True)
        )
        return features, ~(
            (features["a"] > 0.9) | ((features["b"] > 0.6) & (features["c"] <= 0.3))
        )

    def test_recovers_two_rules_from_noisy_labels(self):
        features, train_labels = self.sample(1, 4000)
        rules = learn_decision_list(
            features, train_labels ^ (np.random.default_rng(2).random(4000) < 0.04)
        )
        test_features, test_labels = self.sample(3, 4000)
        assert (predict_with_rules(rules, test_features) == test_labels).mean() > 0.985
        assert (
            len(rules.rules) <= 4
            and max(len(rule.conditions) for rule, _ in rules.rules) <= 4
        )

    def test_learns_no_rules_from_random_labels(self):
        features, _ = self.sample(4, 2000)
        assert (
            learn_decision_list(features, np.random.default_rng(5).random(2000) > 0.2)
            == DecisionList()
        )

    def test_constant_features_predict_majority_label(self):
        assert learn_decision_list({"a": np.ones(9)}, np.arange(9) < 3) == DecisionList(
            default=False
        )

    def test_first_matching_rule_takes_precedence(self, spark):
        narrow_rule = Rule((Condition("a", True, 5), Condition("a", False, 6)))
        broad_rule = Rule((Condition("a", True, 1),))
        rules = DecisionList(((narrow_rule, True), (broad_rule, False)))
        features = {"a": F.col("a")}
        result_df = make_dataframe(spark, [(1,), (6,), (7,)], a="int").select(
            rules.verdict(features), rules.deciding_rule(features)
        )
        assert collect_rows(result_df) == [
            (True, None),
            (True, "a > 5 AND a <= 6"),
            (False, "a > 1"),
        ]
        assert (
            str(rules)
            == "WHEN a > 5 AND a <= 6 THEN True\nWHEN a > 1 THEN False\nELSE True"
        )


class TestStatistics:
    def test_counts_match_hand_computed_values(self, spark):
        stats_df = with_statistics(
            documents(spark, ["a b c d\n \na b c d\n \nÉ#1! a b", "x x x x", None])
        )
        assert collect_rows(stats_df, *COUNT_COLUMNS) == [
            (11, 14, 1, 0, 1, 1, 3, 1, 8),
            (4, 4, 0, 0, 0, 0, 1, 0, 4),
            (0,) * 9,
        ]

    def test_statistics_match_sql_for_edge_case_texts(self, spark, tmp_path):
        distinct_words = [f"w{i}" for i in range(60)]
        boundary_cases = [
            distinct_words[:49],
            distinct_words[:50],
            distinct_words[:45] + distinct_words[:15],
            distinct_words[:44] + distinct_words[:15],
        ]
        docs = documents(
            spark,
            [
                *map(" ".join, boundary_cases),
                *EDGE_CASE_TEXTS,
                generate_text(0, 9000) * 2,
            ],
        )
        pq.write_table(docs.toArrow(), tmp_path / "documents.parquet")
        verdicts_df = with_quality_verdict(
            add_conflicting_columns(docs, "n_words", "kept"), DecisionList()
        )
        assert_matches_sql(
            verdicts_df.select(BASE_COLUMNS), tmp_path, statement("base_statistics")
        )
        assert [row.kept for row in verdicts_df.collect()[:4]] == [
            False,
            True,
            True,
            False,
        ]


class TestDocuments:
    def test_drops_low_quality_documents_and_preserves_columns(self, spark):
        # The low-quality documents are synthetic: ordinary words separated by pipes.
        texts = [
            generate_text(seed, 80).replace(" ", " | " if seed % 4 == 0 else " ")
            for seed in range(60)
        ]
        docs = documents(
            spark, [*texts, texts[1], texts[2], None], [*range(60), 1, None, 60]
        )
        docs = add_conflicting_columns(docs, "kept", "n_words", "quality")
        label_rows = [(seed, int(seed % 4 > 0)) for seed in range(40)] + [
            (0, 1),
            (1, None),
            (None, 0),
            (60, 1),
            (999, 0),
        ]
        retained_rows = filter_by_quality(
            docs, learn_quality_rules(docs, labels(spark, *label_rows))
        ).collect()
        assert [row.doc_id for row in retained_rows] == [
            *(seed for seed in range(60) if seed % 4),
            1,
            None,
        ]
        assert_conflicting_columns_unchanged(
            retained_rows, "kept", "n_words", "quality"
        )

    @pytest.mark.parametrize(
        "texts", [[], [generate_text(1, 60)]], ids=["no documents", "no labels"]
    )
    def test_keeps_all_documents_without_training_data(self, spark, texts):
        docs = documents(spark, texts)
        assert filter_by_quality(
            docs, learn_quality_rules(docs, labels(spark))
        ).count() == len(texts)

    def test_predicts_held_out_labels(self, spark, data_root):
        docs, labels_df = (
            read_table(spark, data_root / "sf0.01", name)
            for name in ("documents", "labels")
        )
        rules = learn_quality_rules(
            docs, labels_df.where("doc_id % 3 > 0"), max_rows=250
        )
        verdicts_df = (
            with_quality_verdict(docs, rules)
            .join(labels_df, "doc_id")
            .where("doc_id % 3 = 0 AND NOT base_failed")
        )
        outcomes = collect_rows(verdicts_df, "kept", "quality")
        assert {quality for _, quality in outcomes} == {0, 1}
        assert (
            np.mean([prediction == quality for prediction, quality in outcomes]) > 0.98
        )

    def test_query_statistics_match_sql(self, spark, data_dir):
        verdicts_df = queries.quality_verdicts(spark, data_dir)
        assert_matches_sql(
            verdicts_df.select(BASE_COLUMNS), data_dir, statement("base_statistics")
        )
