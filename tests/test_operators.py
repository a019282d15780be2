import itertools
import random
import statistics
from collections import Counter

import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.sql import Window
from pyspark.sql import functions as F

from paymart.operators import frames, joins, ranking
from paymart.operators.allocation import allocate_unknown
from paymart.operators.associations import association_rules
from paymart.operators.kmeans import kmeans
from paymart.operators.median import exact_median
from paymart.operators.ordered import ordered_scan
from paymart.operators.random_walk import compute_stationary_scores
from paymart.operators.sampling import stratified_sample
from tests.comparing import assert_rows_equal, collect_rows
from tests.samples import make_dataframe


class TestFrames:
    def test_literal_rows_preserves_nulls_strings_and_large_integers(self, spark):
        rows = [('"ç\\', 2**62 + 1, True), (None, None, None)]
        assert (
            collect_rows(
                frames.literal_rows(
                    spark, rows, {"a": "string", "b": "bigint", "c": "boolean"}
                )
            )
            == rows
        )

    def test_run_concurrently_finishes_all_actions_before_raising(self, spark):
        finished = []
        with pytest.raises(ZeroDivisionError):
            frames.run_concurrently(
                spark, [lambda: 1 / 0, lambda: finished.append(spark.range(3).count())]
            )
        assert finished == [3]


class TestJoins:
    @pytest.fixture
    def sides(self, spark):
        keys = [7] * 600 + [None] * 300 + list(range(300))
        lookup_rows = [
            (key, f"member {key}") for key in [7, 7, None, *range(0, 400, 2)]
        ]
        return make_dataframe(
            spark, [(key, n % 50) for n, key in enumerate(keys)], key="bigint", n="int"
        ), make_dataframe(spark, lookup_rows, key="int", label="string")

    @pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
    def test_salted_join_matches_plain_join(self, as_if_large, sides, how):
        df, lookup_df = sides
        assert_rows_equal(
            joins.lookup_join(df, lookup_df, ["key"], how),
            df.join(lookup_df, "key", how),
        )

    def test_salting_distributes_hot_key_across_partitions(self, as_if_large, sides):
        joined_df = joins.salted_join(*sides, ["key"]).withColumn(
            "task", F.spark_partition_id()
        )
        rows_per_task = Counter(
            task for key, task in collect_rows(joined_df, "key", "task") if key == 7
        )
        assert max(rows_per_task.values()) < rows_per_task.total() / 2

    def test_fits_broadcast_uses_uncompressed_size(self, spark, configure):
        configure(joins.BROADCAST_LIMIT_SETTING, 10_000)
        assert joins.fits_broadcast(spark.range(100))
        assert not joins.fits_broadcast(
            spark.range(100).withColumn("text", F.repeat(F.lit("x"), 100))
        )


class TestRanking:
    def test_ties_share_rank_and_can_exceed_limit(self, spark):
        df = make_dataframe(
            spark, [("a", n) for n in (9, 9, 8, 7, 6, 5, None)], key="string", n="int"
        )
        top_df = ranking.filter_top_ranks(df, ["key"], "n", 4, "rank")
        assert_rows_equal(
            top_df.select("n", "rank"), [(9, 1), (9, 1), (8, 2), (7, 3), (6, 4)]
        )

    def test_top_k_breaks_ties_by_label_with_nulls_last(self, spark):
        df = make_dataframe(
            spark, [(None, 5), ("b", 5), ("a", 5), ("c", None)], label="string", n="int"
        )
        assert collect_rows(ranking.top_k(df, "n", ["label"], 3), "label") == [
            ("a",),
            ("b",),
            (None,),
        ]

    def test_null_label_counts_toward_limit_but_is_bucketed_as_other(self, spark):
        df = make_dataframe(
            spark, [(None, 9), ("a", 2), ("a", 2), ("b", 3)], label="string", n="int"
        )
        assert_rows_equal(
            ranking.bucket_minor_labels(df, "label", "n", 2),
            [("Other", 9), ("a", 2), ("a", 2), ("Other", 3)],
        )


class TestOrderedScan:
    @pytest.mark.parametrize("keys", [["key"], []], ids=["grouped", "global"])
    def test_matches_window_functions_when_groups_and_ties_span_blocks(
        self, spark, as_if_large, keys
    ):
        rng = random.Random(1)
        rows = [
            (
                rng.choice(["hot"] * 9 + [None] * 5 + [f"k{n}"]),
                rng.choice([1, 2, 2, 2, 2, None, n]),
                n,
                amount,
            )
            for n, amount in enumerate(
                [None] * 100 + [rng.choice([None, 3, -1]) for _ in range(400)]
            )
        ]
        df = make_dataframe(
            spark, rows, key="string", level="int", id="int", amount="int"
        )
        order = [F.desc("level"), "id"]
        window = Window.partitionBy(*keys).orderBy(*order)
        expected_df = df.select(
            "*",
            F.sum("amount").over(window),
            F.lead("amount").over(window),
            F.dense_rank().over(window.orderBy(order[0])),
        )
        actual_df = ordered_scan(
            df,
            keys,
            order,
            running_sum={"s": "amount"},
            next_value={"n": "amount"},
            dense_rank={"r": "level"},
        )
        assert_rows_equal(actual_df, expected_df)

    def test_empty_input(self, spark):
        assert ordered_scan(
            make_dataframe(spark, [], n="int"), [], ["n"], running_sum={"sum": "n"}
        ).isEmpty()


def test_exact_median_matches_statistics_median(spark, as_if_large):
    rng = random.Random(2)
    groups = {
        "spread": [rng.lognormvariate(0, 5) for _ in range(301)],
        "one bin": [1 + rng.random() / 100 for _ in range(400)],
        "middle in two bins": [0.001] * 3 + [1000.0] * 3,
        "copies": [2.5] * 200 + [1.0],
        "too small": [1.0, 2.0],
    }
    pairs = [(key, value) for key, values in groups.items() for value in values]
    df = make_dataframe(spark, pairs, key="string", value="double")
    expected = {
        key: statistics.median(values)
        for key, values in groups.items()
        if len(values) >= 3
    }
    assert (
        dict(
            collect_rows(
                exact_median(df, ["key"], "value", min_rows=3), "key", "median"
            )
        )
        == expected
    )


class TestSampling:
    def test_sample_has_exact_sizes_and_depends_only_on_content_and_seed(self, spark):
        rows = (
            [("big", n % 70) for n in range(500)]
            + [("small", 1), ("small", 1), ("small", None)]
            + [(None, 4)] * 9
        )
        df = make_dataframe(spark, rows, stratum="string", n="int")
        sample = collect_rows(stratified_sample(df, ["stratum"], 5, seed=1))

        sizes = Counter((stratum, stratum_rows) for stratum, _, stratum_rows in sample)
        assert sizes == {("big", 500): 5, ("small", 3): 3, (None, 9): 5}
        assert Counter(row[:2] for row in sample) <= Counter(rows)
        reordered_df = make_dataframe(
            spark, rows[::-1], stratum="string", n="int"
        ).repartition(3)
        assert_rows_equal(
            stratified_sample(reordered_df, ["stratum"], 5, seed=1), sample
        )
        assert Counter(
            collect_rows(stratified_sample(df, ["stratum"], 5, seed=2))
        ) != Counter(sample)

    def test_duplicate_rows_are_sampled_like_distinct_rows(self, spark):
        num_strata = 3000
        df = make_dataframe(
            spark,
            itertools.product(range(num_strata), [0, 0, 0, 1, 2, 3]),
            stratum="int",
            n="int",
        )
        sample = collect_rows(
            stratified_sample(df, ["stratum"], 2, seed=0), "stratum", "n"
        )
        value_counts = Counter(n for _, n in sample)
        duplicate_pair_count = Counter(
            Counter(stratum for stratum, n in sample if n == 0).values()
        )[2]
        assert [value_counts[n] / num_strata for n in range(4)] == pytest.approx(
            [1, 1 / 3, 1 / 3, 1 / 3], abs=0.04
        )
        assert duplicate_pair_count / num_strata == pytest.approx(
            3 / 6 * 2 / 5, abs=0.03
        )


def test_association_rule_thresholds_are_inclusive(spark):
    weighted_rows = [("a", "x", 7), ("a", "y", 7), ("b", "y", 80), ("c & d", "z", 6)]
    baskets_df = make_dataframe(spark, weighted_rows, p="string", q="string", n="int")
    assert_rows_equal(
        association_rules(
            baskets_df, ["p", "q"], "n", min_support=0.07, min_confidence=0.5
        ),
        [
            ("p=a", "q=x", 7, 0.07, 0.5, 0.5 / 0.07),
            ("p=a", "q=y", 7, 0.07, 0.5, 0.5 / 0.87),
            ("q=x", "p=a", 7, 0.07, 1.0, 1 / 0.14),
            ("p=b", "q=y", 80, 0.8, 1.0, 1 / 0.87),
            ("q=y", "p=b", 80, 0.8, 80 / 87, 1 / 0.87),
        ],
    )


class TestRandomWalk:
    EDGES = [
        ("a", "a", 1.0),
        ("a", "b", 3.0),
        ("b", "c", 2.0),
        ("c", "a", -5.0),
        ("d", "a", 4.0),
        ("e", "b", None),
    ]

    def solved(self, damping):
        nodes = "abcde"
        adjacency = np.zeros((5, 5))
        for source, target, weight in self.EDGES:
            adjacency[nodes.index(source), nodes.index(target)] = max(weight or 0, 0)
        adjacency[adjacency.sum(axis=1) == 0] = 1
        transition_matrix = (
            damping * adjacency / adjacency.sum(axis=1, keepdims=True)
            + (1 - damping) / 5
        )
        return dict(
            zip(nodes, np.linalg.matrix_power(transition_matrix, 1024)[0], strict=True)
        )

    @pytest.fixture
    def edges(self, spark):
        return make_dataframe(
            spark, self.EDGES, source="string", target="string", weight="double"
        )

    def test_scores_match_matrix_power(self, edges):
        assert dict(collect_rows(compute_stationary_scores(edges))) == pytest.approx(
            self.solved(0.85), abs=1e-10
        )

    def test_scores_too_large_to_broadcast(self, edges, as_if_large):
        scores_df = compute_stationary_scores(edges, damping=0.2, tolerance=1e-2)
        assert dict(collect_rows(scores_df)) == pytest.approx(
            self.solved(0.2), abs=1e-4
        )

    def test_raises_when_not_converged(self, edges):
        with pytest.raises(ArithmeticError, match="8 steps"):
            compute_stationary_scores(edges, max_steps=8)

    def test_no_edges(self, edges):
        assert compute_stationary_scores(edges.limit(0)).isEmpty()


class TestAllocation:
    def allocate(self, spark, counts, **limits):
        df = make_dataframe(
            spark, counts, table="string", row="string", column="string", n="bigint"
        )
        return {
            row[:3]: row[4]
            for row in collect_rows(
                allocate_unknown(df, "table", "row", "column", "n", **limits)
            )
        }

    def test_raises_when_not_converged(self, spark):
        with pytest.raises(PythonException, match="has not converged"):
            self.allocate(
                spark,
                [("t", "a", "x", 1), ("t", "a", "y", 3), ("t", "a", None, 800)],
                max_steps=1,
            )

    def test_drops_counts_without_matching_cell(self, spark):
        counts = [("t", "a", "x", 1), ("t", "a", "y", 3), ("t", "a", None, 8)]
        counts += [("t", "b", None, 50), ("u", None, None, 5)]
        assert self.allocate(spark, counts) == pytest.approx(
            {("t", "a", "x"): 3, ("t", "a", "y"): 9}
        )

    def test_converges_to_fixed_point_when_unknown_labels_dominate(self, spark):
        rng = random.Random(3)
        coordinates = list(
            itertools.product(["a", "b", "c", None], ["x", "y", "z", None])
        )
        counts = [
            (
                f"t{table}",
                row,
                column,
                int(10 ** rng.uniform(0, 3 if row and column else 10)),
            )
            for table in range(40)
            for row, column in rng.sample(coordinates, 12)
        ]
        estimates = self.allocate(spark, counts)
        reallocated = Counter()
        for table, row, column, count in counts:
            cells = [
                c
                for c in estimates
                if c[0] == table and row in (None, c[1]) and column in (None, c[2])
            ]
            for cell in cells:
                reallocated[cell] += (
                    count * estimates[cell] / sum(estimates[other] for other in cells)
                )
        assert estimates == pytest.approx(dict(reallocated), rel=1e-12)


class TestKmeans:
    def test_finds_separate_clusters_regardless_of_partitioning(self, spark):
        rng = random.Random(4)
        blobs = [
            (blob, [blob * 10 + rng.random(), rng.random()])
            for blob in range(3)
            for _ in range(30)
        ]
        points_df = make_dataframe(spark, blobs, blob="int", vector="array<double>")
        clustered = collect_rows(kmeans(points_df, "vector", 3))
        assert (
            len({(blob, cluster) for blob, _, cluster, _ in clustered})
            == len({row[2] for row in clustered})
            == 3
        )
        assert sorted(
            collect_rows(kmeans(points_df.repartition(5), "vector", 3))
        ) == sorted(clustered)

    @pytest.mark.parametrize("vectors", [[], [[1.0]] * 4, [[0.1], [0.1], [0.1], [0.7]]])
    def test_fewer_distinct_points_than_clusters(self, spark, vectors):
        points_df = make_dataframe(
            spark, [(vector,) for vector in vectors], vector="array<double>"
        )
        clustered = collect_rows(kmeans(points_df, "vector", 3))
        assert len({cluster for _, cluster, _ in clustered}) == len(
            {vector[0] for vector in vectors}
        )
        assert [distance for _, _, distance in clustered] == pytest.approx(
            [0] * len(vectors)
        )
