import random
import string
from itertools import combinations

import numpy as np
import pytest

from paymart.llm import hyperminhash, near_duplicates, queries
from paymart.llm.components import connected_components
from paymart.llm.crosscheck import statement
from paymart.llm.matching import JaccardMatcher
from paymart.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from tests.comparing import assert_matches_sql, assert_rows_equal, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    WORD,
    assert_conflicting_columns_unchanged,
    documents,
    generate_text,
    add_conflicting_columns,
)
from tests.samples import make_dataframe


def shingles_of(text: str | None) -> set[tuple]:
    words = WORD.findall(
        (text or "").translate(
            str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
        )
    )
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, 1))
        if words
    }


def brute_force_groups(texts: list[str | None]) -> list[tuple]:
    shingle_sets, group_ids = list(map(shingles_of, texts)), list(range(len(texts)))
    for left, right in combinations(range(len(texts)), 2):
        num_shared = len(shingle_sets[left] & shingle_sets[right])
        if num_shared and 100 * num_shared >= 75 * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - num_shared
        ):
            min_id, max_id = sorted((group_ids[left], group_ids[right]))
            group_ids = [
                min_id if group_id == max_id else group_id for group_id in group_ids
            ]
    return [
        (doc_id, len(shingle_sets[doc_id]), group_id, group_id == doc_id)
        for doc_id, group_id in enumerate(group_ids)
    ]


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(3)}"
    return " ".join(words)


def make_numbered_words(prefix: str, start: int, stop: int) -> str:
    return " ".join(f"{prefix}{number}" for number in range(start, stop))


class TestSketches:
    def pairs(self, num_shared: int, num_exclusive: int, num_pairs: int):
        rng = np.random.default_rng(num_shared)
        hashes = rng.integers(
            0, 2**64, (num_pairs, num_shared + 2 * num_exclusive), np.uint64
        )
        sides = hashes[:, : num_shared + num_exclusive], hashes[:, num_exclusive:]
        left, right = (
            np.array([hyperminhash.compute_registers(np.sort(row)) for row in side])
            for side in sides
        )
        sizes = np.full(num_pairs, num_shared + num_exclusive)
        return left, sizes, right, sizes

    @pytest.mark.parametrize("own", [1, 5, 40, 2000])
    def test_pairs_at_threshold_share_lsh_band_and_pass_similarity_filter(self, own):
        left, sizes, right, _ = pairs = self.pairs(6 * own, own, 400)
        keys = [
            hyperminhash.band_keys(
                side, JaccardMatcher().band_registers, JaccardMatcher().bands
            )
            for side in (left, right)
        ]
        assert (keys[0] == keys[1]).any(axis=1).all()
        assert hyperminhash.estimate_candidate_similarity(
            *pairs, 0.75
        ).mean() == pytest.approx(0.75, abs=0.01)

    def test_prunes_pairs_far_below_threshold(self):
        assert np.isnan(
            hyperminhash.estimate_candidate_similarity(*self.pairs(400, 300, 200), 0.75)
        ).all()

    def test_expected_collisions_match_observed_for_disjoint_sets(self):
        left, sizes, right, _ = self.pairs(0, 3000, 120)
        collisions = (left[:, None] == right[None]).sum(axis=2).mean()
        assert hyperminhash.expected_collisions(sizes, sizes)[0] == pytest.approx(
            collisions, rel=0.15
        )


class TestGroups:
    def test_matches_brute_force_for_multi_tile_clusters_chains_and_boundary_cases(
        self, spark, as_if_large
    ):
        rng = random.Random(1)
        base_text = generate_text("crowd", 150)
        boilerplate = generate_text("notice", 40)
        long_text = generate_text("long", 12_000)
        texts = [
            *EDGE_CASE_TEXTS * 2,
            *[
                apply_random_edits(base_text, rng.randint(0, 7), rng)
                for _ in range(160)
            ],
            *[
                f"{boilerplate} {generate_text(seed, rng.randint(2, 20))}"
                for seed in range(40)
            ],
            *[
                make_numbered_words("chain", 8 * step, 8 * step + 100)
                for step in range(20)
            ],
            *[
                make_numbered_words("exact", 0, 104),
                make_numbered_words("exact", 0, 79),
                make_numbered_words("under", 0, 104),
                make_numbered_words("under", 0, 78),
            ],
            *[
                "Two  WORDS",
                "two\nwords",
                "words two",
                "École",
                "école",
                long_text,
                apply_random_edits(long_text, 200, rng),
            ],
        ]
        rng.shuffle(texts)
        groups_df = near_duplicate_groups(
            documents(spark, texts).repartition(3), block_documents=16
        )
        assert_rows_equal(groups_df, brute_force_groups(texts))

    def test_groups_templated_texts_without_pairwise_comparison(
        self, spark, monkeypatch
    ):
        def spy_tile_links(members_df, *args):
            tile_input_counts.append(members_df.count())
            return original_tile_links(members_df, *args)

        tile_input_counts = []
        original_tile_links = near_duplicates._tile_links
        monkeypatch.setattr(near_duplicates, "_tile_links", spy_tile_links)
        template = generate_text("template", 124)
        texts = [
            f"{template} {make_numbered_words(f'own{seed}-', 0, 45 - seed % 30)}"
            for seed in range(400)
        ]
        assert_rows_equal(
            near_duplicate_groups(documents(spark, texts), block_documents=16),
            brute_force_groups(texts),
        )
        # The template's buckets have thousands of members. Only pairs whose non-template registers
        # collide by chance still need pairwise comparison.
        assert tile_input_counts[0] < 100

    def test_keeps_one_row_per_group_and_preserves_columns(self, spark):
        text_a, text_b, text_c = (generate_text(seed, 60) for seed in range(3))
        rows = [
            (5, text_a),
            (3, text_a),
            (3, text_a),
            (None, text_a),
            (None, text_a),
            (7, text_b),
            (7, text_c),
            (9, text_c),
            (11, None),
        ]
        ids, texts = zip(*rows, strict=True)
        deduplicated_rows = drop_near_duplicates(
            add_conflicting_columns(documents(spark, texts, ids), "kept", "n_shingles")
        ).collect()
        assert_rows_equal(
            [row[:2] for row in deduplicated_rows],
            [
                (3, text_a),
                (None, text_a),
                (None, text_a),
                (7, min(text_b, text_c)),
                (11, None),
            ],
        )
        assert_conflicting_columns_unchanged(deduplicated_rows, "kept", "n_shingles")

    def test_query_matches_all_pairs_comparison(self, spark, data_dir):
        assert_matches_sql(
            queries.near_duplicate_groups(spark, data_dir),
            data_dir,
            statement("near_duplicate_groups"),
        )

    def test_handles_empty_input(self, spark):
        assert collect_rows(near_duplicate_groups(documents(spark, []))) == []


def test_connected_components_of_shuffled_path_and_star_with_max_id_hub(spark):
    path = random.Random(2).sample(range(40), 40)
    edges = [
        *zip(path, path[1:], strict=False),
        *[(999, leaf) for leaf in range(100, 130)],
        (500, 500),
        (100, 999),
    ]
    assert_rows_equal(
        connected_components(
            make_dataframe(spark, edges, one="bigint", other="bigint")
        ),
        [(node, 0) for node in range(1, 40)]
        + [(node, 100) for node in (*range(101, 130), 999)],
    )
