from itertools import combinations

import pytest
from pyspark.sql import functions as F

from paymart.llm import fingerprints
from paymart.llm.fingerprints import (
    MAX_DIFFERENCE,
    difference,
    digest,
    likeness,
    with_fingerprint,
)
from tests.comparing import collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_unchanged,
    documents,
    generate_text,
    add_conflicting_columns,
)
from tests.samples import make_dataframe


def decode_bucket_codes(fingerprint: str) -> list[int]:
    high_bits, low_bits = (
        f"{int(fingerprint[start : start + 64], 16):0256b}" for start in (6, 70)
    )
    return [int(high + low, 2) for high, low in zip(high_bits, low_bits, strict=True)]


def reference_difference(left: str, right: str) -> int:
    fields = slice(0, 2), slice(2, 4), slice(4, 5), slice(5, 6)
    checksum_diff, length_diff, *ratio_diffs = (
        abs(int(left[field], 16) - int(right[field], 16)) for field in fields
    )
    body_diff = sum(
        [0, 1, 2, 6][abs(a - b)]
        for a, b in zip(
            decode_bucket_codes(left), decode_bucket_codes(right), strict=True
        )
    )
    return min(
        min(checksum_diff, 1)
        + 6 * min(length_diff, 20)
        + 2 * sum(ratio_diffs)
        + body_diff,
        MAX_DIFFERENCE,
    )


@pytest.fixture
def compare(spark):
    def compare_pairs(metric, pairs):
        pairs_df = make_dataframe(spark, pairs, one="string", other="string")
        return [
            value
            for (value,) in collect_rows(
                pairs_df.select(metric(F.col("one"), F.col("other")))
            )
        ]

    return compare_pairs


def test_counts_six_triplets_per_byte_regardless_of_chunk_size(monkeypatch):
    text = generate_text(0, 300, "bb").encode()
    baseline_counts = fingerprints.count_triplets(text)
    monkeypatch.setattr(fingerprints, "_BYTES_AT_ONCE", 7)
    assert (
        baseline_counts.sum() == 6 * len(text)
        and (fingerprints.count_triplets(text) == baseline_counts).all()
    )


def test_bucket_codes_match_count_quartiles():
    text = generate_text(1, 5000).encode()
    counts = fingerprints.count_triplets(text).tolist()
    quartiles = [sorted(counts)[index] for index in (63, 127, 191)]
    assert decode_bucket_codes(digest(text)) == [
        sum(count > quartile for quartile in quartiles) for count in counts
    ]


def test_difference_matches_reference_and_is_bounded(compare):
    digests = [
        digest((text or "").encode())
        for text in (
            *EDGE_CASE_TEXTS,
            generate_text(1, 50),
            generate_text(2, 9000, "cc"),
        )
    ]
    pairs = [*combinations(digests, 2), ("0" * 134, "f" * 134)]
    actual = compare(difference, [*pairs, (None, digests[0])])
    assert actual == [*(reference_difference(*pair) for pair in pairs), None]
    assert (actual[0], actual[-2]) == (0, MAX_DIFFERENCE)


def test_similarity_decreases_as_more_text_is_replaced(compare):
    text = generate_text(3, 600)
    replacement = generate_text(4, 900, "bb")
    variants = [
        text[: len(text) - num_chars] + replacement[:num_chars]
        for num_chars in (0, 3, 400, 2000, len(text))
    ]
    scores = compare(
        likeness,
        [(digest(text.encode()), digest(variant.encode())) for variant in variants],
    )
    assert (
        scores == sorted(set(scores), reverse=True)
        and scores[0] == 1
        and 0 <= scores[-1] < 0.45
    )


def test_fingerprints_edge_case_long_and_duplicate_rows(spark):
    texts = [*EDGE_CASE_TEXTS, generate_text(5, 40_000), "twice", "twice"]
    docs_df = add_conflicting_columns(
        documents(spark, texts, [None] * len(texts)), "fingerprint"
    )
    rows = with_fingerprint(docs_df).collect()
    assert [row.fingerprint for row in rows] == [
        digest((text or "").encode()) for text in texts
    ]
    assert_conflicting_columns_unchanged(rows)


def test_handles_empty_input(spark):
    assert with_fingerprint(documents(spark, [])).collect() == []
