from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_unchanged,
    generate_text,
    add_conflicting_columns,
)
from tests.samples import make_arrow_table, make_dataframe

DOCUMENT_TYPES = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
}
LABEL_TYPES = {"doc_id": "bigint", "quality": "int"}
STAGE_COLUMNS = (
    "score",
    "lang_pred",
    "kept",
    "n_words",
    "component_id",
    "taken",
    "weight",
)


@pytest.fixture
def run_on(spark, tmp_path):
    def run_pipeline(rows, labels):
        docs_df = add_conflicting_columns(
            make_dataframe(spark, rows, **DOCUMENT_TYPES), *STAGE_COLUMNS
        )
        pq.write_table(docs_df.toArrow(), tmp_path / "documents.parquet")
        pq.write_table(
            make_arrow_table(labels, LABEL_TYPES), tmp_path / "labels.parquet"
        )
        return corpus_pipeline.run(spark, str(tmp_path))

    return run_pipeline


def test_tokenizes_clean_documents_and_drops_low_quality_and_duplicate_rows(
    run_on, expected_ids
):
    languages = ["aa", "bb", "bb"] * 15
    clean_rows = [
        (seed, generate_text(seed, 100, language), language, "web")
        for seed, language in enumerate(languages)
    ]
    clean_rows += [
        (50, generate_text(50, 15_000), None, "web"),
        (None, generate_text(51, 100), "aa", None),
    ]
    # Synthetic low-quality text: ordinary words separated by pipes.
    low_quality_rows = [
        (100 + seed, generate_text(100 + seed, 80).replace(" ", " | "), "aa", "web")
        for seed in range(12)
    ]
    duplicate_rows = [
        clean_rows[0],
        (200, clean_rows[1][1], "bb", "web"),
        (201, f"{clean_rows[2][1]} berge", "bb", "mirror"),
    ]
    edge_case_rows = [
        (300 + index, text, None, None) for index, text in enumerate(EDGE_CASE_TEXTS)
    ]
    labels = [(seed, 1) for seed in range(30)] + [(100 + seed, 0) for seed in range(9)]

    rows = run_on(
        clean_rows + low_quality_rows + duplicate_rows + edge_case_rows, labels
    ).collect()
    assert {row.doc_id: (row.ids, row.n_tokens) for row in rows} == {
        doc_id: (expected_ids(text), len(expected_ids(text)))
        for doc_id, text, _, _ in clean_rows
    }
    assert set(Counter(row.doc_id for row in rows).values()) == {1, 2}
    assert_conflicting_columns_unchanged(rows, *STAGE_COLUMNS)


@pytest.mark.parametrize(
    ("stage", "survivors"),
    [
        ("language_id", [None, 1, 2, 3, 4]),
        ("quality_rules", [None, 1, 2, 3]),
        ("near_dedup", [None, 1, 3, 4, 5, 6]),
        ("source_mix", [None, 1, 2, 3, 4]),
        ("bpe_encode", [None, 1, 2, 3, 4, 5, 6]),
    ],
)
def test_each_stage_handles_edge_case_rows_in_isolation(
    spark, tmp_path, stage, survivors
):
    duplicate_row = (1, generate_text(1, 80), "aa", "web")
    rows = [
        (None, generate_text(0, 80), "aa", "web"),
        duplicate_row,
        duplicate_row,
        (2, *duplicate_row[1:]),
    ]
    rows += [
        (3, generate_text(3, 20_000), None, None),
        (4, "short", "aa", "web"),
        (5, "", "aa", "web"),
        (6, None, None, None),
    ]
    docs_df = add_conflicting_columns(
        make_dataframe(spark, rows, **DOCUMENT_TYPES), *STAGE_COLUMNS
    )
    pq.write_table(
        make_arrow_table([(1, 1), (None, 0), (3, None)], LABEL_TYPES),
        tmp_path / "labels.parquet",
    )

    result_df = dict(corpus_pipeline.STAGES)[stage](spark, docs_df, str(tmp_path))
    result_rows = result_df.collect()
    assert {row.doc_id for row in result_rows} == set(survivors)
    assert result_df.dtypes == docs_df.dtypes or stage == "bpe_encode"
    assert_conflicting_columns_unchanged(result_rows, *STAGE_COLUMNS)


def test_handles_empty_input(run_on):
    result_df = run_on([], [])
    assert result_df.isEmpty() and result_df.columns[-2:] == ["ids", "n_tokens"]
