import zlib

import numpy as np
import pytest

from paymart.llm import queries
from paymart.llm.byte_cnn import ByteNetwork, TrainingConfig
from paymart.llm.language import (
    LanguageModel,
    filter_by_language,
    train_language_model,
    with_language,
)
from tests.comparing import collect_rows
from tests.llm.corpus import (
    SYLLABLES,
    assert_conflicting_columns_unchanged,
    documents,
    generate_text,
    add_conflicting_columns,
)
from tests.samples import make_dataframe

FAST_TRAINING = TrainingConfig(filters=8, steps=120)
LABELLED_TEXTS = [
    *[(generate_text(seed, 90, "aa"), "aa") for seed in range(300)],
    *[
        (generate_text(seed, 90, language), language)
        for language in ("bb", "cc")
        for seed in range(8)
    ],
    *[
        (generate_text(0, 90, "bb"), None),
        (None, "dd"),
        ("123 456", "ee"),
        *[(generate_text(0, 90, "aa"), "aa")] * 100,
    ],
]


def train_test_model(spark, rows, partitions=1):
    labelled_df = add_conflicting_columns(
        make_dataframe(spark, rows, text="string", lang="string")
    ).repartition(partitions)
    return train_language_model(labelled_df, max_rows=60, training=FAST_TRAINING)


@pytest.fixture(scope="module")
def model(spark):
    return train_test_model(spark, LABELLED_TEXTS)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    kernels = [rng.normal(size=(width, 256, 3)) for width in (2, 3)]
    network = ByteNetwork(9, kernels, rng.normal(size=(6, 2)), np.zeros(2))
    windows = rng.integers(0, 256, (5, 9), np.uint8)
    labels = np.array([0, 1, 1, 0, 1])

    def compute_loss():
        return -np.log(
            network.classify(windows.ravel(), np.arange(0, 46, 9))[range(5), labels]
        ).mean()

    for param, gradient in zip(
        network.parameters, network.gradients(windows, labels), strict=True
    ):
        delta = 1e-7 * rng.normal(size=param.shape)
        baseline_loss = compute_loss()
        param += delta
        assert compute_loss() - baseline_loss == pytest.approx(
            (gradient * delta).sum(), rel=1e-3
        )
        param -= delta


def test_classifies_unseen_texts_of_any_length_including_rare_languages(spark, model):
    cases = [
        (generate_text("new", num_words, language), language)
        for language in SYLLABLES
        for num_words in (3, 40, 20_000)
    ]
    cases += [(text.upper(), language) for text, language in cases[::3]]
    predictions = collect_rows(
        with_language(documents(spark, [text for text, _ in cases]), model),
        "lang_pred",
        "score",
    )
    assert model.languages == ("aa", "bb", "cc")
    assert [language for language, _ in predictions] == [
        language for _, language in cases
    ]
    assert all(0.8 < score <= 1 for _, score in predictions)


def test_prediction_uses_full_text_not_just_prefix(spark, model):
    (row,) = with_language(
        documents(
            spark, [f"{generate_text(1, 2000, 'aa')} {generate_text(2, 5000, 'bb')}"]
        ),
        model,
    ).collect()
    assert row.lang_pred == "bb" and 0.7 < row.score < 0.85


def test_texts_without_letters_are_undetermined(spark, model):
    docs_df = add_conflicting_columns(
        documents(spark, [None, "", " \n", "12 + 3 😀"]), "score", "lang_pred"
    )
    assert (
        collect_rows(with_language(docs_df, model), "lang_pred", "score")
        == [("und", 0.0)] * 4
    )


def test_training_is_independent_of_row_order_and_partitioning(spark, model):
    retrained_model = train_test_model(spark, LABELLED_TEXTS[::-1], partitions=5)
    assert all(
        map(
            np.array_equal, retrained_model.network.parameters, model.network.parameters
        )
    )


def test_filter_keeps_requested_languages_and_preserves_columns(spark, model):
    multilingual_text = " ".join(
        generate_text(7, 400, language).encode()[:1500].decode(errors="ignore")
        for language in SYLLABLES
    )
    texts = [
        generate_text(5, 30, "aa"),
        generate_text(5, 30, "aa"),
        generate_text(6, 30, "bb"),
        multilingual_text,
        None,
    ]
    docs_df = add_conflicting_columns(
        documents(spark, texts, [1, 1, None, 3, 4]), "score", "lang_pred"
    )
    filtered_rows = filter_by_language(docs_df, model).collect()
    assert [row.doc_id for row in filtered_rows] == [1, 1, None]
    assert_conflicting_columns_unchanged(filtered_rows, "score", "lang_pred")
    assert collect_rows(filter_by_language(docs_df, model, ["bb"]), "doc_id") == [
        (None,)
    ]


def test_handles_empty_training_and_inference_input(spark, model):
    untrained_model = train_test_model(spark, [])
    docs_df = documents(spark, ["words", "123"])
    assert untrained_model == LanguageModel()
    assert (
        collect_rows(with_language(docs_df, untrained_model), "lang_pred")
        == [("und",)] * 2
    )
    assert collect_rows(filter_by_language(docs_df, untrained_model), "text") == [
        ("words",)
    ]
    assert with_language(documents(spark, []), model).collect() == []


def test_query_is_accurate_on_held_out_documents(spark, data_dir, corpus):
    rows = queries.language_predictions(spark, data_dir).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        doc_id: zlib.crc32(b"%d" % doc_id) % 4 == 2 for doc_id in corpus
    }
    assert (
        np.mean(
            [
                row.lang_pred == corpus[row.doc_id]["lang"]
                for row in rows
                if row.held_out
            ]
        )
        > 0.95
    )
