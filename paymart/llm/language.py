"""Language identification with a byte-level convolutional network trained on the corpus's own labels."""

from collections.abc import Collection
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paymart.llm.byte_cnn import ByteNetwork, TrainingConfig, train_network
from paymart.llm.columns import quoted_col, sanitized_text, with_struct_fields
from paymart.llm.workers import make_arrow_udf, flatten_bytes, iter_text_slices
from paymart.operators.joins import lookup_join
from paymart.sources.scratch import materialize, scratch_scope

UNDETERMINED = "und"
MAX_TRAINING_ROWS = 8_000
MIN_SCORE = 0.4

_EXCERPT_CHARACTERS = 512
_SAMPLING_RANGE = 1 << 52
_PREDICTION_TYPE = pa.struct([("lang_pred", pa.string()), ("score", pa.float64())])


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier and its labels. Model size is independent of corpus size."""

    languages: tuple[str, ...] = ()
    network: ByteNetwork | None = None

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return the most likely language and its probability for each text. Empty texts are undetermined."""
        if self.network is None or not len(texts):
            return pa.array([(UNDETERMINED, 0.0)] * len(texts), _PREDICTION_TYPE)
        probs = np.vstack(
            [
                self.network.classify(*flatten_bytes(_normalize_texts(texts[batch])))
                for batch in iter_text_slices(texts)
            ]
        )
        is_empty = pc.equal(texts, "")
        language = pc.if_else(
            is_empty, UNDETERMINED, pa.array(self.languages).take(probs.argmax(axis=1))
        )
        return pa.StructArray.from_arrays(
            [language, pc.if_else(is_empty, 0.0, probs.max(axis=1))],
            _PREDICTION_TYPE.names,
        )


def train_language_model(
    docs: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    training: TrainingConfig = TrainingConfig(),
    text_column: str = "text",
    label_column: str = "lang",
) -> LanguageModel:
    """Train on labelled rows whose text contains a letter. Return an empty model if there are none.

    Uses a stratified sample of at most `max_rows` rows, roughly balanced across languages, with a 512-character
    excerpt from a pseudo-random offset in each. Sampling is based on a hash of the text, so it is independent of row
    order and partitioning, and duplicate texts count once.
    """
    labelled = docs.select(
        quoted_col(label_column).cast("string").alias("label"),
        sanitized_text(text_column).alias("text"),
    )
    labelled = labelled.where("label IS NOT NULL")
    text_hash = F.pmod(F.xxhash64("text"), F.lit(_SAMPLING_RANGE))
    start = F.pmod(
        text_hash, F.greatest(F.length("text") - _EXCERPT_CHARACTERS + 1, F.lit(1))
    ).cast("int")
    with scratch_scope(docs.sparkSession):
        eligible = labelled.where(_has_letter(F.col("text")))
        label_counts = materialize(
            eligible.groupBy("label").agg(
                F.approx_count_distinct(text_hash).alias("texts")
            )
        )
        rows_per_label = max_rows / max(label_counts.count(), 1)
        ranked = lookup_join(eligible, label_counts, ["label"], "inner").withColumn(
            "turn", text_hash / _SAMPLING_RANGE * F.col("texts")
        )
        excerpts = ranked.where(F.col("turn") < rows_per_label).select(
            "turn",
            "label",
            F.substring("text", start + 1, _EXCERPT_CHARACTERS).alias("excerpt"),
        )
        sample = (
            excerpts.distinct().orderBy(*excerpts.columns).limit(max_rows).collect()
        )

    texts_by_language = {
        label: _normalize_texts(pa.array([row.excerpt for row in rows])).to_pylist()
        for label, rows in groupby(
            sorted(sample, key=lambda row: row.label), key=lambda row: row.label
        )
    }
    if not texts_by_language:
        return LanguageModel()
    return LanguageModel(
        tuple(texts_by_language),
        train_network(list(texts_by_language.values()), training),
    )


def with_language(
    docs: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """Add `lang_pred` and its `score` from 0 to 1, predicted from all windows of the text and no other column.

    Texts that are null or contain no letters get `und` with score 0, as do all texts if the model is empty. Ties go
    to the first language in code point order. Rows are scored independently without a shuffle, so duplicate rows get
    the same result and empty input gives empty output. Existing columns with either name are overwritten.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    predict_udf = make_arrow_udf(
        docs.sparkSession,
        lambda texts: broadcast_model.value.predict(texts),
        _PREDICTION_TYPE,
    )
    text = sanitized_text(text_column)
    return with_struct_fields(
        docs, predict_udf(F.when(_has_letter(text), text).otherwise(""))
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Collection[str] | None = None,
    min_score: float = MIN_SCORE,
    text_column: str = "text",
) -> DataFrame:
    """Keep rows classified as one of `languages` (default: any in the model) with a score of at least `min_score`.

    The default `min_score` accepts text split evenly between two languages. An empty model cannot classify anything,
    so in that case only texts without letters are dropped. All columns are preserved.
    """
    if not model.languages:
        return docs.where(_has_letter(sanitized_text(text_column)))
    wrapped = docs.select(
        F.struct("*").alias("row"), quoted_col(text_column).alias("text")
    )
    allowed_languages = set(model.languages if languages is None else languages) - {
        UNDETERMINED
    }
    is_allowed = F.col("lang_pred").isin(sorted(allowed_languages))
    return (
        with_language(wrapped, model)
        .where(is_allowed & (F.col("score") >= min_score))
        .select("row.*")
    )


def _has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")


def _normalize_texts(texts: pa.Array) -> pa.Array:
    """Convert texts to network input: lowercase UTF-8, padded with spaces to delimit the first and last words."""
    return pc.binary_join_element_wise(
        "", pc.utf8_lower(texts.cast(pa.string())), "", " "
    ).cast(pa.binary())
