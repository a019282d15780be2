"""Corpus preprocessing pipeline: language ID, quality filtering, deduplication, source mixing and tokenization.

Each stage takes (spark, docs, sf_dir) and processes the full text of every document from the previous stage. All
stages but the last return their input columns unchanged, including any extra columns, regardless of their names.
Every stage returns an empty DataFrame for empty input.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paymart.llm import bpe, language, mixing, near_duplicates, quality_rules
from paymart.llm.encoders import resolve_tokenizer_file
from paymart.llm.queries import RANK_FILE, SOURCE_WEIGHTS
from paymart.sources.inputs import read_table
from paymart.sources.scratch import materialize_scoped


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents detected as one of the corpus's labelled languages.

    Texts that are null or contain no letters are dropped. The filter depends only on the text, so a null label has
    no effect and duplicate rows get the same result. If no row is labelled, all texts containing a letter are kept.
    """
    return language.filter_by_language(docs, language.train_language_model(docs))


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the base rules and the rules learned from the `labels` table in `sf_dir`.

    Null and empty texts are dropped. The filter depends only on the text, so duplicate rows get the same result.
    If no document is labelled, only the base rules apply.
    """
    rules = quality_rules.learn_quality_rules(docs, read_table(spark, sf_dir, "labels"))
    return quality_rules.filter_by_quality(docs, rules)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the lowest id in each cluster of exact and near duplicates.

    Identical rows are kept once. Documents with no words or no id are never treated as duplicates and are all kept.
    """
    return near_duplicates.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight, returning each one zero, one or two times.

    Null counts as a separate source, documents with no words are never sampled, and duplicate rows are sampled
    equally often.
    """
    return mixing.mix(docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace `text` with token `ids` and `n_tokens` in every row, including duplicates. Null text has no tokens.

    Existing columns with either name are overwritten.
    """
    encoded = bpe.encode(
        docs, bpe.BytePairEncoder.from_file(resolve_tokenizer_file(RANK_FILE))
    )
    return encoded.withColumn("n_tokens", F.size("ids").cast("bigint")).drop("text")


STAGES = [
    ("language_id", identify_language),
    ("quality_rules", filter_quality),
    ("near_dedup", drop_near_duplicates),
    ("source_mix", mix_sources),
    ("bpe_encode", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_scoped(spark, partial(stage, spark, docs, sf_dir))
    return docs
