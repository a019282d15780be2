"""Queries that run the operators on the corpus tables in a data directory, using default settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paymart.llm import (
    bpe,
    html_extraction,
    language,
    mixing,
    near_duplicates,
    quality_rules,
    sharding,
    token_files,
)
from paymart.llm.encoders import ID_TYPE, HuggingFaceEncoder, resolve_tokenizer_file
from paymart.operators.joins import lookup_join
from paymart.sources.inputs import read_table
from paymart.sources.scratch import new_scratch_path

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT = 2
SOURCE_WEIGHTS = (3, 1, 2)

_FOLDS = 4
_HELD_OUT_FOLD = 2


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded bytes."""
    encoder = bpe.BytePairEncoder.from_file(resolve_tokenizer_file(RANK_FILE))
    return bpe.round_trip(read_table(spark, sf_dir, "documents"), encoder).select(
        "doc_id",
        _token_count("packed_ids"),
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether deduplication keeps the document."""
    return near_duplicates.near_duplicate_groups(read_table(spark, sf_dir, "documents"))


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's statistics and its result under the base rules and the rules learned from `labels`."""
    docs = read_table(spark, sf_dir, "documents")
    rules = quality_rules.learn_quality_rules(docs, read_table(spark, sf_dir, "labels"))
    return quality_rules.with_quality_verdict(docs, rules).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "rule",
    )


def language_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training to measure accuracy."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % _FOLDS == _HELD_OUT_FOLD
    docs = read_table(spark, sf_dir, "documents").withColumn("held_out", held_out)
    model = language.train_language_model(docs.where("NOT held_out"))
    return language.with_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def page_main_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = html_extraction.with_main_text(read_table(spark, sf_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a mix 1.5 times the size of the corpus."""
    docs = read_table(spark, sf_dir, "documents")
    plan = mixing.plan_mix(docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS))
    return plan.withColumn("first_position", F.get("positions", 0)).drop("positions")


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the documents to size-bounded shards, read them back, and return each document's shard."""
    path = new_scratch_path(spark)
    config = sharding.ShardingConfig()
    directory = sharding.write_shards(
        read_table(spark, sf_dir, "documents"), path, config
    )
    shards = directory.withColumnsRenamed(
        {"n_rows": "shard_rows", "n_bytes": "shard_bytes"}
    )
    stored_docs = sharding.read_shards(spark, path).select(
        "doc_id", config.size().alias("n_bytes"), "shard"
    )
    return lookup_join(stored_docs, shards, ["shard"]).select(
        "doc_id", "n_bytes", *shards.columns
    )


def token_file_contents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents to token files, read them back, and return each one's offset, token count and checksum."""
    path = new_scratch_path(spark)
    encoder = HuggingFaceEncoder(resolve_tokenizer_file(TOKENIZER_FILE))
    docs = read_table(spark, sf_dir, "documents")
    token_files.write_token_files(
        docs, path, encoder, token_files.SequenceLayout(END_OF_DOCUMENT)
    )
    stored_docs = token_files.read_documents(spark, path, packed=True)
    return stored_docs.select(
        "doc_id", "start", _token_count("ids"), F.crc32("ids").alias("ids_crc32")
    )


def _token_count(packed_ids_column: str) -> Column:
    return (
        (F.octet_length(packed_ids_column) / ID_TYPE.itemsize)
        .cast("bigint")
        .alias("n_tokens")
    )
