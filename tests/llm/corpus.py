"""Helpers for building small test corpora. All texts, pages and lists in these tests are synthetic."""

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.samples import make_dataframe

WORD = re.compile(r"[^\x20\x09-\x0D]+")

# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": ["ka", "lo", "mi", "tu", "ne", "sa", "ri", "po"],
    "bb": ["sch", "ün", "ber", "tz", "ach", "ge", "pf", "öl"],
    "cc": ["ж", "ра", "ни", "ко", "ст", "ве", "ду", "ля"],
}

# Deliberately includes control characters, unusual whitespace and a special token literal.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c ",
    "x",
    "12 + 34 = 46!",
    "It's  a\n\ntest,\nisn't it?  ",
    "no\xa0break wide　space \x00\x1c\x85",
    "日本語のテキスト 😀 naïve ÀB",
    "before <|endoftext|> after",
    "=" * 700,
]

# Names that collide with the operators' temporary columns, plus two that need quoting.
CONFLICTING_COLUMNS = [
    "row",
    "id",
    "_id",
    "_record",
    "size",
    "document",
    "_document",
    "_address",
    "count",
    "label",
    "a.b",
    "c`d",
]


def generate_text(seed: object, num_words: int, language: str = "aa") -> str:
    """Generate sentences in a synthetic language. The output is deterministic for a given seed."""
    rng = random.Random(f"{seed}")
    words = (
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 4)))
        for _ in range(num_words)
    )
    return "".join(
        word + rng.choices([" ", ", ", ". ", ".\n"], [30, 2, 2, 1])[0] for word in words
    ).strip()


def documents(
    spark: SparkSession,
    texts: Iterable[str | None],
    ids: Sequence[int | None] | None = None,
) -> DataFrame:
    rows = enumerate(texts) if ids is None else zip(ids, texts, strict=True)
    return make_dataframe(spark, rows, doc_id="bigint", text="string")


def add_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Add `CONFLICTING_COLUMNS` and `extra_columns`, each with its own name as a literal value."""
    return df.withColumns(
        {name: F.lit(name) for name in (*CONFLICTING_COLUMNS, *extra_columns)}
    )


def assert_conflicting_columns_unchanged(rows: Iterable, *extra_columns: str) -> None:
    assert {
        (name, row[name])
        for row in rows
        for name in (*CONFLICTING_COLUMNS, *extra_columns)
    } == {(name, name) for name in (*CONFLICTING_COLUMNS, *extra_columns)}
