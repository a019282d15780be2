"""Document-level text statistics used by the quality rules."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from paymart.llm.columns import sanitized_text, with_struct_fields
from paymart.llm.workers import make_arrow_udf

_REPEAT_WINDOW = 3

# The characters counted by each statistic. All are ASCII, so they can be counted as bytes.
_CHARACTER_CLASSES = {
    "n_symbols": b"#*$%&|<>",
    "n_capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "n_digits": b"0123456789",
    "n_exclamations": b"!",
}
# Leading bytes of word characters: everything except whitespace and UTF-8 continuation bytes.
_WORD_CHARACTER_STARTS = [
    value
    for value in range(256)
    if not bytes([value]).isspace() and value & 0xC0 != 0x80
]
_CLASS_MASKS = np.array(
    [
        np.isin(np.arange(256), list(members))
        for members in (_WORD_CHARACTER_STARTS, *_CHARACTER_CLASSES.values())
    ],
    int,
)

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    *_CHARACTER_CLASSES,
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)


def with_statistics(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Add the following counts, overwriting columns with the same names. Words are split on ASCII whitespace.

    | `n_words`, `word_chars` | Words, and the code points in them                                   |
    | `n_symbols`             | The characters # * $ % & < > and the vertical bar                    |
    | `n_capitals`, `n_digits`, `n_exclamations` | A to Z, 0 to 9, and exclamation marks             |
    | `n_lines`, `n_dup_lines` | Non-blank lines, and those that duplicate an earlier line           |
    | `n_repeat_words`        | Words in a trigram that occurs more than once in the text            |

    All counts are zero for null or empty text. Rows are neither shuffled nor dropped.
    """

    def count_batch(texts: pa.Array) -> pa.Array:
        counts = np.array(
            [
                _compute_text_counts(text.as_py())
                for text in texts.cast(pa.large_binary())
            ],
            np.int64,
        )
        return pa.StructArray.from_arrays(
            list(counts.reshape(-1, len(COUNT_COLUMNS)).T), COUNT_COLUMNS
        )

    statistics_udf = make_arrow_udf(
        docs.sparkSession,
        count_batch,
        pa.struct([(name, pa.int64()) for name in COUNT_COLUMNS]),
    )
    return with_struct_fields(docs, statistics_udf(sanitized_text(text_column)))


def _compute_text_counts(text: bytes) -> list[int]:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    char_counts = _CLASS_MASKS @ np.bincount(
        np.frombuffer(text, np.uint8), minlength=256
    )
    return [
        len(words),
        *char_counts.tolist(),
        len(lines),
        len(lines) - len(set(lines)),
        _count_repeated_words(words),
    ]


def _count_repeated_words(words: list[bytes]) -> int:
    ngrams = zip(*[words[offset:] for offset in range(_REPEAT_WINDOW)], strict=False)
    first_seen = np.fromiter(map({}.setdefault, ngrams, range(len(words))), np.int64)
    repeat_indices = np.flatnonzero(first_seen != np.arange(len(first_seen)))
    repeat_mask = np.zeros(len(words), bool)
    repeat_mask[
        np.append(repeat_indices, first_seen[repeat_indices])[:, None]
        + np.arange(_REPEAT_WINDOW)
    ] = True
    return int(np.count_nonzero(repeat_mask))
