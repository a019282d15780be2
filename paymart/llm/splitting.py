"""The pre-tokenization regex that splits text into pieces for byte-level BPE to encode independently."""

import re
import sys
from functools import cache

import numpy as np
import tiktoken

_SURROGATES = slice(0xD800, 0xE000)
_SINGLE_BYTES = {bytes([value]): value for value in range(256)}


@cache
def split_pattern() -> re.Pattern:
    """Return the pre-tokenization regex for the rank files, with explicit letter, number and whitespace ranges.

    What counts as a letter depends on the regex engine's Unicode version, and engines differ by thousands of
    characters. Model input is tokenized with tiktoken, so the three character classes are derived from its tables.
    """
    letter, number, space = map(_class_ranges, (r"\p{L}", r"\p{N}", r"\s"))
    return re.compile(
        f"'s|'t|'re|'ve|'m|'ll|'d| ?[{letter}]+| ?[{number}]+| ?[^{space}{letter}{number}]+"
        f"|[{space}]+(?![^{space}])|[{space}]+"
    )


def _class_ranges(name: str) -> str:
    """Return a character class as code point ranges, found by matching it against all characters with tiktoken."""
    all_chars = (
        np.delete(np.arange(sys.maxunicode + 1, dtype="<u4"), _SURROGATES)
        .tobytes()
        .decode("utf-32-le")
    )
    encoding = tiktoken.Encoding(
        name, pat_str=f"{name}+", mergeable_ranks=_SINGLE_BYTES, special_tokens={}
    )
    code_points = np.frombuffer(
        bytes(encoding.encode_ordinary(all_chars)).decode().encode("utf-32-le"), "<u4"
    )
    runs = np.split(code_points, np.flatnonzero(np.diff(code_points) > 1) + 1)
    return "".join(rf"\U{run[0]:08x}-\U{run[-1]:08x}" for run in runs)
