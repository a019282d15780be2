"""Locality-sensitive text digests based on the quartiles of byte-triplet counts (adapted from Oliver et al., 2013).

A five-byte window slides over the UTF-8 text, and six triplets per window are hashed into 256 buckets. The digest
encodes the quartile of each bucket's count, so similar texts have similar digests. Layout, in hex digits:

| 2      | text checksum                                                 |
| 2      | log-scaled text length                                        |
| 2      | quartile ratios Q1/Q3 and Q2/Q3, scaled to 0-15               |
| 64, 64 | high bits, then low bits, of the 256 quartile codes           |
"""

import math
import zlib
from functools import reduce
from itertools import combinations
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paymart.llm.columns import sanitized_text
from paymart.llm.workers import make_arrow_udf

# For unrelated texts, the quartile codes contribute a distance of about 420 and the headers up to 180 more.
MAX_DIFFERENCE = 600

_BUCKETS = 256
_WINDOW = 5
_BYTES_AT_ONCE = 1 << 16
_LENGTH_STEP = 1.2
_HEADER_DIGITS = 6
_PLANE_DIGITS = _BUCKETS // 4
_DIGITS_PER_WORD = 8

# A triplet is the window's last byte plus two earlier bytes. Each pair of offsets has its own odd multiplier.
_FIRST, _SECOND = np.array(list(combinations(range(_WINDOW - 1), 2))).T
_MULTIPLIERS = np.array(
    [[pow(0x9E3779B1, i + 1, 1 << 32)] for i in range(len(_FIRST))], np.uint32
)


def with_fingerprint(
    docs: DataFrame, text_column: str = "text", output: str = "fingerprint"
) -> DataFrame:
    """Add a column with the digest of each row's full text. Does not shuffle.

    There is no minimum text length. Null is treated as empty, and identical texts have identical digests. All rows
    and other columns are preserved; an existing column named `output` is overwritten.
    """

    def compute_digests(texts: pa.Array) -> pa.Array:
        return pa.array(
            [digest(text.as_py()) for text in texts.cast(pa.large_binary())],
            pa.string(),
        )

    return docs.withColumn(
        output,
        make_arrow_udf(docs.sparkSession, compute_digests, pa.string())(
            sanitized_text(text_column)
        ),
    )


def difference(left: Column, right: Column) -> Column:
    """Return the distance between two digests, capped at `MAX_DIFFERENCE`, or null if either is null.

    The distance is 0 only for identical digests. Each bucket contributes the absolute difference of its two quartile
    codes, doubled when one is the lowest quartile and the other the highest.
    """

    def parse_hex(start: int, digits: int) -> list[Column]:
        return [
            F.conv(F.substring(side, start + 1, digits), 16, 10).cast("bigint")
            for side in (left, right)
        ]

    def header_distance(start: int, digits: int, weight: int, max_delta: int) -> Column:
        left_value, right_value = parse_hex(start, digits)
        return weight * F.least(F.abs(left_value - right_value), F.lit(max_delta))

    def code_distance(start: int) -> Column:
        left_high, right_high = parse_hex(_HEADER_DIGITS + start, _DIGITS_PER_WORD)
        left_low, right_low = parse_hex(
            _HEADER_DIGITS + _PLANE_DIGITS + start, _DIGITS_PER_WORD
        )
        high_xor = left_high.bitwiseXOR(right_high)
        low_xor = left_low.bitwiseXOR(right_low)
        two_apart = high_xor.bitwiseAND(F.bitwise_not(low_xor))
        three_apart = high_xor.bitwiseAND(low_xor).bitwiseAND(
            F.bitwise_not(left_high.bitwiseXOR(left_low))
        )
        return (
            F.bit_count(low_xor)
            + 2 * F.bit_count(two_apart)
            + 5 * F.bit_count(three_apart)
        )

    checksum = header_distance(0, 2, weight=1, max_delta=1)
    length = header_distance(2, 2, weight=6, max_delta=20)
    ratios = [header_distance(start, 1, weight=2, max_delta=15) for start in (4, 5)]
    total = reduce(
        add,
        [
            checksum,
            length,
            *ratios,
            *map(code_distance, range(0, _PLANE_DIGITS, _DIGITS_PER_WORD)),
        ],
    )
    return F.when(
        left.isNotNull() & right.isNotNull(), F.least(total, F.lit(MAX_DIFFERENCE))
    )


def likeness(left: Column, right: Column) -> Column:
    """Convert the `difference` of two digests to a similarity score from 0 to 1, where 1 means identical."""
    return 1 - difference(left, right) / MAX_DIFFERENCE


def digest(text: bytes) -> str:
    """Compute the hex digest of a single text."""
    counts = count_triplets(text)
    quartiles = np.sort(counts)[_BUCKETS // 4 - 1 : -1 : _BUCKETS // 4]
    codes = np.searchsorted(quartiles, counts).astype(np.uint8)
    q1, q2, q3 = quartiles.tolist()
    ratios = 15 * q1 // max(q3, 1) << 4 | 15 * q2 // max(q3, 1)
    header = bytes(
        [zlib.crc32(text) & 0xFF, int(math.log(len(text) + 1, _LENGTH_STEP)), ratios]
    )
    return (header + np.packbits([codes >> 1, codes & 1]).tobytes()).hex()


def count_triplets(text: bytes) -> np.ndarray:
    """Count byte triplets per hash bucket. The text is left-padded with zeros so that every byte ends a window."""
    padded = np.frombuffer(bytes(_WINDOW - 1) + text, np.uint8)
    counts = np.zeros(_BUCKETS, np.int64)
    for start in range(0, len(text), _BYTES_AT_ONCE):
        stop = min(start + _BYTES_AT_ONCE, len(text))
        windows = np.array(
            [padded[start + offset : stop + offset] for offset in range(_WINDOW)],
            np.uint32,
        )
        hashes = (
            windows[_FIRST] << 16 | windows[_SECOND] << 8 | windows[-1]
        ) * _MULTIPLIERS
        hashes = (hashes ^ hashes >> 15) * _MULTIPLIERS
        counts += np.bincount((hashes >> 24).ravel(), minlength=_BUCKETS)
    return counts
