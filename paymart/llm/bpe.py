"""Byte-level BPE for document DataFrames: encoding, decoding, and incremental updates of stored token ids.

All transformations are row-wise and need no shuffle. Duplicate rows are preserved, empty input gives empty output, and
other columns pass through, except that the output replaces a column of the same name. Texts are never truncated.
"""

from __future__ import annotations

import base64
import re
import struct
from collections.abc import Iterable, Mapping
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paymart.llm.columns import quoted_col, sanitized_text, with_struct_fields
from paymart.llm.encoders import CachingWordEncoder, packed_ids, find_word_boundaries
from paymart.llm.prefix_table import MergeRules, PrefixTable
from paymart.llm.splitting import split_pattern
from paymart.llm.workers import (
    make_arrow_udf,
    split_bytes,
    flatten_bytes,
    list_offsets,
    make_text_udf,
    iter_text_slices,
)

_IDS_TYPE = pa.list_(pa.int32())
_ROUND_TRIP_TYPE = pa.struct([("packed_ids", pa.binary()), ("decoded", pa.binary())])
_UNKNOWN_TOKEN = "\N{REPLACEMENT CHARACTER}".encode()


class BytePairEncoder(CachingWordEncoder):
    """A byte-level BPE encoder in which each token's rank is both its id and its merge order."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        if any(bytes([value]) not in ranks for value in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for every single byte"
            )
        super().__init__(max(ranks.values()) + 1)
        self.ranks = dict(ranks)

    @classmethod
    def from_file(cls, path: str | Path) -> BytePairEncoder:
        """Load a rank file with one Base64-encoded token and its rank per line."""
        lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    def __reduce__(self) -> tuple:
        """Serialize only the ranks and the split pattern for the executors; each worker builds its own caches."""
        return type(self), (self.ranks,), {"_splitter": self._splitter}

    @cached_property
    def rules(self) -> MergeRules:
        """The vocabulary's merge rules, used to build a `PrefixTable`."""
        return MergeRules(self.ranks)

    def encode(self, text: str) -> list[int]:
        """Encode one text as token ids. A piece in the vocabulary becomes one token, even if no merges produce it."""
        ids = []
        for piece in map(str.encode, self._splitter.findall(text)):
            ids += map(
                self.ranks.get,
                (
                    [piece]
                    if piece in self.ranks
                    else PrefixTable(self.rules, piece).tokens()
                ),
            )
        return ids

    def encode_words(self, words: list[bytes]) -> Iterable[bytes]:
        for word in words:
            ids = self.encode(word.decode())
            yield struct.pack(f"<{len(ids)}i", *ids)

    def decode_lists(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to bytes."""
        data, token_offsets = flatten_bytes(self._tokens_of(id_lists.flatten()))
        return split_bytes(data, token_offsets[list_offsets(id_lists)]).cast(
            pa.binary()
        )

    def edit(
        self, ids: pa.Array, start: int | None, delete_count: int, inserted_text: str
    ) -> list[int]:
        """Return the ids after an edit at code point `start` (None appends), re-encoding only the affected words."""
        data, token_offsets = flatten_bytes(self._tokens_of(ids))
        character_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
        start = len(character_offsets) if start is None else max(start, 0)
        begin, end = character_offsets.take(
            [start, start + max(delete_count, 0)], mode="clip"
        )

        bounds = np.intersect1d(
            find_word_boundaries(data, np.array([0, len(data)])), token_offsets
        )
        # A word boundary depends on the two bytes on either side of it, so those must lie outside the edit.
        left = bounds[bounds <= max(begin - 2, 0)][-1]
        right = bounds[bounds >= min(end + 2, len(data))][0]
        edited = (
            data[left:begin].tobytes()
            + inserted_text.encode()
            + data[end:right].tobytes()
        )
        id_start, id_end = np.searchsorted(token_offsets, [left, right])
        return (
            ids[:id_start].to_pylist()
            + self.encode(edited.decode(errors="replace"))
            + ids[id_end:].to_pylist()
        )

    @cached_property
    def _splitter(self) -> re.Pattern:
        return split_pattern()

    @cached_property
    def _tokens(self) -> pa.Array:
        by_id = {rank: token for token, rank in self.ranks.items()}
        return pa.array(
            [
                by_id.get(rank, _UNKNOWN_TOKEN)
                for rank in range(self.vocabulary_size + 1)
            ],
            pa.binary(),
        )

    def _tokens_of(self, ids: pa.Array) -> pa.Array:
        return self._tokens.take(
            np.minimum(
                ids.fill_null(-1).to_numpy().view(np.uint32), self.vocabulary_size
            )
        )


def encode(
    docs: DataFrame,
    encoder: BytePairEncoder,
    text_column: str = "text",
    output: str = "ids",
) -> DataFrame:
    """Add a column of token ids, without special tokens. Null or empty text produces an empty array."""
    encoder_bc = docs.sparkSession.sparkContext.broadcast(encoder)
    encode_udf = make_text_udf(
        docs.sparkSession, lambda texts: encoder_bc.value.encode_texts(texts), _IDS_TYPE
    )
    return docs.withColumn(output, encode_udf(sanitized_text(text_column)))


def decode(
    df: DataFrame,
    encoder: BytePairEncoder,
    ids_column: str = "ids",
    output: str = "decoded",
) -> DataFrame:
    """Add a column of decoded bytes. A null array decodes to empty bytes, and a null or unknown id to U+FFFD."""
    encoder_bc = df.sparkSession.sparkContext.broadcast(encoder)
    decode_udf = make_arrow_udf(
        df.sparkSession,
        lambda id_lists: encoder_bc.value.decode_lists(id_lists),
        pa.binary(),
    )
    return df.withColumn(output, decode_udf(_as_id_array(ids_column)))


def round_trip(
    docs: DataFrame, encoder: BytePairEncoder, text_column: str = "text"
) -> DataFrame:
    """Encode and decode in a single pass, to verify that a vocabulary is lossless on a corpus.

    Adds `packed_ids`, the ids as little-endian 32-bit integers, and `decoded`, the bytes decoded from them.
    """
    encoder_bc = docs.sparkSession.sparkContext.broadcast(encoder)

    def round_trip_batch(texts: pa.Array) -> pa.Array:
        encoded = (
            encoder_bc.value.encode_texts(texts[text_slice])
            for text_slice in iter_text_slices(texts)
        )
        fields = (
            [packed_ids(ids), encoder_bc.value.decode_lists(ids)] for ids in encoded
        )
        return pa.concat_arrays(
            [
                pa.StructArray.from_arrays(arrays, _ROUND_TRIP_TYPE.names)
                for arrays in fields
            ]
        )

    return with_struct_fields(
        docs,
        make_arrow_udf(docs.sparkSession, round_trip_batch, _ROUND_TRIP_TYPE)(
            sanitized_text(text_column)
        ),
    )


def apply_edits(
    df: DataFrame,
    encoder: BytePairEncoder,
    inserted_column: str,
    start: Column | None = None,
    delete_count: Column | None = None,
    ids_column: str = "ids",
) -> DataFrame:
    """Apply a text edit to stored token ids, with the same result as encoding the edited text from scratch.

    Replaces `delete_count` code points at the zero-based code point `start` with the inserted text. If `start` is
    omitted or null, the text is appended. Null ids and texts are treated as empty and null counts as zero. An edit
    that extends past the text is clamped to its end.
    """
    encoder_bc = df.sparkSession.sparkContext.broadcast(encoder)

    def edit_batch(id_lists: pa.ListArray, *edit_columns: pa.Array) -> pa.Array:
        rows = zip(
            id_lists, *[column.to_pylist() for column in edit_columns], strict=True
        )
        return pa.array(
            [encoder_bc.value.edit(ids.values, *edit) for ids, *edit in rows], _IDS_TYPE
        )

    edit = (
        F.lit(start).cast("int"),
        F.coalesce(F.lit(delete_count).cast("int"), F.lit(0)),
        sanitized_text(inserted_column),
    )
    return df.withColumn(
        ids_column,
        make_arrow_udf(df.sparkSession, edit_batch, _IDS_TYPE)(
            _as_id_array(ids_column), *edit
        ),
    )


def _as_id_array(name: str) -> Column:
    return F.coalesce(
        quoted_col(name).try_cast("array<int>"), F.array().cast("array<int>")
    )
