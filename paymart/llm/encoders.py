"""Batch tokenization with a word-level cache, so that each distinct word is encoded only once."""

import json
import os
import string
from abc import ABC, abstractmethod
from collections.abc import Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from paymart.llm.workers import (
    split_bytes,
    flatten_bytes,
    list_offsets,
    iter_text_slices,
)

ID_TYPE = np.dtype("<i4")

_REMEMBERED_BYTES = 96 * 1024 * 1024
_BYTES_PER_ENTRY = 130
_WORDS_PER_CALL = 1024

# Character classes by leading byte. In UTF-8, non-ASCII whitespace starts with one of the
# four bytes explicitly marked as undecided.
_UNDECIDED, _VISIBLE, _DIGIT, _LETTER, _PUNCTUATION = range(5)
_BYTE_CLASSES = np.where(np.arange(256) > 0x20, _VISIBLE, _UNDECIDED).astype(np.uint8)
_BYTE_CLASSES[[0xC2, 0xE1, 0xE2, 0xE3]] = _UNDECIDED
_BYTE_CLASSES[list(string.digits.encode())] = _DIGIT
_BYTE_CLASSES[list(string.ascii_letters.encode())] = _LETTER
_BYTE_CLASSES[list(string.punctuation.encode())] = _PUNCTUATION


def resolve_tokenizer_file(name: str, folder: str | None = None) -> Path:
    """Return the path of a vocabulary file in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"name the folder that holds {name}, or set TOKENIZER_DIR")
    return Path(folder, name)


def packed_ids(id_lists: pa.ListArray) -> pa.Array:
    """Pack each list of token ids as little-endian 32-bit integers, the format used for checksums."""
    ids = id_lists.flatten().to_numpy().astype(ID_TYPE, copy=False)
    return split_bytes(ids, list_offsets(id_lists) * ID_TYPE.itemsize).cast(pa.binary())


def find_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Find the byte offsets where UTF-8 texts can be split without changing their tokens, including the text `offsets`.

    The split pattern of byte-level BPE always starts a new piece at a space before a visible character, at
    punctuation after a letter, and on both sides of a single line break.
    """
    byte_classes = np.frombuffer(
        data.tobytes().translate(_BYTE_CLASSES.tobytes()), np.uint8
    )
    is_single_newline = (
        (byte_classes[:-2] >= _DIGIT)
        & (data[1:-1] == 0x0A)
        & (byte_classes[2:] >= _VISIBLE)
    )
    is_start = np.zeros(len(data) + 1, bool)
    is_start[:-2] = (data[:-1] == 0x20) & (byte_classes[1:] >= _VISIBLE)
    is_start[1:-1] |= (byte_classes[:-1] == _LETTER) & (
        byte_classes[1:] == _PUNCTUATION
    )
    is_start[1:-2] |= is_single_newline
    is_start[2:-1] |= is_single_newline
    is_start[offsets - 1] = False
    is_start[offsets] = True
    return np.flatnonzero(is_start)


class CachingWordEncoder(ABC):
    """A byte-level BPE encoder with a memory-bounded cache of token ids per word.

    Broadcast the encoder: Python workers reuse broadcast values across tasks, which preserves the cache.
    """

    def __init__(self, vocabulary_size: int) -> None:
        self.vocabulary_size = vocabulary_size
        self._remembered: dict[bytes, bytes] = {}
        self._remembered_bytes = 0

    @abstractmethod
    def encode_words(self, words: list[bytes]) -> Iterable[bytes]:
        """Encode each UTF-8 word as a packed array of `ID_TYPE` token ids."""

    def encode_texts(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token ids. The input must not contain nulls."""
        return pa.concat_arrays(
            [
                self._encode_slice(texts[text_slice])
                for text_slice in iter_text_slices(texts)
            ]
        )

    def _encode_slice(self, texts: pa.Array) -> pa.ListArray:
        data, offsets = flatten_bytes(texts)
        starts = find_word_boundaries(data, offsets)
        words = split_bytes(data, starts).dictionary_encode()
        unique_words = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        ids, id_offsets = flatten_bytes(
            pa.array(self._recall(unique_words), pa.large_binary()).take(words.indices)
        )
        text_offsets = id_offsets[np.searchsorted(starts, offsets)] // ID_TYPE.itemsize
        return pa.ListArray.from_arrays(
            pa.array(text_offsets, pa.int32()), ids.view(ID_TYPE)
        )

    def _recall(self, words: list[bytes]) -> list[bytes]:
        if self._remembered_bytes > _REMEMBERED_BYTES:
            self._forget_latest_half()
        encoded = list(map(self._remembered.get, words))
        cache_misses = [index for index, ids in enumerate(encoded) if ids is None]
        for index, ids in zip(
            cache_misses,
            self.encode_words([words[index] for index in cache_misses]),
            strict=True,
        ):
            encoded[index] = self._remembered[words[index]] = ids
            self._remembered_bytes += len(words[index]) + len(ids) + _BYTES_PER_ENTRY
        return encoded

    def _forget_latest_half(self) -> None:
        """Evict the newest entries down to half the cache limit. Common words appear early, so most evicted are rare."""
        while self._remembered_bytes > _REMEMBERED_BYTES // 2:
            word, ids = self._remembered.popitem()
            self._remembered_bytes -= len(word) + len(ids) + _BYTES_PER_ENTRY


class HuggingFaceEncoder(CachingWordEncoder):
    """An encoder for a byte-level BPE `tokenizers` file. Adds no special tokens and treats their names as plain text."""

    def __init__(self, path: str | Path) -> None:
        self._definition = Path(path).read_text(encoding="utf-8")
        config = json.loads(self._definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        splits_at_words = pre_tokenizer.get(
            "type"
        ) == "ByteLevel" and pre_tokenizer.get("use_regex", True)
        alters_text = config["normalizer"] or pre_tokenizer.get("add_prefix_space")
        if (
            not splits_at_words
            or alters_text
            or not all(token["special"] for token in config["added_tokens"])
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        vocab = config["model"]["vocab"] | {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        super().__init__(max(vocab.values()) + 1)
        # Byte-level vocabularies represent each byte of a token as one character.
        self._token_sizes = np.zeros(self.vocabulary_size, np.int64)
        self._token_sizes[list(vocab.values())] = list(map(len, vocab))
        self._tokenizer: Tokenizer | None = None

    def encode_words(self, words: list[bytes]) -> Iterable[bytes]:
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[start : start + _WORDS_PER_CALL]
            (encoding,) = self._loaded().encode_batch_fast(
                [[word.decode() for word in batch]],
                is_pretokenized=True,
                add_special_tokens=False,
            )
            ids = np.array(encoding.ids, ID_TYPE)
            word_offsets = np.cumsum([0, *map(len, batch)])
            id_offsets = np.searchsorted(
                np.cumsum(self._token_sizes[ids]), word_offsets, side="right"
            )
            yield from split_bytes(ids, id_offsets * ID_TYPE.itemsize).to_numpy(
                zero_copy_only=False
            )

    def _loaded(self) -> Tokenizer:
        if self._tokenizer is None:
            self._tokenizer = Tokenizer.from_str(self._definition)
            self._tokenizer.encode_special_tokens = True
            self._tokenizer.no_truncation()
            self._tokenizer.no_padding()
        return self._tokenizer
