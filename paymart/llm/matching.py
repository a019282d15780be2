"""Per-task operations for near-duplicate detection: sketching texts and comparing them by pair or by tile."""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
import pyarrow as pa
from xxhash import xxh3_128_digest

from paymart.llm import hyperminhash
from paymart.llm.workers import flatten_bytes

SKETCH_TYPE = pa.struct(
    [("n_shingles", pa.int64()), ("digest", pa.binary()), ("registers", pa.binary())]
)
SKETCH_WITH_SHINGLES_TYPE = pa.struct(
    [("n_shingles", pa.int64()), ("registers", pa.binary()), ("shingles", pa.binary())]
)

_PAIR_BATCH_SIZE = 4096


@dataclass(frozen=True)
class JaccardMatcher:
    """Matches texts whose shingle sets have a Jaccard similarity of at least `threshold`.

    Two texts are compared if their sketches share an LSH band of `band_registers` registers. The defaults give 51
    bands and a false negative rate of a few per million at the threshold, or below 1e-10 at a similarity of 0.85.
    Use narrower bands for a lower threshold.
    """

    shingle_words: int = 5
    threshold: float = 0.75
    band_registers: int = 5

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.band_registers) < 1
            or not self.bands
            or not 0 < self.threshold <= 1
        ):
            raise ValueError(f"{self} is out of range")

    @property
    def bands(self) -> int:
        """The number of bands in a sketch."""
        return hyperminhash.BUCKETS // self.band_registers

    @cached_property
    def exact_threshold(self) -> tuple[int, int]:
        """The threshold's decimal representation as an exact (numerator, denominator) pair."""
        return Fraction(str(self.threshold)).as_integer_ratio()

    def sketch(self, texts: pa.Array, fields: pa.StructType) -> pa.Array:
        """Compute a `SKETCH_TYPE` or `SKETCH_WITH_SHINGLES_TYPE` struct for each text.

        Identical shingle sets have identical digests.
        """

        def sketch_text(text: pa.Scalar) -> tuple:
            shingles = hyperminhash.hash_shingles(text.as_py(), self.shingle_words)
            values = {
                "n_shingles": len(shingles),
                "digest": xxh3_128_digest(shingles),
                "registers": (
                    hyperminhash.compute_registers(shingles).tobytes()
                    if len(shingles)
                    else None
                ),
                "shingles": shingles.tobytes(),
            }
            return tuple(values[name] for name in field_names)

        field_names = fields.names
        return pa.array(
            [sketch_text(text) for text in texts.cast(pa.large_binary())], fields
        )

    def estimate(
        self,
        left: pa.Array,
        left_sizes: pa.Array,
        right: pa.Array,
        right_sizes: pa.Array,
    ) -> pa.Array:
        """Estimate the similarity of each sketch pair, returning null where the estimate rules out a match."""
        pair_args = (
            _unpack_registers(left),
            left_sizes.to_numpy(),
            _unpack_registers(right),
            right_sizes.to_numpy(),
        )
        return pa.array(
            hyperminhash.estimate_candidate_similarity(*pair_args, self.threshold),
            from_pandas=True,
        )

    def confirm(self, left: pa.Array, right: pa.Array) -> pa.Array:
        """Check whether the exact Jaccard similarity of each pair of shingle sets meets the threshold."""
        return pa.array(
            map(self._linked, _unpack_shingle_sets(left), _unpack_shingle_sets(right)),
            pa.bool_(),
        )

    def narrow_tile(self, tile: pa.Table) -> pa.Table:
        """Filter a tile to the rows in at least one candidate pair, based on their sketches."""
        is_candidate = np.zeros(len(tile), bool)
        for left, right in self._candidates(tile):
            is_candidate[left] = is_candidate[right] = True
        return tile.filter(is_candidate)

    def link_tile(self, tile: pa.Table) -> pa.Table:
        """Return a spanning forest of the verified matches between a tile's groups, as an edge list."""
        shingle_sets = _unpack_shingle_sets(tile["shingles"].combine_chunks())
        groups = tile["group"].to_numpy().copy()
        edges = []
        for left_rows, right_rows in self._candidates(tile):
            for left, right in zip(
                left_rows.tolist(), right_rows.tolist(), strict=True
            ):
                if groups[left] != groups[right] and self._linked(
                    shingle_sets[left], shingle_sets[right]
                ):
                    edges.append((groups[left], groups[right]))
                    groups[groups == groups[left]] = groups[right]
        return pa.table(
            list(np.array(edges, np.int64).reshape(-1, 2).T), ["node", "parent"]
        )

    def _candidates(self, tile: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of row indices for cross-group pairs between the tile's blocks that pass the sketch filter.

        A pair that collides in multiple bands is only emitted for the first.
        """
        registers = _unpack_registers(tile["registers"].combine_chunks())
        groups, sizes, blocks = (
            tile[name].to_numpy() for name in ("group", "n_shingles", "block")
        )
        low_block, high_block, band = (
            tile[name][0].as_py() for name in ("low_block", "high_block", "band")
        )
        low_rows = np.flatnonzero(blocks == low_block)
        high_rows = np.flatnonzero(blocks == high_block)

        compare = np.less if low_block == high_block else np.not_equal
        prior_keys = hyperminhash.band_keys(registers, self.band_registers, band)
        pair_mask = compare(groups[low_rows, None], groups[high_rows]) & (
            prior_keys[low_rows, None] != prior_keys[high_rows]
        ).all(axis=2)
        low_indices, high_indices = np.nonzero(pair_mask)
        for start in range(0, len(low_indices), _PAIR_BATCH_SIZE):
            batch = slice(start, start + _PAIR_BATCH_SIZE)
            left = low_rows[low_indices[batch]]
            right = high_rows[high_indices[batch]]
            pair_args = registers[left], sizes[left], registers[right], sizes[right]
            is_candidate = ~np.isnan(
                hyperminhash.estimate_candidate_similarity(*pair_args, self.threshold)
            )
            yield left[is_candidate], right[is_candidate]

    def _linked(self, left: np.ndarray, right: np.ndarray) -> bool:
        overlap = int(
            np.count_nonzero(left.take(left.searchsorted(right), mode="clip") == right)
        )
        numerator, denominator = self.exact_threshold
        return overlap * denominator >= (len(left) + len(right) - overlap) * numerator


def shingle_lists(packed: pa.Array) -> pa.Array:
    """Convert packed shingle sets to lists of integers."""
    data, offsets = flatten_bytes(packed)
    return pa.ListArray.from_arrays(
        pa.array(offsets // 8, pa.int32()), data.view(np.int64)
    )


def _unpack_registers(sketches: pa.Array) -> np.ndarray:
    return (
        flatten_bytes(sketches)[0]
        .view(hyperminhash.REGISTER_TYPE)
        .reshape(-1, hyperminhash.BUCKETS)
    )


def _unpack_shingle_sets(packed: pa.Array) -> list[np.ndarray]:
    return [np.frombuffer(shingles.as_buffer(), np.uint64) for shingles in packed]
