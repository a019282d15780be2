"""HyperMinHash sketches of word shingles (Yu and Weber, 2017).

Each shingle is hashed into one of 256 buckets, and each bucket stores its minimum hash in floating-point form: 5 bits
for the leading-zero count and 10 bits for the mantissa. This is a quarter of the size of a plain MinHash signature.

Short texts leave buckets empty, which would make them all collide. Sketches are therefore densified (Shrivastava,
2017): each empty bucket copies the register of the first non-empty bucket in its own fixed random probe order and
sets the sixteenth bit as a flag. Banding uses all registers, while estimation ignores the densified ones.
"""

import numpy as np
from xxhash import xxh3_64_intdigest

BUCKETS = 256
REGISTER_TYPE = np.dtype("<u2")

_BUCKET_BITS = 8
_FRACTION_BITS = 52
_MANTISSA_BITS = 10
_MAX_LEADING_ZEROS = 31
_DENSIFIED_FLAG = 1 << 15

# A pair at the threshold is underestimated by this many standard errors with a probability of about 1e-6.
_STANDARD_ERRORS = 5


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, which mixes every input bit into all 64 output bits."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def _build_densification_table() -> np.ndarray:
    """Build the probe-order table, indexed by [source bucket, target bucket].

    Each entry has the source's probe rank in the high byte and its index in the low byte. A bucket ranks itself 0.
    """
    sort_keys = _splitmix64(np.arange(1, BUCKETS**2 + 1, dtype=np.uint64)).reshape(
        BUCKETS, BUCKETS
    )
    np.fill_diagonal(sort_keys, 0)
    ranks = sort_keys.argsort(axis=0).argsort(axis=0)
    return (ranks << _BUCKET_BITS | np.arange(BUCKETS)[:, None]).astype(np.uint16)


_DENSIFICATION_TABLE = _build_densification_table()


def hash_shingles(text: bytes, shingle_words: int) -> np.ndarray:
    """Return the sorted, distinct 64-bit hashes of all shingles of `shingle_words` words.

    A shorter text forms a single shingle. Words are split on ASCII whitespace, and only A-Z are lowercased.
    """
    word_hashes = np.fromiter(map(xxh3_64_intdigest, text.lower().split()), np.uint64)
    width = min(shingle_words, len(word_hashes))
    count = len(word_hashes) - width + 1
    shingles = word_hashes[:count]
    for offset in range(1, width):
        shingles = shingles * 0x9E3779B97F4A7C15 + word_hashes[offset : offset + count]
    shingles = np.sort(_splitmix64(shingles))
    return np.append(shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]])


def compute_registers(shingles: np.ndarray) -> np.ndarray:
    """Compute the sketch registers for a sorted, non-empty set of shingle hashes."""
    buckets = (shingles >> (64 - _BUCKET_BITS)).astype(np.intp)
    is_bucket_min = np.append(True, buckets[1:] != buckets[:-1])
    filled_buckets = buckets[is_bucket_min]
    min_hashes = (shingles[is_bucket_min] << _BUCKET_BITS) >> (64 - _FRACTION_BITS) | 1
    fraction, bit_length = np.frexp(min_hashes.astype(np.float64))
    leading_zeros = np.minimum(_FRACTION_BITS - bit_length, _MAX_LEADING_ZEROS)
    mantissa = ((2 * fraction - 1) * (1 << _MANTISSA_BITS)).astype(np.int32)

    sparse_registers = np.zeros(BUCKETS, REGISTER_TYPE)
    sparse_registers[filled_buckets] = leading_zeros << _MANTISSA_BITS | mantissa
    registers = (
        sparse_registers[_DENSIFICATION_TABLE[filled_buckets].min(axis=0) % BUCKETS]
        | _DENSIFIED_FLAG
    )
    registers[filled_buckets] = sparse_registers[filled_buckets]
    return registers


def band_keys(registers: np.ndarray, band_registers: int, num_bands: int) -> np.ndarray:
    """Compute a 64-bit hash for each of the first `num_bands` bands, given one sketch per row."""
    banded = registers[:, : num_bands * band_registers].reshape(
        len(registers), num_bands, band_registers
    )
    return banded.astype(np.uint64) @ _splitmix64(
        np.arange(1, band_registers + 1, dtype=np.uint64)
    )


def expected_collisions(left_sizes: np.ndarray, right_sizes: np.ndarray) -> np.ndarray:
    """Return the expected number of register collisions between two disjoint sets of the given sizes.

    A bucket's minimum hash is exponentially distributed. This sums, over all leading-zero counts, the probability
    that both minimum hashes quantize to the same mantissa.
    """
    left_rate = left_sizes / BUCKETS
    right_rate = right_sizes / BUCKETS
    bin_edges = 0.5 ** np.arange(_MAX_LEADING_ZEROS + 2)
    bin_probs = np.diff(np.exp(-np.outer(left_rate + right_rate, bin_edges)), axis=1)
    step = bin_edges[1:] / (1 << _MANTISSA_BITS)
    return (
        BUCKETS
        * left_rate
        * right_rate
        / (left_rate + right_rate)
        * (bin_probs * step).sum(axis=1)
    )


def estimate_jaccard(
    left: np.ndarray, left_sizes: np.ndarray, right: np.ndarray, right_sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the collision-corrected Jaccard estimate and the number of sampled buckets for each sketch pair."""
    left_filled = left < _DENSIFIED_FLAG
    right_filled = right < _DENSIFIED_FLAG
    matches = np.count_nonzero((left == right) & left_filled, axis=1)
    sample_size = np.count_nonzero(left_filled | right_filled, axis=1)
    return (
        np.maximum(matches - expected_collisions(left_sizes, right_sizes), 0)
        / sample_size,
        sample_size,
    )


def estimate_candidate_similarity(
    left: np.ndarray,
    left_sizes: np.ndarray,
    right: np.ndarray,
    right_sizes: np.ndarray,
    threshold: float,
) -> np.ndarray:
    """Return each pair's estimated similarity, or NaN if it is below `threshold` by more than the error margin."""
    estimate, sample_size = estimate_jaccard(left, left_sizes, right, right_sizes)
    # Non-empty buckets sample the union without replacement, so sketches of short texts are nearly exact.
    unsampled_fraction = np.maximum(
        1 - sample_size * (1 + threshold) / (left_sizes + right_sizes), 0
    )
    std_error = np.sqrt(threshold * (1 - threshold) * unsampled_fraction / sample_size)
    return np.where(
        estimate >= threshold - _STANDARD_ERRORS * std_error - 1 / sample_size,
        estimate,
        np.nan,
    )
