"""Shingle sets and their sketches, based on Yu and Weber, "HyperMinHash: MinHash in LogLog space" (2017).

Each shingle is hashed into one of ``BUCKETS`` buckets. A 16-bit register encodes each bucket's minimum hash
as its leading-zero count and the ``MANTISSA_BITS`` bits after its first set bit. An empty bucket holds 0.
"""

import numpy as np
import xxhash

BUCKET_BITS = 8
BUCKETS = 1 << BUCKET_BITS
MANTISSA_BITS = 10
_VALUE_BITS = 52

_RANDOM = np.random.default_rng(0)
_ODD_MULTIPLIERS = _RANDOM.integers(1 << 64, size=BUCKETS, dtype=np.uint64) | np.uint64(
    1
)
# The order in which each empty bucket probes for a non-empty register, and each donor bucket's rank in those orders.
_DENSIFICATION_ORDER = _RANDOM.permuted(
    np.tile(np.arange(BUCKETS, dtype=np.uint8), (BUCKETS, 1)), axis=1
)
_DENSIFICATION_RANKS = np.ascontiguousarray(
    _DENSIFICATION_ORDER.argsort(axis=1).T, np.uint8
)


def shingle_set(text: bytes, width: int) -> np.ndarray:
    """Return the sorted, distinct 64-bit hashes of the text's ``width``-word shingles.

    A text with fewer words forms a single shingle. Words are split on ASCII whitespace, and A-Z are lowercased.
    """
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, text.lower().split()), np.uint64
    )
    if not len(word_hashes):
        return word_hashes
    width = min(width, len(word_hashes))
    hashes = np.zeros(len(word_hashes) - width + 1, np.uint64)
    for offset in range(width):
        hashes += word_hashes[offset : offset + len(hashes)]
        hashes *= _ODD_MULTIPLIERS[0]
        hashes ^= hashes >> np.uint64(32)
    hashes.sort()
    return hashes[np.concatenate([[True], hashes[1:] != hashes[:-1]])]


def build_sketch(shingles: np.ndarray) -> np.ndarray:
    """Build the HyperMinHash sketch of a sorted, non-empty shingle set."""
    buckets = shingles >> np.uint64(64 - BUCKET_BITS)
    is_bucket_min = np.concatenate([[True], buckets[1:] != buckets[:-1]])
    values = shingles[is_bucket_min] << np.uint64(BUCKET_BITS) >> np.uint64(
        64 - _VALUE_BITS
    ) | np.uint64(1)
    fraction, bit_length = np.frexp(values.astype(float))
    mantissa = ((2 * fraction - 1) * (1 << MANTISSA_BITS)).astype(int)
    registers = np.zeros(BUCKETS, np.uint16)
    registers[buckets[is_bucket_min]] = (
        _VALUE_BITS - bit_length + 1
    ) << MANTISSA_BITS | mantissa
    return registers


def registers_per_band(similarity: float, miss_probability: float) -> int:
    """Return the largest LSH band width whose false-negative rate at ``similarity`` is within ``miss_probability``."""
    valid_widths = (
        width
        for width in range(1, 33)
        if (1 - similarity**width) ** (BUCKETS // width) <= miss_probability
    )
    return max(valid_widths, default=1)


def band_keys(registers: np.ndarray, width: int) -> np.ndarray:
    """Return one hash per LSH band of ``width`` registers.

    Empty buckets are first filled from non-empty ones, as in Shrivastava, "Optimal Densification for Fast and
    Accurate Minwise Hashing" (2017). Otherwise short texts would collide on bands of empty buckets.
    """
    donors = _DENSIFICATION_ORDER[
        np.arange(BUCKETS), _DENSIFICATION_RANKS[registers > 0].min(axis=0)
    ]
    weighted = np.where(registers > 0, registers, registers[donors]) * _ODD_MULTIPLIERS
    return (
        weighted[: BUCKETS // width * width]
        .reshape(-1, width)
        .sum(axis=1)
        .view(np.int64)
    )


def expected_collisions(size: int, other_sizes: np.ndarray) -> np.ndarray:
    """Return the expected number of chance register collisions between disjoint sets of the given sizes.

    A bucket's minimum is approximately exponentially distributed, with the mean elements per bucket as its rate.
    Two minima collide if they fall in the same quantization bin, and bin width halves with each leading zero.
    """
    rate = size / BUCKETS
    other_rates = other_sizes[:, None] / BUCKETS
    lower_edges = 0.5 ** np.arange(1, 33)
    tail_probability = np.exp(-(rate + other_rates) * lower_edges)
    density = (
        rate
        * other_rates
        / (rate + other_rates)
        * (tail_probability - tail_probability**2)
    )
    return BUCKETS * (density * lower_edges).sum(axis=1) / (1 << MANTISSA_BITS)


def estimate_similarity(
    registers: np.ndarray,
    size: int,
    other_registers: np.ndarray,
    other_sizes: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return collision-corrected Jaccard estimates of one sketch against many, and the occupied bucket counts."""
    num_matching = ((other_registers == registers) & (registers > 0)).sum(axis=1)
    num_occupied = np.count_nonzero(other_registers | registers, axis=1)
    return (
        num_matching - expected_collisions(size, other_sizes)
    ) / num_occupied, num_occupied
