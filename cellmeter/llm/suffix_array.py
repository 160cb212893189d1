"""Builds in-memory suffix arrays for the text blocks of a single task.

Uses the two-stage sort from Itoh and Tanaka, "An Efficient Method for in Memory Construction
of Suffix Arrays" (1999). Only S-type suffixes (smaller than their successor) are sorted by comparison. The order
of L-type suffixes (larger than their successor) is then induced in one scan over the first-byte buckets.
"""

import numpy as np

# Sentinel appended to every text so that each run of L-type suffixes is followed by an S-type suffix.
_FINAL_RISE = b"\x00\x01"


def _prefixes(text: np.ndarray, starts: np.ndarray, depth: int) -> np.ndarray:
    """Returns the first ``depth`` bytes of the suffixes at ``starts``, as values that NumPy sorts bytewise."""
    return np.ndarray((len(text) - depth + 1,), f"V{depth}", text, strides=(1,))[starts]


def _is_s_type(text: np.ndarray) -> np.ndarray:
    """Flags S-type suffixes up to the last byte change. A run of equal bytes takes the type of its last suffix."""
    changes = np.flatnonzero(text[:-1] != text[1:])
    return np.repeat(text[changes] < text[changes + 1], np.diff(changes, prepend=-1))


def _bucket_by_first_byte(
    text: np.ndarray, suffixes: np.ndarray
) -> list[tuple[int, np.ndarray]]:
    """Groups suffixes into buckets by first byte, preserving their order within each bucket."""
    first_bytes = text[suffixes]
    suffixes = suffixes[first_bytes.argsort(kind="stable")]
    sizes = np.bincount(first_bytes)
    buckets = np.flatnonzero(sizes)
    ends = np.cumsum(sizes[buckets]).tolist()
    return [
        (byte, suffixes[start:end])
        for byte, start, end in zip(buckets.tolist(), [0, *ends], ends, strict=False)
    ]


def _induced_sort(
    text: np.ndarray, sorted_s_type: np.ndarray, is_l_type: np.ndarray
) -> np.ndarray:
    """Merges the L-type suffixes into the sorted S-type suffixes. L-type suffixes come first in each bucket."""

    def get_l_type_predecessors(suffixes: np.ndarray) -> np.ndarray:
        return suffixes[is_l_type[suffixes - 1]] - 1

    empty = sorted_s_type[:0]
    s_type_buckets = dict(_bucket_by_first_byte(text, sorted_s_type))
    induced = {byte: [empty] for byte in np.flatnonzero(np.bincount(text)).tolist()}
    buckets = []
    for byte, from_earlier_buckets in induced.items():
        frontiers = [np.concatenate(from_earlier_buckets)]
        while len(frontiers[-1]):
            predecessors = get_l_type_predecessors(frontiers[-1])
            frontiers.append(predecessors[text[predecessors] == byte])
        buckets.append(np.concatenate([*frontiers, s_type_buckets.get(byte, empty)]))
        predecessors = get_l_type_predecessors(buckets[-1])
        for later_byte, suffixes in _bucket_by_first_byte(
            text, predecessors[text[predecessors] != byte]
        ):
            induced[later_byte].append(suffixes)
    return np.concatenate(buckets)


def sort_suffixes(
    block: bytes, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Returns the suffix array for ``starts`` and each entry's longest common prefix (LCP) length with the next.

    Both are exact up to ``depth`` bytes. ``starts`` must be ascending, and each suffix at least ``depth`` bytes long.
    """
    text = np.frombuffer(block + _FINAL_RISE + bytes(depth), np.uint8)
    is_s_type = _is_s_type(text)
    is_requested = np.zeros(len(is_s_type), bool)
    is_requested[starts] = True

    # An L-type suffix is induced from its successor, so include all successors up to the next S-type suffix.
    is_included = is_requested.copy()
    frontier = starts
    while len(frontier):
        frontier = frontier[~is_s_type[frontier] & ~is_included[frontier + 1]] + 1
        is_included[frontier] = True

    s_type_starts = np.flatnonzero(is_included & is_s_type)
    suffixes = _induced_sort(
        text,
        s_type_starts[_prefixes(text, s_type_starts, depth).argsort()],
        is_included & ~is_s_type,
    )
    suffixes = suffixes[is_requested[suffixes]]

    prefixes = _prefixes(text, suffixes, depth).view(np.uint8).reshape(-1, depth)
    mismatches = prefixes[:-1] != prefixes[1:]
    first_mismatch = mismatches.argmax(axis=1)
    return suffixes, np.where(
        mismatches[np.arange(len(mismatches)), first_mismatch], first_mismatch, depth
    )
