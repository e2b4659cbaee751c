"""Compact windows, based on Peng et al., "Near-Duplicate Sequence Search at Scale for Large Language Model
Memorization Evaluation".

In the Cartesian tree of a text's token hashes, each node is the minimum hash of a span, and its children are
the spans to its left and right. All subsequences of the span that contain the node have the same min-hash,
so one row represents all of them. Nodes narrower than ``width`` tokens are skipped, which leaves about two
rows per ``width`` tokens per hash function. The tokens here are word shingles.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from loanloom.llm.arrays import to_struct_lists

# The low bits of a window's min-hash identify its hash function.
HASH_FUNCTION_BITS = 4

# The increment and the multipliers of the SplitMix64 generator.
_STEP = 0x9E3779B97F4A7C15
_FIRST_FACTOR = 0xBF58476D1CE4E5B9
_SECOND_FACTOR = 0x94D049BB133111EB
_LOW_32_MASK = np.uint64(2**32 - 1)
_INVERSE_STEP = pow(_STEP, -1, 2**32)


def _mix_in_place(values: np.ndarray) -> np.ndarray:
    """Mix the bits of ``values`` in place and return the array."""
    for shift, factor in (30, _FIRST_FACTOR), (27, _SECOND_FACTOR):
        values ^= values >> shift
        values *= np.uint64(factor)
    return values


def combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine two arrays of unsigned hashes element-wise. The result depends on argument order."""
    return _mix_in_place(left * np.uint64(_STEP) + right)


def _permute_32bit(values: np.ndarray, factor: int) -> np.ndarray:
    """Apply a permutation of the 32-bit integers. Passing the modular inverse of ``factor`` reverses it."""
    factor = np.uint32(factor % 2**32)
    values = values.astype(np.uint32, copy=False) * factor
    return (values ^ values >> 16) * factor


def _previous_smaller_indices(ranks: np.ndarray) -> np.ndarray:
    """Return the index of the nearest preceding smaller value for each rank, or -1 if there is none."""
    ranks, previous, pending = (
        np.append(ranks, np.uint64(0)),
        np.arange(len(ranks)) - 1,
        np.arange(len(ranks)),
    )
    while len(pending := pending[ranks[previous[pending]] > ranks[pending]]):
        previous[pending] = previous[previous[pending]]
    return previous


def find_cartesian_tree_nodes(
    hashes: np.ndarray, text_bounds: np.ndarray, width: int
) -> np.ndarray:
    """Return the start, min-hash position and end of each node at least ``width`` wide, as three rows.

    ``text_bounds`` holds the start and end of each text. A node is wide enough if it is the minimum of some
    ``width`` consecutive hashes, and it extends to its nearest ancestor on either side, so narrower nodes are
    never built. The low bits hold a permuted position, which locates each minimum and keeps repetitive text from
    producing deep trees.
    """
    starts, ends = text_bounds[text_bounds[:, 1] - text_bounds[:, 0] >= width].T
    if not len(starts):
        return np.empty((3, 0), np.int64)
    rolling_min = hashes & ~_LOW_32_MASK | _permute_32bit(
        np.arange(len(hashes), dtype=np.uint32), _STEP
    )
    covered = 1
    while step := min(covered, width - covered):
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        covered = covered + step
    is_new_min = np.append(False, rolling_min[1:] != rolling_min[:-1])
    is_new_min[starts] = True
    positions = is_new_min.nonzero()[0]
    text_indices = starts.searchsorted(positions, side="right") - 1
    in_bounds = (text_indices >= 0) & (positions + width <= ends[text_indices])
    ranks = rolling_min[positions[in_bounds]]
    text_indices = text_indices[in_bounds]

    min_positions = _permute_32bit(ranks, _INVERSE_STEP).astype(np.int64)
    previous_smaller = np.append(min_positions, -1)[_previous_smaller_indices(ranks)]
    next_smaller = np.append(min_positions[::-1], len(hashes))[
        _previous_smaller_indices(ranks[::-1])
    ][::-1]
    return np.array(
        [
            np.maximum(previous_smaller + 1, starts[text_indices]),
            min_positions,
            np.minimum(next_smaller, ends[text_indices]),
        ]
    )


def build_compact_windows(
    word_hashes: pa.Array, shingle_size: int, min_words: int, num_functions: int
) -> pa.ListArray:
    """Build the compact windows of each text.

    A window holds a ``min_hash`` and the ``first`` and ``last`` start positions of the ``min_words``-word sequences
    with that min-hash. For each hash function, these ranges cover every possible start exactly once.
    """
    word_counts = pc.list_value_length(word_hashes).to_numpy()
    text_ends = np.cumsum(word_counts)
    text_starts = text_ends - word_counts
    width = min_words - shingle_size + 1
    tokens = words = word_hashes.flatten().to_numpy().view(np.uint64)
    for offset in range(1, shingle_size):
        tokens = tokens[:-1] * np.uint64(_STEP) + words[offset:]

    windows_by_function = []
    for function_index in range(num_functions):
        hashes = _mix_in_place(tokens + np.uint64(function_index * _STEP % 2**64))
        starts, min_positions, ends = find_cartesian_tree_nodes(
            hashes, np.column_stack([text_starts, text_ends - shingle_size + 1]), width
        )
        min_hashes = (
            hashes[min_positions].view(np.int64) << HASH_FUNCTION_BITS | function_index
        )
        windows_by_function.append(
            [
                min_hashes,
                np.maximum(starts, min_positions - width + 1),
                np.minimum(min_positions, ends - width),
            ]
        )
    windows = np.hstack(windows_by_function)
    min_hash, first, last = windows[:, np.argsort(windows[1], kind="stable")]
    text_indices = np.searchsorted(text_ends, first, side="right")
    first, last = (
        (position - text_starts[text_indices]).astype(np.int32)
        for position in (first, last)
    )
    return to_struct_lists(
        text_indices, len(word_counts), min_hash=min_hash, first=first, last=last
    )
