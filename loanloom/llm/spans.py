"""Exhaustive search for the longest similar spans of two shingle sequences.

Extending two spans over shared text never lowers their Jaccard similarity, so maximal spans start and end at the
boundaries of matching runs. Two spans reach similarity ``s`` if the *gain* of one (its distinct shared shingles
minus ``s`` times its distinct unshared shingles) is at least ``s`` times the distinct shingle count of the other.
If no shingle repeats and the runs are in the same order, as in most edited copies, run lengths alone decide this.
"""

from collections.abc import Iterator

import numpy as np

Match = tuple[int, int, int, int, float]

FLOAT_TOLERANCE = 1e-6

_CELLS = 1 << 16
_ABSENT, _VARIES, _NOTHING = -1, -2, -3


class ShingleLookup:
    """Direct-address table that locates shingles without sorting or hashing. IDs must be in ``[0, vocab_size)``."""

    def __init__(self, vocab_size: int):
        self.table = np.full(vocab_size, _ABSENT)

    def places(self, queries: np.ndarray, sequence: np.ndarray) -> np.ndarray:
        """Return a position in ``sequence`` for each query shingle, or -1. Equal shingles get the same position."""
        self.table[sequence] = np.arange(len(sequence))
        positions = self.table[queries]
        self.table[sequence] = _ABSENT
        return positions


def previous_occurrences(shingles: np.ndarray) -> np.ndarray:
    """Return the index of each shingle's previous occurrence, or -1 if there is none."""
    order = np.argsort(shingles, kind="stable")
    previous = np.full(len(shingles), -1)
    duplicates = np.flatnonzero(np.diff(shingles[order]) == 0)
    previous[order[duplicates + 1]] = order[duplicates]
    return previous


def _is_run_start(own: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Flag the shingles in ``own`` that have a match in ``other`` which cannot be extended to the left."""
    predecessors = np.full(len(own) + len(other), _ABSENT)
    shifted = np.append(_VARIES, other[:-1])
    predecessors[other] = shifted
    predecessors[other[predecessors[other] != shifted]] = _VARIES
    return (predecessors[own] != _ABSENT) & (
        predecessors[own] != np.append(_NOTHING, own[:-1])
    )


class _SourceSequence:
    """A shingle sequence that is searched for the best match of each query span."""

    def __init__(self, shingles: np.ndarray, width: int, similarity: float):
        self.shingles = shingles
        self.width = width
        self.similarity = similarity
        self.previous = previous_occurrences(shingles)
        self.distinct = np.cumsum(self.previous < 0)
        self.known_gains = {}

    def match(
        self, positions: np.ndarray, size: int, endpoints: np.ndarray
    ) -> tuple[float, tuple | None]:
        """Return an upper bound on any span's gain, and the best (start, length, similarity), or None if below threshold.

        The query span has ``size`` distinct shingles, found here at ``positions``; ``endpoints`` are its first and last.
        """
        min_gain = self.similarity * size - FLOAT_TOLERANCE
        # Counting every duplicate in a span's favour makes gains additive, so one pass bounds them for all starts.
        unshared = self.distinct[positions] - np.cumsum(self.previous[positions] < 0)
        prefix_gains = np.arange(len(positions)) - self.similarity * unshared
        gains = np.maximum.accumulate(prefix_gains[::-1])[::-1] - prefix_gains + 1
        if (bound := gains.max()) < min_gain:
            return bound, None
        shared_mask = np.zeros(positions[-1] + 1, bool)
        shared_mask[positions] = True
        if (
            bound := self.known_gains.get(
                cache_key := np.packbits(shared_mask).tobytes(), bound
            )
        ) < min_gain:
            return bound, None
        # Extending left over shared shingles never lowers similarity, so only the start of each run is tried.
        is_run_start = np.diff(positions, prepend=-2) > 1
        bound = gains.max(where=is_run_start & (gains < min_gain), initial=0)
        matches = []
        for indices, shared, unshared in self._counted(
            positions[is_run_start & (gains >= min_gain)], shared_mask
        ):
            can_end = shared_mask[indices] & (
                indices - indices[:, :1] >= self.width - 1
            )
            bound = (shared - self.similarity * unshared).max(
                where=can_end, initial=bound
            )
            jaccards = can_end * shared / (size + unshared)
            if jaccards.max() < self.similarity:
                continue
            for endpoint in endpoints:
                jaccards *= np.logical_or.accumulate(
                    self.shingles[indices] == endpoint, axis=1
                )
            if (jaccard := jaccards.max()) >= self.similarity:
                lengths = (indices - indices[:, :1] + 1).max(
                    axis=1, where=jaccards == jaccard, initial=0
                )
                matches.append(
                    (
                        int(indices[lengths.argmax(), 0]),
                        int(lengths.max()),
                        float(jaccard),
                    )
                )
        self.known_gains[cache_key] = bound
        return bound, max(matches, key=lambda span: (span[2], span[1]), default=None)

    def _counted(
        self, starts: np.ndarray, shared_mask: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield positions and cumulative distinct counts of shared and unshared shingles, with one row per start.

        A scan stops early once it has seen more unshared shingles than all the shared ones could offset.
        """
        max_unshared = (
            np.sum(shared_mask & (self.previous[: len(shared_mask)] < 0))
            * (1 / self.similarity - 1)
            + FLOAT_TOLERANCE
        )
        length = 2 * self.width
        while len(starts):
            pending, batch_size = [], max(_CELLS // length, 1)
            for offset in range(0, len(starts), batch_size):
                batch = starts[offset : offset + batch_size, None]
                indices = np.minimum(
                    batch + np.arange(min(length, len(shared_mask) - batch[0, 0])),
                    len(shared_mask) - 1,
                )
                is_new = self.previous[indices] < batch
                is_shared = shared_mask[indices]
                is_new[:, 1:] &= indices[:, 1:] > indices[:, :-1]
                shared = np.cumsum(is_new & is_shared, axis=1)
                unshared = np.cumsum(is_new & ~is_shared, axis=1)
                is_done = (indices[:, -1] == len(shared_mask) - 1) | (
                    unshared[:, -1] > max_unshared
                )
                pending.append(batch[~is_done, 0])
                if is_done.any():
                    yield indices[is_done], shared[is_done], unshared[is_done]
            starts = np.concatenate(pending)
            length = length * 4


def _find_ordered_spans(
    own_indices: np.ndarray, other_indices: np.ndarray, width: int, similarity: float
) -> Iterator[Match]:
    """Yield the longest similar spans of duplicate-free sequences that match at the given increasing indices."""
    index_sums = own_indices + other_indices
    bounds = np.concatenate(
        (
            [0],
            (index_sums[1:] - index_sums[:-1] > 2).nonzero()[0] + 1,
            [len(own_indices)],
        )
    )
    starts, ends = bounds[:-1], bounds[1:]
    own_ends = own_indices[ends - 1] + 1
    other_ends = other_indices[ends - 1] + 1
    max_end = -1
    batch_size = max(_CELLS // len(ends), 1)
    for offset in range(0, len(starts), batch_size):
        batch = starts[offset : offset + batch_size, None]
        shared = ends - batch
        own_sizes = own_ends - own_indices[batch]
        other_sizes = other_ends - other_indices[batch]
        jaccards = shared / np.maximum(own_sizes + other_sizes - shared, 1)
        is_similar = (jaccards >= similarity) & (
            np.minimum(own_sizes, other_sizes) >= width
        )
        for row, last in enumerate(
            np.where(is_similar, np.arange(len(ends)), -1).max(axis=1).tolist()
        ):
            if last > max_end:
                first = batch.item(row)
                span = (row, last)
                max_end = last
                yield own_indices.item(first), own_sizes.item(span), other_indices.item(
                    first
                ), other_sizes.item(span), jaccards.item(span)


def _iter_candidate_spans(
    own: np.ndarray, source: _SourceSequence
) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each candidate start with its distinct shingles' positions, its candidate ends and their distinct counts.

    A match contains the span's first and last shingle, and therefore everything between them in the source.
    Any of those shingles missing from ``own`` count against the span, however many of its shingles are shared.
    """
    other = source.shingles
    positions = np.arange(len(own))
    previous = previous_occurrences(own)
    vocab_size = len(own) + len(other)
    is_shared = np.bincount(other, minlength=vocab_size)[own] > 0
    missing_counts = (
        (np.bincount(own, minlength=vocab_size)[other] == 0) & (source.previous < 0)
    ).cumsum()
    min_missing = np.full(vocab_size, vocab_size)
    max_missing = np.zeros(vocab_size, int)
    np.minimum.at(min_missing, other, missing_counts)
    np.maximum.at(max_missing, other, missing_counts)
    min_missing = min_missing[own]
    max_missing = max_missing[own]

    # Among consecutive equal shingles, the first starts longer spans with the same shingle set, so skip the rest.
    is_start = _is_run_start(own, other)
    is_start[1:] &= ~is_start[:-1] | (own[1:] != own[:-1])
    starts = is_start.nonzero()[0]
    ends = _is_run_start(own[::-1], other[::-1])[::-1].nonzero()[0]
    batch_size = max(_CELLS // len(own), 1)
    for offset in range(0, len(starts), batch_size):
        batch = starts[offset : offset + batch_size, None]
        is_new = (previous < batch) & (positions >= batch)
        sizes, shared = (
            flags.cumsum(axis=1)[:, ends] for flags in (is_new, is_new & is_shared)
        )
        unshared = np.maximum(
            np.maximum(
                min_missing[ends] - max_missing[batch],
                min_missing[batch] - max_missing[ends],
            ),
            0,
        )
        is_candidate = (ends >= batch + source.width - 1) & (
            shared >= source.similarity * (sizes + unshared) - FLOAT_TOLERANCE
        )
        for row in is_candidate.any(axis=1).nonzero()[0].tolist():
            yield batch.item(row), is_new[row].nonzero()[0], ends[
                is_candidate[row]
            ], sizes[row, is_candidate[row]]


def _find_unordered_spans(
    own: np.ndarray, other: np.ndarray, width: int, similarity: float
) -> Iterator[Match]:
    """Yield the longest similar spans of arbitrary sequences. Shingle IDs must be less than their combined length."""
    source = _SourceSequence(other, width, similarity)
    max_end = -1
    for start, distinct_positions, ends, sizes in _iter_candidate_spans(own, source):
        first_seen = np.full(len(own) + len(other), len(own))
        first_seen[own[distinct_positions]] = distinct_positions
        positions = np.arange(len(other))
        remaining = len(ends)
        while remaining and (last := ends.item(remaining - 1)) > max_end:
            positions = positions[first_seen[other[positions]] <= last]
            gain, best_match = source.match(
                positions, sizes.item(remaining - 1), own[[start, last]]
            )
            if best_match:
                yield start, last - start + 1, *best_match
                max_end = last
                break
            # A shorter span cannot achieve a higher gain, so prune the candidates that require one.
            remaining = min(
                remaining - 1,
                sizes.searchsorted((gain + FLOAT_TOLERANCE) / similarity, side="right"),
            )
        if max_end == len(own) - 1:
            return


def find_longest_similar_spans(
    own_shingles: np.ndarray,
    other_shingles: np.ndarray,
    lookup: ShingleLookup,
    width: int,
    similarity: float,
) -> Iterator[Match]:
    """Yield each maximal span of ``own_shingles`` that is similar to a span of ``other_shingles``, with its best match.

    Both sequences must have at least ``width`` shingles, and start and end with shared shingles. Each result
    contains the start and length of both spans, and their Jaccard similarity.
    """
    own = lookup.places(own_shingles, own_shingles)
    other = lookup.places(other_shingles, other_shingles)
    matches = lookup.places(own_shingles, other_shingles)
    is_representative = own == np.arange(len(own))
    is_shared = matches >= 0
    shared = int(np.count_nonzero(is_representative & is_shared))
    distinct = int(
        np.count_nonzero(is_representative)
        + np.count_nonzero(other == np.arange(len(other)))
    )
    if (
        min(len(own_shingles), len(other_shingles)) >= width
        and (jaccard := shared / (distinct - shared)) >= similarity
    ):
        yield 0, len(own_shingles), 0, len(other_shingles), jaccard
        return
    duplicates = len(own_shingles) + len(other_shingles) - distinct
    if shared < similarity * (2 * width - duplicates - shared) - FLOAT_TOLERANCE:
        return
    other_indices = matches[is_shared]
    if not duplicates and (other_indices[1:] > other_indices[:-1]).all():
        yield from _find_ordered_spans(
            is_shared.nonzero()[0], other_indices, width, similarity
        )
    else:
        yield from _find_unordered_spans(
            np.where(is_shared, matches, own + len(other)), other, width, similarity
        )
