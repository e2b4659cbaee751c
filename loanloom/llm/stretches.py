"""Find candidate spans and their probe shingles in high-frequency regions (see ``crowds``), vectorized per task.

The shingles of all regions are stored in one array, so the number of NumPy calls does not grow with the region count.
"""

import numpy as np
import pyarrow as pa

from loanloom.llm.alignment import PassageSearchConfig
from loanloom.llm.arrays import find_equal_runs, ranges
from loanloom.llm.spans import FLOAT_TOLERANCE, previous_occurrences


def repeat_distances(shingles: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the distance to each shingle's previous occurrence, or ``len(shingles)``. Only ``positions`` are checked."""
    distances = np.full(len(shingles), len(shingles))
    previous = previous_occurrences(shingles[positions])
    distances[positions] = np.where(
        previous < 0, len(shingles), positions - positions[previous]
    )
    return distances


def _find_furthest_ends(
    start_gains: np.ndarray, end_gains: np.ndarray, group_ids: np.ndarray
) -> np.ndarray:
    """For each start, return the last end in its group whose cumulative gain is at least as high, within about 0.01."""
    group_offsets = group_ids * (
        200 * int(np.abs(np.append(start_gains, end_gains)).max(initial=0) + 2)
    )
    start_gains, end_gains = (
        np.floor(100 * gains).astype(np.int64) - group_offsets
        for gains in (start_gains, end_gains)
    )
    return (
        len(end_gains)
        - 1
        - np.maximum.accumulate(end_gains[::-1]).searchsorted(start_gains - 1)
    )


def find_enclosing_ranges(
    distances: np.ndarray,
    shared_mask: np.ndarray,
    group_ids: np.ndarray,
    config: PassageSearchConfig,
) -> np.ndarray:
    """Compute ``crowds.find_candidate_passages`` for each group, as one row of first and one row of last positions."""
    similarity, (group_starts, sizes) = config.similarity, find_equal_runs(group_ids)
    is_first = np.arange(len(shared_mask)) - distances < group_starts.repeat(sizes)
    run_starts, sizes = find_equal_runs(shared_mask, group_ids)
    # Counting every duplicate in a passage's favour makes gains additive, so one pass bounds the ends for all starts.
    gains = np.where(
        shared_mask[run_starts],
        (1 - similarity) * sizes,
        -similarity * np.add.reduceat(is_first, run_starts),
    )
    run_starts, sizes, gains, prefix_gains = (
        values[shared_mask[run_starts]]
        for values in (run_starts, sizes, gains, gains.cumsum())
    )
    run_ends = run_starts + sizes - 1
    runs, counts = find_equal_runs(
        (run_starts - np.roll(run_ends, 1) > config.width).cumsum(),
        group_ids[run_starts],
    )
    limits = run_ends[
        _find_furthest_ends(
            prefix_gains - gains, prefix_gains, np.arange(len(runs)).repeat(counts)
        )
    ]
    max_limits = np.maximum.accumulate(
        np.where(limits - run_starts + 1 >= config.width, limits, -1)
    )

    # Extending left over shared shingles never lowers similarity, so only the start of each run is tried.
    stops = runs + counts
    max_ends = run_starts[runs] - 1
    passages = [np.empty((2, 0), np.int64)]
    while (
        is_active := (
            runs := np.maximum(runs, max_limits.searchsorted(max_ends, side="right"))
        )
        < stops
    ).any():
        runs = runs[is_active]
        stops = stops[is_active]
        max_ends = max_ends[is_active]
        starts = run_starts[runs]
        sizes = np.where(
            limits[runs] > np.maximum(run_ends[runs], max_ends),
            limits[runs] - starts + 1,
            1,
        )
        indices = ranges(starts, sizes)
        offsets = sizes.cumsum() - sizes
        is_shared = shared_mask[indices]
        is_new = indices - distances[indices] < starts.repeat(sizes)
        prefix_gains = (is_new & is_shared).cumsum() - similarity * is_new.cumsum()
        can_end = is_shared & (
            prefix_gains
            > (prefix_gains[offsets] - 1 + similarity - FLOAT_TOLERANCE).repeat(sizes)
        )
        ends = np.maximum(
            np.maximum.reduceat(indices * can_end, offsets), run_ends[runs]
        )
        is_long_enough = ends - starts + 1 >= config.width
        passages.append([starts[is_long_enough], ends[is_long_enough]])
        runs = runs + 1
        max_ends = np.where(is_long_enough, np.maximum(max_ends, ends), max_ends)
    return np.hstack(passages)


class _RegionShingles:
    """Shingles and their frequencies (``holders``). Methods take ranges as parallel ``starts`` and ``sizes`` arrays."""

    def __init__(
        self, shingles: np.ndarray, frequencies: np.ndarray, config: PassageSearchConfig
    ):
        self.shingles = shingles
        self.holders = frequencies
        self.search = config
        self.distances = repeat_distances(shingles, frequencies.nonzero()[0])

    def open_runs(
        self, starts: np.ndarray, sizes: np.ndarray, cutoffs: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Merge candidate passages of shingles more frequent than ``cutoffs``; return each run's range, start and size."""
        indices = ranges(starts, sizes)
        range_ids = np.arange(len(starts)).repeat(sizes)
        passages = find_enclosing_ranges(
            self.distances[indices],
            self.holders[indices] > cutoffs[range_ids],
            range_ids,
            self.search,
        )
        span_starts, span_ends = passages[:, passages[0].argsort()]
        span_ends = np.maximum.accumulate(span_ends)
        runs, counts = find_equal_runs(
            (span_starts > np.roll(span_ends, 1) + 1).cumsum(), range_ids[span_starts]
        )
        return (
            range_ids[span_starts[runs]],
            indices[span_starts[runs]],
            span_ends[runs + counts - 1] - span_starts[runs] + 1,
        )

    def strike(
        self, starts: np.ndarray, sizes: np.ndarray, cutoffs: np.ndarray
    ) -> tuple[np.ndarray, pa.ListArray]:
        """Binary-search for the lowest frequency cutoff that shrinks each span; return it and the shingles it prunes."""
        indices, range_ids = ranges(starts, sizes), np.arange(len(starts)).repeat(sizes)
        frequencies, max_cutoffs = self.holders[indices], np.minimum(
            self.holders[starts], self.holders[starts + sizes - 1]
        )
        rare = np.flatnonzero(
            (frequencies > cutoffs[range_ids]) & (frequencies <= max_cutoffs[range_ids])
        )
        rare = rare[
            indices[rare] - self.distances[indices[rare]] < starts[range_ids[rare]]
        ]
        indices, range_ids, frequencies, stride = (
            indices[rare],
            range_ids[rare],
            frequencies[rare],
            max_cutoffs.max(initial=0) + 1,
        )

        candidates = np.sort(range_ids * stride + frequencies)
        boundary_ids = np.arange(len(starts) + 1)
        candidates = candidates[find_equal_runs(candidates)[0]]
        low = candidates.searchsorted(boundary_ids[:-1] * stride)
        high = candidates.searchsorted(boundary_ids[1:] * stride) - 1
        while len(active := np.flatnonzero(low < high)):
            middle = (low[active] + high[active]) // 2
            is_unchanged = np.zeros(len(active), bool)
            parents, _, new_sizes = self.open_runs(
                starts[active], sizes[active], candidates[middle] % stride
            )
            is_unchanged[parents[new_sizes == sizes[active[parents]]]] = True
            low[active[is_unchanged]], high[active[~is_unchanged]] = (
                middle[is_unchanged] + 1,
                middle[~is_unchanged],
            )

        new_cutoffs = candidates[low] % stride
        probes, range_ids = (
            values[frequencies <= new_cutoffs[range_ids]]
            for values in (self.shingles[indices], range_ids)
        )
        return new_cutoffs, pa.ListArray.from_arrays(
            range_ids.searchsorted(boundary_ids).astype(np.int32), probes
        )


def find_nested_candidate_spans(
    shingles: np.ndarray,
    frequencies: np.ndarray,
    counts: np.ndarray,
    config: PassageSearchConfig,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.ListArray]:
    """Return each candidate span's region index, first and last position within the region, and probe shingles.

    ``counts`` is the number of shingles per region. ``frequencies`` is 0 for a shingle that occurs only once.
    """
    offsets = counts.cumsum() - counts
    has_min_shared = np.add.reduceat(frequencies > 0, offsets) >= config.least_shared
    regions = _RegionShingles(
        shingles, frequencies * has_min_shared.repeat(counts), config
    )
    region_ids = has_min_shared.nonzero()[0]
    starts = offsets[region_ids]
    sizes = counts[region_ids]
    cutoffs = np.zeros_like(region_ids)
    levels = []
    while len(region_ids) or not levels:
        parents, starts, sizes = regions.open_runs(starts, sizes, cutoffs)
        region_ids, (cutoffs, probes) = region_ids[parents], regions.strike(
            starts, sizes, cutoffs[parents]
        )
        levels.append(
            (
                region_ids,
                starts - offsets[region_ids],
                starts - offsets[region_ids] + sizes - 1,
                probes,
            )
        )
    *index_columns, probes = zip(*levels)
    return *map(np.concatenate, index_columns), pa.concat_arrays(probes)
