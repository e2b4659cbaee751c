from itertools import combinations, groupby

import numpy as np
import pytest

from loanloom.llm import stretches
from loanloom.llm.alignment import PassageSearchConfig
from tests.llm.test_alignment import record_calls

SEARCH = PassageSearchConfig(min_words=10)


def open_runs(
    shingles: list[int], is_shared: np.ndarray, positions: list[int]
) -> list[list[int]]:
    """Return the contiguous runs of positions covered by a candidate passage, using brute force."""
    covered = set()
    for first, last in combinations([pos for pos in positions if is_shared[pos]], 2):
        shared_positions = [pos for pos in range(first, last + 1) if is_shared[pos]]
        shared = {shingles[pos] for pos in shared_positions}
        distinct = set(shingles[first : last + 1])
        if last - first + 1 >= SEARCH.width >= np.diff(
            shared_positions
        ).max() and 5 * len(shared) >= 4 * len(distinct):
            covered.update(range(first, last + 1))
    return [
        list(run)
        for is_covered, run in groupby(positions, lambda pos: pos in covered)
        if is_covered
    ]


def brute_force_stretches(
    shingles: list[int],
    frequencies: np.ndarray,
    positions: list[int],
    threshold: int = 0,
):
    """Yield one region's nested candidate spans by raising the shingle frequency threshold one step at a time."""
    for run in open_runs(shingles, frequencies > threshold, positions):
        next_threshold = threshold + 1
        while open_runs(shingles, frequencies > next_threshold, run) == [run]:
            next_threshold += 1
        yield run[0], run[-1], sorted(
            {
                shingles[pos]
                for pos in run
                if threshold < frequencies[pos] <= next_threshold
            }
        )
        yield from brute_force_stretches(shingles, frequencies, run, next_threshold)


def generate_regions(vocab_size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    rng = np.random.default_rng(vocab_size)
    lengths = rng.integers(SEARCH.width, 30, 25)
    shingles = rng.integers(vocab_size, size=lengths.sum())
    is_unique = rng.random(lengths.sum()) < 0.15
    frequencies = np.where(is_unique, 0, rng.integers(2, 9, vocab_size)[shingles])
    return (
        np.where(is_unique, vocab_size + np.arange(len(shingles)), shingles),
        frequencies,
        lengths,
    )


@pytest.mark.parametrize("kinds", [2, 6, 20, 1000])
def test_batched_candidate_spans_match_brute_force(kinds):
    (shingles, frequencies, lengths), expected = generate_regions(kinds), []
    for row, (row_shingles, row_frequencies) in enumerate(
        zip(*(np.split(values, lengths.cumsum()) for values in (shingles, frequencies)))
    ):
        expected += [
            (row, *span)
            for span in brute_force_stretches(
                row_shingles.tolist(), row_frequencies, list(range(len(row_shingles)))
            )
        ]
    actual = zip(
        *(
            column.tolist()
            for column in stretches.find_nested_candidate_spans(
                shingles, frequencies, lengths, SEARCH
            )
        )
    )
    assert expected and sorted(
        (*location, sorted(probes)) for *location, probes in actual
    ) == sorted(expected)


def test_pass_count_does_not_grow_with_region_count(monkeypatch):
    calls = record_calls(monkeypatch, stretches, "ranges")
    regions = generate_regions(20)
    baseline_rows, *_ = stretches.find_nested_candidate_spans(*regions, SEARCH)
    baseline_call_count = len(calls)
    scaled_rows, *_ = stretches.find_nested_candidate_spans(
        *(np.tile(values, 50) for values in regions), SEARCH
    )
    assert (
        len(scaled_rows) == 50 * len(baseline_rows)
        and len(calls) == 2 * baseline_call_count
    )


def test_regions_without_shared_shingles_have_no_candidate_spans():
    result = stretches.find_nested_candidate_spans(
        np.arange(20), np.zeros(20, int), np.array([8, 12]), SEARCH
    )
    assert [len(column) for column in result] == [0] * 4
