from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from loanloom.llm import alignment, spans
from loanloom.llm.alignment import PassageSearchConfig, find_similar_passages
from tests.llm.corpus import generate_words


def apply_random_edits(words: list[str], n_edits: int, seed: int) -> list[str]:
    """Return a copy of ``words`` with random substitutions, insertions and deletions."""
    rng = np.random.default_rng(seed)
    words = list(words)
    for edit_index, position in enumerate(rng.integers(len(words), size=n_edits)):
        words[position : position + rng.integers(2)] = [
            f"edit{seed}-{edit_index}"
        ] * rng.integers(2)
    return words


def record_calls(monkeypatch, owner, name: str) -> list[tuple]:
    """Spy on ``owner.name`` and return a list that collects the arguments of each subsequent call."""
    calls, original = [], getattr(owner, name)
    monkeypatch.setattr(
        owner, name, lambda *args: calls.append(args) or original(*args)
    )
    return calls


def test_verifies_near_duplicate_without_per_span_search(monkeypatch):
    match_calls = record_calls(monkeypatch, spans._SourceSequence, "match")
    words = generate_words(99, "scattered")
    edited_words = [
        "changed" if position in (10, 49, 88) else word
        for position, word in enumerate(words)
    ]
    assert list(find_similar_passages(edited_words, words, 5, 50, 0.8)) == [
        (11, 77, 11, 77, 68 / 78)
    ]
    assert not match_calls


def test_scans_repetitive_text_from_one_start_position_per_run(monkeypatch):
    calls = record_calls(monkeypatch, spans._SourceSequence, "_counted")
    phrase_a = ["la", "li", "lo"]
    phrase_b = ["do", "re", "mi"]
    passages = find_similar_passages(
        [*phrase_a * 40, "stray", *phrase_b * 40],
        [*phrase_a * 300, "odd", *phrase_b * 300],
        5,
        50,
        0.8,
    )
    assert list(passages) == [(0, 120, 0, 900, 1.0), (121, 120, 901, 900, 1.0)]
    assert max(len(starts) for _, starts, _ in calls) <= 2


@pytest.mark.parametrize("cells", [1, 1 << 16])
def test_run_length_search_finds_same_spans_as_full_search(monkeypatch, cells):
    monkeypatch.setattr(spans, "_CELLS", cells)
    base_words = generate_words(400, "base")
    for seed in range(40):
        texts = pa.array(
            [
                apply_random_edits(base_words, 12, 2 * seed),
                apply_random_edits(base_words, 12, 2 * seed + 1),
            ]
        )
        (query_ids, source_ids), lookup = alignment._numbered_shingles(texts, 5)
        positions = lookup.places(query_ids, source_ids)
        found = list(
            spans._find_ordered_spans(
                np.flatnonzero(positions >= 0), positions[positions >= 0], 46, 0.8
            )
        )
        assert found and found == list(
            spans._find_unordered_spans(query_ids, source_ids, 46, 0.8)
        )


def test_shingle_ids_do_not_collide_with_large_vocabulary():
    words = list(map(str, range(1 << 16)))
    (query_ids, source_ids), _ = alignment._numbered_shingles(
        pa.array([words, [words[9], *words[1:6]]]), 5
    )
    assert (
        len(set(query_ids)) == len(words) - 4
        and source_ids[0] not in query_ids
        and source_ids[1] == query_ids[1]
    )


def test_reuses_shingles_across_pairs_within_word_limit(monkeypatch):
    texts = [
        apply_random_edits(generate_words(200, "family"), 5, seed) for seed in range(10)
    ]
    pairs = list(combinations(range(10), 2))
    expected = [
        list(find_similar_passages(texts[i], texts[j], 5, 50, 0.8)) for i, j in pairs
    ]
    args = (
        pa.array(texts),
        np.array(pairs),
        np.tile([0, 300], (len(pairs), 2, 1)),
        PassageSearchConfig(),
    )
    shingle_calls = record_calls(monkeypatch, alignment, "_numbered_shingles")
    assert list(alignment._align_pairs(*args)) == expected and len(shingle_calls) == 1

    shingle_calls.clear()
    monkeypatch.setattr(alignment, "_NUMBERED_WORDS", 1000)
    assert list(alignment._align_pairs(*args)) == expected
    assert max(len(batch.flatten()) for batch, _ in shingle_calls) <= 1000
