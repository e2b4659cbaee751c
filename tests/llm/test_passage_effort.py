"""Tests that passage search avoids redundant work. All texts and edits are synthetic."""

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from loanloom.llm import blocks, covering, spans
from loanloom.llm.alignment import PassageSearchConfig, find_similar_passages
from loanloom.llm.passages import summarize_repeats
from tests.llm.corpus import documents, generate_words
from tests.llm.test_alignment import record_calls


def test_repetitive_text_is_searched_only_once(monkeypatch):
    match_calls = record_calls(monkeypatch, spans._SourceSequence, "match")
    assert not list(
        find_similar_passages(
            ["la"] * 1000, [*["la"] * 30, "stray", *["la"] * 30], 5, 50, 0.8
        )
    )
    assert len(match_calls) == 1


def test_prunes_spans_ruled_out_by_source_insertions(monkeypatch):
    match_calls = record_calls(monkeypatch, spans._SourceSequence, "match")
    words = generate_words(300, "spread")
    target = words[:10] + words
    source = [
        word
        for start in range(0, len(target), 30)
        for word in target[start : start + 30] + generate_words(12, start)
    ]
    assert not list(find_similar_passages(target, source, 5, 50, 0.8))
    assert not match_calls


def test_repetitive_text_passes_a_single_known_span_to_tiles(spark, monkeypatch):
    original_fn, max_span_counts = blocks._filed, []

    def record_span_counts(texts_df, *args):
        max_span_counts.append(texts_df.agg(F.max(F.size("known"))).first()[0])
        return original_fn(texts_df, *args)

    monkeypatch.setattr(blocks, "_filed", record_span_counts)
    summary_df = summarize_repeats(
        documents(spark, [(1, "la " * 300), (2, "la " * 500)]),
        PassageSearchConfig(crowd=1),
    )
    assert sorted(row[:3] for row in summary_df.collect()) == [(1, 1, 0), (2, 1, 500)]
    assert max_span_counts == [1]


def test_coverage_masks_clip_known_spans_to_text_bounds():
    known_spans = pa.array([[[-2, 1], [3, 9]], [], [[0, 2], [1, 2]]])
    masks = [
        mask.tolist()
        for mask in covering._build_coverage_masks(known_spans, np.array([4, 2, 3]))
    ]
    assert masks == [[True, False, False, True], [False, False], [True, True, False]]
