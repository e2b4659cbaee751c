"""Tests for the repeated-passage summary. All texts and edits are synthetic."""

from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from loanloom.llm import blocks, collisions, covering, queries
from loanloom.llm.alignment import ShingledTexts, PassageSearchConfig
from loanloom.llm.passages import summarize_repeats
from loanloom.llm.text import WHITE_SPACE, tokenize_words
from loanloom.llm.word_hashes import hash_words, split_words
from loanloom.sources.workspace import materialize
from tests.llm.corpus import (
    documents,
    generate_words,
    make_edge_case_rows,
    generate_text,
)
from tests.llm.test_alignment import record_calls, apply_random_edits
from tests.llm.test_passages import (
    make_document_with_passage,
    assert_sound_and_complete,
    replace_words_at,
)


def words_and_classes(num_texts: int, links) -> tuple[dict, list]:
    """Return each text's repeated word positions and class ID (the lowest text index in its connected component)."""
    repeated_positions, class_ids = defaultdict(set), list(range(num_texts))
    for target_idx, source_idx, (start, length, *_) in links:
        repeated_positions[target_idx].update(range(start, start + length))
        min_id, max_id = sorted([class_ids[target_idx], class_ids[source_idx]])
        class_ids = [
            min_id if class_id == max_id else class_id for class_id in class_ids
        ]
    return repeated_positions, class_ids


def summarize_all_pairs(
    texts: list[list[str]], config: PassageSearchConfig
) -> tuple[dict, list]:
    shingled_texts = ShingledTexts(pa.array(texts), config)
    pairs = [
        (target_idx, source_idx)
        for target_idx in range(len(texts))
        for source_idx in range(target_idx)
    ]
    return words_and_classes(
        len(texts),
        [(*pair, match) for pair in pairs for match in shingled_texts.passages(*pair)],
    )


def summarize_single_tile(
    texts: list[list[str]], config: PassageSearchConfig
) -> tuple[dict, list]:
    indices = np.arange(len(texts))
    tile = covering._TileIndex(
        ShingledTexts(pa.array(texts), config),
        indices,
        np.column_stack([indices, indices]),
    )
    links = [
        link
        for idx, text in enumerate(texts)
        for link in tile.links(idx, idx, np.zeros(len(text), bool))
    ]
    return words_and_classes(len(texts), links)


@pytest.mark.parametrize("cells", [100, 1 << 19])
def test_candidate_pruning_preserves_repeated_words_and_classes(monkeypatch, cells):
    monkeypatch.setattr(covering, "_CELLS", cells)
    rng = np.random.default_rng(cells)
    config = PassageSearchConfig(min_words=12, shingle=2)
    for case, vocab_size in enumerate([3, 6, 15, 10**6] * 10):
        base_words = list(map(str, rng.integers(vocab_size, size=40)))
        rotations = rng.choice([0, 0, rng.integers(40)], 8)
        texts = [
            apply_random_edits(
                base_words[rotation:] + base_words[:rotation], 8, 8 * case + i
            )
            for i, rotation in enumerate(rotations)
        ]
        assert summarize_single_tile(texts, config) == summarize_all_pairs(
            texts, config
        )


def test_near_duplicate_cluster_needs_few_verifications_per_text(monkeypatch):
    verification_calls = record_calls(monkeypatch, ShingledTexts, "passages")
    base_words = generate_words(150, "family")
    repeated_positions, _ = summarize_single_tile(
        [apply_random_edits(base_words, 5, seed) for seed in range(300)],
        PassageSearchConfig(),
    )
    assert len(repeated_positions) > 280 and len(verification_calls) < 3 * 300


def test_near_duplicates_return_one_row_each_and_share_class_id(spark, tmp_path):
    base_words = generate_words(200, "base")
    rows = [
        make_document_with_passage(
            replace_words_at(base_words, 60 + 2 * doc_id), doc_id
        )
        for doc_id in range(40)
    ]
    documents(spark, rows).select("doc_id", "text").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    actual = sorted(queries.repeated_passages(spark, str(tmp_path)).collect())
    assert [row[:3] for row in actual] == [
        (doc_id, 0, 200 if doc_id else 0) for doc_id in range(40)
    ]


def test_multi_pass_summary_with_small_blocks_matches_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(blocks, "_BLOCK_WORDS", 3000)
    monkeypatch.setattr(blocks, "_LEAST_PER_PASS", 1)
    passes = record_calls(monkeypatch, blocks, "verified_where_new")
    config = PassageSearchConfig(crowd=1)
    texts = [
        apply_random_edits(generate_words(150, seed % 2), 7, seed)
        for seed in range(100)
    ]
    rows = [(doc_id, " ".join(text)) for doc_id, text in enumerate(texts)]
    summary_df = materialize(
        summarize_repeats(documents(spark, rows), config), "summary"
    )
    assert_sound_and_complete(
        rows, summary_df.select("doc_id", F.inline("passages")).collect()
    )
    (repeated_positions, class_ids), actual = summarize_all_pairs(
        texts, config
    ), sorted(summary_df.collect())
    assert len(passes) > 1 and [row.class_id for row in actual] == class_ids
    for row in actual:
        assert {
            passage.start + offset
            for passage in row.passages
            for offset in range(passage.length)
        } == repeated_positions[row.doc_id]
        assert row.n_repeated == len(repeated_positions[row.doc_id])


def test_assigns_class_ids_to_edge_case_rows(spark):
    overlapping_rows = [
        (5, f"Again {generate_text(55, 'no id')}"),
        (-3, f"Early {generate_text(70, 'same id')}"),
        (8, generate_text(70, "same id")),
    ]
    actual = [
        row[:3]
        for row in summarize_repeats(
            documents(spark, make_edge_case_rows() + overlapping_rows)
        ).collect()
    ]
    ids_without_repeats = [
        9001,
        9002,
        9003,
        9004,
        9005,
        9005,
        None,
        None,
        -7,
        2**62,
        -3,
    ]
    expected = [
        *((doc_id, doc_id, 0) for doc_id in ids_without_repeats),
        (5, None, 55),
        (8, -3, 70),
        (9005, -3, 70),
    ]
    assert sorted(actual, key=str) == sorted(expected, key=str)


def test_hot_key_handling_does_not_change_min_hash_collisions(spark, monkeypatch):
    config = PassageSearchConfig()
    base_words = generate_words(120, "base")
    docs_df = documents(
        spark,
        [
            make_document_with_passage(apply_random_edits(base_words, 2, seed), seed)
            for seed in range(20)
        ],
    )
    indexed_df = materialize(collisions.index_windows(docs_df, config), "indexed")
    expected = collisions.find_colliding_regions(
        indexed_df, config, materialize
    ).collect()
    hot_hashes = sorted(
        {
            row.min_hash
            for row in collisions._explode_windows(indexed_df, np.ones_like).collect()
        }
    )[::2]
    monkeypatch.setattr(collisions, "hot_keys", lambda *args: hot_hashes)
    actual = collisions.find_colliding_regions(
        indexed_df, config, materialize
    ).collect()
    assert expected and sorted(actual, key=str) == sorted(expected, key=str)


def test_python_tokenization_and_hashing_match_spark(spark):
    rows = [*make_edge_case_rows(), (1, " A\x1cb\x85C\xa0d\x0c e ")]
    hashed_df = documents(spark, rows).select(
        "text", F.transform(tokenize_words(WHITE_SPACE), lambda word: F.xxhash64(word))
    )
    texts, expected = zip(*hashed_df.collect())
    assert hash_words(
        split_words(pa.array([text or "" for text in texts]))
    ).to_pylist() == list(expected)
