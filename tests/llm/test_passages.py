import time
from collections import defaultdict
from itertools import combinations, groupby, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from loanloom.llm import crowds, queries
from loanloom.llm.alignment import find_similar_passages
from loanloom.llm.compact_windows import (
    find_cartesian_tree_nodes,
    build_compact_windows,
)
from loanloom.llm.crowds import find_candidate_passages
from loanloom.llm.passages import (
    PassageSearchConfig,
    cut_repeated_passages,
    find_repeated_passages,
)
from loanloom.sources import workspace
from tests.helpers import assert_same_rows
from tests.llm.corpus import (
    documents,
    generate_words,
    make_edge_case_rows,
    plain_words,
    generate_text,
    read_table_rows,
    check_and_drop_extra_columns,
)


def jaccard_similarity(target: list[str], source: list[str]) -> float:
    a, b = (
        {tuple(words[start : start + 5]) for start in range(len(words) - 4)}
        for words in (target, source)
    )
    return len(a & b) / len(a | b)


def assert_sound_and_complete(rows: list[tuple], passages: list) -> None:
    """Assert that reported similarities are exact and every 50-gram seen in an earlier document lies in a passage."""
    words_by_doc = {doc_id: plain_words(text) for doc_id, text in rows}
    covered_starts = defaultdict(list)
    for match in passages:
        target = words_by_doc[match.doc_id][match.start :][: match.length]
        source = words_by_doc[match.source_doc_id][match.source_start :][
            : match.source_length
        ]
        assert match.source_doc_id < match.doc_id and (len(target), len(source)) == (
            match.length,
            match.source_length,
        )
        assert (
            min(len(target), len(source)) >= 50
            and 0.8 <= jaccard_similarity(target, source) == match.similarity
        )
        covered_starts[match.doc_id].append(
            range(match.start, match.start + match.length - 49)
        )
    first_doc_by_hash = {}
    for doc_id in sorted(words_by_doc):
        for start in range(len(words_by_doc[doc_id]) - 49):
            if (
                first_doc_by_hash.setdefault(
                    hash(tuple(words_by_doc[doc_id][start : start + 50])), doc_id
                )
                != doc_id
            ):
                assert any(start in span for span in covered_starts[doc_id]), (
                    doc_id,
                    start,
                )


def make_document_with_passage(passage: list[str], doc_id: int) -> tuple:
    return doc_id, " ".join(
        [
            generate_text(30, ("before", doc_id)),
            *passage,
            generate_text(40, ("after", doc_id)),
        ]
    )


def replace_words_at(passage: list[str], *positions: int) -> list[str]:
    return [
        f"changed{pos}" if pos in positions else word
        for pos, word in enumerate(passage)
    ]


def test_cartesian_tree_nodes_are_maximal_ranges_around_their_minimum():
    hashes = np.random.default_rng(0).integers(0, 2**64, 400, np.uint64)
    expected = set()
    for begin, end in (0, 150), (160, 400):
        for min_pos in range(begin, end):
            smaller_positions = [
                pos for pos in range(begin, end) if hashes[pos] < hashes[min_pos]
            ]
            start = max(
                [begin, *(pos + 1 for pos in smaller_positions if pos < min_pos)]
            )
            stop = min([end, *(pos for pos in smaller_positions if pos > min_pos)])
            expected |= {(start, min_pos, stop)} if stop - start >= 10 else set()
    nodes = find_cartesian_tree_nodes(
        hashes, np.array([[0, 150], [150, 155], [160, 400]]), 10
    )
    assert set(map(tuple, nodes.T.tolist())) == expected


def test_windows_cover_each_start_once_and_stay_compact_on_repetitive_text():
    texts = [list(range(5000)), [7] * 5000, list(range(50))]
    for text, windows in zip(
        texts, build_compact_windows(pa.array(texts), 5, 50, 1).to_pylist()
    ):
        starts = [
            start
            for window in windows
            for start in range(window["first"], window["last"] + 1)
        ]
        assert starts == list(range(len(text) - 49)) and len(windows) <= len(text) / 15


def test_verification_trims_and_splits_at_unmatched_text():
    passage_a = generate_words(60, 1)
    passage_b = generate_words(70, 2)
    short_passage = generate_words(49, 3)
    target = (
        ["x"] * 3
        + passage_a
        + generate_words(80, 4)
        + passage_b
        + generate_words(30, 5)
        + short_passage
    )
    source = short_passage + generate_words(60, 6) + passage_b + passage_a
    assert sorted(find_similar_passages(target, source, 5, 50, 0.8)) == [
        (3, 60, 179, 60, 1.0),
        (143, 70, 109, 70, 1.0),
    ]


def test_verification_finds_passage_across_widest_gap():
    words = generate_words(99, "scattered")
    assert list(
        find_similar_passages(replace_words_at(words, 10, 49, 88), words, 5, 50, 0.8)
    ) == [(11, 77, 11, 77, 68 / 78)]


def brute_force_similar_spans(
    target: list[str], source: list[str], shingle_size: int, min_words: int
) -> set[tuple]:
    """Return all span pairs with Jaccard similarity >= 0.8 that start and end with shared shingles."""

    def iter_spans(words: list[str]):
        for start, end in combinations(range(len(words) + 1), 2):
            if end - start >= min_words:
                shingles = [
                    " ".join(words[pos : pos + shingle_size])
                    for pos in range(start, end - shingle_size + 1)
                ]
                yield (start, end - start), set(shingles), {shingles[0], shingles[-1]}

    return {
        (*target_span, *source_span, similarity)
        for (target_span, a, a_edges), (source_span, b, b_edges) in product(
            iter_spans(target), iter_spans(source)
        )
        if a_edges <= b
        and b_edges <= a
        and (similarity := len(a & b) / len(a | b)) >= 0.8
    }


@pytest.mark.parametrize(
    "shingle, min_words, size, cases",
    [(5, 50, 85, 24), (2, 8, 20, 400), (1, 5, 14, 400)],
)
def test_verification_matches_brute_force_on_maximal_spans(
    shingle, min_words, size, cases
):
    rng = np.random.default_rng(2)
    for vocab_size in [2, 4, 12, 10**6] * (cases // 4):
        source = list(map(str, rng.integers(vocab_size, size=size)))
        rotation = rng.choice([0, 0, rng.integers(size)])
        target = source[rotation:] + source[:rotation]
        for pos in rng.integers(size, size=3):
            target[pos : pos + rng.integers(2)] = [f"changed{pos}"] * rng.integers(2)
        expected = brute_force_similar_spans(target, source, shingle, min_words)
        actual = set(find_similar_passages(target, source, shingle, min_words, 0.8))
        assert actual <= expected
        for start, length, *_ in expected:
            assert any(
                match_start <= start and start + length <= match_start + match_length
                for match_start, match_length, *_ in actual
            ), (target, source)


def test_repeated_passages_finds_all_exact_duplicates_without_false_positives(
    spark, sample_dir
):
    passages = (
        queries.repeated_passages(spark, sample_dir)
        .selectExpr("doc_id", "inline(passages)")
        .collect()
    )
    assert any(match.similarity < 1 for match in passages)
    assert_sound_and_complete(
        read_table_rows(sample_dir, "documents", "doc_id", "text"), passages
    )


def test_finds_near_duplicates_and_ignores_dissimilar_or_short_passages(spark):
    rows = []
    for pair in range(60):
        passage = generate_words(49 if pair >= 50 else 80, pair)
        edit_positions = [40] if pair < 40 else range(5, 80, 15) if pair < 50 else []
        edited = [
            "changed" if pos in edit_positions else word
            for pos, word in enumerate(passage)
        ]
        rows += [
            make_document_with_passage(passage, 2 * pair),
            make_document_with_passage(edited, 2 * pair + 1),
        ]
    expected = [(2 * pair + 1, 30, 80, 2 * pair, 30, 80, 71 / 81) for pair in range(40)]
    assert_same_rows(find_repeated_passages(documents(spark, rows)), expected)


def test_finds_passages_at_length_and_similarity_thresholds(spark):
    rows = []
    for pair in range(300):
        passage = generate_words(50, ("barely", pair))
        rows += [
            make_document_with_passage(passage, 2 * pair),
            make_document_with_passage(replace_words_at(passage, 25), 2 * pair + 1),
        ]
    expected = [
        (2 * pair + 1, 30, 50, 2 * pair, 30, 50, 41 / 51) for pair in range(300)
    ]
    assert_same_rows(find_repeated_passages(documents(spark, rows)), expected)


@pytest.mark.parametrize("crowd", [8, 1])
def test_hot_passage_links_to_first_full_occurrence_despite_earlier_partial_matches(
    spark, no_key_is_harmless, crowd
):
    passage = generate_words(50, "hot")
    rows = [
        make_document_with_passage(passage[:30], 0),
        make_document_with_passage(passage[20:], 1),
        *[make_document_with_passage(passage, doc_id) for doc_id in range(2, 200)],
    ]
    actual_df = find_repeated_passages(
        documents(spark, rows), PassageSearchConfig(crowd=crowd)
    )
    assert_same_rows(
        actual_df, [(doc_id, 30, 50, 2, 30, 50, 1.0) for doc_id in range(3, 200)]
    )


def test_candidates_cover_exactly_the_spans_meeting_length_and_overlap_thresholds():
    rng = np.random.default_rng(0)
    config = PassageSearchConfig(min_words=14)
    for vocab_size in [5, 20, 1000] * 100:
        shingles = rng.integers(vocab_size, size=40)
        shared_mask = (rng.random(vocab_size) < 0.65)[shingles]
        expected = set()
        for first, last in combinations(np.flatnonzero(shared_mask), 2):
            span = shingles[first : last + 1]
            is_shared = shared_mask[first : last + 1]
            if len(span) >= 10 >= np.diff(np.flatnonzero(is_shared)).max():
                expected.update(
                    range(first, last + 1)
                    if len(set(span[is_shared])) * 5 >= len(set(span)) * 4
                    else []
                )
        candidates = find_candidate_passages(shingles, shared_mask, config)
        assert {
            pos for first, last in candidates for pos in range(first, last + 1)
        } == expected


def test_finds_near_duplicate_made_of_frequent_shingles(spark, no_key_is_harmless):
    rows, expected = [], []
    for cluster in range(5):
        passage, base_id = generate_words(60, ("common", cluster)), 1000 * cluster
        rows += [
            make_document_with_passage(
                passage[:35] if n % 2 else passage[25:], base_id + n
            )
            for n in range(80)
        ]
        rows += [
            make_document_with_passage(passage, base_id + 100),
            make_document_with_passage(
                [*passage[:30], "changed", *passage[31:]], base_id + 101
            ),
        ]
        expected.append((base_id + 101, 30, 60, base_id + 100, 30, 60, 51 / 61))
    assert_same_rows(find_repeated_passages(documents(spark, rows)), expected)


def test_no_near_duplicates_remain_among_heavily_edited_copies(spark):
    rng = np.random.default_rng(1)
    base_words = generate_words(300, "family")
    texts = []
    for doc_id in range(60):
        texts.append(
            [f"edit{doc_id}" if rng.random() < 0.03 else word for word in base_words]
        )
    rows = [(doc_id, " ".join(words)) for doc_id, words in enumerate(texts)]
    passages = find_repeated_passages(
        documents(spark, rows), PassageSearchConfig(crowd=1)
    ).collect()
    assert_sound_and_complete(rows, passages)
    covered_positions = {
        (match.doc_id, match.start + offset)
        for match in passages
        for offset in range(match.length)
    }
    for doc_id, words in enumerate(texts):
        for is_covered, run in groupby(
            range(len(words)), lambda pos: (doc_id, pos) in covered_positions
        ):
            run_words = [words[pos] for pos in run]
            assert is_covered or not any(
                any(find_similar_passages(run_words, source, 5, 50, 0.8))
                for source in texts[:doc_id]
            )


def test_hot_passages_do_not_mask_near_duplicate_links_or_adjacent_words(spark):
    hot_passage = generate_words(60, "hot")
    long_passage = generate_words(80, "long")
    base_words = generate_words(200, "base")
    texts = {
        0: replace_words_at(hot_passage, 20),
        1: replace_words_at(hot_passage, 40),
    } | dict.fromkeys(range(2, 22), hot_passage)
    texts |= dict.fromkeys(range(100, 120), long_passage[:60]) | dict.fromkeys(
        range(120, 140), long_passage[35:]
    )
    texts |= {140: long_passage, 141: replace_words_at(long_passage, 60)}
    texts |= {200 + n: replace_words_at(base_words, 60 + 2 * n) for n in range(40)}
    rows = [
        make_document_with_passage(words, doc_id) for doc_id, words in texts.items()
    ]
    passages = find_repeated_passages(documents(spark, rows)).collect()
    assert_sound_and_complete(rows, passages)
    expected = {(2, 30, 60, 0), (2, 30, 60, 1), (141, 30, 80, 140)} | {
        (doc_id, 30, 60, 2) for doc_id in range(3, 22)
    }
    expected |= {
        (later, 30, 200, earlier) for earlier, later in combinations(range(200, 240), 2)
    }
    missing = expected - {match[:4] for match in passages}
    assert (
        not missing
    ), f"{len(missing)} of {len(expected)} links are missing, first {sorted(missing)[:3]}"


def test_links_large_cluster_in_tiled_passes_and_drops_intermediate_tables(
    spark, tmp_path, monkeypatch
):
    base_words = generate_words(200, "base")
    tables_per_pass = []
    original_fn = crowds._partners
    rows = [
        make_document_with_passage(replace_words_at(base_words, 60 + 2 * n), n)
        for n in range(40)
    ]

    def list_tables() -> set[str]:
        return {
            table_dir.name.removeprefix("loanloom-").rpartition("-")[0]
            for table_dir in tmp_path.iterdir()
        }

    def record_tables(*args):
        tables_per_pass.append(list_tables())
        return original_fn(*args)

    monkeypatch.setattr(crowds, "_partners", record_tables)
    monkeypatch.setattr(crowds, "_pass_count", lambda spans_df: 2, raising=False)
    monkeypatch.setattr(crowds, "_TILE_SIDE", 4, raising=False)
    monkeypatch.setattr(workspace, "_shared_folder", lambda spark: str(tmp_path))
    actual = {
        passage[:4]
        for passage in find_repeated_passages(documents(spark, rows)).collect()
    }
    assert {
        (later, 30, 200, earlier) for earlier, later in combinations(range(40), 2)
    } <= actual
    assert list_tables() == {"texts", "verified", "runs", "near-duplicates", "members"}
    assert len(tables_per_pass) == 2 and not tables_per_pass[1] & {
        "compact-windows",
        "shared-windows",
        "excerpts",
        "partners",
        "tiles",
    }


def test_pass_count_scales_with_probe_collisions(spark):
    spans_df = spark.range(10_000).selectExpr(
        "array(7L) AS probes", "0 AS first", "99 AS last"
    )
    assert [crowds._pass_count(spans_df.limit(size)) for size in (0, 100, 10_000)] == [
        1,
        1,
        12,
    ]


def test_shuffle_files_are_deleted_while_plan_is_still_referenced(spark):
    local_dirs = [
        Path(local_dir)
        for local_dir in spark._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    ]

    def list_shuffle_files() -> set[Path]:
        return {
            file
            for local_dir in local_dirs
            for file in local_dir.glob("*/shuffle_*.data")
        }

    initial_files = list_shuffle_files()
    original_setting = spark.conf.get(workspace._SHUFFLE_CLEANUP)
    with workspace.short_lived_shuffles(spark):
        shuffled_df = spark.range(100).repartition(3, "id")
        assert len(shuffled_df.collect()) == 100
    deadline = time.monotonic() + 20
    while list_shuffle_files() - initial_files and time.monotonic() < deadline:
        time.sleep(0.1)
    assert (
        not list_shuffle_files() - initial_files
        and spark.conf.get(workspace._SHUFFLE_CLEANUP) == original_setting
    )


def test_deduplication_preserves_first_occurrences_and_edge_case_rows(spark):
    passage = generate_text(55, "shared")
    repetitive_text = "la " * 5000
    unchanged_rows = [
        (1, f"First. {passage}"),
        (4, repetitive_text),
        (6, f"{generate_text(60, 'own')} {generate_text(60, 'own')}"),
        *make_edge_case_rows(),
    ]
    duplicate_rows = [
        (2, f" Second:\n{passage.upper()} The End"),
        (3, f"first.  {passage}"),
        (5, f"Sing {repetitive_text}"),
    ]
    deduplicated_rows = check_and_drop_extra_columns(
        cut_repeated_passages(
            documents(spark, unchanged_rows + duplicate_rows + duplicate_rows[:1])
        )
    )
    assert_same_rows(
        deduplicated_rows,
        [
            *unchanged_rows,
            (2, " Second:\nThe End"),
            (2, " Second:\nThe End"),
            (3, ""),
            (5, "Sing "),
        ],
    )


def test_empty_input_returns_no_rows(spark):
    assert find_repeated_passages(documents(spark, [])).count() == 0
