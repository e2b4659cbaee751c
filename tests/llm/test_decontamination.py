import re

import pytest

from loanloom.llm import queries
from loanloom.llm.decontamination import (
    cut_contaminated_spans,
    drop_contaminated_documents,
    find_contamination,
)
from loanloom.llm.text import NOT_ALPHANUMERIC
from loanloom.llm.text import tokenize_words as words_of_text
from tests.helpers import assert_same_rows, get_physical_plan
from tests.llm.corpus import (
    documents,
    generate_words,
    make_edge_case_rows,
    plain_words,
    generate_text,
    fetch_sql_rows,
    check_and_drop_extra_columns,
)

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Synthetic benchmark items.
QUESTION_WORDS = generate_words(14, "question")
BENCHMARK_ITEMS = [
    (10, " ".join(QUESTION_WORDS)),
    (10, " ".join(QUESTION_WORDS)),
    (9, " ".join(QUESTION_WORDS[2:])),
    (3, "Café au lait?"),
    (None, "nameless item"),
    (4, "?!"),
    (5, None),
]


def make_benchmark_df(spark, items=BENCHMARK_ITEMS):
    return documents(spark, items, "item_id bigint, text string")


def brute_force_contamination(text: str | None) -> tuple:
    words = plain_words(text, WORD_PATTERN)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item_text in BENCHMARK_ITEMS:
        item_words = plain_words(item_text, WORD_PATTERN)
        ngram_size = min(len(item_words), 10)
        ngrams = [
            item_words[start : start + ngram_size]
            for start in range(len(item_words) - ngram_size + 1)
            if item_words
        ]
        for start in range(len(words)):
            if words[start : start + ngram_size] in ngrams:
                matched_positions.update(range(start, start + ngram_size))
                matched_item_ids.add(item_id)
    return (
        len(words),
        sorted(matched_positions),
        sorted(map(str, matched_item_ids - {None})),
    )


def test_benchmark_overlap_matches_reference_sql(spark, sample_dir):
    expected = fetch_sql_rows(sample_dir, queries.BENCHMARK_OVERLAP_SQL)
    assert any(row[-1] for row in expected)
    assert_same_rows(queries.benchmark_overlap(spark, sample_dir), expected)


def test_separator_regex_lists_characters_instead_of_ranges(spark):
    plan = get_physical_plan(
        documents(spark, [(1, "a b")]).select(
            words_of_text(NOT_ALPHANUMERIC).alias("words")
        )
    )
    (separators,) = re.findall(r"\[\^(\S+)\]\+", plan)
    assert re.fullmatch(r"(\\x[0-9A-F]{2})+", separators)


def test_tokenizer_splits_only_on_non_alphanumeric_ascii(spark):
    code_points = [*range(0x180), 0x2028, 0x212A, 0x3000, 0xFFFD, 0x1F600, 0x10FFFF]
    rows = [
        *[(code, f"{chr(code)}A{chr(code)}b{chr(code)}") for code in code_points],
        *make_edge_case_rows(),
    ]
    actual_df = documents(spark, rows).select("doc_id", words_of_text(NOT_ALPHANUMERIC))
    assert_same_rows(
        actual_df, [(doc_id, plain_words(text, WORD_PATTERN)) for doc_id, text in rows]
    )


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 800])
def test_edge_cases_match_brute_force_in_single_or_multiple_passes(
    spark, broadcast_bytes
):
    rows = [
        (1, "Before: " + "_".join(QUESTION_WORDS).upper() + "; after"),
        (2, " ".join(QUESTION_WORDS[:9])),
        (3, " ".join(QUESTION_WORDS[:10])),
        (4, "café AU-lait, CAFÉ au lait, café au lait"),
        (5, "nameless item"),
        (5, "nameless item"),
        (None, generate_text(30_000, "long") + " " + " ".join(QUESTION_WORDS[4:])),
        *make_edge_case_rows(),
    ]
    actual_df = find_contamination(
        documents(spark, rows),
        make_benchmark_df(spark),
        broadcast_bytes=broadcast_bytes,
    )
    assert_same_rows(
        actual_df, [(doc_id, *brute_force_contamination(text)) for doc_id, text in rows]
    )


def test_removes_contaminated_spans_or_documents_and_preserves_clean_rows(spark):
    docs_df = documents(
        spark,
        [
            (1, "- One CAFé au lait, Please!\n"),
            (2, "café au lait"),
            *make_edge_case_rows(),
        ],
    )
    cleaned_rows = check_and_drop_extra_columns(
        cut_contaminated_spans(docs_df, make_benchmark_df(spark))
    )
    assert_same_rows(
        cleaned_rows, [(1, "- One Please!\n"), (2, ""), *make_edge_case_rows()]
    )
    assert_same_rows(
        check_and_drop_extra_columns(
            drop_contaminated_documents(docs_df, make_benchmark_df(spark))
        ),
        make_edge_case_rows(),
    )


def test_handles_empty_documents_or_empty_benchmark(spark):
    assert (
        find_contamination(documents(spark, []), make_benchmark_df(spark)).count() == 0
    )
    assert_same_rows(
        find_contamination(
            documents(spark, [(1, "a b")]), make_benchmark_df(spark, [])
        ),
        [(1, 2, [], [])],
    )
