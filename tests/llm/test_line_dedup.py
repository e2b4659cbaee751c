import string
from collections import Counter

from loanloom.llm import queries
from loanloom.llm.line_dedup import (
    drop_frequent_lines,
    build_keep_bitmaps,
    apply_keep_bitmaps,
)
from tests.helpers import assert_same_rows
from tests.llm.corpus import (
    ASCII_LOWER,
    documents,
    make_edge_case_rows,
    fetch_sql_rows,
    check_and_drop_extra_columns,
)


def brute_force_line_dedup(rows: list[tuple], min_documents: int) -> list[tuple]:
    def normalize_line(line: str) -> str:
        return line.strip(string.whitespace).translate(ASCII_LOWER)

    doc_frequencies = Counter(
        line
        for _, text in set(rows)
        for line in set(map(normalize_line, (text or "").split("\n")))
    )
    expected = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if not normalize_line(line)
            or doc_frequencies[normalize_line(line)] < min_documents
        ]
        expected.append(
            (
                doc_id,
                len(lines),
                len(lines) - len(retained_lines),
                text and "\n".join(retained_lines),
            )
        )
    return expected


def test_deduplicated_lines_matches_reference_sql(spark, sample_dir):
    expected = fetch_sql_rows(sample_dir, queries.DEDUPLICATED_LINES_SQL)
    assert any(row[2] for row in expected)
    assert_same_rows(queries.deduplicated_lines(spark, sample_dir), expected)


def test_edge_cases_match_brute_force(spark):
    rows = [
        (1, "Menu\n\nown one\nÉTÉ\n\tMENU \r"),
        (2, "menu"),
        (3, "own three\n\x0bmenu\x0c\n\nété\nonly two\nonly two\nonly two\n"),
        (4, "only two\n\nÉté\n\xa0menu"),
        (4, "only two\n\nÉté\n\xa0menu"),
        (None, "MENU\nnameless"),
        (5, "\n".join(f"menu\nline {i}" for i in range(20_000))),
        *make_edge_case_rows(),
    ]
    docs_df = documents(spark, rows)
    expected = brute_force_line_dedup(rows, 3)
    assert [row[2] for row in expected[:4]] == [2, 1, 1, 0]
    assert_same_rows(
        apply_keep_bitmaps(docs_df, build_keep_bitmaps(docs_df, min_documents=3)),
        expected,
    )
    assert_same_rows(
        check_and_drop_extra_columns(drop_frequent_lines(docs_df, min_documents=3)),
        [(r[0], r[3]) for r in expected],
    )


def test_bitmaps_are_run_length_encoded_and_can_keep_first_occurrence(spark):
    docs_df = documents(
        spark, [(2, "footer\nb\nc\nfooter\n-"), (1, "a\nfooter\nfooter\n-")]
    )
    bitmaps_df = build_keep_bitmaps(
        docs_df, min_documents=2, min_chars=2, keep_first=True
    )
    assert {row.key.doc_id: row.keep for row in bitmaps_df.collect()} == {
        1: [(0, 2), (3, 1)],
        2: [(1, 2), (4, 1)],
    }


def test_empty_input_returns_no_rows(spark):
    assert drop_frequent_lines(documents(spark, [])).count() == 0
