import shutil

import pytest

import corpus_pipeline
from loanloom.sources.workspace import materialize
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    read_table_rows,
    check_and_drop_extra_columns,
)

DOCUMENTS = "doc_id bigint, text string, lang string"


@pytest.fixture
def corpus_dir(tmp_path, tiny_dir) -> str:
    shutil.copy(f"{tiny_dir}/benchmark.parquet", tmp_path)
    return str(tmp_path)


def test_each_stage_removes_its_target_defect_and_remaining_documents_are_packed(
    spark, tiny_dir, corpus_dir
):
    rows = read_table_rows(tiny_dir, "documents", "doc_id", "text", "lang")
    (benchmark_text,), *_ = read_table_rows(tiny_dir, "benchmark", "text")
    # Build synthetic documents from reordered English sample words, injecting one defect into each but the first.
    words = [
        word
        for _, text, lang in rows
        if lang == "en"
        for word in text.split()
        if word.isalpha()
    ]
    clean_text, *base_texts = (" ".join(words[start::97]) for start in range(12))
    synthetic_rows = [
        (1000, clean_text, "en"),
        (1001, "абвг дежз икл " * 100, None),
        (1002, clean_text.replace(" ", "  "), "en"),
        (1003, f"{base_texts[0]} {benchmark_text}", "en"),
        *[
            (1010 + i, f"{base_text}\nShare this page", "en")
            for i, base_text in enumerate(base_texts[1:])
        ],
    ]
    docs_df = documents(
        spark,
        rows + synthetic_rows + [(*row, None) for row in make_edge_case_rows()],
        DOCUMENTS,
    )

    stage_outputs = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, corpus_dir), name)
        stage_outputs.append(
            {doc_id: text for doc_id, text, _ in check_and_drop_extra_columns(docs_df)}
        )
    assert [
        sorted(set(texts) & {1000, 1001, 1002, 1003}) for texts in stage_outputs
    ] == [
        [1000, 1002, 1003],
        [1000, 1002, 1003],
        [1000, 1003],
        [1000],
    ]
    assert (stage_outputs[-1][1000], stage_outputs[-1][1010]) == (
        clean_text,
        base_texts[1],
    )
    assert {
        piece.doc_id
        for piece in corpus_pipeline.pack(spark, docs_df, corpus_dir).collect()
    } == set(stage_outputs[-1])


def test_empty_corpus_returns_no_pieces(spark, corpus_dir):
    documents(spark, [], DOCUMENTS).write.parquet(f"{corpus_dir}/documents.parquet")
    assert corpus_pipeline.run(spark, corpus_dir).count() == 0
