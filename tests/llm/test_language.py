import random
import zlib

import numpy as np
from pyspark.sql import functions as F

from loanloom.llm import queries
from loanloom.llm.language import (
    drop_unidentified,
    fit_language_model,
    identify_languages,
)
from tests.helpers import assert_same_rows
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    read_table_rows,
    check_and_drop_extra_columns,
)

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"


def generate_language_sample(alphabet: str, seed: int, num_words: int = 60) -> str:
    """Generate text in a synthetic language using only characters from ``alphabet``."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 6))) for _ in range(num_words)
    )


def test_held_out_predictions_have_high_accuracy_and_low_rejection_rate(
    spark, sample_dir
):
    labels = dict(read_table_rows(sample_dir, "documents", "doc_id", "lang"))
    predictions = queries.predicted_languages(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in predictions) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        and 0 <= row.score <= 1
        for row in predictions
    )
    held_out = [row for row in predictions if row.held_out]
    assert sum(row.lang_pred == labels[row.doc_id] for row in held_out) >= 0.97 * len(
        held_out
    )
    assert sum(row.rejected for row in held_out) <= 0.03 * len(held_out)


def test_rejects_unknown_languages_and_keeps_short_texts_in_known_languages(
    spark, sample_dir
):
    rows = read_table_rows(sample_dir, "documents", "doc_id", "text", "lang")
    unknown_language_rows = [
        (-1, generate_language_sample("абвгдежзик", 1), None),
        (-2, generate_language_sample("東京大阪日本語", 2), None),
        (-3, generate_text(200, 3), None),
    ]
    short_rows = [
        (-10 - n, " ".join(row[1].split()[: 1 + n % 12]), None)
        for n, row in enumerate(rows[:120])
    ]
    short_rows = [row for row in short_rows if any(map(str.isalpha, row[1]))]
    retained_rows = set(
        check_and_drop_extra_columns(
            drop_unidentified(
                documents(
                    spark, rows + unknown_language_rows + short_rows, LABELLED_SCHEMA
                )
            )
        )
    )
    assert not retained_rows & set(unknown_language_rows)
    assert len(retained_rows & set(short_rows)) >= 0.97 * len(short_rows)


def test_multi_script_language_gets_a_centroid_per_script(spark):
    rows = [
        (
            n,
            generate_language_sample(("abcd", "абвг", "wxyz")[n % 3], n),
            "two" if n % 3 < 2 else "one",
        )
        for n in range(90)
    ]
    model = fit_language_model(
        documents(spark, rows, LABELLED_SCHEMA), sample_per_language=40
    )
    for alphabet in "abcd", "абвг":
        language, score, _ = model.nearest(generate_language_sample(alphabet, 1000))
        assert language == "two" and score > 0.8


def test_idf_uses_all_labelled_rows_regardless_of_sample_size(spark):
    rows = [(n, "aa aa aa" if n < 90 else "zz", "xx") for n in range(99)] + [
        (99, "qq", None),
        (100, "42", "xx"),
    ]
    model = fit_language_model(
        documents(spark, rows, LABELLED_SCHEMA), sample_per_language=10
    )
    assert np.allclose(np.unique(model.idf), 1 + np.log([100 / 91, 100 / 10, 100]))


def test_held_out_labels_do_not_leak_into_training(spark):
    rows = [
        (
            n,
            generate_language_sample("abcd" if n % 2 else "wxyz", n),
            ("w", "a")[n % 2] if n < 40 else "secret",
        )
        for n in range(50)
    ]
    predictions_df = identify_languages(
        documents(spark, rows, LABELLED_SCHEMA), F.col("doc_id") >= 40
    )
    assert_same_rows(
        predictions_df.select("doc_id", "lang_pred"),
        [(n, ("w", "a")[n % 2]) for n in range(50)],
    )


def test_every_edge_case_row_gets_a_prediction(spark):
    rows = [
        (*row, "xx" if i % 2 else None)
        for i, row in enumerate([*make_edge_case_rows(), (1, "12 34 😀 ?!")])
    ]
    predictions_df = identify_languages(documents(spark, rows, LABELLED_SCHEMA))
    letter_mask = [any(map(str.isalpha, text or "")) for _, text, _ in rows]
    expected = [
        (row[0], "xx" if has_letter else "und")
        for row, has_letter in zip(rows, letter_mask)
    ]
    assert_same_rows(predictions_df.select("doc_id", "lang_pred"), expected)
    assert_same_rows(
        predictions_df.filter("lang_pred = 'und'")
        .select("score", "rejected")
        .distinct(),
        [(0.0, True)],
    )


def test_unlabelled_corpus_drops_only_texts_without_letters(spark):
    docs_df = documents(spark, [(1, "word", None), (2, "42", None)], LABELLED_SCHEMA)
    assert check_and_drop_extra_columns(drop_unidentified(docs_df)) == [
        (1, "word", None)
    ]
    assert drop_unidentified(documents(spark, [], LABELLED_SCHEMA)).count() == 0
