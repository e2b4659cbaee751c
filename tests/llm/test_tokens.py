import os

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, models

from loanloom.llm import queries
from loanloom.llm.packing import SequenceLimits, pack_documents
from loanloom.llm.token_counts import count_tokens
from loanloom.llm.tokenizer import ByteLevelTokenizer, load_tokenizer
from tests.helpers import assert_same_rows
from tests.llm.corpus import documents, make_edge_case_rows, read_table_rows

EDGE_CASE_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\x1c",
    "\x85",
    "\xa0",
    "᠎",
    "​",
    "　",
    "'",
    "'s",
    "'ll",
    "a",
    "É",
]
EDGE_CASE_FRAGMENTS += [
    "7",
    "²",
    ".",
    "<",
    "|>",
    "<|endoftext|>",
    "😀",
    "東",
    "́",
    "\U00010400",
    "Ɤ",
    "\x00",
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(queries.default_tokenizer_path())


@pytest.fixture(scope="module")
def tokenizer():
    return ByteLevelTokenizer(queries.default_tokenizer_path())


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "piece_bpe_32k.model"])
def word_based(request):
    """Return ``(path, tokenizer, reference_encode)`` for a tokenizer that splits on spaces."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], request.param)
    if path.endswith(".model"):
        return (
            path,
            load_tokenizer(path),
            SentencePieceProcessor(model_file=path).encode,
        )
    reference = Tokenizer.from_file(path)
    return (
        path,
        load_tokenizer(path),
        lambda text: reference.encode(text, add_special_tokens=False).ids,
    )


def expected_counts(reference, rows: list[tuple]) -> list[tuple]:
    texts = [(doc_id, text or "") for doc_id, text in rows]
    return [
        (
            doc_id,
            len(text.encode()),
            len(reference.encode(text, add_special_tokens=False)),
        )
        for doc_id, text in texts
    ]


@settings(max_examples=1000, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(
            st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=2), max_size=12
        ).map("".join),
        max_size=4,
    )
)
def test_pretoken_encoding_matches_full_text_encoding(library, tokenizer, texts):
    for text, pretokens in zip(
        texts,
        tokenizer.pretokens(pa.array(texts, pa.string())).to_pylist(),
        strict=True,
    ):
        assert "".join(pretokens) == text
        ids = [
            token_id for pretoken in pretokens for token_id in tokenizer.ids(pretoken)
        ]
        assert len(ids) == sum(map(tokenizer.count_pieces, pretokens))
        assert ids == library.encode(text, add_special_tokens=False).ids


def test_encoding_matches_reference_for_all_bmp_characters(library, tokenizer):
    text = "".join(
        f" a{chr(code_point)}s"
        for code_point in range(0x10000)
        if not 0xD800 <= code_point < 0xE000
    )
    (pretokens,) = tokenizer.pretokens(pa.array([text])).to_pylist()
    assert [
        token_id for pretoken in pretokens for token_id in tokenizer.ids(pretoken)
    ] == library.encode(text).ids


def test_pretokenization_matches_reference_for_typical_text(tokenizer):
    pretokens = tokenizer.pretokens(pa.array(["It's 42 écus,  or\n\nso."])).to_pylist()
    assert pretokens == [
        ["It", "'s", " 42", " écus", ",", " ", " or", "\n", "\n", "so", "."]
    ]


def test_byte_level_tokenizer_rejects_config_with_normalizer():
    with pytest.raises(ValueError, match="byte-level"):
        ByteLevelTokenizer(
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )


@settings(max_examples=1000, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.sampled_from([*EDGE_CASE_FRAGMENTS, "▁", "Σ", " <s> "])
        | st.just(" ")
        | st.text(max_size=2)
    ).map("".join)
)
def test_per_word_encoding_matches_full_text_encoding(word_based, text):
    _, tokenizer, reference_encode = word_based
    (pretokens,) = tokenizer.pretokens(pa.array([text])).to_pylist()
    assert [
        token_id for pretoken in pretokens for token_id in tokenizer.ids(pretoken)
    ] == reference_encode(text)


def test_word_based_token_counts_and_packing_match_reference(spark, word_based):
    path, _, reference_encode = word_based
    docs_df = documents(spark, make_edge_case_rows())
    expected = [
        (doc_id, reference_encode(text or "")) for doc_id, text in make_edge_case_rows()
    ]
    assert_same_rows(
        count_tokens(docs_df, path, 1000).drop("n_bytes"),
        [(doc_id, len(ids)) for doc_id, ids in expected],
    )
    packed_rows = pack_documents(
        docs_df, path, 2, SequenceLimits(tokens=10**6, loss_tokens=10**6)
    ).collect()
    packed_ids = [np.frombuffer(row.ids, "<u4").tolist() for row in packed_rows]
    assert sorted(packed_ids) == sorted([*ids, 2] for _, ids in expected)


def test_rejects_tokenizer_that_merges_across_spaces(tmp_path):
    Tokenizer(models.BPE({"a": 0, " ": 1, "a ": 2}, [("a", " ")])).save(
        path := str(tmp_path / "phrases.json")
    )
    with pytest.raises(ValueError, match="on their own"):
        load_tokenizer(path)


def test_token_counts_query_matches_reference(spark, sample_dir, library):
    expected = expected_counts(
        library, read_table_rows(sample_dir, "documents", "doc_id", "text")
    )
    assert_same_rows(
        queries.token_counts(spark, sample_dir),
        [(*row, row[2] > 512) for row in expected],
    )


@pytest.mark.parametrize("broadcast_pretokens", [0, 1000])
def test_edge_cases_match_reference_with_and_without_broadcast(
    spark, library, broadcast_pretokens
):
    rows = [
        (1, "one\n\n<|endoftext|> two <|endoftext|><|endoftext|>"),
        (2, "ab" * 20_000),
        *make_edge_case_rows(),
    ]
    counts_df = count_tokens(
        documents(spark, rows), queries.default_tokenizer_path(), broadcast_pretokens
    )
    assert_same_rows(counts_df, expected_counts(library, rows))


def test_empty_input_returns_no_rows(spark):
    assert (
        count_tokens(documents(spark, []), queries.default_tokenizer_path()).count()
        == 0
    )
