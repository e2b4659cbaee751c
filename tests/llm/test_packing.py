import random
import zlib
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pytest
from tokenizers import Tokenizer

from loanloom.llm import queries
from loanloom.llm.packing import SequenceLimits, assemble_sequences, pack_documents
from tests.helpers import assert_same_rows
from tests.llm.corpus import documents, make_edge_case_rows, read_table_rows

INSTRUCTIONS_SCHEMA = "doc_id bigint, question string, text string"


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(queries.default_tokenizer_path())
    return lambda text: np.array(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
    )


def run_packing(docs_df, limits=SequenceLimits(), **options):
    return pack_documents(
        docs_df, queries.default_tokenizer_path(), 1, limits, **options
    )


def make_instruction_example(
    doc_id: int, prompt_tokens: int, loss_tokens: int
) -> tuple:
    """Build a synthetic prompt/answer row. ``loss_tokens`` is the answer length, including the EOS token."""
    return doc_id, " a" * prompt_tokens, " b" * (loss_tokens - 1)


def group_contiguous_pieces(pieces: list, group_col: str, position_col: str) -> dict:
    """Group pieces by ``group_col`` and assert that each group is contiguous from position 0."""
    grouped = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece[position_col]):
        grouped[piece[group_col]].append(piece)
    for group in grouped.values():
        assert [piece[position_col] for piece in group] == [
            0,
            *accumulate(piece.length for piece in group[:-1]),
        ]
    return grouped


def test_packs_every_token_once_with_little_padding(spark, sample_dir, ids_of):
    pieces = queries.packed_pieces(spark, sample_dir).collect()
    pieces_by_doc = group_contiguous_pieces(pieces, "doc_id", "start")
    for doc_id, text in read_table_rows(sample_dir, "documents", "doc_id", "text"):
        token_ids = ids_of(text)
        assert sum(piece.length for piece in pieces_by_doc[doc_id]) == len(token_ids)
        for piece in pieces_by_doc[doc_id]:
            assert (piece.doc_tokens, piece.ids_crc32) == (
                len(token_ids),
                zlib.crc32(token_ids[piece.start :][: piece.length]),
            )
    sequence_lengths = [
        sum(piece.length for piece in group)
        for group in group_contiguous_pieces(pieces, "sequence_id", "offset").values()
    ]
    assert max(sequence_lengths) <= 2048 and np.mean(sequence_lengths) > 0.99 * 2048


@pytest.mark.parametrize("padding", [None, 0])
def test_respects_token_segment_and_loss_token_limits(spark, padding):
    rng = random.Random(1)
    rows = [
        make_instruction_example(doc_id, rng.randint(0, 40), rng.randint(1, 20))
        for doc_id in range(300)
    ]
    rows += [
        make_instruction_example(300, 500, 3),
        make_instruction_example(301, 2, 200),
    ]
    limits = SequenceLimits(tokens=100, segments=4, loss_tokens=35, padding=padding)
    pieces = run_packing(
        documents(spark, rows, INSTRUCTIONS_SCHEMA),
        limits,
        prompt="question",
        pool_size=100,
    ).collect()
    for group in group_contiguous_pieces(pieces, "sequence_id", "offset").values():
        assert (
            len(group) <= 4
            and sum(p.length for p in group) <= 100
            and sum(p.loss_tokens for p in group) <= 35
        )
    pieces_by_doc = group_contiguous_pieces(pieces, "doc_id", "start")
    for doc_id, question, answer in rows:
        assert (
            sum(piece.length for piece in pieces_by_doc[doc_id])
            == len(question + answer) // 2 + 1
        )
        assert (
            sum(piece.loss_tokens for piece in pieces_by_doc[doc_id])
            == len(answer) // 2 + 1
        )
        assert padding == 0 or doc_id >= 300 or len(pieces_by_doc[doc_id]) == 1


def test_dot_product_heuristic_pairs_long_prompts_with_long_answers(spark):
    rows = [
        make_instruction_example(doc_id, *((45, 5) if doc_id < 10 else (5, 45)))
        for doc_id in range(20)
    ]
    limits = SequenceLimits(tokens=100, loss_tokens=50, padding=None)
    pieces = run_packing(
        documents(spark, rows, INSTRUCTIONS_SCHEMA), limits, prompt="question"
    ).collect()
    assert len(group_contiguous_pieces(pieces, "sequence_id", "offset")) == 10


def test_splits_documents_just_over_half_capacity_to_fill_sequences(spark):
    pieces = run_packing(
        documents(spark, [(doc_id, " a" * 1099) for doc_id in range(54)])
    ).collect()
    assert len(group_contiguous_pieces(pieces, "sequence_id", "offset")) == 30


def test_edge_cases_round_trip_through_padded_sequences(spark, ids_of):
    pieces_df = run_packing(documents(spark, make_edge_case_rows()), pool_size=4)
    assert_same_rows(
        run_packing(
            documents(spark, make_edge_case_rows()[::-1], partitions=5), pool_size=4
        ),
        pieces_df,
    )
    tokens_by_doc = defaultdict(list)
    for sequence in assemble_sequences(pieces_df, 2048, pad_id=0xFFFE).collect():
        token_ids = np.frombuffer(sequence.ids, "<u4")
        assert (
            len(token_ids) == 2048
            and (
                token_ids[sum(segment.length for segment in sequence.segments) :]
                == 0xFFFE
            ).all()
        )
        for segment in sequence.segments:
            tokens_by_doc[segment.doc_id] += enumerate(
                token_ids[segment.offset :][: segment.length], segment.start
            )
    for doc_id in dict(make_edge_case_rows()):
        expected = [
            indexed_token
            for row_id, text in make_edge_case_rows()
            if row_id == doc_id
            for indexed_token in enumerate(ids_of(text))
        ]
        assert sorted(tokens_by_doc[doc_id]) == sorted(expected)


def test_heavily_duplicated_row_is_distributed_across_pools(spark, no_key_is_harmless):
    pieces = run_packing(
        documents(spark, [(1, "again")] * 400, partitions=8), pool_size=50
    ).collect()
    assert len(pieces) == 400 and len({piece.sequence_id >> 32 for piece in pieces}) > 2


def test_empty_input_returns_no_rows(spark):
    assert run_packing(documents(spark, [])).count() == 0
