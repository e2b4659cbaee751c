"""Compute exact token counts without materializing token sequences.

A document's count is the sum of frequency times token count over its distinct pre-tokens, so each distinct
pre-token in the corpus is tokenized only once. The join is split in two to avoid skew. Common pre-tokens, which
would be hot keys and most of the rows, use a size-bounded broadcast join. The rest use a shuffle join.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.llm.arrays import to_struct_lists, slice_batches
from loanloom.llm.text import text_or_empty
from loanloom.llm.tokenizer import AnyTokenizer, load_tokenizer
from loanloom.llm.vocabulary import (
    MAX_COMMON_PRETOKENS,
    SLICE_BYTES,
    find_common_pretokens,
)
from loanloom.sources.workspace import materialize


def _with_token_counts(pretokens: DataFrame, tokenizer: AnyTokenizer) -> DataFrame:
    @F.arrow_udf("bigint")
    def count_pieces(pretoken: pa.Array) -> pa.Array:
        return pa.array(
            map(tokenizer.count_pieces, pretoken.to_numpy(zero_copy_only=False)),
            pa.int64(),
        )

    return pretokens.select("pretoken", count_pieces("pretoken").alias("pieces"))


def _join_common_pretokens(
    texts: DataFrame, tokenizer: AnyTokenizer, common_counts: pa.Table
) -> DataFrame:
    """For each row, sum the token counts of common pre-tokens and collect the frequencies of the ``rare`` ones."""
    broadcast_counts = texts.sparkSession.sparkContext.broadcast(common_counts)

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common_pretokens = broadcast_counts.value["pretoken"]
        piece_counts = np.append(broadcast_counts.value["pieces"].to_numpy(), 0)
        for batch in slice_batches(batches, "text", SLICE_BYTES):
            pretokens = tokenizer.pretokens(batch["text"])
            row_indices = pc.list_parent_indices(pretokens).to_numpy()
            lookup_indices = (
                pc.index_in(pretokens.values, common_pretokens).fill_null(-1).to_numpy()
            )
            rare = pa.table({"row": row_indices, "pretoken": pretokens.values}).filter(
                lookup_indices < 0
            )
            rare = (
                rare.group_by(["row", "pretoken"], use_threads=False)
                .aggregate([([], "count_all")])
                .sort_by("row")
            )
            parent_indices, pretoken, frequency = (
                column.combine_chunks() for column in rare.columns
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_bytes": pc.binary_length(batch["text"]).cast(pa.int64()),
                    "n_common": np.bincount(
                        row_indices, piece_counts[lookup_indices], len(batch)
                    ).astype(np.int64),
                    "rare": to_struct_lists(
                        parent_indices.to_numpy(),
                        len(batch),
                        pretoken=pretoken,
                        frequency=frequency,
                    ),
                }
            )

    schema = "doc_id bigint, n_bytes bigint, n_common bigint, rare array<struct<pretoken string, frequency bigint>>"
    return texts.mapInArrow(count_batches, schema)


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    broadcast_pretokens: int = MAX_COMMON_PRETOKENS,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for every row, including duplicates.

    Counts match the tokenizer's output without added tokens or truncation. A special token's string within a
    text counts as one token, and null text is treated as empty. ``broadcast_pretokens`` caps the number of
    pre-tokens broadcast, each at most 64 bytes long.
    """
    tokenizer = load_tokenizer(tokenizer_path)
    texts = docs.select(F.col("doc_id").cast("bigint"), text_or_empty().alias("text"))
    common_counts = _with_token_counts(
        find_common_pretokens(texts, tokenizer, broadcast_pretokens), tokenizer
    ).toArrow()
    # Materialize the generated row IDs before anything depends on them, so a task retry cannot change them.
    with_row_ids = _join_common_pretokens(texts, tokenizer, common_counts).withColumn(
        "row", F.monotonically_increasing_id()
    )
    doc_counts = materialize(with_row_ids, "pretokens")

    frequencies = doc_counts.select("row", F.inline("rare"))
    piece_counts = _with_token_counts(
        frequencies.select("pretoken").distinct(), tokenizer
    )
    rare_counts = (
        frequencies.join(piece_counts, "pretoken")
        .groupBy("row")
        .agg(F.sum(F.expr("frequency * pieces")).alias("n_rare"))
    )
    n_tokens = F.col("n_common") + F.zeroifnull("n_rare")
    return doc_counts.join(rare_counts, "row", "left").select(
        "doc_id", "n_bytes", n_tokens.alias("n_tokens")
    )
