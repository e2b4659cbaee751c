"""Pack examples into training sequences under three simultaneous limits: tokens, segments and loss tokens.

Examples are hash-partitioned into pools of a few thousand, which also mixes the sources. Each pool is packed
with the dot-product heuristic of Panigrahy et al., "Heuristics for Vector Bin Packing": the current sequence
takes the example whose demand vector has the largest dot product with its remaining capacity.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from struct import pack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.llm.arrays import slice_batches
from loanloom.llm.text import text_or_empty
from loanloom.llm.tokenizer import AnyTokenizer, load_tokenizer
from loanloom.llm.vocabulary import SLICE_BYTES, find_common_pretokens
from loanloom.operators.skew import hot_keys, isin_null_safe

_TOKEN_ID_BYTES = 4
_PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, loss_tokens bigint, doc_tokens bigint, "
    "sequence_id bigint, offset bigint, ids binary"
)


@dataclass(frozen=True)
class SequenceLimits:
    """Capacity limits for one sequence.

    If no whole example fits and more than ``padding`` tokens would be left unused, an example is split and its
    prefix fills the sequence. With ``padding=None``, only examples that exceed a whole sequence are split.
    """

    tokens: int = 2048
    segments: int = 256
    loss_tokens: int = 2048
    padding: int | None = 16

    def __post_init__(self):
        if min(self.tokens, self.segments, self.loss_tokens) < 1:
            raise ValueError("every limit must be at least 1")


def _serialize_token_ids(ids: list[int]) -> bytes:
    return pack(f"<{len(ids)}I", *ids)


def _tokenize_documents(
    docs: DataFrame, tokenizer: AnyTokenizer, end_id: int, prompt: str | None
) -> DataFrame:
    """Return each row's token ``ids`` and prompt token count. Common pre-tokens are encoded only once."""

    def encode_pretokens(pretokens: pa.Array) -> pa.Array:
        return pa.array(
            [
                _serialize_token_ids(tokenizer.ids(pretoken))
                for pretoken in pretokens.to_numpy(False)
            ],
            pa.binary(),
        )

    def encode_texts(texts: pa.Array) -> pa.Array:
        pretokens = tokenizer.pretokens(texts)
        cache = broadcast_cache.value
        indices = np.array(
            pc.index_in(pretokens.values, cache["pretoken"]).fill_null(-1)
        )
        cache_misses = pretokens.values.filter(indices < 0).dictionary_encode()
        indices[indices < 0] = len(cache) + cache_misses.indices.to_numpy()
        ids = pa.concat_arrays(
            [*cache["ids"].chunks, encode_pretokens(cache_misses.dictionary)]
        ).take(indices)
        return pc.binary_join(pa.ListArray.from_arrays(pretokens.offsets, ids), b"")

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(
            slice_batches(batches, "prompt", SLICE_BYTES), "text", SLICE_BYTES
        ):
            ids = encode_texts(pa.concat_arrays([batch["prompt"], batch["text"]]))
            prompt_ids = ids[: len(batch)]
            text_ids = ids[len(batch) :]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "prompt_tokens": pc.binary_length(prompt_ids).to_numpy()
                    // _TOKEN_ID_BYTES,
                    "ids": pc.binary_join_element_wise(
                        prompt_ids, text_ids, _serialize_token_ids([end_id]), b""
                    ),
                }
            )

    prompts = text_or_empty(prompt) if prompt else F.lit("")
    examples = docs.select(
        F.col("doc_id").cast("bigint"),
        prompts.alias("prompt"),
        text_or_empty().alias("text"),
    )
    common_pretokens = find_common_pretokens(examples, tokenizer).select(
        "pretoken", F.arrow_udf(encode_pretokens, "binary")("pretoken")
    )
    broadcast_cache = docs.sparkSession.sparkContext.broadcast(
        common_pretokens.toDF("pretoken", "ids").toArrow()
    )
    return examples.mapInArrow(
        encode_batches, "doc_id bigint, prompt_tokens int, ids binary"
    )


def _split_examples(
    lengths: list[int], prompt_lengths: list[int], limits: SequenceLimits
) -> Iterator[tuple[int, int, int, int]]:
    """Split examples into the fewest pieces that each fit an empty sequence. Yield (example, start, tokens, loss tokens)."""
    for example, (length, prompt_length) in enumerate(zip(lengths, prompt_lengths)):
        start = 0
        while start < length:
            prompt_tokens = max(prompt_length - start, 0)
            tokens = min(
                length - start, limits.tokens, prompt_tokens + limits.loss_tokens
            )
            yield example, start, tokens, max(tokens - prompt_tokens, 0)
            start += tokens


def _pack_pool(
    lengths: list[int], prompt_lengths: list[int], limits: SequenceLimits
) -> Iterator[tuple[int, ...]]:
    """Pack one pool, yielding (example, start, tokens, loss tokens, sequence, offset) for each piece."""
    examples, starts, tokens, loss_tokens = np.array(
        list(_split_examples(lengths, prompt_lengths, limits))
    ).T
    demands = np.array([tokens, np.ones_like(tokens), loss_tokens], float)
    capacity = np.array([limits.tokens, limits.segments, limits.loss_tokens], float)
    pending = np.ones(len(examples), bool)
    remaining = capacity
    sequence = 0
    while pending.any():
        if not remaining[:2].all():
            remaining, sequence = capacity, sequence + 1
        fits = pending & (demands <= remaining[:, None]).all(axis=0)
        if fits.any():
            best = np.argmax((remaining / capacity**2) @ demands * fits)
            allocation = demands[:, best].copy()
        else:
            prompt_tokens = demands[0] - demands[2]
            prefix_lengths = (
                np.minimum(remaining[0], prompt_tokens + remaining[2]) * pending
            )
            best = np.argmax(prefix_lengths)
            if limits.padding is None or prefix_lengths[best] <= limits.padding:
                remaining, sequence = capacity, sequence + 1
                continue
            allocation = np.array(
                [
                    prefix_lengths[best],
                    1,
                    max(prefix_lengths[best] - prompt_tokens[best], 0),
                ]
            )
        yield examples[best], starts[best], allocation[0], allocation[
            2
        ], sequence, capacity[0] - remaining[0]
        remaining = remaining - allocation
        starts[best] += allocation[0]
        demands[::2, best] -= allocation[::2]
        pending[best] = demands[0, best] > 0


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    limits: SequenceLimits = SequenceLimits(),
    prompt: str | None = None,
    pool_size: int = 4096,
) -> DataFrame:
    """Tokenize and pack all rows, and return one row per piece.

    Each row is encoded as its ``prompt`` column, if given, followed by ``text`` and ``end_id``. Prompt tokens are
    excluded from the loss. Nulls are treated as empty, so every row has at least one token, and duplicate rows are
    each packed. Ties between examples go to the lower hash, so the result does not depend on row order.

    A piece has a ``doc_id``, its ``start`` and ``length`` within the row's ``doc_tokens`` tokens, its trailing
    ``loss_tokens``, a ``sequence_id``, its ``offset`` in that sequence, and ``ids`` as little-endian 32-bit integers.
    """

    def pack_pools(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Pack each batch as one pool. Spark caps batches by rows and bytes, so an oversized pool is split."""
        base_sequence_id = TaskContext.get().partitionId() << 32
        for pool in batches:
            ids = [
                np.frombuffer(serialized, "<u4")
                for serialized in pool["ids"].to_pylist()
            ]
            lengths = [len(token_ids) for token_ids in ids]
            pieces = np.array(
                list(_pack_pool(lengths, pool["prompt_tokens"].to_pylist(), limits)),
                np.int64,
            )
            examples, starts, tokens, loss_tokens, sequences, offsets = pieces.T
            yield pa.record_batch(
                {
                    "doc_id": pool["doc_id"].take(examples),
                    "start": starts,
                    "length": tokens,
                    "loss_tokens": loss_tokens,
                    "doc_tokens": np.take(lengths, examples),
                    "sequence_id": base_sequence_id + sequences,
                    "offset": offsets,
                    "ids": [
                        ids[example][start : start + n].tobytes()
                        for example, start, n in zip(examples, starts, tokens)
                    ],
                }
            )
            base_sequence_id += sequences[-1] + 1

    num_pools = max(math.ceil(docs.count() / pool_size), 1)
    # Duplicate rows share a hash, so salt hot keys with their source partition id to avoid skew.
    salt = F.when(
        isin_null_safe("doc_id", hot_keys(docs, "doc_id")), F.spark_partition_id()
    )
    return (
        _tokenize_documents(docs, load_tokenizer(tokenizer_path), end_id, prompt)
        .withColumn("draw", F.xxhash64("doc_id", "prompt_tokens", "ids", salt))
        .repartition(num_pools, "draw")
        .sortWithinPartitions("draw")
        .mapInArrow(pack_pools, _PIECE_SCHEMA)
    )


def assemble_sequences(
    pieces: DataFrame, sequence_length: int, pad_id: int
) -> DataFrame:
    """Return ``ids`` padded to ``sequence_length`` and ``segments`` for attention and loss masks, per ``sequence_id``."""
    segment = F.struct("offset", "length", "loss_tokens", "doc_id", "start").alias(
        "segment"
    )
    padding = F.array_repeat(
        F.lit(_serialize_token_ids([pad_id])),
        (sequence_length - F.col("used")).cast("int"),
    )
    ids = F.concat_ws("", F.concat("pieces.ids", padding).cast("array<string>")).cast(
        "binary"
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(
            F.sort_array(F.collect_list(F.struct(segment, "ids"))).alias("pieces"),
            F.sum("length").alias("used"),
        )
        .select(
            "sequence_id", ids.alias("ids"), F.col("pieces.segment").alias("segments")
        )
    )
