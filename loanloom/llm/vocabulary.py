"""Find the most frequent pre-tokens in a corpus, which are worth encoding once and broadcasting."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.llm.arrays import slice_batches
from loanloom.llm.documents import sample_by_hash
from loanloom.llm.tokenizer import AnyTokenizer

MAX_COMMON_PRETOKENS = 500_000
# Bytes of text per batch slice when looking up common pre-tokens.
SLICE_BYTES = 4 << 20

_MAX_COMMON_PRETOKEN_BYTES = 64
_PRETOKENS_PER_SAMPLED_DOCUMENT = 50


def find_common_pretokens(
    texts: DataFrame, tokenizer: AnyTokenizer, limit: int = MAX_COMMON_PRETOKENS
) -> DataFrame:
    """Return a sample's top ``limit`` pre-tokens of at most 64 bytes by frequency. The selection only affects performance."""

    def count_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text", SLICE_BYTES):
            counts = pc.value_counts(tokenizer.pretokens(batch["text"]).values)
            yield pa.record_batch(counts.flatten(), ["pretoken", "frequency"])

    return (
        sample_by_hash(
            limit // _PRETOKENS_PER_SAMPLED_DOCUMENT, texts, "doc_id", "text"
        )
        .mapInArrow(count_frequencies, "pretoken string, frequency bigint")
        .filter(F.octet_length("pretoken") <= _MAX_COMMON_PRETOKEN_BYTES)
        .groupBy("pretoken")
        .agg(F.sum("frequency").alias("frequency"))
        .orderBy(F.desc("frequency"), "pretoken")
        .limit(limit)
    )
