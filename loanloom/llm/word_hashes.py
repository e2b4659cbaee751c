"""Tokenize and hash words inside a task, where Arrow splits text much faster than a regular expression."""

from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from loanloom.llm.arrays import ranges
from loanloom.llm.compact_windows import combine_hashes

# The seed used by Spark's ``xxhash64``.
_SEED = 42


def split_words(texts: pa.Array) -> pa.ListArray:
    """Split each text on ASCII whitespace into ASCII-lowercased words."""
    texts = pc.ascii_trim_whitespace(pc.ascii_lower(texts))
    words = pc.ascii_split_whitespace(pc.if_else(pc.equal(texts, ""), None, texts))
    return pa.ListArray.from_arrays(words.offsets, words.values)


def hash_words(words: pa.ListArray) -> pa.ListArray:
    """Hash each word, producing the same values as Spark's ``xxhash64``."""
    encoded = words.values.cast(pa.binary()).dictionary_encode()
    distinct_words = encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, distinct_words, repeat(_SEED)),
        np.uint64,
        len(distinct_words),
    )
    return pa.ListArray.from_arrays(
        words.offsets, hashes.view(np.int64).take(encoded.indices.to_numpy())
    )


def hash_excerpts(excerpts: pa.Table) -> pa.ListArray:
    """Split the ``words`` column on single spaces and hash each word."""
    return hash_words(pc.split_pattern(excerpts["words"].combine_chunks(), " "))


def digest(hashes: np.ndarray) -> str:
    """Return the 128-bit hex digest of a sequence of hashes."""
    return xxhash.xxh3_128_hexdigest(hashes)


def hash_grams(
    word_hashes: pa.ListArray, ngram_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a hash and a checksum for each word n-gram, and the number of n-grams per text."""
    hashes = checksums = word_hashes.values.to_numpy().view(np.uint64)
    window_size = 1
    while step := min(window_size, ngram_size - window_size):
        hashes, checksums, window_size = (
            combine_hashes(hashes[:-step], hashes[step:]),
            hashes,
            window_size + step,
        )
    counts = np.maximum(word_hashes.value_lengths().to_numpy() - ngram_size + 1, 0)
    starts = ranges(word_hashes.offsets.to_numpy()[:-1], counts)
    return hashes[starts].view(np.int64), checksums[starts].view(np.int64), counts
