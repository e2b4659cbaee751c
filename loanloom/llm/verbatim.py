"""Find exact duplicate passages in high-frequency regions."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from loanloom.llm import records
from loanloom.llm.alignment import PassageSearchConfig, as_exact_matches
from loanloom.llm.arrays import find_equal_runs, ranges
from loanloom.llm.records import KEY_DTYPE, KEY_TYPE
from loanloom.llm.word_hashes import hash_excerpts, hash_grams

_NGRAM_DTYPE = np.dtype(
    [("hash", "i8"), ("check", "i8"), ("at", "i4"), ("part", "i4"), ("key", KEY_DTYPE)]
)
_RUN_SCHEMA = (
    f"key {KEY_TYPE}, start int, length int, source {KEY_TYPE}, source_start int"
)


def _extract_ngrams(
    regions: pa.Table, partition_id: int, ngram_size: int
) -> np.ndarray:
    hashes, checksums, counts = hash_grams(hash_excerpts(regions), ngram_size)
    keys, starts, _ = regions["span"].combine_chunks().flatten()
    positions = ranges(starts.to_numpy(), counts)
    return records.as_records(
        _NGRAM_DTYPE,
        hashes,
        checksums,
        positions,
        partition_id,
        records.keys_from_arrow(keys).repeat(counts),
    )


def _first_occurrence_indices(grams: np.ndarray) -> np.ndarray:
    """Return the index of each n-gram's first occurrence."""
    order = np.lexsort(
        [
            grams["at"],
            *records.lexsort_keys(grams["key"]),
            grams["check"],
            grams["hash"],
        ]
    )
    starts, sizes = find_equal_runs(grams["hash"][order], grams["check"][order])
    first_indices = np.empty_like(order)
    first_indices[order] = order[starts].repeat(sizes)
    return first_indices


def _find_cross_partition_sources(grams: np.ndarray) -> np.ndarray:
    """Return each n-gram's first occurrence once for every other partition that contains the n-gram."""
    first_indices = _first_occurrence_indices(grams)
    duplicate_indices = np.flatnonzero(first_indices != np.arange(len(grams)))
    sources = grams.take(first_indices[duplicate_indices])
    sources["part"] = grams["part"][duplicate_indices]
    return sources


def _merge_matches_into_runs(
    local_grams: np.ndarray, remote_grams: np.ndarray, ngram_size: int
) -> pa.Table:
    grams = np.concatenate([local_grams, remote_grams])
    sources = grams.take(_first_occurrence_indices(grams)[: len(local_grams)])
    starts, sizes = find_equal_runs(
        local_grams["key"],
        local_grams["at"] - np.arange(len(local_grams)),
        sources["key"],
        sources["at"] - local_grams["at"],
    )
    local_grams = local_grams.take(starts)
    sources = sources.take(starts)
    columns = {
        "key": records.keys_to_arrow(local_grams["key"]),
        "start": local_grams["at"].copy(),
        "length": (sizes + ngram_size - 1).astype(np.int32),
        "source": records.keys_to_arrow(sources["key"]),
        "source_start": sources["at"].copy(),
    }
    return pa.table(columns).filter(local_grams["key"] != sources["key"])


def find_verbatim_passages(
    regions: DataFrame, config: PassageSearchConfig
) -> DataFrame:
    """Match each n-gram of ``min_words`` words to its first occurrence, and merge consecutive matches into runs."""

    def extract_distinct_ngrams(partition: pa.Table, partition_id: int) -> np.ndarray:
        grams = _extract_ngrams(partition, partition_id, config.min_words)
        return grams.compress(_first_occurrence_indices(grams) == np.arange(len(grams)))

    def build_runs(partition: pa.Table, remote_grams: np.ndarray) -> pa.Table:
        return _merge_matches_into_runs(
            _extract_ngrams(partition, 0, config.min_words),
            remote_grams,
            config.min_words,
        )

    return as_exact_matches(
        records.map_with_global_lookup(
            regions,
            _NGRAM_DTYPE,
            extract_distinct_ngrams,
            _find_cross_partition_sources,
            build_runs,
            _RUN_SCHEMA,
        )
    )
