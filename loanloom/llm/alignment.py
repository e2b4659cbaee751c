"""Candidate pair verification: align two excerpts to find their near-duplicate passages."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from loanloom.llm.compact_windows import HASH_FUNCTION_BITS
from loanloom.llm.spans import ShingleLookup, Match, find_longest_similar_spans
from loanloom.operators.skew import get_slice_count

PASSAGE_COLUMNS = [
    "key",
    "start",
    "length",
    "source",
    "source_start",
    "source_length",
    "similarity",
]
MATCH_SCHEMA = (
    "start int, length int, source_start int, source_length int, similarity double"
)

_MATCH_ARRAY_TYPE = f"array<struct<{MATCH_SCHEMA}>>"
# Encode shingles for this many words at a time to bound task memory.
_NUMBERED_WORDS = 1 << 19
# Encode pairs that share no texts in small batches, so their dictionaries fit in the CPU cache.
_PAIR_BATCH_SIZE = 64


@dataclass(frozen=True)
class PassageSearchConfig:
    """Settings for near-duplicate passage search.

    Passages of at least ``min_words`` words match if the Jaccard similarity of their ``shingle``-word shingles
    is at least ``similarity``. A pair is a candidate if its min-hashes collide for ``agreeing`` of the hash
    ``functions``. The defaults find every exact duplicate, and 9,999 in 10,000 pairs at the minimum length and
    similarity. A min-hash shared by more than ``crowd`` windows is treated as a hot key.
    """

    min_words: int = 50
    shingle: int = 5
    similarity: float = 0.8
    functions: int = 8
    agreeing: int = 2
    crowd: int = 8

    def __post_init__(self):
        if not (1 <= self.shingle <= self.min_words and 0 < self.similarity <= 1):
            raise ValueError(
                "a passage must hold a shingle, and the similarity must lie above 0 and up to 1"
            )
        if not 1 <= self.agreeing <= self.functions <= 1 << HASH_FUNCTION_BITS:
            raise ValueError(
                f"there can be up to {1 << HASH_FUNCTION_BITS} hash functions, and some must agree"
            )

    @property
    def width(self) -> int:
        """The number of shingles in a minimum-length passage."""
        return self.min_words - self.shingle + 1

    @property
    def least_shared(self) -> int:
        """A lower bound on the number of shingles in a matching passage that also occur elsewhere."""
        return int(self.similarity * self.width)


def _factorize(values: pa.Array) -> tuple[np.ndarray, int]:
    """Dictionary-encode ``values`` and return the integer codes and the number of distinct values."""
    encoded = values.dictionary_encode()
    return encoded.indices.to_numpy().astype(np.int64), len(encoded.dictionary)


def _numbered_shingles(
    texts: pa.ListArray, shingle: int
) -> tuple[list[np.ndarray], ShingleLookup]:
    """Return the integer-encoded shingles of each word list, and a lookup for those codes."""
    codes, cardinality = word_codes, vocab_size = _factorize(texts.flatten())
    for offset in range(1, shingle):
        if cardinality * vocab_size >= 1 << 63:
            codes, cardinality = _factorize(pa.array(codes))
        codes, cardinality = (
            codes[:-1] * vocab_size + word_codes[offset:],
            cardinality * vocab_size,
        )
    codes, cardinality = _factorize(pa.array(codes))
    word_counts = texts.value_lengths().to_numpy()
    starts = np.cumsum(word_counts) - word_counts
    ends = starts + np.maximum(word_counts - shingle + 1, 0)
    return [codes[start:end] for start, end in zip(starts, ends)], ShingleLookup(
        cardinality
    )


def _find_widest_gap(positions: np.ndarray, min_gap: int) -> tuple[int, int]:
    """Return the size of the widest gap between matched shingles and the position of the match after it.

    Ties go to the gap closest to the middle. Returns ``(0, 0)`` if no gap is at least ``min_gap`` wide.
    """
    gaps = positions[1:] - positions[:-1] - 1
    if (widest_gap := int(gaps.max(initial=0))) < min_gap:
        return 0, 0
    gap_ends = positions[1:][gaps == widest_gap]
    return widest_gap, gap_ends.item(
        np.abs(gap_ends - (positions[0] + positions[-1]) / 2).argmin()
    )


def _align_spans(
    sequences: list[np.ndarray],
    spans: list[slice],
    lookup: ShingleLookup,
    config: PassageSearchConfig,
) -> Iterator[Match]:
    """Yield the similar passages within the given spans of two shingle sequences.

    Both spans are trimmed to their first and last shared shingle. If either has an unmatched gap as long as a
    passage, it is split there and each half is aligned again. Spans that are still below the similarity
    threshold are searched for all their longest similar subspans, which may overlap.
    """
    width = config.width
    trailing_words = config.shingle - 1
    stack = [spans]
    while stack:
        own, other = stack.pop()
        own_shingles = sequences[0][own]
        other_shingles = sequences[1][other]
        match_positions = [
            (lookup.places(own_shingles, other_shingles) >= 0).nonzero()[0] + own.start,
            (lookup.places(other_shingles, own_shingles) >= 0).nonzero()[0]
            + other.start,
        ]
        if not len(match_positions[0]):
            continue
        own, other = spans = [
            slice(positions.item(0), positions.item(-1) + 1)
            for positions in match_positions
        ]
        if min(own.stop - own.start, other.stop - other.start) < width:
            continue
        (gap, gap_end), gap_side = max(
            (_find_widest_gap(positions, width), side)
            for side, positions in enumerate(match_positions)
        )
        if gap:
            for half in slice(spans[gap_side].start, gap_end), slice(
                gap_end, spans[gap_side].stop
            ):
                stack.append([half, other] if gap_side == 0 else [own, half])
            continue
        matches = find_longest_similar_spans(
            sequences[0][own], sequences[1][other], lookup, width, config.similarity
        )
        for start, length, other_start, other_length, jaccard in matches:
            yield own.start + start, length + trailing_words, other.start + other_start, other_length + trailing_words, jaccard


class ShingledTexts:
    """Word lists whose shingles are encoded once, so any pair of them can be verified cheaply."""

    def __init__(self, texts: pa.ListArray, config: PassageSearchConfig):
        self.search = config
        self.shingles, self.lookup = _numbered_shingles(texts, config.shingle)

    def passages(self, own: int, other: int) -> Iterator[Match]:
        """Return the similar passages of the full texts at indices ``own`` and ``other``."""
        sequences = [self.shingles[own], self.shingles[other]]
        return _align_spans(
            sequences,
            [slice(0, len(sequence)) for sequence in sequences],
            self.lookup,
            self.search,
        )


def _align_pairs(
    texts: pa.ListArray,
    pairs: np.ndarray,
    bounds: np.ndarray,
    config: PassageSearchConfig,
) -> Iterator[list[Match]]:
    """Yield the similar passages for each pair of indices into ``texts``, reusing encoded shingles across pairs.

    ``bounds`` holds the start and end of the shingle range to compare, for each side of each pair.
    """
    text_indices, inverse_indices = np.unique(pairs.ravel(), return_inverse=True)
    if (
        len(pairs) > 1
        and texts.value_lengths().to_numpy()[text_indices].sum() > _NUMBERED_WORDS
    ):
        for half in slice(len(pairs) // 2), slice(len(pairs) // 2, None):
            yield from _align_pairs(texts, pairs[half], bounds[half], config)
        return
    shingles, lookup = _numbered_shingles(texts.take(text_indices), config.shingle)
    for (own, other), spans in zip(
        inverse_indices.reshape(-1, 2).tolist(), bounds.tolist()
    ):
        yield list(
            _align_spans(
                [shingles[own], shingles[other]],
                [slice(*span) for span in spans],
                lookup,
                config,
            )
        )


def _align_full_texts(
    own: pa.ListArray, other: pa.ListArray, config: PassageSearchConfig
) -> Iterator[list[Match]]:
    """Yield the similar passages for each word list in ``own`` and the one at the same index in ``other``."""
    for offset in range(0, len(own), _PAIR_BATCH_SIZE):
        texts = pa.concat_arrays(
            [side.slice(offset, _PAIR_BATCH_SIZE) for side in (own, other)]
        )
        pairs = np.arange(len(texts)).reshape(2, -1).T
        ends = texts.value_lengths().to_numpy()[pairs]
        yield from _align_pairs(
            texts, pairs, np.dstack([np.zeros_like(ends), ends]), config
        )


def find_similar_passages(
    own: list[str], other: list[str], shingle: int, min_words: int, similarity: float
) -> Iterator[Match]:
    """Yield each match's start and length in ``own`` and in ``other``, and the Jaccard similarity of its shingles."""
    sides = (pa.array([words], pa.list_(pa.string())) for words in (own, other))
    yield from next(
        _align_full_texts(*sides, PassageSearchConfig(min_words, shingle, similarity))
    )


def verified(pairs: DataFrame, config: PassageSearchConfig) -> DataFrame:
    """Return the similar passages of excerpts ``own_words`` and ``other_words``, located by ``own`` and ``other``."""
    arrow_type = to_arrow_type(DataType.fromDDL(_MATCH_ARRAY_TYPE))

    @F.arrow_udf(_MATCH_ARRAY_TYPE)
    def verify(own: pa.Array, other: pa.Array) -> pa.Array:
        matches = _align_full_texts(
            pc.split_pattern(own, " "), pc.split_pattern(other, " "), config
        )
        return pa.array(list(matches), arrow_type)

    matches_df = pairs.select(
        "own", "other", F.inline_outer(verify("own_words", "other_words"))
    ).dropna(subset="start")
    location_columns = {
        "key": F.col("own.key"),
        "start": F.col("own.first") + F.col("start"),
        "source": F.col("other.key"),
        "source_start": F.col("other.first") + F.col("source_start"),
    }
    return matches_df.withColumns(location_columns).select(*PASSAGE_COLUMNS)


def verify_pairs_in_tiles(
    pairs: DataFrame, regions: DataFrame, config: PassageSearchConfig
) -> DataFrame:
    """Like ``verified``, but for pairs that reference each side by its region and its first and last shingle.

    ``regions`` holds the ``span`` and ``words`` of a region once for each ``tile`` whose pairs reference it.
    """
    key_type = regions.schema["span"].dataType["key"].dataType.simpleString()
    schema = DataType.fromDDL(f"key {key_type}, source {key_type}, {MATCH_SCHEMA}")
    arrow_type = to_arrow_type(DataType.fromDDL(_MATCH_ARRAY_TYPE))
    sides = ("own", "other")

    def verify(tile: pa.Table, texts: pa.Table) -> pa.Table:
        tile = tile.sort_by("own_region")
        text_indices = np.column_stack(
            [pc.index_in(tile[f"{side}_region"], texts["region"]) for side in sides]
        )
        first_shingles, last_shingles = (
            np.column_stack([tile[f"{side}_{bound}"] for side in sides])
            for bound in ("first", "last")
        )
        words = pc.split_pattern(texts["words"].combine_chunks(), " ")
        matches = pa.array(
            list(
                _align_pairs(
                    words,
                    text_indices,
                    np.dstack([first_shingles, last_shingles + 1]),
                    config,
                )
            ),
            arrow_type,
        )
        own, other = (
            texts["span"].combine_chunks().take(indices)
            for indices in text_indices[matches.value_parent_indices()].T
        )
        columns = dict(
            zip(
                schema.names,
                [own.field("key"), other.field("key"), *matches.flatten().flatten()],
            )
        )
        for name, span in ("start", own), ("source_start", other):
            columns[name] = pc.add(columns[name], span.field("first"))
        return pa.table(columns)

    # Pairs are small but CPU-intensive, so fix the partition count to stop AQE from coalescing by size.
    grouped_pairs, grouped_regions = (
        df.repartition(get_slice_count(pairs), "tile").groupBy("tile")
        for df in (pairs, regions)
    )
    return (
        grouped_pairs.cogroup(grouped_regions)
        .applyInArrow(verify, schema)
        .select(*PASSAGE_COLUMNS)
    )


def as_exact_matches(df: DataFrame) -> DataFrame:
    """Convert rows to passages that match their source exactly."""
    return df.withColumns(
        {"source_length": F.col("length"), "similarity": F.lit(1.0)}
    ).select(*PASSAGE_COLUMNS)


def drop_nested_passages(passages: DataFrame, *group_columns: str) -> DataFrame:
    """Drop passages contained in another passage of the same group. For identical spans, keep the most similar."""
    end = F.col("start") + F.col("length")
    sort_order = [
        "start",
        F.desc("length"),
        F.desc("similarity"),
        "source",
        "source_start",
        "source_length",
    ]
    preceding_window = (
        Window.partitionBy(*group_columns)
        .orderBy(*sort_order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        passages.withColumn("reach", F.max(end).over(preceding_window))
        .where(end > F.zeroifnull("reach"))
        .drop("reach")
    )
