"""Verify only the candidate pairs that could mark a new word as duplicated or merge two clusters.

Each text is scored against a whole block of candidates at once. This gives a bound that every similar pair of
spans satisfies, so a pruned candidate could not have changed the duplicated words or the clusters.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from loanloom.llm.alignment import (
    MATCH_SCHEMA,
    PASSAGE_COLUMNS,
    ShingledTexts,
    PassageSearchConfig,
)
from loanloom.llm.arrays import find_equal_runs, ranges
from loanloom.llm.spans import FLOAT_TOLERANCE, Match

# Number of cells (shingles times candidates) scored at a time, which bounds task memory.
_CELLS = 1 << 19


class _TileIndex:
    """Texts in document order, with an inverted index over the shingles of the ``candidates`` among them.

    ``known_links`` holds two documents per text that are known to share a cluster, the text's own document first.
    """

    def __init__(
        self, texts: ShingledTexts, candidates: np.ndarray, known_links: np.ndarray
    ):
        self.texts = texts
        self.search = texts.search
        self.count = len(known_links)
        codes = np.concatenate(
            [texts.shingles[text] * self.count + text for text in candidates]
        )
        order = np.argsort(codes, kind="stable")
        run_starts, run_lengths = find_equal_runs(codes[order])
        first_indices = order[run_starts]
        last_indices = order[run_starts + run_lengths - 1]
        costs = (
            np.cumsum(np.bincount(first_indices, minlength=len(codes)))
            * self.search.similarity
        )
        self.codes, self.holders = (
            codes[first_indices],
            codes[first_indices] % self.count,
        )
        self.cost_to_first = costs[first_indices]
        self.cost_to_last = costs[last_indices]

        documents, known_links = np.unique(known_links, return_inverse=True)
        self.documents = known_links[:, 0]
        self.classes = np.arange(len(documents))
        for doc_a, doc_b in np.unique(known_links, axis=0).tolist():
            self._merge(doc_a, doc_b)

    def _merge(self, doc_a: int, doc_b: int) -> bool:
        """Merge the clusters of two documents and return whether they were separate."""
        if were_separate := self.classes[doc_a] != self.classes[doc_b]:
            self.classes[self.classes == self.classes[doc_a]] = self.classes[doc_b]
        return were_separate

    def _bounds(
        self, own: np.ndarray, low: int, high: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray] | None:
        """Return the candidates in ``[low, high)`` that share enough shingles, each with rows of start and end scores.

        A span can match a candidate only if the end score at its last shingle is at least the start score at its
        first. Its gain (see ``spans``) must cover the cost of the candidate's distinct shingles between the two, and
        every repeat is counted in its favour. End scores are non-increasing, so each also bounds all later ends.
        """
        similarity = self.search.similarity
        positions = np.arange(len(own))
        posting_starts = self.codes.searchsorted(own * self.count + low)
        posting_counts = (
            self.codes.searchsorted(own * self.count + high) - posting_starts
        )
        hit_positions = positions.repeat(posting_counts)
        postings = ranges(posting_starts, posting_counts)
        hit_texts = self.holders[postings]
        is_counted = self.texts.lookup.places(own, own) == positions
        hit_counts = np.bincount(hit_texts)
        num_repeats = len(own) - np.count_nonzero(is_counted)
        candidates = (
            hit_counts
            >= max(similarity * (self.search.width - num_repeats) - FLOAT_TOLERANCE, 1)
        ).nonzero()[0]
        if not len(candidates):
            return None
        candidates = candidates[np.argsort(-hit_counts[candidates], kind="stable")]

        # An extra last row absorbs the postings of texts below the overlap threshold.
        rows = np.full(len(hit_counts), len(candidates))
        shape = (len(candidates) + 1, len(own) + 1)
        rows[candidates] = np.arange(len(candidates))
        cells = (rows * shape[1])[hit_texts] + hit_positions
        gains = np.zeros(shape)
        start_scores = np.full(shape, np.inf)
        end_scores = np.full(shape, -np.inf)
        gains[:, :-1] = -similarity * is_counted
        gains.ravel()[cells] = 1
        cumulative_gains = gains.cumsum(axis=1).ravel()[cells]
        start_scores.ravel()[cells] = (
            cumulative_gains
            - self.cost_to_last[postings]
            - (1 - similarity + FLOAT_TOLERANCE)
        )
        end_scores.ravel()[cells] = cumulative_gains - self.cost_to_first[postings]
        end_scores = np.maximum.accumulate(end_scores[:-1, ::-1], axis=1)[:, ::-1]
        return (
            candidates,
            start_scores[:-1, : len(own) - self.search.width + 1],
            end_scores,
        )

    def _least_ends(self, is_covered: np.ndarray) -> np.ndarray:
        """For each start, return the earliest end shingle of a passage containing a word not yet marked as duplicated."""
        shingle_overlap = self.search.shingle - 1
        uncovered = np.append((~is_covered).nonzero()[0], len(is_covered))
        starts = np.arange(len(is_covered) - self.search.min_words + 1)
        return np.maximum(
            starts + self.search.width - 1,
            uncovered[uncovered.searchsorted(starts)] - shingle_overlap,
        )

    def _news(
        self, text: int, candidate: int, is_covered: np.ndarray
    ) -> Iterator[tuple[int, int, Match]]:
        for match in self.texts.passages(text, candidate):
            match_coverage = is_covered[match[0] : match[0] + match[1]]
            if (
                self._merge(self.documents[text], self.documents[candidate])
                or not match_coverage.all()
            ):
                match_coverage[:] = True
                yield text, candidate, match

    def links(
        self, text: int, num_earlier: int, is_covered: np.ndarray
    ) -> Iterator[tuple[int, int, Match]]:
        """Yield matches against the first ``num_earlier`` texts that merge two clusters or extend ``is_covered``."""
        own = self.texts.shingles[text]
        block_size = max(_CELLS // len(own), 1)
        for low in range(0, num_earlier, block_size):
            if not (
                bounds := self._bounds(own, low, min(low + block_size, num_earlier))
            ):
                continue
            candidates, start_scores, end_scores = bounds
            pending = (
                (end_scores[:, self.search.width - 1 : -1] >= start_scores)
                .any(axis=1)
                .nonzero()[0]
            )
            while len(pending):
                should_verify = (
                    self.classes[self.documents[candidates[pending]]]
                    != self.classes[self.documents[text]]
                )
                if not is_covered.all():
                    should_verify |= (
                        end_scores[pending][:, self._least_ends(is_covered)]
                        >= start_scores[pending]
                    ).any(axis=1)
                pending, new_links = pending[should_verify], []
                while len(pending) and not new_links:
                    pending, new_links = pending[1:], list(
                        self._news(text, candidates.item(pending[0]), is_covered)
                    )
                yield from new_links


def _build_coverage_masks(
    known_spans: pa.ListArray, word_counts: np.ndarray
) -> list[np.ndarray]:
    """Return a mask per text of the words covered by its ``known_spans``, which may extend beyond the text."""
    text_indices = known_spans.value_parent_indices().to_numpy()[:, None]
    ends = word_counts.cumsum()
    bounds = (
        known_spans.flatten()
        .flatten()
        .to_numpy()
        .reshape(-1, 2)
        .clip(0, word_counts[text_indices])
        + (ends - word_counts)[text_indices]
    )
    start_counts, end_counts = (
        np.bincount(bound, minlength=word_counts.sum() + 1) for bound in bounds.T
    )
    return np.split((start_counts - end_counts).cumsum() > 0, ends)[:-1]


def _find_links_in_tile(
    tile: pa.Table, config: PassageSearchConfig
) -> Iterator[tuple[int, int, Match]]:
    """Yield the new matches in a tile sorted by key, each with the row indices of its query and candidate."""
    texts = ShingledTexts(pc.split_pattern(tile["words"].combine_chunks(), " "), config)
    known_links = np.column_stack([tile["document"], tile["tie"]])
    queries = np.flatnonzero(tile["asks"])
    index = _TileIndex(texts, np.flatnonzero(tile["answers"]), known_links)
    earlier_counts = np.repeat(*find_equal_runs(known_links[:, 0]))
    coverage_masks = _build_coverage_masks(
        tile["known"].combine_chunks().take(queries), tile["size"].to_numpy()[queries]
    )
    for text, is_covered in zip(queries.tolist(), coverage_masks):
        yield from index.links(text, earlier_counts.item(text), is_covered)


def verified_where_new(
    tiles: DataFrame, num_partitions: int, config: PassageSearchConfig
) -> DataFrame:
    """Return the matching passages in each ``tile`` that add duplicated words or merge clusters.

    Query texts (``asks``) are compared with candidate texts (``answers``). Each text has its ``words``, their ``key``
    and ``start``, the start and end of each span ``known`` to be duplicated, its ``document`` number, and the number
    of a document known to be in the same cluster (``tie``).
    """
    key = tiles.schema["key"].dataType.simpleString()
    schema = DataType.fromDDL(f"key {key}, source {key}, {MATCH_SCHEMA}")
    match_type = to_arrow_type(DataType.fromDDL(MATCH_SCHEMA))

    def verify_tile(tile: pa.Table) -> pa.Table:
        sort_keys = [
            (name, "ascending")
            for name in ("key.doc_id", "key.text_hash", "start", "size")
        ]
        tile = tile.take(
            pc.sort_indices(tile.flatten(), sort_keys, null_placement="at_start")
        )
        own, other, matches = list(zip(*_find_links_in_tile(tile, config))) or [()] * 3
        own, other = (
            tile.select(["key", "start"]).take(pa.array(rows, pa.int64()))
            for rows in (own, other)
        )
        columns = dict(
            zip(
                schema.names,
                [own["key"], other["key"], *pa.array(matches, match_type).flatten()],
            )
        )
        for name, texts in ("start", own), ("source_start", other):
            columns[name] = pc.add(columns[name], texts["start"])
        return pa.table(columns)

    texts = tiles.select(
        "tile",
        "asks",
        "answers",
        "key",
        "start",
        "size",
        "words",
        "known",
        "document",
        "tie",
    )
    return (
        texts.repartition(num_partitions, "tile")
        .groupBy("tile")
        .applyInArrow(verify_tile, schema)
        .select(*PASSAGE_COLUMNS)
    )
