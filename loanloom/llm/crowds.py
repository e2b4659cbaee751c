"""Find near duplicates in hot regions, whose min-hashes are too frequent to generate pairs from.

A passage similar to another starts and ends with a shared shingle, and few of its distinct shingles are unshared.
A *candidate span* (``stretches`` in the code) is a part of a hot region that could contain such passages. Removing
its rarest shingles, its *probes*, leaves shorter spans with their own probes, recursively. All regions remove
shingles in the same order, so two similar passages lie in spans that both probe their rarest shared shingle.

Spans with identical words are deduplicated by linking them to their first occurrence. To list every link, all
first occurrences that share a probe are verified pairwise, so the work is quadratic in the number of distinct
similar texts. Intermediate storage is not: pairs are processed in passes and verified in *tiles* whose pairs share
their texts. Computing only the duplicated words and the clusters needs far fewer pairs (see ``blocks``).
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.llm.alignment import (
    PassageSearchConfig,
    as_exact_matches,
    drop_nested_passages,
    verify_pairs_in_tiles,
)
from loanloom.llm.arrays import find_equal_runs
from loanloom.llm.blocks import find_missing_links
from loanloom.llm.records import as_records, map_with_global_lookup
from loanloom.llm.stretches import (
    find_enclosing_ranges,
    find_nested_candidate_spans,
    repeat_distances,
)
from loanloom.llm.word_hashes import digest, hash_excerpts, hash_grams
from loanloom.operators.frames import union_all_by_name
from loanloom.operators.joins import salted_join
from loanloom.sources.workspace import Store, materialize, temporary_tables

_CANDIDATE_SPAN_SCHEMA = "first int, last int, probes array<bigint>, digest string"
_SHINGLE_DTYPE = np.dtype([("hash", "i8"), ("holders", "i8"), ("part", "i8")])
# A tile holds about this many regions, each paired with about as many candidates.
_TILE_SIDE = 64
# Minimum budget of probe collisions per pass, regardless of corpus size.
_LEAST_PER_PASS = 1 << 22


def find_candidate_passages(
    shingles: np.ndarray, is_shared: np.ndarray, config: PassageSearchConfig
) -> Iterator[tuple[int, int]]:
    """Return (first, last) ranges enclosing every passage that could match a text with all ``is_shared`` shingles."""
    distances = repeat_distances(shingles, np.arange(len(shingles)))
    return zip(
        *find_enclosing_ranges(distances, is_shared, np.zeros_like(is_shared), config)
    )


def _count_repeated_shingles(shingles: np.ndarray) -> np.ndarray:
    """Return the records of shingles that occur more than once, with ``holders`` summed across all parts."""
    order = np.argsort(shingles["hash"])
    run_starts, run_lengths = find_equal_runs(shingles["hash"][order])
    frequencies = np.add.reduceat(shingles["holders"][order], run_starts).repeat(
        run_lengths
    )
    repeated = shingles.take(order[frequencies > 1])
    repeated["holders"] = frequencies[frequencies > 1]
    return repeated


def _extract_candidate_spans(
    regions: DataFrame, config: PassageSearchConfig
) -> DataFrame:
    """Return each candidate span with its bounds in the region, its ``start`` in the document and a word ``digest``."""

    def count_shingles(part: pa.Table, part_id: int) -> np.ndarray:
        shingles, _, _ = hash_grams(hash_excerpts(part), config.shingle)
        return as_records(
            _SHINGLE_DTYPE, *np.unique(shingles, return_counts=True), part_id
        )

    def extract_spans(part: pa.Table, repeated: np.ndarray) -> pa.Table:
        shingles, _, counts = hash_grams(hash_excerpts(part), config.shingle)
        lookup_indices = pc.index_in(
            shingles, pa.array(repeated["hash"].copy())
        ).fill_null(len(repeated))
        frequencies = np.append(repeated["holders"], 0)[lookup_indices.to_numpy()]
        rows, first_positions, last_positions, probes = find_nested_candidate_spans(
            shingles, frequencies, counts, config
        )
        bounds = (
            np.column_stack([first_positions, last_positions + 1])
            + (counts.cumsum() - counts)[rows, None]
        )
        columns = {
            "span": part["span"].take(rows),
            "region": part["region"].take(rows),
            "first": first_positions.astype(np.int32),
            "last": last_positions.astype(np.int32),
            "probes": probes,
            "digest": pa.array(
                [digest(shingles[begin:end]) for begin, end in bounds.tolist()],
                pa.string(),
            ),
        }
        return pa.table(columns)

    schema = f"span {regions.schema['span'].dataType.simpleString()}, region bigint, {_CANDIDATE_SPAN_SCHEMA}"
    spans = map_with_global_lookup(
        regions,
        _SHINGLE_DTYPE,
        count_shingles,
        _count_repeated_shingles,
        extract_spans,
        schema,
    )
    start = F.col("span.first") + F.col("first")
    return spans.select(
        "span.key", "region", "first", "last", "probes", start.alias("start"), "digest"
    )


def _with_first_occurrences(stretches: DataFrame, store: Store) -> DataFrame:
    """Add the ``source`` and ``source_start`` of the first occurrence of each span's words."""
    location = F.struct(
        F.col("key").alias("source"), F.col("start").alias("source_start")
    )
    first_occurrences = (
        stretches.groupBy("digest")
        .agg(F.min(location).alias("place"))
        .select("digest", "place.*")
    )
    return salted_join(
        store(first_occurrences, "first-holders"), stretches, "digest", "inner"
    ).drop("digest")


def _pass_count(stretches: DataFrame) -> int:
    """Return the number of passes needed to keep probe collisions per pass within the spans' total shingle count."""
    probe_counts = (
        stretches.select(F.explode("probes").alias("probe"))
        .groupBy("probe")
        .agg(F.count("*").alias("n"))
    )
    num_collisions = (
        probe_counts.agg(F.sum(F.col("n") * (F.col("n") - 1) / 2)).first()[0] or 0
    )
    num_shingles = (
        stretches.agg(F.sum(F.col("last") - F.col("first") + 1)).first()[0] or 0
    )
    return int(num_collisions // max(num_shingles, _LEAST_PER_PASS)) + 1


def _partners(askers: DataFrame, stretches: DataFrame) -> DataFrame:
    """Pair each ``own`` region in ``askers`` with earlier ``other`` regions, with the ranges in both that share a probe."""
    sides = "own", "other"
    probes = (
        df.select(
            F.struct("key", "region", "first", "last").alias(side),
            F.explode("probes").alias("shingle"),
        )
        for side, df in zip(sides, (askers, stretches))
    )
    return (
        salted_join(*probes, "shingle", "inner", left_repeats=True)
        .filter(F.col("other.key") < F.col("own.key"))
        .groupBy(*(F.col(f"{side}.region").alias(f"{side}_region") for side in sides))
        .agg(
            *(F.min(f"{side}.first").alias(f"{side}_first") for side in sides),
            *(F.max(f"{side}.last").alias(f"{side}_last") for side in sides),
        )
    )


def _assign_tiles(pairs: DataFrame) -> DataFrame:
    """Assign each pair a ``tile``. Regions with the same minimum candidate share most others, so they are colocated."""
    query_stats = pairs.groupBy("own_region").agg(
        F.min("other_region").alias("anchor"), F.count("*").alias("partners")
    )
    grid_sizes = query_stats.groupBy("anchor").agg(
        F.ceil(F.count("*") / _TILE_SIDE).alias("own_tiles"),
        F.ceil(F.max("partners") / _TILE_SIDE).alias("other_tiles"),
    )
    coordinates = (
        F.pmod(F.xxhash64(f"{side}_region"), F.col(f"{side}_tiles"))
        for side in ("own", "other")
    )
    tile = F.xxhash64("anchor", *coordinates).alias("tile")
    return pairs.join(query_stats.join(grid_sizes, "anchor"), "own_region").select(
        tile, *pairs.columns
    )


def _link_similar_spans(
    askers: DataFrame,
    stretches: DataFrame,
    regions: DataFrame,
    config: PassageSearchConfig,
) -> DataFrame:
    """Find passages in ``askers`` that are similar to earlier spans. Texts are shuffled once per tile, not per pair."""
    with temporary_tables(regions.sparkSession) as temp_store:
        pairs = temp_store(
            _assign_tiles(temp_store(_partners(askers, stretches), "partners")), "tiles"
        )
        tile_regions = pairs.select(
            "tile", F.explode(F.array("own_region", "other_region"))
        ).toDF("tile", "region")
        texts = (
            tile_regions.distinct()
            .join(regions, "region")
            .select("tile", *regions.columns)
        )
        return materialize(
            verify_pairs_in_tiles(pairs, texts, config), "near-duplicates"
        )


def _split_originals_and_duplicates(
    regions: DataFrame, config: PassageSearchConfig, store: Store
) -> tuple[DataFrame, DataFrame]:
    """Return the original spans, and their exact duplicates as passages linked to the first occurrence."""
    with temporary_tables(regions.sparkSession) as temp_store:
        stretches = temp_store(_extract_candidate_spans(regions, config), "stretches")
        stretches = store(
            _with_first_occurrences(stretches, temp_store), "held-stretches"
        )
    length = F.col("last") - F.col("first") + config.shingle
    duplicates = as_exact_matches(
        stretches.filter("key != source").withColumn("length", length)
    )
    return stretches.filter("key = source"), materialize(
        drop_nested_passages(duplicates, "key"), "members"
    )


def find_hot_region_links(regions: DataFrame, config: PassageSearchConfig) -> DataFrame:
    """Link distinct similar texts in the hot ``regions``, and link each exact duplicate to its first occurrence.

    ``regions`` is a materialized table with a ``span``, its ``words`` and ``n_words``, and a unique ``region`` number.
    """
    with temporary_tables(regions.sparkSession) as temp_store:
        originals, duplicates = _split_originals_and_duplicates(
            regions, config, temp_store
        )
        num_passes = _pass_count(originals)
        assigned_pass = F.pmod(F.xxhash64("key"), F.lit(num_passes))
        links = [
            _link_similar_spans(
                originals.filter(assigned_pass == pass_index),
                originals,
                regions,
                config,
            )
            for pass_index in range(num_passes)
        ]
        return union_all_by_name([*links, duplicates])


def find_missing_hot_region_links(
    regions: DataFrame, known_links: DataFrame, config: PassageSearchConfig
) -> DataFrame:
    """Like ``find_hot_region_links``, but skip links that neither add words to ``known_links`` nor merge clusters."""
    with temporary_tables(regions.sparkSession) as temp_store:
        originals, duplicates = _split_originals_and_duplicates(
            regions, config, temp_store
        )
        return duplicates.union(
            find_missing_links(
                originals, regions, known_links.union(duplicates), config
            )
        )
