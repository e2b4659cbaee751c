"""Blocking for hot min-hash keys: find duplicated words and clusters without materializing all text pairs.

Texts that share probes are grouped into *blocks*, and a text queries a block instead of being paired with each
member. It only queries blocks that contain one of its probes, and only if that probe's span has a word not yet
known to be duplicated, or a member with that probe is not yet known to be in its cluster. Near duplicates that
match the first text of their family therefore need no queries. Only unmatched texts query every block of their
family.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanloom.llm.alignment import PassageSearchConfig
from loanloom.llm.covering import verified_where_new
from loanloom.llm.documents import KEY_FIELDS
from loanloom.operators.frames import union_all_by_name
from loanloom.operators.joins import salted_join
from loanloom.sources.workspace import Store, materialize, temporary_tables

# Target words per block. A tile is one block plus query texts of about the same total size.
_BLOCK_WORDS = 1 << 17
# Minimum tile capacity of a pass, regardless of input size.
_LEAST_PER_PASS = 1 << 9


def _is_covered(span: Column, passages: Column) -> Column:
    """Return whether the sorted ``passages`` cover every word of ``span``."""

    def extend_coverage(covered_end: Column, passage: Column) -> Column:
        return F.greatest(
            covered_end, F.when(passage["start"] <= covered_end, passage["end"])
        )

    return F.aggregate(passages, span["start"], extend_coverage) >= span["end"]


def _known(matches: DataFrame) -> DataFrame:
    """Collect the ``known`` duplicate intervals per ``key``, merging overlapping passages from the same source.

    A repetitive text has a passage for almost every word, and unmerged these would be copied to each of its tiles.
    """
    window = Window.partitionBy(*KEY_FIELDS).orderBy("start", "end", "source")
    continues_previous = (F.lag("source").over(window) == F.col("source")) & (
        F.lag("end").over(window) >= F.col("start")
    )
    return (
        matches.select(
            "key.*", "source", "start", (F.col("start") + F.col("length")).alias("end")
        )
        .withColumn("opens", ~F.coalesce(continues_previous, F.lit(False)))
        .withColumn(
            "part",
            F.count_if("opens").over(window.rowsBetween(Window.unboundedPreceding, 0)),
        )
        .groupBy(*KEY_FIELDS, "source", "part")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy(*KEY_FIELDS)
        .agg(F.collect_list(F.struct("start", "end", "source")).alias("known"))
        .select(F.struct(*KEY_FIELDS).alias("key"), "known")
    )


def _extract_candidate_texts(
    spans: DataFrame,
    regions: DataFrame,
    matches: DataFrame,
    config: PassageSearchConfig,
) -> DataFrame:
    """Trim each region's text to the extent of its spans, and attach their ``probes`` and overlapping ``matches``."""
    start = F.col("start")
    end = F.col("end")
    known = F.col("known")
    span_struct = F.struct(
        "start",
        (start + F.col("last") - F.col("first") + config.shingle).alias("end"),
        "probes",
    )
    overlapping = F.filter(
        F.coalesce(known, F.array()),
        lambda interval: (interval["start"] < end) & (interval["end"] > start),
    )
    uncovered_spans = F.filter("stretches", lambda span: ~_is_covered(span, known))
    cluster_key = F.coalesce(F.array_min("known.source"), "key")
    words = F.expr(
        "substring_index(substring_index(words, ' ', `end` - span.first), ' ', start - `end`)"
    )
    return (
        spans.groupBy("region")
        .agg(F.collect_list(span_struct).alias("stretches"))
        .join(regions.withColumn("key", F.col("span.key")), "region")
        .withColumns(
            {
                "start": F.array_min("stretches.start"),
                "end": F.array_max("stretches.end"),
            }
        )
        .join(_known(matches), "key", "left")
        .withColumn("known", F.sort_array(overlapping))
        .withColumn(
            "open_probes", F.array_distinct(F.flatten(uncovered_spans["probes"]))
        )
        .select(
            "region",
            "key",
            "start",
            (end - start).alias("size"),
            words.alias("words"),
            F.transform(
                known,
                lambda interval: F.array(
                    interval["start"] - start, interval["end"] - start
                ),
            ).alias("known"),
            F.xxhash64("key").alias("document"),
            F.xxhash64(cluster_key).alias("tie"),
            cluster_key["doc_id"].alias("tie_id"),
            F.array_distinct(F.flatten("stretches.probes")).alias("probes"),
            "open_probes",
        )
    )


def _filed(texts: DataFrame, blocks: int, store: Store) -> DataFrame:
    """Assign a ``block`` to each text. This affects performance, but not the duplicated words or clusters found.

    A text's family is the minimum ``tie_id`` among the texts that share a probe with it. Within a family, texts
    are ordered by whether they have that ``tie_id``, then by their most frequent probe. The ordered texts are
    split into blocks, and small families share a block.
    """
    probes = texts.select("region", "tie_id", F.explode("probes").alias("probe"))
    probe_stats = probes.groupBy("probe").agg(
        F.min("tie_id").alias("family"), F.count("*").alias("n")
    )
    rank = F.shiftleft("n", 24) + F.pmod("probe", F.lit(1 << 24))
    families = (
        salted_join(probe_stats, probes.drop("tie_id"), "probe", "inner")
        .groupBy("region")
        .agg(F.min("family").alias("family"), F.max(rank).alias("rank"))
        .join(
            texts.select(
                "region", "tie_id", "size", F.xxhash64("key", "start").alias("draw")
            ),
            "region",
        )
        .withColumn("strays", F.col("family") != F.col("tie_id"))
        .select(
            "region",
            "size",
            "draw",
            F.struct("family", "strays", "rank").alias("group"),
        )
    )
    families = store(families, "families")
    family_window = Window.partitionBy("group.family").orderBy("group")
    groups = (
        families.groupBy("group")
        .agg(F.sum("size").alias("room"))
        .withColumn("end", F.sum("room").over(family_window))
    )
    word_offset = F.col("end") - 1 - F.pmod("draw", "room")
    block = F.pmod(
        F.hash("group.family") + F.floor(word_offset / _BLOCK_WORDS), F.lit(blocks)
    )
    return texts.join(
        families.join(groups, "group").select("region", block.alias("block")), "region"
    )


def _assign_candidate_blocks(texts: DataFrame) -> DataFrame:
    """Pair each text with every ``block`` where an earlier text with a shared probe could yield a new match."""
    texts = texts.withColumn("id", F.coalesce("key.doc_id", F.lit(-(1 << 63))))
    block_index = (
        texts.withColumn("probe", F.explode("probes"))
        .groupBy("probe", "block")
        .agg(
            F.min("id").alias("least_id"),
            F.when(F.min("tie") == F.max("tie"), F.min("tie")).alias("common_tie"),
        )
    )
    covered_probes = F.array_except("probes", "open_probes")
    query_probes = texts.select(
        "region", "size", "id", "tie", F.explode(covered_probes).alias("probe")
    ).union(texts.select("region", "size", "id", F.lit(None), F.explode("open_probes")))
    is_resolved = F.coalesce(F.col("tie") == F.col("common_tie"), F.lit(False))
    candidates = salted_join(block_index, query_probes, "probe", "inner").filter(
        (F.col("least_id") <= F.col("id")) & ~is_resolved
    )
    return candidates.select("region", "size", "block").distinct()


def _tiles(
    texts: DataFrame, candidate_blocks: DataFrame, tile_counts: DataFrame
) -> DataFrame:
    """Build tiles by replicating each block's members to all its tiles and hashing its query texts across them."""
    texts = texts.drop("probes", "open_probes")
    members = texts.select("region", "block").join(tile_counts, "block")
    members = members.select(
        "region",
        "block",
        "turns",
        F.lit(False).alias("visits"),
        F.lit(True).alias("answers"),
    )
    queries = candidate_blocks.join(tile_counts, "block").select(
        "region", "block", "turns", F.lit(True), F.lit(False)
    )
    query_salt = F.pmod(F.xxhash64("start", "key"), "turns")
    salts = F.when(
        F.col("answers"), F.sequence(F.lit(0), F.col("turns") - 1)
    ).otherwise(F.array(query_salt))
    return (
        members.union(queries)
        .repartition("region")
        .groupBy("region", "block", "turns")
        .agg(F.bool_or("visits").alias("visits"), F.bool_or("answers").alias("answers"))
        .join(texts.drop("block"), "region")
        .withColumn("turn", F.explode(salts))
        .withColumn("tile", F.shiftleft("block", 32) + F.col("turn"))
        .withColumn("asks", F.col("visits") & (F.col("turn") == query_salt))
    )


def find_missing_links(
    spans: DataFrame,
    regions: DataFrame,
    matches: DataFrame,
    config: PassageSearchConfig,
) -> DataFrame:
    """Find passages that, added to ``matches``, give the same word coverage and clusters as an all-pairs comparison.

    Tiles are processed in passes to keep each shuffle proportional to the size of the candidate texts.
    """
    with temporary_tables(regions.sparkSession) as temp_store:
        with temporary_tables(regions.sparkSession) as staging_store:
            texts = staging_store(
                _extract_candidate_texts(spans, regions, matches, config), "crowd-texts"
            )
            blocks = (texts.agg(F.sum("size")).first()[0] or 0) // _BLOCK_WORDS + 1
            texts = temp_store(_filed(texts, blocks, staging_store), "blocks")
        candidate_blocks = temp_store(_assign_candidate_blocks(texts), "visits")
        tile_counts = temp_store(
            candidate_blocks.groupBy("block").agg(
                F.ceil(F.sum("size") / _BLOCK_WORDS).alias("turns")
            ),
            "turns",
        )
        n_tiles = tile_counts.agg(F.sum("turns")).first()[0] or 0
        n_passes = n_tiles // max(2 * blocks, _LEAST_PER_PASS) + 1
        links = []
        for pass_index in range(n_passes):
            tiles = _tiles(
                texts,
                candidate_blocks,
                tile_counts.filter(F.col("block") % n_passes == pass_index),
            )
            links.append(
                materialize(
                    verified_where_new(tiles, n_tiles // n_passes + 1, config),
                    "near-duplicates",
                )
            )
        return union_all_by_name(links)
