"""Near-duplicate document detection with SimHash.

Fingerprints are deduplicated first, so even a huge group of duplicates becomes one row. Distinct fingerprints
are bucketed by Golay key, candidate pairs are verified by Hamming distance, and the resulting edges are grouped
into connected components. There are no false negatives: close fingerprints are guaranteed to share a key.
"""

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanloom.llm.arrays import matrix_to_lists
from loanloom.llm.documents import (
    document_key,
    explode_copies,
    unwrap_documents,
    wrap_documents,
)
from loanloom.llm.golay import MAX_DISTANCE, bit_flip_masks, fuzzy_keys
from loanloom.llm.text import WHITE_SPACE, tokenize_words
from loanloom.operators.graph import connected_components
from loanloom.operators.joins import salted_join
from loanloom.sources.workspace import materialize

_HALF_FINGERPRINT_BITS = 32


def compute_fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """Compute the 64-bit ``fingerprint`` of each document ``key``, with its per-partition row count as ``copies``.

    A bit is set if it is set in more than half of the XXH64 hashes of the document's shingles. A text shorter
    than ``shingle`` words is treated as one shingle. A null text or one without words has fingerprint 0.
    """
    n_words = F.size("words")
    shingle_text = F.concat_ws(
        " ", *[F.get("words", F.col("start") + offset) for offset in range(shingle)]
    )
    # Each sum packs two bit counters into its low and high halves. No partition has enough words to overflow either.
    votes = [
        F.shiftright("hash", bit).bitwiseAND(1 << _HALF_FINGERPRINT_BITS | 1)
        for bit in range(_HALF_FINGERPRINT_BITS)
    ]
    low_counts = [
        F.col(f"votes_{bit}").bitwiseAND((1 << _HALF_FINGERPRINT_BITS) - 1)
        for bit in range(_HALF_FINGERPRINT_BITS)
    ]
    high_counts = [
        F.shiftright(f"votes_{bit}", _HALF_FINGERPRINT_BITS)
        for bit in range(_HALF_FINGERPRINT_BITS)
    ]
    bits = [
        F.shiftleft((set_count * 2 > F.col("n")).cast("bigint"), bit)
        for bit, set_count in enumerate(low_counts + high_counts)
    ]
    return (
        docs.select(document_key(), tokenize_words(WHITE_SPACE).alias("words"))
        .select("key.*", "words", F.spark_partition_id().alias("partition"))
        .withColumn(
            "start",
            F.explode(F.sequence(F.lit(0), F.greatest(n_words - shingle, F.lit(0)))),
        )
        .withColumn("hash", F.when(n_words > 0, F.xxhash64(shingle_text)).otherwise(0))
        .groupBy("doc_id", "text_hash", "partition")
        .agg(
            F.count("*").alias("n"),
            F.count_if(F.col("start") == 0).alias("copies"),
            *[F.sum(vote).alias(f"votes_{bit}") for bit, vote in enumerate(votes)],
        )
        .select(
            F.struct("doc_id", "text_hash").alias("key"),
            "copies",
            sum(bits).alias("fingerprint"),
        )
    )


def _find_verified_pairs(candidates: DataFrame, max_distance: int) -> DataFrame:
    other_candidates = candidates.withColumnRenamed("fingerprint", "other")
    left, right = F.col("fingerprint"), F.col("other")
    is_match = (left > right) & (F.bit_count(left.bitwiseXOR(right)) <= max_distance)
    return (
        candidates.join(other_candidates, "bucket").filter(is_match).select(left, right)
    )


def _link_via_midpoints(candidates: DataFrame, max_distance: int) -> DataFrame:
    """Build edges that yield the same components as all close pairs, in time linear in the number of fingerprints.

    Two close fingerprints share a 64-bit midpoint within floor(max_distance / 2) bits of one and
    ceil(max_distance / 2) bits of the other. All fingerprints within the outer radius of a midpoint are therefore
    close to its hub, the smallest fingerprint within the inner radius.
    """
    inner_radius = max_distance // 2
    outer_radius = (max_distance + 1) // 2
    midpoint_window = Window.partitionBy(F.col("fingerprint").bitwiseXOR(F.col("flip")))
    hub = F.min(F.when(F.bit_count("flip") <= inner_radius, F.col("fingerprint"))).over(
        midpoint_window
    )
    with_flips = (
        candidates.select("fingerprint")
        .distinct()
        .withColumn("flip", F.explode(F.lit(bit_flip_masks(64, outer_radius))))
    )
    return with_flips.select("fingerprint", hub.alias("other"))


def find_fingerprint_components(
    distinct_fingerprints: DataFrame, max_distance: int = 2, crowd: int = 32
) -> DataFrame:
    """Return each fingerprint that has a near duplicate, with its component's minimum fingerprint as ``component``.

    Only buckets of up to ``crowd`` fingerprints are self-joined. Hot buckets, caused by large clusters of near
    duplicates, are linked through midpoints instead, which yields the same components.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must lie from 0 to {MAX_DISTANCE}")

    @F.arrow_udf("array<bigint>")
    def golay_keys(fingerprint: pa.Array) -> pa.Array:
        return matrix_to_lists(fuzzy_keys(fingerprint.to_numpy(), max_distance))

    bucketed = distinct_fingerprints.select(
        "fingerprint",
        F.explode(F.array_distinct(golay_keys("fingerprint"))).alias("bucket"),
    )
    shared_buckets = bucketed.groupBy("bucket").count().filter("count > 1")
    candidates = materialize(
        salted_join(shared_buckets, bucketed, "bucket", "inner"), "golay-buckets"
    )
    is_hot_bucket = F.col("count") > crowd
    edges = _find_verified_pairs(candidates.filter(~is_hot_bucket), max_distance).union(
        _link_via_midpoints(candidates.filter(is_hot_bucket), max_distance)
    )
    return connected_components(edges).withColumnRenamed("node", "fingerprint")


def _with_representatives(docs: DataFrame, shingle: int = 3, **options) -> DataFrame:
    """Compute fingerprints and add ``leader``, the key of the component's representative (minimum id, nulls last)."""
    fingerprints = materialize(compute_fingerprints(docs, shingle), "fingerprints")
    sort_key = F.struct(F.isnull("key.doc_id").alias("unnamed"), "key")
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("rank")),
        "distinct-fingerprints",
    )
    components = materialize(
        distinct_fingerprints.join(
            find_fingerprint_components(distinct_fingerprints, **options), "fingerprint"
        ),
        "components",
    )
    min_ranks = components.groupBy("component").agg(F.min("rank").alias("best"))
    representatives = distinct_fingerprints.join(
        salted_join(min_ranks, components.drop("rank"), "component", "inner"),
        "fingerprint",
        "left",
    )
    representatives = representatives.select(
        "fingerprint", F.coalesce("best", "rank")["key"].alias("leader")
    )
    return salted_join(
        materialize(representatives, "leaders"), fingerprints, "fingerprint", "inner"
    )


def find_near_duplicate_components(docs: DataFrame, **options) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the minimum id in its connected component.

    Fingerprints use shingles of ``shingle`` words (default 3) and are linked at a Hamming distance of up to
    ``max_distance`` (default 2). Words are split on ASCII whitespace with A-Z lowercased, and tied bits are 0.
    Texts without words are linked like any other. A row with a null id still gets its component's id, which is
    null only if every id in the component is null.
    """
    rows = explode_copies(_with_representatives(docs, **options))
    return rows.select(
        "key.doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Deterministically keep one row with the minimum id per component of ``find_near_duplicate_components``."""
    representatives = (
        _with_representatives(docs, **options)
        .filter(F.col("key") == F.col("leader"))
        .select("key")
    )
    row_number = F.row_number().over(
        Window.partitionBy("key").orderBy(F.to_json(F.col("doc").dropFields("text")))
    )
    return unwrap_documents(
        wrap_documents(docs)
        .withColumn("copy", row_number)
        .filter("copy = 1")
        .join(representatives, "key", "left_semi")
    )
