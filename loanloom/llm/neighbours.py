"""Approximate nearest neighbour search by cosine similarity.

Each row is indexed by its leaf in every tree of a forest. A query probes the most promising leaves across all
trees. It is shuffled once to each *cell* (a subtree of thousands of rows) that contains any of them, where their rows
are scored exactly. The number of leaves to probe is calibrated against brute-force search to reach the target recall.

Input tables have ``vec_id`` and ``embedding`` columns. Rows are ignored if their id is null, or if their vector is
null, is all zeros, has a null or non-finite component, or does not have the most common dimension in the index.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanloom.functions.numeric import is_finite
from loanloom.llm.arrays import to_struct_lists, lists_to_matrix, matrix_to_lists
from loanloom.llm.documents import sample_by_hash
from loanloom.llm.forest import Forest
from loanloom.operators.frames import create_literal_df
from loanloom.sources.workspace import materialize

_LEAF_ROWS = 32
_LEAF_BITS_PER_CELL = 9
_MIN_LEAVES_PER_TREE = 2
_PROBES_PER_BATCH = 1 << 20
_FLOAT_TOLERANCE = 1e-9
_MATCH_SCHEMA = "query_id bigint, vec_id bigint, score double"


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_valid = F.forall("embedding", lambda x: x.isNotNull() & is_finite(x)) & F.exists(
        "embedding", lambda x: x != 0
    )
    return vectors.select(F.col("vec_id").cast("bigint"), "embedding").filter(
        F.isnotnull("vec_id") & is_valid
    )


def _collect_sample(sample_size: int, vectors: DataFrame) -> pa.Table:
    sample = sample_by_hash(sample_size, vectors, "vec_id", "embedding")
    return (
        sample.orderBy(F.xxhash64("embedding", "vec_id")).limit(sample_size).toArrow()
    )


def _l2_normalize(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Normalize rows to unit length in double precision. Pre-scaling by a power of two is exact and prevents overflow."""
    vectors = lists_to_matrix(embeddings).astype(np.float64)
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _rerank(
    queries: pa.Table,
    rows: pa.Table | pa.RecordBatch,
    candidates: Iterable[np.ndarray],
    k: int,
) -> pa.Table:
    """Return each query's top ``k`` ids among its ``candidates`` (indices into ``rows``), excluding its own id.

    Rounding in a matrix product depends on row position, so the shortlist is rescored to keep equal vectors tied.
    """
    ids = rows["vec_id"].to_numpy()
    vectors = _l2_normalize(rows["embedding"])
    shortlist_size = k + len(ids) - len(np.unique(ids))
    matches = []
    for query_id, query, indices in zip(
        queries["vec_id"].to_pylist(), _l2_normalize(queries["embedding"]), candidates
    ):
        indices = indices[ids[indices] != query_id]
        if len(indices) > shortlist_size:
            approx_scores = vectors.take(indices, axis=0) @ query
            indices = indices[
                approx_scores
                >= np.partition(approx_scores, -shortlist_size)[-shortlist_size]
                - _FLOAT_TOLERANCE
            ]
        scores = (vectors[indices] * query).sum(axis=1)
        order = np.lexsort((ids[indices], -scores))
        top_k = order[np.sort(np.unique(ids[indices[order]], return_index=True)[1])[:k]]
        matches.append(
            (np.full(len(top_k), query_id), ids[indices[top_k]], scores[top_k])
        )
    return pa.table(
        [np.concatenate(column) for column in zip(*matches)],
        ["query_id", "vec_id", "score"],
    )


def _select_top_k(matches: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    best_scores = matches.groupBy("query_id", "vec_id").agg(
        F.max("score").alias("score")
    )
    return best_scores.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _split_skewed_cells(
    probes: DataFrame, indexed_rows: DataFrame, block_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Split both sides of each skewed cell into blocks, replicated so every query block pairs with every row block."""
    sides = probes.select("cell", F.lit(True).alias("asks")).union(
        indexed_rows.select("cell", F.lit(False))
    )
    block_counts = sides.groupBy("cell").agg(
        F.ceil(F.count_if("asks") / block_rows).alias("query_blocks"),
        F.ceil(F.count_if(~F.col("asks")) / block_rows).alias("row_blocks"),
    )
    skewed_cells = materialize(
        block_counts.filter("query_blocks > 1 OR row_blocks > 1"), "crowded-cells"
    )

    def assign_blocks(
        side: DataFrame, salt_column: str, replica_column: str
    ) -> DataFrame:
        salt = F.pmod(
            F.xxhash64("vec_id", "embedding"), F.greatest(f"{salt_column}s", F.lit(1))
        )
        replicas = F.explode(
            F.sequence(F.lit(0), F.greatest(f"{replica_column}s", F.lit(1)) - 1)
        )
        salted = (
            side.join(skewed_cells, "cell", "left")
            .withColumn(salt_column, salt)
            .withColumn(replica_column, replicas)
        )
        return salted.drop("query_blocks", "row_blocks")

    return assign_blocks(probes, "query_block", "row_block"), assign_blocks(
        indexed_rows, "row_block", "query_block"
    )


@dataclass(frozen=True)
class ForestIndex:
    """A ``k``-nearest-neighbour index over materialized ``rows``. ``forest`` is None if there are no rows."""

    rows: DataFrame
    forest: Forest | None
    k: int

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        k: int,
        trees: int = 4,
        sample_rows: int = 16_384,
        seed: int = 0,
    ) -> "ForestIndex":
        """Index all rows, fitting the tree splits on a sample of at most ``sample_rows``.

        Ties go to the smaller id, so only the ``k + 1`` smallest ids of a duplicated vector can appear in any
        result. The other duplicates are dropped, which keeps a hot vector from filling a leaf.
        """
        valid_vectors = _filter_valid_vectors(vectors)
        most_common = (
            valid_vectors.groupBy(F.size("embedding").alias("length"))
            .count()
            .orderBy(F.desc("count"), "length")
            .first()
        )
        if most_common is None:
            return cls(valid_vectors, None, k)
        duplicate_rank = F.dense_rank().over(
            Window.partitionBy("embedding").orderBy("vec_id")
        )
        ranked = valid_vectors.filter(
            F.size("embedding") == most_common.length
        ).withColumn("copy", duplicate_rank)
        rows = materialize(
            ranked.filter(F.col("copy") <= k + 1).drop("copy").distinct(), "vectors"
        )
        depth = max(math.ceil(math.log2(rows.count() / max(_LEAF_ROWS, 2 * k + 2))), 1)
        return cls(
            rows,
            Forest.fit(
                _l2_normalize(_collect_sample(sample_rows, rows)["embedding"]),
                trees,
                depth,
                seed,
            ),
            k,
        )

    def _comparable(self, queries: DataFrame) -> DataFrame:
        dimension = self.forest.directions.shape[2] if self.forest else 0
        return (
            _filter_valid_vectors(queries)
            .filter(F.size("embedding") == dimension)
            .distinct()
        )

    def _own_leaves(self) -> Column:
        forest = self.forest

        @F.arrow_udf("array<bigint>")
        def assign_leaves(embedding: pa.Array) -> pa.Array:
            return matrix_to_lists(forest.leaves(_l2_normalize(embedding)))

        return assign_leaves("embedding")

    def _brute_force(self, queries: pa.Table) -> DataFrame:
        k = self.k

        def score_all_rows(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from _rerank(
                    queries, batch, [np.arange(len(batch))] * len(queries), k
                ).to_batches()

        return _select_top_k(self.rows.mapInArrow(score_all_rows, _MATCH_SCHEMA), k)

    def leaves_for_recall(
        self, queries: DataFrame, recall: float, trial_queries: int = 200
    ) -> int:
        """Estimate how many leaves a search must probe to reach the target ``recall``.

        Ground truth comes from a brute-force search over all rows for at most ``trial_queries`` queries.
        """
        query_sample = _collect_sample(trial_queries, self._comparable(queries))
        if not query_sample.num_rows:
            return 1
        query_vectors = dict(
            zip(
                query_sample["vec_id"].to_pylist(),
                _l2_normalize(query_sample["embedding"]),
            )
        )
        true_neighbours = self.rows.join(
            F.broadcast(self._brute_force(query_sample)), "vec_id"
        )
        neighbour_leaves = true_neighbours.select(
            "query_id", "vec_id", self._own_leaves().alias("leaves")
        )
        neighbour_leaves = neighbour_leaves.groupBy("query_id", "vec_id").agg(
            F.min("leaves").alias("leaves")
        )
        leaves_by_query = (
            neighbour_leaves.groupBy("query_id").agg(F.collect_list("leaves")).collect()
        )
        min_leaves = limit = _MIN_LEAVES_PER_TREE * len(self.forest.directions)
        while True:
            probe_counts = [
                n
                for query_id, target_leaves in leaves_by_query
                for n in self.forest.leaves_until(
                    query_vectors[query_id], target_leaves, limit
                )
            ]
            if (
                required_leaves := np.quantile(
                    probe_counts or [0], recall, method="higher"
                )
            ) <= limit:
                return max(int(required_leaves), min_leaves)
            limit *= 4

    def _probes(self, queries: DataFrame, leaves: int) -> DataFrame:
        """Return one row per query and probed ``cell``, with the ``leaves`` to search in that cell."""
        forest = self.forest
        chunk_size = max(_PROBES_PER_BATCH // leaves, 1)

        def select_leaves(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in (
                batch[start : start + chunk_size]
                for batch in batches
                for start in range(0, len(batch), chunk_size)
            ):
                leaf_ids = np.sort(
                    [
                        list(islice(forest.search(query), leaves))
                        for query in _l2_normalize(chunk["embedding"])
                    ]
                )
                cells = leaf_ids >> _LEAF_BITS_PER_CELL
                starts = np.flatnonzero(np.diff(cells, prepend=-1))
                leaves_by_cell = pa.ListArray.from_arrays(
                    np.append(starts, leaf_ids.size).astype(np.int32), leaf_ids.ravel()
                )
                visits = to_struct_lists(
                    starts // leaf_ids.shape[1],
                    len(chunk),
                    cell=cells.ravel()[starts],
                    leaves=leaves_by_cell,
                )
                yield chunk.append_column("visits", visits)

        schema = f"{queries.schema.toNullable().toDDL()}, visits array<struct<cell bigint, leaves array<bigint>>>"
        probes = materialize(queries.mapInArrow(select_leaves, schema), "probes")
        return probes.select("vec_id", "embedding", F.inline("visits"))

    def search(
        self, queries: DataFrame, leaves: int, block_rows: int = 32_768
    ) -> DataFrame:
        """Find the nearest rows in each query's top ``leaves``. A task holds up to about ``block_rows`` rows per side."""
        k = self.k
        if not self.forest:
            return _select_top_k(
                create_literal_df(queries.sparkSession, [], _MATCH_SCHEMA), k
            )

        def search_cell(cell_queries: pa.Table, cell_rows: pa.Table) -> pa.Table:
            if not cell_queries.num_rows or not cell_rows.num_rows:
                return pa.table({})
            cell_rows = cell_rows.sort_by("leaf")
            row_leaves = cell_rows["leaf"].to_numpy()

            def get_row_indices(leaf_ids: np.ndarray) -> np.ndarray:
                starts, ends = np.searchsorted(row_leaves, [leaf_ids, leaf_ids + 1])
                sizes = ends - starts
                return np.repeat(ends - np.cumsum(sizes), sizes) + np.arange(
                    sizes.sum()
                )

            return _rerank(
                cell_queries,
                cell_rows,
                map(get_row_indices, cell_queries["leaves"].to_numpy()),
                k,
            )

        indexed_rows = self.rows.withColumn("leaf", F.explode_outer(self._own_leaves()))
        indexed_rows = indexed_rows.withColumn(
            "cell", F.shiftright("leaf", _LEAF_BITS_PER_CELL)
        )
        sides = _split_skewed_cells(
            self._probes(self._comparable(queries), leaves), indexed_rows, block_rows
        )
        grouped_queries, grouped_rows = (
            side.groupBy("cell", "query_block", "row_block") for side in sides
        )
        return _select_top_k(
            grouped_queries.cogroup(grouped_rows).applyInArrow(
                search_cell, _MATCH_SCHEMA
            ),
            k,
        )


def find_nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int, recall: float = 0.97, **options
) -> DataFrame:
    """Return each query's approximate top ``k``: ``query_id``, 1-based ``rank``, ``vec_id`` and exact cosine ``score``.

    A query never matches its own id, and ties go to the smaller id. Rows that share an id are deduplicated,
    keeping the best score. ``recall`` is the target fraction of true neighbours; the less clustered the vectors,
    the more leaves must be probed to reach it. ``options`` are passed to ``ForestIndex.build``.
    """
    index = ForestIndex.build(vectors, k, **options)
    return index.search(queries, index.leaves_for_recall(queries, recall))
