import numpy as np
import pytest

from loanloom.llm import queries
from loanloom.llm.forest import Forest
from loanloom.llm.neighbours import ForestIndex, find_nearest_neighbours
from tests.helpers import assert_same_rows
from tests.llm.corpus import documents, read_table_rows


def make_vectors_df(spark, rows: list[tuple]):
    return documents(spark, rows, "vec_id bigint, embedding array<double>")


def brute_force_neighbours(rows: list[tuple], k: int) -> list[tuple]:
    ids = np.array([row[0] for row in rows])
    matrix = np.array([row[1] for row in rows])
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    neighbours = []
    for query_idx in np.flatnonzero(ids % 50 == 0):
        scores = (matrix * matrix[query_idx]).sum(axis=1)
        top_k = [
            idx for idx in np.lexsort((ids, -scores))[: k + 1] if idx != query_idx
        ][:k]
        neighbours += [
            (int(ids[query_idx]), rank, int(ids[idx]), float(scores[idx]))
            for rank, idx in enumerate(top_k, 1)
        ]
    return neighbours


def compute_recall(actual: list, expected: list) -> float:
    return len(
        {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in expected}
    ) / len(expected)


def test_search_starts_at_query_leaves_and_visits_every_leaf():
    points = np.random.default_rng(0).normal(size=(100, 5))
    forest = Forest.fit(points, trees=3, depth=7, seed=0)
    for point, query_leaves in zip(points, forest.leaves(points)):
        visit_order = list(forest.search(point))
        assert sorted(visit_order) == list(range(3 << 7))
        assert set(query_leaves) <= set(visit_order[:6])


def test_similar_embeddings_has_high_recall_and_exact_scores(spark, data_root):
    rows = read_table_rows(
        str(data_root / "sf0.1"), "embeddings", "vec_id", "embedding"
    )
    actual = queries.similar_embeddings(spark, str(data_root / "sf0.1")).collect()
    expected = brute_force_neighbours(rows, 5)
    assert len(actual) == len(expected) and compute_recall(actual, expected) >= 0.95
    embeddings_by_id = {vec_id: np.array(embedding) for vec_id, embedding in rows}
    for query_id, _, vec_id, score in actual:
        a = embeddings_by_id[query_id]
        b = embeddings_by_id[vec_id]
        assert score == pytest.approx(a @ b / np.sqrt((a @ a) * (b @ b)), abs=1e-14)


def test_clustered_vectors_need_few_leaves_and_block_size_does_not_affect_results(
    spark,
):
    rng = np.random.default_rng(1)
    points = (
        rng.normal(size=(600, 24))[rng.integers(600, size=20_000)]
        + rng.normal(size=(20_000, 24)) * 0.1
    )
    rows = list(enumerate(points.tolist()))
    vectors_df = make_vectors_df(spark, rows)
    index = ForestIndex.build(vectors_df, 5, sample_rows=1000)
    queries_df = vectors_df.filter("vec_id % 50 = 0")
    num_leaves = index.leaves_for_recall(queries_df, 0.97, trial_queries=50)
    actual = index.search(queries_df, num_leaves).collect()
    assert (
        num_leaves < 40
        and compute_recall(actual, brute_force_neighbours(rows, 5)) >= 0.95
    )
    blockwise_df = index.search(
        queries_df.filter("vec_id < 200"), num_leaves, block_rows=3000
    )
    assert_same_rows(blockwise_df, [row for row in actual if row.query_id < 200])


def test_ties_between_duplicate_vectors_are_broken_by_id(spark):
    rng = np.random.default_rng(2)
    rows = [
        (n, [0.3, -0.7, 0.1] if n % 2 == 0 else rng.normal(size=3).tolist())
        for n in range(1000)
    ]
    vectors_df = make_vectors_df(spark, rows)
    actual_df = ForestIndex.build(vectors_df, 5).search(
        vectors_df.filter("vec_id % 50 = 0"), leaves=8, block_rows=8
    )
    assert_same_rows(actual_df, brute_force_neighbours(rows, 5))


def test_ignores_invalid_vectors_and_deduplicates_ids(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (1, [3e300, 4e300]),
        (1, [3e300, 4e300]),
        (1, [0.0, 1.0]),
        (2, [-1e-310, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
        [1.0, 2.0, 3.0],
    ]
    vectors_df = make_vectors_df(
        spark,
        [
            *valid_rows,
            (None, [1.0, 0.0]),
            *[(50 * n, vector) for n, vector in enumerate(invalid_vectors, 1)],
        ],
    )
    assert_same_rows(
        find_nearest_neighbours(vectors_df, vectors_df.filter("vec_id % 50 = 0"), 5),
        [(0, 1, 1, 0.6), (0, 2, 2, -1.0)],
    )


@pytest.mark.parametrize("rows", [[], [(0, [1.0])], [(1, [1.0]), (2, [2.0])]])
def test_returns_no_rows_without_candidates_or_queries(spark, rows):
    vectors_df = make_vectors_df(spark, rows)
    assert (
        find_nearest_neighbours(
            vectors_df, vectors_df.filter("vec_id % 50 = 0"), 5
        ).count()
        == 0
    )
