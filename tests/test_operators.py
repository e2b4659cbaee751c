"""Test the generic operators against equivalent native Spark implementations that do not scale."""

import math
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from loanloom.operators.dedup import first_per_key, flag_first_per_key
from loanloom.operators.frames import create_literal_df
from loanloom.operators.graph import connected_components
from loanloom.operators.joins import salted_join
from loanloom.operators.ordering import (
    filter_top_ranked,
    with_descending_rank,
    with_row_number,
    with_running_totals,
)
from tests.helpers import assert_same_rows

EDGE_DOUBLES = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    0.0,
    5e-324,
    -5e-324,
    1.7e308,
    -1.7e308,
]
EDGE_INTEGERS = [
    None,
    0,
    -1,
    2**63 - 1,
    -(2**63),
    2**53,
    2**53 + 1,
    65_535,
    65_536,
    2**40 - 1,
    2**40,
]


def _neighbouring_doubles(start: float, count: int) -> list[float]:
    return [start + step * math.ulp(start) for step in range(1, count + 1)]


def _generate_spread_values(data_type: str) -> list:
    rng = random.Random(1)
    if data_type == "bigint":
        scattered = {
            rng.choice([-1, 1]) * rng.getrandbits(rng.randrange(1, 63))
            for _ in range(500)
        }
        return list(scattered | set(EDGE_INTEGERS))
    scattered = [rng.choice([-1, 1]) * 10 ** rng.uniform(-300, 300) for _ in range(300)]
    clustered = [0.07 + rng.random() * 1e-7 for _ in range(200)]
    return (
        EDGE_DOUBLES
        + scattered
        + clustered
        + _neighbouring_doubles(1.0, 50)
        + _neighbouring_doubles(-3.0, 50)
    )


@pytest.mark.parametrize("kind", ["double", "bigint"])
@pytest.mark.parametrize("descending", [False, True])
def test_running_totals_match_native_window(spark, kind, descending):
    rows = [
        (group, value, len(str(value)))
        for group in ("a", None)
        for value in _generate_spread_values(kind)
    ]
    df = create_literal_df(spark, rows, f"group string, value {kind}, weight bigint")
    window = Window.partitionBy("group")
    preceding_sum = F.sum("weight").over(
        window.orderBy(F.desc("value") if descending else "value")
    ) - F.col("weight")
    expected = df.select("*", preceding_sum, F.sum("weight").over(window))
    assert_same_rows(
        with_running_totals(df, ["value"], ["weight"], ["group"], descending), expected
    )


def test_row_numbers_use_later_columns_to_break_ties(spark):
    df = create_literal_df(
        spark, [(0.5, "b"), (None, "z"), (0.5, None), (0.25, "a")], "x double, y string"
    )
    expected = [(None, "z", 1), (0.25, "a", 2), (0.5, None, 3), (0.5, "b", 4)]
    assert_same_rows(with_row_number(df, ["x", "y"], "n"), expected)


@pytest.fixture(scope="module")
def tied_amounts(spark):
    rng = random.Random(2)
    rows = [
        (key, rng.choice([0.1, 0.2, None, math.nan]), float(rng.randrange(40)))
        for key in range(400)
    ]
    df = create_literal_df(spark, rows, "key bigint, region double, amount double")
    return df, df.withColumn(
        "rank", F.rank().over(Window.partitionBy("region").orderBy(F.desc("amount")))
    )


def test_tied_rows_share_a_rank_and_leave_gaps(tied_amounts):
    df, expected = tied_amounts
    assert_same_rows(with_descending_rank(df, "amount", ["region"], "rank"), expected)


def test_subset_is_ranked_against_full_dataset(tied_amounts):
    df, expected = tied_amounts
    ranked_df = with_descending_rank(
        df.filter("key < 50"), "amount", ["region"], "rank", among=df
    )
    assert_same_rows(ranked_df, expected.filter("key < 50"))


def test_filter_top_ranked_keeps_ties_at_cutoff(tied_amounts):
    df, expected = tied_amounts
    assert_same_rows(
        filter_top_ranked(df, "amount", ["region"], "rank", 7),
        expected.filter("rank <= 7"),
    )


def test_flag_first_per_key_flags_exactly_one_row_among_duplicates(spark):
    rng = random.Random(3)
    rows = [
        (rng.choice([1, 1, 2, 3, None]), rng.choice([None, math.nan, 1.0, 2.0]))
        for _ in range(60)
    ]
    df = create_literal_df(
        spark, rows + [(4, math.nan), (4, 5.0), (5, math.nan)], "key int, value double"
    )
    flagged_df = flag_first_per_key(df.repartition(7), ["key"], ["value"], "first")
    assert_same_rows(flagged_df.drop("first"), df)
    assert_same_rows(
        flagged_df.filter("first").drop("first"), first_per_key(df, ["key"], ["value"])
    )


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("left_repeats", [False, True])
@pytest.mark.usefixtures("no_key_is_harmless")
def test_salted_join_matches_native_join(spark, how, left_repeats):
    left_keys = [1] * 20 + [2] + [3] * 30 + [None] * 30 + [4] * 30 + list(range(10, 40))
    right_keys = (
        [1] * 90 + [2] * 60 + [3] + [None] * 50 + [99] * 50 + list(range(25, 60))
    )
    left = create_literal_df(
        spark,
        [(key, index % 5) for index, key in enumerate(left_keys)],
        "key bigint, a int",
    )
    right = create_literal_df(
        spark,
        [(index % 2, key) for index, key in enumerate(right_keys)],
        "b int, key bigint",
    )
    assert_same_rows(
        salted_join(left, right, "key", how, left_repeats), left.join(right, "key", how)
    )


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize(
    "left_keys", [[1, 2, 3, None, *range(10, 40)], [1, 1, 3, 3, None, None], []]
)
@pytest.mark.usefixtures("no_key_is_harmless")
def test_hot_key_broadcast_matches_native_join(spark, how, left_keys):
    right_keys = (
        [1] * 90 + [2] * 60 + [3] + [None] * 50 + [99] * 50 + list(range(25, 60))
    )
    left = create_literal_df(
        spark,
        [(index % 5, key) for index, key in enumerate(left_keys)],
        "a int, key bigint",
    )
    right = create_literal_df(
        spark,
        [(index % 2, key) for index, key in enumerate(right_keys)],
        "b int, key bigint",
    )
    expected = left.join(right, "key", how).select("a", "key", "b")
    assert_same_rows(salted_join(left, right, "key", how, left_unique=True), expected)


def test_connected_components_handles_shuffled_chain_cycle_and_star(spark):
    chain = random.Random(5).sample(range(-10, 10), 20)
    cycle = [(30, 31), (31, 32), (32, 30), (31, 30)]
    star = [(49, leaf) for leaf in range(40, 49)]
    edges = [
        *zip(chain, chain[1:]),
        *cycle,
        *star,
        (60, 60),
        (61, None),
        (None, 30),
        (None, None),
    ]
    components = {-10: chain, 30: range(30, 33), 40: range(40, 50)}
    expected = [
        (node, min_node) for min_node, nodes in components.items() for node in nodes
    ]
    assert_same_rows(
        connected_components(create_literal_df(spark, edges, "a bigint, b bigint")),
        expected,
    )
