"""Test that exact sums match rational arithmetic for amounts of any magnitude."""

import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from loanloom.functions import exact_sums
from loanloom.operators.frames import create_literal_df

AMOUNTS = [
    1e-300,
    1e-11,
    0.01,
    0.1,
    0.7,
    0.8,
    1.0,
    99999999.99,
    1e8,
    123456789.12345679,
    1e18,
    1e40,
    1e300,
]


def test_totals_and_signs_are_exact(spark):
    rng = random.Random(0)
    groups = [
        [rng.choice([-1, 1]) * amount for amount in rng.choices(AMOUNTS, k=4)]
        for _ in range(100)
    ]
    groups = [
        [*group, *[-amount for amount in group if abs(amount) > 1e9]]
        for group in groups
    ] + groups
    groups += [
        [0.1, 0.7, -0.8],
        [1e8, -99999999.99, -0.01],
        [1e8, -99999999.99, -0.01, -1e-300],
        [None],
        [0.0],
    ]
    df = create_literal_df(
        spark,
        [(key, x) for key, group in enumerate(groups) for x in group],
        "key int, amount double",
    )
    bands = exact_sums.collect_bands(df, F.col("amount"))
    sums = {
        band: F.sum(units)
        for band, units in exact_sums.split_by_band(F.col("amount"), bands).items()
    }
    result_df = df.groupBy("key").agg(
        exact_sums.band_sums_to_double(sums),
        exact_sums.is_total_at_least(sums, dict.fromkeys(bands, F.lit(0))),
    )
    for key, total, is_non_negative in result_df.collect():
        expected = sum(Fraction(repr(amount or 0)) for amount in groups[key])
        assert (total, is_non_negative) == (
            pytest.approx(float(expected), rel=1e-15, abs=0),
            expected >= 0,
        )
