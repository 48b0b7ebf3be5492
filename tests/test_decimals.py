"""Tests that sums, means and percentages match exact decimal arithmetic."""

import math
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tripmart.functions import decimals
from tripmart.sources.tables import create_small_dataframe

AMOUNTS = st.sampled_from([2, 3, 8]).flatmap(
    lambda places: st.decimals(-100_000, 100_000, places=places)
)


def round_to_cents(value: Fraction) -> float:
    return math.copysign(math.floor(abs(value) * 100 + Fraction(1, 2)), value) / 100


@settings(max_examples=15, deadline=None, derandomize=True)
@given(st.lists(st.lists(AMOUNTS, min_size=1, max_size=6), min_size=20, max_size=60))
def test_totals_and_means_match_rational_arithmetic(spark, groups):
    rows = [
        (group_id, float(value))
        for group_id, values in enumerate(groups)
        for value in values
    ]
    grouped = create_small_dataframe(spark, rows, "id int, x double").groupBy("id")
    actual = sorted(grouped.agg(decimals.total("x"), decimals.mean("x")).collect())
    for (_, total, mean), values in zip(actual, groups, strict=True):
        exact_sum = sum(map(Fraction, values))
        assert (total, mean) == (
            round_to_cents(exact_sum),
            round_to_cents(exact_sum / len(values)),
        )


@pytest.mark.parametrize(
    ("values", "total", "mean"),
    [
        ([1.00, 1.01], 2.01, 1.01),
        ([-1.00, -1.01], -2.01, -1.01),
        ([1.005], 1.01, 1.01),
        ([0.001, 0.001, 0.003], 0.01, 0.0),
        ([0.1, 0.2, -0.3, None], 0.0, 0.0),
        ([1e300, 1e300], 2e300, 1e300),
        ([None], None, None),
    ],
)
def test_totals_and_means_round_half_away_from_zero(spark, values, total, mean):
    df = create_small_dataframe(spark, [(value,) for value in values], "x double")
    assert tuple(df.agg(decimals.total("x"), decimals.mean("x")).first()) == (
        total,
        mean,
    )


def test_large_totals_preserve_cent_precision(spark):
    amounts = spark.range(1_000_001, numPartitions=1).selectExpr(
        "IF(id = 0, 5e13, 0.01D) AS x"
    )
    exact_sum, float_sum = amounts.agg(decimals.total("x"), F.sum("x")).first()
    assert exact_sum == 5e13 + 10_000
    assert abs(float_sum - exact_sum) > 1


def test_percent_is_null_when_denominator_sums_to_zero(spark):
    df = create_small_dataframe(spark, [(0.1,), (0.2,), (-0.3,)], "x double")
    assert (
        df.agg(decimals.percent(lit(1), decimals.sum_hundredths("x"))).first()[0]
        is None
    )


def test_percentages_round_half_away_from_zero(spark):
    df = create_small_dataframe(
        spark, [(1, 800), (-1, 800), (201, 20_000)], "part long, whole long"
    )
    percentages = df.select(decimals.percent(col("part"), "whole")).collect()
    assert [row[0] for row in percentages] == [0.13, -0.13, 1.01]
