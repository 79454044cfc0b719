"""Ratio rounding and comparisons match exact rational arithmetic."""

import math
from decimal import Decimal
from fractions import Fraction
from random import Random

import pytest
from pyspark.sql import functions as F

from tellermart.functions.ratio import Ratio

LIMIT = Decimal("0.018")


@pytest.fixture(scope="module")
def pairs(spark):
    rng = Random(5)
    cents = [
        (rng.randint(-4000, 4000), rng.choice([-800, 3, 16, 2000])) for _ in range(300)
    ]
    # Values just below, at and just above a rounding tie and the limit. The offsets are too
    # small for decimal division to resolve.
    for boundary in (5 * 10**19, 18 * 10**21):
        cents += [
            (sign * (boundary + offset), 10**24)
            for offset in (-1, 0, 1)
            for sign in (1, -1)
        ]
    amounts = [
        (Decimal(num).scaleb(-2), Decimal(denom).scaleb(-2)) for num, denom in cents
    ]
    return spark.createDataFrame(amounts, "top decimal(28,2), bottom decimal(38,5)")


def shown(spark, numerator, denominator, to_column):
    ratio = Ratio(
        F.lit(numerator).cast("decimal(28,2)"), F.lit(denominator).cast("decimal(28,2)")
    )
    return spark.range(1).select(to_column(ratio)).first()[0]


def test_percentages_round_half_away_from_zero(pairs):
    rounded_df = pairs.select("*", Ratio.of("top", "bottom").rounded_percent())
    for numerator, denominator, percent in rounded_df.collect():
        exact = Fraction(numerator) / Fraction(denominator) * 10_000
        assert percent * 100 == math.copysign(
            math.floor(abs(exact) + Fraction(1, 2)), exact
        )


def test_threshold_comparisons_use_exact_quotient(pairs):
    ratio = Ratio.of("top", "bottom")
    compared_df = pairs.select("*", ratio.at_most(LIMIT), ratio.at_least(LIMIT))
    for numerator, denominator, at_most, at_least in compared_df.collect():
        exact = Fraction(numerator) / Fraction(denominator)
        assert (at_most, at_least) == (exact <= LIMIT, exact >= LIMIT)


@pytest.mark.parametrize(
    "show",
    [
        Ratio.value,
        Ratio.percent,
        Ratio.rounded_percent,
        lambda ratio: ratio.at_most(LIMIT),
    ],
)
def test_zero_denominator_returns_null(spark, show):
    assert shown(spark, 1, 0, show) is None


@pytest.mark.parametrize(("top", "bottom"), [(1, 0), (None, 2), (1, None)])
def test_or_zero_returns_zero_for_undefined_ratio(spark, top, bottom):
    assert shown(spark, top, bottom, lambda ratio: ratio.or_zero().value()) == 0


@pytest.mark.parametrize(
    ("top", "bottom", "text"),
    [(3, 100, "+3.0%"), (-1, 2000, "-0.1%"), (-1, 2001, "0.0%"), (123, 1, "+12300.0%")],
)
def test_signed_text_has_no_negative_zero_or_thousands_separators(
    spark, top, bottom, text
):
    assert (
        shown(spark, top, bottom, lambda ratio: ratio.percent_text(1, signed=True))
        == text
    )
