"""Tests for rounding, null-safe arithmetic, calendar keys and status bands."""

from datetime import date
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from storelens.functions import arithmetic, bands, dates
from storelens.sources.tables import create_small_dataframe


def evaluate(spark, *columns):
    return tuple(spark.range(1).select(*columns).first())


def test_round_half_even_matches_numpy(spark):
    numbers = spark.range(-20_000, 20_001).select((F.col("id") / 1000).alias("number"))
    result = numbers.withColumn(
        "rounded", arithmetic.round_half_even("number", 2)
    ).toPandas()
    assert np.array_equal(result["rounded"], np.round(result["number"], 2))
    assert not np.signbit(result["rounded"][result["rounded"] == 0]).any()


def test_divide_half_even_matches_exact_rounding(spark):
    pairs = [
        (numerator, denominator)
        for numerator in (*range(60), 10**17 + 5, 10**17 + 15)
        for denominator in range(1, 13)
    ]
    quotient = arithmetic.divide_half_even(F.col("top"), F.col("bottom"))
    for numerator, denominator, result in (
        create_small_dataframe(spark, pairs, "top bigint, bottom bigint")
        .select("*", quotient)
        .collect()
    ):
        assert result == round(Fraction(numerator, denominator))


def test_undefined_arithmetic_returns_null(spark):
    null = F.lit(None).cast("double")
    assert evaluate(
        spark,
        arithmetic.percent_change(F.lit(5.0), F.lit(0.0)),
        arithmetic.sum_non_null(null, null),
        arithmetic.sum_non_null(null, F.lit(2.0)),
    ) == (None, None, 2.0)


def test_weeks_start_on_monday(spark):
    sunday = F.lit(date(2024, 1, 7))
    monday = F.lit(date(2024, 1, 8))
    assert evaluate(spark, dates.week_start(sunday), dates.week_start(monday)) == (
        date(2024, 1, 1),
        date(2024, 1, 8),
    )


@pytest.mark.parametrize(
    ("band", "green", "amber", "red"),
    [
        (bands.index_status, 1.05, (1.049, 0.95), 0.949),
        (bands.mom_status, 5.01, (5, 0.01), 0),
        (bands.wape_status, 15, (15.01, 25), 25.01),
        (bands.index_card_status, 1.051, (1.05, 0.9), 0.899),
        (bands.yoy_card_status, 5.01, (5, 0), -0.01),
        (bands.lift_card_status, 10.01, (10, 0), -0.01),
        (bands.wape_card_status, 19.99, (20, 30), 30.01),
        (bands.bias_card_status, -4.99, (-5, 10), -10.01),
    ],
)
def test_status_bands_at_thresholds(spark, band, green, amber, red):
    statuses = (
        band(F.lit(value).cast("double")) for value in (green, *amber, red, None)
    )
    assert evaluate(spark, *statuses) == ("GREEN", "AMBER", "AMBER", "RED", None)


def test_status_colour_maps_status_to_hex_code(spark):
    assert evaluate(
        spark, bands.status_colour(F.lit("RED")), bands.status_colour(F.lit(None))
    ) == ("#B03A2E", None)
