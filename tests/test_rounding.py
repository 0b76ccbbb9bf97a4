"""Tests for exact sums and half-up and half-even rounding, checked against decimals, fractions and NumPy."""

import math
import random
from decimal import Decimal
from fractions import Fraction

import numpy as np
from pyspark.sql import functions as F

from lapsewise.functions.amounts import (
    AMOUNT_COLUMNS,
    amount_sum_sql,
    with_amount_parts,
)
from lapsewise.functions.rounding import (
    divide_days,
    percent,
    divide_rounded,
    round_half_even,
)
from lapsewise.sources.storage import create_small_df


def reference_rounded_divide(dividend, divisor) -> Fraction | None:
    if not divisor:
        return None
    quotient = Fraction(dividend) / Fraction(divisor)
    return (-1 if quotient < 0 else 1) * Fraction(
        math.floor(abs(quotient) * 100 + Fraction(1, 2)), 100
    )


def test_division_rounds_half_away_from_zero_without_double_rounding(spark):
    rng = random.Random(0)
    pairs = [
        (100, 32),
        (-100, 32),
        (201, 200),
        (49_999, 10_000_000),
        (1, 0),
        (10**24, 1),
        (1, 10**24),
    ]
    for _ in range(2_000):
        multiplier = rng.choice([1, -1]) * rng.randrange(1, 10 ** rng.randint(1, 15))
        near_tie_dividend = multiplier * (
            2 * rng.randrange(-500, 500) + 1
        ) + rng.choice([-1, 0, 1])
        pairs += [
            (near_tie_dividend, multiplier * 200),
            (near_tie_dividend, multiplier * 20_000),
        ]
    rows = [(Decimal(a).scaleb(-4), Decimal(b).scaleb(-4)) for a, b in pairs]
    a, b = F.col("a"), F.col("b")

    results = create_small_df(spark, rows, "a decimal(28,4), b decimal(28,4)").select(
        a, b, divide_rounded(a, b), percent(a, b)
    )

    for dividend, divisor, quotient, percentage in results.collect():
        assert quotient == reference_rounded_divide(dividend, divisor)
        assert percentage == reference_rounded_divide(100 * Fraction(dividend), divisor)


def test_divide_days_matches_exact_fractions(spark):
    rows = [
        (days, divisor)
        for days in (*range(220), 3_652_058)
        for divisor in (0, 1, 3, 8, 40, 200, 201, 10**12)
    ]

    results = create_small_df(spark, rows, "a int, b bigint").select(
        "*", divide_days(F.col("a"), F.col("b"))
    )

    assert all(
        rounded == reference_rounded_divide(days, divisor)
        for days, divisor, rounded in results.collect()
    )


def test_sums_of_amount_parts_match_decimal_sums(spark):
    rng = random.Random(0)
    edge_values = [
        None,
        Decimal("99999999999999.9999"),
        Decimal("-999.9999"),
        Decimal("-1000"),
        Decimal("0.0001"),
    ]
    rows = [
        (group, amount, None)
        for group, amount in enumerate(edge_values)
        for _ in range(200)
    ]
    rows += [
        (
            9,
            Decimal(rng.randrange(-(10**17), 10**17)).scaleb(-4),
            rng.choice(edge_values),
        )
        for _ in range(2_000)
    ]
    lines = with_amount_parts(
        create_small_df(
            spark, rows, "team int, sales decimal(18,4), profit decimal(18,4)"
        )
    )

    comparisons = lines.groupBy("team").agg(
        *(
            F.expr(f"{amount_sum_sql(column)} <=> sum({column})")
            for column in AMOUNT_COLUMNS
        )
    )

    assert [row[1:] for row in comparisons.collect()] == [(True, True)] * 6


def test_round_half_even_matches_numpy(spark):
    values = [3.125, 1.005, 1.015, 2.675, *(n / 1000 for n in range(5, 20_000, 10))]

    results = create_small_df(spark, [(v,) for v in values], "v double").select(
        "v", round_half_even(F.col("v"))
    )

    assert all(rounded == np.round(value, 2) for value, rounded in results.collect())
