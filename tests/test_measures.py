"""Exact half-up rounding of ratios and money in cents, against exact rational arithmetic."""

import random
from fractions import Fraction

from pyspark.sql import functions as F

from txnrisk.functions.measures import cents, round_ratio


def _expected(num, den, digits, scale):
    if num is None or den is None or den == 0:
        return None
    x = Fraction(scale * num, den)
    shifted = abs(x) * 10 ** digits
    whole = shifted.numerator // shifted.denominator
    if shifted - whole >= Fraction(1, 2):
        whole += 1
    value = Fraction(whole, 10 ** digits)
    return -value if x < 0 else value


def test_round_ratio_matches_exact_arithmetic(spark):
    rnd = random.Random(11)
    cases = []
    for _ in range(2000):
        kind = rnd.random()
        if kind < 0.3:
            den = rnd.randint(1, 2000)
            num = rnd.randint(-3 * den, 3 * den)
        elif kind < 0.5:
            den = 2 * rnd.randint(1, 500)
            num = rnd.randint(0, 10 * den) + den // 2        # many exact ties
        elif kind < 0.6:
            den, num = 0, rnd.randint(-10, 10)
        else:
            den = rnd.randint(1, 10 ** 12)
            num = rnd.randint(-(10 ** 17), 10 ** 17)
        cases.append((num, den, rnd.choice([0, 1, 2, 3]), rnd.choice([1, 100])))
    cases.append((None, 5, 2, 1))
    df = spark.createDataFrame(cases, "num long, den long, digits int, scale int")
    got = {}
    for digits in (0, 1, 2, 3):
        for scale in (1, 100):
            part = df.filter((F.col("digits") == digits) & (F.col("scale") == scale))
            for r in part.select("num", "den", round_ratio("num", "den", digits, scale).alias("v")).collect():
                got[(r["num"], r["den"], digits, scale)] = r["v"]
    for num, den, digits, scale in cases:
        want = _expected(num, den, digits, scale)
        value = got[(num, den, digits, scale)]
        if want is None:
            assert value is None
        else:
            assert value == float(want), (num, den, digits, scale, value, want)


def test_cents_are_exact_for_two_decimal_amounts(spark):
    amounts = [0.01, 0.1, 321.64, 2823.65, -321.64, 1e7 + 0.07, 0.0, None]
    df = spark.createDataFrame([(a,) for a in amounts], "amount double")
    got = [r[0] for r in df.select(cents("amount")).collect()]
    assert got == [1, 10, 32164, 282365, -32164, 1000000007, 0, None]
