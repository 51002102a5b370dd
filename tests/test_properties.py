"""Results checked against brute-force Python versions on generated rows."""

import math
import random
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from roadprep.functions import decimal_number, ratio_rounded
from roadprep.operators import clean as cl
from roadprep.operators import outliers


def test_ratio_rounding_matches_exact_decimal_arithmetic(spark):
    rng = random.Random(7)
    pairs = [(rng.randint(-50, 200), rng.randint(1, 400)) for _ in range(2000)]
    pairs += [(1, 8), (3, 8), (5, 8), (1, 200), (-1, 8), (0, 5)]
    df = spark.createDataFrame(pairs, "a int, b int")
    got = df.select("a", "b", ratio_rounded(F.col("a"), F.col("b"), True).alias("r")).collect()
    for a, b, r in got:
        q = (Decimal(abs(a)) / Decimal(b)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        expected = float(q if a >= 0 else -q)
        assert r == expected, (a, b, r, expected)


def test_decimal_reading_matches_a_plain_parser(spark):
    texts = ["51.5", " 51.5 ", "\t-0.25\n", "+3", ".5", "5.", "1e3", "-2.5E-2", "NA", "Unknown", "NaN",
             "Infinity", "1.5d", "0x10", "", " ", "1,5", "1.2.3", "--1", None]

    def plain(t):
        if t is None:
            return None
        s = t.strip(" \t\n\r\f\v")
        body = s[1:] if s[:1] in "+-" else s
        mantissa, _, exponent = body.partition("e") if "e" in body else body.partition("E")
        digits = mantissa.replace(".", "", 1)
        if not digits.isdigit() or (exponent and not exponent.lstrip("+-").isdigit()):
            return None
        return float(s)

    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(decimal_number(F.col("t"), df.schema["t"].dataType)).collect()]
    assert got == [plain(t) for t in texts]


def test_approximate_quartiles_stay_within_the_rank_bound(spark):
    rng = random.Random(11)
    values = [rng.gauss(50, 20) for _ in range(20000)] + [float("nan")] * 30 + [None] * 40
    df = spark.createDataFrame([(v,) for v in values], "x double").repartition(6)
    row = outliers.iqr_fences(df, ("x",), 0.01).collect()[0]
    clean = sorted(v for v in values if v is not None and not math.isnan(v))
    n = len(clean)
    for q, p in ((row.q1, 0.25), (row.q3, 0.75)):
        lo = sum(1 for v in clean if v < q)
        hi = sum(1 for v in clean if v <= q)
        assert lo - 0.01 * n <= p * n <= hi + 0.01 * n
    exact = outliers.iqr_fences_exact(df, ("x",)).collect()[0]
    assert exact.q1 == clean[math.ceil(0.25 * n) - 1] and exact.q3 == clean[math.ceil(0.75 * n) - 1]


def test_key_dedup_keeps_one_whole_input_row_per_key(spark):
    rng = random.Random(3)
    rows = [(rng.choice(["a", "b", "c", None, "A"]), rng.choice([None, "x", "y"]), rng.randint(0, 3))
            for _ in range(500)]
    df = spark.createDataFrame(rows, "k string, s string, n int")
    out = [tuple(r) for r in cl.dedup_by_key(df.repartition(4), "k").collect()]
    assert sorted(r[0] or "" for r in out) == sorted({r[0] or "" for r in rows})
    assert all(r in rows for r in out)
