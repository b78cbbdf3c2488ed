"""Magnitude bands never decrease as an amount grows, and every amount of a
range falls in the bands listed for that range."""

import random
from decimal import Decimal

from pyspark.sql import types as T

from ledgerlake.functions.money import magnitude_band, magnitude_bands


def amounts(n=3000, seed=7):
    rng = random.Random(seed)
    out = [Decimal("0.00"), Decimal("0.01"), Decimal("-0.01"), Decimal("1.00"), Decimal("-1.00"),
           Decimal("9999999999999999.99"), Decimal("-9999999999999999.99")]
    out += [Decimal(2) ** k for k in range(0, 53)] + [Decimal(2) ** k - Decimal("0.01") for k in range(1, 53)]
    for _ in range(n):
        digits = rng.randint(0, 16)
        whole = rng.randint(0, 10 ** digits - 1) if digits else 0
        value = Decimal(whole) + Decimal(rng.randint(0, 99)) / 100
        out.append(value if rng.random() < 0.7 else -value)
    return [v.quantize(Decimal("0.01")) for v in out]


def test_bands_never_decrease(spark):
    schema = T.StructType([T.StructField("x", T.DecimalType(18, 2))])
    df = spark.createDataFrame([(v,) for v in amounts()], schema)
    rows = sorted((r["x"], r["b"]) for r in df.select("x", magnitude_band("x").alias("b")).collect())
    bands = [b for _, b in rows]
    assert bands == sorted(bands)
    assert dict(rows)[Decimal("0.00")] == 0


def test_every_amount_of_a_range_is_in_its_bands(spark):
    rng = random.Random(11)
    values = amounts(400)
    triples = []
    for _ in range(1500):
        lo, hi = sorted(rng.sample(values, 2))
        x = rng.choice([lo, hi, rng.choice(values)])
        if lo <= x <= hi:
            triples.append((lo, hi, x))
    schema = T.StructType([T.StructField(c, T.DecimalType(18, 2)) for c in ("lo", "hi", "x")])
    df = spark.createDataFrame(triples, schema)
    out = df.select(magnitude_band("x").alias("b"), magnitude_bands("lo", "hi").alias("bs")).collect()
    assert triples and all(r["b"] in r["bs"] for r in out)
