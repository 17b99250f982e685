"""Doubles printed as the shortest text that reads back unchanged."""

import random
import struct
from decimal import Decimal

from omzet.functions.text import double_text


def _plain(x: float) -> str:
    if x == 0:
        return "0"
    text = format(Decimal(repr(x)), "f")
    return text.rstrip("0").rstrip(".") if "." in text else text


def test_matches_shortest_round_trip(spark):
    rng = random.Random(7)
    values = [0.0, -0.0, 1.0, 74.0, 0.1, 0.1 + 0.2, 1e-5, 1.5e-3, 123456789012.345, 2.82879384806159e17,
              1e15, 1e16, 12345678.9, -2.5, 100.0, 1e7, 154.0 / 3, 394.0 / 3]
    values += [rng.uniform(0, 1e9) for _ in range(2000)]
    values += [struct.unpack("d", struct.pack("Q", rng.getrandbits(62)))[0] for _ in range(500)]
    values = [v for v in values if v == v and abs(v) < 1e300 and (v == 0 or abs(v) > 1e-300)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    rows = df.select("x", double_text("x").alias("t")).collect()
    wrong = [(r.x, r.t) for r in rows if r.t != _plain(r.x)]
    assert wrong == []


def test_null_stays_null(spark):
    row = spark.createDataFrame([(None,)], "x double").select(double_text("x").alias("t")).first()
    assert row.t is None
