"""Exact uint256 decoding and exact sums, against Python integers."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tokenlake.functions.amounts import (
    SUM_LIMBS,
    amount_reject_reason,
    hex_to_decimal_text,
    limb_sums_to_text,
    scale_decimal_text,
    sum_limb_exprs,
)


def _expected(h):
    n = int(h[2:], 16)
    q, r = divmod(n, 10**18)
    return str(n), f"{q}.{str(r).rjust(18, '0').rstrip('0') or '0'}"


def _decode(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "h string")
    return df.select(
        "h",
        amount_reject_reason("h").alias("reason"),
        hex_to_decimal_text("h").alias("raw"),
    ).withColumn("value", scale_decimal_text("raw", 18)).collect()


def test_documented_values(spark):
    rows = {r.h: r for r in _decode(spark, ["0x0", "0x1", "0x14d1120d7b160000", "0x" + "f" * 64, "0x00ff", "0xFF"])}
    assert rows["0x0"].value == "0.0" and rows["0x0"].raw == "0"
    assert rows["0x1"].value == "0.000000000000000001"
    assert rows["0x14d1120d7b160000"].value == "1.5"
    assert rows["0x" + "f" * 64].value == (
        "115792089237316195423570985008687907853269984665640564039457.584007913129639935"
    )
    assert rows["0x00ff"].raw == "255" and rows["0xFF"].raw == "255"


def test_boundaries_are_exact(spark):
    vals = [2**64 - 1, 2**64, 2**120 - 1, 2**120, 10**38, 2**128, 2**255]
    hexes = ["0x" + format(v, "x") for v in vals]
    for r in _decode(spark, hexes):
        assert (r.raw, r.value) == _expected(r.h)


def test_rejects_with_reason(spark):
    cases = {None: "empty", "": "empty", "0x": "empty", "12": "not_hex", "0xzz": "not_hex", "0X12": "not_hex",
             "0x" + "1" * 65: "too_long"}
    got = {r.h: (r.reason, r.raw) for r in _decode(spark, list(cases))}
    for h, reason in cases.items():
        assert got[h] == (reason, None)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=2**256 - 1), min_size=1, max_size=300))
def test_decode_matches_python_integers(spark, values):
    hexes = ["0x" + format(v, "x") for v in values]
    for r in _decode(spark, hexes):
        assert (r.raw, r.value) == _expected(r.h)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 3), st.integers(0, 2**256 - 1), st.sampled_from([1, -1])), min_size=1,
                max_size=200))
def test_signed_limb_sums_are_exact(spark, rows):
    df = spark.createDataFrame([(g, str(v), s) for g, v, s in rows], "g int, raw string, s int")
    sums = [F.sum(c).alias(f"l{i}") for i, c in enumerate(sum_limb_exprs("raw", "s"))]
    out = df.groupBy("g").agg(*sums).select("g", limb_sums_to_text([f"l{i}" for i in range(SUM_LIMBS)]).alias("t"))
    expected = {}
    for g, v, s in rows:
        expected[g] = expected.get(g, 0) + s * v
    assert {r.g: r.t for r in out.collect()} == {g: str(v) for g, v in expected.items()}
