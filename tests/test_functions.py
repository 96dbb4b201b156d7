"""Column functions: amounts, PSNP numbers, periods."""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hearthbook.functions.amounts import is_decimal_text, parse_amount, plain_number
from hearthbook.functions.periods import DateRange, Year
from hearthbook.functions.text import psnp_clean


def test_plain_number_examples(spark):
    df = spark.createDataFrame([(1e10,), (20.0,), (0.4,), (1000.5,), (0.30000000000000004,), (-2.5,)], "x double")
    got = [r[0] for r in df.select(plain_number("x")).collect()]
    assert got == ["10000000000", "20", "0.4", "1000.5", "0.3", "-2.5"]


def test_decimal_text_rules(spark):
    cases = {
        "150": True, "37.50": True, " 75 ": True, "-20": True, "0.035e3": True, "1E+3": True,
        "5,000": False, "50 birr": False, "N/A": False, "": False, "፩፲": False, "nil": False,
    }
    df = spark.createDataFrame([(k,) for k in cases], "v string")
    got = {r["v"]: r["ok"] for r in df.select("v", is_decimal_text("v").alias("ok")).collect()}
    assert got == cases


def test_parse_amount_strict_and_lenient(spark):
    df = spark.createDataFrame([(" 0.035e3 ",), ("0.4",), (None,)], "v string")
    got = [r[0] for r in df.select(parse_amount("v").cast("string")).collect()]
    assert got == ["35.000000", "0.400000", None]
    bad = spark.createDataFrame([("5,000",)], "v string")
    assert bad.select(parse_amount("v", strict=False)).first()[0] is None
    too_large = spark.createDataFrame([("1e30",)], "v string")
    assert too_large.select(parse_amount("v", strict=False)).first()[0] is None
    with pytest.raises(Exception, match="in range"):
        too_large.select(parse_amount("v")).collect()
    with pytest.raises(Exception, match="not a decimal number"):
        bad.select(parse_amount("v")).collect()
    # An unguarded row is never parsed.
    assert bad.select(parse_amount("v", F.lit(False))).first()[0] is None


PSNP = st.text(alphabet=st.sampled_from(list("0123456789 pPsSnN-\t")), max_size=12)


@settings(max_examples=25, deadline=None)
@given(st.lists(PSNP, min_size=1, max_size=20))
def test_psnp_clean_is_idempotent_and_ignores_case_and_padding(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    once = df.select(psnp_clean("v").alias("c"))
    rows = once.select("c", psnp_clean("c").alias("cc")).collect()
    # Only one leading prefix is removed, so a doubled prefix is the one exception.
    assert all(r["c"] == r["cc"] for r in rows if not (r["c"] or "").startswith("PSNP-"))
    variants = df.select(
        psnp_clean("v").alias("a"), psnp_clean(F.concat(F.lit("  "), F.lower("v"), F.lit(" "))).alias("b")
    ).collect()
    assert all(r["a"] == r["b"] for r in variants)


def test_psnp_clean_examples(spark):
    df = spark.createDataFrame([(" psnp-007 ",), ("PSNP- 12",), ("",), (None,), ("PSNP-",)], "v string")
    assert [r[0] for r in df.select(psnp_clean("v")).collect()] == ["007", "12", None, None, None]


def test_period_bounds():
    assert Year(2018).bounds() == (dt.datetime(2018, 1, 1), dt.datetime(2019, 1, 1))
    r = DateRange(dt.date(2018, 3, 1), dt.date(2018, 3, 31), "right").bounds()
    assert r == (dt.datetime(2018, 3, 2), dt.datetime(2018, 4, 1))
    with pytest.raises(ValueError):
        DateRange(dt.date(2018, 3, 1), dt.date(2018, 3, 31), "middle")
    with pytest.raises(TypeError):
        Year("2018")
