"""Date and installment parsing against plain-Python versions, on generated odd strings.

All strings are generated for the test.
"""

from __future__ import annotations

import datetime as dt
import decimal
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerspark.functions.rules import day_first_date, installment_part, is_bad_installment

INT32 = (-(2**31), 2**31 - 1)


def python_date(text):
    if text is None or not re.fullmatch(r"[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}", text):
        return None
    day, month, year = (int(p) for p in text.split("/"))
    try:
        return dt.date(year, month, day)
    except ValueError:
        return None


def python_installment(text):
    match = re.fullmatch(r"[ \t]*([+-]?[0-9]+)[ \t]*/[ \t]*([+-]?[0-9]+)[ \t]*", text)
    if not match:
        return None
    k, n = int(match.group(1)), int(match.group(2))
    if not all(INT32[0] <= v <= INT32[1] for v in (k, n)):
        return None
    return k, n


digits = st.text(alphabet="0123456789", min_size=0, max_size=5)
date_like = st.one_of(
    st.builds(lambda d, m, y: f"{d}/{m}/{y}", digits, digits, st.text(alphabet="123456789", min_size=1, max_size=1).flatmap(
        lambda first: st.text(alphabet="0123456789", min_size=0, max_size=4).map(lambda rest: first + rest))),
    st.text(alphabet="0123456789/- a", max_size=12),
    st.dates(min_value=dt.date(1000, 1, 1)).map(lambda d: f"{d.day}/{d.month}/{d.year:04d}"),
)
installment_like = st.one_of(
    st.builds(lambda a, b, c, d, e: f"{a}{b}{c}/{d}{e}", st.sampled_from(["", " ", "\t"]),
              st.sampled_from(["", "+", "-", "x"]), st.text(alphabet="0123456789", max_size=12),
              st.sampled_from(["", " ", "+", "-"]), st.text(alphabet="0123456789 ", max_size=12)),
    st.text(alphabet="0123456789/ +-xN/A", max_size=10),
)


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(date_like, min_size=300, max_size=300))
def test_day_first_dates(spark, texts):
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", day_first_date(F.col("t")).alias("d"))
    for row in rows.collect():
        assert row.d == python_date(row.t), row.t


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(installment_like, min_size=300, max_size=300))
def test_installment_labels(spark, labels):
    rows = spark.createDataFrame([(t,) for t in labels], "t string").select(
        "t", installment_part(F.col("t"), 1).alias("k"), installment_part(F.col("t"), 2).alias("n"),
        is_bad_installment(F.col("t")).alias("bad"),
    )
    for row in rows.collect():
        expected = python_installment(row.t)
        got = None if row.k is None or row.n is None else (row.k, row.n)
        assert got == expected, row.t
        assert row.bad == (row.t != "N/A" and expected is None), row.t


def test_brazilian_money_and_percent(spark):
    from ledgerspark.operators.formatting import money_text, percent_text

    amounts = [("0.00", "0,00"), ("0.05", "0,05"), ("-7.50", "-7,50"), ("999.99", "999,99"), ("1234.50", "1.234,50"), ("-1234567.89", "-1.234.567,89")]
    rows = spark.createDataFrame([a for a in amounts], "a string, expected string").withColumn("a", F.col("a").cast("decimal(18,2)"))
    assert all(r.t == r.expected for r in rows.select("expected", money_text(F.col("a")).alias("t")).collect())
    assert rows.where("a = 1234.50").select(money_text(F.col("a"), True)).first()[0] == "R$ 1.234,50"
    assert spark.range(1).select(percent_text(F.lit(12.34))).first()[0] == "12.3%"


@settings(max_examples=3, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.decimals(min_value=-10**12, max_value=10**12, places=2, allow_nan=False), min_size=200, max_size=200))
def test_money_text_reads_back_as_its_amount(spark, amounts):
    from ledgerspark.operators.formatting import money_text

    for row in spark.createDataFrame([(a,) for a in amounts], "a decimal(18,2)").select("a", money_text(F.col("a")).alias("t")).collect():
        whole, cents = row.t.split(",")
        assert decimal.Decimal(f"{re.sub('[.]', '', whole)}.{cents}") == row.a
        assert all(len(group) == 3 for group in whole.split(".")[1:])
