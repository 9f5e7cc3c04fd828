"""Scalar parsers against plain-Python definitions on many generated texts (one Spark pass each)."""

from __future__ import annotations

import datetime as dt
import re
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from courierlake.functions import expressions as X

ALPHABET = st.sampled_from(list("0123456789:.,- TabcN") + ["\t", "\n", "\r"])
TEXTS = st.lists(st.one_of(st.none(), st.text(ALPHABET, max_size=7)), min_size=50, max_size=200)
SETTINGS = settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def shipping_time_py(v, default):
    if v is None or v == "":
        return f"{default:02d}:00"
    m = re.fullmatch(r"([0-9]{1,2})(?::([0-9]{2}))?", v)
    if not m:
        return None
    h, mi = int(m.group(1)), int(m.group(2) or 0)
    return f"{h:02d}:{mi:02d}" if h <= 23 and mi <= 59 else None


def order_number_py(v):
    if v is None:
        return None
    s = v.strip(" \t\n\r\x0b\x0c")
    return int(s) if re.fullmatch(r"-?[0-9]+", s) else None


def amount_py(v):
    if v is None:
        return None
    s = v.strip(" \t\n\r\x0b\x0c")
    if not re.fullmatch(r"[0-9]+([.,][0-9]{1,2})?", s):
        return None
    return Decimal(s.replace(",", ".")).quantize(Decimal("0.01"))


def _run(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("v"))).collect()]


@SETTINGS
@given(values=TEXTS)
def test_shipping_time(spark, values):
    assert _run(spark, values, lambda c: X.shipping_time(c, 10)) == [shipping_time_py(v, 10) for v in values]


@SETTINGS
@given(values=TEXTS)
def test_order_number(spark, values):
    got = _run(spark, values, X.parse_order_number)
    want = [order_number_py(v) for v in values]
    # Numbers beyond 64 bits do not resolve.
    want = [w if w is None or -(2**63) <= w < 2**63 else None for w in want]
    assert got == want


@SETTINGS
@given(values=TEXTS)
def test_amount(spark, values):
    got = _run(spark, values, X.parse_amount)
    want = [amount_py(v) for v in values]
    want = [w if w is None or w < Decimal(10) ** 16 else None for w in want]
    assert got == want


@SETTINGS
@given(
    stamps=st.lists(
        st.tuples(
            st.datetimes(min_value=dt.datetime(2000, 1, 1), max_value=dt.datetime(2030, 12, 31)).map(
                lambda d: d.replace(microsecond=0)
            ),
            st.sampled_from(["dots", "iso", "padded", "junk"]),
        ),
        min_size=20,
        max_size=100,
    )
)
def test_status_time(spark, stamps):
    texts, want = [], []
    for d, form in stamps:
        if form == "dots":
            texts.append(d.strftime("%d.%m.%Y %H:%M:%S"))
            want.append(d)
        elif form == "iso":
            texts.append(d.strftime("%Y-%m-%dT%H:%M:%S"))
            want.append(d)
        elif form == "padded":
            texts.append(" \t" + d.strftime("%d.%m.%Y %H:%M:%S") + "\n")
            want.append(d)
        else:
            texts.append(d.strftime("%Y/%m/%d %H:%M"))
            want.append(None)
    assert _run(spark, texts, X.parse_status_time) == want
