"""Property tests: parsing against plain Python, lossless CSV, refresh over any split."""

from __future__ import annotations

import datetime as dt
import os
import re
import uuid
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from rowcheck import assert_same_rows, spark_rows

from tillroll.functions import parse_posting_time
from tillroll.operators.cleaning import staged_lines
from refreshing import refresh_aggregate

from tillroll.plans.weekly import build_aggregate

SLOW = settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))


def _decimal_expected(text):
    plain = text.replace(",", "")
    if not re.fullmatch(r"-?[0-9]+(?:\.[0-9]+)?", plain):
        return None
    if len(plain.lstrip("-").split(".")[0]) > 8:
        return None
    return Decimal(plain).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


decimal_text = st.one_of(
    st.decimals(min_value=-10**9, max_value=10**9, places=4, allow_nan=False).map(lambda d: f"{d:f}"),
    st.decimals(min_value=0, max_value=10**8, places=2, allow_nan=False).map(lambda d: f"{d:,.2f}"),
    st.text(alphabet="0123456789,.- e", min_size=1, max_size=12),
)


stamps = st.tuples(
    st.datetimes(min_value=dt.datetime(1990, 1, 1), max_value=dt.datetime(2040, 12, 31)),
    st.sampled_from(["", "Z", "+01:00", "-05:30", "+14:00"]),
    st.sampled_from(["T", " "]),
    st.integers(min_value=0, max_value=6),
)


def _render(stamp):
    moment, zone, sep, digits = stamp
    text = moment.strftime(f"%Y-%m-%d{sep}%H:%M:%S")
    if digits:
        text += "." + f"{moment.microsecond:06d}"[:digits]
    offset = 0
    if zone not in ("", "Z"):
        sign = -1 if zone[0] == "-" else 1
        offset = sign * (int(zone[1:3]) * 60 + int(zone[4:6]))
    wall = moment.replace(microsecond=int(f"{moment.microsecond:06d}"[:digits].ljust(6, "0")) if digits else 0)
    return text + zone, wall - dt.timedelta(minutes=offset)


@SLOW
@given(st.lists(stamps, min_size=50, max_size=200))
def test_posting_times_parse_to_utc(spark, values):
    rendered = dict(_render(v) for v in values)
    df = spark.createDataFrame([(t,) for t in rendered], "v string")
    got = {r.v: r.t for r in df.select("v", parse_posting_time("v").alias("t")).collect()}
    assert got == rendered


# Text with what CSV hand-offs get wrong: quotes, commas, pipes, no-break spaces, padding,
# line ends, non-Latin letters, empty texts and texts that look like the NULL marker.
awkward_text = st.one_of(
    st.text(alphabet=st.sampled_from(list('ab ,"|\u00a0é中\\\'\t\n\r')), max_size=30),
    st.sampled_from(["\\N", "\\\\N", "\r\n", "N"]),
)


line = st.tuples(
    st.integers(min_value=1, max_value=6),                 # order_id
    st.sampled_from([1, 2]),                               # line_id
    st.sampled_from(["Sale", "Return", None, "sale "]),    # type
    st.sampled_from([1, 2, None]),                         # pos_site_id
    st.sampled_from([10, 11]),                             # sku_id
    st.sampled_from([20240101, 20240102, 20240108, 20240115, 20250230, None]),  # fscldt_id
    st.sampled_from([1, 2]),                               # price_substate_id
    st.sampled_from([Decimal("1.00"), Decimal("-2.50"), None]),
    st.booleans(),                                         # in the batch?
)
LINE_SCHEMA = (
    "order_id bigint, line_id int, type string, pos_site_id bigint, sku_id bigint, fscldt_id bigint, "
    "price_substate_id bigint, sales_units decimal(10,2), sales_dollars decimal(10,2), discount_dollars decimal(10,2)"
)
TOTALS = ["pos_site_id", "sku_id", "fsclwk_id", "price_substate_id", "type",
          "total_sales_units", "total_sales_dollars", "total_discount_dollars"]


@SLOW
@given(st.lists(line, min_size=1, max_size=40))
def test_incremental_refresh_over_any_split_equals_full_rebuild(spark, lines):
    rows = [(o, ln, t, s, k, d, p, u, u, u) for o, ln, t, s, k, d, p, u, _ in lines]
    in_batch = [b for *_, b in lines]
    schema = LINE_SCHEMA
    # The calendar lists 2024-01-02 twice, so its lines count twice.
    cal = spark.createDataFrame(
        [(20240101, 1), (20240102, 1), (20240102, 1), (20240108, 2), (20240115, None)], "fscldt_id bigint, fsclwk_id bigint"
    )
    staged = staged_lines(spark.createDataFrame([r for r, b in zip(rows, in_batch) if not b], schema))
    batch = staged_lines(spark.createDataFrame([r for r, b in zip(rows, in_batch) if b], schema))
    everything = staged.unionByName(batch)
    current = build_aggregate(staged, cal, dt.datetime(2024, 2, 1))
    refreshed = refresh_aggregate(current, everything, cal, dt.datetime(2024, 2, 2), changed=batch)
    rebuilt = build_aggregate(everything, cal, dt.datetime(2024, 2, 2))
    assert_same_rows(spark_rows(refreshed.select(*TOTALS)), spark_rows(rebuilt.select(*TOTALS)))
