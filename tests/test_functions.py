"""Column functions on small, odd inputs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tillroll.functions import  parse_posting_time


def _one_column(spark, values, type_name="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {type_name}")


def test_posting_times(spark):
    cases = {
        "2024-01-01T09:00:00": dt.datetime(2024, 1, 1, 9),
        "2024-01-01 09:00:00": dt.datetime(2024, 1, 1, 9),
        "2024-01-01T09:00:00.5": dt.datetime(2024, 1, 1, 9, 0, 0, 500000),
        "2024-01-01T09:00:00.123456": dt.datetime(2024, 1, 1, 9, 0, 0, 123456),
        "2024-01-01T09:00:00Z": dt.datetime(2024, 1, 1, 9),
        "2024-01-01T09:00:00+01:00": dt.datetime(2024, 1, 1, 8),
        "2024-01-01T23:30:00-05:30": dt.datetime(2024, 1, 2, 5),
        "2024-02-30T09:00:00": None,
        "2024-01-01T24:00:00": None,
        "2024-01-01T09:00:00.1234567": None,
        "2024-01-01T09:00": None,
        "2024-01-01TT09:00:00": None,
        " 2024-01-01T09:00:00": None,
        "2024-01-01T09:00:00 UTC": None,
        "31/12/2024 10:00": None,
        "N/A": None,
        "": None,
        None: None,
    }
    rows = _one_column(spark, list(cases)).select("v", parse_posting_time("v").alias("t")).collect()
    assert {r.v: r.t for r in rows} == cases


def test_stamps_do_not_move_with_the_session_time_zone(spark):
    from tillroll.operators.aggregates import stamp

    at = dt.datetime(2025, 3, 30, 1, 30, 0, 123456)
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        got = stamp(spark.range(1), at).collect()[0].last_updated
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == at


def test_only_the_date_time_separator_is_replaced(spark):
    from tillroll.functions import replace_date_time_separator

    rows = _one_column(spark, ["2024-01-01T09:00:00", "2024-01-01T09:00:00 UTC", "Tuesday T"]).select(
        replace_date_time_separator(F.col("v")).alias("r")
    ).collect()
    assert [r.r for r in rows] == ["2024-01-01 09:00:00", "2024-01-01 09:00:00 UTC", "Tuesday T"]


def test_posting_times_with_a_newline_or_an_impossible_offset_are_rejected(spark):
    texts = ["2024-01-01T09:00:00", "2024-01-01T09:00:00\n", "2024-01-01T09:00:00+99:99"]
    rows = spark.createDataFrame([(t,) for t in texts], "dt string").select(parse_posting_time("dt").isNotNull().alias("ok")).collect()
    assert [r.ok for r in rows] == [True, False, False]
