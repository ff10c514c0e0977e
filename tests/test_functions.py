"""Tests for column expressions and calendar helpers."""

from datetime import date, datetime

import pytest
from pyspark.sql.functions import col

from tallyhouse.functions.codes import decode, parse_integer
from tallyhouse.functions.measures import safe_divide
from tallyhouse.functions.periods import (
    truncate_to_hour,
    iso_week_label,
    month_label,
    to_month_number,
    month_start,
)
from tallyhouse.operators.series import build_date_spine
from tallyhouse.reports.scorecard.quarterly import Quarter
from tests.support import assert_rows


def test_parse_integer_accepts_only_valid_integer_strings(spark):
    valid = {
        "0004": 4,
        " +4 ": 4,
        "-4": -4,
        str(2**63 - 1): 2**63 - 1,
        "0" * 30 + "7": 7,
    }
    invalid = [None, "", " ", "+", "4.0", "4,13", "1e2", "4\n", "\t4", "４", str(2**63)]
    expected = valid | dict.fromkeys(invalid)
    df = spark.createDataFrame([(text,) for text in expected], "text string")
    assert_rows(df.select("text", parse_integer(col("text"))), expected.items())


def test_decode_returns_default_for_unmapped_and_null_codes(spark):
    codes = spark.createDataFrame([(1,), (2,), (None,)], "code int")
    labels = codes.select(decode(col("code"), {1: "one"}, "other"))
    assert_rows(labels, [("one",), ("other",), ("other",)])


def test_safe_divide_returns_null_for_zero_or_null_divisor(spark):
    df = spark.createDataFrame([(1, 4), (1, 0), (1, None)], "part int, whole int")
    assert_rows(df.select(safe_divide("part", "whole")), [(0.25,), (None,), (None,)])


def test_week_and_month_labels_match_strftime(spark):
    days = build_date_spine(spark, "day", date(2015, 12, 20), date(2027, 1, 10))
    labels = days.select(
        "day", iso_week_label(col("day")), month_label(to_month_number("day"))
    )
    for day, week, month in labels.collect():
        assert (week, month) == (f"{day:%G-W%V}", f"{day:%Y-%m}")


def test_truncate_to_hour_ignores_session_timezone_dst_gap(spark):
    df = spark.createDataFrame([(datetime(2020, 10, 4, 2, 30),)], "time timestamp_ntz")
    assert df.select(truncate_to_hour("time")).first()[0] == datetime(2020, 10, 4, 2)


def test_month_start_handles_month_ends_and_year_boundaries():
    assert month_start(date(2020, 1, 31), 1) == date(2020, 2, 1)
    assert month_start(date(2020, 1, 31), -1) == date(2019, 12, 1)


@pytest.mark.parametrize(
    ("day", "first", "last"),
    [
        (date(2021, 4, 1), date(2021, 1, 1), date(2021, 3, 31)),
        (date(2021, 3, 31), date(2020, 10, 1), date(2020, 12, 31)),
    ],
)
def test_quarter_before_returns_last_completed_quarter(day, first, last):
    quarter = Quarter.before(day)
    assert (quarter.first_day, quarter.last_day) == (first, last)
