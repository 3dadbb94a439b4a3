"""Date parsing and number rendering against Python references."""

import datetime as dt
import re

from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from shelfline.functions.dates import parse_record_date
from shelfline.functions.text import double_text, number_label, round_half_even


def python_parse(text):
    """Straightforward reading of the mixed date rule, for comparison."""
    if text is None:
        return None
    t = text.strip(" ")
    m = re.fullmatch(r"([0-9]{4})-([0-9]{2})-([0-9]{2})( 00:00:00)?", t)
    if m:
        try:
            return dt.date(int(m[1]), int(m[2]), int(m[3]))
        except ValueError:
            return None
    m = re.fullmatch(r"([0-9]{1,2})[-/.]([0-9]{1,2})[-/.]([0-9]{4})", t)
    if m:
        for d, mo in ((m[1], m[2]), (m[2], m[1])):
            try:
                return dt.date(int(m[3]), int(mo), int(d))
            except ValueError:
                pass
    return None


SAMPLES = ["2023-05-04", " 2023-05-04 ", "2023-05-04 00:00:00", "05-04-2023", "05/04/2023",
           "05.04.2023", "12/31/2023", "31/12/2023", "2023-02-30", "N/A", "", "2023-5-4",
           "29-02-2024", "29-02-2023", "13/13/2023", "1/2/2023", "2023-05-04 10:00:00"]


def test_date_forms(spark):
    df = spark.createDataFrame([(s,) for s in SAMPLES] + [(None,)], "t string")
    got = {r.t: r.d for r in df.select("t", parse_record_date("t").alias("d")).collect()}
    for s in SAMPLES:
        assert got[s] == python_parse(s), s


@settings(max_examples=40, deadline=None)
@given(st.integers(1, 31), st.integers(1, 12), st.integers(1990, 2030), st.sampled_from("-/."))
def test_day_first_property(spark, day, month, year, sep):
    text = f"{day:02d}{sep}{month:02d}{sep}{year}"
    got = spark.createDataFrame([(text,)], "t string").select(parse_record_date("t")).first()[0]
    assert got == python_parse(text)


def test_shortest_double_text(spark):
    values = [225.0, 12.35, 0.1 + 0.2, 1e7, 123456789.125, 4.99, -0.5, 1e-5]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(double_text("x")).collect()]
    expected = [repr(v) if "e" not in repr(v) else None for v in values]
    assert got[:6] == expected[:6]
    assert got[3] == "10000000.0" and got[4] == "123456789.125"
    assert got[7] == "0.00001"


def test_half_even_on_binary_value(spark):
    values = [2.675, 0.125, 0.375, 1.005, 225.0]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(round_half_even("x", 2)).collect()]
    assert got == [round(v, 2) for v in values]


def test_number_labels(spark):
    df = spark.createDataFrame([(2_345_678.0,), (1_250.0,), (999.5,), (-5000.0,), (None,)], "x double")
    got = [r[0] for r in df.select(number_label(F.col("x"), money=True)).collect()]
    assert got == ["$2.35M", "$1.2K", "$1000", "$-5000", None]
