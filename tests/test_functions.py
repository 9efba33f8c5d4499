"""Column expressions on hand-made values."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from obitus.functions import (
    age_fractional, age_nearest_year, coerce_count, date_kind, department_of, parse_age_band, register_date,
)

D = dt.date


@pytest.mark.parametrize("text,expected", [
    ("19500615", D(1950, 6, 15)),
    ("20000615", D(2000, 6, 15)),
    ("20000105", D(2000, 1, 5)),
    ("20001015", D(2000, 10, 15)),
    ("00000000", None), ("00000615", None), ("19500000", None),
    ("19500600", None), ("19500231", None), ("19501301", None), ("", None),
    ("1950061", None), ("1950 615", None), ("195006150", None),
])
def test_register_date(spark, text, expected):
    row = spark.createDataFrame([(text,)], "t string").select(register_date("t").alias("d")).first()
    assert row.d == expected


def test_unknown_prefix_is_a_parameter(spark):
    df = spark.createDataFrame([("20000615",)], "t string")
    assert df.select(register_date("t", "0000").alias("d")).first().d == D(2000, 6, 15)
    assert df.select(register_date("t", "2000").alias("d")).first().d is None


@pytest.mark.parametrize("text,kind", [
    ("", "blank"), ("00000000", "unknown"), ("0000", "unknown"), ("1950061", "other"), ("19A00615", "other"),
    ("19500000", "partial"), ("19500600", "partial"), ("19500231", "impossible"), ("19501301", "impossible"),
    ("20000105", "valid"),
])
def test_date_kind(spark, text, kind):
    assert spark.createDataFrame([(text,)], "t string").select(date_kind("t").alias("k")).first().k == kind


@pytest.mark.parametrize("birth,death,nearest,fractional", [
    (D(1950, 1, 1), D(2020, 1, 1), 70, 70.046575),
    (D(1950, 1, 1), D(2020, 6, 30), 70, 70.542466),
    (D(1950, 1, 1), D(2020, 7, 1), 71, 70.545205),
    (D(1950, 8, 31), D(2020, 2, 29), 70, 69.545205),
    (D(2019, 12, 31), D(2020, 1, 10), 0, 0.027397),
    (D(2020, 7, 1), D(2019, 12, 31), -1, -0.5013699),
    (None, D(2020, 1, 1), None, None),
])
def test_ages(spark, birth, death, nearest, fractional):
    row = spark.createDataFrame([(birth, death)], "b date, d date").select(
        age_nearest_year("b", "d").alias("n"), age_fractional("b", "d").alias("f")
    ).first()
    assert row.n == nearest
    assert (row.f is None) if fractional is None else row.f == pytest.approx(fractional, abs=1e-6)


def test_age_nearest_equals_months_between_rounding(spark):
    # Deaths on every day of about three years against births spread over
    # every day of the month and both month-end cases, in both orders.
    ids = spark.range(0, 1200 * 97)
    pairs = ids.select(
        F.date_add(F.lit("2019-01-01").cast("date"), (F.col("id") % 1200).cast("int")).alias("d"),
        F.date_add(F.lit("1949-11-15").cast("date"), (F.col("id") / 1200).cast("int") * 7).alias("b"),
    )
    expected = F.round(F.months_between("d", "b") / 12).cast("int")
    flipped = F.round(F.months_between("b", "d") / 12).cast("int")
    bad = pairs.filter(~age_nearest_year("b", "d").eqNullSafe(expected) | ~age_nearest_year("d", "b").eqNullSafe(flipped))
    assert bad.count() == 0


@pytest.mark.parametrize("header,is_band,lo,hi", [
    ("0 à 4 ans", True, 0, 4), (" 95 ans et plus ", True, 95, None), ("Total", False, None, None),
    ("95 ans ou plus", False, None, None), ("Moins de 0 à 4 ans inclus", True, 0, 4),
    ("0 à 4 ans, 5 à 9 ans", False, None, None), ("0 a 4 ans", False, None, None), (None, False, None, None),
    ("20 à 39 ans et 40 ans et plus", True, 20, 39),
])
def test_parse_age_band(spark, header, is_band, lo, hi):
    row = spark.createDataFrame([(header,)], "h string").select(parse_age_band("h").alias("b")).first().b
    assert (row.is_band, row.age_from, row.age_to) == (is_band, lo, hi)


@pytest.mark.parametrize("cell,value", [
    ("1234", 1234), ("1234.0", 1234), ("500.7", 500), (" 12 ", 12), ("n/a", 0), ("nd", 0), ("-", 0), ("", 0),
    (None, 0), ("1e5", 0), ("12,5", 0),
])
def test_coerce_count(spark, cell, value):
    assert spark.createDataFrame([(cell,)], "c string").select(coerce_count("c").alias("v")).first().v == value


def test_department_of(spark):
    rows = spark.createDataFrame([("01004",), ("2A004",), ("97411",), ("",)], "c string").select(
        department_of("c").alias("d")
    ).collect()
    assert [r.d for r in rows] == ["01", "2A", "97", ""]
