"""Edge vectors of the cleansing expressions."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from unifeed.functions import cleanse as C


def one(spark, expr, value, typ="string"):
    df = spark.createDataFrame([(value,)], f"x {typ}")
    return df.select(expr(F.col("x")).alias("y")).first()["y"]


@pytest.mark.parametrize("raw,expected", [
    ("o'BRIEN", "O'Brien"), ("smith-JONES", "Smith-Jones"), ("j.r.", "J.R."), ("3RD", "3rd"),
    (" mcDonald ", "Mcdonald"), ("ÉMILE zoë", "Émile Zoë"), ("\tsmith", "\tSmith"), (None, None), ("", ""),
    ("van  DYKE", "Van  Dyke"), ("  ", ""),
])
def test_clean_name(spark, raw, expected):
    assert one(spark, C.clean_name, raw) == expected


@pytest.mark.parametrize("raw,expected", [(" 0520 ", "0520"), ("", None), ("  ", None), (None, None), ("\t1", "\t1")])
def test_blank_to_null(spark, raw, expected):
    assert one(spark, C.blank_to_null, raw) == expected


@pytest.mark.parametrize("raw,expected", [
    ("1985-06-15", dt.date(1985, 6, 15)), ("11/14/1996", dt.date(1996, 11, 14)), ("1/2/1990", None),
    (" 1990-01-01", None), ("1990-01-01\n", None), ("1985.06.15", None), ("19850615", None), ("N/A", None),
    ("", None), (None, None), ("1899-12-31", dt.date(1899, 12, 31)),
])
def test_legacy_dates(spark, raw, expected):
    assert one(spark, C.parse_iso_or_us_date, raw) == expected


@pytest.mark.parametrize("raw", ["2023-02-30", "13/01/1990"])
def test_legacy_impossible_date_fails(spark, raw):
    with pytest.raises(Exception):
        one(spark, C.parse_iso_or_us_date, raw)


@pytest.mark.parametrize("raw", ["", "junk", "1990/01/01"])
def test_partner_date_strict(spark, raw):
    with pytest.raises(Exception):
        one(spark, C.parse_date_strict, raw)


def test_partner_date_null_and_iso(spark):
    assert one(spark, C.parse_date_strict, None) is None
    assert one(spark, C.parse_date_strict, "1990-01-01") == dt.date(1990, 1, 1)


@pytest.mark.parametrize("raw,expected", [
    ("1102291200", dt.date(2004, 12, 6)), ("19850615", dt.date(1970, 8, 18)), ("-151977600", None),
    ("1990-01-01", dt.date(1990, 1, 1)), ("", None), (None, None), ("0", dt.date(1970, 1, 1)),
])
def test_api_dates(spark, raw, expected):
    assert one(spark, C.parse_epoch_or_iso_date, raw) == expected


def test_api_dates_independent_of_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        assert one(spark, C.parse_epoch_or_iso_date, "1102291200") == dt.date(2004, 12, 6)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


@pytest.mark.parametrize("raw,expected", [("-151977600", dt.date(1965, 3, 9)), ("-1", dt.date(1969, 12, 31)),
                                          ("5", None)])
def test_signed_epoch(spark, raw, expected):
    assert one(spark, C.parse_signed_epoch, raw) == expected


def test_zip_rules(spark):
    assert one(spark, lambda c: C.truncate_zip(c, True), None) == ""
    assert one(spark, C.truncate_zip, None) is None
    assert one(spark, C.truncate_zip, "12345-6789") == "12345"
    assert one(spark, C.pad_zip, "7686") == "07686"
    assert one(spark, C.pad_zip, "") == "00000"
    assert one(spark, C.pad_zip, "123456789") == "12345"
    assert one(spark, C.pad_zip, "2134-1234") == "2134-"
    assert one(spark, C.pad_zip, None) is None


def test_plan_recodes(spark):
    exact = lambda c: C.recode_exact(c, C.PARTNER_PLAN_CODES)
    assert one(spark, exact, "GOLD") == "PPO_GOLD"
    assert one(spark, exact, "gold") == "gold"
    assert one(spark, exact, "PLATINUM") == "PLATINUM"
    pat = lambda c: C.recode_patterns(c, C.API_PLAN_PATTERNS)
    assert one(spark, pat, "x GOLD ppo") == "PPO_GOLD"
    assert one(spark, pat, "Medicare Gold PPO") == "PPO_GOLD"
    assert one(spark, pat, "PPO Gold") == "PPO Gold"
    assert one(spark, pat, "Medicare Advantage") == "MEDICARE_A"


def test_match_key(spark):
    df = spark.createDataFrame([("Smith", dt.date(1985, 6, 15), "1234"), ("O'Brien", dt.date(1990, 1, 1), None)],
                               "l string, d date, s string")
    keys = [r[0] for r in df.select(C.match_key("l", "d", "s")).collect()]
    assert keys == ["smith|1985-06-15|1234", "o'brien|1990-01-01|unknown"]


@pytest.mark.parametrize("raw,expected", [("ßMITH", "ßmith"), ("xİZ", "Xİz"), ("strAßE-ßa", "Straße-ßa")])
def test_letters_whose_other_case_is_longer_stay(spark, raw, expected):
    assert one(spark, C.clean_name, raw) == expected
    assert one(spark, C.clean_name, expected) == expected
