"""Column rules on hand-made values, including the dirty forms the feeds deliver."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from entityforge.functions import (
    blank_to_null,
    change_time,
    decimal_number,
    normalise_name,
    semesters,
    surrogate_key,
    whole_number,
)


def _one(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(fn(F.col("x"))).collect()]


def test_change_time_accepts_exact_shapes_only(spark):
    got = _one(
        spark,
        [
            "03/04/2020 10:11:12",
            "03/04/2020 10:11:12.123",
            "03/04/2020 10:11:12.123456",
            "03/04/2020 10:11:12.12",
            "2020-03-04 10:11:12",
            "3/4/2020 10:11:12",
            "03/04/2020",
            "00/00/0000 00:00:00",
            "13/45/2020 10:00:00",
            "02/30/2020 10:00:00",
            "03/04/2020 24:00:00",
            "03/04/2020 10:11:60",
            " 03/04/2020 10:11:12",
            "",
            None,
        ],
        change_time,
    )
    utc = dt.timezone.utc
    expected_first = [
        dt.datetime(2020, 3, 4, 10, 11, 12),
        dt.datetime(2020, 3, 4, 10, 11, 12, 123000),
        dt.datetime(2020, 3, 4, 10, 11, 12, 123456),
    ]
    assert [g.replace(tzinfo=None) if g else g for g in got[:3]] == expected_first
    assert got[3:] == [None] * 12
    assert utc


def test_change_time_is_utc_whatever_the_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        df = spark.createDataFrame([("01/15/2024 12:00:00",)], "x string")
        epoch = df.select(F.unix_seconds(change_time("x"))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert epoch == int(dt.datetime(2024, 1, 15, 12, tzinfo=dt.timezone.utc).timestamp())


def test_decimal_number(spark):
    got = _one(spark, [" 36", "7.5", "-2", "+4.25", "48 meses", "1e2", "N/D", "", "7.", ".5", "1,5", None], decimal_number)
    assert got == [36.0, 7.5, -2.0, 4.25, None, None, None, None, None, None, None, None]


def test_whole_number(spark):
    got = _one(spark, ["007", " 12 ", "12.7", "abc", "EM ANALISE", "", "99999999999999999999", "-5", None], whole_number)
    assert got == [7, 12, None, None, None, None, None, -5, None]


def test_blank_to_null_keeps_other_text_unchanged(spark):
    got = _one(spark, ["", " ", "\t\n", " ", " ", " N ", "x", None], blank_to_null)
    assert got == [None, None, None, None, None, " N ", "x", None]


def test_semesters_round_up(spark):
    got = _one(spark, [48.0, 7.5, 0.0, 49.0, None, float("nan"), float("inf")], semesters, "double")
    assert got == [8.0, 2.0, 0.0, 9.0, None, None, None]


def test_surrogate_key_skips_null_parts(spark):
    df = spark.createDataFrame([("101", "U1"), ("101", None)], "c string, u string")
    got = df.select(
        surrogate_key(F.lit(2), "c").alias("course"),
        surrogate_key(F.lit(2), "u").alias("campus"),
    ).collect()
    assert got[0]["course"] == "7f1f2ddbec4b2d69d73a387071677683"
    assert got[0]["campus"] == "f3fe0f139ce4b4817fdbf2c43d5b8afd"
    assert got[1]["campus"] == "c81e728d9d4c2f636f067f89cc14862c"


def test_normalise_name(spark):
    got = _one(spark, ["  Administração   de  Empresas ", "ADMINISTRACAO DE EMPRESAS", "Ciências, Contábeis", None], normalise_name)
    assert got == ["administracao de empresas", "administracao de empresas", "ciencias, contabeis", None]


def test_change_time_with_a_line_break_is_dirty(spark):
    rows = spark.createDataFrame([("03/04/2020 10:11:12",), ("03/04/2020 10:11:12\n",)], "t string")
    assert [r.ok for r in rows.select(change_time("t").isNotNull().alias("ok")).collect()] == [True, False]
