"""Column expressions on literal inputs."""

import datetime as dt

from pyspark.sql import functions as F

from fieldmark.functions import composite_label, parse_month_day_year, recode, trim_whitespace, utc_date, whole_number


def one(spark, expr, value, schema="x string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("x")).alias("y")).first().y


def test_parse_month_day_year(spark):
    cases = {
        "7/4/23": dt.date(2023, 7, 4),
        "07/04/23": dt.date(2023, 7, 4),
        " 7/4/23\t\r\n": dt.date(2023, 7, 4),
        "7/4/2023": dt.date(2023, 7, 4),
        "12/31/69": dt.date(1969, 12, 31),
        "1/1/68": dt.date(2068, 1, 1),
        "2/29/24": dt.date(2024, 2, 29),
        "2/29/23": None,
        "13/1/23": None,
        "7/4/2023x": None,
        "7-4-23": None,
        "n/a": None,
        "": None,
        None: None,
    }
    for text, want in cases.items():
        assert one(spark, parse_month_day_year, text) == want, text


def test_text_helpers(spark):
    assert one(spark, whole_number, " 170 ") == 170
    assert one(spark, whole_number, "12-Jun") is None
    assert one(spark, whole_number, "?") is None
    assert one(spark, lambda c: recode(c, {"colony": "MAIN"}), "colony") == "MAIN"
    assert one(spark, lambda c: recode(c, {"colony": "MAIN"}), "Colony") == "Colony"
    assert one(spark, trim_whitespace, "\t E \n") == "E"
    row = spark.createDataFrame([("1", None, "MAIN")], "a string, b string, c string").select(composite_label("a", "b", "c").alias("y")).first()
    assert row.y == "1_NA_MAIN"


def test_utc_date_ignores_session_zone(spark):
    ts = dt.datetime(2023, 7, 4, 23, 30, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(ts,)], "t timestamp")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/St_Johns")
        assert df.select(utc_date("t").alias("d")).first().d == dt.date(2023, 7, 4)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
