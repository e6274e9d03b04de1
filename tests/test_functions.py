"""Column functions against Python's string rules and hand-worked cases."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from depotflow.functions import (
    car_key,
    digits_only_number,
    drop_initials,
    first_digit_run_number,
    format_amount,
    parse_hours,
    parse_work_date,
    slice_chars,
    strip_ws,
    zero_pad,
)


def one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("r")).first()["r"]


def many(spark, expr, values, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r["r"] for r in df.select("i", expr(F.col("v")).alias("r")).orderBy("i").collect()]


def test_strip_removes_tabs_and_no_break_spaces(spark):
    assert many(spark, strip_ws, ["\t a b \xa0", "\n x\r\n", "", None, "  "]) == ["a b", "x", "", None, ""]


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(alphabet=" \t\n\r\xa0 ab.Ж", max_size=12), min_size=1, max_size=20))
def test_strip_and_initials_follow_python(spark, values):
    got_strip = many(spark, strip_ws, values)
    got_words = many(spark, drop_initials, values)
    assert got_strip == [v.strip() for v in values]
    assert got_words == [" ".join(w for w in v.split() if "." not in w) for v in values]


def test_drop_initials_cases(spark):
    assert many(spark, drop_initials, ["Лапин А.Б.", " Зуев ", "И.И.", None, "Б.П. Смолук"]) == [
        "Лапин", "Зуев", "", None, "Смолук"]


def test_two_price_rules_disagree(spark):
    texts = ["1 500 р.", "99,90", "-500", "нет", "", None, "123456789012345678901", "≈1200"]
    assert many(spark, first_digit_run_number, texts) == [1, 99, 500, None, None, None, None, 1200]
    assert many(spark, digits_only_number, texts) == [1500, 9990, 500, None, None, None, None, 1200]


def test_zero_pad_never_truncates(spark):
    assert many(spark, zero_pad, [1, 17, -5, 1234, None, 0, -123], "bigint") == [
        "001", "017", "-05", "1234", None, "000", "-123"]


def test_format_amount_matches_python(spark):
    values = [0.125, 0.375, 2.675, 1.005, -0.001, 1200.5, -3.0, 1234567.891, None]
    got = many(spark, lambda c: format_amount(c, "₽"), values, "double")
    assert got == [None if v is None else f"{v:,.2f} ₽" for v in values]


def test_slice_past_the_end_is_empty(spark):
    assert many(spark, lambda c: slice_chars(c, 34, 44), ["short", "x" * 40, ""]) == ["", "x" * 6, ""]


def test_work_dates(spark):
    texts = ["08.02.2024", " 2024-02-21 ", "2.8.23", "31.02.2024", "Лист1", None, "1.12.2024", "29.02.2023"]
    assert many(spark, parse_work_date, texts) == [
        dt.date(2024, 2, 8), dt.date(2024, 2, 21), dt.date(2023, 8, 2), None, None, None, None, None]


def test_hours(spark):
    assert many(spark, parse_hours, ["1,5", " 1 ", "два", "2.5", "", None, "1e3"]) == [1.5, 1.0, None, 2.5, None,
                                                                                    None, None]


def test_car_key(spark):
    assert many(spark, car_key, [" abc ", "ABC", "  ", None]) == ["ABC", "ABC", None, None]
