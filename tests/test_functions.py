"""Column expressions on hand-picked edge cases; the keys and texts are made up for the test."""

import datetime as dt

from pyspark.sql import functions as F

from rxlake.functions.columns import (
    full_address,
    lenient_date,
    normalised_key,
    parse_records,
    physician_key,
    presence_count,
    strict_date,
    weight_class,
)


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_lenient_date_follows_sql_cast_rules(spark):
    values = ["2023-01-05", "2023-01-05 10:00:00", "2023-01-05T00:00:00Z", "2023-01-05x", "",
              "unknown", "31/12/2022", "2023-02-30", "0000-00-00", None, "2023", "2023-7", "2023-1-5"]
    got = one_col(spark, values, lenient_date)
    d = dt.date
    assert got == [d(2023, 1, 5), d(2023, 1, 5), d(2023, 1, 5), None, None, None, None, None, None,
                   None, d(2023, 1, 1), d(2023, 7, 1), d(2023, 1, 5)]


def test_strict_date_rejects_time_parts(spark):
    got = one_col(spark, ["2023-08-24", "2023-08-24 10:00:00", "00/00/0000", None, "2023-02-30"],
                  strict_date)
    assert got == [dt.date(2023, 8, 24), None, None, None, None]


def test_physician_key_is_null_when_a_part_is_null(spark):
    df = spark.createDataFrame([("123", "SP"), ("123", ""), (None, "SP"), ("123", None)],
                               "reg_no string, reg_state string")
    assert [r[0] for r in df.select(physician_key()).collect()] == ["123SP", "123", None, None]


def test_address_pads_a_missing_street_type(spark):
    df = spark.createDataFrame([("RUA", "A"), (None, "A"), ("AV", None)],
                               "street_type string, street string")
    assert [r[0] for r in df.select(full_address()).collect()] == ["RUA A", "  A", None]
    assert [r[0] for r in df.select(full_address(trim=True)).collect()] == ["RUA A", "A", None]


def test_parse_records_edge_cases(spark):
    values = ['[{"name":"a","url":"u"},{"name":"b"}]', '{"name":"x","url":"y"}', "[]", "oops", "",
              None, '[{"name":12,"url":true,"extra":1}]', "[null]", '[{"name":"a"}] x',
              '{"name":"a"},{"name":"b"}']
    got = one_col(spark, values, parse_records)
    as_py = [None if v is None else [None if e is None else (e["name"], e["url"]) for e in v] for v in got]
    assert as_py == [[("a", "u"), ("b", None)], [("x", "y")], [], None, None, None,
                     [("12", "true")], [None], None, None]


def test_presence_count_counts_empty_text_as_present(spark):
    df = spark.createDataFrame([("", None, "x")], "a string, b string, c string")
    assert df.select(presence_count("a", "b", "c")).first()[0] == 2


def test_normalised_key(spark):
    got = one_col(spark, ["0012580SP", " 12 580sp", "0000001SP", None, "12580SP"], normalised_key)
    assert got == ["12580SP", "12580SP", "1SP", None, "12580SP"]


def test_weight_class_boundaries(spark):
    assert one_col(spark, [999, 1000, None], weight_class, "int") == ["leve", "pesado", "pesado"]


def test_year_text_filter_keeps_every_text_of_those_years(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    from rxlake.functions.columns import year_text_filter

    pieces = st.sampled_from(["2021", "2022", "2023", "2024", "02022", "+2023", " ", "\t", "\u2003",
                              "\x7f", "-", "-1", "-01", "-12", "-31", "T", " 10:00", "x", "/", "1999"])
    texts = st.lists(pieces, min_size=1, max_size=5).map("".join)

    @settings(max_examples=1, deadline=None)
    @given(st.lists(texts, min_size=50, max_size=200))
    def check(values):
        df = spark.createDataFrame([(v,) for v in values], "t string")
        whole = lenient_date("t")
        head = lenient_date(F.substring("t", 1, 10))
        wanted = (F.year(whole).between(2022, 2023) | F.year(head).between(2022, 2023))
        missed = df.where(wanted & ~year_text_filter("t", 2022, 2023)).collect()
        assert missed == []

    check()
    df = spark.createDataFrame([("1999-01-01",), ("2022-05-01",), ("x",), ("2024-01-01",)], "t string")
    assert [r[0] for r in df.where(year_text_filter("t", 2022, 2023)).collect()] == ["2022-05-01"]
