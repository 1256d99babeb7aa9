"""JSON texts that lenient parsers accept, and numbers in a collector's form."""

import datetime

import pytest
from pyspark.sql import functions as F

from carteira.functions.json import is_json_object, number_text
from carteira.functions.paths import percent_decode
from carteira.operators.pages import flatten_pages
from carteira.schemas import PORTFOLIO_PAGES


@pytest.mark.parametrize("text,good", [
    ('{"results": []}', True), (' {"a": 1}\n', True), ('{"a": 1} tail', False), ("{'a': 1}", False),
    ('{"a": "x\ty"}', False), ('{"a": 1}, {"b": 2}', False), ('{"a": 1}, null', False), ("[1]", False),
    ('{"a": 1}]', False),
    ('{"a": 1, "a": 2}', True), ('{"a": ', False), ("", False), (None, False)])
def test_only_one_whole_object_counts(spark, text, good):
    df = spark.createDataFrame([(text,)], "body string")
    assert df.select(is_json_object("body")).first()[0] is good


def test_numbers_take_the_collectors_form(spark):
    cases = {"12": "12", "12.0": "12.0", "12.50": "12.5", "1e2": "100.0", "0.0": "0.0", "-1.5e-5": "-1.5e-05",
             "1e16": "1e+16", "123456789.25": "123456789.25", "0.0001": "0.0001", "1e400": "inf", "-1e400": "-inf", "9007199254740993": "9007199254740993"}
    df = spark.createDataFrame([(k,) for k in cases], "n string")
    assert {r.n: r.t for r in df.select("n", number_text(F.col("n")).alias("t")).collect()} == cases


def _fields(spark, body):
    day = datetime.date(2024, 12, 1)
    pages = spark.createDataFrame([("r", "I", day, 1, 200, None, body)], PORTFOLIO_PAGES)
    return [tuple(r)[5:] for r in flatten_pages(pages).orderBy("position").collect()]


def test_page_fields_keep_text_and_render_numbers(spark):
    body = '{"results": [{"cod": "AB", "part": 1e2, "theoricalQty": "1e2", "type": null}, null]}'
    assert _fields(spark, body) == [("AB", None, None, "1e2", "100.0"), (None,) * 5]


def test_repeated_keys_nested_values_and_bare_elements(spark):
    """The last value of a repeated key counts; a nested value keeps its own
    numbers; an element that is no object has no fields but stays a row."""
    body = '{"results": [1, {"cod": "A", "cod": "B", "asset": {"part": 5.50}, "type": [1,2], "part": 1e400}], "x": 1, "x": 2}'
    assert _fields(spark, body) == [(None,) * 5, ("B", '{"part":5.50}', "[1,2]", None, "inf")]


def test_only_whole_escapes_are_decoded(spark):
    cases = {"a%zz%3D1": "a%zz=1", "a+b%2Bc": "a+b+c", "%": "%", "x%FFy": "x�y", "%C3%A9": "é", "%2": "%2"}
    df = spark.createDataFrame([(k,) for k in cases], "k string")
    assert {r.k: r.t for r in df.select("k", percent_decode("k").alias("t")).collect()} == cases
