"""Text expressions on cases that are easy to get wrong."""

from __future__ import annotations

from pyspark.sql import functions as F

from tremorlens.functions.text import is_json


def test_is_json_takes_exactly_one_value(spark):
    cases = {
        '{"items": []}': True,
        '{"a": 1, "a": 2}': True,
        '{"items": []} trailing': False,
        '{"items": [': False,
        '{"items": []}]': False,
        '{"items": []}] cut': False,
        '{"items": []}} cut': False,
        '{"items": []}, 1': False,
        '1, "w": 2': False,
        '1}': False,
        "{'items': []}": False,
        "[NaN]": False,
        "[1, 2]": True,
        ' "text" ': True,
        "null": True,
        "   ": False,
        "<html>busy</html>": False,
        "": False,
        None: False,
    }
    df = spark.createDataFrame([(k,) for k in cases], "body string")
    assert {r[0]: r[1] for r in df.select("body", is_json(F.col("body"))).collect()} == cases


def test_is_json_takes_large_documents(spark):
    large = F.concat(F.lit('{"items": ["'), F.repeat(F.lit("x"), 40_000_000), F.lit('"]}'))
    assert spark.range(1).select(is_json(large)).first()[0]
