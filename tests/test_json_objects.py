"""Only text that is exactly one JSON object passes (all texts are made up for the tests, most deliberately damaged)."""

from __future__ import annotations

import json

import builders as b
import pytest

from dealerpulse.functions.exprs import json_object
from dealerpulse.operators import briefs

GOOD = ['{}', '{"a": 1}', ' {"a": [1, {"b": "]}"}], "c": null}\n', '{"text": ["x"], "end": "no"}']
AFTER = ["] x", "}] words", "] as asked", ", 1", "}", "]", ' words', "],\"x\":[{}", "],\"end\":\"end\"}", "],\"end\":[{}", "}, {\"b\": 2}", ",", "//", "\"", "],\"text\":[{}"]
BAD = ["", " ", "1", "null", "[]", "[{}]", '"{}"', "{", "{'a': 1}", '{"a": 1', "{}{}", "{},{}", "],[", None, *[good.strip() + after for good in GOOD for after in AFTER]]


def is_object(text: str | None) -> bool:
    try:
        return isinstance(json.loads(text or ""), dict)
    except ValueError:
        return False


def test_agrees_with_a_strict_parser(spark):
    texts = spark.createDataFrame([(t,) for t in GOOD + BAD], "t string")
    found = [(r["t"], r["ok"]) for r in texts.select("t", json_object(texts["t"]).isNotNull().alias("ok")).collect()]
    assert found == [(t, is_object(t)) for t in GOOD + BAD]
