"""Payload rules against a plain-Python statement of the same rules."""

import json
import math
import re

from roomsense.functions.json_values import is_single_json_value, member_value, numeric_value

DECIMAL = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")

# Payloads as devices send them, including malformed ones (made up for the test).
PAYLOADS = ["3", " 422.0 ", "0", "-0", "1e2", "1e400", "true", "false", "null", '"n/a"', '"12"',
            '" 7 "', '"٤١"', "[1]", "412 x", "NaN", "Infinity", "-Infinity", "", "  ",
            "{bad", "1, 2", "01", '{"value": 3}', '{"value": "3"}', '{"value": true}',
            '{"value": null}', '{"count": 3}', '{"value": "vier"}', '{"value": 5, "note": "ä€"}',
            "412]", "412] junk", "1],[2", "'abc'", "{'value': 3}", '"5"] x', '{"value": 3}] x', None]


def _scalar(v):
    if isinstance(v, bool):
        return 1.0 if v else 0.0
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, str) and DECIMAL.fullmatch(v.strip()):
        return float(v.strip())
    return None


def _loads(text):
    try:
        return True, json.loads(text)
    except (TypeError, ValueError):
        return False, None


def expected(text, member):
    ok, v = _loads(text) if text is not None else (False, None)
    if not ok or (text.strip(" \t\n\r") in ("NaN", "Infinity", "-Infinity")):
        return None
    x = _scalar(v)
    if x is None and member and isinstance(v, dict) and "value" in v:
        x = _scalar(v["value"])
    return x if x is not None and math.isfinite(x) else None


def test_numeric_value_matches_plain_rules(spark):
    df = spark.createDataFrame([(p,) for p in PAYLOADS], "t string")
    rows = df.select("t", numeric_value("t").alias("a"), numeric_value("t", member=True).alias("b"),
                     member_value("t").alias("c")).collect()
    for r in rows:
        assert r.a == expected(r.t, False), r
        assert r.b == expected(r.t, True), r
        ok, v = _loads(r.t) if r.t is not None else (False, None)
        want_c = None
        if ok and isinstance(v, dict) and "value" in v:
            x = _scalar(v["value"])
            want_c = x if x is not None and math.isfinite(x) else None
        assert r.c == want_c, r


def test_payloads_are_parsed_once(spark):
    # Each repeated parser makes the generated method longer, until the JVM no longer compiles it.
    df = spark.createDataFrame([("3",)], "t string").select(numeric_value("t", member=True).alias("v"))
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    assert df.first().v == 3 and plan.count("parse_json") <= 4


def test_single_json_value(spark):
    df = spark.createDataFrame([(p,) for p in PAYLOADS], "t string")
    for r in df.select("t", is_single_json_value("t").alias("ok")).collect():
        want = r.t is not None and _loads(r.t)[0]
        assert r.ok == want, r


def test_numbers_followed_by_line_separators_are_not_numbers(spark):
    df = spark.createDataFrame([('"412\u2028"',), ('"412\u0085"',), ("412\u2028",)], "t string")
    assert [r.a for r in df.select(numeric_value("t").alias("a")).collect()] == [None] * 3
