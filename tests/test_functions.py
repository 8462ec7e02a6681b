"""Column builders and small operators on hand-built rows, odd ones included."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from sitelens.functions import geo, literals, numeric, text


def one(spark, expr, schema="x string", value=None):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


def test_haversine_known_distances(spark):
    df = spark.createDataFrame([(0.0, 0.0, 0.0, 1.0), (0.0, 0.0, 0.0, 0.0), (0.0, 0.0, 0.0, 180.0)],
                               "a double, b double, c double, d double")
    got = [r[0] for r in df.select(geo.rounded_km(geo.haversine_km("a", "b", "c", "d"))).collect()]
    assert got == [111.19, 0.0, 20015.09]


@pytest.mark.parametrize("raw, expected", [
    ("5", 5.0), (" 10 ", 10.0), ("12.5", 12.5), ("1e9", 1e9), ("-3", -3.0), ("0", 0.0),
    ("five", None), ("10km", None), ("NaN", None), ("10d", None), ("Infinity", None), ("", None)])
def test_parse_decimal(spark, raw, expected):
    assert one(spark, numeric.parse_decimal(F.trim(F.col("x"))), value=raw) == expected


@pytest.mark.parametrize("value, expected", [(0.45, 0.4), (0.4501, 0.5), (0.85, 0.8), (-0.35, -0.4),
                                             (-0.65, -0.6)])
def test_round_half_even(spark, value, expected):
    assert one(spark, numeric.round_half_even(F.col("x"), 1), "x double", value) == expected


def test_clean_sentence(spark):
    # Made-up sentence for the test.
    raw = "I'm sure we've seen Joe's\nplace  "
    assert one(spark, text.clean_sentence(F.col("x")), value=raw) == "I am sure we have seen Joes place"


def test_casefold_and_strip(spark):
    assert one(spark, text.casefold(text.strip_unicode(F.col("x"))), value="\t Bahnhofstraße ") == \
        "bahnhofstrasse"


def test_dict_literals_are_read_as_python_reads_them(spark):
    deep = "[" * 60 + "]" * 60
    rows = [("{'a': 'b' 'c'}", {"a": "bc"}), ("{1: 'x'}", {"1": "x"}), ("{'a': 0x10}", {"a": "0x10"}), ("{'a': b'x'}", {"a": "b'x'"}),
            ("{'a': 1_000}", {"a": "1_000"}), ("{'a': " + deep + "}", {"a": deep}), ("{'a': [1, 2}}", None), ("{'a': (1: 2)}", None),
            ("{'a': 007}", None), ("{'é':\n {'b':\n 'ü'}, 'c': 'd'}", {"é": "{'b':\n 'ü'}", "c": "d"}), ("{'a', 'b'}", None),
            ("['a']", None), ("{[1]: 2}", None), ("", None), (r"{'a': '\ud83d\ude00\ud800'}", {"a": "\U0001f600\ufffd"}), ("{'a': x}", None)]
    df = spark.createDataFrame([(r[0],) for r in rows], "x string").coalesce(1)
    got = df.select(literals.decode_dict_literal(F.col("x")), literals.is_dict_literal(F.col("x"))).collect()
    assert [tuple(r) for r in got] == [(r[1], r[1] is not None) for r in rows]


def test_plain_dict_literals_equal_what_python_reads(spark):
    r = random.Random(2)
    parts = ["{", "}", "'a'", '"b"', "u'c'", "R'd'", ":", ":", ",", ",", " ", "\t", "\n", "\x0b", "1", "0", "01", "-2.5", "3.", "None", "True", "'", "\r"]
    texts = {"".join(["{", *(r.choice(["'a'", "u'b'", "'a\rb'"]) + r.choice([":", ": "]) + r.choice(parts) + r.choice([", ", ",", ""])
                            for _ in range(r.randint(0, 3))), "}", r.choice(["", " ", "\n"])]) for _ in range(3000)}
    df = spark.createDataFrame([(t,) for t in sorted(texts)], "x string")
    rows = df.where(F.col("x").rlike(literals.PLAIN_DICT)).select("x", literals.decode_dict_literal(F.col("x"))).collect()
    assert len(rows) > 100 and all(m == literals.read_dict_literal(t) for t, m in rows)


def test_dict_literal_decoding(spark):
    rows = [
        ("""{'WiFi': "u'free'", 'Open': True, 'Bad': None, 'P': "{'lot': True}"}""",
         {"WiFi": "u'free'", "Open": "True", "Bad": "None", "P": "{'lot': True}"}),
        ("{}", {}),
        (None, None),
        ("{'a': 'x', 'a': 'y', 'b': u'z', 'c': 1.5, 'd': 'it\\'s'}",
         {"a": "y", "b": "z", "c": "1.5", "d": "it's"}),
        ("{'a': 'x'", None),
        ("{'a': nope}", None),
    ]
    df = spark.createDataFrame([(r[0],) for r in rows], "x string")
    got = [r[0] for r in df.select(literals.decode_dict_literal(F.col("x"))).collect()]
    assert got == [r[1] for r in rows]
    ok = [r[0] for r in df.select(literals.is_dict_literal(F.col("x"))).collect()]
    assert ok == [True, True, True, True, False, False]


def test_quote_swapped_json(spark):
    df = spark.createDataFrame([("{'WiFi': 'free', 'n': 2}",), ("{'WiFi': \"u'free'\"}",)], "x string")
    parsed, m = literals.decode_quote_swapped_json(F.col("x"))
    rows = df.select(parsed, m).collect()
    assert rows[0][0] is True and rows[0][1] == {"WiFi": "free", "n": "2"}
    assert rows[1][0] is False and rows[1][1] is None


def test_dict_literals_with_nested_values_and_escapes(spark):
    long = "x" * 100_000
    rows = [
        ("{'Parking': {'lot': True, 'n': [1, (2, 'a}')]}, 'b': [], }", {"Parking": "{'lot': True, 'n': [1, (2, 'a}')]}", "b": "[]"}),
        (r"{'a': 'caf\xe9', 'b': 'é\101\\n\n', 'c': r'\x41', 'd': '\U0001F600\q'}",
         {"a": "café", "b": "éA\\n\n", "c": r"\x41", "d": "\U0001F600\\q"}),
        ("{'a': '" + long + "'}", {"a": long}),
        ("{'a': '" + r"\'" * 50_000 + "'}", {"a": "'" * 50_000}),
        ("{'a': [1 2]}", None),
        ("{'a': 1} junk", None),
        ("{'a': 1 'b': 2}", None),
    ]
    df = spark.createDataFrame([(r[0],) for r in rows], "x string").coalesce(1)
    assert [r[0] for r in df.select(literals.decode_dict_literal(F.col("x"))).collect()] == [r[1] for r in rows]
    many = "{" + ", ".join(f"'k{i}': {i}" for i in range(20_000)) + "}"
    assert spark.createDataFrame([(many,)], "x string").where(literals.is_dict_literal(F.col("x"))).count() == 1


def test_quote_swapped_json_keeps_member_texts(spark):
    rows = [
        ("{'a': 1} junk", None),
        ("{'a': 1, 'a': 2}", {"a": "2"}),
        ("{'o': {'b': 1, 'a': 2.0}, 'n': 1e3, 't': true, 'z': null}",
         {"o": '{"b":1,"a":2.0}', "n": "1e3", "t": "true", "z": "null"}),
        (r"{'s': 'aé\/ b'}", {"s": "aé/ b"}),
        ("{'a': 1,}", None),
        ("{'a': {1: 2}}", None),
        ("[1]", None),
        ("{}", {}),
    ]
    df = spark.createDataFrame([(r[0],) for r in rows], "x string").coalesce(1)
    parsed, m = literals.decode_quote_swapped_json(F.col("x"))
    assert [tuple(r) for r in df.select(parsed, m).collect()] == [(r[1] is not None, r[1]) for r in rows]


def test_timestamps_are_utc(spark):
    assert spark.conf.get("spark.sql.session.timeZone") == "UTC"
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1, 12, 0),)], "t timestamp")
    assert df.first()[0].hour == 12
