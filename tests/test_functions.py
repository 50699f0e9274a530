"""Column functions: the moving predicate, time buckets and the JSON codec."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from linkflow.functions.codec import decode_messages, is_bad_message, payload_keys
from linkflow.functions.columns import is_moving, time_bucket


def _messages(spark, texts):
    rows = [(None if s is None else bytearray(s.encode("utf-8")), i) for i, s in enumerate(texts)]
    return spark.createDataFrame(rows, "value binary, offset bigint")


def test_moving_keeps_only_numbers_above_zero(spark):
    # Made-up speeds, one of each kind.
    df = spark.createDataFrame([(0.0,), (-1.0,), (None,), (float("nan"),), (0.125,)], "v double")
    assert [r.v for r in df.where(is_moving("v")).collect()] == [0.125]


def test_time_bucket_edges(spark):
    values = [0.0, 29.999, 30.0, -1.0, None, float("nan"), float("inf")]
    df = spark.createDataFrame([(v,) for v in values], "t double")
    got = [r.b for r in df.select(time_bucket("t").alias("b")).collect()]
    assert got == [0, 0, 30, -30, None, None, None]


def test_decode_follows_the_fixed_schema(spark):
    # Made-up payloads covering each kind of damage a producer can send.
    texts = [
        '{"name": "271", "dn": 4, "orig": "C2", "dest": "K9", "t": 5, "link": "C2C3",'
        ' "x": 37.5, "s": 12.25, "v": 8.5}',
        '{"name": 8, "t": 5}',
        '{"dn": 5.0, "t": 1, "v": 2}',
        '{"v": "12.5", "t": 3}',
        '{"v": NaN, "t": 4}',
        '{"T": 5, "v": 1}',
        '[1, 2, 3]',
        'null',
        'plain text',
        '{"name": "5"',
        '',
        None,
        '{}',
        '{"link": " H1H2 ", "extra": {"a": 1}}',
    ]
    rows = decode_messages(_messages(spark, texts), keep=("offset",)).orderBy("offset").collect()
    first = rows[0]
    assert (first.name, first.dn, first.t, first.link, first.v) == ("271", 4, 5.0, "C2C3", 8.5)
    assert rows[1].name == "8" and rows[1].t == 5.0
    assert rows[2].dn is None and rows[2].t == 1.0 and rows[2].v == 2.0
    assert rows[3].v is None and rows[3].t == 3.0
    assert math.isnan(rows[4].v)
    assert rows[5].t is None and rows[5].v == 1.0
    for r in rows[6:12]:
        assert all(r[f] is None for f in ("name", "dn", "orig", "dest", "t", "link", "x", "s", "v"))
    assert rows[13].link == " H1H2 "


def test_bad_message_flags(spark):
    # Made-up payloads: clean, wrongly typed, not an object, empty and null.
    texts = ['{"t": 5, "v": 1.5}', '{"dn": 5.0}', '{"v": "1"}', '[1]', 'null', 'oops', '',
             None, '{}', '{"v": NaN, "extra": 1}', '{"name": 7}']
    df = _messages(spark, texts)
    flags = [r.bad for r in df.select(is_bad_message("value").alias("bad"), "offset")
             .orderBy("offset").collect()]
    assert flags == [False, True, True, True, True, True, True, True, False, False, False]


def test_payload_keys_accept_nan_and_ignore_non_objects(spark):
    texts = ['{"v": NaN, "note": "x", "T": 1}', '[1]', 'null', None, '{"a": 1, "a": 2}']
    df = _messages(spark, texts)
    keys = [r.k for r in df.select(payload_keys("value").alias("k"), "offset")
            .orderBy("offset").collect()]
    assert sorted(keys[0]) == ["T", "note", "v"]
    assert keys[1] is None and keys[2] is None and keys[3] is None
    assert keys[4] == ["a"]


def test_encode_round_trip(spark):
    from linkflow.functions.codec import encode_positions
    from linkflow.schema import POSITION_SCHEMA

    # Made-up positions with odd strings and extreme or NaN doubles.
    rows = [("7", 5, "A1", "B2", 5.0, "A1A2", 1.0 / 3.0, -1.0, 12.345678901234567),
            ("é 8", 1, " x ", "y", 3595.0, "h1h2", 1e-9, float("nan"), 1e300)]
    df = spark.createDataFrame(rows, POSITION_SCHEMA)
    back = decode_messages(df.select(encode_positions(df).alias("value"))).collect()
    for a, b in zip(rows, back):
        for x, y in zip(a, b):
            assert (x == y) or (isinstance(x, float) and math.isnan(x) and math.isnan(y))
    text = df.select(F.decode(encode_positions(df), "UTF-8").alias("j")).first().j
    assert text.count(":") == 9


def test_published_numbers_are_bare_json_tokens(spark):
    import json

    from linkflow.functions.codec import encode_positions
    from linkflow.schema import POSITION_SCHEMA

    # Made-up rows; one name imitates an encoded field.
    rows = [('"v":"NaN"', 5, "a", "b", 5.0, "ab", float("inf"), float("nan"), float("-inf"))]
    df = spark.createDataFrame(rows, POSITION_SCHEMA)
    read = json.loads(df.select(encode_positions(df)).first()[0].decode())
    assert read["name"] == '"v":"NaN"' and math.isnan(read["s"])
    assert read["x"] == float("inf") and read["v"] == float("-inf")


def test_wrong_types_and_broken_objects(spark):
    # Made-up payloads that a lenient reader accepts in part.
    texts = ['{"t": "NaN", "name": {"a": 1}, "v": 5, "link": "L"}',
             '{"t": NaN, "name": "x", "v": 1.5}',
             '{"t": "Infinity", "name": true, "link": 7, "dn": 5}',
             '{"t": 5.5, "name": null, "x": 1e2}',
             '[1]', None, "{'t': 5}", '{"t": 5} garbage', '{"t": 5}{"t": 6}', '{"t": 5},{"t": 6}',
             '{"t": 5}]']
    df = _messages(spark, texts)
    rows = decode_messages(df, keep=("offset",)).orderBy("offset").collect()
    assert rows[0].t is None and rows[0].name is None
    assert rows[0].v == 5.0 and rows[0].link == "L"
    assert math.isnan(rows[1].t) and rows[1].name == "x"
    assert rows[2].t is None and rows[2].name is None and rows[2].link == "7" and rows[2].dn == 5
    assert rows[3].t == 5.5 and rows[3].x == 100.0
    assert all(row[f] is None for row in rows[4:]
               for f in ("name", "dn", "orig", "dest", "t", "link", "x", "s", "v"))
    flags = [r.bad for r in df.select(is_bad_message("value").alias("bad"), "offset")
             .orderBy("offset").collect()]
    assert flags == [True, False, True, False] + [True] * 7


def test_strict_decoding_nulls_leniently_read_fields(spark):
    # Made-up payloads that Spark's reader accepts leniently.
    texts = ['{"t": "NaN", "name": {"a": 1}, "v": 5, "link": "L"}',
             '{"t": NaN, "name": "x", "v": 1.5}',
             '{"t": 5, "name": true, "link": 7, "dn": 5}',
             '{"t": 5.5, "name": null, "x": 1e2}',
             '[1]', None]
    df = _messages(spark, texts)
    lenient = decode_messages(df, keep=("offset",), strict=False).orderBy("offset").collect()
    strict = decode_messages(df, keep=("offset",), strict=True).orderBy("offset").collect()
    assert math.isnan(lenient[0].t) and lenient[0].name == '{"a":1}'
    assert strict[0].t is None and strict[0].name is None
    assert strict[0].v == 5.0 and strict[0].link == "L"
    assert math.isnan(strict[1].t) and strict[1].name == "x"
    assert strict[2].name is None and strict[2].link == "7" and strict[2].dn == 5
    assert strict[3].t == 5.5 and strict[3].x == 100.0
    assert all(strict[i][f] is None for i in (4, 5)
               for f in ("name", "dn", "orig", "dest", "t", "link", "x", "s", "v"))
    flags = [r.bad for r in df.select(is_bad_message("value", strict=True).alias("bad"), "offset")
             .orderBy("offset").collect()]
    assert flags == [True, False, True, False, True, True]


def test_strict_decoding_changes_nothing_on_clean_payloads(spark, sf0001):
    from linkflow.sources.tables import read_table

    messages = read_table(spark, sf0001, "position_messages")
    lenient = decode_messages(messages, keep=("partition", "offset"), strict=False)
    strict = decode_messages(messages, keep=("partition", "offset"), strict=True)
    assert lenient.exceptAll(strict).count() == 0 and strict.exceptAll(lenient).count() == 0


def test_a_huge_time_has_no_bucket(spark):
    df = spark.createDataFrame([(1e20,), (-1e300,), (61.0,), (-1.0,), (float("nan"),)], "t double")
    assert [r[0] for r in df.select(time_bucket("t")).collect()] == [None, None, 60, -30, None]


def test_numbers_in_text_fields_keep_their_text(spark):
    # Made-up payloads.
    sent = ['{"name": 5.10, "link": 1e3}', '{"name": 7, "link": -0.50, "t": 5.10}', '{"note": "\\"name\\": 1", "name": 2.0}']
    rows = decode_messages(spark.createDataFrame([(s.encode(),) for s in sent], "value binary")).collect()
    assert [(r.name, r.link, r.t) for r in rows] == [("5.10", "1e3", None), ("7", "-0.50", 5.1), ("2.0", None, None)]
    few = decode_messages(spark.createDataFrame([(s.encode(),) for s in sent], "value binary"), fields=("link", "t"))
    assert [tuple(r) for r in few.collect()] == [("1e3", None), ("-0.50", 5.1), (None, None)]


def test_only_whole_objects_have_keys(spark):
    # Made-up payloads.
    sent = ['{"t": 5, "run": 1}', '{"t":5} garbage', '{"t":5}{"t":6}', "{'t': 5}", "[1]", "", '{"T": NaN}']
    keys = spark.createDataFrame([(s.encode(),) for s in sent], "value binary").select(payload_keys("value").alias("k"))
    assert [r.k for r in keys.collect()] == [["t", "run"], None, None, None, None, None, ["T"]]


def test_large_times_have_a_bucket_while_a_bigint_holds_it(spark):
    times = [2.0**53, -(2.0**60), 2.0**63, -(2.0**63), float("inf"), float("nan"), 59.9]
    found = [r.b for r in spark.createDataFrame([(t,) for t in times], "t double").select(time_bucket("t").alias("b")).collect()]
    assert found == [int(2.0**53 // 30 * 30), int(-(2.0**60) // 30 * 30), None, None, None, None, 30]
