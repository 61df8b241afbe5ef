"""Edge cases of the strict-JSON rule, counts, ids and tokenizers.

Every payload here is made up for the test.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import plain_python as P
from birdstream.functions import json as J
from birdstream.functions.text import ascii_words, term_tokens
from birdstream.session import prepare

STRICTNESS = [
    ('{"a":1}', True), ('  {"a":1}\n', True), ('{"a":1} x', False), ('﻿{"a":1}', False),
    ("{'a':1}", False), ("{a:1}", False), ('{"a":"x\ny"}', False), ('{"a":NaN}', False), ('{"a":01}', False),
    ('{"a":1}}', False), ('{"a":1}]', False), ('[1]]', False), ('{"a":1}][[]', False), ('{"a":1,}', False),
    ('{"a":1}, 5', False), ('{"a":1} {"b":2}', False), ('{"a":"}"} ]', False), ('{"a":1}/*c*/', False),
    ("", False), (" ", False), ("\t", False), ("null", True), ('"s"', True), ("5 6", False), ("[1,2]", True),
    ('{"a":1,"a":2}', True), ("\xa0{}", False), ("{}", True), ("[]", True), ('{"a":[{"b":"]"}]}', True),
]


@pytest.mark.parametrize("text,ok", STRICTNESS)
def test_strict_json_matches_rfc(spark, text, ok):
    prepare(spark)
    df = spark.createDataFrame([(text,)], "v STRING")
    got = df.select(J.strict_json("v").isNotNull().alias("ok")).first().ok
    assert got == ok
    assert (P.strict(text) is not P.BAD) == ok


FOLLOWERS = [
    ("10001", 10001), ("10000", 10000), ("-5", -5), ('"20000"', 20000), ("10000.9", 10000), ("10001.9", 10001),
    ("2e4", 20000), ('"10001.9"', 0), ('"abc"', 0), ("null", 0), ("[1,2]", 0), ("true", 0), ('" 20000"', 0),
    ("[20000]", 0), ("2147483648", 2147483648), ("9223372036854775808", 0), ("1e400", 0), ("-0.5", 0),
]


@pytest.mark.parametrize("raw,expected", FOLLOWERS)
def test_follower_count(spark, raw, expected):
    prepare(spark)
    text = '{"user":{"followers_count":' + raw + "}}"
    df = spark.createDataFrame([(text,)], "v STRING")
    got = df.select(J.follower_count(J.strict_json("v")).alias("f")).first().f
    assert got == expected == P.followers(P.obj(text))


@pytest.mark.parametrize("payload", [
    '{"user":{}}', '{"user":null}', '{"user":"x"}', '{"User":{"followers_count":20000}}',
    '[{"user":{"followers_count":20000}}]', '{"user":{"followers_count":20000}',
    '{"schema":{},"payload":{"user":{"followers_count":20000}}}', '{"user":{"followers_count":20000}} x',
    "{'user':{'followers_count':20000}}", None, "",
])
def test_follower_count_failures_give_zero(spark, payload):
    prepare(spark)
    df = spark.createDataFrame([(payload,)], "v STRING")
    assert df.select(J.follower_count(J.strict_json("v")).alias("f")).first().f == 0


def test_duplicate_member_last_wins(spark):
    prepare(spark)
    df = spark.createDataFrame([('{"user":{"followers_count":1,"followers_count":20000}}',)], "v STRING")
    assert df.select(J.follower_count(J.strict_json("v")).alias("f")).first().f == 20000


IDS = [
    ('{"id_str":"007"}', "007"), ('{"id_str":12}', "12"), ('{"id_str":true}', "true"), ('{"id_str":null}', None),
    ('{"id":1}', None), ('{"delete":{"status":{"id_str":"1"}}}', None), ('{"id_str":"1"', None),
    ('{"id_str":{"a":1}}', None), ('{"id_str":["9"]}', None), ('{"id_str":""}', None),
    ('{"id_str":12345678901234567890123}', "12345678901234567890123"),
    ('{"id_str":1.50}', "1.50"), ('{"id_str" : 1e3}', "1e3"), ('{"id_str":-0}', "-0"), ('{"id_str":' + "7" * 44 + "}", "7" * 44),
    ('{"id_str":1,"user":{"id_str":2.0},"id_str":3.10 }', "3.10"), ('{"text":"\\"id_str\\":5,","id_str":6.0}', "6.0"),
]


@pytest.mark.parametrize("text,expected", IDS)
def test_document_id(spark, text, expected):
    prepare(spark)
    df = spark.createDataFrame([(text,)], "v STRING")
    got = df.select(J.post_id(J.strict_json("v"), text="v").alias("id")).first().id
    assert got == expected == P.post_id(P.obj(text))


WORDS = [
    ("Hello, World!", ["hello", "world"]), ("#Bitcoin bitcoin", ["", "bitcoin", "bitcoin"]), ("", [""]),
    ("!!!", []), ("don't", ["don", "t"]), ("café_1 naïve", ["caf", "_1", "na", "ve"]), ("a\tb\n", ["a", "b"]),
]


@pytest.mark.parametrize("text,expected", WORDS)
def test_word_count_tokenizer(spark, text, expected):
    df = spark.createDataFrame([(text,)], "v STRING")
    assert df.select(ascii_words("v").alias("w")).first().w == expected == P.ascii_words(text)


def test_word_count_tokenizer_null(spark):
    df = spark.createDataFrame([(None,)], "v STRING")
    assert df.select(F.explode(ascii_words("v"))).count() == 0


TERMS = [
    ("#Bitcoin to the moon", ["bitcoin", "to", "the", "moon"]),
    ("KAFKA! kafka_streams kafkaesque", ["kafka", "kafka_streams", "kafkaesque"]),
    ("Kafka's apache-kafka", ["kafka", "s", "apache", "kafka"]),
    ("ＢＩＴＣＯＩＮ", ["ｂｉｔｃｏｉｎ"]),
    ("cafe\u0301 caf\u00e9", ["cafe", "caf\u00e9"]),
    ("ΑΣ İx", ["ας", "i", "x"]),
]


@pytest.mark.parametrize("text,expected", TERMS)
def test_term_tokenizer(spark, text, expected):
    df = spark.createDataFrame([(text,)], "v STRING")
    assert df.select(term_tokens("v").alias("t")).first().t == expected == P.term_tokens(text)


def test_lower_uses_full_unicode_mapping(spark):
    df = spark.createDataFrame([("İ ΟΔΟΣ",)], "v STRING")
    assert df.select(F.lower("v").alias("l")).first().l == "i̇ οδος"
