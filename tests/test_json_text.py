"""Tests comparing JSON parsing and fingerprints with Python's json module on synthetic and corrupted input."""

from __future__ import annotations

import json
import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from millrace.functions.fingerprint import content_key, fingerprint
from millrace.functions.json_text import (
    compact_json,
    is_json,
    json_members,
    members_as_fields,
)
from tests import brute_force
from tests.awkward_tables import MALFORMED_JSON, EDGE_CASE_JSON
from tests.helpers import collect_column, make_df, collect_records

FIELDS = "msg_fields map<string,string>"

texts = st.lists(
    st.characters(codec="utf-8")
    | st.sampled_from(['"', "\\", ",", ":", "\\u", ',"value":', '},{"key":']),
    max_size=6,
).map("".join)


def assert_parses_like_python(spark, documents):
    text = F.col("text")
    parsed_df = make_df(
        spark, [(document,) for document in documents], "text string"
    ).select(
        text,
        is_json(text).alias("valid"),
        members_as_fields(json_members(text)).alias("fields"),
    )
    for row in collect_records(parsed_df):
        payload_kind, fields = brute_force.decode_dead_letter(row["text"])
        assert row["valid"] == bool(brute_force.try_parse_json(row["text"])), row[
            "text"
        ]
        assert row["fields"] == (fields if payload_kind == "object" else None), row[
            "text"
        ]


def test_accepts_only_a_single_strict_json_value(spark):
    assert_parses_like_python(
        spark,
        [*MALFORMED_JSON, *EDGE_CASE_JSON, None, '{"a":1},{"end":""}]', '1,"end"]'],
    )


def test_fuzzed_documents_match_python_parser(spark):
    rng = random.Random(1)
    valid_json = (
        '{"a": -1.50e+3, "b": [true, null, {"cd": "x\\"y\\\\"}], "e": "1:", "": 0}'
    )
    fuzzed_documents = []
    for _ in range(20_000):
        chars = list(valid_json)
        for _ in range(rng.randint(1, 3)):
            start = rng.randrange(len(chars))
            chars[start : start + rng.randrange(3)] = rng.choice(
                ["", *'"\\{}[],: \n01.-e']
            )
        fuzzed_documents.append("".join(chars))
    assert_parses_like_python(spark, fuzzed_documents)


def test_long_documents_are_parsed_without_truncation(spark):
    document = json.dumps(
        {"data": json.dumps([{"k": "é"}] * 30_000), "numbers": list(range(30_000))}
    )
    assert_parses_like_python(
        spark, [document, document[: len(document) // 2], "1" * 200_000 + "x"]
    )


def test_parses_documents_exceeding_parser_limits(spark):
    long_key = "k" * 60_000
    values = [
        *MALFORMED_JSON,
        '"[\\u00e9]"',
        "-1.50",
        "true",
        "[]",
        "[[],{}]",
        "[1 2]",
        "tru",
    ]
    with_values = [
        f'{{"{long_key}": 1, "a": {value}, "{long_key}": 2}}' for value in values
    ]
    edge_case_documents = [
        document.replace("{", f'{{"{long_key}": 1,', 1) for document in EDGE_CASE_JSON
    ]
    assert_parses_like_python(spark, with_values + edge_case_documents)

    nested_json = '[{"a":' * 700 + "1.50" + "}]" * 700
    df = make_df(
        spark,
        [(f'{{"data": {nested_json}}}',), (nested_json,), (nested_json[:-1] + "}",)],
        "text string",
    )
    parsed_df = df.select(
        is_json(F.col("text")), members_as_fields(json_members(F.col("text")))
    )
    assert parsed_df.collect() == [
        (True, {"data": nested_json}),
        (True, None),
        (False, None),
    ]


def test_fingerprints_match_known_values(spark):
    field_maps = [
        {"type": "order", "id": "123"},
        {
            "id": "123",
            "retry_count": "2",
            "type": "order",
            "timestamp": "now",
            "absent": None,
        },
        {"event_type": "order_created", "data": '{"order_id": "123"}'},
    ]
    df = make_df(spark, [(fields,) for fields in field_maps], FIELDS)
    assert collect_column(df.select(fingerprint().alias("hash")), "hash") == [
        "600d9099f39a831527a9686e518787414c345344e95bfb6f1d403733a67be9b7",
        "600d9099f39a831527a9686e518787414c345344e95bfb6f1d403733a67be9b7",
        "0836b3956d90f833a9094282d8c777b70cc3a2638fa5afa46003bf5d50474d0d",
    ]


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(st.lists(st.dictionaries(texts, texts, max_size=3), min_size=30, max_size=30))
def test_arbitrary_fields_match_python_hash_and_round_trip(spark, contents):
    contents = [*contents, {"all": "".join(map(chr, range(0x100)))}]
    df = make_df(spark, [(fields,) for fields in contents], FIELDS).select(
        "msg_fields",
        fingerprint().alias("hash"),
        content_key().alias("key"),
        members_as_fields(json_members(compact_json("msg_fields"))).alias("read_back"),
    )
    actual = collect_records(df)
    assert [row["hash"] for row in actual] == list(map(brute_force.digest, contents))
    assert [row["read_back"] for row in actual] == contents
    assert len({row["key"] for row in actual}) == len({row["hash"] for row in actual})
