"""Tests for decoding, validating and profiling message payloads. The malformed payloads are synthetic."""

from datetime import date

import pyarrow as pa
import pytest

from cellmeter.operators.events import decode_events
from cellmeter.plans.validation import split_valid_and_quarantined
from cellmeter.reports.feed import profile_payload_fields, find_offset_gaps
from cellmeter.sources.kafka import Topic, records_to_messages
from tests.support import (
    INT,
    LONG,
    MESSAGES_ARROW_SCHEMA,
    TEXT,
    TIME,
    assert_rows_equal,
    at,
    make_df,
    collect_rows,
)

NOON = at("12:00")


def messages(spark, payloads):
    encoded = [
        payload.encode() if isinstance(payload, str) else payload
        for payload in payloads
    ]
    return make_df(
        spark,
        MESSAGES_ARROW_SCHEMA,
        [(0, offset, NOON, payload) for offset, payload in enumerate(encoded)],
    )


def decode_payloads(spark, payloads, *columns):
    return collect_rows(
        decode_events(messages(spark, payloads)).orderBy("msg_offset").select(*columns)
    )


def test_parses_only_unambiguous_timestamp_formats(spark):
    cases = {
        '"2024-01-01T10:00:00Z"': at("10:00"),
        '"2024-01-01 10:00:00"': at("10:00"),
        '"2024-01-01T12:00:00+02:00"': at("10:00"),
        '"2024-01-01T06:30:00.5-03:30"': at("10:00:00.5"),
        '"2024-01-01T10:00:00.123456789Z"': at("10:00:00.123456"),
        '"2024-01-01T10:00"': at("10:00"),
        '"2024-01-01"': at("00:00"),
        '"2024-01-01T10:00:00.1234567891+00"': at("10:00:00.123456"),
        '"2024-01-01T11:00+0100"': at("10:00"),
        "1704103200": at("10:00"),
        "-1": at("1969-12-31 23:59:59"),
        **dict.fromkeys(
            ["1704103200000000", "1704103200000000000", "-1704103200000000", "9" * 30]
        ),
        **dict.fromkeys(
            [
                '"2024-01-0110:00:00"',
                '"2024-01-01T 10:00:00"',
                '"2024-01-01T10:00:00ZZ"',
            ]
        ),
        **dict.fromkeys(
            ['"2024-01-01T24:00:00"', '"2024-01-01T10:00:00."', '"2024-01-01\\n"']
        ),
        **dict.fromkeys(
            [
                '"1704103200"',
                "1704103200.5",
                '"12:00:00"',
                '"2024"',
                '"2024-02-30"',
                '""',
                "true",
                "[]",
            ]
        ),
    }
    payloads = [f'{{"timestamp":{literal},"id":"a"}}' for literal in cases]
    assert decode_payloads(spark, payloads, "timestamp", "id") == [
        (timestamp, "a") for timestamp in cases.values()
    ]


def test_bytes_must_be_int64(spark):
    cases = {
        "-5": -5,
        str(2**63 - 1): 2**63 - 1,
        **dict.fromkeys([str(2**63), '"12"', "1.5", "1.0", "1e3", "{}"]),
    }
    payloads = [f'{{"bytes":{literal},"id":"a"}}' for literal in cases]
    assert decode_payloads(spark, payloads, "bytes", "id") == [
        (size, "a") for size in cases.values()
    ]


def test_field_names_match_exactly_and_non_strings_decode_as_json_text(spark):
    payloads = [
        '{"id":7,"app":" \\u00e9\\t"}',
        '{"ID":"x","app":[1],"device":{"id":"y"}}',
        "{}",
    ]
    assert decode_payloads(spark, payloads, "id", "app", "malformed") == [
        ("7", " é\t", False),
        (None, "[1]", False),
        (None, None, False),
    ]


def test_numeric_literals_in_string_fields_are_preserved(spark):
    payloads = [
        '{"x":"1\\"2","id":1.50,"app":1e3,"bytes":7}',
        '{"id":"1.5","y":[-1.0,true],"app":-1E+999}',
    ]
    assert decode_payloads(spark, payloads, "id", "app", "bytes") == [
        ("1.50", "1e3", 7),
        ("1.5", "-1E+999", None),
    ]


def test_payload_is_malformed_unless_single_complete_json_object(spark):
    valid_json = '{"id":"a","bytes":"x","app":"b"}'
    payloads = [None, "null", "7", f"[{valid_json}]"] + [
        valid_json + suffix
        for suffix in (valid_json, "]", ",{}", ",{}]", ",7]", ",null")
    ]
    payloads += [
        valid_json + suffix for suffix in (",null]", ",null] junk", ',{"id":null}]')
    ]
    payloads += ["{'id':'a'}", b'{"id":"\xff"}'] + [
        valid_json[:length] for length in range(len(valid_json))
    ]
    assert set(decode_payloads(spark, payloads, "id", "app", "malformed")) == {
        (None, None, True)
    }


def test_messages_are_stored_as_valid_or_quarantined_with_raw_payload(spark, tmp_path):
    valid_payload = (
        '{"timestamp":0,"id":"","antenna_id":"a","bytes":-1,"app":"null","extra":1}'
    )
    payloads = [
        valid_payload,
        valid_payload,
        b"\xff\x00",
        valid_payload.replace("-1", '"1"'),
        "{}",
    ]
    payloads += [
        valid_payload + ",null]",
        valid_payload.replace(":0", ":1710183600000000"),
    ]
    valid_df, quarantine_df = split_valid_and_quarantined(
        messages(spark, payloads), str(tmp_path / "checked")
    )

    assert_rows_equal(
        valid_df.select("msg_offset", "id", "bytes"), [(0, "", -1), (1, "", -1)]
    )
    assert_rows_equal(
        quarantine_df.select("msg_offset", "value", "reason"),
        [
            (2, payloads[2], "malformed"),
            (3, payloads[3].encode(), "bad_bytes"),
            (4, b"{}", "bad_timestamp"),
        ]
        + [
            (5, payloads[5].encode(), "malformed"),
            (6, payloads[6].encode(), "bad_timestamp"),
        ],
    )


def test_field_types_are_inferred_from_json_syntax(spark):
    type_by_literal = {
        "7": "integer",
        "1" * 50: "integer",
        "7.0": "decimal",
        "7e0": "decimal",
        '"7"': "string",
        '"null"': "string",
        '"' + '\\"\\\\' * 20_000 + '"': "string",
        "null": "null",
        "false": "boolean",
        '{"inner":1}': "object",
        "[]": "array",
    }
    payload = (
        "{"
        + ",".join(
            f'"f{index}" : {literal}' for index, literal in enumerate(type_by_literal)
        )
        + ',"id":1,"id":"last"}'
    )
    expected = [
        (f"f{index}", field_type, False)
        for index, field_type in enumerate(type_by_literal.values())
    ] + [("id", "string", True)]

    profile_df = profile_payload_fields(
        messages(spark, [payload, payload, payload[:-1], payload + ",null]"])
    )
    assert_rows_equal(
        profile_df,
        [
            (date(2024, 1, 1), name, field_type, 2, NOON, is_known)
            for name, field_type, is_known in expected
        ],
    )


@pytest.mark.parametrize(
    "first, last", [(5, 5), (1024, 1024), (1023, 1023), (1020, 1030), (1024, 2047)]
)
def test_detects_offset_gaps_within_and_across_blocks(spark, first, last):
    offsets = [offset for offset in range(3, 3100) if not first <= offset <= last]
    rows = [(0, offset, NOON, None) for offset in offsets] + [(1, first, NOON, None)]
    assert_rows_equal(
        find_offset_gaps(make_df(spark, MESSAGES_ARROW_SCHEMA, rows)),
        [(0, first, last, last - first + 1, NOON, NOON)],
    )


def test_kafka_starting_offsets_default_to_latest():
    assert Topic("broker.example.com:9092").reader_options(8) == {
        "kafka.bootstrap.servers": "broker.example.com:9092",
        "subscribe": "devices",
        "startingOffsets": "latest",
        "minPartitions": "8",
    }
    assert (
        Topic("", options={"startingOffsets": "earliest"}).reader_options(8)[
            "startingOffsets"
        ]
        == "earliest"
    )


def test_kafka_records_are_converted_to_message_schema(spark):
    columns = {
        "value": pa.binary(),
        "topic": TEXT,
        "partition": INT,
        "offset": LONG,
        "timestamp": TIME,
    }
    result_df = records_to_messages(
        make_df(spark, columns, [(b"{}", "devices", 3, 17, NOON)])
    )
    assert result_df.dtypes == messages(spark, []).dtypes
    assert_rows_equal(result_df, [(3, 17, NOON, b"{}")])
