"""Compare PII anchor expansion with plain regex search. All values, including credentials, are synthetic."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cellmeter.llm.pii import (
    BASE_KINDS,
    PiiScanner,
    find_personal_data,
    redact_personal_data,
)
from tests.llm.brute_force import base_personal_data
from tests.llm.support import documents, collect_sorted_by_doc_id

SCANNER = PiiScanner()
FRAGMENTS = [
    *"a@.-+ ()019é\n😀",
    "x@y.z",
    "10.0.",
    "255",
    "256",
    "4111 1111 ",
    "4111111111111111",
    "+1 (555) 010",
]


@settings(deadline=None, database=None, max_examples=1500)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join))
def test_base_pii_spans_are_leftmost_valid_regex_matches(text):
    assert [
        span for span in SCANNER.spans(text) if span.kind in BASE_KINDS
    ] == base_personal_data(text)


@pytest.mark.parametrize(
    "text, redacted",
    [
        ("mailto:jo.doe+x@mail.example.com.", "mailto:[EMAIL]."),
        ("4111111111111111 4111 1111 1111 1111", "[ADJOINED_CARD] [ADJOINED_CARD]"),
        ("+1 (555) 010-0199 192.168.100.200", "[ADJOINED_PHONE] [IP]"),
        ("an zoë@bücher.example", "an [INTERNATIONAL_EMAIL]"),
        ("jo [at] example [dot] com", "[SPELLED_EMAIL]"),
        ("Phone: (555) 010-0199!", "Phone: [LOCAL_PHONE]!"),
        ("at 12 Long Acre Road, Town", "at [ADDRESS], Town"),
        ("IBAN: DE89 3704 0044 0532 0130 00.", "IBAN: [IBAN]."),
        ("Account no. 12345678", "Account no. [ACCOUNT]"),
        ("SSN 123-45-6789", "SSN [SSN]"),
        ("ftp://jo:pw@host/", "ftp://[LOGIN]@host/"),
        ('token = "0123abcd4567"', 'token = "[SECRET]"'),
        ("AKIA" + "X" * 16, "[ACCESS_KEY]"),
        ("+4915550100199@10.0.0.1", "[EMAIL]"),
    ],
)
def test_anchors_expand_to_redact_full_values(text, redacted):
    assert SCANNER.redact(text) == redacted


@pytest.mark.parametrize(
    "text",
    [
        "IBAN DE88370400440532013000",
        "4111111111111112",
        "1.2.3.256",
        "secret: friendship.",
        "3 cars drive",
        "a @ b.c",
    ],
)
def test_values_failing_validation_are_not_redacted(text):
    assert SCANNER.redact(text) == text


@pytest.mark.parametrize("unit", ["9", "a", "@", "1 ", "+1(", "a@b", "://", "token"])
def test_scans_long_repetitive_input_in_linear_time(unit):
    assert SCANNER.spans(unit * 100_000 + "@") == []


def test_spans_use_code_point_offsets_and_null_text_is_preserved(spark):
    docs = documents(spark, ["😀é 10.0.0.1 a@b.example", None, ""])
    expected_spans = [
        {"kind": "email", "start": 12, "end": 23},
        {"kind": "ip", "start": 3, "end": 11},
    ]
    assert collect_sorted_by_doc_id(find_personal_data(docs), "spans") == [
        (expected_spans,),
        ([],),
        ([],),
    ]
    assert collect_sorted_by_doc_id(redact_personal_data(docs), "text") == [
        ("😀é [IP] [EMAIL]",),
        (None,),
        ("",),
    ]
