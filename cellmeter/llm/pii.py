"""Detect and redact personally identifiable information (PII) by anchor expansion.

A single Aho-Corasick pass finds every anchor: at-signs, digits, URL schemes and keywords. Small parsers then
expand each anchor to the boundaries of a value and validate it. Text without anchors is never parsed.
"""

import re
import string
from collections.abc import Callable, Iterable
from functools import partial
from typing import NamedTuple

import ahocorasick
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import isnotnull, make_valid_utf8, when

from cellmeter.llm.batches import make_arrow_udf
from cellmeter.llm.expressions import text_or_empty

_LOCAL_PART_CHARS = frozenset(string.ascii_letters + string.digits + "._%+-")
_DOMAIN_PATTERN = r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_LABEL_SUFFIX_PATTERN = r"(?i:\s?(?:number|no\.?|nr\.?|#))?[\s:=#]{1,3}"
_ADDRESS_PREFIX_PATTERN = re.compile(
    r"(?<![\w.,-])[0-9]{1,5}[A-Za-z]?(?: (?:[A-Z][\w'.]{0,20}|[0-9]{1,3}(?:st|nd|rd|th))){1,3}\Z"
)
_MAX_ADDRESS_PREFIX_LENGTH = 80


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def _is_ip(value: str) -> bool:
    return all(
        len(digits := octet.lstrip("0")) <= 3 and int(digits or 0) <= 255
        for octet in value.split(".")
    )


def _is_card(value: str) -> bool:
    """Return whether the value has 13 to 19 digits and passes the Luhn check."""
    digits = _extract_digits(value)
    weighted = (
        int(digit) * (1 + index % 2) for index, digit in enumerate(reversed(digits))
    )
    return (
        13 <= len(digits) <= 19
        and sum(number // 10 + number % 10 for number in weighted) % 10 == 0
    )


def _is_iban(value: str) -> bool:
    """Validate the ISO 13616 checksum: with the first four characters moved to the end, the number is 1 modulo 97."""
    compact = value.replace(" ", "")
    return (
        len(compact) >= 15
        and int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97
        == 1
    )


def _make_digit_count_validator(
    min_digits: int, max_digits: int
) -> Callable[[str], bool]:
    return lambda value: min_digits <= len(_extract_digits(value)) <= max_digits


def _is_ascii_local_part_char(sign: str) -> bool:
    return sign in _LOCAL_PART_CHARS


def _is_international_local_part_char(sign: str) -> bool:
    """Accept ASCII local-part characters and cased letters. Caseless scripts may omit the space before an address."""
    return sign in _LOCAL_PART_CHARS or sign.lower() != sign.upper()


def _find_local_part_start(
    text: str,
    anchor: int,
    floor: int,
    belongs: Callable[[str], bool] = _is_ascii_local_part_char,
) -> int | None:
    start = anchor
    while start > floor and belongs(text[start - 1]):
        start -= 1
    return start if start < anchor else None


def _find_address_start(text: str, anchor: int, floor: int) -> int | None:
    match = _ADDRESS_PREFIX_PATTERN.search(
        text, max(anchor - _MAX_ADDRESS_PREFIX_LENGTH, floor), anchor
    )
    return match.start() if match else None


class PiiParser(NamedTuple):
    """Parsing rules for one kind of PII. Anchors are matched case-insensitively.

    ``rightwards`` is a regex matched at the anchor; the value is its capture group, if any, or the whole match.
    ``leftwards`` scans backward from the anchor for the start of the value, stopping at a minimum offset.
    """

    anchors: Iterable[str]
    rightwards: str
    is_valid: Callable[[str], bool] = bool
    leftwards: Callable[[str, int, int], int | None] | None = None


PARSERS = {
    "email": PiiParser(["@"], f"@{_DOMAIN_PATTERN}", leftwards=_find_local_part_start),
    "ip": PiiParser(string.digits, r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _is_ip),
    "card": PiiParser(string.digits, "[0-9](?:[ -]?[0-9])++", _is_card),
    "phone": PiiParser(
        ["+"], r"\+[0-9][ ().0-9-]+[0-9]", _make_digit_count_validator(9, 15)
    ),
    # The greedy patterns above consume an adjacent number and then fail validation. These bounded ones stop before it.
    "adjoined_card": PiiParser(
        string.digits,
        r"(?<![\w.])(?:[0-9]{13,19}|[3-6][0-9]{3}(?:[ -][0-9]{4}){3})(?!\w)",
        _is_card,
    ),
    "adjoined_phone": PiiParser(
        ["+"],
        r"\+[0-9]{1,3}[ .-]?\(?[0-9]{2,4}\)?[ .-]?[0-9]{3,4}[ .-]?[0-9]{4}(?![0-9])",
    ),
    "international_email": PiiParser(
        ["@"],
        r"@[\w-]++(?:\.[\w-]++)++",
        leftwards=partial(
            _find_local_part_start, belongs=_is_international_local_part_char
        ),
    ),
    "spelled_email": PiiParser(
        [" [at]", " (at)", "[at]", "(at)"],
        r"(?i) ?[\[(]at[\])] ?[a-z0-9-]++(?:(?:\.| ?[\[(]dot[\])] ?)[a-z0-9-]++)++",
        leftwards=_find_local_part_start,
    ),
    "local_phone": PiiParser(
        ["tel:", "tel.", "phone", "fax", "mobile"],
        rf"[A-Za-z]{{3,6}}\.?{_LABEL_SUFFIX_PATTERN}(\(?[0-9][ ().0-9-]{{5,20}}[0-9])(?![0-9])",
        _make_digit_count_validator(7, 15),
    ),
    "address": PiiParser(
        [
            " street",
            " avenue",
            " road",
            " boulevard",
            " lane",
            " drive",
            " st.",
            " ave.",
            " rd.",
            " blvd.",
        ],
        r" (?:(?:Street|Avenue|Road|Boulevard|Lane|Drive)\b|(?:St|Ave|Rd|Blvd)\.)",
        leftwards=_find_address_start,
    ),
    "iban": PiiParser(
        ["iban"],
        rf"(?i:iban){_LABEL_SUFFIX_PATTERN}([A-Z]{{2}}[0-9]{{2}}(?: ?[A-Z0-9]{{4}}){{2,7}}(?: ?[A-Z0-9]{{1,3}})?)\b",
        _is_iban,
    ),
    "account": PiiParser(
        ["account", "acct"],
        rf"(?i:account|acct\.?){_LABEL_SUFFIX_PATTERN}([0-9](?:[ -]?[0-9])++)",
        _make_digit_count_validator(8, 17),
    ),
    "ssn": PiiParser(
        ["ssn", "social security"],
        rf"(?i:ssn|social security){_LABEL_SUFFIX_PATTERN}((?!000|666|9)[0-9]{{3}}[ -]?(?!00)[0-9]{{2}}[ -]?(?!0000)[0-9]{{4}})\b",
    ),
    "login": PiiParser(["://"], r"://([^\s/:@]++:[^\s/@]++)@"),
    "secret": PiiParser(
        ["password", "passwd", "secret", "token", "api_key", "api-key", "apikey"],
        r"""[A-Za-z_-]{5,24}+["']? ?[=:] ?["']?([^\s"',;]{8,}+)""",
        lambda value: not value.rstrip(".!?").isalpha(),
    ),
    "access_key": PiiParser(
        ["akia", "ghp_"], r"\b(?:AKIA[A-Z0-9]{16}|ghp_[A-Za-z0-9]{36})\b"
    ),
}

# The basic kinds take precedence: a span matched as one of these is not reported again as a non-base kind.
BASE_KINDS = ("email", "ip", "card", "phone")


class Span(NamedTuple):
    kind: str
    start: int
    end: int


class PiiScanner:
    """PII scanner backed by an Aho-Corasick automaton that maps each anchor to the kinds it can trigger."""

    def __init__(self):
        self._patterns = {
            kind: re.compile(parser.rightwards) for kind, parser in PARSERS.items()
        }
        self._anchors = ahocorasick.Automaton()
        for anchor in {
            anchor for parser in PARSERS.values() for anchor in parser.anchors
        }:
            kinds = [
                kind for kind, parser in PARSERS.items() if anchor in parser.anchors
            ]
            self._anchors.add_word(anchor, (len(anchor), kinds))
        self._anchors.make_automaton()

    def _expand(self, kind: str, text: str, anchor: int, floor: int) -> Span | None:
        match = self._patterns[kind].match(text, anchor)
        if not match:
            return None
        start, end = match.span(match.lastindex or 0)
        if find_start := PARSERS[kind].leftwards:
            start = find_start(text, anchor, floor)
        return None if start is None else Span(kind, start, end)

    def spans(self, text: str) -> list[Span]:
        """Return valid spans ordered by kind, then start. Each parser resumes after its last match, valid or not."""
        spans_by_kind: dict[str, list[Span]] = {kind: [] for kind in PARSERS}
        offsets = dict.fromkeys(PARSERS, 0)
        for end_index, (length, kinds) in self._anchors.iter(
            text.encode().lower().decode()
        ):
            anchor = end_index + 1 - length
            for kind in kinds:
                if anchor >= offsets[kind] and (
                    span := self._expand(kind, text, anchor, offsets[kind])
                ):
                    offsets[kind] = span.end
                    if PARSERS[kind].is_valid(text[span.start : span.end]):
                        spans_by_kind[kind].append(span)
        base_spans = [span for kind in BASE_KINDS for span in spans_by_kind.pop(kind)]
        base_ranges = {(span.start, span.end) for span in base_spans}
        return base_spans + [
            span
            for spans in spans_by_kind.values()
            for span in spans
            if (span.start, span.end) not in base_ranges
        ]

    def redact(self, text: str) -> str:
        """Replace each span with a ``[KIND]`` placeholder. Overlapping spans are merged under the first span's kind."""
        parts, offset = [], 0
        for span in sorted(self.spans(text), key=lambda span: (span.start, -span.end)):
            if span.start >= offset:
                parts += [text[offset : span.start], f"[{span.kind.upper()}]"]
            offset = max(offset, span.end)
        return "".join([*parts, text[offset:]])


def _apply_scanner_udf(
    method: Callable[[PiiScanner, str], object], return_type: str
) -> Column:
    def make_batch_scanner() -> Callable[[Iterable[str]], Iterable]:
        scanner = PiiScanner()
        return lambda texts: (method(scanner, text) for text in texts)

    return make_arrow_udf(make_batch_scanner, return_type)(
        make_valid_utf8(text_or_empty())
    )


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Add a ``spans`` column with the ``kind``, ``start`` and ``end`` of each PII match.

    Offsets are zero-based code points, with ``end`` exclusive. Spans are ordered by kind as in ``PARSERS``,
    then by start. Spans of the same kind never overlap, but those of different kinds may. Null and empty
    texts have no spans. Each row is scanned independently and in full, in linear time, with invalid UTF-8
    replaced by U+FFFD.
    """
    return docs.withColumn(
        "spans",
        _apply_scanner_udf(
            PiiScanner.spans, "array<struct<kind: string, start: int, end: int>>"
        ),
    )


def redact_personal_data(docs: DataFrame) -> DataFrame:
    """Replace ``find_personal_data`` matches in ``text`` with placeholders such as ``[EMAIL]``, preserving nulls."""
    return docs.withColumn(
        "text", when(isnotnull("text"), _apply_scanner_udf(PiiScanner.redact, "string"))
    )
