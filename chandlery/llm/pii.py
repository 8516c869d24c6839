"""PII detection and redaction by anchor expansion.

A single Aho-Corasick pass over the text finds the anchors: at-signs, digits, plus signs, URL schemes and keywords.
At each anchor, a small parser expands to the boundaries of an identifier and validates it. A parser never rescans
text it has consumed, so the running time is linear in the text length. No shuffle is required.
"""

import re
import string
from collections.abc import Callable
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from chandlery.llm.batches import map_texts

_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)

# A parser takes the text, the anchor's start and end offsets, and its first unread offset.
# It returns the next unread offset and the matched span, if any.
ParseResult = tuple[int, tuple[int, int] | None]
Parser = Callable[[str, int, int, int], ParseResult]


class _PiiKind(NamedTuple):
    name: str
    anchors: tuple[str, ...]
    parse: Parser


def find_pii_spans(text: Column | str) -> Column:
    """Return an array of (``kind``, ``start``, ``end``) spans, sorted by start and then in ``KINDS`` order.

    Offsets are in code points and ``end`` is exclusive. Spans of the same kind never overlap: the leftmost candidate
    takes precedence, and one that fails validation is discarded entirely. Spans of different kinds may overlap.
    Texts are never truncated; null and empty texts have no spans.
    """
    automaton = _build_automaton()
    return map_texts(
        text,
        lambda texts: [_find_spans(text, automaton) for text in texts],
        _SPANS_TYPE,
    )


def redact_pii(text: Column | str) -> Column:
    """Replace each PII span with a placeholder such as ``<EMAIL>``. Nulls are preserved.

    Overlapping spans are merged and use the first span's placeholder. Text without PII is returned byte for byte.
    """
    automaton = _build_automaton()

    def redact(raw: bytes) -> bytes:
        spans = _find_spans(raw, automaton)
        if not spans:
            return raw
        decoded = raw.decode(errors="replace")
        parts = []
        cursor = 0
        for kind, start, end in spans:
            if start >= cursor:
                parts += [decoded[cursor:start], f"<{kind.upper()}>"]
            cursor = max(cursor, end)
        return "".join([*parts, decoded[cursor:]]).encode()

    redacted = map_texts(
        text, lambda texts: [redact(raw) for raw in texts], pa.binary()
    )
    return F.when(F.isnotnull(text), redacted.cast("string"))


def _build_automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for anchor in {anchor for kind in _KINDS for anchor in kind.anchors}:
        automaton.add_word(
            anchor,
            (
                len(anchor),
                [i for i, kind in enumerate(_KINDS) if anchor in kind.anchors],
            ),
        )
    automaton.make_automaton()
    return automaton


def _find_spans(
    raw: bytes, automaton: ahocorasick.Automaton
) -> list[tuple[str, int, int]]:
    # Lowercase ASCII only, so that offsets are preserved.
    text = raw.lower().decode(errors="replace")
    unread, spans = [0] * len(_KINDS), []
    for last, (length, kind_ids) in automaton.iter(text):
        start = last + 1 - length
        for kind_id in kind_ids:
            if start >= unread[kind_id]:
                unread[kind_id], span = _KINDS[kind_id].parse(
                    text, start, last + 1, unread[kind_id]
                )
                if span:
                    spans.append((span[0], kind_id, span[1]))
    return [(_KINDS[kind_id].name, start, end) for start, kind_id, end in sorted(spans)]


_LOCAL_PART_CHARS = string.ascii_lowercase + string.digits + "._%+-"
_DOMAIN_PATTERN = re.compile(r"[a-z0-9-]++(?:\.[a-z0-9-]++)++")
_DIGITS_PATTERN = re.compile(r"[0-9]*")
_ADDRESS_PREFIX_PATTERN = re.compile(
    r"(?<![\w.,])[0-9]{1,5}[a-z]?(?: (?:[^\W\d_]{2,20}|[0-9]{1,3}(?:st|nd|rd|th))){1,2}\Z"
)
_STREET_NAME_STOPWORDS = {
    "the",
    "this",
    "that",
    "of",
    "on",
    "in",
    "by",
    "to",
    "per",
    "and",
}


def _parse_email(text: str, start: int, end: int, unread: int) -> ParseResult:
    local_start = unread + len(text[unread:start].rstrip(_LOCAL_PART_CHARS))
    domain = _DOMAIN_PATTERN.match(text, end)
    return (
        (domain.end(), (local_start, domain.end()))
        if domain and local_start < start
        else (end, None)
    )


def _parse_street_address(text: str, start: int, end: int, unread: int) -> ParseResult:
    prefix = _ADDRESS_PREFIX_PATTERN.search(text, max(unread, start - 50), start)
    is_address = (
        prefix
        and not text[end : end + 1].isalnum()
        and _STREET_NAME_STOPWORDS.isdisjoint(prefix[0].split())
    )
    return end, (prefix.start(), end) if is_address else None


def _make_anchored_parser(regex: str, is_valid: Callable[[str], bool]) -> Parser:
    """Build a parser for identifiers whose first character is the anchor."""
    pattern = re.compile(regex)

    def parse(text: str, start: int, end: int, unread: int) -> ParseResult:
        match = pattern.match(text, start)
        if not match:
            return _DIGITS_PATTERN.match(text, end).end(), None
        return match.end(), match.span() if is_valid(match[0]) else None

    return parse


def _make_keyword_parser(regex: str, is_valid: Callable[[str], bool] = bool) -> Parser:
    """Build a parser for identifiers that follow a keyword at the start of a word; group 1 captures the identifier."""
    pattern = re.compile(regex)

    def parse(text: str, start: int, end: int, unread: int) -> ParseResult:
        match = (
            None if start and text[start - 1].isalnum() else pattern.match(text, end)
        )
        if not match:
            return end, None
        return match.end(), match.span(1) if is_valid(match[1]) else None

    return parse


def _extract_digits(value: str) -> list[int]:
    return [int(character) for character in value if character in string.digits]


def _is_ip(value: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in value.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card(value: str) -> bool:
    """Check for 14 to 19 digits with a valid Luhn checksum."""
    digits = _extract_digits(value)
    checksum = sum(digits[-1::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    return 14 <= len(digits) <= 19 and checksum % 10 == 0


def _is_iban(value: str) -> bool:
    """Validate the ISO 13616 checksum: with the first four characters moved to the end, the number mod 97 is 1."""
    compact = value.replace(" ", "")
    return (
        int("".join(str(int(character, 36)) for character in compact[4:] + compact[:4]))
        % 97
        == 1
    )


# Text allowed between a keyword and its number, as in "account no.: 123".
_KEYWORD_SUFFIX_PATTERN = r"(?:[ .]{1,2}(?:number|no|nr|is)\b){0,2}[ .:#=]{1,4}"

_KINDS = (
    _PiiKind("email", ("@",), _parse_email),
    _PiiKind(
        "ip",
        tuple(string.digits),
        _make_anchored_parser(r"[0-9]++(?:\.[0-9]++){3}", _is_ip),
    ),
    _PiiKind(
        "card",
        tuple(string.digits),
        _make_anchored_parser(r"[0-9](?:[ -]?[0-9])++", _is_card),
    ),
    _PiiKind(
        "phone",
        ("+",),
        _make_anchored_parser(
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 10 <= len(_extract_digits(value)) <= 15,
        ),
    ),
    _PiiKind(
        "local_phone",
        ("tel:", "tel.", "sms:", "phone", "telephone", "mobile", "fax"),
        _make_keyword_parser(
            rf"(?:{_KEYWORD_SUFFIX_PATTERN})?([(0-9][ ()./0-9-]+[0-9])",
            lambda value: 7 <= len(_extract_digits(value)) <= 15,
        ),
    ),
    _PiiKind(
        "street_address",
        (" street", " avenue", " road", " boulevard", " lane"),
        _parse_street_address,
    ),
    _PiiKind(
        "iban",
        ("iban",),
        _make_keyword_parser(
            rf"{_KEYWORD_SUFFIX_PATTERN}([a-z]{{2}}[0-9]{{2}} ?[a-z0-9]{{4}}(?: ?[a-z]{{0,3}}[0-9]){{7,26}})\b",
            _is_iban,
        ),
    ),
    _PiiKind(
        "account",
        ("account", "acct"),
        _make_keyword_parser(
            rf"{_KEYWORD_SUFFIX_PATTERN}([0-9](?:[ -]?[0-9])++)\b",
            lambda value: 6 <= len(_extract_digits(value)) <= 20,
        ),
    ),
    _PiiKind(
        "ssn",
        ("ssn", "social security"),
        _make_keyword_parser(
            rf"{_KEYWORD_SUFFIX_PATTERN}((?!000|666|9)[0-9]{{3}}[ -]?(?!00)[0-9]{{2}}[ -]?(?!0000)[0-9]{{4}})\b"
        ),
    ),
    _PiiKind(
        "url_login",
        (
            "http://",
            "https://",
            "ftp://",
            "sftp://",
            "ssh://",
            "postgres://",
            "postgresql://",
            "mysql://",
        ),
        _make_keyword_parser(r"([^\s/@:]++:[^\s/@]++)@"),
    ),
    _PiiKind(
        "secret",
        ("password", "passwd", "token", "secret", "api_key", "apikey", "api key"),
        _make_keyword_parser(
            r"""["']? ?[:=] ?["']?([^\s"',;]{8,}+)""",
            lambda value: bool(_extract_digits(value)),
        ),
    ),
)

KINDS = tuple(kind.name for kind in _KINDS)
