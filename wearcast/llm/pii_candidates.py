"""Find candidate PII spans in a text. Every search runs in time linear in the text length."""

import re
from collections.abc import Iterator
from typing import NamedTuple

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "ssn", "iban", "secret", "name", "address")

# Base patterns. Emails are matched outward from the "@", and IP addresses only from the start of a run of digits.
_EMAIL_LOCAL_PART_CHARS = (
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
)
_EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*(?:\.[0-9]+){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Additional patterns, whose matches must be confirmed by the span classifier. All but the last two require a digit.
_NUMERIC_PATTERNS = (
    (
        "ip",
        re.compile(r"(?<![\w:])[0-9A-Fa-f]{4}(?:::?[0-9A-Fa-f]{1,4}){2,7}(?![\w:])"),
    ),
    ("card", re.compile(r"(?<![\w-])[0-9]{15,16}(?![\w-])")),
    (
        "phone",
        re.compile(r"(?<![\w.+-])(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?![\w-])"),
    ),
    ("ssn", re.compile(r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])")),
    (
        "iban",
        re.compile(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b"),
    ),
    (
        "secret",
        re.compile(
            r"(?<![\w-])(?=[A-Za-z_-]*[0-9])(?=[0-9_-]*[A-Za-z])[A-Za-z0-9_-]{20,}"
        ),
    ),
    (
        "address",
        re.compile(
            r"\b\d{1,5}(?: [A-Z][a-z]+){1,3} (?:Street|St|Avenue|Ave|Road|Rd|Lane|Drive|Boulevard)\b"
        ),
    ),
)
_OBFUSCATED_DOMAIN_PATTERN = re.compile(
    r"[\[(]at[\])] ?[A-Za-z0-9-]+(?:(?: ?[\[(]dot[\])] ?|\.)[A-Za-z0-9-]+)+"
)
_CAPITALISED_PAIR_PATTERN = re.compile(
    r"[A-ZÀ-Þ](?<!\w.)[a-zß-ÿ]+ (?=([A-ZÀ-Þ][a-zß-ÿ]+)\b)"
)

# Number of characters to scan on either side of a digit. Digits whose margins touch are scanned as one region.
_SCAN_MARGIN_CHARS = 64
_NUMERIC_REGION_PATTERN = re.compile(
    rf"[0-9](?:[^0-9]{{0,{2 * _SCAN_MARGIN_CHARS}}}[0-9])*"
)


class Span(NamedTuple):
    """A code point range from ``start`` to ``end`` (exclusive). Base spans match a base pattern and pass validation."""

    kind: str
    start: int
    end: int
    base: bool = False


def extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def find_candidates(text: str) -> list[Span]:
    """Return all base spans plus the candidates that do not overlap them, sorted by start and then kind."""
    spans = [*_find_emails(text), *_numbers(text)]
    spans += (
        Span("name", match.start(), match.end(1))
        for match in _CAPITALISED_PAIR_PATTERN.finditer(text)
    )
    if len(spans) > 1:
        base_mask = bytearray(len(text))
        for _, start, end, is_base in spans:
            if is_base:
                base_mask[start:end] = b"\1" * (end - start)
        spans = [
            span
            for span in set(spans)
            if span.base or base_mask.find(1, span.start, span.end) < 0
        ]
        spans.sort(key=lambda span: (span.start, KINDS.index(span.kind), span.end))
    return spans


def _find_emails(text: str) -> Iterator[Span]:
    patterns = [_EMAIL_DOMAIN_PATTERN] * ("@" in text) + [
        _OBFUSCATED_DOMAIN_PATTERN
    ] * ("[at" in text or "(at" in text)
    for pattern in patterns:
        is_base = pattern is _EMAIL_DOMAIN_PATTERN
        search_start = 0
        for match in pattern.finditer(text):
            prefix = (
                text[search_start : match.start()]
                if is_base
                else text[search_start : match.start()].removesuffix(" ")
            )
            local_part_offset = len(prefix.rstrip(_EMAIL_LOCAL_PART_CHARS))
            if local_part_offset < len(prefix):
                yield Span(
                    "email", search_start + local_part_offset, match.end(), is_base
                )
                search_start = match.end()
            else:
                search_start = match.start()


def _numbers(text: str) -> Iterator[Span]:
    regions = [
        (
            max(region_match.start() - _SCAN_MARGIN_CHARS, 0),
            region_match.end() + _SCAN_MARGIN_CHARS,
        )
        for region_match in _NUMERIC_REGION_PATTERN.finditer(text)
    ]
    for match in _PHONE_PATTERN.finditer(text) if regions else ():
        if 7 <= (n_digits := len(extract_digits(match[0]))):
            yield Span("phone", *match.span(), base=9 <= n_digits <= 15)
    for region in regions:
        for match in _IP_PATTERN.finditer(text, *region):
            octets = (octet.lstrip("0") or "0" for octet in match[0].split("."))
            yield Span(
                "ip",
                *match.span(),
                base=all(len(octet) <= 3 and int(octet) <= 255 for octet in octets),
            )
        for match in _CARD_PATTERN.finditer(text, *region):
            if 12 <= len(digits := extract_digits(match[0])) <= 19:
                yield Span("card", *match.span(), base=passes_luhn(digits))
        for kind, pattern in _NUMERIC_PATTERNS:
            yield from (
                Span(kind, *match.span()) for match in pattern.finditer(text, *region)
            )
