"""Find candidate PII spans in text.

*Base* spans match a strict format and pass its validation. *Loose* spans only resemble PII and
are left to the trained classifier to decide. All searches run in time linear in the text length.
"""

import re
import string
from collections.abc import Callable, Iterator
from typing import NamedTuple

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "national_id", "name")

_MAILBOX_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_OBFUSCATED_AT_DOMAIN = re.compile(
    r" ?[\[(]at[\])] ?[A-Za-z0-9-]+(?:(?:\.| ?[\[(]dot[\])] ?)[A-Za-z0-9-]+)+"
)
_NUMBER = re.compile(r"[0-9]{13,}|[+(]?[0-9](?:[ ().-]{0,2}(?![0-9]{13})[0-9])++")
_NATIONAL_ID = re.compile(r"[0-9]{3}-[0-9]{2}-[0-9]{4}")
_IP_V6 = re.compile(r"(?<![\w:])(?:[0-9A-Fa-f]{1,4}::?){2,7}[0-9A-Fa-f]{1,4}(?![\w:])")
_NAME = re.compile(r"[A-ZÀ-ÖØ-Þ][a-zß-öø-ÿ]++(?: [A-ZÀ-ÖØ-Þ][a-zß-öø-ÿ]++){1,2}")


class Span(NamedTuple):
    """A candidate span covering the half-open code point range ``[start, end)``."""

    kind: str
    start: int
    end: int
    is_base: bool


def find_candidate_spans(text: str) -> list[Span]:
    """Return all base spans and the loose spans outside them, sorted by start, then KINDS order."""
    has_digits = any(digit in text for digit in string.digits)
    base_spans = [
        Span("email", *bounds, True)
        for bounds in _find_email_addresses(text, _AT_DOMAIN)
    ]
    if has_digits:
        base_spans += _find_validated_numbers(text)
    masked = replace_spans(text, base_spans, lambda kind, length: "\0" * length)
    loose_spans = [
        Span("name", *match.span(), False) for match in _NAME.finditer(masked)
    ]
    if "at]" in masked or "at)" in masked:
        loose_spans += [
            Span("email", *bounds, False)
            for bounds in _find_email_addresses(masked, _OBFUSCATED_AT_DOMAIN)
        ]
    if ":" in masked:
        loose_spans += [
            Span("ip", *match.span(), False) for match in _IP_V6.finditer(masked)
        ]
    if has_digits:
        loose_spans += _find_loose_numbers(masked)
    return sorted(
        base_spans + loose_spans, key=lambda span: (span.start, KINDS.index(span.kind))
    )


def replace_spans(
    text: str, spans: list[Span], replacement_fn: Callable[[str, int], str]
) -> str:
    """Replace each span with ``replacement_fn(kind, length)``, trimming overlap with earlier ones."""
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.end > cursor:
            parts += [
                text[cursor : span.start],
                replacement_fn(span.kind, span.end - max(cursor, span.start)),
            ]
            cursor = span.end
    return "".join([*parts, text[cursor:]])


def extract_digits(value: str) -> str:
    """Return only the ASCII digits of ``value``."""
    return re.sub("[^0-9]", "", value)


def passes_luhn(digits: str) -> bool:
    """Return whether a card number has a valid Luhn checksum."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _find_email_addresses(
    text: str, domain_pattern: re.Pattern
) -> Iterator[tuple[int, int]]:
    """Yield email offsets, matching the domain first and extending left to avoid rescanning."""
    min_start = 0
    for match in domain_pattern.finditer(text):
        start = min_start + len(
            text[min_start : match.start()].rstrip(_MAILBOX_CHARACTERS)
        )
        if start < match.start():
            yield start, match.end()
        min_start = match.end() if start < match.start() else match.start()


def _find_validated_numbers(text: str) -> Iterator[Span]:
    for match in _IP.finditer(text):
        octets = [octet.lstrip("0") or "0" for octet in match[0].split(".")]
        if all(len(octet) <= 3 and int(octet) <= 255 for octet in octets):
            yield Span("ip", *match.span(), True)
    for match in _CARD.finditer(text):
        digits = extract_digits(match[0])
        if 14 <= len(digits) <= 19 and passes_luhn(digits):
            yield Span("card", *match.span(), True)
    for match in _PHONE.finditer(text):
        if 10 <= len(extract_digits(match[0])) <= 15:
            yield Span("phone", *match.span(), True)


def _find_loose_numbers(text: str) -> Iterator[Span]:
    for match in _NUMBER.finditer(text):
        n_digits = len(extract_digits(match[0]))
        if not 7 <= n_digits <= 19:
            continue
        if _NATIONAL_ID.fullmatch(match[0]):
            kind = "national_id"
        elif _IP.fullmatch(match[0]):
            kind = "ip"
        else:
            kind = "card" if n_digits >= 13 and match[0][0].isdigit() else "phone"
        yield Span(kind, *match.span(), False)
