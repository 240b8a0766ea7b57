"""Weak labeling functions for candidate spans, and feature extraction for the span classifier.

A labeler votes 1 (PII), -1 (not PII) or 0 (abstain). Labelers may be noisy: the reliability of
each is estimated from its agreement with the others.
"""

import re
import zlib
from dataclasses import dataclass
from functools import cached_property

from zoneflow.llm.pii_candidates import KINDS, Span, extract_digits, passes_luhn

_N_HASHED_FEATURES = 1 << 16

_CONTEXT_CHARACTERS = 40
_CUE_WINDOW_WORDS = 3

# Typical formats for each PII kind.
_TYPICAL_PATTERNS = {
    "email": re.compile(r".+[^A-Za-z][A-Za-z]{2,6}"),
    "ip": re.compile(r"(\d{1,3}\.){3}\d{1,3}|(\w+:){7}\w+|.*\d.*::.+"),
    "card": re.compile(r"\d{4}([ .-]?)\d{4}\1\d{4}\1\d{4}|\d{4}([ -]?)\d{6}\2\d{5}"),
    "phone": re.compile(
        r"\+.{9,}|\(\d+\) ?\d.{5,}|\d{3}([ .-])\d{3}\1\d{4}|0\d+([ .-]\d\d+)+"
    ),
    "national_id": re.compile(r"(?!000|666|9).+"),
}
# Dates, year ranges, decimals, amounts with thousands separators, and times of day.
_NON_PII_PATTERN = re.compile(
    r"\(?((19|20)\d\d[.-]\d\d?[.-]\d\d?( \d\d?)?|\d\d?[.-]\d\d?[.-](19|20)\d\d( \d\d?)?"
    r"|[12]\d{3} ?- ?[12]\d{3}|\d+\.\d+|[1-9]\d{0,2}([ .]\d{3}){2}|\d\d?:\d\d:\d\d)"
)

# Gazetteers: common given names and surnames; capitalised words that are not person names; major
# card network prefixes; common calling codes and top-level domains.
_PERSON_NAMES = frozenset("""
    ahmed alice ana andreas anna antonio barbara carlos carmen daniel david elizabeth emma fatima
    francisco hans isabel james jane javier jean jennifer john jose josé juan julia jürgen klaus
    laura linda lucia manuel maria marie maría mary michael michel mohammed nathalie olga patricia
    paul peter philippe pierre priya robert sabine sarah sophie stefan susan thomas ursula wei
    william wolfgang

    bernard brown chen davis dubois dupont fernández fischer garcia garcía gonzález johnson jones
    kumar lópez martin martínez meyer miller moreau müller nguyen pérez rodríguez schmidt schneider
    singh smith taylor wang weber williams wilson
    """.split())
_NON_PERSON_WORDS = frozenset("""
    agreement airport avenue bank city college commons company corporation county court creative
    department east foundation general group hotel inc institute international lake library licence
    license ltd museum national new north office park policy public republic reserved rights river
    road school service software south states station street terms the union united university
    version west
    """.split())
_CARD_PREFIXES = (
    "34",
    "35",
    "37",
    "4",
    "51",
    "52",
    "53",
    "54",
    "55",
    "6011",
    "62",
    "65",
)
_CALLING_CODES = (
    "+1",
    "+33",
    "+34",
    "+39",
    "+44",
    "+49",
    "+52",
    "+55",
    "+61",
    "+81",
    "+86",
    "+91",
)
_EMAIL_TLDS = ("com", "de", "edu", "es", "fr", "gov", "net", "org", "uk")

# Cue words that typically precede each PII kind, and those that precede non-PII numbers.
_CUES = {
    "email": "contact correo courriel email mail mailto write".split(),
    "ip": "address client host ip login server".split(),
    "card": "amex card carte credit debit kreditkarte mastercard tarjeta visa".split(),
    "phone": "call cell fax mobile phone tel telefon telephone teléfono téléphone".split(),
    "national_id": "insurance security social ssn taxpayer".split(),
    "name": "dear dr frau herr madame monsieur mr mrs ms name prof señor señora signed".split(),
}
_NON_PII_CUES = (
    "build invoice isbn item order price ref serial sku total tracking version".split()
)


@dataclass(frozen=True)
class Mention:
    """A candidate span with its matched text and its left and right context."""

    span: Span
    value: str
    before: str
    after: str

    @classmethod
    def of(cls, text: str, span: Span) -> "Mention":
        """Extract a span and its context window from ``text``."""
        before = text[max(0, span.start - _CONTEXT_CHARACTERS) : span.start]
        after = text[span.end : span.end + _CONTEXT_CHARACTERS]
        return cls(span, text[span.start : span.end], before, after)

    @cached_property
    def votes(self) -> list[int]:
        """The vote of each labeler, in :data:`LABELERS` order."""
        return [int(labeler(self)) for labeler in LABELERS]

    def features(self) -> list[int]:
        """Return indices of vote features, and of hashed shape and context ones that generalise."""
        kind = self.span.kind
        shape = re.sub(r"[^\W\d]+", "a", re.sub(r"\d", "9", self.value))
        feature_names = [
            "bias",
            f"kind {kind}",
            f"shape {shape}",
            *(f"holds {kind} {word}" for word in _extract_words(self.value)),
            *(f"follows {kind} {word}" for word in _extract_words(self.before)[-2:]),
            *(f"precedes {kind} {word}" for word in _extract_words(self.after)[:1]),
        ]
        vote_features = (
            vote_feature_index(kind, i, vote)
            for i, vote in enumerate(self.votes)
            if vote
        )
        return [
            *vote_features,
            *(zlib.crc32(name.encode()) % _N_HASHED_FEATURES for name in feature_names),
        ]


def vote_feature_index(kind: str, labeler_index: int, vote: int) -> int:
    """Return the feature index of a labeler's vote on a kind, outside the hashed feature range."""
    return (
        _N_HASHED_FEATURES
        + 2 * (KINDS.index(kind) * len(LABELERS) + labeler_index)
        + (vote > 0)
    )


def strict_format(mention: Mention) -> int:
    """Regex labeler: vote on whether the value passes the validation for its kind."""
    if mention.span.is_base:
        return 1
    if mention.span.kind == "card":
        return 1 if passes_luhn(extract_digits(mention.value)) else -1
    return -1 if mention.span.kind == "ip" and "." in mention.value else 0


def usual_shape(mention: Mention) -> int:
    """Regex labeler: vote for the kind's typical format, and against dates and amounts."""
    if _NON_PII_PATTERN.fullmatch(mention.value):
        return -1
    if (pattern := _TYPICAL_PATTERNS.get(mention.span.kind)) is None:
        return 0
    if not pattern.fullmatch(mention.value):
        return -(mention.span.kind != "phone")
    # False positives also match the typical format, so abstain if validation failed.
    return strict_format(mention) >= 0


def inside_a_code(mention: Mention) -> int:
    """Regex labeler: vote against values embedded in a longer token, such as a hash digest."""
    return -(mention.before[-1:].isalnum() or mention.after[:1].isalnum())


def known_affix(mention: Mention) -> int:
    """Gazetteer labeler: vote for values with a known TLD, card prefix or calling code."""
    if mention.span.kind == "email":
        return mention.value.lower().endswith(_EMAIL_TLDS)
    prefixes = {"card": _CARD_PREFIXES, "phone": _CALLING_CODES}
    return mention.value.startswith(prefixes.get(mention.span.kind, ()))


def known_name(mention: Mention) -> int:
    """Gazetteer labeler: vote for known person names, and against names with non-person words."""
    words = _extract_words(mention.value)
    if mention.span.kind == "name" and not _NON_PERSON_WORDS.isdisjoint(words):
        return -1
    return not _PERSON_NAMES.isdisjoint(words)


def announcing_word(mention: Mention) -> int:
    """Context labeler: vote on whether the nearest cue word indicates this kind or non-PII."""
    title = _extract_words(mention.value)[:1] if mention.span.kind == "name" else []
    for word in reversed(_extract_words(mention.before)[-_CUE_WINDOW_WORDS:] + title):
        if word in _CUES[mention.span.kind]:
            return 1
        if word in _NON_PII_CUES:
            return -1
    return 0


def beside_a_unit(mention: Mention) -> int:
    """Context labeler: vote against values preceded by a currency sign or followed by a unit."""
    unit_match = re.match(
        r" ?(€|(bytes|eur|kg|km|ms|usd)\b)", mention.after, re.IGNORECASE
    )
    return -bool(unit_match or mention.before.endswith(("$", "£", "€")))


LABELERS = (
    strict_format,
    usual_shape,
    inside_a_code,
    known_affix,
    known_name,
    announcing_word,
    beside_a_unit,
)
N_FEATURES = _N_HASHED_FEATURES + 2 * len(KINDS) * len(LABELERS)


def _extract_words(text: str) -> list[str]:
    return re.findall(r"[^\W\d_]+", text.lower())
