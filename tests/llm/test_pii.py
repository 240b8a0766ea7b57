"""Test PII detection and redaction. All names, addresses and numbers are synthetic."""

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from zoneflow.llm.pii import PRIOR, PiiDetector, estimate_reliabilities
from zoneflow.llm.pii_candidates import find_candidate_spans

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FRAGMENTS = [
    *"@@..+- ()aé😀0",
    "a.b",
    "1.2",
    ".255",
    "256",
    "+49",
    "0000000",
    "4111 1111",
    "1111",
]


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """Return the expected base spans by applying the reference regexes and validation rules."""
    spans = []
    for pii_type, pattern in PATTERNS.items():
        for match in re.finditer(pattern, text):
            digits = [int(digit) for digit in re.findall("[0-9]", match[0])]
            luhn_sum = sum(
                sum(divmod(d * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))
            )
            if (
                pii_type == "email"
                or (pii_type == "ip" and max(map(int, match[0].split("."))) <= 255)
                or (
                    pii_type == "card"
                    and 14 <= len(digits) <= 19
                    and luhn_sum % 10 == 0
                )
                or (pii_type == "phone" and 10 <= len(digits) <= 15)
            ):
                spans.append((pii_type, *match.span()))
    return sorted(spans, key=lambda span: span[1])


def generate_redaction_examples(seed: int, n_rounds: int) -> list[tuple[str, str]]:
    """Generate (original text, expected redacted text) pairs."""
    rng, pairs = random.Random(seed), []

    def fill_digits(template):
        return re.sub("#", lambda _: str(rng.randint(1, 5)), template)

    for _ in range(n_rounds):
        word = generate_text(rng, 1)
        cases = [
            ("mail", f"{word}@example.com", "[EMAIL]"),
            ("write", f"{word} [at] example [dot] org", "[EMAIL]"),
            ("host", fill_digits("192.0.2.##"), "[IP]"),
            ("host", fill_digits("2001:db8::##"), "[IP]"),
            ("call", fill_digits("(###) 555-01##"), "[PHONE]"),
            ("visa", fill_digits("4### #### #### ####"), "[CARD]"),
            ("ssn", fill_digits("###-##-####"), "[NATIONAL_ID]"),
            ("dear", f"{rng.choice(['Maria', 'Hans'])} {word.title()}", "[NAME]"),
            (
                "order",
                min((fill_digits("1" + "#" * 15) for _ in range(9)), key=base_spans),
                None,
            ),
            ("on", fill_digits("202#-0#-1#"), None),
            ("version", fill_digits("#.3##.#.####"), None),
            ("under the", "General Public License", None),
            ("digest", fill_digits("ab########cd"), None),
        ]
        for keyword, value, placeholder in cases:
            prefix, suffix = generate_text(rng, 5), generate_text(rng, 5)
            pairs.append(
                tuple(
                    f"{prefix} {keyword} {span_text} {suffix}"
                    for span_text in (value, placeholder or value)
                )
            )
    return pairs


@pytest.fixture(scope="module")
def detector(session):
    return PiiDetector.fit(
        documents(
            session,
            [text for text, _ in generate_redaction_examples(0, 30)] + EDGE_CASE_TEXTS,
        ),
        300,
    )


@settings(max_examples=1000, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), min_size=5, max_size=40).map("".join))
def test_base_spans_match_reference_patterns(text):
    assert [
        span[:3] for span in find_candidate_spans(text) if span.is_base
    ] == base_spans(text)


@pytest.mark.parametrize(
    "unit", ["a", "1", "1.", "1 ", "a@", "+1", "Aa ", "a:", " [at] ", "a.b@c"]
)
def test_repetitive_input_is_scanned_in_linear_time(unit):
    text = unit * 100_000 + " ! someone@example.org"
    assert find_candidate_spans(text)[-1] == ("email", len(text) - 19, len(text), True)


def test_reliabilities_are_recovered_without_labels():
    rng = np.random.default_rng(0)
    reliabilities = np.array([0.95, 0.85, 0.7, 0.55])
    labels = np.where(rng.random((20_000, 1)) < PRIOR, 1, -1)
    votes = np.where(rng.random((20_000, 4)) < reliabilities, labels, -labels) * (
        rng.random((20_000, 4)) < 0.7
    )
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    assert estimate_reliabilities(patterns, counts) == pytest.approx(
        reliabilities, abs=0.02
    )


def test_redacts_unseen_pii_and_preserves_hard_negatives(session, detector):
    pairs = generate_redaction_examples(1, 5) + [
        (text, text) for text in EDGE_CASE_TEXTS
    ]
    docs = documents(session, [text for text, _ in pairs])
    redacted_df = detector.redact(docs)
    assert redacted_df.columns == docs.columns
    assert [row.text for row in redacted_df.orderBy("doc_id").collect()] == [
        expected for _, expected in pairs
    ]


def test_overlapping_base_spans_are_retained_with_code_point_offsets(session):
    docs = documents(session, ["😀 10.0.0.1@example.org é"])
    untrained = PiiDetector.fit(documents(session, []))
    detections = untrained.find(docs.union(docs)).collect()
    assert [[span[:3] for span in row.spans] for row in detections] == [
        [("email", 2, 22), ("ip", 2, 10)]
    ] * 2
    assert untrained.redact(docs).first().text == "😀 [EMAIL] é"
    assert untrained.find(documents(session, [])).collect() == []


def test_detector_fitted_without_names_redacts_names_and_preserves_hard_negatives(
    session, data_root
):
    model = PiiDetector.fit(
        session.read.parquet(str(data_root / "sf0.1" / "documents.parquet"))
    )
    hard_negatives = ["it is 4111111111111112 now", "it is 4111 1111 1111 1112 now"]
    texts = [
        "Dear Maria Schmidt, hello",
        *hard_negatives,
        "word " * 400_000 + "me@example.org",
    ]
    redacted_texts = [
        row.text
        for row in model.redact(documents(session, texts)).orderBy("doc_id").collect()
    ]
    assert redacted_texts == [
        "[NAME], hello",
        *hard_negatives,
        "word " * 400_000 + "[EMAIL]",
    ]
