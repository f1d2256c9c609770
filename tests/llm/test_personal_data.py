"""Tests for PII detection. All names, addresses, numbers and credentials here are synthetic."""

import hashlib
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyard.llm import personal_data, queries, weak_supervision
from tallyard.llm.span_labelers import PII_KINDS, find_candidates
from tests.llm.corpora import make_docs_df, random_text, with_conflicting_columns


def extract_digits(span: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", span)]


def is_card(span: str) -> bool:
    luhn_doubled = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)
    terms = [
        luhn_doubled[digit] if i % 2 else digit
        for i, digit in enumerate(extract_digits(span)[::-1])
    ]
    return 16 <= len(terms) <= 19 and sum(terms) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda span: True),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda span: max(map(int, span.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda span: 8 <= len(extract_digits(span)) <= 15,
    ),
}
FRAGMENTS = [
    *"a@.-+ ()é😀٣0",
    "255",
    "256",
    "1.2",
    "0007",
    "b.c",
    "@x.y",
    "4111 1111 1111 1111",
]


def find_reference_pii_spans(text: str) -> list[tuple]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@settings(max_examples=2_000, deadline=None, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_linear_time_searches_match_reference_regexes(text):
    actual = [
        (PII_KINDS[c.kind].name, c.start, c.end)
        for c in find_candidates(text)
        if c.passes_rule
    ]
    assert actual == find_reference_pii_spans(text)


def test_em_recovers_labeler_accuracies():
    rng = np.random.default_rng(3)
    accuracies = np.array([0.95, 0.8, 0.7, 0.6])
    labels = np.where(rng.random((50_000, 1)) < 0.3, 1, -1)
    is_correct = rng.random((50_000, 4)) < accuracies
    has_vote = rng.random((50_000, 4)) < 0.7
    votes = labels * np.where(is_correct, 1, -1) * has_vote
    estimate = weak_supervision.estimate_accuracies(
        *np.unique(votes, axis=0, return_counts=True)
    )
    assert estimate == pytest.approx(accuracies, abs=0.02)
    model_correct = (weak_supervision.compute_posteriors(votes, estimate) > 0.5) == (
        labels[:, 0] > 0
    )
    assert (
        model_correct.mean()
        > np.mean((votes.sum(axis=1) > 0) == (labels[:, 0] > 0)) + 0.02
    )


def test_sample_documents(spark, sample_dir):
    texts = dict(
        queries.read_table(spark, sample_dir, "documents")[["doc_id", "text"]].collect()
    )
    result = queries.personal_data_spans(spark, sample_dir).collect()
    assert len(result) == len(texts)
    for row in result:
        text = texts[row.doc_id]
        base_spans = [
            ":".join(map(str, span)) for span in find_reference_pii_spans(text)
        ]
        assert (
            row.base_sha256 == hashlib.sha256(",".join(base_spans).encode()).hexdigest()
        )
        assert row[1:5] == tuple(
            sum(kind in span for span in base_spans) for kind in REFERENCE_RULES
        )
        spans = row.spans.split(",") if row.spans else []
        assert spans[: len(base_spans)] == base_spans
        assert len(spans) - len(base_spans) == len(
            re.findall('(?i:token) = "|AKIA', text)
        )


def test_classifier_detects_extra_pii_and_ignores_lookalikes(spark, rng):
    cases = [
        ("please call {} today", "(202) 555-0143", "local_phone"),
        ("her ssn is {} there", "123-45-6789", "national_id"),
        ("write to {} soon", "jo [at] example [dot] com", "masked_email"),
        ("signed by {} in ink", "Maria Quellmann", "name"),
        ("we met {} there", "Dr. Zorvath", "name"),
        ("amex card {} expired", "3782 822463 10005", "short_card"),
        ('password = "{}" works', "f3a9c1d27be84f60a1c5d9e7", "secret"),
        ("client {} left", "2001:db8:85a3::8a2e:370:7334", "ipv6"),
        ("see order {} today", "2025550143", None),
        ("in commit {} we", "f3a9c1d27be84f60a1c5d9e7", None),
        ("part {} broke", "000-45-6789", None),
        ("over {} at dawn", "Green Valley", None),
        ("isbn {} sold", "9780306406158", None),
        ("at {} sharp", "12:30:45:10", None),
    ] * 5
    texts = [
        f"{random_text(rng, 12)} {template.format(span)} {random_text(rng, 12)}"
        for template, span, _ in cases
    ]
    for row in personal_data.find_personal_data(
        make_docs_df(spark, enumerate(texts))
    ).collect():
        _, span_text, kind = cases[row.doc_id]
        actual = [
            (texts[row.doc_id][span.start : span.end], span.kind) for span in row.spans
        ]
        assert actual == ([(span_text, kind)] if kind else [])


def test_handles_edge_case_rows(spark):
    adversarial_text = " x ".join(
        unit * 200_000 for unit in ("a", "1", "1 ", "-", "A", "a.")
    )
    rows = [(1, None), (2, ""), (None, "😀 a@b.co"), (3, "8.8.8.8"), (3, "8.8.8.8")]
    docs = with_conflicting_columns(
        make_docs_df(spark, [*rows, (4, f"{adversarial_text} a@b.co")])
    )
    result = personal_data.find_personal_data(docs).orderBy("doc_id").collect()
    assert [(row.doc_id, [span[:3] for span in row.spans]) for row in result] == [
        (None, [("email", 2, 8)]),
        (1, []),
        (2, []),
        *[(3, [("ip", 0, 7)])] * 2,
        (4, [("email", len(adversarial_text) + 1, len(adversarial_text) + 7)]),
    ]
    assert personal_data.find_personal_data(make_docs_df(spark, [])).collect() == []
