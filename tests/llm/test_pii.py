"""Tests for PII detection against a Python regex reference. All names, numbers and keys are fake."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql.functions import col, size

from tamis.llm import pii, queries
from tamis.llm.weak_supervision import fit_classifier, fit_label_model
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    corpus,
    load_sample_texts,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, data_dir, get_physical_plan

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _is_valid(pii_type: str, value: str) -> bool:
    digits = [int(digit) for digit in re.findall("[0-9]", value)][::-1]
    if pii_type == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    if pii_type == "card":
        luhn_sum = sum(digits[::2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[1::2]
        )
        return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return pii_type == "email" or 10 <= len(digits) <= 15


def _find_expected_base_spans(text: str | None) -> list[tuple]:
    spans = [
        (pii_type, *match.span())
        for pii_type, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if _is_valid(pii_type, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def _detect_spans(spark, texts: list, is_base: bool) -> list[list[tuple]]:
    rows = sorted(pii.find_personal_data(corpus(spark, enumerate(texts))).collect())
    return [
        [tuple(span[:3]) for span in row.spans if span.is_base == is_base]
        for row in rows
    ]


def test_personal_data_query_returns_base_spans_and_secrets(spark):
    texts = load_sample_texts("sf0.01")
    rows = queries.personal_data(spark, data_dir("sf0.01")).collect()
    assert len(rows) == len(texts)
    for doc_id, *counts, digest, spans in rows:
        base_spans = _find_expected_base_spans(texts[doc_id])
        serialized_spans = [":".join(map(str, span)) for span in base_spans]
        assert counts == [
            sum(span[0] == pii_type for span in base_spans) for pii_type in PATTERNS
        ]
        assert digest == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        secret_matches = re.finditer("[0-9a-f]{40}", texts[doc_id])
        secret_spans = [
            f"secret:{match.start()}:{match.end()}" for match in secret_matches
        ]
        assert set(filter(None, spans.split(","))) == {*serialized_spans, *secret_spans}


def test_base_spans_match_reference_on_fuzzed_input(spark):
    fragments = [
        *"a@..--  +(9)_😀\n\x01",
        "a@b.c",
        "1.2.3.4",
        "255.",
        "256",
        "007",
        "+1 (555) 010-",
    ]
    fragments += ["4111 1111 1111 1111", "0000000", "12345"]
    rng = random.Random(1)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(3000)]
    expected = [_find_expected_base_spans(text) for text in texts]
    assert {span[0] for spans in expected for span in spans} == set(PATTERNS)
    assert _detect_spans(spark, texts, is_base=True) == expected


def test_long_inputs_avoid_stack_overflow_and_quadratic_time(spark):
    n = 200_000
    texts = [
        "a" * n + " @",
        "1" * n,
        "1 " * n,
        "+1" + " " * n,
        "a." * n + "@",
        "x@" + "b." * n,
    ]
    *no_matches, long_email, many_emails = _detect_spans(
        spark, [*texts, "é a@b.c " * 20_000], is_base=True
    )
    assert no_matches == [[]] * 5 and long_email == [("email", 0, 2 * n + 1)]
    assert many_emails == [("email", 8 * i + 2, 8 * i + 7) for i in range(20_000)]


def test_classifier_adds_spans_when_labeling_functions_agree(spark):
    cases = {
        "My name is Maria Quenby.": ("name", "Maria Quenby"),
        "Dear John Farlow, hello": ("name", "John Farlow"),
        "SSN: 219-09-9999": ("ssn", "219-09-9999"),
        "call (555) 010-4477 now": ("phone", "(555) 010-4477"),
        "to jo [at] example [dot] org": ("email", "jo [at] example [dot] org"),
        "IBAN DE00 1234 5678 9012 3456 78.": ("iban", "DE00 1234 5678 9012 3456 78"),
        "ship to 12 Quince Street today": ("address", "12 Quince Street"),
        f'token = "{"0a1b" * 10}"': ("secret", "0a1b" * 10),
        f"commit {'0a1b' * 10}": None,
        "the Apache License and Thomas University": None,
        "order 000-12-3456 of 3 Large Boxes": None,
        "card 4111 1111 1111 1112": None,
        "+1 (555) 010-4477": None,
    }
    detected = _detect_spans(spark, list(cases), is_base=False)
    actual = [
        [(pii_type, text[start:end]) for pii_type, start, end in spans]
        for text, spans in zip(cases, detected)
    ]
    assert actual == [[case] if case else [] for case in cases.values()]


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(3)
    true_accuracies = np.array([0.95, 0.9, 0.75, 0.6, 0.6])
    y_true = rng.choice([-1, 1], (20_000, 1))
    is_correct, has_voted = rng.random((2, 20_000, 5)) < np.array(
        [[true_accuracies], [[0.8] * 5]]
    )
    votes = y_true * np.where(is_correct, 1, -1) * has_voted
    patterns, inverse, counts = np.unique(
        votes, axis=0, return_inverse=True, return_counts=True
    )
    accuracies, probabilities = fit_label_model(patterns, counts)
    assert accuracies == pytest.approx(true_accuracies, abs=0.08)
    y_pred = np.sign(patterns @ fit_classifier(patterns, probabilities, counts))[
        inverse
    ]
    majority_vote = np.sign(votes.sum(axis=1) + 0.5)
    assert (
        np.mean(y_pred == y_true.ravel())
        > np.mean(majority_vote == y_true.ravel()) + 0.03
    )


def test_redaction_covers_overlapping_spans(spark):
    documents = corpus(spark, {1: "é a@b.c, +49 1.2.3.4 5678!", 2: None, 3: "plain"})
    annotated_df = documents.join(pii.find_personal_data(documents), "doc_id")
    redacted_df = annotated_df.select(pii.redact_spans(col("text"), col("spans")))
    assert_rows_equal(redacted_df, [("é [EMAIL], [PHONE][IP]!",), (None,), ("plain",)])


def test_redaction_preserves_rows_and_columns(spark):
    expected_texts = {text: text for text in EDGE_CASE_TEXTS}
    expected_texts["é a@b.c, SSN: 219-09-9999"] = "é [EMAIL], SSN: [SSN]"
    rows = [(doc_id, text) for text in expected_texts for doc_id in (1, 1, None)]
    documents = with_conflicting_columns(corpus(spark, rows))
    redacted_df = pii.redact_personal_data(documents)
    assert redacted_df.columns == documents.columns
    assert_rows_equal(
        redacted_df.select("doc_id", "text"),
        [(doc_id, expected_texts[text]) for doc_id, text in rows],
    )
    assert not re.search(
        "Python|Pandas|Arrow|SortMergeJoin|HashJoin", get_physical_plan(redacted_df)
    )
    assert_rows_equal(pii.redact_personal_data(corpus(spark, [])), [])


def test_detection_handles_edge_cases_without_python_udfs(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), (9, "a@b.c"), (9, "a@b.c"), (None, "a@b.c")]
    documents = with_conflicting_columns(corpus(spark, rows))
    spans_df = pii.find_personal_data(documents)
    assert_rows_equal(
        spans_df.select("doc_id", size("spans")),
        [(doc_id, int(text == "a@b.c")) for doc_id, text in rows],
    )
    plans = get_physical_plan(spans_df) + get_physical_plan(
        documents.select(pii.candidates(col("text")))
    )
    assert not re.search("Python|Pandas|Arrow", plans)
    assert_rows_equal(pii.find_personal_data(corpus(spark, [])), [])
