import re
from hashlib import sha256
from random import Random

import numpy as np
import pytest

from keepstep.llm import queries
from keepstep.llm.label_model import fit_reliabilities
from keepstep.llm.pii import detect_pii
from tests.llm.corpus import to_multiset, documents, edge_case_rows

# All names, numbers and addresses in this file are synthetic test data.
FRAGMENTS = [
    *"0 1 25 255 256 007 . . . - + @ ( ) a B _ % é 𝔘 ٣".split(),
    *(
        " ",
        " ",
        "\n",
        "4111 1111 1111 1111",
        "4111111111111112",
        "10.0.0.1",
        "x@y.zz",
        "+1 (202) 555-0100",
    ),
]
PII_CASES = [
    ("My name is {}.", "Anna Schmidt", "name"),
    ("Dear {}, thank you", "Maria Garcia", "name"),
    ("please call {} today", "(202) 555-0143", "local_phone"),
    ("her ssn: {}", "123-45-6789", "national_id"),
    ("transfer to {} now", "DE89 3704 0044 0532 0130 00", "iban"),
    ("write to {} soon", "kim [at] example [dot] org", "spelled_email"),
    ("they live at {} now", "12 Made Up Street", "address"),
]
NON_PII_TEXTS = [
    "the General Public License",
    "order 1234567890123",
    "version 1.2.3.999",
    "serial 000-00-0000",
    "Ha Ha",
]


def extract_digits(match):
    return [int(digit) for digit in re.findall("[0-9]", match[0])]


def passes_luhn(digits):
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda match: True),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda match: max(map(int, match[0].split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda match: 14 <= len(extract_digits(match)) <= 19
        and passes_luhn(extract_digits(match)),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 10 <= len(extract_digits(match)) <= 15,
    ),
}


def reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        if kind != "email" or "@" in text
        for match in filter(is_valid, re.finditer(pattern, text))
    ]
    return [
        "{}:{}:{}".format(*span) for span in sorted(spans, key=lambda span: span[1])
    ]


def test_base_spans_match_brute_force(spark, sample_texts, tmp_path):
    rng = Random(11)
    fuzz_texts = ["".join(rng.choices(FRAGMENTS, k=40)) for _ in range(1500)]
    rows = sample_texts + edge_case_rows() + list(enumerate(fuzz_texts, 10_000))
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    result = queries.personal_data(spark, str(tmp_path))
    assert result.schema.simpleString() == (
        "struct<doc_id:bigint,n_email:bigint,n_ip:bigint,n_card:bigint,n_phone:bigint,base_sha256:string,spans:string>"
    )

    def build_expected_row(doc_id, spans):
        counts = (
            sum(span.startswith(f"{kind}:") for span in spans)
            for kind in REFERENCE_RULES
        )
        return doc_id, *counts, sha256(",".join(spans).encode()).hexdigest()

    actual = result.collect()
    assert to_multiset(row[:-1] for row in actual) == to_multiset(
        build_expected_row(doc_id, reference_spans(text or "")) for doc_id, text in rows
    )
    detected_spans = {row.doc_id: set(row.spans.split(",")) - {""} for row in actual}
    assert all(
        detected_spans[doc_id] >= set(reference_spans(text))
        for doc_id, text in enumerate(fuzz_texts, 10_000)
    )
    assert (
        sum(
            detected_spans[doc_id] != set(reference_spans(text))
            for doc_id, text in sample_texts
        )
        <= len(sample_texts) / 200
    )


def test_classifier_adds_pii_spans_without_false_positives(spark, sample_texts):
    texts = (
        [template.format(value) for template, value, _ in PII_CASES]
        + NON_PII_TEXTS
        + ["call +1 (202) 555-0143"]
    )
    rows = sample_texts + list(enumerate(texts, 10_000))
    actual = (
        detect_pii(documents(spark, rows))
        .where("doc_id >= 10000")
        .orderBy("doc_id")
        .collect()
    )
    spans = [
        [(text[span.start : span.stop], span.kind) for span in row.spans]
        for text, row in zip(texts, actual)
    ]
    expected = [[(value, kind)] for _, value, kind in PII_CASES] + [[]] * len(
        NON_PII_TEXTS
    )
    assert spans == [*expected, [("+1 (202) 555-0143", "phone")]]


def test_handles_long_repetitive_texts_and_many_matches(spark):
    texts = [
        "1 " * 100_000,
        "a" * 200_000 + "@",
        "a@" + "b." * 100_000,
        "9" * 200_000,
        "a@b.cc " * 20_000,
    ]
    span_counts = (
        detect_pii(documents(spark, enumerate(texts)))
        .orderBy("doc_id")
        .selectExpr("size(spans)")
    )
    assert [row[0] for row in span_counts.collect()] == [0, 0, 1, 0, 20_000]


@pytest.mark.parametrize("rows", [[], [(1, "nothing here")]])
def test_input_without_candidates_returns_no_spans(spark, rows):
    assert detect_pii(documents(spark, rows)).collect() == [
        (doc_id, []) for doc_id, _ in rows
    ]


def test_expectation_maximisation_distinguishes_reliable_labelers_from_noise():
    rng = np.random.default_rng(12)
    true_labels = np.where(rng.random(50_000) < 0.3, 1, -1)
    accuracies = np.array([0.97, 0.9, 0.8, 0.5, 0.5])
    votes = np.where(rng.random((50_000, 5)) < accuracies, 1, -1) * true_labels[:, None]
    votes *= rng.random(votes.shape) < 0.7
    patterns, pattern_indices, counts = np.unique(
        votes, axis=0, return_inverse=True, return_counts=True
    )
    posteriors, reliabilities = fit_reliabilities(
        patterns, np.zeros(len(patterns), int), counts, counts < 0
    )
    estimated_accuracies = reliabilities[:, 1, 2] / (
        reliabilities[:, 1, 2] + reliabilities[:, 1, 0]
    )
    assert estimated_accuracies == pytest.approx(accuracies, abs=0.06)
    model_predictions = posteriors[pattern_indices] > 0.5
    majority_predictions = votes.sum(axis=1) > 0
    assert (model_predictions == (true_labels > 0)).mean() > (
        majority_predictions == (true_labels > 0)
    ).mean() + 0.05
