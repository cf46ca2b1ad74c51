"""Tests for PII detection and masking. All names, numbers, addresses and keys are synthetic."""

import hashlib
import re
import time

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import create_documents_df, sort_rows, make_edge_case_rows
from wearcast.llm import jobs
from wearcast.llm.pii import PiiModel
from wearcast.llm.pii_candidates import find_candidates
from wearcast.llm.weak_supervision import estimate_reliabilities
from wearcast.sources.storage import Location

MASKING_CASES = {
    "é😀 write to a.b@mail.example.org.": "é😀 write to <EMAIL>.",
    "from 10.20.30.40, not 300.1.1.1": "from <IP>, not 300.1.1.1",
    "paid 4111 1111 1111 1111 for order 9999999999999999": "paid <CARD> for order 9999999999999999",
    "+1 (555) 010-9999 or call 555-010-8888": "<PHONE> or call <PHONE>",
    "try jane [at] example [dot] com": "try <EMAIL>",
    "Ask Mary Smith at the Grand Hotel": "Ask <NAME> at the Grand Hotel",
    "ssn 123-45-6789, iban DE89 3704 0044 0532 0130 00": "ssn <SSN>, iban <IBAN>",
    'token = "a1b2c3d4e5f6a7b8c9d0e1f2"': 'token = "<SECRET>"',
    "see commit a1b2c3d4e5f6a7b8c9d0e1f2": "see commit a1b2c3d4e5f6a7b8c9d0e1f2",
    "lives at 12 Long Meadow Lane": "lives at <ADDRESS>",
}
FRAGMENTS = [
    "@",
    ".",
    "-",
    " ",
    "+",
    "(",
    "_",
    "é",
    "a",
    "b.c",
    "0",
    "25",
    "256",
    "1.2",
    "0000000",
    "4111",
    "x" * 70,
]


def reference_base_spans(text):
    def extract_digits(value):
        return [int(char) for char in value if char.isdigit()]

    def is_luhn_valid(value):
        return (
            sum(
                sum(divmod(d * (1 + n % 2), 10))
                for n, d in enumerate(reversed(extract_digits(value)))
            )
            % 10
            == 0
        )

    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            "ip",
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        (
            "card",
            r"[0-9]([ -]?[0-9])+",
            lambda value: 12 <= len(extract_digits(value)) <= 19
            and is_luhn_valid(value),
        ),
        (
            "phone",
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    ]
    spans = [
        (kind, *m.span())
        for kind, pattern, is_valid in rules
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@settings(max_examples=1000, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), min_size=5, max_size=40).map("".join))
def test_base_spans_match_reference_regexes(text):
    assert [
        span[:3] for span in find_candidates(text) if span.base
    ] == reference_base_spans(text)


@pytest.mark.parametrize("unit", ["a", "7", "1.", "a@", "+1", "1 ", "a1", "Ab "])
def test_repetitive_input_does_not_cause_quadratic_runtime(unit):
    start_time = time.process_time()
    find_candidates(f"@ 1 {unit * 100_000}")
    assert time.process_time() - start_time < 10


def test_estimates_reliabilities_without_ground_truth():
    rng = np.random.default_rng(0)
    true_reliabilities = np.array([0.95, 0.85, 0.7, 0.55])
    labels = np.where(rng.random((20_000, 1)) < 0.35, 1, -1)
    votes = np.where(rng.random((20_000, 4)) < true_reliabilities, labels, -labels) * (
        rng.random((20_000, 4)) < 0.7
    )
    estimated = estimate_reliabilities(
        *np.unique(votes, axis=0, return_counts=True), prior_share=0
    )
    np.testing.assert_allclose(estimated, true_reliabilities, atol=0.02)


def test_redact_masks_pii_and_preserves_other_data(spark):
    docs_df = create_documents_df(
        spark, [*enumerate(MASKING_CASES), *make_edge_case_rows()]
    )
    model = PiiModel.fit(docs_df)
    expected_df = create_documents_df(
        spark, [*enumerate(MASKING_CASES.values()), *make_edge_case_rows()]
    )
    assert sort_rows(model.redact(docs_df).collect()) == sort_rows(
        expected_df.collect()
    )
    assert len(set(model.reliabilities.values())) > 1


def test_model_fit_on_empty_table_falls_back_to_voting(spark):
    model = PiiModel.fit(create_documents_df(spark, []))
    assert model.annotate(create_documents_df(spark, [])).collect() == []
    assert {text: model.mask(text) for text in MASKING_CASES} == MASKING_CASES


def test_pii_job_includes_base_spans_in_output(spark, tmp_path):
    rows = list(
        enumerate(
            [*MASKING_CASES, " ; ".join(MASKING_CASES), "+411111111117@a.bc", None, ""]
        )
    )
    create_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    for row, (_, text) in zip(
        sorted(jobs.pii_spans(spark, str(tmp_path)).collect()), rows, strict=True
    ):
        base_spans = [
            ":".join(map(str, span)) for span in reference_base_spans(text or "")
        ]
        assert row[1:5] == tuple(
            sum(s.startswith(kind) for s in base_spans)
            for kind in ("email", "ip", "card", "phone")
        )
        assert (
            row.base_sha256 == hashlib.sha256(",".join(base_spans).encode()).hexdigest()
        )
        assert [
            span for span in row.spans.split(",") if span in base_spans
        ] == base_spans


def test_save_and_load_preserves_spans_and_threshold(spark, tmp_path):
    docs_df = create_documents_df(spark, list(enumerate(MASKING_CASES)))
    model_dir = Location(spark, str(tmp_path / "model"))
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    strict_model = PiiModel.fit(docs_df, threshold=1.0)
    strict_model.save(model_dir)
    assert list(map(PiiModel.load(model_dir).find, MASKING_CASES)) == list(
        map(strict_model.find, MASKING_CASES)
    )
    for row, text in zip(
        sorted(jobs.pii_spans(spark, str(tmp_path), model_dir.path).collect()),
        MASKING_CASES,
        strict=True,
    ):
        assert row.spans == ",".join(
            ":".join(map(str, span)) for span in reference_base_spans(text)
        )
