"""Test that rule-based PII spans match reference regexes and weak supervision finds the rest.

Every name, number, address and key in this file is synthetic.
"""

import random
import re
from hashlib import sha256

import numpy as np
import pytest

from tests.llm.corpora import documents, sample_rows, with_conflicting_columns
from tillhouse.llm import queries
from tillhouse.llm.personal_data.labelers import ENTITY_TYPES, LABELERS
from tillhouse.llm.personal_data.patterns import find_rule_based_spans
from tillhouse.llm.personal_data.scan import find_personal_data, fit_span_model
from tillhouse.llm.personal_data.weak_supervision import (
    estimate_accuracies,
    fit_classifier,
)

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def brute_force_pii_spans(text: str) -> list[tuple]:
    def is_valid(kind: str, match: str) -> bool:
        digits = [int(char) for char in match if char.isdigit()]
        luhn_digits = "".join(
            str(digit * (1 + n % 2)) for n, digit in enumerate(reversed(digits))
        )
        if kind == "ip":
            return max(map(int, match.split("."))) <= 255
        if kind == "card":
            return 16 <= len(digits) <= 19 and sum(map(int, luhn_digits)) % 10 == 0
        return kind == "email" or 8 <= len(digits) <= 15

    return [
        (kind, *match.span())
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(kind, match[0])
    ]


def test_rule_based_spans_match_brute_force_on_random_text():
    rng = random.Random(0)
    fragments = [
        *"@..--+  ()\n𝒳_",
        "a",
        "b.c",
        "1",
        "25",
        "256",
        "007",
        ".1.2",
        "4111111111111111",
        "+49 30",
    ]
    seen_kinds = set()
    for _ in range(20_000):
        text = "".join(rng.choices(fragments, k=rng.randint(0, 14)))
        assert find_rule_based_spans(text) == brute_force_pii_spans(text), text
        seen_kinds.update(span.kind for span in find_rule_based_spans(text))
    assert seen_kinds == set(REFERENCE_PATTERNS)


def test_recovers_simulated_labeler_accuracies():
    rng = np.random.default_rng(0)
    labels = np.where(rng.random(40_000) < 0.35, 1, -1)[:, None]
    accuracies = np.linspace(0.95, 0.6, len(LABELERS))
    shape = (len(labels), len(LABELERS))
    votes = np.where(rng.random(shape) < accuracies, labels, -labels) * (
        rng.random(shape) < 0.5
    )
    estimated = estimate_accuracies(*np.unique(votes, axis=0, return_counts=True))
    assert estimated == pytest.approx(accuracies, abs=0.02)

    features = np.hstack(
        [votes, rng.random(labels.shape) < np.where(labels > 0, 0.8, 0.2)]
    )
    weights = fit_classifier(
        *np.unique(features, axis=0, return_counts=True), estimated
    )
    is_correct = np.sign(weights[0] + features @ weights[1:]) == labels[:, 0]
    assert weights[-1] > 0
    assert (
        is_correct.mean()
        > (np.sign(votes.sum(axis=1) - 0.5) == labels[:, 0]).mean() + 0.02
    )


def test_masks_pii_and_preserves_other_text(spark):
    non_pii_texts = [
        "Your order 4123456789012345 left New York on 01.02.2020 with 12 Large Boxes.",
        "See commit 9c8b45435718dcc700c184a7e303cdc64c6a8f7f of the General Public License.",
        "Call 000-000-0000 between 10-12. Anna Anna Anna. Prices rose in 1999-2004.",
        *("a" * 300_000, "1" * 300_000 + ".1.1.1", "a@" * 100_000, "Aa " * 50_000, ""),
    ]
    cases = {
        "𝒳 jo@example.org, 10.0.0.1, 4111 1111 1111 1111": "𝒳 [EMAIL], [IP], [CARD]",
        "call +1 (555) 010-0199 or (555) 010-0142": "call [PHONE] or [LOCAL_PHONE]",
        "write to jo [at] example [dot] org today": "write to [MASKED_EMAIL] today",
        "a note from Jane Doe, born 03.04.1980": "a note from [NAME], born [BIRTH_DATE]",
        "ask Dr. Quill Vantage at 12 Maple Street": "ask Dr. [NAME] at [ADDRESS]",
        "ssn 078-05-1120, IBAN GB82 WEST 1234 5698 7654 32": "ssn [NATIONAL_ID], IBAN [ACCOUNT]",
        'token = "f9a72c3d4e5f60718293a4b5c6d7e8f9"': 'token = "[SECRET]"',
        **dict(zip(non_pii_texts, non_pii_texts)),
        None: "",
    }
    rows = [*enumerate(cases), (0, next(iter(cases)))]
    docs_df = with_conflicting_columns(
        documents(spark, [*rows, (None, "x@example.org")])
    )
    result_df = find_personal_data(docs_df, fit_span_model(docs_df)).select(
        "doc_id", "masked_text"
    )
    assert sorted(map(tuple, result_df.collect())) == sorted(
        (n, cases[text]) for n, text in rows
    )


def test_masks_long_secrets_and_spelled_out_emails(spark):
    # The keys and the email address are synthetic.
    keys = ("sk-" + "a7f3d9" * 21, "sk-" + "b82" * 50_000, "sk-" + "c" * 200 + "94")
    cases = {f'token = "{key}"': 'token = "[SECRET]"' for key in keys}
    cases["Email me: jane at example.com"] = "Email me: [MASKED_EMAIL]"
    docs_df = documents(spark, enumerate(cases))
    result_rows = sorted(find_personal_data(docs_df, fit_span_model(docs_df)).collect())
    assert [row.masked_text for row in result_rows] == list(cases.values())


@pytest.mark.parametrize("at", [" at ", "[at]", "(at)", " [at) ", "(at]"])
@pytest.mark.parametrize("dot", [".", " dot ", "[dot]", " (dot) "])
def test_prefilter_accepts_all_obfuscated_email_variants(at, dot):
    entity_type = next(
        entity_type
        for entity_type in ENTITY_TYPES
        if entity_type.name == "masked_email"
    )
    text = f"jane{at}example{dot}com"
    assert re.fullmatch(entity_type.pattern, text) and entity_type.worth_searching(text)


def test_empty_input(spark):
    empty_df = documents(spark, [])
    assert find_personal_data(empty_df, fit_span_model(empty_df)).isEmpty()


def test_query_on_sample_data(spark, data_root):
    texts = {
        row["doc_id"]: row["text"]
        for row in sample_rows(data_root, "documents", "sf0.01")
    }
    rows = queries.personal_data(spark, str(data_root / "sf0.01")).collect()
    assert len(rows) == len(texts)
    for row in rows:
        spans = brute_force_pii_spans(texts[row.doc_id])
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert row.base_sha256 == sha256(
            serialized_spans.encode()
        ).hexdigest() and row.spans.startswith(serialized_spans)
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in spans) for kind in REFERENCE_PATTERNS
        ]
        assert not row.spans or re.search("[0-9]", texts[row.doc_id])
