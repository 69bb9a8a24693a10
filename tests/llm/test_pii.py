"""All names, addresses, numbers and credentials here are synthetic test data."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from fairrent.llm import pii
from fairrent.llm.pii_labelers import LABELERS
from tests.llm.corpus import documents, make_edge_case_rows, prose
from tests.support import column, records

PII_CASES = {
    "write to ann.other@example.org today": "write to [EMAIL] today",
    "mail ann [at] example [dot] org today": "mail [EMAIL] today",
    "from 192.0.2.17, and 2001:db8::8a2e:370:7334 too": "from [IP], and [IP] too",
    "paid by 4111 1111 1111 1111.": "paid by [CARD].",
    "card 4539148803436468 is mistyped": "card [CARD] is mistyped",
    "call +1 (202) 555-0143 4539148803436467 now": "call [PHONE] [CARD] now",
    "phone: (202) 555-0178": "phone: [PHONE]",
    "IBAN DE89 3704 0044 0532 0130 00 please": "IBAN [IBAN] please",
    "my ssn is 078-05-1120": "my ssn is [SSN]",
    'set token = "9f8e7d6c5b4a39281706f5e4d3c2b1a0" here': 'set token = "[SECRET]" here',
    "Dear Mary Exampleton, hello": "Dear [NAME], hello",
    "she lives at 12 Imaginary Street now": "she lives at [ADDRESS] now",
    "\U0001f686 born 1984-02-29 there": "\U0001f686 born [BIRTHDATE] there",
}
NON_PII_TEXTS = [
    "order 9031 5521 7784 1203 has shipped",
    "the General Public License of the United States",
    "we met on 2020-05-17 and counted 1 200 300 sheep",
    "password = changeme",
    "version 300.1.2.3 of Deep Learning",
]


def is_luhn_valid(digits):
    weighted = (
        int(d) * (1 + position % 2) for position, d in enumerate(reversed(digits))
    )
    return sum(sum(map(int, str(value))) for value in weighted) % 10 == 0


def plain_spans(text):
    """Return the rule-based PII spans, using a pure-Python reference implementation."""
    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda matched, digits: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda matched, _: max(map(int, matched.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda _, digits: 13 <= len(digits) <= 19 and is_luhn_valid(digits),
        ),
        "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda _, digits: 9 <= len(digits) <= 15),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]


@pytest.fixture(scope="module")
def corpus(spark):
    texts = [*PII_CASES, *NON_PII_TEXTS, *map(prose, range(20))]
    return documents(spark, texts + make_edge_case_rows())


@pytest.fixture(scope="module")
def classifier(corpus):
    return pii.fit_classifier(corpus)


FRAGMENTS = [*"a_@. -(é", "b.c", "+1", "0000", "255.", "256", "0.9", "18"]


def test_rule_spans_match_reference_implementation():
    rng = random.Random(1)
    texts = ["".join(rng.choices(FRAGMENTS, k=30)) for _ in range(5000)]
    texts.append("a@b.c_d@e.f 001.0255.3.4.5.6.7.8")
    detected = pii.SpanClassifier({}, np.zeros(pii.FEATURE_SLOTS)).spans(
        pa.array(texts)
    )
    assert [[span[:3] for span in spans] for spans in detected] == list(
        map(plain_spans, texts)
    )
    assert {span[0] for spans in detected for span in spans} == {
        "email",
        "ip",
        "card",
        "phone",
    }


def test_estimates_labeler_reliabilities_without_labels():
    rng = np.random.default_rng(0)
    accuracies = np.linspace(0.95, 0.6, len(LABELERS))
    labels = rng.choice([-1, 1], size=(30_000, 1))
    votes = np.where(
        rng.random((30_000, len(accuracies))) < accuracies, labels, -labels
    )
    votes *= rng.random(votes.shape) < 0.6
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    assert pii.estimate_reliabilities(patterns, counts) == pytest.approx(
        accuracies, abs=0.015
    )


def test_redacts_pii_and_preserves_other_text(corpus, classifier):
    redacted_df = pii.redact(corpus, classifier)
    assert sorted(redacted_df.columns) == sorted(corpus.columns)
    assert column(redacted_df, "text") == [
        PII_CASES.get(text, text) for text in column(corpus, "text")
    ]


def test_rule_spans_are_preserved_and_flagged(corpus, classifier):
    rows = records(pii.find_spans(corpus, classifier, keep=["text", "spans"]))
    assert len(rows) == corpus.count()
    for row in rows:
        rule_spans = [
            (s["kind"], s["start"], s["end"]) for s in row["spans"] if s["by_rule"]
        ]
        assert rule_spans == plain_spans(row["text"])


def test_classifier_generalises_beyond_labelers(spark):
    rng = random.Random(1)

    def make_word():
        return "".join(rng.choices("bcdfgklmnprstuvz", k=7)).title()

    texts = [
        f"our patient {rng.choice(['Mary', 'Juan'])} {make_word()} recovered"
        for _ in range(150)
    ]
    texts += [f"visit {make_word()} {make_word()} soon" for _ in range(150)]
    texts += [
        f"our patient Dr {make_word()} {make_word()} recovered" for _ in range(50)
    ]
    model = pii.fit_classifier(documents(spark, texts), sample_size=300)
    unseen_texts = pa.array(
        ["our patient Zorba Quill recovered", "visit Zorba Quill soon"]
    )
    assert model.spans(unseen_texts) == [[("name", 12, 23, False)], []]


def test_long_character_runs_take_linear_time(classifier):
    runs = ["a" * 200_000, "7" * 200_000, "1." * 50_000 + "x", "a@b.example 192.0.2.1"]
    [spans] = classifier.spans(pa.array([" | ".join(runs)]))
    assert [span[0] for span in spans] == ["email", *["ip"] * 12_501]


def test_empty_corpus_falls_back_to_rules(spark):
    model = pii.fit_classifier(documents(spark, []))
    assert pii.find_spans(documents(spark, []), model).isEmpty()
    assert model.spans(pa.array(["a@b.example, Dear Mary Other"])) == [
        [("email", 0, 11, True)]
    ]
