"""Detect and redact personally identifiable information (PII) using weak supervision.

Strict rules match spans that are always PII. Looser patterns generate additional candidates, on
which regex, gazetteer and context labelers vote. Expectation-maximisation estimates each labeler's
reliability from their agreement across the corpus, which turns votes into probabilistic labels.
These train a logistic span classifier that also uses each span's shape and context, and that makes
the final prediction. No hand-labelled data is required.
"""

import re
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fairrent.functions.hashing import hash_to_uniform
from fairrent.llm.batches import Batches, Columns, derive_columns, map_batches
from fairrent.llm.pii_labelers import (
    ENTITY_TYPES,
    LABELERS,
    RULES,
    Candidate,
    Rule,
    Span,
    find_candidates,
)
from fairrent.llm.ragged import Ragged
from fairrent.llm.words import matches_pattern
from fairrent.runtime import materialize_as_parquet

FEATURE_SLOTS = 1 << 16
PRIOR_VOTES = 50
UNSUPPORTED_SPAN_PROBABILITY = 0.2
SPANS_SCHEMA = (
    "spans array<struct<kind: string, start: long, end: long, by_rule: boolean>>"
)

_ENTITY_TYPE_ORDER = {kind: index for index, kind in enumerate(ENTITY_TYPES)}
_PREFILTER_PATTERNS = [
    *(rule.hint for rule in RULES),
    *(entity.loose for entity in ENTITY_TYPES.values()),
]
_COMBINED_PREFILTER = "|".join(_PREFILTER_PATTERNS).replace("?P<span>", "?:")


@dataclass(frozen=True)
class SpanClassifier:
    """A logistic classifier over hashed span features, with the estimated labeler reliabilities."""

    reliabilities: dict[str, float]
    weights: np.ndarray

    def accepts(self, candidate: Candidate) -> bool:
        """Return whether the candidate's predicted probability of being PII exceeds 0.5."""
        return (
            self.weights[_extract_features(candidate, _apply_labelers(candidate))].sum()
            > 0
        )

    def spans(self, texts: pa.Array) -> list[list[tuple[str, int, int, bool]]]:
        """Return each text's (kind, start, end, by_rule) spans, sorted by entity type and start."""
        results = [[] for _ in range(len(texts))]
        for row, text, rules, kinds in _prefilter_texts(texts):
            rule_spans = {span for rule in rules for span in rule.spans(text)}
            candidates = chain.from_iterable(
                find_candidates(text, kind) for kind in kinds
            )
            predicted = _drop_nested_spans(
                rule_spans, [c.span for c in candidates if self.accepts(c)]
            )
            ordered = sorted(
                [*rule_spans, *predicted],
                key=lambda span: (_ENTITY_TYPE_ORDER[span.kind], span),
            )
            results[row] = [(*span, span in rule_spans) for span in ordered]
        return results


def fit_classifier(
    docs: DataFrame, sample_size: int = 50_000, seed: int = 0
) -> SpanClassifier:
    """Fit a span classifier on an unlabelled corpus.

    Reliabilities are estimated from all candidates, aggregated by vote pattern. The classifier is
    fitted on a hash-based sample of at most ``sample_size`` candidates, stratified evenly by entity
    type and vote pattern. A corpus without candidates yields a classifier that accepts none.
    """
    schema = (
        "doc_id long, start long, kind string, votes array<int>, features array<int>"
    )
    candidates = materialize_as_parquet(
        map_batches(docs.select("doc_id", "text"), _vote_on_candidates, schema)
    )
    # Safe to collect: at most one row per entity type and vote pattern, regardless of corpus size.
    patterns = candidates.groupBy("kind", "votes").count().toArrow()
    reliabilities = estimate_reliabilities(
        _to_vote_matrix(patterns), patterns["count"].to_numpy()
    )

    sample_key = hash_to_uniform(["doc_id", "start", "kind"], seed)
    is_sampled = sample_key * F.col("count") * len(patterns) < sample_size
    stratum_sizes = F.broadcast(docs.sparkSession.createDataFrame(patterns))
    sampled = (
        candidates.join(stratum_sizes, ["kind", "votes"])
        .where(is_sampled)
        .orderBy(sample_key, "features")
    )
    sample = sampled.limit(sample_size).select("votes", "features").toArrow()
    votes = _to_vote_matrix(sample)
    labels = np.where(
        votes.any(axis=1),
        _posterior(votes, reliabilities),
        UNSUPPORTED_SPAN_PROBABILITY,
    )
    weights = _fit_logistic(
        Ragged.from_lists(sample["features"].combine_chunks()), labels
    )
    names = [labeler.__name__ for labeler in LABELERS]
    return SpanClassifier(dict(zip(names, reliabilities.tolist())), weights)


def find_spans(
    docs: DataFrame, classifier: SpanClassifier, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the ``keep`` columns and each full text's ``spans``, sorted by entity type and start.

    All rule matches are retained and flagged ``by_rule``. The classifier adds accepted candidates
    that are not nested in another span. A null or empty text has no spans. Each input row yields
    one output row, regardless of its id, and no shuffle is needed.
    """
    return derive_columns(
        docs, lambda texts: [classifier.spans(texts)], SPANS_SCHEMA, keep
    )


def redact(docs: DataFrame, classifier: SpanClassifier) -> DataFrame:
    """Replace each span from ``find_spans`` with a tag like ``[EMAIL]``.

    All rows and columns are preserved. Overlapping spans are merged under the first span's tag.
    A null text stays null.
    """

    def mask_texts(texts: pa.Array) -> Columns:
        return [list(map(_mask, texts.to_pylist(), classifier.spans(texts)))]

    return derive_columns(docs, mask_texts, "text string", docs.columns)


def estimate_reliabilities(
    votes: np.ndarray, counts: np.ndarray, iterations: int = 200
) -> np.ndarray:
    """Estimate each labeler's accuracy when not abstaining, from vote patterns and their counts.

    Patterns with a single vote carry no agreement signal and are excluded. Each prior has the
    weight of ``PRIOR_VOTES`` votes, and estimates are clipped so no labeler is worse than chance.
    """
    has_overlap = np.count_nonzero(votes, axis=1) > 1
    votes = votes[has_overlap]
    counts = counts[has_overlap]
    reliabilities = priors = np.array(list(LABELERS.values()))
    for _ in range(iterations):
        p_positive = _posterior(votes, reliabilities)[:, None]
        correct = counts @ ((votes > 0) * p_positive + (votes < 0) * (1 - p_positive))
        estimates = (correct + PRIOR_VOTES * priors) / (
            counts @ (votes != 0) + PRIOR_VOTES
        )
        reliabilities = np.clip(estimates, 0.55, 0.99)
    return reliabilities


def _posterior(votes: np.ndarray, reliabilities: np.ndarray) -> np.ndarray:
    return _sigmoid(votes @ np.log(reliabilities / (1 - reliabilities)))


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _fit_logistic(
    features: Ragged, labels: np.ndarray, penalty: float = 0.3, iterations: int = 150
) -> np.ndarray:
    """Fit L2-regularised logistic regression on soft labels using accelerated gradient descent."""
    row_idx = features.owners()
    feature_idx = features.values
    curvature = (
        np.bincount(feature_idx, features.lengths[row_idx] / 4, FEATURE_SLOTS) + penalty
    )
    weights = lookahead = np.zeros(FEATURE_SLOTS)
    for step in range(iterations):
        errors = _sigmoid(features.sums(lookahead[feature_idx])) - labels
        gradient = (
            np.bincount(feature_idx, errors[row_idx], FEATURE_SLOTS)
            + penalty * lookahead
        )
        weights, previous = lookahead - gradient / curvature, weights
        lookahead = weights + step / (step + 3) * (weights - previous)
    return weights


def _prefilter_texts(
    texts: pa.Array,
) -> Iterator[tuple[int, str, list[Rule], list[str]]]:
    """Yield the row index, text, and applicable rules and entity types for each prefilter match."""
    rows = np.flatnonzero(matches_pattern(texts, _COMBINED_PREFILTER))
    texts = texts.take(rows)
    rule_masks = {rule: matches_pattern(texts, rule.hint) for rule in RULES}
    kind_masks = {
        kind: matches_pattern(texts, entity.loose)
        for kind, entity in ENTITY_TYPES.items()
    }
    for index, (row, text) in enumerate(zip(rows, texts.to_pylist())):
        rules = [rule for rule, mask in rule_masks.items() if mask[index]]
        yield row, text, rules, [
            kind for kind, mask in kind_masks.items() if mask[index]
        ]


def _vote_on_candidates(batches: Batches) -> Iterator[Columns]:
    for batch in batches:
        doc_ids, records = batch["doc_id"].to_pylist(), []
        for row, text, _, kinds in _prefilter_texts(batch["text"]):
            for candidate in chain.from_iterable(
                find_candidates(text, kind) for kind in kinds
            ):
                votes, (kind, start, _) = _apply_labelers(candidate), candidate.span
                records.append(
                    (
                        doc_ids[row],
                        start,
                        kind,
                        votes,
                        _extract_features(candidate, votes),
                    )
                )
        if records:
            yield [list(values) for values in zip(*records)]


def _apply_labelers(candidate: Candidate) -> list[int]:
    return [labeler(candidate) for labeler in LABELERS]


def _to_vote_matrix(table: pa.Table) -> np.ndarray:
    return (
        table["votes"].combine_chunks().flatten().to_numpy().reshape(-1, len(LABELERS))
    )


def _extract_features(candidate: Candidate, votes: list[int]) -> list[int]:
    """Return hashed feature indices for the votes and, per entity type, shape, size and context."""
    shape = re.sub(r"[^\W\d]+", "a", re.sub(r"\d", "0", candidate.text))
    span_features = [
        "any",
        f"shape {shape}",
        f"size {len(candidate.text).bit_length()}",
        f"first {candidate.words[:1]}",
        f"before {candidate.before[-1:]}",
        f"after {candidate.after[:1]}",
    ]
    names = [f"{candidate.span.kind} {feature}" for feature in span_features]
    names += [
        f"vote {labeler_idx}" for labeler_idx, vote in enumerate(votes) if vote
    ] or ["no vote"]
    return [zlib.crc32(name.encode()) % FEATURE_SLOTS for name in names]


def _drop_nested_spans(rule_spans: set[Span], accepted: list[Span]) -> Iterator[Span]:
    """Yield the accepted spans that are not contained in another span."""
    max_end = 0
    for span in sorted(
        {*rule_spans, *accepted},
        key=lambda s: (s.start, -s.end, s not in rule_spans, s.kind),
    ):
        if span.end > max_end and span not in rule_spans:
            yield span
        max_end = max(max_end, span.end)


def _mask(text: str | None, spans: list[tuple[str, int, int, bool]]) -> str | None:
    if not spans:
        return text
    parts, max_end = [], 0
    for kind, start, end, _ in sorted(spans, key=lambda span: span[1]):
        if start >= max_end:
            parts += [text[max_end:start], f"[{kind.upper()}]"]
        max_end = max(max_end, end)
    return "".join([*parts, text[max_end:]])
