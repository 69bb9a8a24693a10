"""Score documents by their marginal likelihood under a unigram model of subword pieces.

The pieces come from a fixed, published vocabulary. Their scores provide the initial values and the
prior for probabilities that are fitted to the corpus by expectation-maximisation.

Pieces never span a space, so a document's lattice is a chain of word lattices, and each distinct
word in the corpus is scored once. Scores for the most frequent words are broadcast. The remaining
words are looked up with a join, which therefore has no hot keys.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fairrent.llm.batches import Batches, Columns, derive_columns, map_batches
from fairrent.llm.frames import build_frequency_filter
from fairrent.llm.lattice import Lattice, pieces_of
from fairrent.llm.tokenizing import Vocabulary
from fairrent.llm.words import find_positions, split_words
from fairrent.runtime import materialize_as_parquet

END = ""
PRIOR_TOKENS = 1_000
WORD_METRICS = ("known", "log_count", "log_prob")


class PieceModel(NamedTuple):
    """Natural log probabilities of a vocabulary's pieces and the end-of-document token."""

    vocabulary: Vocabulary
    log_probs: np.ndarray
    log_end: float

    def log10_likelihoods(self, words: pa.Array) -> np.ndarray:
        """Return the marginal log10 probability of each word."""
        lattice = Lattice(words, pieces_of(self.vocabulary))
        return lattice.log_likelihoods(self.log_probs) / math.log(10)


def score_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    held_out: Column | None = None,
    iterations: int = 2,
    broadcast_bytes: int = 16 << 20,
) -> DataFrame:
    """Train on the documents that are not ``held_out``, then score every document.

    Tokens are the ASCII-lowercased words plus one end token. Returns ``doc_id``, ``held_out``,
    ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score`` (log10
    probability under a word-level model with add-one smoothing), ``score`` (marginal log10
    probability under the subword model) and its per-token ``perplexity``. ``broadcast_bytes``
    limits the size of the broadcast table of frequent words and does not affect the result.

    A null or empty text has only the end token. Each row is counted and scored separately, even
    if it is a duplicate or has a null id. Without training rows the vocabulary's own scores are used.
    """
    is_held_out = F.lit(False) if held_out is None else held_out.eqNullSafe(True)
    docs = docs.select("doc_id", is_held_out.alias("held_out"), "text")
    counts = materialize_as_parquet(count_words(docs))
    is_end = F.col("word") == END
    totals = counts.agg(
        F.sum("trained"),
        F.count_if(F.col("trained") > 0),
        F.max(F.when(is_end, F.col("trained"))),
    )
    train_tokens, train_types, end_count = (total or 0 for total in totals.first())

    words = counts.where(~is_end)
    model = fit_pieces(words, end_count, vocabulary, iterations)
    word_table = materialize_as_parquet(_build_word_table(words, model))

    n_tokens = F.col("n_words") + 1
    score = F.col("log_prob") + model.log_end / math.log(10)
    base_score = (
        F.col("log_count")
        + math.log10(end_count + 1)
        - n_tokens * math.log10(train_tokens + train_types + 1)
    )
    return _sum_over_words(docs, word_table, broadcast_bytes).select(
        "doc_id",
        "held_out",
        n_tokens.alias("n_tokens"),
        (F.col("known").cast("long") + int(end_count > 0)).alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        base_score.alias("base_score"),
        score.alias("score"),
        F.pow(10.0, -score / n_tokens).alias("perplexity"),
    )


def count_words(docs: DataFrame) -> DataFrame:
    """Count each ``word`` and ``END``, overall (``seen``) and in the training set (``trained``)."""

    def count_per_batch(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            words = split_words(batch["text"], lower=True)
            is_training = ~batch["held_out"].to_numpy(zero_copy_only=False)
            yield words.vocabulary, words.counts(), words.counts(is_training)
            yield [END], [len(batch)], [is_training.sum()]

    schema = "word string, seen long, trained long"
    partial_counts = map_batches(
        docs.select("held_out", "text"), count_per_batch, schema
    )
    return partial_counts.groupBy("word").agg(
        F.sum("seen").alias("seen"), F.sum("trained").alias("trained")
    )


def fit_pieces(
    words: DataFrame, end_count: int, vocabulary: Vocabulary, iterations: int
) -> PieceModel:
    """Fit piece probabilities to all training words, collecting only per-piece totals to the driver."""
    prior = np.append(pieces_of(vocabulary).prior * PRIOR_TOKENS, 1)

    def build_model(counts: np.ndarray) -> PieceModel:
        log_probs = np.log(counts / counts.sum())
        return PieceModel(vocabulary, log_probs[:-1], float(log_probs[-1]))

    model = build_model(prior)
    for _ in range(iterations):
        model = build_model(
            prior + np.append(_compute_expected_counts(words, model), end_count)
        )
    return model


def _compute_expected_counts(words: DataFrame, model: PieceModel) -> np.ndarray:
    def accumulate_counts(batches: Batches) -> Iterator[Columns]:
        counts = np.zeros(len(model.log_probs))
        for batch in batches:
            lattice = Lattice(batch["word"], pieces_of(model.vocabulary))
            counts += lattice.expected_counts(
                model.log_probs, batch["trained"].to_numpy()
            )
        yield np.flatnonzero(counts), counts[counts != 0]

    train_words = words.where("trained > 0").select("word", "trained")
    partial_counts = map_batches(
        train_words, accumulate_counts, "piece long, uses double"
    )
    totals = partial_counts.groupBy("piece").agg(F.sum("uses").alias("uses")).toArrow()
    return np.bincount(
        totals["piece"].to_numpy(), totals["uses"].to_numpy(), len(model.log_probs)
    )


def _build_word_table(words: DataFrame, model: PieceModel) -> DataFrame:
    """Build a lookup table of each word's ``seen`` count and ``WORD_METRICS``."""

    def score_batch(batch: pa.Array) -> Columns:
        return [model.log10_likelihoods(batch)]

    word_stats = words.selectExpr(
        "word",
        "seen",
        "double(trained > 0) AS known",
        "log10(trained + 1) AS log_count",
    )
    return derive_columns(
        word_stats, score_batch, "log_prob double", word_stats.columns, "word"
    )


def _sum_over_words(
    docs: DataFrame, word_table: DataFrame, broadcast_bytes: int
) -> DataFrame:
    """Return each row's word count and the sums of ``WORD_METRICS`` over its words."""
    entry_bytes = F.octet_length("word") + 4 + 8 * len(WORD_METRICS)
    is_frequent = build_frequency_filter(
        word_table, "seen", entry_bytes, broadcast_bytes
    )
    frequent_words = (
        word_table.where(is_frequent)
        .select("word", *WORD_METRICS)
        .toArrow()
        .combine_chunks()
    )
    broadcast_words = docs.sparkSession.sparkContext.broadcast(frequent_words)

    def sum_frequent(texts: pa.Array) -> Columns:
        words = split_words(texts, lower=True)
        positions = find_positions(broadcast_words.value["word"], words.vocabulary)
        entries = broadcast_words.value.select(WORD_METRICS).take(
            pa.array(positions, mask=positions < 0)
        )
        sums = [
            words.totals(metric.fill_null(0).to_numpy()) for metric in entries.columns
        ]
        rare_codes = words.codes.where((positions < 0)[words.codes.values])
        rare_words = pa.ListArray.from_arrays(
            rare_codes.offsets, words.vocabulary.take(rare_codes.values)
        )
        return words.codes.lengths, *sums, rare_words

    metric_fields = ", ".join(f"{name} double" for name in WORD_METRICS)
    schema = f"n_words long, {metric_fields}, rare array<string>"
    partial_sums = derive_columns(
        docs, sum_frequent, schema, keep=["doc_id", "held_out"]
    )
    partial_sums = materialize_as_parquet(
        partial_sums.withColumn("row", F.monotonically_increasing_id())
    )
    rare_sums = (
        partial_sums.select("row", F.explode("rare").alias("word"))
        .join(word_table.where(~is_frequent).hint("merge"), "word")
        .groupBy("row")
        .agg(*(F.sum(name).alias(f"rare_{name}") for name in WORD_METRICS))
    )
    totals = [
        F.expr(f"{name} + coalesce(rare_{name}, 0) AS {name}") for name in WORD_METRICS
    ]
    return partial_sums.join(rare_sums, "row", "left").select(
        "doc_id", "held_out", "n_words", *totals
    )
