import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fairrent.llm import lm_scoring
from fairrent.llm.lattice import Lattice, Pieces, pieces_of
from fairrent.runtime import materialize
from tests.llm.corpus import documents, make_edge_case_rows, prose, words_of
from tests.support import records


def segmentations(word_bytes, piece_to_id):
    if not word_bytes:
        yield ()
    for size in range(1, len(word_bytes) + 1):
        if word_bytes[:size] in piece_to_id:
            for suffix_ids in segmentations(word_bytes[size:], piece_to_id):
                yield piece_to_id[word_bytes[:size]], *suffix_ids


def test_lattice_sums_over_all_segmentations(piece_vocabulary):
    pieces = pieces_of(piece_vocabulary)
    piece_to_id = {piece: piece_id for piece_id, piece in enumerate(pieces.spellings)}
    word_counts = {"the": 5, "a": 2, "something": 1, "déjà": 3, "\U0001f686x": 1}
    log_likelihoods = []
    piece_counts = np.zeros(len(piece_to_id))
    for word, count in word_counts.items():
        paths = [list(path) for path in segmentations(f" {word}".encode(), piece_to_id)]
        path_probs = [pieces.prior[path].prod() for path in paths]
        log_likelihoods.append(math.log(sum(path_probs)))
        for path, prob in zip(paths, path_probs):
            np.add.at(piece_counts, path, count * prob / sum(path_probs))

    lattice = Lattice(pa.array(list(word_counts)), pieces)
    log_probs = np.log(pieces.prior)
    assert lattice.log_likelihoods(log_probs) == pytest.approx(log_likelihoods)
    assert np.allclose(
        lattice.expected_counts(log_probs, np.array([*word_counts.values()])),
        piece_counts,
    )


def test_very_long_word_does_not_underflow():
    pieces = Pieces({b" ": 1.0, b"x": 1.0})
    log_likelihood = Lattice(pa.array(["x" * 20_000]), pieces).log_likelihoods(
        np.log(pieces.prior)
    )
    assert log_likelihood == pytest.approx(-20_001 * math.log(256))


def test_fitting_increases_likelihood_of_unseen_text(spark, piece_vocabulary):
    docs_df = documents(spark, map(prose, range(30))).withColumn(
        "held_out", F.lit(False)
    )
    word_counts_df = materialize(lm_scoring.count_words(docs_df).where("word != ''"))
    unseen_words = pa.array(words_of(prose("unseen")))
    models = [
        lm_scoring.fit_pieces(word_counts_df, 30, piece_vocabulary, steps)
        for steps in range(3)
    ]
    scores = [model.log10_likelihoods(unseen_words).sum() for model in models]
    assert scores[0] < scores[1] < scores[2]
    assert np.exp(models[2].log_probs).sum() + math.exp(
        models[2].log_end
    ) == pytest.approx(1)


def test_edge_case_scores_are_independent_of_broadcast_limit(spark, piece_vocabulary):
    rows = [{"doc_id": n, "text": prose(n)} for n in range(20)] + make_edge_case_rows()
    rows += [
        {"doc_id": -1, "text": prose("own")},
        {"doc_id": -2, "text": prose(0, lang="bb")},
    ]

    def run_scoring(broadcast_limit):
        docs_df = documents(spark, rows)
        held_out = F.col("doc_id") < 3
        result = lm_scoring.score_documents(
            docs_df, piece_vocabulary, held_out, 1, broadcast_limit
        )
        return records(result.orderBy("doc_id"))

    tokens = {row["doc_id"]: [*words_of(row["text"], lower=True), ""] for row in rows}
    train_ids = [
        row["doc_id"] for row in rows if row["doc_id"] is None or row["doc_id"] >= 3
    ]
    counts = Counter(token for doc_id in train_ids for token in tokens[doc_id])
    joined_rows = run_scoring(500)
    broadcast_rows = run_scoring(1 << 20)
    assert len(joined_rows) == len(rows)
    for row, broadcast_row in zip(joined_rows, broadcast_rows):
        token_freqs = [counts[token] for token in tokens[row["doc_id"]]]
        base_score = np.log10(
            np.add(token_freqs, 1) / (counts.total() + len(counts) + 1)
        ).sum()
        assert row["held_out"] == (row["doc_id"] not in train_ids)
        assert (row["n_tokens"], row["n_known"]) == (
            len(token_freqs),
            np.count_nonzero(token_freqs),
        )
        assert (row["train_tokens"], row["base_score"]) == (
            counts.total(),
            pytest.approx(base_score),
        )
        assert row == pytest.approx(broadcast_row) and -math.inf < row["score"] < 0
    perplexity = {row["doc_id"]: row["perplexity"] for row in joined_rows}
    assert perplexity[-2] > 100 * perplexity[-1]


def test_falls_back_to_vocabulary_prior_without_training_rows(spark, piece_vocabulary):
    assert lm_scoring.score_documents(documents(spark, []), piece_vocabulary).isEmpty()
    docs_df = documents(spark, ["The cat the"])
    [row] = records(
        lm_scoring.score_documents(docs_df, piece_vocabulary, F.lit(True), 1)
    )
    model = lm_scoring.fit_pieces(docs_df, 0, piece_vocabulary, iterations=0)
    log10_likelihood = model.log10_likelihoods(pa.array(["the", "cat", "the"])).sum()
    assert row["score"] == pytest.approx(
        log10_likelihood + model.log_end / math.log(10)
    )
    assert (row["n_known"], row["train_tokens"], row["base_score"]) == (0, 0, 0)
