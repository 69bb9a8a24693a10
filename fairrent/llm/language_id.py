"""Language identification with word-to-n-gram backoff, based on HeLI (Jauhiainen et al., 2016).

A word known in any language is scored by its log frequency in each. An out-of-vocabulary word backs
off to the longest character n-grams of which at least one is known, and is scored by their mean
log frequency. A word or n-gram unseen in a language gets a fixed low frequency for that language.
Words are lower-cased and stripped of everything but letters and marks.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fairrent.functions.hashing import hash_to_uniform
from fairrent.llm.batches import Batches, Columns, derive_columns, map_batches
from fairrent.llm.frames import prepare_lookup
from fairrent.llm.ragged import Ragged, lengths_to_offsets
from fairrent.llm.words import (
    GOLDEN_GAMMA,
    Words,
    hash_strings,
    matches_pattern,
    strip_non_letters,
    split_words,
)
from fairrent.runtime import materialize

UNDETERMINED = "und"
WHOLE_WORD = 0
NGRAM_SIZES = (5, 4, 3, 2, 1)


@dataclass(frozen=True)
class LanguageModel:
    """A language identification model over hashed word and n-gram features.

    ``gains`` maps each language to indices into ``features`` and the amounts by which their log10
    frequencies exceed the baseline for unseen features.
    """

    features: pd.Index
    gains: dict[str, tuple[np.ndarray, np.ndarray]]

    def predict(self, texts: pa.Array) -> Columns:
        """Return each text's top-scoring language and the fraction of its words in that language.

        Each word contributes its probability of belonging to the language, so a text that is half
        in another language scores about 0.5, regardless of length. A word with no known letters
        contributes to no language.
        """
        if not self.gains:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        words = _extract_alphabetic_words(texts)
        has_letters = matches_pattern(texts, r"\pL")
        scores = self._word_scores(words.vocabulary)
        best_idx = np.argmax(
            [words.totals(lang_scores) for lang_scores in scores], axis=0
        )
        likelihoods = 10**scores
        probs = scores.any(axis=0) * likelihoods / likelihoods.sum(axis=0)
        expected_counts = np.array([words.totals(lang_probs) for lang_probs in probs])
        word_fraction = expected_counts[best_idx, np.arange(len(texts))] / np.maximum(
            words.codes.lengths, 1
        )
        predictions = np.array(list(self.gains), object)[best_idx]
        return (
            np.where(has_letters, predictions, UNDETERMINED),
            word_fraction * has_letters,
        )

    def _word_scores(self, vocabulary: pa.Array) -> np.ndarray:
        """Return the mean gain of each word's features, as a language-by-word matrix."""
        word_idx, feature_idx = self._evidence(vocabulary)
        feature_counts = np.maximum(np.bincount(word_idx, minlength=len(vocabulary)), 1)
        scores = np.empty((len(self.gains), len(vocabulary)), np.float32)
        for lang_scores, (positions, gains) in zip(scores, self.gains.values()):
            gain_lookup = np.zeros(len(self.features), np.float32)
            gain_lookup[positions] = gains
            lang_scores[:] = (
                np.bincount(word_idx, gain_lookup[feature_idx], len(vocabulary))
                / feature_counts
            )
        return scores

    def _evidence(self, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return paired word and feature indices from each word's first matching backoff level."""
        unmatched, pairs = np.arange(len(vocabulary)), []
        for level in (WHOLE_WORD, *NGRAM_SIZES):
            word_idx, hashes = _extract_features(vocabulary.take(unmatched), level)
            positions = self.features.get_indexer(hashes)
            is_known = positions >= 0
            pairs.append((unmatched[word_idx[is_known]], positions[is_known]))
            unmatched = np.delete(unmatched, word_idx[is_known])
        word_idx, feature_idx = map(np.concatenate, zip(*pairs))
        return word_idx, feature_idx


def fit_language_model(
    docs: DataFrame,
    sample_size: int = 5_000,
    max_features: int | None = None,
    seed: int = 0,
) -> LanguageModel:
    """Fit a model on the ``text`` of documents whose ``lang`` is not null.

    About ``sample_size`` full documents per language are sampled by hashing ``doc_id``, or all of
    them if the language has fewer. The model keeps every word and n-gram in the sample. If
    ``max_features`` is set, it is split evenly and each language keeps its most frequent features.
    """
    labelled_df = docs.select("doc_id", "text", "lang").where("lang IS NOT NULL")
    sample_df = labelled_df.join(
        prepare_lookup(labelled_df.groupBy("lang").count()), "lang"
    ).where(hash_to_uniform(["doc_id"], seed) * F.col("count") < sample_size)
    schema = "lang string, level int, feature long, uses double"
    partial_counts = map_batches(
        sample_df.select("lang", "text"), _count_features, schema
    )
    counts = materialize(
        partial_counts.groupBy("lang", "level", "feature").agg(F.expr("sum(uses) uses"))
    )
    totals = prepare_lookup(
        counts.groupBy("lang", "level").agg(F.expr("sum(uses) total"))
    )
    frequencies = counts.join(totals, ["lang", "level"]).selectExpr(
        "lang", "feature", "uses / total AS frequency"
    )
    if max_features is not None:
        max_per_lang = max_features // max(totals.select("lang").distinct().count(), 1)
        rank = F.row_number().over(
            Window.partitionBy("lang").orderBy(F.desc("frequency"), "feature")
        )
        frequencies = frequencies.withColumn("place", rank).where(
            F.col("place") <= max_per_lang
        )
    return _build_model(frequencies.toArrow())


def identify_languages(
    docs: DataFrame, model: LanguageModel, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the ``keep`` columns plus ``lang_pred`` and its ``score`` (0 to 1), using only the text.

    A text that is null or has no letters gets ``und`` with score 0, as does every text if the model
    is empty. Ties go to the first language in code point order; a text of unknown letters is such
    a tie, with score 0. Each input row produces one output row, regardless of id, with no shuffle.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    schema = "lang_pred string, score double"
    return derive_columns(
        docs, lambda texts: broadcast_model.value.predict(texts), schema, keep
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Identify languages and keep the rows that score at least ``min_score`` in a known language.

    An empty model cannot score texts, so every text that contains a letter is kept, as ``und``.
    """
    predictions = identify_languages(docs, model, keep=docs.columns)
    if not model.gains:
        return predictions.where(F.col("text").rlike(r"\pL"))
    return predictions.where(
        (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score)
    )


def _extract_alphabetic_words(texts: pa.Array) -> Words:
    raw_words = split_words(texts)
    normalized = strip_non_letters(pc.utf8_lower(raw_words.vocabulary))
    encoded = pc.dictionary_encode(
        pc.if_else(pc.equal(normalized, ""), None, normalized)
    )
    codes = encoded.indices.fill_null(-1).to_numpy()[raw_words.codes.values]
    return Words(
        encoded.dictionary, Ragged(codes, raw_words.codes.offsets).where(codes >= 0)
    )


def _extract_features(
    vocabulary: pa.Array, level: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return word indices and feature hashes for whole words or their space-padded n-grams."""
    if level == WHOLE_WORD:
        return np.arange(len(vocabulary)), hash_strings(vocabulary).view(np.int64)
    # Do not pad unigrams: a lone space would be a known feature for every word.
    padded = (
        pc.binary_join_element_wise("", vocabulary, "", " ")
        if level > 1
        else vocabulary
    )
    joined = Ragged.from_bytes(padded).values.tobytes().decode()
    code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
    word_idx = Ragged(
        code_points, lengths_to_offsets(pc.utf8_length(padded).to_numpy())
    ).owners()
    end_word_idx = word_idx[level - 1 :]
    starts = np.flatnonzero(word_idx[: len(end_word_idx)] == end_word_idx)
    hashes = np.full(len(starts), level, np.uint64)
    for offset in range(level):
        hashes = hashes * GOLDEN_GAMMA + code_points[starts + offset]
    return word_idx[starts], hashes.view(np.int64)


def _count_features(batches: Batches) -> Iterator[Columns]:
    for batch in batches:
        for lang in batch["lang"].unique():
            words = _extract_alphabetic_words(
                batch["text"].filter(pc.equal(batch["lang"], lang))
            )
            word_counts = words.counts()
            for level in (WHOLE_WORD, *NGRAM_SIZES):
                word_idx, hashes = _extract_features(words.vocabulary, level)
                codes, unique_hashes = pd.factorize(hashes)
                counts = np.bincount(codes, word_counts[word_idx])
                yield pa.repeat(lang, len(counts)), np.full(
                    len(counts), level
                ), unique_hashes, counts


def _build_model(frequency_table: pa.Table) -> LanguageModel:
    positions, features = pd.factorize(frequency_table["feature"].to_numpy())
    frequencies = frequency_table["frequency"].to_numpy()
    unseen_frequency = frequencies.min(initial=1) / 10
    gains = np.log10(frequencies / unseen_frequency).astype(np.float32)
    gains_by_lang = {}
    for lang in sorted(frequency_table["lang"].unique().to_pylist()):
        lang_mask = pc.equal(frequency_table["lang"], lang).to_numpy()
        gains_by_lang[lang] = positions[lang_mask].astype(np.int32), gains[lang_mask]
    return LanguageModel(pd.Index(features), gains_by_lang)
