"""A text quality filter based on the fertility of published tokenizers.

Prose in a given language has a stable number of characters per token, rarely needs byte fallback,
and has a typical token entropy. Symbol tables, encoded blobs, mojibake and repetitive text do not.
The typical ranges are fitted on the corpus, per language and per script.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fairrent.llm import surface
from fairrent.llm.batches import Columns, derive_columns
from fairrent.llm.frames import prepare_lookup
from fairrent.llm.ragged import Ragged
from fairrent.llm.tokenizing import Encoder, Vocabulary, encoder_for
from fairrent.llm.words import (
    Words,
    matches_pattern,
    strip_non_letters,
    split_words,
    with_leading_space,
)
from fairrent.runtime import materialize_as_parquet

# Unicode scripts with their own tolerance bands; all others are grouped under "Other".
SCRIPTS = (
    "Latin",
    "Cyrillic",
    "Greek",
    "Arabic",
    "Hebrew",
    "Devanagari",
    "Bengali",
    "Tamil",
    "Thai",
    "Han",
    "Hiragana",
    "Katakana",
    "Hangul",
)


class ToleranceBand(NamedTuple):
    """A metric's allowed margin beyond its group's quartiles. The widest of the three applies."""

    measure: str
    quartile_ranges: float = 3.0
    share_of_median: float = 0.2
    absolute: float = 0.0


TOLERANCE_BANDS = (
    ToleranceBand("chars_per_token"),
    ToleranceBand("letters_per_token", share_of_median=0.15),
    ToleranceBand("fallback_share", absolute=0.1),
    ToleranceBand("token_entropy"),
)


def measure_fertility(
    docs: DataFrame,
    vocabularies: Sequence[Vocabulary],
    keep: Sequence[str] = ("doc_id", "lang"),
) -> DataFrame:
    """Compute the surface counts, dominant ``script`` and four token metrics for each row.

    ``chars_per_token``, ``letters_per_token`` (where symbols add tokens but no letters),
    ``fallback_share`` (the fraction of byte-fallback tokens) and ``token_entropy`` (in bits) are
    averaged over the vocabularies, and are null for a text without words.
    """

    def compute_metrics(texts: pa.Array) -> Columns:
        words = split_words(texts)
        word_lengths = pc.utf8_length(words.vocabulary).to_numpy()
        letter_counts = pc.utf8_length(strip_non_letters(words.vocabulary)).to_numpy()
        char_counts = np.array(
            [words.totals(word_lengths), words.totals(letter_counts)]
        )
        metrics = [
            _compute_token_metrics(words, char_counts, encoder_for(vocab))
            for vocab in vocabularies
        ]
        means = [
            pa.array(mean, mask=words.codes.lengths == 0)
            for mean in np.mean(metrics, axis=0)
        ]
        return (
            *surface.compute_batch_surface_counts(texts, words),
            _detect_dominant_script(words, letter_counts),
            *means,
        )

    metric_schema = ", ".join(f"{band.measure} double" for band in TOLERANCE_BANDS)
    return derive_columns(
        docs, compute_metrics, f"{surface.SCHEMA}, script string, {metric_schema}", keep
    )


def fit_bands(
    metrics_df: DataFrame,
    group_col: str,
    bands: Sequence[ToleranceBand] = TOLERANCE_BANDS,
    min_documents: int = 30,
) -> DataFrame:
    """Compute ``limits``, the accepted range of every metric, for each group with enough documents.

    Quartiles are exact over all documents. Metrics are rounded to two decimals first, so a group
    of any size is reduced to a few hundred counts before the shuffle.
    """

    def build_limits(band: ToleranceBand) -> Column:
        quartiles = F.percentile(F.round(band.measure, 2), [0.25, 0.5, 0.75])
        q1, median, q3 = (quartiles[i] for i in range(3))
        margin = F.greatest(
            (q3 - q1) * band.quartile_ranges,
            median * band.share_of_median,
            F.lit(band.absolute),
        )
        bounds = (q1 - margin).alias("low"), (q3 + margin).alias("high")
        return F.struct(*bounds).alias(band.measure)

    grouped = metrics_df.where(F.isnotnull(group_col)).groupBy(group_col)
    limits_df = grouped.agg(
        F.count("*").alias("size"), F.struct(*map(build_limits, bands)).alias("limits")
    )
    return limits_df.where(F.col("size") >= min_documents).drop("size")


def evaluate_quality(
    docs: DataFrame,
    vocabularies: Sequence[Vocabulary],
    bands: Sequence[ToleranceBand] = TOLERANCE_BANDS,
    min_documents: int = 30,
) -> DataFrame:
    """Return the ``measure_fertility`` columns plus ``base_failed``, ``outside`` and ``kept``.

    ``outside`` lists the metrics that fall outside their bands. A document is kept if there are
    none and it passes the base rules. Bands are fitted on all documents that pass those rules.
    If ``lang`` is null or has fewer than ``min_documents`` passing documents, the script's bands
    apply; if the script also has too few, only the base rules apply. Null and empty texts fail
    the base rules. Limits are inclusive. Each input row produces one output row, regardless of id.
    """
    metrics_df = materialize_as_parquet(measure_fertility(docs, vocabularies))
    flagged_df = metrics_df.withColumn("base_failed", surface.fails_base_rules())
    valid_df = flagged_df.where("NOT base_failed")
    for group_col in ("lang", "script"):
        limits_df = fit_bands(valid_df, group_col, bands, min_documents).toDF(
            group_col, f"{group_col}_limits"
        )
        flagged_df = flagged_df.join(prepare_lookup(limits_df), group_col, "left")

    limits = F.coalesce("lang_limits", "script_limits")
    metric_cols = [band.measure for band in bands]
    violations = [
        F.when(~F.col(c).between(limits[c]["low"], limits[c]["high"]), c)
        for c in metric_cols
    ]
    failed_metrics = F.concat_ws(",", *violations)
    is_kept = ~F.col("base_failed") & (failed_metrics == "")
    return flagged_df.select(
        *metrics_df.columns,
        "base_failed",
        failed_metrics.alias("outside"),
        is_kept.alias("kept"),
    )


def _compute_token_metrics(
    words: Words, char_counts: np.ndarray, encoder: Encoder
) -> list[np.ndarray]:
    encoded_words = encoder.encode_chunks(with_leading_space(words.vocabulary))
    word_tokens = Ragged.from_lists(encoded_words)
    token_counts = words.totals(word_tokens.lengths)
    fallback_counts = words.totals(
        word_tokens.sums(encoder.is_fallback[word_tokens.values])
    )

    token_ids = encoded_words.take(words.codes.values).flatten().to_numpy()
    text_token_keys = (
        np.repeat(np.arange(len(token_counts)) * encoder.size, token_counts) + token_ids
    )
    unique_keys, counts = np.unique(text_token_keys, return_counts=True)
    text_idx = unique_keys // encoder.size
    probs = counts / token_counts[text_idx]
    entropy = np.bincount(text_idx, -probs * np.log2(probs), len(token_counts))
    token_counts = np.maximum(token_counts, 1)
    return [*char_counts / token_counts, fallback_counts / token_counts, entropy]


def _detect_dominant_script(words: Words, letter_counts: np.ndarray) -> np.ndarray:
    """Return the script with the most letters in each text, classifying words by first letter."""
    best_script = np.full(len(words.codes), "Other", object)
    max_counts = np.zeros(len(words.codes))
    unassigned = np.arange(len(letter_counts))
    for script in SCRIPTS:
        is_match = matches_pattern(
            words.vocabulary.take(unassigned), rf"^\PL*\p{{{script}}}"
        )
        if is_match.any():
            in_script = np.zeros_like(letter_counts)
            in_script[unassigned[is_match]] = 1
            script_counts = words.totals(letter_counts * in_script)
            best_script[script_counts > max_counts] = script
            max_counts = np.maximum(max_counts, script_counts)
            unassigned = unassigned[~is_match]
    return best_script
