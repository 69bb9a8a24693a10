"""Surface text statistics that need no model: word, symbol and repetition counts."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fairrent.llm.batches import Columns, derive_columns
from fairrent.llm.ragged import Ragged
from fairrent.llm.words import Words, dictionary_encode_parts, split_words

SYMBOLS = b"#*$%&|<>"
WINDOW_WORDS = 3
SCHEMA = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def compute_surface_counts(
    docs: DataFrame, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the ``keep`` columns and five counts per row, all 0 for null or empty text.

    - ``n_words``: words
    - ``word_chars``: code points in words
    - ``n_symbols``: characters that are in ``SYMBOLS``
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line
    - ``n_repeat_words``: words covered by a trigram that occurs more than once in the text
    """
    return derive_columns(
        docs,
        lambda texts: compute_batch_surface_counts(texts, split_words(texts)),
        SCHEMA,
        keep,
    )


def compute_batch_surface_counts(texts: pa.Array, words: Words) -> Columns:
    """Compute the ``SCHEMA`` columns for one batch."""
    word_bytes = Ragged.from_bytes(words.vocabulary)
    return (
        words.codes.lengths,
        words.totals(pc.utf8_length(words.vocabulary).to_numpy()),
        words.totals(word_bytes.sums(np.isin(word_bytes.values, list(SYMBOLS)))),
        _count_duplicate_lines(texts),
        _count_repeated_words(words),
    )


def fails_base_rules(min_words: int = 50, max_repeat_percent: int = 50) -> Column:
    """Flag documents that are too short or too repetitive, based on their surface counts."""
    n_words = F.col("n_words")
    return (n_words < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * n_words
    )


def quality_weight(min_weight: float = 0.01) -> Column:
    """Return the non-repeated fraction times the non-symbol fraction, at least ``min_weight``."""
    non_repeat_ratio = 1 - F.try_divide("n_repeat_words", "n_words")
    non_symbol_ratio = 1 - F.try_divide("n_symbols", "word_chars")
    return F.greatest(non_repeat_ratio * non_symbol_ratio, F.lit(min_weight))


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    parts = pc.split_pattern(texts, "\n")
    lines = dictionary_encode_parts(
        parts, pc.not_equal(pc.ascii_trim_whitespace(parts.flatten()), "")
    )
    doc_line_keys = lines.codes.owners() * len(lines.vocabulary) + lines.codes.values
    return lines.codes.sums(pd.Index(doc_line_keys).duplicated())


def _count_repeated_words(words: Words) -> np.ndarray:
    codes = words.codes.values
    row_indices = words.codes.owners()
    end_offset = WINDOW_WORDS - 1
    starts = np.flatnonzero(row_indices[:-end_offset] == row_indices[end_offset:])
    # Factorize one word at a time, so n-grams share an id only if their document and words match.
    ngram_ids = row_indices[starts]
    for offset in range(WINDOW_WORDS):
        ngram_ids = pd.factorize(
            ngram_ids * len(words.vocabulary) + codes[starts + offset]
        )[0]
    repeated_starts = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
    is_repeated = np.zeros(len(codes), bool)
    is_repeated[repeated_starts[:, None] + np.arange(WINDOW_WORDS)] = True
    return words.codes.sums(is_repeated)
