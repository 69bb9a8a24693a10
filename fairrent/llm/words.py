"""Word splitting and dictionary encoding, so each distinct word is processed once per batch."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from fairrent.llm.ragged import Ragged, lengths_to_offsets

# The multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


@dataclass(frozen=True)
class Words:
    """A batch's vocabulary of distinct words, with each text encoded as indices into it."""

    vocabulary: pa.Array
    codes: Ragged

    def totals(self, weights: np.ndarray) -> np.ndarray:
        """Sum ``weights``, which has one entry per vocabulary word, over each text's words."""
        return self.codes.sums(weights[self.codes.values])

    def counts(self, text_mask: np.ndarray | None = None) -> np.ndarray:
        """Count occurrences of each word in all texts, or in those selected by ``text_mask``."""
        codes = self.codes.values
        if text_mask is not None:
            codes = codes[np.repeat(text_mask, self.codes.lengths)]
        return np.bincount(codes, minlength=len(self.vocabulary))


def split_words(texts: pa.Array, lower: bool = False) -> Words:
    """Split texts on ASCII whitespace, optionally lowercasing A-Z. Nulls yield no words."""
    parts = pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts)
    return dictionary_encode_parts(parts, pc.not_equal(parts.flatten(), ""))


def dictionary_encode_parts(parts: pa.Array, mask: pa.Array) -> Words:
    """Dictionary-encode lists of strings, filtered by ``mask``, which has one flag per string."""
    flags = mask.to_numpy(zero_copy_only=False)
    lengths = Ragged(
        flags, lengths_to_offsets(parts.value_lengths().fill_null(0).to_numpy())
    ).sums(flags)
    encoded = pc.dictionary_encode(parts.flatten().filter(mask))
    return Words(
        encoded.dictionary,
        Ragged(encoded.indices.to_numpy(), lengths_to_offsets(lengths)),
    )


def find_positions(table: pa.Array, keys: pa.Array) -> np.ndarray:
    """Return the index of each key in ``table``, or -1 if it is absent.

    Expects a small set of distinct string keys and a large table.
    """
    key_indices = pc.index_in(table, value_set=keys).fill_null(-1).to_numpy()
    matched_rows = np.flatnonzero(key_indices >= 0)
    positions = np.full(len(keys), -1)
    positions[key_indices[matched_rows]] = matched_rows
    return positions


def matches_pattern(strings: pa.Array, pattern: str) -> np.ndarray:
    """Flag strings containing a match of an RE2 pattern, in linear time. Nulls never match."""
    matches = pc.match_substring_regex(strings, pattern)
    return matches.fill_null(False).to_numpy(zero_copy_only=False)


def strip_non_letters(words: pa.Array) -> pa.Array:
    """Remove all characters except letters and combining marks."""
    return pc.replace_substring_regex(words, r"[^\pL\pM]+", "")


def with_leading_space(words: pa.Array) -> pa.Array:
    """Prefix each word with a space, as subword tokenizers see it in running text."""
    return pc.binary_join_element_wise("", words, " ")


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each string that is stable across processes."""
    values = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection whose output bits depend on every input bit."""
    values = values.astype(np.uint64)
    values = (values ^ (values >> 30)) * MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)
