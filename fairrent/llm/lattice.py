"""Subword segmentation lattices and the forward-backward algorithm in log space."""

from functools import lru_cache
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from fairrent.llm.ragged import Ragged, lengths_to_offsets
from fairrent.llm.tokenizing import Vocabulary
from fairrent.llm.words import with_leading_space


class Pieces:
    """A trie of byte strings with prior probabilities. Byte fallback makes any text encodable."""

    def __init__(self, probabilities: dict[bytes, float]):
        min_prob = min(probabilities.values())
        probabilities = {bytes([byte]): min_prob for byte in range(256)} | probabilities
        self.spellings = list(probabilities)
        self.prior = np.array(list(probabilities.values())) / sum(
            probabilities.values()
        )

        prefixes = {
            piece[: end + 1] for piece in self.spellings for end in range(len(piece))
        }
        nodes = {prefix: node for node, prefix in enumerate(sorted(prefixes))}
        self._steps = pd.Index(
            [nodes.get(prefix[:-1], -1) * 256 + prefix[-1] for prefix in nodes]
        )
        self.ending_at = np.full(len(nodes), -1)
        self.ending_at[[nodes[piece] for piece in self.spellings]] = range(
            len(self.spellings)
        )

    def step(self, nodes: np.ndarray, next_bytes: np.ndarray) -> np.ndarray:
        """Return each node's child for the next byte, or -1 if there is none. The root is node -1."""
        return self._steps.get_indexer(nodes * 256 + next_bytes)


@lru_cache(maxsize=2)
def pieces_of(vocabulary: Vocabulary) -> Pieces:
    """Load the pieces of a SentencePiece model and convert their scores to probabilities.

    A unigram model's scores are log probabilities. A BPE model's scores only rank the pieces, so
    they are converted to probabilities using Zipf's law.
    """
    model = SentencePieceProcessor(model_proto=vocabulary.content)
    reserved_checks = model.is_control, model.is_unknown, model.is_byte, model.is_unused
    ids = [
        i
        for i in range(model.vocab_size())
        if not any(check(i) for check in reserved_checks)
    ]
    scores = np.array([model.get_score(i) for i in ids])
    scores_are_ranks = np.array_equal(scores, scores.round())
    ranks = np.argsort(np.argsort(-scores, kind="stable")) + 1
    piece_bytes = (model.id_to_piece(i).replace("▁", " ").encode() for i in ids)
    return Pieces(
        dict(zip(piece_bytes, 1 / ranks if scores_are_ranks else np.exp(scores)))
    )


class Lattice:
    """A lattice for a batch of words, with a state per byte boundary and an edge per matching piece.

    Each word is prefixed with a space. Processing is vectorised across words, one byte at a time.
    """

    def __init__(self, words: pa.Array, pieces: Pieces):
        word_bytes = Ragged.from_bytes(with_leading_space(words))
        word_idx = word_bytes.owners()
        byte_offsets = word_bytes.places()
        remaining_bytes = word_bytes.lengths[word_idx] - byte_offsets

        edges = []
        starts = np.arange(len(word_bytes.values))
        nodes = np.full(len(word_bytes.values), -1)
        for length in count(1):
            nodes = pieces.step(nodes, word_bytes.values[starts + length - 1])
            piece_ids = np.where(nodes >= 0, pieces.ending_at[nodes], -1)
            match_idx = np.flatnonzero(piece_ids >= 0)
            edges.append(
                (
                    starts[match_idx],
                    np.full(len(match_idx), length),
                    piece_ids[match_idx],
                )
            )
            can_extend = (nodes >= 0) & (remaining_bytes[starts] > length)
            starts = starts[can_extend]
            nodes = nodes[can_extend]
            if not len(starts):
                break

        starts, lengths, self._piece = map(np.concatenate, zip(*edges))
        self._word = word_idx[starts]
        self._source, self._target = starts + self._word, starts + self._word + lengths
        self._bytes_before = byte_offsets[starts]
        self._bytes_after = remaining_bytes[starts] - lengths
        state_offsets = lengths_to_offsets(word_bytes.lengths + 1)
        self._first = state_offsets[:-1]
        self._last = state_offsets[1:] - 1
        self._states = state_offsets[-1]

    def log_likelihoods(self, log_probs: np.ndarray) -> np.ndarray:
        """Return the natural log of each word's probability, summed over all its segmentations."""
        return self._forward(log_probs[self._piece])[self._last]

    def expected_counts(
        self, log_probs: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return each piece's expected count, weighting segmentations by posterior probability."""
        weights = log_probs[self._piece]
        forward = self._forward(weights)
        backward = self._sweep(
            self._last, self._target, self._source, weights, self._bytes_after
        )
        edge_log_probs = forward[self._source] + weights + backward[self._target]
        edge_counts = (
            np.exp(edge_log_probs - forward[self._last][self._word])
            * word_counts[self._word]
        )
        return np.bincount(self._piece, edge_counts, len(log_probs))

    def _forward(self, weights: np.ndarray) -> np.ndarray:
        return self._sweep(
            self._first, self._source, self._target, weights, self._bytes_before
        )

    def _sweep(
        self,
        initial_states: np.ndarray,
        sources: np.ndarray,
        targets: np.ndarray,
        weights: np.ndarray,
        depths: np.ndarray,
    ) -> np.ndarray:
        """Return the log-sum-exp of all paths to each state. Same-depth edges never share a target."""
        log_sums = np.full(self._states, -np.inf)
        log_sums[initial_states] = 0
        downcast_depths = depths.astype(np.min_scalar_type(depths.max(initial=0)))
        for edges in Ragged(
            np.argsort(downcast_depths, kind="stable"),
            lengths_to_offsets(np.bincount(depths)),
        ):
            next_states = targets[edges]
            log_sums[next_states] = np.logaddexp(
                log_sums[next_states], log_sums[sources[edges]] + weights[edges]
            )
        return log_sums
