"""Pretrained tokenizers, cached to run once per distinct word instead of once per occurrence."""

import os
from abc import ABC, abstractmethod
from dataclasses import dataclass, field
from functools import cached_property, lru_cache
from itertools import batched
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from fairrent.llm.ragged import Ragged, lengths_to_offsets
from fairrent.llm.words import find_positions

CACHE_BYTES = 40 << 20
TOKEN_LISTS = pa.list_(pa.uint32())

# UTF-8 lead bytes that cannot start an ASCII or Unicode whitespace character.
_STARTS_WORD = (np.arange(256) > 0x20) & ~np.isin(
    np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3]
)
_PROBE = "One of the things.\nIt's 12 345,  really:\n\n (déjà vu) \tand so on \n"


@dataclass(frozen=True)
class Vocabulary:
    """Tokenizer file contents, serialized with the job so executors need no local copy."""

    name: str
    content: bytes = field(repr=False)

    @classmethod
    def load(cls, name: str, folder: str | None = None) -> Self:
        """Load a ``tokenizers`` JSON file or SentencePiece model, by default from TOKENIZER_DIR."""
        return cls(name, Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes())


class Encoder(ABC):
    """Encodes text chunks, caching up to ``CACHE_BYTES`` of chunks and their token ids."""

    size: int

    def __init__(self):
        self._chunks = pa.array([], pa.string())
        self._ids = pa.array([], TOKEN_LISTS)

    @abstractmethod
    def _encode_new(self, chunks: list[str]) -> pa.Array:
        """Encode each chunk with the underlying tokenizer, bypassing the cache."""

    @property
    @abstractmethod
    def is_fallback(self) -> np.ndarray:
        """Mask of byte-fallback token ids, which represent raw bytes, not whole characters."""

    def encode_chunks(self, chunks: pa.Array) -> pa.Array:
        """Return the token ids of each chunk, such as a word with its leading space.

        The chunks must be distinct.
        """
        positions = find_positions(self._chunks, chunks)
        cache_misses = np.flatnonzero(positions < 0)
        positions[cache_misses] = len(self._chunks) + np.arange(len(cache_misses))
        new_chunks = chunks.take(cache_misses)
        new_ids = self._encode_new(new_chunks.to_numpy(zero_copy_only=False).tolist())
        self._chunks = pa.concat_arrays([self._chunks, new_chunks])
        self._ids = pa.concat_arrays([self._ids, new_ids])
        ids = self._ids.take(positions)
        while self._chunks.nbytes + self._ids.nbytes > CACHE_BYTES:
            # Evict the newest entries, since frequent chunks tend to be cached early.
            n_retained = len(self._chunks) * 3 // 4
            self._chunks, self._ids = self._chunks[:n_retained], self._ids[:n_retained]
        return ids


class PieceEncoder(Encoder):
    """Encoder for a SentencePiece model, which adds its own leading space to every chunk."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self._model = SentencePieceProcessor(model_proto=vocabulary.content)
        self.size = self._model.vocab_size()

    def _encode_new(self, chunks: list[str]) -> pa.Array:
        stripped = [chunk.removeprefix(" ") for chunk in chunks]
        return pa.array(self._model.encode(stripped, num_threads=1), TOKEN_LISTS)

    @cached_property
    def is_fallback(self) -> np.ndarray:
        model = self._model
        return np.array(
            [model.is_byte(i) or model.is_unknown(i) for i in range(self.size)]
        )


class TextEncoder(Encoder):
    """Encoder for a Hugging Face ``tokenizers`` file.

    No special tokens are added, and any that appear in the input are encoded as plain text.
    """

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self._model = Tokenizer.from_buffer(vocabulary.content)
        self._model.encode_special_tokens = True
        self._model.no_padding()
        self._model.no_truncation()
        self.size = self._model.get_vocab_size()
        probe = pa.array([_PROBE])
        self._splits_at_spaces = np.array_equal(
            self._encode_by_chunk(probe).values, self._encode_whole(probe).values
        )

    def encode(self, texts: pa.Array, end_id: int) -> Ragged:
        """Encode each text and append ``end_id``. Nulls are treated as empty strings.

        Chunking is skipped for tokenizers found to produce tokens that span spaces.
        """
        ids = (
            self._encode_by_chunk(texts)
            if self._splits_at_spaces
            else self._encode_whole(texts)
        )
        terminated_ids = np.insert(ids.values, ids.offsets[1:], end_id).astype(
            "<u4", copy=False
        )
        return Ragged(terminated_ids, lengths_to_offsets(ids.lengths + 1))

    def _encode_by_chunk(self, texts: pa.Array) -> Ragged:
        chunks, text_offsets = _split_chunks(texts)
        encoded = pc.dictionary_encode(chunks)
        ids = Ragged.from_lists(
            self.encode_chunks(encoded.dictionary).take(encoded.indices)
        )
        return Ragged(ids.values, ids.offsets[text_offsets])

    def _encode_whole(self, texts: pa.Array) -> Ragged:
        encoded = (
            self._model.encode(t or "", add_special_tokens=False)
            for t in texts.to_pylist()
        )
        return Ragged.from_lists(
            pa.array([encoding.ids for encoding in encoded], TOKEN_LISTS)
        )

    def _encode_new(self, chunks: list[str]) -> pa.Array:
        ids, lengths = [], []
        for batch in batched(chunks, 256):
            encoding = self._model.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids += encoding.ids
            lengths += np.bincount(
                np.array(encoding.word_ids, int), minlength=len(batch)
            ).tolist()
        return Ragged(np.array(ids, np.uint32), lengths_to_offsets(lengths)).to_lists()

    @cached_property
    def is_fallback(self) -> np.ndarray:
        return np.array(["�" in self._model.decode([i]) for i in range(self.size)])


@lru_cache(maxsize=4)
def encoder_for(vocabulary: Vocabulary) -> Encoder:
    """Return the per-process encoder for a vocabulary, so successive tasks reuse its cache."""
    return (PieceEncoder if vocabulary.name.endswith(".model") else TextEncoder)(
        vocabulary
    )


def _split_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split before each isolated space or newline; return the chunks and per-text chunk offsets."""
    data = Ragged.from_bytes(texts)
    before = data.values[:-2]
    current = data.values[1:-1]
    after = data.values[2:]
    is_split = np.zeros(len(data.values) + 1, bool)
    is_split[1:-2] = (
        ((current == 0x20) | (current == 0x0A)) & (before > 0x20) & _STARTS_WORD[after]
    )
    is_split[data.offsets - 1] = False
    is_split[data.offsets] = True
    byte_offsets = np.flatnonzero(is_split)
    chunks = Ragged(data.values, byte_offsets).to_bytes().view(pa.string())
    return chunks, np.searchsorted(byte_offsets, data.offsets)
