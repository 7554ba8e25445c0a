"""Tokenize full documents using a vocabulary file from the `tokenizers` library."""

import os
import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import AddedToken, Tokenizer

from weatherstream.llm.batches import (
    Batches,
    Rows,
    slice_batches,
    map_batches,
    spans_to_indices,
)

EncodedDocuments = Iterator[tuple[int | None, np.ndarray]]

_BYTES_PER_BATCH = 8 * 2**20
_WORDS_PER_CALL = 500
_MAX_CACHE_BYTES = 64 * 2**20
# A Unicode noncharacter, registered as an added token to delimit words encoded in a single call.
_SEPARATOR = chr(0xFDD0)
_BLANKS = b" \n"
_STOPS = b".,;:!?"
_LETTERS = string.ascii_letters.encode()


@dataclass(frozen=True)
class Encoder:
    """A tokenizer definition and its end-of-document token id.

    With `by_words`, each worker encodes every distinct word once and caches its token ids. A word
    boundary is a space or newline after a visible character, or punctuation after a letter. This
    is several times faster and produces identical ids for tokenizers that always split at those
    boundaries, as standard byte-level and word-level BPE do. Disable it for other tokenizers.
    """

    definition: str
    end_id: int
    by_words: bool = True

    @classmethod
    def from_file(cls, name: str, end_id: int, folder: str | None = None) -> "Encoder":
        """Load the vocabulary file `name` from `folder`, which defaults to `$TOKENIZER_DIR`."""
        path = Path(folder or os.environ["TOKENIZER_DIR"], name)
        return cls(path.read_text(encoding="utf-8"), end_id)

    def largest_id(self) -> int:
        """Return the maximum token id this encoder can emit."""
        return max(self.end_id, *_load_tokenizer(self.definition).get_vocab().values())

    def encode(self, batches: Batches) -> EncodedDocuments:
        """Yield each row's `doc_id` and the token ids of its `text`, with `end_id` appended."""
        end_token = np.array([self.end_id], np.uint32)
        for batch in slice_batches(batches, _BYTES_PER_BATCH):
            texts = batch["text"]
            if (
                self.by_words
                and not pc.match_substring_regex(texts, _SEPARATOR).true_count
            ):
                encoded = self._known_words.encode(texts)
            else:
                encoded = (
                    _encode_text(self._tokenizer, text.as_py()) for text in texts
                )
            for doc_id, token_ids in zip(batch["doc_id"].to_pylist(), encoded):
                yield doc_id, np.concatenate([token_ids, end_token])

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        return _load_tokenizer(self.definition)

    @cached_property
    def _known_words(self) -> "_KnownWords":
        return _KnownWords(_load_tokenizer(self.definition))


def map_encoded(
    texts: DataFrame,
    encoder: Encoder,
    func: Callable[[EncodedDocuments], Rows],
    schema: str,
) -> DataFrame:
    """Tokenize each partition of (`doc_id`, `text`) rows and apply `func` to the result.

    The encoder is serialised with the task closure, so executors don't need the vocabulary file.
    """
    # Workers reuse broadcast values across tasks, which preserves the encoder's word cache.
    worker_cache = texts.sparkSession.sparkContext.broadcast({})

    def process_partition(batches: Batches) -> Rows:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return func(worker_cache.value.setdefault("encoder", encoder).encode(batches))

    return map_batches(texts, process_partition, schema)


class _KnownWords:
    """Cache of token ids per word, cleared entirely when it exceeds the memory limit."""

    def __init__(self, tokenizer: Tokenizer):
        tokenizer.add_tokens([AddedToken(_SEPARATOR, normalized=False)])
        self._tokenizer = tokenizer
        self._forget()

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the token ids of each text."""
        if self._words.nbytes + self._ids.nbytes > _MAX_CACHE_BYTES:
            self._forget()
        words, text_bounds = _split_into_words(texts)
        cache_indices = self._learn(words.dictionary)
        starts = self._bounds[cache_indices]
        spans = np.stack([starts, self._bounds[cache_indices + 1] - starts - 1], axis=1)
        for word_indices in np.split(words.indices.to_numpy(), text_bounds[1:-1]):
            yield self._ids.take(spans_to_indices(*spans.take(word_indices, axis=0).T))

    def _learn(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each of the distinct `words`, encoding and caching misses."""
        cache_hits = pc.index_in(self._words, words)
        cache_indices = np.full(len(words), -1)
        cache_indices[cache_hits.drop_null().to_numpy()] = pc.indices_nonzero(
            cache_hits.is_valid()
        )
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        id_chunks = [self._ids]
        for offset in range(0, len(new_words), _WORDS_PER_CALL):
            word_batch = new_words.slice(offset, _WORDS_PER_CALL).to_pylist()
            id_chunks.append(
                _encode_text(self._tokenizer, _SEPARATOR.join([*word_batch, ""]))
            )
        self._words, self._ids = pa.concat_arrays(
            [self._words, new_words]
        ), np.concatenate(id_chunks)
        separator_positions = np.flatnonzero(
            self._ids == self._tokenizer.token_to_id(_SEPARATOR)
        )
        self._bounds = np.append(0, separator_positions + 1)
        return cache_indices

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.large_string()), np.empty(0, np.uint32)
        self._bounds = np.zeros(1, np.int64)


def _load_tokenizer(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _encode_text(tokenizer: Tokenizer, text: str) -> np.ndarray:
    return np.array(
        tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32
    )


def _split_into_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the words of all texts, with leading whitespace, and each text's word offset."""
    texts = texts.cast(pa.large_string())
    _, offsets_buffer, data_buffer = texts.buffers()
    text_offsets = np.frombuffer(offsets_buffer, np.int64)[texts.offset :][
        : len(texts) + 1
    ]
    utf8 = np.frombuffer(data_buffer, np.uint8)
    positions = text_offsets[0] + np.flatnonzero(
        utf8[text_offsets[0] : text_offsets[-1]] <= max(_BLANKS + _STOPS)
    )
    is_boundary = np.zeros(text_offsets[-1] + 1, bool)
    is_boundary[positions] = _is_word_start(utf8, positions)
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    words = pa.LargeStringArray.from_buffers(
        len(word_offsets) - 1, pa.py_buffer(word_offsets), data_buffer
    )
    return words.dictionary_encode(), np.searchsorted(word_offsets, text_offsets)


def _is_word_start(utf8: np.ndarray, positions: np.ndarray) -> np.ndarray:
    current, prev1, prev2, prev3 = (
        utf8.take(positions - lag, mode="clip") for lag in range(4)
    )
    # All non-ASCII whitespace has a UTF-8 lead byte of C2, E1, E2 or E3.
    after_visible = (prev1 > 0x20) & (prev1 < 0x7F)
    after_visible |= (
        ((prev2 > 0xC2) & (prev2 < 0xE0)) | (prev3 == 0xE0) | (prev3 > 0xE3)
    )
    return (_in_byte_set(current, _BLANKS) & after_visible) | (
        _in_byte_set(current, _STOPS) & _in_byte_set(prev1, _LETTERS)
    )


def _in_byte_set(values: np.ndarray, byte_set: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_set)).take(values)
