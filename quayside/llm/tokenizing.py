"""Tokenize text in Spark tasks using a ``tokenizers`` definition."""

from __future__ import annotations

import gc
import os
from collections.abc import Iterable, Iterator
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from quayside.llm.arrays import (
    lengths_to_offsets,
    pack_binary,
    slice_by_weight,
    split_batches,
    expand_ranges,
    unpack_binary,
)
from quayside.llm.columns import select_id_and_text, sanitized_text

_CHUNK_BYTES = 4 * 2**20
_ENCODE_BATCH_WORDS = 2**16
_ENCODE_BATCH_BYTES = 2**19
_MAX_CACHE_BYTES = 16 * 2**20
_WORDS_PER_CALL = 256

_IS_LETTER = np.array([bytes([code]).isalpha() for code in range(256)])

_PROBE_TEXT = (
    "  It's  a\ttest,\n\n \u0301no \r\nMORE.. a.b 12 34 's -\x0b\x0c- . . <b> Σ 中 文 "
)


class EncodedBatch(NamedTuple):
    """A batch of consecutive documents with their token ids concatenated."""

    doc_ids: pa.Array
    lengths: np.ndarray
    ids: np.ndarray


def prepare_for_encoding(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with "" and invalid UTF-8 with U+FFFD."""
    return select_id_and_text(documents).withColumn("text", sanitized_text())


class DocumentEncoder:
    """Encodes whole texts without special tokens and appends ``end_id`` to each.

    The definition is read once from ``path`` and broadcast, so executors do not need the file.
    """

    def __init__(self, spark: SparkSession, path: str, end_id: int) -> None:
        if not 0 <= end_id < 2**32:
            raise ValueError("end_id must fit an unsigned 32-bit integer")
        definition = Path(path).read_text(encoding="utf-8")
        max_token_id = max(end_id, *Tokenizer.from_str(definition).get_vocab().values())
        self.dtype = np.dtype("<u2" if max_token_id < 2**16 else "<u4")
        self._end_id = end_id
        self._shared = spark.sparkContext.broadcast({"definition": definition})

    def runs(self, batches: Iterable[pa.RecordBatch]) -> Iterator[EncodedBatch]:
        """Encode :func:`prepare_for_encoding` rows in order, in batches of about 0.5 MB."""
        # Workers reuse broadcast values across tasks, so the encoder's word cache is reused too.
        state = self._shared.value
        if "encoder" not in state:
            gc.collect()  # Encoders from finished jobs are kept alive by reference cycles.
            state["encoder"] = TextEncoder(state["definition"], self.dtype)
        for chunk in split_batches(batches, _CHUNK_BYTES):
            for rows, ids, lengths in state["encoder"].encode(chunk["text"]):
                terminated_ids = np.insert(ids, np.cumsum(lengths), self._end_id)
                yield EncodedBatch(chunk["doc_id"][rows], lengths + 1, terminated_ids)
        pa.default_memory_pool().release_unused()


class TextEncoder:
    """Wraps a tokenizer and caches token ids per word when that does not change the output.

    Caching is safe if the tokenizer drops whitespace and uses no context across whitespace or
    between a letter and a following period or comma. This is checked with a probe text; tokenizers
    that fail the check encode whole texts instead.
    """

    def __init__(self, definition: str, dtype: np.dtype) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._dtype = dtype
        self._words = pa.array([], pa.string())
        self._ids = np.empty(0, dtype)
        self._lengths = np.empty(0, np.int32)
        self._ends_word = _end_of_word_mask(self._tokenizer)
        added_tokens = (
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        probe = [" ".join([_PROBE_TEXT, *added_tokens])]
        per_word_ids, _ = self._encode_any_words(
            _split_words(pa.array(probe)).flatten().to_pylist()
        )
        self._by_word = np.array_equal(per_word_ids, self._encode_texts(probe)[0])

    def encode(self, texts: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield (row slice, concatenated token ids, token count per text) for each batch in order."""
        if not self._by_word:
            for rows in slice_by_weight(
                pc.binary_length(texts).to_numpy(), _ENCODE_BATCH_BYTES
            ):
                yield rows, *self._encode_texts(texts[rows].to_pylist())
            return
        word_lists = _split_words(texts)
        words = word_lists.flatten().dictionary_encode()
        ids, starts, lengths = self._look_up(words.dictionary)
        codes = words.indices.to_numpy()
        offsets = word_lists.offsets.to_numpy()
        for rows in slice_by_weight(np.diff(offsets), _ENCODE_BATCH_WORDS):
            batch_offsets = offsets[rows.start : rows.stop + 1]
            batch_codes = codes[batch_offsets[0] : batch_offsets[-1]]
            tokens_per_word = lengths[batch_codes]
            tokens_per_text = np.diff(
                lengths_to_offsets(tokens_per_word)[batch_offsets - batch_offsets[0]]
            )
            yield rows, ids[
                expand_ranges(starts[batch_codes], tokens_per_word)
            ], tokens_per_text

    def _look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a token id buffer and the offset and length of each of the distinct ``words``."""
        input_indices = (
            pc.index_in(self._words, value_set=words).fill_null(-1).to_numpy()
        )
        cache_hits = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[cache_hits]] = cache_hits
        cache_misses = np.flatnonzero(cache_indices < 0)
        # Group alphabetic words together so they can use the fast path.
        cache_misses = cache_misses[
            pc.sort_indices(pc.utf8_is_alpha(words.take(cache_misses))).to_numpy()
        ]
        cache_indices[cache_misses] = len(self._words) + np.arange(len(cache_misses))

        new_words = words.take(cache_misses)
        new_ids, new_lengths = self._encode_words(new_words)
        ids = np.append(self._ids, new_ids)
        lengths = np.append(self._lengths, new_lengths)
        if self._words.nbytes + new_words.nbytes <= _MAX_CACHE_BYTES:
            self._words = pa.concat_arrays([self._words, new_words])
            self._ids, self._lengths = ids, lengths
        return ids, lengths_to_offsets(lengths)[cache_indices], lengths[cache_indices]

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids = [np.empty(0, self._dtype)]
        lengths = np.zeros(len(words), np.int32)
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[start : start + _WORDS_PER_CALL].to_pylist()
            batch_ids, counts = self._encode_plain_words(
                batch
            ) or self._encode_any_words(batch)
            ids.append(batch_ids)
            lengths[start : start + len(batch)] = counts
        return np.concatenate(ids), lengths

    def _encode_plain_words(
        self, words: list[str]
    ) -> tuple[np.ndarray, np.ndarray] | None:
        """Encode words as a single text, which is twice as fast.

        Return None unless every word is alphabetic and ends with an end-of-word token.
        """
        if not (self._ends_word.any() and all(map(str.isalpha, words))):
            return None
        ids, _ = self._encode_texts([" ".join(words)])
        word_ends = np.flatnonzero(self._ends_word[ids])
        return (
            (ids, np.diff(word_ends, prepend=-1))
            if len(word_ends) == len(words)
            else None
        )

    def _encode_any_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encoding = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        word_indices = np.array(encoding.word_ids, np.int64)
        return np.array(encoding.ids, self._dtype), np.bincount(
            word_indices, minlength=len(words)
        )

    def _encode_texts(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), self._dtype
        )
        return ids, np.array([len(encoding) for encoding in encodings])


def _split_words(texts: pa.Array) -> pa.ListArray:
    """Split texts on whitespace and between a letter and a following period or comma."""
    data, sizes = unpack_binary(texts)
    punct_indices = np.flatnonzero((data == ord(".")) | (data == ord(",")))
    punct_indices = punct_indices[_IS_LETTER[data[punct_indices - 1]]]
    padded_sizes = sizes + np.diff(
        np.searchsorted(punct_indices, lengths_to_offsets(sizes))
    )
    padded_texts = pack_binary(np.insert(data, punct_indices, ord(" ")), padded_sizes)
    return pc.ascii_split_whitespace(padded_texts.view(pa.string()))


def _end_of_word_mask(tokenizer: Tokenizer) -> np.ndarray:
    """Return a mask, indexed by token id, of the tokens that have the end-of-word suffix."""
    suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
    vocabulary = tokenizer.get_vocab()
    mask = np.zeros(max(vocabulary.values()) + 1, bool)
    mask[
        [
            token_id
            for token, token_id in vocabulary.items()
            if suffix and token.endswith(suffix)
        ]
    ] = True
    return mask
