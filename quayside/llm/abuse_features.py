"""Dense features for abusive language detection, computed once per distinct word in a batch."""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quayside.llm.arrays import (
    lengths_to_offsets,
    lengths_to_row_indices,
    pack_binary,
    run_start_mask,
    unpack_binary,
)

# Evidence thresholds, in nats, at which a lexicon term counts as a hit, from weakest to strongest.
EVIDENCE_TIERS = (4.0, 6.0, 8.0, 12.0, 24.0)

_ABUSIVE_EVIDENCE_THRESHOLD = 8.0
_STEM_LENGTHS = (4, 6)
_CONTEXT_WINDOW_WORDS = 5

# Second-person pronouns in English, German, French and Spanish.
_SECOND_PERSON = (
    "you your yours yourself yourselves you're u ur "
    "du dich dir dein deine euch euer "
    "tu toi te ton tes vous votre vos "
    "tú tus usted ustedes vosotros"
).split()

# Leetspeak substitutions, and separators inserted between letters to obfuscate a word.
_LEETSPEAK_TABLE = np.frombuffer(bytes.maketrans(b"013457@$!", b"oieastasi"), np.uint8)
_SEPARATOR_CHARS = b".-_*"

_OUTER_PUNCTUATION = "".join(sorted(set(string.punctuation) - set("@$"))) + "¡¿«»‘’“”„…"


class Lexicon(NamedTuple):
    """Words and stems (ending in ``*``), each with its weight of evidence for toxicity."""

    terms: pa.Array
    evidence: np.ndarray

    def weigh(self, terms: pa.Array) -> np.ndarray:
        indices = pc.index_in(terms, value_set=self.terms).fill_null(-1).to_numpy()
        return np.append(self.evidence, 0.0)[indices]


class WordBatch:
    """A tokenized batch of texts, holding both raw words and normalized lexicon terms."""

    def __init__(self, texts: pa.Array) -> None:
        tokens = pc.utf8_split_whitespace(
            pc.utf8_trim_whitespace(texts.cast(pa.string()))
        )
        encoded = tokens.flatten().dictionary_encode()
        self._counts = tokens.value_lengths().to_numpy()
        self._owners = lengths_to_row_indices(self._counts)
        self._codes = encoded.indices.to_numpy()
        self._written = encoded.dictionary
        self._plain, self._disguised = _deobfuscate(self._written)
        stems = (
            pc.utf8_slice_codeunits(self._plain, 0, length) for length in _STEM_LENGTHS
        )
        self._terms = [
            self._plain,
            *(pc.binary_join_element_wise(s, "*", "") for s in stems),
        ]

    def text_counts(
        self, labels: np.ndarray, num_classes: int
    ) -> tuple[pa.Array, np.ndarray]:
        """Return the distinct terms and their document frequency in each class."""
        terms = pa.concat_arrays(self._terms).dictionary_encode()
        codes = terms.indices.to_numpy().astype(np.int64).reshape(len(self._terms), -1)
        term_text_keys = np.sort(
            codes[:, self._codes] * len(labels) + self._owners, axis=None
        )
        term_ids, text_ids = np.divmod(
            term_text_keys[run_start_mask(term_text_keys)], len(labels)
        )
        counts = np.bincount(
            term_ids * num_classes + labels[text_ids],
            minlength=len(terms.dictionary) * num_classes,
        )
        return terms.dictionary, counts.reshape(-1, num_classes)

    def features(self, lexicon: Lexicon) -> np.ndarray:
        """Return one feature vector per text.

        Features cover lexicon hits, proximity to second-person pronouns, capitalization,
        punctuation and obfuscation.
        """
        weights = [lexicon.weigh(terms) for terms in self._terms]
        weights.append(np.max(weights, axis=0))
        hits = [
            self._count(weight >= tier) for weight in weights for tier in EVIDENCE_TIERS
        ]
        is_abusive = weights[-1] >= _ABUSIVE_EVIDENCE_THRESHOLD
        is_second_person = _to_numpy_mask(
            pc.is_in(self._plain, pa.array(_SECOND_PERSON))
        )
        hits += [
            self._nearness(is_abusive, is_second_person),
            self._count(is_abusive & self._disguised),
        ]

        data, sizes = unpack_binary(self._written)
        is_all_caps = _to_numpy_mask(pc.utf8_is_upper(self._written)) & (sizes > 2)
        style_counts = [
            self._count(is_second_person),
            self._count(is_all_caps),
            self._count(
                _count_matching_bytes(data, sizes, string.ascii_uppercase.encode())
            ),
            self._count(_count_matching_bytes(data, sizes, b"!?")),
            self._count(
                _count_matching_bytes(data, sizes, string.punctuation.encode())
            ),
            self._count(self._disguised),
        ]
        rates = [total / self._counts for total in hits + style_counts]
        return np.column_stack([*hits, *rates, np.log(self._counts)])

    def _count(self, word_values: np.ndarray) -> np.ndarray:
        """Sum ``word_values`` (one per distinct word, mostly zero) over the words of each text."""
        positions = np.flatnonzero(word_values.astype(bool)[self._codes])
        return np.bincount(
            self._owners[positions],
            word_values[self._codes[positions]],
            len(self._counts),
        )

    def _nearness(
        self, is_abusive: np.ndarray, is_second_person: np.ndarray
    ) -> np.ndarray:
        """Sum, per text, each abusive word's inverse distance to the nearest second-person pronoun.

        Pronouns outside the context window are ignored.
        """
        positions = np.flatnonzero(is_abusive[self._codes])
        proximity = np.zeros(len(positions))
        for distance in range(_CONTEXT_WINDOW_WORDS, 0, -1):
            for neighbors in (positions - distance, positions + distance):
                clipped = neighbors.clip(0, len(self._codes) - 1)
                same_text = (neighbors == clipped) & (
                    self._owners[clipped] == self._owners[positions]
                )
                proximity[same_text & is_second_person[self._codes[clipped]]] = (
                    1 / distance
                )
        return np.bincount(self._owners[positions], proximity, len(self._counts))


def _deobfuscate(words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Lowercase words, decode leetspeak, strip separators and collapse elongated letters.

    Return the normalized words and a mask of those that were obfuscated.
    """
    data, sizes = unpack_binary(pc.utf8_trim(pc.utf8_lower(words), _OUTER_PUNCTUATION))
    offsets = lengths_to_offsets(sizes)
    translated = _LEETSPEAK_TABLE[data]
    is_repeat = np.zeros(len(data) + 1, bool)
    is_repeat[1:-1] = (translated[1:] == translated[:-1]) & (translated[1:] < 0x80)
    is_repeat[offsets] = False
    is_elongated = is_repeat[:-1] & (is_repeat[1:] | np.roll(is_repeat, 1)[:-1])
    drop_mask = is_elongated | _byte_mask(data, _SEPARATOR_CHARS)

    normalized = pack_binary(
        translated[~drop_mask], sizes - _sum_per_word(drop_mask, offsets)
    ).cast(pa.string())
    changed = _sum_per_word(drop_mask | (translated != data), offsets) > 0
    return normalized, changed & (
        _count_matching_bytes(data, sizes, string.ascii_lowercase.encode()) > 0
    )


def _count_matching_bytes(
    data: np.ndarray, sizes: np.ndarray, target_bytes: bytes
) -> np.ndarray:
    return _sum_per_word(_byte_mask(data, target_bytes), lengths_to_offsets(sizes))


def _sum_per_word(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(lengths_to_offsets(flags)[offsets])


def _byte_mask(data: np.ndarray, target_bytes: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(target_bytes))[data]


def _to_numpy_mask(values: pa.BooleanArray) -> np.ndarray:
    return values.to_numpy(zero_copy_only=False)
