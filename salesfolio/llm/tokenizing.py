"""Encode text as token ids using a pretrained tokenizer from the ``tokenizers`` library."""

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from salesfolio.llm.arrays import (
    Batches,
    to_binary_array,
    hash_spans,
    to_list_array,
    slice_batches,
    get_utf8_buffers,
)

_SLICE_BYTES = 2 << 20
_CACHE_BYTES = 40 << 20
_SLOT_BITS = 22
# UTF-8 lead bytes of the non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
# Basic Latin to Cyrillic: letters that never combine with adjacent letters under Unicode normalisation.
_ALPHABETIC_BLOCKS = range(0x41, 0x530)
# Detects tokenizers whose tokens or added spaces depend on adjacent words: they encode this differently word by word.
_PROBE_TEXT = "One of the  words, it's\n\nÉté. \n 12 345 a.b-c!?\u00a0 ß\tx\nEnd "


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer's JSON ``definition`` and its end-of-document token id."""

    definition: str
    end_id: int

    @classmethod
    def load(cls, name: str, end_id: int, folder: str | None = None) -> "Vocabulary":
        """Load the file ``name`` from ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
        return cls(
            Path(folder or os.environ["TOKENIZER_DIR"], name).read_text("utf-8"), end_id
        )

    def encode(
        self, batches: Batches
    ) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        """Yield ``(doc_ids, token_ids, offsets)`` for each batch slice, appending ``end_id`` to every document."""
        encoder = Encoder(self.definition)
        for batch in slice_batches(batches, _SLICE_BYTES):
            token_ids, offsets = encoder.encode(batch["text"])
            yield batch["doc_id"], np.insert(
                token_ids, offsets[1:], self.end_id
            ), offsets + np.arange(len(offsets))
            pa.default_memory_pool().release_unused()


class Encoder:
    """A caching encoder that matches ``Tokenizer.encode(text, add_special_tokens=False)`` but is several times faster.

    Texts are split where byte-level and word-level BPE always start a new token, and each distinct word is
    tokenized once. Falls back to encoding whole texts if splitting changes the token ids of a probe text.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._opens_word = np.arange(256) > ord(" ")
        self._opens_word[
            [*_UNICODE_SPACE_LEAD_BYTES, *(token.encode()[0] for token in added_tokens)]
        ] = False
        self._closes_word = np.isin(
            np.arange(256), [*map(ord, set(punctuation).difference(*added_tokens))]
        )
        self._spelling = self._letter_spelling()
        self._is_plain = re.compile(
            f" ?[a{''.join(map(chr, self._spelling)).strip()}]+"
        ).fullmatch
        self._forget()
        self._by_word = not any(re.search(r"\s", token) for token in added_tokens)
        if self.encode(pa.array([_PROBE_TEXT]))[0].tolist() != self._whole(_PROBE_TEXT):
            self._by_word = False
            self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of ``texts`` and the offsets delimiting each text."""
        data, offsets = get_utf8_buffers(texts)
        word_offsets = (
            self._word_starts(data, offsets) if self._by_word else np.unique(offsets)
        )
        words = to_binary_array(data, word_offsets).dictionary_encode()
        encoded = self._recall(words.dictionary).take(words.indices)
        return encoded.values.to_numpy(), encoded.offsets.to_numpy()[
            np.searchsorted(word_offsets, offsets)
        ].astype(np.int64)

    def _forget(self) -> None:
        self._words, self._ids = pa.array([b""]), pa.array([[]], pa.list_(pa.int32()))
        self._slots = np.zeros(1 << _SLOT_BITS, np.int32)

    def _recall(self, words: pa.Array) -> pa.ListArray:
        """Look up the token ids of distinct ``words`` in a direct-mapped cache, encoding and caching any misses."""
        if self._words.nbytes + self._ids.nbytes > _CACHE_BYTES:
            self._forget()
        data, offsets = get_utf8_buffers(words)
        slots = hash_spans(data, offsets[:-1], np.diff(offsets)) >> 64 - _SLOT_BITS
        cache_indices = self._slots[slots]
        is_miss = pc.not_equal(self._words.take(cache_indices), words).to_numpy(
            zero_copy_only=False
        )
        uncached_words = words.filter(is_miss)
        cache_indices[is_miss] = self._slots[slots[is_miss]] = len(
            self._words
        ) + np.arange(len(uncached_words))
        self._words = pa.concat_arrays([self._words, uncached_words])
        self._ids = pa.concat_arrays([self._ids, self._encode_each(uncached_words)])
        return self._ids.take(cache_indices)

    def _word_starts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the byte offsets at which to split the texts into words.

        Splits fall between an ASCII letter and punctuation, before a word's leading space, and on both sides of
        its leading newline.
        """
        is_boundary = np.zeros(len(data) + 1, bool)
        is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
        word_ends = (
            np.flatnonzero(is_letter[:-1] & ~is_letter[1:] & (data[1:] != ord(" "))) + 1
        )
        is_boundary[word_ends] = self._closes_word[data[word_ends]]
        is_separator = np.append((data == ord(" ")) | (data == ord("\n")), False)
        # Trailing whitespace must not be treated as preceding the next text's first word.
        is_separator[offsets - 1] = False
        separators = np.flatnonzero(is_separator)
        separators = separators[self._opens_word[data[separators + 1]]]
        is_boundary[separators] = is_boundary[
            separators[data[separators] == ord("\n")] + 1
        ] = True
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    def _encode_each(self, words: pa.Array) -> pa.ListArray:
        """Encode each word. Plain alphabetic words go directly to the model, as other steps only remap their characters."""
        token_ids = []
        offsets = [0]
        tokenize = self._tokenizer.model.tokenize
        for word in map(bytes.decode, words.to_numpy(zero_copy_only=False)):
            if self._by_word and self._is_plain(word):
                token_ids += [
                    token.id for token in tokenize(word.translate(self._spelling))
                ]
            else:
                token_ids += self._whole(word)
            offsets.append(len(token_ids))
        return to_list_array(np.array(token_ids, np.int32), np.array(offsets))

    def _whole(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _pieces(self, text: str) -> list[str]:
        """Normalise and pre-tokenize ``text`` into the pieces passed to the tokenizer's model."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        text = text if normalizer is None else normalizer.normalize_str(text)
        return (
            [text]
            if pre_tokenizer is None
            else [piece for piece, _ in pre_tokenizer.pre_tokenize_str(text)]
        )

    def _letter_spelling(self) -> dict[int, str]:
        """Map a leading space, and each letter that does not split a word, to its pre-tokenized form."""
        translation_table = {ord(" "): "".join(self._pieces(" a"))[:-1]}
        for letter in filter(str.isalpha, map(chr, _ALPHABETIC_BLOCKS)):
            pieces = self._pieces(f"a{letter}a")
            if len(pieces) == 1:
                translation_table[ord(letter)] = pieces[0][1:-1]
        return translation_table
