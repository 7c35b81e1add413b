"""Encode texts as token ids using a pretrained tokenizer from the ``tokenizers`` library."""

import os
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from forecourt.llm.arrays import from_lists, lengths_to_offsets, batch_slices, to_lists
from forecourt.llm.words import is_letter, is_space, utf8_bytes

# Layout of binary token id columns. Training data loaders memory-map it, and checksums are computed over it.
ID_TYPE = np.dtype("<u4")

_CACHE_BYTES = 48 * 1024**2
_BYTES_PER_CALL = 4096

# In UTF-8, a whitespace character is either a byte up to 0x20 or starts with one of these four lead bytes.
_MAY_START_SPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer's JSON definition and its end-of-document token id.

    Set ``by_word`` if no token extends back past the whitespace before a word, or merges a letter with a following
    period or comma. This holds for typical byte-level and end-of-word BPE tokenizers. Workers then cache token ids
    per word, which gives the same result several times faster.
    """

    definition: str
    end_id: int
    by_word: bool = False

    @classmethod
    def load(
        cls, file: str, end_id: int, by_word: bool = False, folder: str | None = None
    ) -> "Vocabulary":
        """Read a tokenizer file from ``folder``, which defaults to the TOKENIZER_DIR environment variable."""
        with open(
            os.path.join(folder or os.environ["TOKENIZER_DIR"], file), encoding="utf-8"
        ) as source:
            return cls(source.read(), end_id, by_word)


class Encoder:
    """A tokenizer with a bounded word cache. Broadcast it so that each worker reuses its cache across tasks.

    Special token strings are encoded as ordinary text, so a document cannot inject a special token.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._tokenizer: Tokenizer | None = None
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids and per-text counts. Each text ends with ``end_id``; nulls count as empty."""
        segments, segment_offsets = self._parts(texts)
        dict_encoded = segments.dictionary_encode()
        ids, counts = from_lists(
            self._ids_of(dict_encoded.dictionary).take(dict_encoded.indices)
        )
        offsets = lengths_to_offsets(counts)[segment_offsets]
        return (
            np.insert(ids, offsets[1:], self._vocabulary.end_id),
            np.diff(offsets) + 1,
        )

    def _parts(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts into independently encodable segments. Return the segments and each text's segment offset."""
        data, bounds = utf8_bytes(texts)
        is_split = np.zeros(len(data) + 1, bool)
        is_split[bounds] = True
        if self._vocabulary.by_word:
            # Whitespace at the end of a text does not precede a word, regardless of how the next text starts.
            spaces = np.flatnonzero(is_space(data) & ~is_split[1:])
            is_split[spaces[~_MAY_START_SPACE[data[spaces + 1]]]] = True
            before_punctuation = np.flatnonzero(
                (data[1:] == ord(".")) | (data[1:] == ord(","))
            )
            is_split[before_punctuation[is_letter(data[before_punctuation])] + 1] = True
        offsets = np.flatnonzero(is_split)
        segments = pa.Array.from_buffers(
            pa.large_string(),
            len(offsets) - 1,
            [None, pa.py_buffer(offsets), pa.py_buffer(data)],
        )
        return segments, np.searchsorted(offsets, bounds)

    def _forget(self) -> None:
        self._known = pa.array([], pa.large_string())
        self._known_ids = pa.array([], pa.list_(pa.uint32()))

    def _ids_of(self, segments: pa.Array) -> pa.Array:
        """Return the token ids of each segment, tokenizing only cache misses. Segments must be distinct."""
        if self._known.nbytes + self._known_ids.nbytes > _CACHE_BYTES:
            self._forget()
        segment_indices = pc.index_in(self._known, segments).fill_null(-1).to_numpy()
        cache_indices = np.full(len(segments), -1)
        cache_indices[segment_indices[segment_indices >= 0]] = np.flatnonzero(
            segment_indices >= 0
        )
        misses = segments.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known) + np.arange(len(misses))
        new_ids = [
            self._tokenize(misses[rows])
            for rows in batch_slices(
                pc.binary_length(misses).to_numpy(), _BYTES_PER_CALL
            )
        ]
        self._known = pa.concat_arrays([self._known, misses])
        self._known_ids = pa.concat_arrays([self._known_ids, *new_ids])
        return self._known_ids.take(cache_indices)

    def _tokenize(self, segments: pa.Array) -> pa.Array:
        if self._tokenizer is None:
            self._tokenizer = Tokenizer.from_str(self._vocabulary.definition)
            self._tokenizer.encode_special_tokens = True
            self._tokenizer.no_truncation()
            self._tokenizer.no_padding()
        strings = segments.to_numpy(zero_copy_only=False).tolist()
        encoding = self._tokenizer.encode(
            strings, is_pretokenized=True, add_special_tokens=False
        )
        counts = np.bincount(np.array(encoding.word_ids, int), minlength=len(segments))
        return to_lists(np.array(encoding.ids, ID_TYPE), counts)
