"""Vectorized word tokenization and 64-bit hashing on UTF-8 bytes, without allocating strings."""

import unicodedata
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from forecourt.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    lengths_to_offsets,
    parent_indices,
    batch_slices,
    concat_ranges,
    dictionary_encode,
)

# Tasks process texts in batches of this size to bound memory use. A longer text forms a single batch.
TEXT_BATCH_BYTES = 2 * 1024**2

_ROW_BYTES = 64
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)

# Scripts written without spaces between words, as ascending half-open code point ranges.
_UNSPACED_SCRIPT_RANGES = np.ravel(
    [
        (0x0E00, 0x10A0),  # Thai, Lao, Tibetan, Myanmar
        (0x1780, 0x1800),  # Khmer
        (0x1950, 0x1AB0),  # Tai scripts, Buginese
        (0x1B00, 0x1B80),  # Balinese
        (0x2E80, 0xA4D0),  # Han, kana, Bopomofo, Yi, and their punctuation
        (0xA980, 0xAA00),  # Javanese, Myanmar extensions
        (0xAA60, 0xAAE0),  # Myanmar extensions, Tai Viet
        (0xF900, 0xFB00),  # Han compatibility forms
        (0xFE10, 0xFE70),  # vertical and small punctuation
        (0xFF00, 0xFFF0),  # full-width and half-width forms
        (0x1AFF0, 0x1B300),  # kana extensions, Nushu
        (0x20000, 0x40000),  # Han extensions
    ]
)


def text_batch_slices(
    texts: pa.Array, target_bytes: int = TEXT_BATCH_BYTES
) -> Iterator[slice]:
    """Return row slices of about ``target_bytes`` each, without splitting any text."""
    return batch_slices(
        pc.binary_length(texts).fill_null(0).to_numpy().astype(int) + _ROW_BYTES,
        target_bytes,
    )


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], target_bytes: int = TEXT_BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that the ``text`` column of each holds about ``target_bytes``."""
    for batch in batches:
        for row_slice in text_batch_slices(batch["text"], target_bytes):
            yield batch[row_slice]


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of the texts and their offsets. Nulls are treated as empty strings."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(
        texts.buffers()[1], np.int64, len(texts) + 1, 8 * texts.offset
    )
    return (
        np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == 0x20) | (data - np.uint8(0x09) <= 0x0D - 0x09)


def is_letter(data: np.ndarray) -> np.ndarray:
    """Return a mask of bytes in A-Z or a-z."""
    return (data | 0x20) - np.uint8(ord("a")) < 26


def is_alphanumeric(data: np.ndarray) -> np.ndarray:
    """Return a mask of bytes in A-Z, a-z, 0-9, or any non-ASCII character other than common punctuation.

    The excluded ranges are U+0080 to U+00BF and U+2000 to U+207F: spaces, dashes, quotation marks, etc.
    """
    mask = is_letter(data) | (data - np.uint8(ord("0")) < 10) | (data >= 0x80)
    latin_punct = np.flatnonzero(data == 0xC2)
    general_punct = np.flatnonzero(data == 0xE2)
    general_punct = general_punct[data.take(general_punct + 1, mode="clip") <= 0x81]
    mask.put(
        np.concatenate(
            [
                latin_punct,
                latin_punct + 1,
                general_punct,
                general_punct + 1,
                general_punct + 2,
            ]
        ),
        False,
        mode="clip",
    )
    return mask


def _find_unspaced_characters(
    data: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the byte offset, byte length and code point of each character from an unspaced script."""
    starts = np.flatnonzero(data >= 0xE0)
    byte1, byte2, byte3, byte4 = (
        data.take(starts + i, mode="clip").astype(np.int32) for i in range(4)
    )
    code_points = (byte1 & 0x0F) << 12 | (byte2 & 0x3F) << 6 | byte3 & 0x3F
    is_four_byte = byte1 >= 0xF0
    code_points = np.where(is_four_byte, code_points << 6 | byte4 & 0x3F, code_points)
    is_unspaced = (
        np.searchsorted(_UNSPACED_SCRIPT_RANGES, code_points, "right") % 2 == 1
    )
    return starts[is_unspaced], 3 + is_four_byte[is_unspaced], code_points[is_unspaced]


@dataclass(frozen=True)
class Words:
    """Byte spans of the words in a batch of texts. Text ``i`` contains words ``offsets[i]:offsets[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> "Words":
        """Tokenize on ASCII whitespace."""
        data, text_offsets = utf8_bytes(texts)
        return cls._runs_of(~is_space(data), data, text_offsets)

    @classmethod
    def alphanumeric(cls, texts: pa.Array) -> "Words":
        """Tokenize into lowercase runs of letters and digits."""
        data, text_offsets = utf8_bytes(pc.utf8_lower(texts))
        return cls._runs_of(is_alphanumeric(data), data, text_offsets)

    @classmethod
    def in_any_script(cls, texts: pa.Array) -> "Words":
        """Tokenize like ``alphanumeric``, but treat each letter, mark or digit of an unspaced script as one word."""
        data, text_offsets = utf8_bytes(pc.utf8_lower(texts))
        starts, char_lengths, code_points = _find_unspaced_characters(data)
        unique_code_points, indices = dictionary_encode(code_points)
        is_separator = np.array(
            [
                unicodedata.category(chr(cp))[0] in "PSZ"
                for cp in unique_code_points.tolist()
            ],
            bool,
        )[indices]
        word_mask = is_alphanumeric(data)
        word_mask[concat_ranges(starts[is_separator], char_lengths[is_separator])] = (
            False
        )
        return cls._runs_of(
            word_mask, data, text_offsets, starts, starts + char_lengths
        )

    @classmethod
    def _runs_of(
        cls,
        word_mask: np.ndarray,
        data: np.ndarray,
        text_offsets: np.ndarray,
        *extra_boundaries: np.ndarray
    ) -> "Words":
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~(word_mask[1:] & word_mask[:-1])
        is_boundary[np.concatenate([text_offsets, *extra_boundaries])] = True
        starts = np.flatnonzero(word_mask & is_boundary[:-1])
        lengths = np.flatnonzero(word_mask & is_boundary[1:]) + 1 - starts
        # Pad the buffer so an 8-byte read is safe at any offset.
        return cls(
            np.concatenate([data, np.zeros(8, np.uint8)]),
            starts,
            lengths,
            np.searchsorted(starts, text_offsets),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self, lengths: np.ndarray | None = None) -> np.ndarray:
        """Hash each word, or only its first ``lengths`` bytes if given."""
        lengths = self.lengths if lengths is None else lengths
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        hashes = mix64(
            (uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
            + lengths.astype(np.uint64) * GOLDEN_RATIO_64
        )
        long_words = np.flatnonzero(lengths > 8)
        if len(long_words):
            block_counts = (lengths[long_words] - 1) // 8
            word_indices = np.repeat(long_words, block_counts)
            block_offsets = 8 * concat_ranges(np.ones_like(block_counts), block_counts)
            tail_blocks = (
                uint64_view[self.starts[word_indices] + block_offsets]
                & _LOW_BYTE_MASKS[np.minimum(lengths[word_indices] - block_offsets, 8)]
            )
            tail_blocks = mix64(tail_blocks + mix64(block_offsets.astype(np.uint64)))
            hashes[long_words] = mix64(
                hashes[long_words]
                + np.add.reduceat(tail_blocks, lengths_to_offsets(block_counts)[:-1])
            )
        return hashes

    def windows(self, window_size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index and text index of each sliding window of ``window_size`` words within a text."""
        window_counts = np.maximum(self.counts - window_size + 1, 0)
        return concat_ranges(self.offsets[:-1], window_counts), parent_indices(
            window_counts
        )

    def strings(
        self, indices: np.ndarray, lengths: np.ndarray | None = None
    ) -> pa.Array:
        """Return the selected words as a binary array, truncated to ``lengths`` bytes if given."""
        lengths = self.lengths[indices] if lengths is None else lengths
        buffers = [
            lengths_to_offsets(lengths),
            self.data[concat_ranges(self.starts[indices], lengths)],
        ]
        return pa.Array.from_buffers(
            pa.large_binary(), len(lengths), [None, *map(pa.py_buffer, buffers)]
        )


def ngram_hashes(hashes: np.ndarray, ngram_size: int, seed: int = 0) -> np.ndarray:
    """Hash each sliding window of ``ngram_size`` values. Different seeds give independent hashes.

    Each step combines two hashed spans into one up to twice as long, so the cost grows with ``log(ngram_size)``.
    """
    combined = mix64(hashes + np.uint64(seed)) if seed else hashes
    span_length = 1
    while span_length < ngram_size:
        step = min(span_length, ngram_size - span_length)
        combined = mix64(combined[:-step] * GOLDEN_RATIO_64 + combined[step:])
        span_length += step
    return combined
