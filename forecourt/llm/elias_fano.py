"""Elias-Fano encoding of sorted integers, with vectorized queries directly on the encoded data (Vigna, 2013).

Each of ``n`` values below ``u`` takes about ``2 + log2(u / n)`` bits. The low bits are bit-packed unchanged. The high
parts are unary-coded: the value at index ``i`` sets bit ``high part + i`` of a single bit vector.
"""

import numpy as np

from forecourt.llm.arrays import lengths_to_offsets

_EACH_BYTE = np.uint64(0x0101010101010101)
_TOP_BITS = np.uint64(0x8080808080808080)
_HEADER_WORDS = 3

# Lookup table from each byte value to the positions of its set bits, in ascending order.
_SET_BITS = np.argsort(
    1 - np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], 1, bitorder="little"),
    1,
    "stable",
)


def _pack_bits(fields: np.ndarray, bit_offsets: np.ndarray, words: int) -> np.ndarray:
    """Pack non-overlapping fields into 64-bit words at the given bit offsets."""
    packed = np.zeros(words, np.uint64)
    shifts = (bit_offsets & 63).view(np.uint64)
    np.add.at(packed, bit_offsets >> 6, fields << shifts)
    np.add.at(packed, (bit_offsets >> 6) + 1, fields >> 1 >> (63 - shifts))
    return packed


def _low_word_count(count: int, width: int) -> int:
    return count * width // 64 + 2


def encode(values: np.ndarray) -> np.ndarray:
    """Encode non-decreasing, non-negative 64-bit integers as an array of 64-bit words.

    The layout is a header (count, low-bit width, last value), then the low bits, then the high bits.
    """
    count = len(values)
    last = int(values[-1]) if len(values) else 0
    width = min(max((last // max(count, 1)).bit_length() - 1, 0), 56)
    low = _pack_bits(
        (values & (1 << width) - 1).view(np.uint64),
        np.arange(count) * width,
        _low_word_count(count, width),
    )
    high = np.zeros(((count + (last >> width)) // 64 + 1) * 64, bool)
    high[(values >> width) + np.arange(count)] = True
    header = np.array([count, width, last], np.uint64)
    return np.concatenate(
        [header, low, np.packbits(high, bitorder="little").view(np.uint64)]
    )


def _nth_set_bit(words: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Return the position of the set bit with the given rank in each word.

    Uses broadword (SWAR) select to count and compare all eight bytes of a word at once.
    """
    ranks = ranks.view(np.uint64)
    prefix_counts = np.bitwise_count(words.view(np.uint8)).view(np.uint64) * _EACH_BYTE
    skipped_bits = (
        np.bitwise_count((ranks * _EACH_BYTE | _TOP_BITS) - prefix_counts & _TOP_BITS)
        << 3
    )
    lookup_idx = (words >> skipped_bits & 0xFF) << 3 | ranks - (
        prefix_counts << 8 >> skipped_bits & 0xFF
    )
    return skipped_bits + _SET_BITS.take(lookup_idx.view(np.int64))


class EliasFano:
    """A zero-copy view of encoded words, which may be memory-mapped.

    The only extra storage is the cumulative bit counts for each word of high bits.
    """

    def __init__(self, words: np.ndarray):
        self.count, self._width, self._last = words[:_HEADER_WORDS].tolist()
        low, self._high = np.split(
            words[_HEADER_WORDS:], [_low_word_count(self.count, self._width)]
        )
        self._low_at_byte = np.ndarray(8 * len(low) - 7, np.int64, low, strides=(1,))
        self._ones_before = lengths_to_offsets(np.bitwise_count(self._high))
        self._zeros_before = 64 * np.arange(len(self._ones_before)) - self._ones_before

    def _low(self, indices: np.ndarray) -> np.ndarray:
        bit_offsets = indices * self._width
        return (
            self._low_at_byte[bit_offsets >> 3] >> (bit_offsets & 7)
            & (1 << self._width) - 1
        )

    def _count_up_to(self, high_parts: np.ndarray) -> np.ndarray:
        """Count the values whose high part is at most the given one, i.e. the 1 bits before the 0 bit of that rank."""
        word_idx = np.searchsorted(self._zeros_before, high_parts, "right") - 1
        return (
            64 * word_idx
            + _nth_set_bit(
                ~self._high[word_idx], high_parts - self._zeros_before[word_idx]
            )
            - high_parts
        )

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        word_idx = np.searchsorted(self._ones_before, indices, "right") - 1
        high_parts = (
            64 * word_idx
            + _nth_set_bit(self._high[word_idx], indices - self._ones_before[word_idx])
            - indices
        )
        return high_parts << self._width | self._low(indices)

    def successor(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first value >= each target (``count`` if none) and an exact-match mask."""
        high_parts = np.minimum(targets, self._last) >> self._width
        low_parts = targets & (1 << self._width) - 1
        bucket_ends = self._count_up_to(high_parts)
        left = self._count_up_to(np.maximum(high_parts - 1, 0)) * (high_parts > 0)
        right = bucket_ends.copy()
        left[targets > self._last] = self.count
        active = np.flatnonzero(left < right)
        while len(active):
            middle = (left[active] + right[active]) >> 1
            is_below = self._low(middle) < low_parts[active]
            left[active[is_below]], right[active[~is_below]] = (
                middle[is_below] + 1,
                middle[~is_below],
            )
            active = active[left[active] < right[active]]
        return left, (left < bucket_ends) & (self._low(left) == low_parts)
