"""Elias-Fano encoding of monotone sequences, with vectorized lookups.

A sequence of n integers up to u takes about 2 + log2(u / n) bits per value. The low bits of a
value are stored verbatim. Its high bits, the bucket, are stored in unary: each bucket starts with
a zero, followed by a one for every value in it.
"""

from functools import cached_property

import numpy as np


class PackedInts:
    """A view of fixed-width integers of up to 56 bits, bit-packed by ``encode``."""

    def __init__(self, data: np.ndarray):
        self.width = int(data[0])
        # Overlapping 64-bit words, one starting at each byte offset.
        self._words = np.ndarray(len(data) - 8, "<i8", data, offset=1, strides=(1,))

    @staticmethod
    def encode(values: np.ndarray, width: int) -> np.ndarray:
        """Pack the lowest ``width`` bits of each value into bytes, prefixed with the width."""
        value_bytes = values.astype("<i8").view(np.uint8).reshape(-1, 8)
        bits = np.unpackbits(value_bytes, axis=1, count=width, bitorder="little")
        packed = np.packbits(bits, bitorder="little")
        return np.concatenate(
            [np.array([width], np.uint8), packed, np.zeros(8, np.uint8)]
        )

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        bit_offsets = indices * self.width
        return (self._words[bit_offsets >> 3] >> (bit_offsets & 7)) & (
            2**self.width - 1
        )

    def unpacked(self, count: int) -> np.ndarray:
        """Unpack the first ``count`` values into the narrowest signed type that holds them."""
        values = np.zeros(count, np.min_scalar_type(-(2**self.width)))
        # Every eighth value starts at the same bit offset within a byte.
        for i in range(8 if self.width else 0):
            byte, bit = divmod(i * self.width, 8)
            words = self._words[byte :: self.width][: len(values[i::8])]
            values[i::8] = (words >> bit) & (2**self.width - 1)
        return values


class EliasFano:
    """A view of a non-empty, non-decreasing sequence. The arrays may be memory-mapped."""

    def __init__(self, low: np.ndarray, high: np.ndarray):
        self._packed, self._high = PackedInts(low), high
        self._width = self._packed.width

    @staticmethod
    def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Encode sorted, non-negative integers as ``low`` and ``high`` byte arrays."""
        width = max((int(values[-1]) // len(values)).bit_length() - 1, 0)
        positions = (values >> width) + np.arange(1, len(values) + 1)
        # A trailing empty bucket is the sentinel for searches past the last value.
        bits = np.zeros(positions[-1] + 3, np.uint8)
        bits[positions] = 1
        return PackedInts.encode(values, width), np.packbits(bits, bitorder="little")

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        return (self._ones.take(indices) - indices - 1) << self._width | self._low.take(
            indices
        )

    def successor(self, targets: np.ndarray) -> np.ndarray:
        """Return the index of the first value >= each target, or the sequence length if none."""
        return self._search(targets)[0]

    def find(self, targets: np.ndarray) -> np.ndarray:
        """Return the index of the first occurrence of each target, or -1 if it is not found."""
        indices, end, target_low = self._search(targets)
        is_match = (indices < end) & (
            self._low.take(indices, mode="clip") == target_low
        )
        return np.where(is_match, indices, -1)

    def _search(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Binary search for each target; return its successor index, bucket end and low bits."""
        buckets = np.minimum(targets >> self._width, len(self._bucket_starts) - 2)
        begin = self._bucket_starts.take(buckets)
        end = self._bucket_starts[1:].take(buckets)
        target_low = (targets & (2**self._width - 1)).astype(self._low.dtype)
        active = np.flatnonzero(
            (begin < end) & (self._low.take(begin, mode="clip") < target_low)
        )
        left, right = begin.take(active) + 1, end.take(active)
        while len(active):
            begin[active] = left
            remaining = np.flatnonzero(left < right)
            active, left, right = (
                array.take(remaining) for array in (active, left, right)
            )
            middle = (left + right) >> 1
            is_below = self._low.take(middle) < target_low.take(active)
            left, right = np.where(is_below, middle + 1, left), np.where(
                is_below, right, middle
            )
        return begin, end, target_low

    @cached_property
    def _low(self) -> np.ndarray:
        return self._packed.unpacked(len(self._ones))

    @cached_property
    def _ones(self) -> np.ndarray:
        return _find_set_bits(self._high)

    @cached_property
    def _bucket_starts(self) -> np.ndarray:
        zeros = _find_set_bits(~self._high)
        zeros -= np.arange(len(zeros))
        return zeros


def _find_set_bits(data: np.ndarray) -> np.ndarray:
    """Return the positions of the set bits. Precomputing them makes each select a single lookup."""
    return np.flatnonzero(np.unpackbits(data, bitorder="little").view(bool))
