"""Elias-Fano coding of a non-decreasing sequence, with constant-time access to any of its values."""

from __future__ import annotations

import struct
from dataclasses import dataclass

import numpy as np

SAMPLE_INTERVAL = 128

_HEADER = struct.Struct("<III")


@dataclass(frozen=True)
class EliasFano:
    """A sequence of ``count`` values below ``u``, encoded in about ``2.25 + log2(u / count)`` bits each.

    The ``low_bits`` of each value are stored verbatim. The remaining high part sets bit ``high + index`` of a bit
    vector, and is recovered with a select query (finding the index-th set bit). ``samples`` stores the position of
    every 128th set bit, and a select scans forward from the nearest preceding sample.
    """

    count: int
    low_bits: int
    lows: np.ndarray
    highs: np.ndarray
    samples: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        values = np.asarray(values, np.uint64)
        if (values[1:] < values[:-1]).any():
            raise ValueError("Only a non-decreasing sequence can be encoded.")
        count = len(values)
        low_bits = max((int(values[-1]) // count).bit_length() - 1, 0) if count else 0
        set_bits = (values >> np.uint64(low_bits)).astype(np.int64) + np.arange(count)
        highs = np.zeros(set_bits.max(initial=0) + 1, bool)
        highs[set_bits] = True
        bits = np.unpackbits(
            values.astype("<u8").view(np.uint8).reshape(count, 8),
            axis=1,
            bitorder="little",
        )
        lows = bits[:, :low_bits].ravel()
        return cls(
            count,
            low_bits,
            _words(lows),
            _words(highs),
            set_bits[::SAMPLE_INTERVAL].astype("<u4"),
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> EliasFano:
        count, low_bits, num_high_words = _HEADER.unpack_from(data)
        num_low_words = count * low_bits // 64 + 1
        words = np.frombuffer(data, "<u8", num_low_words + num_high_words, _HEADER.size)
        samples = np.frombuffer(data, "<u4", offset=_HEADER.size + words.nbytes)
        return cls(
            count, low_bits, words[:num_low_words], words[num_low_words:], samples
        )

    def to_bytes(self) -> bytes:
        header = _HEADER.pack(self.count, self.low_bits, len(self.highs))
        return (
            header + self.lows.tobytes() + self.highs.tobytes() + self.samples.tobytes()
        )

    def __len__(self) -> int:
        return self.count

    def __getitem__(self, index: int) -> int:
        return int(self.take(np.array([index]))[0])

    def take(self, indices: np.ndarray) -> np.ndarray:
        """Return the values at the given indices without decoding the rest of the sequence."""
        if ((indices < 0) | (indices >= self.count)).any():
            raise IndexError(f"The sequence has {self.count} values.")
        high = (self._select(indices) - indices).astype(np.uint64)
        word_index, shift = np.divmod(
            indices.astype(np.uint64) * np.uint64(self.low_bits), np.uint64(64)
        )
        overflow_bits = self.lows[
            np.minimum(word_index + np.uint64(1), len(self.lows) - 1)
        ] << np.uint64(1)
        low = self.lows[word_index] >> shift | overflow_bits << np.uint64(63) - shift
        return high << np.uint64(self.low_bits) | low & np.uint64(2**self.low_bits - 1)

    def _select(self, ranks: np.ndarray) -> np.ndarray:
        positions = self.samples[ranks // SAMPLE_INTERVAL].astype(np.int64)
        to_skip = ranks % SAMPLE_INTERVAL
        word = self.highs[positions // 64] >> (positions % 64).astype(np.uint64)
        while len(pending := np.flatnonzero(np.bitwise_count(word) <= to_skip)):
            to_skip[pending] -= np.bitwise_count(word[pending])
            positions[pending] = (positions[pending] // 64 + 1) * 64
            word[pending] = self.highs[positions[pending] // 64]
        for width in (32, 16, 8, 4, 2, 1):
            lower_popcount = np.bitwise_count(word & np.uint64(2**width - 1))
            in_upper_half = lower_popcount <= to_skip
            to_skip[in_upper_half] -= lower_popcount[in_upper_half]
            positions[in_upper_half] += width
            word[in_upper_half] >>= np.uint64(width)
        return positions


def _words(bits: np.ndarray) -> np.ndarray:
    return np.packbits(np.pad(bits, (0, 64 - len(bits) % 64)), bitorder="little").view(
        "<u8"
    )
