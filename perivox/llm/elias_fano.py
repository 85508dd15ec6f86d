"""Elias-Fano encoding of sorted integers, using about 2 + log2(max / count) bits per value.

The low bits of each value are stored verbatim. The high bits are unary-coded: the i-th value sets
bit `high + i` of a bit vector (Vigna, "Quasi-Succinct Indices", 2013). The position of every 256th
set bit is also stored, so random access only needs to scan a short range.
"""

import struct
from dataclasses import dataclass

import numpy as np

SELECT_STEP = 256
# Header fields: the value count and the number of low bits per value.
HEADER_FORMAT = "<QB"


@dataclass(frozen=True)
class EliasFano:
    count: int
    low_bits: int
    samples: np.ndarray
    lows: np.ndarray
    highs: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> "EliasFano":
        """Encode a non-decreasing sequence of unsigned 64-bit integers."""
        values = np.asarray(values, np.uint64)
        if (values[1:] < values[:-1]).any():
            raise ValueError("values must be in ascending order")
        count = len(values)
        max_value = int(values.max(initial=0))
        low_bits = max((max_value // max(count, 1)).bit_length() - 1, 0)
        lows = values[:, None] >> np.arange(low_bits, dtype=np.uint64) & 1
        positions = (values >> low_bits) + np.arange(count, dtype=np.uint64)
        highs = np.zeros((max_value >> low_bits) + count, bool)
        highs[positions] = True
        return cls(
            count,
            low_bits,
            positions[::SELECT_STEP],
            _pack_bits(lows),
            _pack_bits(highs),
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> "EliasFano":
        count, low_bits = struct.unpack_from(HEADER_FORMAT, data)
        sizes = [8 * -(-count // SELECT_STEP), -(-count * low_bits // 8)]
        body = np.frombuffer(data, np.uint8, offset=struct.calcsize(HEADER_FORMAT))
        samples, lows, highs = np.split(body, np.cumsum(sizes))
        return cls(count, low_bits, samples.view("<u8"), lows, highs)

    def to_bytes(self) -> bytes:
        header = struct.pack(HEADER_FORMAT, self.count, self.low_bits)
        parts = self.samples.astype("<u8"), self.lows, self.highs
        return header + b"".join(part.tobytes() for part in parts)

    def select(self, index: int) -> int:
        """Return the value at `index` without decoding the whole sequence."""
        if not 0 <= index < self.count:
            raise IndexError(index)
        sample_index, offset = divmod(index, SELECT_STEP)
        start = int(self.samples[sample_index])
        is_last = sample_index + 1 == len(self.samples)
        end = 8 * len(self.highs) if is_last else int(self.samples[sample_index + 1])
        position = start + int(
            np.flatnonzero(_unpack_bits(self.highs, start, end))[offset]
        )
        low = _unpack_bits(
            self.lows, index * self.low_bits, (index + 1) * self.low_bits
        )
        return (position - index) << self.low_bits | int.from_bytes(
            _pack_bits(low), "little"
        )

    def values(self) -> np.ndarray:
        """Decode all values."""
        positions = np.flatnonzero(_unpack_bits(self.highs, 0, 8 * len(self.highs)))
        highs = (positions - np.arange(self.count)).astype(np.uint64)
        lows = _unpack_bits(self.lows, 0, self.count * self.low_bits).reshape(
            self.count, self.low_bits
        )
        return highs << self.low_bits | lows @ (
            1 << np.arange(self.low_bits, dtype=np.uint64)
        )


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    return np.packbits(bits.astype(bool), bitorder="little")


def _unpack_bits(packed: np.ndarray, start: int, end: int) -> np.ndarray:
    bits = np.unpackbits(packed[start // 8 : -(-end // 8)], bitorder="little")
    return bits[start % 8 :][: end - start]
