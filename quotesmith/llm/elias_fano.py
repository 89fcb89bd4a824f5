"""Rising sequences of integers in little more space than their entropy, searched without unpacking."""

from __future__ import annotations

import mmap

import numpy as np


def mapped(array: np.ndarray) -> np.ndarray:
    """The same numbers in a memory map of their own, outside the Python heap."""
    if not array.nbytes:
        return array
    area = mmap.mmap(-1, array.nbytes)
    area.write(array.tobytes())
    return np.frombuffer(area, array.dtype)


class EliasFano:
    """Each number's high part is written in unary, its ``bits`` low bits in fixed width."""

    def __init__(self, values: np.ndarray):
        """``values`` are unsigned 64-bit numbers in rising order; equal neighbours are allowed."""
        self.n = n = len(values)
        top = int(values[-1]) if n else 0
        self.bits = min(max((top // max(n, 1)).bit_length() - 1, 0), 56)
        packed = []
        for i in range(0, n, 1 << 16):  # a multiple of eight numbers fills whole bytes
            wide = np.unpackbits(values[i:i + (1 << 16)].astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
            packed.append(np.packbits(wide[:, 64 - self.bits:].ravel()))
        self.low = mapped(np.concatenate([*packed, np.zeros(16, np.uint8)]))
        high = (values >> np.uint64(self.bits)).astype(np.int64)
        unary = np.zeros((n + (top >> self.bits) + 1) // 64 * 64 + 64, np.uint8)
        unary[high + np.arange(n)] = 1
        self.high = mapped(np.packbits(unary, bitorder="little").view(np.uint64))
        ones = np.bitwise_count(self.high).astype(np.int64)
        self.ones = np.concatenate([[0], np.cumsum(ones)])
        self.zeros = np.arange(len(ones) + 1) * 64 - self.ones

    def _select(self, k: np.ndarray, one: bool) -> np.ndarray:
        """Place of the k-th one or zero (from 0) in the unary part."""
        before = self.ones if one else self.zeros
        word = np.searchsorted(before, k, "right") - 1
        rest = (k - before[word]).astype(np.uint64)
        left = self.high[word] if one else ~self.high[word]
        place = word * 64
        for width in (32, 16, 8, 4, 2, 1):
            held = np.bitwise_count(left & np.uint64((1 << width) - 1)).astype(np.uint64)
            skip = rest >= held
            rest = rest - held * skip
            left = np.where(skip, left >> np.uint64(width), left)
            place = place + width * skip
        return place

    def _low(self, i: np.ndarray) -> np.ndarray:
        at = i * self.bits
        words = np.ndarray((len(self.low) - 7,), ">u8", self.low, strides=(1,))[at >> 3].astype(np.uint64)
        return (words >> (64 - self.bits - (at & 7)).astype(np.uint64)) & np.uint64((1 << self.bits) - 1) if self.bits else np.zeros(len(i), np.uint64)

    def get(self, i: np.ndarray) -> np.ndarray:
        """The numbers at the places ``i``."""
        return ((self._select(i, True) - i).astype(np.uint64) << np.uint64(self.bits)) | self._low(i)

    def successor(self, wanted: np.ndarray, first: np.ndarray | int = 0, end: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """(place, found): the first number not below each wanted one within first..end, and whether it equals it."""
        high = (wanted >> np.uint64(self.bits)).astype(np.int64)
        known = high < self.zeros[-1]
        high = np.where(known, high, 0)
        low = np.maximum(np.where(high > 0, self._select(np.maximum(high - 1, 0), False) - high + 1, 0), first)
        stop = self._select(high, False) - high
        stop = np.maximum(np.minimum(stop, self.n if end is None else end), low)
        stop = np.where(known, stop, low)
        rest = wanted & np.uint64((1 << self.bits) - 1)
        last, active = stop.copy(), np.flatnonzero(low < stop)
        while len(active):
            middle = (low[active] + stop[active]) >> 1
            below = self._low(middle) < rest[active]
            low[active[below]] = middle[below] + 1
            stop[active[~below]] = middle[~below]
            active = active[low[active] < stop[active]]
        found = low < last
        found[found] = self._low(low[found]) == rest[found]
        return low, found
