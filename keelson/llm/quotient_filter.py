"""Counting quotient filters: sorted, lossless counters of packed integer pairs.

A key of ``2 * width`` bits is permuted by an invertible mix. The high bits of
the result, the quotient, are stored as positions in a bit vector (one set bit
for each entry, one clear bit for each quotient passed), the low bits, the full
remainder, as they are. Nothing is lost, so counts are exact, and as entries are
sorted by their permuted key, filters merge like sorted lists.
"""

from __future__ import annotations

import numpy as np

MIX = 0x9E3779B97F4A7C15  # an odd constant with well-spread bits
ROUNDS = 3


def _mask(bits: int) -> np.uint64:
    return np.uint64((1 << bits) - 1)


def permute(keys: np.ndarray, bits: int) -> np.ndarray:
    """An invertible mix of unsigned integers of ``bits`` bits (an even number up to 64)."""
    mask, half, factor = _mask(bits), np.uint64(bits // 2), np.uint64(MIX & ((1 << bits) - 1))
    for _ in range(ROUNDS):
        keys = (keys * factor) & mask
        keys = keys ^ (keys >> half)
    return keys


def restore(mixed: np.ndarray, bits: int) -> np.ndarray:
    """The keys that ``permute`` was given."""
    mask, half, factor = _mask(bits), np.uint64(bits // 2), np.uint64(pow(MIX, -1, 1 << bits))
    for _ in range(ROUNDS):
        mixed = mixed ^ (mixed >> half)
        mixed = (mixed * factor) & mask
    return mixed


def merge(filters: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Merge sorted filters ``(mixed keys, counts)`` into one; counts of equal keys add up."""
    keys, counts = (np.concatenate(parts) for parts in zip(*filters))
    order = np.argsort(keys, kind="stable")  # finds the sorted runs and merges them
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    return keys[first], np.add.reduceat(counts, first) if len(keys) else counts


def to_bytes(mixed: np.ndarray, counts: np.ndarray, bits: int) -> bytes:
    """Write a sorted filter whose keys have ``bits`` bits."""
    n = len(mixed)
    low = max(bits - max(n.bit_length(), 1), 0)  # about one quotient for each entry
    size = -(-low // 8)
    low = min(size * 8, bits)  # whole bytes
    quotients = (mixed >> np.uint64(low)).astype(np.int64) if low < 64 else np.zeros(n, np.int64)
    base = int(quotients[0]) if n else 0
    places = np.zeros(int(quotients[-1]) - base + n if n else 0, bool)
    places[quotients - base + np.arange(n)] = True
    remainders = (mixed & _mask(low)).astype("<u8").view(np.uint8).reshape(n, 8)[:, :size]
    large = counts > 254
    head = np.array([n, low, base, len(places), large.sum()], "<i8")
    return b"".join(part.tobytes() for part in (
        head, np.packbits(places), np.ascontiguousarray(remainders), np.where(large, 255, counts).astype(np.uint8), counts[large].astype("<i8")))


def from_bytes(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Read a filter: its mixed keys, sorted, and their counts."""
    n, low, base, places, large = np.frombuffer(data, "<i8", 5).tolist()
    at, size = 40, -(-low // 8)
    bits = np.unpackbits(np.frombuffer(data, np.uint8, -(-places // 8), at), count=places)
    at += -(-places // 8)
    quotients = (np.flatnonzero(bits) - np.arange(n) + base).astype(np.uint64)
    remainders = np.zeros((n, 8), np.uint8)
    remainders[:, :size] = np.frombuffer(data, np.uint8, n * size, at).reshape(n, size)
    at += n * size
    counts = np.frombuffer(data, np.uint8, n, at).astype(np.int64)
    counts[counts == 255] = np.frombuffer(data, "<i8", large, at + n)
    high = quotients << np.uint64(low) if low < 64 else np.zeros(n, np.uint64)
    return high | remainders.view("<u8").ravel(), counts
