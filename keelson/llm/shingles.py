"""Sets of word shingles of whole texts, hashed in bulk from the bytes of an Arrow column."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_BYTE_HASH = np.random.default_rng(20).integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE_HASH[65:91] = _BYTE_HASH[97:123]  # A-Z count as a-z
_BASE, _MIX, _LAST = np.uint64(0xD6E8FEB86659FD93), np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _LAST
    return x ^ (x >> np.uint64(29))


def _word_hashes(data: np.ndarray, limits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each word in texts that lie one after the other between ``limits``, and the words before each limit."""
    inside = np.flatnonzero(~_SPACE[data])
    if not len(inside):
        return np.empty(0, np.uint64), np.zeros(len(limits), np.int64)
    first = np.append(True, np.diff(inside) > 1)
    at_limit = np.searchsorted(inside, limits[:-1])
    first[at_limit[at_limit < len(inside)]] = True
    starts = np.flatnonzero(first)
    lengths = np.diff(np.append(starts, len(inside)))
    powers = np.cumprod(np.full(lengths.max(), _BASE))
    place = np.arange(len(inside)) - np.repeat(starts, lengths)
    hashes = np.add.reduceat(_BYTE_HASH[data[inside]] * powers[place], starts)
    return _mixed(hashes), np.searchsorted(inside[starts], limits)


def shingle_sets(texts: pa.Array, length: int, most_bytes: int = 4_000_000) -> Iterator[np.ndarray]:
    """For each text its distinct shingles of ``length`` words as sorted 64-bit hashes.

    Words are runs of anything but ASCII white space, with A-Z in lower case. A
    shorter text is one shingle; a text without words, or a null,
    has none. Texts are hashed in groups of bounded size, never cut.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, np.uint8) if buffer else np.empty(0, np.uint8)
    at = 0
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most_bytes, "right")) - 1)
        words, limits = _word_hashes(data[offsets[at]:offsets[end]], offsets[at:end + 1] - offsets[at])
        rolled = words[:max(0, len(words) - length + 1)]
        for k in range(1, length):
            rolled = (rolled ^ (rolled >> np.uint64(29))) * _MIX + words[k:len(words) - length + 1 + k]
        rolled = _mixed(rolled)
        for a, b in zip(limits[:-1].tolist(), limits[1:].tolist()):
            if b - a >= length:
                yield np.unique(rolled[a:b - length + 1])
            elif b > a:
                short = np.array([b - a], np.uint64)
                for word in words[a:b]:
                    short = _mixed(short * _MIX ^ word)
                yield short
            else:
                yield words[:0]
        at = end
