"""Hashes of words and of word windows, for many texts at once."""

from __future__ import annotations

import functools

import numpy as np

ODD = 0x9E3779B97F4A7C15
#: Bytes of text hashed at once, about. Hashing takes some forty times as much memory.
SLICE_BYTES = 1_000_000


@functools.lru_cache(maxsize=1)
def byte_values() -> np.ndarray:
    """A fixed random number for each byte; 0 for the bytes that separate words."""
    values = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(ODD)) | np.uint64(1)
    values[[32, *range(9, 14)]] = 0
    return values


def mixed(hashes: np.ndarray) -> np.ndarray:
    """Spread every bit of a hash over all others."""
    hashes = (hashes ^ hashes >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    hashes = (hashes ^ hashes >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ hashes >> np.uint64(32)


@functools.lru_cache(maxsize=8)
def powers(base: int, size: int) -> np.ndarray:
    """``base ** k`` modulo 2**64 for ``k`` from 0."""
    steps = np.full(size, base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


def power_table(base: int, size: int) -> np.ndarray:
    return powers(base, 1 << max(16, (size - 1).bit_length()))[:size]


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word of some texts, and the number of words of each text."""
    slices = np.cumsum([len(t) for t in texts], dtype=np.int64) // SLICE_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(slices)) + 1).tolist(), len(texts)]
    hashes, n_words = zip(*(_slice_hashes(texts[a:b]) for a, b in zip(cuts, cuts[1:], strict=False)), strict=True)
    return np.concatenate(hashes), np.concatenate(n_words)


def _slice_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    data = np.frombuffer(b" ".join([*texts, b""]), np.uint8)
    if len(data) == 0:
        return np.zeros(0, np.uint64), np.zeros(len(texts), np.int64)
    values = byte_values()[data]
    inside = values != 0
    starts = np.flatnonzero(inside & np.concatenate(([True], ~inside[:-1])))
    text_ends = np.cumsum([len(t) + 1 for t in texts])
    n_words = np.diff(np.searchsorted(starts, text_ends), prepend=0)
    if len(starts) == 0:
        return np.zeros(0, np.uint64), n_words
    lengths = np.diff(starts, append=len(data))
    place = np.arange(starts[0], len(data)) - np.repeat(starts, lengths)
    values = values[starts[0] :] * power_table(0xC2B2AE3D27D4EB4F, int(lengths.max()))[place]
    return mixed(np.add.reduceat(values, starts - starts[0])), n_words


def window_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """The hash of each run of ``length`` consecutive words."""
    if len(words) < length:
        return np.zeros(0, np.uint64)
    base = 0x165667B19E3779F9
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(words * power_table(base, len(words)), dtype=np.uint64)))
    back = power_table(pow(base, -1, 1 << 64), len(words))[: len(words) - length + 1]
    return mixed((sums[length:] - sums[:-length]) * back)
