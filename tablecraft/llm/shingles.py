"""Hashed word shingles of whole texts, computed with numpy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

WORDS = 5
PIECE = 1 << 20  # bytes of a text hashed at once

_RNG = np.random.default_rng(2024)
_BYTES = _RNG.integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTES[[9, 10, 11, 12, 13, 32]] = 0  # white space
_BASE = 0x9E3779B97F4A7C15
_POWERS = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers(length: int) -> list[np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""
    if len(_POWERS[0]) < length:
        for i, factor in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(max(length, 1 << 14), factor, np.uint64)
            steps[0] = 1
            _POWERS[i] = np.multiply.accumulate(steps)
    return _POWERS


def _pieces(data: bytes) -> Iterator[bytes]:
    """``data`` cut at spaces into pieces of about ``PIECE`` bytes."""
    start = 0
    while len(data) - start > PIECE:
        end = data.find(b" ", start + PIECE)
        if end < 0:
            break
        yield data[start:end]
        start = end
    yield data[start:]


def word_hashes(text: str) -> np.ndarray:
    """A 64-bit hash of each word, ASCII capitals lowered. Words end at ASCII white space."""
    found = []
    for piece in _pieces(text.encode("utf-8", "replace").lower()):
        codes = _BYTES[np.frombuffer(piece, np.uint8)]
        edges = np.flatnonzero(np.diff(codes != 0, prepend=False, append=False))
        if len(edges):
            up, down = _powers(len(codes))
            sums = np.add.reduceat(codes * up[: len(codes)], edges[::2])
            found.append(sums * down[edges[::2]])
    return np.concatenate(found) if found else np.empty(0, np.uint64)


def shingle_set(text: str | None, words: int = WORDS) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``words`` words; of all words together if they are fewer."""
    hashes = word_hashes(text or "")
    if not len(hashes):
        return hashes
    size = min(words, len(hashes))
    mixed = np.full(len(hashes) - size + 1, size, np.uint64)
    for i in range(size):
        mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93) + hashes[i : i + len(mixed)]
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return np.unique(mixed ^ (mixed >> np.uint64(32)))
