"""Whole-batch word hashing shared by the text operators.

A word is a run of bytes other than ASCII white space, with ``A-Z`` lowered.
All words of a batch are hashed together with NumPy, so a text costs a few
vector operations per byte and no Python call per word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

CHUNK_BYTES = 2_000_000

_rng = np.random.default_rng(20_240_229)
_BYTE = _rng.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE[65:91] = _BYTE[97:123]
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a one-to-one mapping)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def chunks(texts: Iterable[str | None], limit: int = CHUNK_BYTES) -> Iterator[list[bytes]]:
    """Encoded texts (NULL as empty) in lists of about ``limit`` bytes; a longer text is alone."""
    held: list[bytes] = []
    size = 0
    for text in texts:
        raw = text.encode() if text else b""
        if held and size + len(raw) > limit:
            yield held
            held, size = [], 0
        held.append(raw)
        size += len(raw) + 1
    if held:
        yield held


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words in order, and each text's first word number
    (one more entry than texts, so text ``i`` has words ``at[i]:at[i + 1]``)."""
    ends = np.cumsum([len(t) + 1 for t in texts])
    data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    edges = np.flatnonzero(np.diff(_SPACE[data], prepend=True))
    starts, stops = edges[::2], edges[1::2]
    at = np.concatenate([[0], np.searchsorted(starts, ends)])
    if not len(starts):
        return np.zeros(0, np.uint64), at
    lengths = stops - starts
    letters = data[~_SPACE[data]]
    first = np.cumsum(lengths) - lengths
    place = np.arange(len(letters)) - np.repeat(first, lengths)
    powers = np.cumprod(np.full(int(lengths.max()), _STEP, np.uint64))
    return mix(np.add.reduceat(_BYTE[letters] * powers[place], first)), at
