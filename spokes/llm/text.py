"""Words and bytes of many texts at once, as numpy arrays.

Python workers receive texts as Arrow arrays.  These helpers cut them into
slices of bounded size and find every word of a slice without a Python loop
over words.  A word is a run of ASCII letters, digits and non-ASCII
characters; A-Z count as a-z.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once; a longer text is handled alone.
SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_MIX = (np.uint64(0xFF51AFD7ED558CCD), np.uint64(0xC4CEB9FE1A85EC53))
_LETTER = np.random.default_rng(20240701).integers(1, 1 << 63, 256, dtype=np.uint64)


def _lowered() -> np.ndarray:
    table = np.zeros(256, np.uint8)
    table[ord("0") : ord("9") + 1] = np.arange(ord("0"), ord("9") + 1)
    table[ord("a") : ord("z") + 1] = np.arange(ord("a"), ord("z") + 1)
    table[ord("A") : ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)
    table[128:] = np.arange(128, 256)
    return table


#: Each byte in lower case, 0 for a byte that no word holds.
LOWERED = _lowered()


def texts_of(column: pa.Array) -> pa.Array:
    """The UTF-8 bytes of each text; NULL gives an empty text."""
    return pc.fill_null(column.cast(pa.large_binary()), b"")


def slices(texts: pa.Array | list[bytes], limit: int = SLICE_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """Consecutive texts of at most ``limit`` bytes together, with the first one's index.

    Texts of an Arrow array are copied slice by slice only.
    """
    arrow = isinstance(texts, pa.Array)
    first, held = 0, 0
    for i, size in enumerate(pc.binary_length(texts).to_pylist() if arrow else map(len, texts)):
        if i > first and held + size > limit:
            yield first, texts[first:i].to_pylist() if arrow else texts[first:i]
            first, held = i, 0
        held += size
    if first < len(texts):
        yield first, texts[first:].to_pylist() if arrow else texts[first:]


class _Powers:
    """Powers of the hash base and of its inverse, grown on demand and reused."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, SLICE_BYTES + (SLICE_BYTES >> 2))
            steps = np.full((2, size), _BASE, np.uint64)
            steps[1] = pow(_BASE, -1, 1 << 64)
            steps[:, 0] = 1
            self.up, self.down = np.cumprod(steps, axis=1)
        return self.up[:n], self.down[:n]


_POWERS = _Powers()


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Running sums from which ``span_hashes`` takes the hash of any span."""
    up, _ = _POWERS.upto(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_LETTER[data] * up[:-1], out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of the bytes from each start to its end; equal bytes, equal hash."""
    _, down = _POWERS.upto(len(sums))
    return mixed((sums[ends] - sums[starts]) * down[starts])


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    h = (h ^ (h >> np.uint64(33))) * _MIX[0]
    h = (h ^ (h >> np.uint64(33))) * _MIX[1]
    return h ^ (h >> np.uint64(33))


@dataclass(frozen=True)
class Words:
    """The words of some texts in order: hash, text index, and first word of each text.

    ``data`` holds the texts' bytes in lower case, with 0 between words, and
    ``starts`` and ``ends`` each word's place in it.
    """

    hashes: np.ndarray
    text: np.ndarray
    first: np.ndarray
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def words_of(texts: list[bytes]) -> Words:
    """Every word of ``texts``; words never span two texts."""
    data = LOWERED[np.frombuffer(b" ".join(texts) + b" ", np.uint8)]
    inside = np.zeros(len(data) + 1, bool)
    np.not_equal(data, 0, out=inside[1:])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[0::2], edges[1::2]
    text_ends = np.cumsum(np.fromiter((len(t) + 1 for t in texts), np.int64, len(texts)))
    first = np.concatenate([[0], np.searchsorted(starts, text_ends)])
    text = np.repeat(np.arange(len(texts)), np.diff(first))
    return Words(span_hashes(prefix_hashes(data), starts, ends), text, first, data, starts, ends)


def joined(parts: list[Words]) -> Words:
    """The words of consecutive lists of texts as if they had been found together."""
    if not parts:
        return words_of([])
    texts, words, data = (np.cumsum([0, *sizes[:-1]]) for sizes in zip(*((len(p.counts), len(p.text), len(p.data)) for p in parts)))
    return Words(
        np.concatenate([p.hashes for p in parts]),
        np.concatenate([p.text + n for p, n in zip(parts, texts)]),
        np.concatenate([[0], *(p.first[1:] + n for p, n in zip(parts, words))]),
        np.concatenate([p.data for p in parts]),
        np.concatenate([p.starts + n for p, n in zip(parts, data)]),
        np.concatenate([p.ends + n for p, n in zip(parts, data)]),
    )
