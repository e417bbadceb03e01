"""Texts as flat numpy arrays: word bounds, word hashes and shingles of a whole batch at once.

Words are runs of bytes other than ASCII white space (space, tab to carriage
return).  Hashes depend only on the bytes, so every task computes the same
ones.  The power table grows with the longest text or slice that is hashed.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

_BASE = 0x9E3779B97F4A7C15
_BYTE_CODE = np.random.Generator(np.random.PCG64(20240607)).integers(1, 2**63, 256, dtype=np.uint64)
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finishing steps of a common 64-bit hash)."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse modulo 2**64, at least ``size`` of each."""
    if len(_powers["up"]) < size:
        held = max(size, 1 << 16)
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 2**64))):
            row = np.full(held, base, np.uint64)
            row[0] = 1
            _powers[name] = np.multiply.accumulate(row)
    return _powers["up"][:size], _powers["down"][:size]


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each run of 64-bit values; equal runs have equal hashes wherever they lie."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    up, down = power_tables(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:-1], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of bytes."""
    return run_hashes(_BYTE_CODE[data], starts, ends)


@dataclass
class Words:
    """The words of several texts: byte bounds in ``data`` and the number of the text of each."""

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """Words in each text."""
        return np.bincount(self.text, minlength=len(self.offsets) - 1)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        return span_hashes(self.data, self.starts, self.ends)

    def strings(self, which: np.ndarray) -> list[bytes]:
        """The bytes of some of the words."""
        data = self.data.tobytes()
        return [data[a:b] for a, b in zip(self.starts[which].tolist(), self.ends[which].tolist())]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts of an Arrow column without nulls, and where each text starts."""
    texts = texts.cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    held = texts.buffers()[2]
    data = np.frombuffer(held, np.uint8) if held is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def split_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Find the words of every text."""
    inside = np.ones(len(data) + 2, bool)
    inside[0] = inside[-1] = False
    inside[1:-1] = ~SPACE[data]
    opens = inside[1:-1] & ~inside[:-2]
    closes = inside[1:-1] & ~inside[2:]
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    opens[cuts] = inside[1:-1][cuts]
    closes[cuts - 1] = inside[1:-1][cuts - 1]
    starts = np.flatnonzero(opens)
    return Words(data, offsets, starts, np.flatnonzero(closes) + 1,
                 np.searchsorted(offsets, starts, side="right") - 1)


def shingles(hashes: np.ndarray, text: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each run of ``size`` words inside one text, and the number of that text."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    up, _ = power_tables(size + 1)
    whole = text[:n] == text[size - 1:]
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total += hashes[k:k + n] * up[k + 1]
    return mix(total[whole]), text[:n][whole]


def sorted_order(keys: np.ndarray) -> np.ndarray:
    """The stable order that sorts unsigned 64-bit hashes, found several times faster than by ``argsort``.

    The leading bits of each hash are sorted with its place below them; the few hashes that differ only
    in the bits left out are then put in order.
    """
    places = np.uint64((1 << max(len(keys) - 1, 1).bit_length()) - 1)
    packed = keys & ~places
    packed |= np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    packed &= places
    order = packed.view(np.int64)
    ordered = keys[order]
    wrong = np.flatnonzero(ordered[1:] < ordered[:-1])
    if len(wrong):
        leading = ordered & ~places
        for value in np.unique(leading[wrong]):
            part = slice(np.searchsorted(leading, value), np.searchsorted(leading, value, side="right"))
            order[part] = order[part][np.argsort(ordered[part], kind="stable")]
    return order


def first_of_runs(ordered: np.ndarray) -> np.ndarray:
    """Where each distinct value of a sorted array begins."""
    return np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])[:len(ordered)])


def runs(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions that read runs of a flat array one after another."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total) + np.repeat(starts - (ends - lengths), lengths)


def per_text(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sums of a value per byte over each text."""
    sums = np.concatenate([[0], np.cumsum(values, dtype=np.float64 if values.dtype.kind == "f" else np.int64)])
    return sums[offsets[1:]] - sums[offsets[:-1]]
