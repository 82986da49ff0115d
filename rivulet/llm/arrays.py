"""Numpy helpers for tasks: 64-bit names of byte spans, words and shingles, and grouped Arrow batches.

A name is a hash that depends only on the bytes it stands for, so equal strings get equal names in
every task without a shared dictionary.  Prefix sums of a polynomial hash give the name of any span
of a buffer in constant time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1 << 20
GROUP_BYTES = 4 << 20
SHINGLE_WORDS = 5

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_LETTERS = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)
_BREAK = np.zeros(256, dtype=bool)
_BREAK[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole word."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """Running polynomial hash of a byte buffer; :func:`span_names` reads spans from it."""
    global _powers
    n = len(data)
    if len(_powers[0]) <= n:
        size = max(n + 1, PIECE_BYTES + 256)
        up, down = np.full(size, _BASE, np.uint64), np.full(size, _INVERSE, np.uint64)
        up[0] = down[0] = 1
        _powers = np.cumprod(up), np.cumprod(down)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_LETTERS[data] * _powers[0][:n], out=sums[1:])
    return sums


def span_names(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Names of the spans [start, end) of the buffer behind ``sums``."""
    return mix((sums[ends] - sums[starts]) * _powers[1][starts])


def word_names(raw: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Start offsets and names of the words of ``raw``: runs without space, tab or line break."""
    data = np.frombuffer(raw, np.uint8)
    gap = np.ones(len(data) + 2, bool)
    gap[1:-1] = _BREAK[data]
    edges = np.flatnonzero(gap[1:] != gap[:-1])
    starts, ends = edges[::2], edges[1::2]
    names = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(ends, starts[i] + PIECE_BYTES, "right")))
        sums = prefix_sums(data[starts[i]:ends[j - 1]])
        names[i:j] = span_names(sums, starts[i:j] - starts[i], ends[i:j] - starts[i])
        i = j
    return starts, names


def shingle_sets(texts: list[bytes | None]) -> Iterator[np.ndarray]:
    """Per text its distinct five-word shingles as sorted names, A-Z lower-cased.

    A text of one to four words has one shingle, the whole sequence; a text without words, or NULL,
    has none.
    """
    for group in byte_groups(texts):
        raw = b"\n".join(t or b"" for t in group).translate(_LOWER)
        starts, names = word_names(raw)
        at = np.searchsorted(starts, np.cumsum([0] + [len(t or b"") + 1 for t in group]))
        n = max(0, len(names) - SHINGLE_WORDS + 1)
        rolled = np.zeros(n, np.uint64)
        for k in range(SHINGLE_WORDS):
            rolled *= np.uint64(_BASE)
            rolled += names[k:k + n]
        rolled = mix(rolled)
        for a, b in zip(at[:-1], at[1:]):
            if b - a >= SHINGLE_WORDS:
                own = np.sort(rolled[a:b - SHINGLE_WORDS + 1])
                yield own[np.concatenate(([True], own[1:] != own[:-1]))]
            elif b > a:
                whole = np.uint64(b - a)
                for name in names[a:b]:
                    whole = mix(np.array([whole ^ name]))[0]
                yield np.array([whole], np.uint64)
            else:
                yield np.empty(0, np.uint64)


def byte_groups(texts: list[bytes | None], limit: int = GROUP_BYTES) -> Iterator[list[bytes | None]]:
    """Consecutive texts in groups of about ``limit`` bytes, so that arrays over a group stay small."""
    group, size = [], 0
    for text in texts:
        group.append(text)
        size += len(text or b"")
        if size >= limit:
            yield group
            group, size = [], 0
    if group:
        yield group


def as_bytes(column: pa.Array) -> list[bytes | None]:
    """A string column as UTF-8 bytes."""
    return column.cast(pa.binary()).to_pylist()


def signed(x: np.ndarray) -> np.ndarray:
    """64-bit names as the signed longs Spark stores."""
    return x.view(np.int64)


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Join sorted batches so that no group of equal ``keys`` is cut; yields tables and group bounds."""
    held: pa.Table | None = None
    for batch in batches:
        if not batch.num_rows:
            continue
        new = pa.Table.from_batches([batch])
        held = new if held is None else pa.concat_tables([held, new])
        bounds = _bounds(held, keys)
        if len(bounds) > 2:
            cut = int(bounds[-2])
            yield held.slice(0, cut).combine_chunks(), bounds[:-1]
            held = held.slice(cut).combine_chunks()
    if held is not None:
        yield held.combine_chunks(), _bounds(held, keys)


def _bounds(table: pa.Table, keys: list[str]) -> np.ndarray:
    new = np.zeros(table.num_rows, bool)
    new[0] = True
    for key in keys:
        col = table[key].to_numpy()
        new[1:] |= col[1:] != col[:-1]
    return np.append(np.flatnonzero(new), table.num_rows)
