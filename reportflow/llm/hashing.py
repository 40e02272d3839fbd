"""Vectorised hashing of words and runs of symbols in Arrow text columns.

Texts are taken as their UTF-8 bytes straight from the Arrow buffers, a
bounded piece of a batch at a time. A run's hash is a polynomial in odd
``BASE`` modulo 2^64, taken from prefix sums, so hashes of all runs of one
length cost a few passes whatever the length is.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15
PIECE_BYTES = 1 << 20

WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32
BYTE_VALUES = np.random.default_rng(20260302).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)

_powers: dict[str, np.ndarray] = {}


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE^i and BASE^-i modulo 2^64 for i < n, computed once per process."""
    if len(_powers.get("up", ())) < n:
        size = max(n, 1 << 16)
        for name, base in (("up", BASE), ("down", pow(BASE, -1, 1 << 64))):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            _powers[name] = np.cumprod(table, dtype=np.uint64)
    return _powers["up"][:n], _powers["down"][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread each value's bits over all 64 (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Prefix sums of values[i] * BASE^i, from which ``run_hash`` takes any run."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(len(values))[0], out=sums[1:])
    return sums


def run_hash(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of the symbols from ``start`` to before ``end``; it does not depend on where they stand."""
    return mix((sums[end] - sums[start]) * powers(len(sums))[1][start])


@dataclass
class Texts:
    """Some consecutive texts of a batch: rows ``first`` to before ``last``, as bytes with offsets."""

    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return self.last - self.first


def pieces(column: pa.Array | pa.ChunkedArray, limit: int = PIECE_BYTES) -> Iterator[Texts]:
    """Cut a string column without nulls into pieces of about ``limit`` bytes and whole texts."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    n = len(column)
    if n == 0:
        return
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset:column.offset + n + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        last = min(last, n)
        yield Texts(first, last, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
        first = last


@dataclass
class Words:
    """The words of some texts: byte ranges, hashes, and each text's range of words."""

    start: np.ndarray
    end: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray


def split_words(texts: Texts, lower: bool = False) -> Words:
    """Words are runs of bytes other than space and 0x09 to 0x0D; with ``lower``, A-Z count as a-z."""
    if len(texts.data) > 4 * PIECE_BYTES and len(texts) > 1:  # bounds the memory; a word's hash does not depend on its place
        half = min(len(texts) - 1, max(1, int(np.searchsorted(texts.offsets, texts.offsets[-1] // 2))))
        cut = texts.offsets[half]
        one = split_words(Texts(0, half, texts.data[:cut], texts.offsets[:half + 1]), lower)
        two = split_words(Texts(half, len(texts), texts.data[cut:], texts.offsets[half:] - cut), lower)
        return Words(np.append(one.start, two.start + cut), np.append(one.end, two.end + cut), np.append(one.hashes, two.hashes),
                     np.append(one.bounds, two.bounds[1:] + len(one.start)))
    data = texts.data
    space = np.empty(len(data) + 1, bool)
    space[0] = True
    space[1:] = WHITE_SPACE[data]
    edge = space[1:] != space[:-1]
    inner = texts.offsets[1:-1]
    inner = inner[(inner > 0) & (inner < len(data))]
    joined = inner[~space[inner] & ~space[inner + 1]]  # a text ends in a word and the next begins with one
    start = np.flatnonzero(edge & ~space[1:])
    end = np.flatnonzero(edge & space[1:])
    if len(end) < len(start):
        end = np.append(end, len(data))
    if len(joined):
        joined = np.unique(joined)
        start, end = np.sort(np.append(start, joined)), np.sort(np.append(end, joined))
    sums = prefix_sums(BYTE_VALUES[LOWER[data] if lower else data])
    hashes = run_hash(sums, start, end)
    return Words(start, end, hashes, np.searchsorted(start, texts.offsets))
