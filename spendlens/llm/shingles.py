"""64-bit hashes of words and word shingles, for many texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from spendlens.llm.tables import text_bytes

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_BLANKS = [0x20, *range(0x09, 0x0E)]
_powers: dict[int, np.ndarray] = {}


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit number over all bits."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


_BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64))
_FOLDED = _BYTE_VALUES.copy()
_FOLDED[ord("A"):ord("Z") + 1] = _BYTE_VALUES[ord("a"):ord("z") + 1]
_IN_WORD = np.ones(256, bool)
_IN_WORD[_BLANKS] = False


def powers(base: int, size: int) -> np.ndarray:
    """base**0, base**1, ... modulo 2**64, at least `size` of them."""
    known = _powers.get(base)
    if known is None or len(known) < size:
        factors = np.full(max(size, 1 << 16), base, np.uint64)
        factors[0] = 1
        known = _powers[base] = np.multiply.accumulate(factors)
    return known


def prefix_hashes(data: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """Running sums from which substring_hashes reads the hash of any substring."""
    return running_hashes((_FOLDED if fold_case else _BYTE_VALUES)[data])


def running_hashes(values: np.ndarray) -> np.ndarray:
    """The same for a sequence of hashes instead of bytes."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(_BASE, len(values))[:len(values)], out=sums[1:])
    return sums


def substring_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return mixed((sums[ends] - sums[starts]) * powers(_INVERSE, len(sums))[starts])


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The hash of every word, A-Z lower-cased, of all texts; each text's first word, with the
    number of words last; and where the words start and end in the texts' bytes."""
    data, offsets = text_bytes(texts)
    inside = _IN_WORD[data]
    first = np.zeros(len(data) + 1, bool)
    first[offsets] = True
    before = np.append(False, inside)[:-1] & ~first[:-1]
    after = np.append(inside, False)[1:] & ~first[1:]
    starts, ends = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
    hashes = substring_hashes(prefix_hashes(data, fold_case=True), starts, ends)
    return hashes, np.searchsorted(starts, offsets), starts, ends


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """For each text its distinct shingles of `width` words, as sorted hashes. A text with fewer
    words, but one at least, has all of them as its only shingle."""
    words, offsets, _, _ = word_hashes(texts)
    rolled = np.zeros(max(len(words) - width + 1, 0), np.uint64)
    for k in range(width):
        rolled += words[k:k + len(rolled)] * np.uint64(pow(_BASE, k + 1, 1 << 64))
    rolled = mixed(rolled)
    for a, b in zip(offsets, offsets[1:]):
        if b - a >= width:
            yield np.unique(rolled[a:b - width + 1])
        elif b > a:
            factors = np.array([pow(_BASE, k + 1, 1 << 64) for k in range(b - a)], np.uint64)
            yield mixed((words[a:b] * factors).sum(keepdims=True) + np.uint64(b - a))
        else:
            yield rolled[:0]
