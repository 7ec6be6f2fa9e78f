"""Words of a text and hashes of runs of words, as numpy arrays.

A word is a maximal run of characters other than ASCII white space (space and
0x09 to 0x0D). ``bytes.split`` on UTF-8 text splits at exactly those, so texts
are handled as bytes throughout.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import xxhash

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_MULTIPLIER = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1


def texts(column: pa.Array) -> list[bytes | None]:
    """The UTF-8 bytes of a string column, ``None`` where it is null."""
    return column.cast(pa.large_binary()).to_pylist()


def hash_words(words: Iterable[bytes], count: int) -> np.ndarray:
    """The 64-bit hash of each of ``count`` words."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, count)


def mix(values: np.ndarray, constant: int = 0xFF51AFD7ED558CCD) -> np.ndarray:
    """Spread 64-bit values evenly: every input bit affects every output bit."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(constant)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(32))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of each run of ``width`` consecutive words, in order of its start.

    Runs of 1, 2, 4, ... words are combined to the wanted width, so the cost
    grows with the logarithm of the width.
    """
    count = len(hashes) - width + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    result, covered, size, factor, runs = np.zeros(count, np.uint64), 0, 1, _MULTIPLIER, hashes
    while size <= width:
        if width & size:
            result = result * np.uint64(factor) + runs[covered : covered + count]
            covered += size
        if 2 * size <= width:
            runs = runs[:-size] * np.uint64(factor) + runs[size:]
        factor = factor * factor & _MASK
        size *= 2
    return mix(result)


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` consecutive values, in order of its start."""
    count = len(values) - width + 1
    if count <= 0:
        return values[:0]
    size, runs = 1, values
    while 2 * size <= width:
        runs = np.minimum(runs[:-size], runs[size:])
        size *= 2
    return np.minimum(runs[:count], runs[width - size : width - size + count])


def signed(values: np.ndarray) -> np.ndarray:
    """The same 64 bits as Spark's BIGINT."""
    return values.view(np.int64)
