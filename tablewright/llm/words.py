"""Words, their 64-bit codes and word shingles, as numpy arrays.

A word is a run of bytes other than space, tab, newline, vertical tab, form
feed and carriage return. Texts are handled as UTF-8 bytes, so lower-casing
touches A-Z only.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash

#: Codes remembered per task; beyond that the memory starts afresh, with the same codes.
REMEMBERED_WORDS = 500_000

_MIX_1, _MIX_2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_GOLDEN = 0x9E3779B97F4A7C15


class WordCodes(dict):
    """Maps a word (bytes) to its 64-bit hash and remembers it."""

    def __missing__(self, word: bytes) -> int:
        code = xxhash.xxh3_64_intdigest(word)
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self[word] = code
        return code

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def texts_as_bytes(column: pa.Array) -> list[bytes | None]:
    """The UTF-8 bytes of a text column, NULLs kept."""
    return column.cast(pa.large_binary()).to_pylist()


def mix(codes: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all bits (one-to-one)."""
    codes = (codes ^ (codes >> np.uint64(30))) * _MIX_1
    codes = (codes ^ (codes >> np.uint64(27))) * _MIX_2
    return codes ^ (codes >> np.uint64(31))


def window_codes(codes: np.ndarray, size: int) -> np.ndarray:
    """One 64-bit code for each run of `size` consecutive words, in order."""
    count = len(codes) - size + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    total = np.full(count, size, np.uint64)
    for i in range(size):
        total += codes[i : i + count] * np.uint64((_GOLDEN * (2 * i + 1)) % 2**64)
        total = total ^ (total >> np.uint64(29))
    return mix(total)


def shingle_set(codes: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct codes of the word shingles; a shorter text is one shingle, an empty one none."""
    return np.unique(window_codes(codes, min(size, len(codes)))) if len(codes) else codes


def free_name(columns: list[str], name: str) -> str:
    """`name` for a helper column, lengthened until no given column has it (case doesn't count in Spark)."""
    taken = {column.lower() for column in columns}
    while name.lower() in taken:
        name += "_"
    return name
