"""Word shingles of a text as sorted arrays of 64-bit hashes.

Words are runs of bytes other than ASCII white space (0x09-0x0D and 0x20) of the
UTF-8 text, with A-Z lower-cased.  Every step is a NumPy operation over the whole
text, so the cost is a few nanoseconds a byte however long the text is.
"""

from __future__ import annotations

import numpy as np

_U = np.uint64
STEP = _U(0x9E3779B97F4A7C15)          # odd, so multiplication by it can be undone
UNSTEP = _U(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of the splitmix64 generator)."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def _byte_tables() -> tuple[np.ndarray, np.ndarray]:
    codes = np.arange(256, dtype=np.uint64)
    space = ((codes >= 9) & (codes <= 13)) | (codes == 32)
    lowered = np.where((codes >= 65) & (codes <= 90), codes + _U(32), codes)
    return np.where(space, _U(0), mix(lowered + _U(1))), ~space


BYTE_VALUES, IN_WORD = _byte_tables()


class _Powers:
    """STEP**i and STEP**-i for every position of the longest text seen so far."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, 2 * len(self.up), 1 << 14)
            for name, step in (("up", STEP), ("down", UNSTEP)):
                factors = np.full(size, step)
                factors[0] = 1
                setattr(self, name, np.cumprod(factors))
        return self.up, self.down


_powers = _Powers()


def word_hashes(text: str | None) -> np.ndarray:
    """One 64-bit hash per word, in text order; empty for a null or blank text."""
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), dtype=np.uint8)
    inside = IN_WORD[data]
    starts = np.flatnonzero(inside[1:] & ~inside[:-1]) + 1
    if len(data) and inside[0]:
        starts = np.concatenate(([0], starts))
    if not len(starts):
        return np.empty(0, np.uint64)
    up, down = _powers.upto(len(data))
    # White space counts 0, so each sum from one start to the next is the word's own.
    return mix(np.add.reduceat(BYTE_VALUES[data] * up[:len(data)], starts) * down[starts])


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct hashes of the ``width``-word shingles of a text.

    A text with fewer words has its whole word sequence as its only shingle; a
    text without words (or null) has none.
    """
    words = word_hashes(text)
    if not len(words):
        return words
    take = min(width, len(words))
    count = len(words) - take + 1
    total = np.full(count, take, dtype=np.uint64)
    for i in range(take):
        total = total * STEP + words[i:i + count]
    total = np.sort(mix(total))
    return total[np.concatenate(([True], total[1:] != total[:-1]))]


def set_hash(hashes: np.ndarray) -> int:
    """A signed 64-bit identity of a shingle set; equal sets have equal identities."""
    return int(mix(mix(hashes).sum(keepdims=True) + _U(len(hashes))).view(np.int64)[0])
