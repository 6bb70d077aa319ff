"""Sets of word shingles of texts, as sorted arrays of 64-bit hashes."""

from __future__ import annotations

import numpy as np

#: Bytes that separate words: the ASCII white space.
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
# A-Z in lower case, all white space as one byte.
_FOLDED = np.arange(256, dtype=np.uint8)
_FOLDED[0x41:0x5B] += 0x20
_FOLDED[_IS_SPACE] = 0x20
_BYTE_VALUES = np.random.default_rng(5).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x5851F42D4C957F2D
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


_KNOWN_POWERS: dict[int, np.ndarray] = {}


def _powers(base: int, count: int) -> np.ndarray:
    """base ** 0, base ** 1, ... as 64-bit numbers; kept for the next call."""
    known = _KNOWN_POWERS.get(base)
    if known is None or len(known) < count:
        known = np.full(2 * count, base, np.uint64)
        known[0] = 1
        _KNOWN_POWERS[base] = known = known.cumprod(dtype=np.uint64)
    return known[:count]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all 64-bit numbers, one to one."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def shingle_sets(texts: list[str], size: int) -> list[np.ndarray]:
    """The distinct runs of ``size`` words of each text, hashed and sorted.

    A-Z count as a-z and words are runs of characters other than ASCII white
    space. A text with fewer words has its whole word sequence as its only
    shingle; one without words has none.
    """
    data = np.frombuffer("\n".join(["", *texts, ""]).encode("utf-8", "surrogatepass"), np.uint8)
    lengths = np.fromiter((len(t.encode("utf-8", "surrogatepass")) for t in texts), np.int64, len(texts))
    text_ends = np.cumsum(lengths + 1) + 1
    space = _IS_SPACE[data]
    kept = ~space | np.append(~space[1:], False)  # of a run of white space, only the byte before a word
    position = np.cumsum(kept) - 1
    folded = _FOLDED[data[kept]]
    gap = folded == 0x20
    starts = np.flatnonzero(gap) + 1
    ends = np.append(starts[1:] - 1, len(folded))
    # A hash of any stretch: the difference of two running sums, moved to the stretch's start.
    sums = np.concatenate([[np.uint64(0)], np.cumsum(_BYTE_VALUES[folded] * _powers(_BASE, len(folded)), dtype=np.uint64)])
    back = _powers(_BASE_INVERSE, len(folded) + 1)
    word_of_text = np.searchsorted(starts, position[np.minimum(text_ends, len(data)) - 1] + 1)
    result, first = [], 0
    for end in word_of_text.tolist():
        words = end - first
        if words:
            runs = max(words - size + 1, 1)
            begin, stop = starts[first:first + runs], ends[first + min(size, words) - 1:end]
            result.append(np.unique(mix((sums[stop] - sums[begin]) * back[begin])))
        else:
            result.append(np.empty(0, np.uint64))
        first = end
    return result
