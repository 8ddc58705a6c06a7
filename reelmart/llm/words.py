"""Words and word shingles of whole text batches, as 64-bit hashes in numpy.

Words are runs without ASCII white space, A-Z lower-cased.  A hash stands for a
word or shingle; two different ones share a hash with probability 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: Keeps the first k of eight little-endian bytes.
_FIRST = np.array([(1 << (8 * k)) - 1 for k in range(9)], np.uint64)
_ODD = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def hashed_words(texts: Iterable[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of ``texts`` in order, and where each text's words begin.

    The second array has one entry more than there are texts.  A null text has
    no words.
    """
    raw = [(t or "").encode("utf-8", "surrogatepass").lower() for t in texts]
    data = b" ".join([b"", *raw, b"       "])
    chars = np.frombuffer(data, np.uint8)
    space = _SPACE[chars]
    begin = np.flatnonzero(space[:-1] & ~space[1:]) + 1
    end = np.flatnonzero(~space[:-1] & space[1:]) + 1
    eight = np.ndarray((max(0, len(data) - 7),), "<u8", data, strides=(1,))
    hashes = mix((end - begin).astype(np.uint64))
    live, at = np.arange(len(begin)), begin
    while live.size:
        left = end[live] - at
        hashes[live] = mix(hashes[live] * _ODD + (eight[at] & _FIRST[np.minimum(left, 8)]))
        more = left > 8
        live, at = live[more], at[more] + 8
    texts_at = np.cumsum([1, *(len(r) + 1 for r in raw)])
    return hashes, np.searchsorted(begin, texts_at)


def shingles(words: np.ndarray, starts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's runs of ``size`` words, in order, and where each text's begin.

    A text with fewer words has one shingle, its whole sequence; one without
    words has none.
    """
    counts = np.diff(starts)
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    where = np.concatenate(([0], np.cumsum(runs)))
    first = np.repeat(starts[:-1] - where[:-1], runs) + np.arange(where[-1])
    length = np.repeat(np.minimum(counts, size), runs)
    out = length.astype(np.uint64)
    for k in range(size):
        on = length > k if k else slice(None)
        out[on] = mix(out[on] * _ODD + words[first[on] + k])
    return out, where


def distinct(values: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct values in ascending order, and where each text's begin."""
    values = values.copy()
    for a, b in zip(starts[:-1].tolist(), starts[1:].tolist(), strict=True):
        if b - a > 1:
            values[a:b].sort()
    new = np.ones(len(values), bool)
    new[1:] = values[1:] != values[:-1]
    new[starts[:-1][np.diff(starts) > 0]] = True
    return values[new], np.concatenate(([0], np.cumsum(new)))[starts]


def in_parts(texts: list, most_chars: int = 500_000) -> Iterable[tuple[int, int]]:
    """Ranges of ``texts`` of about ``most_chars`` characters, so that memory stays bounded.

    Python keeps part of what a large range took, for as long as its process runs.
    """
    begin = total = 0
    for i, t in enumerate(texts):
        total += len(t or "")
        if total >= most_chars:
            yield begin, i + 1
            begin, total = i + 1, 0
    if begin < len(texts):
        yield begin, len(texts)
