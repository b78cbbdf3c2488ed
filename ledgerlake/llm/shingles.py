"""Sets of word shingles as 64-bit hashes."""

from __future__ import annotations

import numpy as np

from ledgerlake.llm.texts import LOWER_BYTE, Hasher, Texts, mix


def shingle_sets(texts: Texts, words: int):
    """Distinct shingles of ``words`` words of each text, in lower case for A-Z.

    Returns the hashes, sorted within each text, and each text's bounds in them.
    A shorter text has its whole sequence as one shingle; one without words, none."""
    starts, ends, text_of = texts.words()
    hashes = Hasher(LOWER_BYTE[texts.data])(starts, ends)
    n = len(texts)
    counts = np.bincount(text_of, minlength=n)
    width = np.minimum(counts, words)
    first = np.append(0, np.cumsum(counts))[:-1]
    sizes = np.where(counts > 0, counts - width + 1, 0)
    bounds = np.append(0, np.cumsum(sizes))
    owner = np.repeat(np.arange(n), sizes)
    at = np.arange(bounds[-1]) - bounds[owner] + first[owner]
    out = np.zeros(len(at), np.uint64)
    for j in range(words):
        more = width[owner] > j
        word = hashes[np.minimum(at + j, max(len(hashes) - 1, 0))] if len(hashes) else out
        out = np.where(more, mix(out * np.uint64(0x9E3779B97F4A7C15) + word + np.uint64(j + 1)), out)
    for low, high in zip(bounds[:-1], bounds[1:]):
        out[low:high].sort()
    new = np.ones(len(out), bool)
    new[1:] = (out[1:] != out[:-1]) | (owner[1:] != owner[:-1])
    return out[new], np.append(0, np.cumsum(np.bincount(owner[new], minlength=n)))
