"""Words of texts as hashes in flat arrays, for work on long runs of words.

Words are what white space of ASCII separates, with A-Z in lower case unless
the case is to tell words apart.
"""

from __future__ import annotations

import numpy as np

SPREAD = 0x9E3779B97F4A7C15
#: An odd number and its inverse modulo 2**64.
BASE = 0xD6E8FEB86659FD93
BASE_INVERSE = pow(BASE, -1, 1 << 64)


def word_hashes(texts, fold: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """One hash per word of an Arrow array of texts (null: no words), and for
    each text the number of words up to its end."""
    import pyarrow.compute as pc
    from xxhash import xxh64_intdigest

    split = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")) if fold else texts.fill_null(""))
    ends = split.offsets.to_numpy()[1:].astype(np.int64) - split.offsets[0].as_py()
    coded = split.flatten().dictionary_encode()
    distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
    hashes = np.fromiter(map(xxh64_intdigest, distinct), np.uint64, len(distinct))[coded.indices.to_numpy()]
    if "" in distinct:
        real = coded.indices.to_numpy() != distinct.index("")
        hashes, ends = hashes[real], np.concatenate([[0], np.cumsum(real)])[ends]
    return hashes, ends


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of ``size`` words, in order of their first words."""
    if len(words) < size:
        return np.zeros(0, np.uint64)
    powers = np.full(len(words), BASE, np.uint64)
    back = np.full(len(words), BASE_INVERSE, np.uint64)
    powers[0] = back[0] = 1
    powers, back = np.cumprod(powers), np.cumprod(back)
    upto = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * powers, dtype=np.uint64)])
    sums = (upto[size:] - upto[:-size]) * back[:len(words) - size + 1]
    sums ^= sums >> np.uint64(32)
    sums *= np.uint64(SPREAD)
    return sums ^ (sums >> np.uint64(29))


def whole_windows(ends: np.ndarray, size: int) -> np.ndarray:
    """Which runs of ``size`` words, out of all in a flat array, lie in one text."""
    counts = np.diff(ends, prepend=0)
    left = np.repeat(ends, counts) - np.arange(ends[-1] if len(ends) else 0)
    return left[:max(0, len(left) - size + 1)] >= size
