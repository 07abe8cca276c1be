"""Simple-8b coding of id sequences in 64-bit words.

The top four bits of a word select how many values its other 60 bits hold and
how wide each is.  A value too wide for 60 bits is escaped: its word has
selector 0, and the value stands whole at the end of the block, so that blocks
decode with array operations only.
"""

from __future__ import annotations

import numpy as np

#: Values per word and bits per value, by selector from 2 on.
LAYOUTS = ((60, 1), (30, 2), (20, 3), (15, 4), (12, 5), (10, 6), (8, 7), (7, 8), (6, 10), (5, 12), (4, 15), (3, 20),
           (2, 30), (1, 60))
PAYLOAD = np.uint64((1 << 60) - 1)
#: Values per word by selector.
HELD = np.array([1, 0] + [count for count, _ in LAYOUTS], np.int32)


def selectors(values: np.ndarray) -> np.ndarray:
    """For each place the selector of the word that would start there: the one
    that takes most values, all of them narrow enough."""
    top = int(values.max()) if len(values) else 0
    narrow = values.astype(np.uint32) if top < 1 << 32 else values
    limits = sorted(bits for _, bits in LAYOUTS)
    width = np.zeros(len(values) + 60, np.uint8)
    for bits in limits:
        if top >> bits:
            width[:len(values)] += narrow >= narrow.dtype.type(1 << bits)
    widest = {1: width}  # of so many values from each place on
    out = np.zeros(len(values), np.uint8)
    for code, (count, bits) in reversed([*enumerate(LAYOUTS, 2)]):
        half = 1 << (count.bit_length() - 1)
        for n in (half, count):
            if n not in widest:
                part = n // 2 if n == half else half
                widest[n] = np.maximum(widest[part][:len(width) - n + 1], widest[part][n - part:][:len(width) - n + 1])
        np.copyto(out, np.uint8(code), where=widest[count][:len(values)] <= limits.index(bits))
    return out


def word_starts(steps: np.ndarray) -> np.ndarray:
    """The places reached from the first one when each says how many to go on.

    Only every sixteenth is walked to; array operations find those between."""
    n = len(steps)
    after = np.append(np.minimum(np.arange(n, dtype=np.int32) + steps, n), n)
    far = after
    for _ in range(4):
        far = far[far]
    walked, i, leap = [], 0, memoryview(far)
    while i < n:
        walked.append(i)
        i = leap[i]
    places = np.empty((len(walked), 16), np.int64)
    places[:, 0] = walked
    for k in range(1, 16):
        places[:, k] = after[places[:, k - 1]]
    return places[places < n]


def encode(values: np.ndarray) -> np.ndarray:
    """The values, in order, as little-endian 64-bit words."""
    values = np.ascontiguousarray(values, dtype="<u8")
    selector = selectors(values)
    starts = word_starts(HELD[selector])
    selector = selector[starts]
    words = selector.astype(np.uint64) << np.uint64(60)
    padded = np.concatenate([values, np.zeros(60, np.uint64)])
    for code, (count, bits) in enumerate(LAYOUTS, 2):
        rows = np.flatnonzero(selector == code)
        if len(rows):
            places = np.arange(count)[:, None]
            words[rows] |= np.bitwise_or.reduce(padded[starts[rows] + places] << (places * bits).astype(np.uint64), axis=0)
    return np.concatenate([words, values[starts[selector == 0]]]).astype("<u8")


def decode(words: np.ndarray, n: int) -> np.ndarray:
    """The first ``n`` values of a block of words."""
    words = np.asarray(words, dtype="<u8")
    selector = (words >> np.uint64(60)).astype(np.int64)
    counts = HELD[selector]
    used = int(np.searchsorted(np.cumsum(counts), n)) + 1 if n else 0
    body, selector, counts = words[:used], selector[:used], counts[:used]
    starts = np.cumsum(counts) - counts
    out = np.zeros(n + 60, np.uint64)
    for code, (count, bits) in enumerate(LAYOUTS, 2):
        rows = np.flatnonzero(selector == code)
        mask = np.uint64((1 << bits) - 1)
        for k in range(count if len(rows) else 0):
            out[starts[rows] + k] = (body[rows] >> np.uint64(bits * k)) & mask
    escaped = np.flatnonzero(selector == 0)
    out[starts[escaped]] = words[used:used + len(escaped)]
    return out[:n]
