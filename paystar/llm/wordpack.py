"""Whole numbers packed into 64-bit words (Simple-8b), encoded and decoded with numpy.

The top four bits of a word select how many numbers share its other sixty bits. A number is
stored plus one; zero is an escape: the number is too large to be packed with others and
stands in a list of its own. The numbers of each text begin a new word, so texts can be
decoded on their own or many at once.
"""

from __future__ import annotations

import numpy as np

#: Numbers in a word, by selector; each has 60 // count bits.
COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3])
BITS = 60 // COUNTS
LIMIT = 1 << int(BITS[-1])


def pack(ids: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words and escaped ids of consecutive texts of ``sizes`` ids, and how many of each a text has."""
    # Zeros after each text fill its last word and keep the next text out of it.
    room = int(COUNTS[0]) - 1
    begin = np.cumsum(sizes) - sizes + room * np.arange(len(sizes))
    place = np.arange(len(ids)) + np.repeat(room * np.arange(len(sizes)), sizes)
    large = ids >= LIMIT - 1
    codes = np.zeros(len(ids) + room * len(sizes), np.uint64)
    codes[place] = np.where(large, 0, ids.astype(np.uint64) + np.uint64(1))
    bits = np.frexp(codes.astype(np.float32))[1].astype(np.int8)
    step = np.full(len(codes), COUNTS[-1], np.uint8)
    for count, width in zip(COUNTS[-2::-1].tolist(), BITS[-2::-1].tolist()):
        fits, seen = bits <= width, 1
        while seen < count:  # whether this many from here on fit
            more = min(seen, count - seen)
            fits[:-more] &= fits[more:]
            seen += more
        np.copyto(step, count, where=fits)
    starts, steps, per_text = [], step.tobytes(), []
    for at, end in zip(begin.tolist(), (begin + sizes).tolist()):
        before = len(starts)
        while at < end:
            starts.append(at)
            at += steps[at]
        per_text.append(len(starts) - before)
    starts = np.array(starts, np.int64)
    words, taken = np.zeros(len(starts), np.uint64), step[starts]
    for s, (count, width) in enumerate(zip(COUNTS.tolist(), BITS.tolist())):
        mine = np.flatnonzero(taken == count)
        word = np.full(len(mine), s << 60, np.uint64)
        for i in range(count if len(mine) else 0):
            word |= codes[starts[mine] + i] << np.uint64(i * width)
        words[mine] = word
    escapes = np.diff(np.searchsorted(np.flatnonzero(large), np.cumsum(sizes)), prepend=0)
    return words, np.array(per_text, np.int64), ids[large].astype(np.uint32), escapes


def unpack(words: np.ndarray, words_per_text: np.ndarray, escaped: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The ids of consecutive texts of ``sizes`` ids, one after another."""
    selector = (words >> np.uint64(60)).astype(np.int64)
    first = np.cumsum(COUNTS[selector]) - COUNTS[selector]
    fields = np.zeros(int(COUNTS[selector].sum()), np.int64)
    for s, (count, bits) in enumerate(zip(COUNTS.tolist(), BITS.tolist())):
        mine = np.flatnonzero(selector == s)
        shifts = np.arange(count, dtype=np.uint64) * np.uint64(bits)
        fields[first[mine][:, None] + np.arange(count)] = (words[mine][:, None] >> shifts) & np.uint64((1 << bits) - 1)
    # The last word of a text may have unused fields.
    begin = np.append(first, len(fields))[np.cumsum(words_per_text) - words_per_text]
    codes = fields[np.repeat(begin - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())]
    out = (codes - 1).astype(np.uint32)
    out[codes == 0] = escaped
    return out
