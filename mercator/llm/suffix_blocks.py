"""Finding equal windows in a block of byte strings by sorting its suffixes.

Suffixes are sorted by the first and last bytes of their window. Windows that tie
there are told apart by ranks of a difference cover sample: of any two positions, a
shift below ``PERIOD`` leads both to sampled ones, whose ranks were computed once for
the block. So a tie costs a few comparisons however long it is, and memory stays
bounded by the block.
"""

from __future__ import annotations

import numpy as np

PERIOD = 31
#: Every difference modulo 31 occurs between two of these.
COVER = np.array([0, 1, 3, 8, 12, 18])
_RANKED = 5 * PERIOD  # bytes that a sample rank speaks for

_SHIFT = np.zeros((PERIOD, PERIOD), np.int64)
for _a in COVER:
    for _b in COVER:
        # Positions with these remainders reach _a and _b by the same shift.
        for _shift in range(PERIOD):
            _SHIFT[(_a - _shift) % PERIOD, (_b - _shift) % PERIOD] = _shift


def _words(data: np.ndarray) -> np.ndarray:
    """At every position, its eight bytes as one number."""
    words = np.concatenate([data, np.zeros(8, np.uint8)]).astype(np.uint64)
    for size in (1, 2, 4):
        words = words[:-size] << np.uint64(8 * size) | words[size:]
    return words[: data.size]


def _ranks(*keys: np.ndarray) -> np.ndarray:
    """Equal numbers for equal keys, in sorted order."""
    order = np.lexsort(keys[::-1])
    new = np.zeros(order.size, bool)
    for key in keys:
        new[1:] |= key[order][1:] != key[order][:-1]
    ranks = np.empty(order.size, np.int64)
    ranks[order] = np.cumsum(new)
    return ranks


def _sample_ranks(words: np.ndarray) -> np.ndarray:
    """Ranks of the ``_RANKED`` bytes from each sampled position on; -1 elsewhere and near the end."""
    places = np.arange(words.size)
    sampled = places[np.isin(places % PERIOD, COVER) & (places + _RANKED + 8 <= words.size)]
    whole = np.full(words.size, -1, np.int64)
    ends = places[np.isin(places % PERIOD, COVER) & (places + PERIOD <= words.size)]
    whole[ends] = _ranks(words[ends], words[ends + 8], words[ends + 16], words[ends + PERIOD - 8])
    one = whole.copy()
    for step in (1, 2):  # two blocks, then four
        reach = ends[ends + step * PERIOD < words.size]
        longer = np.full(words.size, -1, np.int64)
        longer[reach] = _ranks(whole[reach], whole[reach + step * PERIOD])
        whole = longer
    ranks = np.full(words.size, -1, np.int64)
    ranks[sampled] = _ranks(whole[sampled], one[sampled + 4 * PERIOD])
    return ranks


def repeated_windows(strings: list[bytes], width: int) -> list[np.ndarray]:
    """For each string, which of its windows of ``width`` bytes occur at another place in the strings.

    ``width`` is at least ``_RANKED + PERIOD - 1``. Places in one string count too, also
    when they overlap.
    """
    if width < _RANKED + PERIOD - 1:
        raise ValueError(f"windows must have {_RANKED + PERIOD - 1} bytes or more")
    sizes = np.array([max(0, len(s) - width + 1) for s in strings], np.int64)
    starts = np.cumsum([0, *(len(s) for s in strings[:-1])])
    data = np.frombuffer(b"".join(strings) + bytes(width), np.uint8)
    at = np.arange(sizes.sum()) + np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)
    words, found = _words(data), np.zeros(at.size, bool)
    head, tail = words[at], words[at + width - 8]
    order = np.lexsort((tail, head))
    new = np.ones(order.size, bool)
    new[1:] = (head[order][1:] != head[order][:-1]) | (tail[order][1:] != tail[order][:-1])
    group = np.cumsum(new) - 1
    several = np.bincount(group, minlength=1)[group] > 1 if order.size else new
    order, group = order[several], group[several]
    ranks = _sample_ranks(words) if order.size else None
    checks = [*range(8, PERIOD - 8, 8), PERIOD - 8, *range(_RANKED, width - 8, 8)]
    while order.size:
        # Every tie is compared with the first of its group; those that differ form the next round's group.
        firsts = np.flatnonzero(np.diff(group, prepend=-1))
        first = np.repeat(firsts, np.diff(np.append(firsts, group.size)))
        a, b = at[order[first]], at[order]
        shift = _SHIFT[a % PERIOD, b % PERIOD]
        same = ranks[a + shift] == ranks[b + shift]
        for check in checks:
            same &= words[a + check] == words[b + check]
        copies = np.bincount(first[same], minlength=order.size)
        found[order[same & (copies[first] > 1)]] = True
        order, group = order[~same], group[~same]
    return np.split(found, np.cumsum(sizes)[:-1])
