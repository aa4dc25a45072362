"""Canonical, length-limited Huffman codes over integer ids, packed and unpacked with numpy.

Ids are written in blocks of ``BLOCK`` codes. The bit length of each block is kept
beside the payload, so a reader can start at any block, and many blocks are decoded
side by side through one lookup table.
"""

from __future__ import annotations

import numpy as np

BLOCK = 256
MAX_BITS = 18


def code_lengths(counts: np.ndarray, limit: int = MAX_BITS) -> np.ndarray:
    """Bits per symbol for the counts (0 where a count is 0), none over ``limit``: the package-merge method."""
    lengths = np.zeros(counts.size, np.uint8)
    used = np.flatnonzero(counts)
    if used.size < 2:
        lengths[used] = 1
        return lengths
    if used.size > 1 << limit:
        raise ValueError(f"{used.size} symbols don't fit in codes of {limit} bits")
    used = used[np.argsort(counts[used], kind="stable")]
    leaves = counts[used].astype(np.float64)
    current, levels = leaves, [np.ones(used.size, bool)]
    for _ in range(limit - 1):
        packages = current[: current.size // 2 * 2].reshape(-1, 2).sum(axis=1)
        merged = np.concatenate([leaves, packages])
        order = np.argsort(merged, kind="stable")
        current = merged[order]
        levels.append(order < used.size)
    bits, take = np.zeros(used.size, np.uint8), 2 * (used.size - 1)
    for is_leaf in reversed(levels):
        chosen = int(is_leaf[:take].sum())
        bits[:chosen] += 1
        take = 2 * (take - chosen)
    lengths[used] = bits
    return lengths


class Codebook:
    """Codes and decoding table that follow from the code lengths alone."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths
        self.width = max(1, int(lengths.max(initial=0)))
        symbols = np.flatnonzero(lengths)
        symbols = symbols[np.lexsort((symbols, lengths[symbols]))]
        # In canonical order each code's slot in the table starts where the last one ended.
        spans = np.left_shift(1, self.width - lengths[symbols].astype(np.int64))
        starts = np.cumsum(spans) - spans
        self.codes = np.zeros(lengths.size, np.uint64)
        self.codes[symbols] = starts >> (self.width - lengths[symbols].astype(np.int64))
        self.table = np.zeros(1 << self.width, np.int64)
        filled = np.repeat(symbols.astype(np.int64) << 8 | lengths[symbols], spans)
        self.table[: filled.size] = filled

    def encode(self, ids: np.ndarray) -> tuple[bytes, bytes]:
        """The packed codes and the bit length of each block (unsigned 16-bit)."""
        if not ids.size:
            return b"", b""
        sizes = self.lengths[ids].astype(np.int64)
        ends = np.cumsum(sizes)
        offsets = ends - sizes
        word, room = offsets >> 6, 64 - (offsets & 63) - sizes
        codes = self.codes[ids]
        high = np.where(
            room >= 0,
            codes << np.maximum(room, 0).astype(np.uint64),
            codes >> np.maximum(-room, 0).astype(np.uint64),
        )
        words = np.zeros(int(ends[-1] + 63 >> 6) + 1, np.uint64)
        firsts = np.flatnonzero(np.diff(word, prepend=-1))
        words[word[firsts]] = np.bitwise_or.reduceat(high, firsts)
        over = np.flatnonzero(room < 0)  # one code at most crosses into each word
        words[word[over] + 1] |= codes[over] << (64 + room[over]).astype(np.uint64)
        marks = ends[np.minimum(np.arange(BLOCK - 1, ids.size + BLOCK - 1, BLOCK), ids.size - 1)]
        return words[:-1].astype(">u8").tobytes(), np.diff(marks, prepend=0).astype("<u2").tobytes()

    def decode(self, payload: bytes, block_bits: bytes, count: int) -> np.ndarray:
        """The ``count`` ids of a payload."""
        bits = np.frombuffer(block_bits, "<u2").astype(np.int64)
        words = np.concatenate([np.frombuffer(payload, ">u8").astype(np.uint64), np.zeros(2, np.uint64)])
        at, last = np.cumsum(bits) - bits, words.size - 2
        ids = np.empty((BLOCK, bits.size), np.uint32)
        for step in range(BLOCK if bits.size > 1 else count):
            word, shift = np.minimum(at >> 6, last), (at & 63).astype(np.uint64)
            window = words[word] << shift | words[word + 1] >> np.uint64(1) >> (np.uint64(63) - shift)
            found = self.table[window >> np.uint64(64 - self.width)]
            ids[step] = found >> 8
            at += found & 255
        return ids.T.reshape(-1)[:count]
