"""Vectorised word and n-gram hashes of texts, for use inside Spark tasks.

A word is a run of letters and digits of the lower-cased text; ASCII punctuation
and white space separate words. Hashes are 64-bit, depend on the words alone and
are the same on every machine.
"""

from __future__ import annotations

import numpy as np

_SEPARATED = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))
_PIECE_BYTES = 4 << 20
_ODD = np.uint64(0x9E3779B97F4A7C15)
_POWERS = np.multiply.accumulate(np.full(4096, np.uint64(0x100000001B3), dtype=np.uint64))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def word_hashes(text: str | None) -> np.ndarray:
    """One hash per word, in text order; empty for a null text or one without words."""
    raw = (text or "").lower().encode("utf-8", "replace").translate(_SEPARATED)
    if len(raw) <= _PIECE_BYTES:
        return _piece_hashes(raw)
    pieces, start = [], 0
    while start < len(raw):
        end = raw.find(b" ", start + _PIECE_BYTES)
        end = len(raw) if end < 0 else end
        pieces.append(_piece_hashes(raw[start:end]))
        start = end
    return np.concatenate(pieces)


def _piece_hashes(raw: bytes) -> np.ndarray:
    codes = np.frombuffer(raw, np.uint8)
    inside = np.zeros(codes.size + 2, dtype=bool)
    np.not_equal(codes, 32, out=inside[1:-1])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    lengths = edges[1::2] - edges[::2]
    if not lengths.size:
        return np.empty(0, np.uint64)
    letters = codes[inside[1:-1]].astype(np.uint64)
    firsts = np.cumsum(lengths) - lengths
    place = np.arange(letters.size) - np.repeat(firsts, lengths)
    letters *= _POWERS[place & 4095]
    return mix(np.add.reduceat(letters, firsts) + lengths.astype(np.uint64) * _ODD)


def ngram_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """The set of n-gram hashes, sorted; a text of fewer words is one n-gram of all its words."""
    if not words.size:
        return words
    size = min(size, words.size)
    total = np.zeros(words.size - size + 1, np.uint64)
    for place in range(size):
        total = total * _ODD + words[place : place + total.size]
    return np.unique(mix(total + np.uint64(size)))
