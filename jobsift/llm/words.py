"""Hashes of words and word shingles, computed for one text at a time with numpy.

A word is a longest run of characters other than space, tab, line feed, vertical tab, form feed
and carriage return. All of those are single bytes in UTF-8, so texts are cut as bytes.
"""

from __future__ import annotations

import numpy as np

SPACES = b" \t\n\x0b\x0c\r"
PIECE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_STEP = np.uint64(_BASE)
_MIX_A, _MIX_B = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_S27, _S30, _S31 = np.uint64(27), np.uint64(30), np.uint64(31)
_powers: dict[int, np.ndarray] = {}


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    values = (values ^ (values >> _S30)) * _MIX_A
    values = (values ^ (values >> _S27)) * _MIX_B
    return values ^ (values >> _S31)


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * _STEP)
_LOWERED_VALUES = _BYTE_VALUES.copy()
_LOWERED_VALUES[65:91] = _BYTE_VALUES[97:123]


def power_table(base: int, size: int) -> np.ndarray:
    """base ** 0, base ** 1, ... modulo 2 ** 64, at least ``size`` of them."""
    table = _powers.get(base)
    if table is None or len(table) < size:
        steps = np.full(max(size, 1 << 16), base, dtype=np.uint64)
        steps[0] = 1
        table = _powers[base] = np.cumprod(steps)
    return table


def utf8(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass")


def pieces(data: bytes):
    """(offset, part) of ``data`` in parts of about PIECE_BYTES cut at white space, to bound memory."""
    start = 0
    while len(data) - start > PIECE_BYTES:
        end = start + PIECE_BYTES
        while end < len(data) and data[end] not in SPACES:
            end += 1
        yield start, data[start:end]
        start = end
    yield start, data[start:]


def word_spans(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte and end (exclusive) of every word among the bytes ``raw``."""
    inside = np.zeros(len(raw) + 2, dtype=bool)
    inside[1:-1] = (raw != 32) & ((raw < 9) | (raw > 13))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]


def hashed_words(data: bytes, lower: bool = True) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and 64-bit hash of every word of UTF-8 ``data``; with ``lower``, A-Z count as a-z."""
    parts = []
    for offset, piece in pieces(data):
        raw = np.frombuffer(piece, dtype=np.uint8)
        starts, ends = word_spans(raw)
        if len(starts):
            sums = np.zeros(len(raw) + 1, dtype=np.uint64)
            values = (_LOWERED_VALUES if lower else _BYTE_VALUES)[raw]
            values *= power_table(_BASE, len(raw))[: len(raw)]
            np.cumsum(values, out=sums[1:])
            hashes = mix((sums[ends] - sums[starts]) * power_table(_BASE_INVERSE, len(raw))[starts])
            parts.append((starts + offset, ends + offset, hashes))
    if not parts:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    return parts[0] if len(parts) == 1 else tuple(np.concatenate(column) for column in zip(*parts, strict=True))


def word_hashes(text: str | None, lower: bool = True) -> np.ndarray:
    """One 64-bit hash per word of ``text``, in order. Null: no words."""
    return hashed_words(utf8(text), lower)[2]


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """One hash per run of ``size`` words, in order; with fewer words, the whole sequence as one."""
    if not len(words):
        return words
    size = min(size, len(words))
    count = len(words) - size + 1
    total = words[:count].copy()
    for k in range(1, size):
        total *= _STEP
        total += words[k : count + k]
    return mix(total + np.uint64(size))


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted values without repeats."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])] if len(values) else values
