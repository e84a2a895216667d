"""64-bit hashes of words and windows, computed for whole arrays at a time."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
BYTE_CODES = np.random.Generator(np.random.PCG64(20)).integers(1, 1 << 63, 256, dtype=np.int64).astype(np.uint64)
_SEPARATOR = np.zeros(256, dtype=bool)
_SEPARATOR[[0x20, *range(0x09, 0x0E)]] = True
_powers: dict[int, np.ndarray] = {}


def _power(base: int, length: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for each i below ``length``."""
    if len(_powers.get(base, ())) < length:
        table = np.full(max(length, 1 << 16), base, dtype=np.uint64)
        table[0] = 1
        _powers[base] = np.multiply.accumulate(table)
    return _powers[base][:length]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all output bits (a bijection)."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(32))


def span_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of ``codes[start:end]`` for each span; equal spans have equal hashes."""
    total = np.zeros(len(codes) + 1, dtype=np.uint64)
    np.cumsum(codes * _power(_BASE, len(codes)), out=total[1:])
    return mix((total[ends] - total[starts]) * _power(_INVERSE, len(codes) + 1)[starts])


def window_hashes(codes: np.ndarray, width: int) -> np.ndarray:
    """Hash of every ``width`` consecutive codes, by where they start."""
    starts = np.arange(max(0, len(codes) - width + 1))
    return span_hashes(codes, starts, starts + width)


def chunks(texts: Sequence[bytes], size: int = 1 << 17) -> Iterator[tuple[int, int]]:
    """Ranges of texts of about ``size`` bytes together, to keep the arrays small; a longer text stands alone."""
    first, held = 0, 0
    for i, text in enumerate(texts):
        if i > first and held + len(text) > size:
            yield first, i
            first, held = i, 0
        held += len(text)
    if first < len(texts):
        yield first, len(texts)


def word_codes(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each word of the texts in order, and the number of words before each text (and in all).

    Words are the runs between blanks, as ``bytes.split()`` gives them.
    """
    data = np.frombuffer(b" " + b" ".join(texts) + b" ", dtype=np.uint8)
    blank = _SEPARATOR[data]
    starts = np.flatnonzero(blank[:-1] & ~blank[1:]) + 1
    ends = np.flatnonzero(~blank[:-1] & blank[1:]) + 1
    codes = span_hashes(BYTE_CODES[data], starts, ends)
    offsets = np.cumsum([1, *(len(text) + 1 for text in texts)])
    return codes, np.searchsorted(starts, offsets)


def found_in(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each value: is it among the sorted ``keys``, and where (0 if not)."""
    if not len(keys):
        return np.zeros(len(values), dtype=bool), np.zeros(len(values), dtype=np.int64)
    at = np.searchsorted(keys, values)
    at[at == len(keys)] = 0
    return keys[at] == values, at
