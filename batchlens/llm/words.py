"""Words and their hashes, computed with numpy over many texts at once.

A word is a run of bytes other than space and the control characters 9 to
13.  Those bytes never occur inside a multi-byte UTF-8 character, so words
can be found on the encoded text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd

#: Texts are handled together until they hold this many bytes.
SLICE_BYTES = 250_000

_BASE = np.uint64(0x9E3779B97F4A7C15)
_M1, _M2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result (splitmix finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x *= _M1
    x ^= x >> np.uint64(27)
    x *= _M2
    x ^= x >> np.uint64(31)
    return x


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[32, *range(9, 14)]] = True
#: Byte tables: letters A-Z in lower case; and besides, other ASCII signs as word ends.
LOWER_CASE = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
BARE_WORDS = np.array([b if b > 127 or chr(b).isalnum() else 32 for b in LOWER_CASE.tolist()], np.uint8)
#: Powers of the hashes' odd base and of its inverse modulo 2^64, as far as needed yet.
_POWERS = {_BASE: np.ones(1, np.uint64), np.uint64(pow(int(_BASE), -1, 2**64)): np.ones(1, np.uint64)}


def _powers(n: int) -> list[np.ndarray]:
    for base, known in _POWERS.items():
        if len(known) < n:
            steps = np.full(max(n, 2 * len(known)), base)
            steps[0] = 1
            _POWERS[base] = np.multiply.accumulate(steps)
    return [known[:n] for known in _POWERS.values()]


def range_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of ``codes[start:end]`` for every pair, equal for equal content."""
    powers, inverse = _powers(len(codes) + 1)
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * powers[:-1], out=sums[1:])
    # A range's sum holds the powers from its start on; the inverse takes them back to 0.
    return mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def slices(texts: list[bytes], most: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Consecutive index ranges of texts with about ``most`` bytes each."""
    begin, held = 0, 0
    for i, text in enumerate(texts):
        if held and held + len(text) > most:
            yield begin, i
            begin, held = i, 0
        held += len(text)
    if begin < len(texts):
        yield begin, len(texts)


def encoded(column: pd.Series) -> list[bytes]:
    """UTF-8 bytes of every text; a missing text is empty."""
    return [t.encode("utf-8", "surrogatepass") if isinstance(t, str) else b"" for t in column]


def join_texts(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes in a row, and where each text begins (and the last ends)."""
    offsets = np.zeros(len(texts) + 1, np.int64)
    np.cumsum([len(t) for t in texts], out=offsets[1:])
    return np.frombuffer(b"".join(texts), np.uint8), offsets


def find_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the first word's number per text (and the total)."""
    inside = ~_IS_SPACE[data]
    first = np.zeros(len(data) + 1, bool)
    first[offsets] = True
    starts = inside.copy()
    starts[1:] &= ~inside[:-1] | first[1:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | first[1:-1]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(texts: list[bytes], table: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """One hash per word of all texts, and the first word's number per text (and the total).

    ``table`` maps the texts' bytes first, for example with ``LOWER_CASE``.
    """
    data, offsets = join_texts(texts)
    data = data if table is None else table[data]
    starts, ends, firsts = find_words(data, offsets)
    return range_hashes(_BYTE_CODES[data], starts, ends), firsts


def window_hashes(codes: np.ndarray, width: int) -> np.ndarray:
    """``range_hashes`` of ``width`` consecutive codes from every position that has as many after it."""
    if len(codes) < width:
        return np.zeros(0, np.uint64)
    powers, inverse = _powers(len(codes) + 1)
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * powers[:-1], out=sums[1:])
    return mix((sums[width:] - sums[:-width]) * inverse[: len(codes) - width + 1] + np.uint64(width))
