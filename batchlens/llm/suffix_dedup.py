"""Suffix-array dedup in bytes, with two-stage sorting.

Pieces of documents that may hold equal strings are put in a row and their
suffixes sorted.  Only suffixes that are smaller than their successor are
sorted directly; scanning the buckets of first bytes in order then places
each of the others behind what it follows from.  Neighbours in the sorted
order with a long common prefix are repeats.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame

from batchlens.llm.passages import cut_pieces, repeated_spans, take_out
from batchlens.llm.words import _BYTE_CODES, join_texts, window_hashes

#: Bytes that must be equal in a row.
WINDOW = 50
#: Bytes of the sequences that windows are brought together by.
GRAM = 20
#: Where the eight-byte words begin that cover a window.
COLUMNS = (*range(0, WINDOW - 8, 8), WINDOW - 8)


def _bytes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, Callable[[int, int], bytes]]:
    data, offsets = join_texts(texts)
    raw, codes = data.tobytes(), _BYTE_CODES[data]
    return codes, window_hashes(codes, GRAM), offsets, lambda a, b: raw[a:b]


def eight_bytes(data: np.ndarray) -> np.ndarray:
    """The eight bytes from every position as one number that sorts like them; zeros follow the end."""
    padded = np.append(data, np.zeros(16, np.uint8))
    words = np.empty(len(data) + 8, np.uint64)
    for k in range(8):
        part = words[k::8]
        part[:] = padded[k : k + 8 * len(part)].view(">u8")
    return words


def sort_suffixes(data: np.ndarray, words: np.ndarray, starts: np.ndarray, induced: np.ndarray) -> np.ndarray:
    """Order of the suffixes at ``starts`` by their first ``WINDOW`` bytes or more.

    ``words`` are the ``eight_bytes`` of ``data``.
    An ``induced`` suffix is larger than its successor, which is the next start.
    """
    here = data[starts]
    direct = np.flatnonzero(~induced).astype(starts.dtype)
    columns = [words[np.minimum(starts[direct] + k, len(data))] for k in COLUMNS]
    direct = direct[np.lexsort(columns[::-1])]
    bounds = np.searchsorted(here[direct], np.arange(257))
    buckets: list[list[np.ndarray]] = [[] for _ in range(256)]
    out = []
    for byte in range(256):
        # A suffix larger than its successor has the smaller second byte, so it precedes the direct ones.
        bucket = np.concatenate([*buckets[byte], direct[bounds[byte] : bounds[byte + 1]]])
        if len(bucket):
            out.append(bucket)
            before = bucket[bucket > 0] - 1
            before = before[induced[before]]
            before = before[np.argsort(here[before], kind="stable")]
            cuts = np.flatnonzero(np.diff(here[before])) + 1
            for part in np.split(before, cuts):
                if len(part):
                    buckets[here[part[0]]].append(part)
    return np.concatenate(out) if out else np.zeros(0, np.int64)


def find_repeats(contents: list[bytes], docs: np.ndarray, _: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows that also stand in a piece of a smaller doc_id: piece, first and last window."""
    data, offsets = join_texts(contents)
    windows = np.diff(offsets) - WINDOW + 1
    # Behind its last window a piece goes on to the next suffix that is smaller than its
    # successor: from there the order of the windows before it follows.
    smaller = np.flatnonzero(np.append(data[:-1] <= data[1:], True))
    behind = smaller[np.searchsorted(smaller, offsets[:-1] + windows)]
    n = behind + 1 - offsets[:-1]
    falling = bool((behind + 1 >= offsets[1:]).any())
    n = windows if falling else n
    # Places take half the memory unless the text is very long.
    number = np.int32 if len(data) < 1 << 30 else np.int64
    piece = np.repeat(np.arange(len(contents), dtype=number), n)
    first = (np.cumsum(n) - n).astype(number)
    inside = np.arange(len(piece), dtype=number) - first[piece]
    starts, real = offsets.astype(number)[piece] + inside, inside < windows[piece]
    follows = np.append(piece[1:] == piece[:-1], False)
    # Where a piece falls byte by byte to its end, nothing can be induced.
    induced = np.zeros(len(starts), bool) if falling else follows & (data[starts] > data[np.minimum(starts + 1, len(data) - 1)])
    words = eight_bytes(data)
    order = sort_suffixes(data, words, starts, induced)
    order = order[real[order]]
    # Common prefixes of neighbours, eight bytes at a time.
    equal, sorted_starts = np.ones(len(order) - 1, bool), starts[order]
    for k in COLUMNS:
        column = words[sorted_starts + k]
        equal &= column[1:] == column[:-1]
    new, sorted_docs = np.append(True, ~equal), docs[piece[order]]
    smallest = np.minimum.reduceat(sorted_docs, np.flatnonzero(new))
    repeated = np.zeros(len(starts), bool)
    repeated[order] = smallest[np.cumsum(new) - 1] < sorted_docs
    begin = np.flatnonzero(repeated & ~np.append(False, repeated[:-1] & follows[:-1]))
    end = np.flatnonzero(repeated & ~(np.append(repeated[1:], False) & follows))
    return piece[begin], begin - first[piece[begin]], end - first[piece[end]]


def _cut(text: bytes, begin: np.ndarray, end: np.ndarray) -> tuple[int, int, int, bytes]:
    edges = zip([0, *end.tolist()], [*begin.tolist(), len(text)], strict=True)
    kept = b"".join([text[a:b] for a, b in edges])
    return len(text), len(text) - len(kept), len(begin), kept


def remove_repeated_strings(documents: DataFrame) -> DataFrame:
    """Every row of ``documents`` without bytes in strings of ``WINDOW`` that a smaller doc_id holds.

    Returns doc_id, n_units (bytes), n_removed, n_spans (removed runs),
    kept_sha256 and kept (remaining bytes, which may cut a character).  A
    missing text is empty.  doc_id should be unique; rows that repeat an id
    are read as one document's.  Rows without doc_id stay whole.
    """
    pieces = cut_pieces(documents, _bytes, WINDOW, GRAM, within_document=False)
    return take_out(documents, repeated_spans(pieces, find_repeats, WINDOW), _cut)
