"""Substring dedup by relative Lempel-Ziv parsing, in words.

Pieces of documents that may hold equal passages form a reference block.
Each piece is factored greedily against what stands earlier in the block: a
factor is the longest run of words copied from one earlier place.  Factors
of at least a window's length are repeats, and windows across a factor's end
are looked up again, so no repeat is lost where one factor meets the next.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame

from batchlens.llm.passages import cut_pieces, repeated_spans, take_out
from batchlens.llm.words import find_words, join_texts, window_hashes, word_hashes

#: Words that must be equal in a row.
WINDOW = 20
#: Words of the sequences that windows are brought together by.
GRAM = 6


def _words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, Callable[[int, int], bytes]]:
    hashes, firsts = word_hashes(texts)
    data, offsets = join_texts(texts)
    starts, ends, _ = find_words(data, offsets)
    raw = data.tobytes()
    return hashes, window_hashes(hashes, GRAM), firsts, lambda a, b: raw[starts[a] : ends[b - 1]]


def factor_block(contents: list[bytes], docs: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Factors of at least ``WINDOW`` words that the pieces copy from earlier ones.

    Earlier is a smaller doc_id, or an earlier start in the same document.
    Returns piece numbers with the first and last window of each factor.
    """
    order = np.lexsort((starts, docs))
    words, firsts = word_hashes([contents[k] for k in order])
    seeds = window_hashes(words, WINDOW)
    piece = np.repeat(np.arange(len(order)), np.maximum(0, np.diff(firsts) - WINDOW + 1))
    n = np.maximum(0, np.diff(firsts) - WINDOW + 1)
    at = firsts[piece] + np.arange(len(piece)) - np.repeat(np.cumsum(n) - n, n)
    # Pieces of one document may overlap: the same place in it is no earlier one.
    place = starts[order][piece] + at - firsts[piece]
    # The index: for each sequence of a window's length, its earliest place in the block.
    by_seed = np.lexsort((place, docs[order][piece], seeds[at]))
    new = np.append(True, seeds[at][by_seed][1:] != seeds[at][by_seed][:-1])[: len(by_seed)]
    source = np.empty(len(at), np.int64)
    source[by_seed] = by_seed[np.flatnonzero(new)[np.cumsum(new) - 1]] if len(at) else by_seed
    copied = (docs[order][piece] != docs[order][piece[source]]) | (place != place[source])
    out, k, hits = [], 0, np.flatnonzero(copied).tolist()
    while k < len(hits):
        # The next factor starts at the first copied window and reaches as far as its source agrees.
        begin = hits[k]
        here, there = at[begin], at[source[begin]]
        room = int(min(firsts[piece[begin] + 1] - here, firsts[piece[source[begin]] + 1] - there))
        differs = np.flatnonzero(words[here : here + room] != words[there : there + room])
        length = int(differs[0]) if len(differs) else room
        if length >= WINDOW:
            out.append((piece[begin], here - firsts[piece[begin]], here - firsts[piece[begin]] + length - WINDOW))
        # Windows across the factor's end come next.
        last = begin + max(0, length - WINDOW)
        while k < len(hits) and hits[k] <= last:
            k += 1
    found = np.array(out, np.int64).reshape(-1, 3)
    return order[found[:, 0]], found[:, 1], found[:, 2]


def _cut(text: bytes, begin: np.ndarray, end: np.ndarray) -> tuple[int, int, int, bytes]:
    words = text.split()
    n = len(words)
    for a, b in zip(begin[::-1].tolist(), end[::-1].tolist(), strict=True):
        del words[a:b]
    return n, n - len(words), len(begin), b" ".join(words)


def remove_repeated_words(documents: DataFrame) -> DataFrame:
    """Every row of ``documents`` without words in sequences of ``WINDOW`` that stand earlier.

    Returns doc_id, n_units (words), n_removed, n_spans, kept_sha256 and kept
    (remaining words joined by one space, as UTF-8).  A missing text has no
    words.  doc_id should be unique; rows that repeat an id are read as one
    document's and lose what either repeats.  Rows without doc_id stay whole.
    """
    pieces = cut_pieces(documents, _words, WINDOW, GRAM, within_document=True)
    return take_out(documents, repeated_spans(pieces, factor_block, WINDOW), _cut)
