"""Best-fit packing after Martello and Toth's dominance reduction.

Texts are cut only where they are longer than a sequence, so the pieces are
items of a bin-packing problem.  Only the number of pieces of each length
matters for it: a table of at most ``WINDOW`` counts, whatever the corpus.
First, small sets of lengths that dominate every other way to use their
longest piece are fixed for good.  What is left is placed by best fit, longest
pieces first.  The plan then tells every piece its place by its rank among
the pieces of its length.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from batchlens.llm.packing import RANKS_FILE, WINDOW, WordIds
from batchlens.session import written_table

#: Follows each text.
END_ID = 0

PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, ids binary, part int, part_rank bigint"
#: Pieces of ``length`` from rank ``first_rank`` on: ``times`` of them in each sequence from ``sequence`` on, from ``offset`` there.
SLOTS = ["length", "first_rank", "sequence", "offset", "times"]


def cut_texts(documents: DataFrame, tokenizer_dir: str) -> DataFrame:
    """The pieces of every row of ``documents``, as ``PIECES``.

    ``ids`` are little-endian 16-bit numbers; ``part_rank`` counts the pieces
    of one length within the task ``part``.
    """
    path = os.path.join(tokenizer_dir, RANKS_FILE)

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        names = [c.split()[0] for c in PIECES.split(", ")]
        known, part, seen = WordIds(path), TaskContext.get().partitionId(), [0] * (WINDOW + 1)
        end = np.array([END_ID], "<u4").tobytes()
        for batch in batches:
            out = []
            for doc_id, text in zip(batch["doc_id"].astype("Int64").to_numpy(object), batch["text"], strict=True):
                ids = (known.text_ids(text) if isinstance(text, str) and text else b"") + end
                total = len(ids) // 4
                # The first piece takes what full pieces leave over.
                cuts = [0, *range((total - 1) % WINDOW + 1, total + 1, WINDOW)]
                for k, (start, stop) in enumerate(zip(cuts, cuts[1:], strict=False)):
                    piece = ids[4 * start : 4 * stop]
                    short = np.frombuffer(piece, "<u4").astype("<u2").tobytes()
                    out.append((doc_id, k, start, stop - start, zlib.crc32(piece), short, part, seen[stop - start]))
                    seen[stop - start] += 1
            yield pd.DataFrame(out, columns=names)

    return documents.select("doc_id", "text").mapInPandas(rows, PIECES)


def dominant_fellows(left: np.ndarray, length: int) -> tuple[int, ...] | None:
    """Lengths that share a sequence with ``length`` at least as well as any others could.

    A set dominates another if each piece of the other, or several of them
    together, fit in the place of one of its own: some best packing then
    holds it.  None where three or more further pieces may fit and no single
    one fills the sequence.
    """
    room = WINDOW - length
    others = left[: room + 1].copy()
    if length <= room:
        others[length] -= 1
    sizes = np.flatnonzero(others)
    if not len(sizes):
        return ()
    largest = int(sizes[-1])
    smallest = np.repeat(sizes[:3], np.minimum(others[sizes[:3]], 3))[:3]
    if largest == room or len(smallest) < 2 or smallest[:2].sum() > room:
        return (largest,)
    if len(smallest) == 3 and smallest.sum() <= room:
        return None
    # At most two further pieces fit: for each shorter one, the longest beside it.
    shorter = sizes[2 * sizes <= room]
    longer = sizes[np.searchsorted(sizes, room - shorter, "right") - 1]
    possible = (longer > shorter) | (others[shorter] > 1)
    shorter, longer = shorter[possible], longer[possible]
    if not len(shorter) or (shorter + longer).max() <= largest:
        return (largest,)
    # The longest piece with a second one that no shorter member of any pair exceeds.
    beside = shorter[longer == largest]
    return (largest, int(beside.max())) if len(beside) and beside.max() >= shorter.max() else None


def fix_dominant_sets(histogram: np.ndarray) -> tuple[list[tuple[tuple[int, ...], int]], np.ndarray]:
    """Sets of lengths to fix, with how often, and the counts of the lengths left over."""
    left, fixed, changed = histogram.astype(np.int64), [], True
    while changed:
        changed = False
        for length in np.flatnonzero(left)[::-1].tolist():
            while left[length] and (fellows := dominant_fellows(left, length)) is not None:
                lengths, need = np.unique([length, *fellows], return_counts=True)
                times = int((left[lengths] // need).min())
                left[lengths] -= need * times
                fixed.append(((length, *fellows), times))
                changed = True
    return fixed, left


def plan_places(histogram: np.ndarray) -> np.ndarray:
    """Which ranks of each length go where: ``SLOTS``, by length and first rank.

    ``histogram`` counts the pieces of every length up to ``WINDOW``.
    """
    slots, next_rank, sequence = [], np.zeros(WINDOW + 1, np.int64), 0

    def place(length: int, first: int, offset: int, each: int, pieces: int) -> None:
        slots.append((length, int(next_rank[length]), first, offset, each))
        next_rank[length] += pieces

    fixed, left = fix_dominant_sets(histogram)
    for lengths, times in fixed:
        offset = 0
        for length in lengths:
            place(length, sequence, offset, 1, times)
            offset += length
        sequence += times
    # Sequences in a row with the same room left: first one and how many.
    open_: list[list[tuple[int, int]]] = [[] for _ in range(WINDOW + 1)]
    for length in np.flatnonzero(left)[::-1].tolist():
        n = int(left[length])
        for room in range(length, WINDOW + 1):
            if room == WINDOW and n:
                new = -(-n // (WINDOW // length))
                open_[room] = [(sequence, new)]
                sequence += new
            while n and open_[room]:
                first, times = open_[room].pop()
                each = room // length
                filled = min(times, n // each)
                if filled:
                    place(length, first, WINDOW - room, each, filled * each)
                    open_[room - each * length].append((first, filled))
                    n -= filled * each
                if filled < times and n:
                    # Fewer pieces are left than the next sequence takes.
                    place(length, first + filled, WINDOW - room, each, n)
                    open_[room - n * length].append((first + filled, 1))
                    n, filled = 0, filled + 1
                if filled < times:
                    open_[room].append((first + filled, times - filled))
            if not n:
                break
    table = np.array(slots, np.int64).reshape(-1, len(SLOTS))
    return table[np.lexsort((table[:, 1], table[:, 0]))]


def find_places(plan: np.ndarray, length: np.ndarray, rank: np.ndarray) -> pd.DataFrame:
    """Sequence and offset of the pieces with these ranks among those of their length."""
    order = np.int64(1) << 50
    slot = plan[np.searchsorted(plan[:, 0] * order + plan[:, 1], length * order + rank, "right") - 1]
    nth = rank - slot[:, 1]
    return pd.DataFrame({"sequence_id": slot[:, 2] + nth // slot[:, 4], "offset": slot[:, 3] + nth % slot[:, 4] * slot[:, 0]})


def pack_best_fit(documents: DataFrame, tokenizer_dir: str) -> DataFrame:
    """Pieces of all texts, placed in as few sequences of at most ``WINDOW`` ids as best fit finds.

    Returns doc_id, piece, start, length, ids_crc32, ids (little-endian
    16-bit), sequence_id and offset.  Every row of ``documents`` gives its ids
    and a closing ``END_ID``; a missing or empty text gives that alone, and
    repeated rows are packed each.  A text is cut only if it is longer than a
    sequence; its first piece may then be shorter, all others are full.
    """
    pieces = written_table(cut_texts(documents, tokenizer_dir), "cut-texts")
    # Ranks within a length come from counts per task, so no length is ranked in one task.
    counts = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    histogram = np.zeros(WINDOW + 1, np.int64)
    for length, n in counts.groupBy("length").agg(F.sum("n")).collect():  # at most one row per length
        histogram[length] = n
    before = F.sum("n").over(Window.partitionBy("length").orderBy("part")) - F.col("n")
    counts = written_table(counts.select("length", "part", before.alias("before")), "length-counts")

    plan = plan_places(histogram)

    @F.pandas_udf("sequence_id bigint, offset bigint")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        return find_places(plan, length.to_numpy(), rank.to_numpy())

    ranked = pieces.join(counts, ["length", "part"]).withColumn("place", place("length", F.col("before") + F.col("part_rank")))
    return ranked.select("doc_id", "piece", "start", "length", "ids_crc32", "ids", "place.sequence_id", "place.offset")
