"""Packing token sequences by non-negative least squares.

Texts are cut into full windows and one remainder each.  Short combinations
of remainder lengths that fill a window are enumerated, and their repeat
counts are fitted to the histogram of lengths.  The rounded counts tell
every remainder its place; the few left over are packed greedily, cut where
a window ends.
"""

from __future__ import annotations

import base64
import os
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from batchlens.session import scratch_path

WINDOW = 2048
#: Follows each text.
END_ID = 1
#: Byte-level vocabulary, as base64 tokens with their ranks, and how it parts a text.
RANKS_FILE = "byte_bpe_50k.tiktoken"
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
END_OF_TEXT = "<|endoftext|>"
#: Distinct words whose ids a task keeps.
KNOWN_WORDS = 500_000
#: Lengths that a combination of three may start with.
TRIPLE_STEP = 32

#: Tokens of left-over remainders that one task packs.
TASK_TOKENS = 4_000_000

PIECES = (
    "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, ids binary, "
    "part int, part_row bigint"
)


class WordIds(dict):
    """Little-endian 32-bit ids of words with the space before them.

    The tokenizer never joins what a space parts from the text before, so a
    text's ids are those of its words in a row, if each space stands before a
    visible character.
    """

    def __init__(self, ranks_file: str) -> None:
        import tiktoken

        with open(ranks_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("byte-bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})

    def encode(self, text: str) -> bytes:
        text = text.encode("utf-8", "replace").decode()
        plain = END_OF_TEXT not in text
        ids = self.encoding.encode_ordinary(text) if plain else self.encoding.encode(text, allowed_special="all")
        return array("I", ids).tobytes()

    def __missing__(self, word: str) -> bytes:
        if word[1:2].isspace() or word == " ":
            raise ValueError("a space before white space belongs to it")
        if len(self) >= KNOWN_WORDS:
            self.clear()
        ids = self.encode(word)
        if len(word) <= 64:
            self[word] = ids
        return ids

    def text_ids(self, text: str) -> bytes:
        first, *rest = text.split(" ")
        try:
            return b"".join([self.encode(first), *[self[" " + word] for word in rest]])
        except ValueError:
            return self.encode(text)


def tokenize(documents: DataFrame, tokenizer_dir: str) -> DataFrame:
    """Full windows and the remainder of every row of ``documents``, ``PIECES`` in all.

    Only remainders keep their ids (two bytes each), as only they may be cut again.
    """
    path = os.path.join(tokenizer_dir, RANKS_FILE)

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        names = [c.split()[0] for c in PIECES.split(", ")]
        known, part, row = WordIds(path), TaskContext.get().partitionId(), 0
        end = np.array([END_ID], "<u4").tobytes()
        for batch in batches:
            out = []
            for doc_id, text in zip(batch["doc_id"].astype("Int64").to_numpy(object), batch["text"], strict=True):
                ids = (known.text_ids(text) if isinstance(text, str) and text else b"") + end
                total = len(ids) // 4
                for start in range(0, total, WINDOW):
                    piece = ids[4 * start : 4 * (start + WINDOW)]
                    length = len(piece) // 4
                    kept = None if length == WINDOW else np.frombuffer(piece, "<u4").astype("<u2").tobytes()
                    out.append((doc_id, start, length, zlib.crc32(piece), total, kept, part, row))
                    row += 1
            yield pd.DataFrame(out, columns=names)

    return documents.select("doc_id", "text").mapInPandas(rows, PIECES)


def combinations_that_fill(lengths: np.ndarray) -> np.ndarray:
    """Pairs and triples (padded with 0) of given lengths that add up to a window."""
    there = np.zeros(WINDOW + 1, bool)
    there[lengths] = True
    found = [(a, WINDOW - a, 0) for a in range(1, WINDOW // 2 + 1) if there[a] and there[WINDOW - a]]
    for a in range(1, WINDOW // 3 + 1):
        if there[a]:
            b = np.arange(a + (-a % TRIPLE_STEP), (WINDOW - a) // 2 + 1, TRIPLE_STEP)
            b = b[there[b] & there[WINDOW - a - b]]
            found += [(a, int(x), WINDOW - a - int(x)) for x in b]
    return np.array(found, np.int64).reshape(-1, 3)


def solve_counts(combos: np.ndarray, histogram: np.ndarray, sweeps: int = 300) -> np.ndarray:
    """Whole repeat counts >= 0 of the combinations that use no length more often than it occurs.

    Multiplicative steps, which keep counts above 0 and never raise the
    squared error, fit the covered lengths to the histogram.  Rounding down
    leaves some lengths over; counts rise again while all of a combination's
    lengths remain.
    """
    if not len(combos):
        return np.zeros(0, np.int64)
    used = combos > 0
    wanted = (histogram[combos] * used).sum(1)
    counts = np.ones(len(combos))
    for _ in range(sweeps):
        covered = np.bincount(combos.ravel(), (counts[:, None] * used).ravel(), len(histogram))
        counts *= wanted / (covered[combos] * used).sum(1)
    whole = np.zeros(len(combos), np.int64)
    left = histogram.astype(np.int64)
    for rounding in (np.floor(counts).astype(np.int64), np.full(len(combos), left.max())):
        for i in np.argsort(-counts, kind="stable"):
            lengths, times = np.unique(combos[i][used[i]], return_counts=True)
            n = min(int(rounding[i]), int((left[lengths] // times).min()))
            if n > 0:
                whole[i] += n
                left[lengths] -= n * times
    return whole


def plan_slots(histogram: np.ndarray) -> pd.DataFrame:
    """Which ranks of each length go where: length, first_rank, until_rank, sequence, slot_offset.

    The remainder of that length with rank r goes to sequence + r - first_rank.
    """
    combos = combinations_that_fill(np.flatnonzero(histogram[1:]) + 1)
    next_rank, sequence, out = np.zeros(WINDOW + 1, np.int64), 0, []
    for lengths, n in zip(combos, solve_counts(combos, histogram), strict=True):
        if n:
            offset = 0
            for length in lengths[lengths > 0]:
                out.append((int(length), int(next_rank[length]), int(next_rank[length] + n), sequence, offset))
                next_rank[length] += n
                offset += int(length)
            sequence += int(n)
    return pd.DataFrame(out, columns=["length", "first_rank", "until_rank", "sequence", "slot_offset"]).astype("int64")


def _pack_greedily(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Fill one window after the other, cutting a remainder where a window ends."""
    from pyspark import TaskContext

    part, sequence, used = TaskContext.get().partitionId(), 0, 0
    for batch in batches:
        out = []
        for doc_id, start, ids, total in zip(batch["doc_id"].astype("Int64").to_numpy(object), batch["start"], batch["ids"], batch["doc_tokens"], strict=True):
            ids = np.frombuffer(ids, "<u2").astype("<u4")
            while len(ids):
                piece = ids[: WINDOW - used]
                out.append((doc_id, start, len(piece), zlib.crc32(piece.tobytes()), total, part, sequence, used))
                start, used, ids = start + len(piece), used + len(piece), ids[len(piece) :]
                if used == WINDOW:
                    sequence, used = sequence + 1, 0
        yield pd.DataFrame(out, columns=[c.split()[0] for c in _GREEDY.split(", ")])


_GREEDY = "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, part int, sequence bigint, offset bigint"


def pack(documents: DataFrame, tokenizer_dir: str) -> DataFrame:
    """Pieces of all texts with their place in sequences of at most ``WINDOW`` ids.

    Returns doc_id, start, length, ids_crc32, doc_tokens, sequence_id and
    offset.  Every row of ``documents`` gives its ids and a closing
    ``END_ID``; a missing text gives that alone, and repeated rows are packed
    each.  Every sequence is full but for the last one of each task that
    packs the remainders left over.
    """
    spark = documents.sparkSession
    path = scratch_path(spark, "token-pieces")
    tokenize(documents, tokenizer_dir).write.parquet(path)
    pieces = spark.read.schema(PIECES).parquet(path)
    rest = pieces.where(F.col("length") < WINDOW)

    # Ranks within a length come from counts per task and length, so that a
    # length which most remainders share is not ranked in one task.
    blocks = F.floor(F.col("part_row") / 4096)
    groups = rest.groupBy("length", "part", blocks.alias("block")).agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("part", "block")) - F.col("n")
    histogram = np.zeros(WINDOW + 1)
    for length, n in groups.groupBy("length").agg(F.sum("n")).collect():  # at most one row per length
        histogram[length] = n
    slots = plan_slots(histogram)

    group = ["length", "part", "block"]
    narrow = rest.drop("ids").withColumn("block", blocks)
    within = F.row_number().over(Window.partitionBy(*group).orderBy("part_row")) - 1
    ranked = (
        narrow.withColumn("within", within)
        .join(groups.withColumn("before", before).drop("n"), group)
        .withColumn("rank", F.col("before") + F.col("within"))
    )
    # At most three rows per combination of lengths, whatever the number of texts.
    plan = spark.createDataFrame(slots, "length bigint, first_rank bigint, until_rank bigint, sequence bigint, slot_offset bigint")
    plan = plan.groupBy("length").agg(F.array_sort(F.collect_list(F.struct("first_rank", "until_rank", "sequence", "slot_offset"))).alias("slots"))
    slot = F.get(F.filter("slots", lambda s: (s["first_rank"] <= F.col("rank")) & (F.col("rank") < s["until_rank"])), F.lit(0))
    placed = ranked.join(F.broadcast(plan), "length", "left").withColumn("slot", slot)

    same = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
    n_planned = int((slots["sequence"] + slots["until_rank"] - slots["first_rank"]).max()) if len(slots) else 0
    planned = placed.where("slot IS NOT NULL").select(
        *same, (F.col("slot.sequence") + F.col("rank") - F.col("slot.first_rank")).alias("sequence_id"), F.col("slot.slot_offset").alias("offset")
    )
    # Sequence ids: planned ones first, then two interleaved series for full windows and left-overs.
    stride = 1 << 40
    full = pieces.where(F.col("length") == WINDOW).select(
        *same, ((F.col("part") + 1) * stride + 2 * F.col("part_row")).alias("sequence_id"), F.lit(0).cast("bigint").alias("offset")
    )
    planned_tokens = ((slots["until_rank"] - slots["first_rank"]) * slots["length"]).sum()
    left_tokens = (histogram * np.arange(WINDOW + 1)).sum() - planned_tokens
    left = (
        placed.where("slot IS NULL")
        .select("part", "part_row")
        .join(pieces, ["part", "part_row"])
        .select("doc_id", "start", "ids", "doc_tokens")
        .repartition(1 + int(left_tokens // TASK_TOKENS))
        .mapInPandas(_pack_greedily, _GREEDY)
    )
    left = left.select(*same, ((F.col("part") + 1) * stride + 2 * F.col("sequence") + 1).alias("sequence_id"), "offset")
    assert n_planned < stride
    return planned.unionByName(full).unionByName(left)
