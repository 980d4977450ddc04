"""Benchmark decontamination with spaced seeds.

A seed is a hash of five words at fixed offsets.  Its gaps ignore the words
between, so a passage is still hit when single words of it were replaced.
The seeds of documents and benchmark items are joined.  Around each hit the
item is laid over the document and the equal words are counted; enough of
them make a leak, and so does a long enough excerpt, however small its share
of the item.

Wording that very many items share, such as an instruction, makes no excerpt
of any of them.  It counts like all other words where a document may hold
most of an item.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from batchlens.llm.words import BARE_WORDS, encoded, mix, range_hashes, slices, word_hashes
from batchlens.session import written_table

#: Offsets of the words that a seed reads.  The first has no gaps and also serves short items.
MASKS = ((0, 1, 2, 3, 4), (0, 1, 3, 4, 6), (0, 2, 3, 5, 6), (0, 1, 4, 6, 7), (0, 3, 4, 7, 8))
#: Share of an item's words that a document must hold in place.
MIN_OVERLAP = 0.8
#: Words in a stretch of an item, at most one in five changed, that are a leak by themselves.
MIN_STRETCH = 13
#: Words inserted or left out may shift the rest of an item by so much.
MAX_SHIFT = 5
#: Differing items that may share the wording of an excerpt.
MOST_SHARED = 50
#: Size of the bitmap that tells which seeds items may have (8 MB), and its bits for each seed.
FILTER_BITS, PROBES = 26, 2
#: Items that a document is compared with at a time.
ITEMS_AT_ONCE = 64
#: Bytes of text whose words are hashed together, each byte taking some fifty of memory.
TEXT_AT_ONCE = 1_000_000


def _seeds(words: np.ndarray, firsts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per mask: positions whose seed lies within one text, and the seeds' hashes."""
    ends = np.repeat(firsts[1:], np.diff(firsts))
    for number, mask in enumerate(MASKS):
        at = np.flatnonzero(np.arange(len(words)) + mask[-1] < ends)
        hashes = np.full(len(at), number + 1, np.uint64)
        for offset in mask:
            hashes = mix(hashes + words[at + offset])
        yield at, hashes


def longest_stretch(equal: np.ndarray) -> tuple[int, int]:
    """Most equal words in a stretch with at most one other to four of them, and the first of them."""
    level = np.append(0, np.cumsum(np.where(equal, 1, -4)))
    # A stretch reaches back to the first place that was no higher than its end.
    begin = np.searchsorted(-np.minimum.accumulate(level), -level, "left")
    held = np.append(0, np.cumsum(equal))
    end = int(np.argmax(held - held[begin]))
    first = int(begin[end])
    return int(held[end] - held[first]), first + int(np.argmax(equal[first:]))


def in_runs(equal: np.ndarray, length: int = 5) -> np.ndarray:
    """The equal words that stand in a row of at least ``length``."""
    ones = np.ones(length, np.int64)
    return np.convolve(np.convolve(equal, ones, "valid") == length, ones) > 0


def overlap(words: np.ndarray, wanted: np.ndarray, common: np.ndarray, shifts: list[int]) -> tuple[float, int] | None:
    """Largest share of an item's words found in place, and where that starts; None if it is no leak.

    ``wanted`` are the item's words, laid over the document's ``words`` at
    each of the sorted ``shifts``; those in ``common`` make no excerpt.
    """
    there = np.arange(len(wanted))
    equal = []
    for shift in shifts:
        inside = (there + shift >= 0) & (there + shift < len(words))
        equal.append(inside & (words[np.clip(there + shift, 0, len(words) - 1)] == wanted))
    best, first, stretch = 0.0, 0, (0, 0)
    for i, shift in enumerate(shifts):
        near = [e for e, s in zip(equal[i:], shifts[i:], strict=True) if s - shift <= MAX_SHIFT]
        held = np.logical_or.reduce(near)
        share = float(held.mean())
        if share > best:
            best, first = share, max(0, shift)
        if (held & ~common).sum() >= MIN_STRETCH:
            size, at = longest_stretch(held & ~common)
            place = at + next(s for e, s in zip(near, shifts[i:], strict=False) if e[at])
            stretch = max(stretch, (size, -place))
    if best >= MIN_OVERLAP:
        return best, first
    # Longer insertions part the item: its pieces count together within twice its length.
    runs, times, upto = [in_runs(e) for e in equal], np.zeros(len(wanted), np.int64), 0
    for run, shift in zip(runs, shifts, strict=True):
        while upto < len(runs) and shifts[upto] - shift <= len(wanted):
            times += runs[upto]
            upto += 1
        if (share := float((times > 0).mean())) >= MIN_OVERLAP:
            return share, max(0, shift)
        times -= run
    return (best, -stretch[1]) if stretch[0] >= MIN_STRETCH else None


def item_words(benchmark: DataFrame) -> DataFrame:
    """The items of at least five words: item_id, ``words`` (their hashes) and ``wording`` (one hash of them all)."""

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            words, firsts = word_hashes(encoded(batch["text"]), BARE_WORDS)
            wording = range_hashes(words, firsts[:-1], firsts[1:]).view(np.int64)
            found = batch[["item_id"]].assign(wording=wording, words=[words[a:b].tobytes() for a, b in zip(firsts, firsts[1:], strict=False)])
            yield found[np.diff(firsts) >= len(MASKS[0])]

    items = benchmark.where("item_id IS NOT NULL AND text IS NOT NULL").select(F.col("item_id").cast("bigint"), "text")
    return written_table(items.mapInPandas(rows, "item_id bigint, wording bigint, words binary"), "benchmark-words")


def item_seeds(items: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All seeds of the differing ``items``, and the places of wording that over ``MOST_SHARED`` items share.

    Items without such wording have no row in the second table.
    """

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            words = np.frombuffer(b"".join(batch["words"]), np.uint64)
            firsts = np.append(0, np.cumsum([len(w) // 8 for w in batch["words"]]))
            for number, (at, seeds) in enumerate(_seeds(words, firsts)):
                item = np.searchsorted(firsts, at, "right") - 1
                yield pd.DataFrame({"wording": batch["wording"].to_numpy()[item], "seed": seeds.view(np.int64), "place": at - firsts[item], "mask": number})

    seeds = written_table(items.mapInPandas(rows, "wording bigint, seed bigint, place bigint, mask int"), "benchmark-seeds")
    shared = seeds.where("mask = 0").select("wording", "seed").distinct().groupBy("seed").count().where(F.col("count") > MOST_SHARED)
    common = seeds.where("mask = 0").join(shared, "seed").groupBy("wording").agg(F.collect_list("place").alias("common"))
    return seeds.select("wording", "seed", "place"), written_table(common, "common-wording")


def seed_filter(seeds: DataFrame) -> np.ndarray:
    """A bitmap, 8 MB for any benchmark, in which all bits of every seed are set."""
    slots = F.array(*[F.shiftrightunsigned(F.shiftleft("seed", k * FILTER_BITS), 64 - FILTER_BITS) + 1 for k in range(PROBES)])
    slots = seeds.select(F.explode(slots).alias("slot"))
    pages = slots.groupBy(F.bitmap_bucket_number("slot").alias("page")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits"))
    bitmap = np.zeros((1 << FILTER_BITS) // 8, np.uint8)
    for page, bits in pages.collect():  # 4 kB each
        bitmap[(page - 1) * len(bits) : page * len(bits)] = np.frombuffer(bits, np.uint8)
    return bitmap


def documents_hit(documents: DataFrame, bitmap: np.ndarray) -> DataFrame:
    """The documents that may have a seed of the benchmark: a row number, doc_id, text, and those seeds with their places."""
    sent = documents.sparkSession.sparkContext.broadcast(bitmap)

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            data = encoded(batch["text"])
            for a, b in slices(data, TEXT_AT_ONCE):
                words, firsts = word_hashes(data[a:b], BARE_WORDS)
                places, found = [], []
                for at, seeds in _seeds(words, firsts):
                    for k in range(PROBES):
                        slot = (seeds << np.uint64(k * FILTER_BITS)) >> np.uint64(64 - FILTER_BITS)
                        maybe = (sent.value[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8)) & 1 > 0
                        at, seeds = at[maybe], seeds[maybe]
                    places.append(at)
                    found.append(seeds)
                yield _hit_rows(batch.iloc[a:b], firsts, np.concatenate(places), np.concatenate(found))

    return documents.where("doc_id IS NOT NULL").select("doc_id", "text").mapInPandas(rows, "row_no bigint, doc_id bigint, text string, places array<bigint>, seeds array<bigint>")


def _hit_rows(batch: pd.DataFrame, firsts: np.ndarray, at: np.ndarray, seeds: np.ndarray) -> pd.DataFrame:
    order = np.argsort(at, kind="stable")
    at, seeds = at[order], seeds[order].view(np.int64)
    text = np.searchsorted(firsts, at, "right") - 1
    hit, begin = np.unique(text, return_index=True)
    lists = [pd.Series(np.split(x, begin[1:])[: len(hit)], dtype=object) for x in (at - firsts[text], seeds)]
    numbers = [uuid.uuid4().int >> 65 for _ in hit]
    hit = batch.iloc[hit]
    return pd.DataFrame({"row_no": numbers, "doc_id": hit["doc_id"].to_numpy(), "text": hit["text"].to_numpy(), "places": lists[0], "seeds": lists[1]})


def laid_over(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The leaks among documents (doc_id, text) and the ``items`` that each may hold."""
    for batch in batches:
        data = encoded(batch["text"])
        for begin, end in slices(data, TEXT_AT_ONCE):
            words, firsts = word_hashes(data[begin:end], BARE_WORDS)
            part, leaks = batch.iloc[begin:end], []
            for doc_id, items, a, b in zip(part["doc_id"], part["items"], firsts, firsts[1:], strict=False):
                for item in items:
                    wanted = np.frombuffer(item["words"], np.uint64)
                    places = np.zeros(len(wanted), bool)
                    for k in MASKS[0]:
                        places[np.array(item["common"], np.int64) + k] = True
                    leak = overlap(words[a:b], wanted, places, [int(s) for s in item["shifts"]])
                    if leak:
                        leaks.append((doc_id, item["wording"], leak[1], len(wanted), leak[0]))
            yield pd.DataFrame(leaks, columns=["doc_id", "wording", "first_word", "n_words", "overlap"])


def find_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark items that documents hold: one row per doc_id and item_id.

    ``documents`` needs doc_id and text, ``benchmark`` item_id and text.
    Words are compared without case and punctuation.  ``overlap`` is the
    share of the item's words found in place: at least ``MIN_OVERLAP``, or
    less for an excerpt of ``MIN_STRETCH`` words or more.  first_word is where
    the item or the excerpt starts in the document.  Missing texts and
    items of under five words match nothing; a repeated row of a document or
    item gives its leak once, and rows without doc_id are not searched.

    All documents are read once.  Those that may share a seed with the
    benchmark are stored, and only they take part in the joins.
    """
    items = item_words(benchmark)
    differing = written_table(items.groupBy("wording").agg(F.first("words").alias("words")), "benchmark-wordings")
    seeds, common = item_seeds(differing)
    hit = written_table(documents_hit(documents, seed_filter(seeds)), "documents-hit")

    found = hit.select("row_no", F.inline(F.arrays_zip("seeds", "places"))).withColumnRenamed("places", "at").join(seeds, F.col("seeds") == F.col("seed"))
    pairs = found.groupBy("row_no", "wording").agg(F.sort_array(F.collect_set(F.col("at") - F.col("place"))).alias("shifts"))
    compared = pairs.join(differing, "wording").join(common, "wording", "left").withColumn("common", F.coalesce("common", F.array().cast("array<bigint>")))
    several = F.ceil(F.count("*").over(Window.partitionBy("row_no")) / ITEMS_AT_ONCE)
    compared = compared.withColumn("part", F.pmod(F.xxhash64("wording"), several))
    compared = compared.groupBy("row_no", "part").agg(F.collect_list(F.struct("wording", "words", "common", "shifts")).alias("items"))

    leaks = hit.select("row_no", "doc_id", "text").join(compared, "row_no").drop("row_no", "part")
    leaks = leaks.mapInPandas(laid_over, "doc_id bigint, wording bigint, first_word bigint, n_words bigint, overlap double")
    # Only leaks are grouped: a document or item given twice reports once.
    return leaks.join(items.select("item_id", "wording"), "wording").groupBy("doc_id", "item_id").agg(
        F.min_by("first_word", F.struct(-F.col("overlap"), "first_word")).alias("first_word"),
        F.max("n_words").alias("n_words"),
        F.max("overlap").alias("overlap"),
    )
