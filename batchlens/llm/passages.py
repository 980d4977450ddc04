"""Repeated passages: bring equal windows of text together and take them out.

A window is a fixed number of consecutive units (words or bytes) of one
document.  Its key is the least hash of the short sequences within it, so
equal windows have equal keys, and neighbouring windows mostly share theirs:
they travel as one piece of text.  Pieces with the same key meet in one
task, which decides with exact text which windows occurred earlier.

Around a passage that very many documents hold, each of them has a piece of
its own under the same key.  The windows of such a key are looked at one by
one: those that stand nowhere else are left out, and the others travel under
their own hash, once per task.  So no task gathers all those documents, and
what is sent does not grow with their surroundings.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchlens.llm.links import whole_groups
from batchlens.llm.words import encoded, mix, range_hashes, slices

#: A piece of text with where its windows start: in one document, at each of ``starts``.
#: A periodic piece may hold equal windows itself; one without content is known to be a repeat.
PIECE = pa.schema(
    {"key": pa.uint64(), "doc_id": pa.int64(), "starts": pa.list_(pa.int64()), "n_windows": pa.int32(), "periodic": pa.bool_(), "content": pa.binary()}
)
#: Pieces travel in compressed Arrow tables, one for each task and range of keys.
PACKED = "part bigint, pieces binary"
#: Bytes of pieces that a task compares at a time, rounded up to whole keys.  Comparing takes
#: about a hundred times their memory.
COMPARED_BYTES = 1_000_000
#: Pieces that one key may gather; windows of a more common key travel one by one.
MOST_PIECES = 20_000
#: Largest bitmap of repeated keys (128 MB), and the text that one page of it stands for.
MAX_FILTER_BITS, PAGE_BYTES = 30, 16_000_000
#: Text whose pieces one range of keys gathers.
PART_BYTES = 8_000_000
#: Text that a task cuts into pieces at a time.
CUT_BYTES = 1_000_000


def least_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """The least of ``width`` consecutive hashes from every position."""
    least, have = hashes, 1
    while have < width:
        step = min(have, width - have)
        least, have = np.minimum(least[:-step], least[step:]), have + step
    return least


def runs(keys: np.ndarray, offsets: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and last start of the windows in a row that share a key, and their text's number.

    ``offsets`` tells where each text's units begin; no window reaches across.
    """
    long = np.flatnonzero(np.diff(offsets) >= window)
    new = np.zeros(len(keys) + 1, bool)
    new[1:-1] = keys[1:] != keys[:-1]
    new[offsets[long]] = new[offsets[long + 1] - window + 1] = True
    edges = np.flatnonzero(new)
    begin, last = edges[:-1], edges[1:] - 1
    text = np.searchsorted(offsets, begin, "right") - 1
    inside = begin <= offsets[text + 1] - window
    return begin[inside], last[inside], text[inside]


def periodic(grams: np.ndarray, begin: np.ndarray, last: np.ndarray, width: int) -> np.ndarray:
    """Whether a run's windows may repeat each other: only if a short sequence in them soon recurs."""
    recurs = np.zeros(len(grams) + 1, np.int64)
    for gap in range(1, min(width + 1, len(grams))):
        recurs[1 : len(grams) - gap + 1] |= grams[gap:] == grams[:-gap]
    recurs = np.cumsum(recurs)
    return recurs[np.minimum(last + width, len(grams))] > recurs[begin]


Units = Callable[[list[bytes]], tuple[np.ndarray, np.ndarray, np.ndarray, Callable[[int, int], bytes]]]


class KeyFilter:
    """Tells which keys may occur twice in the corpus, in a bitmap of bounded size.

    A set bit can be due to another key, so a key without one is unique for
    certain, and one with it is compared.  With more text than the largest
    bitmap suits, more unique pieces are sent along; results stay the same.
    ``common`` holds the leading bits of keys with over ``MOST_PIECES`` pieces.
    """

    def __init__(self, bits: int, pages: dict[int, bytes], page_bits: int, common: np.ndarray) -> None:
        self.common, self.common_shift = np.sort(common), np.uint64(32 - page_bits)
        self.shift = np.uint64(64 - bits)
        bitmap = np.zeros((1 << page_bits, (1 << (bits - page_bits)) // 8), np.uint8)
        for page, content in pages.items():
            bitmap[page] = np.frombuffer(content, np.uint8)
        self.bitmap = bitmap.ravel()

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        at = keys >> self.shift
        return (self.bitmap[at >> np.uint64(3)] >> (7 - (at & np.uint64(7))).astype(np.uint8)) & 1 > 0

    def too_common(self, keys: np.ndarray) -> np.ndarray:
        return np.isin(keys >> self.common_shift, self.common) if len(self.common) else np.zeros(len(keys), bool)


def common_keys(keys: np.ndarray, more: np.ndarray, most: int) -> np.ndarray:
    """The values that occur over ``most`` times in sorted ``keys``, with further (value, times) in ``more``."""
    values = np.unique(np.concatenate([more[:, 0], keys[most:][keys[most:] == keys[: len(keys[most:])]]]))
    times = np.searchsorted(keys, values, "right") - np.searchsorted(keys, values, "left")
    return values[times + np.bincount(np.searchsorted(values, more[:, 0]), more[:, 1], len(values)) > most]


def repeated_keys(documents: DataFrame, units: Units, window: int, gram: int, size: int, common: KeyFilter | None = None) -> KeyFilter:
    """A filter of the keys that windows of two places share.

    With the filter ``common``, its too common keys are looked into: then
    each of their windows counts by its own hash.  Tasks send 32 bits of each key; a page of the bitmap comes from all keys
    with the same leading bits, about ``PAGE_BYTES`` of text each; ``size``
    is the number of bytes in all texts.  A key that a task meets more than
    twice is sent twice, and once more with the number of further times.
    """
    most = MOST_PIECES
    bits = min(MAX_FILTER_BITS, max(16, math.ceil(math.log2(size)) - 3))
    page_bits = min(bits - 3, max(0, math.ceil(math.log2(size / PAGE_BYTES))))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = encoded(batch.column("text").to_pylist())
            for a, b in slices(texts, CUT_BYTES):
                hashes, grams, offsets, _ = units(texts[a:b])
                least = least_hashes(grams, window - gram + 1)
                begin, last, _ = runs(least, offsets, window)
                keys = mix(least[begin])
                if common:
                    inside = common.too_common(keys)
                    begin, _, _ = single_windows(begin[inside], last[inside], inside[inside])
                found, times = np.unique(range_hashes(hashes, begin, begin + window) if common else keys, return_counts=True)
                if not len(found):
                    continue
                page = found >> np.uint64(64 - page_bits) if page_bits else np.zeros(len(found), np.uint64)
                rest = (found << np.uint64(page_bits) >> np.uint64(32)).astype("<u4")
                cuts = np.flatnonzero(np.diff(page)) + 1
                parts, more = [], []
                for x, n in zip(np.split(rest, cuts), np.split(times, cuts), strict=True):
                    parts.append(np.repeat(x, np.minimum(n, 2)).tobytes())
                    more.append(np.column_stack([x[n > 2], n[n > 2] - 2]).astype("<u4").tobytes())
                columns = [pa.array(page[np.append(0, cuts)].astype(np.int64)), pa.array(parts, pa.binary()), pa.array(more, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, names=["page", "keys", "more"])

    def pages(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in whole_groups(batches, ["page"]):
            keys = np.sort(np.frombuffer(b"".join(group["keys"]), "<u4"))
            bitmap = np.zeros(1 << (bits - page_bits), bool)
            bitmap[keys[1:][keys[1:] == keys[:-1]] >> np.uint32(32 - bits + page_bits)] = True
            common = common_keys(keys, np.frombuffer(b"".join(group["more"]), "<u4").reshape(-1, 2), most)
            yield pd.DataFrame({"page": group["page"].iloc[:1], "content": [np.packbits(bitmap).tobytes()], "common": [common.tobytes()]})

    sent = documents.select("text").mapInArrow(rows, "page bigint, keys binary, more binary")
    found = sent.repartition("page").sortWithinPartitions("page").mapInPandas(pages, "page bigint, content binary, common binary").collect()
    common = [np.frombuffer(r.common, "<u4").astype(np.uint64) + np.uint64(r.page << 32) for r in found]
    return KeyFilter(bits, {r.page: bytes(r.content) for r in found}, page_bits, np.concatenate([np.zeros(0, np.uint64), *common]))


def single_windows(begin: np.ndarray, last: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The runs with every ``chosen`` one split into its windows: first start, last start, number of the run."""
    times = np.where(chosen, last - begin + 1, 1)
    run = np.repeat(np.arange(len(begin)), times)
    begin = begin[run] + np.arange(len(run)) - np.repeat(np.cumsum(times) - times, times)
    return begin, np.where(chosen[run], begin, last[run]), run


def cut_pieces(documents: DataFrame, units: Units, window: int, gram: int, within_document: bool) -> DataFrame:
    """All windows of the documents that may occur twice, as ``PACKED`` pieces.

    ``units`` gives for some texts one hash per unit, a hash per ``gram``
    units, each text's first unit, and the text of a range of units.  Of
    equal pieces that a task meets together only the earliest is sent on; the
    others are certain repeats and carry no content.  So a passage that a
    third of all documents hold gives each task one piece to compare.
    Pieces whose key occurs nowhere else are not sent at all.  Pieces of a
    key with over ``MOST_PIECES`` are sent as single windows, each of which a
    task sends once however many of its documents hold it.
    """
    size = max(1, documents.agg(F.sum(F.octet_length("text"))).first()[0] or 1)
    part_bits = np.uint64(max(1, math.ceil(math.log2(size / PART_BYTES))))

    def packed(part: int, pieces: pa.RecordBatch) -> tuple[int, bytes]:
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, PIECE, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
            stream.write_batch(pieces)
        return part, sink.getvalue().to_pybytes()

    keys_again = repeated_keys(documents, units, window, gram, size)
    maybe_repeated = documents.sparkSession.sparkContext.broadcast(keys_again)
    windows_again = repeated_keys(documents, units, window, gram, size, keys_again) if len(keys_again.common) else None
    window_repeated = documents.sparkSession.sparkContext.broadcast(windows_again)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Earliest place yet of the single windows that the task has met repeatedly.
        earliest: dict[int, tuple[int, int]] = {}
        for batch in batches:
            doc_ids = np.array(batch.column("doc_id").to_pylist(), np.int64)
            texts = encoded(batch.column("text").to_pylist())
            for a, b in slices(texts, CUT_BYTES):
                hashes, grams, offsets, content = units(texts[a:b])
                least = least_hashes(grams, window - gram + 1)
                begin, last, text = runs(least, offsets, window)
                if not len(begin):
                    continue
                # Spread evenly again, so that ranges of keys hold equally much.
                keys = mix(least[begin])
                single = maybe_repeated.value.too_common(keys)
                if single.any():
                    begin, last, run = single_windows(begin, last, single)
                    text, single, keys = text[run], single[run], keys[run]
                same = range_hashes(hashes, begin, last + window)
                if single.any():
                    again = ~single | window_repeated.value(same)
                    begin, last, text, single, same, keys = (x[again] for x in (begin, last, text, single, same, keys))
                piece_keys = np.where(single, same, keys)
                docs, starts = doc_ids[a:b][text], begin - offsets[text]
                order = np.lexsort((starts, docs, same))
                new = np.ones(len(order), bool)
                new[1:] = same[order][1:] != same[order][:-1]
                leader = order[np.flatnonzero(new)[np.cumsum(new) - 1]]
                # Equal pieces of the leader's own document go along with it, unless they count as repeats.
                follows = (docs[order] == docs[leader]) & ~new & (not within_document)
                heads, before = order[new], np.zeros(len(order), bool)
                again = np.bincount(np.cumsum(new) - 1)[single[heads]] > 1
                heads = heads[single[heads]]
                for x, h, doc, start, often in zip(*(v.tolist() for v in (heads, same[heads], docs[heads], starts[heads], again)), strict=True):
                    known = earliest.get(h)
                    if known and (known < (doc, start) if within_document else known[0] < doc):
                        before[x] = True
                    elif known or often:
                        earliest[h] = doc, start
                repeat = ~new & ~follows | before[leader]
                places: dict[int, list[int]] = {}
                for x, y in zip(leader[follows].tolist(), starts[order[follows]].tolist(), strict=True):
                    places.setdefault(x, [int(starts[x])]).append(y)
                sent, gone = order[new & ~before[leader]], np.sort(order[repeat])
                # Known repeats in a row are told as one.
                joined = np.flatnonzero(np.append(True, (begin[gone[1:]] != last[gone[:-1]] + 1) | (text[gone[1:]] != text[gone[:-1]]))[: len(gone)])
                gone_last = last[gone[np.append(joined[1:], len(gone)) - 1]] if len(gone) else gone
                gone = gone[joined]
                own = periodic(grams, begin[sent], last[sent], window - gram + 1) & ~single[sent] if within_document else np.zeros(len(sent), bool)
                wanted = own | maybe_repeated.value(keys[sent])
                sent, own = sent[wanted], own[wanted]
                n, out = (last - begin + 1).astype(np.int32), []
                part = piece_keys[sent] >> (np.uint64(64) - part_bits)
                by_part = np.argsort(part, kind="stable")
                for at in np.split(by_part, np.flatnonzero(np.diff(part[by_part])) + 1):
                    if len(at):
                        ids = sent[at]
                        columns = [
                            pa.array(piece_keys[ids]),
                            pa.array(docs[ids]),
                            pa.array([places.get(x) or [y] for x, y in zip(ids.tolist(), starts[ids].tolist(), strict=True)], PIECE.field("starts").type),
                            pa.array(n[ids]),
                            pa.array(own[at]),
                            pa.array([content(x, y) for x, y in zip(begin[ids].tolist(), (last[ids] + window).tolist(), strict=True)], pa.binary()),
                        ]
                        out.append(packed(int(part[at[0]]), pa.RecordBatch.from_arrays(columns, schema=PIECE)))
                if len(gone):
                    none = np.zeros(len(gone), np.uint64)
                    columns = [pa.array(none), pa.array(docs[gone]), pa.array([[y] for y in starts[gone].tolist()], PIECE.field("starts").type)]
                    columns += [pa.array((gone_last - begin[gone] + 1).astype(np.int32)), pa.array(none > 0), pa.nulls(len(gone), pa.binary())]
                    out.append(packed(int(docs[gone[0]]) % (1 << int(part_bits)), pa.RecordBatch.from_arrays(columns, schema=PIECE)))
                yield pa.RecordBatch.from_arrays([pa.array([x for x, _ in out], pa.int64()), pa.array([x for _, x in out], pa.binary())], names=["part", "pieces"])

    return documents.where("doc_id IS NOT NULL").select("doc_id", "text").mapInArrow(rows, PACKED)


#: Finds repeats among pieces that hold whole keys: contents, doc_ids and first starts in,
#: and out arrays of piece numbers, first windows and last windows that occurred earlier.
Finder = Callable[[list[bytes], np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]


def whole_keys(keys: np.ndarray, lengths: np.ndarray, most: int) -> Iterator[tuple[int, int]]:
    """Consecutive ranges of sorted ``keys`` with about ``most`` bytes each; none parts equal keys."""
    filled, at = np.cumsum(lengths), 0
    while at < len(keys):
        full = int(np.searchsorted(filled, filled[at] - lengths[at] + most))
        upto = int(np.searchsorted(keys, keys[min(full, len(keys) - 1)], "right"))
        yield at, upto
        at = upto


def repeated_spans(pieces: DataFrame, find: Finder, window: int) -> DataFrame:
    """The repeated units of every document: doc_id and ``spans``, an array of (start, end)."""

    def compared(table: pa.Table) -> Iterator[tuple]:
        """Spans of pieces that hold whole keys and are sorted by them."""
        key = table["key"].to_numpy()
        # A piece with a key of its own has nothing but itself to be compared with.
        new = np.append(True, key[1:] != key[:-1])
        alone = np.bincount(np.cumsum(new) - 1)[np.cumsum(new) - 1] == 1
        rest = table.filter(pa.array(~alone | table["periodic"].to_numpy()))
        if len(rest):
            docs, starts = rest["doc_id"].to_numpy(), rest["starts"].to_pylist()
            piece, first, last = find(rest["content"].to_pylist(), docs, np.array([s[0] for s in starts]))
            times = np.array([len(starts[p]) for p in piece], int)
            begin = np.array([s for p in piece for s in starts[p]], np.int64)
            yield np.repeat(docs[piece], times), begin + np.repeat(first, times), np.repeat(last - first + window, times)

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in whole_groups(batches, ["part"]):
            table = pa.concat_tables([pa.ipc.open_stream(x).read_all() for x in group["pieces"]]).combine_chunks()
            known = table["content"].is_null()
            repeats = table.filter(known)
            found = [(repeats["doc_id"].to_numpy(), repeats["starts"].combine_chunks().flatten().to_numpy(), repeats["n_windows"].to_numpy() + window - 1)]
            table = table.filter(pa.compute.invert(known)).combine_chunks()
            order = np.argsort(table["key"].to_numpy(), kind="stable")
            key = table["key"].to_numpy()[order]
            for at, upto in whole_keys(key, pa.compute.binary_length(table["content"]).to_numpy()[order], COMPARED_BYTES):
                found += compared(table.take(order[at:upto]))
            for doc_id, start, length in found:
                yield pd.DataFrame({"doc_id": doc_id, "start": start, "stop": start + length})

    found = pieces.repartition("part").sortWithinPartitions("part").mapInPandas(rows, "doc_id bigint, start bigint, stop bigint")
    return found.groupBy("doc_id").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))


def merge_spans(spans) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the joined spans, those that touch being one."""
    if spans is None or not len(spans):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    pairs = np.array([(s["start"], s["stop"]) for s in spans], np.int64)
    pairs = pairs[np.argsort(pairs[:, 0], kind="stable")]
    reach = np.maximum.accumulate(pairs[:, 1])
    new = np.append(True, pairs[1:, 0] > reach[:-1])
    return pairs[new, 0], reach[np.append(np.flatnonzero(new)[1:], len(pairs)) - 1]


def take_out(documents: DataFrame, spans: DataFrame, cut: Callable[[bytes, np.ndarray, np.ndarray], tuple[int, int, int, bytes]]) -> DataFrame:
    """Every row of ``documents`` without its repeated passages.

    ``cut`` takes a text with its spans and gives the number of units, of
    removed units and of removed runs, and the remaining text.
    """

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            done = [cut(text, *merge_spans(s)) for text, s in zip(encoded(batch["text"]), batch["spans"], strict=True)]
            yield pd.DataFrame(
                {
                    "doc_id": batch["doc_id"].astype("Int64"),
                    **{name: [d[k] for d in done] for k, name in enumerate(["n_units", "n_removed", "n_spans"])},
                    "kept_sha256": [hashlib.sha256(d[3]).hexdigest() for d in done],
                    "kept": [d[3] for d in done],
                }
            )

    schema = "doc_id bigint, n_units bigint, n_removed bigint, n_spans bigint, kept_sha256 string, kept binary"
    return documents.select("doc_id", "text").join(spans, "doc_id", "left").mapInPandas(rows, schema)
