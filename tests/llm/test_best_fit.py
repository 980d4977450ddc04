"""Best-fit packing: an exact round trip, and plans against the fewest sequences possible."""

import os
import zlib
from collections import defaultdict
from functools import cache

import numpy as np
import pytest

from batchlens.llm import best_fit

WINDOW = best_fit.WINDOW


def test_packed_pieces_are_a_round_trip(spark):
    from tokenizers import Tokenizer

    # The extra columns clash with names of the results.
    texts = ["", None, "one two", "one two", "Zażółć gęślą\n\njaźń", "some words here " * 3000, "x" * 40, "ab " * 2047, "ab " * 2048, *[f"w{i} " * (i * 37 % 900) for i in range(60)]]
    rows = [(i, text, 1, "x") for i, text in enumerate(texts)] + [(None, "no id", 1, "x")]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string, piece int, ids string").repartition(4)
    pieces = best_fit.pack_best_fit(documents, os.environ["TOKENIZER_DIR"]).collect()

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    by_text, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_text[p.doc_id].append(p)
        by_sequence[p.sequence_id].append((p.offset, p.length))
    for doc_id, text, *_ in rows:
        ids, at = [*tokenizer.encode(text or "", add_special_tokens=False).ids, best_fit.END_ID], 0
        found = sorted(by_text.pop(doc_id), key=lambda p: p.piece)
        assert [p.piece for p in found] == list(range(-(-len(ids) // WINDOW))) and all(p.length == WINDOW for p in found[1:])
        for p in found:
            part = ids[at : at + p.length]
            assert p.start == at and np.frombuffer(p.ids, "<u2").tolist() == part and p.ids_crc32 == zlib.crc32(np.array(part, "<u4").tobytes())
            at += p.length
        assert at == len(ids)
    assert not by_text
    for places in by_sequence.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= WINDOW
    assert best_fit.pack_best_fit(documents.limit(0), os.environ["TOKENIZER_DIR"]).count() == 0


def sequences(histogram):
    """How many sequences the plan for these lengths takes, after a look at every place."""
    plan = best_fit.plan_places(histogram)
    lengths = np.repeat(np.arange(WINDOW + 1), histogram)
    ranks = np.concatenate([np.arange(n) for n in histogram])
    places = best_fit.find_places(plan, lengths, ranks).assign(length=lengths).sort_values(["sequence_id", "offset"])
    sizes = places.groupby("sequence_id")["length"]
    assert (places["offset"] == sizes.cumsum() - places["length"]).all() and sizes.sum().max() <= WINDOW
    return places["sequence_id"].nunique()


def test_dominant_sets_keep_the_optimum():
    """For a few pieces, fixing sets leaves as few sequences as trying every way to pack."""

    @cache
    def fewest(items):
        if not items:
            return 0
        best, rest = len(items), items[1:]

        def fill(room, start, left):
            nonlocal best
            best = min(best, 1 + fewest(left))
            for k in range(start, len(left)):
                if left[k] <= room:
                    fill(room - left[k], k, left[:k] + left[k + 1 :])

        fill(WINDOW - items[0], 0, rest)
        return best

    rng, fixed_sets = np.random.default_rng(2), 0
    for _ in range(150):
        items = rng.choice([300, 500, 548, 600, 700, 748, 800, 900, 1000, 1048, 1200, 1300, 1500, 1900], 8)
        fixed, left = best_fit.fix_dominant_sets(np.bincount(items, minlength=WINDOW + 1))
        rest = tuple(np.repeat(np.arange(WINDOW + 1), left)[::-1].tolist())
        assert sum(times for _, times in fixed) + fewest(rest) == fewest(tuple(sorted(items.tolist(), reverse=True)))
        fixed_sets += len(fixed)
    assert fixed_sets > 150


@pytest.mark.parametrize(("low", "high", "n"), [(1, WINDOW, 50_000), (1, 300, 20_000), (1, 1, 5000), (WINDOW, WINDOW, 9)])
def test_plans_waste_little(low, high, n):
    lengths = np.random.default_rng(1).integers(low, high + 1, n)
    assert sequences(np.bincount(lengths, minlength=WINDOW + 1)) <= 1.002 * lengths.sum() / WINDOW + 1
