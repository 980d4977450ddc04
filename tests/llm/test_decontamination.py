"""Benchmark leaks against a plain search; all texts are made up for the test."""

import random

import pandas as pd

from batchlens.llm import decontaminate
from batchlens.llm.words import BARE_WORDS, word_hashes


def _text(rng, n):
    return " ".join(f"w{rng.randrange(4000)}" for _ in range(n))


def _frames(spark, documents, items):
    return spark.createDataFrame(documents, "doc_id bigint, text string"), spark.createDataFrame(items, "item_id bigint, text string")


def test_same_leaks_as_laying_every_item_over_every_document(spark):
    rng = random.Random(5)
    items = [(k, _text(rng, rng.randrange(5, 60))) for k in range(40)] + [(40, "too few words"), (41, None)]
    documents = [(d, _text(rng, rng.randrange(0, 200))) for d in range(120)] + [(500, None), (501, "")]
    for d in range(0, 120, 3):
        words, copied = documents[d][1].split(), items[rng.randrange(40)][1].split()
        for _ in range(rng.randrange(0, len(copied) // 4 + 1)):
            copied[rng.randrange(len(copied))] = "changed"
        begin = rng.randrange(0, max(1, len(copied) - 10))
        at = rng.randrange(len(words) + 1)
        documents[d] = d, " ".join(words[:at] + copied[rng.choice([0, begin]) :] + words[at:])

    expected = set()
    for doc_id, text in documents:
        for item_id, item in items:
            (words, _), (wanted, _) = (word_hashes([(t or "").encode()], BARE_WORDS) for t in (text, item))
            if len(words) and len(wanted) >= 5:
                seeds = {s: at for mask in decontaminate._seeds(wanted, [0, len(wanted)]) for at, s in zip(*map(list, mask))}
                found = {int(at - seeds[s]) for mask in decontaminate._seeds(words, [0, len(words)]) for at, s in zip(*map(list, mask)) if s in seeds}
                if found and decontaminate.overlap(words, wanted, wanted != wanted, sorted(found)):
                    expected.add((doc_id, item_id))
    found = decontaminate.find_leaks(*_frames(spark, documents, items)).collect()
    assert len(expected) > 20 and {(r.doc_id, r.item_id) for r in found} == expected
    assert len(found) == len(expected)


def test_wording_that_many_items_share_is_no_leak(spark):
    rng = random.Random(6)
    instruction = "read the passage below and choose the one answer that fits the question best of all"
    items = [(k, f"{instruction} {_text(rng, 20)}") for k in range(3000)] + [(9000 + k, instruction) for k in range(2)]
    documents = [(1, f"{_text(rng, 30)} {items[7][1]}"), (2, f"{instruction} {_text(rng, 40)}"), (3, items[8][1].split("best of all ")[1]), (4, _text(rng, 50))]
    found = decontaminate.find_leaks(*_frames(spark, documents, items)).collect()
    assert {(r.doc_id, r.item_id) for r in found if r.item_id < 9000} == {(1, 7), (3, 8)}
    # An item that is nothing but common wording is still found whole.
    assert {(r.doc_id, r.item_id) for r in found if r.item_id >= 9000} == {(d, i) for d in (1, 2) for i in (9000, 9001)}


def test_items_are_found_however_many_share_most_of_their_words(spark):
    rng = random.Random(8)
    question = "which of the four answers below names the river that flows through the old town of"
    items = [(k, f"{question} place{k} and valley{k}") for k in range(60)]
    documents = [(1, f"{_text(rng, 30)} {question} somewhere and elsewhere"), (2, _text(rng, 50))]
    for n in (40, 60):
        found = decontaminate.find_leaks(*_frames(spark, documents, items[:n])).collect()
        assert {(r.doc_id, r.item_id) for r in found} == {(1, k) for k in range(n)}


def test_repeated_rows_long_texts_and_further_columns(spark):
    rng = random.Random(7)
    item = _text(rng, 30)
    documents = [(1, item)] * 3 + [(2, _text(rng, 200_000) + " " + item), (None, item)]
    frame, benchmark = _frames(spark, documents, [(5, item), (5, item), (6, item.upper())])
    for name in ("item_id", "wording", "words", "row_no"):
        frame = frame.selectExpr("*", f"'x' AS {name}")
    benchmark = benchmark.selectExpr("*", "1 AS doc_id", "2 AS seed")
    found = decontaminate.find_leaks(frame, benchmark).collect()
    assert sorted((r.doc_id, r.item_id, r.first_word, r.n_words, r.overlap) for r in found) == [
        (1, 5, 0, 30, 1.0), (1, 6, 0, 30, 1.0), (2, 5, 200_000, 30, 1.0), (2, 6, 200_000, 30, 1.0)
    ]


def test_texts_are_compared_a_few_at_a_time(monkeypatch):
    rng = random.Random(9)
    texts = [_text(rng, 60_000) for _ in range(8)]
    item = {"wording": 5, "words": word_hashes([" ".join(texts[6].split()[50:80]).encode()], BARE_WORDS)[0].tobytes(), "common": [], "shifts": [50]}
    hashed = []
    monkeypatch.setattr(decontaminate, "word_hashes", lambda data, table: hashed.append(sum(map(len, data))) or word_hashes(data, table))
    batch = pd.DataFrame({"doc_id": range(8), "text": texts, "items": [[item]] * 8})
    found = [leak for leaks in decontaminate.laid_over([batch]) for leak in leaks.to_numpy().tolist()]
    assert found == [[6, 5, 50, 30, 1.0]]
    assert max(hashed) <= decontaminate.TEXT_AT_ONCE < sum(hashed)
