"""Corpus operators against brute force, on small texts made up for the tests."""

import hashlib
import os
import random
import time
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from batchlens.llm import decontaminate, line_rules, lz_dedup, near_dedup, packing, page_text, passages, quality, secret_scan, sharding, suffix_dedup

SYLLABLES = "an be cor du el fin ga hu il jo ka lem no or pu ré sta tu ü vo".split()


def _sentence(rng, n):
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Invented prose with copies, shared passages, periodic texts and odd rows."""
    rng = random.Random(3)
    shared = [_sentence(rng, 30) for _ in range(3)]
    out = [_sentence(rng, rng.randint(1, 120)) for _ in range(60)]
    out += [f"{_sentence(rng, 25)}\n{rng.choice(shared)}  {_sentence(rng, 25)}" for _ in range(25)]
    for text in out[10:25]:
        words = text.split(" ")
        for _ in range(len(words) // 40):
            words[rng.randrange(len(words))] = "changed"
        out.append(" ".join(words))
    out += [out[3], out[3].upper(), "", None, "one", "For " * 70, "a b " * 40, "zyxwvutsrqponmlkjihgfedcba" * 4, "\t \n", "x" * 5000]
    return dict(enumerate(out))


@pytest.fixture(scope="module")
def documents(spark, texts):
    # The extra columns clash with names that the operators use themselves.
    rows = [(i, t, "k", None) for i, t in texts.items()]
    return spark.createDataFrame(rows, "doc_id bigint, text string, key string, spans string").repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], "doc_id bigint, text string")


def test_repeated_strings_are_removed_once(documents, texts, nothing):
    found = {r.doc_id: r for r in suffix_dedup.remove_repeated_strings(documents).collect()}
    first = {}
    for i, text in texts.items():
        data = (text or "").encode()
        gone = bytearray(len(data))
        for k in range(len(data) - 49):
            if first.setdefault(data[k : k + 50], i) < i:
                gone[k : k + 50] = b"\1" * 50
        kept = bytes(b for b, g in zip(data, gone, strict=True) if not g)
        assert bytes(found[i].kept) == kept
        assert found[i].n_removed == sum(gone) and found[i].n_spans == len(bytes(gone).split(b"\0")) - bytes(gone).split(b"\0").count(b"")
    assert suffix_dedup.remove_repeated_strings(nothing).count() == 0


def test_repeated_word_sequences_are_removed_once(documents, texts, nothing):
    found = {r.doc_id: r for r in lz_dedup.remove_repeated_words(documents).collect()}
    seen = set()
    for i, text in texts.items():
        words = (text or "").encode().split()
        gone = [False] * len(words)
        for k in range(len(words) - 19):
            window = tuple(words[k : k + 20])
            if window in seen:
                gone[k : k + 20] = [True] * 20
            seen.add(window)
        kept = b" ".join(w for w, g in zip(words, gone, strict=True) if not g)
        assert (found[i].n_units, found[i].n_removed, found[i].kept_sha256) == (len(words), sum(gone), hashlib.sha256(kept).hexdigest())
    assert lz_dedup.remove_repeated_words(nothing).count() == 0


@pytest.mark.parametrize("most", [0, 3])
def test_windows_of_common_keys_give_the_same_result(documents, texts, nothing, monkeypatch, most):
    monkeypatch.setattr(passages, "MOST_PIECES", most)
    test_repeated_strings_are_removed_once(documents, texts, nothing)
    test_repeated_word_sequences_are_removed_once(documents, texts, nothing)


@pytest.mark.parametrize("operator, within_document", [(lz_dedup, True), (suffix_dedup, False)])
def test_no_key_gathers_the_surroundings_of_a_common_passage(spark, monkeypatch, operator, within_document):
    monkeypatch.setattr(passages, "MOST_PIECES", 50, raising=False)
    rng = random.Random(4)
    shared = _sentence(rng, 60)
    rows = [(i, f"{_sentence(rng, 30)} {shared} {_sentence(rng, 30)}") for i in range(400)]
    units = operator._words if operator is lz_dedup else operator._bytes
    documents = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(2)
    sent = passages.cut_pieces(documents, units, operator.WINDOW, operator.GRAM, within_document).collect()
    tables = [pa.ipc.open_stream(r.pieces).read_all() for r in sent]
    keys = Counter(k for t in tables for k, content in zip(t["key"].to_pylist(), t["content"].to_pylist(), strict=True) if content)
    assert keys and max(keys.values()) <= 50


def test_keys_are_compared_a_few_bytes_at_a_time():
    keys, lengths = np.array([1, 2, 2, 2, 3, 4, 9], np.uint64), np.array([60, 60, 900, 60, 10, 10, 500])
    assert list(passages.whole_keys(keys, lengths, 100)) == [(0, 4), (4, 7)]
    assert list(passages.whole_keys(np.arange(6), np.full(6, 40), 100)) == [(0, 3), (3, 6)]
    assert list(passages.whole_keys(keys[:0], lengths[:0], 100)) == []


def test_shingling_needs_little_memory():
    rng = random.Random(5)
    texts = [_sentence(rng, 300).encode() for _ in range(1500)]
    assert sum(map(len, texts)) > 2_000_000
    tracemalloc.start()
    try:
        sizes = [len(s) for s in near_dedup.shingle_sets(texts, 5)]
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert len(sizes) == len(texts)
    assert peak < 40_000_000


@pytest.mark.parametrize("width", [4, 5])
def test_near_duplicate_groups_equal_all_pairs(documents, texts, nothing, width):
    sets, root = {}, {i: i for i in texts}
    for i, text in texts.items():
        words = (text or "").encode().lower().split()
        sets[i] = {tuple(words[k : k + width]) for k in range(max(1, len(words) - width + 1))} if words else set()

    def top(x):
        return x if root[x] == x else top(root[x])

    for i in texts:
        for j in range(i):
            if 100 * len(sets[i] & sets[j]) >= 80 * max(1, len(sets[i] | sets[j])):
                a, b = sorted((top(i), top(j)))
                root[b] = a
    found = near_dedup.near_duplicate_groups(documents, width).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {i: (len(sets[i]), top(i), top(i) == i) for i in texts}
    if width == 4:
        assert near_dedup.near_duplicate_groups(nothing).count() == 0


def test_packing_is_a_round_trip(documents, texts, nothing):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = packing.pack(documents, os.environ["TOKENIZER_DIR"]).collect()
    ids = {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for i, t in texts.items()}
    covered, sequences = Counter(), {}
    for p in pieces:
        part = ids[p.doc_id][p.start : p.start + p.length]
        assert zlib.crc32(np.array(part, "<u4").tobytes()) == p.ids_crc32 and p.doc_tokens == len(ids[p.doc_id])
        covered.update((p.doc_id, p.start + k) for k in range(p.length))
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    assert set(covered.values()) == {1} and len(covered) == sum(map(len, ids.values()))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= packing.WINDOW
    assert packing.pack(nothing, os.environ["TOKENIZER_DIR"]).count() == 0


def test_counts_never_use_a_length_too_often():
    rng = np.random.default_rng(1)
    histogram = np.bincount(rng.integers(1, packing.WINDOW, 5000), minlength=packing.WINDOW + 1).astype(float)
    combos = packing.combinations_that_fill(np.flatnonzero(histogram))
    counts = packing.solve_counts(combos, histogram)
    used = np.bincount(combos.ravel(), np.repeat(counts, 3), len(histogram))
    used[0] = 0
    assert (combos.sum(1) == packing.WINDOW).all() and (used <= histogram).all() and used.sum() > 0.6 * histogram.sum()


def test_leaks_survive_changed_words(spark, nothing):
    rng = random.Random(5)
    items = [_sentence(rng, 25) for _ in range(4)]
    words = items[1].split()
    words[4], words[13] = "other", "words"
    rows = [(1, f"{_sentence(rng, 9)} {items[0].upper()}!"), (2, f"{_sentence(rng, 9)}, {' '.join(words)}"), (3, _sentence(rng, 90)), (4, " ".join(items[2].split()[:12])), (5, None), (5, "")]
    benchmark = spark.createDataFrame([*enumerate(items), (9, None), (10, "a b")], "item_id bigint, text string")
    found = decontaminate.find_leaks(spark.createDataFrame(rows, "doc_id bigint, text string"), benchmark).collect()
    assert {(r.doc_id, r.item_id, r.first_word) for r in found} == {(1, 0, 9), (2, 1, 9)}
    assert decontaminate.find_leaks(nothing, benchmark).count() == 0
    assert decontaminate.find_leaks(nothing, benchmark.limit(0)).count() == 0


def test_excerpts_and_parted_items_are_leaks(spark):
    rng = random.Random(6)
    items = [_sentence(rng, n).split() for n in (59, 300, 60, 20, 40)]
    around = [_sentence(rng, 30) for _ in range(6)]
    changed = items[4][10:28]
    changed[8] = "changed"
    texts = [items[0][:45], items[1][50:250], [*items[2][:30], *_sentence(rng, 9).split(), *items[2][30:]], [*items[3][:10], *_sentence(rng, 8).split(), *items[3][10:]], changed, items[4][:12]]
    documents = spark.createDataFrame([(i, f"{a} {' '.join(t)} {a}") for i, (a, t) in enumerate(zip(around, texts, strict=True))], "doc_id bigint, text string")
    benchmark = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(items)], "item_id bigint, text string")
    found = decontaminate.find_leaks(documents, benchmark).collect()
    assert {(r.doc_id, r.item_id, r.first_word) for r in found} == {(i, i, 30) for i in range(5)}


def test_secrets_are_scanned_once_per_version(spark):
    # Credentials made up for the test.
    key = "AKIA" + "Q7" * 8
    text = f'é Token: "abcdef123" and {key}'
    rows = [(1, text), (2, text), (1, "secret=abc"), (None, text), (3, None)]
    versions = spark.createDataFrame(rows, "doc_id bigint, text string")
    found, ledger = secret_scan.scan_versions(versions)
    spans = [("assign", 2, 19), ("access", 25, 45)]
    assert sorted((r.doc_id or 0, [tuple(f) for f in r.findings]) for r in found.collect()) == [(0, spans), (1, []), (1, spans), (2, spans), (3, [])]
    assert ledger.count() == 3
    again, added = secret_scan.scan_versions(versions, ledger)
    assert added.count() == 0 and again.where("size(findings) = 2").count() == 3
    row = again.where("doc_id = 2").withColumn("text", F.lit(text)).select(secret_scan.mask_secrets(F.col("text"), F.col("findings"))).first()
    assert row[0] == 'é [secret]" and [secret]'


def test_shards_fit_their_limit(spark, nothing):
    rows = [(i, "x" * (i % 90)) for i in range(2000)] + [(7, "y" * 50)] * 300 + [(None, "z")] * 50 + [(9999, "w" * 3000), (1, None)]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(4)
    shards = sharding.assign_shards(documents, 1000)
    assert shards.count() == len(rows)
    sizes = shards.groupBy("shard_id", "depth").agg({"n_bytes": "sum", "*": "count"}).collect()
    assert all(r["sum(n_bytes)"] <= 1000 or r["count(1)"] == 1 for r in sizes)
    names = sorted(r.shard_id for r in sizes)
    assert not any(b.startswith(a) for a, b in zip(names, names[1:], strict=False))
    assert sharding.assign_shards(nothing).count() == 0


def test_line_figures(spark, nothing):
    prose = _sentence(random.Random(2), 80) + "."
    rows = [(1, f"{prose}\nAll rights reserved."), (2, "Home | News | About\n" * 40), (3, "a b c a b c"), (4, None), (None, "x\n\nx\n \n")]
    found = {r.doc_id: r for r in line_rules.clean_lines(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert found[1].kept and found[1].clean_text == prose and found[1].n_removed_lines == 1
    assert not found[2].kept and found[2].n_dup_lines == 39
    assert found[3].n_repeat_words == 6 and found[3].base_failed
    assert (found[4].n_words, found[4].kept) == (0, False)
    assert (found[None].n_dup_lines, found[None].word_chars) == (1, 2)
    assert line_rules.clean_lines(nothing).count() == 0


def test_good_prose_keeps_its_lines():
    recipe = ["Design in the kitchen starts with a catalog in hand.", "- two large eggs", "- 1 / 2 cup of sugar", "• butter", "> my aunt's advice about butter"]
    recipe += ["Mix the cookie dough, then log into your diary how the first batch of cookies came out of the oven.", "We read more and more about blog in-jokes."]
    assert [line for line in recipe if line_rules.fault(line)] == []
    text = "\n".join([*recipe, *(_sentence(random.Random(k), 12) + "." for k in range(5))])
    assert line_rules.judge(text)[6]
    menus = ["Home | News | About", "Sign in", "Log in or Register", "Privacy Policy · Terms of Use", "Home > Recipes > Cakes", "Read more »"]
    notices = ["We use cookies to improve this page.", "Accept all cookies", "All rights reserved.", "Licensed under CC BY-NC 4.0.", "Subscribe to our newsletter!"]
    assert all(line_rules.fault(line) for line in menus + notices)
    assert not line_rules.judge("\n".join((menus + notices) * 5))[6]


def test_cut_tags_and_endless_tokens_are_read_in_time():
    """Texts that patterns with nested repetition would take hours for."""
    start = time.monotonic()
    cut = "<article><p>Here</p><a " + " ".join(f'x{k}="v"' for k in range(1000))
    assert [text for _, text, _ in page_text.read_blocks(cut)] == ["Here"]
    deep = page_text.read_blocks("<div class='a b'>" * 10_000 + "Deep" + "</div>" * 10_000)
    assert deep == [(("div", "a", "b"), "Deep", 0.0)]
    # Tokens made up for the test.
    assert secret_scan.find_secrets("-eyJ" * 250_000)[1] == []
    token = "eyJ" + "a1" * 9 + ".b2b2b2.c3c3c3"
    assert secret_scan.find_secrets(f"x {token} y")[1] == [("web_token", 2, 2 + len(token))]
    assert time.monotonic() - start < 10


def test_quality_on_held_out_documents(spark, mid_dir, nothing):
    documents, labels = (spark.read.parquet(f"{mid_dir}/{name}.parquet") for name in ("documents", "labels"))
    model = quality.train_quality_model(documents, labels)
    scored = quality.score_quality(documents, model).join(labels, "doc_id")
    held_out = scored.where(quality.is_held_out(scored["doc_id"])).toPandas()
    assert (held_out.predicted == held_out.quality).mean() > 0.9
    assert quality.score_quality(nothing, quality.train_quality_model(nothing, labels)).count() == 0


def test_text_after_hidden_elements_and_formulas_is_read():
    def read(page):
        return [text for _, text, _ in page_text.read_blocks(page)]

    assert read("<p>Intro <object data=x><p>fallback</p></object> goes on<p>and on") == ["Intro", "goes on", "and on"]
    assert read("<p>One<select><p>two</select><p>three")[-1] == "three"
    assert read("<p>So <math><mi>x</mi><mo>=</mo><mn>2</mn><annotation>x=2</annotation></math> holds") == ["So x=2 holds"]


@pytest.mark.parametrize("element", ["article", "div"])
def test_articles_that_no_markup_names(spark, element):
    rng = random.Random(9)

    def page(opening, closing):
        lines = [_sentence(rng, 20) for _ in range(rng.randint(2, 8))]
        body = "".join(f"<p>{line}</p>" for line in lines)
        html = f"<html><title>t</title><body><nav><a href='/'>Home</a></nav><div class=ad>Buy</div>{opening}<h1>Head</h1>{body}{closing}<footer>&copy; x</footer>"
        return html, "\n".join(["Head", *lines])

    pages = [(n, page(f"<{element}>", f"</{element}>")[0]) for n in range(150)]
    model = page_text.fit_on_sample(spark.createDataFrame(pages, "page_id bigint, html string"))
    unseen = [page(*around) for around in (("<div class=content>", "</div>"), ("", ""), ("<section>", "</section>")) for _ in range(10)]
    assert page_text.main_texts([html for html, _ in unseen], model, {}) == [text for _, text in unseen]


def test_pages_without_their_surroundings(spark):
    rng = random.Random(8)

    def page(n):
        body = "".join(f"<p>{_sentence(rng, 20)}" for _ in range(n))
        return f"<html><title>t</title><nav><a href='/'>Home</a></nav><div class=ad>Buy</div><article><h1>Head</h1>{body}</article><footer>&copy; x</footer>"

    model = page_text.train_labeller([page(n % 9 + 1) for n in range(150)])
    rows = [(1, "u", "<nav>Menu</nav><script>if (a<b) '</p>'</script><article><h1>A &amp;  B</h1><p>some longer text <i>here</i><aside>More</aside><p>and the end of it</article><footer>x"), (2, None, None), (3, "u", "")]
    found = {r.page_id: r for r in page_text.extract_main_text(spark.createDataFrame(rows, "page_id bigint, url string, html string"), model).collect()}
    assert found[1].text == "A & B\nsome longer text here\nand the end of it"
    assert found[2].text == found[3].text == "" and found[2].n_chars == 0
