"""Main text of web pages by a recurrent block labeller.

A page is read as a sequence of text blocks.  Each block has a vector of its
tag path, its hashed words and a few lengths; a bidirectional LSTM reads the
whole sequence and decides for every block whether it belongs to the
article, so a block is judged by what stands before and after it too.

Pages come without labels.  The model learns from pages whose markup says
what a block is (an ``article``, a ``nav``, a class ``cookie-banner``), mixed
with inserted blocks of kinds that a corpus may hold only rarely.  Copies of
those pages without the article's own element teach it to find articles that
no markup names.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchlens.llm.words import LOWER_CASE, slices, word_hashes

#: Pages that the model is fitted to; they are the only ones brought to the driver.
TRAINING_PAGES = 400
HIDDEN, PATH_SIZE, WORD_SIZE = 12, 96, 32
EPOCHS, BATCH, LEARNING_RATE = 12, 32, 0.02
#: Blocks, padding included, that are labelled at a time.
LABELLED_AT_ONCE = 40_000
#: Blocks of a fitted page; longer pages are fitted in parts.
TRAINING_LENGTH = 120

#: Elements that begin and end a block of text.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hr html label legend li main menu nav ol optgroup option p pre section select summary table tbody td "
    "tfoot th thead title tr ul".split()
)
EMPTY_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is no text of the page.
HIDDEN_TAGS = frozenset("script style noscript template iframe object svg annotation annotation-xml textarea select button".split())
#: Elements that an element of the same kind, or of its group, ends.
CLOSED_BY_NEXT = {"p": {"p"}, "li": {"li"}, "dd": {"dd", "dt"}, "dt": {"dd", "dt"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+'|["'])*+)>""", re.DOTALL)
_RAW_END = {tag: re.compile(rf"</{tag}\b[^>]*>", re.IGNORECASE) for tag in ("script", "style", "textarea", "noscript", "template", "iframe", "title")}
_NAMES = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_WORD = re.compile(r"[a-z]+|[A-Z][a-z]*")

#: What markup says about a block: names of elements and words in class, id or role.
ARTICLE_NAMES = frozenset(["article", "main"])
OTHER_NAMES = frozenset(
    "ad ads advert advertisement aside banner breadcrumb breadcrumbs comment comments consent cookie cookies copyright dialog disclaimer "
    "footer form header login masthead menu modal nav navbar navigation newsletter notice pagination popup promo related replies share "
    "sidebar signup social sponsor sponsored subscribe title toolbar widget".split()
)
#: What stands for the article's element in copies of the pages.
UNNAMED = ((), ("div",), ("section",), ("div", "content"), ("div", "post", "body"))
#: Pages whose markup may name the article.
_MARKED_PAGE = r"""(?i)<(article|main)\b|\b(class|id|role)\s*=\s*["']?[^"'>]*(article|main)"""
#: Elements for the inserted blocks; most corpora show only some of these.
INSERTED = (
    ("nav", ""), ("header", ""), ("footer", ""), ("aside", ""), ("form", ""), ("div", "ad"), ("div", "ads banner"), ("div", "advert"),
    ("div", "sidebar"), ("div", "cookie notice"), ("div", "consent banner"), ("div", "menu"), ("section", "comments"), ("div", "comment"),
    ("ol", "comments"), ("div", "related"), ("div", "share social"), ("div", "newsletter subscribe"), ("div", "promo"), ("div", "popup modal"),
    ("div", "breadcrumb"), ("div", "copyright"), ("div", "login form"), ("div", "sponsored"), ("div", "notice"), ("div", "widget"),
)


def read_blocks(page: str) -> list[tuple[tuple[str, ...], str, float]]:
    """(tag path, text, share of the text in links) of every block with text, in page order.

    The path holds the names of the block elements around the text, and the
    words of their class, id and role, each once.
    Unclosed elements end where their parent does; a page may stop anywhere.
    """
    stack: list[tuple[str, tuple[str, ...]]] = []
    path: tuple[str, ...] = ()
    blocks, parts, linked, in_link, hidden = [], [], 0, 0, 0

    def add(text: str) -> None:
        nonlocal linked
        if text and not hidden:
            parts.append(text)
            linked += len(text) * bool(in_link)

    def end_block() -> None:
        nonlocal linked
        if parts:
            raw = "".join(parts)
            if text := " ".join(html.unescape(raw).split()):
                blocks.append((path, text, linked / len(raw)))
            parts.clear()
            linked = 0

    at = 0
    while m := _TAG.search(page, at):
        add(page[at : m.start()])
        at = m.end()
        if not m[2]:
            continue
        tag = m[2].lower()
        if tag in BLOCK_TAGS:
            end_block()
        elif tag == "br":
            add(" ")
        if m[1]:
            if any(open_tag == tag for open_tag, _ in stack):
                while stack:
                    open_tag, path = stack.pop()
                    in_link -= open_tag == "a"
                    hidden -= open_tag in HIDDEN_TAGS
                    if open_tag == tag:
                        break
            continue
        if tag in _RAW_END and not m[3].endswith("/"):
            end = _RAW_END[tag].search(page, at)
            text, at = (page[at : end.start()], end.end()) if end else (page[at:], len(page))
            if tag == "title":
                outer, path = path, (*path, "title")
                add(text)
                end_block()
                path = outer
            continue
        if tag in EMPTY_TAGS or m[3].endswith("/") and tag not in BLOCK_TAGS:
            continue
        # A paragraph inside an object or button leaves the one around it open.
        nearest = next((t for t, _ in stack[:-4:-1] if t in ("p", "object", "button")), None)
        if stack and stack[-1][0] in CLOSED_BY_NEXT.get(tag, ()) or tag == nearest == "p":
            while stack:
                open_tag, path = stack.pop()
                in_link -= open_tag == "a"
                hidden -= open_tag in HIDDEN_TAGS
                if open_tag in CLOSED_BY_NEXT[tag]:
                    break
        stack.append((tag, path))
        in_link += tag == "a"
        hidden += tag in HIDDEN_TAGS
        if tag in BLOCK_TAGS:
            names = [tag, *(w.lower() for n in _NAMES.finditer(m[3]) for w in _WORD.findall(n[2] or n[3] or n[4] or ""))]
            # Each name is told once, so elements of one kind share their path however deep they lie.
            path = (*path, *new) if (new := [n for n in dict.fromkeys(names) if n not in path]) else path
    # What looks like the start of a tag at the end of a page is one that was cut.
    tail = page[at:]
    add(tail[: m.start()] if (m := re.search(r"<[a-zA-Z/!][^>]*\Z", tail)) else tail)
    end_block()
    return blocks


def marked_label(path: tuple[str, ...]) -> float:
    """1 for a block that its markup puts into the article, else 0."""
    return float(not OTHER_NAMES.intersection(path) and (not ARTICLE_NAMES.isdisjoint(path)))


def likely_label(path: tuple[str, ...], text: str, linked: float) -> float:
    """1 for a heading or a block of prose that no markup puts elsewhere, else 0."""
    prose = len(text.split()) >= 8 and linked < 0.5
    return float(not OTHER_NAMES.intersection(path) and (prose or not {"h1", "h2", "h3"}.isdisjoint(path)))


def _path_vector(path: tuple[str, ...], known: dict) -> np.ndarray:
    if path not in known:
        if len(known) > 50_000:
            known.clear()
        vector = np.zeros(PATH_SIZE, np.float32)
        for name in set(path):
            spread = np.random.default_rng(list(name.encode()))
            vector[spread.integers(PATH_SIZE, size=3)] += 1
        known[path] = vector
    return known[path]


def block_vectors(blocks: list[tuple[tuple[str, ...], str, float]], known: dict) -> np.ndarray:
    """One row per block: tag path, hashed words, and lengths."""
    paths = np.stack([_path_vector(path, known) for path, _, _ in blocks])
    texts = [text.encode("utf-8", "surrogatepass") for _, text, _ in blocks]
    words = np.zeros((len(blocks), WORD_SIZE), np.float32)
    sizes = np.zeros(len(blocks))
    for a, b in slices(texts):
        hashes, firsts = word_hashes(texts[a:b], LOWER_CASE)
        sizes[a:b] = np.diff(firsts)
        cells = np.repeat(np.arange(b - a), np.diff(firsts)) * WORD_SIZE + (hashes % np.uint64(WORD_SIZE)).astype(np.int64)
        words[a:b] = np.bincount(cells, minlength=(b - a) * WORD_SIZE).reshape(-1, WORD_SIZE)
    words /= np.sqrt(np.maximum(1, sizes))[:, None]
    return np.hstack([paths, 0.3 * words, np.log1p(sizes)[:, None] / 4, np.array([[x] for _, _, x in blocks])]).astype(np.float32)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class BlockLabeller:
    """A bidirectional LSTM with a logistic output for every block."""

    def __init__(self, seed: int = 7) -> None:
        rng = np.random.default_rng(seed)
        size = PATH_SIZE + WORD_SIZE + 2
        draw = lambda *shape: (rng.normal(size=shape) / np.sqrt(shape[0])).astype(np.float32)
        self.weights = {"out": draw(2 * HIDDEN), "bias": np.zeros(1, np.float32)}
        for way in ("forth", "back"):
            self.weights |= {f"{way}_x": draw(size, 4 * HIDDEN), f"{way}_h": draw(HIDDEN, 4 * HIDDEN), f"{way}_b": np.zeros(4 * HIDDEN, np.float32)}

    def _run(self, x: np.ndarray, inside: np.ndarray, way: str, keep: bool) -> tuple[np.ndarray, list]:
        """States of one direction for padded sequences x (pages, blocks, values)."""
        pages, length, _ = x.shape
        given = x @ self.weights[f"{way}_x"] + self.weights[f"{way}_b"]
        h = c = np.zeros((pages, HIDDEN), np.float32)
        states, steps = np.zeros((pages, length, HIDDEN), np.float32), []
        for t in range(length) if way == "forth" else range(length - 1, -1, -1):
            gates = given[:, t] + h @ self.weights[f"{way}_h"]
            i, f, o = (_sigmoid(gates[:, k * HIDDEN : (k + 1) * HIDDEN]) for k in range(3))
            g = np.tanh(gates[:, 3 * HIDDEN :])
            here = inside[:, t, None]
            new_c = np.where(here, f * c + i * g, 0)
            squashed = np.tanh(new_c)
            if keep:
                steps.append((t, i, f, o, g, c, h, squashed, here))
            c, h = new_c, np.where(here, o * squashed, 0)
            states[:, t] = h
        return states, steps

    def label(self, x: np.ndarray, inside: np.ndarray) -> np.ndarray:
        both = np.concatenate([self._run(x, inside, way, False)[0] for way in ("forth", "back")], 2)
        return _sigmoid(both @ self.weights["out"] + self.weights["bias"])

    def gradients(self, x: np.ndarray, y: np.ndarray, inside: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean log loss over all blocks."""
        runs = {way: self._run(x, inside, way, True) for way in ("forth", "back")}
        both = np.concatenate([states for states, _ in runs.values()], 2)
        error = np.where(inside, _sigmoid(both @ self.weights["out"] + self.weights["bias"]) - y, 0) / inside.sum()
        out = {"out": np.einsum("pt,pth->h", error, both), "bias": np.array([error.sum()])}
        for n, (way, (_, steps)) in enumerate(runs.items()):
            above = error[:, :, None] * self.weights["out"][n * HIDDEN : (n + 1) * HIDDEN]
            d_given = np.zeros((*inside.shape, 4 * HIDDEN), np.float32)
            d_h = d_c = 0.0
            d_recurrent = np.zeros_like(self.weights[f"{way}_h"])
            for t, i, f, o, g, c, h, squashed, here in reversed(steps):
                d_h = np.where(here, d_h + above[:, t], 0)
                d_c = np.where(here, d_c + d_h * o * (1 - squashed**2), 0)
                gates = np.concatenate([d_c * g * i * (1 - i), d_c * c * f * (1 - f), d_h * squashed * o * (1 - o), d_c * i * (1 - g**2)], 1)
                d_given[:, t] = gates
                d_recurrent += h.T @ gates
                d_h, d_c = gates @ self.weights[f"{way}_h"].T, d_c * f
            out |= {f"{way}_x": np.einsum("ptv,ptg->vg", x, d_given, optimize=True), f"{way}_h": d_recurrent, f"{way}_b": d_given.sum((0, 1))}
        return out


def _padded(vectors: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    lengths = np.array([len(v) for v in vectors])
    x = np.zeros((len(vectors), lengths.max(), vectors[0].shape[1]), np.float32)
    for row, v in zip(x, vectors, strict=True):
        row[: len(v)] = v
    return x, np.arange(lengths.max()) < lengths[:, None]


def train_labeller(pages: list[str]) -> BlockLabeller:
    """Fit the labeller to the marked blocks of ``pages`` and to inserted ones.

    Where no page marks its article, prose outside of other marked parts counts as one.
    """
    rng, known = np.random.default_rng(11), {}
    model = BlockLabeller()
    every = [b for page in pages if (b := read_blocks(page or ""))]
    marked = [b for b in every if any(marked_label(path) for path, _, _ in b)]
    read, around_article = (marked, ARTICLE_NAMES) if marked else (every, {"div", "section"})
    texts = [text for blocks in read for _, text, _ in blocks]
    examples = []
    for blocks in read:
        for part in range(0, len(blocks), TRAINING_LENGTH):
            mixed = blocks[part : part + TRAINING_LENGTH]
            for _ in range(rng.integers(0, 5)):
                at = int(rng.integers(len(mixed) + 1))
                around = mixed[min(at, len(mixed) - 1)][0]
                tag, names = INSERTED[rng.integers(len(INSERTED))]
                inner = [(), ("p",), ("div",), ("ul", "li")][rng.integers(4)]
                new = [((*around, tag, *names.split(), *inner), texts[rng.integers(len(texts))], float(rng.random() < 0.3)) for _ in range(rng.integers(1, 4))]
                mixed = [*mixed[:at], *new, *mixed[at:]]
            labels = np.array([marked_label(block[0]) if marked else likely_label(*block) for block in mixed])
            instead = UNNAMED[rng.integers(len(UNNAMED))]
            unnamed = [(tuple(n for name in path for n in (instead if name in around_article else (name,))), *rest) for path, *rest in mixed]
            for version in (mixed, unnamed):
                vectors = block_vectors(version, known)
                # A cut-out teaches short pages, which lack most of the usual surroundings.
                a = int(rng.integers(len(mixed)))
                b = a + int(rng.integers(1, 9))
                examples += [(vectors, labels), (vectors[a:b], labels[a:b])]
    moments = {k: [np.zeros_like(w), np.zeros_like(w)] for k, w in model.weights.items()}
    step = 0
    for _ in range(EPOCHS):
        order = rng.permutation(len(examples))
        for at in range(0, len(order), BATCH):
            chosen = [examples[k] for k in order[at : at + BATCH]]
            x, inside = _padded([v for v, _ in chosen])
            y = _padded([labels[:, None] for _, labels in chosen])[0][:, :, 0]
            step += 1
            for k, gradient in model.gradients(x, y, inside).items():
                first, second = moments[k]
                first += 0.1 * (gradient - first)
                second += 0.01 * (gradient**2 - second)
                model.weights[k] -= LEARNING_RATE * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    return model


def main_texts(pages: list[str], model: BlockLabeller, known: dict) -> list[str]:
    """The labelled blocks of every page, one to a line."""
    read = [read_blocks(page) for page in pages]
    out = [""] * len(pages)
    order = sorted((k for k, blocks in enumerate(read) if blocks), key=lambda k: len(read[k]))
    while order:
        # Pages of similar length share a batch; the longest comes last and bounds it.
        n = 1
        while n < len(order) and (n + 1) * len(read[order[n]]) <= LABELLED_AT_ONCE:
            n += 1
        chosen, order = order[:n], order[n:]
        x, inside = _padded([block_vectors(read[k], known) for k in chosen])
        for k, labels in zip(chosen, model.label(x, inside), strict=True):
            out[k] = "\n".join(text for (_, text, _), label in zip(read[k], labels, strict=False) if label >= 0.5)
    return out


def fit_on_sample(pages: DataFrame) -> BlockLabeller:
    """A labeller fitted to ``TRAINING_PAGES`` pages, those that mark their article first, chosen by a hash of page_id."""
    marked = F.coalesce(F.max(F.col("html").rlike(_MARKED_PAGE)), F.lit(False))
    chosen = pages.where("page_id IS NOT NULL").groupBy("page_id").agg(marked.alias("marked"))
    chosen = chosen.orderBy(F.desc("marked"), F.xxhash64("page_id"), "page_id").limit(TRAINING_PAGES).select("page_id")
    sample = pages.select("page_id", "html").join(F.broadcast(chosen), "page_id").groupBy("page_id").agg(F.min("html").alias("html"))
    return train_labeller([page for _, page in sorted((row.page_id, row.html) for row in sample.collect() if row.html)])


def extract_main_text(pages: DataFrame, model: BlockLabeller) -> DataFrame:
    """The main text of every row of ``pages``: page_id, url, text and n_chars.

    Needs page_id, url and html.  A missing or empty page, and one without
    an article, gives an empty text; repeated rows are treated each.
    """
    shared = pages.sparkSession.sparkContext.broadcast(model)

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known: dict = {}
        for batch in batches:
            content = [p if isinstance(p, str) else "" for p in batch["html"]]
            for a in range(0, len(content), 256):
                texts = main_texts(content[a : a + 256], shared.value, known)
                part = batch[["page_id", "url"]].iloc[a : a + 256]
                yield part.assign(page_id=part["page_id"].astype("Int64"), text=texts, n_chars=[len(t) for t in texts])

    return pages.select("page_id", "url", "html").mapInPandas(rows, "page_id bigint, url string, text string, n_chars bigint")
