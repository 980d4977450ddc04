"""Line-first cleaning: judge every line, then the document by what is left.

Menus, notices and symbol noise come in lines of their own.  Failing lines
are removed first; a document is rejected only if that takes too much of
its text, so good prose with a licence line at its end stays.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame

SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\r\x0b\x0c"
#: Documents shorter than this many words hold too little to learn from.
MIN_WORDS = 50
#: Most words, in percent, that may lie in three-word sequences occurring twice.
MAX_REPEATED = 50
#: A document must keep this share of its word characters.
MIN_KEPT_TEXT = 0.5

#: Notices that pages repeat whatever they are about.
NOTICE = re.compile(
    r"\ball rights reserved\b|\blicen[sc]ed under (?:cc\b|.{0,60}\blicen[sc]e\b)|\b(?:we|(?:web)?site) uses? cookies (?:to|for|and similar)\b"
    r"|\b(?:accept|reject|manage) (?:all )?cookies\b|\bby (?:continuing to|using) (?:use |browse )?(?:this|our) (?:web)?site\b"
    r"|\bplease enable (?:javascript|cookies)\b|\b(?:subscribe to|sign up for) our (?:\w+ )?newsletter\b",
    re.IGNORECASE,
)
NOTICE_WORDS = 30
#: Lines that hold link texts only.
_LINK = (
    r"(?:(?:sign|log) (?:in|up|out)|register|read more|share this|contact us|privacy policy|terms (?:of|and|&) (?:use|service|conditions)"
    r"|cookie (?:policy|settings|preferences)|powered by \w+)"
)
LINKS = re.compile(rf"\W*{_LINK}(?:(?:\W|\band\b|\bor\b)+{_LINK})*\W*", re.IGNORECASE)
#: Signs between the entries of a menu; at the start of a line they mark a list or a quotation.
SEPARATORS = frozenset({"|", "»", "›", "•", "·", ">", "/"})

SCHEMA = (
    "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
    "n_repeat_words bigint, base_failed boolean, kept boolean, n_lines bigint, "
    "n_removed_lines bigint, clean_text string"
)


def fault(line: str) -> str | None:
    """The rule that a line fails, or None.  Blank lines fail none."""
    words = line.split()
    if not words:
        return None
    if len(words) <= NOTICE_WORDS and (NOTICE.search(line) or LINKS.fullmatch(line)):
        return "boilerplate"
    # Menus and breadcrumbs: single entries between separators.
    separators = sum(w in SEPARATORS for w in words[1:])
    if separators >= 2 and 4 * separators >= len(words) or separators and len(words) <= 4:
        return "navigation"
    # Prose ends few words with symbols or strings of exclamation marks.
    marks = sum(line.count(c) for c in SYMBOLS) + line.count("!!")
    if len(words) >= 3 and 4 * marks >= len(words):
        return "punctuation"
    return None


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a three-word sequence found at least twice."""
    triples = list(zip(words, words[1:], words[2:], strict=False))
    if len(set(triples)) == len(triples):
        return 0
    counts = Counter(triples)
    covered, end = 0, 0
    for i, triple in enumerate(triples):
        if counts[triple] > 1:
            covered += i + 3 - max(i, end)
            end = i + 3
    return covered


def judge(text: str | None) -> tuple:
    """All figures of one text, in the order of ``SCHEMA`` after doc_id."""
    text = text or ""
    words = text.encode("utf-8", "surrogatepass").split()
    n_words = len(words)
    word_chars = len(text) - sum(text.count(c) for c in SPACES)
    symbols = sum(text.count(c) for c in SYMBOLS)
    lines = text.split("\n")
    full = [line for line in lines if line.strip(SPACES)]
    repeated = repeated_words(words)
    base_failed = n_words < MIN_WORDS or 100 * repeated > MAX_REPEATED * n_words
    clean = [line for line in lines if fault(line) is None]
    left = sum(len(line) - sum(line.count(c) for c in SPACES) for line in clean)
    kept = not base_failed and left >= MIN_KEPT_TEXT * word_chars
    return (
        n_words, word_chars, symbols, len(full) - len(set(full)), repeated, base_failed, kept,
        len(lines), len(lines) - len(clean), "\n".join(clean),
    )


def clean_lines(documents: DataFrame) -> DataFrame:
    """Line figures, verdict and cleaned text of every row of ``documents``.

    Needs the columns doc_id and text; others are ignored.  A missing or
    empty text has no words and fails.  Repeated rows are judged each by
    itself, and an empty table gives an empty result.
    """

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [c.split()[0] for c in SCHEMA.split(", ")]
        for batch in batches:
            judged = [judge(t) for t in batch["text"]]
            out = pd.DataFrame(judged, columns=names[1:])
            out.insert(0, "doc_id", batch["doc_id"].astype("Int64").to_numpy(object))
            yield out

    return documents.select("doc_id", "text").mapInPandas(rows, SCHEMA)
