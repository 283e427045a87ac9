"""The main text of web pages, by a conditional random field over their blocks.

A page is a row of text blocks. A linear chain scores each block by its
ancestors and its text, and each change between article and other text. Its
weights are learned on labelled pages; Viterbi finds the best labels of a page.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import table
from quarry.llm.labelled_pages import labelled_pages

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|title|textarea|svg|iframe)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^\"'>]|\"[^\"]*\"|'[^']*')*)>"
    r"|<[!?/][^>]*>", re.S | re.I)
_NAMED = re.compile(r"(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_HIDDEN = re.compile(r"(?:^|\s)hidden(?:\s|=|$)|display\s*:\s*none", re.I)
_LETTERS = re.compile(r"[a-z]+")

#: Tags that don't end a block.
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span "
             "strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that end where one of the same kind starts.
_ENDS_ITSELF = {"p", "li", "dt", "dd", "tr", "td", "th", "option"}
_LENGTHS = (10, 25, 50, 100, 200, 400)


@dataclass
class Block:
    text: str
    features: list[str] = field(repr=False)
    main: bool = False


def _markup(page: str) -> Iterator[re.Match]:
    """All markup of a page. Where no ``>`` follows, only a comment can start, so unclosed tags aren't searched again and again."""
    last, at = page.rfind(">"), page.find("<")
    while at >= 0:
        m = _MARKUP.match(page, at) if at < last or page.startswith("<!--", at) else None
        if m:
            yield m
        at = page.find("<", m.end() if m else at + 1)


def blocks(page: str) -> list[Block]:
    """The text blocks of a page in order, each with what describes it."""
    out: list[Block] = []
    stack: list[tuple[str, list[str], str]] = []  # tag, features it gives to all text inside, mark of the nearest marked element
    open_: dict[str, int] = {}  # how often each tag is in the stack
    around: dict[str, int] = {}  # and each feature
    parts: list[str] = []
    linked, in_link, at = 0, False, 0

    def add(text: str) -> None:
        nonlocal linked
        parts.append(text)
        linked += len(text.strip()) if in_link else 0

    def close() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            share = min(3, int(4 * linked / max(1, len("".join(parts).strip()))))
            own = {f"length {sum(len(text) > n for n in _LENGTHS)}", f"links {share}", f"ends {text[-1] in '.!?:;…'}",
                   f"copyright {'©' in text}", "inside " + (stack[-1][0] if stack else "")}
            out.append(Block(text, sorted(own.union(around)), bool(stack) and stack[-1][2] == "main"))
        parts.clear()
        linked = 0

    def count(counts: dict[str, int], of: str, change: int) -> None:
        now = counts.get(of, 0) + change
        if now:
            counts[of] = now
        else:
            del counts[of]

    def leave() -> str:
        tag, features, _ = stack.pop()
        count(open_, tag, -1)
        for feature in features:
            count(around, feature, -1)
        return tag

    for m in _markup(page):
        add(page[at:m.start()])
        at = m.end()
        tag, attributes = (m[3] or "").lower(), m[4] or ""
        if not tag:
            continue
        if tag in INLINE:
            in_link = not m[2] if tag == "a" else in_link
            if tag == "br":
                add(" ")
            continue
        close()
        in_link = False
        if m[2]:
            while tag in open_ and leave() != tag:
                pass
        elif tag not in VOID:
            if tag in _ENDS_ITSELF and stack and stack[-1][0] == tag:
                leave()
            names = [w for found in _NAMED.findall(attributes) for w in _LETTERS.findall("".join(found[1:]).lower())]
            if _HIDDEN.search(attributes):
                names.append("hidden")
            features = ["under " + tag, *("named " + name for name in set(names))]
            mark = "main" if "data-main" in attributes else "other" if "data-other" in attributes else stack[-1][2] if stack else ""
            stack.append((tag, features, mark))
            count(open_, tag, 1)
            for feature in features:
                count(around, feature, 1)
    add(page[at:])
    close()
    return out


@dataclass
class Chain:
    """Weights of features and of changes; state 1 is main text."""

    weights: dict[str, float]
    start: float
    changes: np.ndarray

    def scores(self, page: list[Block]) -> list[float]:
        known = self.weights
        return [sum(known.get(f, 0.0) for f in block.features) for block in page]

    def label(self, page: list[Block]) -> list[bool]:
        """The best labels, by Viterbi; a tie goes to main text."""
        (a, b), (c, d) = self.changes.tolist()
        other, main, back = 0.0, self.start, []
        for i, score in enumerate(self.scores(page)):
            if i:
                back.append((other + a < main + c, other + b <= main + d))
                other, main = max(other + a, main + c), max(other + b, main + d)
            main += score
        labels = [main >= other]
        for from_main in reversed(back if page else []):
            labels.append(from_main[labels[-1]])
        return labels[::-1] if page else []


def fit_chain(pages: list[list[Block]], *, rounds: int = 150, rate: float = 0.1, decay: float = 1e-3) -> Chain:
    """Maximise the likelihood of the pages' labels, by Adam over forward-backward sums.

    Pages are padded to one length, so that a step handles a place of all pages.
    """
    number = {f: i for i, f in enumerate(sorted({f for page in pages for block in page for f in block.features}))}
    count, length = len(pages), max(map(len, pages))
    rows, columns = np.array([(p * length + i, number[f]) for p, page in enumerate(pages) for i, block in enumerate(page)
                              for f in block.features]).T
    truth, real = np.zeros((count, length)), np.zeros((count, length), bool)
    for p, page in enumerate(pages):
        truth[p, :len(page)], real[p, :len(page)] = [block.main for block in page], True
    weights = np.zeros(len(number) + 5)  # features, start, changes
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, rounds + 1):
        score = np.zeros((count, length, 2))
        score[:, :, 1] = np.bincount(rows, weights[columns], count * length).reshape(count, length)
        score[:, 0, 1] += weights[-5]
        changes = weights[-4:].reshape(2, 2)
        ahead, behind = score.copy(), np.zeros_like(score)
        for i in range(1, length):
            ahead[:, i] += np.logaddexp(ahead[:, i - 1, :1] + changes[0], ahead[:, i - 1, 1:] + changes[1])
            ahead[:, i] = np.where(real[:, i, None], ahead[:, i], ahead[:, i - 1])
        for i in range(length - 2, -1, -1):
            next_ = score[:, i + 1] + behind[:, i + 1]
            step_back = np.logaddexp(changes[:, 0] + next_[:, :1], changes[:, 1] + next_[:, 1:])
            behind[:, i] = np.where(real[:, i + 1, None], step_back, 0)
        total = np.logaddexp(ahead[:, -1, 0], ahead[:, -1, 1])
        wrong = np.where(real, np.exp(ahead[:, :, 1] + behind[:, :, 1] - total[:, None]) - truth, 0)
        gradient = np.zeros_like(weights)
        gradient[:-5] = np.bincount(columns, wrong.ravel()[rows], len(number))
        gradient[-5] = wrong[:, 0].sum()
        pairs = real[:, 1:]
        for a in (0, 1):
            for b in (0, 1):
                chance = np.exp(ahead[:, :-1, a] + changes[a, b] + score[:, 1:, b] + behind[:, 1:, b] - total[:, None])
                seen = (truth[:, :-1] == a) & (truth[:, 1:] == b)
                gradient[-4 + 2 * a + b] = ((chance - seen) * pairs).sum()
        gradient = gradient / count + decay * weights
        mean += 0.1 * (gradient - mean)
        square += 0.01 * (gradient ** 2 - square)
        weights -= rate * mean / (1 - 0.9 ** step) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return Chain({f: float(weights[i]) for f, i in number.items()}, float(weights[-5]), weights[-4:].reshape(2, 2))


def main_text(page: str | None, chain: Chain) -> str:
    found = blocks(page or "")
    return "\n\n".join(block.text for block, main in zip(found, chain.label(found)) if main)


def extract_main_text(pages: DataFrame, chain: Chain, *, source: str = "html", text: str = "text") -> DataFrame:
    """``pages`` with the article's blocks in ``text``, in place of ``source`` and of any column of that name.

    Blocks stand in page order with an empty line between them; white space
    within a block is one space, and character references are decoded. Null
    and empty pages, and pages without an article, give an empty text.
    """
    shared = pages.sparkSession.sparkContext.broadcast(chain)  # a few hundred weights

    @F.pandas_udf("string")
    def extracted(column: pd.Series) -> pd.Series:
        return column.map(lambda page: main_text(page, shared.value))

    return pages.withColumn(text, extracted(source)).drop(*{source} - {text})


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every crawled page."""
    chain = fit_chain([blocks(page) for page in labelled_pages()])
    pages = table(spark, tables_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages, chain).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
