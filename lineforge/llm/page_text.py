"""The main text of web pages: a conditional random field over the blocks of each page."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<svg(?:\s(?:\"[^\"]*\"|'[^']*'|[^\"'>])*)?/>"
    r"|<(?P<raw>script|style|noscript|template|iframe|svg|title|textarea|select)(?=[\s/>]|\Z)"
    r".*?(?:</(?P=raw)\s*>|\Z)"
    r"|<[!?][^>]*(?:>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<rest>(?:\"[^\"]*\"|'[^']*'|[^\"'>])*)(?:>|\Z)",
    re.IGNORECASE | re.DOTALL,
)
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_NAME_WORD = re.compile(r"[a-z]+")
# Tags inside a line of text; all others begin a new block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base col embed hr input link meta param source track".split())
# An open tag of these kinds ends where the next one of its group begins.
_CLOSES = {t: g for g in (("p",), ("li",), ("dt", "dd"), ("tr",), ("td", "th"), ("option",)) for t in g}


@dataclass
class Block:
    """A run of text that no block tag interrupts, and what stands around it."""

    text: str
    path: tuple[str, ...]
    linked: int


def blocks_of(html: str | None) -> list[Block]:
    """The leaf blocks of a page in order, character references decoded and white space joined.

    Copes with unclosed and stray tags and with pages cut off anywhere.
    """
    blocks: list[Block] = []
    stack: list[tuple[str, str]] = [("html", "html")]
    parts: list[str] = []
    linked, link_open = 0, False

    def flush() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(parts)).split())
        if text:
            blocks.append(Block(text, tuple(label for _, label in stack), linked))
        parts.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        parts.append(text)
        linked += len(text) * link_open

    html, at = html or "", 0
    for found in _TOKEN.finditer(html):
        add(html[at : found.start()])
        at = found.end()
        tag = (found["tag"] or "").lower()
        if not tag:
            continue
        if tag in INLINE:
            if tag == "a":
                link_open = not found["end"]
            elif tag in ("br", "img", "wbr"):
                parts.append(" ")
            continue
        flush()
        link_open = False
        if found["end"]:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == tag), 0)
            if depth:
                del stack[depth:]
        elif tag not in VOID:
            if tag in _CLOSES or stack[-1][0] == "p":
                group = _CLOSES.get(tag, ("p",))
                if stack[-1][0] in group or stack[-1][0] == "p":
                    stack.pop()
            names = " ".join("".join(x) for x in _NAMED.findall(found["rest"])).lower()
            stack.append((tag, f"{tag} {names}"))
    add(html[at:])
    flush()
    return blocks


def features(blocks: list[Block]) -> list[list[str]]:
    """Names of the features of each block: tags and names around it, and what its text is like."""
    rows = []
    for i, block in enumerate(blocks):
        found = {"always", "own " + block.path[-1].split(" ")[0]}
        for label in block.path:
            tag, *names = _NAME_WORD.findall(label) or [""]
            found.add("in " + tag)
            found.update("named " + n.rstrip("s") for n in names)
        text, size = block.text, len(block.text)
        words = text.count(" ") + 1
        found.add(f"words {min(words.bit_length(), 7)}")
        found.add(f"linked {round(4 * min(block.linked / size, 1))}")
        if text[-1] in ".!?…。\"'»”":
            found.add("ends a sentence")
        if "©" in text:
            found.add("copyright")
        if i == 0 or i == len(blocks) - 1:
            found.add("at the edge")
        rows.append(sorted(found))
    return rows


@dataclass(frozen=True)
class PageModel:
    """A linear-chain conditional random field with the labels 0 (around) and 1 (main text)."""

    numbers: dict[str, int]
    weights: np.ndarray
    steps: np.ndarray

    def scores(self, rows: list[list[str]]) -> np.ndarray:
        known = self.numbers
        return np.array([self.weights[[known[f] for f in r if f in known]].sum(axis=0) for r in rows])

    def decode(self, blocks: list[Block]) -> list[int]:
        """The most probable labels of all blocks together (Viterbi)."""
        if not blocks:
            return []
        (a, b), (c, d) = self.steps.tolist()
        (zero, one), *rest = self.scores(features(blocks)).tolist()
        back = []
        for own_zero, own_one in rest:
            back.append((zero + a < one + c, zero + b < one + d))
            zero, one = max(zero + a, one + c) + own_zero, max(zero + b, one + d) + own_one
        labels = [int(one > zero)]
        for choice in reversed(back):
            labels.append(int(choice[labels[-1]]))
        return labels[::-1]

    def main_text(self, html: str | None) -> str:
        blocks = blocks_of(html)
        return "\n\n".join(b.text for b, keep in zip(blocks, self.decode(blocks), strict=True) if keep)


def fit_pages(pages: list[tuple[str, list[int]]], rounds: int = 60, penalty: float = 1e-3) -> PageModel:
    """Fit to labelled pages by gradient ascent on the likelihood of their label sequences."""
    data = []
    numbers: dict[str, int] = {}
    for html, labels in pages:
        rows = features(blocks_of(html))
        if len(rows) != len(labels):
            raise ValueError(f"{len(labels)} labels for {len(rows)} blocks: {html[:200]}")
        data.append(([[numbers.setdefault(f, len(numbers)) for f in r] for r in rows], labels))
    weights, steps = np.zeros((len(numbers), 2)), np.zeros((2, 2))
    seen, seen_steps = np.full_like(weights, 1e-6), np.full_like(steps, 1e-6)
    for _ in range(rounds):
        slope, slope_steps = -penalty * len(data) * weights, -penalty * len(data) * steps
        for rows, labels in data:
            own = np.array([weights[r].sum(axis=0) for r in rows])
            ahead, behind = own.copy(), np.zeros_like(own)
            for t in range(1, len(own)):
                ahead[t] += np.logaddexp(*(ahead[t - 1][:, None] + steps))
            for t in range(len(own) - 2, -1, -1):
                behind[t] = np.logaddexp(*(steps + own[t + 1] + behind[t + 1]).T)
            whole = np.logaddexp(*ahead[-1])
            wrong = np.eye(2)[labels] - np.exp(ahead + behind - whole)
            for r, w in zip(rows, wrong, strict=True):
                slope[r] += w
            for t in range(1, len(own)):
                slope_steps[labels[t - 1], labels[t]] += 1
                slope_steps -= np.exp(ahead[t - 1][:, None] + steps + own[t] + behind[t] - whole)
        seen += slope**2
        seen_steps += slope_steps**2
        weights += 0.5 * slope / np.sqrt(seen)
        steps += 0.5 * slope_steps / np.sqrt(seen_steps)
    return PageModel(numbers, weights, steps)


@lru_cache(maxsize=1)
def default_model() -> PageModel:
    """The model fitted to the labelled pages of :mod:`lineforge.llm.page_samples`."""
    from lineforge.llm.page_samples import labelled_pages

    return fit_pages(labelled_pages())


def extract_pages(pages: DataFrame, model: PageModel | None = None) -> DataFrame:
    """``(page_id, url, text, n_chars)`` for every row of ``pages``.

    ``pages`` needs ``page_id`` (bigint), ``url`` and ``html``; other columns are not read.
    ``text`` holds the blocks of the main text in page order, an empty line between them, and is
    empty for null and empty pages; ``n_chars`` counts its code points.
    """
    model = model or default_model()

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [model.main_text(h) for h in batch["html"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch["page_id"], batch["url"], pa.array(texts, pa.string()),
                 pa.array(map(len, texts), pa.int64())],
                ["page_id", "url", "text", "n_chars"],
            )

    return pages.select(F.col("page_id").cast("bigint"), "url", "html").mapInArrow(
        extract, "page_id bigint, url string, text string, n_chars bigint"
    )
