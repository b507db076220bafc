"""Main text of web pages, by a linear-chain conditional random field.

A page is cut into leaf blocks: stretches of text between the tags that end a line.  Each
block is described by its ancestors' tags, classes and ids and by its own text.  The field
weighs these descriptions and the step from one block to the next, and Viterbi decoding
finds the likeliest labelling of the whole page.
"""

from __future__ import annotations

import html
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SIZE = 1 << 14
MAX_TRAINING_PAGES = 2_000
#: Marks what annotated pages hold as main text (1) or not (0), down to the next mark.
MARK = "data-main"

_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|iframe|title|select|textarea)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')?+)*+)(?:>|\Z)|<[!?/][^>]*+(?:>|\Z)", re.S | re.I)
_NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_MARKED = re.compile(MARK + r"=\"?([01])")
#: Tags that stand inside a line of text.
_INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_ENDS = {"li": ("li",), "td": ("td", "th"), "th": ("td", "th"), "tr": ("tr", "td", "th"), "dd": ("dd", "dt"), "dt": ("dd", "dt"), "option": ("option",)}


@dataclass
class Leaf:
    text: str
    path: tuple[str, ...]
    linked: int
    main: int


def leaves(page: str) -> list[Leaf]:
    """The page's blocks with text, in order.  Character references are decoded and white
    space becomes single spaces.  Unclosed and misplaced tags are tolerated."""
    stack: list[tuple[str, tuple[str, ...], int]] = [("", (), 0)]
    out: list[Leaf] = []
    parts: list[str] = []
    done = linked = anchor = 0

    def flush() -> None:
        nonlocal linked, anchor
        if parts:
            text = " ".join(html.unescape("".join(parts)).split())
            if text:
                out.append(Leaf(text, stack[-1][1], linked, stack[-1][2]))
            parts.clear()
        linked = 0

    for match in _TAG.finditer(page):
        if match.start() > done:
            parts.append(page[done:match.start()])
            linked += anchor * (match.start() - done)
        done = match.end()
        if not match[3]:
            continue
        tag = match[3].lower()
        if tag in _INLINE:
            if tag == "br":
                parts.append(" ")
            elif tag == "a":
                anchor = 0 if match[2] else 1
            continue
        flush()
        if match[2]:
            for k in range(len(stack) - 1, 0, -1):
                if stack[k][0] == tag:
                    del stack[k:]
                    break
            continue
        if tag in _VOID:
            continue
        if stack[-1][0] == "p" or stack[-1][0] in _ENDS.get(tag, ()):
            stack.pop()
        named = [w for m in _NAMED.finditer(match[4]) for w in re.findall(r"[a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", " ", m[1] or m[2] or m[3] or "").lower())]
        marked = _MARKED.search(match[4])
        stack.append((tag, (*stack[-1][1], tag, *("." + w for w in named)), int(marked[1]) if marked else stack[-1][2]))
    parts.append(page[done:])
    flush()
    # Whatever the author calls the rest: where a page names its article, the rest is outside.
    within = [not {"article", "main"}.isdisjoint(leaf.path) for leaf in out]
    if any(within):
        for leaf, inside in zip(out, within, strict=True):
            leaf.path = (*leaf.path, ".=inside" if inside else ".=outside")
    return out


def _hashed(name: str) -> int:
    return zlib.crc32(name.encode()) % SIZE


def path_features(path: tuple[str, ...]) -> list[int]:
    tags = [p for p in path if p[0] != "."]
    return [_hashed("up " + p) for p in set(path)] + [_hashed("in " + " ".join(tags[-1:])), _hashed("in " + " ".join(tags[-2:]))]


def text_features(leaf: Leaf) -> list[int]:
    n = len(leaf.text)
    words = leaf.text.count(" ") + 1
    return [_hashed(f"words {min(words, 64).bit_length()}"), _hashed(f"linked {min(4, 4 * leaf.linked // max(n, 1))}"),
            _hashed(f"end {leaf.text[-1] in '.!?:…'}"), _hashed(f"sign {'©' in leaf.text}"), _hashed("any")]


@dataclass
class Field:
    """Weights of label 1 against 0 by feature, and of each step between labels."""

    weights: np.ndarray
    steps: np.ndarray


def fit(pages: list[str], passes: int = 8, rate: float = 0.3) -> Field:
    """Maximise the likelihood of annotated pages' labels by gradient steps, one page at a
    time.  Without pages every block counts as main text."""
    field, seen = Field(np.zeros(SIZE), np.zeros((2, 2))), np.ones(SIZE)
    rows = []
    for page in pages:
        if found := leaves(page):
            rows.append(([np.array(path_features(x.path) + text_features(x)) for x in found], np.array([x.main for x in found])))
    for turn in range(passes):
        for k in np.random.default_rng(turn).permutation(len(rows)):
            features, labels = rows[k]
            n = len(labels)
            scores = np.zeros((n, 2))
            scores[:, 1] = [field.weights[f].sum() for f in features]
            ahead, back = scores.copy(), np.zeros((n, 2))
            for i in range(1, n):
                ahead[i] += np.logaddexp(ahead[i - 1][0] + field.steps[0], ahead[i - 1][1] + field.steps[1])
            for i in range(n - 2, -1, -1):
                following = scores[i + 1] + back[i + 1]
                back[i] = np.logaddexp(field.steps[:, 0] + following[0], field.steps[:, 1] + following[1])
            total = np.logaddexp(*ahead[-1])
            chance = np.exp(ahead[:, 1] + back[:, 1] - total)
            pairs = np.exp(ahead[:-1, :, None] + field.steps + (scores + back)[1:, None, :] - total)
            np.add.at(pairs, (np.arange(n - 1), labels[:-1], labels[1:]), -1)
            field.steps -= rate / (1 + turn) * np.clip(pairs.sum(0), -1, 1) * 0.3
            for f, gap in zip(features, labels - chance, strict=True):
                seen[f] += gap * gap
                field.weights[f] += rate * gap / np.sqrt(seen[f])
            field.weights *= 0.9999
    if not rows:
        field.weights[_hashed("any")] = 1.0
    return field


def main_text(page: str, field: Field, known: dict[tuple[str, ...], float]) -> str:
    """Blocks labelled 1 by Viterbi decoding, one a line.  ``known`` keeps the scores of
    paths met before."""
    found = leaves(page)
    if not found:
        return ""
    steps, back = field.steps.tolist(), []
    zero = one = 0.0
    for i, leaf in enumerate(found):
        if (score := known.get(leaf.path)) is None:
            score = known[leaf.path] = float(field.weights[path_features(leaf.path)].sum())
        score += float(field.weights[text_features(leaf)].sum())
        if not i:
            one = score
            continue
        to_zero, to_one = (zero + steps[0][0], one + steps[1][0]), (zero + steps[0][1], one + steps[1][1])
        back.append((to_zero[1] > to_zero[0], to_one[1] > to_one[0]))
        zero, one = max(to_zero), max(to_one) + score
    label, kept = one > zero, []
    for i in range(len(found) - 1, -1, -1):
        if label:
            kept.append(found[i].text)
        if i:
            label = back[i - 1][label]
    return "\n".join(reversed(kept))


def extract_main_text(pages: DataFrame, annotated: DataFrame, max_pages: int = MAX_TRAINING_PAGES) -> DataFrame:
    """Per row of ``pages``: ``page_id``, ``url``, ``text`` (the main text, one block a
    line) and ``n_chars``.

    ``annotated`` has pages (column ``html``) whose elements carry the ``data-main`` mark;
    at most ``max_pages`` are used.  Null and empty pages have an empty text; other columns
    are ignored.
    """
    field = pages.sparkSession.sparkContext.broadcast(fit([r.html for r in annotated.where("html is not null").select("html").limit(max_pages).collect()]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[tuple[str, ...], float] = {}
        for batch in batches:
            texts = []
            for page in batch.column("html"):
                if len(known) > 100_000:
                    known.clear()
                texts.append(main_text(page.as_py() or "", field.value, known))
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(list(map(len, texts)), pa.int64())],
                                             ["page_id", "url", "text", "n_chars"])

    rows = pages.select("page_id", "url", F.col("html"))
    kind = pages.schema["page_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"page_id {kind}, url string, text string, n_chars long")
