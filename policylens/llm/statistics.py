"""Counts that describe the shape of a text, for many texts at once."""

from __future__ import annotations

import numpy as np

from policylens.llm.text import SPACED, Block, hash_spans, spans, totals, windows, words

_bytes = np.arange(256)
#: Characters counted as symbols.
SYMBOLS = np.isin(_bytes, list(b"#*$%&|<>"))
_UPPER = (_bytes >= 0x41) & (_bytes <= 0x5A)
_LOWER = (_bytes >= 0x61) & (_bytes <= 0x7A)
_DIGIT = (_bytes >= 0x30) & (_bytes <= 0x39)
_FIRST = (_bytes & 0xC0) != 0x80

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
FEATURES = ("log_words", "word_length", "symbol_share", "repeat_share", "dup_line_share", "upper_share", "digit_share",
            "exclaim_share", "bar_share", "distinct_share", "same_next_share", "line_words", "beyond_ascii_share", "stop_share")


def _repeated(keys: np.ndarray, of: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each key occurs before it in the same text, and whether it occurs there
    twice or more."""
    order = np.lexsort((keys, of))
    same = np.zeros(len(keys) + 1, bool)
    same[1:-1] = (keys[order][1:] == keys[order][:-1]) & (of[order][1:] == of[order][:-1])
    before, often = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    before[order], often[order] = same[:-1], same[:-1] | same[1:]
    return before, often


def counts(block: Block) -> dict[str, np.ndarray]:
    """By text: words that end at ASCII white space, their code points, symbols, lines
    with a word that repeat an earlier line, and words inside any three-word window that
    occurs at least twice; and the features in ``FEATURES``."""
    n = len(block.offsets) - 1
    if len(block.data) == 0:
        return {name: np.zeros(n, np.int64) for name in COUNTS} | {name: np.zeros(n) for name in FEATURES}
    data, offsets = block.data, block.offsets
    found = words(block, SPACED, fold=False)
    texts = np.repeat(np.arange(n), found.counts)

    def per_byte(mask: np.ndarray) -> np.ndarray:
        return totals(mask, offsets)

    member = SPACED[data]

    runs, of = windows(found, 3)
    full = found.counts[of] >= 3
    _, often = _repeated(runs[full], of[full])
    inside = np.zeros(len(texts) + 3, np.int64)
    heads = np.flatnonzero(np.arange(len(texts)) + 3 <= found.first[1:][texts])[often]
    np.add.at(inside, heads, 1)
    np.add.at(inside, heads + 3, -1)
    repeats = totals(np.cumsum(inside)[:len(texts)] > 0, found.first)

    starts, ends = spans(data != 0x0A, offsets)
    line_text = np.searchsorted(offsets, starts, "right") - 1
    marks = np.concatenate([[0], np.cumsum(member)])
    worded = marks[ends] > marks[starts]
    starts, ends, line_text = starts[worded], ends[worded], line_text[worded]
    before, _ = _repeated(hash_spans(data, starts, ends), line_text)
    lines = np.bincount(line_text, minlength=n)
    dup_lines = np.bincount(line_text[before], minlength=n)

    again, _ = _repeated(found.hashes, texts)
    next_same = np.zeros(len(texts), bool)
    next_same[:-1] = (found.hashes[1:] == found.hashes[:-1]) & (texts[1:] == texts[:-1])
    n_words, chars, symbols = found.counts, per_byte(member & _FIRST[data]), per_byte(SYMBOLS[data])
    w, c = np.maximum(n_words, 1), np.maximum(chars, 1)
    letters = np.maximum(per_byte(_UPPER[data]) + per_byte(_LOWER[data]), 1)
    return {
        "n_words": n_words, "word_chars": chars, "n_symbols": symbols, "n_dup_lines": dup_lines, "n_repeat_words": repeats,
        "log_words": np.log1p(n_words), "word_length": chars / w, "symbol_share": symbols / c, "repeat_share": repeats / w,
        "dup_line_share": dup_lines / np.maximum(lines, 1), "upper_share": per_byte(_UPPER[data]) / letters,
        "digit_share": per_byte(_DIGIT[data]) / c, "exclaim_share": per_byte(data == 0x21) / w, "bar_share": per_byte(data == 0x7C) / w,
        "distinct_share": 1 - totals(again, found.first) / w, "same_next_share": totals(next_same, found.first) / w,
        "line_words": n_words / np.maximum(lines, 1), "beyond_ascii_share": per_byte((data >= 0x80) & _FIRST[data]) / c,
        "stop_share": per_byte(data == 0x2E) / w,
    }


def feature_rows(found: dict[str, np.ndarray]) -> np.ndarray:
    return np.column_stack([found[name] for name in FEATURES])
