"""Collocations against counting every phrase of small made-up texts."""

import collections
import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from policylens.llm.collocations import add_up, collocations, shard_parts


def brute_force(rows, top, min_count, inside):
    counts, totals = collections.Counter(), collections.Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", text):
            words = re.findall("[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts.update((lang, *words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1))
    longer = collections.defaultdict(int)
    for (lang, *words), n in counts.items():
        if len(words) == 3 and n >= min_count:
            for inner in (words[:2], words[1:]):
                longer[lang, *inner] = max(longer[lang, *inner], n)
    found = collections.defaultdict(list)
    for (lang, *words), a in counts.items():
        if len(words) < 2 or a < min_count:
            continue
        cuts = []
        for k in range(1, len(words)):
            left, right = counts[lang, *words[:k]], counts[lang, *words[k:]]
            cuts.append((1000000 * a * a // (left * right), k, left, right))
        score, _, left, right = min(cuts)
        if len(words) == 3 or 100 * longer[lang, *words] < inside * a:
            found[lang].append((-score, -a, " ".join(words).encode(), left, right))
    return {(lang, rank, phrase.decode(), -a, left, right, totals[lang], -score) for lang, rows in found.items()
            for rank, (score, a, phrase, left, right) in enumerate(sorted(rows)[:top], start=1)}


def invented_rows(n):
    pick = random.Random(5)
    words = ["New", "york", "Ünder", "naïve", "a", "b", "東", "x" * 90, *(f"w{k}" for k in range(12))]
    gaps = [" ", " ", " ", "  ", "\t", ", ", ".\n", " ", "\r"]
    rows = [(pick.choice(["en", "de", None, "und"]), "".join(pick.choice(words) + pick.choice(gaps) for _ in range(pick.randint(0, 60)))) for _ in range(n)]
    return [*rows, *rows[:20], ("en", None), ("en", ""), (None, None), ("fr", " \t "), ("fr", "one two")]


@pytest.mark.parametrize(("top", "bits"), [(2000, 64), (15, 64), (2000, 22)])
def test_collocations_match_brute_force(spark, top, bits):
    rows = invented_rows(250)
    docs = spark.createDataFrame([(lang, text, 1) for lang, text in rows], "lang string, text string, a int").repartition(7)
    got = collocations(docs, top=top, min_count=5, bits=bits)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert {tuple(r) for r in got.collect()} == brute_force(rows, top, 5, 50)


def test_no_documents_have_no_collocations(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string")).count() == 0


def test_a_shard_is_added_up_in_little_memory():
    pick = np.random.default_rng(3)
    keys, size = np.arange(500), 200_000
    chunks = [[pick.integers(0, 2**63, size).astype(np.uint64) * np.uint64(2), *(pick.integers(0, 500, size).astype(np.uint32) for _ in range(3)), np.ones(size, np.uint32)]
              for _ in range(4)]
    chunks[3] = [column.copy() for column in chunks[0]]
    want = set(chunks[0][0].tolist())
    shard = pa.Table.from_batches([shard_parts(keys, chunk, 1) for chunk in chunks])
    tracemalloc.start()
    found = add_up(shard, 2)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found.num_rows == len(want) and set(found["a"].to_pylist()) == {2}
    assert peak < 20 * 4 * size  # less than the entries themselves take
