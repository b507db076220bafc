"""Near duplicates and benchmark matches against brute force on small texts."""

import collections
import random
import re

import pytest

import corpus_pipeline
from policylens.llm.components import components
from policylens.llm.decontaminate import benchmark_matches
from policylens.llm.overlap_join import near_duplicates

SPACED = re.compile(r"[^\x20\x09-\x0D]+")
PLAIN = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def brute_force_classes(rows):
    sets, parent = {}, {}
    for i, text in rows:
        w = SPACED.findall(lowered(text))
        sets[i], parent[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set(), i

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= 75 * len(sets[a] | sets[b]):
                x, y = sorted((root(a), root(b)))
                parent[y] = x
    return {i: (len(sets[i]), root(i)) for i in sets}


def invented_texts():
    """Made-up word sequences with copies, edited copies and odd rows."""
    pick = random.Random(3)
    words = [f"w{k}" for k in range(400)]
    texts = [None, "", " \t\n", "One", "one", "one two three", "ONE two\nthree", "é é é é é é é é", "x" * 5000]
    for _ in range(12):
        base = pick.choices(words, k=pick.randint(6, 120))
        for _ in range(pick.choice([1, 2, 14])):
            own = list(base)
            for _ in range(pick.randint(0, 3)):
                own[pick.randrange(len(own))] = pick.choice(words)
            texts.append(" ".join(own))
    return list(enumerate(texts, start=5))


@pytest.mark.parametrize("block_texts", [2048, 4])
def test_near_duplicates_match_brute_force(spark, block_texts):
    rows = invented_texts()
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, component_id int")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs, shards=3, block_texts=block_texts).collect()}
    assert got == brute_force_classes(rows)


def test_near_duplicates_of_nothing_and_of_null_ids(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    docs = spark.createDataFrame([(None, "a b c d e f"), (7, "a b c d e f"), (7, "a b c d e f")], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.component_id) for r in near_duplicates(docs).collect()) == [(0, 7), (7, 7), (7, 7)]


def test_one_row_of_each_class_stays_when_ids_repeat(spark):
    one, other = "a b c d e f", "u v w x y z"
    docs = spark.createDataFrame([(1, one), (3, one), (3, other), (3, other), (None, other), (4, "")], "doc_id long, text string")
    assert sorted(map(tuple, corpus_pipeline.drop_near_duplicates(spark, docs, "").collect())) == [(1, one), (3, other), (4, "")]


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(40)] + [(100, 101), (101, 100), (5, 5)], "a long, b long")
    got = dict(map(tuple, components(links).collect()))
    assert got == {k: 0 for k in range(41)} | {100: 100, 101: 100}


@pytest.mark.parametrize("pass_bytes", [1 << 20, 40])
def test_benchmark_matches_equal_brute_force(spark, pass_bytes):
    pick = random.Random(9)
    words = [f"{c}{k}" for c in "aé" for k in range(6)]
    items = [(k, " ".join(pick.choices(words, k=pick.choice([0, 1, 3, 13, 20])))) for k in range(8)] + [(None, "a1 é2"), (99, None)]
    texts = [None, "", "..."] + [" ".join(pick.choices(words, k=pick.randint(1, 60))) + ", " + pick.choice(items[:8])[1].upper() for _ in range(40)]
    windows = collections.defaultdict(set)
    for i, t in items:
        w = PLAIN.findall((t or "").encode().lower())
        for k in range(max(1, len(w) - 12) if w else 0):
            windows[tuple(w[k:k + 13])].add("null" if i is None else str(i))
    want = {}
    for i, t in enumerate(texts):
        w, hit, found = PLAIN.findall((t or "").encode().lower()), set(), set()
        for window, own in windows.items():
            for k in range(len(w) - len(window) + 1):
                if tuple(w[k:k + len(window)]) == window:
                    hit |= set(range(k, k + len(window)))
                    found |= own
        runs = [(0, 0, "", 0)]
        for j, item in items:
            v = PLAIN.findall((item or "").encode().lower())
            for a in range(len(w)):
                for b in range(len(v)):
                    n = 0
                    while a + n < len(w) and b + n < len(v) and w[a + n] == v[b + n]:
                        n += 1
                    if n >= min(13, len(v)):
                        runs.append((-n, a, "null" if j is None else str(j), b))
        length, *place = min(runs)
        want[i] = (len(w), len(hit), sorted(found), len(hit) > 0 and 20 * len(hit) >= len(w), -length, *(place if length else [None] * 3))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = benchmark_matches(docs, spark.createDataFrame(items, "item_id long, text string"), pass_bytes=pass_bytes)
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"], r.contaminated, r.longest, r.longest_start, r.longest_item, r.longest_item_start) for r in got.collect()} == want


def test_stages_keep_columns_that_have_their_helpers_names(spark, tmp_path):
    """Made-up documents whose columns are named like the helper columns of the stages."""
    clean = "Plain words about the weather in the north and what it did to the harvest of that year"
    rows = [(1, clean, 5, "k1", "r1", 7, "h1"), (2, clean, 5, "k2", "r2", 8, "h2"), (3, None, None, None, None, None, None), (4, "Write to anna.berg@example.com", 5, "k4", "r4", 9, "h4")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long, key string, row string, n_entities int, id string")
    spark.createDataFrame([(1, 0, 1)], "doc_id long, toxic int, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "n_chars", "key", "row", "n_entities", "id"], name
    found = {r.doc_id: r for r in docs.collect()}
    assert {k: tuple(r)[3:] for k, r in found.items()} == {r[0]: r[3:] for r in rows if r[0] != 2}
    assert found[1].text == clean and "anna.berg" not in found[4].text and found[4].n_chars == len(found[4].text)
    assert {r.doc_id for r in corpus_pipeline.segment(spark, docs, str(tmp_path)).collect()} == set(found)
