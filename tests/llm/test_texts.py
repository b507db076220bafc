"""Classifiers on held-out rows, token formats by round trip, surrogates and page text."""

import ipaddress
import math
import random
import unicodedata
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from policylens.llm import layouts, pages, planes, quality, rollups, rules, segmentations, surrogates, toxicity
from policylens.llm.text import U, blocks, scramble
from policylens.llm.tokens import tokenizer_file

#: Made up for the tests: white space, contractions, other scripts, special tokens.
ODD = [None, "", " ", "a ", "  a  b\n\n c\t d", "don't 'tis we'll've", "<|endoftext|> hi", "日本語 テスト!! 🎉", " 12ab 3.4,5%%% ###", "\r\n \r\n x", "x" * 3000]


@pytest.fixture(scope="module")
def judged(spark):
    """Invented texts: those with "zork" are toxic, those full of symbols are poor."""
    pick = random.Random(1)
    rows = []
    for i in range(900):
        toxic, good = int(pick.random() < 0.3), int(pick.random() < 0.7)
        words = [f"w{pick.randrange(300)}" for _ in range(pick.randint(60, 120))]
        if toxic:
            words[pick.randrange(60)] = "zork"
        rows.append((i, (" " if good else "### $$ ").join(words), toxic, good))
    rows += [(1000 + k, t, None, None) for k, t in enumerate(ODD)]
    rows += [(2000 + k, rows[k][1], None, None) for k in range(600)]
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int, quality int").cache()


@pytest.mark.parametrize("score, label", [(toxicity.toxicity_scores, "toxic"), (quality.quality_scores, "quality")])
def test_held_out_accuracy(judged, score, label):
    known = judged.where("toxic is not null")
    got = score(judged.select("doc_id", "text"), known.select("doc_id", "toxic", "quality"), F.col("doc_id") % 3 != 0)
    assert got.count() == judged.count() and got.where("score between 0 and 1").count() == judged.count()
    right = got.join(known, "doc_id").where("doc_id % 3 = 0").agg(F.avg(((F.col("score") >= 0.5).cast("int") == F.col(label)).cast("double"))).first()[0]
    assert right > 0.9


@pytest.mark.parametrize("labels", [[], [(77, 1)]])
def test_nothing_is_toxic_without_usable_labels(spark, tmp_path, labels):
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    docs = spark.createDataFrame([(1, "plain words"), (2, None)], "doc_id long, text string")
    assert corpus_pipeline.drop_toxic(spark, docs, str(tmp_path)).count() == 2


def test_quality_is_learnt_when_all_texts_have_labels(judged):
    known = judged.where("quality is not null")
    got = quality.quality_scores(known.select("doc_id", "text"), known.select("doc_id", "quality"), F.lit(True)).join(known, "doc_id")
    assert got.agg(F.avg(((F.col("score") >= 0.5).cast("int") == F.col("quality")).cast("double"))).first()[0] > 0.9


def test_rules_keep_good_texts(judged):
    got = {r.doc_id: r for r in rules.quality_rules(judged.select("doc_id", "text"), judged.select("doc_id", "quality")).collect()}
    known = judged.where("quality is not null").collect()
    assert sum(got[r.doc_id].kept == bool(r.quality) for r in known) > 0.95 * len(known)
    assert all(got[1000 + k].base_failed and not got[1000 + k].kept for k in range(len(ODD)))


def test_trees_follow_their_directions():
    pick = np.random.default_rng(0)
    x = pick.random((2000, 2))
    y = ((x[:, 0] + 0.3 * np.sin(9 * x[:, 0]) + pick.normal(0, 0.2, 2000)) > 0.5).astype(int)
    trees = rules.grow_trees(x, y, np.array([1, 0]))
    line = np.column_stack([np.linspace(0, 1, 200), np.full(200, 0.4)])
    assert (np.diff(trees.scores(line)) >= -1e-12).all()
    assert ((trees.scores(x) >= 0.5) == y).mean() > 0.8


@pytest.mark.parametrize("bits", [False, True])
def test_token_ids_come_back(spark, tmp_path, bits):
    docs = spark.createDataFrame([(9 - k, t) for k, t in enumerate(ODD)], "doc_id long, text string")
    planes.write_token_ids(docs, str(tmp_path / "ids"), tokenizer_file(), 2, bits=bits)
    got = sorted(planes.read_token_ids(spark, str(tmp_path / "ids"), bits=bits).collect())
    coder, start = Tokenizer.from_file(tokenizer_file()), 0
    for row, text in zip(got, reversed(ODD), strict=True):
        ids = [*coder.encode(text or "", add_special_tokens=False).ids, 2]
        assert (row.start, row.n_tokens, row.ids, row.ids_crc32) == (start, len(ids), ids, zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_token_totals_follow_signed_batches(spark, tmp_path):
    def batch(*rows):
        return spark.createDataFrame(rows, "source string, lang string, tokenizer string, sign int, n_tokens long")

    path = str(tmp_path / "totals")
    assert rollups.current_totals(spark, path).collect() == []
    assert rollups.commit_batch(batch(("s", "en", "v1", 1, 10), ("s", "en", "v1", 1, 5), (None, "de", "v1", 1, 7)), path, "a")
    change = batch(("s", "en", "v1", -1, 10), ("s", "en", "v1", 1, 12), (None, "de", "v1", -1, 7))
    assert rollups.commit_batch(change, path, "b") and not rollups.commit_batch(change, path, "b")
    assert [tuple(r) for r in rollups.current_totals(spark, path).collect()] == [("s", "en", "v1", 2, 17)]
    (tmp_path / "totals" / "committed" / "b").unlink()  # as if it had stopped before the mark
    assert not rollups.commit_batch(change, path, "b")
    assert rollups.commit_batch(batch(("s", "en", "v1", -2, None), ("s", "en", "v1", 0, 3), ("s", "en", "v1", -1, 17)), path, "c")
    assert [tuple(r) for r in rollups.current_totals(spark, path).collect()] == [("s", "en", "v1", -1, 0)]
    assert rollups.commit_batch(batch(("s", "en", "v1", 1, 0)), path, "d") and rollups.current_totals(spark, path).count() == 0
    assert not rollups.commit_batch(batch(("s", "en", "v1", 1, 0)), path, "a")


def test_segmentations_are_distinct_and_decode(spark):
    docs = spark.createDataFrame(list(enumerate(ODD)), "doc_id long, text string")
    sampled = segmentations.sample_segmentations(docs, segmentations.piece_model(), k=3)
    for row in sampled.collect():
        assert len({tuple(s.ids) for s in row.samples}) == len(row.samples) and bool(row.samples) == bool(ODD[row.doc_id])
    each = sampled.select("doc_id", F.explode("samples.ids").alias("ids"))
    texts = segmentations.decode_segmentations(each, segmentations.piece_model()).collect()
    assert len(texts) > len(ODD) and all(row.text == ODD[row.doc_id] for row in texts)


def test_decoding_of_odd_ids(spark):
    # Made up for the test: no ids, a missing one, marks, ids beyond the vocabulary.
    rows = spark.createDataFrame([("a", None, 1), ("b", [], 2), ("b", [None, 0, 1, 2, 10**9, -1], 3)], "key string, ids array<int>, text int")
    got = segmentations.decode_segmentations(rows, segmentations.piece_model(), id_col="key").collect()
    assert sorted((r.key, r.text) for r in got) == [("a", None), ("b", ""), ("b", "")]
    assert segmentations.decode_segmentations(rows.where("false"), segmentations.piece_model(), id_col="key").count() == 0


def test_entities_are_those_of_the_whole_pattern():
    # Made up for the test: pieces of personal data in any order.
    parts = ["Mr", "Mrs. ", "Dr. ", "Anna Bell", "a@b.co", "@", "x.y+z", "@q.org", "+49 ", "(555) ", "123-4567", "555-", "12", "192.168.0.1", "v1.2.3.4", ".",
             "-", " ", "token=", "Secret: ", "password:", "api_key=", "abcdef12", "4111 1111 1111 1111", "123-45-6789", "é", "Prof", "\n", "ſecret=abcdefgh1"]
    pick = random.Random(1)
    for _ in range(20_000):
        text = "".join(pick.choices(parts, k=pick.randint(0, 9)))
        assert surrogates.entity_spans(text) == [(*m.span(m.lastgroup), m.lastgroup) for m in surrogates.ENTITIES.finditer(text)]


def test_inclusion_of_long_texts_is_usable():
    pick = random.Random(4)
    text = " ".join(pick.choice(["station", "morning", "under", "several", "windows"]) for _ in range(4000))
    vocabulary = segmentations.Vocabulary(segmentations.piece_model(), 2.0)
    for block in blocks(pa.array([text, "a"])):
        long, short = segmentations.sample_block(block, scramble(np.arange(1, 3, dtype=U)), 2, vocabulary)
        assert len(long) == 2 and all(math.isfinite(s[2]) and s[2] < -745 for s in long)
        assert short and all(-745 < s[2] <= 0 for s in short)
    got = segmentations.log_inclusion(np.array([-2.0, -2000.0, -1.0]), np.array([-1.0, 3.0, -np.inf]))
    assert np.allclose(got, [math.log(1 - math.exp(-math.exp(-1))), -2003, 0])


def test_samples_follow_their_probabilities():
    vocabulary, counts, chance, n = segmentations.Vocabulary(segmentations.piece_model(), 2.0), {}, {}, 0
    for block in blocks(pa.array(["in on"] * 8000)):
        size = len(block.offsets) - 1
        for samples in segmentations.sample_block(block, scramble(np.arange(n, n + size, dtype=U) + U(1)), 2, vocabulary):
            pair = tuple(tuple(s[0].tolist()) for s in samples)
            counts[pair] = counts.get(pair, 0) + 1
            chance |= {p: math.exp(s[1]) for p, s in zip(pair, samples, strict=True)}
        n += size
    for pair, seen in counts.items():
        assert abs(seen / n - chance[pair[0]] * chance[pair[1]] / (1 - chance[pair[0]])) < 0.02


def test_surrogates_keep_identity_and_form(spark):
    # All numbers, names and addresses are invented.
    texts = ["Call +1 (017) 555-7713 or 017-555-7713 and ann.34@mail7.example.com", "card 4111 1111 1111 1111 from 97.51.17.173", None, "", "plain words",
             'token = "04dbebab91ab85687d33eeaaf9ac699e1188f962" Frau Maria Rossi', "ann.34@mail7.example.com ann.35@mail7.example.com"]
    docs = spark.createDataFrame([(k, t, "kept") for k, t in enumerate(texts)], "doc_id long, text string, N_Entities string")
    got = [r for r in surrogates.with_surrogates(docs, b"key").orderBy("doc_id").collect()]
    assert [r.n_entities for r in got] == [3, 2, 0, 0, 0, 2, 2] and got[2].text is None and got[4].text == "plain words"
    for kind, old, new in (e for t in texts if t for e in surrogates.replace_entities(t, b"key")[1]):
        assert new != old and [c.isdigit() for c in new] == [c.isdigit() for c in old] if kind != "ip" else new != old
    assert got[6].text.split()[0] in got[0].text and len(set(got[6].text.split())) == 2
    assert surrogates.collisions(docs, b"key").count() == 0
    assert sorted(surrogates.permuted(b"k", "x", v, 50) for v in range(50)) == list(range(50))


@pytest.mark.parametrize("text, names", [
    # All persons are invented.
    ("Frau Maria Rossi called. Maria Rossi paid. Rossi left, ROSSI's bag stayed.", ["Maria Rossi", "Maria Rossi", "Rossi", "ROSSI"]),
    ("Written by John Smith.", ["John Smith"]),
    ("Smith slept.\nBy Quentin Smith, Oslo", ["Smith", "Quentin Smith"]),
    ("See you.\n\nBest regards,\nZelda Quorn\n", ["Zelda Quorn"]),
    ("Prof. Dr. Weber traf Anna von der Au. Webers Hut blieb.", ["Weber", "Anna von der Au", "Weber"]),
    ("Under the Apache License, by United Nations. Mark my words.", []),
])
def test_names_are_found_at_every_mention(text, names):
    new, found = surrogates.replace_entities(text, b"key")
    assert [old for _, old, _ in found] == names
    words = {}
    for _, old, fresh in found:
        for a, b in zip(old.lower().split(), fresh.lower().split(), strict=True):
            assert words.setdefault(a, b) == b and (a != b or a in ("von", "der"))
    assert not any(name in new for name in names)


def test_main_text_of_pages(spark):
    layout = '<body><div class="menu" data-main="0"><a href="/">{0}</a></div><div class="story" data-main="1"><h1>{0}</h1><p>{1}</p></div><div class="comments" data-main="0"><p>{1}</p></div></body>'
    annotated = spark.createDataFrame([(layout.format(f"Word {k}", "Some longer sentence of a page. " * (1 + k % 4)),) for k in range(60)], "html string")
    page = '<nav><a>x</a></nav><div class="menu"><a>Home</a></div><script>var t="</p>";</script><div class=story><h1>A &amp; B</h1><p>one<br>two <b>three</b>\n four<p>five.</div><div class="comments"><p>no</p>'
    rows = spark.createDataFrame([(1, "u", page, 0), (2, None, None, 0), (None, "u", "", 0)], "page_id long, url string, html string, text int")
    got = {r.page_id: (r.text, r.n_chars) for r in pages.extract_main_text(rows, annotated).collect()}
    assert got == {1: ("A & B\none two three four\nfive.", 30), 2: ("", 0), None: ("", 0)}


@pytest.mark.parametrize(("page", "text"), [
    ("<article><p>Main one.</p><aside><p>Related stories here</p></aside><p>Main two, which is somewhat longer.</p></article>", "Main one.\nMain two, which is somewhat longer."),
    ("<body><article><h1>Title</h1><p>All of the story is told here.</p></article><div class='zqx'><p>I liked this one.</p><p>So did I, very much.</p></div></body>",
     "Title\nAll of the story is told here."),
    ("<main><div class='vlkj'><p>First part of the text.</p><form><label>Mail</label><button>Send</button></form><p>Last part of the text.</p></div></main><div class='discussion'><p>Not true!</p></div>",
     "First part of the text.\nLast part of the text."),
])
def test_parts_that_do_not_belong_to_an_article(page, text, trained_field):
    assert pages.main_text(page, trained_field, {}) == text


@pytest.fixture(scope="module")
def trained_field():
    words = "The rate fell again in spring, and prices followed it down. Nobody was surprised by that. " * 4
    return pages.fit([layouts.lay_out(k, f"<p>{words}</p>") for k in range(400)])


@pytest.mark.parametrize("name", ["王小明", "Παπαδόπουλος", "Łęska", "김민준", "Дмитрий", "محمد", "Ng"])
def test_names_of_every_script_are_replaced_in_it(name):
    """Invented mentions of common names."""
    text, found = surrogates.replace_entities(f"Dr. {name} called.", b"k" * 32)
    (kind, original, new), = found
    assert (kind, original) == ("person", name) and text == f"Dr. {new} called."
    script = {unicodedata.name(c).split()[0] for c in name}
    assert {unicodedata.name(c).split()[0] for c in new} == script and sum(a != b for a, b in zip(name, new, strict=True)) >= len(name) // 2


def test_addresses_stay_private_or_public_and_versions_stay():
    own = {a: surrogates.surrogate("ip", a, b"k" * 32) for a in ("192.168.0.1", "192.168.7.9", "10.1.2.3", "172.20.1.1", "127.0.0.1", "8.8.8.8", "8.8.4.4")}
    for old, new in own.items():
        assert old != new and ipaddress.ip_address(old).is_private == ipaddress.ip_address(new).is_private, (old, new)
    assert own["192.168.0.1"].startswith("192.168.") and len(set(own.values())) == len(own)
    assert surrogates.replace_entities("version 1.2.3.4 and v1.2.3.5", b"k" * 32) == ("version 1.2.3.4 and v1.2.3.5", [])
