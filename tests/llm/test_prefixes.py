"""The prefix trie of small conversations, made up for the test, against a plain one."""

import collections
import hashlib
import random

import pytest

from policylens.llm.prefixes import digests_of_ends, prefix_trie


def brute_force(rows, everyone):
    talks = {c: [] for c in everyone}
    for conv, turn, role, text in sorted((r for r in rows if r[0] is not None), key=lambda r: (r[1] is not None, r[1] or 0)):
        talks.setdefault(conv, []).append((role or "", text or ""))
    members = collections.defaultdict(set)
    for conv, said in talks.items():
        for d in range(len(said) + 1):
            members[tuple(said[:d])].add(conv)
    found = set()
    for node, convs in members.items():
        below = [n for n in members if n[:len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(len(m) == len(n) + 1 and m[:len(n)] == n for m in below)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n)
        ends = ",".join(str(c) for c in sorted(convs) if len(talks[c]) == len(node))
        found.add((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(children), len(leaves), saved,
                   hashlib.sha256(ends.encode()).hexdigest()))
    return found


def invented_talks():
    pick = random.Random(11)
    turns = [("user", "Hi"), ("assistant", "Hello"), (None, "Hi"), ("user", None), ("user", ""), ("userH", "i"), ("user", "Größe")]
    rows = []
    for conv in range(60):
        steps = pick.choice([0, 1, 2, 3, 4, 5, 9, 20])
        start = pick.choice([[], turns[:3], turns[:2], [turns[0]] * 9])
        said = start + [pick.choice(turns) for _ in range(steps)]
        rows += [(conv * 7919, None if k == 0 else 2 * k, *turn) for k, turn in enumerate(said)]
    rows += [(99999, k, "user", "x") for k in range(40)] + [(99998, k, "user", "x") for k in range(40)]
    return [*rows, (None, 0, "user", "lost")]


@pytest.mark.parametrize("width", [1, 3, 8])
def test_trie_matches_brute_force(spark, width):
    rows, quiet = invented_talks(), [(5,), (99999,), (-3,)]
    turns = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn int, role string, text string, path string").repartition(5)
    trie, ends = prefix_trie(turns, spark.createDataFrame(quiet, "conv_id long"), width)
    digests = {(r.conv_id, r.depth): r.ends_sha256 for r in digests_of_ends(ends).collect()}
    got = {(*r, digests.get((r.conv_id, r.depth), hashlib.sha256(b"").hexdigest())) for r in trie.collect()}
    assert got == brute_force(rows, [c for c, in quiet])
    assert ends.count() == len({r[0] for r in rows if r[0] is not None} | {c for c, in quiet})


def test_no_conversations(spark):
    trie, ends = prefix_trie(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert trie.count() == 0 and digests_of_ends(ends).count() == 0
