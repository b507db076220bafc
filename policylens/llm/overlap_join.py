"""Near-duplicate texts by the Jaccard similarity of their word shingles.

The join finds every pair of texts whose similarity reaches a threshold, and returns
the connected components of those links.  It is exact and has three steps.

1. *Shared shingles.*  Shingle hashes are dealt to shards, packed by the thousand.  A
   shard counts in how many different texts each shingle occurs and reports those
   found in two or more.  A text of n shingles can only have a partner if
   ceil(t n) of them are shared, which settles most texts at once.
2. *Neighbourhoods.*  Two partners share one of their rarest shingles (prefix
   filter, rarest first), so texts that meet in such a list are linked to its first
   text, and the components of these links are the groups to search.
3. *T-occurrence search.*  A text looks for partners in the inverted lists of its own
   shingles: a partner occurs in at least T of them.  The L longest lists are left out
   while the short ones are merged and counted; a text with at least T - L hits is
   looked up in the long lists by binary search (DivideSkip).

Large groups are searched in blocks.  Every block also gets a few common texts of its
group, which joins the main components of the blocks.  Texts outside a group's main
component are then searched against all its blocks, so no link is lost and the pairs
inside a main component are never listed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from policylens.config import cut_lineage
from policylens.llm.components import components
from policylens.llm.text import BASE, U, blocks, scramble, windows, with_id, words

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75
BLOCK_TEXTS = 2048
COMMON_TEXTS = 32
FLUSH_SHINGLES = 2_000_000


def needed(sizes: np.ndarray, percent: int) -> np.ndarray:
    """Fewest shared shingles that a text of each size has with any partner."""
    return -(-np.asarray(sizes, np.int64) * percent // 100)


def _sets(column: pa.Array, shingle_words: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """By block: its first row, each text's set size and set id, and all sets' codes
    one after another.  A code is a 56-bit hash; equal sets have equal ids."""
    for block in blocks(column):
        runs, of = windows(words(block), shingle_words)
        keys = np.unique((of.astype(U) << U(56)) | (runs >> U(8)))
        codes, n = keys & U((1 << 56) - 1), len(block.offsets) - 1
        sizes = np.bincount((keys >> U(56)).astype(np.int64), minlength=n)
        sums = np.zeros(len(codes) + 1, U)
        np.cumsum(scramble(codes + U(BASE)), out=sums[1:])
        ends = np.cumsum(sizes)
        ids = scramble(sums[ends] - sums[ends - sizes] + sizes.astype(U) * U(BASE))
        yield block.first, sizes, ids.view(np.int64), codes


def shingle_sets(docs: DataFrame, id_col: str, text_col: str, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Per row of ``docs``: the id, ``n_shingles`` and ``set_id``, equal for texts with
    the same set of shingles."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [(sizes, ids) for _, sizes, ids, _ in _sets(batch.column(1), shingle_words)]
            if parts:
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(np.concatenate([p[0] for p in parts]), pa.int64()), pa.array(np.concatenate([p[1] for p in parts]))],
                    ["id", "n_shingles", "set_id"])

    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(run, with_id(docs, id_col, "n_shingles long, set_id long"))


_PACKED = "sets binary, sizes binary, lengths binary, codes binary"


def _pack(sets: np.ndarray, sizes: np.ndarray, of: np.ndarray, *values: np.ndarray) -> list[bytes]:
    """Values in runs of the same text ``of`` as binary columns: the runs' set ids, set
    sizes and lengths, then the values."""
    heads = np.flatnonzero(np.diff(of, prepend=-1))
    lengths = np.diff(heads, append=len(of)).astype(np.int32)
    runs = of[heads]
    return [x.tobytes() for x in (sets[runs], sizes[runs].astype(np.int32), lengths, *values)]


def _unpack(table: pa.Table, name: str, kind: type) -> np.ndarray:
    return np.concatenate([np.frombuffer(x.as_py(), kind) for x in table.column(name)] or [np.zeros(0, kind)])


def _dealt_shingles(docs: DataFrame, text_col: str, shards: int, shingle_words: int) -> DataFrame:
    """Shingle codes by shard, one row for the thousands of texts of a flush.  A set
    that a task has met before is left out."""

    def rows(held: list) -> pa.RecordBatch:
        sizes, ids, codes = (np.concatenate(x) for x in zip(*held, strict=True))
        of = np.repeat(np.arange(len(sizes)), sizes)
        shard = ((codes >> U(32)) % U(shards)).astype(np.uint16 if shards < 65536 else np.int64)
        order = np.argsort(shard, kind="stable")
        of, low = of[order], codes[order].astype(np.uint32)
        cuts = np.searchsorted(shard[order], np.arange(shards + 1))
        out = [[s, *_pack(ids, sizes, of[a:b], low[a:b])] for s, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)) if b > a]
        return pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*out, strict=True)], ["shard", "sets", "sizes", "lengths", "codes"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        held, n = [], 0
        for batch in batches:
            for _, sizes, ids, codes in _sets(batch.column(0), shingle_words):
                fresh = np.zeros(len(ids), bool)
                for k, (i, size) in enumerate(zip(ids.tolist(), sizes.tolist(), strict=True)):
                    if size and i not in seen:
                        seen.add(i)
                        fresh[k] = True
                if fresh.any():
                    held.append((sizes[fresh], ids[fresh], codes[np.repeat(fresh, sizes)]))
                    n += len(held[-1][2])
                if n >= FLUSH_SHINGLES:
                    yield rows(held)
                    held, n = [], 0
        if held:
            yield rows(held)

    return docs.select(text_col).mapInArrow(run, f"shard long, {_PACKED}")


def _shared_shingles(dealt: DataFrame, owners: int) -> DataFrame:
    """Shingles found in two or more sets with their number of sets, packed again for
    the owners of the sets."""

    def run(table: pa.Table) -> pa.Table:
        sets, sizes, lengths = _unpack(table, "sets", np.int64), _unpack(table, "sizes", np.int32), _unpack(table, "lengths", np.int32)
        codes = _unpack(table, "codes", np.uint32)
        once = np.zeros(len(sets), bool)
        once[np.unique(sets, return_index=True)[1]] = True
        of = np.repeat(np.arange(len(sets), dtype=U), lengths)
        keep = np.repeat(once, lengths)
        keys = np.sort((codes[keep].astype(U) << U(32)) | of[keep])
        codes = (keys >> U(32)).astype(np.uint32)
        heads = np.flatnonzero(np.diff(codes.astype(np.int64), prepend=-1))
        counts = np.repeat(np.diff(heads, append=len(codes)), np.diff(heads, append=len(codes)))
        shared = counts > 1
        of, codes, counts = (keys[shared] & U(0xFFFFFFFF)).astype(np.int64), codes[shared], np.minimum(counts[shared], 65535).astype(np.uint16)
        owner = (sets.view(U) % U(owners)).astype(np.int64)[of]
        order = np.lexsort((of, owner))
        of, codes, counts, owner = of[order], codes[order], counts[order], owner[order]
        cuts = np.flatnonzero(np.diff(owner, prepend=-1, append=-1))
        shard = table.column("shard")[0].as_py()
        out = [[int(owner[a]), shard, *_pack(sets, sizes, of[a:b], codes[a:b], counts[a:b])] for a, b in zip(cuts, cuts[1:], strict=False)]
        names = ["owner", "shard", "sets", "sizes", "lengths", "codes", "counts"]
        kinds = [pa.int64(), pa.int64(), *[pa.binary()] * 5]
        return pa.table([pa.array([r[k] for r in out], kind) for k, kind in enumerate(kinds)], names)

    return dealt.groupBy("shard").applyInArrow(run, f"owner long, shard long, {_PACKED}, counts binary")


def _searchable(shared: DataFrame, percent: int) -> DataFrame:
    """Sets that share enough shingles to have a partner: ``set_id``, ``size``, the
    shared ``codes`` and the ``rare`` ones, of which two partners have one in common."""

    def run(table: pa.Table) -> pa.Table:
        lengths = [np.frombuffer(x.as_py(), np.int32) for x in table.column("lengths")]
        shard = np.repeat(np.array(table.column("shard"), np.int64), [int(x.sum()) for x in lengths]).astype(U)
        lengths = np.concatenate(lengths)
        ids, first, which = np.unique(_unpack(table, "sets", np.int64), return_index=True, return_inverse=True)
        sizes = _unpack(table, "sizes", np.int32)[first].astype(np.int64)
        of = np.repeat(which, lengths)
        have = np.bincount(of, minlength=len(ids))
        stays = have >= needed(sizes, percent)
        keep = stays[of]
        of, codes, counts = of[keep], ((shard << U(32)) | _unpack(table, "codes", np.uint32).astype(U))[keep], _unpack(table, "counts", np.uint16)[keep]
        order = np.lexsort((codes, counts, of))
        codes, ends = codes[order].view(np.int64), np.cumsum(np.where(stays, have, 0))
        out = []
        for k in np.flatnonzero(stays):
            own = codes[ends[k] - have[k]:ends[k]]
            rare = have[k] - needed(sizes[k], percent) + 1
            out.append((int(ids[k]), int(sizes[k]), own.tobytes(), own[:rare]))
        return pa.table([pa.array([r[k] for r in out], kind) for k, kind in enumerate((pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.int64())))],
                        ["set_id", "size", "codes", "rare"])

    return shared.groupBy("owner").applyInArrow(run, "set_id long, size long, codes binary, rare array<long>")


class ListIndex:
    """Inverted lists over the shingles of a block of sets, which come by size."""

    def __init__(self, sizes: np.ndarray, codes: list[np.ndarray], percent: int):
        self.sizes, self.percent, n = sizes, percent, len(codes)
        lengths = [len(c) for c in codes]
        _, which = np.unique(np.concatenate(codes), return_inverse=True)
        of = np.repeat(np.arange(n), lengths)
        #: Every entry as list * n + set, so one sorted array holds all lists.
        self.entries = np.sort(which.astype(np.int64) * n + of)
        self.members = self.entries % n
        self.bounds = np.searchsorted(self.entries, np.arange(which.max() + 2) * n)
        self.lists = np.split(which, np.cumsum(lengths)[:-1])

    def candidates(self, x: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Earlier sets that may share enough with ``x``, their hits in the short
        lists, and the long lists still to be looked at."""
        size, n = int(self.sizes[x]), len(self.sizes)
        least = int(needed(size, self.percent))
        lo = int(np.searchsorted(self.sizes, least))
        mine = self.lists[x]
        lengths = self.bounds[mine + 1] - self.bounds[mine]
        mine = mine[np.argsort(lengths, kind="stable")]
        longest = int(lengths.max(initial=1))
        skip = min(least - 1, int(least / (0.01 * np.log2(longest + 1) + 1)))
        cut = max(0, len(mine) - skip)
        short, long = mine[:cut], mine[cut:]
        if lo >= x or not len(short):
            none = np.zeros(0, np.int64)
            return none, none, long
        merged = np.concatenate([self.members[self.bounds[k]:self.bounds[k + 1]] for k in short])
        hits = np.bincount(merged, minlength=n)[lo:x]
        found = np.flatnonzero(hits >= max(1, least - len(long)))
        order = np.argsort(-hits[found], kind="stable")
        return found[order] + lo, hits[found][order], long

    def links(self, x: int, others: np.ndarray, hits: np.ndarray, long: np.ndarray) -> np.ndarray:
        """Which of ``others`` reach the similarity: binary search in the long lists."""
        wanted = (long[None, :] * len(self.sizes) + others[:, None]).ravel()
        at = np.minimum(np.searchsorted(self.entries, wanted), len(self.entries) - 1)
        shared = hits + (self.entries[at] == wanted).reshape(len(others), -1).sum(1)
        return 100 * shared >= self.percent * (self.sizes[x] + self.sizes[others] - shared)


def _search(percent: int):
    """A function for one block: the smallest set id that each set is linked with.
    Only pairs with a set marked ``asks`` are looked at, and none whose component is
    known to be the same."""

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("size", "ascending"), ("set_id", "ascending")])
        ids, asks = np.array(table.column("set_id")), np.array(table.column("asks"))
        index = ListIndex(np.array(table.column("size")), [np.frombuffer(c.as_py(), np.int64) for c in table.column("codes")], percent)
        label = np.arange(len(ids))
        for x in range(1, len(ids)):
            others, hits, long = index.candidates(x)
            step = 1
            while True:
                open_ = (label[others] != label[x]) & (asks[x] | asks[others])
                others, hits = others[open_], hits[open_]
                if not len(others):
                    break
                for y in others[:step][index.links(x, others[:step], hits[:step], long)]:
                    label[label == label[y]] = label[x]
                others, hits, step = others[step:], hits[step:], min(2 * step, 256)
        least = np.full(len(ids), np.iinfo(np.int64).max)
        np.minimum.at(least, label, ids)
        return pa.table([pa.array(ids), pa.array(least[label])], ["a", "b"])

    return run


def _linked(searchable: DataFrame, shards: int, percent: int, block_texts: int) -> DataFrame:
    """``node`` and ``component`` of every set that has a partner."""
    spark = searchable.sparkSession
    lists = searchable.select("set_id", F.explode("rare").alias("code"))
    first = lists.groupBy("code").agg(F.min("set_id").alias("least"), F.count("*").alias("n")).where("n > 1")
    groups = components(lists.join(first, "code").select(F.col("set_id").alias("a"), F.col("least").alias("b")))
    counted = groups.groupBy("component").agg(F.count("*").alias("members"))
    members = cut_lineage(
        searchable.select("set_id", "size", "codes").join(groups.join(counted, "component"), F.col("set_id") == F.col("node")).drop("node")
        .withColumn("parts", F.ceil(F.col("members") / block_texts)))
    search = _search(percent)

    def searched(rows: DataFrame) -> DataFrame:
        return rows.select("place", "part", "other", "asks", "set_id", "size", "codes").groupBy("place", "part", "other").applyInArrow(search, "a long, b long")

    large = members.where("parts > 1")
    part = F.pmod(F.xxhash64("set_id"), "parts")
    common = F.pmod(F.xxhash64("set_id", F.lit(1)), "members") < COMMON_TEXTS
    every = F.expr("sequence(0L, parts - 1)")
    small = members.where("parts = 1").select("*", F.pmod(F.xxhash64("component"), F.lit(shards)).alias("place"), F.lit(-1).cast("long").alias("part"))
    dealt = large.select("*", F.col("component").alias("place"), F.explode(F.when(common, every).otherwise(F.array(part))).alias("part"))
    within = cut_lineage(searched(small.unionByName(dealt).withColumns({"other": F.lit(0).cast("long"), "asks": F.lit(True)})))
    if not large.take(1):
        return within.select(F.col("a").alias("node"), F.col("b").alias("component")) if within.take(1) else spark.createDataFrame([], "node long, component long")

    joined = components(within)
    state = large.join(joined.withColumnRenamed("component", "joined"), F.col("set_id") == F.col("node"), "left").drop("node")
    state = state.withColumn("joined", F.coalesce("joined", "set_id"))
    sizes = state.groupBy("component", "joined").agg(F.count("*").alias("n"))
    main = sizes.groupBy("component").agg(F.max_by("joined", F.struct("n", "joined")).alias("main"), F.sum("n").alias("all"), F.max("n").alias("most"))
    state = state.join(main, "component").withColumn("asks", F.col("joined") != F.col("main"))
    state = state.withColumn("others", F.greatest(F.lit(1), F.ceil((F.col("all") - F.col("most")) / block_texts)))
    answers = state.where("not asks").select("*", F.col("component").alias("place"), part.alias("part"), F.explode(F.expr("sequence(0L, others - 1)")).alias("other"))
    # Texts that ask go to every block; those of one block also answer the others' questions.
    asking = state.where("asks").withColumn("own", F.pmod(F.xxhash64("set_id"), "others"))
    asks = asking.select("*", F.col("component").alias("place"), F.explode(every).alias("part"), F.col("own").alias("other")).drop("own")
    across = asking.where("others > 1").select("*", F.explode(F.expr("sequence(0L, others - 1)")).alias("to"))
    across = across.where("to <> own").select("*", F.col("component").alias("place"), F.lit(-1).cast("long").alias("part"),
                                              (F.least("own", "to") * F.col("others") + F.greatest("own", "to")).alias("other")).drop("own", "to")
    more = searched(answers.unionByName(asks).unionByName(across))
    return components(within.unionByName(more))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *, shingle_words: int = SHINGLE_WORDS,
                    percent: int = SIMILARITY_PERCENT, shards: int | None = None, block_texts: int = BLOCK_TEXTS) -> DataFrame:
    """Per row of ``docs``: the id, ``n_shingles`` (size of its shingle set) and
    ``component_id``, the smallest id reachable over links of ``percent`` similarity.

    Words end at ASCII white space and A-Z is lower-cased.  Texts with fewer words than
    a shingle have one shingle of all of them.  Null, empty and blank texts have no
    shingles and are linked with nothing.  Repeated rows stay rows; a null id never
    names a component.  Other columns are ignored.

    ``shards`` (default: ``spark.sql.shuffle.partitions``) bounds what one task holds:
    the input's shingles divided by it.  Similarities are computed on hashes of over 40
    bits, so a false match within a pair is a matter of one in millions.
    """
    shards = shards or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sets = shingle_sets(docs, id_col, text_col, shingle_words)
    searchable = cut_lineage(_searchable(_shared_shingles(_dealt_shingles(docs, text_col, shards, shingle_words), shards), percent))
    linked = _linked(searchable, shards, percent, block_texts)
    sets = cut_lineage(sets)
    least = sets.where("n_shingles > 0").groupBy("set_id").agg(F.min("id").alias("least"))
    least = least.join(linked, F.col("set_id") == F.col("node"), "left").withColumn("component", F.coalesce("component", "set_id"))
    names = least.groupBy("component").agg(F.min("least").alias("component_id"))
    named = least.join(names, "component").select("set_id", "component_id")
    return sets.join(named, "set_id", "left").select(
        F.col("id").alias(id_col), "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id"))
