"""Prefix trie of conversations: which ones begin alike, and what sharing that would save.

A node stands for a distinct sequence of first turns.  The turns of a conversation become
columns of ids, by position, and one ROLLUP over these columns counts the members of all
prefixes together; ``grouping_id`` tells the prefixes' lengths.  A conversation longer than
the columns goes on in further rows, each keyed by the node that the row before ends at,
so one aggregation serves conversations of any length.

Texts are replaced by ids in the first step and never shuffled.  A node's path is the sum
of its turns' hashes, so it needs no row of its own for every ancestor.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from policylens.config import cut_lineage

#: Turn columns of a row.
WIDTH = 8
#: Conversation ids of one node that are joined into one string, as a power of two.
IDS_IN_A_PART = 16

NODES = """
SELECT conv_id, {width} * block + length AS depth, n_convs, longest,
       CASE length {sizes} ELSE 0 END AS size
FROM (SELECT block, {turns}, {width} - bit_count(grouping_id() & {mask}) AS length,
             min(conv_id) AS conv_id, count(*) AS n_convs, max(n_turns) AS longest
      FROM {{rows}} GROUP BY block, above, ROLLUP({turns}))
WHERE CASE length {present} ELSE block = 0 END
"""


def _paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """One row per conversation and depth, from the root (0): the last turn's id with its
    size in bytes, and the path, two sums of hashes of all turns so far."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    said = turns.where("conv_id IS NOT NULL").select(
        "conv_id", "turn", F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"))).alias("id"),
        F.octet_length(text).cast("long").alias("size"))
    # Rows of several tables are dealt out by an explicit repartition: Spark 4.1 can take a
    # union for already dealt out when one of its tables was joined on another key.
    everyone = said.select("conv_id").distinct()
    if conversations is not None:
        everyone = everyone.unionByName(conversations.where("conv_id IS NOT NULL").select("conv_id").distinct()).repartition("conv_id").distinct()
    roots = everyone.select("conv_id", F.lit(None).cast(turns.schema["turn"].dataType).alias("turn"), F.lit(None).cast("binary").alias("id"),
                                       F.lit(0).cast("long").alias("size"))
    by_turn = Window.partitionBy("conv_id").orderBy(F.col("id").isNotNull(), F.col("turn").asc_nulls_first(), "id")
    numbered = said.unionByName(roots).repartition("conv_id").select("*", (F.row_number().over(by_turn) - 1).cast("long").alias("depth"))

    def path(salt: int):
        return F.sum(F.when(F.col("id").isNotNull(), F.xxhash64(F.lit(salt), "depth", "id")).otherwise(F.lit(0)).cast("decimal(20,0)")).over(
            by_turn.rowsBetween(Window.unboundedPreceding, Window.currentRow))

    return numbered.select("conv_id", "depth", "id", "size", F.struct(path(1).alias("one"), path(2).alias("two")).alias("path"))


def _nodes(paths: DataFrame, width: int) -> DataFrame:
    """Members, smallest member and longest member of every node, by ROLLUP."""
    place = (F.col("depth") - 1) % width
    turn = F.struct("id", "size")
    # A row holds ``width`` turns; it starts at the node that the row before ends at.
    from_here = paths.select("*", F.lag("path").over(Window.partitionBy("conv_id").orderBy("depth")).alias("before"),
                             F.max("depth").over(Window.partitionBy("conv_id")).alias("n_turns"))
    rows = from_here.where("depth > 0 OR n_turns = 0").groupBy("conv_id", F.expr(f"greatest(depth - 1, 0) div {width}").alias("block")).agg(
        F.max("n_turns").alias("n_turns"), F.min_by("before", "depth").alias("above"),
        *[F.max(F.when((place == k) & (F.col("depth") > 0), turn)).alias(f"turn_{k}") for k in range(width)])
    rows = rows.withColumn("above", F.when(F.col("block") > 0, F.col("above")))
    columns = [f"turn_{k}" for k in range(width)]
    sizes = " ".join(f"WHEN {k + 1} THEN turn_{k}.size" for k in range(width))
    present = " ".join(f"WHEN {k + 1} THEN turn_{k} IS NOT NULL" for k in range(width))
    query = NODES.format(width=width, mask=(1 << width) - 1, turns=", ".join(columns), sizes=sizes, present=present)
    return paths.sparkSession.sql(query, rows=rows)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, width: int = WIDTH) -> tuple[DataFrame, DataFrame]:
    """The trie of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``), and where each
    conversation ends in it.

    Turns are ordered by ``turn``, null first, then by content; null roles and texts are
    empty.  ``conversations`` may name more ``conv_id`` that have no turns: they end at the
    root, which all conversations share.  Rows without a ``conv_id`` are ignored; without any
    conversation both tables are empty.

    The first table has a row per node: ``conv_id`` (its smallest member, which together with
    ``depth`` names the node), ``parent_conv_id`` (null for the root), ``n_convs``,
    ``n_children``, ``n_leaves`` (childless nodes at or below it), ``saved_bytes`` (text of
    its members that need not be stored or encoded again, at or below it).  The second has
    ``conv_id``, and ``node_conv_id`` and ``depth`` of its last node.
    """
    paths = cut_lineage(_paths(turns, conversations))
    nodes = cut_lineage(_nodes(paths, width))
    # A node's facts stand in its smallest member's row.  What lies below a node is what its
    # members have in their own rows from there on.
    own = nodes.select("conv_id", "depth", F.lit(1).alias("own"), ((F.col("n_convs") - 1) * F.col("size")).alias("saved"),
                       (F.col("longest") == F.col("depth")).cast("long").alias("leaf"), "n_convs")
    upwards = Window.partitionBy("conv_id").orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    from_top = Window.partitionBy("conv_id").orderBy("depth")
    rows = paths.join(own, ["conv_id", "depth"], "left").select(
        "conv_id", "depth", "path", "own", "n_convs", F.lag("path").over(from_top).alias("above"),
        F.lag("own").over(from_top).alias("own_above"), F.lead("own").over(from_top).alias("own_below"),
        F.lead("depth").over(from_top).isNull().alias("end"), F.sum("saved").over(upwards).alias("saved"), F.sum("leaf").over(upwards).alias("leaves"))
    key = ["depth", "path"]
    totals = rows.groupBy(*key).agg(
        F.min("conv_id").alias("node_conv_id"), F.max("n_convs").alias("n_convs"), F.coalesce(F.sum("own_below"), F.lit(0)).alias("n_children"),
        F.sum("leaves").alias("n_leaves"), F.coalesce(F.sum("saved"), F.lit(0)).alias("saved_bytes"))
    totals = cut_lineage(totals)
    # Only where a conversation leaves the path of a smaller one is its parent another's node.
    leaves_path = rows.where("own = 1 AND own_above IS NULL AND depth > 0").select("conv_id", "depth", (F.col("depth") - 1).alias("up"), "above")
    parents = leaves_path.join(totals.select(F.col("depth").alias("up"), F.col("path").alias("above"), F.col("node_conv_id").alias("parent")), ["up", "above"])
    trie = totals.withColumnRenamed("node_conv_id", "conv_id").join(parents.select("conv_id", "depth", "parent"), ["conv_id", "depth"], "left").select(
        "conv_id", "depth", F.when(F.col("depth") > 0, F.coalesce("parent", "conv_id")).alias("parent_conv_id"),
        "n_convs", "n_children", "n_leaves", "saved_bytes")
    ends = rows.where("end").select("conv_id", *key).join(totals.select(*key, "node_conv_id"), key).select("conv_id", "node_conv_id", "depth")
    return trie, ends


def digests_of_ends(ends: DataFrame) -> DataFrame:
    """``ends_sha256`` per node (``conv_id``, ``depth``): the SHA-256 of the ids of all
    conversations that end there, in ascending order, joined by commas.

    Ids are joined in parts of a bounded size; a node's parts then pass through one hash in
    order, without being held together."""
    parts = ends.groupBy("node_conv_id", "depth", F.shiftright("conv_id", IDS_IN_A_PART).alias("part")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids"))
    ordered = parts.repartition("node_conv_id", "depth").sortWithinPartitions("node_conv_id", "depth", "part")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest, done = None, None, []
        for batch in batches:
            for conv_id, depth, ids in zip(*(batch.column(k).to_pylist() for k in range(3)), strict=True):
                if (conv_id, depth) == node:
                    digest.update(b"," + ids.encode())
                else:
                    if node:
                        done.append((*node, digest.hexdigest()))
                    node, digest = (conv_id, depth), hashlib.sha256(ids.encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done, strict=True)], ["conv_id", "depth", "ends_sha256"])
                done = []
        if node:
            yield pa.RecordBatch.from_arrays([pa.array([c]) for c in (*node, digest.hexdigest())], ["conv_id", "depth", "ends_sha256"])

    return ordered.select("node_conv_id", "depth", "ids").mapInArrow(run, "conv_id long, depth long, ends_sha256 string")
