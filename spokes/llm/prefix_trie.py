"""The trie of conversations that begin alike, with totals over every subtree.

A node stands for the first turns of one or more conversations.  The trie is
built by halves, after van Emde Boas: sequences are cut at half depth, the cut
prefixes are named, the trie above and all tries below are summed up at the
same time, each by halves of its own, and then every lower total is added to
the nodes above its root.  So the number of passes grows with the logarithm of
the longest conversation.  A conversation is never gathered in one task; its
turns are handled in blocks.

The name of a prefix combines hashes of its turns and their places, 128 bits in
all.  A prefix cut anywhere gets the same name, so the halves fit together.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokes.session import ship_package
from spokes.sinks.tables import store

#: Turns of a conversation, by their numbers, that are put in order together: 2 to this power.
BLOCK_BITS = 10
#: Conversation IDs, by their values, that are joined to one text: 2 to this power.
ID_BITS = 12

_FIRST = -(1 << 63)


def _steps(turns: DataFrame) -> DataFrame:
    """What the trie needs of each turn: its place, two hashes and its length."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    turn = F.coalesce(F.col("turn").cast("long"), F.lit(_FIRST))
    columns = {"turn": turn, "one": F.xxhash64(role, text), "two": F.xxhash64(text, role), "chars": F.length(text)}
    known = turns.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long"), role.alias("role"), *[v.alias(k) for k, v in columns.items()])
    return store(known.withColumn("block", F.shiftright("turn", BLOCK_BITS)), "conversation_steps")


def _running(rows: DataFrame, order: list[str], values: dict[str, Column], combined: Callable, add: Callable) -> DataFrame:
    """``rows`` with running totals of ``values`` over each conversation, taken block by block."""
    inside = Window.partitionBy("conv_id", "block").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy("conv_id", "block").agg(*[combined(v).alias(f"_{k}") for k, v in values.items()])
    earlier = totals.select("conv_id", "block", *[F.coalesce(combined(F.col(f"_{k}")).over(before), F.lit(0)).alias(f"_{k}") for k in values])
    summed = rows.withColumns({k: combined(v).over(inside) for k, v in values.items()}).join(earlier, ["conv_id", "block"])
    return summed.withColumns({k: add(F.col(k), F.col(f"_{k}")) for k in values}).drop(*[f"_{k}" for k in values])


def _paths(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """``conv_id, depth, node, parent, chars``: the nodes that each conversation passes, the root included."""
    placed = _running(_steps(turns), ["turn", "role", "one", "two"], {"depth": F.lit(1)}, F.sum, lambda a, b: a + b)
    hashes = {"own_a": F.xxhash64("depth", "one", "two"), "own_b": F.xxhash64("two", "one", "depth")}
    placed = store(placed.select("conv_id", "block", "depth", "chars", *[h.alias(k) for k, h in hashes.items()]), "placed_turns")
    named = _running(placed, ["depth"], {"a": F.col("own_a"), "b": F.col("own_b")}, F.bit_xor, lambda a, b: a.bitwiseXOR(b))
    parent = F.struct(F.col("a").bitwiseXOR(F.col("own_a")).alias("a"), F.col("b").bitwiseXOR(F.col("own_b")).alias("b"))
    below = named.select("conv_id", "depth", F.struct("a", "b").alias("node"), parent.alias("parent"), "chars")
    zero = F.lit(0).cast("long")
    root = F.struct(zero.alias("a"), zero.alias("b"))
    ids = conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long")).distinct()
    top = ids.select("conv_id", zero.alias("depth"), root.alias("node"), F.lit(None).cast("struct<a:bigint,b:bigint>").alias("parent"), F.lit(0).alias("chars"))
    return store(below.unionByName(top), "conversation_paths")


def _subtree_sums(nodes: DataFrame, paths: DataFrame) -> DataFrame:
    """``node, leaves, saved`` summed over each node's subtree, itself included.

    Pass ``k`` joins tries of ``2**k`` levels in pairs, one below the other.
    The sums at the roots of the lower ones go to all nodes above them in the
    upper one, which lie on the path of any member.
    """
    deepest = nodes.agg(F.max("depth")).first()[0] or 0
    sums = [F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved")]
    parts = nodes.select("node", "depth", "conv_id", "leaves", "saved")
    above = paths.select("conv_id", "depth", "node")
    for k in range(deepest.bit_length()):
        roots = parts.where(F.col("depth").bitwiseAND(F.lit((2 << k) - 1)) == 1 << k)
        lower = roots.groupBy("node", "depth").agg(F.min("conv_id").alias("conv_id"), *sums)
        lower = lower.select("conv_id", (F.shiftright("depth", k) - 1).alias("_half"), "leaves", "saved")
        upper = above.withColumn("_half", F.shiftright("depth", k)).where("_half % 2 = 0")
        grafted = lower.join(upper, ["conv_id", "_half"]).groupBy("node", "depth").agg(F.min("conv_id").alias("conv_id"), *sums)
        parts = parts.unionByName(store(grafted, "grafted_sums"))
    return parts.groupBy("node").agg(*sums)


_DIGESTS = "a long, b long, ends_sha256 string"


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's texts in order, joined by commas; only one digest is open at a time."""
    node, digest, done = None, None, []
    for batch in batches:
        for a, b, text in zip(*(batch.column(c).to_pylist() for c in ("a", "b", "ids"))):
            if (a, b) == node:
                digest.update(b"," + text.encode())
                continue
            if node is not None:
                done.append((*node, digest.hexdigest()))
            node, digest = (a, b), hashlib.sha256(text.encode())
        if len(done) > 10_000:
            yield _digest_rows(done)
            done = []
    if node is not None:
        yield _digest_rows([*done, (*node, digest.hexdigest())])


def _digest_rows(done: list[tuple]) -> pa.RecordBatch:
    return pa.record_batch(dict(zip(("a", "b", "ends_sha256"), map(pa.array, zip(*done)))))


def _ends(paths: DataFrame) -> DataFrame:
    """``node, ends_sha256``: digest of the sorted IDs of the conversations that end at each node."""
    last = paths.groupBy("conv_id").agg(F.max(F.struct("depth", "node")).alias("last")).select("conv_id", "last.node.*")
    ids = F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda c: c.cast("string")), ",")
    texts = last.groupBy("a", "b", F.shiftright("conv_id", ID_BITS).alias("chunk")).agg(ids.alias("ids"))
    ordered = texts.repartition("a", "b").sortWithinPartitions("a", "b", "chunk").select("a", "b", "ids")
    return ordered.mapInArrow(_digests, _DIGESTS).select(F.struct("a", "b").alias("node"), "ends_sha256")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node of the trie of ``turns`` (``conv_id, turn, role, text``).

    A node is known by ``conv_id``, its smallest member, and ``depth``, the
    number of turns it stands for; the root has depth 0 and all conversations.
    ``parent_conv_id`` is the parent's smallest member, ``n_convs`` counts the
    members, ``n_children`` and ``n_leaves`` the nodes right below and the
    childless ones in the subtree.  ``saved_tokens`` adds up what sharing
    saves in the subtree: each node's last text, in characters, for every
    member but one.  ``ends_sha256`` is the digest of the IDs of the
    conversations that end here, in ascending order, joined by commas.

    Turns go by ``turn``, a missing one first; turns of equal number go by
    role, and those of equal role in a fixed order that depends on their text
    only.  A missing role or text is empty, and repeated rows are turns of
    their own.  Rows without ``conv_id`` take no part.  ``conversations``
    lists the IDs to count, those without turns too; by default, all in
    ``turns``.  Without any conversation there are no nodes.
    """
    ship_package(turns.sparkSession)
    paths = _paths(turns, turns if conversations is None else conversations)
    members = paths.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"),
        F.count(F.lit(1)).alias("n_convs"),
        *[F.first(c).alias(c) for c in ("depth", "parent", "chars")],
    )
    members = store(members, "trie_nodes")
    children = members.where("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = members.join(children, "node", "left").withColumns(
        {
            "n_children": F.coalesce("n_children", F.lit(0)).cast("long"),
            "leaves": F.col("n_children").isNull().cast("long"),
            "saved": (F.col("n_convs") - 1) * F.col("chars"),
        }
    )
    nodes = store(nodes, "trie_nodes")
    above = members.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    known = nodes.drop("leaves", "saved").join(_subtree_sums(nodes, paths), "node").join(_ends(paths), "node", "left")
    return known.join(above, "parent", "left").select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        F.col("leaves").alias("n_leaves"),
        F.col("saved").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
    )
