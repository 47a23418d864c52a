"""Join documents whose sets of five-word shingles have a Jaccard similarity of 0.8 or more.

The join follows chosen paths.  In each run a document's set is split by a
token that a hash function samples from it: two sets sample the same token
with a probability equal to their similarity.  Buckets that stay crowded are
split again by a further sampled token, down to ``DEPTH`` tokens, and small
buckets are compared in full.  Runs are repeated until a pair at the
threshold is missed with a probability of ``1 - RECALL`` at most.  Sets that
no token separates (many near copies of one text) stay together, and their
bucket is compared block by block in separate tasks.

Documents with the same set are one *class* and are compared once.  A pair of
classes that meets in several runs is judged in the first of them only, so
links are counted once and no list of pairs is ever written: each bucket
returns one row per member.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokes.llm.groups import gathered, groups
from spokes.llm.tables import ROW, packed, unpacked
from spokes.llm.text import Words, mixed, slices, texts_of, words_of
from spokes.operators.components import linked_components
from spokes.session import ship_package
from spokes.sinks.tables import store

SHINGLE = 5
SIMILARITY = 0.8
RECALL = 0.999
#: Sampled tokens that split a crowded bucket at most.
DEPTH = 3
#: Classes that one task compares with each other, or with as many others.
BUCKET = 500

RUNS = math.ceil(math.log(1 - RECALL) / math.log(1 - SIMILARITY**DEPTH))
SAMPLES = RUNS * DEPTH
#: Sampled tokens that two sets share at least before their full sets are
#: compared; of two sets at the threshold, one pair in a million shares fewer.
SHARED_SAMPLES = SAMPLES // 2

_ODD = np.random.default_rng(20240702).integers(0, 1 << 63, SAMPLES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PLACE = mixed(np.arange(1, SHINGLE + 1, dtype=np.uint64)) | np.uint64(1)

_SIGNATURE = pa.struct([("set_id", pa.binary()), ("paths", pa.list_(pa.int64())), ("sketch", pa.binary())])
_SIGNATURE_TYPE = "struct<set_id:binary,paths:array<bigint>,sketch:binary>"


def shingle_sets(words: Words) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a shorter text is one shingle."""
    hashes = np.concatenate([words.hashes, np.zeros(SHINGLE, np.uint64)])
    every = np.zeros(len(words.hashes), np.uint64)
    for k in range(SHINGLE):
        every += hashes[k : k + len(every)] * _PLACE[k]
    every = mixed(every)
    sets = []
    for first, stop in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
        if 0 < stop - first < SHINGLE:
            n = stop - first
            sets.append(mixed((hashes[first:stop] * _PLACE[:n]).sum(keepdims=True, dtype=np.uint64) + np.uint64(n)))
        else:
            sets.append(np.unique(every[first : max(first, stop - SHINGLE + 1)]))
    return sets


def signatures(text: pa.Array) -> pa.Array:
    """What the join needs to know of each text; NULL for a text without words.

    ``set_id`` identifies the set, ``paths`` holds the bucket of each run and
    depth, and ``sketch`` one byte of each sampled token.
    """
    found = []
    for _, texts in slices(texts_of(text)):
        sets = shingle_sets(words_of(texts))
        filled = [i for i, s in enumerate(sets) if len(s)]
        rows: list = [None] * len(sets)
        if filled:
            tokens = np.concatenate([sets[i] for i in filled])
            first = np.cumsum([0, *(len(sets[i]) for i in filled[:-1])])
            sampled = np.stack([np.minimum.reduceat(tokens * a, first) for a in _ODD], axis=1)
            by_run = sampled.reshape(-1, RUNS, DEPTH)
            paths = np.empty_like(by_run)
            path = np.broadcast_to(np.arange(1, RUNS + 1, dtype=np.uint64), by_run.shape[:2])
            for depth in range(DEPTH):
                path = paths[:, :, depth] = mixed(path * np.uint64(31) + by_run[:, :, depth])
            sketches = mixed(sampled).astype(np.uint8)
            for i, p, s in zip(filled, paths.reshape(len(filled), -1).view(np.int64), sketches):
                set_id = hashlib.blake2b(sets[i].tobytes(), digest_size=16).digest()
                rows[i] = {"set_id": set_id, "paths": p, "sketch": s.tobytes()}
        found += rows
    return pa.array(found, _SIGNATURE)


def _shingles(text: pa.Array) -> pa.Array:
    found = []
    for _, texts in slices(texts_of(text)):
        for s in shingle_sets(words_of(texts)):
            found.append({"set_id": hashlib.blake2b(s.tobytes(), digest_size=16).digest(), "tokens": s.tobytes()})
    return pa.array(found, pa.struct([("set_id", pa.binary()), ("tokens", pa.binary())]))


def _placed(classes: DataFrame) -> DataFrame:
    """``set_id, run, leaf``: the bucket of each class and run, split until small or ``DEPTH`` deep."""
    steps = F.array(*[F.slice("paths", r * DEPTH + 1, DEPTH) for r in range(RUNS)])
    placed = classes.select("set_id", F.posexplode(steps).alias("run", "steps")).withColumn("leaf", F.col("steps")[0])
    for depth in range(1, DEPTH):
        crowded = _sizes(placed).where(F.col("classes") > BUCKET).select(F.col("leaf"), F.lit(True).alias("_split"))
        deeper = F.when(F.col("_split"), F.col("steps")[depth]).otherwise(F.col("leaf"))
        placed = placed.join(store(crowded, "crowded_buckets"), "leaf", "left").select("set_id", "run", "steps", deeper.alias("leaf"))
    return placed.drop("steps")


def _sizes(placed: DataFrame) -> DataFrame:
    return placed.groupBy("leaf").agg(F.count(F.lit(1)).alias("classes"))


def _blocks(classes: DataFrame) -> DataFrame:
    """One row per class, run and task that compares its bucket or a part of it.

    Only buckets that several classes share are looked at further; they are
    found before anything but bucket numbers is moved.  A bucket of up to
    ``BUCKET`` classes is one block, compared with itself.  A larger one is
    dealt into several, and every two blocks are compared in a task of their
    own: ``leaf, low, high`` name it, ``side`` is the row's own block.
    ``leaves`` lists the class's buckets over all runs, with a number of its
    own for each bucket that it doesn't share.
    """
    placed = store(_placed(classes), "placed_classes")
    shared = _sizes(placed).where("classes > 1").select("leaf", F.ceil(F.col("classes") / BUCKET).cast("int").alias("n"))
    met = placed.join(store(shared, "shared_buckets"), "leaf").groupBy("set_id").agg(F.collect_list(F.struct("run", "leaf", "n")).alias("_met"))
    by_run = F.map_from_entries(F.transform("_met", lambda x: F.struct(x["run"], x["leaf"])))
    every = F.sequence(F.lit(0), F.lit(RUNS - 1))
    leaves = F.transform(every, lambda run: F.coalesce(F.try_element_at(by_run, run), F.xxhash64("set_id", run)))
    known = classes.select("set_id", "doc_id", "copies", "sketch").join(met.withColumn("leaves", leaves), "set_id")
    rows = known.select("set_id", "doc_id", "copies", "sketch", "leaves", F.inline("_met"))
    return (
        rows.withColumn("side", F.pmod(F.xxhash64("set_id"), "n").cast("int"))
        .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("n") - 1)))
        .withColumns({"low": F.least("side", "_other"), "high": F.greatest("side", "_other")})
        .drop("n", "_other")
    )


_TASK = ("leaf", "low", "high")


class _Members:
    """The classes of one task, and which of their pairs it has to judge."""

    def __init__(self, table: pa.Table) -> None:
        self.size = table.num_rows
        self.run = table.column("run")[0].as_py()
        leaves = table.column("leaves").combine_chunks()
        self.leaves = leaves.flatten().to_numpy().reshape(self.size, RUNS)
        side = table.column("side").to_numpy()
        low, high = table.column("low")[0].as_py(), table.column("high")[0].as_py()
        self.first = np.arange(self.size) if low == high else np.flatnonzero(side == low)
        self.second = self.first if low == high else np.flatnonzero(side == high)
        self.alone = low == high

    def own(self, near: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs set in ``near`` (first by second) that no earlier run brings together."""
        i, j = np.nonzero(np.triu(near, 1) if self.alone else near)
        i, j = self.first[i], self.second[j]
        earlier = np.zeros(len(i), bool)
        for run in range(self.run):
            earlier |= self.leaves[i, run] == self.leaves[j, run]
        return i[~earlier], j[~earlier]


def _with_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows whose sketch agrees with another's in half of the samples or more."""
    for table in groups(batches, _TASK, least=2):
        members = _Members(table)
        sketch = np.frombuffer(b"".join(table.column("sketch").to_pylist()), np.uint8).reshape(members.size, SAMPLES)
        shared = np.zeros((len(members.first), len(members.second)), np.uint8)
        for a, b in zip(sketch[members.first].T, sketch[members.second].T):
            shared += a[:, None] == b[None, :]
        i, j = members.own(shared >= SHARED_SAMPLES)
        if len(i):
            yield from table.drop_columns("sketch").take(np.union1d(i, j)).to_batches()


def _shared_tokens(sets: list[np.ndarray], block: int = 4096) -> np.ndarray:
    """How many tokens every two sets have in common."""
    token, inverse, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    member = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    column = np.where(count > 1, np.cumsum(count > 1) - 1, -1)[inverse]
    order = np.argsort(column, kind="stable")
    column, member = column[order], member[order]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    for low in range(0, int(column[-1]) + 1, block):
        part = slice(*np.searchsorted(column, [low, low + block]))
        held = np.zeros((len(sets), min(block, int(column[-1]) + 1 - low)), np.float32)
        held[member[part], column[part] - low] = 1
        shared += held @ held.T
    return shared


def _linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each class with a similar one: how many documents it is linked to, and its group's first class."""
    for table in groups(batches, _TASK, least=2):
        members = _Members(table)
        sets = [np.frombuffer(t, np.uint64) for t in table.column("tokens").to_pylist()]
        sizes = np.array([len(s) for s in sets])
        shared = _shared_tokens(sets)
        near = shared >= SIMILARITY * (sizes[:, None] + sizes[None, :] - shared) - 1e-3
        i, j = members.own(near[np.ix_(members.first, members.second)])
        if not len(i):
            continue
        copies, doc_id = table.column("copies").to_numpy(), table.column("doc_id").to_numpy()
        links = np.bincount(i, copies[j], members.size) + np.bincount(j, copies[i], members.size)
        group, before = doc_id.copy(), None
        while before is None or (group != before).any():
            before = group.copy()
            np.minimum.at(group, i, before[j])
            np.minimum.at(group, j, before[i])
        some = links > 0
        yield pa.record_batch([doc_id[some], group[some], links[some].astype(np.int64)], ["doc_id", "group", "links"])


def _signed(docs: DataFrame) -> DataFrame:
    """``doc_id`` and signature of every row with an ID, stored in the shared folder."""
    ship_package(docs.sparkSession)
    sign = F.arrow_udf(signatures, _SIGNATURE_TYPE).asNondeterministic()
    known = docs.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long"), sign("text").alias("s"))
    return store(known.select("doc_id", "s.*"), "signatures")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id, class_id, copy_of, n_links`` of every document.

    ``class_id`` is the smallest ID among all documents reached over links,
    ``copy_of`` the smallest among those with the same shingle set, and
    ``n_links`` the number of other documents similar to this one, exact
    copies included.  A document without words is alone.  Rows that share an
    ID are one document if their shingles are equal; a row without an ID has
    no class.
    """
    signed = _signed(docs)
    firsts = [F.first(c).alias(c) for c in ("paths", "sketch")]
    classes = store(
        signed.where("set_id is not null")
        .groupBy("set_id", "doc_id")
        .agg(*firsts)
        .groupBy("set_id")
        .agg(F.min("doc_id").alias("doc_id"), F.count(F.lit(1)).alias("copies"), *firsts),
        "shingle_classes",
    )
    blocks = gathered(_blocks(classes), *_TASK)
    found = store(blocks.mapInArrow(_with_candidates, blocks.drop("sketch").schema), "candidates")
    shingles = F.arrow_udf(_shingles, "struct<set_id:binary,tokens:binary>").asNondeterministic()
    # Stored, so that Spark knows its size and need not move all texts while it is small.
    wanted = store(found.select("doc_id").distinct(), "candidate_documents")
    sets = docs.select(F.col("doc_id").cast("long"), "text").join(wanted, "doc_id", "left_semi")
    sets = sets.select("doc_id", shingles("text").alias("s")).select("doc_id", "s.*")
    whole = gathered(found.join(sets, ["doc_id", "set_id"]), *_TASK)
    linked = store(whole.mapInArrow(_linked, "doc_id long, group long, links long"), "links")
    component = linked_components(linked, "doc_id", "group").select(F.col("node").alias("doc_id"), "component")
    known = (
        classes.select("set_id", "doc_id", "copies")
        .join(linked.groupBy("doc_id").agg(F.sum("links").alias("links")), "doc_id", "left")
        .join(component, "doc_id", "left")
        .select(
            "set_id",
            F.coalesce("component", "doc_id").alias("class_id"),
            F.col("doc_id").alias("copy_of"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        )
    )
    rows = signed.select("doc_id", "set_id").join(known, "set_id", "left").select(
        "doc_id",
        F.coalesce("class_id", "doc_id").alias("class_id"),
        F.coalesce("copy_of", "doc_id").alias("copy_of"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )
    none = F.lit(None).cast("long")
    without = docs.where(F.col("doc_id").isNull()).select(
        none.alias("doc_id"), none.alias("class_id"), none.alias("copy_of"), F.lit(0).cast("long").alias("n_links")
    )
    return rows.unionByName(without)


def one_of_each(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are the first of their class, with their own columns.

    Rows without an ID stay; rows that share an ID stay or go together.
    """
    spare = store(near_duplicates(docs).where("doc_id <> class_id").select("doc_id").distinct(), "spare_documents")
    spare = spare.withColumnRenamed("doc_id", "_spare")
    return unpacked(packed(docs).join(spare, F.col(f"{ROW}.doc_id") == F.col("_spare"), "left_anti"))
