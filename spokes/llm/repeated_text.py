"""Remove byte strings of ``LENGTH`` that also start anywhere else, with suffix arrays.

Every string of that length has an *anchor*: the piece of ``SEED`` bytes in it
with the smallest hash.  Equal strings have equal anchors, so suffix arrays
are needed only among passages around the same anchor, and passages that
surround an anchor seen once need none.  A *passage* holds all strings of a
text that share an anchor; equal passages are sorted once.  In the suffix
array of an anchor's passages, equal strings stand next to each other.

An anchor that more than ``CROWDED`` different passages share is too much for
one task.  The strings of its passages are compared by hash instead, spread
over all tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokes.llm.groups import gathered, groups
from spokes.llm.suffix_array import suffix_array
from spokes.llm.text import prefix_hashes, slices, span_hashes, texts_of
from spokes.session import ship_package
from spokes.sinks.tables import store

LENGTH = 200
SEED = 32
#: Different passages around one anchor that a task sorts at most.
CROWDED = 2000

_POSITION = np.uint64(0xFFFFFFFF)
_SPANS = pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))
_SPANS_TYPE = "array<struct<first:bigint,last:bigint>>"


def anchors(texts: list[bytes]) -> tuple[np.ndarray, ...]:
    """Text, anchor's hash and place, and first and last start of the strings that share it."""
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    data = np.frombuffer(b"".join(texts), np.uint8)
    strings = np.maximum(lengths - LENGTH + 1, 0)
    if not strings.any():
        return (np.empty(0, np.int64),) * 5
    begin = np.cumsum(lengths) - lengths
    at = np.arange(len(data) - SEED + 1)
    seeds = span_hashes(prefix_hashes(data), at, at + SEED)
    # The hash's upper half with the position below it: the smallest is the first of equal ones.
    lowest, width, window = seeds & ~_POSITION | at.astype(np.uint64), 1, LENGTH - SEED + 1
    while 2 * width <= window:
        lowest, width = np.minimum(lowest[:-width], lowest[width:]), 2 * width
    lowest = np.minimum(lowest[: len(lowest) - (window - width)], lowest[window - width :])
    text = np.repeat(np.arange(len(texts)), strings)
    start = np.arange(len(text)) - np.repeat(np.cumsum(strings) - strings, strings)
    anchor = (lowest[start + begin[text]] & _POSITION).astype(np.int64)
    change = np.flatnonzero(np.diff(anchor, prepend=-1) | np.diff(text, prepend=-1))
    last = np.append(change[1:], len(text)) - 1
    text, anchor = text[change], anchor[change]
    return text, seeds[anchor].view(np.int64), anchor - begin[text], start[change], start[last]


def _seeds(text: pa.Array) -> pa.Array:
    found = []
    for _, texts in slices(texts_of(text)):
        of, seed, *_ = anchors(texts)
        found += np.split(seed, np.searchsorted(of, np.arange(1, len(texts))))
    return pa.array(found, pa.list_(pa.int64()))


def _passages(text: pa.Array, shared: pa.Array) -> pa.Array:
    """Each text's passages around the anchors in ``shared``."""
    numbers = [(name, pa.int64()) for name in ("seed", "first", "id", "anchor")]
    kind = pa.struct([*numbers, ("passage", pa.binary())])
    found = []
    for begin, texts in slices(texts_of(text)):
        of, *columns = anchors(texts)
        bounds = np.searchsorted(of, np.arange(len(texts) + 1))
        for i, t in enumerate(texts):
            own, rows = slice(bounds[i], bounds[i + 1]), []
            wanted = np.isin(columns[0][own], shared[begin + i].values.to_numpy())
            for seed, anchor, first, last in zip(*(x[own][wanted].tolist() for x in columns)):
                passage = t[first : last + LENGTH]
                name = int.from_bytes(hashlib.blake2b(passage, digest_size=8).digest(), "little", signed=True)
                row = {"seed": seed, "first": first, "id": name, "anchor": anchor - first, "passage": passage}
                rows.append(row)
            found.append(rows)
    return pa.array(found, pa.list_(kind))


def _string_hashes(data: bytes) -> np.ndarray:
    at = np.arange(len(data) - LENGTH + 1)
    return span_hashes(prefix_hashes(np.frombuffer(data, np.uint8)), at, at + LENGTH)


def _runs(flags: np.ndarray) -> list[dict]:
    edges = np.flatnonzero(np.diff(flags, prepend=False, append=False))
    return [{"first": a, "last": b - 1} for a, b in zip(edges[0::2].tolist(), edges[1::2].tolist())]


def _common(a: bytes, b: bytes) -> int:
    """Length of the common start of ``a`` and ``b``."""
    n = min(len(a), len(b))
    differ = np.frombuffer(a, np.uint8, n) != np.frombuffer(b, np.uint8, n)
    return int(differ.argmax()) if differ.any() else n


def _reach(sides: list[bytes]) -> list[int]:
    """How much of each text's start any other text shares."""
    order = sorted(range(len(sides)), key=sides.__getitem__)
    found = [0] * len(sides)
    for i, j in zip(order, order[1:]):
        shared = _common(sides[i], sides[j])
        found[i], found[j] = max(found[i], shared), max(found[j], shared)
    return found


def repeated_starts(passages: list[bytes], anchor: list[int], copies: np.ndarray) -> list[np.ndarray]:
    """For each start of a string in each passage, whether the string starts anywhere else.

    ``anchor`` is the place of the common anchor in each passage and
    ``copies`` how often the passage occurs.  Passages are first cut to what
    they share with any other around the anchor, and equal cuts are sorted once.
    """
    repeated = [np.full(len(p) - LENGTH + 1, c > 1) for p, c in zip(passages, copies)]
    if len(passages) < 2:
        return repeated
    left = _reach([p[:a][::-1] for p, a in zip(passages, anchor)])
    right = _reach([p[a:] for p, a in zip(passages, anchor)])
    cuts: dict[bytes, list[tuple[int, int]]] = {}
    for i, (p, a, before, after) in enumerate(zip(passages, anchor, left, right)):
        if before + after >= LENGTH:
            cuts.setdefault(p[a - before : a + after], []).append((i, a - before))
    lengths = np.array([len(c) for c in cuts], np.int64)
    begin = np.cumsum(lengths) - lengths
    same = np.zeros(lengths.sum(), bool)
    if len(cuts) > 1:
        data = b"".join(cuts)
        whole = np.zeros(len(data), bool)
        whole[np.concatenate([np.arange(b, b + n - LENGTH + 1) for b, n in zip(begin, lengths)])] = True
        order = suffix_array(data)
        order = order[whole[order]]
        hashes = _string_hashes(data)[order]
        next_to = np.flatnonzero(hashes[1:] == hashes[:-1])
        same[order[next_to]] = same[order[next_to + 1]] = True
    for b, n, held in zip(begin, lengths, cuts.values()):
        for i, first in held:
            repeated[i][first : first + n - LENGTH + 1] |= same[b : b + n - LENGTH + 1] | (len(held) > 1)
    return repeated


def _sorted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in groups(batches, ["seed"]):
        copies = table.column("copies").to_numpy()
        if copies.sum() == 1:
            continue
        passages, anchor = (table.column(c).to_pylist() for c in ("passage", "anchor"))
        spans = [_runs(r) for r in repeated_starts(passages, anchor, copies)]
        names = [table.column(c).combine_chunks() for c in ("seed", "id")]
        yield pa.record_batch([*names, pa.array(spans, _SPANS)], ["seed", "id", "spans"])


def _hashed(passage: pa.Array) -> pa.Array:
    return pa.array([_string_hashes(p).view(np.int64) for p in passage.to_pylist()], pa.list_(pa.int64()))


def _crowded_spans(passages: DataFrame) -> DataFrame:
    """``seed, id, spans`` for passages around crowded anchors: strings are counted by hash."""
    strings = F.arrow_udf(_hashed, "array<bigint>").asNondeterministic()
    rows = passages.select("seed", "id", "copies", F.posexplode(strings("passage")).alias("start", "string"))
    counts = rows.groupBy("seed", "string").agg(F.sum("copies").alias("n")).where(F.col("n") > 1).drop("n")
    start = F.col("start").cast("long")
    span = F.struct(start.alias("first"), start.alias("last"))
    return rows.join(counts, ["seed", "string"]).groupBy("seed", "id").agg(F.collect_list(span).alias("spans"))


def _cut(text: pa.Array, spans: pa.Array) -> pa.Array:
    rows = []
    for t, found in zip(texts_of(text), spans):
        t, found = t.as_py(), found.as_py()
        change = np.zeros(len(t) + 1, np.int64)
        for span in found:
            change[span["first"]] += 1
            change[span["last"] + LENGTH] -= 1
        removed = np.cumsum(change[:-1]) > 0
        kept = np.frombuffer(t, np.uint8)[~removed].tobytes()
        n_spans = int(np.count_nonzero(np.diff(removed, prepend=False) & removed))
        rows.append({"kept": kept, "n_removed": int(removed.sum()), "n_spans": n_spans})
    return pa.array(rows, pa.struct([("kept", pa.binary()), ("n_removed", pa.int64()), ("n_spans", pa.int64())]))


def _one_text_each(keyed: DataFrame, texts: DataFrame) -> DataFrame:
    """``texts`` with the text itself, taken from the row of ``keyed`` that they name by ``_id``."""
    named = texts.withColumnRenamed("key", "_key")
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("key") == F.col("_key"))
    return keyed.join(named, same).drop("_key", "_id", "doc_id")


def without_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept`` of every row of ``docs``.

    Texts are UTF-8 bytes, NULL an empty one.  A byte goes if any string of
    ``LENGTH`` bytes over it also starts elsewhere, in this or another text,
    overlaps included; strings are judged on the texts as they came.
    ``n_spans`` counts the unbroken stretches removed.  ``kept`` holds what is
    left, or NULL where nothing was removed.  Rows that repeat an ID count as
    texts of their own.
    """
    ship_package(docs.sparkSession)
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    keyed = docs.select("doc_id", text.alias("text")).withColumn("key", F.unhex(F.md5("text")))
    columns = F.octet_length("text").cast("long").alias("n_bytes"), F.sha2("text", 256).alias("sha")
    known = store(keyed.select("doc_id", "key", *columns), "text_keys")
    texts = known.groupBy("key").agg(F.min("doc_id").alias("_id"), F.count(F.lit(1)).alias("copies"))
    texts = store(texts.select("*", F.monotonically_increasing_id().alias("text_no")), "distinct_texts")

    seeds_of = F.arrow_udf(_seeds, "array<bigint>").asNondeterministic()
    short = F.xxhash64("key").alias("short")
    seeds = store(keyed.select(short, F.explode(seeds_of("text")).alias("seed")), "anchors")
    shared = seeds.groupBy("seed").count().where(F.col("count") > 1).select("seed")
    wanted = seeds.join(shared, "seed").groupBy("short").agg(F.collect_set("seed").alias("shared"))
    wanted = texts.select("*", short).join(wanted, "short").drop("short")

    kind = "array<struct<seed:bigint,first:bigint,id:bigint,anchor:bigint,passage:binary>>"
    cut_out = F.arrow_udf(_passages, kind).asNondeterministic()
    suspects = _one_text_each(keyed, wanted)
    found = store(suspects.select("text_no", "copies", F.inline(cut_out("text", "shared"))), "passages")
    distinct = found.groupBy("seed", "id", "anchor", "passage").agg(F.sum("copies").alias("copies"))
    sizes = found.select("seed", "id").distinct().groupBy("seed").count()
    crowded = store(sizes.where(F.col("count") > CROWDED).select("seed"), "crowded_anchors")
    few = gathered(distinct.join(crowded, "seed", "left_anti"), "seed")
    spans = few.mapInArrow(_sorted, f"seed long, id long, spans {_SPANS_TYPE}")
    spans = store(spans.unionByName(_crowded_spans(distinct.join(crowded, "seed", "left_semi"))), "repeated_spans")

    shift = lambda s: F.struct((s["first"] + F.col("first")).alias("first"), (s["last"] + F.col("first")).alias("last"))
    placed = found.select("text_no", "seed", "id", "first").join(spans.where(F.size("spans") > 0), ["seed", "id"])
    placed = placed.groupBy("text_no").agg(F.flatten(F.collect_list(F.transform("spans", shift))).alias("spans"))
    cut = F.arrow_udf(_cut, "struct<kept:binary,n_removed:bigint,n_spans:bigint>").asNondeterministic()
    repeated = _one_text_each(keyed, texts.join(placed, "text_no"))
    results = repeated.select("key", cut("text", "spans").alias("r"))
    results = results.select("key", "r.*", F.sha2("r.kept", 256).alias("cut_sha")).dropDuplicates(["key"])
    zero = F.lit(0).cast("long")
    return known.join(results, "key", "left").select(
        "doc_id",
        "n_bytes",
        F.coalesce("n_removed", zero).alias("n_removed"),
        F.coalesce("n_spans", zero).alias("n_spans"),
        F.coalesce("cut_sha", "sha").alias("kept_sha256"),
        "kept",
    )
