"""Find benchmark passages inside documents with suffix arrays over words.

Each shard of documents gets a suffix array of its words, and every suffix
of every benchmark item is looked up in it by binary search.  A *window* is
``WINDOW`` consecutive words of an item, or a shorter item as a whole.  Only
suffixes that start with a run of benchmark words as long as the shortest
window are sorted: no other one can begin with a window.

Words are compared by 64-bit hashes, for which two different words of a
corpus being equal is out of all likelihood.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokes.llm.tables import ROW, packed, unpacked
from spokes.llm.text import slices, texts_of, words_of
from spokes.session import ship_package

#: Consecutive words that make a match.
WINDOW = 13
#: A document is contaminated if at least one word in this many is hit.
ONE_IN = 20
#: Bytes of benchmark text sent to the executors at once.  A larger benchmark
#: is searched in several passes over the documents.
PASS_BYTES = 32 << 20

FOUND = "_found"
FOUND_TYPE = "struct<n_words:bigint,hit:array<struct<start:bigint,words:bigint>>,items:array<string>>"
_RUN = pa.struct([("start", pa.int64()), ("words", pa.int64())])
_FOUND = pa.struct([("n_words", pa.int64()), ("hit", pa.list_(_RUN)), ("items", pa.list_(pa.string()))])


def _keys(words: np.ndarray, starts: np.ndarray, depth: int) -> np.ndarray:
    """``depth`` word numbers from each start as byte strings that sort like them."""
    taken = words[starts[:, None] + np.arange(depth)].astype(">u4")
    return np.ascontiguousarray(taken).view(f"S{4 * depth}").ravel()


@dataclass(frozen=True)
class TestSuffixes:
    """The distinct windows of some benchmark items, and the items that hold each."""

    vocabulary: np.ndarray  # sorted word hashes; a word's number is its place from 1
    windows: np.ndarray  # one row of word numbers per window, 0 after a short one's end
    lengths: np.ndarray
    item_first: np.ndarray  # window -> its first place in items
    items: np.ndarray  # item IDs, grouped by window

    @classmethod
    def of(cls, ids: list[str], texts: list[bytes], depth: int) -> TestSuffixes:
        words = words_of(texts)
        vocabulary = np.unique(words.hashes)
        numbers = np.concatenate([np.searchsorted(vocabulary, words.hashes) + 1, np.zeros(depth, np.int64)])
        sizes = words.counts
        per_item = np.where(sizes == 0, 0, np.maximum(sizes - depth + 1, 1))
        item = np.repeat(np.arange(len(texts)), per_item)
        start = words.first[:-1][item] + np.arange(len(item)) - np.repeat(np.cumsum(per_item) - per_item, per_item)
        inside = np.arange(depth) < np.minimum(sizes, depth)[item][:, None]
        every = np.where(inside, numbers[start[:, None] + np.arange(depth)], 0)
        windows, which = np.unique(every, axis=0, return_inverse=True)
        pairs = np.unique(np.stack([which.ravel(), item]), axis=1)
        return cls(
            vocabulary,
            windows,
            np.count_nonzero(windows, axis=1),
            np.searchsorted(pairs[0], np.arange(len(windows) + 1)),
            np.array(ids, object)[pairs[1]],
        )

    def search(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Every place of every window in a shard of documents.

        Gives the words per text, the hit flag of each word, each text's
        first word, and the pairs (text, window) found.
        """
        words = words_of(texts)
        none = np.empty(0, np.int64)
        hit = np.zeros(len(words.hashes), bool)
        if not len(self.windows) or not len(hit):
            return words.counts, hit, words.first, none, none
        depth = self.windows.shape[1]
        at = np.minimum(np.searchsorted(self.vocabulary, words.hashes), len(self.vocabulary) - 1)
        known = self.vocabulary[at] == words.hashes
        # One place without a word after each text keeps windows inside it.
        place = np.arange(len(known)) + words.text
        numbers = np.zeros(place[-1] + 1 + depth, np.int64)
        numbers[place[known]] = at[known] + 1
        unknown = np.flatnonzero(numbers == 0)
        run = unknown[np.searchsorted(unknown, place)] - place
        suffixes = np.flatnonzero(run >= self.lengths.min())
        keys = _keys(numbers, place[suffixes], depth)
        order = np.argsort(keys, kind="stable")
        suffixes, keys = suffixes[order], keys[order]
        low = self.windows.astype(">u4")
        high = np.where(np.arange(depth) < self.lengths[:, None], low, 0xFFFFFFFF).astype(">u4")
        first, last = (
            np.searchsorted(keys, np.ascontiguousarray(w).view(keys.dtype).ravel(), side)
            for w, side in ((low, "left"), (high, "right"))
        )
        found = last - first
        window = np.repeat(np.arange(len(found)), found)
        suffix = suffixes[np.arange(len(window)) + np.repeat(first - (np.cumsum(found) - found), found)]
        change = np.zeros(len(hit) + 1, np.int64)
        np.add.at(change, suffix, 1)
        np.add.at(change, suffix + self.lengths[window], -1)
        hit = np.cumsum(change[:-1]) > 0
        pairs = np.unique(words.text[suffix] * len(self.windows) + window)
        return words.counts, hit, words.first, pairs // len(self.windows), pairs % len(self.windows)


def _runs(hit: np.ndarray) -> list[dict]:
    edges = np.flatnonzero(np.diff(hit, prepend=False, append=False))
    return [{"start": a, "words": b - a} for a, b in zip(edges[0::2].tolist(), edges[1::2].tolist())]


def _finder(tests: Broadcast) -> Callable:
    """Searches texts for the windows in ``tests``; a second column holds what an earlier pass found."""

    def find(*columns: pa.Array) -> pa.Array:
        suffixes, found = tests.value, []
        known = columns[1].to_pylist() if len(columns) > 1 else None
        for begin, texts in slices(texts_of(columns[0])):
            counts, hit, first, in_text, window = suffixes.search(texts)
            items: dict[int, set] = {}
            for t, w in zip(in_text.tolist(), window.tolist()):
                items.setdefault(t, set()).update(suffixes.items[suffixes.item_first[w] : suffixes.item_first[w + 1]])
            for t, n_words in enumerate(counts.tolist()):
                own = hit[first[t] : first[t + 1]]
                before = known[begin + t] if known else {"hit": [], "items": []}
                for run in before["hit"]:
                    own[run["start"] : run["start"] + run["words"]] = True
                names = items.get(t, set()).union(before["items"])
                runs = _runs(own) if names else []
                found.append({"n_words": n_words, "hit": runs, "items": sorted(names)})
        return pa.array(found, _FOUND)

    return find


def _passes(benchmark: DataFrame, window: int, limit: int) -> Iterator[TestSuffixes]:
    """The benchmark's windows, in parts of at most ``limit`` bytes of text or one item."""
    ids, texts, held = [], [], 0
    rows = benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("binary")).where("text is not null")
    for item_id, text in rows.toLocalIterator():
        if texts and held + len(text) > limit:
            yield TestSuffixes.of(ids, texts, window)
            ids, texts, held = [], [], 0
        ids.append(item_id or "")
        texts.append(bytes(text))
        held += len(text)
    yield TestSuffixes.of(ids, texts, window)


def _found(docs: DataFrame, benchmark: DataFrame, window: int, pass_bytes: int) -> DataFrame:
    """Packed ``docs`` beside what the search found in each."""
    spark = docs.sparkSession
    ship_package(spark)
    found = None
    for suffixes in _passes(benchmark, window, pass_bytes):
        search = F.arrow_udf(_finder(spark.sparkContext.broadcast(suffixes)), FOUND_TYPE).asNondeterministic()
        text = F.col(f"{ROW}.text")
        found = search(text) if found is None else search(text, found)
    words = F.aggregate(f"{FOUND}.hit", F.lit(0).cast("long"), lambda total, run: total + run["words"])
    rows = packed(docs).select(ROW, found.alias(FOUND)).withColumn("_hit_words", words)
    bad = (F.col("_hit_words") > 0) & (F.col("_hit_words") * ONE_IN >= F.col(f"{FOUND}.n_words"))
    return rows.withColumn("_contaminated", bad)


def contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, pass_bytes: int = PASS_BYTES
) -> DataFrame:
    """What each document shares with the benchmark, word for word.

    ``n_hit`` of the ``n_words`` words stand inside a window of one of the
    ``n_items`` items; ``hit`` lists their unbroken stretches by first word
    and length, and ``longest`` is the longest.  A document is
    ``contaminated`` if one word in ``ONE_IN`` or more is hit.  NULL and
    wordless texts have no words and match nothing; items that share an ID
    count once; an empty benchmark matches nothing.
    """
    found = _found(docs, benchmark, window, pass_bytes)
    return found.select(
        f"{ROW}.doc_id",
        f"{FOUND}.n_words",
        F.col("_hit_words").alias("n_hit"),
        F.size(f"{FOUND}.items").cast("long").alias("n_items"),
        F.sha2(F.array_join(f"{FOUND}.items", ","), 256).alias("items_sha256"),
        F.col("_contaminated").alias("contaminated"),
        F.coalesce(F.array_max(F.transform(f"{FOUND}.hit", lambda run: run["words"])), F.lit(0)).alias("longest"),
        f"{FOUND}.hit",
        f"{FOUND}.items",
    )


def clean_documents(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` that are not contaminated, with their own columns."""
    options = {"window": WINDOW, "pass_bytes": PASS_BYTES} | options
    return unpacked(_found(docs, benchmark, **options).where(~F.col("_contaminated")))
