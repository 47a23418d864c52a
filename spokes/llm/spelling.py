"""Group spelling variants: words that differ by one letter, and each word's usual form.

The distinct words form a trie whose nodes and edges are rows.  A search state
is a word, a position in it, the node reached and the edits spent.  The states
of all words move down the trie together, one join per level.

* A state without an edit stands on its word's own path and needs no join.  It
  starts half-way down, because one edit leaves one half of a word as it is.
  Edits in the first half are found in a second trie, of the words spelled
  backwards.
* To replace a letter, a state takes an edge with another letter.  Edges are
  keyed by their node and the letter after them, which leaves out most
  siblings that lead nowhere.  To delete a letter, a state stays at its node.
* States with one edit have to meet nodes of the trie 4, 16, 64, ... letters
  below the edit, as far as their word goes, and then a word's end.

A node's number combines the letters above it, so a state can tell where it has
to arrive.  An inserted letter is a deleted one seen from the longer word: each
pair is found once and counts for both words.  Pairs are checked letter by
letter at the end, so equal numbers of different nodes cannot add one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokes.llm.text import mixed
from spokes.session import ship_package
from spokes.sinks.tables import store

#: Letters of a word, and its occurrences in all documents, at least.
LETTERS = 7
OCCURRENCES = 2
#: How many times as frequent as the word itself its usual form is at least.
RATIO = 10

_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_RUN = f"[A-Za-z\\u00C0-\\u00FF]{{{LETTERS},}}"
_LETTER, _DEPTH, _AFTER = np.random.default_rng(20240703).integers(1, 1 << 63, 3, dtype=np.uint64) | np.uint64(1)
#: Numbers of the roots of the two tries: words as they are, and spelled backwards.
_ROOTS = {False: np.uint64(0x9E3779B97F4A7C15), True: np.uint64(0xC2B2AE3D27D4EB4F)}
#: Depth of the highest node at which a state starts.
_TOP = LETTERS // 2


def document_words(docs: DataFrame) -> DataFrame:
    """``doc_id, word``: every run of at least ``LETTERS`` letters in the texts, with A-Z in lower case.

    Letters are A-Z, a-z and U+00C0 to U+00FF.  NULL and empty texts have no
    words; repeated rows count each time.
    """
    runs = F.explode(F.regexp_extract_all("text", F.lit(_RUN), F.lit(0)))
    return docs.select("doc_id", runs.alias("word")).withColumn("word", F.translate("word", _CAPITALS, _SMALL))


@dataclass(frozen=True)
class _Trie:
    """The paths of some words: one entry per letter, each word's letters in a row."""

    letters: np.ndarray
    depth: np.ndarray  # of the node above each letter
    left: np.ndarray  # letters from here to the word's end, this one included
    edge: np.ndarray  # what each letter adds to the number of its node
    above: np.ndarray  # number of the node above each letter
    end: np.ndarray  # number of the node where each letter's word ends

    @property
    def key(self) -> np.ndarray:
        """The node above each letter together with the letter that follows."""
        after = np.where(self.left > 1, np.append(self.letters[1:], 0), 0).astype(np.uint64)
        return mixed(self.above + (after + np.uint64(1)) * _AFTER)


def _edges(letters: np.ndarray, depth: np.ndarray) -> np.ndarray:
    return mixed(letters.astype(np.uint64) * _LETTER + (depth + 1).astype(np.uint64) * _DEPTH)


def _trie(words: pa.Array, backwards: bool) -> _Trie:
    sizes = pc.utf8_length(words).to_numpy().astype(np.int64)
    letters = np.frombuffer("".join(words.to_pylist()).encode("latin-1"), np.uint8)
    first = np.repeat(np.cumsum(sizes) - sizes, sizes)
    depth = np.arange(len(letters)) - first
    left = np.repeat(sizes, sizes) - depth
    if backwards:
        letters = letters[first + left - 1]
    edge = _edges(letters, depth)
    upto = np.concatenate([[np.uint64(0)], np.bitwise_xor.accumulate(edge)]) if len(edge) else np.zeros(1, np.uint64)
    root = upto[first] ^ _ROOTS[backwards]
    return _Trie(letters, depth, left, edge, upto[:-1] ^ root, upto[first + depth + left] ^ root)


def _longs(**columns: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({name: pa.array(v.view(np.int64)) for name, v in columns.items()})


def _rows(make: Callable[[_Trie, bool], pa.RecordBatch]) -> Callable:
    """Rows that ``make`` gives for both tries of the words in each batch."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for backwards in (False, True):
                yield make(_trie(batch.column("word"), backwards), backwards)

    return rows


def _edge_rows(t: _Trie, backwards: bool) -> pa.RecordBatch:
    low = t.depth >= _TOP
    return _longs(key=t.key[low], edge=t.edge[low])


def _node_rows(t: _Trie, backwards: bool) -> pa.RecordBatch:
    return _longs(node=np.union1d(t.above[t.depth >= _TOP + 4], t.end))


def _second_half(t: _Trie, backwards: bool) -> np.ndarray:
    """Letters whose edits this trie finds; the other trie finds the rest."""
    size = t.depth + t.left
    return t.depth >= (size - size // 2 if backwards else size // 2)


def _replacing(t: _Trie, backwards: bool) -> pa.RecordBatch:
    """States about to replace a letter.

    ``ahead`` holds the nodes on the word's path that the state has to meet,
    the word's end last, without this letter's part in their numbers.
    """
    at = np.flatnonzero(_second_half(t, backwards))
    left, own = t.left[at], t.edge[at]
    levels = [4**n for n in range(1, 32) if 4**n < left.max(initial=0)]
    ends = np.cumsum(np.sum([left > n for n in levels], axis=0, dtype=np.int64) + 1 if levels else np.ones(len(at), np.int64))
    offsets = np.concatenate([[0], ends]).astype(np.int32)
    ahead = np.zeros(offsets[-1], np.uint64)
    ahead[offsets[1:] - 1] = t.end[at] ^ own
    for i, n in enumerate(levels):
        some = np.flatnonzero(left > n)
        ahead[offsets[some] + i] = t.above[at[some] + n] ^ own[some]
    path = pa.ListArray.from_arrays(pa.array(offsets), pa.array(ahead.view(np.int64)))
    return _longs(key=t.key[at], own=own).append_column("ahead", path)


def _deleting(t: _Trie, backwards: bool) -> pa.RecordBatch:
    """Words and where they end without one of their letters; of equal letters in a row, only one goes."""
    moved = _edges(t.letters, t.depth - 1)
    upto = np.concatenate([[np.uint64(0)], np.bitwise_xor.accumulate(moved)]) if len(moved) else np.zeros(1, np.uint64)
    place = np.arange(len(moved))
    rest = upto[place + t.left] ^ upto[place + 1]
    other = np.append(t.letters[1:] != t.letters[:-1], True)
    alone = (t.depth == 0) | np.concatenate([[True], other[:-1]]) if backwards else (t.left == 1) | other
    at = _second_half(t, backwards) & alone[: len(moved)]
    return _longs(word_end=t.end[at], near_end=(t.above ^ rest)[at])


def _end_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for backwards in (False, True):
            t = _trie(batch.column("word"), backwards)
            yield batch.append_column("end", pa.array(t.end[t.left == 1].view(np.int64)))


def near_words(words: DataFrame) -> DataFrame:
    """``word, n, near, near_n``: every pair of ``words`` (``word, n``) that one edit turns into each other.

    Each pair is listed once.  ``words`` holds distinct words of at least
    ``LETTERS`` letters up to U+00FF.
    """
    ship_package(words.sparkSession)
    edges = words.mapInArrow(_rows(_edge_rows), "key long, edge long").distinct()
    states = words.mapInArrow(_rows(_replacing), "key long, own long, ahead array<long>")
    moved = states.join(edges, "key").where("edge > own").select(
        F.element_at("ahead", -1).bitwiseXOR(F.col("own")).alias("word_end"),
        F.transform("ahead", lambda node: node.bitwiseXOR(F.col("edge"))).alias("ahead"),
    )
    nodes = words.mapInArrow(_rows(_node_rows), "node long")
    longest = words.agg(F.max(F.length("word"))).first()[0] or 0
    level = 0
    while 4 ** (level + 1) < longest - longest // 2:
        node = F.coalesce(F.get("ahead", F.lit(level)), F.element_at("ahead", -1))
        moved = moved.join(nodes, node == F.col("node"), "left_semi")
        level += 1
    replaced = moved.select("word_end", F.element_at("ahead", -1).alias("near_end"))
    deleted = words.mapInArrow(_rows(_deleting), "word_end long, near_end long")
    ends = words.mapInArrow(_end_rows, "word string, n long, end long")
    near = ends.select(F.col("word").alias("near"), F.col("n").alias("near_n"), F.col("end").alias("near_end"))
    found = replaced.unionByName(deleted).join(near, "near_end")
    pairs = found.join(ends, F.col("word_end") == F.col("end"))
    return pairs.where(F.levenshtein("word", "near", 1) == 1).select("word", "n", "near", "near_n")


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root``: the last form that each word's forms lead to.

    A form is ``RATIO`` times as frequent as its word, so chains are short.
    Every pass follows them twice as far as the one before.
    """
    roots = store(forms.select("word", F.col("form").alias("root")), "spelling_roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("_further"))
        joined = roots.join(further, "root", "left")
        if joined.where("_further IS NOT NULL").isEmpty():
            return roots
        roots = store(joined.select("word", F.coalesce("_further", "root").alias("root")), "spelling_roots")


def variants(found: DataFrame) -> DataFrame:
    """Words and their usual forms: ``word, form, root, n, n_near, form_n``.

    ``found`` holds a ``word`` for each occurrence, as ``document_words``
    gives them; shorter and rarer words than ``LETTERS`` and ``OCCURRENCES``
    ask for are left out.  ``n`` counts a word, ``n_near`` the words one edit
    away.  ``form`` is the most frequent of those, the first in code-point
    order among equals, if it is ``RATIO`` times as frequent as the word.
    ``root`` is the last form reached by way of others, or the word itself.
    """
    words = found.where(F.length("word") >= LETTERS).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    words = store(words.where(F.col("n") >= OCCURRENCES), "spelling_words")
    both = F.array(
        F.struct("word", "near", F.col("near_n").alias("n")),
        F.struct(F.col("near").alias("word"), F.col("word").alias("near"), "n"),
    )
    usual = F.min(F.struct((-F.col("n")).alias("n"), "near"))
    near = near_words(words).select(F.inline(both)).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), usual.alias("_f"))
    frequent = -F.col("_f.n") >= RATIO * F.col("n")
    known = store(
        words.join(near, "word", "left").select(
            "word",
            F.when(frequent, F.col("_f.near")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(frequent, -F.col("_f.n")).alias("form_n"),
        ),
        "spelling_forms",
    )
    rows = known.join(_roots(known.where("form IS NOT NULL")), "word", "left")
    return rows.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
