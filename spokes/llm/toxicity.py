"""Score documents for toxicity with a recurrent network over overlapping word windows.

A document's score is that of its worst window, so one passage is enough
however long the text is.  The network learns from whole labelled texts in
which no passage is marked: each text is represented by the window that looks
worst so far, at first by how its words are spread over toxic and clean texts,
which is also where the word embeddings start.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokes.llm.recurrent import CHARACTER_CLASS, CLASSES, Adam, Network
from spokes.llm.tables import ROW, packed, unpacked
from spokes.llm.text import Words, joined, slices, texts_of, words_of
from spokes.session import ship_package

#: Words of a window, and from one window's start to the next.
WINDOW, STRIDE = 32, 16
#: Labelled texts of each class that the network learns from at most.
SAMPLE = 1500
#: Texts of the sample that must hold a word for it to get an embedding.
KNOWN_FROM = 3
#: Weight of a toxic text while no passage of it looks toxic: it may be labelled
#: wrongly, or be of a kind that is still to be learned.
UNSURE = 0.5
#: Score from which a document counts as toxic.
THRESHOLD = 0.3

_STEPS, _STEPS_PER_CHOICE, _BATCH, _RATE = 240, 60, 256, 0.01
_AT_ONCE, _SCORED_BYTES = 2048, 1 << 18


def _windows(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Text and first word of every window; the last one ends at or after the text's end."""
    counts = words.counts
    per_text = np.where(counts > 0, np.maximum(0, -((WINDOW - counts) // STRIDE)) + 1, 0)
    text = np.repeat(np.arange(len(counts)), per_text)
    nth = np.arange(len(text)) - np.repeat(np.cumsum(per_text) - per_text, per_text)
    return text, words.first[:-1][text] + nth * STRIDE


@dataclass(frozen=True)
class ToxicityModel:
    """A trained network and the words it knows, by hash."""

    known: np.ndarray
    network: Network

    def numbers(self, words: Words) -> np.ndarray:
        """Each word's embedding number, 0 for a word not known."""
        if not len(self.known):
            return np.zeros(len(words.hashes), np.int64)
        at = np.minimum(np.searchsorted(self.known, words.hashes), len(self.known) - 1)
        return np.where(self.known[at] == words.hashes, at + 1, 0)

    def window_logits(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        text, start = _windows(words)
        logits = np.empty(len(start), np.float32)
        if len(start):
            characters = self.network.values["characters"][CHARACTER_CLASS[words.data]]
            spelled = np.add.reduceat(characters, words.starts) / (words.ends - words.starts)[:, None]
            spelled = spelled.astype(np.float32)
            gates = self.network.inputs(self.numbers(words), spelled)
            whole = start + WINDOW <= words.first[1:][text]
            for full in (True, False):
                chosen = np.flatnonzero(whole == full)
                for part in np.array_split(chosen, -(-len(chosen) // _AT_ONCE)) if len(chosen) else []:
                    place = start[part] + np.arange(WINDOW)[:, None]
                    mask = None if full else place < words.first[1:][text[part]]
                    place = np.minimum(place, len(words.hashes) - 1)
                    logits[part] = self.network.logits({w: x[place] for w, x in gates.items()}, mask)
        return text, start, logits

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """Probability that each text is toxic; 0 for a text without words."""
        text, _, logits = self.window_logits(words_of(texts))
        worst = np.full(len(texts), -np.inf)
        np.maximum.at(worst, text, logits)
        return 1 / (1 + np.exp(-np.clip(worst, -700, 700))) * np.isfinite(worst)


def _highest(text: np.ndarray, start: np.ndarray, score: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, first word and score of each text's highest-scored window."""
    order = np.lexsort([-score, text])
    first = np.flatnonzero(np.diff(text[order], prepend=-1))
    return text[order][first], start[order][first], score[order][first]


def _class_shares(words: Words, chosen: np.ndarray) -> np.ndarray:
    """How the bytes of each chosen word are divided over the character classes."""
    starts = words.starts[chosen].ravel()
    length = words.ends[chosen].ravel() - starts
    word = np.repeat(np.arange(len(length)), length)
    place = np.repeat(starts - (np.cumsum(length) - length), length) + np.arange(length.sum())
    found = np.bincount(word * CLASSES + CHARACTER_CLASS[words.data[place]], minlength=len(length) * CLASSES)
    return (found.reshape(-1, CLASSES) / length[:, None]).astype(np.float32).reshape(*chosen.shape, CLASSES)


def _leaning(parts: list[Words], toxic: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words that several texts hold, and how surely each speaks for toxic texts (above 0) or clean ones."""
    hashes, label, before = [np.empty(0, np.uint64)], [np.empty(0, np.int64)], 0
    for part in parts:
        order = np.lexsort((part.text, part.hashes))
        word, text = part.hashes[order], part.text[order]
        once = np.append(True, (word[1:] != word[:-1]) | (text[1:] != text[:-1]))[: len(word)]
        hashes.append(word[once])
        label.append(toxic[before + text[once]])
        before += len(part.counts)
    known, which = np.unique(np.concatenate(hashes), return_inverse=True)
    label = np.concatenate(label)
    held = np.stack([np.bincount(which, label == c, len(known)) for c in (0, 1)])
    known, held = known[held.sum(axis=0) >= KNOWN_FROM], held[:, held.sum(axis=0) >= KNOWN_FROM]
    texts = np.array([[(toxic == 0).sum()], [(toxic == 1).sum()]])
    odds = np.subtract(*np.log((held + 0.5) / (texts + 1))[::-1])
    return known, np.sign(odds) * np.maximum(0, np.abs(odds) - 1.5 * np.sqrt((1 / (held + 0.5)).sum(axis=0)))


def train(texts: list[bytes], toxic: np.ndarray, weight: np.ndarray, seed: int = 7) -> ToxicityModel:
    """Fit a model to texts, their 0/1 labels and the weight of each."""
    parts = [words_of(part) for _, part in slices(texts, _SCORED_BYTES)]
    words = joined(parts)
    known, leaning = _leaning(parts, toxic)
    model = ToxicityModel(known, Network.fresh(len(known) + 1, seed))
    if not len(words.hashes):
        return model
    model.network.values["words"] *= 0.1
    model.network.values["words"][1:, 0] = leaning
    numbers, adam, rng = model.numbers(words), Adam(model.network, _RATE), np.random.default_rng(seed)
    every = _windows(words)
    leaning = np.concatenate([[0], leaning])[np.concatenate([numbers, np.zeros(WINDOW, np.int64)])]
    worst = np.lib.stride_tricks.sliding_window_view(leaning, WINDOW)[every[1]].max(axis=1)
    while adam.step < _STEPS:
        text, start, highest = _highest(*every, worst)
        believed = weight.astype(np.float64)
        believed[text[(toxic[text] == 1) & (highest <= 0)]] *= UNSURE
        other = rng.choice(len(every[0]), min(len(every[0]), len(text)), replace=False)
        other = other[toxic[every[0][other]] == 0]
        text, start = np.concatenate([text, every[0][other]]), np.concatenate([start, every[1][other]])
        for _ in range(_STEPS_PER_CHOICE):
            part = rng.choice(len(text), min(len(text), _BATCH), replace=False)
            place = start[part] + np.arange(WINDOW)[:, None]
            mask = place < words.first[1:][text[part]]
            place = np.minimum(place, len(words.hashes) - 1)
            label, share = toxic[text[part]], believed[text[part]] / believed[text[part]].sum()
            adam.rate = _RATE * (1 - adam.step / _STEPS)
            adam.apply(model.network.gradients(numbers[place], _class_shares(words, place), mask, label, share))
        worst = np.concatenate([model.window_logits(part)[2] for part in parts])
    return model


def fit(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> ToxicityModel:
    """Train on up to ``sample`` labelled documents of each class, chosen by a hash of their IDs.

    The classes count in proportion to all labels given.
    """
    known = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull()).select("doc_id", "toxic").distinct()
    counts = dict(known.groupBy("toxic").count().collect())
    order = F.xxhash64("doc_id")
    chosen = [known.where(F.col("toxic") == c).orderBy(order, "doc_id").limit(sample) for c in (0, 1)]
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    rows = texts.join(chosen[0].unionAll(chosen[1]), "doc_id").select("text", "toxic").collect()
    toxic = np.array([r["toxic"] for r in rows], np.int64)
    share = np.array([counts.get(c, 0) / max(1, (toxic == c).sum()) for c in (0, 1)])
    return train([bytes(r["text"] or b"") for r in rows], toxic, share[toxic])


def score_with(model: ToxicityModel, docs: DataFrame) -> Callable[[str], Column]:
    """A column function that scores a text column with ``model``."""
    ship_package(docs.sparkSession)
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def score(text: pa.Array) -> pa.Array:
        found = [sent.value.scores(texts) for _, texts in slices(texts_of(text), _SCORED_BYTES)]
        return pa.array(np.concatenate(found) if found else [], pa.float64())

    return F.arrow_udf(score, "double").asNondeterministic()


def toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id, score, predicted`` of every document.

    A text without words, an empty one or NULL scores 0.
    """
    scored = docs.select("doc_id", score_with(model, docs)("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def without_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The rows of ``docs`` that score below the threshold, with their own columns."""
    scored = packed(docs).withColumn("_score", score_with(model, docs)(f"{ROW}.text"))
    return unpacked(scored.where(F.col("_score") < THRESHOLD))
