"""Tell the language of documents from averaged subword embeddings.

A text is the mean of the embeddings of all its three- and four-byte pieces,
hashed into a fixed number of places, and a linear softmax layer reads the
language from it.  Both are trained by stochastic gradient descent.  As
everything up to the softmax is linear, scoring adds up one small row of
language scores per piece.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokes.llm.text import LOWERED, slices, texts_of
from spokes.session import ship_package

PLACES_BITS = 16
SIZE = 16
#: Documents of each language that the model learns from at most.
SAMPLE = 800
#: Share of accepted answers that must be right when the rejection limit is set.
PRECISION = 0.99
UNKNOWN = "und"

_EPOCHS, _RATE = 12, 4.0
_SPREAD = np.uint32(2654435761)
_SCORED_BYTES = 1 << 18


def _pieces(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The places of all pieces of ``texts``, two per byte, and each text's first."""
    data = LOWERED[np.frombuffer(b"".join(t + b" " for t in texts) + b"   ", np.uint8)].astype(np.uint32)
    three = data[:-3] | data[1:-2] << np.uint32(8) | data[2:-1] << np.uint32(16)
    places = np.stack([three * _SPREAD, (three | data[3:] << np.uint32(24)) * _SPREAD], axis=1)
    first = np.cumsum([0, *(2 * (len(t) + 1) for t in texts[:-1])])
    return (places >> np.uint32(32 - PLACES_BITS)).ravel().astype(np.int32), first


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=-1, keepdims=True))
    return x / x.sum(axis=-1, keepdims=True)


@dataclass
class LanguageModel:
    """Language scores per place; ``limit`` is the score below which an answer is not to be trusted."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    sharpness: float = 1.0
    limit: float = 0.0

    def probabilities(self, texts: list[bytes]) -> np.ndarray:
        """One row per text, one column per language."""
        places, first = _pieces(texts)
        sums = np.add.reduceat(self.weights[places], first, axis=0)
        means = sums / np.diff(first, append=len(places))[:, None]
        return _softmax(self.sharpness * (means + self.bias))


def train(texts: list[bytes], language: list[str], seed: int = 5) -> LanguageModel:
    """Fit a model to texts and their languages; a tenth of them serves to calibrate its scores."""
    names = sorted(set(language))
    if not names:
        return LanguageModel([UNKNOWN], np.zeros((1 << PLACES_BITS, 1), np.float32), np.zeros(1))
    target = np.searchsorted(names, language)
    rng = np.random.default_rng(seed)
    embedding = (rng.standard_normal((1 << PLACES_BITS, SIZE)) / SIZE).astype(np.float32)
    layer, bias = np.zeros((SIZE, len(names)), np.float32), np.zeros(len(names), np.float32)
    bags = []
    for text in texts:
        place, count = np.unique(_pieces([text])[0], return_counts=True)
        bags.append((place, (count / count.sum()).astype(np.float32)))
    order = rng.permutation(len(texts))
    held, used = order[: len(order) // 10], order[len(order) // 10 :]
    for epoch in range(_EPOCHS):
        rate = _RATE * (1 - epoch / _EPOCHS)
        for i in rng.permutation(used):
            place, share = bags[i]
            mean = share @ embedding[place]
            error = _softmax(mean @ layer + bias)
            error[target[i]] -= 1
            back = layer @ error
            layer -= rate * np.outer(mean, error)
            bias -= 0.01 * rate * error
            embedding[place] -= rate * share[:, None] * back
    model = LanguageModel(names, embedding @ layer, bias)
    if len(held):
        _calibrate(model, [texts[i] for i in held], target[held])
    return model


def _calibrate(model: LanguageModel, texts: list[bytes], target: np.ndarray) -> None:
    """Choose how sharp the scores are, and from which score on answers are right often enough."""
    plain = np.log(model.probabilities(texts) + 1e-30)
    sharpness = 2.0 ** np.arange(-3, 6)
    loss = [-np.log(_softmax(s * plain)[np.arange(len(target)), target] + 1e-9).mean() for s in sharpness]
    model.sharpness = float(sharpness[np.argmin(loss)])
    found = _softmax(model.sharpness * plain)
    order = np.argsort(-found.max(axis=1), kind="stable")
    right = np.cumsum((found.argmax(axis=1) == target)[order]) / np.arange(1, len(order) + 1)
    enough = np.flatnonzero(right >= PRECISION)
    model.limit = float(found.max(axis=1)[order][enough[-1]]) if len(enough) else 1.0


def fit(docs: DataFrame, sample: int = SAMPLE) -> LanguageModel:
    """Train on up to ``sample`` documents of each language in ``lang``, chosen by a hash of their IDs."""
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & F.col("doc_id").isNotNull())
    chosen = known.select("doc_id", "lang", F.row_number().over(order).alias("nth")).where(F.col("nth") <= sample)
    rows = known.select("doc_id", F.col("text").cast("binary")).join(chosen, "doc_id").select("text", "lang").collect()
    return train([bytes(r["text"]) for r in rows], [r["lang"] for r in rows])


def languages(docs: DataFrame, model: LanguageModel, reject: bool = True) -> DataFrame:
    """``doc_id, lang_pred, score`` of every document.

    A text that is NULL or has no letter is ``und`` with score 0.  With
    ``reject``, so is an answer whose score is below the model's limit, but
    it keeps its score.
    """
    ship_package(docs.sparkSession)
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def guess(text: pa.Array) -> pa.Array:
        found = [sent.value.probabilities(texts) for _, texts in slices(texts_of(text), _SCORED_BYTES)]
        found = np.concatenate(found) if found else np.empty((0, 1))
        names = np.array(sent.value.languages, object)[found.argmax(axis=1)]
        return pa.StructArray.from_arrays(
            [pa.array(names, pa.string()), pa.array(found.max(axis=1), pa.float64())], ["lang", "score"]
        )

    guessed = F.arrow_udf(guess, "struct<lang:string,score:double>").asNondeterministic()
    found = docs.select("doc_id", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("_l"), guessed("text").alias("g"))
    answered = F.col("_l") & (F.col("g.score") >= model.limit) if reject else F.col("_l")
    return found.select(
        "doc_id",
        F.when(answered, F.col("g.lang")).otherwise(UNKNOWN).alias("lang_pred"),
        F.when(F.col("_l"), F.col("g.score")).otherwise(0.0).alias("score"),
    )
