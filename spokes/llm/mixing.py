"""Mix sources to target weights by repeating or thinning their documents.

Words are summed per source, the targets are filled up by weight below each
source's limit, and every document is taken ``floor(rate)`` times plus once
more with a probability of the remaining fraction.  That last copy depends
only on a hash of the document's ID and a seed, so a rerun takes the same
documents.  Everything stays in DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokes.llm.tables import ROW, packed, unpacked
from spokes.sinks.tables import store

#: Weights of the sources in code-point order, repeating.
WEIGHTS = (5, 2, 1)
#: Words to take, as a share of the words there are.
SHARE = 1.5
#: The most often that a source's words may be taken.
MAX_REPEATS = 2.0
#: Hash seeds tried per source; the one that comes closest to the target is used.
SEEDS = 32

_WORD = r"[^\x20\x09-\x0D]+"
_SIZE, _PLAN = "_size", "_plan"


def word_count(text: Column) -> Column:
    """Number of runs without white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(_WORD)), F.lit(0)).cast("long")


def source_targets(
    sizes: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    share: float = SHARE,
    max_repeats: float = MAX_REPEATS,
) -> DataFrame:
    """``source, source_size, target`` for the rows ``source, size``.

    A target in proportion to the weight stops at ``max_repeats`` times the
    source's words; what is above is shared again by weight.  All limits
    below the common level are found at once: sources are ordered by the
    level that fills them, and a source is full if filling all others to
    that level takes no more than there is to give.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    everything = Window.partitionBy()
    upto = Window.orderBy("full_at")
    given = F.sum("source_size").over(everything) * F.lit(float(share))
    filled = F.sum("limit").over(upto) + F.col("full_at") * (
        F.sum("weight").over(everything) - F.sum("weight").over(upto)
    )
    level = (F.col("given") - F.sum(F.when(F.col("full"), F.col("limit")).otherwise(0.0)).over(everything)) / F.sum(
        F.when(~F.col("full"), F.col("weight"))
    ).over(everything)
    return (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn % len(weights) + 1))
        .withColumn("limit", F.col("source_size") * F.lit(float(max_repeats)))
        .withColumn("full_at", F.col("limit") / F.col("weight"))
        .withColumn("given", given)
        .withColumn("full", filled <= F.col("given"))
        .select(
            "source",
            "source_size",
            F.when(F.col("full"), F.col("limit")).otherwise(F.col("weight") * level).alias("target"),
        )
    )


def _copies(rate: Column, doc_id: Column, seed: Column) -> Column:
    """``floor(rate)``, plus one if the document's hash falls into the fraction."""
    chance = F.pmod(F.xxhash64(seed, doc_id), F.lit(1 << 40)) / F.lit(float(1 << 40))
    return (F.floor(rate) + (chance < rate - F.floor(rate)).cast("long")).cast("long")


def mixing_plan(
    sizes: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    share: float = SHARE,
    max_repeats: float = MAX_REPEATS,
) -> DataFrame:
    """``source, source_size, target, rate, seed`` for the rows ``doc_id, source, size``.

    One row per source, stored in the shared folder: its known size lets
    Spark choose how to join it.
    """
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    targets = store(source_targets(sizes, weights, share, max_repeats).withColumn("rate", rate), "mixing_targets")
    taken = [F.sum(F.col("size") * _copies(F.col("rate"), F.col("doc_id"), F.lit(k))) for k in range(SEEDS)]
    misses = F.array_min(F.array(*[F.struct(F.abs(t - F.first("target")), F.lit(k)) for k, t in enumerate(taken)]))
    seeds = _with_plan(sizes, targets).groupBy("source").agg(misses["col2"].alias("seed"))
    return store(
        targets.join(seeds.withColumnRenamed("source", "_s"), F.col("source").eqNullSafe(F.col("_s"))).drop("_s"),
        "mixing_plan",
    )


def _with_plan(sizes: DataFrame, plan: DataFrame) -> DataFrame:
    return sizes.join(plan.withColumnRenamed("source", "_s"), F.col("source").eqNullSafe(F.col("_s"))).drop("_s")


def document_sizes(docs: DataFrame) -> DataFrame:
    """``doc_id, source, size`` of every document, stored in the shared folder."""
    return store(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "document_sizes")


def mixture(docs: DataFrame, **options) -> DataFrame:
    """``doc_id, size, source_size, target, taken`` of every document.

    ``taken`` is the words that the mix takes of the document, repeats
    counted.  A NULL source is a source of its own, last in order.  Empty and
    NULL texts have no words; a source without any gets target 0.  Rows with
    the same ID are taken equally often.  An empty table gives no rows.
    """
    sizes = document_sizes(docs)
    taken = F.col("size") * _copies(F.col("rate"), F.col("doc_id"), F.col("seed"))
    return _with_plan(sizes, mixing_plan(sizes, **options)).select(
        "doc_id", "size", "source_size", "target", taken.alias("taken")
    )


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as it is taken, with its own columns."""
    plan = mixing_plan(document_sizes(docs), **options)
    plan = plan.select(F.col("source").alias("_s"), F.struct("rate", "seed").alias(_PLAN))
    rows = packed(docs).join(plan, F.col(f"{ROW}.source").eqNullSafe(F.col("_s")))
    copies = _copies(F.col(f"{_PLAN}.rate"), F.col(f"{ROW}.doc_id"), F.col(f"{_PLAN}.seed"))
    return unpacked(rows.select(ROW, F.explode(F.array_repeat(F.lit(0), copies.cast("int")))))
