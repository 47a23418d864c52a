"""Prepare a training corpus: filter, de-duplicate, decontaminate, mix, write tokens.

Each stage takes ``(spark, docs, data_dir)``, works on all documents that the
stage before it kept and returns a DataFrame.  Its result is written to the
shared folder and read again, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spokes.llm import contamination, jobs, mixing, near_duplicates, token_files, toxicity
from spokes.llm.tables import landed
from spokes.sinks.tables import store


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that a model trained on the labelled ones does not find toxic."""
    return toxicity.without_toxic(docs, jobs.toxicity_model(spark, data_dir, docs))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The first document of each group of near-duplicates."""
    return near_duplicates.one_of_each(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without much text of the benchmark."""
    return contamination.clean_documents(docs, landed(spark, data_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents repeated or thinned so that each source has its target share."""
    return mixing.mixed_documents(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token sequence files of all documents; one row per document, read back from them."""
    return token_files.document_checksums(jobs.token_index(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_of_each),
    ("benchmark decontamination", drop_contaminated),
    ("source mixing", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the landed documents."""
    docs = landed(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, data_dir), f"corpus_{name.replace(' ', '_')}")
    return docs
