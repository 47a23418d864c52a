"""Runnable jobs over the landed text tables: each takes a session and their folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokes.llm import (
    chat,
    contamination,
    language,
    main_text,
    mixing,
    near_duplicates,
    packing,
    repeated_text,
    token_files,
    toxicity,
    vector_search,
)
from spokes.llm.tables import landed


def _fold(doc_id: str, folds: int) -> Column:
    """The part of the documents that a row belongs to when models are judged."""
    return F.crc32(F.col(doc_id).cast("string")) % folds


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix with the standard source weights takes."""
    return mixing.mixture(landed(spark, data_dir, "documents"))


def token_checksums(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as token sequence files and read each document's checksum back.

    ``tokenizer_dir`` holds the tokenizer files and defaults to the
    environment variable ``TOKENIZER_DIR``.
    """
    return token_files.document_checksums(token_index(landed(spark, data_dir, "documents"), tokenizer_dir))


def token_index(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Write ``docs`` as token sequence files with the word-level tokenizer; one row per file."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return token_files.write_sequences(docs, os.path.join(folder, "word_bpe_49k.json"), end_id=2)


def packed_pieces(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack all documents into sequences of 4,096 tokens and list the pieces of every sequence."""
    file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.sequence_pieces(packing.packed_sequences(landed(spark, data_dir, "documents"), file, end_id=2))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold passages of which benchmark items, and how much of them."""
    return contamination.contamination(landed(spark, data_dir, "documents"), landed(spark, data_dir, "benchmark"))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near-duplicates that each document belongs to, and its number of links."""
    return near_duplicates.near_duplicates(landed(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, by a model that has seen three quarters of the labels.

    ``held_out`` marks the documents whose labels it has not seen.
    """
    docs = landed(spark, data_dir, "documents")
    scored = toxicity.toxicity(docs, toxicity_model(spark, data_dir, docs))
    held_out = F.coalesce(_fold("doc_id", 4) == 2, F.lit(False))
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def toxicity_model(spark: SparkSession, data_dir: str, docs: DataFrame) -> toxicity.ToxicityModel:
    """Train on the labelled ``docs`` outside the held-out quarter."""
    return toxicity.fit(docs, landed(spark, data_dir, "labels").where(_fold("doc_id", 4) != 2))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, by a model trained on two thirds of them.

    ``held_out`` marks the others.  Every text with a letter gets an answer.
    """
    docs = landed(spark, data_dir, "documents")
    held_out = F.coalesce(_fold("doc_id", 3) == 1, F.lit(False))
    found = language.languages(docs, language.fit(docs.where(~held_out)), reject=False)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one, among all."""
    vectors = landed(spark, data_dir, "embeddings")
    return vector_search.nearest_vectors(vectors, vectors.where(F.col("vec_id") % 50 == 0))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    return main_text.main_texts(landed(spark, data_dir, "pages"))


def conversation_digests(turns: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Format ``turns`` with the byte-level tokenizer and read every conversation back."""
    file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return chat.conversation_digests(chat.formatted_turns(turns, file), file)


def repeated_text_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats text found elsewhere, and a digest of what is left."""
    return repeated_text.without_repeats(landed(spark, data_dir, "documents")).drop("kept")
