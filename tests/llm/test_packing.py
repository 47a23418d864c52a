"""Packed sequences hold every token once, stay within their length and waste little of it."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from spokes.llm import packing


def padding(sizes) -> int:
    return sum(packing.LENGTH - int(s) for s in sizes if int(s) & (int(s) - 1))


@pytest.mark.parametrize("longest", [1, 40, 3000, 3001, 20_000])
def test_dealt_pieces_cover_all_tokens_evenly(longest):
    rng = np.random.default_rng(longest)
    counts = np.full(600, 3000) if longest == 3001 else rng.integers(1, longest + 1, 1_000_000 // longest % 5000 + 50)
    dealt = packing.deal(counts)
    order = np.argsort(dealt["start"])
    ends = np.cumsum(dealt["size"][order])
    assert ends[-1] == counts.sum() and (ends - dealt["size"][order] == dealt["start"][order]).all()
    sequences = np.bincount(dealt["sequence"], dealt["size"])
    assert 0 < sequences.min() and sequences.max() <= packing.LENGTH
    assert padding(sequences) <= 0.005 * counts.sum() + packing.LENGTH * packing.SLACK / 100


def test_even_partition_of_a_known_case():
    part = packing.even_partition(np.array([8, 7, 6, 5, 4]), 2)
    assert sorted(np.bincount(part, [8, 7, 6, 5, 4])) == [14, 16]


def test_pieces_match_directly_encoded_texts(spark):
    texts = {1: "Words, and more words.*** " * 900, 2: None, 3: "", 4: "\xc9t\xe9 x's <|endoftext|> 12", 5: "same", 6: "same"}
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, ids string").repartition(2)
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = packing.sequence_pieces(packing.packed_sequences(docs, file, end_id=2)).toPandas()
    tokenizer = Tokenizer.from_file(file)
    for doc_id, text in texts.items():
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        pieces = rows[rows.doc_id == doc_id].sort_values("start")
        assert pieces.start.tolist() == (pieces.length.cumsum() - pieces.length).tolist() and pieces.length.sum() == len(ids)
        assert set(pieces.doc_tokens) == {len(ids)}
        assert [zlib.crc32(ids[s : s + n].tobytes()) for s, n in zip(pieces.start, pieces.length)] == pieces.ids_crc32.tolist()
    rows = rows.sort_values(["sequence_id", "offset"])
    assert (rows.groupby("sequence_id").length.cumsum() - rows.length == rows.offset).all()
    assert packing.packed_sequences(docs.limit(0), file, end_id=2).count() == 0
