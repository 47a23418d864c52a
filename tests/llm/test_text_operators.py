"""Operators on documents, each against a brute-force version on made-up rows.

The rows include NULLs, empty and repeated texts, and columns whose names an
operator might use itself.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from spokes.llm import contamination, mixing, near_duplicates, repeated_text, token_files
from spokes.llm.suffix_array import suffix_array

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, source string, size string, leaf string"


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    vocabulary = ["".join(rng.choices("abcdeé", k=rng.randint(2, 7))) for _ in range(400)]
    prose = lambda n: " ".join(rng.choices(vocabulary, k=n))
    shared = prose(60)
    found = {i: prose(rng.randint(1, 150)) for i in range(40)}
    found |= {40 + i: prose(20) + " " + shared + ". " + prose(20) for i in range(8)}
    for i in range(50, 62):
        changed = found[40].split()
        changed[rng.randrange(len(changed))] = "CHANGED"
        found[i] = " ".join(changed)
    return found | {70: None, 71: "", 72: found[41], 73: found[41], 74: " \n", 75: "one two"}


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None if i % 7 == 0 else f"s{i % 3}", "x", "y") for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def test_suffix_array_equals_sorted_suffixes():
    rng = random.Random(1)
    for n in range(200):
        text = bytes(rng.choices(b"aab\x00c"[: 1 + n % 5], k=n % 40))
        assert suffix_array(text).tolist() == sorted(range(len(text)), key=lambda i: text[i:])


@pytest.mark.parametrize("crowded", [2000, 2])
def test_repeated_text(docs, texts, crowded, monkeypatch):
    monkeypatch.setattr(repeated_text, "CROWDED", crowded)
    data = {i: (t or "").encode() for i, t in texts.items()}
    size = repeated_text.LENGTH
    count = Counter(t[i : i + size] for t in data.values() for i in range(len(t) - size + 1))
    for row in repeated_text.without_repeats(docs).collect():
        text = data[row["doc_id"]]
        gone = {i + k for i in range(len(text) - size + 1) if count[text[i : i + size]] > 1 for k in range(size)}
        kept = bytes(c for i, c in enumerate(text) if i not in gone)
        assert (row["n_bytes"], row["n_removed"]) == (len(text), len(gone))
        assert row["n_spans"] == sum(i - 1 not in gone for i in gone)
        assert row["kept_sha256"] == hashlib.sha256(kept).hexdigest()


@pytest.mark.parametrize("bucket", [500, 4])
def test_near_duplicates(docs, texts, bucket, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BUCKET", bucket)
    sets = {}
    for i, t in texts.items():
        w = words(t)
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    near = lambda a, b: sets[a] and sets[b] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])
    links = {i: [j for j in sets if j != i and near(i, j)] for i in sets}
    for row in near_duplicates.near_duplicates(docs).collect():
        group, ahead = {row["doc_id"]}, [row["doc_id"]]
        while ahead:
            new = set(links[ahead.pop()]) - group
            group |= new
            ahead += new
        assert (row["class_id"], row["n_links"]) == (min(group), len(links[row["doc_id"]]))
    kept = near_duplicates.one_of_each(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} >= {70, 71, 74}


def test_contamination(spark, docs, texts):
    items = [("a", " ".join(texts[40].split()[25:60])), ("b", "One, two"), ("c", None), ("d", "?"), ("b", "one two")]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    windows = {}
    for item, text in items:
        w = words(text)
        for k in range(max(1, len(w) - 12) if w else 0):
            windows.setdefault(tuple(w[k : k + 13]), set()).add(item)
    for limit in (contamination.PASS_BYTES, 10):
        for row in contamination.contamination(docs, benchmark, pass_bytes=limit).collect():
            w, hit, found = words(texts[row["doc_id"]]), set(), set()
            for window, names in windows.items():
                for k in range(len(w) - len(window) + 1):
                    if tuple(w[k : k + len(window)]) == window:
                        hit |= set(range(k, k + len(window)))
                        found |= names
            assert (row["n_words"], row["n_hit"], row["items"]) == (len(w), len(hit), sorted(found))
            assert row["contaminated"] == (len(hit) > 0 and 20 * len(hit) >= len(w))
    nothing = contamination.clean_documents(docs, benchmark.limit(0))
    assert nothing.count() == docs.count() and nothing.columns == docs.columns


def test_source_targets_are_filled_up_by_weight(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 100), ("c", 100), (None, 90)], "source string, size long")
    got = {r["source"]: r["target"] for r in mixing.source_targets(sizes).collect()}
    # 450 words by weights 5, 2, 1, 5: a stops at 20 and NULL at 180; b and c share the other 250.
    assert got["a"] == 20 and got[None] == 180
    assert got["b"] == pytest.approx(250 * 2 / 3) and got["c"] == pytest.approx(250 / 3)


def test_mixture_repeats_documents_up_to_twice(docs, texts):
    rows = {r["doc_id"]: r for r in mixing.mixture(docs).collect()}
    assert len(rows) == len(texts)
    assert all(r["taken"] <= 2 * r["size"] for r in rows.values())
    assert all(r["size"] == len((texts[i] or "").split()) for i, r in rows.items())
    mixed = Counter(r["doc_id"] for r in mixing.mixed_documents(docs).collect())
    assert all(mixed[i] * r["size"] == r["taken"] for i, r in rows.items())


def test_token_files_hold_what_the_tokenizer_gives(docs, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, start = Tokenizer.from_file(path), 0
    index = token_files.write_sequences(docs, path, end_id=2, length=64)
    got = {r["doc_id"]: tuple(r)[1:] for r in token_files.document_checksums(index).collect()}
    for i in sorted(texts):
        ids = [*tokenizer.encode(texts[i] or "", add_special_tokens=False).ids, 2]
        assert got[i] == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_empty_tables(docs):
    none = docs.limit(0)
    assert near_duplicates.near_duplicates(none).count() == 0
    assert repeated_text.without_repeats(none).count() == 0
    assert mixing.mixture(none).count() == 0
    index = token_files.write_sequences(none, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=2)
    assert token_files.document_checksums(index).count() == 0
