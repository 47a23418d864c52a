"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
from collections import Counter

from spokes.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def brute_force(counts: Counter) -> dict[str, tuple]:
    counts = {w: n for w, n in counts.items() if len(w) >= spelling.LETTERS and n >= spelling.OCCURRENCES}
    found = {}
    for word, n in counts.items():
        near = [v for v in counts if one_edit(word, v)]
        form = min(near, key=lambda v: (-counts[v], v), default=None)
        usual = form is not None and counts[form] >= spelling.RATIO * n
        found[word] = (form if usual else None, n, len(near), counts[form] if usual else None)
    roots = {}
    for word in found:
        root = word
        while found[root][0]:
            root = found[root][0]
        roots[word] = (found[word][0], root, *found[word][1:])
    return roots


def test_variants_equal_all_pairs(spark):
    rng = random.Random(3)
    words = ["".join(rng.choices("ab\xe9", k=rng.randint(6, 12))) for _ in range(250)]
    # Long words that differ near either end, equal letters in a row, and a chain of ever more frequent forms.
    long = "".join(rng.choices("abcde", k=600))
    words += [long, "x" + long[1:], long[:-1], long[:300] + long[301:], "aaaaaaaa", "aaaaaaaaa"]
    counts = Counter({w: rng.choice([1, 2, 3, 40]) for w in words}) | Counter(chained=2, chainedo=30, chainedon=400)
    rows = [(w,) for w, n in counts.items() for _ in range(n)]
    got = spelling.variants(spark.createDataFrame(rows, "word string")).collect()
    assert {r["word"]: tuple(r)[1:] for r in got} == brute_force(counts)
    assert len(got) == len({r["word"] for r in got})


def test_words_of_odd_texts(spark):
    rows = [(1, "Stra\xdfenbahn, caf\xe9teria2longer-WORDING"), (1, None), (2, ""), (None, "\xc9l\xe9phants œuvres")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = spelling.document_words(docs).collect()
    assert sorted(r["word"] for r in got) == sorted(["stra\xdfenbahn", "caf\xe9teria", "wording", "\xc9l\xe9phants"])
    assert spelling.variants(spark.createDataFrame([], "word string")).collect() == []
