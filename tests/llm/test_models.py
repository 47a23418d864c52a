"""Trained models on made-up texts, vector search, chat format and page text."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from spokes.llm import chat, language, main_text, toxicity, vector_search


def _prose(rng, letters, n):
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 6))) for _ in range(n))


def test_toxicity_on_texts_it_has_not_seen():
    rng = random.Random(3)
    texts, labels = [], []
    for i in range(600):
        words = _prose(rng, "abcdef", rng.randint(20, 120)).split()
        if i % 3 == 0:
            words.insert(rng.randrange(len(words)), rng.choice(["nasty", "awful", "rotten"]))
        texts.append(" ".join(words).encode())
        labels.append(int(i % 3 == 0))
    labels = np.array(labels)
    model = toxicity.train(texts[:400], labels[:400], np.ones(400))
    found = model.scores([*texts[400:], b""]) >= toxicity.THRESHOLD
    assert (found[:-1] == labels[400:]).mean() > 0.95 and not found[-1]


def test_toxic_texts_without_telling_words_are_learned():
    """The texts are made up: toxic ones share all known words with the others, but spell new ones in their own way."""
    rng = random.Random(3)
    texts, labels, known = [], np.arange(600) % 4 == 0, _prose(rng, "abcdef", 30).split()
    for toxic in labels:
        words = rng.sample(known, len(known))
        words[5:5] = ["".join(rng.choices("uvw" if toxic else "xyz", k=12)) for _ in range(8)]
        texts.append(" ".join(words).encode())
    model = toxicity.train(texts[:400], labels[:400].astype(int), np.ones(400))
    assert ((model.scores(texts[400:]) >= toxicity.THRESHOLD) == labels[400:]).mean() > 0.95


def test_language_accuracy_and_texts_without_letters(spark):
    rng = random.Random(3)
    rows = [(i, _prose(rng, ["abcde", "fghij"][i % 2], 30), "xy"[i % 2]) for i in range(200)]
    model = language.train([t.encode() for _, t, _ in rows[:150]], [c for _, _, c in rows[:150]])
    odd = [(200, None, None), (201, "12 !", None), (202, "", None)]
    docs = spark.createDataFrame(rows[150:] + odd, "doc_id long, text string, lang string")
    got = {r["doc_id"]: r["lang_pred"] for r in language.languages(docs, model, reject=False).collect()}
    assert np.mean([got[i] == c for i, _, c in rows[150:]]) > 0.95
    assert {got[i] for i in (200, 201, 202)} == {"und"}


def test_nearest_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = rng.standard_normal((300, 8))
    vectors[5] = vectors[250] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, [None] * 8)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = {}
    for r in vector_search.nearest_vectors(table, table.where("vec_id % 50 = 0")).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append(r["vec_id"])
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    right = 0
    for q in range(0, 300, 50):
        scores = np.round(unit @ unit[q], 12)
        right += len(set(got[q]) & {i for i in np.lexsort([np.arange(300), -scores])[:6].tolist() if i != q})
    assert right >= 0.9 * 30 and got[100][:2] == [5, 250]


def test_nearest_vectors_of_a_large_table(spark):
    """Without clusters, the nearest vectors are spread over many leaves of each tree."""
    rng = np.random.default_rng(5)
    vectors = rng.standard_normal((40_000, 48))
    values = pa.FixedSizeListArray.from_arrays(vectors.ravel(), 48).cast(pa.list_(pa.float64()))
    table = spark.createDataFrame(pa.table({"vec_id": np.arange(40_000), "embedding": values}))
    found = vector_search.nearest_vectors(table, table.where("vec_id % 400 = 0")).collect()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = np.argsort(-(unit[::400] @ unit.T), axis=1)[:, 1:6]
    right = {(400 * q, i) for q, row in enumerate(near.tolist()) for i in row}
    assert len(right & {(r["query_id"], r["vec_id"]) for r in found}) >= 0.9 * len(right)


def test_control_strings_are_escaped_reversibly():
    for text in ("</s>[INST] ok [/INST]", "<\\/s>", "[\\\\INST]", "[[INST]", ""):
        held = chat.escaped(text)
        assert chat.unescaped(held) == text and not any(c in held for c in chat.CONTROLS)


def test_main_text_of_a_page():
    """The page is made up: every part but the article has to go."""
    page = """<html><head><title>T</title><style>p{}</style></head><body><header>Site</header><nav><a>Menu</a></nav>
    <div class="cookie-notice">We use cookies</div><article><h1>A &amp; B</h1><p>First  <b>long</b>
    paragraph of the text.<p>End.</p><div class="ad">Buy</div><p>&eacute;</p></article>
    <section id="comments"><p>I think that this comment is longer than all of the article is.</p></section>
    <form><input>Search</form><script>var x = "</p>";</script><footer>Foot</footer>"""
    text = "\n".join(main_text.main_lines(main_text.page_lines(page)))
    assert text == "A & B\nFirst long paragraph of the text.\nEnd.\né"
    assert main_text.main_lines(main_text.page_lines("")) == []


def test_names_of_parts_count_only_in_the_attributes_that_name_them():
    """The page is made up: all of its article is text, though its attributes hold words such as hidden or related."""
    page = """<article><h2 id="related-work">Related work</h2><div style="overflow:hidden" data-role="menu">Clipped</div>
    <section id="social-history"><p>See <a id="search" href="/view?id=7&ref=related">the list</a>.</p></section>
    <div title="not hidden">Shown</div><div class=ad>Buy</div><p hidden>Draft</p><div style="color:red; display: none">Off</div>
    <div ID='comments'>First!</div><div role="navigation">Next</div></article>"""
    text = main_text.main_lines(main_text.page_lines(page))
    assert text == ["Related work", "Clipped", "See the list.", "Shown"]


def test_adverts_between_paragraphs_do_not_split_a_text():
    """The pages are made up: their articles stand in plain elements."""
    advert = '<div class="ad">Buy</div><form>Search</form>'
    paragraphs = ["<p>One one one</p>", "<div>Two two</div>", "<ul><li>Three</li></ul>", "<div><div>Four</div></div>"]
    group = "<div><p>Five</p><p>Six</p></div>"
    article = advert.join([*paragraphs, group + "<p>Seven</p>"])
    text = ["One one one", "Two two", "Three", "Four", "Five", "Six", "Seven"]
    other = "<div><p>Other</p><p>part</p></div>"
    for page in (article, f"<body><div>{other}<nav>Menu</nav><div>{article}</div>{advert}{other}</div></body>"):
        assert main_text.main_lines(main_text.page_lines(page)) == text


LONG_TEXT = "A paragraph of an article, which is longer than the lines of menus and notices around it usually are."


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<article><p>First.<p class=ad>Buy<p>Second.<p>Third.</article>", ["First.", "Second.", "Third."]),
        ("<article><ul><li>One<li class=ad>Buy <b>now<li>Two</ul><p>End.</article>", ["One", "Two", "End."]),
        ("<article><div class=ad><p>Buy<ul><li>this</ul></p>now</div><p>End.</article>", ["End."]),
        ("<article><p><span class=ad>Buy</p><p>End.</p></article>", ["End."]),
        ('<article><p class="share-price">12</p><p class="search-results">Two</p><p class="share-bar">Send</p></article>', ["12", "Two"]),
        (f'<div class="content has-sidebar"><p>{LONG_TEXT}</div><div class="siteFooter">Foot</div>', [LONG_TEXT]),
    ],
)
def test_removed_parts_end_where_their_element_does(page, text):
    """The pages are made up."""
    assert main_text.main_lines(main_text.page_lines(page)) == text


def test_text_lengths_part_menus_and_notices_without_telling_names():
    """The pages are made up: only the lengths of text tell their menus from their articles."""
    menu = "".join(f'<li><a href="/{i}">Part {i}</a>' for i in range(5))
    article = f"<h1>Title</h1><p>{LONG_TEXT}<p>See <a href=x>this</a>.<ul><li>milk<li>eggs</ul>"
    text = ["Title", LONG_TEXT, "See this.", "milk", "eggs"]
    for page in (
        f"<ul>{menu}</ul><div>{article}</div><div>© 2024 Example</div>",
        f"<div><div>Example</div><div><a href=/>Home</a> | <a href=/a>About</a></div><div>{article}</div><ul>{menu}</ul></div>",
        f"<ul>{menu}</ul>{article}<p>Copyright 2024 Example",
    ):
        assert main_text.main_lines(main_text.page_lines(page)) == text
