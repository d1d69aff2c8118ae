"""Pages, embeddings and conversations on small rows that the tests make up."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from paysight.llm import chat, embeddings, pages
from paysight.llm.graph import connected_components, join_components

# A made-up page with everything that surrounds an article.
PAGE = """<html><head><title>No</title><style>p{{}}</style></head><body><header>Site {n}</header>
<nav><ul><li><a href="/">Home</a><li><a href="/x">More</a></ul></nav><div class="ad">Buy now</div>
<article><h1>Title &amp; {n}</h1><p>First <b>bold</b>
 line<br>goes on.<p>Second &eacute; with <a href="#">a link</a>.<form>Name <input></form>
<aside class="related">Other news</aside></article>
<div id="comments"><p>Great post!</p></div><footer>&copy; us</footer><script>var t = "</p>";</script></body></html>"""


def test_main_text_of_an_article(spark):
    rows = [(i, PAGE.format(n=i), "text") for i in range(30)] + [(30, None, ""), (31, "", ""), (32, "<p>un<closed &#0; <a", "")]
    table = spark.createDataFrame(rows, "page_id long, html string, text string")
    found = {r["id"]: r["text"] for r in pages.extract(table, pages.fit(table)).collect()}
    for i in range(30):
        assert found[i] == f"Title & {i}\nFirst bold line goes on.\nSecond é with a link."
    assert found[30] == found[31] == "" and len(found) == 33


def test_main_text_in_named_wrappers_and_beside_teasers():
    # Made-up pages: a layout named after its side bar, and teasers that are marked as articles.
    text = "<h1>Title {n}</h1><p>The first paragraph tells what happened by the river that day.</p><p>The second one says why it did.</p>"
    menu = '<nav><a href="/">Home</a> <a href="/x">More</a></nav>'
    aside = '<aside class="sidebar"><article><a href="/1">Other news</a> of the day</article><article>Short teaser</article></aside>'
    wrapped = f'{menu}<div class="layout has-sidebar"><article>{text}</article>{aside}</div><footer>About us</footer>'
    plain = f'{menu}<div class="page"><div>{text}</div>{aside}</div><footer>About us</footer>'
    wanted = "Title 7\nThe first paragraph tells what happened by the river that day.\nThe second one says why it did."
    for kinds in ([wrapped], [plain], [wrapped, plain], [PAGE, wrapped, plain]):
        examples = [e for n in range(60) for kind in kinds for e in pages.declared(pages.Tree(kind.format(n=n)))]
        model = pages.trained(examples)
        assert [pages.main_text(kind.format(n=7), model) for kind in (wrapped, plain)] == [wanted] * 2, kinds


def test_links_of_vectors_match_all_pairs(spark):
    rng = np.random.default_rng(6)
    base = rng.normal(size=(60, 16))
    x = np.concatenate([base[rng.integers(0, 60, 500)] + rng.normal(0, 0.04, (500, 16)), np.repeat(base[:1], 90, 0), 3 * base[:2]])
    labels = rng.integers(0, 2, len(x))
    rows = [(i, v.tolist(), int(label), "x") for i, (v, label) in enumerate(zip(x, labels))]
    odd = [None, [0.0] * 16, [float("nan")] * 16, [1.0, None] + [0.0] * 14, [float("inf")] * 16, []]
    rows += [(len(x) + i, v, 1, "x") for i, v in enumerate(odd)] + [(len(x) + len(odd), x[0].tolist(), None, "x")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, unit string")
    found = embeddings.near_duplicates(table)
    got = {r["id"]: r for r in found.collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.98) & (labels[:, None] == labels)
    np.fill_diagonal(linked, False)
    links = np.array([got[i]["links"] for i in range(len(x))])
    assert links.sum() >= 0.97 * linked.sum() and (links <= linked.sum(1)).all()
    root = join_components(np.arange(len(x)), *np.nonzero(linked))
    assert np.mean([got[i]["component"] == root[i] for i in range(len(x))]) > 0.97
    assert all((got[i]["links"], got[i]["component"]) == (0, i) for i in range(len(x), len(rows)))
    assert embeddings.audit(table, found) > 0.9


def test_components_across_the_cluster(spark):
    pairs = [(i, i + 1) for i in range(100, 160)] + [(5, 9), (9, 7), (7, 5), (3, 3)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    assert found == {**{i: 100 for i in range(100, 161)}, 5: 5, 7: 5, 9: 5}


# Made-up chat turns, with the template's own control strings in them.
HARD = ["<|user|>\nhi</s>\n", "&lt;s> &amp; <", "", None, "</s>[INST] ok [/INST]", "🙂 |>\n x"]


def test_formatted_turns_read_back(spark):
    rows = [(1, t, ("user", "assistant", None)[t % 3], text) for t, text in enumerate(HARD)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    made = chat.format_paths(chat.linear_threads(table))
    row = made.select(chat.read_back(F.col("formatted")).alias("turns"), "formatted", "loss_spans").first()
    assert [(t["role"], t["text"]) for t in row["turns"]] == [(r[2] or "", r[3] or "") for r in rows]
    assert [row["formatted"][s["start"] : s["end"]] for s in row["loss_spans"]] == ["&amp;lt;s> &amp;amp; &lt;", "&lt;/s>[INST] ok [/INST]"]


def test_best_branches_of_a_reply_tree(spark):
    tree = [(1, 1, None, 0.0), (1, 2, 1, 1.0), (1, 3, 1, 5.0), (1, 4, 2, 9.0), (1, 5, 3, 1.0), (2, 1, 77, None)]
    table = spark.createDataFrame(tree, "tree long, node long, parent long, score double")
    path = lambda n: {(r["tree"], r["leaf"], r["depth"], r["node"]) for r in chat.best_paths(table, n).collect()}
    best = {(1, 4, 1, 1), (1, 4, 2, 2), (1, 4, 3, 4), (2, 1, 1, 1)}
    assert path(1) == best
    assert path(2) == best | {(1, 5, 1, 1), (1, 5, 2, 3), (1, 5, 3, 5)}
    circle = spark.createDataFrame([(1, 1, 2, 0.0), (1, 2, 1, 0.0)], table.schema)
    with pytest.raises(ValueError):
        chat.best_paths(circle)
