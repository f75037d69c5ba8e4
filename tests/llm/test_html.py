"""Content extraction: exact marginals, and layouts held out from training."""

import itertools

import pytest
from hushwire.llm.html_pages import ContentModel, Node, main_text, parse
from hushwire.llm.labelled_pages import PAGES


@pytest.mark.parametrize("held_out", range(len(PAGES)))
def test_layouts_not_trained_on(held_out):
    model = ContentModel(PAGES[:held_out] + PAGES[held_out + 1 :])
    nodes = parse(PAGES[held_out]).nodes
    guesses = [(p >= 0.5) == n.main for n, p in zip(nodes, model.marginals(nodes)) if n.text]
    assert sum(guesses) / len(guesses) >= 0.8


def test_marginals_equal_summing_over_all_labels():
    model = ContentModel(PAGES)
    nodes = [Node(-1, ())] + [Node(p, (f,)) for p, f in [(0, "<div>"), (0, "<nav>"), (1, "<p>"), (1, "comments"), (4, "<p>"), (2, "<li>")]]
    weight = [0.0] * len(nodes)
    total = 0.0
    for labels in itertools.product((0, 1), repeat=len(nodes) - 1):
        labels, chance = (0, *labels), 1.0
        for k in range(1, len(nodes)):
            odds = 2.718281828459045 ** sum(model.evidence[f] for f in nodes[k].features)
            chance *= model.step[labels[nodes[k].parent]][labels[k]] * (odds if labels[k] else 1) / (1 + odds)
        total += chance
        weight = [w + chance * y for w, y in zip(weight, labels)]
    assert model.marginals(nodes) == pytest.approx([w / total for w in weight])


ODD = """<!DOCTYPE html><title>No</title><script>var t="</p><p>No";</script><nav><ul><li><a href="/">No</a><li>No</ul></nav>
<!-- <p>No --><div class="ad">No, never.</div><article><h1>Caf&eacute; &amp; more</h1><p><b>One<br>two
 three<p title="a > b">&lt;x&gt; 4 < 5&nbsp;!<p>Done.</article><footer>&copy; No</footer>"""


def test_self_closed_svg_hides_no_text():
    page = '<p>One<svg class="a"/> two<svg/> three<svg><title>No</title></svg> four<p>Five'
    assert [n.text for n in parse(page).nodes if n.text] == ["One two three four", "Five"]


def test_whole_text_in_page_order(spark):
    """A made-up page with unclosed tags, entities and markup in odd places."""
    rows = spark.createDataFrame([(0, ODD), (1, None), (2, ""), (3, "<div"), (4, "<p>" * 3000)], "i int, html string")
    got = {r.i: r.t for r in rows.select("i", main_text(rows.html, PAGES).alias("t")).collect()}
    assert got[0] == "Café & more\n\nOne two three\n\n<x> 4 < 5 !\n\nDone."
    assert got[1] == got[2] == got[4] == ""


def test_hidden_elements_end_with_their_parent():
    """Made-up markup: controls in a text, and elements that are never closed."""
    texts = lambda page: [n.text for n in parse(page).nodes if n.text]
    assert texts("<p>One <button>No</button>two <label>No <input></label>three<p>Four") == ["One two three", "Four"]
    assert texts("<div>One<object><p>No</div>Two<div><select><option>No</div><p>Three") == ["One", "Two", "Three"]
    assert texts("<div><object><div>No</div></object>One</div></object>Two") == ["One", "Two"]
    assert texts("One<svg><g></svg> two</p>Three") == ["One two", "Three"]


@pytest.mark.parametrize("page", [
    "<div>{0}<br><br>{0}<br><br>{0}<br>{0}<br>{0}<br>{0}</div>",
    "<article>{0}<br>{0}<br><br>{0}<br>{0}<br>{0}<br>{0}</article>",
    "<body><nav><a href='/'>Home</a></nav><div><p>{0}</p><p>{0}</p><p>{0}</p></div></body>",
    "<div><p>{0}</p><p>{0}</p><p>{0}</p></div>",
])
def test_plain_layouts_keep_their_text(page):
    """The text is invented, as are the layouts."""
    text = "Nobody in the village had seen the river so high, and the old mill stood in water up to its door. " * 3
    got = ContentModel(PAGES).main_text(page.format(text))
    assert got.count("old mill") == 3 * page.count("{0}") and "Home" not in got


def test_deep_pages_take_linear_time():
    import time

    page = "<ul><li>" * 16_000 + "deep"
    start = time.process_time()
    parse(page)
    parse(page + "</li></ul>" * 16_000)
    assert time.process_time() - start < 2
