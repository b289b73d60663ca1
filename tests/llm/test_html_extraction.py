import math
from itertools import product

import numpy as np
import pytest

from cohortflow.llm.html_extraction import FEATURES, TreeModel, node_features, train_tree_model, with_main_text
from cohortflow.llm.labelled_pages import labelled_pages
from cohortflow.llm.page_tree import PageTree


@pytest.fixture(scope="module")
def model():
    return train_tree_model(labelled_pages())


def test_marginals_match_a_sum_over_all_labellings():
    rng = np.random.default_rng(3)
    model = TreeModel(rng.normal(size=len(FEATURES) + 8))
    nodes = PageTree("<div class=menu><p>a<p>b</div><article>c<h1>d</h1></article>").nodes
    features, w, n = node_features(nodes), model.weights, len(FEATURES)
    sums = np.zeros((len(nodes), 2))
    for labels in product((0, 1), repeat=len(nodes)):
        score = sum(w[f].sum() for f, x in zip(features, labels) if x)
        for k in range(1, len(nodes)):
            score += w[n + 4 * (not nodes[k].tag) + 2 * labels[nodes[k].parent] + labels[k]]
        sums[np.arange(len(nodes)), labels] += math.exp(score)
    assert np.allclose(model.marginals(nodes, features)[0], np.log(sums[:, 1] / sums[:, 0]))


def test_unseen_labelled_pages(model):
    right = total = 0
    for page in labelled_pages(80, seed=77):
        nodes, label = PageTree(page).nodes, []
        for node in nodes:
            label.append(node.main if node.main is not None else node.parent >= 0 and label[node.parent])
        odds, _ = model.marginals(nodes, node_features(nodes))
        texts = [k for k, node in enumerate(nodes) if node.text]
        right += sum((odds[k] > 0) == label[k] for k in texts)
        total += len(texts)
    assert right / total > 0.96


def test_page_to_text(model):
    page = """<!DOCTYPE html><html><head><title>No</title><script>var t="</p>";</script></head><body>
    <nav><ul><li><a href=/>Home</a></li></ul></nav><!-- ad --><div class="ad">Buy this now.</div>
    <article><h1>Caf&eacute; &amp; more</h1><p><b>One  two<br><p>Three&nbsp;four.<script>x</script> five</p>
    <section class="comments"><h3>Comments</h3><p>I disagree with all of it.</p></section></article>
    <footer>&copy; 2020. All rights.</footer></body></html>"""
    assert model.main_text(page) == "Café & more\nOne two\nThree four.\nfive"


def test_odd_pages(spark, model):
    rows = [(1, None, "old"), (2, "", "old"), (3, "<<>>&&#;</p></x><p", "old"), (4, "<div>" * 3000 + "deep", "old")]
    pages = spark.createDataFrame(rows, "page_id long, html string, text string")
    found = with_main_text(pages, model)
    assert found.columns == ["page_id", "text"]
    assert [r.text for r in found.where("page_id < 3").collect()] == ["", ""]
    assert found.count() == 4
    assert with_main_text(pages.limit(0), model).isEmpty()


def test_unclosed_elements_take_time_in_proportion():
    # A parser that looks at all open elements for each new one would need hours.
    tree = PageTree("<p>first<div>" + "<item>word " * 100_000 + "</div><p>last")
    assert len(tree.nodes) == 200_000 + 6
    assert tree.nodes[-1].text == "last" and tree.nodes[-1].parent == len(tree.nodes) - 2
