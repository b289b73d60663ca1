"""Main text of web pages by a graphical model over the page's tree.

Each element and each block of text is main text or furniture.  What a node looks like
speaks for one or the other, and parents pull their children along.  Messages passed from
the leaves to the root and back give every node its exact probability.  The weights are
learned from labelled pages.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from math import exp, log1p

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.llm.labelled_pages import labelled_pages
from cohortflow.llm.page_tree import PARTS, Node, PageTree

TAGS = "article main section div p h1 h2 h3 h4 ul ol li table tr td blockquote pre nav header footer aside form figure body html page".split()
FEATURES = ["any", "text", "long", "linked", *[f"<{t}>" for t in TAGS], *PARTS, "in article"]
INDEX = {name: i for i, name in enumerate(FEATURES)}
TIES = 4  # parent furniture or main, times child furniture or main


def _soft(a: float, b: float) -> float:
    """log(exp(a) + exp(b))"""
    return a + log1p(exp(b - a)) if a > b else b + log1p(exp(a - b))


def node_features(nodes: Sequence[Node]) -> list[list[int]]:
    """Indexes of the features that each node has."""
    found, inside = [], []
    for node in nodes:
        within = node.parent >= 0 and (inside[node.parent] or nodes[node.parent].tag in ("article", "main"))
        inside.append(within)
        if node.tag:
            names = ["any", *node.names] + ([f"<{node.tag}>"] if f"<{node.tag}>" in INDEX else [])
            names += ["in article"] * (within and node.tag in ("header", "footer", "section"))
        else:
            names = ["text"] + ["long"] * (len(node.text) > 80) + ["linked"] * (2 * node.linked > len(node.text))
        found.append([INDEX[n] for n in names])
    return found


class TreeModel:
    """Weights of the node features, then of parent-child pairs for elements and for text."""

    def __init__(self, weights: np.ndarray | None = None):
        self.weights = np.zeros(len(FEATURES) + 2 * TIES) if weights is None else weights

    def marginals(self, nodes: Sequence[Node], features: Sequence[Sequence[int]]) -> tuple[list[float], list[tuple[float, ...]]]:
        """Log-odds of being main text for every node, and for its pair with the parent the four log-potentials."""
        w = self.weights.tolist()
        ties = [w[len(FEATURES) : len(FEATURES) + TIES], w[len(FEATURES) + TIES :]]
        belief = [sum(w[i] for i in own) for own in features]
        to_parent = [0.0] * len(nodes)
        for k in range(len(nodes) - 1, 0, -1):  # children come after their parents
            t, b = ties[not nodes[k].tag], belief[k]
            to_parent[k] = _soft(t[2], t[3] + b) - _soft(t[0], t[1] + b)
            belief[nodes[k].parent] += to_parent[k]
        pairs = [(0.0,) * TIES]
        odds = belief[:]
        for k in range(1, len(nodes)):
            t, b = ties[not nodes[k].tag], belief[k]
            above = odds[nodes[k].parent] - to_parent[k]
            odds[k] = b + _soft(t[1], t[3] + above) - _soft(t[0], t[2] + above)
            pairs.append((t[0], t[1] + b, t[2] + above, t[3] + above + b))
        return odds, pairs

    def main_text(self, html: str | None) -> str:
        """The text blocks that are more likely main text than not, one per line."""
        nodes = PageTree(html).nodes
        odds, _ = self.marginals(nodes, node_features(nodes))
        return "\n".join(n.text for n, o in zip(nodes, odds) if n.text and o > 0)


def _labels(nodes: Sequence[Node]) -> np.ndarray:
    """Marks reach down to the next mark; above them, an element is furniture."""
    found: list[bool] = []
    for node in nodes:
        found.append(node.main if node.main is not None else node.parent >= 0 and found[node.parent])
    return np.array(found, int)


def train_tree_model(pages: Sequence[str], steps: int = 60, rate: float = 0.5, decay: float = 1e-3) -> TreeModel:
    """Raises the likelihood of the labelled nodes: observed less expected features, by Adagrad."""
    trees = [PageTree(page).nodes for page in pages]
    features = [node_features(nodes) for nodes in trees]
    labels = [_labels(nodes) for nodes in trees]
    model, seen = TreeModel(), np.full(len(FEATURES) + 2 * TIES, 1e-6)
    for _ in range(steps):
        slope = -decay * len(pages) * model.weights
        for nodes, own, label in zip(trees, features, labels):
            odds, pairs = model.marginals(nodes, own)
            over = label - 1 / (1 + np.exp(-np.array(odds)))
            for k, names in enumerate(own):
                slope[names] += over[k]
            joint = np.exp(np.array(pairs) - np.max(pairs, axis=1, keepdims=True))
            joint /= joint.sum(axis=1, keepdims=True)
            for k in range(1, len(nodes)):
                first = len(FEATURES) + TIES * (not nodes[k].tag)
                slope[first : first + TIES] -= joint[k]
                slope[first + 2 * label[nodes[k].parent] + label[k]] += 1
        seen += slope**2
        model.weights = model.weights + rate * slope / np.sqrt(seen)
    return model


def with_main_text(pages: DataFrame, model: TreeModel | None = None) -> DataFrame:
    """All columns of ``pages`` but ``html``, then ``text``: the main text of ``html``.

    A null or empty page has the text ''.  A column ``text`` in ``pages`` is replaced.
    """
    model = model or train_tree_model(labelled_pages())
    others = [c for c in pages.columns if c not in ("html", "text")]
    chosen = pages.select(*[F.col(f"`{c}`") for c in others], F.col("html").cast("string").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = pa.array([model.main_text(html.as_py()) for html in batch.column("text")], pa.string())
            yield batch.set_column(len(others), "text", text)

    return chosen.mapInArrow(run, chosen.schema)
