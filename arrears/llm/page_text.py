"""Main text of web pages by a tree-structured graphical model over the DOM.

Each block element either belongs to the main text, as part of it or as a container
around it, or not. Its own features (tag, words in its class and id, length and links
of its text, its share of the page's text) and the state of its parent speak for one
or the other. Since the elements form a tree, sum-product messages, once
from the leaves up and once from the root down, give the exact probability of
content for every element. The potentials are learned from labelled pages by the
likelihood of their labels, whose gradient comes from the same messages.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from math import exp

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrears.llm.dom import Element, parse
from arrears.llm.page_examples import LABEL, labelled_pages

TAGS = ("html", "body", "article", "main", "section", "div", "p", "h1", "h2", "h3", "h4", "ul", "ol", "li", "table", "tr",
        "td", "th", "blockquote", "pre", "figure", "figcaption", "nav", "header", "footer", "aside", "form", "fieldset",
        "button", "menu", "dialog", "address", "details")
NAMES = (
    ("main", r"article|content|entry|main|post(?!er)|story|text|body"),
    ("menu", r"nav|menu|breadcrumb|pagination|pager|tabs|toc"),
    ("edge", r"header|masthead|footer|sidebar|side-|rail|aside|widget|related|recommend|tags|byline|share|social"),
    ("notice", r"cookie|consent|notice|banner|alert|popup|modal|newsletter|subscribe|promo|sponsor|legal|copyright"),
    ("advert", r"(?<![a-z])ads?(?![a-z])|advert|(?<![a-z])ad-"),
    ("comment", r"comment|discuss|repl(?:y|ies)|disqus|respond|reader"))
PATTERNS = [re.compile(p) for _, p in NAMES]
NAMED = re.compile(r"""(?:class|id|role|aria-label)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""")
FEATURES = ["any", *TAGS, "other tag", "header of an article", "footer of an article", *(f"named {n}" for n, _ in NAMES), "no text", "short text",
            "long text", "links", "links below", "little of the page", "some of the page", "most of the page"]
STEPS, RATE, SHRINK = 600, 1.0, 0.001


def page_features(elements: Sequence[Element]) -> list[list[int]]:
    """Numbers of the features that each element of a page has."""
    below = [e.characters for e in elements]
    links_below = [e.link_characters for e in elements]
    for i in range(len(elements) - 1, 0, -1):
        below[elements[i].parent] += below[i]
        links_below[elements[i].parent] += links_below[i]
    prose = max(1, below[0] - links_below[0])
    in_article = [False] * len(elements)
    features = []
    for i, e in enumerate(elements):
        in_article[i] = i > 0 and (in_article[e.parent] or elements[e.parent].tag in ("article", "main"))
        base = 2 + len(TAGS)
        if e.tag in ("header", "footer") and in_article[i]:
            found = [0, base + (e.tag == "footer")]
        else:
            found = [0, 1 + TAGS.index(e.tag) if e.tag in TAGS else 1 + len(TAGS)]
        base += 2
        if names := " ".join(NAMED.findall(e.attributes)):
            found += [base + k for k, p in enumerate(PATTERNS) if p.search(names)]
        base += len(PATTERNS)
        n = e.characters
        found.append(base + (0 if not n else 1 if n < 25 else 2))
        if n and e.link_characters > 0.5 * n:
            found.append(base + 3)
        if below[i] and links_below[i] > 0.5 * below[i]:
            found.append(base + 4)
        share = (below[i] - links_below[i]) / prose
        found.append(base + (5 if share < 0.1 else 6 if share < 0.5 else 7))
        features.append(found)
    return features


def marginals(scores: Sequence[float], parents: Sequence[int], pair: Sequence[Sequence[float]]):
    """Exact sum-product on a tree whose parents come before their children.

    ``scores[i]`` is the log potential of content at i against not; ``pair[a][b]``
    the potential of a parent in state a with a child in state b. Returns each
    element's probability of content and of each (parent, child) pair of states.
    """
    n = len(scores)
    own = [(1.0, exp(min(30.0, max(-30.0, s)))) for s in scores]
    up = [(1.0, 1.0)] * n  # product of the children's messages
    message = [(1.0, 1.0)] * n  # from i to its parent
    for i in range(n - 1, 0, -1):
        a, b = own[i][0] * up[i][0], own[i][1] * up[i][1]
        m0, m1 = pair[0][0] * a + pair[0][1] * b, pair[1][0] * a + pair[1][1] * b
        message[i] = (m0 / (m0 + m1), m1 / (m0 + m1))
        p = parents[i]
        u0, u1 = up[p][0] * message[i][0], up[p][1] * message[i][1]
        up[p] = (u0 / (u0 + u1), u1 / (u0 + u1))
    belief = [0.0] * n
    down = [(1.0, 1.0)] * n  # from the parent to i
    both = [(0.0, 0.0, 0.0, 0.0)] * n
    for i in range(n):
        if i:
            p = parents[i]
            # What the parent knows without this child.
            r0 = own[p][0] * down[p][0] * up[p][0] / message[i][0]
            r1 = own[p][1] * down[p][1] * up[p][1] / message[i][1]
            r0, r1 = r0 / (r0 + r1), r1 / (r0 + r1)
            d0, d1 = r0 * pair[0][0] + r1 * pair[1][0], r0 * pair[0][1] + r1 * pair[1][1]
            down[i] = (d0 / (d0 + d1), d1 / (d0 + d1))
            a, b = own[i][0] * up[i][0], own[i][1] * up[i][1]
            four = (r0 * pair[0][0] * a, r0 * pair[0][1] * b, r1 * pair[1][0] * a, r1 * pair[1][1] * b)
            total = sum(four)
            both[i] = tuple(x / total for x in four)
        b0, b1 = own[i][0] * up[i][0] * down[i][0], own[i][1] * up[i][1] * down[i][1]
        belief[i] = b1 / (b0 + b1)
    return belief, both


def forest_marginals(scores: np.ndarray, levels: Sequence[np.ndarray], parents: np.ndarray, pair: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``marginals`` of many trees at once, level by level, with the sum of the pairs' probabilities; ``pair`` holds logs."""
    own = np.stack([np.zeros(len(scores)), scores], 1)
    up, down, message = np.zeros_like(own), np.zeros_like(own), np.zeros_like(own)
    for level in levels[:0:-1]:
        from_child = np.logaddexp.reduce(pair + (own + up)[level][:, None, :], axis=2)
        message[level] = from_child - from_child.max(1, keepdims=True)
        np.add.at(up, parents[level], message[level])
    both = np.zeros((2, 2))
    for level in levels[1:]:
        above = parents[level]
        rest = (own + up + down)[above] - message[level]  # what the parent knows without this child
        rest -= rest.max(1, keepdims=True)
        down[level] = np.logaddexp.reduce(pair + rest[:, :, None], axis=1)
        joint = rest[:, :, None] + pair + (own + up)[level][:, None, :]
        joint = np.exp(joint - joint.max((1, 2), keepdims=True))
        both += (joint / joint.sum((1, 2), keepdims=True)).sum(0)
    belief = own + up + down
    return 1 / (1 + np.exp(np.clip(belief[:, 0] - belief[:, 1], -500, 500))), both


def fit_potentials(pages: Sequence[str], label: str = LABEL) -> tuple[np.ndarray, np.ndarray]:
    """Feature weights and log pair potentials from pages in which the attribute ``label`` marks content elements.

    Elements below a marked one belong to the content too, unless the attribute says
    "no", and so do the containers around it.
    """
    features, parents, depths, states = [], [], [], []
    for page in pages:
        elements, _ = parse(page)
        first = len(parents)
        for e in elements:
            mark = re.search(rf'{label}="(\w+)"', e.attributes)
            above = first + e.parent if e.parent >= 0 else -1
            states.append(int(mark[1] == "yes") if mark else states[above] if above >= 0 else 0)
            depths.append(depths[above] + 1 if above >= 0 else 0)
            parents.append(above)
        for i in range(len(parents) - 1, first, -1):
            states[parents[i]] |= states[i]
        for found in page_features(elements):
            features.append(np.zeros(len(FEATURES)))
            features[-1][found] = 1
    features, parents, depths, states = map(np.array, (features, parents, depths, states))
    levels = [np.flatnonzero(depths == depth) for depth in range(depths.max() + 1)]
    children = np.flatnonzero(parents >= 0)
    seen = np.bincount(2 * states[parents[children]] + states[children], minlength=4)
    weights, pair = np.zeros(len(FEATURES)), np.zeros(4)
    speed = np.full(len(FEATURES) + 4, 1e-3)
    for _ in range(STEPS):
        belief, both = forest_marginals(features @ weights, levels, parents, pair.reshape(2, 2))
        slope = np.concatenate([features.T @ (states - belief), seen - both.ravel()]) \
            - SHRINK * len(pages) * np.concatenate([weights, pair])
        speed += slope**2
        step = RATE * slope / np.sqrt(speed)
        weights, pair = weights + step[:-4], pair + step[-4:]
    return weights, pair


def main_text(html: str, weights: Sequence[float], pair: Sequence[Sequence[float]]) -> str:
    """The text blocks whose element is more likely content than not, in page order, one per line."""
    elements, blocks = parse(html)
    if not blocks:
        return ""
    scores = [sum(weights[f] for f in found) for found in page_features(elements)]
    belief, _ = marginals(scores, [e.parent for e in elements], pair)
    return "\n".join(text for owner, text in blocks if belief[owner] >= 0.5)


def extract_pages(pages: DataFrame, examples: Sequence[str] | None = None, html: str = "html") -> DataFrame:
    """Add ``text``, the main text of each page, to the pages' other columns; the html itself goes.

    ``examples`` are labelled pages to learn from (see ``fit_potentials``); by
    default the library's own. A null or empty page, and one without content,
    has the empty text. An older column named text gives way. Rows are kept as
    they are, repeated ones too.
    """
    weights, pair = fit_potentials(examples or labelled_pages())
    weights, pair = weights.tolist(), np.exp(pair).reshape(2, 2).tolist()

    @F.pandas_udf("string")
    def text_of(values: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for series in values:
            yield series.map(lambda page: main_text(page or "", weights, pair))

    return pages.withColumn("text", text_of(F.coalesce(html, F.lit("")))).drop(*([html] if html != "text" else []))
