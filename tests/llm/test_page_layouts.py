"""Main text in layouts without telling names, and odd markup; the pages are made up for the tests."""

import time

import numpy as np
import pytest

from arrears.llm.dom import parse
from arrears.llm.page_examples import labelled_pages
from arrears.llm.page_text import fit_potentials, main_text

FIRST = "Residents of the lower town have asked for a bridge since the old one was closed."
SECOND = "The mayor said that work will begin once the river is low enough, next autumn."
MENU = '<ul><li><a href="/">Home</a></li><li><a href="/news">News</a></li><li><a href="/shop">Shop</a></li></ul>'


@pytest.fixture(scope="module")
def text_of():
    weights, pair = fit_potentials(labelled_pages())
    weights, pair = weights.tolist(), np.exp(pair).reshape(2, 2).tolist()
    return lambda html: main_text(html, weights, pair)


@pytest.mark.parametrize("container", [
    '<div class="container">{}</div>', "<table><tr><td>{}</td></tr></table>", "<div>{}</div>", "{}", "<article>{}</article>",
    "<div id=page><div class=row>{}</div></div>", "<section class=section>{}</section>", "<div class=x1><section>{}</section></div>"])
@pytest.mark.parametrize("menu, footer", [(MENU, ""), (f"<nav>{MENU}</nav>", "<footer>&copy; All rights reserved by the town</footer>")])
def test_text_is_found_in_any_container(text_of, container, menu, footer):
    story = f"<p>{FIRST}</p><p>{SECOND}</p>"
    assert text_of(f"<html><body>{menu}{container.format(story)}{footer}</body></html>") == f"{FIRST}\n{SECOND}"


def blocks(html):
    return [text for _, text in parse(html)[1]]


def test_markup_is_no_text():
    assert blocks("<p title=it's>one<p data-x='>' class=\"a > b\">two") == ["one", "two"]
    assert blocks("a < b and c > d<!-- x --><! y> e <b") == ["a < b and c > d e"]


def test_nothing_below_a_hidden_element_is_text():
    for hidden in ("<template>{}</template>", "<object><div>{}</div></object>", '<div style="color:red; display: none">{}</div>',
                   "<section hidden><div>{}</div></section>"):
        assert blocks(hidden.format("<div><p>gone</p></div>") + "<p>here</p>") == ["here"]
    assert blocks('<div class="hidden-xs" title="hidden none">here</div>') == ["here"]


def test_long_odd_pages_take_linear_time():
    start = time.process_time()
    assert blocks("<blockquote>" * 20_000 + "deep") == ["deep"]
    assert blocks("text" + "<!" * 200_000) == ["text"]
    assert blocks("<div>" * 20_000 + "</p>" * 20_000 + "deep") == ["deep"]
    assert blocks("text" + "<p a='" * 50_000) == ["text"]
    assert time.process_time() - start < 5
