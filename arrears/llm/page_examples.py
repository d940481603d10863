"""Labelled pages from which the page model learns what main text looks like.

The pages are made up from common layouts. The attribute ``data-main`` marks the
elements that hold the main text ("yes") and exceptions within them ("no").
"""

from __future__ import annotations

import re
from itertools import cycle

LABEL = "data-main"
LONG = ("The council met on Tuesday to discuss the plans for the old harbour, which residents have debated for years. ",
        "Most speakers welcomed the new footpath along the water, while some asked for more trees and benches. ",
        "A decision is expected before the end of the month, and work could begin in the spring. ")
MENU = '<ul><li><a href="/a">Home</a></li><li><a href="/b">News</a></li><li><a href="/c">Contact us</a></li></ul>'

HEADS = (
    f"<nav>{MENU}</nav>", f'<header><div class="logo"><a href="/">Daily Post</a></div><nav class="menu">{MENU}</nav></header>',
    f'<div class="navbar" id="top-menu">{MENU}</div>',
    f'<div id="header"><p>The paper of the north coast</p>{MENU}</div>',
    f'<header class="site-header"><h1>Daily Post</h1></header><div class="breadcrumbs">{MENU}</div>')
ASIDES = (
    '<div class="ad">Buy two pairs of shoes and get the third for nothing, this week only in all our shops.</div>',
    f'<aside class="sidebar"><h3>Most read</h3>{MENU}<p>Our reporters pick the best stories of the week for you.</p></aside>',
    '<div class="cookie-notice"><p>We use cookies to improve this site. By reading on you agree to that.</p><button>Accept</button></div>',
    '<form class="newsletter"><p>Get the news by mail every morning.</p><label>Mail</label><input name="m"><button>Sign up</button></form>',
    '<div id="banner" role="alert"><p>The site will be closed for repairs on Sunday from six to eight in the morning.</p></div>',
    f'<div class="advertisement sponsor"><p>{LONG[1]}</p></div>', f'<div class="related-posts"><h2>Read more</h2>{MENU}</div>',
    '<aside><p>Sign up today and save half of the price for the first three months.</p></aside>', "")
COMMENTS = (
    "", f'<section id="comments"><h2>Comments</h2><div class="comment"><p>{LONG[1]}</p></div><div class="comment"><p>I agree.</p></div></section>',
    f'<div class="comments-list"><ol><li class="comment"><p>{LONG[0]}</p><p>Well said!</p></li></ol><form><textarea></textarea></form></div>',
    f'<div class="reader-responses"><article class="reply"><p>{LONG[2]}</p></article></div>',
    f'<div id="comments"><p>{LONG[0]}</p></div>', f'<div class="comments"><p>{LONG[1] * 2}</p><p>{LONG[2]}</p></div>')
FOOTS = (
    "<footer>&copy; example.org</footer>", f'<footer class="footer"><p>All rights reserved by the publisher of this site.</p>{MENU}</footer>',
    '<div id="footer"><p>Daily Post, 1 Harbour Street. Printed and published by the Post company.</p></div>',
    '<div class="copyright legal">&copy; 2024 Daily Post</div>', f"<footer>&copy; example.org &middot; {LONG[2]}</footer>",
    f'<div class="site-footer"><p>{LONG[0]}</p><p>{LONG[2]}</p></div>', f"<footer><p>{LONG[1]}</p></footer>")


INNER = ('<div class="share" data-main="no"><a href="/s">Share</a></div>', f'<div class="ad" data-main="no"><p>{LONG[1]}</p></div>',
         f'<nav data-main="no">{MENU}</nav>', '<form data-main="no"><p>Ask the author a question about this text.</p></form>',
         f'<aside class="related" data-main="no"><p>{LONG[2]}</p></aside>', '<footer data-main="no">Filed under harbour</footer>')
CONTAINERS = (
    '<article data-main="yes">{}</article>', '<main data-main="yes">{}</main>', '<div data-main="yes">{}</div>',
    '<div class="content" data-main="yes">{}</div>', '<section class="section" data-main="yes">{}</section>', '<section data-main="yes">{}</section>',
    '<div id="page"><div class="row"><div class="col-md-8" data-main="yes">{}</div></div></div>',
    '<table><tr><td data-main="yes">{}</td></tr></table>', '<div class="container"><div class="inner" data-main="yes">{}</div></div>',
    '<div id="main-content" data-main="yes"><div class="post-body">{}</div></div>',
    '<main data-main="yes"><article class="story"><header><h1>A walk by the water</h1></header>{}</article></main>', "{}")
# The whole page may lie in containers that say nothing.
PAGES = ("{}", '<div id="page">{}</div>', '<div class="wrapper"><div class="container">{}</div></div>')


def _texts() -> list[str]:
    """Main texts; every block is marked, since some pages have no container around them."""
    texts = [
        f"<h1>New plans for the harbour</h1><p>{LONG[0]}</p><p>{LONG[1]}</p>",
        f"<h1>Harbour</h1><p>{LONG[2]}</p><p>Yes.</p><p>{LONG[0] * 3}</p>",
        f"<h2>What is new</h2><p>{LONG[0]}</p><ul><li>A footpath</li><li>{LONG[1]}</li></ul><blockquote>{LONG[2]}</blockquote>"
        f"<table><tr><th>Year</th><td>2024</td></tr></table><pre>a = b</pre><figure><figcaption>The old pier</figcaption></figure>",
        "<h1>Ferry</h1><p>No ferries today.</p>", "<h1>No trains.</h1><p>None.</p>", f"<p>{LONG[0]}</p>", f"<div>{LONG[1]}</div><div>{LONG[2]}</div>"]
    return [re.sub(r"<(h[12]|p|div|ul|blockquote|table|pre|figure)>", rf'<\1 {LABEL}="yes">', text) for text in texts]


def labelled_pages() -> list[str]:
    """Every text in every container, with changing surroundings."""
    heads, asides, comments, foots, pages, inner = map(cycle, (HEADS, ASIDES, COMMENTS, FOOTS, PAGES, ("", *INNER)))
    return ["<html><head><title>Harbour</title></head><body>" + next(pages).format(
        f"{next(heads)}{next(asides)}{container.format(text + next(inner))}{next(asides)}{next(comments)}{next(foots)}") + "</body></html>"
        for container in CONTAINERS for text in _texts()]
