"""Labelled web pages to train the main-text model on.

The pages are composed: common layouts of articles, menus, notices, comments and so on in
many combinations, with made-up words. Every block of text is labelled as it is placed, so
the labels are exact. Text is made-up on purpose: the model should learn from
structure and shape, not from the words of one language.
"""

from __future__ import annotations

import random

ARTICLES = ["<article>{}</article>", "<main>{}</main>", "<main><article class=post>{}</article></main>",
            '<div class="article-body">{}</div>', '<div id="content">{}</div>', '<div class="post-content entry">{}</div>',
            '<section class="story"><div>{}</div></section>', '<div role="main">{}</div>', "<div><div>{}</div></div>"]
MENUS = ["<nav>{}</nav>", '<div class="menu">{}</div>', '<ul id="navigation">{}</ul>', '<div role="navigation">{}</div>',
         '<header><nav class="topbar">{}</nav></header>', '<div class="breadcrumbs">{}</div>', "<header>{}</header>"]
NOTICES = ['<div class="cookie-banner"><p>{}</p><p><a href=#>{}</a></p></div>', '<div id="notice" role="alert"><p>{}</p>{}</div>',
           '<div class="consent modal"><div>{}</div><a href=#>{}</a></div>', '<div class="newsletter"><p>{}</p><p>{}</p></div>',
           '<div class="ad"><p>{}</p>{}</div>', '<div class="advert sponsored"><a href=#>{}</a></div>',
           '<aside class="promo"><p>{}</p>{}</aside>', '<form action=/s><label>{}</label><p>{}</p><input></form>',
           '<form class="subscribe"><fieldset>{}</fieldset><div>{}</div></form>', '<div class="ad">{}</div>',
           '<div class="notice">{}</div>', '<div class="banner">{}</div>']
SIDEBARS = ["<aside>{}</aside>", '<div class="sidebar">{}</div>', '<div id="related"><h3>{}</h3></div>',
            '<div class="widget">{}</div>', '<section class="recommended">{}</section>', '<div role="complementary">{}</div>',
            '<div class="share-tools">{}</div>']
COMMENTS = ['<section id="comments">{}</section>', '<div class="comments">{}</div>', '<ol class="commentlist">{}</ol>',
            '<div id="disqus_thread">{}</div>', '<div class="discussion replies">{}</div>', '<section class="reader-comments">{}</section>']
COMMENT = ['<div class="comment"><b>{}</b><p>{}</p></div>', "<li><span>{}</span><p>{}</p></li>", "<p>{}</p><p>{}</p>",
           "<article><h4>{}</h4><div>{}</div></article>"]
FOOTERS = ["<footer>{}</footer>", '<div class="footer">{}</div>', '<div id="copyright"><p>{}</p></div>', '<div role="contentinfo">{}</div>']
HEADERS = ["<header><div>{}</div></header>", "<header><h1>{}</h1></header>", '<div class="header"><h1>{}</h1><p>{}</p></div>', '<div class="site-header"><h2>{}</h2></div>', '<div id="masthead">{}</div>']


class _Page:
    def __init__(self, rng: random.Random):
        self.rng, self.labels = rng, []

    def text(self, main: bool, least: int, most: int) -> str:
        """Made-up text of a sentence or more, and its label."""
        self.labels.append(main)
        words = ["".join(self.rng.choice("aeioubdfglmnrstvw") for _ in range(self.rng.randint(1, 9)))
                 for _ in range(self.rng.randint(least, most))]
        end = self.rng.choice([".", ".", ".", "", "!"]) if len(words) > 3 else self.rng.choice(["", "", "."])
        return " ".join(words).capitalize() + end

    def each(self, patterns: list[str], main: bool, least: int, most: int) -> str:
        """One of the patterns, its gaps filled with blocks of their own."""
        pattern = self.rng.choice(patterns)
        return pattern.format(*(self.text(main, least, most) for _ in range(pattern.count("{}"))))

    def links(self) -> str:
        item = self.rng.choice(["<li><a href=/x>{}</a></li>", "<div><a href=/x>{}</a></div>", "<p><a href=/x>{}</a></p>"])
        return "<ul>" + "".join(item.format(self.text(False, 1, 4)) for _ in range(self.rng.randint(2, 8))) + "</ul>"

    def article(self) -> str:
        out = self.rng.choice(["<h1>{}</h1>", "<h1>{}</h1>", "<h2>{}</h2>", "<header><h1>{}</h1></header>"]).format(
            self.text(True, 2, 12)) if self.rng.random() < 0.9 else ""
        for _ in range(self.rng.randint(1, 14)):
            kind = self.rng.random()
            if kind < 0.75:
                out += f"<p>{self.text(True, *self.rng.choice([(1, 3), (4, 20), (20, 90)]))}</p>"
            elif kind < 0.8:
                out += f"<h2>{self.text(True, 1, 8)}</h2>"
            elif kind < 0.84:
                out += "<ul>" + "".join(f"<li>{self.text(True, 1, 15)}</li>" for _ in range(3)) + "</ul>"
            elif kind < 0.87:
                out += f"<blockquote>{self.text(True, 5, 40)}</blockquote>"
            elif kind < 0.9:
                out += f"<div>{self.text(True, 5, 60)}</div>"
            else:
                out += self.each(NOTICES + SIDEBARS, False, 2, 30)
        return out


def labelled_page(seed: int) -> tuple[str, list[bool]]:
    """The html of one page, and for each of its blocks whether it is main text."""
    page = _Page(random.Random(seed))
    rng, out = page.rng, "<html><body>"
    if rng.random() < 0.3:
        out += page.each(NOTICES, False, 3, 25)
    if rng.random() < 0.4:
        out += page.each(HEADERS, False, 1, 6)
    for _ in range(rng.randint(1, 2)):
        out += rng.choice(MENUS).format(page.links())
    if rng.random() < 0.5:
        out += page.each(NOTICES, False, 3, 30)
    if rng.random() < 0.2:
        out += rng.choice(SIDEBARS).format(page.links())
    wrapper, inner = rng.choice(ARTICLES), page.article()
    comments = ""
    if rng.random() < 0.5:
        comments = rng.choice(COMMENTS).format("".join(page.each(COMMENT, False, 1, 50) for _ in range(rng.randint(1, 5))))
    out += wrapper.format(inner + comments) if rng.random() < 0.4 else wrapper.format(inner) + comments
    for _ in range(rng.randint(0, 2)):
        if rng.random() < 0.5:
            out += rng.choice(SIDEBARS).format(page.links())
        else:
            out += page.each(SIDEBARS, False, 3, 40)
    if rng.random() < 0.3:
        out += page.each(NOTICES, False, 3, 25)
    if rng.random() < 0.9:
        out += page.each(FOOTERS, False, 3, 30)
    return out + "</body></html>", page.labels
