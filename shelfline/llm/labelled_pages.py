"""Labelled pages that the model of page trees is trained on.

The pages are made up: each combines layouts that are common on the web, with
filler words, and marks the elements that hold its main text.
"""

from __future__ import annotations

import random

#: Elements around an article that are not its text, as tag and attributes.
FRAMES = {
    "menu": ['nav', 'nav class="menu"', 'div class="navbar"', 'div id="menu"', 'ul class="nav"', 'div class="breadcrumbs"',
             'div role="navigation"'],
    "header": ['header', 'header class="site-header"', 'div id="header"', 'div class="masthead"', 'div role="banner"'],
    "footer": ['footer', 'footer class="site-footer"', 'div id="footer"', 'div class="footer"', 'div class="copyright"',
               'div role="contentinfo"'],
    "sidebar": ['aside', 'aside class="sidebar"', 'div id="sidebar"', 'div class="sidebar widget"', 'div class="related"',
                'section class="recommended"', 'div role="complementary"'],
    "notice": ['div class="cookie-notice"', 'div class="cookie-banner"', 'div id="consent"', 'div class="notice"',
               'div class="newsletter"', 'div class="popup modal"', 'section class="subscribe"', 'div role="alert"'],
    "advert": ['div class="ad"', 'div class="ads"', 'div class="advert"', 'div class="advertisement"', 'div id="ad-top"',
               'section class="sponsored"', 'div class="promo banner"', 'aside class="ad"'],
    "form": ['form', 'form class="search"', 'form id="login"', 'form class="contact-form"', 'fieldset'],
    "comments": ['section class="comments"', 'div id="comments"', 'div class="comment-list"', 'section id="disqus"',
                 'div class="reader-comments"', 'ol class="comments"', 'div class="comment"', 'section class="responses"'],
    "share": ['div class="share"', 'div class="social"', 'div class="tags"', 'ul class="share-links"'],
}
ARTICLES = ['article', 'main', 'article class="post"', 'div class="article-body"', 'div id="content"', 'div class="post"',
            'div class="entry-content"', 'section class="story"', 'main id="main"', 'div class="content"', 'article', 'article',
            'div role="main"', 'div class="text"']
WRAPPERS = ['div', 'div class="container"', 'div id="page"', 'div class="wrapper"', 'section']


def labelled_pages(count: int = 200, seed: int = 7) -> list[str]:
    """Pages whose content elements carry ``data-content`` and whose elements
    inside these that are no content carry ``data-content="no"``."""
    rng = random.Random(seed)

    def words(low: int, high: int) -> str:
        return " ".join("".join(rng.choices("aeinorstlu", k=rng.randint(1, 9))) for _ in range(rng.randint(low, high)))

    def element(opening: str, inner: str, mark: str = "") -> str:
        return f"<{opening}{mark}>{inner}</{opening.split()[0]}>"

    def frame(kind: str, mark: str = "") -> str:
        link = '<a href="/x">{}</a>'
        inner = {
            "menu": "<ul>" + "".join(f"<li>{link.format(words(1, 2))}</li>" for _ in range(rng.randint(3, 9))) + "</ul>",
            "form": f"<label>{words(1, 3)}</label><input name=q><p>{words(2, 12)}</p>",
            "comments": "".join(f"<div><p>{words(1, 3)}</p><p>{words(2, 60)}</p></div>" for _ in range(rng.randint(1, 4))),
            "share": link.format(words(1, 2)) + link.format(words(1, 2)),
        }.get(kind) or rng.choice([words(2, 40), f"<p>{words(2, 50)}</p>", f"<h3>{words(1, 5)}</h3><p>{words(3, 40)}</p>",
                                   f"<ul><li>{link.format(words(2, 8))}</li><li>{link.format(words(2, 8))}</li></ul>"])
        return element(rng.choice(FRAMES[kind]), inner, mark)

    def article() -> str:
        parts = [f"<h1>{words(1, 12)}</h1>"] if rng.random() < 0.8 else []
        for _ in range(rng.randint(1, 12)):
            parts.append(rng.choice([f"<p>{words(1, 3)}</p>", f"<p>{words(5, 120)}</p>", f"<p>{words(5, 120)}</p>",
                                     f"<h2>{words(1, 8)}</h2>", f"<blockquote><p>{words(3, 40)}</p></blockquote>",
                                     f"<ul><li>{words(1, 20)}</li><li>{words(1, 20)}</li></ul>", f"<pre>{words(3, 30)}</pre>",
                                     f"<table><tr><td>{words(1, 4)}</td><td>{words(1, 4)}</td></tr></table>",
                                     f"<div><p>{words(4, 60)}</p></div>", f'<p><a href="/y">{words(1, 6)}</a></p>']))
        if rng.random() < 0.2:
            parts += [f"<p>{words(1, 4)}</p>" for _ in range(rng.randint(10, 120))]
        for kind in ("advert", "share", "sidebar", "comments", "form", "notice"):
            if rng.random() < 0.12:
                parts.insert(rng.randint(1, len(parts)), frame(kind, ' data-content="no"'))
        return element(rng.choice(ARTICLES), "".join(parts), " data-content")

    pages = []
    for _ in range(count):
        before = [frame(k) for k in ("notice", "header", "menu", "advert", "form") if rng.random() < 0.5]
        after = [frame(k) for k in ("sidebar", "comments", "share", "advert", "notice", "footer") if rng.random() < 0.5]
        inner = "".join([*before, article(), *after])
        if rng.random() < 0.4:
            inner = element(rng.choice(WRAPPERS), inner)
        pages.append(f"<html><body>{inner}</body></html>")
    return pages
