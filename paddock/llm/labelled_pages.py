"""Labelled web pages for training the article model.

The pages are made up: layouts that are common on the web, filled with nonsense
words. Texts that belong to the article begin with ``MAIN_MARK``.
"""

from __future__ import annotations

import random

# A private-use character, which no real text has.
MAIN_MARK = "\ue000"

# Parts of a page that are never article text: tag, class names to choose from, and content.
AROUND = (
    ("nav", ("", "menu", "navbar", "main-menu", "breadcrumb"), "links"),
    ("header", ("", "site-header", "top", "masthead"), "mixed"),
    ("footer", ("", "site-footer", "bottom", "footer"), "notice"),
    ("aside", ("", "sidebar", "related", "widget"), "mixed"),
    ("form", ("", "search", "newsletter", "subscribe", "login"), "short"),
    ("div", ("ad", "ads", "advert", "banner", "sponsored", "promo"), "texts"),
    ("div", ("cookie-notice", "cookie", "consent", "notice", "popup"), "texts"),
    ("div", ("menu", "nav", "sidebar", "footer", "header", "related", "share", "social", "widget", "tags"), "mixed"),
    ("section", ("comments", "comment-list", "related", "discussion"), "texts"),
    ("div", ("comments", "comment", "replies", "reader-comments"), "texts"),
)
# Elements that hold the article.
HOLDERS = (("article", ("", "post", "entry")), ("main", ("", "content")), ("article", ("", "")),
           ("div", ("content", "article", "post", "entry-content", "article-body", "story", "main")),
           ("section", ("content", "article", "story")))


def _words(r: random.Random, least: int, most: int) -> str:
    text = " ".join("".join(r.choice("aeioulnrstdm") for _ in range(r.randint(2, 9))) for _ in range(r.randint(least, most)))
    return text.capitalize()


def _around(r: random.Random, where: str | None = None) -> str:
    tag, names, content = r.choice([a for a in AROUND if where is None or a[0] == where])
    name = r.choice(names)
    opening = f'<{tag} {r.choice(("class", "id"))}="{name}">' if name else f"<{tag}>"
    links = "<ul>" + "".join(f'<li><a href="#">{_words(r, 1, 3)}</a></li>' for _ in range(r.randint(2, 7))) + "</ul>"
    sentence = lambda: _words(r, 3, 40) + r.choice((".", ".", "!", ""))
    texts = "".join(r.choice(("<p>{}</p>", "<div>{}</div>", "{}<br>")).format(sentence()) for _ in range(r.randint(1, 4)))
    inside = {"links": links, "texts": texts, "short": f"<label>{_words(r, 1, 4)}</label><input><button>{_words(r, 1, 2)}</button>",
              "notice": r.choice((f"&copy; {_words(r, 1, 3)} &middot; {sentence()}", f"<p>{sentence()}</p>{links}", texts)),
              "mixed": r.choice((links, texts, f"<h3>{_words(r, 1, 4)}</h3>{links}", f"<h3>{_words(r, 1, 4)}</h3>{texts}"))}
    return f"{opening}{inside[content]}</{tag}>"


def _article(r: random.Random) -> str:
    tag, names = r.choice(HOLDERS)
    name = r.choice(names)
    text = lambda least, most: MAIN_MARK + _words(r, least, most) + r.choice((".", ".", ".", "", "!"))
    title = f"<h1>{text(1, 12)}</h1>"
    parts = [r.choice((title, title, f"<header>{title}</header>"))] if r.random() < 0.9 else []
    for _ in range(r.randint(1, 12)):
        parts.append(r.choice((
            lambda: f"<p>{text(1, 80)}</p>", lambda: f"<p>{text(8, 80)}</p>", lambda: f"<p><b>{text(3, 60)}<br>",
            lambda: f"<p>{text(5, 40)} <a href='#'>{_words(r, 1, 4)}</a> {_words(r, 2, 20)}.</p>",
            lambda: f"<h2>{text(1, 8)}</h2>", lambda: f"<blockquote>{text(4, 40)}</blockquote>",
            lambda: "<ul>" + "".join(f"<li>{text(2, 20)}</li>" for _ in range(r.randint(1, 5))) + "</ul>",
            lambda: f"<pre>{text(2, 20)}</pre>", lambda: f"<table><tr><td>{text(1, 5)}</td><td>{text(1, 5)}</td></tr></table>",
        ))())
    if r.random() < 0.25:
        parts.insert(r.randint(1, len(parts)), _around(r, "div"))
    return f'<{tag} class="{name}">{"".join(parts)}</{tag}>' if name else f"<{tag}>{''.join(parts)}</{tag}>"


def labelled_pages(count: int = 400, seed: int = 11) -> list[str]:
    """Made-up pages, the same ones for the same arguments."""
    r = random.Random(seed)
    pages = []
    for _ in range(count):
        before = "".join(_around(r) for _ in range(r.randint(0, 4)))
        after = "".join(_around(r) for _ in range(r.randint(0, 4)))
        body = before + _article(r) + after
        if r.random() < 0.3:
            body = f'<div class="{r.choice(("page", "wrapper", "container", "site"))}">{body}</div>'
        pages.append(f"<html><head><title>{_words(r, 1, 6)}</title></head><body>{body}</body></html>")
    return pages
