"""Labelled pages that the text extractor learns from.

The pages are invented for training: layouts as sites commonly build them, filled with
random words.  ``data-main`` marks an element as main text (1) or as furniture (0), for
everything inside it up to the next mark.
"""

from __future__ import annotations

import random

LINKS = "<ul><li><a href='/'>{w2}</a></li><li><a href='/x'>{w1}</a></li><li><a href='/y'>{w2}</a></li><li><a href='/z'>{w1}</a></li></ul>"
TEXT = "<p>{s}</p><p>{s} {s}</p><p>{w2}.</p><p><b>{s}</b> {s}<br>{s}</p>"
# Furniture as semantic elements, as named blocks, and as bare text inside such blocks.
FURNITURE = {
    "menu": ["<nav data-main=0>" + LINKS + "</nav>", "<div data-main=0 class='main-menu'>" + LINKS + "</div>", "<div data-main=0 id=breadcrumbs><a>{w1}</a> &gt; <a>{w2}</a></div>"],
    "header": ["<header data-main=0><h2>{w2}</h2><p>{s}</p></header>", "<div data-main=0 class='site-header'><a href='/'>{w2}</a> {w4}</div>", "<div data-main=0 id=masthead>{w4}</div>"],
    "footer": ["<footer data-main=0>&copy; {w2} &middot; {s}</footer>", "<div data-main=0 id=footer><p>{s}</p>" + LINKS + "</div>", "<footer data-main=0><p>{s}</p><p>{w4}</p></footer>"],
    "sidebar": ["<aside data-main=0><h3>{w2}</h3>" + LINKS + "</aside>", "<div data-main=0 class='sidebar'><h3>{w2}</h3><p>{s}</p></div>", "<aside data-main=0><p>{s} {s}</p></aside>", "<section data-main=0 class='related-posts'><h3>{w2}</h3>" + LINKS + "</section>"],
    "advert": ["<div data-main=0 class='ad'>{s}</div>", "<div data-main=0 class='advert'><p>{s}</p></div>", "<div data-main=0 id='sponsored'><a href='/b'>{s}</a></div>", "<div data-main=0 class='promo'>{w4}</div>"],
    "comments": ["<section data-main=0 class='comments'><h3>{w2}</h3><div><p>{s} {s}</p></div><div><p>{s}</p></div></section>", "<div data-main=0 id='comments'><ol><li><p>{s}</p></li><li><p>{s} {s}</p></li></ol></div>", "<div data-main=0 class='user-comment'>{s} {s}</div>", "<section data-main=0 id='discussion'><article><p>{s}</p></article><article><p>{s}</p></article></section>"],
    "notice": ["<div data-main=0 class='cookie-notice'><p>{s} <a>{w1}</a></p></div>", "<div data-main=0 id='consent'>{s}</div>", "<div data-main=0 class='newsletter'><p>{s}</p></div>", "<div data-main=0 class='alert'>{w4}</div>"],
    "share": ["<div data-main=0 class='share'><a>{w1}</a> <a>{w1}</a></div>", "<ul data-main=0 class='social'><li><a>{w1}</a></li><li><a>{w1}</a></li></ul>"],
    "form": ["<form data-main=0><label>{w2}</label><input><button>{w1}</button></form>", "<form data-main=0 class='search'><p>{w4}</p><input></form>", "<form data-main=0><p>{s}</p><textarea></textarea></form>"],
}
MAIN = [
    "<article data-main=1><h1>{w4}</h1>%s{inside}</article>",
    "<article data-main=1><header><h1>{w4}</h1><p>{w4}</p></header>%s{inside}</article>",
    "<main data-main=1><h1>{w4}</h1>%s{inside}</main>",
    "<main><article data-main=1><h1>{w4}</h1><section><h2>{w2}</h2>%s</section>{inside}</article></main>",
    "<div data-main=1 class='content'><h1>{w4}</h1>%s{inside}</div>",
    "<div id='main'><div data-main=1 class='post-body'><h1>{w2}</h1>%s{inside}</div></div>",
    "<div data-main=1 class='entry'><h1>{w4}</h1>%s<ul><li>{s}</li><li>{s}</li></ul>{inside}</div>",
    "<div data-main=1><h1>{w4}</h1>%s<blockquote><p>{s}</p></blockquote><table><tr><td>{w2}<td>{w2}</table>{inside}</div>",
    "<article data-main=1><h1>{w2}</h1><p>{w2}.</p>{inside}</article>",
]


def _filled(rng: random.Random, template: str) -> str:
    """Puts words for ``w1``, ``w2``, ``w4`` and sentences for ``s``."""
    word = lambda: "".join(rng.choices("aeiounrstlmdk", k=rng.randrange(2, 10)))
    made = {
        "w1": lambda: word(),
        "w2": lambda: f"{word()} {word()}",
        "w4": lambda: " ".join(word() for _ in range(4)),
        "s": lambda: " ".join(word() for _ in range(rng.choice([3, 8, 15, 40]))).capitalize() + ".",
    }
    parts = template.split("{")
    return parts[0] + "".join(made[name]() + rest for name, _, rest in (p.partition("}") for p in parts[1:]))


def labelled_pages(n: int = 160, seed: int = 1) -> list[str]:
    """``n`` pages, each with its own choice of main text and of furniture around and inside it."""
    rng = random.Random(seed)
    pages = []
    for k in range(n):
        some = lambda kinds, p: "".join(rng.choice(FURNITURE[x]) for x in kinds if rng.random() < p)
        main = MAIN[k % len(MAIN)]
        main = main.replace("%s", TEXT if rng.random() < 0.7 else "<p>{w2}.</p>")
        main = main.replace("{inside}", some(["advert", "share", "comments", "notice", "form", "sidebar"], 0.2))
        before = some(["notice", "header", "menu", "form", "advert", "sidebar"], 0.5)
        after = some(["comments", "sidebar", "share", "advert", "form", "notice"], 0.4) + some(["footer"], 0.9)
        body = before + main + after
        if rng.random() < 0.3:
            body = f"<div class='page'>{body}</div>"
        pages.append(_filled(rng, f"<html><body>{body}</body></html>"))
    return pages
