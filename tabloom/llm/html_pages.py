"""Made-up web pages whose main text is known, to train the text extraction on.

Layouts vary: with semantic tags or plain ``div``s, telling or neutral class names,
menus, notices, adverts, forms, sidebars and reader comments around and inside the
article. Words are random letters; only structure is to be learned.
"""

from __future__ import annotations

import random

#: Class or id names by what a part of a page is.
NAMES = {
    "menu": ["nav", "menu", "main-navigation", "breadcrumbs", "topbar", "toc", "pagination"],
    "header": ["header", "site-header", "masthead", "branding", "logo"],
    "footer": ["footer", "site-footer", "copyright", "legal", "colophon"],
    "sidebar": ["sidebar", "widget", "related", "recommended", "popular-posts", "aside", "trending"],
    "notice": ["cookie-notice", "consent", "banner", "alert", "gdpr", "popup", "modal", "disclaimer", "notice"],
    "advert": ["ad", "ads", "advert", "advertisement", "sponsored", "promo", "ad-slot"],
    "form": ["newsletter", "subscribe", "login", "search", "signup", "contact-form"],
    "comments": ["comments", "comment-list", "discussion", "disqus", "replies", "responses", "reader-comments"],
    "share": ["share", "social", "social-links", "tools", "author-links", "tags", "meta"],
    "article": ["article", "content", "post", "entry-content", "main", "story", "article-body", "post-body", "text"],
}
TAGS = {"menu": "nav", "header": "header", "footer": "footer", "sidebar": "aside", "form": "form", "article": "article", "comments": "section"}


def made_page(seed: int) -> str:
    """A page; elements of the main text carry the attribute ``data-main``."""
    draw = random.Random(seed)
    plain, neutral = draw.random() < 0.4, draw.random() < 0.25

    def words(low: int, high: int) -> str:
        made = ("".join(draw.choices("etaoinshrdlu", k=draw.randint(1, 9))) for _ in range(draw.randint(low, high)))
        text = " ".join(w + draw.choice([""] * 9 + [",", ".", "."]) for w in made)
        return text.capitalize() + draw.choice([".", ".", ""])

    def part(kind: str, inner: str, mark: str = "") -> str:
        tag = "div" if plain or kind not in TAGS else draw.choice([TAGS[kind], TAGS[kind], "div"])
        named = tag == "div" and kind != "article" or draw.random() < 0.5
        name = f' {draw.choice(["class", "id"])}="{draw.choice(NAMES[kind])}"' if named and not (neutral and kind == "article") else ""
        return f"<{tag}{name}{mark}>{inner}</{tag}>"

    def links(low: int, high: int) -> str:
        items = [f'<a href="/{i}">{words(1, 4)}</a>' for i in range(draw.randint(low, high))]
        return f"<ul>{''.join(f'<li>{x}</li>' for x in items)}</ul>" if draw.random() < 0.7 else " | ".join(items)

    def paragraphs(low: int, high: int, mark: str, longest: int = 90) -> list[str]:
        return [f"<p{mark}>{words(1 if draw.random() < 0.2 else 8, longest)}</p>" for _ in range(draw.randint(low, high))]

    def boilerplate(kind: str) -> str:
        inner = {
            "menu": lambda: links(3, 12),
            "header": lambda: draw.choice([f"<a href='/'>{words(1, 3)}</a>", f"<h1>{words(1, 4)}</h1><p>{words(2, 8)}</p>", links(2, 6)]),
            "footer": lambda: draw.choice([words(3, 14), f"<p>&copy; {words(2, 12)}</p>" + links(0, 6)]),
            "sidebar": lambda: f"<h3>{words(1, 4)}</h3>" + draw.choice([links(3, 9), "".join(paragraphs(1, 4, "", 40))]),
            "notice": lambda: f"<p>{words(6, 40)}</p><button>{words(1, 2)}</button>" if draw.random() < 0.6 else words(4, 30),
            "advert": lambda: draw.choice([words(3, 25), f"<p>{words(3, 30)}</p>", f"<a href='/x'>{words(2, 9)}</a>"]),
            "form": lambda: f"<label>{words(1, 5)}</label><input name='q'><p>{words(2, 15)}</p><button>{words(1, 2)}</button>",
            "comments": lambda: f"<h3>{words(1, 3)}</h3>" + "".join(
                f"<div class='comment'><b>{words(1, 2)}</b><p>{words(3, 70)}</p></div>" for _ in range(draw.randint(1, 7))
            ),
            "share": lambda: links(2, 6),
        }[kind]()
        return part(kind, inner)

    mark = " data-main"
    short = draw.random() < 0.2
    length = (1, 2, mark, 12) if short else (1, 14, mark, draw.choice([30, 90, 250]))
    body = [f"<h1{mark}>{words(2, 12)}</h1>"] + paragraphs(*length)
    for _ in range(0 if short else draw.randint(0, 3)):
        extra = draw.choice(
            [
                f"<h2{mark}>{words(1, 8)}</h2>",
                f"<ul{mark}>" + "".join(f"<li{mark}>{words(2, 25)}</li>" for _ in range(draw.randint(2, 7))) + "</ul>",
                f"<blockquote{mark}><p{mark}>{words(5, 50)}</p></blockquote>",
                f"<table{mark}>" + f"<tr{mark}><td{mark}>{words(1, 5)}</td><td{mark}>{words(1, 5)}</td></tr>" * 3 + "</table>",
                boilerplate(draw.choice(["advert", "share", "form", "sidebar", "notice"])),
            ]
        )
        body.insert(draw.randint(1, len(body)), extra)
    article = part("article", "".join(body), mark)
    for _ in range(draw.randint(0, 2)):
        article = f"<div{mark}>{article}{boilerplate(draw.choice(['sidebar', 'advert'])) if draw.random() < 0.4 else ''}</div>"
    before = [boilerplate(k) for k in ("notice", "header", "menu", "advert", "form") if draw.random() < 0.5]
    after = [boilerplate(k) for k in ("share", "comments", "sidebar", "advert", "notice", "form", "footer") if draw.random() < 0.45]
    return f"<html><head><title>{words(2, 8)}</title></head><body{mark}>{''.join(before)}{article}{''.join(after)}</body></html>"
