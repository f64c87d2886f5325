"""Invented page layouts with known main text, to train the text extractor on.

The class words ``maintext`` and ``othertext`` mark which is which; the trainer removes
them before it looks at a page.
"""

from __future__ import annotations

import html

import numpy as np

# Usual class and id words of the parts of a page.
ARTICLE = ["article", "post", "entry", "content", "story", "main-content", "article-body", "post-content", "entry-content", "text", "body-text", "page-content", ""]
OTHER = {
    "nav": ["nav", "menu", "navbar", "navigation", "breadcrumbs", "main-menu", "links", "toc", "pagination", "skip", "tabs", ""],
    "header": ["header", "site-header", "masthead", "top", "logo", "banner", "topbar", "branding", ""],
    "footer": ["footer", "site-footer", "bottom", "copyright", "legal", "imprint", "colophon", ""],
    "aside": ["sidebar", "aside", "widget", "related", "recommended", "popular", "trending", "side", "teaser", "more", "tags", "author-box", ""],
    "ad": ["ad", "ads", "advert", "advertisement", "sponsored", "promo", "sponsor", "promotion", "banner-ad", "adsense", "commercial"],
    "notice": ["cookie", "cookie-notice", "consent", "notice", "gdpr", "alert", "popup", "modal", "overlay", "newsletter", "subscribe", "paywall", "disclaimer"],
    "form": ["search", "login", "signup", "contact-form", "subscribe", "newsletter-form", "form", ""],
    "comments": ["comments", "comment", "comment-list", "discussion", "replies", "reader-comments", "disqus", "responses", "feedback", "reviews"],
    "share": ["share", "social", "social-links", "share-buttons", "follow", "meta", "byline-links"],
}


def _some(texts: list[str], rng: np.random.Generator, words: int | None = None) -> str:
    text = texts[rng.integers(len(texts))]
    if words:
        parts = text.split(" ")
        start = rng.integers(max(1, len(parts) - words + 1))
        text = " ".join(parts[start:start + words])
    return html.escape(text[:3000])


def _attributes(names: list[str], rng: np.random.Generator, mark: str = "") -> str:
    name = names[rng.integers(len(names))]
    classes = " ".join(x for x in (mark, name) if x)
    if name and rng.random() < 0.3:
        return f' class="{mark}" id="{name}"' if mark else f' id="{name}"'
    return f' class="{classes}"' if classes else ""


def _links(texts: list[str], rng: np.random.Generator) -> str:
    links = [f'<a href="/x">{_some(texts, rng, int(rng.integers(1, 5)))}</a>' for _ in range(rng.integers(2, 9))]
    return "<ul>" + "".join(f"<li>{x}</li>" for x in links) + "</ul>" if rng.random() < 0.7 else " ".join(links)


def _paragraphs(texts: list[str], rng: np.random.Generator, most: int, words: int | None = None) -> str:
    out = []
    for _ in range(rng.integers(1, most + 1)):
        tag = "p" if rng.random() < 0.85 else "div"
        out.append(f"<{tag}>{_some(texts, rng, words)}</{tag}>")
    return "".join(out)


def _other(kind: str, texts: list[str], rng: np.random.Generator) -> str:
    """One part of a page that isn't main text."""
    tag = {"nav": "nav", "header": "header", "footer": "footer", "aside": "aside", "form": "form", "comments": "section"}.get(kind, "div")
    if rng.random() < 0.4 and kind != "form":
        tag = "div"
    names = [n for n in OTHER[kind] if n] if tag == "div" else OTHER[kind]
    if kind in ("nav", "share"):
        inner = _links(texts, rng)
    elif kind == "form":
        inner = f"<label>{_some(texts, rng, 3)}</label><input name=q><p>{_some(texts, rng, 8)}</p>"
    elif kind == "comments":
        each = [f'<div class="{OTHER["comments"][rng.integers(3)]}"><b>{_some(texts, rng, 2)}</b> {_paragraphs(texts, rng, 2)}</div>' for _ in range(rng.integers(1, 6))]
        inner = f"<h2>{_some(texts, rng, 2)}</h2>" * int(rng.integers(2)) + "".join(each)
    elif kind == "aside" and rng.random() < 0.5:
        inner = f"<h3>{_some(texts, rng, 2)}</h3>" + _links(texts, rng)
    elif kind == "header":
        inner = f"<h1>{_some(texts, rng, 3)}</h1>" * int(rng.integers(2)) + f"<p>{_some(texts, rng, 6)}</p>" + _links(texts, rng) * int(rng.integers(2))
    else:
        short = int(rng.integers(3, 25)) if rng.random() < 0.8 else None
        inner = _some(texts, rng, short) if rng.random() < 0.5 else _paragraphs(texts, rng, 2, short)
    return f"<{tag}{_attributes(names, rng, 'othertext')}>{inner}</{tag}>"


def _article(texts: list[str], rng: np.random.Generator) -> str:
    parts = [f"<h1>{_some(texts, rng, 9)}</h1>"] if rng.random() < 0.8 else []
    if rng.random() < 0.2:
        parts = [f"<header>{''.join(parts)}<p>{_some(texts, rng, 6)}</p></header>"]
    for _ in range(int(rng.choice([1, 2, 4, 8, 14]))):
        kind, text = rng.random(), _some(texts, rng, int(rng.integers(1, 12)) if rng.random() < 0.3 else None)
        if kind < 0.72:
            parts.append(f"<p>{text}" + "</p>" * int(rng.random() < 0.9))
        elif kind < 0.8:
            parts.append(f"<h2>{_some(texts, rng, 5)}</h2><p>{text}</p>")
        elif kind < 0.85:
            parts.append("<ul>" + "".join(f"<li>{_some(texts, rng, 8)}</li>" for _ in range(3)) + "</ul>")
        elif kind < 0.89:
            parts.append(f"<blockquote><p>{text}</p></blockquote>")
        elif kind < 0.92:
            parts.append(f"<table><tr><td>{_some(texts, rng, 3)}</td><td>{_some(texts, rng, 4)}</td></tr></table>")
        elif kind < 0.95:
            parts.append(f'<p><b>{text}</b> <a href="/y">{_some(texts, rng, 3)}</a> {_some(texts, rng, 12)}</p>')
        else:
            parts.append(f"<div>{text}</div>")
    for kind in ("ad", "share", "aside", "notice", "comments", "form"):
        if rng.random() < 0.12:
            parts.insert(int(rng.integers(1, len(parts) + 1)) if kind != "comments" else len(parts), _other(kind, texts, rng))
    tag = str(rng.choice(["article", "main", "section", "div"], p=[0.45, 0.15, 0.1, 0.3]))
    names = [n for n in ARTICLE if n] if tag == "div" and rng.random() < 0.8 else ARTICLE
    return f"<{tag}{_attributes(names, rng, 'maintext')}>{''.join(parts)}</{tag}>"


def training_page(texts: list[str], rng: np.random.Generator) -> str:
    """A page with an article among other parts in a usual order."""
    chance = {"header": 0.5, "nav": 0.8, "notice": 0.35, "ad": 0.5, "form": 0.25}
    before = [_other(k, texts, rng) for k, p in chance.items() if rng.random() < p]
    after = [_other(k, texts, rng) for k, p in {"comments": 0.4, "aside": 0.5, "share": 0.3, "ad": 0.3, "form": 0.2, "notice": 0.2, "footer": 0.85}.items() if rng.random() < p]
    body = "".join(before) + _article(texts, rng) + "".join(after)
    for _ in range(rng.integers(0, 3)):
        body = f'<div{_attributes(["wrapper", "container", "page", "row", "layout", "site", ""], rng)}>{body}</div>'
    return f"<html><body>{body}</body></html>"
