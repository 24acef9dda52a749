"""Labelled training pages: invented text laid out as sites commonly do.

Each page has an article among menus, notices, adverts, sidebars, forms,
comments and footers. Elements, class names and order vary, and most furniture
holds the same kind of invented words as the article, so a model has to learn
from the elements around a block and from its neighbours. No real page is used.
"""

from __future__ import annotations

import random
from html import escape

ARTICLE_NAMES = ["content", "post", "entry", "article", "story", "main", "text", "body", "page", "single", "prose"]
FURNITURE = {
    "nav": ["nav", "menu", "navbar", "navigation", "breadcrumb", "breadcrumbs", "tabs", "toc", "pagination", "pager"],
    "header": ["header", "masthead", "topbar", "top", "branding", "logo", "hero", "site"],
    "notice": ["cookie", "cookies", "consent", "notice", "alert", "banner", "popup", "modal", "gdpr", "paywall", "message", "overlay"],
    "ad": ["ad", "ads", "advert", "advertisement", "sponsored", "sponsor", "promo", "promotion", "adsense", "commercial"],
    "aside": ["sidebar", "aside", "widget", "related", "recommended", "trending", "popular", "tags", "share", "social", "more", "links", "side"],
    "form": ["form", "search", "login", "signup", "newsletter", "subscribe", "contact"],
    "comments": ["comments", "comment", "discussion", "replies", "reply", "responses", "disqus", "respond"],
    "footer": ["footer", "bottom", "copyright", "legal", "colophon", "foot"],
}
PHRASES = {
    "notice": ["We use cookies to improve your experience", "Please accept our cookie policy", "Nous utilisons des cookies", "Diese Website verwendet Cookies"],
    "ad": ["Advertisement", "Sponsored content", "Buy now and save", "Anzeige", "Publicité"],
    "form": ["Sign up for our newsletter", "Enter your email address", "Search this site", "Log in"],
    "footer": ["© 2024 All rights reserved", "Privacy policy", "Terms of use", "Impressum", "Mentions légales"],
    "comments": ["Leave a reply", "3 comments", "Reply", "says:"],
    "aside": ["Related articles", "Most read", "Share this", "Follow us"],
    "nav": ["Home", "About", "Contact", "News", "Next page"],
    "header": ["The daily site", "Menu"],
}
_ROLES = {"nav": "navigation", "header": "banner", "footer": "contentinfo", "form": "search", "notice": "alert", "aside": "complementary"}
_TAGS = {"nav": "nav", "header": "header", "footer": "footer", "aside": "aside", "form": "form"}


class PageMaker:
    def __init__(self, seed: int):
        self.r = random.Random(seed)

    def words(self, low: int, high: int) -> str:
        r = self.r
        syllables = ["th", "er", "on", "an", "re", "ti", "es", "le", "que", "ein", "ich", "do", "la", "ción", "eau", "über", "st", "ed", "a", "of"]
        text = " ".join("".join(r.choices(syllables, k=r.randint(1, 4))) + r.choice(["", "", "", "", ",", ".", "***", "&"]) for _ in range(r.randint(low, high)))
        return escape(text[:1].upper() + text[1:] + r.choice([".", ".", ""]))

    def furniture(self, kind: str) -> str:
        r = self.r
        own = _TAGS.get(kind) if r.random() < 0.6 else None
        names = " ".join(r.sample(FURNITURE[kind], r.choice([1, 1, 2]))) if own is None or r.random() < 0.5 else ""
        attribute = f' {r.choice(["class", "class", "id"])}="{names}"' if names else ""
        if kind in _ROLES and r.random() < 0.1:
            attribute += f' role="{_ROLES[kind]}"'
        text = lambda low, high: r.choice(PHRASES[kind]) if r.random() < 0.35 else self.words(low, high)
        if kind == "nav" or (kind in ("aside", "footer", "header") and r.random() < 0.4):
            inside = "<ul>" + "".join(f'<li><a href="/x">{text(1, 3)}</a></li>' for _ in range(r.randint(2, 9))) + "</ul>"
        elif kind == "form":
            inside = f"<label>{text(1, 4)}</label><input name=q><button>{text(1, 2)}</button>"
        elif kind == "comments":
            each = r.choice(["div", "li", "article", "section"])
            inside = f"<h3>{text(1, 3)}</h3>" + "".join(f'<{each} class="comment"><b>{self.words(1, 2)}</b><p>{self.words(4, 50)}</p></{each}>' for _ in range(r.randint(1, 5)))
        else:
            tag = r.choice(["p", "div", "span", ""])
            each = lambda: f"<{tag}>{text(2, 25)}</{tag}>" if tag else text(2, 25)
            inside = "".join(each() for _ in range(r.randint(1, 3)))
        return f"<{own or 'div'}{attribute}>{inside}</{own or 'div'}>"

    def article(self) -> str:
        r, parts = self.r, []
        if r.random() < 0.8:
            parts.append(("h1", self.words(3, 10)))
        for _ in range(r.choice([1, 2, 4, 8, 14])):
            kind = r.choices(["p", "h2", "li", "blockquote", "td", "pre", "figcaption"], [20, 2, 2, 1, 1, 0.5, 0.5])[0]
            parts.append((kind, self.words(*{"h2": (1, 6), "li": (1, 15)}.get(kind, r.choice([(1, 6), (8, 40), (30, 120)])))))
        around = {"li": ("<ul>", "</ul>"), "td": ("<table><tr>", "</tr></table>"), "figcaption": ("<figure>", "</figure>")}
        out = []
        for tag, text in parts:
            before, after = around.get(tag, ("", ""))
            inner = f"<{r.choice(['b', 'em', 'a href=/y'])}>{text}" if r.random() < 0.1 else text
            out.append(f'{before}<{tag} data-main="1">{inner}</{tag}>{after}')
            if r.random() < 0.06:
                out.append(self.furniture(r.choice(["ad", "aside", "form", "notice"])))
        return "".join(out)

    def page(self) -> str:
        r = self.r
        tag = r.choices(["article", "main", "div", "section"], [5, 2, 3, 1])[0]
        names = f' {r.choice(["class", "id"])}="{" ".join(r.sample(ARTICLE_NAMES, r.choice([1, 2])))}"' if tag in ("div", "section") or r.random() < 0.3 else ""
        body = f"<{tag}{names}>{self.article()}</{tag}>"
        if r.random() < 0.3:
            body = f"<main>{body}{self.furniture('comments') if r.random() < 0.3 else ''}</main>"
        pick = lambda kinds, most: "".join(self.furniture(r.choice(kinds)) for _ in range(r.randint(0, most)))
        inside = pick(["header", "nav", "notice", "ad", "form", "nav"], 4) + body + pick(["aside", "comments", "ad", "form", "nav", "notice"], 3) + pick(["footer"], 1)
        if r.random() < 0.3:
            inside = f'<div class="{r.choice(["wrapper", "container", "layout", "site", "page"])}">{inside}</div>'
        return f"<!DOCTYPE html><html><head><title>{self.words(2, 6)}</title></head><body>{inside}</body></html>"
