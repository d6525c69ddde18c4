"""Made-up web pages with known main text, to train the block labeller.

A page is put together at random from the parts that sites share: menus, banners,
adverts, notices, sidebars, forms, an article under one of many kinds of container, reader
comments and a footer.  Its words are invented too, so the labeller learns where text
stands and how blocks follow each other rather than any vocabulary.
"""

from __future__ import annotations

import random

#: Marks at the start of a text, for main text and for the rest.
MAIN, REST = "\ue001", "\ue000"

CONTAINERS = ("article", "main", "div", "section")
CONTENT_NAMES = ("content", "post", "entry", "story", "article", "article-body", "post-content", "entry-content", "main-content", "text", "body", "blog-post")
AD_NAMES = ("ad", "ads", "advert", "advertisement", "sponsored", "promo", "banner", "ad-slot", "adbox")
NOTICE_NAMES = ("cookie", "cookie-notice", "consent", "gdpr", "notice", "alert", "popup", "modal", "newsletter", "subscribe", "paywall")
SIDE_NAMES = ("sidebar", "side", "widget", "related", "recommended", "trending", "popular", "more-stories", "share", "social", "tags", "breadcrumb", "author-box")
COMMENT_NAMES = ("comments", "comment-list", "comment", "responses", "discussion", "replies", "disqus")
NAV_NAMES = ("nav", "menu", "navbar", "topbar", "navigation")
HEAD_NAMES = ("header", "site-header", "masthead", "top", "page-header", "head")
SYLLABLES = "ba de ki lo mu na pe ri so tu va we xi yo za ch st nd er en ge la ción ung eau".split()


def page(rng: random.Random) -> str:
    """One page; every text begins with ``MAIN`` or ``REST``."""

    def say(low: int, high: int, mark: str) -> str:
        words = ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(rng.randint(low, high))]
        words = [w + rng.choice([".", ",", "", "", "", "", "", "", ""]) for w in words]
        if len(words) > 3 and rng.random() < 0.2:
            words[1] = f"<{(tag := rng.choice(['b', 'a', 'em', 'i', 'span']))}>{words[1]}</{tag}>"
        return mark + " ".join(words).capitalize()

    def named(tag: str, names: tuple[str, ...], inner: str) -> str:
        return f'<{tag} {rng.choice(["class", "id"])}="{rng.choice(names)}">{inner}</{tag}>'

    def links(n: int) -> str:
        items = [f'<a href="/x">{say(1, 3, REST)}</a>' for _ in range(n)]
        return "<ul>" + "".join(f"<li>{x}</li>" for x in items) + "</ul>" if rng.random() < 0.7 else "".join(f"<div>{x}</div>" for x in items)

    def prose(mark: str, low: int = 5, high: int = 80) -> str:
        return f"<p>{say(low, high, mark)}" + rng.choice(["</p>", "</p>", "</p>", "", f"<br>{say(3, 30, '')}</p>"])

    def aside() -> str:
        kind = rng.random()
        if kind < 0.35:
            return named(rng.choice(["div", "aside", "section"]), AD_NAMES, say(2, 25, REST))
        if kind < 0.55:
            return named(rng.choice(["div", "section"]), NOTICE_NAMES, rng.choice([say(3, 40, REST), prose(REST), f"<p>{say(4, 30, REST)}</p><button>{say(1, 2, REST)}</button>"]))
        if kind < 0.7:
            if rng.random() < 0.4:
                return f"<form>{say(1, 8, REST)}<input name='q'></form>"
            return f"<form><label>{say(1, 4, REST)}</label><input name='q'><select><option>{say(1, 2, REST)}</option></select><button>{say(1, 2, REST)}</button></form>"
        tag = rng.choice(["aside", "div", "section"])
        inner = rng.choice([links(rng.randint(2, 6)), f"<h3>{say(1, 4, REST)}</h3>{links(3)}", prose(REST, 5, 50)])
        return f"<aside>{inner}</aside>" if tag == "aside" and rng.random() < 0.5 else named(tag, SIDE_NAMES, inner)

    def body_part() -> str:
        kind = rng.random()
        if kind < 0.68:
            return prose(MAIN)
        if kind < 0.78:
            tag = rng.choice(["h2", "h3", "h4"])
            return f"<{tag}>{say(1, 8, MAIN)}</{tag}>"
        if kind < 0.84:
            return "<ul>" + "".join(f"<li>{say(2, 20, MAIN)}</li>" for _ in range(rng.randint(1, 5))) + "</ul>"
        if kind < 0.9:
            return rng.choice([f"<blockquote>{say(4, 40, MAIN)}</blockquote>", f"<pre>{say(3, 20, MAIN)}</pre>", f"<blockquote>{prose(MAIN)}</blockquote>", f"<div>{say(5, 60, MAIN)}</div>"])
        if kind < 0.94:
            return f"<table><tr><th>{say(1, 3, MAIN)}</th><td>{say(1, 6, MAIN)}</td></tr></table>"
        return aside()

    def comments() -> str:
        each = [named(rng.choice(["div", "li", "article"]), ("comment", "reply", "response"), f"<b>{say(1, 2, REST)}</b>{prose(REST, 3, 60)}") for _ in range(rng.randint(1, 5))]
        return named(rng.choice(["div", "section", "ol"]), COMMENT_NAMES, f"<h3>{say(1, 3, REST)}</h3>" + "".join(each))

    if rng.random() < 0.05:
        return "".join(rng.choice([prose(MAIN), f"<h2>{say(1, 8, MAIN)}</h2>"]) for _ in range(rng.randint(2, 6))) if rng.random() < 0.7 else say(3, 60, MAIN)
    title = f"<h1>{say(2, 14, MAIN)}</h1>" if rng.random() < 0.9 else ""
    inside = title + "".join(body_part() for _ in range(rng.randint(1, 14)))
    if rng.random() < 0.15:
        inside += comments()
    tag = rng.choice(CONTAINERS)
    whole = f"<{tag}>{inside}</{tag}>" if tag in ("article", "main") and rng.random() < 0.7 else named(tag, CONTENT_NAMES, inside)
    if rng.random() < 0.25:
        whole = f"<main>{whole}</main>"
    parts = []
    if rng.random() < 0.8:
        menu = rng.choice([f"<nav>{links(rng.randint(2, 8))}</nav>", named("div", NAV_NAMES, links(rng.randint(2, 8)))])
        if rng.random() < 0.2:
            menu = named("ul", NAV_NAMES, "".join(f"<li><a>{say(1, 2, REST)}</a></li>" for _ in range(rng.randint(2, 7))))
        logo = rng.choice(["", say(1, 4, REST), f"<a href='/'>{say(1, 3, REST)}</a>"])
        parts.append(rng.choice([menu, f"<header>{logo}{menu}</header>", named("div", HEAD_NAMES, logo + menu)]))
    parts += [aside() for _ in range(rng.choice([0, 0, 1, 1, 2]))] + [whole] + [aside() for _ in range(rng.choice([0, 0, 1, 2]))]
    if rng.random() < 0.35:
        parts.append(comments())
    if rng.random() < 0.85:
        foot = rng.choice([say(2, 30, REST), prose(REST, 3, 30), links(4)])
        parts.append(f"<footer>{foot}</footer>" if rng.random() < 0.8 else named("div", ("footer", "copyright", "bottom"), foot))
    return "<html><body>" + "".join(parts) + "</body></html>"
