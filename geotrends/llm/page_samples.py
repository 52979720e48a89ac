"""Labelled web pages to train the main-text model on, put together from common page parts.

An element with ``data-content="yes"`` belongs to the main text, one with ``"no"`` does
not, and everything inside an element follows it until the next mark.  All words are made up.
"""

from __future__ import annotations

import random

# Class names and ids that web pages use, by the part of a page that they mark.
MENU = "nav navbar menu main-menu navigation breadcrumb breadcrumbs topnav site-nav tabs pagination pager toc links skip-link"
HEADER = "header masthead site-header banner topbar logo branding page-header top-bar tagline"
FOOTER = "footer site-footer copyright colophon legal bottom footer-links imprint credits"
SIDEBAR = "sidebar widget widget-area rail related recommended popular trending more-stories sidebar-right aside read-next archive"
NOTICE = "cookie cookie-banner consent gdpr notice alert popup modal overlay paywall warning message announcement disclaimer privacy toast"
ADVERT = "ad ads advert advertisement ad-slot sponsor sponsored promo promotion banner-ad adsense commercial partner-offer"
FORM = "search newsletter signup login subscribe contact-form search-form register poll subscription"
COMMENTS = "comments comment disqus replies responses comment-list discussion reader-comments comment-body reply feedback user-comments"
SHARE = "share social sharing share-buttons follow tags tag-list author-box rating"
CONTENT = "content article post entry story article-body post-content entry-content main-content text body page-content article-text news-body blog-post main"
NEUTRAL = "row col container wrapper inner box block grid section clearfix left right large page site"

# The elements that usually hold each part.
PARTS = [
    (MENU, ("nav", "nav", "ul", "div", "ol")), (HEADER, ("header", "header", "div")), (FOOTER, ("footer", "footer", "div")),
    (SIDEBAR, ("aside", "aside", "div", "section")), (NOTICE, ("div", "div", "section", "aside", "p")),
    (ADVERT, ("div", "div", "aside", "section", "p")), (FORM, ("form", "form", "div")), (COMMENTS, ("section", "div", "ol", "div")),
    (SHARE, ("div", "ul", "p")),
]
# Elements that say what they hold without a class name.
TELLING = {"nav", "header", "footer", "aside", "form"}


class PageWriter:
    """Writes random pages; the same seed gives the same pages."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def chance(self, share: float) -> bool:
        return self.random.random() < share

    def prose(self) -> str:
        """Made-up text of any length, so that length alone tells little."""
        return self.words(1, self.random.choice((4, 30, 120)))

    def words(self, least: int, most: int) -> str:
        """Made-up words, few more often than many."""
        count = min(most, least + int(self.random.expovariate(4 / (most - least + 1))))
        letters = self.random.choice(("etaoinshrdlu", "etaoinshrdluéèçßäñ", "0123456789%$", "абвгдеиклмно"))
        words = ["".join(self.random.choices(letters, k=self.random.randint(1, 9))) for _ in range(max(1, count))]
        return " ".join(words).capitalize() + self.random.choice((".", ".", "", "!", " &amp; co."))

    def element(self, tag: str, inner: str, classes: str = "", content: bool | None = None) -> str:
        marks = ""
        if classes:
            chosen = " ".join(self.random.sample(classes.split(), self.random.choice((1, 1, 2))))
            marks = f' {self.random.choice(("class", "class", "id"))}="{chosen}"'
        if content is not None:
            marks += f' data-content="{"yes" if content else "no"}"'
        return f"<{tag}{marks}>{inner}</{tag}>"

    def links(self, count: int) -> str:
        items = [f'<a href="/{i}">{self.words(1, 5)}</a>' for i in range(count)]
        return "".join(f"<li>{i}</li>" for i in items) if self.chance(0.7) else " | ".join(items)

    def clutter(self, part: int | None = None) -> str:
        """One part of a page that isn't main text."""
        names, tags = PARTS[self.random.randrange(len(PARTS)) if part is None else part]
        tag = self.random.choice(tags)
        if self.chance(0.4):
            # Any part may hold plain text, which leaves only its name or tag to go by.
            blocks = [self.prose() for _ in range(self.random.choice((1, 1, 2, 4)))]
            inner = blocks[0] if tag == "p" or len(blocks) == 1 and self.chance(0.5) else "".join(f"<p>{b}</p>" for b in blocks)
        elif names is MENU:
            inner = self.links(self.random.randint(2, 9))
            inner = f"<ul>{inner}</ul>" if tag in ("nav", "div") and self.chance(0.6) else inner
        elif names is FORM:
            inner = f"<label>{self.words(1, 6)}</label><input name=q><button>{self.words(1, 3)}</button>"
            inner = f"<p>{self.prose()}</p>" * self.chance(0.5) + inner
        elif names is COMMENTS:
            plain = self.chance(0.5)
            inner = f"<h3>{self.words(1, 4)}</h3>" * self.chance(0.5) + "".join(
                f"<p>{self.prose()}</p>" if plain else
                self.element(self.random.choice(("div", "article", "li")), f"<b>{self.words(1, 2)}</b><p>{self.prose()}</p>",
                             COMMENTS if self.chance(0.7) else "") for _ in range(self.random.randint(1, 6)))
        elif names is SIDEBAR:
            inner = f"<h3>{self.words(1, 4)}</h3>" + (f"<ul>{self.links(4)}</ul>" if self.chance(0.5) else f"<p>{self.prose()}</p>")
        elif names is HEADER and self.chance(0.4):
            inner = f"<h1>{self.words(1, 6)}</h1>" + f"<p>{self.prose()}</p>" * self.chance(0.4) + f"<nav>{self.links(4)}</nav>" * self.chance(0.4)
        else:
            inner = self.prose()
            inner += f' <a href="/x">{self.words(1, 3)}</a>' * self.chance(0.4)
        bare = tag in TELLING and self.chance(0.5)
        return self.element(tag, inner, "" if bare else names, False)

    def passage(self) -> str:
        """One block of main text."""
        kind = self.random.random()
        if kind < 0.7:
            text = self.prose()
            text = f'{text} <a href="/y">{self.words(1, 4)}</a> {self.words(1, 20)}' if self.chance(0.2) else text
            return f"<p>{text}<br>{self.words(1, 9)}</p>" if self.chance(0.1) else f"<p>{text}</p>"
        if kind < 0.8:
            return self.element(self.random.choice(("h2", "h3", "h4")), self.words(1, 8))
        if kind < 0.87:
            return self.element(self.random.choice(("ul", "ol")), "".join(f"<li>{self.words(1, 20)}</li>" for _ in range(4)))
        if kind < 0.92:
            return f"<blockquote><p>{self.words(3, 40)}</p></blockquote>"
        if kind < 0.95:
            return f"<table><tr><th>{self.words(1, 3)}</th><td>{self.words(1, 5)}</td></tr></table>"
        if kind < 0.98:
            return f"<figure><img src=z><figcaption>{self.words(1, 12)}</figcaption></figure>"
        return f"<div>{self.words(1, 60)}</div>"

    def page(self) -> str:
        """A page with one main text, in one of several layouts."""
        heading = self.element(self.random.choice(("h1", "h1", "h2")), self.words(1, 12))
        heading = f"<header>{heading}</header>" if self.chance(0.1) else heading
        blocks = [self.passage() for _ in range(1 + int(self.random.expovariate(self.random.choice((1, 0.3, 0.1)))))]
        if self.chance(0.04):
            blocks += [f"<p>{self.words(1, 4)}</p>"] * self.random.randint(20, 150)
        for _ in range(self.random.choice((0, 0, 1, 2, 5))):
            blocks.insert(self.random.randint(0, len(blocks)), self.clutter(self.random.choice((0, 3, 4, 5, 5, 6, 7, 8))))
        inner = heading * self.chance(0.9) + "".join(blocks)
        layout = self.random.random()
        if layout < 0.5:
            main = self.element("article", inner, CONTENT if self.chance(0.4) else "", True)
        elif layout < 0.65:
            main = self.element("main", inner, CONTENT if self.chance(0.4) else "", True)
        elif layout < 0.9:
            main = self.element(self.random.choice(("div", "section")), inner, CONTENT if self.chance(0.8) else NEUTRAL, True)
        elif layout < 0.95:
            return f'<html><body data-content="yes">{self.clutter(0) * self.chance(0.5)}{inner}{self.clutter(2) * self.chance(0.5)}</body></html>'
        else:
            bare = "".join(blocks) if self.chance(0.6) else self.prose()
            return f'<body data-content="yes">{bare}'
        beside = [self.clutter(self.random.choice((0, 3, 5, 7))) for _ in range(self.random.choice((0, 0, 1, 2)))]
        for _ in range(self.random.choice((0, 1, 1, 2))):
            beside.insert(self.random.randint(0, len(beside)), main if main not in beside else "")
        middle = "".join(beside) if main in beside else main + "".join(beside)
        if self.chance(0.5):
            middle = self.element(self.random.choice(("div", "div", "main")), middle, NEUTRAL if self.chance(0.7) else CONTENT)
        before = [self.clutter(self.random.choice((0, 0, 1, 4, 5, 6))) for _ in range(self.random.randint(0, 4))]
        after = [self.clutter(self.random.choice((2, 2, 3, 4, 6, 7))) for _ in range(self.random.randint(0, 3))]
        return f'<html><body data-content="no">{"".join(before)}{middle}{"".join(after)}</body></html>'


def labelled_pages(count: int, seed: int = 0) -> list[str]:
    """Random labelled pages."""
    writer = PageWriter(seed)
    return [writer.page() for _ in range(count)]
