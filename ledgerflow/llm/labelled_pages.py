"""Made-up labelled pages on which the page extractor is trained.

Pages are composed at random, but repeatably, from the parts that web pages consist of: an article
in one of many common containers, and around or inside it menus, headers, sidebars, notices,
adverts, forms, comments and footers. Every part is labelled. The words are invented syllables, so
that the model learns structure and the shape of text, not a vocabulary.
"""

from __future__ import annotations

import random

from ledgerflow.llm.dom import Block, leaf_blocks

#: Names that authors give to elements of each kind.
ARTICLE = "article content post entry story main body text page single hentry prose markdown news blog detail".split()
MENU = "nav menu navbar navigation breadcrumb breadcrumbs tabs toc links topbar skip pagination pager".split()
HEADER = "header masthead banner top logo branding site hero".split()
SIDEBAR = "sidebar aside side related widget recommended popular trending tags more rail latest".split()
NOTICE = "cookie consent notice alert gdpr privacy modal popup overlay warning message toast paywall".split()
ADVERT = "ad ads advert advertisement sponsor sponsored promo promotion banner adsense outbrain taboola".split()
FORM = "search subscribe newsletter signup login form contact register feedback".split()
COMMENTS = "comments comment discussion replies respond disqus reviews responses thread".split()
FOOTER = "footer bottom copyright legal colophon credits foot".split()
SHARE = "share social sharing buttons meta byline author tools follow".split()

#: Marks that surround the words of the article while a page is composed.
_IN, _OUT = "\ue000", "\ue001"


class _Writer:
    def __init__(self, seed: int):
        self.dice = random.Random(seed)

    def words(self, low: int, high: int) -> str:
        word = lambda: "".join(self.dice.choice("aeiou") + self.dice.choice("bdfglmnprst") for _ in range(self.dice.randint(1, 4)))
        return " ".join(word() for _ in range(self.dice.randint(low, high)))

    def sentences(self, low: int, high: int) -> str:
        return " ".join(self.words(4, 18).capitalize() + self.dice.choice("....?!") for _ in range(self.dice.randint(low, high)))

    def name(self, names: list[str]) -> str:
        """Attributes that may name the element, plainly or as part of a longer name."""
        kind, form = self.dice.choice(["class", "class", "id"]), self.dice.random()
        if form < 0.3:
            return ""
        name = self.dice.choice(names)
        return f' {kind}="{name if form < 0.7 else self.words(1, 1) + "-" + name}"'

    def box(self, tags: str, names: list[str], inside: str) -> str:
        tag = self.dice.choice(tags.split())
        return f"<{tag}{self.name(names) or (' class=' + self.dice.choice(names) if tag in ('div', 'section', 'ul') else '')}>{inside}</{tag}>"

    def links(self, low: int, high: int) -> str:
        items = [f'<a href="/{k}">{self.words(1, 4)}</a>' for k in range(self.dice.randint(low, high))]
        return self.dice.choice([lambda: "<ul>" + "".join(f"<li>{x}</li>" for x in items) + "</ul>", lambda: " ".join(items),
                                 lambda: " | ".join(items)])()

    def clutter(self, kind: str) -> str:
        text = self.sentences(1, 2)
        if kind == "menu":
            return self.box("nav nav div ul", MENU, self.links(3, 9))
        if kind == "header":
            return self.box("header header div", HEADER, f"<{self.dice.choice(['h1', 'p', 'div'])}>{self.words(1, 4)}</div>" + self.links(0, 5))
        if kind == "sidebar":
            return self.box("aside aside div section", SIDEBAR, f"<h3>{self.words(1, 3)}</h3>" + self.dice.choice([self.links(2, 8), f"<p>{self.sentences(1, 3)}</p>"]))
        if kind == "notice":
            return self.box("div section dialog p", NOTICE, f"{text} <button>{self.words(1, 2)}</button>" if self.dice.random() < 0.5 else text)
        if kind == "advert":
            return self.box("div aside section p", ADVERT, self.dice.choice([text, f"<p>{text}</p>", f'<a href="/x">{text}</a>']))
        if kind == "form":
            return self.box("form form form div", FORM, f"<form><p>{text}</p><label>{self.words(1, 2)}</label><input><button>{self.words(1, 2)}</button></form>")
        if kind == "comments":
            entry = lambda: self.dice.choice(["<div class=comment><p>{}</p></div>", "<li><b>x</b><p>{}</p></li>", "<article class=comment><p>{}</p></article>", "<p>{}</p>"]).format(self.sentences(1, 5))
            return self.box("section div ol", COMMENTS, f"<h3>{self.words(1, 2)}</h3>" + "".join(entry() for _ in range(self.dice.randint(1, 5))))
        if kind == "share":
            return self.box("div ul p", SHARE, self.links(2, 5) if self.dice.random() < 0.6 else self.words(2, 6))
        return self.box("footer footer div", FOOTER, f"&copy; {self.words(1, 6)} {self.sentences(0, 2)}" + (self.links(0, 6) if self.dice.random() < 0.5 else ""))

    def article(self) -> str:
        mark = lambda text: _IN + text + _OUT
        parts = [f"<h1>{mark(self.words(2, 10))}</h1>"] if self.dice.random() < 0.8 else []
        for _ in range(self.dice.randint(1, 10)):
            form = self.dice.random()
            if form < 0.68:
                parts.append(f"<p>{mark(self.sentences(1, 7) if form < 0.55 else self.words(1, 8) + '.')}</p>")
            elif form < 0.74:
                parts.append(f"<p><b>{mark(self.sentences(1, 2))}<br>")
            elif form < 0.82:
                parts.append(f"<h{self.dice.randint(2, 4)}>{mark(self.words(1, 7))}</h2>")
            elif form < 0.88:
                parts.append("<ul>" + "".join(f"<li>{mark(self.words(2, 14))}</li>" for _ in range(self.dice.randint(2, 5))) + "</ul>")
            elif form < 0.92:
                parts.append(f"<blockquote>{mark(self.sentences(1, 3))}</blockquote>")
            elif form < 0.95:
                parts.append(f"<table><tr><td>{mark(self.words(1, 3))}</td><td>{mark(self.words(1, 3))}</td></tr></table>")
            else:
                parts.append(self.clutter(self.dice.choice(["advert", "share", "form", "sidebar"])))
        inside = "".join(parts)
        form = self.dice.random()
        if form < 0.4:
            return f"<article{self.name(ARTICLE)}>{inside}</article>"
        if form < 0.6:
            return f"<main{self.name(ARTICLE)}>{inside}</main>"
        return self.box("div div section td", ARTICLE, inside)

    def page(self) -> str:
        some = lambda kinds, most: "".join(self.clutter(k) for k in self.dice.sample(kinds, self.dice.randint(0, most)))
        before = some(["menu", "header", "notice", "advert", "menu", "form", "sidebar"], 5)
        after = some(["sidebar", "comments", "advert", "form", "share", "comments", "menu", "notice"], 5)
        middle = self.article() + after
        if self.dice.random() < 0.3:
            middle = self.box("div main", ["container", "wrapper", "layout", "page", "row"], middle)
        return f"<html><head><title>{self.words(2, 8)}</title></head><body>{before}{middle}{self.clutter('footer') if self.dice.random() < 0.8 else ''}</body></html>"


def labelled_page(seed: int) -> tuple[list[Block], list[bool]]:
    """The leaf blocks of one made-up page, and for each whether it belongs to the article."""
    blocks = leaf_blocks(_Writer(seed).page())
    labels = [_IN in block.text for block in blocks]
    return [block._replace(text=block.text.replace(_IN, "").replace(_OUT, "")) for block in blocks], labels
