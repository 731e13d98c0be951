"""Generate synthetic labelled pages in common layouts, so an extractor can be trained without hand-labelled data.

Each page combines an article with typical boilerplate, so its main text is known. A site marks its zones with semantic
tags, English class and id names, non-English names, or not at all. As on real sites, some names are misleading: a
wrapper has the class "has-sidebar", a post has "tag-cookies", or a section's id repeats a heading about "search". The
text is random filler; the extractor sees only lengths, links and punctuation.
"""

from __future__ import annotations

import random
from collections.abc import Iterator
from string import ascii_lowercase

# Class and id keywords per zone: first the zone-specific ones, then ambiguous ones that are also common words.
_ZONE_WORDS = {
    "content": ("article main content post entry story text prose body", ""),
    "menu": (
        "nav navbar menubar breadcrumb breadcrumbs pagination pager toolbar",
        "navigation menu links tabs skip",
    ),
    "header": ("header masthead topbar hdr", "banner logo"),
    "footer": ("footer contentinfo colophon ftr", "foot copyright legal"),
    "sidebar": (
        "aside sidebar complementary widget widgets teaser",
        "side rail related recommended popular trending",
    ),
    "sharing": ("sharebar sharedaddy", "share sharing social tags"),
    "notice": (
        "gdpr alertdialog popup modal paywall",
        "dialog notice cookie cookies consent alert overlay disclaimer",
    ),
    "advert": (
        "ad ads adv advert adverts advertisement adsbygoogle sponsored promo",
        "advertising sponsor promotion",
    ),
    "form": ("login signup newsletter subscribe", "form search subscription"),
    "comments": (
        "comment comments commentlist respond disqus",
        "reply replies responses discussion",
    ),
}
_BOILERPLATE_WORDS = [
    word
    for zone, groups in _ZONE_WORDS.items()
    if zone != "content"
    for word in " ".join(groups).split()
]
_EVERYDAY_WORDS = [
    word for _, ambiguous in _ZONE_WORDS.values() for word in ambiguous.split()
]
# Generic words used in any zone, and qualifiers that refer to an element's topic or its neighbours.
_LAYOUT_WORDS = "area block box col container inner item list module panel row site slot top wrap wrapper".split()
_QUALIFIERS = "category tag topic has with no is".split()
_SEMANTIC_TAGS = {
    "menu": "nav",
    "header": "header",
    "footer": "footer",
    "sidebar": "aside",
}
_PASSAGE_WEIGHTS = {
    "text": 24,
    "heading": 4,
    "list": 3,
    "terms": 1,
    "quote": 2,
    "table": 1,
    "figure": 1,
    "inset": 1,
}


def layout_pages(count: int, seed: int = 0) -> Iterator[tuple[str, str]]:
    """Yield ``count`` synthetic pages as ``(html, main_text)`` pairs."""
    for index in range(count):
        yield _SyntheticSite(random.Random(f"{seed} {index}")).page()


class _FakeTextGenerator:
    """Generates random filler text and class or id names."""

    def __init__(self, rng: random.Random) -> None:
        self._chance = rng

    def _odds(self, probability: float) -> bool:
        return self._chance.random() < probability

    def _maybe(self, probability: float, html: str) -> str:
        return html if self._odds(probability) else ""

    def _any(self, *choices: str) -> str:
        return self._chance.choice(choices)

    def _words(self, min_words: int, max_words: int) -> str:
        return self._chance.randbytes(
            3 * self._chance.randint(min_words, max_words)
        ).hex(" ", 3)

    def _sentence(self, min_words: int, max_words: int) -> str:
        return self._words(min_words, max_words) + self._maybe(
            0.8 if max_words > 8 else 0.4, "."
        )

    def _link(self, min_words: int, max_words: int) -> str:
        return f"<a href='/'>{self._words(min_words, max_words)}</a>"

    def _leaf(self, inner: str, *tags: str) -> str:
        return _render_element(self._any(*tags or ("p", "div")), "", inner)

    def _strange_word(self) -> str:
        return "".join(self._chance.choices(ascii_lowercase, k=7))

    def _true_name(self, zone: str) -> str:
        word = self._any(*" ".join(_ZONE_WORDS[zone]).split())
        related = self._any(
            *(
                ("article", "post", "entry")
                if zone == "content" or self._odds(0.5)
                else _BOILERPLATE_WORDS
            )
        )
        (affix,) = self._chance.choices(
            [None, self._any(*_LAYOUT_WORDS), related, self._strange_word()],
            [10, 4, 4, 1],
        )
        return self._any(f"{word}-{affix}", f"{affix}-{word}") if affix else word

    def _topic(self) -> str:
        """Generate a topic slug, which often contains a misleading boilerplate keyword."""
        keyword = self._any(*_EVERYDAY_WORDS)
        filler = self._strange_word()
        return (
            self._any(keyword, f"{keyword}-{filler}", f"{filler}-{keyword}")
            if self._odds(0.4)
            else filler
        )


class _SyntheticSite(_FakeTextGenerator):
    """Generates one site's boilerplate and assembles it into a page around an article."""

    def __init__(self, rng: random.Random) -> None:
        super().__init__(rng)
        (self.style,) = rng.choices(
            ["tags", "classes", "foreign", "bare"], [7, 7, 3, 3]
        )
        self.nameless_odds = 0.0

    def page(self) -> tuple[str, str]:
        if self._odds(0.04):
            texts = [
                self._sentence(1, self._chance.choice([8, 150]))
                for _ in range(self._chance.choice([1, 1, 3]))
            ]
            is_plain_text = len(texts) == 1 and self._odds(0.5)
            return (
                texts[0] if is_plain_text else "".join(map(self._leaf, texts))
            ), "\n\n".join(texts)
        headline = self._words(1, 12)
        site = self._words(1, 4)
        article = _SyntheticArticle(self._chance, self)
        main_column = (
            "" if self.style == "tags" and self._odds(0.1) else article.html(headline)
        )
        if main_column:
            main_column += self._maybe(0.5, self.comments())
            main_column = (
                self.wrapped(main_column, self._any("main", "div"))
                if self._odds(0.3)
                else main_column
            )
        columns = [
            self._maybe(0.3, self._sidebar()),
            main_column,
            self._maybe(0.5, self._sidebar()),
        ]
        site_title = self._leaf(
            self._any(site, site, f"<a href='/'>{site}</a>"),
            "h1",
            "h1",
            "h2",
            "div",
            "p",
        )
        masthead = (
            site_title
            + self._maybe(0.2, self._leaf(self._sentence(2, 12)))
            + self._maybe(0.7, self._menu())
        )
        mastheads = [
            self.zone("header", masthead),
            self._menu(),
            *[masthead] * article.has_headline,
        ]
        body = self._any(*mastheads) + self._inserts()
        footer_text = (
            self._maybe(0.7, "© ")
            + self._sentence(1, 30)
            + self._maybe(0.3, f" | {self._link(1, 2)}")
        )
        if main_column and self._odds(0.3 if self.style == "bare" else 0.05):
            body += f"<table><tr>{''.join(f'<td>{column}' for column in columns)}<tr><td>{footer_text}</table>"
        else:
            footer = self.zone(
                "footer", self._maybe(0.5, self.links()) + self._leaf(footer_text)
            )
            body += "".join(columns) + self._inserts() + self._maybe(0.9, footer)
        if main_column and self._odds(0.4):
            body = (
                f"<form>{body}</form>"
                if self._odds(0.15)
                else self.wrapped(body, "div")
            )
        title = self._any(
            headline, headline, f"{headline} | {site}", f"{site}: {headline}", site, ""
        )
        return (
            f"<html><head><title>{title}</title></head><body>{body}</body></html>",
            "\n\n".join(article.blocks),
        )

    def zone(self, zone: str, inner: str, tag: str = "div") -> str:
        if self.style == "tags" and zone in _SEMANTIC_TAGS:
            return _render_element(_SEMANTIC_TAGS[zone], "", inner)
        if self.style == "bare":
            return _render_element("div", "", inner)
        if self.style == "foreign" or self._odds(self.nameless_odds):
            name = self._any(
                self._strange_word(), self._strange_word(), self._any(*_LAYOUT_WORDS)
            )
        else:
            name = self._true_name(zone)
        return _render_element(
            tag, f"{self._any('class', 'class', 'class', 'id')}='{name}'", inner
        )

    def wrapped(self, inner: str, tag: str) -> str:
        """Wrap the article, or part of it, in a container element."""
        word = self._any(*_BOILERPLATE_WORDS)
        misleading = self._maybe(
            0.3,
            self._any(
                f"{self._any(*_QUALIFIERS)}-{word}", f"{word}-{self._strange_word()}"
            ),
        )
        classes = f"{self._any(self._true_name('content'), self._any(*_LAYOUT_WORDS), '')} {misleading}"
        classes = {"bare": "", "foreign": self._any(self._strange_word(), "")}.get(
            self.style, classes
        )
        use_semantic_tag = (
            self.style == "tags" or self.style != "bare" and self._odds(0.3)
        )
        return _render_element(
            tag if use_semantic_tag else "div", f"class='{classes}'", inner
        )

    def comments(self) -> str:
        tag = self._any("div", "div", "li", "article")
        leaf_tag = self._any("p", "p", "div")
        name = {"bare": "", "foreign": self._any("", self._strange_word())}.get(
            self.style, self._any("", "comment")
        )
        has_author = self._odds(0.6)
        has_wrapper = self._odds(0.75)

        def render_comment() -> str:
            author = (
                self._leaf(self._any(self._link(1, 2), self._words(1, 4)), leaf_tag)
                * has_author
            )
            text = "".join(
                self._leaf(self._sentence(3, 100), leaf_tag)
                for _ in range(self._chance.choice([1, 1, 1, 2]))
            )
            return (
                _render_element(tag, f"class='{name}'", author + text)
                if has_wrapper
                else text
            )

        thread = "".join(render_comment() for _ in range(self._chance.randint(1, 5)))
        thread = f"<ol>{thread}</ol>" if has_wrapper and tag == "li" else thread
        inner = self._heading() + thread + self._maybe(0.3, self._form())
        return self.zone("comments", inner, self._any("div", "div", "section"))

    def insert(self) -> str:
        zone = self._any(
            "advert", "advert", "advert", "notice", "sharing", "sidebar", "menu", "form"
        )
        if zone in ("advert", "notice"):
            message = self._sentence(1, self._chance.choice([12, 50])) + self._maybe(
                0.3, " " + self._link(1, 3)
            )
            message += (
                self._maybe(0.3, "<button>OK</button>") if zone == "notice" else ""
            )
            tag = (
                self._any("div", "div", "div", "p", "section")
                if zone == "advert"
                else "div"
            )
            return self.zone(
                zone,
                message if tag == "p" else self._any(message, self._leaf(message)),
                tag,
            )
        if zone == "sharing":
            buttons = self._any(self.links(), self._words(1, 6))
            return self.zone(
                zone, self._maybe(0.3, self._leaf(self._words(1, 4))) + buttons
            )
        return {"sidebar": self._sidebar, "menu": self._menu, "form": self._form}[
            zone
        ]()

    def links(self, max_words: int = 2) -> str:
        links = [self._link(1, max_words) for _ in range(self._chance.randint(2, 6))]
        list_html = f"<ul>{''.join(f'<li>{link}</li>' for link in links)}</ul>"
        return self._any(list_html, list_html, f"<div>{' | '.join(links)}</div>")

    def _inserts(self) -> str:
        return "".join(self.insert() for _ in range(self._chance.randint(0, 2)))

    def _sidebar(self) -> str:
        blurb = "".join(
            self._leaf(self._sentence(4, 70))
            for _ in range(self._chance.choice([1, 1, 2]))
        )
        tag = self._any("article", "div")
        heading_tag = self._any("h2", "h3")
        stories = (
            self._leaf(self._link(2, 9), heading_tag)
            + self._leaf(self._sentence(8, 70), "p")
            for _ in range(2)
        )
        teasers = "".join(_render_element(tag, "", story) for story in stories)
        return self.zone(
            "sidebar",
            self._heading()
            + self._any(blurb, self.links(8), blurb + self.links(8), teasers),
        )

    def _form(self) -> str:
        inner = f"{self._maybe(0.6, self._leaf(self._sentence(2, 30)))}<label>{self._words(1, 4)}</label><input>"
        return self.zone("form", inner) if self._odds(0.4) else f"<form>{inner}</form>"

    def _menu(self) -> str:
        return self.zone("menu", self.links())

    def _heading(self) -> str:
        return self._maybe(0.6, self._leaf(self._words(1, 4), "h2", "h3", "h4"))


class _SyntheticArticle(_FakeTextGenerator):
    """Generates an article with boilerplate within and between paragraphs. ``blocks`` collects its main text."""

    def __init__(self, rng: random.Random, site: _SyntheticSite) -> None:
        super().__init__(rng)
        self.blocks, self.has_headline = [], False
        self._site = site
        self._names_zones = site.style in ("tags", "classes")
        (self._paragraph,) = rng.choices(["p", "div", "boxed", "loose"], [34, 3, 3, 2])
        self._box_name = self._maybe(
            0.7, f"class='{self._any(self._strange_word(), self._any(*_LAYOUT_WORDS))}'"
        )

    def html(self, headline: str) -> str:
        site, parts = self._site, []
        self.has_headline = self._odds(0.9)
        if self.has_headline:
            heading = self._kept(self._any("h1", "h1", "h1", "h2"), headline)
            if self._names_zones and self._odds(0.25):
                tag_and_attrs = (
                    ("header", "")
                    if site.style == "tags"
                    else ("div", f"class={self._any('', 'entry-')}header")
                )
                heading = _render_element(
                    *tag_and_attrs,
                    heading + self._maybe(0.7, self._leaf(self._words(2, 6))),
                )
            elif self._odds(0.1 if self._names_zones else 0.3):
                heading = site.wrapped(
                    heading + (self._text() if self._odds(0.5) else ""), "div"
                )
            parts.append(heading)
        # Every article has body text, and one without a headline must start with a paragraph.
        body = "" if self.has_headline and self._odds(0.3) else self._text(20)
        n_passages = self._chance.choice([0, 1, 2, 3, 5, 8, 11]) + (not body)
        body += self._sections() if self._odds(0.3) else self._passages(n_passages)
        parts.append(
            site.wrapped(body, self._any("div", "section"))
            if self._odds(0.35)
            else body
        )
        if self._names_zones:
            parts.append(
                self._maybe(
                    0.15, site.zone("footer", self._leaf(self._sentence(2, 20)))
                )
            )
            parts.append(self._maybe(0.25, site.comments()))
        if self.has_headline and self._names_zones and self._odds(0.08):
            return "".join(parts)
        # Even sites that name their zones use some uninformative names outside the article.
        site.nameless_odds = 0.25
        return site.wrapped("".join(parts), self._any("article", "article", "main"))

    def _sections(self) -> str:
        tag = self._any("section", "section", "div")
        heading_tag = self._any("h2", "h2", "h3")
        attr_templates = ["class=chapter id='{}'", "class=section id='{}'", ""]
        attr_templates += ["id='{}'", "id='{}'", "class='{}'"] * (tag == "section")
        attr_template = "" if self._site.style == "bare" else self._any(*attr_templates)
        sections = [self._passages(self._chance.choice([0, 1, 2, 3]))]
        for _ in range(self._chance.randint(1, 4)):
            inner = self._kept(heading_tag, self._words(1, 5)) + self._passages(
                self._chance.randint(1, 3)
            )
            sections.append(
                _render_element(tag, attr_template.format(self._topic()), inner)
            )
        return "".join(sections) + self._passages(self._chance.choice([0, 0, 1]))

    def _passages(self, count: int) -> str:
        render_boilerplate = (
            self._site.insert if self._names_zones else self._site.links
        )
        return "".join(
            self._passage() + self._maybe(0.15, render_boilerplate())
            for _ in range(count)
        )

    def _passage(self) -> str:
        (kind,) = self._chance.choices(
            [*_PASSAGE_WEIGHTS], [*_PASSAGE_WEIGHTS.values()]
        )
        item_range = range(self._chance.randint(2, 4))
        if kind == "heading":
            return (
                self._kept(self._any("h2", "h3", "h4"), self._words(1, 8))
                + self._passage()
            )
        if kind == "list":
            max_words = self._chance.choice([2, 20])
            items = "".join(
                self._kept("li", self._sentence(1, max_words)) for _ in item_range
            )
            return _render_element(self._any("ul", "ol"), self._own_name(0.3), items)
        if kind == "terms":
            return f"<dl>{self._kept('dt', self._words(1, 3))}{self._kept('dd', self._sentence(2, 30))}</dl>"
        if kind == "quote":
            quote = self._kept(
                tag := self._any("blockquote", "pre", "p"), self._sentence(2, 50)
            )
            return f"<blockquote>{quote}</blockquote>" if tag == "p" else quote
        if kind == "table":
            rows = [
                "".join(self._kept(cell, self._words(1, 4)) for _ in item_range)
                for cell in ("th", "td", "td")
            ]
            return _render_element(
                "table", self._own_name(0.3), "".join(f"<tr>{row}</tr>" for row in rows)
            )
        if kind == "figure":
            return _render_element(
                "figure",
                self._own_name(0.3),
                f"<img>{self._kept('figcaption', self._sentence(2, 15))}",
            )
        if kind == "inset":
            name = self._any(
                self._strange_word(),
                self._true_name("content"),
                self._any(*_LAYOUT_WORDS),
                "",
            )
            return _render_element(
                "div", f"class='{name}'", "".join(self._text() for _ in item_range[1:])
            )
        return self._text()

    def _text(self, min_words: int = 1) -> str:
        text = self._sentence(
            min_words, min_words + self._chance.choice([7, 30, 30, 150, 150])
        )
        if self._paragraph == "boxed":
            return _render_element("div", self._box_name, self._kept("p", text))
        if self._paragraph == "loose":
            self.blocks.append(text)
            return f"<hr>{text}<hr>"
        return self._kept(self._paragraph, text)

    def _kept(self, tag: str, text: str) -> str:
        """Record a block as main text and render it, randomly adding a link, inline markup or an inline ad."""
        self.blocks.append(text)
        words = text.split()
        if self._odds(0.2) and (tag == "p" or len(words) > 6):
            n_linked = self._chance.randint(1, 3)
            words[:n_linked] = [
                _render_element(
                    "a", f"href='/' {self._own_name(0.2)}", " ".join(words[:n_linked])
                )
            ]
        if self._odds(0.08):
            index = self._chance.randrange(len(words))
            words[index] = _render_element(
                self._any("span", "em"), self._own_name(1), words[index]
            )
        if self._names_zones and tag in ("p", "div", "li") and self._odds(0.06):
            advert = self._any(
                self._sentence(1, 25), self._sentence(1, 6), self._link(1, 6)
            )
            class_attr = f"class='{self._true_name('advert')}'"
            words.insert(
                self._chance.randint(0, len(words)),
                _render_element("span", class_attr, advert),
            )
        return _render_element(
            tag, self._own_name(0.3 if tag in ("h2", "h3") else 0.06), " ".join(words)
        )

    def _own_name(self, probability: float) -> str:
        attribute = f"{self._any('class', 'id')}='{self._topic()}'"
        return "" if self._site.style == "bare" else self._maybe(probability, attribute)


def _render_element(tag: str, attributes: str, inner: str) -> str:
    return f"<{tag} {attributes}>{inner}</{tag}>"
