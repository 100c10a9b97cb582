"""Generate synthetic labelled pages by placing corpus text in random layouts.

Training only on pages whose markup identifies the article does not generalize to pages without such
markup. Synthetic layouts have known labels, with semantic tags and descriptive class names present,
absent or mixed. Article and boilerplate text are sampled from the same source, so the model must
rely on structure and context to distinguish them.
"""

from __future__ import annotations

import html
import random
from collections.abc import Callable, Sequence

from corpusmill.llm.pages.blocks import Page
from corpusmill.llm.pages.markup import CUES

# Sentinel prepended to each article block and removed after parsing.
_ARTICLE_MARK = "\ue000"

# Typical phrases for each type of boilerplate section.
_STOCK_PHRASES = {
    "menu": (
        "Home",
        "About us",
        "Contact",
        "Privacy policy",
        "Log in",
        "Read more",
        "Share",
    ),
    "notice": (
        "We use cookies to improve your experience. By continuing you accept our policy.",
    ),
    "advert": ("Advertisement", "Sponsored: buy now and save on your first order!"),
    "form": (
        "Subscribe to our newsletter",
        "Your email address",
        "Leave a reply",
        "Search",
    ),
    "footer": ("© 2024 Example. All rights reserved.", "Terms of use and privacy"),
    "sidebar": ("Related articles", "Most popular", "About the author"),
    "comments": ("Comments", "3 responses", "Reply", "Posted 2 days ago"),
}


def generate_labelled_page(texts: Sequence[str], seed: int) -> tuple[Page, list[bool]]:
    """Return a random page built from ``texts`` and its block labels (True for article blocks)."""
    page = Page(_LayoutGenerator(texts, seed).page())
    labels = [_ARTICLE_MARK in block.text for block in page.blocks]
    for block in page.blocks:
        block.text = block.text.replace(_ARTICLE_MARK, "")
    return page, labels


def _tag(name: str, content: str) -> str:
    return f"<{name}>{content}</{name}>"


class _LayoutGenerator:
    def __init__(self, texts: Sequence[str], seed: int):
        self._texts = texts
        self._random = random.Random(seed)
        self._semantic = self._pick(0, 0, 0.5, 1)
        self._named = self._pick(0, 0, 0.6, 1, 1)
        self._in_table = self._chance(0.15)

    def _pick(self, *options):
        return self._random.choice(options)

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability

    def _some(
        self,
        builder: Callable[[], str],
        min_count: int,
        max_count: int,
        separator: str = "",
    ) -> str:
        return separator.join(
            builder() for _ in range(self._random.randint(min_count, max_count))
        )

    def _any_of(self, probability: float, *builders: Callable[[], str]) -> str:
        shuffled = self._random.sample(builders, len(builders))
        return "".join(builder() for builder in shuffled if self._chance(probability))

    def _words(self, min_words: int, max_words: int, phrase_category: str = "") -> str:
        if phrase_category and self._chance(0.3):
            return self._pick(*_STOCK_PHRASES[phrase_category])
        words = []
        count = self._random.randint(min_words, max_words)
        while len(words) < count:
            words += self._random.choice(self._texts).split(" ", count)[:count]
        text = html.escape(" ".join(words[:count])).replace(_ARTICLE_MARK, "?")
        return text + "." * self._chance(0.85 if max_words > 12 else 0.1)

    def _opening(self, cue: str) -> tuple[str, str]:
        """Return a section's start and end tags.

        Semantic tags and descriptive class names are chosen using this page's probabilities.
        """
        tag, keywords = CUES.get(cue, ("", ""))
        if not (tag and self._chance(0.8 if cue == "form" else self._semantic)):
            tag = self._pick("div", "div", "div", "div", "section")
        use_keyword = keywords and self._chance(self._named)
        class_name = self._pick(
            *keywords.split() if use_keyword else ("", f"c{self._random.random()}")
        )
        return f'<{tag} class="{class_name}">', f"</{tag}>"

    def _box(self, cue: str, content: str) -> str:
        return content.join(self._opening(cue))

    def _maybe_box(self, cue: str, content: str, probability: float = 0.4) -> str:
        return self._box(cue, content) if self._chance(probability) else content

    def _line(self, content: str) -> str:
        return self._pick(
            content, _tag("p", content), _tag("p", content), _tag("div", content)
        )

    def _link(self, max_words: int = 2) -> str:
        return _tag("a", self._words(1, max_words, "menu"))

    def _links(self, max_words: int = 2) -> str:
        if self._chance(0.35):
            return self._line(
                self._some(lambda: self._link(max_words), 2, 8, self._pick(" ", " | "))
            )
        list_tag, item_tag = self._pick(
            ("ul", "li"), ("ul", "li"), ("div", "div"), ("div", "p")
        )
        return _tag(
            list_tag, self._some(lambda: _tag(item_tag, self._link(max_words)), 2, 7)
        )

    def _heading(self, phrase_category: str) -> str:
        return _tag(
            self._pick("h2", "h3", "h4"), self._words(1, 3, phrase_category)
        ) * self._chance(0.6)

    def _menu(self) -> str:
        return self._maybe_box("menu", self._links(), 0.85)

    def _header(self) -> str:
        site_name = _tag(
            self._pick("h1", "h2", "div", "p"),
            self._pick(self._link(), self._words(1, 4)),
        )
        tagline = self._line(self._words(3, 16)) * self._chance(0.4)
        return self._box(
            "header", site_name + tagline + self._any_of(0.3, self._menu, self._form)
        )

    def _blurb(self, cue: str) -> str:
        text = self._words(4, self._pick(15, 25, 60), cue)
        text = self._pick(text, text, f"{text} {self._link()}", _tag("a", text))
        return self._box(cue, self._line(text) + self._links() * self._chance(0.15))

    def _notice(self) -> str:
        return self._blurb("notice")

    def _advert(self) -> str:
        return self._blurb("advert")

    def _form(self) -> str:
        fields = self._some(
            lambda: self._line(f"{self._words(1, 3, 'form')} <input>"), 0, 3
        )
        return self._box("form", self._line(self._words(2, 25, "form")) + fields)

    def _sidebar(self) -> str:
        card_tag = "article" if self._chance(0.3 * self._semantic) else "div"

        def build_teaser() -> str:
            return _tag(
                card_tag, _tag("h4", self._link(8)) + _tag("p", self._words(8, 30))
            )

        def build_teasers() -> str:
            return self._some(build_teaser, 1, 4)

        def build_about() -> str:
            return self._some(lambda: _tag("p", self._words(10, 60)), 1, 2)

        content = self._any_of(
            0.4, build_teasers, build_about, self._links
        ) or self._links(9)
        return self._box("sidebar", self._heading("sidebar") + content)

    def _comments(self) -> str:
        container_tags = self._opening(self._pick("comments", ""))
        wrapper_tags = self._pick(("<li>", "</li>"), ("", ""), *[container_tags] * 4)
        if self._chance(0.2 * self._semantic):
            wrapper_tags = "<article>", "</article>"
        author_tag = self._pick("", "b", "a", "div", "p", "h4")
        has_reply = self._chance(0.4)
        text_tag = self._pick("p", "p", "div")
        max_words = self._pick(20, 40, 90)
        is_inline = author_tag in ("b", "a") and self._chance(0.6)

        def build_comment() -> str:
            name = (
                _tag(author_tag, self._words(1, 4, "comments")) + " "
                if author_tag
                else ""
            )
            text = self._words(5, max_words)
            body = (
                _tag(text_tag, name + text)
                if is_inline
                else name + _tag(text_tag, text)
            )
            return (body + self._link() * has_reply).join(wrapper_tags)

        thread = self._some(build_comment, 1, self._pick(3, 8))
        thread = _tag("ul", thread) if wrapper_tags[0] == "<li>" else thread
        thread += self._any_of(0.2, self._form)
        return self._box("comments", self._heading("comments") + thread)

    def _footer(self) -> str:
        lines = self._some(lambda: self._line(self._words(4, 35, "footer")), 1, 2, " ")
        links = self._any_of(0.5, self._links)
        return self._box("footer", self._pick(lines + links, links + lines))

    def _own(self, tag: str, min_words: int, max_words: int) -> str:
        """Generate a block marked as article content."""
        text = _ARTICLE_MARK + self._words(min_words, max_words)
        if max_words > 12 and self._chance(0.25):
            text += self._some(lambda: f" {self._link(4)} {self._words(2, 14)}", 1, 3)
        return _tag(tag, text)

    def _insert(self) -> str:
        """Generate non-paragraph article content, such as a heading, list or table."""

        def build_row() -> str:
            cell_tag = self._pick("td", "td", "th")
            return _tag("tr", self._some(lambda: self._own(cell_tag, 1, 5), 2, 3))

        def build_items(tag: str, max_words: int) -> str:
            return self._some(lambda: self._own(tag, 1, max_words), 2, 5)

        return self._pick(
            *[lambda: self._own(self._pick("h2", "h2", "h3", "h4"), 1, 8)] * 3,
            *[
                lambda: _tag(
                    self._pick("ul", "ol"), build_items("li", self._pick(6, 25))
                )
            ]
            * 2,
            lambda: _tag("blockquote", self._own("p", 5, 50)),
            lambda: self._own(self._pick("blockquote", "pre"), 3, 50),
            lambda: _tag("table", self._maybe_rows(self._some(build_row, 1, 3))),
            lambda: _tag("figure", self._own("figcaption", 3, 15)),
            lambda: _tag("dl", self._own("dt", 1, 3) + build_items("dd", 20)),
        )()

    def _maybe_rows(self, rows: str) -> str:
        return self._pick(rows, _tag("tbody", rows))

    def _article(self) -> str:
        tag = self._pick("p", "p", "p", "p", "div")
        max_words = self._pick(30, 70, 70, 160)
        insert_prob = self._pick(0, 0.15, 0.35)
        boilerplate_prob = self._pick(0, 0, 0.03, 0.08)
        section_tags = self._opening("")

        def build_paragraph() -> str:
            prefix = self._insert() if self._chance(insert_prob) else ""
            paragraph = (
                self._own(tag, 1, 13)
                if self._chance(0.15)
                else self._own(tag, 10, max_words)
            )
            build_boilerplate = self._pick(self._sidebar, self._form, self._notice)
            return (
                prefix
                + paragraph
                + self._any_of(
                    boilerplate_prob, self._advert, self._advert, build_boilerplate
                )
            )

        def build_section() -> str:
            return self._some(build_paragraph, 1, 4).join(section_tags) + self._any_of(
                0.2, self._advert
            )

        if self._chance(0.2):
            text = self._some(build_section, 2, 4)
        else:
            text = self._some(
                build_paragraph, self._pick(1, 2, 3), self._pick(3, 7, 14)
            )
        text += self._insert() if self._chance(insert_prob) else ""
        title = self._own(self._pick("h1", "h1", "h1", "h2"), 1, 12) * self._chance(
            0.85
        )
        title = self._maybe_box("header", title, 0.15 * ("<h1>" in title))
        byline = self._box("header", self._words(2, 7)) * self._chance(0.15)
        suffix = self._any_of(
            0.1, self._links, self._sidebar, self._comments, self._footer
        )
        body = byline + self._maybe_box("article", text, 0.3) + suffix
        if self._chance(0.1):
            return title + self._box("article", body)
        return self._maybe_box("article", title + body, 0.5 if self._in_table else 0.95)

    def page(self) -> str:
        below_article = self._any_of(0.55, self._comments) + self._any_of(
            0.15, self._sidebar, self._form
        )
        main_column = (
            self._any_of(0.15, self._menu, self._advert)
            + self._article()
            + below_article
        )
        columns = [
            self._any_of(0.15, self._sidebar, self._menu),
            self._maybe_box("main", main_column),
            self._any_of(0.35, self._sidebar, self._advert),
        ]
        top = self._any_of(0.65, self._header, self._menu)
        top += self._any_of(0.25, self._notice, self._advert)
        bottom = self._any_of(0.15, self._advert, self._form) + self._any_of(
            0.85, self._footer
        )
        top_notice = self._any_of(0.15, self._notice)
        bottom_notice = self._any_of(0.2, self._notice)
        if self._in_table:
            top = self._pick(top, self._words(2, 25), self._line(self._words(2, 25)))
            bottom = self._pick(
                bottom, self._line(self._words(4, 35)), self._words(4, 35)
            )
            columns[2] = self._pick(
                columns[2], columns[2], self._words(4, 30, "advert")
            )
            rows = (
                "".join(_tag("td", cell) for cell in row)
                for row in ([top], columns, [bottom])
            )
            return (
                top_notice
                + _tag("table", "".join(_tag("tr", row) for row in rows))
                + bottom_notice
            )
        body = top + self._maybe_box(self._pick("", "main"), "".join(columns)) + bottom
        if self._chance(0.03):
            body = self._pick(top + bottom, self._article())
        return (
            top_notice
            + self._maybe_box(self._pick("", "", "", "form"), body, 0.3)
            + bottom_notice
        )
