"""Synthetic labelled pages in common layouts, to bootstrap the extractor without manual labels.

Pages are generated from random words, so their ground-truth main text is known. Like real pages,
they vary in markup style (semantic tags, class names or neither), in nesting, and in the length
of the article relative to the boilerplate.
"""

from __future__ import annotations

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from kithgraph.llm.dom import HINT_WORDS

# HTML tags used for each section type on pages with semantic markup.
_SEMANTIC_TAGS = {
    "article": ["article", "article", "main"],
    "menu": ["nav"],
    "header": ["header"],
    "footer": ["footer"],
    "sidebar": ["aside"],
    "form": ["form"],
}


class _PageGenerator:
    """Generates one page and records the lines of its main text."""

    def __init__(self, seed: int):
        self._random = random.Random(seed)
        self._style = self._random.choice(
            ["semantic", "semantic", "named", "named", "bare"]
        )
        self._line_words = self._random.choice([2, 5, 15, 40, 40, 90])
        if self._style == "bare":
            self._line_words += 40
        self._marks_all = False
        self.lines: list[str] = []

    def page(self) -> str:
        """Generate the page's HTML."""
        if self._chance(0.14):
            return self._small_page()
        has_article = self._style == "bare" or self._chance(0.96)
        self._marks_all = not has_article
        top = self._some(
            [self._notice, self._header, self._menu, self._advert, self._sidebar]
        )
        main_column = self._some([self._menu, self._advert], 0.15)
        main_column += self._article() if has_article else ""
        main_column += self._some(
            [self._comments, self._sidebar, self._advert, self._form], 0.3
        )
        side_columns = [self._some([self._sidebar, self._menu], 0.2) for _ in range(2)]
        columns = [side_columns[0], self._wrapped(main_column), side_columns[1]]
        if self._chance(0.1):
            middle = (
                "<table><tr>"
                + "".join(f"<td>{cell}</td>" for cell in columns)
                + "</table>"
            )
        else:
            middle = self._wrapped("".join(columns))
        bottom = self._some(
            [self._comments, self._form, self._notice, self._advert], 0.2
        )
        body = self._wrapped(top + middle + bottom + self._some([self._footer], 0.85))
        class_attr = (
            self._name(self._random.choice(list(HINT_WORDS)))
            if self._chance(0.2)
            else ""
        )
        return f"<html><body{class_attr}>{body}</body></html>"

    def _small_page(self) -> str:
        """Generate a page with little or no boilerplate."""
        self._line_words = self._random.choice([3, 12, 40])
        text = (
            self._article()
            if self._chance(0.4)
            else self._some([self._headline]) + self._body()
        )
        self._style, self._marks_all = self._random.choice(["semantic", "named"]), True
        page = self._some([self._menu]) + text + self._some([self._footer])
        return f"<body>{page}</body>" if self._chance(0.7) else page

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability

    def _some(self, builders: list, probability: float = 0.45) -> str:
        return "".join(builder() for builder in builders if self._chance(probability))

    def _several(self, builder, max_count: int, min_count: int = 1) -> str:
        return "".join(
            builder() for _ in range(self._random.randint(min_count, max_count))
        )

    def _words(self, max_words: int, min_words: int = 1) -> str:
        count = self._random.randint(min_words, max_words)
        return " ".join(f"{self._random.getrandbits(22):x}" for _ in range(count))

    def _name(self, hint: str) -> str:
        return f' class="{self._random.choice(HINT_WORDS[hint].split())}"'

    def _part(self, hint: str, inner: str) -> str:
        if self._style == "bare" or (not self._marks_all and self._chance(0.04)):
            return f"<div>{inner}</div>"
        if self._style == "semantic" and hint in _SEMANTIC_TAGS:
            tag = self._random.choice(_SEMANTIC_TAGS[hint])
            return (
                f"<{tag}{self._name(hint) if self._chance(0.3) else ''}>{inner}</{tag}>"
            )
        tag = self._random.choice(
            ["div", "div", "div", "section", "div" if "<" in inner else "p"]
        )
        return f"<{tag}{self._name(hint)}>{inner}</{tag}>"

    def _wrapped(self, inner: str) -> str:
        """Add layout wrappers, some with misleading class names such as "has-sidebar"."""
        while self._chance(0.35):
            hint = self._random.choice(
                ["article"] * 4 + ["sidebar", "menu", "advert", "comments"]
            )
            class_attr = (
                self._name(hint) if self._style != "bare" and self._chance(0.4) else ""
            )
            tag = "main" if self._style == "semantic" and self._chance(0.3) else "div"
            tag = "form" if self._chance(0.02) else tag
            inner = f"<{tag}{class_attr}>{inner}</{tag}>"
        return inner

    def _link(self, max_words: int = 3) -> str:
        return f'<a href="/">{self._words(max_words)}</a> '

    def _links(self, max_words: int = 3) -> str:
        if self._chance(0.35):
            return self._several(lambda: self._link(max_words), 7, 2)
        return (
            f"<ul>{self._several(lambda: f'<li>{self._link(max_words)}</li>', 6)}</ul>"
        )

    def _blurb(self, max_words: int = 35) -> str:
        text = self._words(max_words) + self._some([self._link], 0.25)
        return f"<p>{text}</p>" if self._chance(0.45) else text

    def _title(self) -> str:
        tag = self._random.choice(["h2", "h3", "h4"])
        return f"<{tag}>{self._words(4)}</{tag}>" if self._chance(0.6) else ""

    def _menu(self) -> str:
        return self._part("menu", self._links())

    def _header(self) -> str:
        site_name = self._link() if self._chance(0.5) else self._words(3)
        brand = f"<h1>{site_name}</h1>" if self._chance(0.3) else site_name
        return self._part(
            "header", brand + self._some([lambda: self._blurb(15), self._menu])
        )

    def _footer(self) -> str:
        return self._part(
            "footer", self._several(self._blurb, 2) + self._some([self._links], 0.3)
        )

    def _notice(self) -> str:
        return self._part("notice", self._blurb(50))

    def _advert(self) -> str:
        return self._part("advert", self._blurb())

    def _form(self) -> str:
        fields = self._title() + self._blurb(20)
        return (
            f"<form>{fields}</form>"
            if self._chance(0.6)
            else self._part("form", fields)
        )

    def _extras(self) -> str:
        return self._part(
            "extras", self._links() if self._chance(0.7) else self._words(8)
        )

    def _sidebar(self) -> str:
        def build_teaser() -> str:
            return f"<div><h3>{self._link(9)}</h3>{self._blurb(25)}</div>"

        build_item = self._random.choice(
            [lambda: self._links(9), self._blurb, build_teaser]
        )
        return self._part("sidebar", self._title() + self._several(build_item, 3))

    def _comments(self) -> str:
        tag = self._random.choice(["div", "div", "li", "article", ""])
        class_attr = (
            self._name("comments")
            if self._style != "bare" and self._chance(0.6)
            else ""
        )

        def build_comment() -> str:
            author = self._some([lambda: f"<div>{self._blurb(3)}</div>"], 0.6)
            paragraphs = self._several(lambda: f"<p>{self._words(70)}</p>", 2)
            if tag or self._style == "bare":
                return (
                    f"<{tag or 'div'}{class_attr}>{author}{paragraphs}</{tag or 'div'}>"
                )
            return paragraphs

        thread = self._several(build_comment, 6)
        thread = f"<ol>{thread}</ol>" if tag == "li" else thread
        return self._part(
            "comments", self._title() + thread + self._some([self._form], 0.3)
        )

    def _line(self, max_words: int, link_probability: float = 0.15) -> str:
        """Generate and record a line of main text, which may include link text."""
        text = self._words(max_words)
        link_text = (
            self._words(max(max_words // 3, 1))
            if self._chance(link_probability)
            else ""
        )
        self.lines.append(f"{text} {link_text}".strip())
        return f'{text} <a href="/">{link_text}</a>'

    def _headline(self) -> str:
        tag = "h1" if self._chance(0.88) else "h2"
        return f"<{tag}>{self._line(12, 0)}</{tag}>"

    def _feature(self) -> str:
        """Generate an article element other than a plain paragraph, such as a list or table."""

        def build_tags(tag: str, max_words: int, max_count: int = 4) -> str:
            return self._several(
                lambda: f"<{tag}>{self._line(max_words)}</{tag}>", max_count
            )

        return self._random.choice(
            [
                lambda: build_tags(
                    self._random.choice(["h2", "h2", "h3", "h4", "h5", "h6"]), 8, 1
                ),
                lambda: build_tags("pre", 40, 1),
                lambda: build_tags("blockquote", 40, 1),
                lambda: f"<blockquote>{build_tags('p', 40, 2)}</blockquote>",
                lambda: f"<ul>{build_tags('li', 20)}</ul>",
                lambda: f"<ol>{build_tags('li', 20)}</ol>",
                lambda: f"<dl>{build_tags('dt', 3, 1)}{build_tags('dd', 20, 2)}</dl>",
                lambda: f"<figure>{build_tags('figcaption', 15, 1)}</figure>",
                lambda: f"<table><tbody><tr>{build_tags('th', 2)}<tr>{build_tags('td', 8)}</table>",
                lambda: f"<section>{build_tags('h2', 8, 1)}{build_tags('p', self._line_words)}</section>",
                lambda: f"<div>{build_tags('p', self._line_words)}</div>",
            ]
        )()

    def _body(self) -> str:
        template = self._random.choice(["<p>{}</p>"] * 8 + ["<div>{}</div>", "{}<br>"])
        boilerplate = [
            self._advert,
            self._sidebar,
            self._extras,
            self._form,
            self._notice,
            self._menu,
        ]
        boilerplate = [self._menu] if self._style == "bare" else boilerplate

        def build_paragraph() -> str:
            text = template.format(self._line(self._line_words)) + self._some(
                [self._feature], 0.15
            )
            return text + self._some([self._random.choice(boilerplate)], 0.08)

        return self._several(
            build_paragraph,
            self._random.choice([2, 6, 14]),
            1 + (self._style == "bare"),
        )

    def _article(self) -> str:
        self._marks_all = True
        header = self._some([self._headline], 0.8)
        if header and self._style != "bare" and self._chance(0.25):
            tag = "header" if self._style == "semantic" else "div"
            class_attr = self._name("article") if self._chance(0.5) else ""
            header = (
                f"<{tag}{class_attr}>{header}{self._some([self._extras], 0.3)}</{tag}>"
            )
        body = self._body()
        if self._chance(0.3):
            body = f"<div{self._name('article') if self._style != 'bare' else ''}>{body}</div>"
        footer_builders = (
            [self._extras, self._footer, self._comments]
            if self._style != "bare"
            else []
        )
        inner = header + body + self._some(footer_builders, 0.15)
        self._marks_all = False
        return self._part("article", inner)


def starter_page(seed: int) -> tuple[str, str]:
    """Return the HTML and main text of one synthetic page."""
    generator = _PageGenerator(seed)
    return generator.page(), "\n".join(generator.lines)


def generate_starter_pages(spark: SparkSession, count: int = 1000) -> DataFrame:
    """Return ``page_id, html, text`` with negative ids, for a union with real labelled pages."""
    html, text = zip(*map(starter_page, range(count)))
    pages = pa.table({"page_id": range(-count, 0), "html": html, "text": text})
    return spark.createDataFrame(pages)
