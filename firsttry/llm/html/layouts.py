"""Synthetic training pages with known main text, built from crawled words and random layouts.

A crawl has no labels, and training only on its well-annotated pages would overfit to their tags.
Synthetic pages vary as real sites do: semantic tags, descriptive or meaningless class names, and
boilerplate around and inside the article. Boilerplate uses the same vocabulary as the main text,
so only structure can distinguish them.
"""

from collections.abc import Callable, Sequence
from html import escape
from random import Random

from firsttry.llm.html.dom import WORDS_BY_HINT

# A private-use character that marks every run of main text.
MAIN_TEXT_MARKER = "\ue000"

_LAYOUT_NAMES = (
    "page",
    "container",
    "row",
    "wrap has-sidebar",
    "layout with-comments",
    "site top",
)


class _LayoutGenerator:
    def __init__(self, words: Sequence[str], seed: int):
        self._words, self._random = words, Random(seed)
        self._semantic = self._random.choice([0, 0, 0.6, 1])
        self._named = self._random.choice([0, 0.7, 1, 1])
        self._furnished = self._random.choice([0, 0.4, 0.7, 1, 1, 1, 1, 1])

    def page(self) -> str:
        content = self._article() if self._chance(0.95) else ""
        content += self._some(
            0.3, self._comments, self._related, self._advert, self._form
        )
        if self._chance(0.1):
            return self._in_table(content)
        if self._chance(0.5):
            content = self._box(
                "content", self._some(0.25, self._menu) + content, "main"
            )
        columns = [content, self._some(0.6, self._sidebar)]
        self._random.shuffle(columns)
        top = self._some(0.7, self._header, self._menu)
        top += self._some(0.35, self._notice, self._advert)
        bottom = self._some(
            0.15, self._comments, self._form, self._advert, self._notice
        )
        body = (
            top
            + self._wrapped("".join(columns))
            + bottom
            + self._some(0.85, self._footer)
        )
        return f"<form>{body}</form>" if self._chance(0.03) else self._wrapped(body)

    def _in_table(self, content: str) -> str:
        columns = [content, self._links(4)]
        self._random.shuffle(columns)
        rows = [
            self._text(1, 8) * self._chance(0.6),
            "<td>".join(columns),
            self._text(2, 15),
        ]
        return "<table>" + "".join(f"<tr><td>{row}" for row in rows if row) + "</table>"

    def _article(self) -> str:
        block_template = self._random.choice(
            ["<p>{}</p>"] * 6 + ["<div>{}</div>"] * 2 + ["{}<br><br>"]
        )
        n_blocks = self._random.choice([1, 1, 2, 3, 4, 6, 9, 20])
        blocks = [
            block_template.format(self._prose(MAIN_TEXT_MARKER))
            for _ in range(n_blocks)
        ]
        for probability, build_block in [(0.25, self._insert)] * 3 + [
            (0.25, self._interruption)
        ] * 2:
            if self._chance(probability):
                blocks.insert(self._random.randint(1, len(blocks)), build_block())
        if self._chance(0.15):
            tag, section_size = self._random.choice(
                ["section", "div"]
            ), self._random.randint(2, 4)
            sections = (
                "".join(blocks[i : i + section_size])
                for i in range(0, len(blocks), section_size)
            )
            blocks = [f"<{tag}>{section}</{tag}>" for section in sections]
        body = (
            self._box("content", "".join(blocks))
            if self._chance(0.3)
            else "".join(blocks)
        )
        title = self._random.choice(["<h1>{}</h1>"] * 7 + ["<h2>{}</h2>", ""])
        title = title.format(MAIN_TEXT_MARKER + self._text(2, 12))
        if self._chance(0.15 * self._named):
            title += f'<p class="{self._name("byline")}">{self._text(2, 6)}</p>'
        if self._chance(0.2):
            tag = "header" if self._chance(self._semantic) else "div"
            class_name = "post-header" if self._chance(self._named / 2) else ""
            title = f'<{tag} class="{class_name}">{title}</{tag}>'
        footer = self._some(0.1, self._comments, self._related, self._menu, self._form)
        if self._chance(0.15):
            return title + body + footer
        return self._box("content", title + body + footer, "article")

    def _insert(self) -> str:
        """Generate a non-paragraph block of main text: a heading, list, quote, pre or table."""

        def build_items(template: str, max_words: int) -> str:
            return self._several(
                2,
                4,
                lambda: template.format(MAIN_TEXT_MARKER + self._text(1, max_words)),
            )

        return self._random.choice(
            [
                f"<h2>{MAIN_TEXT_MARKER}{self._text(1, 8)}</h2>",
                f"<h3>{MAIN_TEXT_MARKER}{self._text(1, 8)}</h3>",
                f"<ul>{build_items('<li>{}</li>', 20)}</ul>",
                f"<blockquote><p>{self._prose(MAIN_TEXT_MARKER)}</p></blockquote>",
                f"<pre>{self._prose(MAIN_TEXT_MARKER)}</pre>",
                "<table>"
                + self._several(1, 3, lambda: "<tr>" + build_items("<td>{}", 5))
                + "</table>",
            ]
        )

    def _interruption(self) -> str:
        inline_ad = f'<p class="{self._name("advert")}">{self._prose()}</p>'
        pull_quote = f"<aside><p>{self._prose()}</p></aside>"
        return self._random.choice(
            [self._advert(), self._related(), self._form(), inline_ad, pull_quote]
        )

    def _header(self) -> str:
        site_name = self._random.choice([self._link(), self._text(1, 3)])
        inner_html = f"<h1>{site_name}</h1>" if self._chance(0.3) else site_name
        inner_html += self._some(0.4, lambda: f"<p>{self._text(2, 9)}</p>", self._menu)
        return self._box("frame", inner_html, "header")

    def _footer(self) -> str:
        inner_html = self._random.choice([self._paragraph, self._prose])()
        return self._box("frame", inner_html + self._some(0.5, self._links), "footer")

    def _menu(self) -> str:
        return self._box("menu", self._links(), "nav")

    def _related(self) -> str:
        return self._box(
            "side", self._some(0.6, self._heading) + self._links(10), "aside"
        )

    def _sidebar(self) -> str:
        inner_html = self._some(
            0.5, self._heading, self._paragraph, self._paragraph, self._advert
        )
        return self._box(
            "side", inner_html + self._some(0.8, lambda: self._links(6)), "aside"
        )

    def _advert(self) -> str:
        inner_html = self._random.choice([self._paragraph, self._prose])()
        if self._chance(0.5 * self._named):
            return f'<div class="{self._name("advert")}">{inner_html}</div>'
        return self._box("advert", f"{self._text(1, 15)} {self._link(6)}")

    def _notice(self) -> str:
        button = self._random.choice(
            [f"<button>{self._text(1, 2)}</button>", self._link(), ""]
        )
        return self._box(
            "notice", self._random.choice([self._paragraph, self._prose])() + button
        )

    def _form(self) -> str:
        fields = f"<label>{self._text(1, 8)}</label><input><button>{self._text(1, 2)}</button>"
        intro = self._some(0.5, self._heading, self._paragraph)
        if self._chance(0.5):
            return f"<form>{intro}{fields}</form>"
        return self._box("action", f"{intro}<form>{fields}</form>")

    def _comments(self) -> str:
        tag = self._random.choice(["div", "div", "li", "article"])
        author_template = self._random.choice(
            ["<b>{}</b>", "<div>{}</div>", '<a href="/">{}</a>', ""]
        )

        def build_comment() -> str:
            inner_html = author_template.format(self._text(1, 3)) + self._several(
                1, 2, self._paragraph
            )
            return f"<{tag}>{inner_html}</{tag}>"

        return self._box(
            "comment",
            self._some(0.7, self._heading) + self._several(1, 5, build_comment),
        )

    def _links(self, max_words: int = 2) -> str:
        if self._chance(0.3):
            return self._several(2, 7, lambda: self._link(max_words) + " | ")
        return f"<ul>{self._several(2, 6, lambda: f'<li>{self._link(max_words)}</li>')}</ul>"

    def _link(self, max_words: int = 3) -> str:
        return f'<a href="/">{self._text(1, max_words)}</a>'

    def _heading(self) -> str:
        return f"<h3>{self._text(1, 4)}</h3>"

    def _paragraph(self) -> str:
        return f"<p>{self._prose()}</p>"

    def _prose(self, marker: str = "") -> str:
        max_words = self._random.choice(
            [3, 15, 40, 80, 300] if marker else [10, 20, 40, 150]
        )
        return f"{marker}{self._text(1, max_words)} {self._some(0.15, lambda: self._link(6))}"

    def _text(self, min_words: int, max_words: int) -> str:
        n_words = self._random.randint(min_words, max_words)
        return escape(" ".join(self._random.choices(self._words, k=n_words)))

    def _box(self, hint: str, inner_html: str, semantic_tag: str = "div") -> str:
        tag = semantic_tag if self._chance(self._semantic) else "div"
        has_class_name = self._chance(self._named if tag == "div" else 0.3)
        return f'<{tag} class="{self._name(hint) if has_class_name else ""}">{inner_html}</{tag}>'

    def _wrapped(self, inner_html: str) -> str:
        for _ in range(self._random.choice([0, 0, 1, 2])):
            inner_html = (
                f'<div class="{self._random.choice(_LAYOUT_NAMES)}">{inner_html}</div>'
            )
        return inner_html

    def _name(self, hint: str) -> str:
        return self._random.choice(
            WORDS_BY_HINT[hint].split()
        ) + " post" * self._chance(0.15)

    def _some(self, probability: float, *builders: Callable[[], str]) -> str:
        return "".join(
            builder()
            for builder in builders
            if self._chance(probability * self._furnished)
        )

    def _several(
        self, min_count: int, max_count: int, builder: Callable[[], str]
    ) -> str:
        return "".join(
            builder() for _ in range(self._random.randint(min_count, max_count))
        )

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability


def generate_page(words: Sequence[str], seed: int) -> str:
    """Generate an HTML page from ``words``, tagging each main-text run with ``MAIN_TEXT_MARKER``."""
    return _LayoutGenerator(words, seed).page()
