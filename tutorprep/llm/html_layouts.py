"""Generate a small synthetic training set of blocks, for users without labelled pages.

Pages are assembled from common sections of random size, in one of four markup styles: semantic
elements, named ``div`` elements, bare ``div`` elements or no wrappers. The word "story" appears
only in article text, so it determines each block's label.
"""

from __future__ import annotations

from random import Random

from tutorprep.llm.html_blocks import extract_text_blocks

_STYLES = ("semantic", "named", "bare", "flat")


class _LayoutGenerator:
    def __init__(self, seed: int):
        self._random = Random(seed)
        self._style = _STYLES[seed % len(_STYLES)]
        self._is_marked = self._style in ("semantic", "named")

    def _words(self, min_words: int, max_words: int, word: str = "other") -> str:
        return " ".join(
            [word] * round(min_words * (max_words / min_words) ** self._random.random())
        )

    def _some(self, make_markup, min_count: int, max_count: int) -> str:
        return "".join(
            make_markup() for _ in range(self._random.randint(min_count, max_count))
        )

    def _maybe(self, markup: str, probability: float = 0.6) -> str:
        return markup if self._random.random() < probability else ""

    def _part(self, tag: str, element_id: str, inner_html: str) -> str:
        if self._style == "flat":
            return inner_html if inner_html.startswith("<") else f"<p>{inner_html}</p>"
        if self._style == "semantic" and tag != "div":
            return f"<{tag}>{inner_html}</{tag}>"
        return (
            f"<div>{inner_html}</div>"
            if self._style == "bare"
            else f"<div id={element_id}>{inner_html}</div>"
        )

    def _link(self, max_words: int, word: str = "other") -> str:
        return f"<a href=/>{self._words(1, max_words, word)}</a> "

    def _links(self, max_words: int) -> str:
        if self._random.random() < 0.3:
            return f"<div>{self._some(lambda: self._link(max_words), 2, 7)}</div>"
        return f"<ul>{self._some(lambda: f'<li>{self._link(max_words)}', 2, 7)}</ul>"

    def _passage(self) -> str:
        def make_text(min_words: int, max_words: int) -> str:
            return self._words(min_words, max_words, "story")

        section_weight = 2 if self._is_marked else 0
        markup_weights = {
            f"<p>{make_text(1, 150)}</p>": 12,
            f"<p>{make_text(2, 60)} {self._link(4, 'story')}{make_text(1, 30)}</p>": 3,
            f"<div>{make_text(25, 120)}</div>": 1,
            f"<h2>{make_text(1, 8)}</h2><p>{make_text(5, 100)}</p>": 2,
            f"<section>{self._some(lambda: f'<p>{make_text(1, 150)}</p>', 1, 4)}</section>": section_weight,
            f"<blockquote>{make_text(3, 50)}</blockquote>": 1,
            f"<ul>{self._some(lambda: f'<li>{make_text(1, 20)}', 2, 4)}</ul>": 1,
            f"<div class=ad>{self._words(2, 30)}</div>": 1,
            f"<aside><h3>{self._words(1, 4)}</h3><p>{self._words(5, 80)}</p></aside>": 0.5,
            self._links(8): 1,
        }
        return self._random.choices(
            list(markup_weights), list(markup_weights.values())
        )[0]

    def _comment(self) -> str:
        author = f"<div>{self._link(2)}</div>"
        body = f"<p>{self._words(2, 120)}</p>"
        return self._part("article", "comment", self._maybe(author) + body)

    def page(self) -> str:
        headline = self._maybe(f"<h1>{self._words(1, 14, 'story')}</h1>", 0.9)
        title_section = (
            self._maybe(self._part("div", "title", headline), 0.3) if headline else ""
        )
        lead = f"<p>{self._words(1 if self._is_marked else 40, 150, 'story')}</p>"
        article = (
            ("" if title_section else headline)
            + lead
            + self._some(self._passage, 0, 12)
        )
        site_name = self._maybe(f"<h1>{self._words(1, 4)}</h1>", 0.3) or self._words(
            1, 8
        )
        teaser = (
            f"<h3>{self._words(1, 3)}</h3>{self._maybe(f'<p>{self._words(5, 40)}</p>')}"
        )
        comments = f"<h3>{self._words(1, 3)}</h3>{self._some(self._comment, 1, 4)}"
        # Omit comments from flat pages: without a wrapper, no feature separates them from articles.
        comments_probability = 0 if self._style == "flat" else 0.6
        comments = self._maybe(
            self._part("div", "comments", comments), comments_probability
        )
        nested_comments = self._maybe(comments, 0.3) if self._is_marked else ""
        parts = [
            self._maybe(
                self._part("div", "cookie", f"<p>{self._words(8, 30)} {self._link(2)}")
            ),
            self._maybe(self._part("header", "header", site_name)),
            self._maybe(self._part("nav", "menu", self._links(2)), 0.9),
            self._maybe(self._part("div", "ad", self._words(3, 20))),
            self._maybe(f"<div>{self._words(1, 25)}</div>", 0.3),
            title_section,
            self._part("article", "post", article + nested_comments),
            "" if nested_comments else comments,
            self._maybe(self._part("aside", "sidebar", teaser + self._links(8))),
            self._maybe(f"<div>{teaser}</div>", 0.3),
            self._maybe(
                f"<form><p>{self._words(2, 15)}</p><button>other</button></form>", 0.3
            ),
            self._part(
                "footer", "footer", self._words(3, 25) + self._maybe(self._links(2))
            ),
        ]
        boilerplate_probability = self._random.choice([0, 0.5, 1, 1])
        sampled_parts = (
            part if "story" in part else self._maybe(part, boilerplate_probability)
            for part in parts
        )
        return f"<html><body>{''.join(sampled_parts)}</body></html>"


def generate_layout_blocks(n_pages: int = 600) -> list[tuple[float, ...]]:
    """Return one row per block: its features, then its label (1 for article text, otherwise 0)."""
    blocks = (
        block
        for seed in range(n_pages)
        for block in extract_text_blocks(_LayoutGenerator(seed).page())
    )
    return [
        (*map(float, features), float("story" in text)) for text, features in blocks
    ]
