"""Split a web page into text blocks and compute numeric features for each block and its neighbours.

The word count and link density features follow Kohlschütter, Fankhauser and Nejdl, "Boilerplate
Detection using Shallow Text Features" (2010). They cannot distinguish a two-word paragraph from a
two-word advert, so a few additional flags are derived from the surrounding markup.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

FEATURES = (
    "words",
    "link_density",
    "previous_words",
    "previous_link_density",
    "next_words",
    "next_link_density",
    "heading_rank",
    "is_prose",
    "in_furniture",
    "in_article",
    "in_densest",
)

# HTML tags, grouped by their role in text extraction.
_NON_RENDERED_TAGS = set(
    "iframe noembed noframes noscript script style template textarea title".split()
)
_EMBEDDED_TAGS = set("audio canvas object svg video".split())
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_TEXT_TAGS = set("blockquote caption dd dt figcaption li p pre td th".split())
_LIST_TAGS = set("dl figure ol table tbody tfoot thead tr ul".split())
_BOILERPLATE_TAGS = set(
    "aside button dialog footer form header menu nav select".split()
)
_CONTAINER_TAGS = set(
    "address article body center details div fieldset html main section".split()
)
_BLOCK_TAGS = (
    _HEADING_TAGS
    | _TEXT_TAGS
    | _LIST_TAGS
    | _BOILERPLATE_TAGS
    | _CONTAINER_TAGS
    | {"hr", "summary"}
)

# Tokens that commonly identify page sections in class, id and role attributes.
_BOILERPLATE_NAMES = set(
    """ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright dialog disqus foot footer gdpr header
    masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo related
    replies reply share side sidebar social sponsor sponsored subscribe toolbar widget""".split()
)
_ARTICLE_NAMES = {"article", "entry", "post", "story"}
_MAIN_NAMES = {"content", "main"}

_MARKUP_PATTERN = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))|<(?:[!?]|/(?![A-Za-z]))[^>]*+>?"
    r"""|<(/?)([A-Za-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?""",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
_NAME_TOKEN_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_NUMERIC_CHARREF_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


@dataclass(eq=False, slots=True)
class _Element:
    """An HTML element and the state it inherits from its ancestors.

    ``article`` is 2 inside an article and 1 inside a main region. ``furniture`` is the nearest
    enclosing boilerplate element, which may be the element itself.
    """

    tag: str = ""
    article: int = 0
    is_link: bool = False
    is_hidden: bool = False
    is_header: bool = False
    block_tag: str = ""
    furniture: _Element | None = None
    outer_furniture: _Element | None = None
    article_element: _Element | None = None
    container: _Element | None = None
    outer_container: _Element | None = None
    first_block: int = 0
    end_block: int = 1 << 62


@dataclass(eq=False, slots=True)
class _Block:
    text: str
    words: int
    link_density: float
    element: _Element

    @property
    def unlinked_words(self) -> float:
        return self.words * (1 - self.link_density)

    @property
    def is_headline(self) -> bool:
        return self.element.block_tag == "h1"


def _tokenize_html(html: str) -> Iterator[tuple[str, bool, str, str]]:
    """Yield ``(text, is_closing, tag, attributes)`` for each run of text and the tag after it."""
    pos = 0
    while match := _MARKUP_PATTERN.search(html, pos):
        text, pos = html[pos : match.start()], match.end()
        is_closing = bool(match[1])
        tag = (match[2] or "").lower()
        attributes = match[3] or ""
        if tag in _NON_RENDERED_TAGS:
            if not is_closing and not attributes.endswith("/"):
                end_match = re.compile(rf"</{tag}(?![^\s/>])", re.IGNORECASE).search(
                    html, pos
                )
                pos = end_match.start() if end_match else len(html)
            tag = ""
        yield text, is_closing, tag, attributes
    yield html[pos:], False, "", ""


def _create_child_element(parent: _Element, tag: str, attributes: str) -> _Element:
    attrs = {
        name.lower(): value for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    name_text = " ".join(
        attrs.get(name, "") for name in ("class", "id", "role", "itemprop")
    )
    name_tokens = (
        set()
        if tag in ("html", "body")
        else set(map(str.lower, _NAME_TOKEN_PATTERN.findall(name_text)))
    )
    is_hidden = (
        tag in _EMBEDDED_TAGS
        or "hidden" in attrs
        or _HIDDEN_STYLE_PATTERN.search(attrs.get("style", ""))
    )
    region_hints = {tag, *name_tokens} if tag in _CONTAINER_TAGS else set()
    element = _Element(
        tag,
        article=max(
            parent.article,
            2 * bool(region_hints & _ARTICLE_NAMES),
            bool(region_hints & _MAIN_NAMES),
        ),
        is_link=parent.is_link or tag == "a" and "href" in attrs,
        is_hidden=parent.is_hidden or bool(is_hidden),
        is_header=tag == "header" or "header" in name_tokens,
        block_tag=tag if tag in _BLOCK_TAGS else parent.block_tag,
        furniture=parent.furniture,
        outer_furniture=parent.furniture,
        container=parent.container,
        outer_container=parent.container,
    )
    element.article_element = parent.article_element or (
        element if tag == "article" else None
    )
    if tag in _CONTAINER_TAGS or tag == "td":
        element.container = element
    if tag in _BOILERPLATE_TAGS or name_tokens & _BOILERPLATE_NAMES:
        element.furniture = element
        element.is_hidden |= (
            tag not in _BLOCK_TAGS and parent.block_tag in _TEXT_TAGS - {"pre"}
        )
    elif tag == "main":
        element.furniture = None
    elif (
        tag in _HEADING_TAGS
        and (header := parent.furniture)
        and header.is_header
        and header.article
    ):
        element.furniture = header.outer_furniture
    return element


class _BlockParser:
    """Build text blocks from a stack of open elements, tolerating unclosed and unmatched tags."""

    def __init__(self):
        root = _Element()
        root.container = root
        self.blocks: list[_Block] = []
        self._open, self._n_open = [root], Counter()
        self._pieces: list[tuple[str, _Element]] = []
        self._after_break = False

    def add_text(self, text: str) -> None:
        if text and not self._open[-1].is_hidden:
            decoded = (
                unescape(_NUMERIC_CHARREF_PATTERN.sub(r"&#\1", text))
                if "&" in text
                else text
            )
            self._pieces.append((decoded, self._open[-1]))
            self._after_break &= decoded.isspace()

    def end_block(self) -> None:
        pieces, self._pieces = self._pieces, []
        if pieces and (words := "".join(text for text, _ in pieces).split()):
            n_link_words = sum(
                len(text.split()) for text, element in pieces if element.is_link
            )
            element = max(pieces, key=lambda piece: len(piece[0].strip()))[1]
            link_density = min(n_link_words / len(words), 1.0)
            self.blocks.append(
                _Block(" ".join(words), len(words), link_density, element)
            )

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
        while self._n_open[tag]:
            element = self._open.pop()
            self._n_open[element.tag] -= 1
            if element.tag in _BLOCK_TAGS:
                self.end_block()
            element.end_block = len(self.blocks)
            if element.tag == tag:
                break

    def open(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS and tag not in ("button", "select"):
            self.close("p")
        if tag == "tr" and self._open[-1].block_tag in ("td", "th"):
            self.close(tag)
        if (
            tag == "a"
            or tag in ("li", "dd", "dt", "td", "th")
            and self._open[-1].block_tag == tag
        ):
            self.close(tag)
        if tag in _BLOCK_TAGS:
            self.end_block()
        if tag == "br":
            if self._after_break:
                self.end_block()
            self.add_text(" ")
            self._after_break = True
        elif tag not in _VOID_TAGS and not (
            tag in _EMBEDDED_TAGS and attributes.endswith("/")
        ):
            element = _create_child_element(self._open[-1], tag, attributes)
            element.first_block = len(self.blocks)
            self._open.append(element)
            self._n_open[tag] += 1


def _flag_boilerplate(blocks: list[_Block]) -> list[bool]:
    """Return whether each block is inside a boilerplate element.

    A wrapper that contains the headline and most of the words is exempt, regardless of its name.
    """
    word_counts, headline_elements = Counter(), set()
    for block in blocks:
        word_counts[block.element.furniture] += block.words
        if block.is_headline:
            headline_elements.add(block.element.furniture)
    wrappers = {None} | {
        element
        for element in headline_elements
        if word_counts[element] > 2 * word_counts[None]
    }
    return [block.element.furniture not in wrappers for block in blocks]


def _find_article_blocks(blocks: list[_Block]) -> list[_Block]:
    """Return the blocks marked up as an article, excluding teasers that use the same markup."""
    blocks_by_article = defaultdict(list)
    for block in blocks:
        if block.element.article == 2:
            blocks_by_article[block.element.article_element].append(block)
    min_words = sum(block.unlinked_words for block in blocks) / 4

    def is_full_article(group: list[_Block]) -> bool:
        has_headline = any(block.is_headline for block in group)
        return has_headline or sum(block.unlinked_words for block in group) >= min_words

    return [
        block
        for group in filter(is_full_article, blocks_by_article.values())
        for block in group
    ]


def _find_densest_container(blocks: list[_Block]) -> _Element:
    """Return the container with the most unlinked words, weighting child containers by half."""
    scores = Counter()
    for block in blocks:
        container = block.element.container
        scores[container] += block.unlinked_words
        if container.outer_container:
            scores[container.outer_container] += block.unlinked_words / 2
    return max(scores, key=scores.get, default=_Element())


def extract_text_blocks(html: str | None) -> list[tuple[str, tuple[float, ...]]]:
    """Return the text and ``FEATURES`` values of each block, in document order.

    ``in_article`` is 1 inside the marked-up article, -1 outside it, and 0 if the page has none.
    ``in_densest`` uses the same encoding for the container with the most words, and is 0 if that
    container spans the whole page and no article is marked up. ``heading_rank`` is 2 for a
    headline (``h1``) and 1 for any other heading.
    """
    parser = _BlockParser()
    for text, is_closing, tag, attributes in _tokenize_html(
        (html or "").removeprefix("\ufeff")
    ):
        parser.add_text(text)
        if tag and is_closing:
            parser.close(tag)
        elif tag:
            parser.open(tag, attributes)
    parser.end_block()

    boilerplate_flags = _flag_boilerplate(parser.blocks)
    content_blocks = [
        block
        for block, is_boilerplate in zip(parser.blocks, boilerplate_flags)
        if not is_boilerplate
    ]
    article_blocks = _find_article_blocks(content_blocks)
    densest = _find_densest_container(
        article_blocks
        or [block for block in content_blocks if block.element.article == 1]
        or content_blocks
    )
    use_densest = (
        bool(article_blocks)
        or densest.first_block > 0
        or densest.end_block < len(parser.blocks)
    )
    article_block_set = set(article_blocks)

    text_features = [
        (0, 0.0),
        *((block.words, block.link_density) for block in parser.blocks),
        (0, 0.0),
    ]
    rows = []
    for i, block in enumerate(parser.blocks):
        flags = (
            (block.element.block_tag in _HEADING_TAGS) + block.is_headline,
            block.element.block_tag in _TEXT_TAGS,
            boilerplate_flags[i],
            bool(article_blocks) and (1 if block in article_block_set else -1),
            use_densest and (1 if densest.first_block <= i < densest.end_block else -1),
        )
        rows.append(
            (
                block.text,
                (
                    *text_features[i + 1],
                    *text_features[i],
                    *text_features[i + 2],
                    *flags,
                ),
            )
        )
    return rows
