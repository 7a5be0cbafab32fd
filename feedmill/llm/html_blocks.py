"""Segment a web page into flat text blocks and compute shallow features for each block."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import dropwhile, islice

import numpy as np

FEATURES = (
    "words",
    "link_density",
    "previous_words",
    "previous_link_density",
    "next_words",
    "next_link_density",
    "is_title",
    "is_before_title",
    "is_set_apart",
    "in_article",
    "core_share",
)

# HTML tag categories: void, skipped (no body text), paragraph-level, and all that end a text block.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = set(
    """audio button canvas datalist iframe noscript object script select style svg template
    textarea title video""".split()
)
_PASSAGE_TAGS = set(
    "blockquote caption dd dl dt figcaption h1 h2 h3 h4 h5 h6 li ol p pre ul".split()
)
_BLOCK_TAGS = _PASSAGE_TAGS | set(
    """address article aside body center details dialog div fieldset figure footer form header
    hgroup hr legend main menu nav section summary table tbody td tfoot th thead tr""".split()
)
# Maps each start tag to the open elements that it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": "li",
    "dd": "dd dt",
    "dt": "dd dt",
    "td": "td th",
    "th": "td th",
    "a": "a",
}
_IMPLIED_END_TAGS |= {"tr": "tr td th"}

# Tag names and class, id or role tokens (or substrings of them) that commonly indicate boilerplate
# around an article.
_BOILERPLATE_NAMES = set(
    """ad ads aside complementary contentinfo dialog discussion foot form gdpr legal login modal
    pager replies reply respond responses share sharing side signup""".split()
)
_BOILERPLATE_PATTERN = re.compile(
    "^nav|nav$|advert|banner|breadcrumb|comment(?!ary)|consent|cookie|copyright|footer|masthead"
    "|menu|newsletter|notice|pagination|popup|promo|recommend|related|sidebar|social|sponsor"
    "|subscribe$|teaser|toolbar|widget"
)
# Tag names and tokens that commonly indicate the article itself.
_ARTICLE_NAMES = set("article content entry main post story".split())
# Generic suffixes follow the token that identifies an element's type, as in "comment-list".
# Modifiers mean that a name describes something other than its type, as in "with-sidebar".
_GENERIC_NAMES = set(
    """area articles bar block body bottom box buttons col column container content icons inner item
    items left links list main panel posts primary right section slot stories text top unit wrap
    wrapper""".split()
)
_MODIFIERS = set("has no with without".split())

# Score multiplier for the container of the lead paragraph, the first body text after the title.
_LEAD_WEIGHT = 3

_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_UNSPACED_SCRIPT = re.compile("[฀-๿぀-ヿ㐀-鿿]")


@dataclass(eq=False, slots=True)
class _Element:
    tag: str
    parent: "_Element | None" = None
    # Derived from the element's own tag and attributes.
    classes: str = ""
    is_furniture: bool = False
    is_article: bool = False
    # Properties of its text, set by the element or inherited from an ancestor.
    is_unread: bool = False
    is_link: bool = False
    in_furniture: bool = False
    in_article: bool = False
    core_share: float = 0
    # Aggregated over its subtree: the non-link word count, and whether it contains the page title.
    prose: float = 0
    holds_title: bool = False
    # The tag of the enclosing block, and the nearest container of paragraph-level elements.
    block_tag: str = ""
    container: "_Element | None" = None

    def __post_init__(self):
        is_block = self.tag in _BLOCK_TAGS or not self.parent
        self.block_tag = self.tag if is_block else self.parent.block_tag
        self.container = (
            self
            if is_block and self.tag not in _PASSAGE_TAGS
            else self.parent.container
        )
        self.holds_title = self.tag in ("h1", "main")


@dataclass(frozen=True, slots=True)
class _Block:
    text: str
    words: int
    link_density: float
    element: _Element

    @property
    def prose(self) -> float:
        return self.words * (1 - self.link_density)

    @property
    def is_title(self) -> bool:
        return self.element.block_tag == "h1" and not self.element.in_furniture


def page_blocks(html: str) -> tuple[list[str], np.ndarray]:
    """Return a page's block texts in document order, and one row of `FEATURES` per block."""
    parser = _BlockParser()
    parser.feed(html)
    parser.close()
    blocks = parser.blocks
    _mark_boilerplate(parser.elements, blocks)
    _mark_main_content(
        parser.elements, [block for block in blocks if not block.element.in_furniture]
    )
    has_article = any(block.element.in_article for block in blocks)
    title_idx = next((i for i, block in enumerate(blocks) if block.is_title), 0)
    text_features = [
        (0, 0),
        *((block.words, block.link_density) for block in blocks),
        (0, 0),
    ]
    rows = [
        (
            *(*text_features[i + 1], *text_features[i], *text_features[i + 2]),
            block.is_title,
            i < title_idx,
            block.element.in_furniture
            or (has_article and not block.element.in_article),
            block.element.in_article,
            block.element.core_share,
        )
        for i, block in enumerate(blocks)
    ]
    return [block.text for block in blocks], np.array(rows, float).reshape(
        -1, len(FEATURES)
    )


class _BlockParser(HTMLParser):
    """Lenient parser that accepts any markup and tracks only the nesting each block needs."""

    def __init__(self):
        super().__init__()
        self.blocks: list[_Block] = []
        self.elements = [_Element("")]
        self._current = self.elements[0]
        self._open = Counter()
        self._parts: list[tuple[str, _Element]] = []
        self._after_break = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS or (tag == "br" and self._after_break):
            self._end_block()
        if tag == "br":
            self._parts.append((" ", self._current))
            self._after_break = True
        if tag in _BLOCK_TAGS:
            self._close("p")
        while (
            tag in _IMPLIED_END_TAGS
            and self._current.tag in _IMPLIED_END_TAGS[tag].split()
        ):
            self._close(self._current.tag)
        if tag not in _VOID_TAGS:
            self._current = self._describe(tag, dict(attrs))
            self.elements.append(self._current)
            self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
        self._close(tag)

    def handle_data(self, data: str) -> None:
        if not self._current.is_unread:
            self._parts.append((data, self._current))
            self._after_break &= data.isspace()

    def parse_marked_section(self, i: int, report: bool = True) -> int:
        """Parse `<![...]>` as a comment; some `HTMLParser` versions raise on unknown sections."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        super().close()
        self._end_block()

    def _describe(self, tag: str, attrs: dict[str, str | None]) -> _Element:
        parent = self._current
        tokens = {tag}
        roles = {tag}
        if tag not in ("html", "body"):
            # Ignore the id of a heading or paragraph: it is a link anchor derived from the text.
            for attribute in (
                "class",
                "role",
                "itemprop",
                *(() if tag in _PASSAGE_TAGS else ("id",)),
            ):
                for value in (attrs.get(attribute) or "").split():
                    words = list(map(str.lower, _NAME_PARTS.findall(value)))
                    tokens.update(words)
                    if _MODIFIERS.isdisjoint(words):
                        roles.update(
                            [word for word in words if word not in _GENERIC_NAMES][-1:]
                        )
        belongs_to_article = self._open["article"] or tokens & (
            _ARTICLE_NAMES - {"main"}
        )
        is_page_header = "header" in roles and not belongs_to_article
        is_boilerplate = roles & _BOILERPLATE_NAMES or any(
            map(_BOILERPLATE_PATTERN.search, roles)
        )
        is_hidden = "hidden" in attrs or _HIDING_STYLE.search(attrs.get("style") or "")
        return _Element(
            tag,
            parent,
            classes=attrs.get("class") or "",
            is_furniture=is_page_header or bool(is_boilerplate),
            is_article=bool(tokens & _ARTICLE_NAMES),
            is_unread=parent.is_unread or tag in _SKIPPED_TAGS or bool(is_hidden),
            is_link=parent.is_link or (tag == "a" and "href" in attrs),
        )

    def _close(self, tag: str) -> None:
        """Close the innermost open `tag` and any unclosed descendants."""
        remaining = self._open[tag] - 1
        while self._open[tag] > remaining >= 0:
            self._open[self._current.tag] -= 1
            self._current = self._current.parent

    def _end_block(self) -> None:
        parts, self._parts = self._parts, []
        if not (words := "".join(data for data, _ in parts).split()):
            return
        text = " ".join(words)
        n_words = len(words) + (
            0 if text.isascii() else len(_UNSPACED_SCRIPT.findall(text)) // 2
        )
        lengths = [len(data.strip()) for data, _ in parts]
        link_chars = sum(
            length for length, (_, element) in zip(lengths, parts) if element.is_link
        )
        dominant_element = parts[lengths.index(max(lengths))][1]
        self.blocks.append(
            _Block(text, n_words, link_chars / sum(lengths), dominant_element)
        )


def _mark_boilerplate(elements: list[_Element], blocks: list[_Block]) -> None:
    """Set `in_furniture` on boilerplate elements and their descendants.

    `elements` must start with the root and list parents before their children.
    """
    root = elements[0]
    for block in blocks:
        block.element.prose += block.prose
    for element in elements[:0:-1]:
        element.parent.prose += element.prose
        element.parent.holds_title |= element.holds_title
    for element in elements[1:]:
        # Apparent boilerplate, such as a form or a "with-sidebar" element, may wrap the article.
        share = element.prose / max(root.prose, 1)
        if root.holds_title:
            is_wrapper = element.holds_title and (
                share > 0.5 or element.tag in ("article", "main")
            )
        else:
            is_wrapper = share > 0.9 and element.tag not in ("aside", "footer", "nav")
        is_boilerplate = element.is_furniture and not is_wrapper
        element.in_furniture = element.parent.in_furniture or is_boilerplate


def _mark_main_content(elements: list[_Element], blocks: list[_Block]) -> None:
    """Set `core_share` and `in_article` on each element.

    The core is the container whose own blocks have the most non-link words. It and its identically
    styled siblings get a `core_share` of 1; other siblings are scored by word count relative to it.
    The article is the nearest enclosing element marked as one, preferably containing the title.
    """
    scores = Counter({elements[0]: 0})
    for block in blocks:
        scores[block.element.container] += block.prose
    from_title = dropwhile(lambda block: not block.is_title, blocks)
    lead = next(
        (b.element.container for b in islice(from_title, 1, None) if b.prose >= 10),
        None,
    )
    ancestors = [
        core := max(
            scores, key=lambda e: scores[e] * (_LEAD_WEIGHT if e is lead else 1)
        )
    ]
    while ancestors[-1].parent:
        ancestors.append(ancestors[-1].parent)
    candidates = [element for element in ancestors if element.is_article]
    article = max(
        candidates, key=lambda e: (e.holds_title, e.tag == "article"), default=None
    )
    style = (
        (core.parent, core.tag, core.classes)
        if core.classes or core.tag == "section"
        else None
    )
    for element in elements:
        parent = element.parent or element
        if element is core or (element.parent, element.tag, element.classes) == style:
            element.core_share = 1
        elif element.parent is core.parent:
            element.core_share = scores[element] / max(
                scores[element] + scores[core], 1
            )
        else:
            element.core_share = parent.core_share
        element.in_article = parent.in_article or element is article
