"""Parse possibly malformed HTML into a sequence of tag and text tokens."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

# HTML element categories.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = _HEADING_TAGS | frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form header hgroup hr html legend li main menu nav ol p pre section "
    "summary table tbody td tfoot th thead tr ul".split()
)
# Maps a start tag to the open elements it implicitly closes, as their end tags are optional.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "tr": {"tr", "td", "th"},
}
_IMPLIED_END_TAGS |= {"td": {"td", "th"}, "th": {"td", "th"}}

# Tags, roles and class name keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header label menu nav object select svg "
    "template video".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert adverts advertisement advertising alert alertdialog banner "
    "breadcrumb breadcrumbs comment commentlist comments complementary consent contentinfo cookie "
    "cookies copyright dialog disclaimer disqus foot footer gdpr header masthead menu menubar "
    "modal nav navbar navigation newsletter notice pager pagination popup promo recommended "
    "related replies reply respond search share sharing sidebar social sponsor sponsored "
    "subscribe toolbar topbar widget".split()
)
# Class name keywords that indicate the article, and those that only describe layout.
_ARTICLE_WORDS = frozenset("article content entry main post story".split())
_LAYOUT_WORDS = frozenset("category has no tag with without".split())

_ATTRIBUTES = r"""(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+"""
_MARKUP = re.compile(
    r"<!--(?:-?>|.*?(?:-->|\Z))|<[!?][^>]*+>?"
    r"|<(?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s/>])"
    rf"{_ATTRIBUTES}(?:(?<=/)>|.*?(?:</(?P=raw)\b[^>]*+>?|\Z))"
    rf"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES})>?"
    r"|(?P<text>.(?:[^<]++|<(?![!?a-z]|/[a-z]))*+)",
    re.ASCII | re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_LONG_NUMERIC_CHARREF = re.compile(r"&#0*([0-9]{8})[0-9]*")


@dataclass(eq=False)
class Element:
    """An HTML element with content statistics and region flags, finalized after parsing."""

    tag: str
    parent: Element | None
    furniture: frozenset[str] = frozenset()
    landmark: int = 0
    words: int = 0
    has_headline: bool = False
    block: str = "body"
    in_link: bool = False
    in_article: bool = False
    in_furniture: bool = False


class Token(NamedTuple):
    """A ``tag`` or ``text`` span inside ``element``; ``block`` is its block's index in the page."""

    element: Element
    block: int
    tag: str = ""
    text: str = ""
    words: int = 0


class Page(NamedTuple):
    """A parsed page: its non-boilerplate tokens and its article element, if any."""

    tokens: list[Token]
    article: Element | None

    def blocks(self) -> dict[int, str]:
        """Return the whitespace-normalized text of each non-empty block, keyed by block index."""
        fragments: dict[int, list[str]] = {}
        for token in self.tokens:
            fragments.setdefault(token.block, []).append(token.text)
        texts = {
            block: " ".join("".join(parts).split())
            for block, parts in fragments.items()
        }
        return {block: text for block, text in texts.items() if text}


def read_page(html: str) -> Page:
    """Tokenize a page in linear time, skipping comments, scripts and styles."""
    elements, tokens = _scan(html)
    article = _annotate_regions(elements)
    return Page([token for token in tokens if not token.element.in_furniture], article)


def _scan(html: str) -> tuple[list[Element], list[Token]]:
    elements = [Element("", None)]
    stack = elements[:]
    open_tags = Counter()
    tokens = []
    block = 0

    def close_tag(tag: str) -> None:
        depth = open_tags[tag]
        while depth and open_tags[tag] == depth:
            open_tags[stack.pop().tag] -= 1

    for match in _MARKUP.finditer(html.removeprefix("\ufeff")):
        if match["text"]:
            text = unescape(_LONG_NUMERIC_CHARREF.sub(r"&#\1", match["text"]))
            tokens.append(Token(stack[-1], block, text=text, words=len(text.split())))
            stack[-1].words += 0 if stack[-1].in_link else tokens[-1].words
        elif tag := (match["tag"] or "").lower():
            if match["end"] or tag == "a":
                close_tag(tag)
            elif tag in _BLOCK_TAGS:
                while stack[-1].block == "p" or stack[
                    -1
                ].block in _IMPLIED_END_TAGS.get(tag, ()):
                    close_tag(stack[-1].block)
            block += tag in _BLOCK_TAGS
            tokens.append(Token(stack[-1], block, tag, " " if tag == "br" else ""))
            is_empty = (
                tag in _VOID_TAGS
                or tag not in _BLOCK_TAGS
                and match["attributes"].endswith("/")
            )
            if not match["end"] and not is_empty:
                elements.append(_build_element(tag, match["attributes"], stack[-1]))
                stack.append(elements[-1])
                open_tags[tag] += 1
    return elements, tokens


def _build_element(tag: str, attribute_text: str, parent: Element) -> Element:
    attrs = {
        name.lower(): "".join(rest)
        for name, *rest in _ATTRIBUTE.findall(attribute_text)
    }
    hints: set[str] = set()
    if attrs and tag not in ("html", "body", "main"):
        # A heading's id is usually generated from its text, so it does not indicate its role.
        hint_attrs = (
            ("class", "role")
            if tag in _HEADING_TAGS
            else ("class", "role", "id", "itemprop")
        )
        for name in " ".join(attrs.get(attr, "") for attr in hint_attrs).split():
            words = {word.lower() for word in _NAME_WORD.findall(name)}
            hints |= set() if words & _LAYOUT_WORDS else words
    boilerplate_markers = _BOILERPLATE_WORDS & hints | _BOILERPLATE_TAGS & {tag}
    if "hidden" in attrs or _HIDDEN_STYLE.search(attrs.get("style", "")):
        boilerplate_markers |= {"hidden"}
    landmark_score = {"article": 3, "main": 2}.get(
        tag, int(bool(hints & _ARTICLE_WORDS))
    )
    return Element(
        tag,
        parent,
        boilerplate_markers,
        landmark_score if tag in ("article", "main", "div", "section", "td") else 0,
        has_headline=tag == "h1",
        block=tag if tag in _BLOCK_TAGS else parent.block,
        in_link=parent.in_link or tag == "a" and "href" in attrs,
    )


def _annotate_regions(elements: list[Element]) -> Element | None:
    """Flag boilerplate and article elements in place, and return the article element, if any."""
    root, descendants = elements[0], elements[1:]
    word_counts = {element: element.words for element in elements}
    main_containers = {element for element in descendants if element.tag == "main"}
    for element in reversed(descendants):
        element.parent.words += element.words
        element.parent.has_headline |= element.has_headline
        if element in main_containers:
            main_containers.add(element.parent)

    in_landmark = set()
    for element in descendants:
        if element.landmark or element.parent in in_landmark:
            in_landmark.add(element)
        # Exempt forms or containers that wrap the page, and article headers with the headline.
        is_wrapper = element.has_headline and 2 * element.words > root.words
        is_article_header = (
            element.has_headline
            and element in in_landmark
            and element.furniture == {"header"}
        )
        exempt = (
            is_article_header
            or element in main_containers
            or is_wrapper
            and element.tag != "header"
        )
        element.in_furniture = element.parent.in_furniture or bool(
            element.furniture and not exempt
        )

    for element in reversed(descendants):
        word_counts[element.parent] += (
            0 if element.in_furniture else word_counts[element]
        )
    article = _find_article_element(descendants, word_counts, word_counts[root])
    for element in descendants:
        element.in_article = element is article or element.parent.in_article
    return article


def _find_article_element(
    elements: list[Element], counts: dict[Element, int], total: int
) -> Element | None:
    """Return the highest-ranked landmark element that contains most of the page's words.

    An ``article`` or ``main`` element that contains the headline only needs more than 10% of them.
    """

    def is_candidate(element: Element) -> bool:
        ratio = 0.1 if element.landmark > 1 and element.has_headline else 0.5
        return (
            bool(element.landmark)
            and not element.in_furniture
            and counts[element] > ratio * total
        )

    def rank_key(element: Element) -> tuple:
        return element.landmark, element.has_headline, counts[element]

    return max(filter(is_candidate, elements), key=rank_key, default=None)
