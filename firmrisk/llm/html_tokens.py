"""Tokenize HTML into a flat sequence of tags and text runs, each with the context needed to score it.

Malformed markup is handled much as browsers handle it: unmatched end tags are ignored, paragraphs and
list items are closed implicitly, and unclosed elements extend to the end of the page.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

# HTML element categories.
RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style svg template textarea title".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
TEXT_BLOCK_TAGS = frozenset(
    "address blockquote br caption dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre td th".split()
)
CONTAINER_TAGS = frozenset(
    "article aside body center details dialog div dl fieldset figure footer form head header hgroup hr html main "
    "menu nav ol section summary table tbody tfoot thead tr ul".split()
)
BLOCK_TAGS = TEXT_BLOCK_TAGS | CONTAINER_TAGS
LANDMARK_TAGS = ("article", "main")
SIBLING_CLOSED_TAGS = frozenset("dd dt li td th tr".split())

# Tags, and keywords in a class, id or role, that indicate boilerplate rather than article content.
BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header menu nav select".split()
)
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies footer masthead menu nav navbar navigation newsletter notice popup promo related "
    "replies share sidebar social sponsor sponsored subscribe widget".split()
)
NAMING_ATTRIBUTES = ("class", "id", "role")

MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z) | <[!?][^>]*>? | <(/?)([a-zA-Z][^\s/>]*) ((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+) >?""",
    re.DOTALL | re.VERBOSE,
)
ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
# Character references this long are not valid code points and can exceed Python's integer parsing limit.
OVERLONG_CHARREF_PATTERN = re.compile(r"&#[0-9]{600,};?")
LAYOUT_MODIFIER_PATTERN = re.compile(r"\b(?:has|no|with)[-_]\S*")


class Token(NamedTuple):
    """A text run, or a tag if `text` is None. `landmarks` holds the enclosing `article` and `main` tag names."""

    feature: str
    text: str | None
    is_break: bool
    is_furniture: bool
    landmarks: frozenset[str]


class _Element(NamedTuple):
    name: str
    block: str
    in_link: bool
    is_furniture: bool
    landmarks: frozenset[str]


def tokenize_page(html: str) -> Iterator[Token]:
    """Yield a page's tokens, skipping comments, scripts and styles. Features come from a small, fixed vocabulary."""
    stack = [_Element("", "body", False, False, frozenset())]
    open_counts = Counter()

    def close_element(name: str) -> Iterator[Token]:
        while open_counts[name]:
            closed = stack.pop()
            open_counts[closed.name] -= 1
            yield _tag_token(closed, stack[-1], "close")
            if closed.name == name:
                return

    for text, is_end_tag, name, attributes in _scan_markup(html):
        parent = stack[-1]
        if text:
            kind = (
                "furniture"
                if parent.is_furniture
                else "link" if parent.in_link else "plain"
            )
            yield Token(
                f"word {kind} {parent.block}",
                text,
                False,
                parent.is_furniture,
                parent.landmarks,
            )
        if is_end_tag:
            yield from close_element(name)
        elif name:
            if name in BLOCK_TAGS and (
                parent.block == "p"
                or (parent.block == name and name in SIBLING_CLOSED_TAGS)
            ):
                yield from close_element(parent.block)
            element = _build_element(name, attributes, stack[-1])
            yield _tag_token(element, stack[-1], "open")
            if name not in VOID_TAGS:
                stack.append(element)
                open_counts[name] += 1


def _scan_markup(html: str) -> Iterator[tuple[str, bool, str, str]]:
    """Yield `(text, is_end_tag, name, attributes)` for each tag, where `text` is the unescaped text before it."""
    html = OVERLONG_CHARREF_PATTERN.sub("\N{REPLACEMENT CHARACTER}", html)
    position = 0
    while match := MARKUP_PATTERN.search(html, position):
        text = unescape(html[position : match.start()])
        position = match.end()
        slash, name, attributes = match.groups("")
        name = name.lower()
        if name in RAW_TEXT_TAGS:
            if not slash and not attributes.endswith("/"):
                end_tag = re.compile(rf"</{name}\b[^>]*>?", re.IGNORECASE).search(
                    html, position
                )
                position = end_tag.end() if end_tag else len(html)
            name = ""
        yield text, bool(slash), name, attributes
    yield unescape(html[position:]), False, "", ""


def _build_element(name: str, attributes: str, parent: _Element) -> _Element:
    is_article_header = name == "header" and "article" in parent.landmarks
    is_boilerplate = (
        parent.is_furniture
        or (name in BOILERPLATE_TAGS and not is_article_header)
        or _has_boilerplate_attributes(attributes)
    )
    is_landmark = name == "main" or (name == "article" and not is_boilerplate)
    return _Element(
        name,
        block=name if name in BLOCK_TAGS else parent.block,
        in_link=parent.in_link or name == "a",
        is_furniture=is_boilerplate and name not in ("html", "body", "main"),
        landmarks=parent.landmarks | {name} if is_landmark else parent.landmarks,
    )


def _has_boilerplate_attributes(attributes: str) -> bool:
    for name, value in ATTRIBUTE_PATTERN.findall(attributes.lower()):
        if name == "hidden" or (
            name == "style" and "display:none" in value.replace(" ", "")
        ):
            return True
        if name in NAMING_ATTRIBUTES and BOILERPLATE_KEYWORDS & set(
            re.findall("[a-z]+", LAYOUT_MODIFIER_PATTERN.sub("", value))
        ):
            return True
    return False


def _tag_token(element: _Element, parent: _Element, tag_type: str) -> Token:
    if parent.is_furniture:
        feature = ""
    elif element.is_furniture:
        feature = f"{tag_type} furniture {parent.block}"
    else:
        feature = f"{tag_type} {element.name if element.name in BLOCK_TAGS or element.name == 'a' else 'inline'} {parent.block}"
    return Token(
        feature,
        None,
        element.name in BLOCK_TAGS,
        element.is_furniture,
        parent.landmarks,
    )
