"""Tokenize an HTML page into a flat list of tag and text tokens, each annotated with its element context."""

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

# Block elements start a new line, void elements have no end tag, and hidden elements are never rendered as text.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form header hr html li main menu nav ol p pre section summary table td th tr ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
HIDDEN_TAG_PATTERN = "iframe|noscript|script|style|template|textarea|title"
# Boilerplate elements, and keywords that mark an element as boilerplate when found in its class, id or role.
BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header menu nav select svg".split()
)
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments complementary consent contentinfo "
    "cookie cookies footer header masthead menu nav navbar navigation newsletter notice popup promo related share "
    "sidebar social sponsor sponsored subscribe".split()
)

MARKUP_PATTERN = re.compile(
    rf"""<!--.*?(?:-->|\Z)
      | <(?P<unshown>{HIDDEN_TAG_PATTERN})(?=[\s>]).*?(?:</(?P=unshown)\s*>|\Z)
      | <(?P<slash>/?)(?P<name>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
      | <[!?][^>]*+>?""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
NAMING_ATTRIBUTE_PATTERN = re.compile(
    r"""\s(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S+)"""
)
# Class names such as "has-sidebar" describe the layout around the content, not the element itself.
LAYOUT_CLASS_PATTERN = re.compile(r"\b(?:has|no|with)[-_]\S+")
TEXT = "text"


class Context(NamedTuple):
    """``section`` numbers the enclosing ``<article>`` or ``<main>`` from 1; ``furniture`` is the boilerplate label."""

    section: int = 0
    in_article: bool = False
    in_link: bool = False
    furniture: str = ""


class Token(NamedTuple):
    """``kind`` is ``text``, or a tag such as ``<p`` or ``</p``. ``size`` is the word count, or 1 for a tag."""

    kind: str
    offset: int
    size: int
    context: Context
    text: str = ""
    ends_line: bool = False


def tokenize(html: str) -> list[Token]:
    """Tokenize a page in linear time, tolerating unbalanced tags. Comments and scripts are skipped."""
    tokens, position, open_elements = [], 0, _OpenElementStack()

    def add_text(end: int) -> None:
        if position < end:
            text = _decode_char_refs(html[position:end])
            tokens.append(
                Token(TEXT, position, len(text.split()), open_elements.context, text)
            )

    for match in MARKUP_PATTERN.finditer(html):
        add_text(match.start())
        position = match.end()
        if match["name"]:
            name = match["name"].lower()
            slash = match["slash"]
            context = (
                open_elements.close(name)
                if slash
                else open_elements.open(name, match["attributes"])
            )
            kind = f"<{slash}{name if name in BLOCK_TAGS else 'inline'}"
            tokens.append(
                Token(kind, match.start(), 1, context, "", name in BLOCK_TAGS)
            )
    add_text(len(html))
    return tokens


def _decode_char_refs(text: str) -> str:
    """Decode character references. Overlong numbers are truncated first, since ``int`` rejects thousands of digits."""
    return unescape(
        re.sub(r"&#0*(\d{1,8})\d*", r"&#\1", text) if "&#" in text else text
    )


class _OpenElementStack:
    def __init__(self):
        self._stack = [("", Context())]
        self._depths = Counter()
        self._sections = 0

    @property
    def context(self) -> Context:
        return self._stack[-1][1]

    def open(self, name: str, attributes: str) -> Context:
        if name in BLOCK_TAGS and name != "br":
            self.close("p")
        if name in ("a", "li", "dd", "dt", "td", "th") and self._stack[-1][0] == name:
            self.close(name)
        context = self._within(name, attributes)
        if name not in VOID_TAGS and not re.search(
            r"""(?:^|[\s"'])/\Z""", attributes[-2:]
        ):
            self._stack.append((name, context))
            self._depths[name] += 1
        return context

    def close(self, name: str) -> Context:
        context, depth = self.context, self._depths[name]
        while depth and self._depths[name] == depth:
            closed_tag, context = self._stack.pop()
            self._depths[closed_tag] -= 1
        return context

    def _within(self, name: str, attributes: str) -> Context:
        context = self.context
        # Some sites wrap the whole page in a form, and an article's own header contains its headline.
        is_headline = (
            name in HEADING_TAGS
            and context.in_article
            and context.furniture == "header"
        )
        if (
            name == "main"
            or is_headline
            or (name == "article" and context.furniture == "form")
        ):
            context = context._replace(furniture="")
        if not context.furniture and (
            boilerplate_label := _get_boilerplate_label(name, attributes)
        ):
            context = context._replace(furniture=boilerplate_label)
        if (
            name in ("article", "main")
            and not context.in_article
            and not context.furniture
        ):
            self._sections += 1
            context = context._replace(
                section=self._sections, in_article=name == "article"
            )
        return context._replace(in_link=True) if name == "a" else context


def _get_boilerplate_label(name: str, attributes: str) -> str:
    if name in BOILERPLATE_TAGS:
        return name
    if not attributes or name in ("html", "body", "main", "h1"):
        return ""
    attribute_values = LAYOUT_CLASS_PATTERN.sub(
        "", " ".join(NAMING_ATTRIBUTE_PATTERN.findall(attributes.lower()))
    )
    return min(
        BOILERPLATE_KEYWORDS.intersection(re.findall("[a-z]+", attribute_values)),
        default="",
    )
