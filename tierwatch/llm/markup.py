"""Parse a possibly malformed HTML page into block elements and text blocks.

Each tag and text block is hashed to a 63-bit token seeded by its ancestor path, so the same tag or
text under a different DOM path produces a different token.
"""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

from xxhash import xxh3_64_intdigest

# The two lowest bits of a token encode its kind.
OPEN, CLOSE, TEXT = range(3)

CONTAINERS = frozenset(
    "html body main article section div center form table tbody tr td".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Tags, and keywords in class names, ids and ARIA roles, that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "head nav menu header footer aside form dialog button select svg object video audio".split()
)
_BOILERPLATE_NAMES = frozenset(
    """ad ads advert adverts advertisement advertising sponsor sponsored promo banner
    nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar
    header masthead footer contentinfo sidebar complementary widget related recommended
    share sharing social newsletter subscribe signup login search
    cookie cookies consent notice alert popup modal dialog
    comment comments commentlist replies reply respond discussion""".split()
)
_BLOCKS = CONTAINERS | HEADINGS | _BOILERPLATE_TAGS
_BLOCKS |= frozenset(
    """p ul ol li dl dt dd pre blockquote figure figcaption address details summary fieldset
    hgroup thead tfoot th caption""".split()
)
_BREAKS = frozenset(("br", "hr"))
_RAW_TEXT_ENDS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>?|\Z", re.IGNORECASE)
    for tag in (
        "script",
        "style",
        "title",
        "textarea",
        "noscript",
        "iframe",
        "template",
    )
}
# Open elements that each start tag implicitly closes. Any block tag also closes a paragraph.
_IMPLIED_ENDS = {
    "li": ("p", "li"),
    "dt": ("p", "dt", "dd"),
    "dd": ("p", "dt", "dd"),
    "td": ("p", "td", "th"),
    "th": ("p", "td", "th"),
    "tr": ("p", "td", "th", "tr"),
}

_TAG = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)|[!?][^>]*>?
    |(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?)""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME = re.compile(r"""[^\s"']+""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_CONTENT_MODIFIER_PREFIXES = ("has-", "with-", "no-", "tag-", "category-")


@dataclass(slots=True)
class Element:
    """A block element. `role` is its opening token and `is_furniture` flags boilerplate."""

    tag: str
    role: int
    parent: "Element | None"
    is_furniture: bool = False
    unnamed_children: int = 0


@dataclass(slots=True)
class Block:
    """Text between block boundaries, with entities decoded and whitespace collapsed."""

    text: str
    token: int
    element: Element
    is_link: bool


@dataclass
class Page:
    """The elements, text blocks and tokens of a page, each in document order."""

    elements: list[Element]
    blocks: list[Block] = field(default_factory=list)
    tokens: list[int] = field(default_factory=list)


def token_kind(token: int) -> int:
    return token & 3


def self_and_ancestors(element: Element | None) -> list[Element]:
    """Return the element and its ancestors, innermost first."""
    ancestors = []
    while element:
        ancestors.append(element)
        element = element.parent
    return ancestors


def parse_page(html: str) -> Page:
    """Parse an HTML page, inferring missing end tags and ignoring unmatched ones."""
    parser, position = _PageParser(), 0
    while tag := _TAG.search(html, position):
        parser.add_text(html[position : tag.start()])
        position = tag.end()
        tag_name = (tag[2] or "").lower()
        if tag_name in _BLOCKS:
            parser.end_block()
            parser.close(tag_name) if tag[1] else parser.open(tag_name, tag[3])
        elif tag_name == "a":
            parser.in_link = not tag[1] and "href" in tag[3].lower()
        elif tag_name in _BREAKS:
            parser.end_block()
        elif tag_name in _RAW_TEXT_ENDS and not tag[1] and not tag[3].endswith("/"):
            position = _RAW_TEXT_ENDS[tag_name].search(html, position).end()
    parser.add_text(html[position:])
    return parser.finish()


class _PageParser:
    def __init__(self) -> None:
        self.current = Element("", OPEN, None)
        self.page = Page([self.current])
        self.open_tags: Counter[str] = Counter()
        self.pieces: list[str] = []
        self.in_link = self.has_plain_text = False

    def add_text(self, text: str) -> None:
        if text:
            self.pieces.append(unescape(text))
            self.has_plain_text |= not self.in_link and any(
                map(str.isalnum, self.pieces[-1])
            )

    def end_block(self) -> None:
        if self.pieces and (text := " ".join("".join(self.pieces).split())):
            token = _encode_token(text, self.current.role, TEXT)
            is_link = not self.has_plain_text and any(map(str.isalnum, text))
            self.page.blocks.append(Block(text, token, self.current, is_link))
            self.page.tokens.append(token)
        self.pieces, self.has_plain_text = [], False

    def open(self, tag: str, attributes: str) -> None:
        while self.current.tag in _IMPLIED_ENDS.get(tag, ("p", "head")):
            self._close_current()
        name, is_flagged = (
            _parse_attributes(attributes)
            if tag not in ("html", "body")
            else (tag, False)
        )
        if not name and tag in ("div", "td"):
            self.current.unnamed_children += 1
            name = str(self.current.unnamed_children)
        open_token = _encode_token(f"{tag}.{name}", self.current.role, OPEN)
        self.current = Element(
            tag, open_token, self.current, is_flagged or tag in _BOILERPLATE_TAGS
        )
        self.open_tags[tag] += 1
        self.page.elements.append(self.current)
        self.page.tokens.append(open_token)
        if tag == "svg" and attributes.endswith("/"):
            self._close_current()

    def close(self, tag: str) -> None:
        target_depth = self.open_tags[tag] - 1
        while self.open_tags[tag] > target_depth >= 0:
            self._close_current()

    def finish(self) -> Page:
        self.end_block()
        while self.current.parent:
            self._close_current()
        _propagate_boilerplate(self.page.elements)
        return self.page

    def _close_current(self) -> None:
        self.open_tags[self.current.tag] -= 1
        self.page.tokens.append(self.current.role | CLOSE)
        self.current = self.current.parent


def _encode_token(text: str, path_hash: int, kind: int) -> int:
    return xxh3_64_intdigest(text.encode(), path_hash) >> 3 << 2 | kind


def _parse_attributes(attributes: str) -> tuple[str, bool]:
    """Return an element's name without digits, and whether it is hidden or named as boilerplate."""
    if not attributes:
        return "", False
    attrs = {key.lower(): value for key, value in _ATTRIBUTE.findall(attributes)}
    names = _NAME.findall(
        " ".join(attrs.get(key, "") for key in ("class", "id", "role"))
    )
    names = [
        _NAME_WORD.findall(name)
        for name in names
        if not name.startswith(_CONTENT_MODIFIER_PREFIXES)
    ]
    is_hidden = "hidden" in attrs or "display:none" in attrs.get("style", "").replace(
        " ", ""
    )
    has_boilerplate_name = any(
        word.lower() in _BOILERPLATE_NAMES for name in names for word in name
    )
    return "-".join(names[0]) if names else "", is_hidden or has_boilerplate_name


def _propagate_boilerplate(elements: list[Element]) -> None:
    """Clear the boilerplate flag on headline and <main> wrappers, then propagate it to children."""
    headline = next((e for e in reversed(elements) if e.tag == "h1"), None)
    headline_path = self_and_ancestors(headline)
    in_article = any(
        e.tag in ("article", "main") and not e.is_furniture for e in headline_path
    )
    has_single_h1 = sum(e.tag == "h1" for e in elements) == 1
    for element in headline_path:
        is_wrapper = element.tag == "form" or (in_article and element.tag == "header")
        if is_wrapper or (in_article and has_single_h1 and element.tag in CONTAINERS):
            element.is_furniture = False
    for element in self_and_ancestors(
        next((e for e in elements if e.tag == "main"), None)
    ):
        element.is_furniture = False
    for element in elements[1:]:
        element.is_furniture |= element.parent.is_furniture
