"""HTML parser that represents a page as a list of text fragments and the hashed subtrees that span them."""

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape

from xxhash import xxh3_64_intdigest

BREAK = "\n"

# Elements that start a new block of text.
BLOCK_TAGS = frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer
    form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre section summary table tbody td tfoot th
    thead tr ul""".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Tags that have no text of their own or only apply formatting.
_IGNORED_TAGS = frozenset(
    """area b base big body code col em embed font head html i img input link meta param s source strong sub sup
    track u wbr""".split()
)
# Maps a start tag to the open elements it implicitly closes, in addition to <p>.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    **dict.fromkeys(("dd", "dt"), {"dd", "dt"}),
    **dict.fromkeys(("td", "th"), {"td", "th"}),
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(HEADING_TAGS, HEADING_TAGS),
}
_MARKUP = re.compile(
    r"""<(?:
        (script|style|title|textarea|noscript|noframes|iframe)(?=[\s>])(?![^>]*+(?<=/)>) .*? (?:</\1\b[^>]*+>?|\Z)
        | (/?) ([a-z][^\s/>]*+) ((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+) >?
        | !--(?:-?>|.*?(?:--!?>|\Z))
        | [!?/][^>]*+>?
    )""",
    re.VERBOSE | re.DOTALL | re.IGNORECASE | re.ASCII,
)
# Python rejects integer strings with thousands of digits. Eight digits are enough for an out-of-range code point.
_LONG_CHAR_REFERENCE = re.compile(r"&#(?=\d{9})0*(\d{1,8})\d*")


@dataclass(slots=True, eq=False)
class Element:
    """An element spanning ``pieces[start:end]``. ``digest`` hashes its subtree's tags and text and its ancestor tags."""

    tag: str
    attributes: str
    parent: "Element | None"
    start: int
    end: int = 0
    digest: int = 0


class Page:
    """An HTML page parsed in linear time with browser-like error tolerance, skipping scripts, styles and comments.

    ``pieces`` holds decoded text and ``BREAK`` markers. ``elements`` holds the elements with text, in document order.
    """

    def __init__(self, html: str):
        self.pieces: list[str] = []
        self.root = Element("", "", None, 0)
        self._open = [self.root]
        self._open_tags = Counter()
        self._contents = [[]]
        self._started: list[Element] = []
        parts = _MARKUP.split(html.removeprefix("\N{ZERO WIDTH NO-BREAK SPACE}"))
        self._text(parts[0])
        for slash, tag, attributes, text in zip(
            parts[2::5], parts[3::5], parts[4::5], parts[5::5]
        ):
            if tag and (tag := tag.lower()) not in _IGNORED_TAGS:
                if tag in ("br", "hr") or (
                    slash and tag in BLOCK_TAGS and not self._open_tags[tag]
                ):
                    self.pieces.append(BREAK)
                elif slash:
                    self._close(tag)
                elif tag in BLOCK_TAGS or tag == "a" or not attributes.endswith("/"):
                    self._start(tag, attributes)
            if text:
                self._text(text)
        while len(self._open) > 1:
            self._close(self._open[-1].tag)
        self.root.end = len(self.pieces)
        self.elements = [element for element in self._started if element.digest]

    def _text(self, text: str) -> None:
        if "&" in text:
            text = unescape(_LONG_CHAR_REFERENCE.sub(r"&#\1", text))
        self.pieces.append(text := text.replace(BREAK, " "))
        if stripped := text.strip():
            self._contents[-1].append(stripped)

    def _start(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS:
            self._close("p")
            while self._open[-1].tag in _IMPLICITLY_CLOSED_BY.get(tag, ()):
                self._close(self._open[-1].tag)
            self.pieces.append(BREAK)
        elif tag == "a":
            self._close(tag)
        parent = self._open[-1]
        element = Element(
            tag,
            attributes,
            parent,
            len(self.pieces),
            digest=xxh3_64_intdigest(tag, parent.digest),
        )
        self._started.append(element)
        self._open.append(element)
        self._contents.append([])
        self._open_tags[tag] += 1

    def _close(self, tag: str) -> None:
        """Close the innermost open element with this tag, if any, along with its unclosed descendants."""
        while self._open_tags.get(tag):
            element = self._open.pop()
            content = self._contents.pop()
            self._open_tags[element.tag] -= 1
            element.end = len(self.pieces)
            element.digest = (
                xxh3_64_intdigest("\0".join(content), element.digest) >> 1
                if content
                else 0
            )
            if content:
                self._contents[-1].append(hex(element.digest))
            if element.tag in BLOCK_TAGS:
                self.pieces.append(BREAK)
            if element.tag == tag:
                break
