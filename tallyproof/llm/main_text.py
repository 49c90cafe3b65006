"""Extract the main text of an HTML page by removing site templates and boilerplate elements."""

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Collection, Iterable
from functools import lru_cache
from itertools import accumulate

from tallyproof.llm.html_page import BLOCK_TAGS, BREAK, HEADING_TAGS, Element, Page

# Tags and class, id or role keywords that identify boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header label menu nav object select svg template video".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle advert adverts advertisement advertising alert banner breadcrumb breadcrumbs complementary
    consent contentinfo cookie cookies copyright dialog foot footer gdpr header login masthead menu menubar modal nav
    navbar navigation newsletter notice pager pagination popup promo recommended related search share sharing side
    sidebar signup social sponsor sponsored subscribe toolbar topbar widget""".split()
)
_COMMENT_WORDS = frozenset(
    "comment commentlist comments discussion disqus replies reply respond responses".split()
)
_PROSE_TAGS = BLOCK_TAGS - _BOILERPLATE_TAGS - {"div", "section", "center"}
_ATTRIBUTE = re.compile(r"""([^\s=]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?""")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Classes such as "has-sidebar" or "tag-social" describe an element's context or topic, not its role.
_DESCRIPTIVE_CLASS = re.compile(r"(?<!\S)(?:has|no|with|tag|category)[-_]\S+")
_WRAPPER_SHARE = 0.95
_MENU_LINKS = 2
_MENU_LINK_SHARE = 0.7


def extract_main_text(
    page: Page,
    fixed_digests: Collection[int] = (),
    rotating_digests: Collection[int] = (),
) -> tuple[str, int]:
    """Return the article text, one block per line, and the number of template subtrees removed.

    ``fixed_digests`` identifies subtrees found on most of the site's pages, which are always removed.
    ``rotating_digests`` identifies subtrees found on fewer pages. These are removed unless they look like article
    content, since one article may quote another.
    """
    pruner = _PagePruner(page)
    content_signatures = (
        {
            _element_signature(element)
            for element in page.elements
            if element.digest not in rotating_digests
        }
        if rotating_digests
        else ()
    )

    def is_template(element: Element) -> bool:
        is_content = (
            element.tag in _PROSE_TAGS
            or _element_signature(element) in content_signatures
        )
        return not (
            is_content
            or pruner.holds(element, "h1", "article", "main")
            or pruner.is_most(element)
        )

    templates = (
        e
        for e in page.elements
        if e.digest in fixed_digests
        or (e.digest in rotating_digests and is_template(e))
    )
    n_removed = pruner.erase(templates)
    pruner.erase(pruner.furniture())
    pruner.erase(pruner.menus())
    blocks = (
        block
        for start, end in pruner.article()
        for block in "".join(pruner.pieces[start:end]).split(BREAK)
    )
    return (
        BREAK.join(
            filter(None, (" ".join(block.split()) for block in blocks if block))
        ),
        n_removed,
    )


class _PagePruner:
    """Removes elements from a page and tracks the remaining text."""

    def __init__(self, page: Page):
        self.pieces = list(page.pieces)
        self._root = page.root
        self._elements = page.elements
        self._starts: dict[str, list[int]] = {
            "h1": [],
            "article": [],
            "main": [],
            "p": [],
        }
        for element in page.elements:
            if (category := _classify_element(element)) in self._starts:
                self._starts[category].append(element.start)
        self._measure()
        self._page_size = self._size(page.root)

    def erase(self, elements: Iterable[Element]) -> int:
        """Remove elements, given in document order, and return the number of outermost elements removed."""
        count = position = 0
        for element in elements:
            if element.start >= position:
                self.pieces[element.start : element.end] = [""] * (
                    element.end - element.start
                )
                count, position = count + 1, element.end
        if count:
            self._measure()
            self._elements = [
                element for element in self._elements if self._size(element)
            ]
        return count

    def holds(self, element: Element, *categories: str) -> bool:
        """Return whether the element or any descendant belongs to one of the given categories."""
        offsets = (self._starts[category] for category in categories)
        return any(
            bisect_left(starts, element.start) < bisect_left(starts, element.end)
            for starts in offsets
        )

    def is_most(self, element: Element) -> bool:
        """Return whether the element contains more than half of the remaining text."""
        return 2 * self._size(element) > self._size(self._root)

    def furniture(self) -> Iterable[Element]:
        """Yield hidden and boilerplate elements, excluding wrappers of the article or its title."""
        article_end = title_end = 0
        for element in self._elements:
            category = _classify_element(element)
            if category in ("article", "main"):
                article_end = max(article_end, element.end)
            elif category == "furniture" and not self._wraps_article(element):
                if element.end <= article_end and self.holds(element, "h1"):
                    title_end = max(title_end, element.end)
                else:
                    yield element
            elif category == "unwanted" or (
                element.end <= title_end and self._is_byline(element)
            ):
                yield element

    def menus(self) -> list[Element]:
        """Return containers with high link density, excluding nested menus from each container's density."""
        link_counts = Counter()
        link_chars = Counter()
        removed_chars = Counter()
        menu_elements = []
        for element in reversed(self._elements):
            if (
                element.tag == "a"
                and "href" in element.attributes.lower()
                and element.parent.tag not in HEADING_TAGS
            ):
                link_counts[element], link_chars[element] = 1, self._size(element)
            if element not in link_counts:
                continue
            is_link_list = (
                element.tag in BLOCK_TAGS and link_counts[element] >= _MENU_LINKS
            )
            is_link_dense = link_chars[element] >= _MENU_LINK_SHARE * (
                self._size(element) - removed_chars[element]
            )
            if (
                is_link_list
                and is_link_dense
                and not self.holds(element, "h1", "article", "main")
            ):
                menu_elements.append(element)
                link_counts[element], link_chars[element], removed_chars[element] = (
                    0,
                    0,
                    self._size(element),
                )
            for counter in (link_counts, link_chars, removed_chars):
                counter[element.parent] += counter[element]
        return menu_elements[::-1]

    def article(self) -> list[tuple[int, int]]:
        """Return the ranges of ``pieces`` marked up as the article, falling back to the densest text range."""
        for category in ("article", "main"):
            candidates = []
            for element in self._elements:
                if _classify_element(element) == category and not (
                    candidates and element.start < candidates[-1].end
                ):
                    candidates.append(element)
            with_title = [
                element for element in candidates if self.holds(element, "h1")
            ]
            if with_title or 4 * sum(map(self._size, candidates)) > self._size(
                self._root
            ):
                return [
                    (element.start, element.end) for element in with_title or candidates
                ]
        return [self._densest()]

    def _densest(self) -> tuple[int, int]:
        """Return the range covering the container with the most paragraph text, similar siblings and the title."""
        blocks = [element for element in self._elements if element.tag in BLOCK_TAGS]
        own_size = {element: self._size(element) for element in (self._root, *blocks)}
        enclosing_block = {self._root: self._root}
        container = {self._root: self._root}
        for element in self._elements:
            enclosing_block[element] = (
                element
                if element.tag in BLOCK_TAGS
                else enclosing_block[element.parent]
            )
            if element.tag in BLOCK_TAGS:
                own_size[enclosing_block[element.parent]] -= self._size(element)
        scores = Counter({self._root: own_size[self._root]})
        for element in blocks:
            is_paragraph = own_size[element] == self._size(element) or (
                element.tag in _PROSE_TAGS and element.tag != "td"
            )
            container[element] = (
                container[enclosing_block[element.parent]] if is_paragraph else element
            )
            scores[container[element]] += own_size[element]

        best = max(scores, key=scores.get)
        titles = [
            element
            for element in blocks
            if element.tag == "h1" and element.start < best.end
        ][-1:]
        for title in titles:
            # Prefer paragraphs in the title's container, even if the comment section below them is longer.
            if container[title] is not self._root and scores[
                container[title]
            ] >= 2 * self._size(title):
                best = container[title]
        siblings = (
            element
            for element in blocks
            if _element_signature(element) == _element_signature(best)
        )
        selected = [
            best,
            *titles,
            *(
                element
                for element in siblings
                if element.attributes or element in scores
            ),
        ]
        return min(element.start for element in selected), max(
            element.end for element in selected
        )

    def _wraps_article(self, element: Element) -> bool:
        has_title = self.holds(element, "h1")
        has_article = self.holds(element, "article")
        if (
            self.holds(element, "main")
            or has_title + has_article + self.is_most(element) >= 2
        ):
            return True
        is_whole_page = self._size(element) >= _WRAPPER_SHARE * self._page_size
        return (
            is_whole_page
            and element.tag in ("div", "form")
            and self.holds(element, "p")
        )

    def _is_byline(self, element: Element) -> bool:
        return (
            element.tag in BLOCK_TAGS
            and element.tag not in HEADING_TAGS
            and not self.holds(element, "h1")
        )

    def _measure(self) -> None:
        self._before = [0, *accumulate(map(len, map(str.strip, self.pieces)))]

    def _size(self, element: Element) -> int:
        return self._before[element.end] - self._before[element.start]


def _element_signature(element: Element) -> tuple:
    return element.parent, element.tag, element.attributes


def _classify_element(element: Element) -> str:
    """Return ``article``, ``main``, ``furniture`` (boilerplate) or ``unwanted`` based on markup, or else the tag."""
    category = element.attributes and _classify_attributes(element.attributes)
    if category and not (category == "furniture" and element.tag in ("h1", "main")):
        return category
    return "furniture" if element.tag in _BOILERPLATE_TAGS else element.tag


@lru_cache(maxsize=1024)
def _classify_attributes(attributes: str) -> str | None:
    values = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    if (
        "hidden" in values
        or values.get("aria-hidden") == "true"
        or _HIDING_STYLE.search(values.get("style", ""))
    ):
        return "unwanted"
    if values.get("role") in ("main", "article"):
        return values["role"]
    names = _DESCRIPTIVE_CLASS.sub(
        "", " ".join(values[name] for name in ("class", "id", "role") if name in values)
    )
    words = {word.lower() for word in re.findall("[A-Z]?[a-z]+|[A-Z]+", names)}
    return (
        "unwanted"
        if words & _COMMENT_WORDS
        else "furniture" if words & _BOILERPLATE_WORDS else None
    )
