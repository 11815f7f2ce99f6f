"""HTML segmentation into leaf blocks: the runs of visible text between block-level tags."""

import math
import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from html.parser import HTMLParser
from typing import NamedTuple

# Block-level elements, void elements, and elements whose content is not visible text.
BLOCK_TAGS = frozenset(
    """address article aside blockquote button caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr label legend li main menu nav
    ol p pre search section summary table tbody td tfoot th thead tr ul""".split()
)
VOID_TAGS = frozenset(["hr"])
NON_CONTENT_TAGS = frozenset(
    "iframe noscript script select style svg template textarea title".split()
)

# Semantic elements that identify a region of the page.
LANDMARK_TAGS = frozenset("article aside dialog footer form header main nav".split())

# Open elements that a start tag implicitly closes, innermost first. Any block tag closes a <p>.
IMPLIED_END_TAGS = {
    "li": ["li"],
    "dt": ["dt", "dd"],
    "dd": ["dt", "dd"],
    "td": ["td", "th"],
    "th": ["td", "th"],
    "tr": ["td", "th", "tr"],
}

_NAMING_ATTRIBUTES = frozenset(["class", "id", "role", "itemprop", "aria-label"])
_NAME_TOKEN_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# References this long can exceed Python's integer parsing limit and are invalid code points anyway.
_OVERSIZED_CHARREF_PATTERN = re.compile("&#[0-9]{4000,};?")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


class BlockFeatures(NamedTuple):
    """Numeric features of a block and its position in the page, scaled to roughly [0, 1]."""

    length: float
    link_share: float
    ends_sentence: bool
    repeats_title: bool
    position: float
    levels_left: float
    levels_entered: float
    own_share: float
    siblings_share: float
    parent_share: float


class Block(NamedTuple):
    """A leaf text block. ``path`` holds the tags and name tokens of its enclosing elements."""

    text: str
    path: frozenset[str]
    shape: BlockFeatures


def page_blocks(html: str) -> list[Block]:
    """Return leaf blocks in page order, with character references decoded and whitespace collapsed.

    Malformed markup is parsed on a best-effort basis: unmatched end tags are ignored, and unclosed
    elements are closed with their parent or at the end of the page.
    """
    parser = _LeafParser()
    parser.feed(_OVERSIZED_CHARREF_PATTERN.sub("\N{REPLACEMENT CHARACTER}", html))
    parser.close()
    leaves = parser.leaves
    title = " ".join("".join(parser.title).split())
    page_chars = parser.root.chars + 1
    blocks = []
    for index, (
        text,
        link_density,
        element,
        levels_exited,
        levels_entered,
    ) in enumerate(leaves):
        parent = element.parent or element
        features = BlockFeatures(
            length=math.log(min(len(text), 2000)) / 4,
            link_share=link_density,
            ends_sentence=text[-1] in ".!?",
            repeats_title=text in title,
            position=index / len(leaves),
            levels_left=min(levels_exited, 4) / 2,
            levels_entered=min(levels_entered, 4) / 2,
            own_share=element.chars / page_chars,
            siblings_share=parent.child_chars / page_chars,
            parent_share=parent.chars / page_chars,
        )
        blocks.append(Block(text, element.path.marks, features))
    return blocks


class _ElementPath(NamedTuple):
    """Tag and name tokens along the path to an element.

    ``outer`` covers the whole path, ``nearest`` covers the nearest named element, and ``marks``
    combines both with the element's own tag.
    """

    outer: frozenset[str] = frozenset()
    nearest: frozenset[str] = frozenset()
    marks: frozenset[str] = frozenset()


@lru_cache(maxsize=4096)
def _descend(path: _ElementPath, tag: str, names: str) -> _ElementPath:
    tokens = {tag, *(f".{part.lower()}" for part in _NAME_TOKEN_PATTERN.findall(names))}
    is_named = len(tokens) > 1 or tag in LANDMARK_TAGS
    path_tokens = path.outer | tokens
    nearest_tokens = (
        frozenset(f"nearest {token}" for token in tokens) if is_named else path.nearest
    )
    return _ElementPath(
        path_tokens, nearest_tokens, path_tokens | nearest_tokens | {f"leaf {tag}"}
    )


@dataclass(slots=True)
class _Element:
    """An element with non-link character counts for its subtree and its children's direct text."""

    tag: str
    path: _ElementPath
    parent: "_Element | None"
    depth: int
    chars: float = 0
    child_chars: float = 0


class _LeafParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.root = self._element = _Element("", _ElementPath(), None, 0)
        self.leaves: list[tuple[str, float, _Element, int, int]] = []
        self.title: list[str] = []
        self._open = Counter()
        self._unshown: list[str] = []
        self._parts: list[str] = []
        self._link_depth: int | None = None
        self._linked = self._last_depth = self._least_depth = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in NON_CONTENT_TAGS:
            self._unshown.append(tag)
        elif self._unshown:
            return
        elif tag in BLOCK_TAGS:
            self._end_leaf()
            for implied_end_tag in "p", *IMPLIED_END_TAGS.get(tag, ()):
                if self._element.tag == implied_end_tag:
                    self._leave()
            if tag not in VOID_TAGS:
                parent = self._element
                path = _descend(parent.path, tag, _extract_name_tokens(attrs))
                self._element = _Element(tag, path, parent, parent.depth + 1)
                self._open[tag] += 1
        elif tag == "a" and any(name == "href" for name, _ in attrs):
            self._link_depth = self._element.depth
        elif tag == "br":
            self._parts.append(" ")

    def handle_endtag(self, tag: str) -> None:
        if self._unshown:
            while tag in self._unshown and self._unshown.pop() != tag:
                continue
        elif tag in BLOCK_TAGS:
            self._end_leaf()
            while self._open[tag] and self._leave() != tag:
                continue
        elif tag == "a":
            self._link_depth = None

    def handle_data(self, data: str) -> None:
        if not self._unshown:
            self._parts.append(data)
            if self._link_depth is not None:
                self._linked += len(data)
        elif self._unshown == ["title"]:
            self.title.append(data)

    def parse_html_declaration(self, i: int) -> int:
        """Skip ``<![...>`` as browsers do. The base class raises on unknown section types."""
        if self.rawdata.startswith("<![", i):
            return self.parse_bogus_comment(i)
        return super().parse_html_declaration(i)

    def close(self) -> None:
        # Discard a tag or comment truncated at the end of input so it is not emitted as text.
        if re.match("<[A-Za-z/!?]", self.rawdata):
            self.rawdata = ""
        super().close()
        self._end_leaf()
        while self._element.parent:
            self._leave()

    def _leave(self) -> str:
        closed_element, self._element = self._element, self._element.parent
        self._element.chars += closed_element.chars
        self._open[closed_element.tag] -= 1
        self._least_depth = min(self._least_depth, self._element.depth)
        if self._link_depth == closed_element.depth:
            self._link_depth = None
        return closed_element.tag

    def _end_leaf(self) -> None:
        if not self._parts:
            return
        if text := " ".join("".join(self._parts).split()):
            element = self._element
            link_density = min(1.0, self._linked / len(text))
            levels_exited = self._last_depth - self._least_depth
            levels_entered = element.depth - self._least_depth
            self.leaves.append(
                (text, link_density, element, levels_exited, levels_entered)
            )
            self._last_depth = self._least_depth = element.depth
            element.chars += len(text) * (1 - link_density)
            (element.parent or element).child_chars += len(text) * (1 - link_density)
        self._parts, self._linked = [], 0


def _extract_name_tokens(attributes: list[tuple[str, str | None]]) -> str:
    names = [
        value for name, value in attributes if value and name in _NAMING_ATTRIBUTES
    ]
    for name, value in attributes:
        if (
            name == "hidden"
            or name == "style"
            and _HIDDEN_STYLE_PATTERN.search(value or "")
        ):
            names.append("hidden")
    return " ".join(names)
