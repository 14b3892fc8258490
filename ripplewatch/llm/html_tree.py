"""Parse an HTML page into a list of text runs, with each element spanning a range of them.

The parser is non-recursive and, like a browser, tolerates unclosed and unmatched tags.
"""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

import xxhash

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | frozenset(
    "blockquote caption dd dt figcaption li p pre td th".split()
)
BLOCK_TAGS = PROSE_TAGS | frozenset(
    """address article aside body center details dialog div dl fieldset figure footer form header
    hgroup hr html main menu nav ol section summary table tbody tfoot thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Open elements that each start tag implicitly closes. Every block tag also closes a paragraph.
_IMPLIED_END_TAGS = {
    "li": {"p", "li"},
    "dd": {"p", "dd", "dt"},
    "dt": {"p", "dd", "dt"},
    "td": {"p", "td", "th"},
    "th": {"p", "td", "th"},
    "tr": {"p", "td", "th", "tr"},
}
_MARKUP = re.compile(
    r"""<(?:
        !--(?:-?>|.*?(?:--!?>|\Z))
      | (script|style|title|textarea|noscript|iframe)(?=[\s/>]) .*? (?:</\1\s*>|\Z)
      | (/?)([a-z][^\s/>]*+) ((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+) (?:>|\Z)
      | [!?/][^>]*+(?:>|\Z)
    )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_OVERLONG_CHAR_REFERENCE = re.compile(r"&#[0-9]{32,};?")


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element spanning ``runs[first:stop]``. ``digest`` hashes its path, tags and text."""

    tag: str
    attributes: str
    parent: "Element | None"
    first: int
    path: int = 0
    block: "Element | None" = None
    stop: int = 0
    digest: int = 0
    n_links: int = 0
    in_article: bool = False
    has_headline: bool = False
    has_main: bool = False
    has_article: bool = False
    content: list[str] = field(default_factory=list)


class Page:
    """A parsed HTML page. ``elements`` is in post-order: children before parents, root last.

    Runs with the same id in ``blocks`` belong to the same paragraph.
    """

    def __init__(self, html: str):
        self.runs: list[str] = []
        self.blocks: list[int] = []
        self.sizes: list[int] = []
        self.in_link: list[bool] = []
        self.elements: list[Element] = []
        self._open = Element("", "", None, 0)
        self._open_tags = Counter()
        self._block_no = 0

        text, *parts = _MARKUP.split(html)
        self._add_text(text)
        for is_end_tag, tag, attributes, text in zip(
            *(parts[i::5] for i in (1, 2, 3, 4))
        ):
            if tag:
                tag = tag.lower()
                self._block_no += tag in BLOCK_TAGS
                if not is_end_tag:
                    self._start(tag, attributes)
                elif self._open_tags[tag]:
                    self._end(tag)
            if text:
                self._add_text(text)
        self._end("")

    def _add_text(self, text: str) -> None:
        if "&" in text:
            text = unescape(_OVERLONG_CHAR_REFERENCE.sub("�", text))
        stripped = text.strip()
        self.runs.append(text)
        self.blocks.append(self._block_no)
        self.sizes.append(len(stripped))
        self.in_link.append(self._open_tags["a"] > 0)
        if stripped:
            self._open.content.append(stripped)

    def _start(self, tag: str, attributes: str) -> None:
        is_block = tag in BLOCK_TAGS
        if is_block:
            tags_to_close = _IMPLIED_END_TAGS.get(tag, ("p",))
            while (block := self._open.block or self._open).tag in tags_to_close:
                self._end(block.tag)
        if tag == "br":
            self._add_text(" ")
        elif tag not in _VOID_TAGS and not (
            tag in ("svg", "math") and attributes.endswith("/")
        ):
            parent = self._open
            self._open = element = Element(
                tag, attributes, parent, len(self.runs), parent.path
            )
            element.in_article = parent.in_article or parent.tag == "article"
            if is_block:
                element.path = xxhash.xxh3_64_intdigest(tag.encode(), parent.path)
            else:
                element.block = parent.block or parent
            self._open_tags[tag] += 1

    def _end(self, tag: str) -> None:
        """Close the innermost open element with this tag, along with its open descendants."""
        while True:
            element, parent = self._open, self._open.parent
            name = element.tag
            element.stop = len(self.runs)
            element.n_links += name == "a"
            element.has_headline |= name == "h1"
            element.has_main |= name == "main"
            element.has_article |= name == "article"
            if element.content or not parent:
                content = "\0".join(element.content).encode()
                element.digest = xxhash.xxh3_64_intdigest(content, element.path)
                self.elements.append(element)
            if element.content and parent:
                parent.content.append(f"<{name} {element.digest}>")
                parent.n_links += element.n_links
                parent.has_headline |= element.has_headline
                parent.has_main |= element.has_main
                parent.has_article |= element.has_article
            self._open = parent
            self._open_tags[name] -= 1
            if name == tag:
                return
