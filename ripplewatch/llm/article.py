"""Main content extraction from a parsed HTML page, given its site's template."""

import re
from collections import Counter
from collections.abc import Container, Iterable
from itertools import accumulate, groupby

from ripplewatch.llm.html_tree import (
    BLOCK_TAGS,
    HEADING_TAGS,
    PROSE_TAGS,
    Element,
    Page,
)

_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer menu nav select svg template".split()
)
# Keywords in class names, ids and roles that commonly indicate boilerplate.
_BOILERPLATE_NAMES = frozenset(
    """ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies footer header masthead menu modal nav navbar
    navigation newsletter notice pager pagination popup promo related replies reply share sidebar
    social sponsor sponsored subscribe widget""".split()
)
# Keywords that only describe an element's position or layout.
_LAYOUT_NAMES = frozenset(
    """area bar block bottom box buttons container global inner item left links list main page
    panel post posts primary right section site slot top unit wrap wrapper""".split()
)
_LIST_CONTAINER_TAGS = frozenset("div dl ol section table ul".split())
_NAME_ATTRIBUTE = re.compile(
    r"""(?:^|\s)(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.IGNORECASE
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_QUOTED = re.compile(r""""[^"]*"|'[^']*'""")
_DISPLAY_NONE = re.compile(r"display\s*:\s*none", re.IGNORECASE)
_MENU_LINK_DENSITY = 0.75
_NAMED_MENU_LINK_DENSITY = 0.5
_CONTENT_RUN_CHARS = 40


def _find_boilerplate_names(element: Element) -> list[set[str]]:
    """Return the word set of each class, id or role that contains a boilerplate keyword."""
    names = " ".join(_NAME_ATTRIBUTE.findall(element.attributes)).split()
    word_sets = ({word.lower() for word in _NAME_WORD.findall(name)} for name in names)
    return [words for words in word_sets if words & _BOILERPLATE_NAMES]


class Article:
    """Extracts a page's main text after removing boilerplate and template subtrees."""

    def __init__(self, html: str):
        self._page = page = Page(html)
        self._all = list(accumulate(page.sizes, initial=0))
        link_sizes = (
            size * in_link
            for size, in_link in zip(page.sizes, page.in_link, strict=True)
        )
        self._linked = list(accumulate(link_sizes, initial=0))
        self._furniture = {
            element for element in page.elements if self._is_furniture(element)
        }

    def _is_bulk(self, element: Element) -> bool:
        return 2 * (self._all[element.stop] - self._all[element.first]) > self._all[-1]

    def _is_furniture(self, element: Element) -> bool:
        """Return whether the markup alone identifies the element as boilerplate.

        Ads and comments do not repeat across pages, so template detection misses them.

        A class, id or role counts only on a non-heading block, and only if the whole name indicates
        boilerplate (``ad-slot`` does, ``social-impact`` does not). A partial match also requires
        high link density.
        """
        tag, attributes = element.tag, element.attributes
        if tag in ("", "html", "body") or element.has_main:
            return False
        if tag in _BOILERPLATE_TAGS:
            return True
        if tag == "form":
            return not (
                self._is_bulk(element) and (element.has_headline or element.has_article)
            )
        is_candidate, names = tag == "header", []
        if attributes and not is_candidate:
            if _DISPLAY_NONE.search(attributes):
                return True
            if "hidden" in _QUOTED.sub("", attributes).replace("=", " ").split():
                return True
            if tag in BLOCK_TAGS and tag not in HEADING_TAGS:
                names = _find_boilerplate_names(element)
                is_candidate = any(
                    words - _BOILERPLATE_NAMES <= _LAYOUT_NAMES for words in names
                )
        if is_candidate:
            is_main_content = (
                element.in_article or element.has_article or self._is_bulk(element)
            )
            return not (element.has_headline and is_main_content)
        if names or (tag in _LIST_CONTAINER_TAGS and element.n_links > 1):
            size = self._all[element.stop] - self._all[element.first]
            link_size = self._linked[element.stop] - self._linked[element.first]
            has_content = element.has_headline or element.has_article
            max_link_density = _NAMED_MENU_LINK_DENSITY if names else _MENU_LINK_DENSITY
            return link_size > max_link_density * size and not has_content
        return False

    def _subtrees(self) -> list[tuple[int, Element]]:
        """Return (signed 64-bit hash, element) per block. The low bit flags possible content."""
        subtrees = []
        for element in self._page.elements:
            if element.tag in BLOCK_TAGS:
                may_be_content = element not in self._furniture and (
                    element.tag in PROSE_TAGS
                    or element.in_article
                    or element.has_article
                    or element.has_main
                    or element.has_headline
                    or self._is_bulk(element)
                )
                subtrees.append(
                    (((element.digest & ~1) | may_be_content) - 2**63, element)
                )
        return subtrees

    def subtree_hashes(self) -> list[int]:
        return sorted({digest for digest, _ in self._subtrees()})

    def _surviving(self, removed: Iterable[Element]) -> list[bool]:
        deltas = [0] * (len(self._page.runs) + 1)
        for element in removed:
            deltas[element.first] += 1
            deltas[element.stop] -= 1
        return [depth == 0 for depth in accumulate(deltas[:-1])]

    def _container(self, keep_mask: list[bool]) -> Element:
        """Return the ``<article>`` or ``<main>``, else the element enclosing headline and prose."""
        page = self._page
        cum_sizes = list(accumulate(map(int.__mul__, page.sizes, keep_mask), initial=0))
        sizes = {
            e: size
            for e in page.elements
            if (size := cum_sizes[e.stop] - cum_sizes[e.first])
        }
        headline = next((element for element in sizes if element.tag == "h1"), None)
        for tag in ("article", "main"):
            # A small <article> that lacks the page's headline is a teaser, not the main content.
            candidates = [
                element
                for element, size in sizes.items()
                if element.tag == tag
                and (
                    tag == "main"
                    or element.has_headline
                    or not headline
                    or 4 * size > cum_sizes[-1]
                )
            ]
            if candidates:
                return max(
                    candidates,
                    key=lambda element: (element.has_headline, sizes[element]),
                )

        prose_sizes = Counter()
        for element, size in sizes.items():
            if element.tag in PROSE_TAGS and element is not headline:
                prose_sizes[element.parent] += size
        container = max(prose_sizes, key=prose_sizes.get, default=page.elements[-1])
        prose_start = min((element.first for element in prose_sizes), default=0)
        prose_stop = max((element.stop for element in prose_sizes), default=0)

        def covers_article(element: Element) -> bool:
            if headline:
                return element.first <= headline.first < element.stop
            has_most_text = (
                element.tag in ("div", "section") and 2 * sizes[element] > cum_sizes[-1]
            )
            return (
                has_most_text
                and element.first <= prose_start
                and prose_stop <= element.stop
            )

        while container.parent and not covers_article(container):
            container = container.parent
        return container

    def _main_runs(self, removed: Iterable[Element]) -> tuple[Element, list[int]]:
        keep_mask = self._surviving([*self._furniture, *removed])
        container = self._container(keep_mask)
        return container, [
            i for i in range(container.first, container.stop) if keep_mask[i]
        ]

    def story(self) -> str:
        """Return text for matching duplicate pages: long runs only, to skip dates and counters."""
        runs = [self._page.runs[i] for i in self._main_runs([])[1]]
        return "".join([run for run in runs if len(run) >= _CONTENT_RUN_CHARS] or runs)

    def text(self, template_hashes: Container[int] = ()) -> str:
        """Return the main text, excluding subtrees whose hashes are in ``template_hashes``.

        An ``<article>`` made up mostly of repeated blocks is treated as a duplicate page, and those
        blocks are kept.
        """
        page = self._page
        repeated = (
            [pair for pair in self._subtrees() if pair[0] in template_hashes]
            if template_hashes
            else []
        )
        container, runs = self._main_runs(
            e for digest, e in repeated if digest % 2 == 0
        )
        if any(digest % 2 for digest, _ in repeated):
            _, pruned_runs = self._main_runs(element for _, element in repeated)
            size_before, size_after = (
                sum(page.sizes[i] for i in idx) for idx in (runs, pruned_runs)
            )
            removed_blocks = {page.blocks[i] for i in runs} - {
                page.blocks[i] for i in pruned_runs
            }
            is_duplicate = not size_after or (
                2 * size_after < size_before and len(removed_blocks) > 3
            )
            if not (container.tag == "article" and is_duplicate):
                runs = pruned_runs
        blocks = (
            " ".join("".join([page.runs[i] for i in block]).split())
            for _, block in groupby(runs, page.blocks.__getitem__)
        )
        return "\n\n".join(filter(None, blocks))
