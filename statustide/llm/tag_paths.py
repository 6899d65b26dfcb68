"""Group a page's text blocks by root-to-leaf tag path, excluding elements marked as boilerplate."""

from collections import Counter
from dataclasses import dataclass, field

from statustide.llm.html_blocks import Block, Element, Page, Role

HEADING_TAGS = ("h1", "h2", "h3")
_CONTAINER_TAGS = frozenset({"", "article", "div", "form", "main", "section", "td"})
_RECORD_TAGS = frozenset({"article", "div", "li"})
_MAX_BYLINE_LENGTH = 60
_MIN_HEADLINE_WORDS = 3
_OPENING_BLOCKS, _LEAST_OPENING = 3, 100


@dataclass(eq=False, slots=True)
class TagPath:
    """Elements that share a sequence of tags and names from the root, and the blocks they directly contain.

    ``box`` is the nearest layout container, which may be this path. ``article``, ``form`` and ``record`` indicate
    whether the path is inside an element marked as the article, a form, or a list of entries with bylines.
    """

    tag: str
    named: bool = False
    parent: "TagPath | None" = None
    box: "TagPath | None" = None
    article: bool = False
    form: bool = False
    record: bool = False
    elements: int = 0
    blocks: list[Block] = field(default_factory=list)
    children: dict[tuple, "TagPath"] = field(default_factory=dict)


@dataclass(frozen=True)
class Outline:
    """Candidate ``blocks`` in page order with their paths, all ``paths`` (parents first), and the ``headline``."""

    blocks: dict[Block, TagPath]
    paths: list[TagPath]
    headline: Block | None


def _find_boilerplate(page: Page) -> set[Element]:
    """Return the elements marked as boilerplate, along with their descendants.

    A container with an ``h1`` and most of the page's text is a layout wrapper, even if its name suggests a sidebar.
    """
    text_lengths = Counter()
    contains_h1 = {block.element for block in page.blocks if block.element.tag == "h1"}
    for block in page.blocks:
        text_lengths[block.element] += block.unlinked
    for element in reversed(page.elements[1:]):
        text_lengths[element.parent] += text_lengths[element]
        if element in contains_h1:
            contains_h1.add(element.parent)

    boilerplate, in_article = set(), set()
    for element in page.elements[1:]:
        if element.role is Role.ARTICLE or element.parent in in_article:
            in_article.add(element)
        is_wrapper = (
            element.tag in _CONTAINER_TAGS
            and element in contains_h1
            and 2 * text_lengths[element] > text_lengths[page.elements[0]]
        )
        if (
            element.role is Role.HIDDEN
            or (element.role is Role.FURNITURE and not is_wrapper)
            or (
                element.role is Role.HEADER
                and element not in in_article
                and not is_wrapper
            )
            or (element.parent in boilerplate and element.tag != "main")
        ):
            boilerplate.add(element)
    return boilerplate


def _find_headline(blocks: list[Block], title: str) -> Block | None:
    """Return the longest multi-word heading found in the page title, or else the first ``h1`` followed by body text.

    The site name also appears in the title, but it is usually short and followed by a menu.
    """
    headings = {
        index: block
        for index, block in enumerate(blocks)
        if block.element.tag in HEADING_TAGS
    }
    candidates = (
        block
        for block in headings.values()
        if len(block.text.split()) >= _MIN_HEADLINE_WORDS
    )
    if title_matches := [block for block in candidates if block.text in title]:
        return max(title_matches, key=lambda block: len(block.text))
    for index, heading in headings.items():
        opening_length = sum(
            block.unlinked for block in blocks[index + 1 : index + 1 + _OPENING_BLOCKS]
        )
        if heading.element.tag == "h1" and opening_length >= _LEAST_OPENING:
            return heading
    return None


def _find_content_ancestors(
    blocks: list[Block], headline: Block | None
) -> set[Element]:
    """Return the ancestors of the headline or, if there is none, of the sibling elements with the most text."""
    text_lengths = Counter()
    for block in blocks:
        text_lengths[block.element.parent] += block.unlinked
    ancestors = set()
    element = (
        headline.element.parent
        if headline
        else max(text_lengths, key=text_lengths.get, default=None)
    )
    while element:
        ancestors.add(element)
        element = element.parent
    return ancestors


def _is_record(path: TagPath) -> bool:
    """Return whether the path looks like comments or teasers: repeated elements, each with text and a short byline."""
    if path.tag not in _RECORD_TAGS or path.elements < 2:
        return False
    text_paths = [
        text_path for text_path in (path, *path.children.values()) if text_path.blocks
    ]
    return len(text_paths) > 1 and any(
        text_path.tag not in HEADING_TAGS
        and len(text_path.blocks) == path.elements
        and all(len(block.text) <= _MAX_BYLINE_LENGTH for block in text_path.blocks)
        for text_path in text_paths
    )


def outline_page(page: Page) -> Outline:
    """Group the page's blocks by tag path.

    Unnamed ancestors of the headline get their own paths, which distinguishes layout columns that have no names.
    """
    boilerplate = _find_boilerplate(page)
    blocks = [block for block in page.blocks if block.element not in boilerplate]
    headline = _find_headline(blocks, page.title)
    content_ancestors = _find_content_ancestors(blocks, headline)

    root = TagPath("", elements=1)
    root.box = root
    paths = [root]
    path_by_element = {page.elements[0]: root}
    for element in page.elements[1:]:
        parent = path_by_element[element.parent]
        child_key = (
            element.tag,
            element.name,
            element in content_ancestors and not element.name,
        )
        if child_key not in parent.children:
            path = parent.children[child_key] = TagPath(
                element.tag, bool(element.name), parent
            )
            path.box = path if element.tag in _CONTAINER_TAGS else parent.box
            path.article = parent.article or element.role is Role.ARTICLE
            # Some sites wrap the whole page in a form.
            path.form = (parent.form or element.tag == "form") and not (
                headline and element in content_ancestors
            )
            paths.append(path)
        path_by_element[element] = parent.children[child_key]
        path_by_element[element].elements += 1
    for block in blocks:
        path_by_element[block.element].blocks.append(block)
    for path in paths[1:]:
        path.record = path.parent.record or _is_record(path)
    return Outline(
        {block: path_by_element[block.element] for block in blocks}, paths, headline
    )
