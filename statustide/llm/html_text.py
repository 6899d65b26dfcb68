"""Main-text extraction by tag-path ratios.

Article blocks share a few root-to-leaf tag paths with high text and punctuation density, while menus and notices
score low on both (Wu et al., "Web News Extraction via Path Ratios", CIKM 2013). Each page is processed
independently within its partition, so no shuffle is needed.
"""

import re
from collections import defaultdict
from itertools import accumulate
from math import exp, sqrt

import pyarrow as pa
from pyspark.sql import DataFrame

from statustide.llm.html_blocks import parse_page
from statustide.llm.tag_paths import HEADING_TAGS, Outline, TagPath, outline_page
from statustide.llm.texts import map_texts

THRESHOLD = 0.5
_PUNCTUATION_PATTERN = re.compile("[.,;:!?…。，、！？؟،।]")
_NEIGHBOUR_WEIGHTS = {distance: exp(-(distance**2) / 2) for distance in (1, 2)}
_LIKELY, _UNLIKELY = 5, 0.1
_HALF_LIFE_CHARS = 200
_CHUNK_BYTES = 2**20


def _fused_ratio(path: TagPath) -> float:
    """Return the geometric mean of unlinked text length and punctuation count, normalized by parents and blocks."""
    text_length = sum(block.unlinked for block in path.blocks)
    punct_count = 1 + sum(
        len(_PUNCTUATION_PATTERN.findall(block.text))
        for block in path.blocks
        if block.unlinked
    )
    parent_count = min(path.parent.elements, len(path.blocks)) if path.parent else 1
    return sqrt(text_length * punct_count / (parent_count * len(path.blocks)))


def _compute_path_priors(outline: Outline) -> dict[TagPath, float]:
    """Weight each path by how likely it is to contain the article, given its position in the page.

    Favours paths that are marked up as an article, lie outside forms and record lists, and closely follow the headline.
    """
    offsets = dict(
        zip(
            outline.blocks,
            accumulate((len(block.text) for block in outline.blocks), initial=0),
        )
    )
    headline, priors = outline.headline, {}
    headline_subtree = {outline.blocks[headline].box} if headline else set()
    for path in outline.paths:
        if path.parent in headline_subtree:
            headline_subtree.add(path)
        if path.blocks:
            prior = _LIKELY ** (
                path.article + (path in headline_subtree)
            ) * _UNLIKELY ** (path.form + path.record)
            if headline and path.blocks[0] is not headline:
                headline_distance = (
                    offsets[path.blocks[0]] - offsets[headline] - len(headline.text)
                )
                prior *= (
                    _UNLIKELY
                    if headline_distance < 0
                    else 1 / (1 + headline_distance / _HALF_LIFE_CHARS)
                )
            priors[path] = prior * (_UNLIKELY if path.tag in HEADING_TAGS else 1)
    return priors


def _is_standalone_section(path: TagPath) -> bool:
    """Return whether the path is an independent section: a form, a record list or a top-level container."""
    has_records = path.record or any(child.record for child in path.children.values())
    return (
        path.tag == "form"
        or has_records
        or (path.box is path and not path.parent.parent)
    )


def _smooth_over_tree(
    paths: list[TagPath], ratios: dict[TagPath, float]
) -> dict[TagPath, float]:
    """Propagate each path's ratio to the other paths in its container or enclosing ``<article>``.

    This boosts headings, lists and tables that appear between paragraphs.
    """
    container_ratios = defaultdict(float)
    article_by_path = {None: None}
    for path in paths:
        article_by_path[path] = (
            path if path.tag == "article" else article_by_path[path.parent]
        )
        if path in ratios:
            # Repeated containers that hold text directly act as paragraphs, so use their parent's container.
            container = (
                path.parent.box if path.box is path and path.elements > 1 else path.box
            )
            for target in (container, article_by_path[path] or container):
                container_ratios[target] = max(container_ratios[target], ratios[path])
    smoothed = {paths[0]: container_ratios[paths[0]]}
    for path in paths[1:]:
        smoothed[path] = max(
            container_ratios[path],
            ratios.get(path, 0.0),
            0.0 if _is_standalone_section(path) else smoothed[path.parent],
        )
    return smoothed


def _smooth_over_blocks(scores: list[float]) -> list[float]:
    """Raise each score to at least the lower of the Gaussian-weighted means of its left and right neighbours."""
    padded = [0.0, 0.0, *scores, 0.0, 0.0]
    total_weight = sum(_NEIGHBOUR_WEIGHTS.values())

    def average_neighbours(i: int, direction: int) -> float:
        return (
            sum(
                weight * padded[i + 2 + direction * step]
                for step, weight in _NEIGHBOUR_WEIGHTS.items()
            )
            / total_weight
        )

    return [
        max(score, min(average_neighbours(i, -1), average_neighbours(i, 1)))
        for i, score in enumerate(scores)
    ]


def main_text(html: str, threshold: float = THRESHOLD) -> str:
    """Return the headline and the blocks whose smoothed ratio is at least ``threshold`` times the page's highest.

    Blocks are joined by blank lines. Elements marked up as boilerplate are excluded from scoring.
    """
    outline = outline_page(parse_page(html))
    ratios = {
        path: prior * _fused_ratio(path)
        for path, prior in _compute_path_priors(outline).items()
    }
    if not any(ratios.values()):
        return ""
    best_path = max(ratios, key=ratios.get)
    min_score = threshold * ratios[best_path]
    smoothed = _smooth_over_tree(outline.paths, ratios)
    scores = _smooth_over_blocks([smoothed[path] for path in outline.blocks.values()])

    def is_embedded_boilerplate(path: TagPath) -> bool:
        """Return whether the path is a link list, label or form that should be dropped even inside an article."""
        is_link_list = not ratios[path] and path.tag in ("li", "div", "td", "")
        is_label = (
            path.tag == "div"
            and path.named
            and best_path.tag == "p"
            and ratios[path] < min_score
        )
        is_form = path.form and not (best_path.form and best_path.tag == "p")
        return is_link_list or is_label or is_form

    return "\n\n".join(
        block.text
        for (block, path), score in zip(outline.blocks.items(), scores)
        if block is outline.headline
        or (score >= min_score and not is_embedded_boilerplate(path))
    )


def extract_main_text(
    pages: DataFrame, html_col: str = "html", threshold: float = THRESHOLD
) -> DataFrame:
    """Add a ``text`` column with each page's article text, replacing any existing column of that name.

    Menus, page headers, footers, sidebars, notices, ads, forms, scripts, styles, markup and reader comments are
    removed. Null pages and pages without an article produce an empty string. Only ``html_col`` is read, and
    duplicate rows get the same text.
    """

    def extract_chunk(html_chunk: pa.Array) -> pa.Array:
        return pa.array(
            [main_text(html, threshold) for html in html_chunk.to_pylist()], pa.string()
        )

    return pages.withColumn(
        "text", map_texts(html_col, extract_chunk, "string", _CHUNK_BYTES)
    )
