"""Main-content extraction from web pages using tag-path ratios (adapted from Wu et al., 2013).

An article's paragraphs share a tag path with high text and punctuation counts, both in total and per block:

1. Sum the non-link text length and the punctuation count for each path.
2. Score each path by the geometric mean of both totals and their per-block averages.
3. Smooth the scores over the path tree. Scores propagate without decay within a region or article, which raises
   headings and lists to the level of adjacent paragraphs, and decay at each region boundary.
4. Classify paths with at least half the highest smoothed score as content. A lower cutoff applies between the first
   and last content blocks, so that a short section in its own region is not dropped.

Scores are also weighted by semantic markup. Boilerplate such as menus and comments, which often looks like prose,
gets zero weight, while paths inside an article or next to the title get more. Pages without semantic markup are
scored on the ratios alone.
"""

import math
import re
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame

from paymart.llm.columns import sanitized_text
from paymart.llm.tag_paths import HEADINGS, Block, TagPath, parse_blocks
from paymart.llm.workers import make_arrow_udf

THRESHOLD = 0.5

_BORDER_FACTOR = 0.6
_ENCLOSED_THRESHOLD = 0.4
_TITLE_WEIGHT = 3.0
_OUTSIDE_ARTICLE_WEIGHT = 0.01
_MAX_LINK_SHARE = 0.7
_PUNCTUATION = re.compile("[.,;:!?…、。，；：！？،؟।]")


def with_main_text(
    pages: DataFrame,
    html_column: str = "html",
    output: str = "text",
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Add a column with the result of `extract_main_text` on each full page.

    Null, empty and content-free pages yield an empty string. Rows are processed independently without a shuffle, so
    duplicate rows get the same result and empty input gives empty output. Other columns are preserved; an existing
    column named `output` is overwritten.
    """

    def extract(batch: pa.Array) -> pa.Array:
        return pa.array(
            [extract_main_text(html.as_py(), threshold) for html in batch], pa.string()
        )

    return pages.withColumn(
        output,
        make_arrow_udf(pages.sparkSession, extract, pa.string())(
            sanitized_text(html_column)
        ),
    )


def extract_main_text(html: str, threshold: float = THRESHOLD) -> str:
    """Return a page's content blocks in document order, separated by blank lines. Tied paths are all included."""
    blocks, paths = parse_blocks(html)
    weights = _markup_weights(blocks, paths)
    scores = _smooth_scores(
        {path: weights[path] * score for path, score in _fused_ratios(blocks).items()},
        paths,
    )
    candidates = {
        i: scores[block.path] for i, block in enumerate(blocks) if weights[block.path]
    }
    cutoff = threshold * max(candidates.values(), default=0)
    above_cutoff = [i for i, score in candidates.items() if score >= cutoff > 0]
    if not above_cutoff:
        return ""
    selected = [
        i
        for i in range(above_cutoff[0], above_cutoff[-1] + 1)
        if candidates.get(i, 0) >= _ENCLOSED_THRESHOLD * cutoff
    ]
    if selected[0] - 1 in candidates and _is_title_of(
        blocks[selected[0] - 1], blocks[selected[0]]
    ):
        selected.insert(0, selected[0] - 1)
    next_idx = selected[-1] + 1
    if (
        next_idx < len(blocks)
        and next_idx not in candidates
        and _is_caption_of(blocks[next_idx - 1], blocks[next_idx])
    ):
        selected.pop()
    return "\n\n".join(blocks[i].text for i in selected)


def _is_title_of(block: Block, first_block: Block) -> bool:
    """Check whether the block preceding the content is its missing title. A linked h1 is treated as the site name."""
    return (
        block.path.tag == "h1"
        and not block.linked
        and first_block.path.tag not in HEADINGS
    )


def _is_caption_of(last_block: Block, boilerplate: Block) -> bool:
    """Check whether the last content block is a heading for the boilerplate that follows, such as "Read more"."""
    return last_block.path.tag in HEADINGS - {
        "h1"
    } and last_block.path.parent in _with_ancestors({boilerplate.path})


def _fused_ratios(blocks: Sequence[Block]) -> dict[TagPath, float]:
    block_counts = Counter()
    lengths = Counter()
    punct_counts = Counter()
    for block in blocks:
        block_counts[block.path] += 1
        lengths[block.path] += len(block.text) - block.linked
        punct_counts[block.path] += len(_PUNCTUATION.findall(block.text))
    return {
        path: (
            lengths[path]
            * (lengths[path] / count)
            * (1 + punct_counts[path])
            * (1 + punct_counts[path] / count)
        )
        ** 0.25
        for path, count in block_counts.items()
    }


def _smooth_scores(
    scores: Mapping[TagPath, float], paths: Sequence[TagPath]
) -> dict[TagPath, float]:
    """Aggregate scores bottom-up, then propagate them top-down, keeping the larger of the own and inherited scores.

    Scores combine as a root sum of squares, consistent with how blocks combine within a path.
    """
    in_article = _with_descendants(
        {path for path in paths if path.tag == "article"}, paths
    )
    decay = {
        path: (
            _BORDER_FACTOR if path.is_region and path.parent not in in_article else 1.0
        )
        for path in paths
    }
    smoothed = {path: scores.get(path, 0.0) for path in paths}
    for path in reversed(paths[1:]):
        num_boundaries = 2 if path.tag in ("article", "main") else 1
        smoothed[path.parent] = math.hypot(
            smoothed[path.parent], smoothed[path] * decay[path] ** num_boundaries
        )
    for path in paths[1:]:
        smoothed[path] = max(smoothed[path], smoothed[path.parent] * decay[path])
    return smoothed


def _markup_weights(
    blocks: Sequence[Block], paths: Sequence[TagPath]
) -> dict[TagPath, float]:
    """Compute a score multiplier for each path from the page's semantic markup."""
    excluded = _find_boilerplate(blocks, paths)
    text_paths = _with_ancestors(
        {block.path for block in blocks if len(block.text) > block.linked} - excluded
    )
    in_article = _with_descendants(
        _find_main_articles(text_paths)
        or _filter_by_tag(text_paths, "main")
        or {paths[0]},
        paths,
    )
    near_title = _with_descendants(
        {path.parent for path in _filter_by_tag(text_paths, "h1")}, paths
    )
    return {
        path: (path not in excluded)
        * (1 if path in in_article else _OUTSIDE_ARTICLE_WEIGHT)
        * (_TITLE_WEIGHT if path in near_title else 1)
        for path in paths
    }


def _find_main_articles(paths: set[TagPath]) -> set[TagPath]:
    """Find the main articles. On a page with a title and multiple articles, untitled ones are teasers or comments."""
    articles = _filter_by_tag(paths, "article")
    title_ancestors = _with_ancestors(_filter_by_tag(paths, "h1"))
    if title_ancestors and sum(path.elements for path in articles) > 1:
        return articles & title_ancestors
    return articles


def _find_boilerplate(
    blocks: Sequence[Block], paths: Sequence[TagPath]
) -> set[TagPath]:
    """Find paths that are within elements marked as boilerplate or have a high link density."""
    lengths, link_lengths = Counter(), Counter()
    for block in blocks:
        lengths[block.path] += len(block.text)
        link_lengths[block.path] += block.linked
    link_lists = {
        path for path in lengths if link_lengths[path] > _MAX_LINK_SHARE * lengths[path]
    }
    link_lists -= _filter_by_tag(paths, *HEADINGS)

    prose_lengths = lengths - link_lengths
    flagged = {path for path in paths if path.is_furniture}
    flagged -= _find_content_wrappers(flagged, prose_lengths, paths)
    # An article's own header contains its title.
    in_article = _with_descendants(_filter_by_tag(paths, "article", "main"), paths)
    article_headers = {
        path
        for path in flagged
        if path.is_article_header or (path.is_header and path in in_article)
    }
    in_header = {
        path
        for path in _with_descendants(article_headers, paths)
        if path.tag not in HEADINGS
    }
    return (
        _with_descendants(
            (flagged - article_headers) | _find_comment_articles(prose_lengths, paths),
            paths,
        )
        | in_header
        | link_lists
    )


def _find_content_wrappers(
    flagged: set[TagPath], prose_lengths: Counter[TagPath], paths: Sequence[TagPath]
) -> set[TagPath]:
    """Find paths that wrap the content, even if flagged as boilerplate.

    A wrapper contains either the main region, or a title and more non-link text than the rest of the page.
    """
    in_boilerplate = _with_descendants(flagged, paths)
    title_ancestors = _with_ancestors(_filter_by_tag(paths, "h1"))
    outside_length = sum(
        length for path, length in prose_lengths.items() if path not in in_boilerplate
    )
    wrappers = _with_ancestors(_filter_by_tag(paths, "main"))
    subtree_lengths = prose_lengths.copy()
    for path in reversed(paths[1:]):
        if (
            path in title_ancestors
            and path.may_wrap
            and subtree_lengths[path] > outside_length
        ):
            wrappers.add(path)
        if path in wrappers or path not in flagged:
            subtree_lengths[path.parent] += subtree_lengths[path]
    return wrappers


def _find_comment_articles(
    prose_lengths: Counter[TagPath], paths: Sequence[TagPath]
) -> set[TagPath]:
    """Find repeated articles nested in one with its own paragraphs, the HTML convention for reader comments."""
    articles = _filter_by_tag(paths, "article")
    in_article = _with_descendants(articles, paths)
    nested = {
        path for path in articles if path.elements > 1 and path.parent in in_article
    }
    in_outer_article = _with_descendants(
        articles
        & _with_ancestors(
            _filter_by_tag(prose_lengths, "p") - _with_descendants(nested, paths)
        ),
        paths,
    )
    return {path for path in nested if path.parent in in_outer_article}


def _filter_by_tag(paths: Iterable[TagPath], *tags: str) -> set[TagPath]:
    return {path for path in paths if path.tag in tags}


def _with_descendants(roots: set[TagPath], paths: Sequence[TagPath]) -> set[TagPath]:
    """Return `roots` and all their descendants."""
    visited = set(roots)
    visited.update(path for path in paths if path.parent in visited)
    return visited


def _with_ancestors(leaves: set[TagPath]) -> set[TagPath]:
    """Return `leaves` and all their ancestors."""
    visited = set()
    for path in leaves:
        while path is not None and path not in visited:
            visited.add(path)
            path = path.parent
    return visited
