"""Extract the main text of web pages using the line-block distribution algorithm (Chen, 2010).

Once markup is stripped, an article is a run of long, closely spaced lines, while the surrounding
text is short, link-heavy, or separated by the blank lines left by layout tags. Text density is
computed by summing text length over a sliding window of lines. The article starts where the
density rises sharply and ends where it drops to zero.
"""

import re
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from cradlewatch.llm.batches import slice_batches
from cradlewatch.llm.columns import text_or_empty
from cradlewatch.llm.markup import Line, extract_text_lines

# Score multipliers used when selecting the article: one for a region containing an h1, and one
# for a region containing the headline that matches the page title.
_TITLE_BONUS = 3
_HEADLINE_BONUS = 8

# Headings that start a comments section, in English, German, Spanish and French.
_COMMENTS_HEADING = re.compile(
    r"(?:\d+ )?(?:(?:reader )?comments?|kommentare?|comentarios?|commentaires?)(?: \(\d+\))?:?"
    r"|\d+ (?:replies|responses)|leave a (?:comment|reply)",
    re.IGNORECASE,
)


class _DenseRegion(NamedTuple):
    """An inclusive range of lines with high text density, and their total weight."""

    first: int
    last: int
    weight: int


def extract_main_text(
    pages: DataFrame, window: int = 2, threshold_chars: int = 80
) -> DataFrame:
    """Return ``page_id``, ``url`` and ``text`` (newline-joined article blocks) for each row.

    A region is dense if ``window`` lines contain at least ``threshold_chars`` characters. If no
    window does, the page's peak density is the threshold. Null or empty ``html``, or a page with
    only boilerplate, yields empty text. Each page is processed independently and in full, with no
    shuffle, so duplicate rows and null IDs or URLs pass through. Ties go to the first region.
    """
    if window < 1:
        raise ValueError("The window needs at least one line")

    def extract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            texts = [
                main_text(page, window, threshold_chars)
                for page in batch["text"].to_pylist()
            ]
            yield batch.set_column(2, "text", pa.array(texts, batch["text"].type))

    html_df = pages.select("page_id", "url", text_or_empty("html").alias("text"))
    return html_df.mapInArrow(extract_partition, html_df.schema)


def main_text(page: str, window: int = 2, threshold_chars: int = 80) -> str:
    """Extract the main text from a single HTML page."""
    lines = _truncate_at_comments(
        _restrict_to_declared_content(extract_text_lines(page)), threshold_chars
    )
    padded_lines: list[Line | None] = []
    for prev_line, line in zip([None, *lines], lines, strict=False):
        within_article = (
            prev_line and line.article and line.article == prev_line.article
        )
        padded_lines += [None] * (0 if within_article else min(line.gap, window)) + [
            line
        ]
    regions = _find_dense_regions(
        [_line_weight(line) for line in padded_lines], window, threshold_chars
    )
    if not regions:
        return ""

    def get_lines(region: _DenseRegion) -> list[Line]:
        return [
            line
            for line in padded_lines[region.first : region.last + 1]
            if _line_weight(line)
        ]

    def score_region(region: _DenseRegion) -> int:
        return region.weight * (
            max(map(_heading_bonus, get_lines(region)))
            if region.first < region.last
            else 1
        )

    # Figures and ads can split an article. A region continues it if it is in the same container,
    # or is long enough and in a sibling container with the same tag and class.
    def continues_article(region: _DenseRegion) -> bool:
        is_long = 2 * region.weight > best.weight
        return any(
            _box(x) in containers or (is_long and x.kin in sibling_groups)
            for x in get_lines(region)
        )

    best = max(regions, key=score_region)
    containers = {_box(line) for line in get_lines(best)}
    sibling_groups = {line.kin for line in get_lines(best)}
    article_regions = list(filter(continues_article, regions))
    first = article_regions[0].first
    last = article_regions[-1].last
    while first > 0 and _belongs_to_article(
        padded_lines[first - 1], containers, leads=True
    ):
        first -= 1
    while last + 1 < len(padded_lines) and _belongs_to_article(
        padded_lines[last + 1], containers, leads=False
    ):
        last += 1
    article_lines = filter(None, padded_lines[first : last + 1])
    # Keep sentences in the article's containers even if they are almost entirely link text.
    return "\n".join(
        x.text
        for x in article_lines
        if _line_weight(x) or (x.is_sentence and _box(x) in containers)
    )


def _restrict_to_declared_content(lines: list[Line]) -> list[Line]:
    """Keep only lines inside main or article elements, if the page marks its content with them."""
    lines = [line for line in lines if line.main] or lines
    article_lines = [line for line in lines if line.article]
    headline_articles = {
        line.article
        for line in article_lines
        if line.is_headline and not line.link_chars
    }
    if any(
        line.article in headline_articles and not line.heading for line in article_lines
    ):
        return [line for line in article_lines if line.article in headline_articles]
    # Teasers are also marked as articles, but make up only a small share of the page's text.
    if 5 * sum(map(_line_weight, article_lines)) >= sum(map(_line_weight, lines)):
        return article_lines
    return lines


def _truncate_at_comments(lines: list[Line], min_chars: int) -> list[Line]:
    """Truncate at the first comments section that follows a title and ``min_chars`` of text."""
    has_title, body_chars = False, 0
    for i, line in enumerate(lines):
        starts_container = line.heading and line.box != lines[i - 1].box
        if has_title and body_chars >= min_chars and starts_container:
            if _COMMENTS_HEADING.fullmatch(line.text):
                return lines[:i]
        body_chars += _line_weight(line) * has_title
        has_title |= _heading_bonus(line) > 1
    return lines


def _heading_bonus(line: Line) -> int:
    if line.is_headline:
        return _HEADLINE_BONUS
    return _TITLE_BONUS if line.heading == 1 else 1


def _line_weight(line: Line | None) -> int:
    """Return the non-link text length, or 0 for a line that is mostly links (navigation)."""
    if line is None:
        return 0
    if line.heading and line.article:
        return len(line.text)
    non_link_chars = len(line.text) - line.link_chars
    return non_link_chars if 3 * non_link_chars >= len(line.text) else 0


def _find_dense_regions(
    weights: list[int], window: int, threshold_chars: int
) -> list[_DenseRegion]:
    """Find the line ranges where text density stays above zero and reaches the threshold."""
    prefix_sums = [0, *accumulate([*weights, *[0] * window])]
    densities = [
        prefix_sums[i] - prefix_sums[max(i - window, 0)]
        for i in range(1, len(prefix_sums))
    ]
    threshold = min(threshold_chars, max(densities))
    regions = []
    start = None
    reached_threshold = False
    for i, density in enumerate(densities):
        if density:
            start = i if start is None else start
            reached_threshold |= density >= threshold
        elif start is not None:
            if reached_threshold:
                regions.append(
                    _DenseRegion(start, i - window, prefix_sums[i] - prefix_sums[start])
                )
            start, reached_threshold = None, False
    return regions


def _belongs_to_article(line: Line | None, containers: set[int], leads: bool) -> bool:
    """Check whether an adjacent line is blank, in an article container, or a leading heading."""
    return line is None or _box(line) in containers or (leads and line.heading > 0)


def _box(line: Line) -> int:
    return line.article or line.box
