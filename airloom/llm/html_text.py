"""Extract the main text of web pages using text-to-tag ratios (Weninger, Hsu and Han, 2010).

Prose has a high text-to-tag ratio and boilerplate a low one. Per-line ratios are smoothed, so that
short lines benefit from their neighbours, and then split into two clusters. Lines in the denser
cluster determine the content regions. Each region is expanded to its enclosing element, so that a
headline or a short final paragraph is not lost.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from airloom.llm.arrays import lengths_to_offsets
from airloom.llm.html_lines import Container, Line, parse_lines
from airloom.llm.rows import map_texts

SMOOTHING_LINES = 1.0

# Fraction of the page's dense text needed to select an article, and to select any other region.
_MIN_ARTICLE_FRACTION = 0.25
_MIN_REGION_FRACTION = 0.8

_KERNEL_RADIUS = round(3 * SMOOTHING_LINES)
_KERNEL = np.exp(
    -0.5 * (np.arange(-_KERNEL_RADIUS, _KERNEL_RADIUS + 1) / SMOOTHING_LINES) ** 2
)


def extract(pages: DataFrame) -> DataFrame:
    """Add or replace the ``text`` column by applying :func:`extract_main_text` to ``html``.

    Requires no shuffle and reads no other column, so duplicate rows and nulls are allowed. Null
    pages, empty pages and pages without an article produce an empty string.
    """
    text = map_texts(
        lambda html: extract_main_text(html.decode("utf-8-sig", "replace")),
        "html",
        "string",
    )
    return pages.withColumn("text", text)


def extract_main_text(html: str) -> str:
    """Extract a page's article, of any length, with one line per block and whitespace collapsed.

    Character references are decoded. Unclosed and stray tags are tolerated.
    """
    lines, containers = parse_lines(html)
    if not any(line.plain_chars for line in lines):
        return ""
    is_dense = find_dense_lines(lines)
    is_content = np.zeros(len(lines), bool)
    for region in _find_content_regions(lines, containers, is_dense):
        is_content[region.lines] |= _content_line_mask(lines, region, is_dense)
    return "\n".join(
        line.text for line, keep in zip(lines, is_content, strict=True) if keep
    )


def find_dense_lines(lines: list[Line]) -> np.ndarray:
    """Flag text lines whose smoothed ratio is in the upper cluster. At least one is flagged."""
    ratios = np.array([line.plain_chars / max(line.tags, 1) for line in lines])
    smoothed = np.convolve(ratios, _KERNEL / _KERNEL.sum())[
        _KERNEL_RADIUS:-_KERNEL_RADIUS
    ]
    # Use a log scale so that one very long paragraph does not form its own cluster.
    log_ratios = np.log1p(smoothed)
    return (ratios > 0) & (
        log_ratios >= min(cluster_threshold(log_ratios), log_ratios[ratios > 0].max())
    )


def cluster_threshold(values: np.ndarray) -> float:
    """Split values into two minimum-variance clusters and return the minimum of the upper one.

    An extra 0 is included in the lower cluster.
    """
    sorted_values = np.sort(np.append(values, 0.0))
    n_lower = np.arange(1, len(sorted_values))
    n_upper = len(sorted_values) - n_lower
    lower_sums = np.cumsum(sorted_values)[:-1]
    mean_diffs = (sorted_values.sum() - lower_sums) / n_upper - lower_sums / n_lower
    return sorted_values[1 + np.argmax(n_lower * n_upper * mean_diffs**2)]


def _find_content_regions(
    lines: list[Line], containers: list[Container], is_dense: np.ndarray
) -> list[Container]:
    """Return the articles containing dense text, or else the smallest element with most of it."""
    offsets = lengths_to_offsets(is_dense * [line.plain_chars for line in lines])

    def dense_fraction(container: Container) -> float:
        return (
            offsets[container.lines.stop] - offsets[container.lines.start]
        ) / offsets[-1]

    for tag in ("article", "main"):
        if semantic_regions := [
            region
            for region in containers
            if region.tag == tag
            and dense_fraction(region)
            > (0 if region.has_headline else _MIN_ARTICLE_FRACTION)
        ]:
            return semantic_regions
    enclosing = [
        region
        for region in containers
        if dense_fraction(region) >= _MIN_REGION_FRACTION
    ]
    with_headline = [region for region in enclosing[:2] if region.has_headline]
    return (
        with_headline or enclosing or [Container("body", range(len(lines)), False)]
    )[:1]


def _content_line_mask(
    lines: list[Line], region: Container, is_dense: np.ndarray
) -> list[bool]:
    """Flag a region's content lines, excluding sparse links and sparse labels at its edges."""
    dense_indices = region.lines.start + np.flatnonzero(is_dense[region.lines])

    def is_content(index: int, line: Line) -> bool:
        in_dense_span = dense_indices[0] <= index <= dense_indices[-1]
        if is_dense[index] or in_dense_span and line.is_prose and line.plain_chars:
            return True
        is_mostly_plain = 2 * line.plain_chars > len(line.text)
        return is_mostly_plain and (
            in_dense_span or line.is_prose or region.tag == "article"
        )

    return [is_content(index, lines[index]) for index in region.lines]
