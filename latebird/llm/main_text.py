"""Extract the main text of web pages using line-block text density.

Stripping the markup turns a page into a sequence of lines, with blank lines at container boundaries. The sliding
window sum of line lengths rises sharply where an article starts and drops to zero where it ends.
"""

from collections import Counter, defaultdict
from collections.abc import Hashable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from latebird.llm.html_lines import (
    ADVERT_CAPTION,
    COMMENTS_CAPTION,
    HEADING_TAGS,
    Element,
    TextLine,
    extract_text_lines,
)

WINDOW_LINES = 2

# A passage counts as dense if its peak reaches this fraction of the page's highest peak.
PEAK_THRESHOLD_RATIO = 0.5

_LINK_DENSITY_THRESHOLD = 0.6

# Weight multiplier for text under the page's main heading when compared with an article nested in it.
_TITLE_BONUS = 4

# Notices, taglines and teasers of about one sentence are shorter than this.
_NOTICE_CHARS = 150


def _is_link_line(line: TextLine) -> bool:
    return line.linked > _LINK_DENSITY_THRESHOLD * len(line.text)


def _get_article_tag(line: TextLine) -> str | None:
    return line.element.article and line.element.article.tag


def _get_article_element(line: TextLine) -> Element | None:
    article = line.element.article
    return article if article and article.tag == "article" else None


def _compute_line_weight(line: TextLine) -> int:
    """Return a line's contribution to the window sums. Link lines outside an ``article`` element count as blank."""
    if _is_link_line(line):
        return int(_get_article_element(line) is not None)
    return len(line.text) - line.linked


def _find_comments_end(lines: list[TextLine], start: int) -> int:
    """Return the exclusive end index of the comment section headed by line ``start``, or ``start`` if there is none.

    Comments fill the rest of the heading's container. If a heading of the same or a higher level follows in that
    container, line ``start`` is treated as the heading of an article section that happens to be about comments.
    """
    heading = lines[start].element
    if (
        heading.tag not in HEADING_TAGS
        or heading.tag == "h1"
        or not COMMENTS_CAPTION.fullmatch(lines[start].text)
    ):
        return start
    for index in range(start + 1, len(lines)):
        line = lines[index]
        if heading.container and not heading.container.encloses(line.element):
            return index
        if line.element.tag in HEADING_TAGS:
            if line.element.tag == "h1" or COMMENTS_CAPTION.fullmatch(line.text):
                return index
            if (
                line.element.tag <= heading.tag
                and line.element.container is heading.container
            ):
                return start
    return len(lines)


def _drop_captioned_boilerplate(lines: list[TextLine]) -> Iterator[TextLine]:
    """Drop comment sections and advert labels that can only be identified by their caption text."""
    skip_until = 0
    for index, line in enumerate(lines):
        skip_until = max(skip_until, _find_comments_end(lines, index))
        is_advert_label = line.element.tag == "div" and ADVERT_CAPTION.fullmatch(
            line.text
        )
        if index >= skip_until and not is_advert_label:
            yield line


def _drop_link_lists(lines: list[TextLine]) -> list[TextLine]:
    """Drop lists that contain only links. Links in mixed lists are kept as part of the text."""
    prose_lists = {
        line.element.parent
        for line in lines
        if line.element.tag == "li" and not _is_link_line(line)
    }
    return [
        line
        for line in lines
        if line.element.tag != "li" or line.element.parent in prose_lists
    ]


def _find_dominant_container(lines: list[TextLine]) -> Hashable:
    """Return the article, series of containers or container that holds the highest-weight line, if any."""
    longest = max(lines, key=_compute_line_weight)
    element = longest.element
    outer, tag, name = element.kind or (None, "", "")
    # Group containers with the same name, and single-paragraph wrappers, however little text they hold.
    is_series = (
        bool(name) or tag == "section" or (outer is not None and len(lines) == 1)
    )
    return _get_article_element(longest) or (
        element.kind if is_series else element.container
    )


@dataclass(frozen=True)
class _Segment:
    """A run of lines between two zero-sum windows, from index ``start``. ``peak`` is its highest window sum."""

    start: int
    lines: list[TextLine]
    peak: int
    home: Hashable

    @property
    def stop(self) -> int:
        return self.start + len(self.lines)


@dataclass(frozen=True)
class _Passage:
    """Segments with the same container key (``home``), scored together because images and wrappers split a text."""

    home: Hashable
    lines: list[TextLine]
    peak: int
    weight: int
    bonus: float

    @property
    def score(self) -> float:
        return self.weight * self.bonus

    @property
    def height(self) -> float:
        return self.peak * self.bonus

    @property
    def is_titled(self) -> bool:
        return any(line.element.tag == "h1" for line in self.lines[:-1])


def _split_segments(lines: list[TextLine], window: int) -> Iterator[_Segment]:
    padded_indices: list[int | None] = []
    for index, line in enumerate(lines):
        tag_changed = index and _get_article_tag(line) != _get_article_tag(
            lines[index - 1]
        )
        padded_indices += [None] * (window if tag_changed else min(line.gap, window))
        padded_indices.append(index)
    weights = [
        0 if index is None else _compute_line_weight(lines[index])
        for index in padded_indices
    ] + [0] * window
    peak, indices = 0, []
    for end in range(1, len(weights) + 1):
        window_sum = sum(weights[max(end - window, 0) : end])
        peak = max(peak, window_sum)
        if weights[end - 1]:
            indices.append(padded_indices[end - 1])
        elif indices and not window_sum:
            segment_lines = lines[indices[0] : indices[-1] + 1]
            yield _Segment(
                indices[0],
                segment_lines,
                peak,
                _find_dominant_container(segment_lines) or indices[0],
            )
            peak, indices = 0, []


def _group_passages(segments: list[_Segment]) -> Iterator[_Passage]:
    """Group segments into passages by container, in order of first appearance.

    ``article`` and ``main`` elements divide a page into regions, and the remaining text forms one more. A passage's
    bonus is 1 plus its region's fraction of the page weight: nearly 2 for a full article, just over 1 for a teaser.
    """
    segments_by_container = defaultdict(list)
    weight_by_region = Counter()
    for segment in segments:
        segments_by_container[segment.home].append(segment)
        weight_by_region[segment.lines[0].element.article] += sum(
            map(_compute_line_weight, segment.lines)
        )
    page_weight = weight_by_region.total()
    for container, parts in segments_by_container.items():
        lines = [line for part in parts for line in part.lines]
        bonus = 1 + weight_by_region[lines[0].element.article] / page_weight
        yield _Passage(
            container,
            lines,
            max(part.peak for part in parts),
            sum(map(_compute_line_weight, lines)),
            bonus,
        )


def _drop_replies(passages: list[_Passage]) -> list[_Passage]:
    """Drop comments, which HTML marks up as an ``article`` nested in a titled one.

    A nested article that far outweighs its parent is kept as the body text.
    """
    articles = [_get_article_element(passage.lines[0]) for passage in passages]
    titled_weights = {
        article: passage.weight
        for article, passage in zip(articles, passages)
        if article and passage.is_titled
    }
    return [
        passage
        for article, passage in zip(articles, passages)
        if not article
        or passage.weight > _TITLE_BONUS * titled_weights.get(article.parent.article, 0)
    ]


def _select_article_passages(
    passages: list[_Passage], peak_ratio: float
) -> list[_Passage]:
    """Select passages that reach the peak threshold, contain the title or are long, regardless of container name."""
    peak_threshold = peak_ratio * max(passage.height for passage in passages)
    body = max(passages, key=lambda passage: passage.score)
    lead = max(
        (passage for passage in passages if passage.is_titled),
        key=lambda passage: passage.score,
        default=None,
    )

    def is_article_passage(passage: _Passage) -> bool:
        if passage is lead or passage.score >= body.score / 2:
            return True
        in_body_region = (
            passage.lines[0].element.article is body.lines[0].element.article
        )
        if passage.weight >= _NOTICE_CHARS:
            return passage.height >= peak_threshold or (
                passage.is_titled and in_body_region
            )
        # When paragraphs are short, even a one-line notice reaches the threshold, so require multiple lines.
        return (
            passage.height >= peak_threshold
            and in_body_region
            and len(passage.lines) - passage.is_titled > 1
        )

    return list(filter(is_article_passage, passages))


def _select_passage_segments(
    passages: list[_Passage], segments: list[_Segment]
) -> list[_Segment]:
    """Select the passages' segments, plus any segment with a line in one of their containers."""
    containers = {passage.home for passage in passages}

    def is_in_container(line: TextLine) -> bool:
        return line.element.container in containers or line.element.kind in containers

    return [
        segment
        for segment in segments
        if segment.home in containers or any(map(is_in_container, segment.lines))
    ]


def _find_title_start(lines: list[TextLine], start: int) -> int:
    """Return the index of the last ``h1`` before line ``start``, or ``start`` if it is missing or is a site name.

    A non-adjacent heading counts as a site name if it is a link or a menu separates it from line ``start``.
    """
    title_index = next(
        (index for index in reversed(range(start)) if lines[index].element.tag == "h1"),
        start,
    )
    between = lines[title_index + 1 : start]
    is_site_name = between and (
        _is_link_line(lines[title_index])
        or len(_drop_link_lists(between)) < len(between)
    )
    return start if is_site_name else title_index


def extract_main_text(
    page: str, window: int = WINDOW_LINES, peak_ratio: float = PEAK_THRESHOLD_RATIO
) -> str:
    """Extract a page's article from the first selected segment to the last, joining its blocks with single spaces."""
    lines = list(_drop_captioned_boilerplate(extract_text_lines(page)))
    segments = list(_split_segments(lines, window))
    if not segments:
        return ""
    passages = _select_article_passages(
        _drop_replies(list(_group_passages(segments))), peak_ratio
    )
    article_segments = _select_passage_segments(passages, segments)
    start, stop = article_segments[0].start, article_segments[-1].stop
    if not passages[0].is_titled:
        start = _find_title_start(lines, start)
    return " ".join(line.text for line in _drop_link_lists(lines[start:stop]))


def main_text(
    html: Column | str,
    window: int = WINDOW_LINES,
    peak_ratio: float = PEAK_THRESHOLD_RATIO,
) -> Column:
    """Extract the main text from HTML pages of any length, decoding character references and collapsing whitespace.

    Null, empty and boilerplate-only pages return an empty string. Malformed markup never raises. All dense segments
    are kept along with the text between them, so long boilerplate with no identifying markup is retained.
    """

    def extract_batch(pages: pa.Array) -> pa.Array:
        return pa.array(
            (
                extract_main_text(page.as_py() or "", window, peak_ratio)
                for page in pages
            ),
            pa.string(),
        )

    return F.arrow_udf(extract_batch, "string")(html)
