"""Extract the main text of web pages using line-block text density.

With the markup stripped, an article is a dense run of long lines, while boilerplate consists of
short lines between blank ones. Line lengths are summed over a sliding window. Main text starts
where that sum begins a sharp rise and ends where it drops to zero.
"""

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from changeloom.llm.words import to_utf8_bytes

# HTML tags grouped by their effect on extraction: raw text (no prose), boilerplate, void (no
# content), line-breaking, and page layout.
_RAW_TEXT_TAGS = "script style title textarea noscript template iframe".split()
_BOILERPLATE_TAGS = {*"nav aside footer form menu dialog button select label".split()}
_BOILERPLATE_TAGS |= {"svg", "canvas", "audio", "video"}
_VOID_TAGS = {
    *"area base br col embed hr img input link meta param source track wbr".split()
}
_LINE_TAGS = {
    *"p br hr h1 h2 h3 h4 h5 h6 li ul ol dl dt dd pre blockquote address".split()
}
_LINE_TAGS |= {*"table caption tr th td figure figcaption details summary".split()}
_LAYOUT_TAGS = {
    *"body main article section div center header footer nav aside form menu dialog".split()
}
_BLOCK_TAGS = _LINE_TAGS | _LAYOUT_TAGS
# Semantic tags that explicitly mark a page's main content.
_CONTENT_TAGS = {"article", "main"}
# Keywords in a class, id or role attribute that indicate boilerplate.
_BOILERPLATE_KEYWORDS = {
    *"nav navbar navigation menu breadcrumb breadcrumbs pagination masthead banner".split(),
    *"footer contentinfo sidebar complementary related share social widget".split(),
    *"cookie cookies consent notice popup modal newsletter subscribe".split(),
    *"ad ads advert adverts advertisement promo sponsor sponsored".split(),
    *"comment comments reply replies".split(),
}

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+"""
_MARKUP = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    rf"|({'|'.join(_RAW_TEXT_TAGS)})(?![\w:-]).*?(?:</\1\s*>|\Z)"
    rf"|(/?)([a-z][\w:-]*+)({_ATTRIBUTES})>?"
    r"|[!?][^>]*>?)",
    re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")


@dataclass(frozen=True)
class LineBlockConfig:
    """Settings for separating main text from boilerplate.

    Attributes:
        window: Sliding window size in lines. This many consecutive blank lines end a region.
        surge: Window sum at which a region qualifies as main text.
        min_share: Minimum text length of a region, as a fraction of the largest region's.
    """

    window: int = 3
    surge: int = 80
    min_share: float = 0.2


def with_main_text(
    pages: DataFrame, config: LineBlockConfig = LineBlockConfig()
) -> DataFrame:
    """Add a ``text`` column with the main text of the full ``html``, without a shuffle.

    Character references are decoded, whitespace within a block is collapsed to one space, and
    blocks are joined by a newline. Null, empty and boilerplate-only pages produce ``''``. Unclosed
    and unmatched tags are tolerated. Rows are processed independently, so duplicates are preserved.
    """

    @arrow_udf("string")
    def extract(sources: pa.Array) -> pa.Array:
        texts = (
            extract_page_text(source.decode(errors="replace"), config)
            for source in to_utf8_bytes(sources)
        )
        return pa.array(list(texts), pa.string())

    return pages.withColumn("text", extract("html"))


class _Line(NamedTuple):
    text: str = ""
    length: int = 0
    is_declared: bool = False


class _Region(NamedTuple):
    """A run of lines with nonzero window sums, with its text length and peak window sum."""

    lines: slice
    length: int
    peak: int


class _Scope(NamedTuple):
    """Parser state for an open element, including flags inherited from its ancestors."""

    tag: str = ""
    block: str = ""
    n_lines_before: int = 0
    is_furniture: bool = False
    is_link: bool = False
    is_declared: bool = False


def extract_page_text(source: str, config: LineBlockConfig = LineBlockConfig()) -> str:
    """Extract the main text from one HTML page.

    Link text is excluded from line lengths, so menus do not affect the window sums. The sums are
    computed over all lines, and the page is split into regions where they drop to zero. If any
    regions are inside an ``article`` or ``main`` element, only those are considered. A region is
    kept if its peak reaches ``config.surge`` (or is the highest, when none does) and its length
    meets ``config.min_share``.
    """
    lines = list(_MarkupStripper(config.window).strip(source))
    regions = _find_regions([line.length for line in lines], config.window)
    regions = [
        region for region in regions if lines[region.lines.start].is_declared
    ] or regions
    if not regions:
        return ""

    min_peak = min(config.surge, max(region.peak for region in regions))
    candidates = [region for region in regions if region.peak >= min_peak]
    min_length = config.min_share * max(region.length for region in candidates)
    selected_spans = (
        region.lines for region in candidates if region.length >= min_length
    )
    return "\n".join(
        line.text for span in selected_spans for line in lines[span] if line.text
    )


def _find_regions(lengths: list[int], window: int) -> list[_Region]:
    if not any(lengths):
        return []
    window_sums = np.convolve(lengths, np.ones(window, np.int64))
    bounds = np.flatnonzero(
        np.diff(window_sums > 0, prepend=False, append=False)
    ).reshape(-1, 2)
    regions = []
    for start, end in bounds.tolist():
        span = slice(start, end - window + 1)
        regions.append(_Region(span, sum(lengths[span]), window_sums[start:end].max()))
    return regions


class _MarkupStripper:
    """Convert HTML to one line per text block, with blank lines at layout boundaries.

    A layout element containing a single line is treated as a paragraph. One containing several
    lines is treated as a separate section and delimited by a full window of blank lines.
    """

    def __init__(self, window: int):
        self._window = window
        self._lines: list[_Line] = []
        self._blanks_before: Counter[int] = Counter()
        self._scopes = [_Scope()]
        self._n_open: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._link_length = 0

    def strip(self, source: str) -> Iterator[_Line]:
        position = 0
        for markup in _MARKUP.finditer(source):
            self._add_text(source[position : markup.start()])
            position = markup.end()
            _, is_closing, tag, attributes = markup.groups()
            if tag and is_closing:
                self._close(tag.lower())
            elif tag:
                self._open(tag.lower(), attributes)
        self._add_text(source[position:])
        self._end_line()
        while len(self._scopes) > 1:
            self._leave()
        for line_idx, line in enumerate(self._lines):
            yield from [
                *[_Line()] * min(self._blanks_before[line_idx], self._window),
                line,
            ]

    def _add_text(self, text: str) -> None:
        scope = self._scopes[-1]
        if text and not scope.is_furniture:
            self._pieces.append(html.unescape(text))
            self._link_length += scope.is_link * len(self._pieces[-1].strip())

    def _open(self, tag: str, attributes: str) -> None:
        parent = self._scopes[-1]
        if (
            parent.block == "p" and tag in _BLOCK_TAGS and tag != "br"
        ) or parent.block == tag == "li":
            self._close(parent.block)
            parent = self._scopes[-1]
        if tag in _BLOCK_TAGS and not parent.is_furniture:
            self._end_line()
        if tag in _VOID_TAGS or (attributes.endswith("/") and tag != "a"):
            return
        is_boilerplate = parent.is_furniture or _is_boilerplate(
            tag, attributes, parent.is_declared
        )
        self._scopes.append(
            _Scope(
                tag,
                block=tag if tag in _BLOCK_TAGS else parent.block,
                n_lines_before=len(self._lines),
                is_furniture=is_boilerplate and tag not in ("html", "body", "main"),
                is_link=tag == "a" or (parent.is_link and tag != "p"),
                is_declared=parent.is_declared or tag in _CONTENT_TAGS,
            )
        )
        self._n_open[tag] += 1

    def _close(self, tag: str) -> None:
        while self._n_open[tag] and self._leave() != tag:
            pass

    def _leave(self) -> str:
        scope = self._scopes[-1]
        if scope.tag in _BLOCK_TAGS and not scope.is_furniture:
            self._end_line()
        self._scopes.pop()
        self._n_open[scope.tag] -= 1
        if scope.tag in _CONTENT_TAGS or (
            scope.tag in _LAYOUT_TAGS and not self._scopes[-1].is_declared
        ):
            is_section = (
                scope.tag in _CONTENT_TAGS
                or len(self._lines) - scope.n_lines_before > 1
            )
            for boundary in scope.n_lines_before, len(self._lines):
                self._blanks_before[boundary] += self._window if is_section else 1
        return scope.tag

    def _end_line(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            is_menu = 2 * self._link_length > len(text)
            is_in_content = self._scopes[-1].is_declared
            # Link lists inside the content get a minimal length so they do not split the region.
            length = int(is_in_content) if is_menu else len(text) - self._link_length
            self._lines.append(_Line(text, length, is_in_content))
        self._pieces, self._link_length = [], 0


def _is_boilerplate(tag: str, attributes: str, is_in_content: bool) -> bool:
    """Check whether an element is boilerplate. Content headers are exempt as they hold the title."""
    if tag in _BOILERPLATE_TAGS or (tag == "header" and not is_in_content):
        return True
    if not attributes:
        return False
    parsed_attrs = dict(_ATTRIBUTE.findall(attributes.lower()))
    if "hidden" in parsed_attrs or "display:none" in parsed_attrs.get(
        "style", ""
    ).replace(" ", ""):
        return True
    labels = " ".join(parsed_attrs.get(name, "") for name in ("class", "id", "role"))
    # Ignore modifiers such as "has-sidebar", which describe content rather than mark boilerplate.
    words = set(re.findall("[a-z]+", re.sub(r"\b(?:has|with|no)[-_]\S+", "", labels)))
    return bool(words & _BOILERPLATE_KEYWORDS) or (
        "header" in words and not is_in_content
    )
