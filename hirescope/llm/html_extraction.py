"""Extract the main text of web pages using text-to-tag ratios.

The parser splits a page into lines at block boundaries. Each line's text-to-tag ratio is smoothed with a Gaussian
kernel, and k-means (k=2) finds the threshold between content and boilerplate. Elements containing the dense lines are
the content regions. They are extracted whole, so an article keeps its headings and short paragraphs. Markup hints
that identify boilerplate or article content weight a line's text before its ratio is computed.
"""

import re
from collections import Counter, defaultdict
from dataclasses import dataclass, field
from html.parser import HTMLParser
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirescope.llm.columns import append_struct_fields, text_or_empty

# HTML tags grouped by layout and parsing behavior.
_TEXT_BLOCK_TAGS = frozenset(
    "address blockquote caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 header hgroup li ol p pre summary "
    "table tbody td tfoot th thead tr ul".split()
)
_BLOCK_TAGS = _TEXT_BLOCK_TAGS | set(
    "article aside body br center details div footer form hr html main nav section".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_ROOT_TAGS = ("", "html", "body")
_HEAD_CONTENT_TAGS = frozenset(
    "base link meta noscript script style template title".split()
)
_IMPLICIT_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}

# Tags, ARIA roles and class/id keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer head iframe label menu nav noscript object script select style svg "
    "template textarea title video".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies foot "
    "footer gdpr login masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo "
    "related replies reply share sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
_ARTICLE_KEYWORDS = frozenset("article entry post story".split())
_BODY_KEYWORDS = frozenset("body content text".split())
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_STATE_CLASS_PATTERN = re.compile(r"(?<!\S)(?:has|with|no|is|tag|category)[-_]\S*")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# Weight of text inside suspected boilerplate, or outside the element marked as main content.
_SUSPECTED_BOILERPLATE_WEIGHT = 0.002
# Weight of a low-density line in its region's score.
_SPARSE_WEIGHT = 0.1
# Minimum fractions of the top region score: for the title's region to be the article, and for another to be included.
_TITLE_SHARE, _RIVAL_SHARE = 0.15, 0.6


def extract_main_text(
    pages: DataFrame,
    *,
    sigma: float = 1.0,
    max_link_share: float = 0.7,
    html_column: str = "html",
) -> DataFrame:
    """Add a ``text`` column with each page's article, without menus, headers, footers, ads, forms, scripts or comments.

    Character references are decoded, whitespace is collapsed, and blocks are joined with a space in document order.
    ``sigma`` is the standard deviation of the smoothing kernel, in lines. Lines with link density above
    ``max_link_share`` are dropped as navigation even inside the article, except for isolated ones in dense text.

    Null, empty or boilerplate-only pages produce an empty string. Malformed or truncated HTML is parsed on a
    best-effort basis, with no limit on length or nesting depth. Rows are parsed independently without a shuffle, so
    duplicate rows get the same text and empty input gives empty output. Other columns are preserved, but an existing
    ``text`` column is replaced.
    """
    if sigma <= 0:
        raise ValueError("sigma must be positive")

    @F.arrow_udf("string")
    def extract(markup: pa.Array) -> pa.Array:
        return pa.array(
            [extract_page_text(page.as_py(), sigma, max_link_share) for page in markup],
            pa.string(),
        )

    return append_struct_fields(
        pages, F.struct(extract(text_or_empty(html_column)).alias("text")), ["text"]
    )


def extract_page_text(
    markup: str, sigma: float = 1.0, max_link_share: float = 0.7
) -> str:
    """Extract the main text from a single HTML page."""
    elements, lines = _LineParser().read(markup)
    if not any(line.text for line in lines):
        return ""
    _assign_regions(elements)
    has_main = any(
        line.text and line.element.in_main and not line.element.doubt for line in lines
    )
    weights = np.array([_content_weight(line, has_main) for line in lines])
    dense_mask = upper_cluster_mask(
        gaussian_smooth(weights / [max(line.tags, 1) for line in lines], sigma)
    )

    primary, regions = _select_content_regions(
        lines, np.where(dense_mask, weights, weights * _SPARSE_WEIGHT)
    )
    extra_lines = (
        _find_additional_content(primary, elements, lines, weights, dense_mask)
        if regions
        else set()
    )
    included = set(regions)
    for element in elements:
        if element.parent in included and element.doubt is not element:
            included.add(element)
    included.update(line.element for line in extra_lines)
    content = [
        (line, is_dense)
        for line, is_dense in zip(lines, dense_mask)
        if line.text and line.element in included
    ]
    is_link = [False, *(line.link_share > max_link_share for line, _ in content), False]
    article = [
        line
        for i, (line, is_dense) in enumerate(content, 1)
        if is_dense or line.element.region in regions or line in extra_lines
        if not is_link[i]
        or (is_dense or line.is_heading)
        and not (is_link[i - 1] or is_link[i + 1])
    ]
    return " ".join(
        line.text for line in _prepend_heading(_trim_boilerplate(article), lines)
    )


def gaussian_smooth(ratios: np.ndarray, sigma: float) -> np.ndarray:
    """Smooth ``ratios`` with a Gaussian kernel truncated at three ``sigma``, using edge padding."""
    radius = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    padded = ratios[
        np.clip(np.arange(-radius, len(ratios) + radius), 0, len(ratios) - 1)
    ]
    return np.convolve(padded, kernel / kernel.sum(), "valid")


def upper_cluster_mask(ratios: np.ndarray) -> np.ndarray:
    """Return a mask of the upper k-means cluster (k=2). A log scale keeps an outlier from forming its own cluster."""
    values = np.log1p(ratios)
    mask = values >= (values.min() + values.max()) / 2
    while not mask.all():
        new_mask = values >= (values[mask].mean() + values[~mask].mean()) / 2
        if (new_mask == mask).all() or not new_mask.any():
            break
        mask = new_mask
    return mask


@dataclass(slots=True, eq=False)
class _Element:
    """An HTML element with content hints derived from its own markup and its ancestors.

    ``doubt`` is the nearest enclosing element suspected of being boilerplate, and ``region`` is the element it is kept
    or dropped with. Both can be the element itself. They depend on its descendants, so they are set after parsing.
    """

    tag: str
    names: str | None = None
    parent: "_Element | None" = None
    is_chrome: bool = False
    looks_like_chrome: bool = False
    in_header: bool = False
    in_link: bool = False
    in_main: bool = False
    in_story: bool = False
    holds_title: bool = False
    line_count: int = 0
    child_tags: set[str] = field(default_factory=set)
    doubt: "_Element | None" = None
    region: "_Element | None" = None

    def add_child(self, tag: str, attributes: dict[str, str | None]) -> "_Element":
        tokens = (
            _extract_name_tokens(attributes)
            if attributes and tag not in ("html", "body", "main")
            else set()
        )
        in_main = (
            self.in_main
            or tag in ("article", "main")
            or attributes.get("role") == "main"
        )
        has_boilerplate_hint = tag == "form" or not tokens.isdisjoint(
            _BOILERPLATE_KEYWORDS
        )
        is_boilerplate = (
            tag in _BOILERPLATE_TAGS or has_boilerplate_hint and tag not in _BLOCK_TAGS
        )
        return _Element(
            tag,
            attributes.get("class"),
            self,
            is_chrome=self.is_chrome
            or is_boilerplate
            or bool(attributes)
            and _is_hidden_or_boilerplate(attributes),
            looks_like_chrome=has_boilerplate_hint,
            in_header=self.in_header or tag == "header" or "header" in tokens,
            in_link=self.in_link or tag == "a",
            in_main=in_main,
            in_story=self.in_story
            or in_main
            or not tokens.isdisjoint(_ARTICLE_KEYWORDS),
        )

    @property
    def is_container(self) -> bool:
        """Whether the element groups lines. A single-line ``div`` is just a paragraph; a multi-line ``td`` is a column."""
        is_container_tag = (
            self.tag == "td"
            or self.tag in _BLOCK_TAGS
            and self.tag not in _TEXT_BLOCK_TAGS
        )
        return is_container_tag and self.line_count > 1


@dataclass(slots=True, eq=False)
class _Line:
    text: str
    tags: int
    link_share: float
    is_heading: bool
    is_title: bool
    element: _Element

    @property
    def is_bare_link(self) -> bool:
        return self.link_share == 1 and not self.is_heading


class _LineParser(HTMLParser):
    """Parse HTML into lines. Boilerplate also produces lines, which keep their tag counts but have no text."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self._elements = [_Element("")]
        self._stack = self._elements.copy()
        self._open: Counter[str] = Counter()
        self._lines: list[_Line] = []
        self._pieces: list[str] = []
        self._owner: _Element | None = None
        self._tags = self._link_chars = self._headings = 0

    def read(self, markup: str) -> tuple[list[_Element], list[_Line]]:
        # HTMLParser fails on unknown marked sections (which browsers treat as comments) and on very long numeric
        # character references.
        markup = re.sub(r"<!\[(?!CDATA\[)", "<!", markup)
        self.feed(re.sub(r"&#0*([0-9]{1,8})[0-9]*", r"&#\1", markup))
        self.close()
        self._end_line()
        return self._elements, self._lines

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in _HEAD_CONTENT_TAGS:
            self._close("head")
        if tag in _BLOCK_TAGS:
            self._end_line()
            if tag != "br":
                self._close("p")
        if (
            self._stack[-1].tag in _IMPLICIT_END_TAGS.get(tag, ())
            or self._stack[-1].tag == tag == "a"
        ):
            self._close(self._stack[-1].tag)
        self._tags += 1
        self._stack[-1].child_tags.add(tag)
        if tag not in _VOID_TAGS:
            self._elements.append(self._stack[-1].add_child(tag, dict(attrs)))
            self._stack.append(self._elements[-1])
            self._open[tag] += 1
            self._headings += tag in _HEADING_TAGS

    def handle_endtag(self, tag: str) -> None:
        self._tags += 1
        if tag in _BLOCK_TAGS:
            self._end_line()
        self._close(tag)

    def handle_data(self, data: str) -> None:
        element = self._stack[-1]
        if (
            element.is_chrome
            or element.in_header
            and not (self._headings and element.in_story)
        ):
            if self._owner is None and not data.isspace():
                self._add_line("", element)
            return
        if self._owner is None and not data.isspace():
            self._owner = element
        self._pieces.append(data)
        self._link_chars += len(data.strip()) * element.in_link

    def _close(self, tag: str) -> None:
        """Close the innermost open ``tag``, if any, along with its unclosed descendants."""
        remaining = self._open[tag] - 1
        while self._open[tag] > remaining >= 0:
            closed_tag = self._stack.pop().tag
            self._open[closed_tag] -= 1
            self._headings -= closed_tag in _HEADING_TAGS

    def _end_line(self) -> None:
        if self._owner is not None:
            self._add_line(" ".join("".join(self._pieces).split()), self._owner)
        self._pieces, self._owner, self._link_chars = [], None, 0

    def _add_line(self, text: str, element: _Element) -> None:
        link_share = min(self._link_chars / max(len(text), 1), 1.0)
        self._lines.append(
            _Line(
                text,
                self._tags,
                link_share,
                self._headings > 0,
                self._open["h1"] > 0,
                element,
            )
        )
        self._tags = 0
        element.line_count += 1


def _extract_name_tokens(attributes: dict[str, str | None]) -> set[str]:
    names = _STATE_CLASS_PATTERN.sub(
        "", f"{attributes.get('class') or ''} {attributes.get('id') or ''}"
    )
    return {token.lower() for token in _NAME_TOKEN_PATTERN.findall(names)}


def _is_hidden_or_boilerplate(attributes: dict[str, str | None]) -> bool:
    is_hidden = "hidden" in attributes or attributes.get("aria-hidden") == "true"
    has_hidden_style = bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style") or ""))
    return is_hidden or has_hidden_style or attributes.get("role") in _BOILERPLATE_ROLES


def _assign_regions(elements: list[_Element]) -> None:
    """Set ``doubt`` and ``region`` on each element.

    A form or ``sidebar-layout`` element that contains the title is treated as a page wrapper, not as boilerplate.
    """
    root, *descendants = elements
    for element in reversed(descendants):
        element.parent.holds_title |= (
            element.holds_title
            or element.tag in ("h1", "main")
            and not element.is_chrome
        )
        element.parent.line_count += element.line_count
    root.region = root
    for element in descendants:
        parent_region = element.parent.region
        element.doubt = (
            element
            if element.looks_like_chrome and not element.holds_title
            else element.parent.doubt
        )
        is_explicit = element.tag in ("article", "main") or element.doubt is element
        element.region = (
            element
            if is_explicit or parent_region.tag != "article" and element.is_container
            else parent_region
        )


def _content_weight(line: _Line, has_main: bool) -> float:
    """Return the line's non-link character count, down-weighted if it is suspected boilerplate."""
    element = line.element
    if element.doubt is element.region:
        return 0.0
    is_suspect = element.doubt or has_main and not element.in_main
    return (
        len(line.text)
        * (1 - line.link_share)
        * (_SUSPECTED_BOILERPLATE_WEIGHT if is_suspect else 1)
    )


def _select_content_regions(
    lines: list[_Line], weights: np.ndarray
) -> tuple[_Element, set[_Element]]:
    """Return the primary content region and the set of all selected regions.

    The primary region is a sufficiently large one following the title, falling back to the highest-scoring one.
    """
    scores: Counter[_Element] = Counter()
    for line, weight in zip(lines, weights):
        scores[line.element.region] += weight
    primary, top_score = scores.most_common(1)[0]
    if not top_score:
        return primary, set()
    selected = {
        region for region, score in scores.items() if score >= _RIVAL_SHARE * top_score
    }

    candidates = [line for line in lines if line.text and not line.element.doubt]
    for title, next_line in pairwise(candidates):
        heading = title.element.region
        body = next_line.element.region
        if (
            title.is_title
            and _are_adjacent(heading, body)
            and scores[body] >= _TITLE_SHARE * top_score
        ):
            primary, selected = body, {heading, body}
            if scores[body] >= _RIVAL_SHARE * top_score:
                break
    return primary, selected | {
        region for region in scores if _are_sibling_sections(region, primary)
    }


def _find_additional_content(
    primary: _Element,
    elements: list[_Element],
    lines: list[_Line],
    weights: np.ndarray,
    dense_mask: np.ndarray,
) -> set[_Line]:
    """Find article lines in containers other than the ``primary`` region, from the title onward.

    A container marked up as content is included if it has dense text or text under a heading. Without such a hint,
    it must be a sibling comparable in size to the primary region, or hold the title and lead immediately before it.
    """
    if primary.tag == "article" or primary.tag in _ROOT_TAGS:
        return set()
    scope = primary if primary.in_main else primary.parent
    while scope.parent and (
        scope.parent.in_story
        or not scope.in_main
        and scope.line_count == primary.line_count
    ):
        scope = scope.parent
    branches = {scope: scope} if scope.in_story else {}
    for element in elements:
        if element.parent is scope or element.parent in branches:
            branches[element] = branches.get(element.parent, element)
    container_lines: dict[_Element, list[int]] = defaultdict(list)
    for i, line in enumerate(lines):
        element = line.element
        if (
            line.text
            and element in branches
            and not element.doubt
            and element.in_main == primary.in_main
        ):
            container_lines[
                element.region if element.region in branches else branches[element]
            ].append(i)
    primary_ids = [
        i
        for i, line in enumerate(lines)
        if line.text and line.element.region is primary
    ]
    min_sibling_weight = _RIVAL_SHARE * weights[primary_ids].sum()

    def has_content_hint(container: _Element) -> bool:
        branch = branches.get(container, container)
        has_body_class = not _extract_name_tokens({"class": branch.names}).isdisjoint(
            _BODY_KEYWORDS
        )
        return (
            scope.in_story
            or branch.in_story
            or branch.tag == "section"
            or has_body_class
        )

    start = primary_ids[0]
    if not primary.holds_title and (
        has_content_hint(primary) or not lines[start].is_heading
    ):
        preceding = [
            line_ids for line_ids in container_lines.values() if line_ids[0] < start
        ]
        leading_ids = [
            i
            for line_ids in (preceding if scope.in_story else preceding[-1:])
            for i in line_ids
            if i < start
        ]
        start = max(
            (i for i in leading_ids if lines[i].is_title and not lines[i].link_share),
            default=start,
        )

    def should_include(container: _Element, line_ids: list[int]) -> bool:
        first_line = lines[line_ids[0]]
        body_ids = [i for i in line_ids if weights[i] and not lines[i].is_heading]
        if container is scope:
            return True
        # Exclude other articles, other table columns, and user comments that start with an author link.
        if (
            container.tag in ("article", "td")
            or container.parent is not primary.parent
            and first_line.is_bare_link
        ):
            return False
        if start in line_ids:
            return True
        if has_content_hint(container):
            return bool(body_ids) and (
                first_line.is_heading or dense_mask[body_ids].any()
            )
        return (
            container.parent is scope and weights[line_ids].sum() >= min_sibling_weight
        )

    return {
        lines[i]
        for container, ids in container_lines.items()
        if should_include(container, ids)
        for i in ids
        if i >= start
    }


def _are_adjacent(heading: _Element, body: _Element) -> bool:
    """Check whether two regions are the same or, unless ``heading`` is a page root, siblings or parent and child."""
    return (
        heading is body
        or heading.tag not in _ROOT_TAGS
        and bool({heading, heading.parent} & {body, body.parent})
    )


def _are_sibling_sections(region: _Element, other: _Element) -> bool:
    """Check whether two regions are sections of one article: same-class siblings, or classless ones under its title."""
    is_similar = (region.parent, region.doubt, region.tag, region.names) == (
        other.parent,
        other.doubt,
        other.tag,
        other.names,
    )
    if not is_similar or region.parent is None or region.tag == "article":
        return False
    is_under_title = (
        bool(region.parent.child_tags & _HEADING_TAGS)
        and region.parent.tag not in _ROOT_TAGS
    )
    return (
        region.names is not None
        or region.tag == "section"
        and not other.holds_title
        or is_under_title
    )


def _trim_boilerplate(article: list[_Line]) -> list[_Line]:
    """Trim leading and trailing single-line ``div`` or ``center`` blocks from an article of root-level paragraphs."""

    def is_standalone_block(element: _Element) -> bool:
        enclosing_tags = {element.tag, element.parent and element.parent.tag}
        return element.region.tag in _ROOT_TAGS and not enclosing_tags.isdisjoint(
            ("div", "center")
        )

    body_ids = [
        i for i, line in enumerate(article) if not is_standalone_block(line.element)
    ]
    if 2 * sum(len(article[i].text) for i in body_ids) <= sum(
        len(line.text) for line in article
    ):
        return article
    return article[body_ids[0] : body_ids[-1] + 1]


def _prepend_heading(article: list[_Line], lines: list[_Line]) -> list[_Line]:
    """Prepend the heading immediately before the article, unless the article already has one."""
    if (
        not article
        or article[0].is_heading
        or article[0].element.region.tag == "article"
    ):
        return article
    preceding = [
        line
        for line in lines[: lines.index(article[0])]
        if line.text and not line.element.doubt
    ][-1:]
    return [
        line for line in preceding if line.is_heading and not line.link_share
    ] + article
