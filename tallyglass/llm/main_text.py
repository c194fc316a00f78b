"""Extract the main text of a web page by scoring its DOM tree.

Elements whose tag or role is never content are excluded during parsing. A class or id such as
"sidebar" is only a signal, and is weighed against the element's position and contents.
Each paragraph is then scored by length and comma count, and its score is propagated to its ancestors,
decaying at each level. A container's score is discounted by its link density.
The article is the highest-scoring container plus any siblings that appear to continue it.

Pages are independent, so the job runs in a single pass without a shuffle. Run time is linear in page size,
regardless of nesting depth.
"""

import math
import re
from dataclasses import dataclass, field
from html.parser import HTMLParser
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, length, make_valid_utf8

from tallyglass.plans.skew import repartition_if_small

# HTML tag categories.
VOID_TAGS = frozenset(
    "area base br col embed hr img input keygen link meta param source track wbr".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = HEADING_TAGS | frozenset(
    "p pre address caption figcaption summary".split()
)
TABLE_STRUCTURE_TAGS = frozenset("tbody tfoot th thead tr".split())
STRUCTURE_TAGS = TABLE_STRUCTURE_TAGS | frozenset(
    "blockquote dd details dl dt figure hgroup li ol ul".split()
)
CONTAINER_TAGS = frozenset(
    "article body center div form header html main section table td".split()
)
BOILERPLATE_BLOCK_TAGS = frozenset("aside dialog fieldset footer menu nav".split())
BLOCK_TAGS = (
    PARAGRAPH_TAGS | STRUCTURE_TAGS | CONTAINER_TAGS | BOILERPLATE_BLOCK_TAGS | {"hr"}
)
NON_CONTENT_TAGS = BOILERPLATE_BLOCK_TAGS | frozenset(
    "audio button canvas datalist iframe label noembed noframes noscript object option "
    "script select style svg template textarea title video".split()
)
# Start tag -> (open tags it implicitly closes, tags that bound the search for them).
IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr"}, {"table"}),
    "a": ({"a"}, CONTAINER_TAGS),
}

# ARIA roles and class, id and itemprop keywords that identify boilerplate or article content.
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search toolbar".split()
)
BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert adverts advertisement advertising banner breadcrumb breadcrumbs comment commentlist "
    "comments consent cookie cookies disqus footer gdpr login masthead menu modal nav navbar navigation newsletter "
    "notice overlay pager pagination popup promo replies respond sidebar signup sponsor sponsored subscribe "
    "toolbar topbar widget widgets".split()
)
# Keywords that suggest boilerplate but could also be an article's topic.
WEAK_BOILERPLATE_WORDS = frozenset(
    "discussion foot recommended related reply share sharing side social".split()
)
# Layout keywords, which carry no signal about an element's content.
LAYOUT_WORDS = frozenset(
    "area bar block box button buttons container link links list panel section slot unit wall wrap wrapper".split()
)
ARTICLE_WORDS = frozenset("article entry hentry post story".split())
CONTENT_WORDS = ARTICLE_WORDS | frozenset("body content main text".split())
# A class such as "has-sidebar" or "tag-cookies" describes the page and not the element.
MODIFIER_WORDS = frozenset("category has no tag with without".split())

ANCESTOR_LEVELS = 5
SHORT_PARAGRAPH, LONG_PARAGRAPH = 25, 80
ARTICLE_BONUS = 25
SIBLING_SCORE_RATIO = 0.2
# Feature weights. An element is classified as boilerplate if its weights sum to a positive value.
BOILERPLATE_WEIGHTS = {
    "boilerplate name": 4.0,
    "doubtful name": 1.5,
    "many links": 2.0,
    "is an article": -2.5,
    "holds the headline": -2.0,
    "holds the page's first and most prose": -3.0,
    "is prose in an article": -2.0,
    "is a titled section": -1.0,
}
# Weight multiplier for names that also contain non-boilerplate words, such as "comments-open".
DILUTION = 0.6

_NAME_WORD_PATTERN = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
# Boilerplate keywords concatenated with another word, such as "cookiebar" or "mainmenu".
_COMPOUND_BOILERPLATE_PATTERN = re.compile(
    r"advert|breadcrumb|comment(?!a[rt][yio])|cookie|footer|newsletter|related|sidebar|sponsor"
    r"|(left|main|page|reader|right|site|sub|top|user)(comments?|footer|menu|nav|sidebar)$"
)
_COMMENTS_HEADING_PATTERN = re.compile(
    r"(?i)(\d+ (replies|responses)|(\d+ |reader )?comments?|leave a (comment|reply))[\W\d]*"
)
_ADVERT_HEADING_PATTERN = re.compile(
    r"(?i)(ad|advert|advertisement|sponsored( content)?)\W*"
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(slots=True, eq=False)
class _Element:
    """A DOM element spanning the page's text blocks from ``first`` (inclusive) to ``end`` (exclusive)."""

    tag: str
    parent: "_Element | None"
    first: int
    end: int = 0
    classes: str = ""
    left_out: bool = False
    in_link: bool = False
    in_article: bool = False
    own_id: str = ""
    # Boilerplate scores from the tag and classes, and from the id, respectively.
    doubt: float = 0.0
    id_doubt: float = 0.0
    is_article: bool = False
    # The nearest ancestor-or-self classified as boilerplate.
    suspect: "_Element | None" = None
    # The nearest ancestor-or-self that is an article candidate.
    container: "_Element | None" = None
    # The ancestor container that this one propagates points to.
    above: "_Element | None" = None
    bonus: int = 0
    points: float = 0.0
    # Points contributed by paragraphs directly in this container.
    own_points: float = 0.0
    chars: int = 0
    link_chars: int = 0
    children: list = field(default_factory=list)

    def link_density(self) -> float:
        return self.link_chars / max(self.chars, self.link_chars, 1)

    def score(self) -> float:
        if not self.points:
            return 0.0
        # Scale the bonus: names like "content" also appear on page-level wrappers with no direct paragraphs.
        bonus = (
            self.bonus
            if self.tag == "article"
            else self.bonus * self.own_points / self.points
        )
        return (self.points + bonus) * (1 - self.link_density())


def _tokenize_name(name: str) -> list[str]:
    words = [word.lower() for word in _NAME_WORD_PATTERN.findall(name)]
    return words if MODIFIER_WORDS.isdisjoint(words) else []


def _score_boilerplate_name(words: list[str]) -> float:
    """Return the boilerplate score of a tokenized class name or id."""
    words = [word for word in words if word not in LAYOUT_WORDS]
    weights = [
        BOILERPLATE_WEIGHTS[
            "doubtful name" if word in WEAK_BOILERPLATE_WORDS else "boilerplate name"
        ]
        for word in words
        if word in WEAK_BOILERPLATE_WORDS
        or word in BOILERPLATE_WORDS
        or _COMPOUND_BOILERPLATE_PATTERN.match(word)
    ]
    return max(weights, default=0.0) * (1 if len(weights) == len(words) else DILUTION)


class _Page(HTMLParser):
    """A page parsed into elements and text blocks (runs of text delimited by block-level tags)."""

    def __init__(self, html: str) -> None:
        super().__init__()
        root = _Element("", None, 0)
        root.container = root
        self.elements, self.open = [root], [root]
        self.depths: dict[str, list[int]] = {}
        self.blocks: list[tuple[str, _Element]] = []
        self.link_chars: list[int] = []
        self.pending: list[str] = []
        self.holder = None
        self.pending_links = 0
        self.after_break = False
        self.last_paragraph = -1
        # HTMLParser raises on unknown marked sections and on extremely long numeric character references.
        self.feed(
            re.sub(
                r"&#[0-9]{100,};?",
                "\N{REPLACEMENT CHARACTER}",
                html.replace("<![", "<!"),
            )
        )
        # Avoid emitting a truncated trailing tag or comment as text.
        if not re.match(r"<[A-Za-z/!?]", self.rawdata):
            self.close()
        self._close_from(0)

    def _end_block(self) -> None:
        if self.holder:
            text = " ".join("".join(self.pending).split())
            if (
                len(text) >= LONG_PARAGRAPH
                and self.holder.tag not in HEADING_TAGS
                and not self.depths.get("header")
            ):
                self.last_paragraph = len(self.blocks)
            self.blocks.append((text, self.holder))
            self.link_chars.append(self.pending_links)
            self.holder.chars += len(text)
            self.holder.link_chars += self.pending_links
        self.pending, self.holder, self.pending_links = [], None, 0

    def _innermost(self, tags: frozenset | set) -> int:
        return max(
            (self.depths[tag][-1] for tag in tags if self.depths.get(tag)), default=0
        )

    def _close_from(self, depth: int) -> None:
        while len(self.open) > depth:
            element = self.open.pop()
            if element.tag in BLOCK_TAGS or not self.open:
                self._end_block()
            element.end = len(self.blocks)
            if self.open:
                self.depths[element.tag].pop()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in IMPLIED_END_TAGS:
            close_depth, scope_depth = map(self._innermost, IMPLIED_END_TAGS[tag])
            if close_depth > scope_depth:
                self._close_from(close_depth)
        if tag in BLOCK_TAGS:
            if self.depths.get("p") and self.depths["p"][-1] > self._innermost(
                NON_CONTENT_TAGS
            ):
                self._close_from(self.depths["p"][-1])
            self._end_block()
        if tag == "br":
            # A single <br> is whitespace; two in a row are a paragraph break.
            if self.after_break:
                self._end_block()
            self.pending.append(" ")
            self.after_break = True
        if tag not in VOID_TAGS:
            self._open_element(tag, dict(attrs))

    def _open_element(self, tag: str, attributes: dict[str, str | None]) -> None:
        parent = self.open[-1]
        element = _Element(
            tag, parent, len(self.blocks), classes=attributes.get("class") or ""
        )
        names, is_hidden, role = [], False, attributes.get("role")
        if attributes and tag not in ("html", "body"):
            element.own_id = attributes.get("id") or ""
            names = list(
                map(
                    _tokenize_name,
                    [
                        element.own_id,
                        attributes.get("itemprop") or "",
                        *element.classes.split(),
                    ],
                )
            )
            is_hidden = (
                "hidden" in attributes
                or attributes.get("aria-hidden") == "true"
                or role in BOILERPLATE_ROLES
            )
            is_hidden = is_hidden or bool(
                _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
            )
        words = {word for name in names for word in name}

        element.is_article = tag in ("article", "main") or role in ("article", "main")
        element.in_article = (
            parent.in_article
            or element.is_article
            or not ARTICLE_WORDS.isdisjoint(words)
        )
        is_header = tag == "header" or ("header" in words and tag in ("div", "section"))
        # Names are not a boilerplate signal on inline elements, table structure or code.
        if (
            tag in BLOCK_TAGS
            and tag not in TABLE_STRUCTURE_TAGS
            and not (self.depths.get("pre") or self.depths.get("code"))
        ):
            element.id_doubt, *other_scores = map(
                _score_boilerplate_name, names or [[]]
            )
            element.doubt = max(other_scores, default=0.0)
        # An <article> nested in one that already has paragraphs is a comment or a teaser.
        outer_article_depth = self._innermost({"article"}) if tag == "article" else 0
        if (
            outer_article_depth > 0
            and self.open[outer_article_depth].first <= self.last_paragraph
        ):
            element.doubt = math.inf
        elif tag == "form" or (is_header and not element.in_article):
            element.doubt = BOILERPLATE_WEIGHTS["boilerplate name"]
        element.left_out = parent.left_out or is_hidden or tag in NON_CONTENT_TAGS
        element.container = element if tag in CONTAINER_TAGS else parent.container
        element.in_link = parent.in_link or (tag == "a" and "href" in attributes)
        element.bonus = (
            ARTICLE_BONUS
            if (element.is_article or words & CONTENT_WORDS) and not is_header
            else 0
        )

        parent.children.append(element)
        self.depths.setdefault(tag, []).append(len(self.open))
        self.open.append(element)
        self.elements.append(element)

    def handle_endtag(self, tag: str) -> None:
        # Any heading end tag closes the open heading. Content after </body> is still part of the body.
        if tag not in ("html", "body") and (
            depth := self._innermost(HEADING_TAGS if tag in HEADING_TAGS else {tag})
        ):
            self._close_from(depth)
        elif tag == "p":
            self._end_block()

    def handle_data(self, data: str) -> None:
        element = self.open[-1]
        if not element.left_out:
            self.pending.append(data)
            if data.strip():
                self.holder, self.after_break = self.holder or element, False
                self.pending_links += len(data.strip()) if element.in_link else 0


def _find_enclosing_heading(holder: _Element) -> _Element | None:
    """Return the heading enclosing a text block, checking only its element and that element's parent."""
    return next(
        (
            element
            for element in (holder, holder.parent)
            if element and element.tag in HEADING_TAGS
        ),
        None,
    )


def _is_prose(page: _Page, place: int) -> bool:
    text, owner = page.blocks[place]
    return len(text) - page.link_chars[
        place
    ] >= LONG_PARAGRAPH and not _find_enclosing_heading(owner)


def _flag_suspect_elements(page: _Page) -> None:
    """Classify elements whose name or tag suggests boilerplate, recording the result in ``suspect``."""
    candidates = set()
    for element in page.elements[1:]:
        if element.doubt or element.id_doubt or element.parent in candidates:
            candidates.add(element)
    prose_flags = [_is_prose(page, index) for index in range(len(page.blocks))]
    # Prefix sums over the blocks give any element's totals in constant time.
    (
        cum_chars,
        cum_link_chars,
        cum_prose,
        cum_clean_prose,
        cum_headlines,
        cum_paragraphs,
    ) = (
        [0, *accumulate(values)]
        for values in (
            (len(text) for text, _ in page.blocks),
            page.link_chars,
            prose_flags,
            (
                is_prose and owner not in candidates
                for is_prose, (_, owner) in zip(prose_flags, page.blocks)
            ),
            (
                (_find_enclosing_heading(owner) or owner).tag == "h1"
                for _, owner in page.blocks
            ),
            (
                len(text) >= SHORT_PARAGRAPH and owner.tag not in CONTAINER_TAGS
                for text, owner in page.blocks
            ),
        )
    )

    for element in page.elements[1:]:
        element.suspect, start, end = element.parent.suspect, element.first, element.end
        if not (element.doubt or element.id_doubt) or start == end:
            continue
        title, owner = page.blocks[start]
        has_boilerplate_title = _COMMENTS_HEADING_PATTERN.fullmatch(
            title
        ) or _ADVERT_HEADING_PATTERN.fullmatch(title)
        has_title = _find_enclosing_heading(owner) and not has_boilerplate_title
        prose_count = cum_prose[end] - cum_prose[start]
        has_paragraphs = cum_paragraphs[end] > cum_paragraphs[start] and (
            prose_count or has_title or element.tag == "section"
        )
        # Comments and teasers are not flat: each has its own container.
        is_flat = (
            page.blocks[end - 1][1].container is element.container
            or element.tag == "section"
            and has_title
        )
        in_content = element.parent.in_article or element.parent.bonus > 0
        has_main_prose = (
            not cum_clean_prose[start]
            and 2 * prose_count > cum_prose[-1]
            and cum_headlines[-1] == cum_headlines[end]
        )
        features = {
            "many links": 3 * (cum_link_chars[end] - cum_link_chars[start])
            > cum_chars[end] - cum_chars[start],
            "is an article": element.is_article,
            "holds the headline": cum_headlines[end] > cum_headlines[start]
            and prose_count > 0,
            "holds the page's first and most prose": has_main_prose
            and (prose_count > 1 or has_title or element.bonus),
            "is prose in an article": in_content and has_paragraphs and is_flat,
            "is a titled section": element.tag == "section"
            and has_title
            and has_paragraphs,
        }
        # An id generated from the element's heading describes its topic rather than its role.
        is_anchor = (
            in_content
            and has_title
            and has_paragraphs
            and _tokenize_name(element.own_id) == _tokenize_name(title)
        )
        base_score = max(
            element.doubt,
            0 if is_anchor or element.tag in HEADING_TAGS else element.id_doubt,
        )
        if (
            base_score
            + sum(
                BOILERPLATE_WEIGHTS[feature]
                for feature, is_present in features.items()
                if is_present
            )
            > 0
        ):
            element.suspect = element.container = element
    for element in page.elements[1:]:
        element.container = (
            element if element.container is element else element.parent.container
        )


def _find_comment_blocks(page: _Page) -> set[int]:
    """Return the indices of blocks in comment sections.

    A comment section runs from a heading such as "3 Comments" that follows some prose to the end of its container.
    If the heading has no number and another heading of the same level follows, it is treated as an ordinary section.
    """
    comment_indices = set()
    section_heading = None
    section_end = 0
    has_prose = False
    for index, (text, owner) in enumerate(page.blocks):
        heading = _find_enclosing_heading(owner)
        starts_comments = (
            has_prose and heading and _COMMENTS_HEADING_PATTERN.fullmatch(text)
        )
        is_peer = (
            heading
            and section_heading
            and heading.tag <= section_heading.tag
            and heading.parent is section_heading.parent
        )
        if index >= section_end and starts_comments:
            scope = heading.parent
            while scope.parent and scope.end == index + 1:
                scope = scope.parent
            section_heading, section_end = heading, scope.end
        elif index < section_end and is_peer and not starts_comments:
            section_end = index
            if page.blocks[section_heading.first][0].isalpha():
                comment_indices.difference_update(range(section_heading.first, index))
        if index < section_end:
            comment_indices.add(index)
        has_prose = has_prose or (
            len(text) >= SHORT_PARAGRAPH and not heading and not owner.suspect
        )
    return comment_indices


def _score_elements(page: _Page, comment_indices: set[int]) -> None:
    """Aggregate text lengths up the tree and propagate paragraph points to ancestor containers."""
    for element in reversed(page.elements[1:]):
        if element.suspect is not element:
            element.parent.chars += element.chars
            element.parent.link_chars += element.link_chars
    for element in page.elements[1:]:
        if element.container is element and element.suspect is not element:
            parent_container = element.above = element.parent.container
            # A wrapper that adds no text does not count as an ancestor level.
            if parent_container.chars == element.chars:
                element.above, element.bonus = parent_container.above, max(
                    element.bonus, parent_container.bonus
                )

    for index, (text, owner) in enumerate(page.blocks):
        if index in comment_indices:
            continue
        comma_count = text.count(",") + text.count("，") + text.count("、")
        points = (
            1 + comma_count + min(len(text) // 100, 3)
            if len(text) >= SHORT_PARAGRAPH
            else len(text) / 100
        )
        container = owner.container
        container.own_points += points
        for level in range(ANCESTOR_LEVELS):
            container.points += points / (1, 2, 3 * level)[min(level, 2)]
            if not (container := container.above):
                break


def _is_article_continuation(sibling: _Element, best: _Element) -> bool:
    """Return whether a sibling of the highest-scoring container appears to continue the article."""
    if sibling.suspect is sibling or not sibling.chars or sibling.link_density() >= 0.5:
        return False
    in_content = best.parent.in_article or best.parent.bonus > 0
    if sibling.tag in HEADING_TAGS | {"header", "hgroup"}:
        return sibling.first < best.first or in_content
    if best.tag in ("article", "main"):
        return False
    if sibling.tag not in CONTAINER_TAGS:
        return sibling.link_density() < 0.25 and (
            sibling.chars >= LONG_PARAGRAPH or in_content
        )
    has_same_markup = (sibling.tag, sibling.classes) == (best.tag, best.classes)
    if has_same_markup and (best.classes or best.tag == "section" or in_content):
        return True
    while (
        len(nonempty_children := [child for child in sibling.children if child.chars])
        == 1
        and not sibling.points
    ):
        sibling = nonempty_children[0]
    if (
        in_content
        and sibling.first < best.first
        and any(child.tag == "h1" for child in nonempty_children)
    ):
        return True
    # Comment and teaser lists wrap each item in its own container, so they have no ``own_points``.
    return sibling.own_points * (1 - sibling.link_density()) >= max(
        10, SIBLING_SCORE_RATIO * best.points
    )


def extract_article_text(html: str) -> str:
    """Return the article's text blocks in document order, one per line."""
    page = _Page(html)
    _flag_suspect_elements(page)
    comment_indices = _find_comment_blocks(page)
    _score_elements(page, comment_indices)
    candidates = [element for element in page.elements if element.score()]
    # Fall back to elements classified as boilerplate if the page has no paragraphs elsewhere.
    preferred = [
        element
        for element in candidates
        if not element.suspect and element.score() >= 1
    ]
    fallbacks = [
        element for element in candidates if not element.suspect or element.points >= 10
    ]
    best = max(preferred or fallbacks, key=_Element.score, default=None)
    if best is None:
        return ""

    # Expand the selection to an enclosing <article> or a wrapper that adds no text.
    ancestor = best
    while (
        best.tag != "article" and ancestor.parent and ancestor.suspect is not ancestor
    ):
        ancestor = ancestor.parent
        if ancestor.tag == "article" or (
            ancestor.chars == best.chars and best.tag != "main"
        ):
            ancestor.points, best = best.points, ancestor

    siblings = best.parent.children if best.parent else [best]
    selected = [
        sibling
        for sibling in siblings
        if sibling is best or _is_article_continuation(sibling, best)
    ]
    indices = [
        index
        for index in range(selected[0].first, selected[-1].end)
        if index not in comment_indices
        and page.blocks[index][1].suspect is best.suspect
    ]

    # Keep links between the article's paragraphs. Leading and trailing links are treated as navigation,
    # unless introduced by a heading or a colon, as in a list of sources.
    def is_link(index: int) -> bool:
        text, owner = page.blocks[index]
        is_standalone = (
            owner.tag != "p"
            and (owner.parent or owner).tag != "p"
            and not _find_enclosing_heading(owner)
        )
        return is_standalone and page.link_chars[index] > 0.75 * len(text)

    body = [
        index
        for index in indices
        if not is_link(index) and not _find_enclosing_heading(page.blocks[index][1])
    ] or indices
    lines, keep_trailing_links = [], False
    for index in indices:
        text, owner = page.blocks[index]
        if (
            index > body[-1]
            and _find_enclosing_heading(owner)
            and _score_boilerplate_name(_tokenize_name(text))
        ):
            break
        if not is_link(index):
            keep_trailing_links = index >= body[-1] and bool(
                _find_enclosing_heading(owner) or text.endswith(":")
            )
        if not is_link(index) or keep_trailing_links or body[0] <= index <= body[-1]:
            lines.append(text)
    return "\n".join(lines)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Replace the ``html`` column with ``text`` (the article) and ``n_chars`` (its length in code points).

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines. Null or empty HTML, or a page without an article, yields an empty string.
    Score ties go to the first container. Rows are processed independently and other columns are preserved,
    but existing ``text`` and ``n_chars`` columns are overwritten. Very long or deeply nested pages are
    not truncated, duplicate rows are retained, and empty input returns no rows.
    """

    @arrow_udf("string")
    def extract_text_udf(html: pa.Array) -> pa.Array:
        return pa.array(
            [extract_article_text(page.as_py() or "") for page in html], pa.string()
        )

    return (
        pages.withColumn("text", extract_text_udf(make_valid_utf8("html")))
        .drop("html")
        .withColumn("n_chars", length("text").cast("bigint"))
    )


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the pages table in ``data_dir`` and extract each page's article text."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    return extract_main_text(
        repartition_if_small(pages.select("page_id", "url", "html"))
    )
