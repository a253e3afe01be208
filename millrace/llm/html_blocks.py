"""Parse a web page into a flat list of text blocks, with shallow features for each block and its neighbours."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import accumulate

FEATURES = (
    "words",
    "link_density",
    "previous_words",
    "previous_link_density",
    "next_words",
    "next_link_density",
    "is_heading",
    "in_furniture",
    "in_declared_content",
    "in_densest_element",
)

# Tags grouped by their role in text flow.
_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_PARAGRAPHS = _HEADINGS | set(
    "address blockquote caption dd dl dt figcaption hr legend li ol p pre summary ul".split()
)
_BLOCKS = _PARAGRAPHS | set(
    """article aside body center details dialog div fieldset figure footer form header hgroup html main menu nav
    section table tbody td tfoot th thead tr""".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_PROSE_TAGS = set(
    "audio button canvas datalist iframe noscript object script select style svg template textarea title video".split()
)
_IMPLIED_END_TAGS = {
    "a": "a",
    "li": "li",
    "dd": "dd dt",
    "dt": "dd dt",
    "td": "td th",
    "th": "td th",
    "tr": "td th tr",
}

# Tags, roles and class or id tokens that indicate boilerplate around an article.
_BOILERPLATE_TAGS = {"aside", "dialog", "footer", "form", "header", "menu", "nav"}
_BOILERPLATE_NAMES = set(
    """ad ads adsbygoogle alert alertdialog banner complementary consent contentinfo copyright dialog discussion disqus
    foot gdpr masthead menu modal nav navbar notice pager pagination popup promo recommended related replies reply
    respond responses search share sharing side signup social subscribe toolbar topbar""".split()
)
# These also match inside compound names such as ``commentlist``.
_BOILERPLATE_STEM = re.compile(
    "advert|breadcrumb|comentario|comment(?!ary|ator)|cookie|footer|kommentar|navigation|newsletter|sidebar|sponsor"
    "|werbung|widget"
)
_PAGE_HEADER_NAMES = {"head", "header"}
_CONTENT_NAMES = {"article", "content", "entry", "main", "post", "story"}

# Headings of comment and related-content sections, in English, German, French and Spanish.
_BOILERPLATE_HEADING = re.compile(
    r"[\W\d]*(?:(?:readers?'? |user |no |one )?comments?|(?<=\d )(?:responses?|replies|thoughts)(?: (?:to|on) .*)?"
    r"|(?:leave|add|post) a (?:comment|reply)|related (?:articles|posts|stories)|you (?:may|might) also like"
    r"|kommentare|commentaires|comentarios)[\W\d]*",
    re.IGNORECASE,
)
_MAX_BOILERPLATE_HEADING_LENGTH = 200

# A class like ``has-comments`` or ``tag-social`` describes the page, not the element's role.
_DESCRIPTIVE_CLASS = re.compile(r"(?<!\S)(?:category|has|no|tag|with|without)[-_]\S*")
_NAME_PART = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# Python raises when parsing integers with thousands of digits, and eight digits already exceed the Unicode range.
_OVERLONG_REFERENCE = re.compile("&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")

_WRAPPER_SHARE = 0.9
_DECLARED_SHARE = 0.2
_TITLE_BONUS = 1.6
_LISTED_WEIGHT = 0.1


@dataclass(slots=True)
class _Element:
    """An open element and the state it inherits from its ancestors.

    ``container``, ``article`` and ``furniture`` are the indices of the nearest container, article and boilerplate
    element in ``_BlockParser.containers``.
    """

    tag: str
    first_block: int
    hidden: bool = False
    linked: bool = False
    heading: str = ""
    titular: bool = False
    listed: bool = False
    content: bool = False
    container: int = 0
    article: int | None = None
    furniture: int | None = None
    nearest_block: str = ""
    end_block: int = 0


@dataclass(slots=True)
class _Block:
    text: str
    words: int
    link_density: float
    element: _Element


def _element_name_tokens(tag: str, attributes: dict[str, str | None]) -> set[str]:
    """Return lowercase tokens from an element's tag and identifying attributes."""
    labels = [
        tag,
        *(attributes.get(name) or "" for name in ("class", "role", "itemprop")),
    ]
    # Skip heading ids and long ARIA labels, which repeat the text rather than describe the element.
    if tag not in _HEADINGS:
        labels.append(attributes.get("id") or "")
    if (
        tag in ("div", "section")
        and (aria_label := attributes.get("aria-label") or "").count(" ") < 3
    ):
        labels.append(aria_label)
    return {
        token.lower()
        for token in _NAME_PART.findall(_DESCRIPTIVE_CLASS.sub("", " ".join(labels)))
    }


class _BlockParser(HTMLParser):
    """Collects the text between block-level tags, tolerating missing and unmatched end tags."""

    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[_Block] = []
        self.containers = [_Element("", 0)]
        self._open = [self.containers[0]]
        self._open_tags = Counter([""])
        self._pieces: list[str] = []
        self._linked_words = 0
        self._owner: _Element | None = None

    def _end_block(self) -> None:
        if self._owner:
            words = "".join(self._pieces).split()
            link_density = min(self._linked_words / len(words), 1)
            self.blocks.append(
                _Block(" ".join(words), len(words), link_density, self._owner)
            )
        self._pieces, self._linked_words, self._owner = [], 0, None

    def _is_furniture(self, tag: str, tokens: set[str]) -> bool:
        if tokens & _BOILERPLATE_NAMES or _BOILERPLATE_STEM.search(" ".join(tokens)):
            return True
        # A page header is boilerplate, but an article header contains the title.
        if tokens & _PAGE_HEADER_NAMES:
            return not (
                self._open_tags["article"]
                or self._open_tags["main"]
                or tokens & _CONTENT_NAMES
            )
        return tag in _BOILERPLATE_TAGS

    def _read_attributes(
        self, element: _Element, attributes: dict[str, str | None]
    ) -> None:
        tag = element.tag
        element.linked |= tag == "a" and "href" in attributes
        element.hidden |= (
            tag in _NON_PROSE_TAGS
            or "hidden" in attributes
            or attributes.get("aria-hidden") == "true"
        )
        element.hidden |= bool(_INVISIBLE_STYLE.search(attributes.get("style") or ""))
        in_sentence = tag not in _BLOCKS and (
            self._owner or element.nearest_block in _PARAGRAPHS
        )
        if in_sentence or tag in ("html", "head", "body"):
            return
        tokens = _element_name_tokens(tag, attributes)
        if self._is_furniture(tag, tokens):
            element.furniture, element.nearest_block = len(self.containers), tag
        elif tokens & _CONTENT_NAMES:
            element.content = True

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCKS and self._open[-1].nearest_block == "p":
            self.handle_endtag("p")
        for implied_tag in _IMPLIED_END_TAGS.get(tag, "").split():
            if implied_tag in (self._open[-1].tag, self._open[-1].nearest_block):
                self.handle_endtag(implied_tag)
        if tag == "hr":
            self._end_block()
        if tag in _VOID_TAGS:
            self._pieces.append(" " if tag == "br" else "")
            return
        parent = self._open[-1]
        container_id = len(self.containers)
        element = _Element(
            tag,
            first_block=0,
            hidden=parent.hidden,
            linked=parent.linked,
            heading=tag if tag in _HEADINGS else parent.heading,
            titular=parent.titular or tag in ("h1", "main"),
            listed=parent.listed or tag in _BLOCKS and parent.nearest_block == "li",
            content=parent.content,
            container=(
                container_id
                if tag in _BLOCKS and tag not in _PARAGRAPHS
                else parent.container
            ),
            article=container_id if tag == "article" else parent.article,
            furniture=parent.furniture,
            nearest_block=tag if tag in _BLOCKS else parent.nearest_block,
        )
        self._read_attributes(element, dict(attrs))
        if tag in _BLOCKS or element.furniture == container_id:
            self._end_block()
            element.first_block = len(self.blocks)
            self.containers.append(element)
        self._open.append(element)
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCKS:
            self._end_block()
        while self._open_tags[tag]:
            element = self._open.pop()
            self._open_tags[element.tag] -= 1
            if element.tag == element.nearest_block:
                self._end_block()
            element.end_block = len(self.blocks)
            if element.tag == tag:
                return

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if not element.hidden:
            self._pieces.append(data)
            if element.linked:
                self._linked_words += len(data.split())
            if not self._owner and data.strip():
                self._owner = element

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do; the base class raises on unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        """Finish parsing, discarding any truncated tag or comment at the end of the input."""
        if re.match("<[a-zA-Z/!?]", self.rawdata):
            self.rawdata = ""
        super().close()
        self.handle_endtag("")


def _boilerplate_section_flags(page: _BlockParser) -> Iterator[bool]:
    """Flag blocks from a boilerplate heading such as "3 comments" to the end of its section or container."""
    section_level, section_end = "", 0
    for i, block in enumerate(page.blocks):
        heading = block.element.heading
        if heading and (i >= section_end or heading <= section_level):
            is_short = len(block.text) <= _MAX_BOILERPLATE_HEADING_LENGTH
            is_match = (
                heading != "h1"
                and is_short
                and _BOILERPLATE_HEADING.fullmatch(block.text)
            )
            section_level = heading
            section_end = (
                page.containers[block.element.container].end_block if is_match else 0
            )
        yield i < section_end


def _boilerplate_flags(page: _BlockParser, non_link_words: list[float]) -> list[bool]:
    """Flag blocks inside a boilerplate element or section.

    A form, or an element with a name like ``sidebar-left``, may just be a wrapper around the article. It is
    treated as one if it has more words than appear outside all boilerplate elements, and contains either the
    title, or declared content and nearly the whole page.
    """
    word_counts = Counter()
    title_ids = set()
    content_ids = set()
    for block, count in zip(page.blocks, non_link_words):
        word_counts[block.element.furniture] += count
        if block.element.titular:
            title_ids.add(block.element.furniture)
        if block.element.content:
            content_ids.add(block.element.furniture)
    cum_words = [0, *accumulate(non_link_words)]

    def is_wrapper(container_id: int) -> bool:
        element = page.containers[container_id]
        spans_page = (
            cum_words[element.end_block] - cum_words[element.first_block]
            >= _WRAPPER_SHARE * cum_words[-1]
        )
        has_article = not element.titular and (
            container_id in title_ids or container_id in content_ids and spans_page
        )
        may_wrap = element.tag == "form" or element.tag not in _BOILERPLATE_TAGS
        return (
            may_wrap and has_article and word_counts[container_id] > word_counts[None]
        )

    boilerplate_ids = {i for i in word_counts if i is not None and not is_wrapper(i)}
    section_flags = _boilerplate_section_flags(page)
    return [
        flag or block.element.furniture in boilerplate_ids
        for block, flag in zip(page.blocks, section_flags)
    ]


def _title_flags(page: _BlockParser, is_boilerplate: list[bool]) -> list[bool]:
    """Flag ``h1`` blocks that are neither boilerplate nor the site name.

    If an article has its own heading, a linked ``h1`` outside any article is treated as the site name.
    """
    elements = [block.element for block in page.blocks]
    has_article_heading = any(
        el.heading and el.article is not None and not el.linked for el in elements
    )

    def is_site_name(element: _Element) -> bool:
        return has_article_heading and element.linked and element.article is None

    return [
        el.heading == "h1" and not (flag or is_site_name(el))
        for el, flag in zip(elements, is_boilerplate)
    ]


def _extend_to_title(span: range, is_title: list[bool]) -> range:
    """Extend ``span`` to include the preceding block if it is a title."""
    return range(span.start - (span.start > 0 and is_title[span.start - 1]), span.stop)


def _find_main_article(
    page: _BlockParser, prose_words: list[float], is_title: list[bool]
) -> set[int]:
    """The blocks of the one ``article`` element that is the page's own, since teasers and remarks are articles too.

    It is the first with half as much prose as the longest, among those with a title if there are any.
    """
    articles = defaultdict(list)
    for i, block in enumerate(page.blocks):
        if block.element.article is not None:
            articles[block.element.article].append(i)
    if not articles:
        return set()
    for indices in articles.values():
        prev_index = indices[0] - 1
        is_untitled = not any(is_title[i] for i in indices)
        if (
            is_untitled
            and prev_index >= 0
            and is_title[prev_index]
            and page.blocks[prev_index].element.article is None
        ):
            indices.append(prev_index)
    titled = {
        key: indices
        for key, indices in articles.items()
        if any(is_title[i] for i in indices)
    }
    word_counts = {
        key: sum(prose_words[i] for i in indices)
        for key, indices in (titled or articles).items()
    }
    min_words = max(word_counts.values()) / 2
    article_id = next(key for key in word_counts if word_counts[key] >= min_words)
    main_blocks = set(articles[article_id])
    element = page.containers[article_id]
    if all(page.blocks[i].element.heading for i in main_blocks):
        main_blocks.update(range(element.first_block, element.end_block))
    return main_blocks


def _declared_content_flags(
    page: _BlockParser,
    is_boilerplate: list[bool],
    prose_words: list[float],
    is_title: list[bool],
    densest: range,
) -> list[int]:
    """Return 1 for blocks in the page's declared content and -1 for the rest, or all 0 without reliable markup."""
    article_blocks = _find_main_article(page, prose_words, is_title)
    content_blocks = {i for i, block in enumerate(page.blocks) if block.element.content}
    # A container with the title and the most prose is a stronger signal than a content name on an ancestor or sibling.
    titled_blocks = (
        {i for i in densest if not is_boilerplate[i]}
        if any(is_title[j] for j in densest)
        else set()
    )
    if titled_blocks and titled_blocks <= content_blocks:
        content_blocks = titled_blocks
    for candidate in (article_blocks, content_blocks):
        selected = {i for i in candidate if not is_boilerplate[i]}
        is_large = sum(prose_words[i] for i in selected) > _DECLARED_SHARE * sum(
            prose_words
        )
        if any(is_title[i] for i in selected):
            break
        if is_large and (not titled_blocks or titled_blocks & selected):
            selected.update(
                _extend_to_title(range(min(selected), min(selected)), is_title)
            )
            break
    else:
        return [0] * len(page.blocks)
    return [1 if i in selected else -1 for i in range(len(page.blocks))]


def _densest_element(
    page: _BlockParser, prose_words: list[float], is_title: list[bool]
) -> range:
    """Return the block range of the container with the highest depth-weighted prose word count.

    Prose in child containers gets half weight, deeper prose is ignored, and paragraphs inside list items are
    downweighted. This keeps a thread of comments, each in its own container, from outscoring a shorter article.
    """
    weights = (
        count * (_LISTED_WEIGHT if b.element.listed else 1)
        for b, count in zip(page.blocks, prose_words)
    )
    cum_words = [0, *accumulate(weights)]
    cum_titles = [0, *accumulate(is_title)]
    tag_spans = (
        (el.tag, range(el.first_block, el.end_block)) for el in page.containers
    )
    spans = {
        span
        for tag, span in tag_spans
        if tag not in _PARAGRAPHS and len(span) > (0 if tag == "article" else 1)
    }
    direct_words, parents, stack = {}, {}, []
    for span in sorted(spans, key=lambda span: (span.start, -span.stop)):
        while stack and stack[-1].stop <= span.start:
            stack.pop()
        direct_words[span] = cum_words[span.stop] - cum_words[span.start]
        if stack:
            parents[span] = stack[-1]
            direct_words[stack[-1]] -= direct_words[span]
        stack.append(span)
    scores = dict(direct_words)
    for span, parent in parents.items():
        scores[parent] += direct_words[span] / 2

    def score(span: range) -> float:
        return scores[span] * (
            _TITLE_BONUS if cum_titles[span.stop] > cum_titles[span.start] else 1
        )

    return max(scores, key=score, default=range(len(page.blocks)))


def extract_text_blocks(html: str) -> list[tuple]:
    """Return ``(text, *FEATURES)`` for each visible block in document order.

    Character references are decoded and whitespace is collapsed.
    """
    page = _BlockParser()
    page.feed(_OVERLONG_REFERENCE.sub(r"&#\1", html))
    page.close()
    non_link_words = [block.words * (1 - block.link_density) for block in page.blocks]
    is_boilerplate = _boilerplate_flags(page, non_link_words)
    prose_words = [
        0 if flag else count for count, flag in zip(non_link_words, is_boilerplate)
    ]
    is_title = _title_flags(page, is_boilerplate)
    densest = _densest_element(page, prose_words, is_title)
    declared = _declared_content_flags(
        page, is_boilerplate, prose_words, is_title, densest
    )
    densest = _extend_to_title(densest, is_title)
    text_stats = [
        (0, 0),
        *((block.words, block.link_density) for block in page.blocks),
        (0, 0),
    ]
    flags = (
        (bool(b.element.heading), is_boilerplate[i], declared[i], i in densest)
        for i, b in enumerate(page.blocks)
    )
    return [
        (
            block.text,
            *text_stats[i + 1],
            *text_stats[i],
            *text_stats[i + 2],
            *map(int, block_flags),
        )
        for i, (block, block_flags) in enumerate(zip(page.blocks, flags))
    ]
