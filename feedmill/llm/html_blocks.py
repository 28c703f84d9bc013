"""Parse HTML into visible text blocks and label each one based on its markup."""

import re
from bisect import bisect_left
from collections import Counter
from functools import partial
from html import unescape
from typing import NamedTuple

# Section labels derived from markup, ordered from most to least likely to be boilerplate.
BOILERPLATE, NAMED_BOILERPLATE, UNMARKED, CONTENT, ARTICLE = range(-2, 3)

# Tags grouped by how they lay out text, following the HTML standard.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body button caption center dd details dialog div dl dt "
    "fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main "
    "menu nav ol p pre section select summary table tbody td tfoot th thead tr ul".split()
)
GROUPING_TAGS = frozenset(
    "blockquote dl figure hgroup ol table tbody tfoot thead tr ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
RAW_TEXT_TAGS = ("script", "style", "title", "textarea", "noscript", "iframe")
NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav".split())
# Maps each tag to the start tags that implicitly close it.
IMPLICITLY_CLOSED_BY = {
    "p": BLOCK_TAGS - {"button", "select"},
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}

# Common keywords in class names, ids and roles for each type of section.
BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement advertising alert banner breadcrumb breadcrumbs complementary "
    "consent contentinfo cookie cookies copyright dialog foot footer header login masthead menu "
    "modal nav navbar navigation newsletter notice pagination popup promo recommended related "
    "search share sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar "
    "widget".split()
)
COMMENT_NAMES = frozenset(
    "comment comments discussion replies reply respond responses".split()
)
OVERLAY_NAMES = frozenset("consent cookie cookies modal popup".split())
ARTICLE_NAMES = frozenset("article entry post story".split())
CONTENT_NAMES = ARTICLE_NAMES | {"content", "main", "prose"}
# Class names such as "has-sidebar" describe the surrounding layout, not the element itself.
LAYOUT_NAME_REGEX = re.compile(
    r"(?:has|with|no|tag|category)[-_]|.*[-_](?:open|closed|enabled)$"
)

# A wrapper is labelled as boilerplate but contains the article, which must exceed this length.
MIN_ARTICLE_CHARS = 200

_MARKUP_REGEX = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<(?P<raw>{'|'.join(RAW_TEXT_TAGS)})(?=[\s/>]).*?(?:</(?P=raw)\b[^>]*>?|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)"
    r"""(?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?"""
    r"|<[!?/][^>]*+>?",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE_REGEX = re.compile(r"""([^\s=]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_HIDDEN_STYLE_REGEX = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_NAME_WORDS = partial(re.findall, r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


class Element(NamedTuple):
    """An open HTML element and the state it inherits from its ancestors.

    ``boxes`` holds the ids of the nearest block-level elements. ``containers`` is the same, but
    skips elements that only group list items, table cells and similar. ``part`` is the id of the
    section element that set the label in ``marking``. ``shell`` is the id of the nearest
    boilerplate root: an element that sets or repeats a boilerplate label.
    """

    tag: str
    boxes: tuple[int, int, int] = (0, 0, 0)
    containers: tuple[int, int, int] = (0, 0, 0)
    box_tag: str = "body"
    marking: int = UNMARKED
    part: int = 0
    shell: int = 0
    in_link: bool = False
    unseen: bool = False


class Block(NamedTuple):
    """The text between two block boundaries. ``home`` is the element that contains most of it."""

    text: str
    link_chars: int
    home: Element


def parse_text_blocks(html: str) -> list[Block]:
    """Return the text blocks in document order, with entities decoded and whitespace collapsed.

    Malformed HTML is handled roughly as in a browser: paragraphs and list items close implicitly,
    unmatched end tags are ignored, and all open elements close at the end of input. Labels that
    conflict with the overall page structure are corrected.
    """
    wrappers: set[int] = set()
    blocks, boilerplate_parents = _read(html, wrappers)
    while candidates := _find_wrappers(blocks, boilerplate_parents):
        wrappers = _select_wrappers_to_unwrap(html, wrappers, candidates)
        blocks, boilerplate_parents = _read(html, wrappers)
    secondary_articles = _find_secondary_articles(blocks)
    for i, block in enumerate(blocks):
        if block.home.part in secondary_articles:
            blocks[i] = block._replace(
                home=block.home._replace(marking=NAMED_BOILERPLATE)
            )
    return blocks


def _find_wrappers(
    blocks: list[Block], boilerplate_parents: dict[int, int]
) -> list[int]:
    """Shells such as an unclosed menu, with the headline and most prose; the outermost first."""
    if _has_content(blocks):
        return []
    prose_by_section = _count_prose_by_section(blocks)
    prose_threshold = max(prose_by_section.total() / 2, MIN_ARTICLE_CHARS)
    longest_section = max(prose_by_section, key=prose_by_section.get, default=0)
    prose_chars = Counter()
    headline_counts = Counter()
    for text, link_chars, element in blocks:
        if element.marking < UNMARKED and element.part == longest_section:
            prose_chars[element.shell] += len(text) - link_chars
            headline_counts[element.shell] += element.box_tag == "h1"
    for child, parent in reversed(boilerplate_parents.items()):
        prose_chars[parent] += prose_chars[child]
        headline_counts[parent] += headline_counts[child]
    candidates = (root for root in boilerplate_parents if root >= longest_section)
    return [
        root
        for root in candidates
        if headline_counts[root] and prose_chars[root] > prose_threshold
    ]


def _select_wrappers_to_unwrap(
    html: str, wrappers: set[int], candidates: list[int]
) -> set[int]:
    """Return ``wrappers`` plus the shortest prefix of ``candidates`` that exposes labelled content.

    If no prefix does, all candidates are added. Binary search limits the number of reparses for
    deeply nested wrappers.
    """

    def exposes_content(count: int) -> bool:
        return _has_content(_read(html, wrappers.union(candidates[:count]))[0])

    return wrappers.union(
        candidates[
            : bisect_left(range(len(candidates)), True, lo=1, key=exposes_content)
        ]
    )


def _has_content(blocks: list[Block]) -> bool:
    return any(block.home.marking > UNMARKED for block in blocks)


def _find_secondary_articles(blocks: list[Block]) -> set[int]:
    """Return the section ids of teasers and comments on a page with multiple articles.

    These are the articles without a headline or, if none has one, the short articles.
    """
    articles = {element.part for _, _, element in blocks if element.marking == ARTICLE}
    if len(articles) < 2:
        return set()
    headline_sections = {
        block.home.part
        for i, (_, link_chars, element) in enumerate(blocks)
        if element.box_tag == "h1" and element.marking >= UNMARKED and not link_chars
        for block in blocks[i : i + 2]
    }
    if headline_sections & articles:
        return articles - headline_sections
    prose_chars = _count_prose_by_section(blocks)
    max_prose_chars = max(
        prose_chars[section] for section in articles | headline_sections
    )
    return {
        section for section in articles if 2 * prose_chars[section] < max_prose_chars
    }


def _count_prose_by_section(blocks: list[Block]) -> Counter:
    prose_chars = Counter()
    for text, link_chars, element in blocks:
        prose_chars[element.part] += len(text) - link_chars
    return prose_chars


def _read(html: str, wrappers: set[int]) -> tuple[list[Block], dict[int, int]]:
    """Return the blocks and a map of each boilerplate root to its parent root, in document order."""
    blocks: list[Block] = []
    boilerplate_parents: dict[int, int] = {}
    fragments: list[tuple[str, Element]] = []
    stack = [Element("")]
    open_tags = Counter()
    position = 0

    def add_text(text: str) -> None:
        if text and not stack[-1].unseen:
            fragments.append((unescape(text), stack[-1]))

    def flush_block() -> None:
        if text := " ".join("".join(fragment for fragment, _ in fragments).split()):
            primary_element = max(
                fragments, key=lambda fragment: len(fragment[0].strip())
            )[1]
            link_chars = sum(
                len(fragment.strip())
                for fragment, element in fragments
                if element.in_link
            )
            blocks.append(Block(text, min(link_chars, len(text)), primary_element))
        fragments.clear()

    def close_tag(tag: str) -> None:
        while open_tags[tag]:
            closed_tag = stack.pop().tag
            open_tags[closed_tag] -= 1
            if closed_tag == tag:
                break

    for match in _MARKUP_REGEX.finditer(html):
        add_text(html[position : match.start()])
        position, tag = match.end(), (match["tag"] or "").lower()
        if tag in BLOCK_TAGS and fragments:
            flush_block()
        if tag == "br":
            add_text(" ")
        elif match["end"]:
            close_tag(tag)
        elif tag and tag not in VOID_TAGS:
            while tag in IMPLICITLY_CLOSED_BY.get(stack[-1].box_tag, ()):
                close_tag(stack[-1].box_tag)
            if tag not in NON_TEXT_TAGS or not match["attributes"].endswith("/"):
                stack.append(
                    _create_element(
                        stack[-1], tag, match["attributes"], position, wrappers
                    )
                )
                open_tags[tag] += 1
                if stack[-1].shell == position:
                    boilerplate_parents[position] = stack[-2].shell
    add_text(html[position:])
    flush_block()
    return blocks, boilerplate_parents


def _create_element(
    parent: Element, tag: str, raw_attrs: str, element_id: int, wrappers: set[int]
) -> Element:
    is_hidden = parent.unseen or tag in NON_TEXT_TAGS
    keywords = set()
    if raw_attrs and tag not in ("html", "body"):
        attrs = {
            name.lower(): value.strip("\"'")
            for name, value in _ATTRIBUTE_REGEX.findall(raw_attrs)
        }
        is_hidden |= "hidden" in attrs or bool(
            _HIDDEN_STYLE_REGEX.search(attrs.get("style", ""))
        )
        for name in " ".join(
            attrs.get(attr, "") for attr in ("class", "id", "role")
        ).split():
            if not LAYOUT_NAME_REGEX.match(name):
                keywords.update(word.lower() for word in _NAME_WORDS(name))
    is_block = tag in BLOCK_TAGS
    is_container = is_block and tag not in GROUPING_TAGS
    label = (
        parent.marking
        if element_id in wrappers
        else _classify_element(parent.marking, tag, keywords)
    )
    starts_section = label != parent.marking or (tag == "article" and label == ARTICLE)
    is_boilerplate_root = (
        label < UNMARKED
        and element_id not in wrappers
        and (starts_section or _classify_element(UNMARKED, tag, keywords) == label)
    )
    return Element(
        tag,
        (element_id, *parent.boxes[:2]) if is_block else parent.boxes,
        (element_id, *parent.containers[:2]) if is_container else parent.containers,
        tag if is_block else parent.box_tag,
        label,
        element_id if starts_section else parent.part,
        element_id if is_boilerplate_root else parent.shell,
        parent.in_link or (tag == "a" and "href" in raw_attrs.lower()),
        is_hidden,
    )


def _classify_element(parent_label: int, tag: str, keywords: set[str]) -> int:
    """Label an element from its parent's label, its tag and its class, id and role keywords.

    Boilerplate tags, comment sections and overlays make all their descendants boilerplate. Other
    boilerplate keywords can be overridden by a nested article.
    """
    in_article = parent_label >= CONTENT or (
        parent_label == UNMARKED and not keywords.isdisjoint(ARTICLE_NAMES)
    )
    if in_article and (tag == "header" or "header" in keywords):
        return ARTICLE if parent_label == ARTICLE else UNMARKED
    if parent_label == BOILERPLATE or tag in BOILERPLATE_TAGS:
        return BOILERPLATE
    if tag in BLOCK_TAGS and (keywords & COMMENT_NAMES or keywords & OVERLAY_NAMES):
        return BOILERPLATE
    if tag == "main":
        return max(parent_label, CONTENT)
    if tag == "form" or not keywords.isdisjoint(BOILERPLATE_NAMES):
        return NAMED_BOILERPLATE
    if tag == "article" or not keywords.isdisjoint(CONTENT_NAMES):
        label = ARTICLE if tag == "article" else CONTENT
        return (
            UNMARKED if parent_label == NAMED_BOILERPLATE else max(parent_label, label)
        )
    return parent_label
