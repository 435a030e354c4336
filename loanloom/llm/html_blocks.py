"""Parse HTML into text blocks and their enclosing containers, tolerating malformed markup."""

import html
import re
from collections import Counter
from dataclasses import dataclass, field
from itertools import accumulate, takewhile
from typing import NamedTuple

# HTML tags, grouped by their role in content extraction.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = "iframe noembed noframes noscript script style textarea title".split()
_CONTAINER_TAGS = set("article center div main section table td".split())
_BOILERPLATE_TAGS = set("aside dialog footer form header menu nav".split())
_WIDGET_TAGS = set("audio button canvas label object select svg template video".split())
_PARAGRAPH_TAGS = set(
    """address blockquote br caption dd details dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6
    hgroup hr legend li ol p pre summary tbody tfoot th thead tr ul""".split()
)
_BLOCK_TAGS = _CONTAINER_TAGS | _BOILERPLATE_TAGS | _PARAGRAPH_TAGS
_IGNORED_TAGS = {"html", "head", "body"}
# Maps a start tag to the open elements it implicitly closes, since their end tags are optional.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Words in a class, id or role attribute that indicate boilerplate.
_BOILERPLATE_WORDS = set(
    """ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies dialog discussion disqus footer gdpr
    header masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo
    recommended related replies reply share sharing sidebar signup social sponsor sponsored
    subscribe toolbar topbar widget""".split()
)
# These are ambiguous: they may also describe the layout of a page wrapper, e.g. "sidebar-left".
_LAYOUT_WORDS = {"footer", "form", "header", "menu", "nav", "navbar", "sidebar"}
# Words after one of these qualifiers describe a state or topic, e.g. "page-with-sidebar".
_QUALIFIER_WORDS = {"category", "has", "is", "no", "tag", "with", "without"}
# Names with one of these suffixes also describe a state, e.g. "comments-open".
_STATE_SUFFIXES = ("-closed", "-disabled", "-enabled", "-free", "-open")
_ARTICLE_WORDS = {
    "article",
    "body",
    "content",
    "entry",
    "main",
    "post",
    "story",
    "text",
}

# A block's weight is multiplied by this for each container between it and the one being scored.
_SCORE_DECAY = 0.6
_ARTICLE_BONUS = 1.5
_BOILERPLATE_PENALTY = 0.001
_MAX_PATH_DEPTH = 12
_MAX_SEGMENT_CHARS = 100

_ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+"""
_MARKUP_RE = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))"
    rf"|<(?P<raw>{'|'.join(_RAW_TEXT_TAGS)})(?=[\s/>]){_ATTRIBUTES_PATTERN}(?<!/)>.*?(?:</(?P=raw)\b[^>]*+>?|\Z)"
    rf"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES_PATTERN})>?"
    r"|<[!?/][^>]*+>?",
    re.ASCII | re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE_RE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_HIDDEN_STYLE_RE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_OVERLONG_CHARREF_RE = re.compile(r"&#0*(\d{1,8})\d*")
_CAMEL_CASE_BOUNDARY_RE = re.compile(r"(?<=[a-z])(?=[A-Z])")
_RELEVANT_ATTRIBUTE_RE = re.compile(r"class|hidden|id|role|style", re.IGNORECASE)


class _ElementNames(NamedTuple):
    """An element's `classes` that are stable across pages, and its class, id and role `words`.

    `is_marked` flags definite boilerplate: the element is hidden, or one of its names exactly
    matches a boilerplate word.
    """

    classes: tuple[str, ...] = ()
    words: frozenset[str] = frozenset()
    is_marked: bool = False


@dataclass(eq=False, slots=True)
class Container:
    """An element that either may contain the article or marks its content as boilerplate.

    It spans the page's blocks in the range [`first`, `stop`). `furniture` is the number of
    boilerplate elements (menus, ads, etc.) among itself and its ancestors. Inside an article's own
    header, `title_of` references that article.
    """

    steps: tuple[str, ...]
    parent: "Container | None"
    furniture: int
    is_article: bool
    first: int
    stop: int = 0
    prose: float = 0.0
    title_of: "Container | None" = None

    @property
    def tag(self) -> str:
        """The element's tag name."""
        return self.steps[-1].partition(".")[0].rstrip("!")

    @property
    def path(self) -> str:
        """The DOM path: tags and classes of the last few levels, without ids, indices or digits."""
        return " > ".join(self.steps)

    @property
    def score(self) -> float:
        """The content score, which favors nearby non-link text and penalizes boilerplate.

        Inside boilerplate, only article-like containers score, e.g. when a form wraps the page.
        """
        if self.furniture:
            return self.prose * self.is_article * _BOILERPLATE_PENALTY
        return self.prose * (_ARTICLE_BONUS if self.is_article else 1)


@dataclass(slots=True)
class Block:
    """A paragraph, heading, list item or cell. `is_link` is true if it contains only link text."""

    text: str
    container: Container
    is_link: bool


@dataclass
class Page:
    """A page's blocks and containers, both in document order."""

    blocks: list[Block] = field(default_factory=list)
    containers: list[Container] = field(default_factory=list)

    def best(self) -> Container:
        """Return the highest-scoring container, or the `<article>` element whose body it is."""
        best = ancestor = max(self.containers, key=lambda container: container.score)
        while ancestor and ancestor.furniture == best.furniture:
            if ancestor.tag == "article":
                return ancestor
            ancestor = ancestor.parent
        return best

    def at(self, path: str) -> list[Container]:
        """Return the outermost containers that match `path`."""
        matches = []
        for container in self.containers:
            if container.path == path and (
                not matches or container.first >= matches[-1].stop
            ):
                matches.append(container)
        return matches

    def text(self, containers: list[Container]) -> str:
        """Return the text of `containers`, skipping nested boilerplate and link-only containers."""
        non_link_counts = [0, *accumulate(not block.is_link for block in self.blocks)]

        def is_content(inner: Container, root: Container) -> bool:
            is_link_only = (
                inner is not root
                and non_link_counts[inner.first] == non_link_counts[inner.stop]
            )
            return inner.furniture == root.furniture and not is_link_only

        return "\n".join(
            block.text
            for container in containers
            for block in self.blocks[container.first : container.stop]
            if is_content(block.container, container)
        )


def parse_page(markup: str) -> Page:
    """Parse HTML into blocks and scored containers in linear time.

    If an element classified as boilerplate turns out to be a page wrapper, a second pass is run.
    """
    parser = _PageParser(wrappers=set())
    page = parser.read(markup)
    wrappers = parser.found_wrappers()
    return _PageParser(wrappers).read(markup) if wrappers else page


class _PageParser:
    """Stack-based HTML parser. Elements starting at offsets in `wrappers` are not boilerplate."""

    def __init__(self, wrappers: set[int]):
        self._wrappers = wrappers
        self._doubtful: dict[int, Container] = {}
        self._articles: list[Container] = []
        self._container = Container(
            ("body",), None, furniture=0, is_article=False, first=0
        )
        self._page = Page(containers=[self._container])
        self._open: list[tuple[str, Container | None, bool]] = []
        self._open_breaking: list[str] = []
        self._depths = Counter()
        self._muted = 0
        self._pieces: list[str] = []
        self._unlinked = 0

    def read(self, markup: str) -> Page:
        pos = 0
        for match in _MARKUP_RE.finditer(markup):
            if match.start() > pos:
                self._add(markup[pos : match.start()])
            pos = match.end()
            _, is_end_tag, tag, attributes = match.groups()
            if is_end_tag:
                self._close(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes, match.start())
        self._add(markup[pos:])
        self._end_block()
        while self._open:
            self._pop()
        self._container.stop = len(self._page.blocks)
        return self._page

    def found_wrappers(self) -> set[int]:
        """Return the start offsets of ambiguous boilerplate elements that are really page wrappers.

        An element is a wrapper if it contains `<main>`. If there is no article elsewhere, it also
        qualifies when it contains most of the text plus either an article or nested boilerplate.
        """
        if not self._doubtful:
            return set()
        containers = self._page.containers
        main_ancestors = set()
        section_ancestors = set()
        for node in reversed(containers[1:]):
            if node.tag == "main" or node in main_ancestors:
                main_ancestors.add(node.parent)
            if (
                node.is_article
                or node.furniture > node.parent.furniture
                or node in section_ancestors
            ):
                section_ancestors.add(node.parent)
        if any(
            node.is_article and node.prose and not node.furniture for node in containers
        ):
            section_ancestors.clear()
        text_lengths = (
            0 if block.is_link else len(block.text) for block in self._page.blocks
        )
        char_offsets = [0, *accumulate(text_lengths)]
        return {
            start
            for start, node in self._doubtful.items()
            if node in main_ancestors
            or (
                node in section_ancestors
                and char_offsets[node.stop] - char_offsets[node.first]
                > char_offsets[-1] / 2
            )
        }

    def _add(self, text: str) -> None:
        if self._muted:
            return
        if "&" in text:
            text = html.unescape(_OVERLONG_CHARREF_RE.sub(r"&#\1", text))
        self._pieces.append(text)
        if not self._depths["a"]:
            self._unlinked += len(text.strip(" \t\r\n\xa0|·•/>»,-"))

    def _start(self, tag: str, attributes: str, offset: int) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
        if (
            tag in _VOID_TAGS
            or tag in _IGNORED_TAGS
            or attributes.endswith(('"/', "'/", " /"))
        ):
            return
        if tag == "a":
            self._close("a")
        classes, words, is_marked = _parse_element_names(attributes)
        boilerplate_hints = words & _BOILERPLATE_WORDS | {tag} & _BOILERPLATE_TAGS
        is_boilerplate = (
            is_marked or bool(boilerplate_hints)
        ) and offset not in self._wrappers
        container, suppresses_text = None, False
        if tag in _BLOCK_TAGS:
            implied_end_tags = _IMPLIED_END_TAGS.get(tag, ())
            while self._open_breaking and (open_tag := self._open_breaking[-1]) in (
                "p",
                *implied_end_tags,
            ):
                self._close(open_tag)
            self._open_breaking.append(tag)
            if is_boilerplate or tag in _CONTAINER_TAGS:
                is_article = not _ARTICLE_WORDS.isdisjoint({tag, *words})
                container = self._enter(
                    ".".join([tag, *classes]), is_boilerplate, is_article
                )
                if boilerplate_hints == {"header"} and self._articles:
                    if container.furniture == self._articles[-1].furniture + 1:
                        container.title_of = self._articles[-1]
                may_be_wrapper = not is_marked and (
                    tag == "form" or tag in _CONTAINER_TAGS
                )
                if (
                    is_boilerplate
                    and may_be_wrapper
                    and boilerplate_hints <= _LAYOUT_WORDS
                ):
                    self._doubtful[offset] = container
                if tag == "article":
                    self._articles.append(container)
        else:
            suppresses_text = attributes != "/" and (
                is_boilerplate or tag in _WIDGET_TAGS
            )
        self._open.append((tag, container, suppresses_text))
        self._depths[tag] += 1
        self._muted += suppresses_text

    def _close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
        if self._depths[tag]:
            while self._pop() != tag:
                pass

    def _enter(self, segment: str, is_boilerplate: bool, is_article: bool) -> Container:
        parent = self._container
        self._container = Container(
            (
                *parent.steps[1 - _MAX_PATH_DEPTH :],
                segment[:_MAX_SEGMENT_CHARS] + "!" * is_boilerplate,
            ),
            parent,
            furniture=parent.furniture + is_boilerplate,
            is_article=is_article and not is_boilerplate,
            first=len(self._page.blocks),
            title_of=None if is_boilerplate else parent.title_of,
        )
        self._page.containers.append(self._container)
        return self._container

    def _pop(self) -> str:
        tag, container, suppresses_text = self._open.pop()
        self._depths[tag] -= 1
        self._muted -= suppresses_text
        if tag in _BLOCK_TAGS:
            self._end_block()
            self._open_breaking.pop()
        if tag == "article":
            self._articles.pop()
        if container:
            container.stop, self._container = len(self._page.blocks), container.parent
            if container.furniture == container.parent.furniture:
                container.parent.prose += _SCORE_DECAY * container.prose
        return tag

    def _end_block(self) -> None:
        if not self._pieces:
            return
        if text := " ".join("".join(self._pieces).split()):
            container = self._container
            if container.title_of and self._depths["h1"]:
                container = container.title_of
            self._page.blocks.append(Block(text, container, is_link=not self._unlinked))
            container.prose += min(self._unlinked, len(text))
        self._pieces, self._unlinked = [], 0


def _parse_element_names(attributes: str) -> _ElementNames:
    if not _RELEVANT_ATTRIBUTE_RE.search(attributes):
        return _ElementNames()
    values = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_RE.findall(attributes)
    }
    classes, ids, roles = (
        _extract_stable_names(values.get(name, "")) for name in ("class", "id", "role")
    )
    names = classes | ids | roles
    words = (
        takewhile(lambda w: w not in _QUALIFIER_WORDS, re.findall("[a-z]+", name))
        for name in names
    )
    is_marked = (
        "hidden" in values
        or values.get("aria-hidden", "").lower() == "true"
        or bool(_HIDDEN_STYLE_RE.search(values.get("style", "").lower()))
        or not names.isdisjoint(_BOILERPLATE_WORDS)
    )
    stable_classes = sorted(name for name in classes if not re.search(r"\d", name))
    return _ElementNames(tuple(stable_classes), frozenset().union(*words), is_marked)


def _extract_stable_names(attribute_value: str) -> set[str]:
    """Return an attribute's names, minus state and topic names. "adBox" also yields "ad-box"."""
    return {
        name
        for name in f"{attribute_value} {_CAMEL_CASE_BOUNDARY_RE.sub('-', attribute_value)}".lower().split()
        if name.split("-")[0] not in _QUALIFIER_WORDS
        and not name.endswith(_STATE_SUFFIXES)
    }
