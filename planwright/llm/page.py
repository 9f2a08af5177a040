"""Parse an HTML page into text blocks within scored containers, tolerating malformed markup."""

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape

# HTML element categories.
CONTAINER_TAGS = frozenset("article center div main section td".split())
BLOCKS = CONTAINER_TAGS | frozenset(
    "address aside blockquote caption dd details dialog dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hgroup hr li menu nav ol p pre summary table tbody tfoot th "
    "thead tr ul".split()
)
NON_NESTING_TAGS = frozenset(
    "area base body br col embed head hr html img input link meta source track wbr".split()
)
# Maps a start tag to the open elements it implicitly closes.
IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
# Tags, and keywords in a class, id or role, that indicate boilerplate or article content.
BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header menu nav object select svg template".split()
)
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment "
    "comments complementary consent contentinfo cookie cookies dialog footer header masthead menu "
    "modal nav navbar navigation newsletter notice pagination popup promo related replies reply "
    "share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
ARTICLE_KEYWORDS = frozenset("article content entry main post story".split())

MAX_PATH_DEPTH = 8
# Fraction of a container's score propagated to its parent, which needs more content to outrank it.
SCORE_PROPAGATION_FACTOR = 0.8
ARTICLE_FACTOR = 3
ARTICLE_BONUS = 200
NAMED_FACTOR = 1.5
SURROUNDED_FACTOR = 0.02
MENU_LINKS, MENU_LINK_PART = 3, 0.8

_TAG_BODY = r"""(?:[^>=]+|=\s*(?:"[^"]*"|'[^']*')?)*+"""
_TEXT_AND_MARKUP = re.compile(
    r"((?:[^<]+|<(?![a-zA-Z/!?]))*+)(?:<!--.*?(?:-->|\Z)"
    rf"|<((?i:script|style|title|textarea|noscript|iframe))(?=[\s>]){_TAG_BODY}(?<!/)>"
    r".*?(?:</(?i:\2)\s*>|\Z)"
    rf"|<(/?)([a-zA-Z][^\s/>]*)({_TAG_BODY})>?|<[^>]*>?|\Z)",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
# Prefixes of class names that describe the page's state or topic rather than the element.
_MODIFIER_PREFIX = re.compile(r"(?:category|has|is|no|tag|with)[-_]")


@dataclass(slots=True, eq=False)
class _Element:
    tag: str
    parent: "_Element | None" = None
    path: tuple[str, ...] = ()
    unwanted: bool = False
    surrounded: bool = False
    named: bool = False
    chars: int = 0
    link_chars: int = 0
    links: int = 0
    weight: float = 0
    score: float = 0


class Page:
    """A parsed page, with ``scores`` keyed by each candidate article container's normalised path.

    A path lists tags with their ids and classes, with digits masked. The empty path selects the
    whole page.
    """

    def __init__(self, html: str | None):
        self._elements = [_Element("")]
        self._blocks: list[tuple[_Element, str]] = []
        self._current = self._elements[0]
        self._open = Counter()
        self._parts: list[str] = []
        self._in_link = False
        # An inline boilerplate element suppresses text until it or its enclosing block closes.
        self._muted_by, self._muted_depth, self._muted_in = "", 0, self._current
        for text, _, closing, tag, attributes in _TEXT_AND_MARKUP.findall(html or ""):
            if text and not self._muted_depth:
                self._parts.append(_decode_entities(text))
                self._current.link_chars += self._in_link and len(text.strip())
            if tag:
                self._tag(tag.lower(), bool(closing), attributes)
        self._end_block()
        self.scores = self._score()

    def best_path(self) -> str:
        return max(self.scores, key=self.scores.get, default="")

    def text(self, path: str) -> str:
        """Return the text of the containers at ``path``, excluding boilerplate elements."""
        segments = tuple(path.split(" > ")) if path else ()
        included = set()
        for element in self._elements:
            is_match = element.score > 0 and element.path == segments
            if is_match or element.parent in included and not element.unwanted:
                included.add(element)
        return "\n\n".join(
            text for element, text in self._blocks if element in included
        )

    def _tag(self, tag: str, closing: bool, attributes: str) -> None:
        if tag in BLOCKS:
            self._end_block()
            if closing:
                self._close(tag)
            else:
                self._start(tag, attributes)
        elif tag == "br":
            self._parts.append(" ")
        elif tag in NON_NESTING_TAGS or attributes.endswith("/") and tag != "a":
            return
        elif self._muted_depth:
            self._muted_depth += (tag == self._muted_by) * (-1 if closing else 1)
        elif not closing and _classify_element(tag, attributes)[1]:
            self._muted_by, self._muted_depth, self._muted_in = tag, 1, self._current
        elif tag == "a":
            self._in_link = not closing and "href" in attributes.lower()
            self._current.links += self._in_link

    def _start(self, tag: str, attributes: str) -> None:
        while self._current.tag in ("p", *IMPLIED_END_TAGS.get(tag, ())):
            self._close(self._current.tag)
        if tag in NON_NESTING_TAGS:
            return
        segment, reasons, has_article_hint = _classify_element(tag, attributes)
        parent = self._current
        ignored_reasons = {"header"} if self._open["article"] else set()
        is_boilerplate = bool(reasons - ignored_reasons) and tag != "main"
        path = (
            (*parent.path, segment)[-MAX_PATH_DEPTH:]
            if tag in CONTAINER_TAGS or is_boilerplate
            else parent.path
        )
        in_boilerplate = parent.unwanted or parent.surrounded
        self._current = _Element(
            tag, parent, path, is_boilerplate, in_boilerplate, has_article_hint
        )
        self._elements.append(self._current)
        self._open[tag] += 1

    def _close(self, tag: str) -> None:
        target_depth = self._open[tag] - 1
        while self._open[tag] > target_depth >= 0:
            if self._muted_depth and self._current is self._muted_in:
                self._muted_depth = 0
            self._open[self._current.tag] -= 1
            self._current, self._in_link = self._current.parent, False

    def _end_block(self) -> None:
        if self._parts:
            if text := " ".join("".join(self._parts).split()):
                self._blocks.append((self._current, text))
                self._current.chars += len(text)
            self._parts.clear()

    def _score(self) -> dict[str, float]:
        """Score containers bottom-up by their amount of non-link text."""
        scores: dict[str, float] = {}
        for element in self._elements:
            element.weight = max(element.chars - element.link_chars, element.chars / 10)
        for element in reversed(self._elements):
            if element.tag in ("div", "ol", "td", "ul") and element.links >= MENU_LINKS:
                element.unwanted |= element.link_chars >= MENU_LINK_PART * element.chars
            if element.unwanted:
                continue
            if element.tag in CONTAINER_TAGS or not element.parent:
                element.score = _container_score(element)
            if element.score > 0:
                path = " > ".join(element.path)
                scores[path] = max(scores.get(path, 0), element.score)
            if parent := element.parent:
                parent.weight += element.weight * (
                    SCORE_PROPAGATION_FACTOR if element.tag in CONTAINER_TAGS else 1
                )
                parent.chars += element.chars
                parent.link_chars += element.link_chars
                parent.links += element.links
        return scores


def _container_score(element: _Element) -> float:
    """Score a container as an article candidate.

    Inside boilerplate, which may be a mislabelled wrapper, only ``article`` and ``main`` score.
    """
    score = element.weight * (NAMED_FACTOR if element.named else 1)
    if element.tag == "article":
        score = ARTICLE_FACTOR * element.weight + ARTICLE_BONUS
    if element.surrounded:
        return SURROUNDED_FACTOR * score if element.tag in ("article", "main") else 0
    return score


def _classify_element(tag: str, attributes: str) -> tuple[str, frozenset[str], bool]:
    """Return an element's path segment, boilerplate reasons and whether it has an article hint."""
    reasons = BOILERPLATE_TAGS & {tag}
    if not attributes:
        return tag, reasons, tag == "main"
    attrs = {
        name: "".join(value) for name, *value in _ATTRIBUTE.findall(attributes.lower())
    }
    selectors = [f"#{name}" for name in attrs.get("id", "").split()]
    selectors += [
        f".{name}"
        for name in attrs.get("class", "").split()
        if not _MODIFIER_PREFIX.match(name)
    ]
    # Ignore heading ids, which are usually generated from the heading text.
    hints = [
        name for name in selectors if name[0] == "." or not re.fullmatch("h[1-6]", tag)
    ]
    words = set(re.findall("[a-z]+", " ".join([*hints, attrs.get("role", "")])))
    reasons |= BOILERPLATE_KEYWORDS & words
    if "hidden" in attrs or "display:none" in attrs.get("style", "").replace(" ", ""):
        reasons |= {"hidden"}
    segment = tag + "".join(sorted({re.sub(r"\d+", "*", name) for name in selectors}))
    return segment, reasons, tag == "main" or bool(ARTICLE_KEYWORDS & words)


def _decode_entities(text: str) -> str:
    """Decode HTML entities, replacing overlong numeric references with U+FFFD.

    Python rejects integers with thousands of digits, which are not valid code points anyway.
    """
    return unescape(re.sub(r"&#\d{100,};?", "\ufffd", text)) if "&" in text else text
