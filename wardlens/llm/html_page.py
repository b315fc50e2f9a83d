"""Parse an HTML page into an element tree with browser-like error tolerance, and flag its boilerplate."""

import re
from collections import Counter
from functools import lru_cache
from html import unescape
from typing import NamedTuple

# HTML tags, grouped by parsing and layout behavior.
_RAW_TAGS = "script style textarea title noscript iframe noembed noframes".split()
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_CODE_TAGS = {"code", "pre"}
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = _HEADING_TAGS | set(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer form"
    " header hgroup hr legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)

# Maps a start tag to the open tags it implicitly closes and the scope boundaries that stop the search for them.
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "a": ({"a"}, _BLOCK_TAGS),
}

# Tags, ARIA roles and class or id keywords that indicate boilerplate.
_BOILERPLATE_TAGS = set(
    "aside audio button canvas dialog footer menu nav object select svg template video".split()
)
_BOILERPLATE_ROLES = set(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search toolbar".split()
)
_BOILERPLATE_WORDS = set(
    "ad adbox ads adsbygoogle adslot alert consent copyright crumbs discussion disqus foot gdpr masthead modal pager"
    " pagination popup promo rail recommended related replies reply respond responses share sharing side signup social"
    " subscribe toolbar topbar widget widgets".split()
)

# These also match as a prefix or suffix of a longer word, as in "sitefooter".
_BOILERPLATE_STEMS = tuple(
    "advert banner breadcrumb comment cookie footer menu nav newsletter notice notification sidebar sponsor".split()
)
_BOILERPLATE_EXCEPTIONS = {"commentary", "naval", "navy"}

# Class or id keywords that indicate the main content.
_CONTENT_WORDS = set("article body content entry main post story text".split())

_TOKEN = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    rf"|({'|'.join(_RAW_TAGS)})(?=[\s/>]).*?(?:</\1\s*>|\Z)"
    r"""|(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)(?:>|\Z)"""
    r"|[!?][^>]*>?)",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_OVERLONG_REFERENCE = re.compile(r"&#\d{100,};?")
_SERIAL_NUMBER = re.compile(r"[-_]\d+|\d{3,}|[.>]")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_STATE_CLASS = re.compile(
    r"(?:has|is|no|with|without|tag|category|author|format|status)[-_]", re.IGNORECASE
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


class ElementFeatures(NamedTuple):
    """Features extracted from an element's start tag."""

    step: str
    link: bool = False
    furniture: bool = False
    suspect: bool = False
    header: bool = False
    content: bool = False
    landmark: bool = False


class Element:
    """An HTML element, with character counts for the non-boilerplate text in its subtree."""

    __slots__ = "tag traits parent in_link in_content dropped landmark announced prose linked links heading".split()

    def __init__(self, tag: str, features: ElementFeatures, parent: "Element | None"):
        self.tag = tag
        self.traits = features
        self.parent = parent
        self.in_link = features.link or parent is not None and parent.in_link
        self.in_content = parent is not None and (
            parent.traits.content or parent.in_content
        )
        self.dropped = features.furniture
        self.landmark = features.landmark
        self.announced = int(features.content and not features.suspect)
        self.prose = self.linked = self.heading = 0
        self.links = int(features.link)


class Page:
    """A parsed page: ``elements`` in document order from the body, and text ``runs`` with ``None`` between blocks."""

    def __init__(self, html: str):
        self.elements = [Element("body", ElementFeatures("body"), None)]
        self.runs: list[tuple[Element, str] | None] = []
        self._open = self.elements[:]
        self._open_tags = Counter()
        position, after_break = 0, False
        for token in _TOKEN.finditer(html):
            if token.start() > position:
                after_break &= not self._add_text(html[position : token.start()])
            position = token.end()
            _, closing, tag, attributes = token.groups()
            if tag is None or (tag := tag.lower()) in ("html", "head", "body"):
                continue
            if tag == "br":
                self.runs.append(None if after_break else (self._open[-1], " "))
                after_break = True
            elif closing:
                self._end(tag)
            else:
                self._start(tag, attributes)
        self._add_text(html[position:])
        self._drop_furniture()

    def _add_text(self, raw: str) -> int:
        element, text = self._open[-1], unescape(
            _OVERLONG_REFERENCE.sub("&#0;", raw) if "&#" in raw else raw
        )
        self.runs.append((element, text))
        char_count = len(text.strip())
        if element.in_link:
            element.linked += char_count
        else:
            element.prose += char_count
        return char_count

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end("p")
        if tag in _IMPLIED_END_TAGS:
            self._end_nearest(*_IMPLIED_END_TAGS[tag])
        if tag not in _VOID_TAGS and (
            tag in _BLOCK_TAGS or tag == "a" or not attributes.endswith("/")
        ):
            is_plain_link = (
                tag == "a" and "href" in attributes and "class" not in attributes
            )
            element = Element(
                tag,
                _extract_features(tag, "href" if is_plain_link else attributes),
                self._open[-1],
            )
            self.elements.append(element)
            self._open.append(element)
            self._open_tags[tag] += 1

    def _end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.runs.append(None)
        if self._open[-1].tag == tag:
            self._open_tags[self._open.pop().tag] -= 1
        elif self._open_tags[tag]:
            self._end_nearest(
                {tag},
                (
                    set()
                    if tag in _BLOCK_TAGS or tag in _BOILERPLATE_TAGS
                    else _BLOCK_TAGS
                ),
            )

    def _end_nearest(self, tags: set[str], boundary_tags: set[str]) -> None:
        """Close the innermost open element in ``tags`` and its descendants. The search stops at ``boundary_tags``."""
        if not any(self._open_tags[tag] for tag in tags):
            return
        for depth in range(len(self._open) - 1, 0, -1):
            if self._open[depth].tag in tags:
                while len(self._open) > depth:
                    self._open_tags[self._open.pop().tag] -= 1
                return
            if self._open[depth].tag in boundary_tags:
                return

    def _drop_furniture(self) -> None:
        """Aggregate text counts bottom-up, and drop subtrees that are known or suspected boilerplate or link lists.

        A suspected or header-like element is kept if it wraps the whole page: it contains most of the body text, plus
        the title, the main landmark or every element marked as content. An article's own header is also kept.
        """
        subtree_chars = {
            element: 0 if element.tag in _HEADING_TAGS else element.prose
            for element in self.elements
        }
        total_chars = sum(subtree_chars.values())
        content_count = sum(element.announced for element in self.elements)
        for element in reversed(self.elements[1:]):
            parent, features = element.parent, element.traits
            if element.tag in _HEADING_TAGS:
                element.heading = element.prose = element.prose + element.linked
                element.linked = element.links = 0
            is_likely_boilerplate = features.suspect and parent.tag not in _CODE_TAGS
            if (
                is_likely_boilerplate
                or features.header
                and not (element.heading and element.in_content)
            ):
                has_article = element.landmark or element.announced == content_count > 0
                element.dropped |= not (
                    has_article
                    and 2 * subtree_chars[element] > total_chars
                    and element.tag != "header"
                )
            if (
                element.links >= 3
                and element.linked > 4 * element.prose
                and element.tag != "p"
            ):
                element.dropped |= not element.landmark
            subtree_chars[parent] += subtree_chars[element]
            parent.announced += element.announced
            if not element.dropped:
                parent.prose += element.prose
                parent.linked += element.linked
                parent.links += element.links
                parent.heading += element.heading
                parent.landmark |= element.landmark
        for element in self.elements[1:]:
            element.dropped |= element.parent.dropped


def _is_boilerplate_word(word: str) -> bool:
    return (
        word in _BOILERPLATE_WORDS
        or word.startswith(_BOILERPLATE_STEMS)
        or word.endswith(_BOILERPLATE_STEMS)
    )


@lru_cache(maxsize=4096)
def _extract_features(tag: str, attributes: str) -> ElementFeatures:
    """Extract start tag features. ``step`` is the tag and its sorted classes, minus numeric ids and state classes."""
    attrs = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    classes = [
        name for name in attrs.get("class", "").split() if not _STATE_CLASS.match(name)
    ]
    names = classes if tag in _HEADING_TAGS else [*classes, attrs.get("id", "")]
    words = {word.lower() for name in names for word in _NAME_WORD.findall(name)}
    normalized_names = {
        _SERIAL_NUMBER.sub("", name).lower() for name in classes or names
    }
    role = attrs.get("role", "").lower()
    hidden = (
        "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or _HIDDEN_STYLE.search(attrs.get("style", ""))
    )
    is_main = tag == "main" or role == "main" or attrs.get("itemprop") == "articleBody"
    return ElementFeatures(
        step=".".join([tag, *sorted(normalized_names - {""})]),
        link=tag == "a" and "href" in attrs,
        furniture=tag in _BOILERPLATE_TAGS
        or role in _BOILERPLATE_ROLES
        or bool(hidden),
        suspect=tag == "form"
        or any(map(_is_boilerplate_word, words - _BOILERPLATE_EXCEPTIONS)),
        header=tag not in _HEADING_TAGS
        and any("header" in word for word in [tag, *words]),
        content=is_main or tag == "article" or not words.isdisjoint(_CONTENT_WORDS),
        landmark=is_main or tag == "h1",
    )
