"""Lenient parsing of possibly malformed HTML into text blocks and a balanced stream of terms."""

import html
import re
import zlib
from collections import defaultdict

from wayfold.llm.wrappers import TEXT_KEY, Term, collapse_repeats

# HTML element categories that determine nesting and text block boundaries.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q ruby s "
    "samp small span strike strong sub sup time tt u var wbr".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PHRASING_TAGS = INLINE_TAGS | frozenset(
    "audio button iframe noscript select svg video".split()
)
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
    "option": {"option"},
}

# Tags, and words in class, id or role attributes, that mark an element as boilerplate.
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header iframe menu nav noscript object select "
    "svg template video".split()
)
BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert adverts advertisement advertising alert banner breadcrumb "
    "breadcrumbs comment comments complementary consent contentinfo cookie cookies dialog disqus "
    "footer header hidden masthead menu modal nav navbar navigation newsletter notice pager "
    "pagination popup promo related replies reply share sharing sidebar social sponsor sponsored "
    "subscribe toolbar widget".split()
)

_ATTRIBUTES_PATTERN = r"""[^>=]*(?:=\s*(?:"[^"]*"|'[^']*')?[^>=]*)*"""
_MARKUP_RE = re.compile(
    rf"""<(?: !--.*?(?:-->|\Z)
         | (script|style|title|textarea)(?=[\s/>]) .*? (?:</\1[^>]*>|\Z)
         | (/?)([a-z][^\s/>]*)({_ATTRIBUTES_PATTERN})>?
         | [!?/][^>]*>? )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_RE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
# Python rejects integers with thousands of digits. Eight digits already exceed every code point.
_LONG_CHARREF_RE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


def parse_page(page: str) -> tuple[Term, list[str]]:
    """Return a term tree matching only this page, and the page's non-empty text blocks in order.

    An element's key is its tag and the words of its class, id and role, joined by dots.
    """
    parser = _PageParser()
    parts = _MARKUP_RE.split(page.removeprefix("\N{BYTE ORDER MARK}"))
    for text, slash, tag, attributes in zip(
        parts[::5], parts[2::5], parts[3::5], parts[4::5]
    ):
        if text:
            parser.add_text(text)
        if tag and slash:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes)
    parser.add_text(parts[-1])
    return parser.finish(), parser.blocks


def _extract_attribute_words(attributes: str) -> list[str]:
    words = []
    for name, raw_value in _ATTRIBUTE_RE.findall(attributes):
        name, value = name.lower(), raw_value.lower()
        if name in ("class", "id", "role"):
            words += re.findall("[a-z]+", value)
            # camelCase can be one word ("sideBar") or two ("cookieNotice"), so keep both forms.
            if raw_value != value:
                camel_case_words = map(str.lower, re.findall("[A-Z]?[a-z]+", raw_value))
                words += [word for word in camel_case_words if word not in words]
        elif name == "hidden" or (
            name == "style" and "display:none" in value.replace(" ", "")
        ):
            words.append("hidden")
    return words


class _PageParser:
    """Tracks open elements, infers missing end tags and groups text into blocks."""

    def __init__(self) -> None:
        self.blocks: list[str] = []
        self._tags, self._open = [""], [Term("page")]
        self._n_open: dict[str, int] = defaultdict(int)
        self._text: list[str] = []
        self._in_link, self._n_link_chars = False, 0

    def add_text(self, text: str) -> None:
        if "&" in text:
            text = html.unescape(_LONG_CHARREF_RE.sub(r"&#\1", text))
        self._text.append(text)
        if self._in_link:
            self._n_link_chars += len(text.strip())

    def open(self, tag: str, attributes: str) -> None:
        if tag in ("html", "head", "body"):
            return
        if tag in VOID_TAGS:
            if tag in ("br", "hr"):
                self._text.append(" ")
            return
        words = _extract_attribute_words(attributes) if attributes else []
        # Ignore boilerplate words in <pre>: syntax highlighters also use classes like "comment".
        if tag in INLINE_TAGS and (
            BOILERPLATE_WORDS.isdisjoint(words) or self._n_open["pre"]
        ):
            self._in_link |= tag == "a"
            return
        self._end_block()
        while (self._tags[-1] == "p" and tag not in _PHRASING_TAGS) or (
            tag in _IMPLICITLY_CLOSED_BY.get(self._tags[-1], ())
        ):
            self._pop()
        is_self_closing_svg = tag == "svg" and attributes.endswith("/")
        if not is_self_closing_svg:
            self._n_open[tag] += 1
            self._tags.append(tag)
            self._open.append(Term(".".join([tag, *words])))

    def close(self, tag: str) -> None:
        if tag == "a":
            self._in_link = False
        if tag in INLINE_TAGS and tag != self._tags[-1]:
            return
        self._end_block()
        if self._n_open[tag]:
            while self._pop() != tag:
                pass

    def finish(self) -> Term:
        self._end_block()
        while len(self._open) > 1:
            self._pop()
        page = self._open[0]
        page.children = collapse_repeats(page.children)
        return page

    def _pop(self) -> str:
        """Close the innermost element and return its tag. Elements without text are dropped."""
        element = self._open.pop()
        if len(element.children) > 1:
            element.children = collapse_repeats(element.children)
        if element.children:
            # Without attributes, only the first child's tag distinguishes a menu from an article.
            if element.key in ("div", "section", "article", "td"):
                element.key += f".>{element.children[0].key.partition('.')[0]}"
            self._open[-1].children.append(element)
        self._n_open[self._tags[-1]] -= 1
        return self._tags.pop()

    def _end_block(self) -> None:
        if not self._text:
            return
        if block := " ".join("".join(self._text).split()):
            term = Term(
                TEXT_KEY, literal=zlib.crc32(block.encode()), blocks=[len(self.blocks)]
            )
            term.n_chars, term.n_link_chars = len(block), min(
                len(block), self._n_link_chars
            )
            self._open[-1].children.append(term)
            self.blocks.append(block)
        self._text, self._n_link_chars = [], 0
