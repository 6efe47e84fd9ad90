"""Extract the visible text of an HTML page as lines, tagged with roles inferred from the markup."""

import html
import itertools
import re
from collections import Counter

# Bit flags for a line's roles. FURNITURE marks boilerplate.
FURNITURE = 1
ARTICLE = 2
MAIN = 4
LINK = 8
FORM = 16

# Void elements (no content), inline elements (no line break) and boilerplate containers.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_INLINE_TAGS = frozenset(
    """a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q rp rt ruby s
    samp small span strike strong sub sup svg time tt u var wbr""".split()
)
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer header menu nav select".split()
)

# Maps a start tag to the open elements that it implicitly closes.
_IMPLIED_ENDS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Keywords in a class, id or role attribute that indicate boilerplate.
_BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle advert adverts advertisement advertising alert banner breadcrumb
    breadcrumbs comment comments complementary consent contentinfo cookie cookies dialog disqus
    footer gdpr masthead menu modal nav navbar navigation newsletter notice pager pagination popup
    promo related replies reply share sharing sidebar signup social sponsor sponsored subscribe
    toolbar""".split()
)

# Prefixes of class names that describe a state or topic rather than the element's role.
_DESCRIPTIVE_PREFIXES = (
    "has-",
    "with-",
    "no-",
    "layout-",
    "content-sidebar-",
    "tag-",
    "category-",
)

_ATTRIBUTES = r"""[^>=]*(?:=\s*(?:"[^"]*"|'[^']*')?[^>=]*)*"""
_MARKUP = re.compile(
    rf"""<(?:
        !--.*?(?:-->|\Z)
      | (script|style|title|textarea|noscript|template|svg|iframe)(?=[\s>])(?![^>]*/>)
        .*?(?:</\1\s*>|\Z)
      | (/?)([a-z][^\s/>]*)({_ATTRIBUTES})(?:>|\Z)
      | [!?/][^>]*(?:>|\Z)
    )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")


def extract_text_lines(page: str) -> list[tuple[str, int]]:
    """Return (text, role flags) for each non-empty block in order, with HTML entities decoded.

    Malformed HTML is tolerated: unmatched end tags are ignored, and unclosed elements end with
    their parent. If the markup does not identify the main content, it falls back to the smallest
    element that contains the headline and most of the page's plain text.
    """
    parser = _LineParser()
    parts = _MARKUP.split(page)
    parser.add_text(parts[0])
    for closing, tag, attributes, text in zip(
        parts[2::5], parts[3::5], parts[4::5], parts[5::5]
    ):
        if closing:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes)
        if text:
            parser.add_text(text)
    return parser.finish()


class _LineParser:
    def __init__(self) -> None:
        self.lines: list[tuple[str, int]] = []
        self.tags = [""]
        self.roles = [0]
        self.depths = Counter()
        self.pending: list[str] = []
        self.linked = 0
        self.first_lines: list[int] = []
        self.around_headline: list[range] = []

    def finish(self) -> list[tuple[str, int]]:
        self.end_line()
        if any(roles & (ARTICLE | MAIN) for _, roles in self.lines):
            return self.lines
        plain_offsets = [
            0,
            *itertools.accumulate(
                len(line) * (not roles) for line, roles in self.lines
            ),
        ]
        for span in self.around_headline:
            if (
                len(span) > 1
                and 2 * (plain_offsets[span.stop] - plain_offsets[span.start])
                > plain_offsets[-1]
            ):
                for index in span:
                    self.lines[index] = (
                        self.lines[index][0],
                        self.lines[index][1] | MAIN,
                    )
                break
        return self.lines

    def add_text(self, text: str) -> None:
        self.pending.append(html.unescape(text))
        if self.depths["a"]:
            self.linked += len(self.pending[-1].strip())

    def end_line(self) -> None:
        if self.pending:
            if line := " ".join("".join(self.pending).split()):
                self.lines.append(
                    (line, self.roles[-1] | LINK * (2 * self.linked > len(line)))
                )
            self.pending, self.linked = [], 0

    def open(self, tag: str, attributes: str) -> None:
        if tag not in _INLINE_TAGS:
            self.end_line()
        if (
            tag in _VOID_TAGS
            or attributes.endswith((" /", '"/', "'/"))
            or attributes == "/"
        ):
            return
        if tag == "a" or tag not in _INLINE_TAGS:
            self._end_implied(tag)
        roles = _roles_inside(tag, attributes, self.roles[-1])
        if roles != self.roles[-1]:
            self.end_line()
        self.tags.append(tag)
        self.roles.append(roles)
        self.first_lines.append(len(self.lines))
        self.depths[tag] += 1

    def close(self, tag: str) -> None:
        if tag not in _INLINE_TAGS:
            self.end_line()
        if self.depths[tag]:
            while self._pop() != tag:
                pass

    def _end_implied(self, tag: str) -> None:
        self.close("a" if tag == "a" else "p")
        while self.tags[-1] in _IMPLIED_ENDS.get(tag, ()):
            self._pop()

    def _pop(self) -> str:
        if self.roles[-1] != self.roles[-2]:
            self.end_line()
        roles = self.roles.pop()
        span = range(self.first_lines.pop(), len(self.lines))
        if self.around_headline:
            if self.around_headline[0].start in span:
                self.around_headline.append(span)
        elif self.tags[-1] == "h1" and span and not roles:
            self.around_headline.append(span)
        self.depths[self.tags[-1]] -= 1
        return self.tags.pop()


def _roles_inside(tag: str, attributes: str, parent_roles: int) -> int:
    matches = _ATTRIBUTE.findall(attributes.lower()) if attributes else ()
    values = {name: "".join(value) for name, *value in matches}
    if tag == "main" or values.get("role") == "main":
        return parent_roles & ~(FURNITURE | FORM) | MAIN
    if tag == "form":
        parent_roles |= FORM
    if tag == "article" or values.get("itemprop") == "articlebody":
        parent_roles |= ARTICLE
    if tag in _BOILERPLATE_TAGS and not (tag == "header" and parent_roles & ARTICLE):
        return parent_roles | FURNITURE
    if not values or tag in ("html", "body"):
        return parent_roles
    names = " ".join(values.get(name, "") for name in ("class", "id", "role")).split()
    words = re.findall(
        "[a-z]+", " ".join(n for n in names if not n.startswith(_DESCRIPTIVE_PREFIXES))
    )
    is_hidden = "hidden" in values or "display:none" in values.get("style", "").replace(
        " ", ""
    )
    return parent_roles | FURNITURE * (
        is_hidden or not _BOILERPLATE_WORDS.isdisjoint(words)
    )
