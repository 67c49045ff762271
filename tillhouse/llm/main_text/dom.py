"""Parse an HTML page into a tree of block elements with text blocks as leaves.

Malformed markup is handled as in browsers: missing end tags are implied, stray ones are ignored,
and an unterminated script or comment consumes the rest of the page. Parsing is non-recursive and
runs in linear time.
"""

import re
from collections import Counter
from html import unescape

# Node roles, derived from the markup. FURNITURE marks boilerplate such as navigation and footers.
ROOT, ARTICLE, REGION, FURNITURE, BOX, PROSE, HEADLINE, TEXT = ROLES = range(8)


def _to_name_set(text: str) -> frozenset[str]:
    return frozenset(text.split())


# Block-level elements. All others are treated as inline and contribute only their text.
_TAG_ROLES = {
    "article": ARTICLE,
    "main": ARTICLE,
    "h1": HEADLINE,
    **dict.fromkeys(
        _to_name_set("aside button dialog footer form header menu nav"), FURNITURE
    ),
    **dict.fromkeys(
        _to_name_set("center details div fieldset section table tbody td tr"), BOX
    ),
    **dict.fromkeys(
        _to_name_set(
            "address blockquote caption dd dl dt figcaption figure h2 h3 h4 h5 h6 hgroup li ol p "
            "pre summary tfoot th thead ul"
        ),
        PROSE,
    ),
}
# Open elements that a start tag implicitly closes, in addition to an open <p>.
_IMPLIED_END_TAGS = {
    "li": _to_name_set("li"),
    **dict.fromkeys(("dd", "dt"), _to_name_set("dd dt")),
    **dict.fromkeys(("td", "th"), _to_name_set("td th")),
    "tr": _to_name_set("td th tr"),
}
# Keywords in a class, id or role that mark an element as boilerplate or as the main content region.
_BOILERPLATE_KEYWORDS = _to_name_set(
    "ad ads adsense advert advertisement advertising adverts alert banner breadcrumb breadcrumbs "
    "comment comments complementary consent contentinfo cookie cookies dialog discussion foot "
    "footer gdpr header login masthead menu modal nav navbar navigation newsletter notice pager "
    "pagination popup promo recommended related replies reply search share sharing side sidebar "
    "signup social sponsor sponsored subscribe toolbar topbar widget"
)
_CONTENT_KEYWORDS = _to_name_set("article content entry main post story")

_TOKEN_PATTERN = re.compile(
    r"<(?:!--.*?(?:-->|\Z)|[!?][^>]*+>?"
    r"|(script|style|title|textarea|noscript|template|svg|iframe|select)(?=[\s>])[^>]*+(?<!/)>"
    r".*?(?:</\1\s*>|\Z)"
    r"|(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+\"[^\"]*+\"|=\s*+'[^']*+'|=)*+)>?)",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


class Page:
    """A parsed page, stored as parallel per-node lists in document order. The root is node 0.

    Only ``TEXT`` leaves have values in ``texts`` and ``linked`` (the link character count).
    """

    def __init__(self, html: str):
        self.parents = [0]
        self.roles = [ROOT]
        self.texts = [""]
        self.linked = [0]
        self._open: list[tuple[str, int]] = [("", 0)]
        self._open_tags: Counter[str] = Counter()
        self._open_articles = 0
        self._pending: list[str] = []
        self._pending_linked = 0

        tokens = _TOKEN_PATTERN.split(html.removeprefix("\N{BYTE ORDER MARK}"))
        in_link = after_break = False
        self._add_text(tokens[0], in_link)
        for slash, tag, attributes, text in zip(
            *(tokens[start::5] for start in (2, 3, 4, 5))
        ):
            tag = tag and tag.lower()
            if tag == "a":
                in_link = not slash and "href" in attributes.lower()
            elif tag == "hr" or (tag == "br" and after_break):
                self._end_block()
            elif tag == "br":
                self._pending.append(" ")
            elif tag in _TAG_ROLES:
                self._end_block()
                if slash:
                    self._close(tag)
                    in_link = False
                else:
                    self._start(tag, attributes)
            after_break = (tag == "br" or after_break) and not text.strip()
            if text:
                self._add_text(text, in_link)
        self._end_block()

    def _add_text(self, text: str, in_link: bool) -> None:
        if "&" in text:
            text = unescape(_OVERLONG_CHAR_REF_PATTERN.sub(r"&#\1", text))
        self._pending.append(text)
        if in_link:
            self._pending_linked += len(text.strip())

    def _end_block(self) -> None:
        if self._pending:
            if text := " ".join("".join(self._pending).split()):
                self._add_node(TEXT, text, min(self._pending_linked, len(text)))
            self._pending, self._pending_linked = [], 0

    def _add_node(self, role: int, text: str = "", link_chars: int = 0) -> None:
        self.parents.append(self._open[-1][1])
        self.roles.append(role)
        self.texts.append(text)
        self.linked.append(link_chars)

    def _start(self, tag: str, attributes: str) -> None:
        while (
            innermost := self._open[-1][0]
        ) == "p" or innermost in _IMPLIED_END_TAGS.get(tag, ()):
            self._close(innermost)
        role = _classify_element(tag, attributes, in_article=self._open_articles > 0)
        self._add_node(role)
        self._open.append((tag, len(self.roles) - 1))
        self._open_tags[tag] += 1
        self._open_articles += role == ARTICLE

    def _close(self, tag: str) -> None:
        closed_tag = None
        while self._open_tags[tag] and closed_tag != tag:
            closed_tag, node = self._open.pop()
            self._open_tags[closed_tag] -= 1
            self._open_articles -= self.roles[node] == ARTICLE


def _classify_element(tag: str, attributes: str, in_article: bool) -> int:
    """Return an element's role based on its tag and attributes.

    A header inside an article contains the headline, so it is not treated as boilerplate.
    """
    role = BOX if in_article and tag == "header" else _TAG_ROLES[tag]
    if not attributes:
        return role
    values = {
        name.lower(): value for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    if "hidden" in values or _HIDDEN_STYLE_PATTERN.search(values.get("style", "")):
        return FURNITURE
    names = " ".join(
        values.get(name, "") for name in ("class", "id", "role", "itemprop")
    )
    words = {word.lower() for word in _NAME_PART_PATTERN.findall(names)}
    if in_article:
        words.discard("header")
    if not words.isdisjoint(_BOILERPLATE_KEYWORDS):
        return FURNITURE
    return REGION if role == BOX and not words.isdisjoint(_CONTENT_KEYWORDS) else role
