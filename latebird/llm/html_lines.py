"""HTML text extraction that strips markup and produces one line per text block."""

import html
import re
from collections import Counter
from dataclasses import dataclass, field

# Elements whose content is neither parsed as markup nor rendered as page text.
RAW_TEXT_TAGS = frozenset(
    "script style title textarea noscript iframe noembed noframes".split()
)

# Elements with no content or end tag.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Elements that divide a page into sections.
CONTAINER_TAGS = frozenset(
    "article aside center dialog div fieldset footer form header main nav section td".split()
)

# Containers plus the other elements that start a new line.
BLOCK_TAGS = CONTAINER_TAGS | frozenset(
    "address blockquote body caption dd details dl dt figcaption figure h1 h2 h3 h4 h5 h6 hgroup hr legend li menu "
    "ol p pre summary table tbody tfoot th thead tr ul".split()
)

# Tags, ARIA roles and class or id keywords that mark an element as boilerplate.
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas datalist dialog footer form menu nav object select svg template video".split()
)
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search toolbar".split()
)
COMMENT_WORDS = frozenset(
    "comment commentlist comments discussion disqus replies reply respond".split()
)
BOILERPLATE_WORDS = COMMENT_WORDS | frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts aside banner breadcrumb breadcrumbs consent cookie "
    "cookies copyright foot footer gdpr login masthead menu modal nav navbar navigation newsletter notice pager "
    "pagination popup promo promotion recommended related share sharing side sidebar signup social sponsor sponsored "
    "subscribe toolbar topbar widget".split()
)

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Captions that introduce a comment section or an advert. The whole caption must match.
COMMENTS_CAPTION = re.compile(
    r"(?:(?:\d+ |no |reader |user )?comments?|\d+ (?:reply|replies|responses?)|(?:leave|add) a (?:comment|reply))"
    r"(?: ?\(\d+\))?:?",
    re.IGNORECASE,
)
ADVERT_CAPTION = re.compile(
    r"advert(?:isement)?s?:?|sponsored(?: content| links?)?:?", re.IGNORECASE
)

# Maps a start tag to the open elements it implicitly closes, since their end tags are optional.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
}
_IMPLIED_END_TAGS["tr"] = ("td", "th", "tr")

# Unterminated markup matches through to the end of the page, so no input is scanned twice.
_MARKUP = re.compile(
    r"""<(?: !--(?:-?>|.*?(?:--!?>|\Z))
           | (?P<end>/?) (?P<tag>[A-Za-z][^\s/>]*)
             (?P<attributes>(?:[^>=]+|=\s*(?:"[^"]*"?|'[^']*'?)?)*) >?
           | [!?/][^>]*>? )""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"?|'([^']*)'?|(\S*)))?""")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_LONG_NUMBER = re.compile(r"&#([0-9]{9,})")
_SELF_CLOSING = re.compile(r"""(?<![^\s"'])/\Z""")
_RAW_TEXT_ENDS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE) for tag in RAW_TEXT_TAGS
}

# Words that mark a class or id as article metadata, as in "has-sidebar" or "category-social".
_QUALIFIERS = frozenset("category has no tag with without".split())

# Words in a class or id that mark a header as part of the article, as in "entry-header".
_ARTICLE_WORDS = frozenset("article entry post story".split())

# A page wrapper contains the main heading or the only article, and more than this fraction of the text.
_WRAPPED_SHARE = 0.7


@dataclass(eq=False)
class Element:
    """An HTML element with its closest ``block``, ``container`` and marked ``article`` (itself or an ancestor).

    Sibling containers with the same tag and class share the same ``kind``.
    """

    tag: str
    parent: "Element | None" = None
    block: "Element | None" = None
    container: "Element | None" = None
    article: "Element | None" = None
    kind: "tuple[Element | None, str, str] | None" = None
    is_furniture: bool = False
    is_comment: bool = False
    holds_article: bool = False
    holds_title: bool = False
    n_chars: int = 0
    number: int = -1
    n_descendants: int = 0

    def encloses(self, other: "Element") -> bool:
        """Return whether ``other`` is this element or a descendant. Elements are numbered in document order."""
        return 0 <= other.number - self.number <= self.n_descendants


@dataclass
class TextLine:
    """A block's text. ``linked`` counts its link characters, and ``gap`` the container boundaries just before it."""

    text: str
    linked: int
    gap: int
    element: Element


@dataclass
class _Block:
    borders: list[Element] = field(default_factory=list)
    runs: list[tuple[str, Element, bool]] = field(default_factory=list)


def _unescape_html(text: str) -> str:
    # Truncate long numeric references to avoid Python's int conversion limit; nine digits are still out of range.
    return html.unescape(
        _LONG_NUMBER.sub(lambda match: f"&#0{match[1].lstrip('0')[:9]}", text)
    )


def _extract_name_words(tag: str, attributes: dict[str, str]) -> set[str]:
    """Extract keywords from class, id and itemprop. Heading ids are skipped: they are anchors that repeat the text."""
    keys = ("class", "itemprop") if tag in HEADING_TAGS else ("class", "id", "itemprop")
    names = (name for key in keys for name in attributes.get(key, "").split())
    word_sets = ({part.lower() for part in _NAME_PART.findall(name)} for name in names)
    return {word for words in word_sets if not words & _QUALIFIERS for word in words}


def _is_boilerplate(
    tag: str, attributes: dict[str, str], words: set[str], in_article: bool
) -> bool:
    if tag in ("html", "body"):
        return False
    label = attributes.get("aria-label", "")
    return bool(
        tag in BOILERPLATE_TAGS
        or words & BOILERPLATE_WORDS
        or (
            not in_article
            and not words & _ARTICLE_WORDS
            and (tag == "header" or "header" in words)
        )
        or COMMENTS_CAPTION.fullmatch(label)
        or ADVERT_CAPTION.fullmatch(label)
        or "data-ad-slot" in attributes
        or attributes.get("role", "").lower() in BOILERPLATE_ROLES
        or "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or _INVISIBLE.search(attributes.get("style", ""))
    )


class _TextBlockParser:
    """Tracks open elements and records where each text run occurs, tolerating malformed HTML like a browser."""

    def __init__(self):
        self.page = self.current = Element("")
        self.page.block = self.page
        self.elements: list[Element] = []
        self.open_tags: Counter[str] = Counter()
        self.blocks = [_Block()]

    def text(self, text: str) -> None:
        if text and (self.blocks[-1].runs or not text.isspace()):
            self.blocks[-1].runs.append((text, self.current, self.open_tags["a"] > 0))
            self.current.n_chars += (
                0 if self.open_tags["a"] or self.open_tags["h1"] else len(text.strip())
            )

    def start(self, tag: str, raw_attributes: str) -> None:
        if tag in BLOCK_TAGS:
            while self.current.block.tag in ("p", *_IMPLIED_END_TAGS.get(tag, ())):
                self.end(self.current.block.tag)
            self._break_line()
        elif tag == "a":
            self.end(tag)
        if tag == "br":
            self.text(" ")
        if tag not in VOID_TAGS and not (
            _SELF_CLOSING.search(raw_attributes)
            and tag not in BLOCK_TAGS
            and tag != "a"
        ):
            self._open(
                tag,
                {
                    name.lower(): "".join(value)
                    for name, *value in _ATTRIBUTE.findall(raw_attributes)
                },
            )

    def end(self, tag: str) -> None:
        if not self.open_tags[tag]:
            if tag in ("p", "br"):
                self._break_line()
            return
        while True:
            closed, self.current = self.current, self.current.parent
            self.open_tags[closed.tag] -= 1
            if closed.tag in BLOCK_TAGS:
                self._break_line()
            if closed.tag in CONTAINER_TAGS:
                self.blocks[-1].borders.append(closed)
            if closed.tag == tag:
                return

    def _open(self, tag: str, attributes: dict[str, str]) -> None:
        parent = self.current
        element = self.current = Element(
            tag, parent, parent.block, parent.container, parent.article, parent.kind
        )
        # Inside code blocks, class names such as "comment" are only syntax highlighting.
        words = (
            set()
            if tag == "span" and self.open_tags["pre"]
            else _extract_name_words(tag, attributes)
        )
        element.is_furniture = _is_boilerplate(
            tag, attributes, words, parent.article is not None
        )
        element.is_comment = parent.is_comment or (
            element.is_furniture and bool(words & COMMENT_WORDS)
        )
        if tag in BLOCK_TAGS:
            element.block = element
        if tag in CONTAINER_TAGS:
            element.container, element.kind = element, (
                parent.container,
                tag,
                attributes.get("class", ""),
            )
            self.blocks[-1].borders.append(element)
        is_main = tag == "main" or attributes.get("role") == "main"
        if tag == "article" or (is_main and not parent.article):
            element.article = element
        element.holds_article, element.holds_title = is_main, tag == "h1"
        if tag == "h1" and parent.article:
            parent.article.holds_article = True
        element.number = len(self.elements)
        self.elements.append(element)
        self.open_tags[tag] += 1

    def _break_line(self) -> None:
        if self.blocks[-1].runs:
            self.blocks.append(_Block())

    def _settle_furniture(self) -> None:
        """Clear the boilerplate flag on article wrappers, regardless of name, and propagate the rest to descendants."""
        articles = [
            element
            for element in self.elements
            if element.tag == "article" and not element.is_comment
        ]
        if len(articles) == 1 and not any(
            element.holds_title for element in self.elements
        ):
            articles[0].holds_title = True
        for element in reversed(self.elements):
            element.parent.holds_article |= (
                element.holds_article and element.parent.tag not in ("aside", "nav")
            )
            element.parent.holds_title |= element.holds_title
            element.parent.n_chars += element.n_chars
            element.parent.n_descendants += element.n_descendants + 1
        for element in self.elements:
            has_most_text = (
                element.tag in ("div", "form")
                and element.n_chars > _WRAPPED_SHARE * self.page.n_chars
            )
            is_wrapper = element.holds_article or (
                element.holds_title and has_most_text
            )
            element.is_furniture = element.parent.is_furniture or (
                element.is_furniture and not is_wrapper
            )

    def lines(self) -> list[TextLine]:
        self._settle_furniture()
        lines, gap = [], 0
        for block in self.blocks:
            gap += sum(not container.is_furniture for container in block.borders)
            runs = [
                (_unescape_html(text), node, in_link)
                for text, node, in_link in block.runs
                if not node.is_furniture
            ]
            if text := " ".join("".join(text for text, _, _ in runs).split()):
                n_link_chars = sum(
                    len(" ".join(text.split())) for text, _, in_link in runs if in_link
                )
                lines.append(TextLine(text, n_link_chars, gap, runs[0][1].block))
                gap = 0
        return lines


def extract_text_lines(page: str) -> list[TextLine]:
    """Return a page's visible text blocks in order, excluding those marked as boilerplate. Runs in linear time."""
    parser, position = _TextBlockParser(), 0
    while markup := _MARKUP.search(page, position):
        parser.text(page[position : markup.start()])
        position = markup.end()
        tag = (markup["tag"] or "").lower()
        if markup["end"]:
            parser.end(tag)
        elif tag in RAW_TEXT_TAGS and not _SELF_CLOSING.search(markup["attributes"]):
            position = _RAW_TEXT_ENDS[tag].search(page, position).start()
        elif tag:
            parser.start(tag, markup["attributes"])
    parser.text(page[position:])
    return parser.lines()
