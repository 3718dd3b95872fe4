"""Strip the markup from an HTML page and return its text as a list of lines.

Pages are often minified, so lines are split on block tags rather than on source line breaks.
The parser tolerates unclosed and unmatched tags as a browser does, and runs in linear time.
"""

import html
import re
from collections import Counter
from dataclasses import dataclass
from typing import NamedTuple

_TAG = re.compile(
    r"""<(?:
        !--.*?(?:-->|\Z)
      | (script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1[^>]*+>?|\Z)
      | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>?
      | [!?/][^>]*+>?
    )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Python refuses to parse integers with thousands of digits, so long numeric character references
# are truncated. Eight digits already exceed the Unicode range.
_LONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")

_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_LAYOUT_TAGS = set(
    "article aside body center div footer form header main nav section table td".split()
)
_BLOCK_TAGS = _LAYOUT_TAGS | set(
    "address blockquote br caption dd details dialog dl dt fieldset figcaption figure "
    "h1 h2 h3 h4 h5 h6 hr li menu ol p pre summary th tr ul".split()
)
_SENTENCE_TERMINATORS = (".", "!", "?", "。")
_HEADINGS = {f"h{level}": level for level in range(1, 7)}
# A table that follows this much text in the same container is treated as content, not layout.
_MIN_PROSE_CHARS = 80
_IMPLICITLY_CLOSED_TAGS = {"a", "dd", "dt", "li", "option", "p", "td", "th", "tr"}

# Tags, ARIA roles and class/id keywords that identify the boilerplate around an article.
_BOILERPLATE_TAGS = set(
    "aside audio button canvas dialog footer label menu nav object select svg template "
    "video".split()
)
_BOILERPLATE_ROLES = set(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_BOILERPLATE_NAMES = set(
    "ad ads adsense advert adverts advertisement advertising banner breadcrumb breadcrumbs comment "
    "comments consent cookie cookies copyright disqus foot footer gdpr masthead menu modal nav "
    "navbar navigation newsletter notice pager pagination popup promo recommended related replies "
    "reply share sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar "
    "widget".split()
)
# Modifier classes such as "has-sidebar" or "tag-cookies" do not describe the element's own role.
_MODIFIER_WORDS = {"category", "has", "no", "tag", "with", "without"}


class Line(NamedTuple):
    """A block of text. ``gap`` is the number of layout tags since the previous block."""

    text: str
    link_chars: int
    gap: int
    # Whether the text ends with a sentence terminator that is outside any link.
    is_sentence: bool
    # Heading level, or 0 if the line is not a heading.
    heading: int
    # IDs of the enclosing article element, main element and layout container; 0 if none.
    article: int
    main: int
    box: int
    # Sibling group ID, shared by sibling containers with the same tag and class.
    kin: int
    # Whether the line is a heading that matches at least half of the page's title element.
    is_headline: bool


@dataclass(slots=True)
class _Furniture:
    """A boilerplate element. A heuristic match (``guess``) is ignored if it wraps the page."""

    parent: "_Furniture | None"
    guess: bool
    has_title: bool = False
    chars: int = 0
    hides: bool = True


class _Element(NamedTuple):
    tag: str = ""
    furniture: _Furniture | None = None
    in_link: bool = False
    heading: int = 0
    muted: bool = False
    article: int = 0
    main: int = 0
    box: int = 0
    kin: int = 0


def extract_text_lines(page: str) -> list[Line]:
    """Return unescaped, trimmed text blocks in order, excluding scripts, styles and boilerplate."""
    parser, pos = _LineParser(), 0
    page = page.removeprefix("\ufeff")
    for match in _TAG.finditer(page):
        if match.start() > pos:
            parser.add_text(page[pos : match.start()])
        pos = match.end()
        raw_text_tag, closing_slash, tag, attributes = match.groups()
        if closing_slash:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes, pos)
        elif raw_text_tag and raw_text_tag.lower() == "title" and not parser.title:
            parser.title = " ".join(
                _unescape_html(match[0].partition(">")[2].rpartition("<")[0]).split()
            )
    parser.add_text(page[pos:])
    return parser.finish()


def _unescape_html(text: str) -> str:
    return html.unescape(_LONG_REFERENCE.sub(r"&#\1", text)) if "&" in text else text


class _LineParser:
    def __init__(self) -> None:
        self.title = ""
        self.elements = [_Element()]
        self.open_tags: Counter[str] = Counter()
        self.box_chars: Counter[int] = Counter()
        self.article_chars: Counter[int] = Counter()
        self.kins: dict[tuple, int] = {}
        self.furniture: list[_Furniture] = []
        self.lines: list[tuple[Line, _Furniture | None]] = []
        self.parts: list[str] = []
        self.owner: _Element | None = None
        self.link_chars = self.gap = 0
        self.ends_in_link = False

    def add_text(self, text: str) -> None:
        element = self.elements[-1]
        if element.muted:
            return
        text = _unescape_html(text)
        self.parts.append(text)
        if visible_chars := len(text.strip()):
            self.owner = self.owner or element
            self.link_chars += visible_chars * element.in_link
            self.ends_in_link = element.in_link

    def open(self, tag: str, raw_attributes: str, element_id: int) -> None:
        current_tag = self.elements[-1].tag
        if tag == current_tag and tag in _IMPLICITLY_CLOSED_TAGS:
            self.close(tag)
        elif tag in _BLOCK_TAGS and tag != "br" and self.open_tags["p"]:
            self.close("p")
        self._pass(tag)
        if tag in _VOID_TAGS or (
            raw_attributes.endswith("/") and tag not in _BLOCK_TAGS and tag != "a"
        ):
            return
        parent = self.elements[-1]
        attributes = {
            k.lower(): v.strip("\"'") for k, v in _ATTRIBUTE.findall(raw_attributes)
        }
        is_main = tag == "main" or attributes.get("role") == "main"
        boilerplate = parent.furniture
        is_definite = _is_boilerplate(tag, attributes, parent)
        # By HTML convention, an article nested in another article's body text is a user comment.
        is_comment = (
            tag == "article" and self.article_chars[parent.article] >= _MIN_PROSE_CHARS
        )
        if is_definite or (
            not is_main
            and (is_comment or _is_likely_boilerplate(tag, attributes, parent))
        ):
            boilerplate = _Furniture(boilerplate, guess=not is_definite)
            self.furniture.append(boilerplate)
        if boilerplate and (is_main or tag == "h1"):
            boilerplate.has_title = True
        self.open_tags[tag] += 1
        self.elements.append(
            _Element(
                tag,
                boilerplate,
                parent.in_link or (tag == "a" and "href" in attributes),
                _HEADINGS.get(tag, parent.heading),
                parent.muted
                or (boilerplate is not parent.furniture and tag not in _BLOCK_TAGS),
                parent.article or element_id * (tag == "article"),
                parent.main or element_id * is_main,
                *self._box(tag, attributes.get("class", ""), element_id),
            )
        )

    def close(self, tag: str) -> None:
        self._pass(tag)
        closed_tag = None
        while closed_tag != tag and self.open_tags[tag]:
            closed_tag = self.elements.pop().tag
            self.open_tags[closed_tag] -= 1

    def finish(self) -> list[Line]:
        self._pass("body")
        page_chars = sum(len(line.text) for line, _ in self.lines)
        for child in reversed(self.furniture):
            if child.parent:
                child.parent.chars += child.chars
                child.parent.has_title |= child.has_title
        for element in self.furniture:
            wraps_page = (
                element.guess
                and element.has_title
                and 4 * element.chars > 3 * page_chars
            )
            element.hides = not wraps_page or bool(
                element.parent and element.parent.hides
            )
        content_lines, gap = [], 0
        for line, boilerplate in self.lines:
            if boilerplate and boilerplate.hides:
                gap += line.gap
            else:
                content_lines.append(line._replace(gap=gap + line.gap) if gap else line)
                gap = 0
        return content_lines

    def _box(self, tag: str, classes: str, element_id: int) -> tuple[int, int]:
        """Return the container ID and sibling group ID for a new element.

        Siblings in a group share one container if they have a class, are sections, or follow text
        in their parent.
        """
        parent = self.elements[-1]
        is_data_table = (
            tag in ("table", "td") and self.box_chars[parent.box] >= _MIN_PROSE_CHARS
        )
        if tag not in _LAYOUT_TAGS or is_data_table:
            return parent.box, parent.kin
        sibling_group = self.kins.setdefault((parent.box, tag, classes), element_id)
        shares_container = (
            classes
            or tag == "section"
            or (self.box_chars[parent.box] and parent.tag != "body")
        )
        return sibling_group if shares_container else element_id, sibling_group

    def _pass(self, tag: str) -> None:
        """Flush the current line at a block tag, and increment the next gap at a layout tag."""
        if tag not in _BLOCK_TAGS:
            return
        if owner := self.owner:
            text = " ".join("".join(self.parts).split())
            context = (owner.heading, owner.article, owner.main, owner.box, owner.kin)
            is_sentence = text.endswith(_SENTENCE_TERMINATORS) and not self.ends_in_link
            is_headline = (
                owner.heading > 0
                and 2 * len(text) >= len(self.title)
                and text in self.title
            )
            line = Line(
                text, self.link_chars, self.gap, is_sentence, *context, is_headline
            )
            self.lines.append((line, owner.furniture))
            if owner.furniture:
                owner.furniture.chars += len(text)
            elif owner.article and not owner.heading:
                self.article_chars[owner.article] += len(text) - self.link_chars
            self.box_chars[owner.box] += len(text) - self.link_chars
            self.owner, self.link_chars, self.gap = None, 0, 0
        self.parts.clear()
        self.gap += tag in _LAYOUT_TAGS


def _is_boilerplate(tag: str, attributes: dict[str, str], parent: _Element) -> bool:
    if tag in _BOILERPLATE_TAGS or (
        tag == "header" and not (parent.article or parent.main)
    ):
        return True
    if not attributes or tag in ("html", "body"):
        return False
    return (
        attributes.get("role") in _BOILERPLATE_ROLES
        or "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or bool(_INVISIBLE.search(attributes.get("style", "")))
    )


def _is_likely_boilerplate(
    tag: str, attributes: dict[str, str], parent: _Element
) -> bool:
    if tag == "form":
        return True
    if not attributes or tag in ("html", "body"):
        return False
    # Ignore a heading's id, which is usually a slug of its text.
    id_attribute = "" if tag in _HEADINGS else attributes.get("id", "")
    for name in f"{attributes.get('class', '')} {id_attribute}".split():
        words = {part.lower() for part in _NAME_PART.findall(name)}
        is_page_header = "header" in words and not words & {"article", "entry", "post"}
        if words & _BOILERPLATE_NAMES or (
            is_page_header and not (parent.article or parent.main)
        ):
            if not words & _MODIFIER_WORDS:
                return True
    return False
