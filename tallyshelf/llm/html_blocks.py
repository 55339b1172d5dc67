"""Lenient HTML parser that builds a tree of blocks with the counts needed to compute text density.

Block elements are internal nodes and text runs are leaves. Inline elements do not become nodes. They count towards
their block's tags, so emphasised text is never selected separately from its paragraph.
"""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

BLOCK_TAGS = frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre section summary table tbody td tfoot th "
    "thead tr ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose content is never extracted as text.
NON_TEXT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
# Tags, roles and class or id keywords that mark an element as boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
ADVERT_WORDS = frozenset(
    "ad ads advert adverts advertisement promo sponsor sponsored".split()
)
BOILERPLATE_WORDS = ADVERT_WORDS | frozenset(
    "alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies copyright "
    "dialog footer header masthead menu modal nav navbar navigation newsletter notice pagination popup related "
    "replies search share sidebar social subscribe widget".split()
)

# Open blocks that each start tag implicitly closes. Any block start tag also closes an open paragraph.
_DEFINITION_TAGS = {"dd", "dt"}
_CELL_TAGS = {"td", "th", "caption"}
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": _DEFINITION_TAGS,
    "dt": _DEFINITION_TAGS,
    "td": _CELL_TAGS,
    "th": _CELL_TAGS,
    "tr": {"tr", *_CELL_TAGS},
}
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")


@dataclass(eq=False, slots=True)
class Node:
    """A block element, or a text run if ``text`` is set. After parsing, the counts exclude descendants."""

    tag: str
    parent: "Node | None"
    text: str = ""
    classes: str = ""
    is_furniture: bool = False
    chars: int = 0
    link_chars: int = 0
    tags: int = 0
    link_tags: int = 0


def _get_boilerplate_markers(tag: str, attributes: dict[str, str | None]) -> set[str]:
    attribute_text = " ".join(
        attributes.get(name) or "" for name in ("class", "id", "role")
    )
    return {
        word.lower() for word in _NAME_WORD_PATTERN.findall(attribute_text)
    } & BOILERPLATE_WORDS | {tag} & BOILERPLATE_TAGS


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    style = attributes.get("style") or ""
    return (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or bool(_HIDDEN_STYLE_PATTERN.search(style))
    )


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.nodes = [Node("body", None)]
        self._block = self.nodes[0]
        self._open: list[tuple[str, bool]] = []
        self._depth: Counter[str] = Counter()
        self._silenced = 0
        self._run: list[str] = []
        self._run_link_chars = 0

    def end_run(self) -> None:
        if text := " ".join("".join(self._run).split()):
            link_chars = min(self._run_link_chars, len(text))
            self.nodes.append(
                Node("", self._block, text, chars=len(text), link_chars=link_chars)
            )
        self._run, self._run_link_chars = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("br", "hr"):
            self.end_run()
        if tag in VOID_TAGS or tag in ("html", "head", "body"):
            return
        attributes = dict(attrs)
        markers = _get_boilerplate_markers(tag, attributes)
        if tag in BLOCK_TAGS:
            while self._block.tag == "p" or self._block.tag in _IMPLIED_END_TAGS.get(
                tag, ()
            ):
                self.handle_endtag(self._block.tag)
            self.end_run()
            if self._depth["article"]:
                # Inside an article, a header contains the headline, while a nested article is a comment or teaser.
                markers = markers - {"header"} | {tag} & {"article"}
            self._block = Node(
                tag,
                self._block,
                classes=attributes.get("class") or "",
                is_furniture=bool(markers),
            )
            self.nodes.append(self._block)
        elif tag == "a":
            self.handle_endtag("a")
            self._block.link_tags += 1
        self._block.tags += 1
        is_inline_advert = tag not in BLOCK_TAGS and bool(markers & ADVERT_WORDS)
        skip_text = tag in NON_TEXT_TAGS or is_inline_advert or _is_hidden(attributes)
        self._open.append((tag, skip_text))
        self._depth[tag] += 1
        self._silenced += skip_text

    def handle_endtag(self, tag: str) -> None:
        while self._depth[tag]:
            # A misnested inline end tag must not close the block it appears in.
            if (
                self._open[-1][0] in BLOCK_TAGS
                and tag not in BLOCK_TAGS
                and tag not in NON_TEXT_TAGS
            ):
                return
            closed_tag, skip_text = self._open.pop()
            self._depth[closed_tag] -= 1
            self._silenced -= skip_text
            if closed_tag in BLOCK_TAGS:
                self.end_run()
                self._block = self._block.parent
            if closed_tag == tag:
                return

    def handle_data(self, data: str) -> None:
        if not self._silenced:
            self._run.append(data)
            if self._depth["a"]:
                self._run_link_chars += len(data.strip())

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        # Treat ``<![...>`` as a comment, as browsers do. The base class may raise on it.
        return self.parse_bogus_comment(i, report)


def parse_blocks(html: str) -> list[Node]:
    """Parse HTML into nodes in document order, starting with the body. Parents precede their children."""
    builder = _TreeBuilder()
    # Truncate character references, as thousands of digits would fail integer conversion. Any value with more than
    # seven digits decodes to U+FFFD anyway.
    builder.feed(re.sub(r"&#(?=\d{9})0*(\d{1,8})\d*", r"&#\1", html))
    builder.close()
    builder.end_run()
    return builder.nodes
