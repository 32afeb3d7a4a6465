"""A lenient, linear-time HTML parser that builds a flat tree of block and text nodes."""

import html
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

# Raw text elements, whose content is neither parsed as markup nor rendered as page text.
RAW_TAGS = "iframe noembed noframes noscript script style textarea title".split()

# Elements whose start and end tags terminate the current text block.
BLOCK_TAGS = frozenset("""
    address article aside blockquote br caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p
    pre section summary table tbody td tfoot th thead tr ul
    """.split())

# Block elements that have no content.
VOID_TAGS = ("br", "hr")

# Inline elements whose content is excluded from the text.
WIDGET_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)

# Maps a start tag to the open elements it implicitly closes, since their end tags are optional.
CLOSED_BY = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

_MARKUP = re.compile(
    r"""<(?:(/?)([A-Za-z][^\s/>]*)((?:=\s*"[^"]*"|=\s*'[^']*'|[^>=]+|=)*)(?:>|\Z)"""
    r"|!--(?:-?>|.*?(?:--!?>|\Z))|[!?/][^>]*(?:>|\Z))",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_RAW_END = {
    tag: re.compile(rf"</{tag}(?![\w-])[^>]*>?|\Z", re.IGNORECASE) for tag in RAW_TAGS
}
_LONG_CHAR_REF = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(slots=True)
class Node:
    """A block element, or a text block if ``tag`` is empty. Parents precede their children."""

    parent: int
    tag: str = ""
    attributes: str = ""
    text: str = ""
    links: int = 0
    link_chars: int = 0


def parse_attributes(source: str) -> dict[str, str]:
    """Parse a start tag's attributes into a dict keyed by lowercase name."""
    return {name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(source)}


def parse(page: str) -> list[Node]:
    """Parse a page into nodes in document order, body first. Inline elements produce no nodes."""
    builder = _TreeBuilder()
    for text, is_end_tag, tag, attributes in _tokenize_html(page):
        if text:
            builder.write(text)
        if is_end_tag:
            builder.close(tag)
        elif tag:
            builder.open(tag, attributes)
    builder.end_block()
    return builder.nodes


def _tokenize_html(page: str) -> Iterator[tuple[str, bool, str, str]]:
    """Yield ``(text, is_end_tag, tag, attributes)`` for each text run and the tag following it."""
    position = 0
    while markup := _MARKUP.search(page, position):
        end_slash, tag, attributes = markup.groups("")
        yield page[position : markup.start()], bool(end_slash), tag.lower(), attributes
        position = markup.end()
        if (
            not end_slash
            and (raw_end := _RAW_END.get(tag.lower()))
            and attributes[-1:] != "/"
        ):
            position = raw_end.search(page, position).end()
    yield page[position:], False, "", ""


class _TreeBuilder:
    """Builds the node list. An unclosed link or widget ends with its enclosing block element."""

    def __init__(self):
        self.nodes = [Node(-1, "body")]
        self._path, self._open = [0], defaultdict(int)
        self._texts = []
        self._links = 0
        self._link_chars = 0
        self._depth_of_inline = {}

    def write(self, text: str) -> None:
        if WIDGET_TAGS.isdisjoint(self._depth_of_inline):
            if "&" in text:
                text = html.unescape(_LONG_CHAR_REF.sub(r"&#\1", text))
            self._texts.append(text)
            if "a" in self._depth_of_inline:
                self._link_chars += len(" ".join(text.split()))

    def open(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
            if tag not in VOID_TAGS:
                while self.nodes[self._path[-1]].tag in ("p", *CLOSED_BY.get(tag, ())):
                    self._pop()
                self.nodes.append(Node(self._path[-1], tag, attributes))
                self._path.append(len(self.nodes) - 1)
                self._open[tag] += 1
        elif tag == "a" and "href" in attributes.lower():
            self._depth_of_inline[tag] = len(self._path)
            self._links += 1
        elif tag in WIDGET_TAGS and attributes[-1:] != "/":
            self._depth_of_inline[tag] = len(self._path)

    def close(self, tag: str) -> None:
        self._depth_of_inline.pop(tag, None)
        if tag in BLOCK_TAGS:
            self.end_block()
            target_depth = max(self._open[tag] - 1, 0)
            while self._open[tag] > target_depth:
                self._pop()

    def end_block(self) -> None:
        if text := " ".join("".join(self._texts).split()):
            links = max(self._links, self._link_chars > 0)
            self.nodes.append(
                Node(self._path[-1], "", "", text, links, self._link_chars)
            )
        self._texts, self._links, self._link_chars = [], 0, 0

    def _pop(self) -> None:
        self._open[self.nodes[self._path.pop()].tag] -= 1
        for tag, depth in list(self._depth_of_inline.items()):
            if depth > len(self._path):
                del self._depth_of_inline[tag]
