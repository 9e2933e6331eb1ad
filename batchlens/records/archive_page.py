"""Parse the message list from a mailing-list archive page. Runs on Spark executors."""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser
from xml.etree.ElementTree import Element, TreeBuilder

# HTML id of the message list and CSS classes of the fields in each row.
LIST_ID = "msglist"
FIELD_CLASSES = ("author", "subject", "date")

# Whitespace as defined by HTML, which excludes the non-breaking space.
_WHITE_SPACE = re.compile(r"[ \t\n\r\f]+")

# HTML void elements, which have no content or end tag.
_VOID = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)

# Allowed parents of each table element. If the parent is missing, the first one listed is inserted.
_TABLE_PARENTS = {
    "caption": ("table",),
    "colgroup": ("table",),
    "thead": ("table",),
    "tbody": ("table",),
    "tfoot": ("table",),
    "tr": ("tbody", "thead", "tfoot"),
    "td": ("tr",),
    "th": ("tr",),
}


def extract_messages(html: str) -> Iterator[tuple[str, str, str]]:
    """Yield ``(sender, subject, date)`` strings for each complete row in the list's second child."""
    message_list = next(
        (e for e in _PageParser().parse(html).iter() if e.get("id") == LIST_ID), None
    )
    if message_list is None or len(message_list) < 2:
        return
    for row in message_list[1]:
        first_by_class: dict[str, Element] = {}
        for element in row.iter():
            for class_name in _WHITE_SPACE.split(element.get("class", "")):
                first_by_class.setdefault(class_name, element)
        if all(class_name in first_by_class for class_name in FIELD_CLASSES):
            author, subject, date = (
                first_by_class[class_name] for class_name in FIELD_CLASSES
            )
            yield _extract_text(author), " ".join(
                filter(None, map(_extract_text, subject.iter("a")))
            ), _extract_text(date)


def _extract_text(element: Element) -> str:
    return _WHITE_SPACE.sub(" ", "".join(element.itertext())).strip(" ")


class _PageParser(HTMLParser):
    """HTML parser that builds an element tree and inserts omitted optional tags."""

    def __init__(self) -> None:
        super().__init__()
        self._tree = TreeBuilder()
        self._open: list[str] = []

    def parse(self, html: str) -> Element:
        self._start("#page", {})
        self.feed(html)
        self.close()
        self._close_to(0)
        return self._tree.close()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        table_depth = self._depth("table") if tag in _TABLE_PARENTS else 0
        if table_depth:
            parent_depth = self._depth(*_TABLE_PARENTS[tag])
            if parent_depth >= table_depth:
                self._close_to(parent_depth)
            else:
                self.handle_starttag(_TABLE_PARENTS[tag][0], [])
        elif tag in ("a", "li", "p") and self._open[-1] == tag:
            self.handle_endtag(tag)
        self._start(tag, {name: value or "" for name, value in reversed(attrs)})
        if tag in _VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        depth = self._depth(tag)
        if depth == len(self._open) or (depth and depth >= self._depth("table")):
            self._close_to(depth - 1)

    def handle_data(self, data: str) -> None:
        self._tree.data(data)

    def parse_marked_section(self, start: int, report: bool = True) -> int:
        # HTML treats "<![anything>" as a comment, but some Python versions raise an error on it.
        return self.parse_bogus_comment(start, report)

    def _start(self, tag: str, attributes: dict[str, str]) -> None:
        self._tree.start(tag, attributes)
        self._open.append(tag)

    def _depth(self, *tags: str) -> int:
        """Return the depth of the innermost open element matching any of ``tags``, or 0 if none."""
        depth = len(self._open)
        while depth and self._open[depth - 1] not in tags:
            depth -= 1
        return depth

    def _close_to(self, depth: int) -> None:
        while len(self._open) > depth:
            self._tree.end(self._open.pop())
