"""A tree-building parser for differential tests of the table reader.

It builds the full element tree with the standard library's ``html.parser``
and answers the same question as the production reader, the slow and
obvious way.
"""

from __future__ import annotations

from html.parser import HTMLParser

VOID_ELEMENTS = frozenset([
    "area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param",
    "source", "track", "wbr",
])


class _Node:
    __slots__ = ("tag", "children")

    def __init__(self, tag: str):
        self.tag = tag
        self.children: list = []

    def text(self) -> str:
        out: list[str] = []
        stack = [self]
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                out.append(node)
            else:
                stack.extend(reversed(node.children))
        return "".join(out)

    def descendants(self, tag: str) -> list["_Node"]:
        found: list[_Node] = []
        stack = list(reversed(self.children))
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                continue
            if node.tag == tag:
                found.append(node)
            stack.extend(reversed(node.children))
        return found


class _FirstTable(HTMLParser):
    """Builds the tree of the first ``<table>`` and stops once it closes.

    Open elements are tracked from the start of the document, so an end tag
    of an element opened before the table (``</body>``) also closes it.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.table: _Node | None = None
        self.done = False
        self._open: list[tuple[str, _Node | None]] = []

    def handle_starttag(self, tag, attrs):
        if self.done:
            return
        node = None
        if self.table is None and tag == "table":
            node = self.table = _Node(tag)
        elif self.table is not None:
            node = _Node(tag)
            self._open[-1][1].children.append(node)
        if tag not in VOID_ELEMENTS:
            self._open.append((tag, node))

    def handle_startendtag(self, tag, attrs):
        if not self.done and self.table is not None:
            self._open[-1][1].children.append(_Node(tag))

    def handle_endtag(self, tag):
        if self.done:
            return
        for i in range(len(self._open) - 1, -1, -1):
            if self._open[i][0] == tag:
                if any(node is self.table for _, node in self._open[i:]) and self.table is not None:
                    self.done = True
                del self._open[i:]
                break

    def handle_data(self, data):
        if not self.done and self.table is not None:
            self._open[-1][1].children.append(data)


def tree_first_table(html: str | None) -> tuple[bool, str | None, list[list[str]]]:
    """(has_table, heading, rows) of a page's first table.

    ``rows`` lists, for every ``tr`` inside the table except the first, the
    concatenated texts of its ``td`` descendants, untrimmed; ``heading`` is
    the text of the table's first ``strong`` element.
    """
    if html is None:
        return False, None, []
    parser = _FirstTable()
    parser.feed(html)
    parser.close()
    table = parser.table
    if table is None:
        return False, None, []
    strong = table.descendants("strong")
    heading = strong[0].text() if strong else None
    rows = [[td.text() for td in tr.descendants("td")] for tr in table.descendants("tr")[1:]]
    return True, heading, rows


