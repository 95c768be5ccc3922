"""A page's text nodes, in document order, without a DOM.

* A tag is ``<`` followed by a letter, or by ``/``, ``!`` or ``?`` and a letter, up to the first ``>`` outside
  quoted attribute values; the doctype is such a tag.
* A ``script`` or ``style`` element, from its opening tag to its closing tag (or the end of the page), is
  removed with its content.
* A comment ``<!--...-->`` is markup, but its inner text is a node of its own.
* A ``<`` that starts none of these stays text.

Nodes are the texts between markup, without the empty ones; character references are decoded last (named,
decimal and hexadecimal references, legacy names without ``;`` included).

A page is read once from start to end, in a UDF. Where tags are never closed, the end of every possible
tag is worked out in one go, so the time grows with the length of the page however broken it is.
"""

from __future__ import annotations

import html as _html
import re
from bisect import bisect_left

from pyspark.sql.functions import udf
from pyspark.sql.types import ArrayType, StringType

MARKUP_START = re.compile(r"<(?:!--|(script|style)(?=[\s/>])|[/!?]?[a-z])", re.ASCII | re.IGNORECASE)
TAG_REST = re.compile(r"""[^'">]*+(?:(?:"[^"]*+"|'[^']*+')[^'">]*+)*+>""")
ELEMENT_END = {
    name: re.compile(rf"</{name}\s*+>", re.ASCII | re.IGNORECASE) for name in ("script", "style")
}
# More digits than any character has, which Python refuses to read as a number when there are thousands.
LONG_REFERENCE = re.compile("&#0*([0-9]{8})[0-9]*")


class TagEnds:
    """Where a tag that is open at some place of ``page`` ends, for every place, found from the page's end."""

    def __init__(self, page: str):
        self.marks = [mark.start() for mark in re.finditer("""['">]""", page)]
        self.ends: list[int | None] = [None] * (len(self.marks) + 1)
        next_quote: dict[str, int] = {}
        for k in range(len(self.marks) - 1, -1, -1):
            mark = page[self.marks[k]]
            if mark == ">":
                self.ends[k] = self.marks[k] + 1
            else:
                if mark in next_quote:
                    self.ends[k] = self.ends[next_quote[mark] + 1]
                next_quote[mark] = k

    def after(self, place: int) -> int | None:
        return self.ends[bisect_left(self.marks, place)]


def raw_nodes(page: str) -> list[str]:
    """The text nodes of ``page`` before character references are decoded."""
    nodes, text_start, place = [], 0, 0
    last_comment_end, tag_ends = page.rfind("-->"), None
    while start := MARKUP_START.search(page, place):
        inner, end = "", None
        if start[0] == "<!--":
            if start.end() <= last_comment_end:
                end = page.index("-->", start.end()) + 3
                inner = page[start.end() : end - 3]
        elif start[1]:
            closing = ELEMENT_END[start[1].lower()].search(page, start.end())
            end = closing.end() if closing else len(page)
        elif tag_ends is None and (rest := TAG_REST.match(page, start.end())):
            end = rest.end()
        else:
            tag_ends = tag_ends or TagEnds(page)
            end = tag_ends.after(start.end())
        if end is None:
            place = start.start() + 1
            continue
        nodes += [page[text_start : start.start()], inner]
        text_start = place = end
    return [node for node in [*nodes, page[text_start:]] if node]


def decoded(node: str) -> str:
    """``node`` with its character references replaced."""
    return _html.unescape(LONG_REFERENCE.sub(r"&#\1", node)) if "&" in node else node


# Rows reach a plain UDF in small batches, so a task holds few pages at a time, however many there are.
@udf(ArrayType(StringType()), useArrow=False)
def text_nodes(page: str | None) -> list[str] | None:
    """Decoded text nodes of a page; a null page gives null, an empty one an empty array."""
    return None if page is None else [decoded(node) for node in raw_nodes(page)]
