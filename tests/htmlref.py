"""Brute-force text nodes and labels with the standard library's HTML parser, for comparison."""

from __future__ import annotations

import re
from html.parser import HTMLParser


class _Nodes(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.nodes: list[str] = []
        self._buf: list[str] = []
        self._skip = False

    def _flush(self):
        if self._buf:
            text = "".join(self._buf)
            if text:
                self.nodes.append(text)
        self._buf = []

    def handle_starttag(self, tag, attrs):
        self._flush()
        if tag in ("script", "style"):
            self._skip = True

    def handle_endtag(self, tag):
        self._flush()
        if tag in ("script", "style"):
            self._skip = False

    def handle_startendtag(self, tag, attrs):
        self._flush()

    def handle_data(self, data):
        if not self._skip:
            self._buf.append(data)

    def handle_comment(self, data):
        self._flush()
        if data:
            self.nodes.append(data)

    def handle_decl(self, decl):
        self._flush()

    def handle_pi(self, data):
        self._flush()


def text_nodes(html: str) -> list[str]:
    parser = _Nodes()
    parser.feed(html)
    parser.close()
    parser._flush()
    return parser.nodes


def has_word(node: str, body: str) -> bool:
    """Whole-word, case-insensitive search; a word character is a letter, digit or underscore."""
    for m in re.finditer(body, node, re.IGNORECASE):
        before = node[m.start() - 1] if m.start() > 0 else ""
        after = node[m.end()] if m.end() < len(node) else ""
        if not (before.isalnum() or before == "_") and not (after.isalnum() or after == "_"):
            return True
    return False


def label(html: str | None) -> str | None:
    if html is None:
        return None
    nodes = text_nodes(html)
    phd = any(has_word(n, r"p\.?h\.?d") for n in nodes)
    ms = any(has_word(n, r"m\.?s") for n in nodes)
    ug = any(has_word(n, r"degree|bachelors|b\.?s") for n in nodes)
    if ms and phd:
        return "ms/phd"
    if ms:
        return "ms"
    if phd:
        return "phd"
    if ug:
        return "undergrad"
    return "unknown"
