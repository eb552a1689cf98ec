"""Which elements of a page its style sheets hide.

Only the properties that decide whether text is seen are read: ``display`` and ``visibility``. Rules count if they name an
element, a class, an id, or an element with one of these, and hold on every screen. As in a browser, important declarations come
first, then the element's own style, then the more specific rule, then the later one.
"""

from __future__ import annotations

import re

_COMMENT = re.compile(r"/\*.*?(?:\*/|\Z)", re.DOTALL)
_DECLARED = re.compile(r"(?:^|;)(display|visibility):([a-z-]+)(!important)?")
_SELECTOR = re.compile(r"([A-Za-z][A-Za-z0-9]*)?([.#][\w-]+)?")
#: Blocks whose rules hold on every screen.
_SCREEN = {"@media all", "@media screen"}


def _declarations(text: str) -> list[tuple[str, str, str]]:
    return _DECLARED.findall("".join(text.split()).lower())


class StyleSheet:
    """The rules read so far, by selector and property."""

    def __init__(self):
        self.rules: dict[tuple[str, str], tuple[tuple[int, ...], str]] = {}
        self.read_rules = 0

    def read(self, text: str) -> None:
        """Add the rules of a ``style`` element."""
        parts = re.split(r"([{}])", _COMMENT.sub(" ", text))
        heads: list[str] = []
        inner = 0  # open blocks that are no part of every screen
        for part, brace in zip(parts[::2], parts[1::2]):
            if brace == "{":
                heads.append(" ".join(part.rpartition(";")[2].split()))
                inner += heads[-1] not in _SCREEN
            elif heads:
                head = heads.pop()
                if head not in _SCREEN:
                    inner -= 1
                    if not inner:
                        self._add(head, part)

    def _add(self, head: str, body: str) -> None:
        declared = _declarations(body)
        self.read_rules += 1
        for selector in head.split(",") if declared else []:
            named = _SELECTOR.fullmatch(selector.strip())
            if named and named[0]:
                tag, mark = named[1] or "", named[2] or ""
                for name, value, important in declared:
                    rule = ((bool(important), 0, mark[:1] == "#", mark[:1] == ".", bool(tag), self.read_rules), value)
                    key = (tag.lower() + mark, name)
                    self.rules[key] = max(self.rules.get(key, rule), rule)

    def shown_as(self, tag: str, given: dict[str, str | None]) -> dict[str, str]:
        """The values of ``display`` and ``visibility`` that hold for an element, where any are declared."""
        best = {}
        for name, value, important in _declarations(given.get("style") or ""):
            rule = ((bool(important), 1), value)
            best[name] = max(best.get(name, rule), rule, key=lambda found: found[0])
            if best[name][0] == rule[0]:
                best[name] = rule  # the later declaration
        if self.rules:
            marks = ["", *(f".{name}" for name in (given.get("class") or "").split()), f"#{given.get('id')}"]
            for key in [(start + mark, name) for start in ("", tag) for mark in marks for name in ("display", "visibility")]:
                if key in self.rules:
                    best[key[1]] = max(best.get(key[1], self.rules[key]), self.rules[key])
        return {name: value for name, (_, value) in best.items()}
