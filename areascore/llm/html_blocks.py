"""Parse HTML pages into flat lists of visible text blocks with their markup features."""

from __future__ import annotations

import re
from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow as pa

from areascore.llm.html_outline import (
    CERTAIN,
    NAMED,
    Outline,
    boilerplate_level,
    tokenize_names,
)
from areascore.llm.text import decode_texts

# ``listed`` and ``heading`` flag list items and headings. The last four fields are the block's ``BlockContext``.
BLOCKS_TYPE = (
    "array<struct<text: string, words: int, link_density: double, listed: int, heading: int, "
    "bulk: double, content: int, chrome: int, chrome_words: int>>"
)

_BLOCK_ARROW_TYPE = pa.struct(
    {"text": pa.string(), "words": pa.int32(), "link_density": pa.float64()}
    | {"listed": pa.int32(), "heading": pa.int32(), "bulk": pa.float64()}
    | dict.fromkeys(("content", "chrome", "chrome_words"), pa.int32())
)

# HTML tag categories.
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INVISIBLE_TAGS = frozenset(
    "button iframe noscript object script select style svg template textarea title".split()
)
_BLOCK_LEVEL_TAGS = _HEADING_TAGS | frozenset("""
    address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer
    form header hgroup hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul
    """.split())
# Tags that implicitly close an open sibling, mapped to the parent tags that limit the scope of that rule.
_LIST_PARENTS = {
    "li": ("ul", "ol", "menu"),
    "td": ("table",),
    "th": ("table",),
    "tr": ("table",),
}
_PROSE_TAGS = ("p", "pre", *_HEADING_TAGS)

_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class _ParseContext(NamedTuple):
    hidden: bool = False
    link: bool = False
    heading: bool = False
    listed: bool = False
    header: bool = False
    element: int = 0


def text_blocks(pages: pa.Array) -> pa.Array:
    """Return each page's blocks in document order, with character references decoded and whitespace collapsed."""
    return pa.array(
        [_BlockParser().flatten(page) for page in decode_texts(pages)],
        pa.list_(_BLOCK_ARROW_TYPE),
    )


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self._tags: list[str] = []
        self._contexts = [_ParseContext()]
        self._depths: dict[str, list[int]] = {}
        self._parts: list[str] = []
        self._linked = 0
        self._blocks: list[tuple[str, int, float, _ParseContext]] = []
        self._outline = Outline()

    def flatten(self, page: str) -> list[tuple]:
        self.feed(page)
        self.close()
        self._end_block()
        block_contexts = self._outline.settings()
        records = []
        for *text_fields, context in self._blocks:
            block_context = block_contexts[context.element]
            if context.header and not (context.heading and block_context.content > 0):
                block_context = block_context._replace(chrome=CERTAIN)
            records.append(
                (
                    *text_fields,
                    int(context.listed),
                    int(context.heading),
                    *block_context,
                )
            )
        return records

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_LEVEL_TAGS:
            self._end_block()
            self._close("p")
            if tag in _LIST_PARENTS and self._depth(tag) > max(
                map(self._depth, _LIST_PARENTS[tag])
            ):
                self._close(tag)
        elif tag == "a":
            self._close("a")
        elif tag == "br":
            self.handle_data(" ")
        if tag not in _VOID_TAGS:
            self._depths.setdefault(tag, []).append(len(self._tags))
            self._tags.append(tag)
            self._contexts.append(self._entered(tag, dict(attrs)))

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_LEVEL_TAGS:
            self._end_block()
        self._close(tag)

    def handle_data(self, data: str) -> None:
        context = self._contexts[-1]
        if not context.hidden:
            self._parts.append(data)
            self._linked += len("".join(data.split())) if context.link else 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...>`` as browsers do. The base class raises an error on unknown marked sections."""
        return self.parse_bogus_comment(i, report)

    def _depth(self, tag: str) -> int:
        return depths[-1] if (depths := self._depths.get(tag)) else -1

    def _close(self, tag: str) -> None:
        depth = self._depth(tag)
        if depth >= 0 and self._contexts[depth].element != self._contexts[-1].element:
            self._end_block()
        while 0 <= depth < len(self._tags):
            self._depths[self._tags.pop()].pop()
            self._contexts.pop()

    def _end_block(self) -> None:
        if words := "".join(self._parts).split():
            text = " ".join(words)
            context = self._contexts[-1]
            link_density = self._linked / (len(text) - len(words) + 1)
            self._outline.count(context.element, round(len(words) * (1 - link_density)))
            self._blocks.append((text, len(words), link_density, context))
        self._parts, self._linked = [], 0

    def _entered(self, tag: str, attributes: dict[str, str | None]) -> _ParseContext:
        parent = self._contexts[-1]
        if (
            tag in _INVISIBLE_TAGS
            or "hidden" in attributes
            or _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
        ):
            return parent._replace(hidden=True)
        if tag == "a" and "href" in attributes:
            parent = parent._replace(link=True)
        names = f"{attributes.get('class') or ''} {attributes.get('id') or ''}"
        if tag in ("html", "body") or not (
            tag in _BLOCK_LEVEL_TAGS or (attributes and self._stands_apart(names))
        ):
            return parent
        return parent._replace(
            element=self._outline.open(
                parent.element, tag, attributes.get("role") or "", names
            ),
            heading=tag in _HEADING_TAGS,
            listed=tag == "li",
            header=tag != "main"
            and (parent.header or "header" in (tag, *tokenize_names(names))),
        )

    def _stands_apart(self, names: str) -> bool:
        """Return whether an inline element is boilerplate (such as an ad) between blocks, and so forms its own block."""
        if boilerplate_level(names) < NAMED:
            return False
        return max(map(self._depth, _PROSE_TAGS)) < 0 and not any(
            map(str.strip, self._parts)
        )
