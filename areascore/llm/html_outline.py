"""Block features from DOM structure, classes and ids. Names can mislead, so they are weighted by word count."""

from __future__ import annotations

import re
from dataclasses import dataclass
from typing import NamedTuple

# Boilerplate confidence levels: no indication, a keyword that could also be a topic, a name that could also describe
# a layout wrapper around the article, and unambiguous boilerplate.
UNMARKED, DOUBTFUL, NAMED, CERTAIN = range(4)

# Tags and ARIA roles for page regions outside the article.
_LANDMARKS = frozenset(
    "aside banner complementary contentinfo dialog footer menu nav navigation".split()
)
# Class and id keywords for reader comments, other boilerplate, boilerplate that may be a topic, and generic containers.
_COMMENT_WORDS = frozenset("comment comments replies".split())
_BOILERPLATE_WORDS = _COMMENT_WORDS | frozenset("""
    ad ads advert adverts advertisement aside breadcrumb breadcrumbs footer masthead modal nav navbar newsletter
    pagination popup promo sidebar sponsored subscribe toolbar widget
    """.split())
_TOPIC_WORDS = frozenset("""
    advertising banner consent cookie cookies copyright dialog menu navigation notice related reply share sharing social
    sponsor
    """.split())
_CONTAINER_WORDS = frozenset(
    "area bar block box buttons container icons links list posts section wrap wrapper".split()
)
_CONTENT_WORDS = frozenset("article content entry main post story".split())
# Modifier classes such as "has-sidebar" and "tag-social" describe the page, not the element.
_MODIFIER_CLASS_PATTERN = re.compile(r"(?:has|with|no|tag|category)[-_]")
_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class BlockContext(NamedTuple):
    """Features describing a block's position in the page structure."""

    # Word count of the largest enclosing group of sibling blocks, relative to the largest that could be the article.
    bulk: float
    # 1 inside the most likely content element, -1 outside it, and 0 if the page has none.
    content: int
    # Highest boilerplate level among enclosing elements that do not contain the content, and that element's word count.
    chrome: int
    chrome_words: int


@dataclass(slots=True)
class _Element:
    parent: int
    mark: int
    # ``claim`` is the per-word weight in the element's content score; ``credit`` is the factor its children inherit.
    claim: float
    credit: float
    words: int = 0
    unmarked_words: int = 0
    child_words: int = 0


class Outline:
    """The elements of a page that can contain blocks, indexed in document order. Element 0 is the root."""

    def __init__(self) -> None:
        self._elements = [_Element(0, UNMARKED, 0, 1)]

    def open(self, parent: int, tag: str, role: str, names: str) -> int:
        """Add an element and return its index."""
        is_main = "main" in (tag, role)
        # Forms are only NAMED, not CERTAIN, because some frameworks wrap the whole page in one.
        level = (
            CERTAIN
            if tag in _LANDMARKS or role in _LANDMARKS
            else max(boilerplate_level(names), NAMED * (tag == "form"))
        )
        context_weight = (
            2 if is_main else self._elements[parent].credit * (1, 0.5, 0.25, 0)[level]
        )
        content_weight = (
            2
            if tag == "article"
            else is_main or not _CONTENT_WORDS.isdisjoint(tokenize_names(names))
        )
        self._elements.append(
            _Element(parent, level, content_weight * context_weight, context_weight)
        )
        return len(self._elements) - 1

    def count(self, index: int, num_words: int) -> None:
        """Add a block's non-link word count to the element that directly contains it."""
        element = self._elements[index]
        element.words += num_words
        element.unmarked_words += num_words
        self._elements[element.parent].child_words += num_words * (
            element.mark < CERTAIN
        )

    def settings(self) -> list[BlockContext]:
        """Finalise the outline and return the ``BlockContext`` for the blocks in each element."""
        elements = self._elements
        for element in elements[:0:-1]:
            elements[element.parent].words += element.words
            elements[element.parent].unmarked_words += element.unmarked_words * (
                element.mark < NAMED
            )
        content_index = self._content()
        content_path, index = set(), content_index
        while index:
            content_path.add(index)
            index = elements[index].parent

        max_child_words = (
            max(element.child_words for element in elements if element.credit) or 1
        )
        contexts = [
            BlockContext(
                elements[0].child_words / max_child_words,
                -bool(content_index),
                UNMARKED,
                0,
            )
        ]
        for index, element in enumerate(elements[1:], start=1):
            bulk, content_flag, chrome, chrome_words = contexts[element.parent]
            if element.mark > chrome and index not in content_path:
                chrome, chrome_words = element.mark, element.words
            content_flag = 1 if index == content_index else content_flag
            contexts.append(
                BlockContext(
                    max(bulk, element.child_words / max_child_words),
                    content_flag,
                    chrome,
                    chrome_words,
                )
            )
        return contexts

    def _content(self) -> int:
        """Return the best content element's index, or 0. One inside boilerplate needs over half the unmarked word count."""
        scores = [element.claim * element.unmarked_words for element in self._elements]
        best_index = scores.index(max(scores))
        root = self._elements[0]
        element = self._elements[best_index]
        return (
            best_index
            if element.credit >= 1 or element.unmarked_words > root.unmarked_words / 2
            else 0
        )


def tokenize_names(names: str) -> list[str]:
    """Split classes and ids into lowercase tokens, skipping modifier classes."""
    filtered_names = (
        name for name in names.split() if not _MODIFIER_CLASS_PATTERN.match(name)
    )
    return [
        word.lower() for name in filtered_names for word in _WORD_PATTERN.findall(name)
    ]


def boilerplate_level(names: str) -> int:
    """Return the highest boilerplate confidence level among an element's classes and id."""
    return max(map(_name_boilerplate_level, names.split()), default=UNMARKED)


def _name_boilerplate_level(name: str) -> int:
    keywords = set(tokenize_names(name)) - _CONTAINER_WORDS
    if not keywords.isdisjoint(_BOILERPLATE_WORDS):
        return CERTAIN if keywords <= _COMMENT_WORDS else NAMED
    if not keywords.isdisjoint(_TOPIC_WORDS):
        return NAMED if keywords <= _TOPIC_WORDS else DOUBTFUL
    return UNMARKED
