"""Synthetic training data for the block classifier: common page layouts filled with placeholder words.

The classifier uses only counts and markup, so the words do not matter. In a layout, ``{+3-9}`` expands to three to nine
words of main text and ``{-3-9}`` to three to nine words of boilerplate. Many pages have no semantic markup and some
have misleading markup, so that the classifier cannot rely on tag, class and id names alone.
"""

from __future__ import annotations

import random
import re

from pyspark.sql import DataFrame, SparkSession

from areascore.distributed.summaries import create_local_df

_LINK_LIST = "<ul>" + '<li><a href="/">{-1-7}</a></li>' * 4 + "</ul>"
_PROSE = "<p>{+14-120}</p><p>{+1-14}</p><p>{+14-60}</p><h2>{+1-6}</h2><p>{+14-120}</p><p>{+12-40}</p>"

_CONTENT_FRAGMENTS = (
    "<h1>{+1-14}</h1>",
    "<p>{+1-3}</p>",
    "<p>{+1-20}</p>",
    "<p>{+20-200}</p>",
    "<ul><li>{+1-9}</li><li>{+1-9}</li></ul>",
    "<table><tr><td>{+1-3}</td><td>{+1-3}</td></tr></table>",
)
_LINKED_LINE = '<p><a href="/">{+1-14}</a></p>'
_BOILERPLATE_FRAGMENTS = (
    f"<nav>{_LINK_LIST}</nav>",
    "<header><h1>{-1-4}</h1><p>{-2-20}</p></header>",
    "<footer>{-1-40}</footer>",
    "<aside><h3>{-1-3}</h3><p>{-10-200}</p></aside>",
    '<div class="advert">{-1-40}</div>',
    "<form><p>{-3-25}</p><label>{-1-3}</label></form>",
    '<section id="comments"><article><p>{-1-90}</p></article><p>{-3-200}</p></section>',
    '<div class="social-media-row">{-1-12}</div>',
    f'<div id="related-reading"><h3>{{-1-4}}</h3>{_LINK_LIST}</div>',
)
_TOPICAL_SECTION = (
    '<section id="social-life"><h2>{+1-6}</h2><p>{+15-90}</p><p>{+1-40}</p></section>'
)
_UNMARKED_BOILERPLATE = (
    _LINK_LIST,
    "<div>{-1-6}</div>",
    "<div><h3>{-1-3}</h3><p>{-5-120}</p></div>",
)
_CONTAINERS = (
    *("<article>%s</article>", "<main>%s</main>", '<div id="content">%s</div>'),
    f'<div class="page sidebar-left"><article>%s{_PROSE}</article></div>',
    f"<main>%s{_PROSE}</main><article><h3>{{-2-9}}</h3><p>{{-5-40}}</p></article>",
)
# Boilerplate for pages without semantic tags, classes or ids.
_BARE_BOILERPLATE = (
    *(_LINK_LIST, f"<div>{_LINK_LIST}</div>", '<div><a href="/">{-3-9}</a></div>'),
    *(
        "<div>{-1-12}</div>",
        "<div><p>{-2-20}</p></div>",
        f"<div><h3>{{-1-3}}</h3>{_LINK_LIST}</div>",
    ),
    "<div><h3>{-1-3}</h3><p>{-5-30}</p></div>",
    "<div>"
    + '<div><div><a href="/">{-1-2}</a></div><p>{-3-30}</p></div>' * 3
    + "</div>",
)

# Layouts with no content markup, where only the shallow features identify the main text.
_PLAIN_LAYOUTS = (
    f"<div>{{-1-4}}</div>{_LINK_LIST}<h1>{{+2-12}}</h1>{_PROSE}{_LINK_LIST}<div>{{-2-11}}</div>",
    f"<table><tr><td>{_LINK_LIST}<p>{{-1-6}}</p>{_LINK_LIST}</td><td>{_PROSE}</td></tr></table>{_LINK_LIST}<p>{{-2-9}}</p>",
)


def generate_example_pages(
    spark: SparkSession, count: int = 2000, seed: int = 0
) -> DataFrame:
    """Generate rows of ``html`` and its ``main_text``. The output is deterministic for a given seed."""
    rng = random.Random(seed)
    return create_local_df(
        spark,
        [_render_layout(_random_layout(rng), rng) for _ in range(count)],
        "html string, main_text string",
    )


def _random_layout(rng: random.Random) -> str:
    def sample_html(fragments: tuple[str, ...], min_count: int, max_count: int) -> str:
        return "".join(rng.choices(fragments, k=rng.randint(min_count, max_count)))

    layout_draw = rng.random()
    if layout_draw < 0.1:
        return rng.choice(_PLAIN_LAYOUTS)
    if layout_draw < 0.4:
        article = (
            sample_html(_CONTENT_FRAGMENTS, 0, 2)
            + "<p>{+30-120}</p>" * 2
            + sample_html(_CONTENT_FRAGMENTS, 0, 3)
        )
        return f"{sample_html(_BARE_BOILERPLATE, 0, 3)}<div>{article}</div>{sample_html(_BARE_BOILERPLATE, 0, 3)}"
    if layout_draw < 0.5:
        return (
            sample_html(_BOILERPLATE_FRAGMENTS, 0, 2)
            + sample_html(_CONTENT_FRAGMENTS, 1, 6)
            + sample_html(_BOILERPLATE_FRAGMENTS, 0, 2)
        )
    content = (*_CONTENT_FRAGMENTS, _LINKED_LINE, _LINKED_LINE, _TOPICAL_SECTION)
    nested_boilerplate = [
        sample_html((_LINK_LIST,), 0, 1),
        sample_html(_BOILERPLATE_FRAGMENTS[2:], 0, 2),
    ]
    parts = [
        sample_html(_CONTENT_FRAGMENTS, 1, 1),
        sample_html(content, 0, 2),
        sample_html(content, 0, 2),
        *nested_boilerplate,
    ]
    inner_html = "".join(rng.sample(parts, len(parts)))
    return (
        sample_html(_BOILERPLATE_FRAGMENTS + _UNMARKED_BOILERPLATE, 0, 3)
        + rng.choice(_CONTAINERS) % inner_html
        + sample_html(_BOILERPLATE_FRAGMENTS + _UNMARKED_BOILERPLATE, 0, 3)
    )


def _render_layout(layout: str, rng: random.Random) -> dict[str, str]:
    main_blocks = []

    def fill_placeholder(match: re.Match) -> str:
        words = ["main" if match[1] == "+" else "other"] * rng.randint(
            int(match[2]), int(match[3])
        )
        if match[1] == "+":
            main_blocks.append(" ".join(words))
        if len(words) >= 10 and rng.random() < 0.3:
            num_link_words = rng.randint(1, len(words) // 2)
            words[:num_link_words] = [
                f'<a href="/">{" ".join(words[:num_link_words])}</a>'
            ]
        return " ".join(words)

    html = re.sub(r"\{([+-])(\d+)-(\d+)\}", fill_placeholder, layout)
    return {"html": html, "main_text": "\n".join(main_blocks)}
