"""Extracting main text. The pages, broken markup included, are made up for the tests."""

from __future__ import annotations

import html
import re

import pytest

from areascore.llm import queries
from areascore.llm.example_pages import generate_example_pages
from areascore.llm.html_extraction import extract_main_text, train_block_tree
from tests.building import collect_as_dict, table
from tests.llm.samples import (
    make_unique_text,
    collect_sorted_tuples,
    with_conflicting_columns,
)

PAGES_SCHEMA = "page_id bigint, url string, html string"
MENU_HTML = "".join(
    f'<li><a href="/{name}">{name}</a>'
    for name in ("Home", "World news", "Sport", "About us")
)
FIRST = make_unique_text(1, 45)
SECOND = make_unique_text(2, 70)
OTHER = make_unique_text(3, 50)
STORY = f"<h1>The title</h1><p>{FIRST}</p><p>{SECOND}</p>"
STORY_TEXT = f"The title\n{FIRST}\n{SECOND}"

CASES = {
    "layout named for its sidebar": (
        f'<div class="layout sidebar-right"><article>{STORY}</article><div class="sidebar">{OTHER}</div></div>',
        STORY_TEXT,
    ),
    "wrapper of content and sidebar": (
        f'<div id="content-sidebar-wrap"><div id="content">{STORY}',
        STORY_TEXT,
    ),
    "article open for comments": (
        f'<article class="post comments-open">{STORY}</article>',
        STORY_TEXT,
    ),
    "teaser beside the story": (
        f"<main>{STORY}</main><article><h2>Next</h2><p>{OTHER}</p></article>",
        STORY_TEXT,
    ),
    "section on a social topic": (
        f'<article>{STORY}<section id="social-history"><h2>History</h2><p>{OTHER}</p></section>'
        '<div class="social-media-panel">Follow us today</div></article>',
        f"{STORY_TEXT}\nHistory\n{OTHER}",
    ),
    "inline advert between paragraphs": (
        f'<article><p>{FIRST}</p> <span class="advert">Buy now</span><p>a <span class="comment">b</span></p></article>',
        f"{FIRST}\na b",
    ),
    "comments longer than an unmarked story": (
        f'<div>{STORY}</div><div id="comments"><article><p>{make_unique_text(4, 300)}</p></article></div>',
        STORY_TEXT,
    ),
    "bare table with text at the side and below": (
        f"<table><tr><td><ul>{MENU_HTML}</ul><td>{STORY}<td><h4>About</h4><p>{make_unique_text(5, 25)}</table><p>All rights reserved",
        STORY_TEXT,
    ),
    "bare divisions with a notice on top": (
        f"<div><div><p>{make_unique_text(6, 18)}</div><div>{STORY}<p>The end.</div><div><p>{make_unique_text(7, 12)}<p>Contact</div></div>",
        f"{STORY_TEXT}\nThe end.",
    ),
    "article among everything else": (
        f"""<html><head><title>Site</title><style>p {{}}</style><script>x = "</p><p>no"</script></head>
        <body class="has-sidebar"><header><h1>Site</h1></header><nav><ul>{MENU_HTML}</ul></nav><div>{OTHER}</div>
        <article><h1>Title</h1><p>{FIRST}<div class="adSlot">{OTHER}</div><p>Yes.<!-- no --></p><p hidden>no</p>
        <form><input name=q><button>Send</button>Your address</form><p>{SECOND}</p>
        <div class="comment-list"><article><p>{OTHER}</p></article></div></article>
        <aside>{OTHER}</aside><footer>&copy; Site</footer>""",
        f"Title\n{FIRST}\nYes.\n{SECOND}",
    ),
    "content marked by its id": (
        f'<div id="top"><ul>{MENU_HTML}</ul></div><div id="main-content"><h2>Hi</h2><p>{FIRST}</div><div>{OTHER}</div>',
        f"Hi\n{FIRST}",
    ),
    "no hint in the markup": (
        f"<div><ul>{MENU_HTML}</ul></div><div><p>{FIRST}<p>{SECOND}</div><ul>{MENU_HTML}</ul><div>Made with care</div>",
        f"{FIRST}\n{SECOND}",
    ),
    "references, white space and inline tags": (
        '<article><p> a&amp;lt;b&nbsp;\n\t&#x1F332; un<b>bro</b>ken <a href="/">link</a><br>on 1 < 2 </p></article>',
        "a&lt;b 🌲 unbroken link on 1 < 2",
    ),
    "links that belong to the article, and a list of others": (
        f'<article><h1><a href="/">Title</a></h1><p>See<p><a href="/">the source</a><ul>{MENU_HTML}</ul><p>End</article>',
        "Title\nSee\nthe source\nEnd",
    ),
    "broken markup": (
        "</div><![odd[x]]><article><p><b>One<br><p>Two</i></article><footer>End",
        "One\nTwo",
    ),
    "page in a form": (
        f"<form><nav>{MENU_HTML}</nav><article><p>{FIRST}</article></form>",
        FIRST,
    ),
    "very long and deep": (
        "<article>" + f"<div>{FIRST}" * 3000,
        "\n".join([FIRST] * 3000),
    ),
    "only a menu": (f"<nav>{MENU_HTML}</nav>", ""),
    "empty": ("", ""),
    "null": (None, ""),
}


@pytest.fixture(scope="module")
def tree(spark):
    return train_block_tree(generate_example_pages(spark))


@pytest.fixture(scope="module")
def extracted(spark, tree):
    pages_df = with_conflicting_columns(
        table(
            spark, PAGES_SCHEMA, [(1, name, page) for name, (page, _) in CASES.items()]
        )
    )
    return collect_as_dict(
        extract_main_text(pages_df, tree), "url", ("text", "n_chars")
    )


@pytest.mark.parametrize("name", CASES)
def test_extracts_main_text_from_unseen_page(extracted, name):
    assert extracted[name] == (CASES[name][1], len(CASES[name][1]))


def test_preserves_duplicate_and_null_rows_and_handles_empty_input(spark, tree):
    pages_df = table(spark, PAGES_SCHEMA, [(None, None, "<article>Hi</article>")] * 2)

    assert (
        collect_sorted_tuples(
            extract_main_text(pages_df, tree), "page_id", "url", "text"
        )
        == [(None, None, "Hi")] * 2
    )
    assert extract_main_text(pages_df.limit(0), tree).isEmpty()


def test_tree_learns_from_training_labels(spark):
    def make_labeled_page(seed: int) -> tuple[str, str]:
        main_text = make_unique_text(seed, 5)
        boilerplate = make_unique_text(seed + 100, 5)
        return (
            f'<p>{boilerplate}<p>{boilerplate}<p><a href="/">link</a><p>{main_text}<p>{boilerplate}<p>{boilerplate}',
            main_text,
        )

    train_df = table(
        spark,
        "html string, main_text string",
        [*map(make_labeled_page, range(1, 9)), (None, "x"), ("x", None)],
    )
    pages_df = table(spark, PAGES_SCHEMA, [(1, "", make_labeled_page(20)[0])])

    assert (
        extract_main_text(pages_df, train_block_tree(train_df)).first()["text"]
        == make_labeled_page(20)[1]
    )
    assert (
        extract_main_text(pages_df, train_block_tree(train_df.limit(0))).first()["text"]
        == ""
    )


def test_query_extracts_article_text_from_sample_pages(spark, small_dir):
    expected = {}
    for page in queries.read_table(spark, small_dir, "pages").collect():
        blocks = re.split(
            r"<[^>]*>",
            re.search(r"<article>(.*)</article>", page["html"], re.DOTALL)[1],
        )
        expected[page["page_id"]] = "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )

    assert (
        collect_as_dict(queries.html_extraction(spark, small_dir), "page_id", "text")
        == expected
    )
