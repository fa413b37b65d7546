"""Tests for benchmark decontamination, using synthetic questions."""

from __future__ import annotations

import pytest

from areascore.llm import queries
from areascore.llm.decontamination import (
    MatchRules,
    find_benchmark_matches,
    drop_contaminated,
    flag_contamination,
)
from tests.building import collect_as_dict, table
from tests.llm.samples import (
    make_documents,
    make_unique_text,
    collect_sorted_tuples,
    with_conflicting_columns,
)

QUESTION_TEMPLATE = "{} walks {} {} to the market and meets {} there. How far has {} gone after walking another {} {} back home?"
BENCHMARK_ITEM = QUESTION_TEMPLATE.format("Tom", 3, "miles", "Ann", "Tom", 12, "miles")
TANK_TEMPLATE = "A tank holds {} liters and a pump adds {} liters to it. How much water is in the tank now?"
SHORT_ITEM = "what colour is a ripe lemon"
BENCHMARK_ITEMS = [
    (1, BENCHMARK_ITEM),
    (1, BENCHMARK_ITEM),
    (2, SHORT_ITEM),
    (3, "far too short"),
    (4, None),
    (5, ""),
    (7, make_unique_text(7)),
    (6, make_unique_text(7)),
]
BENCHMARK_ITEMS += [(8, TANK_TEMPLATE.format(5, 5)), (9, "?")]

# Maps each case name to (passage, ID of the leaked benchmark item, whether its values were substituted).
CASES = {
    "verbatim": (BENCHMARK_ITEM, 1, False),
    "other case and punctuation": (
        BENCHMARK_ITEM.upper().replace(" ", " |\n"),
        1,
        False,
    ),
    "other values": (
        QUESTION_TEMPLATE.format(
            "Maria", "1,250.5", "km", "Åke", "Maria", "seven", "km"
        ),
        1,
        True,
    ),
    "other names in lower case": (
        QUESTION_TEMPLATE.format("maria", 4, "km", "åke", "maria", 9, "km").lower(),
        1,
        True,
    ),
    "equal numbers replaced by two": (TANK_TEMPLATE.format(9, 2), 8, True),
    "one name replaced by two": (
        QUESTION_TEMPLATE.format("Maria", 4, "km", "Åke", "Omar", 9, "km"),
        None,
        None,
    ),
    "two names replaced by one": (
        QUESTION_TEMPLATE.format("Maria", 4, "km", "Maria", "Maria", 9, "km"),
        None,
        None,
    ),
    "slots of other types": (
        QUESTION_TEMPLATE.format(5, "Far", "Away", 8, 5, "Long", "Away"),
        None,
        None,
    ),
    "whole short item": (SHORT_ITEM, 2, False),
    "part of a short item": (SHORT_ITEM.removesuffix("lemon"), None, None),
    "item that is too short": ("far too short", None, None),
    "that item as a line of its own": ("\nFar too short!\n?\n", 3, False),
    "thirteen words of two equal items": (
        " ".join(make_unique_text(7).split()[20:33]),
        6,
        False,
    ),
    "twelve words": (" ".join(make_unique_text(7).split()[20:32]), None, None),
    "end of a very long text": (
        f"{make_unique_text(8, 200_000)} {BENCHMARK_ITEM}",
        1,
        False,
    ),
}


@pytest.fixture(scope="module")
def benchmark(spark):
    return with_conflicting_columns(
        table(spark, "item_id bigint, text string", BENCHMARK_ITEMS)
    )


@pytest.fixture(scope="module")
def flagged(spark, benchmark):
    docs_df = make_documents(
        spark,
        [
            (doc_id, f"{make_unique_text(1)} {case[0]} {make_unique_text(2)}")
            for doc_id, case in enumerate(CASES.values())
        ],
    )
    return dict(
        zip(
            CASES,
            flag_contamination(docs_df, benchmark).orderBy("doc_id").collect(),
            strict=True,
        )
    )


@pytest.mark.parametrize("name", CASES)
def test_passage_matches_expected_benchmark_item(flagged, name):
    _, item_id, reparameterised = CASES[name]
    row = flagged[name]

    assert (row["contaminated"], row["item_id"], row["reparameterised"]) == (
        item_id is not None,
        item_id,
        reparameterised,
    )


def test_reports_coverage_and_matched_item_count(flagged):
    full_match = flagged["verbatim"]
    partial_match = flagged["thirteen words of two equal items"]

    assert (full_match["matched_items"], full_match["coverage"]) == (1, 1)
    assert (partial_match["matched_items"], partial_match["coverage"]) == (2, 13 / 60)


def test_detects_value_heavy_questions_but_matches_numeric_only_items_verbatim(spark):
    template = (
        "{} drives {} km in {} hours and {} drives {} km in {} hours. Who is faster?"
    )
    numbers, other_numbers = (
        " ".join(map(str, range(start, start + 15))) for start in (1, 101)
    )
    benchmark_df = table(
        spark,
        "item_id bigint, text string",
        [(1, template.format("Tom", 60, 2, "Ann", 90, 3)), (2, numbers)],
    )
    texts = [
        template.format("Eva", 75, 4, name, 120, 5) for name in ("Omar", "Eva")
    ] + [numbers, other_numbers]
    flagged_df = flag_contamination(
        make_documents(spark, enumerate(texts)), benchmark_df
    )

    assert collect_sorted_tuples(flagged_df, "doc_id", "item_id", "coverage") == [
        (0, 1, 1),
        (1, None, 0),
        (2, 2, 1),
        (3, None, 0),
    ]


def test_passage_shared_by_many_items_yields_one_row_and_matches_all_pairs_result(
    spark,
):
    instruction = "{} asks you to read the question below with care and to tell {} the right answer in one word"
    passage = instruction.format("Tom", "Ann")
    renamed_passage = instruction.format("Eva", "Omar")
    questions = {
        item_id: make_unique_text(item_id, 15 + item_id % 7)
        for item_id in range(1, 300)
    }
    items = {
        item_id: f"{passage} {text}" if item_id % 2 else f"{text} {passage}"
        for item_id, text in questions.items()
    }
    benchmark = table(
        spark, "item_id bigint, text string", [*items.items(), (None, BENCHMARK_ITEM)]
    )
    texts = [
        passage,
        renamed_passage,
        instruction.format("Eva", "Eva"),
        " ".join(passage.split()[:12]),
        BENCHMARK_ITEM,
        items[7],
    ]
    texts += [
        f"{renamed_passage} {questions[5]} and {items[14]}",
        f"{questions[7]} {passage}",
        *[passage] * 20,
    ]
    docs_df = make_documents(
        spark,
        [
            (i or None, f"{make_unique_text(1000 + i)} {text} the end")
            for i, text in enumerate(texts)
        ],
    )
    flagged_df = flag_contamination(docs_df, benchmark)
    actual = collect_sorted_tuples(flagged_df, *flagged_df.columns)

    assert actual == collect_sorted_tuples(
        flag_contamination(docs_df, benchmark, MatchRules(max_holders=1000)),
        *flagged_df.columns,
    )
    assert [row[2:4] for row in actual[:5]] == [
        (299, 7),
        (0, None),
        (0, None),
        (1, None),
        (299, 7),
    ]
    assert find_benchmark_matches(docs_df, benchmark).count() < 2 * len(texts)


def test_null_empty_and_duplicate_rows_are_evaluated_independently(spark, benchmark):
    rows = [
        (1, None),
        (2, ""),
        (3, BENCHMARK_ITEM),
        (3, BENCHMARK_ITEM),
        (3, "clean"),
        (None, BENCHMARK_ITEM),
        (None, "a"),
        (None, "a"),
    ]
    docs_df = make_documents(spark, rows)
    clean_df = drop_contaminated(docs_df, benchmark)

    assert clean_df.columns == docs_df.columns
    assert collect_sorted_tuples(clean_df, "doc_id", "text") == [
        (1, None),
        (2, ""),
        (3, "clean"),
        (None, "a"),
        (None, "a"),
    ]
    assert drop_contaminated(docs_df, benchmark.limit(0)).count() == 8
    assert flag_contamination(docs_df.limit(0), benchmark).isEmpty()


def test_query_flags_documents_containing_benchmark_items(spark, small_dir):
    items = [
        row["text"]
        for row in queries.read_table(spark, small_dir, "benchmark").collect()
    ]
    texts = collect_as_dict(
        queries.read_table(spark, small_dir, "documents"), "doc_id", "text"
    )
    expected = {
        doc_id: any(item in text for item in items) for doc_id, text in texts.items()
    }

    assert (
        collect_as_dict(
            queries.benchmark_decontamination(spark, small_dir),
            "doc_id",
            "contaminated",
        )
        == expected
    )
    assert any(expected.values())
