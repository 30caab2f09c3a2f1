"""Tests for leak detection, using synthetic benchmark questions embedded in documents."""

from collections import Counter
from random import Random

import pytest

from starcast.llm.decontamination import find_leaks
from tests.llm.support import (
    collect_and_check_passthrough,
    edge_case_rows,
    random_text,
    table,
    add_conflicting_columns,
)
from tests.support.sessions import session_with_low_limits

ITEMS_SCHEMA = "item_id long, text string"
QUESTION_TEMPLATE = (
    "{} walks {} {} to the market and meets {} there. Then {} walks back home while {} waits"
    " for another {} minutes. How far has {} walked in all?"
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    "Tom", 3, "miles", "Ann", "Tom", "Ann", 20, "Tom"
)
SHORT_QUESTION = "which bird lays the largest egg"
BENCHMARK = [
    (1, ORIGINAL_QUESTION),
    (1, ORIGINAL_QUESTION),
    (2, SHORT_QUESTION),
    (3, "the market"),
    (4, None),
    (5, ""),
]
BENCHMARK += [(None, "2 + 3 * 4 - 5 / 6 + 7 * 8 - 9 equals")]

# Maps each text to its expected leaks as (item_id, changed_slots) pairs.
CASES = {
    ORIGINAL_QUESTION: [(1, 0)],
    ORIGINAL_QUESTION.upper().replace(" ", " | "): [(1, 0)],
    ORIGINAL_QUESTION.title(): [(1, 0)],
    ORIGINAL_QUESTION[30:]: [(1, 0)],
    QUESTION_TEMPLATE.format(
        "Élodie", "1,250.5", "km", "Raj", "Élodie", "Raj", "ten", "Élodie"
    ): [(1, 8)],
    QUESTION_TEMPLATE.format("Eva", 7, "km", "Raj", "Kim", "Bob", 9, "Lee"): [],
    QUESTION_TEMPLATE.format("Eva", 7, "km", "Eva", "Eva", "Eva", 7, "Eva"): [],
    QUESTION_TEMPLATE.format(4, "Eva", 12, 5, 4, 5, "km", 4): [],
    "to the market and meets Ann there. Then Tom": [],
    f"{SHORT_QUESTION}? {SHORT_QUESTION}! {ORIGINAL_QUESTION}": [(1, 0), (2, 0)],
    "2 + 3 * 4 - 5 / 6 + 7 * 8 - 9 equals": [(None, 0)],
    "11 12 13 14 15 16 17 18 equals": [],
    "which bird lays": [],
    "the largest egg": [],
}


@pytest.mark.parametrize("large", [False, True])
def test_flags_only_copies_and_consistent_variants(spark, large):
    rng = Random(12)
    expected = CASES | {
        f"{random_text(rng, 30)} {t} {random_text(rng, 9)}": v for t, v in CASES.items()
    }
    expected |= {random_text(rng, 50): [] for _ in range(100)}
    expected[f"{random_text(rng, 200_000)} {SHORT_QUESTION}"] = [(2, 0)]
    rows = list(enumerate(expected)) + edge_case_rows(ORIGINAL_QUESTION)
    session = session_with_low_limits(spark) if large else spark
    docs = add_conflicting_columns(table(session, rows), "leaks", "contaminated")
    actual = collect_and_check_passthrough(
        find_leaks(
            docs, add_conflicting_columns(table(session, BENCHMARK, ITEMS_SCHEMA))
        )
    )

    assert Counter((row["doc_id"], row["text"]) for row in actual) == Counter(rows)
    for row in actual:
        leaks = [(leak["item_id"], leak["changed_slots"]) for leak in row["leaks"]]
        assert leaks == expected.get(row["text"], []), row["text"][:300]
        assert row["contaminated"] == bool(leaks)
    (leak,) = max(actual, key=lambda row: len(row["text"] or ""))["leaks"]
    assert (leak["first_token"], leak["matched_tokens"], leak["coverage"]) == (
        200_000,
        6,
        1.0,
    )


def test_multiword_value_fills_one_slot(spark):
    eva, raj = "Eva Maria Lind", "Jean-Luc"
    multiword_variant = QUESTION_TEMPLATE.format(
        eva, "2 3/4", "km", raj, eva, raj, "twenty five", eva
    )
    inconsistent_variant = QUESTION_TEMPLATE.format(
        eva, 7, "km", raj, "Eva Maria Berg", "Jean-Paul", 9, "Eva Lind"
    )
    docs = table(
        spark,
        [
            (1, f"Exercise\n{multiword_variant}"),
            (2, ORIGINAL_QUESTION),
            (3, inconsistent_variant),
        ],
    )
    result = find_leaks(
        docs,
        table(spark, [(1, ORIGINAL_QUESTION), (2, multiword_variant)], ITEMS_SCHEMA),
    )
    assert dict(result.select("doc_id", "leaks").collect()) == {
        1: [(1, 1, 30, 1.0, 8), (2, 1, 41, 1.0, 0)],
        2: [(1, 0, 30, 1.0, 0), (2, 0, 41, 1.0, 8)],
        3: [],
    }


@pytest.mark.parametrize("large", [False, True])
def test_flags_value_dense_questions_but_not_number_lists(spark, large):
    race_template = (
        "{} ran {} km in {} minutes and {} ran {} km in {} minutes. Who ran faster?"
    )
    mean_template = "Find the mean of {} and round it."
    item_numbers, doc_numbers = (
        ", ".join(map(str, range(start, start + 30))) for start in (1, 50)
    )
    items = [
        race_template.format("Tom", 5, 30, "Ann", 8, 45),
        mean_template.format(item_numbers),
        item_numbers,
    ]
    items += ["Add 5 km to 300 meters in miles"]
    expected = {
        race_template.format("Raj", 7, 40, "Eva", 9, 50): [(0, 0, 18, 1.0, 6)],
        race_template.format("Raj", 7, 7, "Raj", 7, 7): [],
        mean_template.format(doc_numbers): [(1, 0, 37, 1.0, 30)],
        "Add 2 kg to 40 grams in ounces": [(3, 0, 8, 1.0, 5)],
        doc_numbers: [],
        f"a table of {doc_numbers} and more": [],
    }
    session = session_with_low_limits(spark) if large else spark
    docs = table(session, list(enumerate(expected)))
    result = find_leaks(docs, table(session, list(enumerate(items)), ITEMS_SCHEMA))
    assert dict(result.select("text", "leaks").collect()) == expected


def test_flags_cjk_questions_and_logs_short_item_count(spark, caplog):
    chinese = "世界上哪一种鸟下的蛋最大？"
    japanese = "いちばん大きな卵を産む鳥は何ですか。"
    texts = [
        f"请你回答{chinese}谢谢",
        f"では{japanese[:-1]}と聞いた",
        "世界上哪一座山最高？",
    ]
    items = list(enumerate([chinese, japanese, "鸟蛋", "the market"]))
    result = find_leaks(
        table(spark, list(enumerate(texts))), table(spark, items, ITEMS_SCHEMA)
    )
    assert dict(result.select("doc_id", "leaks.item_id").collect()) == {
        0: [0],
        1: [1],
        2: [],
    }
    assert "2 of 4 benchmark items are too short to seek" in caplog.messages


def test_empty_tables(spark):
    assert (
        find_leaks(table(spark, []), table(spark, BENCHMARK, ITEMS_SCHEMA)).count() == 0
    )
    result = find_leaks(
        table(spark, [(1, ORIGINAL_QUESTION)]), table(spark, [], ITEMS_SCHEMA)
    )
    assert result.collect() == [(1, ORIGINAL_QUESTION, False, [])]
