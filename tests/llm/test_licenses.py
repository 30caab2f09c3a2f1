"""Tests for the suffix automaton (against naive substring search) and the license scanner."""

import re
from random import Random

import pytest

from starcast.llm.license_templates import FAMILIES, NOTICES, VARIANTS, LicenseTemplate
from starcast.llm.licenses import scan_licenses
from starcast.llm.suffix_automaton import SuffixAutomaton
from tests.llm.support import (
    collect_and_check_passthrough,
    edge_case_rows,
    get_executed_plan,
    table,
    add_conflicting_columns,
)


def split_words(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def find_sublist_offsets(sublist: list, sequence: list) -> list[int]:
    return [
        i
        for i in range(len(sequence) - len(sublist) + 1)
        if sequence[i : i + len(sublist)] == sublist
    ]


def test_matching_statistics_return_longest_matching_suffixes():
    rng = Random(5)
    for _ in range(200):
        sequences = [rng.choices(range(3), k=rng.randint(1, 7)) for _ in range(4)]
        automaton, words = SuffixAutomaton(sequences), rng.choices(range(4), k=25)
        for end, (state, length) in enumerate(automaton.matching_statistics(words), 1):
            suffixes = [words[start:end] for start in range(end + 1)]
            longest_match = next(
                suffix
                for suffix in suffixes
                if any(find_sublist_offsets(suffix, seq) for seq in sequences)
            )
            assert length == len(longest_match)
            full_matches = {
                n for n in automaton.completes[state] if len(sequences[n]) <= length
            }
            assert full_matches == {
                n for n, seq in enumerate(sequences) if seq in suffixes
            }
            occurrences = enumerate(
                find_sublist_offsets(longest_match, seq) for seq in sequences
            )
            ends = [
                (n, offset + length) for n, starts in occurrences for offset in starts
            ]
            assert not longest_match or sorted(automaton.ends[state]) == ends


def test_finds_every_license_name_occurrence(spark):
    rng = Random(6)
    fragments = [
        "GNU general",
        "public",
        "License",
        "mit",
        "MİT",
        "apache",
        "CC",
        "by",
        "nc",
        "é",
    ]
    rows = [
        (
            n,
            "".join(
                rng.choice(fragments) + rng.choice(" -_\n. ") for _ in range(n % 40)
            ),
        )
        for n in range(600)
    ]
    rows += [
        (-8, "cc"),
        (-9, "by"),
        *edge_case_rows("cc by cc by"),
        (-7, "of the " * 200_000 + "cc by"),
    ]
    result = scan_licenses(
        add_conflicting_columns(table(spark, rows), "spans", "n_words")
    )
    assert "Exchange" not in get_executed_plan(result)
    actual = collect_and_check_passthrough(result)
    assert [(row["doc_id"], row["text"]) for row in actual] == rows
    for row in actual[:-1]:
        words = split_words(row["text"])
        expected = [
            (offset, offset + len(split_words(text)), label, kind, 1.0)
            for label, kind, text in FAMILIES + VARIANTS
            for offset in find_sublist_offsets(split_words(text), words)
        ]
        assert row["n_words"] == len(words)
        assert [tuple(span.values()) for span in row["spans"]] == sorted(expected)
    assert [(span["start"], span["label"]) for span in actual[-1]["spans"]] == [
        (400_000, "cc-by")
    ]


def test_matches_edited_notices_but_not_scrambled_ones(spark):
    notice = [word.decode() for word in split_words(NOTICES[0].text)]
    edited = [*notice[:20], "a", "few", "new", "words", *notice[22:50], *notice[60:]]
    scrambled = sum(
        (notice[i : i + 10] for i in reversed(range(0, len(notice), 10))), []
    )
    texts = ["# " + " ".join(words) for words in (edited * 2, scrambled, notice[:20])]
    actual = scan_licenses(
        table(spark, list(enumerate([*texts, NOTICES[3].text])))
    ).collect()

    coverage = pytest.approx(1 - 12 / len(notice))
    n = len(edited)
    assert actual[0].spans == [
        (start, start + n, "mit", "notice", coverage) for start in (0, n)
    ]
    assert actual[1].spans == actual[2].spans == []
    assert {span.label for span in actual[3].spans} == {"lgpl"}


def test_custom_templates_and_empty_tables(spark):
    templates = [LicenseTemplate("echo", "name", "la la")]
    (row,) = scan_licenses(table(spark, [(1, "la la la")]), templates).collect()
    assert [span.start for span in row.spans] == [0, 1]
    assert scan_licenses(table(spark, [])).count() == 0
    with pytest.raises(ValueError, match="two words"):
        scan_licenses(table(spark, []), [LicenseTemplate("short", "name", "word")])
