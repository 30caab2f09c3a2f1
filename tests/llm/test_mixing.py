"""Tests for source targets (against iterative reallocation) and systematic sampling guarantees."""

import math
import re
from collections import Counter
from random import Random

import pytest
from pyspark.sql.functions import col

from starcast.llm.mixing import (
    assign_cyclic_weights,
    explode_copies,
    plan_mix,
    word_count,
)
from tests.llm.support import (
    collect_and_check_passthrough,
    get_executed_plan,
    table,
    add_conflicting_columns,
)
from tests.support.compare import assert_rows_equal
from tests.support.sessions import session_with_low_limits

SIZED_DOCS_SCHEMA = "doc_id long, source string, size long"
WEIGHTS_SCHEMA = "source string, weight double"


def reference_allocation(
    sizes: dict, weights: dict, volume: float, max_epochs: float
) -> dict:
    capped = {}
    while True:
        remaining = volume * sum(sizes.values()) - sum(capped.values())
        uncapped_weights = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        shares = {
            source: remaining * weight / sum(uncapped_weights.values())
            for source, weight in uncapped_weights.items()
        }
        newly_capped = {
            s: max_epochs * sizes[s]
            for s in shares
            if shares[s] > max_epochs * sizes[s]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped


def make_sized_rows() -> list[tuple]:
    rng = Random(2)
    sources = ["hot"] * 6 + ["Zed", "a", "é", "￿", "🙂", "", None]
    rows = [
        (n, rng.choice(sources), int(rng.paretovariate(1.5) * 20)) for n in range(900)
    ]
    rows += [(7, "hot", 30)] * 300 + [(None, "a", 12), (None, "a", 12), (-1, "a", None)]
    return rows + [(-2, "wordless", 0), (-3, "hot", 5_000)]


def test_sources_meet_targets_regardless_of_partitioning(spark):
    rows = make_sized_rows()
    docs = add_conflicting_columns(
        table(session_with_low_limits(spark), rows, SIZED_DOCS_SCHEMA),
        "target",
        "copies",
        "source_size",
    )
    weights = assign_cyclic_weights(docs, [5, 2, 1])
    names = sorted({source for _, source, _ in rows} - {None}) + [None]
    expected_weights = {name: (5.0, 2.0, 1.0)[n % 3] for n, name in enumerate(names)}
    assert dict(weights.collect()) == expected_weights

    result = plan_mix(docs, weights, 1.5, 2)
    assert not any(
        node in get_executed_plan(result)
        for node in ("Python", "Arrow", "SinglePartition")
    )
    assert (
        len(
            re.findall(
                r"Exchange hashpartitioning\((cast\()?cell", get_executed_plan(result)
            )
        )
        == 2
    )
    plan = collect_and_check_passthrough(result)
    sizes = Counter()
    assert Counter(
        (row["doc_id"], row["source"], row["size"]) for row in plan
    ) == Counter(rows)
    for _, source, size in rows:
        sizes[source] += size or 0
    for source, target in reference_allocation(sizes, expected_weights, 1.5, 2).items():
        source_rows = [row for row in plan if row["source"] == source]
        rate = target / (sizes[source] or 1)
        assert all(row["source_size"] == sizes[source] for row in source_rows)
        assert all(row["target"] == pytest.approx(target) for row in source_rows)
        assert {row["copies"] for row in source_rows} <= {
            math.floor(rate),
            math.ceil(rate),
        }
        assert (
            abs(sum(row["copies"] for row in source_rows) - rate * len(source_rows)) < 1
        )
        sampled_size = sum(row["copies"] * (row["size"] or 0) for row in source_rows)
        assert abs(sampled_size - target) <= max(
            row["size"] or 0 for row in source_rows
        )

    shuffled = table(spark, rows[::-1], SIZED_DOCS_SCHEMA).repartition(5)
    shuffled_result = plan_mix(
        shuffled, table(spark, list(expected_weights.items()), WEIGHTS_SCHEMA), 1.5, 2
    )
    expected_copies = [(row["doc_id"], n) for row in plan for n in range(row["copies"])]
    assert_rows_equal(
        explode_copies(shuffled_result).select("doc_id", "copy_no"), expected_copies
    )


def test_excludes_unweighted_sources_and_caps_at_max_epochs(spark):
    docs = table(
        spark,
        [(1, "a", 10), (2, "b", 90), (3, "c", 90), (4, "d", 90)],
        SIZED_DOCS_SCHEMA,
    )
    weights = table(
        spark,
        [("a", 1.0), ("a", 0.5), ("b", None), ("c", -1.0), ("x", 9.0)],
        WEIGHTS_SCHEMA,
    )
    plan = plan_mix(docs, weights, volume=1, max_epochs=3).select(
        "doc_id", "target", "copies"
    )
    assert_rows_equal(plan, [(1, 30.0, 3), (2, 0.0, 0), (3, 0.0, 0), (4, 0.0, 0)])


def test_empty_table(spark):
    docs = table(spark, [], SIZED_DOCS_SCHEMA)
    assert (
        explode_copies(plan_mix(docs, assign_cyclic_weights(docs, [1]), 1.5, 2)).count()
        == 0
    )


def test_word_count_splits_on_ascii_whitespace_only(spark):
    counts = {None: 0, "": 0, " \x0b\x0c": 0, "a b\x1fc\td": 2, "w " * 300_000: 300_000}
    docs = table(spark, [(n, text) for text, n in counts.items()])
    assert docs.filter(word_count(col("text")) == col("doc_id")).count() == len(counts)
