"""Test SimHash fingerprints, anchors and near-duplicate clusters against brute force."""

import re
from itertools import combinations
from random import Random

import numpy as np
import pytest
import xxhash

from starcast.llm.components import connected_components
from starcast.llm.covering_code import GolayCover
from starcast.llm.simhash import (
    SimHash,
    drop_near_duplicates,
    find_similar_pairs,
    find_near_duplicate_groups,
)
from tests.llm.support import (
    collect_and_check_passthrough,
    edge_case_rows,
    random_text,
    table,
    add_conflicting_columns,
)
from tests.support.compare import assert_rows_equal
from tests.support.sessions import session_with_low_limits


def signed(value: int) -> int:
    return (value + 2**63) % 2**64 - 2**63


def distance(a: int, b: int) -> int:
    return ((a ^ b) % 2**64).bit_count()


def fingerprint(text: str | None) -> int:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = np.uint64(
        [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    )
    bit_counts = (hashes[:, None] >> np.arange(64, dtype=np.uint64) & 1).sum(axis=0)
    return signed(
        sum(1 << bit for bit, n in enumerate(bit_counts) if 2 * n > len(shingles))
    )


def reference_clusters(rows: list[tuple]) -> list[tuple]:
    """Return each row's ID, its fingerprint and the smallest ID in its connected component."""
    fingerprints = [fingerprint(text) for _, text in rows]
    components = {value: {value} for value in fingerprints}
    for a, b in combinations(components, 2):
        if distance(a, b) <= 2:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    docs_with_id = [
        (n, value) for (n, _), value in zip(rows, fingerprints) if n is not None
    ]
    return [
        (
            doc_id,
            value,
            min(
                (n for n, other in docs_with_id if other in components[value]),
                default=None,
            ),
        )
        for (doc_id, _), value in zip(rows, fingerprints)
    ]


def corpus() -> list[tuple]:
    rng = Random(18)
    words = random_text(rng, 900).split()
    texts = [" ".join(words[i : i + 800]) for i in range(60)] + ["a copied text"] * 60
    texts += [random_text(rng, n) for n in range(40)] + ["É b", "é b", "É B\x0b"]
    rng.shuffle(texts)
    rows = [
        *enumerate(texts),
        *edge_case_rows("Some\ttext"),
        (None, "a text without any id"),
    ]
    return rows + [(500, "one two three " * 40_000 + "four five " * 70_000)]


@pytest.mark.parametrize("threshold", [0, 1, 2, 3])
def test_probed_anchors_include_primary_anchor_of_every_neighbour(threshold):
    bit_combinations = (
        bits for n in range(threshold + 1) for bits in combinations(range(64), n)
    )
    flip_masks = np.array(
        [signed(sum(1 << bit for bit in bits)) for bits in bit_combinations]
    )
    cover = GolayCover(threshold)
    primary_cover = GolayCover(0)
    rng = Random(19)
    for value in [0, -1, *(signed(rng.getrandbits(64)) for _ in range(10))]:
        _, probed_anchors = cover.anchors(np.array([value]))
        row_indices, primary_anchors = primary_cover.anchors(flip_masks ^ value)
        assert len(row_indices) == len(flip_masks)
        assert len(set(probed_anchors)) == len(probed_anchors)
        assert set(primary_anchors) <= set(probed_anchors)


def test_finds_each_similar_pair_exactly_once(spark):
    rng, values = Random(20), {0}
    while len(values) < 400:
        values.add(signed(rng.choice(sorted(values)) ^ 1 << rng.randrange(64)))
    actual = find_similar_pairs(
        table(spark, [(value,) for value in values], "fingerprint long"), 2
    )
    pairs = combinations(sorted(values, reverse=True), 2)
    assert_rows_equal(actual, [pair for pair in pairs if distance(*pair) <= 2])


def test_connected_components_of_path_and_star_graphs(spark):
    path_nodes = Random(21).sample(range(100), 100)
    edges = [(max(pair), min(pair)) for pair in zip(path_nodes, path_nodes[1:])]
    edges += [(999, leaf) for leaf in range(200, 400)]
    actual = connected_components(table(spark, edges, "high long, low long"))
    star_component = [(n, 200) for n in (*range(201, 400), 999)]
    assert_rows_equal(actual, [(n, 0) for n in range(1, 100)] + star_component)


def test_groups_match_brute_force(spark):
    rows = corpus()
    expected = reference_clusters(rows)
    assert len({row[1:] for row in expected}) > len({row[2] for row in expected}) + 10
    docs = add_conflicting_columns(
        table(session_with_low_limits(spark), rows), "component_id"
    )
    assert_rows_equal(find_near_duplicate_groups(docs), expected)


def test_deduplication_keeps_one_row_per_group(spark):
    rows = corpus()
    deduplicated = collect_and_check_passthrough(
        drop_near_duplicates(add_conflicting_columns(table(spark, rows)))
    )
    expected = {
        row
        for row, (doc_id, _, cluster_id) in zip(rows, reference_clusters(rows))
        if doc_id == cluster_id
    }
    assert_rows_equal(
        [(row["doc_id"], row["text"]) for row in deduplicated], list(expected)
    )


def test_empty_table_and_invalid_settings(spark):
    assert find_near_duplicate_groups(table(spark, [])).count() == 0
    with pytest.raises(ValueError, match="max_distance"):
        SimHash(max_distance=9)
