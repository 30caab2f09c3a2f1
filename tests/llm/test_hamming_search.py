"""Tests that compare multi-index hashing with brute-force nearest neighbor search."""

from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col

from starcast.llm.hamming_search import MultiIndex, find_nearest_codes, sign_code
from tests.llm.support import table, add_conflicting_columns
from tests.support.compare import assert_rows_equal

CODES_SCHEMA = "id long, code binary"


def brute_force_knn(
    queries: dict[int, int], corpus: dict[int, int], k: int
) -> list[tuple]:
    return [
        (query, neighbor, distance, rank)
        for query, code in queries.items()
        for rank, (distance, neighbor) in enumerate(
            sorted(((code ^ other).bit_count(), n) for n, other in corpus.items())[:k],
            1,
        )
    ]


@pytest.mark.parametrize("n_bytes", [1, 8, 13])
def test_search_is_exact_with_clusters_duplicates_and_ties(spark, n_bytes):
    rng, n_bits = Random(17), 8 * n_bytes
    center = rng.getrandbits(n_bits)
    corpus = {
        n: (center, center ^ 1 << rng.randrange(n_bits), rng.getrandbits(n_bits))[n % 3]
        for n in range(-450, 450)
    }
    rows = [(n, code.to_bytes(n_bytes).rstrip(b"\0")) for n, code in corpus.items()]
    rows += [*rows[:30], (None, b"\1"), (1000, None), (0, b"\xff" * n_bytes)]
    codes = add_conflicting_columns(
        table(spark, rows, CODES_SCHEMA), "distance", "down"
    )
    result = find_nearest_codes(
        codes.filter("id % 20 = 0 OR id IS NULL"), codes, k=7, block_rows=150
    )
    assert_rows_equal(
        result,
        brute_force_knn({n: corpus[n] for n in corpus if n % 20 == 0}, corpus, 7),
    )


def test_search_stops_once_radius_covers_kth_neighbor():
    class CountingIndex(MultiIndex):
        steps = 0

        def _candidates(self, *args):
            self.steps += 1
            return super()._candidates(*args)

    index = CountingIndex(np.array([[1, 0, 0, 0], [0, 3, 0, 0], [9999] * 4], np.uint16))
    _, rows, distances = index.search(np.zeros((1, 4), np.uint16), k=2)
    assert (rows.tolist(), distances.tolist(), index.steps) == ([0, 1], [1, 2], 3)


def test_small_and_empty_tables(spark):
    small_df = table(spark, [(1, b"\0\0"), (2, b"\xff\xff")], CODES_SCHEMA)
    empty_df = table(spark, [], CODES_SCHEMA)
    assert_rows_equal(
        find_nearest_codes(small_df.limit(1), small_df, k=5),
        [(1, 1, 0, 1), (1, 2, 16, 2)],
    )
    assert (
        find_nearest_codes(small_df, empty_df, k=5).count()
        == find_nearest_codes(empty_df, small_df, k=5).count()
        == 0
    )


def test_sign_codes(spark):
    vectors = [
        (None,),
        ([],),
        ([1.0, -1.0, 0.0, None, float("nan"), 2.0, 0.0, 0.0, 0.1],),
    ]
    codes = table(spark, vectors, "vector array<float>").select(
        sign_code(col("vector"))
    )
    assert [row[0] for row in codes.collect()] == [None, b"\0", b"\x84\x80"]
