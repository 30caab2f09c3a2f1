"""Test histogram-sort sharding against an in-memory sort."""

from collections import Counter
from itertools import accumulate
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from starcast.llm.sharding import find_splitters, shard_documents, write_shards
from tests.llm.support import (
    collect_and_check_passthrough,
    edge_case_rows,
    get_executed_plan,
    random_text,
    table,
    add_conflicting_columns,
)
from tests.support.compare import assert_rows_equal
from tests.support.sessions import session_with_conf

KEYED_DOCS_SCHEMA = "doc_id long, key long, size long"


@pytest.mark.parametrize(
    "keys", [range(-(2**63), 2**63, 2**40), range(1000), range(-5, -1)]
)
def test_splitters_have_exact_counts_and_minimize_distance_to_target(spark, keys):
    rng = Random(13)
    rows = [(n, rng.choice(keys), int(rng.paretovariate(1.2))) for n in range(2000)]
    targets = [(shard / 7, 0.0) for shard in range(7)]
    bytes_by_key = Counter()
    for _, key, size in rows:
        bytes_by_key[key] += size
    boundaries = [0, *accumulate(bytes_by_key[key] for key in sorted(bytes_by_key))]
    for (fraction, _), splitter in zip(
        targets, find_splitters(table(spark, rows, KEYED_DOCS_SCHEMA), targets)
    ):
        sizes_below = [size for _, key, size in rows if key < splitter.key]
        assert (splitter.bytes_below, splitter.rows_below) == (
            sum(sizes_below),
            len(sizes_below),
        )
        target_bytes = fraction * boundaries[-1]
        assert abs(splitter.bytes_below - target_bytes) == min(
            abs(boundary - target_bytes) for boundary in boundaries
        )


def test_shards_are_balanced_despite_duplicate_skew(spark):
    rng = Random(14)
    rows = [
        (n, "é copy " * 20 if n % 3 == 0 else random_text(rng, n % 50))
        for n in range(3000)
    ]
    rows += edge_case_rows("text")
    session = session_with_conf(spark, {"spark.sql.shuffle.partitions": 20})
    result = shard_documents(
        add_conflicting_columns(table(session, rows), "size", "shard", "slot"), 8
    )
    assert get_executed_plan(result).count("Exchange") == 1
    actual = collect_and_check_passthrough(result)
    assert Counter((row["doc_id"], row["text"]) for row in actual) == Counter(rows)
    assert all(row["size"] == len((row["text"] or "").encode()) + 1 for row in actual)
    mean_shard_bytes = sum(row["size"] for row in actual) / 8
    for shard in range(8):
        shard_rows = [row for row in actual if row["shard"] == shard]
        assert sorted(row["slot"] for row in shard_rows) == list(range(len(shard_rows)))
        assert sum(row["size"] for row in shard_rows) == pytest.approx(
            mean_shard_bytes, rel=0.01
        )

    reversed_input_result = shard_documents(table(spark, rows[::-1]), 8).select(
        "doc_id", "shard", "slot"
    )
    assert_rows_equal(
        reversed_input_result,
        [(row["doc_id"], row["shard"], row["slot"]) for row in actual],
    )


def test_written_shards_are_sorted_by_key(spark, tmp_path):
    keys = [None, -(2**63), *range(96), 2**63 - 1, 2**63 - 1]
    docs = table(
        spark, [(n, key, 1) for n, key in enumerate(keys)][::-1], KEYED_DOCS_SCHEMA
    )
    write_shards(
        shard_documents(docs, 4, col("key"), col("size")), str(tmp_path / "shards")
    )
    files = sorted((tmp_path / "shards").glob("shard=*/*.parquet"))
    written = [row for file in files for row in pq.read_table(file).to_pylist()]
    assert [(row["doc_id"], row["slot"]) for row in written] == [
        (n, n % 25) for n in range(100)
    ]


@pytest.mark.parametrize(
    "rows", [[], [(1, "x" * 3_000_000), (2, "")], [(1, "same")] * 5]
)
def test_handles_fewer_keys_than_shards(spark, rows):
    actual = shard_documents(table(spark, rows), 8).select("shard", "slot").collect()
    shard_counts = Counter(row.shard for row in actual)
    assert len(actual) == len(rows) and set(shard_counts) <= set(range(8))
    assert set(actual) == {
        (shard, slot) for shard, n in shard_counts.items() for slot in range(n)
    }
