"""Test the corpus jobs on the sample tables against reference implementations."""

import re
import zlib
from collections import Counter
from hashlib import sha256
from pathlib import Path
from statistics import fmean

import pytest
from pyspark.sql.functions import expr

from starcast.llm import queries, queries_sql
from starcast.llm.license_templates import FAMILIES
from tests.llm.test_licenses import find_sublist_offsets, split_words
from tests.llm.test_mixing import reference_allocation
from tests.llm.test_sanitization import PII_PATTERNS, find_pii_spans
from tests.llm.test_simhash import reference_clusters
from tests.support.compare import assert_matches_sql, assert_rows_equal
from tests.support.tables import read_rows


def run_and_join_documents(spark, sample: str, job) -> list[dict]:
    """Run the job and join its output one-to-one with the documents on ``doc_id``."""
    docs = read_rows(sample, "documents")
    rows = job(spark, sample).toArrow().to_pylist()
    rows_by_id = {row["doc_id"]: row for row in rows}
    assert len(rows) == len(docs)
    return [
        doc | rows_by_id[doc["doc_id"]] | {"text": doc["text"] or ""} for doc in docs
    ]


def test_quality_grades(spark, sample):
    rows = run_and_join_documents(spark, sample, queries.quality_grades)
    keep_by_id = {row["doc_id"]: row["keep"] for row in rows}
    labels = read_rows(sample, "labels")
    clean_labels = [row for row in labels if (row["quality"], row["toxic"]) == (1, 0)]
    assert fmean(keep_by_id[row["doc_id"]] for row in clean_labels) > 0.98
    assert (
        fmean(keep_by_id[row["doc_id"]] for row in labels if row["quality"] == 0) < 0.05
    )


def test_quality_grades_reject_held_out_toxic_documents(spark, sample):
    data_dir = str(Path(sample).with_name("sf0.1"))
    docs, labels = (
        queries.read(spark, data_dir, name) for name in ("documents", "labels")
    )
    graded = queries.grade_with_labels(docs, labels.filter("pmod(hash(doc_id), 4) > 0"))
    held_out = graded.join(
        labels.filter("pmod(hash(doc_id), 4) = 0 AND quality = 1"), "doc_id"
    )
    keep_rates = dict(held_out.groupBy("toxic").agg(expr("avg(int(keep))")).collect())
    assert keep_rates[1] < 0.08 and keep_rates[0] > 0.99


def test_source_mix(spark, sample):
    rows = run_and_join_documents(spark, sample, queries.source_mix)
    sizes = Counter()
    for row in rows:
        assert row["size"] == len(row["text"].encode().split())
        assert row["taken"] in (0, row["size"], 2 * row["size"])
        sizes[row["source"]] += row["size"]
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[n % 3] for n, source in enumerate(sorted_sources)}
    for source, target in reference_allocation(sizes, weights, 1.5, 2).items():
        source_rows = [row for row in rows if row["source"] == source]
        assert (source_rows[0]["source_size"], source_rows[0]["target"]) == (
            sizes[source],
            pytest.approx(target),
        )
        assert abs(sum(row["taken"] for row in source_rows) - target) <= max(
            row["size"] for row in source_rows
        )


def test_personal_data(spark, sample):
    rows = run_and_join_documents(spark, sample, queries.personal_data)
    assert any(row["n_term"] for row in rows)
    for row in rows:
        spans = find_pii_spans(row["text"])
        assert spans or not row["spans"]
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert (
            row["base_sha256"]
            == sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert re.findall(r"\b(?!term)[a-z]+:\d+:\d+", row["spans"]) == serialized_spans
        assert all(
            row[f"n_{kind}"] == [span[0] for span in spans].count(kind)
            for kind in PII_PATTERNS
        )


def test_license_labels(spark, sample):
    for row in run_and_join_documents(spark, sample, queries.license_labels):
        words = split_words(row["text"])
        matches = {
            label: find_sublist_offsets(split_words(text), words)
            for label, _, text in FAMILIES
        }
        offsets = sum(matches.values(), [])
        assert (row["n_words"], row["n_base"]) == (len(words), len(offsets))
        assert row["first_word"] == min(offsets, default=None)
        assert row["last_word"] == max(offsets, default=None)
        assert row["base_labels"] == ",".join(sorted(filter(matches.get, matches)))
        assert set(filter(matches.get, matches)) <= set(row["labels"].split(","))
        assert bool(row["labels"]) == (0 < row["score"] <= 1)


def test_language_predictions(spark, sample):
    rows = run_and_join_documents(spark, sample, queries.language_predictions)
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 5 == 0) for row in rows
    )
    held_out = [row for row in rows if row["held_out"] and row["lang"] and row["text"]]
    assert fmean(row["lang_pred"] == row["lang"] for row in held_out) > 0.95


def test_benchmark_leaks(spark, sample):
    def extract_ngrams(text: str) -> set[tuple]:
        words = re.findall(r"\w+", text.lower())
        return set(zip(*(words[offset:] for offset in range(8))))

    items = {item["item_id"]: item["text"] for item in read_rows(sample, "benchmark")}
    benchmark_ngrams = set().union(*map(extract_ngrams, items.values()))
    rows = run_and_join_documents(spark, sample, queries.benchmark_leaks)
    assert any(row["contaminated"] for row in rows)
    for row in rows:
        exact_match_ids = {
            str(item_id) for item_id, text in items.items() if text in row["text"]
        }
        assert exact_match_ids <= set(row["items"].split(","))
        assert not row["contaminated"] or extract_ngrams(row["text"]) & benchmark_ngrams


def test_byte_balanced_shards(spark, sample):
    rows = run_and_join_documents(spark, sample, queries.byte_balanced_shards)
    for row in rows:
        content = row["text"].encode()
        assert (row["size"], row["text_crc32"]) == (
            len(content) + 1,
            zlib.crc32(content),
        )
    sizes = [row["size"] for row in rows]
    for shard in range(8):
        shard_rows = [row for row in rows if row["shard"] == shard]
        assert sorted(row["slot"] for row in shard_rows) == list(range(len(shard_rows)))
        assert abs(sum(row["size"] for row in shard_rows) - sum(sizes) / 8) <= max(
            sizes
        )


def test_archive_round_trip(spark, sample):
    actual = queries.archive_round_trip(spark, sample)
    assert_matches_sql(actual, queries_sql.ARCHIVE_ROUND_TRIP, sample)


def test_nearest_embeddings(spark, sample):
    actual = queries.nearest_embeddings(spark, sample)
    assert_matches_sql(actual, queries_sql.NEAREST_EMBEDDINGS, sample)


def test_near_duplicates(spark, sample):
    rows = [(doc["doc_id"], doc["text"]) for doc in read_rows(sample, "documents")]
    expected = [
        (doc_id, f"{value % 2**64:016x}", cluster_id)
        for doc_id, value, cluster_id in reference_clusters(rows)
    ]
    assert_rows_equal(queries.near_duplicates(spark, sample), expected)
