"""Test the pipeline on a synthetic corpus with junk, toxic, duplicate and contaminated texts."""

from collections import Counter
from random import Random

import corpus_pipeline
from starcast.staging import stage
from tests.llm.support import (
    collect_and_check_passthrough,
    edge_case_rows,
    random_text,
    table,
    add_conflicting_columns,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
ADDED_COLUMNS = (
    "keep",
    "expected_grade",
    "contaminated",
    "leaks",
    "size",
    "copies",
    "target",
    "copy_no",
)
CLEAN, JUNK, RUDE, COPIES, LEAKS = (range(100 * n, 100 * n + 100) for n in range(5))


def write_corpus(spark, data_dir, is_empty: bool = False) -> str:
    rng = Random(22)
    benchmark_text = random_text(rng, 20)
    texts = {n: random_text(rng, 60) for n in range(500)}
    texts |= {n: texts[n].replace(" ", " ### ") for n in JUNK}
    texts |= {n: f"{texts[n]} you numbskull" for n in RUDE}
    texts |= {n: texts[n % 3].replace(" ", "  ", n) for n in COPIES}
    texts |= {n: f"{texts[n]} {benchmark_text}" for n in LEAKS}
    pairs = [
        *texts.items(),
        *edge_case_rows(random_text(rng, 60)),
        (900, random_text(rng, 100_000)),
    ]
    rows = [
        (n, text, None, ["a", "b", None][i % 3], None)
        for i, (n, text) in enumerate(pairs)
    ]
    labels = [(n, int(n not in JUNK), int(n in RUDE)) for n in range(0, 500, 2)] + [
        (1, None, None)
    ]
    tables = {
        "documents": table(spark, [] if is_empty else rows, DOCUMENTS_SCHEMA),
        "labels": table(spark, labels, "doc_id long, quality int, toxic int"),
        "benchmark": table(spark, [(1, benchmark_text)], "item_id long, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_each_stage_returns_expected_rows_and_preserves_schema(spark, tmp_path):
    data_dir = write_corpus(spark, tmp_path)
    docs = add_conflicting_columns(
        spark.read.parquet(f"{data_dir}/documents.parquet"), *ADDED_COLUMNS
    )
    remaining_ids = set(range(500))
    for (_, transform), dropped_ids in zip(
        corpus_pipeline.STAGES, [{*JUNK, *RUDE}, COPIES, LEAKS, None]
    ):
        input_dtypes = docs.dtypes
        docs = stage(transform(spark, docs, data_dir))
        assert docs.dtypes == input_dtypes
        rows = collect_and_check_passthrough(docs)
        assert all(
            row[name.upper()] == "mine" for row in rows for name in ADDED_COLUMNS
        )
        id_counts = Counter(
            row["doc_id"] for row in rows if row["doc_id"] in range(500)
        )
        if dropped_ids is None:
            assert set(id_counts) <= remaining_ids and max(id_counts.values()) == 2
        else:
            remaining_ids -= set(dropped_ids)
            assert id_counts == Counter(remaining_ids)


def test_full_run_assigns_each_row_a_unique_shard_slot(spark, tmp_path):
    result = corpus_pipeline.run(spark, write_corpus(spark, tmp_path))
    assert result.columns == [
        *table(spark, [], DOCUMENTS_SCHEMA).columns,
        "size",
        "shard",
        "slot",
    ]
    rows = result.drop("text").collect()
    assert {row.doc_id for row in rows} & set(range(500)) <= set(CLEAN)
    shard_counts = Counter(row.shard for row in rows)
    expected_slots = [
        (shard, slot) for shard, n in sorted(shard_counts.items()) for slot in range(n)
    ]
    assert sorted((row.shard, row.slot) for row in rows) == expected_slots != []


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, is_empty=True)).count()
        == 0
    )
