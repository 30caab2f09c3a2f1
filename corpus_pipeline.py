"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
``sf_dir`` is the directory containing the ``documents``, ``labels`` and ``benchmark`` tables. All
stages except the last preserve their input columns, regardless of name. Any value may be null,
texts are never truncated, and empty input produces empty output.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starcast.llm.decontamination import find_leaks
from starcast.llm.frames import pack_rows, unpack_rows
from starcast.llm.mixing import explode_copies, word_count
from starcast.llm.queries import (
    N_SHARDS,
    NEAR_DUPLICATES,
    grade_with_labels,
    plan_source_mix,
    read,
)
from starcast.llm.sharding import shard_documents, write_shards
from starcast.llm.simhash import drop_near_duplicates
from starcast.session import build_session
from starcast.staging import release, stage_with_cleanup


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the rows that the quality classifier predicts are clean, treating null text as empty.

    The model is trained on the labeled rows of ``docs``. If there are none, all rows are kept.
    Duplicate rows are either all kept or all dropped.
    """
    return unpack_rows(
        grade_with_labels(_pack_texts(docs), read(spark, sf_dir, "labels")).filter(
            "keep"
        )
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each SimHash cluster.

    Exact duplicates collapse to one row. Null, empty and blank texts form a single cluster.
    """
    return drop_near_duplicates(docs, NEAR_DUPLICATES)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose own text contains a benchmark item; null and empty texts are kept."""
    flagged_df = find_leaks(_pack_texts(docs), read(spark, sf_dir, "benchmark"))
    return unpack_rows(flagged_df.filter(~col("contaminated")))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample rows to meet the per-source targets, emitting each up to twice with the same id.

    Null is treated as a regular source. Sources with no words are excluded.
    """
    size = word_count(col("text"))
    packed_df = pack_rows(docs, doc_id=col("doc_id"), source=col("source"), size=size)
    return unpack_rows(explode_copies(plan_source_mix(packed_df)))


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add or overwrite ``size``, ``shard`` and ``slot``; each duplicate row gets its own slot."""
    return shard_documents(docs, N_SHARDS)


STAGES = [
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each output as Parquet for the next stage.

    Only the latest stage's output is retained in the shared staging directory.
    """
    docs = read(spark, sf_dir, "documents")
    for stage_index, (_, stage_fn) in enumerate(STAGES):
        previous_docs = docs
        docs = stage_with_cleanup(spark, partial(stage_fn, spark, docs, sf_dir))
        if stage_index:
            release(previous_docs)
    return docs


def _pack_texts(docs: DataFrame) -> DataFrame:
    return pack_rows(docs, doc_id=col("doc_id"), text=col("text"))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "source", help="folder of the tables documents, labels and benchmark"
    )
    parser.add_argument(
        "output", help="new folder, which gets one Parquet folder per shard"
    )
    options = parser.parse_args()
    write_shards(run(build_session(), options.source), options.output)
