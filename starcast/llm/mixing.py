"""Resample sources to target weights using systematic sampling (Madow 1949).

Each document is assigned an interval whose length is its expected number of copies. The intervals
of a source are contiguous and shifted by one random offset, and a document is sampled once for
every integer in its interval, so its copy count is the expectation rounded up or down. Ordering
by size keeps each source's total within one maximum document size of its target.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    pmod,
    regexp_count,
    row_number,
    sequence,
    struct,
    try_divide,
    xxhash64,
)

from starcast.llm.frames import pack_rows, unpack_rows
from starcast.llm.prefix_sums import add_prefix_sums
from starcast.operators.joins import LookupTable
from starcast.staging import release, stage

# Hash buckets per (source, size) group, so that even duplicate texts spread across partitions.
NUM_BUCKETS = 4096

# Store expected copies as decimals so that sums are exact regardless of which task computes them.
_COPIES_TYPE = "decimal(16, 12)"
_MAX_EPOCHS_LIMIT = 9_999


def word_count(text: Column) -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text, lit(r"[^\x20\x09-\x0D]+")), lit(0)).cast("long")


def assign_cyclic_weights(docs: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin, in code point order with nulls last."""
    sources = docs.select("source").distinct()
    indexed = add_prefix_sums(sources, [col("source").asc_nulls_last()], place=lit(1))
    weight = lit([float(weight) for weight in weight_cycle])[
        (col("place") % len(weight_cycle)).cast("int")
    ]
    return indexed.select("source", weight.alias("weight"))


def compute_source_targets(
    source_sizes: DataFrame, weights: DataFrame, volume: float, max_epochs: float
) -> DataFrame:
    """Add each source's ``target`` size to ``source_sizes(source, source_size)``.

    A budget of ``volume`` times the total size is allocated by weight. Each target is capped at
    ``max_epochs`` times the source size, and the excess is redistributed by water-filling: sources
    reach their cap in order of capacity per unit weight, and the final allocation per unit weight
    is the maximum over all prefixes of capped sources.
    """
    valid_weights = weights.filter((col("weight") > 0) & (col("weight") < float("inf")))
    valid_weights = valid_weights.groupBy(col("source").alias("weighted")).agg(
        F.max("weight").alias("weight")
    )
    sources = source_sizes.join(
        valid_weights, col("source").eqNullSafe(col("weighted")), "left"
    ).select(
        "source",
        "source_size",
        coalesce("weight", lit(0)).cast("double").alias("weight"),
    )
    cumulative = add_prefix_sums(
        sources,
        [try_divide("source_size", "weight").asc_nulls_last(), col("source")],
        size_before=col("source_size"),
        weight_before=col("weight"),
    )
    total_size, total_weight = cumulative.agg(
        F.sum("source_size"), F.sum("weight")
    ).first()
    remaining_budget = lit(volume * (total_size or 0)) - col("size_before") * max_epochs
    size_per_weight = try_divide(
        remaining_budget, lit(total_weight or 0.0) - col("weight_before")
    )
    water_level = (
        cumulative.filter("weight > 0").agg(F.max(size_per_weight)).first()[0] or 0.0
    )
    target = least(col("weight") * water_level, col("source_size") * float(max_epochs))
    return sources.select("source", "source_size", target.alias("target"))


def plan_mix(
    docs: DataFrame, weights: DataFrame, volume: float, max_epochs: float, seed: int = 0
) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies`` to ``docs(doc_id, source, size)``.

    ``weights(source, weight)`` may include a null source; see ``compute_source_targets``. A source
    with no positive weight or a total size of 0 gets no copies. If a source has several weights,
    the highest is used. Null and negative sizes are treated as 0, and those documents are sampled
    like the rest of their source.

    Every row is a separate document, including duplicates and rows with null ids. Ties in size are
    broken by a hash of ``doc_id``, so the plan is independent of partitioning and row order, except
    that rows with the same id, source and size may swap copy counts. Rows are shuffled once. Other
    columns are preserved unless an output column has the same name. Empty input gives empty output.
    """
    if volume < 0 or not 0 < max_epochs <= _MAX_EPOCHS_LIMIT:
        raise ValueError(
            f"need volume >= 0 and max_epochs above 0, up to {_MAX_EPOCHS_LIMIT}"
        )
    doc_hash = xxhash64("doc_id", lit(seed))
    # Match the key's type after staging, so the window can reuse the join's partitioning.
    bucket_key_type = f"struct<{docs.select('source').schema[0].simpleString()}, size: long, lane: long>"
    bucket_key = struct(
        "source", greatest("size", lit(0)), pmod(doc_hash, NUM_BUCKETS)
    ).cast(bucket_key_type)
    packed = pack_rows(docs, cell=bucket_key, lot=doc_hash)

    bucket_counts = stage(packed.groupBy("cell").count())
    source = col("cell.source")
    source_sizes = bucket_counts.groupBy(source).agg(
        expr("sum(cell.size * count) AS source_size")
    )
    targets = stage(compute_source_targets(source_sizes, weights, volume, max_epochs))
    buckets = add_prefix_sums(
        bucket_counts, [col("cell")], source, docs_before=col("count")
    )
    release(bucket_counts)
    target_lookup = LookupTable(targets, ["source"], col("source_size"))
    buckets = target_lookup.join(buckets.withColumn("source", source))

    expected_copies = coalesce(try_divide("target", "source_size"), lit(0)).cast(
        _COPIES_TYPE
    )
    offset = (pmod(xxhash64("source", lit(seed)), lit(10**9)) / 1e9).cast(_COPIES_TYPE)
    rank = col("docs_before") + row_number().over(
        Window.partitionBy("cell").orderBy("lot")
    )
    # Expected copies are constant within a source, so the prefix sum reduces to a multiplication.
    ranked = packed.join(buckets, "cell").withColumn("place", rank)
    start, end = (offset + (col("place") - lag) * expected_copies for lag in (1, 0))
    plan = ranked.withColumn("copies", (floor(end) - floor(start)).cast("int"))
    return unpack_rows(plan, "source_size", "target", "copies")


def explode_copies(plan: DataFrame) -> DataFrame:
    """Expand a mix plan to one row per copy, with a zero-based ``copy_no``."""
    copy_no = explode(sequence(lit(0), col("copies") - 1))
    return plan.filter("copies > 0").withColumn("copy_no", copy_no)
