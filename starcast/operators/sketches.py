"""Approximate aggregations using fixed-size sketches, which avoid shuffling every distinct item.

Each task sketches its own rows. The sketches are merged in two stages, so that no single task has
to merge a sketch from every other task.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    spark_partition_id,
    xxhash64,
)

MERGE_SHARDS = 256

# 2 ** 15 registers give a standard error of about 0.6 percent.
HLL_PRECISION = 15


def _shard_id() -> Column:
    return spark_partition_id() % MERGE_SHARDS


def estimate_distinct(df: DataFrame, by: Sequence[str], item_col: str) -> DataFrame:
    """Return each group's exact ``occurrences`` and HyperLogLog ``distinct_estimate`` of items."""
    return (
        df.withColumn("shard", _shard_id())
        .groupBy(*by, "shard")
        .agg(
            count("*").alias("occurrences"),
            hll_sketch_agg(xxhash64(item_col), HLL_PRECISION).alias("sketch"),
        )
        .groupBy(*by)
        .agg(
            F.sum("occurrences").alias("occurrences"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("distinct_estimate"),
        )
    )


def find_frequent_items(
    df: DataFrame, by: Sequence[str], item_col: str, min_share: float
) -> DataFrame:
    """Return each group's frequent items with a ``count_estimate`` and the exact group ``total``.

    Every item with at least ``min_share`` of the group's rows is reported, and none with less than
    half of that. A frequent-items sketch with m counters has an error below 4 / m of the total,
    so it is sized for an error of ``min_share / 4``, with the cutoff midway between the two shares.
    """
    cutoff = 0.75 * min_share
    n_counters = lit(math.ceil(16 / min_share))
    top_items = call_function(
        "approx_top_k_estimate", "sketch", lit(math.ceil(2 / min_share))
    )
    return (
        df.withColumn("shard", _shard_id())
        .groupBy(*by, "shard")
        .agg(
            count("*").alias("total"),
            call_function("approx_top_k_accumulate", item_col, n_counters).alias(
                "sketch"
            ),
        )
        .groupBy(*by)
        .agg(
            F.sum("total").alias("total"),
            call_function("approx_top_k_combine", "sketch", n_counters).alias("sketch"),
        )
        .select(*by, "total", inline(top_items).alias(item_col, "count_estimate"))
        .filter(col("count_estimate") >= cutoff * col("total"))
    )
