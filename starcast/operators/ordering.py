"""Ranks, dense ids and prefix sums within groups that may be too large for one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    rint,
    row_number,
    spark_partition_id,
)

from starcast.operators.joins import join_group_stats
from starcast.staging import stage


def quantized_sort_key(value: Column, decimals: int) -> Column:
    """Return a sort key that ties values equal to ``decimals`` places; cheaper than ``round``."""
    return rint(value * 10.0**decimals) + 0.0


def top_k(
    df: DataFrame, by: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with their 1-based rank in ``place``.

    Spark applies the rank limit in every task before the shuffle, so a skewed group shuffles
    ``k`` rows per task rather than all of its rows.
    """
    rank = row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn("place", rank).filter(col("place") <= k)


def assign_dense_ids(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str],
    id_col: str,
    first: int = 0,
) -> DataFrame:
    """Assign consecutive ids per group from ``first``; ``order_by`` must be unique per group."""
    sorted_df = df.repartitionByRange(*by, *order_by).sortWithinPartitions(
        *by, *order_by
    )
    partitioned = _stage_range_partitions(
        sorted_df.withColumn("_position", monotonically_increasing_id())
    )
    partition_sizes = partitioned.groupBy(*by, "_table", "_block").agg(
        count("*").alias("_size"), F.min("_position").alias("_start")
    )
    offset = (
        _exclusive_prefix_sum("_size", [*by, "_table"], ["_block"])
        - col("_start")
        + first
    )
    with_offsets = join_group_stats(
        partitioned,
        partition_sizes.select(*by, "_block", offset.alias("_shift")),
        [*by, "_block"],
    )
    return with_offsets.select(
        *df.columns, (col("_position") + col("_shift")).alias(id_col)
    )


def add_prefix_sums(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column | str],
    sum_cols: Mapping[str, str],
) -> DataFrame:
    """Add a per-group exclusive prefix sum for each ``name: column`` in ``sum_cols``.

    ``order_by`` must be unique within a group. Each window covers only one range partition of a
    group; the totals of the preceding partitions are added as an offset.
    """
    partitioned = _stage_range_partitions(df.repartitionByRange(*by, *order_by))
    partition_totals = partitioned.groupBy(*by, "_table", "_block").agg(
        *(F.sum(column).alias(name) for name, column in sum_cols.items())
    )
    offsets = partition_totals.select(
        *by,
        "_block",
        *(
            _exclusive_prefix_sum(name, [*by, "_table"], ["_block"]).alias(name)
            for name in sum_cols
        ),
    )
    return join_group_stats(partitioned, offsets, [*by, "_block"]).select(
        *df.columns,
        *(
            (
                col(name) + _exclusive_prefix_sum(column, [*by, "_block"], order_by)
            ).alias(name)
            for name, column in sum_cols.items()
        ),
    )


def _stage_range_partitions(df: DataFrame) -> DataFrame:
    """Materialize each row's partition id so later steps and retries see the same ranges.

    ``_table`` is a constant key spanning all rows. It is only used to window per-partition totals.
    """
    return stage(df.withColumns({"_table": lit(0), "_block": spark_partition_id()}))


def _exclusive_prefix_sum(
    column: str, by: Sequence[str], order_by: Sequence[Column | str]
) -> Column:
    window = (
        Window.partitionBy(*by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce(F.sum(column).over(window), lit(0))
