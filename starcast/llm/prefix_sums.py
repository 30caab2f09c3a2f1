"""Distributed prefix sums over arbitrarily large groups, using only DataFrame operations."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, spark_partition_id, struct

from starcast.staging import stage


def add_prefix_sums(
    df: DataFrame,
    order_by: Sequence[Column],
    group_by: Column | None = None,
    **sum_exprs: Column
) -> DataFrame:
    """Add an exclusive prefix sum column for each of ``sum_exprs``, computed per group.

    ``order_by`` must be unique within a group. Rows are range-partitioned, so each window processes
    either a single range or one total per range. The partitions are staged because their bounds
    are sampled and could change on a retry.
    """
    partitioned = df.repartitionByRange(
        *([] if group_by is None else [group_by]), *order_by
    )
    group_key = lit(0) if group_by is None else group_by
    block_key = struct(group_key.alias("group"), spark_partition_id().alias("number"))
    blocks = stage(partitioned.withColumn("block", block_key))
    block_totals = blocks.groupBy("block").agg(
        *(F.sum(expr).alias(name) for name, expr in sum_exprs.items())
    )
    block_offsets = block_totals.withColumns(
        {
            name: _exclusive_prefix_sum(col(name), "block.group", ["block.number"])
            for name in sum_exprs
        }
    )
    sum_cols = {
        name: col(name) + _exclusive_prefix_sum(expr, "block", order_by)
        for name, expr in sum_exprs.items()
    }
    return blocks.join(block_offsets, "block").withColumns(sum_cols).drop("block")


def _exclusive_prefix_sum(
    expr: Column, partition_by: str, order_by: Sequence[Column | str]
) -> Column:
    window = (
        Window.partitionBy(partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce(F.sum(expr).over(window), lit(0))
