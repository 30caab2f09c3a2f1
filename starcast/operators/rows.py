"""DataFrame helpers shared by the operators."""

from collections.abc import Iterable, Sequence
from itertools import repeat

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, explode, inline, lit
from pyspark.sql.types import StructType


def create_single_row_df(
    spark: SparkSession, values: Iterable, schema: str
) -> DataFrame:
    """Create a single-row DataFrame of literals."""
    fields = zip(values, StructType.fromDDL(schema))
    return spark.range(1, numPartitions=1).select(
        [lit(value).cast(field.dataType).alias(field.name) for value, field in fields]
    )


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    return create_single_row_df(spark, repeat(None), schema).limit(0)


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan by its first column (an id) if it has fewer partitions than cores.

    Tokenizing and parsing cost far more than reading, so a few small files would otherwise
    leave most cores idle. A scan with enough partitions is returned unchanged.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= n_cores:
        return df
    return df.repartition(n_cores, df.columns[0])


def with_struct_fields(rows: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as columns that are evaluated once per row.

    The optimizer inlines an ordinary column's expression into every filter that uses it. A
    generator acts as an optimization barrier, so expensive expressions are added this way.
    """
    return rows.select("*", inline(array(struct_col)))


def explode_variants(rows: DataFrame, **variants: Sequence) -> DataFrame:
    """Repeat each row for every combination of parameter values, with one column per parameter."""
    for name, values in variants.items():
        rows = rows.withColumn(name, explode(lit(list(values))))
    return rows


def collect_distinct_values(rows: DataFrame, column: str, max_values: int) -> tuple:
    """Collect the sorted distinct non-null values of a low-cardinality column, such as a label."""
    distinct_rows = (
        rows.select(column).dropna().distinct().limit(max_values + 1).collect()
    )
    if len(distinct_rows) > max_values:
        raise ValueError(f"column {column} has more than {max_values} distinct values")
    return tuple(sorted(row[0] for row in distinct_rows))
