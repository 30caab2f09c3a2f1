"""DataFrame helpers for passing input rows through an operator without column name collisions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    inline,
    lit,
    pmod,
    struct,
    xxhash64,
)


def pack_rows(df: DataFrame, **columns: Column) -> DataFrame:
    """Nest all input columns in a ``row`` struct so the added ``columns`` cannot collide."""
    aliased = (column.alias(name) for name, column in columns.items())
    return df.select(struct("*").alias("row"), *aliased)


def unpack_rows(packed: DataFrame, *added_cols: str) -> DataFrame:
    """Restore the columns nested by ``pack_rows`` and append ``added_cols``.

    An added column replaces any input column with the same name.
    """
    input_cols = (
        name
        for name in packed.schema["row"].dataType.names
        if name.lower() not in added_cols
    )
    return packed.select(
        *(col("row")[name].alias(name) for name in input_cols), *added_cols
    )


def add_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add a struct's fields as columns, using ``inline`` so it is evaluated once per row."""
    packed = df.select(struct("*").alias("row"), inline(array(struct_col)))
    return unpack_rows(packed, *packed.columns[1:])


def document_key() -> Column:
    """Return a non-null key shared only by rows with the same ``doc_id`` and ``text``."""
    return concat_ws(":", col("doc_id").cast("string"), F.hex(xxhash64("text")))


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def salted_join(
    skewed_df: DataFrame, lookup_df: DataFrame, join_key: str, salt_by: Column
) -> DataFrame:
    """Left-join a lookup table of any size to a DataFrame with a skewed join key.

    Rows with the same key are spread across partitions by a hash of ``salt_by``. Each lookup row
    is replicated only for the salts that occur with its key, so a single-row key needs one copy.
    """
    salt = pmod(xxhash64(salt_by), lit(get_shuffle_partitions(skewed_df.sparkSession)))
    salted = skewed_df.withColumn("salt", salt)
    replicated = salted.select(join_key, "salt").distinct().join(lookup_df, join_key)
    return salted.join(replicated, [join_key, "salt"], "left").drop("salt")
