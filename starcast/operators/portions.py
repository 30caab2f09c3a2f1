"""Repartition rows into small tasks before they are exploded.

Spark sizes tasks by compressed input bytes. Exploding a document into one row per term grows it to
roughly a hundred times its stored size, so downstream sorts and aggregations spill to disk.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, array_remove, split

from starcast.filesystem import Path
from starcast.limits import PARTITION_BYTES

# Counting keeps one row per distinct term rather than per occurrence, so partitions can be larger.
COUNTING_PARTITION_FACTOR = 4


@dataclass(frozen=True)
class Portions:
    """A hash partitioning on ``keys`` that lets downstream aggregations avoid a shuffle."""

    count: int
    keys: Sequence[str]

    @classmethod
    def of(cls, df: DataFrame, *keys: str) -> "Portions":
        """Derive the partition count from the input file sizes, with at least one per core."""
        spark = df.sparkSession
        input_bytes = sum(Path.of_uri(spark, file).size() for file in df.inputFiles())
        n_partitions = -(-input_bytes // PARTITION_BYTES.of(spark))
        return cls(max(spark.sparkContext.defaultParallelism, n_partitions), keys)

    def deal(self, df: DataFrame) -> DataFrame:
        return df.repartition(self.count, *self.keys)

    def deal_documents(self, documents: DataFrame) -> DataFrame:
        """Repartition like ``deal``, shuffling ``words`` as a newline-delimited string.

        The string takes less than half the space of an array.
        """
        partitioned = self.deal(
            documents.withColumn("words", array_join("words", "\n"))
        )
        return partitioned.withColumn("words", array_remove(split("words", "\n"), ""))


def repartition_for_counting(documents: DataFrame) -> DataFrame:
    """Repartition so each task's distinct terms fit in memory; a small corpus is left as is."""
    n_partitions = Portions.of(documents).count // COUNTING_PARTITION_FACTOR
    if n_partitions <= documents.sparkSession.sparkContext.defaultParallelism:
        return documents
    return Portions(n_partitions, ["doc_id"]).deal_documents(documents)
