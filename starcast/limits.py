"""Size thresholds at which operators switch execution strategy."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class ConfigurableLimit:
    """A threshold whose default can be overridden in the Spark session config."""

    setting: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.setting, str(self.default)))


# Maximum lookup table rows to broadcast; for larger tables, only the hottest keys are broadcast.
BROADCAST_ROWS = ConfigurableLimit("spark.starcast.broadcastRows", 2_000_000)

# Maximum stop list or per-group summary rows to inline in a query plan; larger ones are joined.
INLINE_ROWS = ConfigurableLimit("spark.starcast.inlineRows", 10_000)

# Maximum tree nodes to broadcast; deeper levels are matched to their data points with a shuffle.
BROADCAST_NODES = ConfigurableLimit("spark.starcast.broadcastNodes", 2_000_000)

# Maximum vector entries (about 100 bytes each) per task when growing or traversing a subtree.
TASK_ENTRIES = ConfigurableLimit("spark.starcast.taskEntries", 4_000_000)

# Partition size, in stored bytes of documents or vectors, whose entries one task sorts in memory.
PARTITION_BYTES = ConfigurableLimit("spark.starcast.portionBytes", 2_000_000)

# Rows per bucket of a stream's keyed table; a micro-batch reads only the buckets for its keys.
BUCKET_ROWS = ConfigurableLimit("spark.starcast.bucketRows", 1_000_000)
