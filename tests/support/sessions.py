"""Isolated Spark sessions for tests that override configuration."""

from pyspark.sql import SparkSession

from starcast import limits


def session_with_conf(spark: SparkSession, conf: dict) -> SparkSession:
    session = spark.newSession()
    for key, value in conf.items():
        session.conf.set(key, value)
    return session


def session_with_low_limits(spark: SparkSession) -> SparkSession:
    """Create a session with low size thresholds, so small tables hit the large-scale code paths."""
    return session_with_conf(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.shuffle.partitions": 3,
            limits.BROADCAST_ROWS.setting: 25,
            limits.INLINE_ROWS.setting: 1,
            limits.BROADCAST_NODES.setting: 20,
            limits.TASK_ENTRIES.setting: 150,
            limits.BUCKET_ROWS.setting: 40,
        },
    )
