"""Append-only and upsert tables for streaming jobs, with one version per micro-batch."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, pmod, xxhash64

from starcast.filesystem import Path
from starcast.limits import BUCKET_ROWS
from starcast.operators.joins import LookupTable
from starcast.operators.ordering import top_k
from starcast.operators.rows import create_empty_df
from starcast.sources.versions import VersionStore, Version
from starcast.staging import stage


def read_appended(store: VersionStore, name: str, schema: str) -> DataFrame:
    """Read the append-only table ``name`` across all committed versions."""
    paths = [version.path(name) for version in store.versions() if version.has(name)]
    empty_df = create_empty_df(store.spark, schema)
    if not paths:
        return empty_df
    reader = store.spark.read.schema(f"{schema}, version string")
    return (
        reader.option("basePath", store.location)
        .parquet(*paths)
        .select(empty_df.columns)
    )


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with upserts and deletes, where the latest change per key wins.

    Compaction is tiered: every ``merge_every``-th version compacts the changes of the preceding
    ones, every ``merge_every``-th of those compacts its tier, and so on, so each row is rewritten
    only a logarithmic number of times. Changes are hash-partitioned into buckets of bounded size,
    and a batch reads only the buckets for its keys. Until the first version is published, the
    table contains ``initial``.
    """

    store: VersionStore
    name: str
    keys: Sequence[str]
    initial: DataFrame
    merge_every: int = 8

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally only for the keys in ``matching`` (must be unique)."""
        latest = self.store.latest()
        if latest is None:
            changes = self._as_changes(self.initial, -1)
        else:
            changes = self._scan(self._holders(0, latest.number), matching)
        if matching is not None:
            key_lookup = LookupTable(
                matching.select(*self.keys), self.keys, popularity=lit(1)
            )
            changes = key_lookup.join(changes, "left_semi")
        return self._newest(changes).filter("NOT _deleted").select(self.initial.columns)

    def upsert(
        self, version: Version, df: DataFrame, delete: Column | None = None
    ) -> None:
        """Upsert ``df`` (one row per key), deleting the keys of rows that satisfy ``delete``."""
        changes = stage(self._as_changes(df, version.number, delete))
        start_version = version.number + 1 - self._span(version.number)
        if version.number == 0:
            changes = changes.union(self._as_changes(self.initial, -1))
        else:
            changes = changes.union(
                self._scan(self._holders(start_version, version.number - 1))
            )
        bits = (
            max(changes.count() - 1, 0) // BUCKET_ROWS.of(self.store.spark)
        ).bit_length()
        bucketed = changes.withColumn("bucket", self._bucket(bits)).repartition(
            "bucket"
        )
        merged = self._newest(bucketed, "bucket")
        version.write(
            self.name,
            merged if start_version else merged.filter("NOT _deleted"),
            ["bucket"],
        )

    def combined(
        self, increments: DataFrame, **agg_funcs: Callable[[str], Column]
    ) -> DataFrame:
        """Aggregate ``increments`` with the current rows for the same keys, ready for ``upsert``.

        Value columns are summed unless ``agg_funcs`` specifies another aggregate function.
        """
        increments = stage(increments)
        value_cols = increments.drop(*self.keys).columns
        return (
            increments.union(self.read(increments).select(increments.columns))
            .groupBy(*self.keys)
            .agg(*(agg_funcs.get(name, F.sum)(name).alias(name) for name in value_cols))
        )

    def _span(self, version_number: int) -> int:
        """Return the number of versions compacted into this version, including itself."""
        span = 1
        while (version_number + 1) % (span * self.merge_every) == 0:
            span *= self.merge_every
        return span

    def _holders(self, start_version: int, end_version: int) -> Iterator[Version]:
        """Yield the versions that together contain all changes in the given inclusive range."""
        while end_version >= start_version:
            yield self.store.version(end_version)
            end_version -= self._span(end_version)

    def _bucket(self, bits: int) -> Column:
        """Return the bucket ID: the low ``bits`` of the key hash, with a leading 1 bit.

        The leading bit lets readers recover the bit count from the partition name.
        """
        key_cols = (
            col(key).cast(self.initial.schema[key].dataType) for key in self.keys
        )
        return pmod(xxhash64(*key_cols), lit(1 << bits)) + (1 << bits)

    def _scan(
        self, versions: Iterator[Version], matching: DataFrame | None = None
    ) -> DataFrame:
        spark, paths = self.store.spark, []
        for table_dir in (version.path(self.name) for version in versions):
            sample_bucket = next(
                Path(spark, f"{table_dir}/bucket=*").matching_names(), "bucket=1"
            )
            bits = int(sample_bucket.removeprefix("bucket=")).bit_length() - 1
            if matching is None or not bits:
                paths.append(table_dir)
                continue
            bucket_ids = matching.select(self._bucket(bits)).distinct().collect()
            bucket_paths = (f"{table_dir}/bucket={bucket}" for (bucket,) in bucket_ids)
            paths += [path for path in bucket_paths if Path(spark, path).exists()]
        empty_df = self._as_changes(self.initial.limit(0), -1)
        reader = spark.read.schema(empty_df.schema).option("recursiveFileLookup", True)
        return reader.parquet(*paths) if paths else empty_df

    def _as_changes(
        self, df: DataFrame, version_number: int, delete: Column | None = None
    ) -> DataFrame:
        return df.select(
            *(col(field.name).cast(field.dataType) for field in self.initial.schema),
            (lit(False) if delete is None else delete).alias("_deleted"),
            lit(version_number).alias("_version"),
        )

    def _newest(self, changes: DataFrame, *partition_cols: str) -> DataFrame:
        return top_k(
            changes, [*partition_cols, *self.keys], [desc("_version")], 1
        ).drop("place")
