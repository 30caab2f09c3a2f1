"""Versioned job output with atomic commits.

A run writes its tables to ``<location>/version=<number>-<attempt>/table=<name>`` and commits by
writing a completion marker as its last step. Readers use the latest committed version, so a rerun
supersedes earlier output without modifying it, and partial output is never read. Directories use
Hive-style partition names so that one scan can cover all versions of a stream. For external
consumers, ``<location>/_CURRENT`` contains the directory name of the last published version.
"""

import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from starcast.concurrency import run_concurrently
from starcast.filesystem import Path, TempDirectory
from starcast.staging import get_checkpoint_dir

_VERSION_NAME_PATTERN = re.compile(r"version=(\d+)-[0-9a-f]+")


@dataclass(frozen=True)
class Version:
    """The output directory of a single run, containing named tables."""

    spark: SparkSession
    folder: str
    number: int

    def path(self, name: str) -> str:
        return f"{self.folder}/table={name}"

    @property
    def marker(self) -> Path:
        """The marker file whose presence indicates that the version is committed."""
        return Path(self.spark, f"{self.folder}/_COMPLETE")

    def has(self, name: str) -> bool:
        return Path(self.spark, self.path(name)).exists()

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def write(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a Parquet table and return a DataFrame backed by the written files."""
        df.write.partitionBy(*partition_by).parquet(self.path(name))
        return (
            self.spark.read.schema(df.schema)
            .parquet(self.path(name))
            .select(df.columns)
        )

    def write_all(self, **tables: DataFrame) -> dict[str, DataFrame]:
        """Write independent tables concurrently and return the reloaded DataFrames by name."""
        write_tasks = (partial(self.write, name, df) for name, df in tables.items())
        return dict(zip(tables, run_concurrently(*write_tasks)))


class VersionStore:
    """Manages the versions at a location, by default a new one under the checkpoint directory."""

    def __init__(self, spark: SparkSession, location: str | None = None):
        self.spark = spark
        default_subdir = f"starcast-output/{uuid4().hex}"
        self.location = (
            location or f"{get_checkpoint_dir(spark)}/{default_subdir}"
        ).rstrip("/")

    def versions(self, number_glob: str = "*") -> Iterator[Version]:
        """Yield committed versions matching ``number_glob``, newest first and one per number."""
        names = Path(
            self.spark, f"{self.location}/version={number_glob}-*"
        ).matching_names()
        previous_number = None
        for match in filter(None, map(_VERSION_NAME_PATTERN.fullmatch, names)):
            version = Version(self.spark, f"{self.location}/{match[0]}", int(match[1]))
            if version.number != previous_number and version.marker.exists():
                previous_number = version.number
                yield version

    def version(self, number: int) -> Version:
        for version in self.versions(f"{number:010d}"):
            return version
        raise FileNotFoundError(f"no complete version {number} in {self.location}")

    def latest(self) -> Version | None:
        return next(self.versions(), None)

    def current(self) -> Version:
        """Return the latest committed version, or raise ``FileNotFoundError`` if there is none."""
        version = self.latest()
        if version is None:
            raise FileNotFoundError(f"no complete version in {self.location}")
        return version

    @contextmanager
    def publish(self, number: int | None = None) -> Iterator[Version]:
        """Open a new version, committing it if the block succeeds and deleting it on error."""
        if number is None:
            latest = self.latest()
            number = latest.number + 1 if latest else 0
        name = f"version={number:010d}-{uuid4().hex[:12]}"
        version = Version(self.spark, f"{self.location}/{name}", number)
        version_dir = TempDirectory(self.spark, version.folder)
        try:
            yield version
        except Exception:
            version_dir.discard()
            raise
        version_dir.keep()
        version.marker.touch()
        Path(self.spark, f"{self.location}/_CURRENT").write_text(name)


def publish_table(df: DataFrame, location: str | None, name: str) -> DataFrame:
    """Publish a version containing a single table and return the reloaded DataFrame."""
    with VersionStore(df.sparkSession, location).publish() as version:
        return version.write(name, df)
