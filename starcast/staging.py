"""Materialize intermediate tables in the cluster's shared checkpoint directory.

A result that is reused is written as Parquet and read back. Unlike caching, this survives
executor loss, truncates the lineage, and gives the planner accurate sizes and column pruning.
"""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from starcast.filesystem import TempDirectory

_scoped_folders: ContextVar[list[TempDirectory] | None] = ContextVar(
    "folders", default=None
)
_folder_by_frame: WeakKeyDictionary[DataFrame, TempDirectory] = WeakKeyDictionary()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="starcast-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a new path under the checkpoint directory with the lifetime of a staged table."""
    return f"{_create_scratch_folder(spark).location}/files"


def stage(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Eagerly write ``df`` to Parquet and read it back with ``spark`` (default: its session)."""
    spark = spark or df.sparkSession
    return _write_staged(df, _create_scratch_folder(spark), spark)


def stage_with_cleanup(
    spark: SparkSession, build_fn: Callable[[], DataFrame]
) -> DataFrame:
    """Stage the result of ``build_fn`` and delete any intermediate tables it staged."""
    temp_dir = _create_scratch_folder(spark)
    with staging_scope():
        return _write_staged(build_fn(), temp_dir, spark)


def is_staged(df: DataFrame) -> bool:
    return df in _folder_by_frame


def release(*staged_dfs: DataFrame) -> None:
    """Delete tables returned by ``stage``. They must not be read afterwards."""
    for df in staged_dfs:
        _folder_by_frame.pop(df).discard()


class StagingArea:
    """Retains staged tables until ``clear`` is called, regardless of the enclosing scope."""

    def __init__(self):
        self._folders: list[TempDirectory] = []

    @contextmanager
    def receiving(self) -> Iterator[None]:
        """Take ownership of the tables staged inside the block."""
        token = _scoped_folders.set(self._folders)
        try:
            yield
        finally:
            _scoped_folders.reset(token)

    def clear(self) -> None:
        while self._folders:
            self._folders.pop().discard()


@contextmanager
def staging_scope() -> Iterator[None]:
    """Delete the tables staged inside the block on exit."""
    staging_area = StagingArea()
    try:
        with staging_area.receiving():
            yield
    finally:
        staging_area.clear()


def frees_staging(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a job to delete, on return, any tables it staged that its result does not read."""

    @wraps(job)
    def wrapper(*args, **kwargs) -> DataFrame:
        parent_scope = _scoped_folders.get()
        with staging_scope():
            result = job(*args, **kwargs)
            temp_dirs = _scoped_folders.get()
            input_files = "\n".join(result.inputFiles()) if temp_dirs else ""
            for temp_dir in [
                d for d in temp_dirs if d.location.rpartition("/")[2] in input_files
            ]:
                temp_dirs.remove(temp_dir)
                if parent_scope is not None:
                    parent_scope.append(temp_dir)
        return result

    return wrapper


def _create_scratch_folder(spark: SparkSession) -> TempDirectory:
    temp_dir = TempDirectory(
        spark, f"{get_checkpoint_dir(spark)}/starcast-staging/{uuid4().hex}"
    )
    scope = _scoped_folders.get()
    if scope is not None:
        scope.append(temp_dir)
    return temp_dir


def _write_staged(
    df: DataFrame, temp_dir: TempDirectory, spark: SparkSession
) -> DataFrame:
    df.write.parquet(f"{temp_dir.location}/rows")
    staged_df = spark.read.schema(df.schema).parquet(f"{temp_dir.location}/rows")
    _folder_by_frame[staged_df] = temp_dir
    return staged_df
