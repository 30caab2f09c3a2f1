"""Read raw review or vector lines from text files or from a table of lines.

Each line has ``line_id``, ``file_name``, ``category``, ``split``, ``line_no`` and ``line``. For
text files, the category and split are inferred from the directory path; see ``layouts``.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    monotonically_increasing_id,
    sort_array,
)

from starcast.functions.lines import is_malformed
from starcast.operators.joins import LookupTable
from starcast.operators.ordering import add_prefix_sums
from starcast.operators.rows import ensure_parallelism, with_struct_fields
from starcast.sources.layouts import (
    ANY_SPLIT,
    infer_category_and_split,
    describe_input_root,
    unescape,
)
from starcast.sources.tables import has_table, read_table
from starcast.sources.versions import VersionStore
from starcast.staging import stage

# Name under which a published version stores its text files.
FILES = "files"

# Error modes for malformed lines: quarantine and continue, or fail before anything is published.
REJECT, FAIL = "reject", "fail"


class MalformedLineError(ValueError):
    """Raised when a line does not match the expected file format."""


@dataclass(frozen=True)
class SplitFiles:
    """Separate locations of training and test text files, each a file, directory or glob."""

    train: str
    test: str


LineSource = str | SplitFiles


def read_lines(spark: SparkSession, source: LineSource, table_name: str) -> DataFrame:
    """Read the raw lines of a source.

    For a directory, read the table ``table_name`` if it exists, or the files of the latest version
    if the directory is job output. Otherwise, read it recursively as text files.
    """
    if isinstance(source, SplitFiles):
        train_lines = scan_files(spark, source.train, "train")
        lines = assign_line_ids(
            train_lines.union(scan_files(spark, source.test, "test"))
        )
        _require_common_category(lines, source)
        return lines
    if has_table(spark, source, table_name):
        return ensure_parallelism(read_table(spark, source, table_name))
    latest_version = VersionStore(spark, source).latest()
    location = latest_version.path(FILES) if latest_version else source
    split = ANY_SPLIT if table_name == "new_review_lines" else None
    return assign_line_ids(scan_files(spark, location, split))


def scan_files(
    spark: SparkSession, location: str, split: str | None = None
) -> DataFrame:
    return add_file_metadata(
        spark.read.text(location, recursiveFileLookup=True), location, split
    )


def add_file_metadata(
    text_df: DataFrame, location: str, split: str | None = None
) -> DataFrame:
    """Add the file name, block offset and input root to a batch or streaming text scan."""
    return text_df.select(
        unescape(col("_metadata.file_path")).alias("file_name"),
        col("_metadata.file_block_start").alias("block_start"),
        describe_input_root(text_df.sparkSession, location, split).alias("root"),
        col("value").alias("line"),
    )


def assign_line_ids(scanned_lines: DataFrame, first_id: int = 0) -> DataFrame:
    """Assign a consecutive ``line_id``, plus ``category``, ``split`` and ``line_no``, to each line.

    The input must have file metadata and still be in scan order. Each file block is numbered by
    the task that reads it and then offset by the line counts of the preceding blocks, so no file
    has to be processed by a single task.
    """
    lines = stage(scanned_lines.withColumn("position", monotonically_increasing_id()))
    block_keys = ["file_name", "root", "block_start"]
    block_sizes = lines.groupBy(block_keys).agg(
        count("*").alias("size"), F.min("position").alias("start")
    )
    offsets = add_prefix_sums(
        block_sizes, [], block_keys, {"before": "size"}
    ).withColumn(
        "before_file", F.min("before").over(Window.partitionBy("file_name", "root"))
    )
    block_metadata = with_struct_fields(
        offsets, infer_category_and_split(col("file_name"), col("root"))
    )
    global_index = col("before") + col("position") - col("start")
    return (
        LookupTable(stage(block_metadata), block_keys, col("size"))
        .join(ensure_parallelism(lines.select("position", *scanned_lines.columns)))
        .select(
            (global_index + first_id).alias("line_id"),
            "file_name",
            "category",
            "split",
            (global_index - col("before_file") + 1).alias("line_no"),
            "line",
        )
    )


def get_rejected_lines(parsed: DataFrame, on_error: str = REJECT) -> DataFrame:
    """Return the parsed lines whose ``status`` is not ``ok``, with their file and line number.

    If ``on_error`` is ``fail``, raise ``MalformedLineError`` for the first malformed line instead.
    """
    if on_error not in (REJECT, FAIL):
        raise ValueError(f"on_error must be {REJECT} or {FAIL}")
    if on_error == FAIL:
        malformed = parsed.filter(is_malformed(col("status"))).select(
            "file_name", "line_no", "status"
        )
        if first := malformed.orderBy(malformed.columns).first():
            raise MalformedLineError(
                f"{first.file_name}, line {first.line_no}: {first.status}"
            )
    return parsed.filter(col("status") != "ok").select(
        "line_id", "file_name", "line_no", "status", "line"
    )


def _require_common_category(lines: DataFrame, source: SplitFiles) -> None:
    """Raise if train and test share no category, as no test line would then have a model."""
    splits = sort_array(collect_set("split")).alias("splits")
    distinct_splits = lines.groupBy("category").agg(splits).select("splits").distinct()
    split_combinations = {tuple(row.splits) for row in distinct_splits.collect()}
    if split_combinations == {("train",), ("test",)}:
        raise ValueError(
            f"{source.train} and {source.test} have no category folder in common"
        )
