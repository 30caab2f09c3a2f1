"""Read and write labelled sparse vectors as LIBSVM text.

Spark's built-in LIBSVM reader fails the whole job on one malformed line and needs the vector
size in advance. These functions validate each line independently and accept vectors of any size.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, regexp_extract, size, when

from starcast.functions.lines import parse_vector_line
from starcast.operators.rows import with_struct_fields
from starcast.sources.line_files import REJECT, get_rejected_lines, scan_files
from starcast.staging import stage


def parse_vector_lines(lines: DataFrame) -> DataFrame:
    """Add ``status``, ``label`` and ``features`` columns to raw lines."""
    return with_struct_fields(lines, parse_vector_line(col("line")))


def split_valid_and_rejected_lines(
    lines: DataFrame, on_error: str = REJECT
) -> tuple[DataFrame, DataFrame]:
    """Parse raw lines once and return ``(points, rejected)``, using ``line_id`` as ``point_id``."""
    is_valid = col("status") == "ok"
    parsed = stage(
        parse_vector_lines(lines).withColumn("line", when(~is_valid, col("line")))
    )
    points = parsed.filter(is_valid).select(
        col("line_id").alias("point_id"), "category", "split", "label", "features"
    )
    return points, get_rejected_lines(parsed, on_error)


def write_vector_lines(
    lines: DataFrame, path: str, partition_by: Sequence[str]
) -> None:
    """Write the ``line`` column as text files partitioned by ``partition_by``."""
    lines.select(*partition_by, "line").write.partitionBy(*partition_by).text(path)


def verify_written_lines(expected: DataFrame, path: str) -> None:
    """Read ``path`` back and raise unless each split has the expected line and pair counts."""
    split = regexp_extract("file_name", "/split=([^/]*)/[^/]*$", 1)
    written_lines = scan_files(expected.sparkSession, path).withColumn("split", split)
    valid_lines = parse_vector_lines(written_lines).filter(col("status") == "ok")
    actual_counts = valid_lines.select(
        "split", lit(1).alias("lines"), size("features").alias("pairs")
    )
    differences = (
        actual_counts.union(expected.select("split", lit(-1), -col("n_pairs")))
        .groupBy("split")
        .agg(F.sum("lines").alias("lines"), F.sum("pairs").alias("pairs"))
        .filter((col("lines") != 0) | (col("pairs") != 0))
        .collect()
    )
    if differences:
        raise OSError(
            f"{path} does not read back as written; it differs by {differences}"
        )
