"""Ingestion jobs: all-or-nothing file loading and legacy format conversion."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit, struct, when

from starcast.functions.lines import convert_legacy_line, is_malformed
from starcast.operators.joins import LookupTable
from starcast.operators.rows import with_struct_fields
from starcast.sources.libsvm import parse_vector_lines, write_vector_lines
from starcast.sources.line_files import (
    FILES,
    REJECT,
    LineSource,
    read_lines,
    get_rejected_lines,
)
from starcast.sources.review_files import parse_review_lines
from starcast.sources.tables import has_table
from starcast.sources.versions import VersionStore
from starcast.staging import frees_staging, stage

# Maps each file kind to its parser and the typed columns parsed from a valid line.
_FORMATS = {
    "review_lines": (parse_review_lines, ("split", "stars", "text")),
    "new_review_lines": (parse_review_lines, ("stars", "text")),
    "vector_lines": (parse_vector_lines, ("split", "label", "features")),
}


@frees_staging
def strict_load_files(
    spark: SparkSession,
    source: LineSource,
    output: str | None = None,
    kind: str | None = None,
) -> DataFrame:
    """Load review and vector files, rejecting any file that contains a malformed line.

    This prevents a file in the wrong format from being treated as a successful empty load. The
    report marks each file as ``loaded``, ``empty`` or ``failed`` and gives its first malformed
    line. For text files, ``kind`` sets the format: ``review_lines``, ``new_review_lines`` or
    ``vector_lines``. If omitted, each of these tables that exists in the source is loaded.
    """
    is_directory = isinstance(source, str)
    available_kinds = [
        name for name in _FORMATS if is_directory and has_table(spark, source, name)
    ]
    if kind not in _FORMATS and (kind or not available_kinds):
        raise ValueError(f"kind must be one of {', '.join(_FORMATS)}")
    reports, loaded_tables = [], {}
    for name in [kind] if kind else available_kinds:
        parse, typed_columns = _FORMATS[name]
        columns = ("line_id", "file_name", "line_no", "category", *typed_columns)
        parsed = stage(
            parse(read_lines(spark, source, name)).select(*columns, "status")
        )
        report = stage(_summarize_file_outcomes(parsed))
        valid_files = LookupTable(
            report.filter("outcome = 'loaded'"), ["file_name"], col("n_lines")
        )
        loaded_tables[name] = valid_files.join(
            parsed.filter("status = 'ok'"), "left_semi"
        ).select(*columns)
        reports.append(report.select(lit(name).alias("source"), "*"))
    with VersionStore(spark, output).publish() as version:
        return version.write_all(
            report=reduce(DataFrame.union, reports), **loaded_tables
        )["report"]


def convert_legacy_vectors(
    spark: SparkSession,
    source: LineSource,
    output: str | None = None,
    on_error: str = REJECT,
) -> DataFrame:
    """Convert vector files with unsorted, zero-based indexes into valid LIBSVM files."""
    lines = read_lines(spark, source, "vector_lines")
    converted = with_struct_fields(lines, convert_legacy_line(col("line")))
    converted = stage(
        converted.withColumn("line", expr("if(status = 'ok', NULL, line)"))
    )
    rejected = get_rejected_lines(converted, on_error)
    with VersionStore(spark, output).publish() as version:
        accepted = converted.filter("status = 'ok'").withColumn(
            "line", col("converted")
        )
        write_vector_lines(accepted, version.path(FILES), ["split", "category"])
        version.write("rejected", rejected)
    return converted.select("line_id", "status", "converted")


def _summarize_file_outcomes(parsed: DataFrame) -> DataFrame:
    is_bad_line = is_malformed(col("status"))
    file_stats = parsed.groupBy("file_name").agg(
        count("*").alias("n_lines"),
        count_if(is_bad_line).alias("n_bad"),
        count_if(col("status") == "ok").alias("n_ok"),
        F.min(when(is_bad_line, struct("line_no", "line_id", "status"))).alias("first"),
    )
    return file_stats.selectExpr(
        "file_name",
        "CASE WHEN n_bad > 0 THEN 'failed' WHEN n_ok = 0 THEN 'empty' ELSE 'loaded' END AS outcome",
        "n_lines",
        "n_bad",
        "first.line_no AS first_bad_line",
        "first.status AS reason",
        "if(n_bad = 0, n_ok, 0) AS n_loaded",
    )
