"""Schemas and readers for the input tables, each stored as ``<base_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starcast.filesystem import Path

ENTRY_TYPE = "struct<feature: int, weight: double>"

_LINES_SCHEMA = "line_id bigint, file_name string, category string, split string, line_no bigint, line string"

SCHEMAS = {
    "reviews": (
        "review_id bigint, business_id bigint, category string, split string, stars int,"
        " text string, posted_at timestamp_ntz"
    ),
    "review_feed": (
        "event_id bigint, review_id bigint, kind string, business_id bigint, category string,"
        " stars int, text string, event_at timestamp_ntz, received_at timestamp_ntz"
    ),
    "review_lines": _LINES_SCHEMA,
    "vector_lines": _LINES_SCHEMA,
    "new_review_lines": (
        "line_id bigint, file_name string, line_no bigint, category string, has_stars boolean,"
        " line string"
    ),
    "labelled_points": f"point_id bigint, split string, label double, features array<{ENTRY_TYPE}>",
    "prediction_log": "doc_id bigint, model string, category string, stars int, predicted double",
    "stop_words": "word string",
    "saved_dictionary": "term string, term_id bigint",
    "saved_frequencies": "term_id bigint, df bigint, n_docs bigint",
    "saved_class_weights": "term_id bigint, stars int, total double",
    "saved_tree_nodes": (
        "node_id bigint, model string, tree_no int, tree_level int, feature int,"
        " threshold double, left_id bigint, right_id bigint, prediction double"
    ),
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir}/{name}.parquet"


def has_table(spark: SparkSession, base_dir: str, name: str) -> bool:
    return Path(spark, table_path(base_dir, name)).exists()


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def conform_to_schema(df: DataFrame, name: str) -> DataFrame:
    """Select, reorder and cast columns to match the schema of the input table ``name``."""
    return df.to(StructType.fromDDL(SCHEMAS[name]))


def stream_table(
    spark: SparkSession, base_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a stream of its existing and newly added Parquet files."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    path = table_path(base_dir, name)
    if Path(spark, path).is_file():
        # File streams only accept directories and globs, so match a single file with a glob.
        path = f"{base_dir}/{{{name}}}.parquet"
    return reader.parquet(path)
