"""Jobs that read, validate and write review files and LIBSVM files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_prepend,
    avg,
    coalesce,
    col,
    count,
    count_if,
    element_at,
    explode,
    length,
    lit,
    posexplode_outer,
    size,
    when,
)

from starcast.functions.lines import first_field, format_review_line, format_vector_line
from starcast.functions.weighting import drop_zero_entries
from starcast.operators.joins import join_group_stats
from starcast.plans import inputs
from starcast.sources.libsvm import (
    verify_written_lines,
    parse_vector_lines,
    write_vector_lines,
)
from starcast.sources.line_files import (
    FILES,
    REJECT,
    LineSource,
    read_lines,
    get_rejected_lines,
)
from starcast.sources.review_files import (
    accepted_reviews,
    parse_review_lines,
    write_review_lines,
)
from starcast.sources.tables import read_table
from starcast.sources.versions import VersionStore
from starcast.staging import frees_staging, stage


@frees_staging
def read_review_lines(
    spark: SparkSession,
    source: LineSource,
    output: str | None = None,
    on_error: str = REJECT,
) -> DataFrame:
    """Parse ``stars,text`` lines into typed reviews, with a rejection reason per invalid line."""
    lines = read_lines(spark, source, "review_lines")
    invalid_lines = get_rejected_lines(parse_review_lines(lines), on_error)
    with VersionStore(spark, output).publish() as version:
        written_tables = version.write_all(
            reviews=accepted_reviews(lines), rejected=invalid_lines
        )
    accepted, rejected = written_tables.values()
    return accepted.select(
        "line_id",
        lit("ok").alias("status"),
        "stars",
        "text",
        first_field(col("text")).alias("first_field"),
    ).unionByName(rejected.select("line_id", "status"), allowMissingColumns=True)


def review_file_audit(spark: SparkSession, source: LineSource) -> DataFrame:
    """Count each review file's valid lines and the text lost by truncating at the first comma."""
    text = col("text")
    lost_chars = length(text) - length(first_field(text))
    return (
        parse_review_lines(read_lines(spark, source, "review_lines"))
        .groupBy("file_name")
        .agg(
            count("*").alias("n_lines"),
            count("stars").alias("n_valid"),
            count_if(text == "").alias("n_empty"),
            count_if(text.contains(",")).alias("n_cut"),
            avg("stars").alias("mean_stars"),
            coalesce(F.sum(length(text)), lit(0)).alias("text_chars"),
            coalesce(F.sum(lost_chars), lit(0)).alias("lost_chars"),
        )
    )


def write_review_files(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write the rated reviews as the training and test files read by the end-to-end jobs."""
    lines = (
        read_table(spark, source, "reviews")
        .filter(col("category").isNotNull() & col("stars").between(1, 5))
        .withColumn("line", format_review_line(col("stars"), col("text")))
        .select("review_id", "category", "split", "line")
    )
    with VersionStore(spark, output).publish() as version:
        write_review_lines(lines, version.path(FILES))
    return lines


@frees_staging
def read_libsvm(
    spark: SparkSession,
    source: LineSource,
    output: str | None = None,
    on_error: str = REJECT,
) -> DataFrame:
    """Validate LIBSVM lines and explode their entries; a line with no entries produces one row."""
    points, rejected = inputs.vector_lines(spark, source, on_error)
    with VersionStore(spark, output).publish() as version:
        vectors, rejected = version.write_all(
            vectors=points, rejected=rejected
        ).values()
    entries = vectors.select("*", posexplode_outer("features").alias("at", "entry"))
    return (
        entries.select(
            col("point_id").alias("line_id"),
            (col("at") + 1).alias("entry_no"),
            lit("ok").alias("status"),
            "label",
            "entry.*",
        )
        .unionByName(rejected.select("line_id", "status"), allowMissingColumns=True)
        .fillna(0, ["entry_no"])
    )


def vector_width_check(spark: SparkSession, source: LineSource) -> DataFrame:
    """Check whether each category's training and test vectors share the same feature space."""
    parsed = parse_vector_lines(read_lines(spark, source, "vector_lines"))
    role = when(col("status") == "ok", col("split")).otherwise("invalid").alias("role")
    # Prepend index 0, which no vector uses, as a sentinel for counting lines.
    indexes = array_prepend(coalesce("features.feature", array()), 0)
    is_train = col("role") == "train"
    is_test = col("role") == "test"
    index_counts = stage(
        parsed.select("category", role, indexes.alias("indexes"))
        .withColumn("highest", element_at("indexes", -1))
        .select("category", "role", "highest", explode("indexes").alias("index"))
        .groupBy("category", "index")
        .agg(
            count_if(col("role") == "invalid").alias("n_invalid"),
            count_if(is_train).alias("n_train"),
            count_if(is_test).alias("n_test"),
            count_if(is_test & (col("index") == col("highest"))).alias("n_test_ending"),
        )
    )
    index = col("index")
    in_train = col("n_train") > 0
    in_test = col("n_test") > 0
    train_widths = index_counts.groupBy("category").agg(
        F.max(when(in_train, index).otherwise(0)).alias("train_width")
    )
    n_test_wider = when(index > col("train_width"), col("n_test_ending")).otherwise(0)
    return (
        join_group_stats(index_counts, train_widths, ["category"])
        .groupBy("category")
        .agg(
            *(F.max(name).alias(name) for name in ("n_invalid", "n_train", "n_test")),
            F.max("train_width").alias("train_width"),
            F.max(when(in_test, index).otherwise(0)).alias("test_width"),
            F.sum(n_test_wider).alias("n_test_wider"),
            count_if((index > 0) & in_test & ~in_train).alias("n_unseen_features"),
        )
    )


def write_libsvm(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Export the labelled vectors as LIBSVM text, publishing only after a read-back check passes."""
    points = (
        inputs.labelled_points(spark, source)
        .filter("label IS NOT NULL")
        .withColumn("features", drop_zero_entries(col("features")))
    )
    lines = points.select(
        "point_id",
        "split",
        "label",
        size("features").alias("n_pairs"),
        format_vector_line(col("label"), col("features")).alias("line"),
    )
    width = coalesce(F.max(array_max("features.feature")), lit(0))
    with VersionStore(spark, output).publish() as version:
        write_vector_lines(lines, version.path(FILES), ["split"])
        version.write("width", points.agg(width.alias("width")))
        verify_written_lines(lines, version.path(FILES))
    return lines
