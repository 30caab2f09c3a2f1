"""Jobs that run the corpus operators on a folder of Parquet tables with production settings.

The tables are ``documents(doc_id, text, lang, source)``, ``labels(doc_id, quality, toxic)``,
``benchmark(item_id, text)``, ``pages(page_id, url, html)`` and ``embeddings(vec_id, embedding)``.
Each job reports results for every row. The underlying operators also return the texts and spans.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
    sort_array,
    transform,
    when,
)

from starcast.llm.decontamination import find_leaks
from starcast.llm.hamming_search import find_nearest_codes, sign_code
from starcast.llm.identifiers import DETECTORS
from starcast.llm.language import fit_language_model, identify_languages
from starcast.llm.licenses import scan_licenses
from starcast.llm.mixing import assign_cyclic_weights, plan_mix, word_count
from starcast.llm.quality import fit_quality_model, grade_documents
from starcast.llm.sanitization import TERM_KIND, sanitize
from starcast.llm.sharding import content_key, shard_documents, stored_size
from starcast.llm.simhash import SimHash, find_near_duplicate_groups
from starcast.llm.warc import measure_archives, write_archives
from starcast.sources.tables import table_path
from starcast.staging import new_scratch_path, stage

JUNK, TOXIC, CLEAN = 0, 1, 2
SOURCE_WEIGHTS = (5, 2, 1)
MIX_VOLUME = 1.5
MAX_EPOCHS = 2.0
NEAR_DUPLICATES = SimHash(shingle=3, max_distance=2)
N_SHARDS = 8
N_NEIGHBORS, QUERY_EVERY = 10, 20
LANGUAGE_FOLDS = 5


def read(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, table_name))


def grade_with_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Grade documents as junk, toxic or clean, and set ``keep`` for those likely to be clean.

    A label row is excluded from training if the flag that determines its grade is null.
    """
    is_high_quality = col("quality") == 1
    grade = (
        when(col("quality") == 0, JUNK)
        .when(is_high_quality & (col("toxic") == 1), TOXIC)
        .when(is_high_quality & (col("toxic") == 0), CLEAN)
    )
    model = fit_quality_model(docs, labels.select("doc_id", grade.alias("grade")))
    return grade_documents(docs, model, min_grade=CLEAN)


def plan_source_mix(doc_sizes: DataFrame) -> DataFrame:
    """Plan a mix of 150% of the corpus size, assigning source weights 5, 2 and 1 round-robin."""
    return plan_mix(
        doc_sizes,
        assign_cyclic_weights(doc_sizes, SOURCE_WEIGHTS),
        MIX_VOLUME,
        MAX_EPOCHS,
    )


def quality_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's expected grade and probability of being clean."""
    graded = grade_with_labels(
        read(spark, folder, "documents"), read(spark, folder, "labels")
    )
    return graded.select("doc_id", "expected_grade", "tail_probability", "keep")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's number of copies in the training mix and the resulting word count."""
    size = word_count(col("text")).alias("size")
    doc_sizes = stage(read(spark, folder, "documents").select("doc_id", "source", size))
    plan = plan_source_mix(doc_sizes)
    sampled_words = (col("size") * col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """List each document's personal identifiers and the terms that could disclose them."""

    def count_spans(kind: str) -> Column:
        return F.size(F.filter("spans", lambda span: span.kind == kind)).cast("long")

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(entries, ",")

    identifier_spans = F.filter("spans", lambda span: span.kind != TERM_KIND)
    return sanitize(read(spark, folder, "documents").select("doc_id", "text")).select(
        "doc_id",
        *(
            count_spans(detector.kind).alias(f"n_{detector.kind}")
            for detector in DETECTORS
        ),
        sha2(format_spans(identifier_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        count_spans(TERM_KIND).alias("n_term"),
        sha2("sanitized", 256).alias("sanitized_sha256"),
    )


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Label each document with the license families it mentions and any other scan matches."""

    def format_labels(spans: Column) -> Column:
        return array_join(sort_array(array_distinct(spans.label)), ",")

    family_spans = F.filter("spans", lambda span: span.kind == "family")
    return scan_licenses(read(spark, folder, "documents")).select(
        "doc_id",
        "n_words",
        F.size(family_spans).cast("long").alias("n_base"),
        array_min(family_spans.start).alias("first_word"),
        array_max(family_spans.start).alias("last_word"),
        format_labels(family_spans).alias("base_labels"),
        format_labels(col("spans")).alias("labels"),
        coalesce(array_max("spans.coverage"), lit(0.0)).alias("score"),
    )


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, holding one of five folds out of training.

    Documents with a null id belong to no fold: they get a prediction but are not used for training.
    """
    fold = crc32(col("doc_id").cast("string")) % LANGUAGE_FOLDS
    docs = read(spark, folder, "documents").withColumn("held_out", fold == 0)
    model = fit_language_model(docs.filter(~col("held_out")))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Report the benchmark items each document contains, verbatim or with substituted values."""
    leak_results = find_leaks(
        read(spark, folder, "documents"), read(spark, folder, "benchmark")
    )
    return leak_results.select(
        "doc_id",
        "contaminated",
        F.size("leaks").alias("n_items"),
        concat_ws(",", col("leaks.item_id").cast("array<string>")).alias("items"),
        coalesce(array_max("leaks.coverage"), lit(0.0)).alias("coverage"),
        coalesce(array_max("leaks.changed_slots"), lit(0)).alias("changed_slots"),
    )


def byte_balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document a slot in one of eight shards of nearly equal size in bytes."""
    doc_stats = read(spark, folder, "documents").select(
        "doc_id",
        content_key().alias("key"),
        stored_size(col("text")).alias("size"),
        crc32(coalesce("text", lit(""))).alias("text_crc32"),
    )
    return shard_documents(stage(doc_stats), N_SHARDS, col("key"), col("size")).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def archive_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives, then read them back and report on the payloads."""
    archive_path = new_scratch_path(spark)
    write_archives(read(spark, folder, "pages"), archive_path)
    return measure_archives(spark, archive_path)


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find the ten nearest neighbors of every twentieth embedding by sign-bit Hamming distance."""
    code = sign_code(col("embedding")).alias("code")
    codes = stage(
        read(spark, folder, "embeddings").select(col("vec_id").alias("id"), code)
    )
    return find_nearest_codes(
        codes.filter(col("id") % QUERY_EVERY == 0), codes, N_NEIGHBORS
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id among its near-duplicates."""
    groups = find_near_duplicate_groups(
        read(spark, folder, "documents"), NEAR_DUPLICATES
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))
