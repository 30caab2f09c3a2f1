"""Jobs that export review files as normalized TF-IDF vectors in LIBSVM format."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, count, lit, posexplode, substr

from starcast.functions.lines import first_field, format_vector_line
from starcast.functions.stemming import stem
from starcast.functions.weighting import LOG_L2, VectorNormalization
from starcast.operators.analyzer import PLAIN
from starcast.operators.vectors import Vectorizer
from starcast.operators.vocabulary import EXPORT_TERMS, TermSettings, fit_vocabulary
from starcast.plans import inputs
from starcast.sources.libsvm import write_vector_lines
from starcast.sources.line_files import FILES, REJECT, LineSource
from starcast.sources.models import build_vocabulary_tables
from starcast.sources.versions import VersionStore
from starcast.staging import frees_staging, stage


@frees_staging
def tfidf_export(
    spark: SparkSession,
    source: LineSource,
    output: str | None = None,
    terms: TermSettings = EXPORT_TERMS,
    scaling: VectorNormalization = LOG_L2,
    tokenizer: str = PLAIN,
    on_error: str = REJECT,
) -> DataFrame:
    """Export review files as normalized TF-IDF vectors, with a vocabulary per category and split."""
    texts, rejected = inputs.review_lines(spark, source, on_error)
    documents = inputs.load_analyzer(
        spark, source, stemmed=True, tokenizer=tokenizer
    ).words(texts)
    return _export_tfidf_vectors(
        documents, rejected, VersionStore(spark, output), terms, scaling
    )


@frees_staging
def tfidf_export_shared_dictionary(
    spark: SparkSession,
    source: LineSource,
    output: str | None = None,
    terms: TermSettings = EXPORT_TERMS,
    scaling: VectorNormalization = LOG_L2,
    tokenizer: str = PLAIN,
    on_error: str = REJECT,
) -> DataFrame:
    """Export each category's training and test files using the training vocabulary.

    Use this export for model training: a feature index maps to the same term in both splits.
    """
    texts, rejected = inputs.review_lines(spark, source, on_error)
    documents = inputs.load_analyzer(
        spark, source, stemmed=True, tokenizer=tokenizer
    ).words(texts)
    return _export_tfidf_vectors(
        documents, rejected, VersionStore(spark, output), terms, scaling, shared=True
    )


@frees_staging
def tfidf_export_legacy(
    spark: SparkSession,
    source: LineSource,
    output: str | None = None,
    tokenizer: str = PLAIN,
    on_error: str = REJECT,
) -> DataFrame:
    """Export review files with two legacy preprocessing steps to measure their effect.

    Each line is stemmed as a single string, so only its suffix can change, and its text is then
    truncated at the first comma. Everything else matches ``tfidf_export``; for example, headers
    are not treated as documents. The vectors therefore isolate the effect of these two steps and
    do not reproduce any other exporter's files.
    """
    texts, rejected = inputs.review_lines(spark, source, on_error)
    stemmed_line = stem(concat_ws(",", "stars", "text"))
    truncated_texts = texts.withColumn(
        "text", first_field(substr(stemmed_line, lit(3)))
    )
    documents = inputs.load_analyzer(spark, source, tokenizer=tokenizer).words(
        truncated_texts
    )
    return _export_tfidf_vectors(
        documents, rejected, VersionStore(spark, output), EXPORT_TERMS, LOG_L2
    )


def _export_tfidf_vectors(
    documents: DataFrame,
    rejected: DataFrame,
    store: VersionStore,
    terms: TermSettings,
    scaling: VectorNormalization,
    shared: bool = False,
) -> DataFrame:
    """Publish the vocabularies, vectors and LIBSVM files, and return one row per vector entry."""
    documents = stage(documents)
    group_cols = ["category"] if shared else ["category", "split"]
    vocabulary = fit_vocabulary(
        documents.filter(inputs.IS_TRAIN) if shared else documents, terms, group_cols
    )
    vectorizer = Vectorizer(vocabulary, terms.max_ngram, group_cols)
    raw_vectors = vectorizer.vectors(documents, "feature", "weight", "term")
    normalized_vectors = raw_vectors.withColumns(
        {"terms": col("features.term"), "features": scaling.vector(col("features"))}
    )
    with store.publish() as version:
        vectors = version.write_all(
            vectors=normalized_vectors.withColumnRenamed("doc_id", "line_id"),
            width=vocabulary.groupBy(group_cols).agg(count("*").alias("width")),
            rejected=rejected,
            **build_vocabulary_tables(vocabulary, terms, group_cols),
        )["vectors"]
        lines = vectors.withColumn(
            "line", format_vector_line(col("stars"), col("features"))
        )
        write_vector_lines(lines, version.path(FILES), ["split", "category"])
    entries = vectors.select("*", posexplode("features").alias("at", "entry"))
    return entries.selectExpr(
        *("line_id", "category", "split", "stars"),
        *("terms[at] AS term", "entry.feature", "entry.weight"),
    )
