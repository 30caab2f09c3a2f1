"""Jobs that build dictionaries, frequencies and weighted vectors from stored reviews."""

import math
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    inline,
    inline_outer,
    lit,
    size,
)

from starcast.functions.weighting import L1, L2, LOG_L2, drop_zero_entries, norm
from starcast.operators.joins import LookupTable
from starcast.operators.ngrams import explode_ngrams
from starcast.operators.ordering import quantized_sort_key, top_k
from starcast.operators.portions import Portions
from starcast.operators.vectors import Vectorizer, build_stored_vocabulary
from starcast.operators.vocabulary import (
    BAYES_TERMS,
    EXPORT_TERMS,
    TermCounts,
    fit_vocabulary,
    get_supported_terms,
    with_term_ids,
)
from starcast.plans import inputs
from starcast.sources.models import build_vocabulary_tables
from starcast.sources.tables import read_table
from starcast.sources.versions import VersionStore, publish_table
from starcast.staging import frees_staging, stage


def _read_training_documents(
    spark: SparkSession, source: str, *columns: str
) -> DataFrame:
    """Read the tokenized training reviews, including unrated ones."""
    documents = inputs.read_review_documents(spark, source, "split", *columns)
    return documents.filter(inputs.IS_TRAIN).drop("split")


def collocations(spark: SparkSession, source: str) -> DataFrame:
    """Find repeated bigram and trigram collocations by log-likelihood ratio."""
    settings = replace(BAYES_TERMS, max_ngram=3)
    return (
        TermCounts.of(inputs.read_review_documents(spark, source), settings)
        .candidates()
        .filter(col("llr") >= settings.min_llr)
        .select(
            col("term").alias("ngram"), "gram_size", "k11", "k12", "k21", "k22", "llr"
        )
    )


@frees_staging
def build_dictionary(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Assign IDs to the unigrams and bigrams that occur at least twice in the training reviews."""
    supported_terms = get_supported_terms(
        _read_training_documents(spark, source), EXPORT_TERMS
    )
    dictionary = with_term_ids(supported_terms.select("term", "occurrences"))
    return publish_table(
        dictionary.select("term", "term_id", "occurrences"), output, "dictionary"
    )


@frees_staging
def term_frequencies(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Count each dictionary term in each training review and write the count vectors."""
    documents = stage(_read_training_documents(spark, source))
    dictionary = with_term_ids(get_supported_terms(documents, EXPORT_TERMS))
    vectorizer = Vectorizer(
        dictionary.withColumn("idf", lit(1.0)), EXPORT_TERMS.max_ngram
    )
    vectors = vectorizer.vectors(documents, "term_id", "term", "tf")
    with VersionStore(spark, output).publish() as version:
        vectors = version.write_all(
            vectors=vectors.withColumnRenamed("doc_id", "review_id"),
            dictionary=dictionary,
        )["vectors"]
    return vectors.select("review_id", inline("features")).drop("term_id")


@frees_staging
def document_frequencies(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Compute each dictionary term's document frequency in the training reviews.

    ``n_docs`` is the number of training reviews that contain at least one dictionary term.
    """
    vocabulary = TermCounts.of(
        _read_training_documents(spark, source), EXPORT_TERMS
    ).vocabulary()
    return publish_table(
        vocabulary.select("term", "df", "n_docs"), output, "frequencies"
    )


def prune_by_df(spark: SparkSession, source: str) -> DataFrame:
    """Flag, per category, the terms whose document frequency is too high to be discriminative."""
    documents = _read_training_documents(spark, source, "category")
    vocabulary = TermCounts.of(documents, EXPORT_TERMS, ["category"]).vocabulary()
    return vocabulary.select("category", "term", "df", "n_docs", "kept")


@frees_staging
def tfidf_weights(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write the unnormalized TF-IDF vectors of the training reviews, as used by Naive Bayes."""
    documents = stage(_read_training_documents(spark, source))
    vocabulary = fit_vocabulary(documents, BAYES_TERMS)
    vectorizer = Vectorizer(vocabulary, BAYES_TERMS.max_ngram)
    vectors = vectorizer.vectors(documents, "term_id", "term", "tf", "df", "weight")
    with VersionStore(spark, output).publish() as version:
        vectors = version.write_all(
            vectors=vectors.withColumnRenamed("doc_id", "review_id"),
            **build_vocabulary_tables(vocabulary, BAYES_TERMS),
        )["vectors"]
    return vectors.select("review_id", inline("features")).drop("term_id")


def normalize_vectors(spark: SparkSession, source: str) -> DataFrame:
    """Apply L1, L2 and log-L2 normalization to every stored vector."""
    vector = col("features")
    weight = col("weight")
    points_with_norms = read_table(spark, source, "labelled_points").withColumns(
        {"l1": norm(vector, 1), "l2": norm(vector, 2)}
    )
    return points_with_norms.select(
        "point_id", "l1", "l2", inline(drop_zero_entries(vector))
    ).select(
        "point_id",
        "feature",
        L1.weight(weight, col("l1")).alias("l1"),
        L2.weight(weight, col("l2")).alias("l2"),
        LOG_L2.weight(weight, col("l2")).alias("log_l2"),
    )


def vectorize_unseen(
    spark: SparkSession, source: str, max_ngram: int = inputs.STORED_MAX_NGRAM
) -> DataFrame:
    """Vectorize every review with the stored dictionary and frequencies.

    Out-of-vocabulary terms are skipped. A review with no in-vocabulary terms produces one row
    with a null ``term_id``.
    """
    vocabulary = build_stored_vocabulary(
        read_table(spark, source, "saved_dictionary"),
        read_table(spark, source, "saved_frequencies"),
    )
    documents = inputs.read_review_documents(spark, source)
    vectors = Vectorizer(stage(vocabulary), max_ngram).vectors(
        documents, "term_id", "tf", "weight"
    )
    entries = vectors.select(col("doc_id").alias("review_id"), inline_outer("features"))
    return entries.fillna(0, ["tf", "weight"])


def dictionary_coverage(spark: SparkSession, source: str) -> DataFrame:
    """Count terms missing from the stored dictionary per category, to decide when to retrain."""
    dictionary = LookupTable(read_table(spark, source, "saved_dictionary"), ["term"])
    documents = inputs.read_review_documents(spark, source, "category")
    terms = explode_ngrams(documents, inputs.STORED_MAX_NGRAM, keep_documents=True)
    count_conditions = {
        "n_words": "gram_size = 1",
        "n_unknown_words": "gram_size = 1 AND term_id IS NULL",
        "n_pairs": "gram_size = 2",
        "n_unknown_pairs": "gram_size = 2 AND term_id IS NULL",
    }
    return (
        dictionary.join(terms, "left")
        .groupBy("doc_id", "category")
        .agg(
            *(
                count_if(expr(condition)).alias(name)
                for name, condition in count_conditions.items()
            ),
            count("term_id").alias("n_known"),
        )
        .groupBy("category")
        .agg(
            count("*").alias("n_reviews"),
            *(F.sum(name).alias(name) for name in count_conditions),
            count_if(col("n_known") == 0).alias("n_blind"),
        )
    )


@frees_staging
def business_top_terms(spark: SparkSession, source: str, top: int = 5) -> DataFrame:
    """Return the top terms for each business by total TF-IDF weight across its reviews.

    Reviews are partitioned by business, so terms are summed and ranked without another shuffle.
    Only skewed businesses, which exceed the average partition size, are partitioned by document
    instead and have their partial sums merged.
    """
    documents = stage(inputs.read_review_documents(spark, source, "business_id"))
    vocabulary = TermCounts.of(documents, EXPORT_TERMS).vocabulary()
    vectorizer = Vectorizer(vocabulary, EXPORT_TERMS.max_ngram)

    def rank_top_terms(reviews: DataFrame, partitioning: Portions) -> DataFrame:
        totals = (
            vectorizer.weights(reviews, partitioning)
            .groupBy("business_id", "term")
            .agg(F.sum("weight").alias("total"), count("*").alias("n_reviews"))
        )
        return top_k(
            totals,
            ["business_id"],
            [quantized_sort_key(col("total"), 6).desc(), "term"],
            top,
        )

    business_docs = documents.filter("business_id IS NOT NULL")
    business_partitioning = Portions.of(documents, "business_id")
    business_sizes = stage(
        business_docs.groupBy("business_id").agg(F.sum(size("words") + 1).alias("size"))
    )
    avg_partition_size = (
        business_sizes.agg(F.sum("size")).first()[0] or 1
    ) / business_partitioning.count
    skewed_businesses = business_sizes.filter(col("size") > avg_partition_size)
    n_skewed, skewed_size = skewed_businesses.selectExpr(
        "count(*)", "sum(size)"
    ).first()
    skewed_lookup = LookupTable(
        skewed_businesses, ["business_id"], col("size"), n_skewed
    )
    ranked = rank_top_terms(
        skewed_lookup.join(business_docs, "left_anti"), business_partitioning
    )
    if n_skewed:
        doc_partitioning = Portions(
            math.ceil(skewed_size / avg_partition_size), ["doc_id"]
        )
        ranked = ranked.unionByName(
            rank_top_terms(
                skewed_lookup.join(business_docs, "left_semi"), doc_partitioning
            )
        )
    return ranked.select("business_id", "place", "term", "total", "n_reviews")
