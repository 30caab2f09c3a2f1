"""Jobs that turn review texts into tokens, stems and n-grams."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, explode, size, struct

from starcast.functions.stemming import stem, stem_words
from starcast.functions.text import matches, tokenize
from starcast.functions.word_boundaries import boundary_tokens
from starcast.operators.ngrams import explode_ngrams
from starcast.operators.rows import with_struct_fields
from starcast.operators.sketches import estimate_distinct, find_frequent_items
from starcast.plans import inputs
from starcast.sources.versions import publish_table

MAX_NGRAM = 3


def _size_and_joined_columns(column_name: str) -> list[Column]:
    """Return columns for a string array's size and its elements joined with spaces."""
    return [
        size(column_name).alias(f"n_{column_name}"),
        array_join(column_name, " ").alias(column_name),
    ]


def tokenize_corpus(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Split every review into lowercase tokens and write the tokenized documents."""
    tokens = inputs.reviews(spark, source).select(
        "review_id", tokenize(col("text")).alias("tokens")
    )
    return publish_table(tokens, output, "tokens").select(
        "review_id", *_size_and_joined_columns("tokens")
    )


def tokenize_word_boundaries(spark: SparkSession, source: str) -> DataFrame:
    """Split reviews at Unicode word boundaries to handle numbers, accents and unspaced scripts."""
    tokens = inputs.reviews(spark, source).withColumn(
        "tokens", boundary_tokens(col("text"))
    )
    return tokens.select("review_id", *_size_and_joined_columns("tokens"))


def remove_stop_words(spark: SparkSession, source: str) -> DataFrame:
    """Remove stop words from every review and count how many were removed."""
    tokens = struct(tokenize(col("text")).alias("words"))
    tokenized = with_struct_fields(inputs.reviews(spark, source), tokens).select(
        "review_id", size("words").alias("n_tokens"), "words"
    )
    n_words, words = _size_and_joined_columns("words")
    n_removed = (col("n_tokens") - size("words")).alias("n_removed")
    filtered = inputs.load_analyzer(spark, source).without_stop_words(tokenized)
    return filtered.select("review_id", n_words, n_removed, words)


def word_ngrams(spark: SparkSession, source: str) -> DataFrame:
    """List each review's unigrams, bigrams and trigrams with their starting word positions."""
    return explode_ngrams(
        inputs.read_review_documents(spark, source), MAX_NGRAM
    ).selectExpr("doc_id AS review_id", "gram_size", "start_word", "term AS ngram")


def stem_vocabulary(spark: SparkSession, source: str) -> DataFrame:
    """Map every distinct word in the reviews to its stem, with no limit on word length."""
    words = explode(matches(col("text"))).alias("word")
    vocabulary = inputs.reviews(spark, source).select(words).distinct()
    return vocabulary.withColumn("stem", stem(col("word")))


def stem_corpus(spark: SparkSession, source: str) -> DataFrame:
    """Stem every review word by word and, for comparison, as a single string."""
    texts = inputs.reviews(spark, source).select(
        "review_id", stem(col("text")).alias("whole_stem"), "text"
    )
    documents = inputs.load_analyzer(spark, source).words(texts)
    stemmed = documents.withColumn("stems", stem_words(col("words")))
    return stemmed.select("review_id", *_size_and_joined_columns("stems"), "whole_stem")


def approx_vocabulary_size(spark: SparkSession, source: str) -> DataFrame:
    """Estimate distinct unigram, bigram and trigram counts per category, for dictionary sizing."""
    terms = explode_ngrams(
        inputs.read_review_documents(spark, source, "category"), MAX_NGRAM
    )
    return estimate_distinct(terms, ["category", "gram_size"], "term")


def approx_frequent_ngrams(spark: SparkSession, source: str) -> DataFrame:
    """Find pruning candidates: n-grams with at least 0.1% of the occurrences of their gram size."""
    terms = explode_ngrams(inputs.read_review_documents(spark, source), MAX_NGRAM)
    return find_frequent_items(
        terms, ["gram_size"], "term", min_share=0.001
    ).selectExpr("term AS ngram", "gram_size", "total AS size_total", "count_estimate")
