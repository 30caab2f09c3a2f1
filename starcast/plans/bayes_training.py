"""Jobs that train, save and evaluate Naive Bayes rating models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    col,
    collect_list,
    count,
    inline,
    size,
    struct,
)

from starcast.functions.errors import mse, rmse
from starcast.functions.lines import RATINGS, first_field
from starcast.functions.stemming import stem
from starcast.operators.analyzer import PLAIN
from starcast.operators.bayes import BayesModel, get_distinct_classes
from starcast.operators.ordering import quantized_sort_key, top_k
from starcast.operators.vocabulary import BAYES_TERMS, SINGLE_WORDS, TermSettings
from starcast.plans import inputs
from starcast.plans.rating_models import store_bayes_models
from starcast.sources.line_files import REJECT, LineSource
from starcast.sources.models import BayesTables, build_analyzer_tables
from starcast.sources.versions import VersionStore
from starcast.staging import frees_staging


@frees_staging
def bayes_rating_rmse(
    spark: SparkSession,
    source: LineSource,
    output: str | None = None,
    terms: TermSettings = BAYES_TERMS,
    scoring: str = "standard",
    alpha: float = 1.0,
    tokenizer: str = PLAIN,
    on_error: str = REJECT,
) -> DataFrame:
    """Train Naive Bayes on each category's training files and report its RMSE on the test files.

    Test lines are scored with the model reloaded from ``output``, so the metrics describe the
    saved model. ``scoring`` is ``standard`` or ``complement``; ``alpha`` is the smoothing
    parameter for both.
    """
    texts, rejected = inputs.review_lines(spark, source, on_error)
    analyzer = inputs.load_analyzer(spark, source, stemmed=True, tokenizer=tokenizer)
    documents = analyzer.words(texts)
    saved_tables = store_bayes_models(
        documents, rejected, analyzer, VersionStore(spark, output), terms
    )
    classifier = saved_tables.model().classifier(alpha, scoring=scoring)
    predictions = classifier.predict(documents.filter(inputs.IS_TEST), terms.max_ngram)
    return predictions.groupBy("category").agg(
        count("*").alias("n"), mse().alias("mse"), rmse().alias("rmse")
    )


@frees_staging
def bayes_rating_rmse_legacy(
    spark: SparkSession, source: LineSource, on_error: str = REJECT
) -> DataFrame:
    """Run the Naive Bayes job with legacy scoring behavior to measure its effect on RMSE.

    Each text is truncated at its first comma and stemmed as a single string. Test lines are
    scored on unigrams only, although the model includes bigrams. ``index_rmse`` is the error that
    results from treating the zero-based index of the predicted class as a rating.
    """
    texts, _ = inputs.review_lines(spark, source, on_error)
    truncated_texts = texts.withColumn("text", stem(first_field(col("text"))))
    documents = inputs.load_analyzer(spark, source).words(truncated_texts)
    model = BayesModel.fit(
        documents.filter(inputs.IS_TRAIN), BAYES_TERMS, ["category"], RATINGS
    )
    classifier = model.classifier()
    lower_class_scores = F.slice("standard", 1, classifier.best_slot("standard"))
    return (
        classifier.predict(documents.filter(inputs.IS_TEST), max_ngram=1)
        .groupBy("category")
        .agg(
            count("*").alias("n"),
            rmse().alias("rmse"),
            rmse(size(array_compact(lower_class_scores))).alias("index_rmse"),
        )
    )


@frees_staging
def bayes_train(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    terms: TermSettings = BAYES_TERMS,
) -> DataFrame:
    """Fit Naive Bayes on the rated training reviews, save it and return its log weights."""
    analyzer = inputs.load_analyzer(spark, source)
    texts = inputs.read_review_texts(spark, source, "split", "stars")
    fitted_tables = BayesTables.fit(
        analyzer.words(texts.filter(inputs.IS_TRAIN).filter(inputs.IS_RATED)), terms
    )
    with VersionStore(spark, output).publish() as version:
        saved_tables = fitted_tables.save(
            version, **build_analyzer_tables(analyzer, terms)
        )
    return saved_tables.model().class_weights()


def bayes_model_roundtrip(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Save the source's model to ``output``, replacing any previous model, and reload it."""
    store = VersionStore(spark, output)
    with store.publish() as version:
        BayesTables.read(spark, source).save(version)
    loaded = BayesTables.load(store.current())
    known_labels = loaded.label_index.filter(
        col("stars").isin(list(get_distinct_classes(loaded.label_index)))
    )
    label_entries = known_labels.agg(collect_list(struct("label_id", "stars"))).scalar()
    return (
        loaded.dictionary.join(loaded.frequencies, "term_id")
        .withColumn("index", label_entries)
        .select("*", inline("index"))
        .join(loaded.class_weights, ["term_id", "stars"], "left")
        .fillna(0.0, ["total"])
        .select("term_id", "stars", "label_id", "term", "df", "n_docs", "total")
    )


@frees_staging
def bayes_top_terms(spark: SparkSession, source: str, top: int = 20) -> DataFrame:
    """Return the most discriminative words for each category and rating.

    ``lift`` is the log ratio of a word's likelihood in one rating to that in all other ratings.
    """
    documents = inputs.read_review_documents(
        spark, source, "category", "split", "stars"
    )
    training = (
        documents.filter(inputs.IS_TRAIN)
        .filter(inputs.IS_RATED)
        .filter("category IS NOT NULL")
    )
    term_lifts = (
        BayesModel.fit(training, SINGLE_WORDS, ["category"])
        .class_weights()
        .filter(col("total") > 0)
        .withColumn("lift", col("standard_weight") + col("complement_weight"))
    )
    sort_order = [quantized_sort_key(col("lift"), 9).desc(), "term"]
    top_terms = top_k(term_lifts, ["category", "stars"], sort_order, top)
    return top_terms.select("category", "stars", "place", "term", "lift")
