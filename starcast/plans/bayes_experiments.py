"""Experiments that compare Naive Bayes settings by their error on held-out reviews.

All variants in an experiment share one counting pass over the training data and one scoring pass.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_remove,
    avg,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    map_from_arrays,
    pmod,
    when,
)

from starcast.functions.errors import rmse
from starcast.functions.stemming import stem_words
from starcast.functions.weighting import L2, LOG_L2, drop_zero_entries, norm
from starcast.operators.bayes import SCORING_METHODS, BayesModel, get_distinct_classes
from starcast.operators.ngrams import DOCUMENT_SENTINEL
from starcast.operators.rows import collect_distinct_values, explode_variants
from starcast.operators.vocabulary import (
    BAYES_TERMS,
    SINGLE_WORDS,
    TermCounts,
    TermSettings,
    with_idf,
)
from starcast.plans import inputs
from starcast.sources.tables import ENTRY_TYPE
from starcast.staging import frees_staging, stage

ALPHAS = (0.25, 1.0, 4.0, 16.0)
MIN_SUPPORTS = (2, 5, 20)
MIN_LLRS = (0, 1, 50)
NGRAM_SIZES = (1, 2, 3)

# Timestamps span the years 1 to 9999.
MAX_YEARS = 9999


def _load_rated_documents(spark: SparkSession, source: str, *columns: str) -> DataFrame:
    return inputs.read_review_documents(
        spark, source, "split", "stars", *columns
    ).filter(inputs.IS_RATED)


def _summarize_predictions(predictions: DataFrame, *by: str) -> DataFrame:
    """Return each variant's ``n_terms``, ``n_train``, prediction count ``n`` and ``rmse``."""
    return predictions.groupBy(*by).agg(
        F.max("vocabulary_size").alias("n_terms"),
        F.max("n_train").alias("n_train"),
        count("*").alias("n"),
        rmse().alias("rmse"),
    )


@frees_staging
def stemming_comparison(spark: SparkSession, source: str) -> DataFrame:
    """Measure the effect of stemming on vocabulary size and RMSE."""
    unstemmed = _load_rated_documents(spark, source).withColumn("stemmed", lit(False))
    stemmed = unstemmed.withColumns(
        {"words": stem_words(col("words")), "stemmed": lit(True)}
    )
    documents = unstemmed.union(stemmed)
    model = BayesModel.fit(documents.filter(inputs.IS_TRAIN), BAYES_TERMS, ["stemmed"])
    predictions = model.classifier().predict(
        documents.filter(inputs.IS_TEST), BAYES_TERMS.max_ngram
    )
    return _summarize_predictions(predictions, "stemmed").drop("n_train")


@frees_staging
def ngram_order_comparison(spark: SparkSession, source: str) -> DataFrame:
    """Compare vocabulary size and RMSE for maximum n-gram sizes of 1, 2 and 3.

    A term's weight does not depend on which longer terms are present, so the lower-order models
    are derived by filtering the highest-order one.
    """
    documents = _load_rated_documents(spark, source)
    settings = TermSettings(max_ngram=max(NGRAM_SIZES), min_llr=BAYES_TERMS.min_llr)
    models = BayesModel.fit(documents.filter(inputs.IS_TRAIN), settings).variants(
        keep=col("gram_size") <= col("max_size"), max_size=NGRAM_SIZES
    )
    classifier = models.classifier(match_on=[])
    predictions = classifier.predict(
        documents.filter(inputs.IS_TEST), settings.max_ngram
    )
    return _summarize_predictions(predictions, "max_size").drop("n_train")


@frees_staging
def bayes_smoothing_sweep(
    spark: SparkSession, source: str, alphas: Sequence[float] = ALPHAS
) -> DataFrame:
    """Report the RMSE for each smoothing parameter in ``alphas``."""
    documents = _load_rated_documents(spark, source)
    models = BayesModel.fit(documents.filter(inputs.IS_TRAIN), BAYES_TERMS).variants(
        alpha=alphas
    )
    classifier = models.classifier(alpha="alpha", match_on=[])
    predictions = classifier.predict(
        documents.filter(inputs.IS_TEST), BAYES_TERMS.max_ngram
    )
    return _summarize_predictions(predictions, "alpha").drop("n_terms", "n_train")


@frees_staging
def term_pruning_sweep(spark: SparkSession, source: str) -> DataFrame:
    """Report vocabulary size and RMSE over a grid of ``min_support`` and ``min_llr`` values."""
    documents = _load_rated_documents(spark, source)
    train_docs = documents.filter(inputs.IS_TRAIN)
    counts = TermCounts.of(
        train_docs, BAYES_TERMS, classes=get_distinct_classes(train_docs)
    )
    grid = {"min_support": MIN_SUPPORTS, "min_llr": MIN_LLRS}
    candidates = counts.candidates(MIN_SUPPORTS).drop(
        "k11", "k12", "k21", "k22", "size_totals"
    )
    n_docs = map_from_arrays(lit(list(MIN_SUPPORTS)), "n_covered")[col("min_support")]
    terms = (
        explode_variants(stage(candidates), **grid)
        .filter("occurrences >= min_support AND (gram_size = 1 OR llr >= min_llr)")
        .select(*grid, "term", "df", "root_tf", n_docs.alias("n_docs"))
    )
    models = BayesModel.from_counts(counts, with_idf(terms, BAYES_TERMS), **grid)
    classifier = models.classifier(match_on=[])
    predictions = classifier.predict(
        documents.filter(inputs.IS_TEST), BAYES_TERMS.max_ngram
    )
    return _summarize_predictions(predictions, *grid).drop("n_train")


@frees_staging
def category_transfer_rmse(spark: SparkSession, source: str) -> DataFrame:
    """Train one model per business category and report its RMSE on every category."""
    documents = _load_rated_documents(spark, source, "category").filter(
        "category IS NOT NULL"
    )
    train_docs = documents.filter(inputs.IS_TRAIN).withColumnRenamed(
        "category", "train_category"
    )
    test_docs = documents.filter(inputs.IS_TEST).withColumnRenamed(
        "category", "test_category"
    )
    models = BayesModel.fit(train_docs, SINGLE_WORDS, ["train_category"])
    predictions = models.classifier(match_on=[]).predict(
        test_docs, SINGLE_WORDS.max_ngram
    )
    return _summarize_predictions(predictions, "train_category", "test_category").drop(
        "n_terms", "n_train"
    )


@frees_staging
def bayes_cross_validation(
    spark: SparkSession, source: str, folds: int = 5
) -> DataFrame:
    """Report the RMSE of each cross-validation fold, refitting the vocabulary per fold."""
    documents = _load_rated_documents(spark, source).filter(inputs.IS_TRAIN)
    documents = documents.withColumn("fold", pmod("doc_id", lit(folds)).cast("int"))
    other_folds = array_remove(lit(list(range(folds))), col("fold"))
    return _score_folds(documents, "fold", other_folds).drop("n_train")


@frees_staging
def bayes_yearly_backtest(spark: SparkSession, source: str) -> DataFrame:
    """Report each year's RMSE for a model trained on all earlier years."""
    documents = (
        _load_rated_documents(spark, source, "posted_at")
        .filter("posted_at IS NOT NULL")
        .select("doc_id", "stars", F.year("posted_at").alias("test_year"), "words")
    )
    years = lit(list(collect_distinct_values(documents, "test_year", MAX_YEARS))).cast(
        "array<int>"
    )
    later_years = F.filter(years, lambda year: year > col("test_year"))
    return _score_folds(documents, "test_year", later_years).drop("n_terms")


def _score_folds(
    documents: DataFrame, fold_col: str, target_folds: Column
) -> DataFrame:
    """Evaluate each fold with a model trained on the folds whose ``target_folds`` array lists it.

    Terms are counted once per fold, and those counts are summed to form each training set.
    """
    counts = TermCounts.of(
        documents,
        BAYES_TERMS,
        [fold_col],
        get_distinct_classes(documents),
        pools=target_folds,
    )
    models = BayesModel.from_counts(counts, stage(counts.vocabulary()))
    return _summarize_predictions(
        models.classifier().predict(documents, BAYES_TERMS.max_ngram), fold_col
    )


@frees_staging
def bayes_scoring_comparison(spark: SparkSession, source: str) -> DataFrame:
    """Compare standard and complement scoring on raw, L2 and log-L2 vectors."""
    points = inputs.labelled_points(spark, source).withColumnRenamed("label", "stars")
    points = points.filter(inputs.IS_RATED)
    entries = _explode_features_by_norm(points)
    classes = get_distinct_classes(points.filter(inputs.IS_TRAIN))
    classifier = BayesModel.fit_weights(
        entries.filter(inputs.IS_TRAIN), classes, ["norm"]
    ).classifier()
    return (
        explode_variants(
            classifier.predict_weights(entries.filter(inputs.IS_TEST)),
            scoring=SCORING_METHODS,
        )
        .withColumn("scores", expr("if(scoring = 'standard', standard, complement)"))
        .withColumn("predicted", classifier.class_at(classifier.best_slot("scores")))
        .groupBy("norm", "scoring")
        .agg(
            count("*").alias("n"),
            rmse().alias("rmse"),
            avg((col("predicted") == col("stars")).cast("double")).alias("accuracy"),
        )
    )


def _explode_features_by_norm(points: DataFrame) -> DataFrame:
    """Explode points into ``term`` and ``weight`` rows per ``norm``, using feature ids as terms."""
    raw_weight = col("entry.weight")
    l2_norm = col("length")
    weights = {
        "none": raw_weight,
        "l2": L2.weight(raw_weight, l2_norm),
        "log_l2": LOG_L2.weight(raw_weight, l2_norm),
    }
    weight_cases = (when(col("norm") == name, value) for name, value in weights.items())
    entries = points.withColumn("length", norm(col("features"), 2)).withColumn(
        "entry",
        explode(
            array_append(drop_zero_entries(col("features")), lit(None).cast(ENTRY_TYPE))
        ),
    )
    return explode_variants(entries, norm=weights).select(
        "point_id",
        "split",
        "stars",
        "norm",
        coalesce(col("entry.feature").cast("string"), lit(DOCUMENT_SENTINEL)).alias(
            "term"
        ),
        coalesce(*weight_cases, lit(1.0)).alias("weight"),
    )
