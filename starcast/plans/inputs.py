"""Shared input loaders that return data in the schemas the operators expect.

``model_path`` is the output location of a training job. If it is ``None``, the model is read from
the source's ``saved_*`` tables.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from starcast.functions.text import ENGLISH_STOP_WORDS
from starcast.operators.analyzer import PLAIN, Analyzer
from starcast.operators.bayes import BayesClassifier
from starcast.operators.rows import ensure_parallelism
from starcast.sources.libsvm import split_valid_and_rejected_lines
from starcast.sources.line_files import (
    REJECT,
    LineSource,
    read_lines,
    get_rejected_lines,
)
from starcast.sources.models import BayesTables, read_analyzer_config
from starcast.sources.review_files import accepted_reviews, parse_review_lines
from starcast.sources.tables import conform_to_schema, has_table, read_table
from starcast.sources.versions import VersionStore

IS_TRAIN = "split = 'train'"
IS_TEST = "split = 'test'"
IS_RATED = "stars IS NOT NULL"

# The saved_dictionary table contains unstemmed unigrams and bigrams.
STORED_MAX_NGRAM = 2


def load_analyzer(
    spark: SparkSession,
    source: LineSource,
    stemmed: bool = False,
    tokenizer: str = PLAIN,
) -> Analyzer:
    """Build an analyzer from the source's ``stop_words`` table, defaulting to the English list."""
    if isinstance(source, str) and has_table(spark, source, "stop_words"):
        return Analyzer(read_table(spark, source, "stop_words"), stemmed, tokenizer)
    default_stop_words = spark.tvf.explode(lit(ENGLISH_STOP_WORDS)).toDF("word")
    return Analyzer(default_stop_words, stemmed, tokenizer)


def reviews(spark: SparkSession, source: str) -> DataFrame:
    """Read the ``reviews`` table, partitioned so that text processing uses all cores."""
    return ensure_parallelism(read_table(spark, source, "reviews"))


def read_review_texts(spark: SparkSession, source: str, *columns: str) -> DataFrame:
    """Read the stored reviews as ``doc_id``, ``text`` and the given columns."""
    return reviews(spark, source).selectExpr("review_id AS doc_id", *columns, "text")


def read_review_documents(spark: SparkSession, source: str, *columns: str) -> DataFrame:
    """Read the stored reviews as ``doc_id``, unstemmed ``words`` and the given columns."""
    return load_analyzer(spark, source).words(
        read_review_texts(spark, source, *columns)
    )


def review_lines(
    spark: SparkSession, source: LineSource, on_error: str = REJECT
) -> tuple[DataFrame, DataFrame]:
    """Return the valid review lines as texts keyed by ``doc_id``, and the rejected lines."""
    lines = read_lines(spark, source, "review_lines")
    texts = accepted_reviews(lines).withColumnRenamed("line_id", "doc_id")
    return texts, get_rejected_lines(parse_review_lines(lines), on_error)


def vector_lines(
    spark: SparkSession, source: LineSource, on_error: str = REJECT
) -> tuple[DataFrame, DataFrame]:
    """Return the valid LIBSVM lines as labelled points, and the rejected lines."""
    return split_valid_and_rejected_lines(
        read_lines(spark, source, "vector_lines"), on_error
    )


def labelled_points(spark: SparkSession, source: str) -> DataFrame:
    return ensure_parallelism(read_table(spark, source, "labelled_points"))


def read_tree_nodes(
    spark: SparkSession, source: str, model_type: str, model_path: str | None
) -> DataFrame:
    """Read the nodes of the stored ``tree`` or ``forest`` in the ``saved_tree_nodes`` schema."""
    if model_path is None:
        return read_table(spark, source, "saved_tree_nodes").filter(
            col("model") == model_type
        )
    nodes = VersionStore(spark, model_path).current().read("nodes")
    if "category" in nodes.columns:
        raise ValueError(
            f"{model_path} holds one {model_type} per category, but a single one is needed"
        )
    return conform_to_schema(
        nodes.withColumn("model", lit(model_type)), "saved_tree_nodes"
    )


@dataclass(frozen=True)
class StoredBayes:
    """A stored Naive Bayes model, loaded once and reused for scoring.

    ``keys`` are the grouping columns that select a text's model when there is one per group.
    """

    analyzer: Analyzer
    max_ngram: int
    classifier: BayesClassifier
    keys: tuple[str, ...]

    @classmethod
    def load(
        cls, spark: SparkSession, source: LineSource, model_path: str | None
    ) -> "StoredBayes":
        if model_path is None:
            tables = BayesTables.read(spark, source)
            analyzer_config = load_analyzer(spark, source), STORED_MAX_NGRAM
        else:
            version = VersionStore(spark, model_path).current()
            tables = BayesTables.load(version)
            analyzer_config = read_analyzer_config(version)
        bayes_model = tables.model()
        return cls(*analyzer_config, bayes_model.classifier(), bayes_model.by)

    def documents(self, texts: DataFrame, id_cols: list[str]) -> DataFrame:
        """Tokenize ``texts``, returning ``id_cols``, the model's keys and ``words``.

        ``id_cols`` must uniquely identify a text.
        """
        return self.analyzer.words(
            texts.select(*dict.fromkeys([*id_cols, *self.keys]), "text")
        )

    def score(self, texts: DataFrame, id_cols: list[str]) -> DataFrame:
        """Return ``id_cols`` and the prediction for every text, or null if no model matches."""
        may_lack_model = bool(self.keys) or not self.classifier.classes
        documents = self.documents(texts, id_cols)
        return self.classifier.predict(
            documents, self.max_ngram, keep_all=may_lack_model
        )
