"""Save and load vocabularies and Naive Bayes models as plain tables."""

from collections.abc import Sequence
from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    greatest,
    inline,
    lit,
    posexplode,
    sort_array,
)

from starcast.functions.weighting import inverse_document_frequency
from starcast.operators.analyzer import PLAIN, Analyzer
from starcast.operators.bayes import BayesModel, get_distinct_classes, sum_by_class
from starcast.operators.joins import null_safe_join
from starcast.operators.rows import create_single_row_df
from starcast.operators.vectors import build_stored_vocabulary
from starcast.operators.vocabulary import TermCounts, TermSettings, with_term_ids
from starcast.sources.tables import read_table
from starcast.sources.versions import Version
from starcast.staging import stage


def build_vocabulary_tables(
    vocabulary: DataFrame, settings: TermSettings, group_cols: Sequence[str] = ()
) -> dict[str, DataFrame]:
    """Build the ``dictionary`` and ``frequencies`` tables from a vocabulary with term IDs.

    Terms pruned as too common stay in the dictionary but have no frequency, and so no weight.
    """
    doc_freq = greatest("df", lit(settings.min_df)).alias("df")
    return {
        "dictionary": vocabulary.select(*group_cols, "term", "term_id"),
        "frequencies": vocabulary.filter("kept").select(
            *group_cols, "term_id", doc_freq, "n_docs"
        ),
    }


def read_vocabulary(version: Version) -> DataFrame:
    """Read a stored vocabulary for a ``Vectorizer``; pruned terms count as in every document."""
    terms = version.read("dictionary").join(
        version.read("frequencies"), "term_id", "left"
    )
    idf = inverse_document_frequency(col("df"), col("n_docs"))
    return stage(terms.withColumn("idf", idf).fillna(2**62, ["df"]))


def build_analyzer_tables(
    analyzer: Analyzer, settings: TermSettings
) -> dict[str, DataFrame]:
    """Build the analyzer config tables saved with a model, so inference matches training."""
    spark = analyzer.stop_words.sparkSession
    config = analyzer.stemmed, settings.max_ngram, analyzer.tokenizer
    return {
        "stop_words": analyzer.stop_words,
        "analysis": create_single_row_df(
            spark, config, "stemmed boolean, max_ngram int, tokenizer string"
        ),
    }


def read_analyzer_config(version: Version) -> tuple[Analyzer, int]:
    """Return the analyzer and ``max_ngram`` that a stored model was trained with."""
    config = version.read("analysis").first().asDict()
    tokenizer = config.get("tokenizer", PLAIN)
    return (
        Analyzer(version.read("stop_words"), config["stemmed"], tokenizer),
        config["max_ngram"],
    )


def label_index(labels: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Map each model's distinct ``stars`` to a zero-based ``label_id``, in ascending order."""
    grouped_labels = labels.select(*group_cols, "stars").distinct().groupBy(*group_cols)
    return grouped_labels.agg(
        sort_array(collect_list("stars")).alias("classes")
    ).select(*group_cols, posexplode("classes").alias("label_id", "stars"))


@dataclass(frozen=True)
class BayesTables:
    """The persisted tables of one Naive Bayes model, or one per group if they have group keys."""

    dictionary: DataFrame
    frequencies: DataFrame
    label_index: DataFrame
    class_weights: DataFrame

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        settings: TermSettings,
        group_cols: Sequence[str] = (),
        classes: Sequence[int] = (),
    ) -> "BayesTables":
        """Train like ``BayesModel.fit`` and assign term IDs."""
        counts = TermCounts.of(
            documents,
            settings,
            group_cols,
            sorted(classes) or get_distinct_classes(documents),
        )
        vocabulary = with_term_ids(counts.vocabulary(), group_cols)
        class_weights = (
            vocabulary.filter("kept")
            .select(*group_cols, "term_id", "idf", inline(counts.by_class("root_tf")))
            .filter(col("root_tf") > 0)
            .select(
                *group_cols,
                "term_id",
                "stars",
                (col("root_tf") * col("idf")).alias("total"),
            )
        )
        return cls(
            **build_vocabulary_tables(vocabulary, settings, group_cols),
            label_index=label_index(counts.class_sizes(), group_cols),
            class_weights=class_weights,
        )

    @classmethod
    def read(cls, spark: SparkSession, source: str) -> "BayesTables":
        """Read the model from the ``saved_*`` tables in a source directory."""
        class_weights = read_table(spark, source, "saved_class_weights")
        return cls(
            read_table(spark, source, "saved_dictionary"),
            read_table(spark, source, "saved_frequencies"),
            label_index(class_weights),
            class_weights,
        )

    @classmethod
    def load(cls, version: Version) -> "BayesTables":
        return cls(*(version.read(field.name) for field in fields(cls)))

    def save(self, version: Version, **others: DataFrame) -> "BayesTables":
        """Write the four model tables and any ``others``, and return the reloaded model."""
        written = version.write_all(**vars(self), **others)
        return BayesTables(*(written[field.name] for field in fields(self)))

    def model(self) -> BayesModel:
        """Build a ``BayesModel`` for scoring.

        Every term with a class weight contributes to the class totals, even if it is out of
        vocabulary. An in-vocabulary term with no class weight is scored as unseen in all classes.
        """
        group_cols = tuple(self.label_index.drop("stars", "label_id").columns)
        classes = get_distinct_classes(self.label_index)
        totals = sum_by_class("total", classes).alias("totals")
        weights = self.class_weights.groupBy(*group_cols, "term_id").agg(totals)
        vocabulary = build_stored_vocabulary(
            self.dictionary, self.frequencies, group_cols
        )
        terms = null_safe_join(
            vocabulary, weights, [*group_cols, "term_id"], "full"
        ).drop("term_id", "n_docs")
        labels = self.label_index.select(
            *group_cols, "stars", lit(None).cast("bigint").alias("n_train")
        )
        pruned_terms = null_safe_join(
            self.dictionary, self.frequencies, [*group_cols, "term_id"], "left_anti"
        )
        return BayesModel(stage(terms), labels, classes, group_cols, pruned_terms)
