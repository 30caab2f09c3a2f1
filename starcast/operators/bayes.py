"""Multinomial Naive Bayes on term weights, standard and complement (Rennie et al. 2003).

A model is a DataFrame with one row per term and one array element per class, so it scales with
the vocabulary and is never collected to a single machine. Models with different ``by`` keys
share these DataFrames and are fitted and applied together. No class prior is used.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    arrays_zip,
    col,
    expr,
    get,
    greatest,
    inline,
    lit,
    nullif,
    posexplode,
    struct,
)

from starcast.functions.arrays import typed_array, double_array
from starcast.functions.weighting import tfidf
from starcast.operators.joins import LookupTable, GroupStats
from starcast.operators.ngrams import DOCUMENT_SENTINEL, IS_TERM, build_postings
from starcast.operators.portions import Portions
from starcast.operators.rows import (
    collect_distinct_values,
    explode_variants,
    with_struct_fields,
)
from starcast.operators.vocabulary import TermCounts, TermSettings
from starcast.staging import stage

SCORING_METHODS = ("standard", "complement")
TIE_TOLERANCE = 1e-9

# A label column with more distinct values than this is considered continuous and is rejected.
MAX_CLASSES = 200


def get_distinct_classes(df: DataFrame) -> tuple:
    """Return the distinct ``stars`` values in ascending order."""
    return collect_distinct_values(df, "stars", MAX_CLASSES)


def sum_by_class(column: str, classes: tuple) -> Column:
    """Aggregate ``column`` into an array with one sum per ``stars`` value in ``classes``."""
    return double_array(f"sum(if(stars = {stars}, {column}, 0))" for stars in classes)


@dataclass(frozen=True)
class BayesModel:
    """Sufficient statistics for computing Naive Bayes weights.

    ``terms`` has ``by``, ``term``, ``df``, ``idf`` and ``totals``, the term's summed weight in
    each of ``classes``; ``totals`` is null for a term that occurs in no training document.
    ``labels`` has one row per model and observed class: ``by``, ``stars`` and ``n_train``.
    ``pruned`` has the terms that were excluded for being too frequent.
    """

    terms: DataFrame
    labels: DataFrame
    classes: tuple
    by: tuple[str, ...] = ()
    pruned: DataFrame | None = None

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        settings: TermSettings,
        by: Sequence[str] = (),
        classes: Sequence[int] = (),
    ) -> "BayesModel":
        """Select a vocabulary and sum TF-IDF weights by class in one pass over the documents.

        Pass the possible ``stars`` values as ``classes``, if known, to avoid an extra scan.
        """
        counts = TermCounts.of(
            documents, settings, by, sorted(classes) or get_distinct_classes(documents)
        )
        return cls.from_counts(counts, stage(counts.vocabulary()))

    @classmethod
    def from_counts(
        cls, counts: TermCounts, vocabulary: DataFrame, **variants: Sequence
    ) -> "BayesModel":
        """Build a model from term counts, applying the per-term ``idf`` after aggregation.

        ``vocabulary`` must be cheap to scan. ``variants`` maps its extra keys to their values.
        """
        totals = double_array(f"root_tf[{i}] * idf" for i in range(len(counts.classes)))
        terms = (
            vocabulary.filter("kept")
            .withColumn("totals", totals)
            .drop("root_tf", "kept")
        )
        labels = explode_variants(counts.class_sizes(), **variants)
        pruned = vocabulary.filter("NOT kept")
        return cls(terms, labels, counts.classes, (*counts.by, *variants), pruned)

    @classmethod
    def fit_weights(
        cls, term_weights: DataFrame, classes: tuple, by: Sequence[str]
    ) -> "BayesModel":
        """Fit on precomputed ``term`` and ``weight`` rows.

        Each document must have a ``DOCUMENT_SENTINEL`` row with weight 1.
        """
        totals = sum_by_class("weight", classes).alias("totals")
        sums = stage(
            term_weights.groupBy(*by, "term").agg(F.count("*").alias("df"), totals)
        )
        class_sizes = arrays_zip(
            double_array(classes).alias("stars"),
            col("totals").cast("array<bigint>").alias("n_train"),
        )
        is_term = expr(IS_TERM)
        labels = (
            sums.filter(~is_term)
            .select(*by, inline(class_sizes))
            .filter(col("n_train") > 0)
        )
        return cls(
            sums.filter(is_term).withColumn("idf", lit(1.0)), labels, classes, tuple(by)
        )

    def variants(
        self, keep: Column | None = None, **param_grid: Sequence
    ) -> "BayesModel":
        """Expand to one model per parameter combination, filtering its terms by ``keep``."""
        terms = explode_variants(self.terms, **param_grid)
        return replace(
            self,
            terms=terms if keep is None else terms.filter(keep),
            labels=explode_variants(self.labels, **param_grid),
            by=(*self.by, *param_grid),
            pruned=self.pruned and explode_variants(self.pruned, **param_grid),
        )

    def log_weights(self, alpha: float | str = 1.0) -> DataFrame:
        """Return ``terms`` with ``standard`` and ``complement`` log weights, smoothed by ``alpha``.

        ``alpha`` is a number or the name of a key column. Array elements are null for classes
        that a model has not seen. Every row also has its model's ``vocabulary_size`` and
        ``n_train``, and each model has a ``DOCUMENT_SENTINEL`` row whose weights are 0 and whose
        ``df`` marks it as the hottest join key.
        """
        class_indices = range(len(self.classes))
        totals = [f"coalesce(totals[{i}], 0)" for i in class_indices]
        term_total = expr(" + ".join(["0", *totals])).alias("term_total")
        totals_struct = struct(double_array(totals).alias("filled"), term_total)
        terms = with_struct_fields(
            self._summary.attach_to(self.terms.filter("term IS NOT NULL")),
            totals_struct,
        )

        def log_prob_sql(count: str, total: str) -> str:
            return f"ln(({count} + double({alpha})) / ({total} + double({alpha}) * vocabulary_size))"

        standard = double_array(
            log_prob_sql(f"filled[{i}]", f"class_totals[{i}]") for i in class_indices
        )
        complement = double_array(
            "-"
            + log_prob_sql(
                f"term_total - filled[{i}]", f"grand_total - class_totals[{i}]"
            )
            for i in class_indices
        )
        terms = terms.withColumns({"standard": standard, "complement": complement})
        zeros = double_array(f"0 * class_totals[{i}]" for i in class_indices)
        sentinel_rows = self._summary.table.filter(
            "array_max(class_totals) IS NOT NULL"
        ).withColumns(
            {"term": lit(DOCUMENT_SENTINEL), "df": col("n_postings"), "idf": lit(1.0)}
            | dict.fromkeys(SCORING_METHODS, zeros)
        )
        return terms.unionByName(sentinel_rows, allowMissingColumns=True)

    @cached_property
    def _summary(self) -> GroupStats:
        """Per-model counts and weight totals, both per observed class and overall."""
        sums = [f"coalesce(sum(totals[{i}]), 0)" for i in range(len(self.classes))]
        class_totals = double_array(
            f"if(bool_or(stars = {stars}), {total}, NULL)"
            for stars, total in zip(self.classes, sums)
        )
        stats = (
            self.terms.select(*self.by, "df", "totals")
            .unionByName(self.labels, allowMissingColumns=True)
            .groupBy(*self.by)
            .agg(
                F.count("*").alias("n_rows"),
                F.count("totals").alias("vocabulary_size"),
                F.sum("n_train").alias("n_train"),
                F.sum("df").alias("n_postings"),
                class_totals.alias("class_totals"),
                expr(" + ".join(["0", *sums])).alias("grand_total"),
            )
        )
        return GroupStats(stats, self.by)

    def class_weights(self) -> DataFrame:
        """Return the log weights in long format: one row per model, observed class and term."""
        classes = typed_array(self.class_type, self.classes)
        return (
            self.log_weights()
            .filter(IS_TERM)
            .select("*", posexplode(classes).alias("slot", "stars"))
            .filter("class_totals[slot] IS NOT NULL")
            .selectExpr(
                *self.by,
                "stars",
                "term",
                "size(array_compact(slice(class_totals, 1, slot))) AS label_id",
                "filled[slot] AS total",
                "standard[slot] AS standard_weight",
                "complement[slot] AS complement_weight",
            )
        )

    @property
    def class_type(self) -> str:
        return self.labels.schema["stars"].dataType.simpleString()

    def classifier(
        self,
        alpha: float | str = 1.0,
        match_on: Sequence[str] | None = None,
        scoring: str = "standard",
    ) -> "BayesClassifier":
        """Build a classifier that predicts using one of ``SCORING_METHODS``.

        A document is scored by every model that matches it on the join keys ``match_on``. The
        default is all keys, which selects one model per document.
        """
        if scoring not in SCORING_METHODS:
            raise ValueError(f"scoring must be one of {SCORING_METHODS}")
        if not isinstance(alpha, str) and alpha <= 0:
            raise ValueError("alpha must be positive")
        join_keys = self.by if match_on is None else tuple(match_on)
        weights = self.log_weights(alpha).select(
            *self.by,
            "term",
            "df",
            "idf",
            "vocabulary_size",
            "n_train",
            *SCORING_METHODS,
        )
        n_rows = self._summary.total("n_rows")
        return BayesClassifier(
            LookupTable(
                weights, [*join_keys, "term"], col("df"), n_rows, absent=self.pruned
            ),
            self.classes,
            self.class_type,
            tuple(key for key in self.by if key not in join_keys),
            scoring,
        )


@dataclass(frozen=True)
class BayesClassifier:
    """Scores documents by joining their terms to log weights and summing per document."""

    weights: LookupTable
    classes: tuple
    class_type: str
    model_keys: tuple[str, ...]
    scoring: str

    def weighted_terms(
        self, documents: DataFrame, max_ngram: int, partitioning: Portions | None = None
    ) -> DataFrame:
        """Return each document's in-vocabulary terms with their ``weight`` and log weights.

        The ``DOCUMENT_SENTINEL`` row is included. If ``partitioning`` is given, the result is
        partitioned accordingly, ready to be ranked within the partition keys.
        """
        source = self.weights.shared(documents)
        partitioned = partitioning.deal(source) if partitioning else source
        postings = build_postings(partitioned, max_ngram, keep_documents=True)
        matches = self.weights.join(postings, portions=partitioning)
        return matches.withColumn("weight", tfidf(col("tf"), col("idf")))

    def predict(
        self, documents: DataFrame, max_ngram: int, keep_all: bool = False
    ) -> DataFrame:
        """Return one row per document and model, with ``words`` replaced by prediction columns.

        These are the score arrays ``standard`` and ``complement``, the ``predicted`` class,
        ``n_terms`` (distinct known terms) and the model's ``vocabulary_size`` and ``n_train``.
        With ``keep_all``, documents with no matching model are kept with a null prediction.
        """
        metadata = documents.drop("words")
        weighted = self.weighted_terms(documents, max_ngram)
        if keep_all:
            weighted = weighted.unionByName(metadata, allowMissingColumns=True)
        return self._sum_scores(weighted, metadata.columns)

    def predict_weights(self, term_weights: DataFrame) -> DataFrame:
        """Like ``predict``, but for precomputed weights as in ``BayesModel.fit_weights``."""
        document_cols = term_weights.drop("term", "weight").columns
        return self._sum_scores(self.weights.join(term_weights), document_cols)

    def best_slot(self, scores_col: str) -> Column:
        """Return the argmax of an array column, breaking ties by the lowest index."""
        threshold = f"array_max({scores_col}) - {TIE_TOLERANCE}"
        class_indices = range(len(self.classes))
        is_max = typed_array(
            "boolean", (f"{scores_col}[{i}] >= {threshold}" for i in class_indices)
        )
        return nullif(array_position(is_max, True), lit(0)).cast("int") - 1

    def class_at(self, index: Column) -> Column:
        return get(typed_array(self.class_type, self.classes), index)

    def _sum_scores(
        self, weighted: DataFrame, document_cols: Sequence[str]
    ) -> DataFrame:
        class_indices = range(len(self.classes))
        scores = weighted.groupBy(*document_cols, *self.model_keys).agg(
            *(
                double_array(
                    f"sum(weight * {method}[{i}])" for i in class_indices
                ).alias(method)
                for method in SCORING_METHODS
            ),
            greatest(F.count("weight") - 1, lit(0)).cast("int").alias("n_terms"),
            F.max("vocabulary_size").alias("vocabulary_size"),
            F.max("n_train").alias("n_train"),
        )
        return scores.withColumn(
            "predicted", self.class_at(self.best_slot(self.scoring))
        )
