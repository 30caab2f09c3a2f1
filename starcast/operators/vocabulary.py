"""Corpus-level term statistics and vocabulary selection.

Documents have a unique ``doc_id``, a ``words`` array and, for training, ``stars``. The ``by``
columns group them into independent corpora, all of which are counted in a single pass.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_zip,
    col,
    count,
    count_if,
    explode,
    greatest,
    inline,
    lit,
    when,
)

from starcast.functions.arrays import typed_array, double_array
from starcast.functions.text import gram_size
from starcast.functions.weighting import (
    inverse_document_frequency,
    log_likelihood_ratio,
)
from starcast.operators.joins import LookupTable, GroupStats
from starcast.operators.ngrams import IS_TERM, build_postings
from starcast.operators.ordering import assign_dense_ids
from starcast.operators.portions import repartition_for_counting
from starcast.operators.rows import with_struct_fields
from starcast.staging import stage


@dataclass(frozen=True)
class TermSettings:
    """Thresholds that determine which terms become features.

    ``min_support`` counts occurrences, not documents. ``min_llr`` applies only to multi-word
    terms. ``min_df`` is a floor on the document frequency used for weighting and drops no terms.
    Terms in more than ``max_df_percent`` of the documents keep their id but get no weight.
    """

    max_ngram: int = 2
    min_support: int = 2
    min_llr: float = 0.0
    min_df: int = 1
    max_df_percent: int = 99

    def __post_init__(self):
        if self.max_ngram < 1 or self.min_support < 1:
            raise ValueError("max_ngram and min_support must be at least 1")

    @property
    def tested_sizes(self) -> range:
        """The n-gram sizes that require a log-likelihood ratio (LLR) test."""
        return range(2, self.max_ngram + 1 if self.min_llr > 0 else 0)


EXPORT_TERMS = TermSettings()
BAYES_TERMS = TermSettings(min_llr=1.0)
SINGLE_WORDS = TermSettings(max_ngram=1)


def get_supported_terms(documents: DataFrame, settings: TermSettings) -> DataFrame:
    """Return the terms that meet ``min_support``, with their ``occurrences`` and ``df``."""
    return (
        build_postings(repartition_for_counting(documents), settings.max_ngram)
        .groupBy("term")
        .agg(F.sum("tf").alias("occurrences"), count("*").alias("df"))
        .filter(col("occurrences") >= settings.min_support)
    )


def with_idf(terms: DataFrame, settings: TermSettings) -> DataFrame:
    """Add ``kept`` (within ``max_df_percent``) and ``idf`` to terms with ``df`` and ``n_docs``."""
    df, n_docs = col("df"), col("n_docs")
    return terms.withColumns(
        {
            "kept": 100 * df <= settings.max_df_percent * n_docs,
            "idf": inverse_document_frequency(
                greatest(df, lit(settings.min_df)), n_docs
            ),
        }
    )


def with_term_ids(
    terms: DataFrame, by: Sequence[str] = (), first: int = 0
) -> DataFrame:
    """Add ``term_id``, which numbers each corpus's terms in code-point order."""
    return assign_dense_ids(terms, by, ["term"], "term_id", first)


def fit_vocabulary(
    documents: DataFrame, settings: TermSettings, by: Sequence[str] = ()
) -> DataFrame:
    """Fit a vocabulary per corpus: ``term``, ``term_id``, ``df``, ``n_docs``, ``kept``, ``idf``."""
    vocabulary = TermCounts.of(documents, settings, by).vocabulary()
    return with_term_ids(
        vocabulary.select(*by, "term", "df", "n_docs", "kept", "idf"), by
    )


@dataclass(frozen=True)
class TermCounts:
    """The term statistics needed for training, computed in one pass and one shuffle.

    ``table`` has one row per corpus for each unigram and each longer n-gram that meets
    ``min_support``, with ``gram_size``, ``occurrences``, ``df`` and, for each of ``classes``, the
    sum of ``sqrt(tf)``. If LLR testing is enabled it also has ``as_head``, how often the term is
    followed by a word, and ``as_tail_<size>``, how often it ends an n-gram of that size. On the
    ``DOCUMENT_SENTINEL`` row, ``occurrences`` counts the non-empty documents and the class sums
    count all documents.
    """

    table: DataFrame
    documents: DataFrame
    settings: TermSettings
    by: tuple[str, ...]
    classes: tuple

    @classmethod
    def of(
        cls,
        documents: DataFrame,
        settings: TermSettings,
        by: Sequence[str] = (),
        classes: Sequence[int] = (),
        pools: Column | None = None,
    ) -> "TermCounts":
        """Count terms per corpus or, if ``pools`` is given, per overlapping union of corpora.

        ``pools`` is an array of the keys of the unions that each corpus belongs to. This combines
        folds into training sets without reading any document twice.
        """
        count_exprs = _term_count_expressions(settings, classes)
        boundary_offsets = range(1, max(settings.tested_sizes, default=0))
        annotated_docs = repartition_for_counting(documents).selectExpr(
            "*",
            "size(words) AS n_words",
            *(
                f"get(words, {position - 1}) AS word_{position}"
                for position in boundary_offsets
            ),
            *(
                f"array_join(slice(words, -{size}, {size}), ' ') AS last_{size}"
                for size in boundary_offsets
            ),
        )
        table = _aggregate_term_counts(
            build_postings(annotated_docs, settings.max_ngram, keep_documents=True),
            by,
            count_exprs,
        )
        is_unigram = col("gram_size") == 1
        if pools is not None:
            (key,) = by
            total_occurrences = F.sum("occurrences").over(Window.partitionBy("term"))
            flagged = table.withColumn(
                "hopeful", is_unigram | (total_occurrences >= settings.min_support)
            )
            pooled = flagged.filter("hopeful").withColumn(key, explode(pools))
            table = _aggregate_term_counts(
                pooled, by, {name: name for name in count_exprs}
            )
            documents = documents.withColumn(key, explode(pools))
        table = stage(
            table.filter(is_unigram | (col("occurrences") >= settings.min_support))
        )
        return cls(table, documents, settings, tuple(by), tuple(classes))

    def by_class(self, column: str) -> Column:
        """Zip a per-class array with the class labels into structs of ``stars`` and the value."""
        return arrays_zip(typed_array("int", self.classes).alias("stars"), column)

    def class_sizes(self) -> DataFrame:
        """Return the document count ``n_train`` per corpus and non-empty class (``stars``)."""
        return (
            self._rows(f"NOT {IS_TERM}")
            .select(*self.by, inline(self.by_class("root_tf")))
            .filter("root_tf > 0")
            .select(*self.by, "stars", col("root_tf").cast("bigint").alias("n_train"))
        )

    def vocabulary(self) -> DataFrame:
        """Return each corpus's vocabulary with term counts, ``n_docs``, ``kept`` and ``idf``.

        ``n_docs`` counts the documents that contain any vocabulary term, and the ``root_tf`` array
        holds the per-class sums.
        """
        terms = self.candidates([self.settings.min_support])
        if self.settings.tested_sizes:
            terms = terms.filter(f"gram_size = 1 OR llr >= {self.settings.min_llr}")
        n_docs = col("n_covered")[0].alias("n_docs")
        columns = ("term", "gram_size", "occurrences", "df", "root_tf", n_docs)
        return with_idf(terms.select(*self.by, *columns), self.settings)

    def candidates(self, support_thresholds: Sequence[int] = ()) -> DataFrame:
        """Return the terms that meet ``min_support``, with the statistics used to prune them.

        For each of ``support_thresholds``, ``n_covered`` counts the documents containing a term
        that meets it. If LLR testing is enabled, ``k11`` to ``k22`` form the contingency table of
        an n-gram's last word against its leading words over all n-grams of that size, and ``llr``
        is that table's log-likelihood ratio.
        """
        supported = self._rows(
            f"{IS_TERM} AND occurrences >= {self.settings.min_support}"
        )
        corpus_stats = GroupStats(self._corpus_figures(support_thresholds), self.by)
        terms = corpus_stats.attach_to(supported)
        if self.settings.tested_sizes:
            return self._with_associations(terms, corpus_stats.total("n_parts"))
        return terms

    def _rows(self, condition: str) -> DataFrame:
        root_tf = double_array(
            f"root_tf_{class_idx}" for class_idx in range(len(self.classes))
        ).alias("root_tf")
        columns = ("term", "gram_size", "occurrences", "df", root_tf)
        return self.table.filter(condition).select(*self.by, *columns)

    @property
    def _is_part(self) -> str:
        """SQL predicate for terms that can be the head or tail of a supported n-gram."""
        settings = self.settings
        return f"gram_size < {settings.max_ngram} AND occurrences >= {settings.min_support}"

    def _with_associations(self, terms: DataFrame, n_parts: int) -> DataFrame:
        """Add the contingency table and ``llr``.

        A unigram is treated as its own head and tail, and its ``llr`` is null.
        """
        as_tail = typed_array(
            "bigint", (f"as_tail_{size}" for size in self.settings.tested_sizes)
        )
        marginals = self.table.filter(self._is_part).select(
            *self.by, col("term").alias("part"), "as_head", as_tail.alias("as_tail")
        )
        lookup = LookupTable(
            marginals, [*self.by, "part"], F.expr("as_head + as_tail[0]"), n_parts
        )
        marginal_specs = (
            (
                "n_head",
                "substring_index(term, ' ', greatest(gram_size - 1, 1))",
                "as_head",
            ),
            ("n_tail", "substring_index(term, ' ', -1)", "get(as_tail, gram_size - 2)"),
        )
        for name, part_expr, marginal_expr in marginal_specs:
            terms = (
                lookup.join(terms.withColumn("part", F.expr(part_expr)))
                .withColumn(name, F.expr(marginal_expr))
                .drop("part", "as_head", "as_tail")
            )
        contingency_expr = """struct(
            occurrences AS k11, n_head - occurrences AS k12, n_tail - occurrences AS k21,
            get(size_totals, gram_size - 2) - n_head - n_tail + occurrences AS k22)"""
        llr = when(
            col("gram_size") > 1, log_likelihood_ratio("k11", "k12", "k21", "k22")
        )
        return with_struct_fields(terms, F.expr(contingency_expr)).withColumn(
            "llr", llr
        )

    def _corpus_figures(self, support_thresholds: Sequence[int]) -> DataFrame:
        """Compute ``n_covered``, ``n_parts`` and ``size_totals`` per corpus.

        ``size_totals`` holds the total occurrences of each tested n-gram size. An n-gram is never
        more frequent than its words, so coverage depends only on unigrams.
        """
        is_unigram = f"gram_size = 1 AND {IS_TERM}"
        rare_docs = self._rare_documents(
            self.table.filter(is_unigram), max(support_thresholds, default=0)
        )
        n_nonempty_docs = f"sum(occurrences) FILTER (WHERE NOT {IS_TERM})"
        n_covered = (
            f"{n_nonempty_docs} - count_if(commonest < {support})"
            for support in support_thresholds
        )
        size_totals = (
            f"sum(as_tail_{size}) FILTER (WHERE {is_unigram})"
            for size in self.settings.tested_sizes
        )
        return (
            self.table.unionByName(rare_docs, allowMissingColumns=True)
            .groupBy(*self.by)
            .agg(
                typed_array("bigint", n_covered).alias("n_covered"),
                count_if(F.expr(self._is_part)).alias("n_parts"),
                typed_array("bigint", size_totals).alias("size_totals"),
            )
        )

    def _rare_documents(self, words: DataFrame, min_support: int) -> DataFrame:
        """Return the documents whose highest word count (``commonest``) is below ``min_support``.

        Counts are corpus-wide. For thresholds up to 2 the aggregated table is sufficient, because
        the row of a word that occurs once records its document's id and length. Higher thresholds
        require rescanning the documents.
        """
        if min_support <= 2:
            return (
                words.filter(f"occurrences < {min_support}")
                .groupBy(*self.by, "doc_id", "n_words")
                .count()
                .filter("count = n_words")
                .select(*self.by, lit(1).alias("commonest"))
            )
        join_keys = [*self.by, "term"]
        lookup = LookupTable(
            words.select(*join_keys, "occurrences", "df"), join_keys, col("df")
        )
        doc_words = self.documents.withColumn("term", explode(array_distinct("words")))
        return (
            lookup.join(doc_words.select(*join_keys, "doc_id"))
            .groupBy(*self.by, "doc_id")
            .agg(F.max("occurrences").alias("commonest"))
            .filter(f"commonest < {min_support}")
        )


def _term_count_expressions(
    settings: TermSettings, classes: Sequence[int]
) -> dict[str, str]:
    """Map each summed column of ``TermCounts.table`` to the SQL for one posting's contribution."""
    count_exprs = {"occurrences": "least(tf, n_words)", "df": "1"}
    for class_idx, stars in enumerate(classes):
        count_exprs[f"root_tf_{class_idx}"] = f"if(stars = {stars}, sqrt(tf), 0)"
    end_corrections, start_corrections = [], []
    for size in settings.tested_sizes:
        end_corrections.append(f"int(term <=> last_{size - 1})")
        start_corrections.append(f"int(term <=> word_{size - 1})")
        count_exprs["as_head"] = " - ".join(["tf", *end_corrections])
        count_exprs[f"as_tail_{size}"] = " - ".join(["tf", *start_corrections])
    return count_exprs


def _aggregate_term_counts(
    rows: DataFrame, by: Sequence[str], count_exprs: dict[str, str]
) -> DataFrame:
    sums = (F.expr(f"sum({expr}) AS {name}") for name, expr in count_exprs.items())
    return (
        rows.groupBy(*by, "term")
        .agg(*sums, F.max("doc_id").alias("doc_id"), F.max("n_words").alias("n_words"))
        .withColumn("gram_size", gram_size(col("term")))
    )
