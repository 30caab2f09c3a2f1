"""TF-IDF weights and sparse document vectors for a given vocabulary."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_zip, col, expr, first, sort_array

from starcast.functions.weighting import (
    VectorNormalization,
    inverse_document_frequency,
    tfidf,
)
from starcast.operators.joins import LookupTable, null_safe_join
from starcast.operators.ngrams import IS_TERM, build_postings
from starcast.operators.portions import Portions


def build_stored_vocabulary(
    dictionary: DataFrame, frequencies: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Inner-join the stored dictionary terms to their document frequencies and add ``idf``."""
    terms = null_safe_join(dictionary, frequencies, [*by, "term_id"]).filter(IS_TERM)
    return terms.withColumn("idf", inverse_document_frequency(col("df"), col("n_docs")))


class Vectorizer:
    """Computes TF-IDF weights for documents, skipping out-of-vocabulary terms."""

    def __init__(self, vocabulary: DataFrame, max_ngram: int, by: Sequence[str] = ()):
        """``vocabulary`` must have ``term``, ``df`` and ``idf`` for each corpus keyed by ``by``.

        Terms with ``kept`` set to false are the hottest join keys. They stay in the lookup table
        with a null ``idf``, so that their rows are matched by broadcast join and never shuffled.
        """
        if "kept" in vocabulary.columns:
            vocabulary = vocabulary.withColumn("idf", expr("if(kept, idf, NULL)"))
        self._lookup = LookupTable(vocabulary, [*by, "term"], col("df"))
        self._max_ngram = max_ngram

    def weights(
        self, documents: DataFrame, portions: Portions | None = None
    ) -> DataFrame:
        """Return ``tf``, ``weight`` and the vocabulary columns per document and known term.

        If ``portions`` is given, the result is partitioned by it, ready to be grouped by its keys.
        """
        shared_docs = self._lookup.shared(documents)
        partitioned_docs = (
            portions.deal_documents(shared_docs) if portions else shared_docs
        )
        matches = self._lookup.join(
            build_postings(partitioned_docs, self._max_ngram), portions=portions
        )
        return _with_tfidf_weights(matches.filter("idf IS NOT NULL"))

    def vectors(self, documents: DataFrame, *fields: str) -> DataFrame:
        """Return one row per ``doc_id``, with ``words`` replaced by ``features``.

        ``features`` is a sorted array of structs, empty for a document with no known terms. Each
        of ``fields`` is either a column returned by ``weights`` or ``feature``, the 1-based term id.
        """
        shared_docs = self._lookup.shared(documents)
        portions = Portions.of(shared_docs, "doc_id")
        postings = build_postings(
            portions.deal_documents(shared_docs), self._max_ngram, keep_documents=True
        )
        # Give each document's sentinel row a join key that no term or other document shares.
        join_key = expr(f"if({IS_TERM}, term, concat(' ', doc_id))")
        matches = _with_tfidf_weights(
            self._lookup.join(postings.withColumn("term", join_key), "left", portions)
        )
        # Grouping by one numeric key and collecting primitives is much faster than using structs.
        passthrough_cols = (
            first(name).alias(name)
            for name in documents.drop("doc_id", "words").columns
        )
        field_lists = (
            expr(f"collect_list(if(idf IS NULL, NULL, {name})) {name}")
            for name in fields
        )
        return (
            matches.filter("idf IS NOT NULL OR startswith(term, ' ')")
            .withColumn("feature", col("term_id") + 1)
            .groupBy("doc_id")
            .agg(
                *passthrough_cols,
                sort_array(arrays_zip(*field_lists)).alias("features"),
            )
        )

    def scaled(
        self, documents: DataFrame, normalization: VectorNormalization
    ) -> DataFrame:
        """Return vectors of ``feature`` and normalized ``weight``, as trees and LIBSVM expect."""
        vectors = self.vectors(documents, "feature", "weight")
        return vectors.withColumn("features", normalization.vector(col("features")))


def _with_tfidf_weights(matches: DataFrame) -> DataFrame:
    tf = col("tf")
    return matches.withColumns(
        {"tf": tf.cast("bigint"), "weight": tfidf(tf, col("idf"))}
    )
