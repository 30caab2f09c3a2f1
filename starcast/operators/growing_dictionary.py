"""An incrementally updated term dictionary with stable term ids."""

from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from starcast.operators.joins import LookupTable
from starcast.operators.ngrams import build_postings
from starcast.operators.rows import create_empty_df
from starcast.operators.vocabulary import (
    TermSettings,
    get_supported_terms,
    with_term_ids,
)
from starcast.staging import stage


@dataclass(frozen=True)
class GrowingDictionary:
    """A ``dictionary``, its ``frequencies`` and the state needed for exact incremental updates.

    ``counted`` has the ids of the documents processed so far, ``pending`` the counts of the terms
    still below minimum support, and ``uncovered`` the documents that contain only such terms.
    """

    dictionary: DataFrame
    frequencies: DataFrame
    counted: DataFrame
    pending: DataFrame
    uncovered: DataFrame

    @classmethod
    def starting_from(
        cls, dictionary: DataFrame, frequencies: DataFrame
    ) -> "GrowingDictionary":
        spark = dictionary.sparkSession
        return cls(
            dictionary,
            frequencies,
            counted=create_empty_df(spark, "doc_id bigint"),
            pending=create_empty_df(
                spark, "term string, occurrences bigint, df bigint"
            ),
            uncovered=create_empty_df(spark, "doc_id bigint, words array<string>"),
        )

    @cached_property
    def next_id(self) -> int:
        return self.dictionary.selectExpr("coalesce(max(term_id) + 1, 0)").first()[0]

    @cached_property
    def n_docs(self) -> int:
        return self.frequencies.selectExpr("coalesce(max(n_docs), 0)").first()[0]

    def terms(self) -> DataFrame:
        """Return every ``term`` with its ``term_id`` and ``df`` (0 if it has no frequency row)."""
        joined = self.dictionary.join(self.frequencies, "term_id", "left")
        return joined.selectExpr("term", "term_id", "coalesce(df, 0) AS df")

    def extended(
        self, documents: DataFrame, settings: TermSettings
    ) -> "GrowingDictionary":
        """Return the dictionary updated with new documents, which must not be in ``counted``."""
        counts = stage(
            get_supported_terms(documents, replace(settings, min_support=1))
            .unionByName(self.pending)
            .unionByName(self.terms(), allowMissingColumns=True)
            .groupBy("term")
            .agg(
                F.max("term_id").alias("term_id"),
                F.sum("occurrences").alias("occurrences"),
                F.sum("df").alias("df"),
            )
        )
        existing_terms = counts.filter("term_id IS NOT NULL")
        new_terms = counts.filter("term_id IS NULL").drop("term_id")
        is_supported = col("occurrences") >= settings.min_support
        terms = existing_terms.unionByName(
            with_term_ids(new_terms.filter(is_supported), first=self.next_id)
        )

        candidate_docs = documents.unionByName(self.uncovered)
        vocabulary = counts.filter(col("term_id").isNotNull() | is_supported)
        matches = LookupTable(vocabulary, ["term"], col("df")).join(
            build_postings(candidate_docs, settings.max_ngram)
        )
        covered_ids = stage(matches.select("doc_id").distinct())
        n_docs = lit(self.n_docs + covered_ids.count()).cast("bigint").alias("n_docs")
        return GrowingDictionary(
            terms.select("term", "term_id"),
            terms.filter("df > 0").select("term_id", "df", n_docs),
            counted=self.counted.union(documents.select("doc_id")),
            pending=new_terms.filter(~is_supported),
            uncovered=candidate_docs.join(covered_ids, "doc_id", "left_anti"),
        )
