"""Expand the ``words`` of documents into rows of terms (space-joined n-grams).

Both operators work row by row, so they need no shuffle. They also avoid lambdas, so they stay in
the same whole-stage codegen loop as the downstream joins and aggregations.
"""

from pyspark.sql import DataFrame

# No real term is empty. Adding this sentinel to each document carries per-document statistics
# through the same aggregations and joins as the terms, and keeps documents that have no terms.
DOCUMENT_SENTINEL = ""
IS_TERM = f"term != '{DOCUMENT_SENTINEL}'"


def explode_ngrams(
    documents: DataFrame, max_ngram: int, keep_documents: bool = False
) -> DataFrame:
    """Explode ``words`` into one row per n-gram occurrence: ``gram_size``, ``start_word``, ``term``.

    With ``keep_documents``, a document without words gets one row in which these are null.
    """
    passthrough_cols = documents.drop("words").columns
    sizes = range(1, max_ngram + 1)
    outer_suffix = "_outer" if keep_documents else ""
    shifted_words = ", ".join(f"slice(words, {size}, size(words))" for size in sizes)
    ngram_structs = ", ".join(
        f"struct({size}, {_ngram_term_sql(size)})" for size in sizes
    )
    return (
        documents.selectExpr("*", "size(words) AS n_words")
        .selectExpr(
            "*", f"posexplode{outer_suffix}(arrays_zip({shifted_words})) AS (at, run)"
        )
        .selectExpr(
            "*",
            "at + 1 AS start_word",
            f"inline{outer_suffix}(slice(array({ngram_structs}), 1, n_words - at)) AS (gram_size, term)",
        )
        .select(*passthrough_cols, "gram_size", "start_word", "term")
    )


def build_postings(
    documents: DataFrame, max_ngram: int, keep_documents: bool = False
) -> DataFrame:
    """Explode ``words`` into one row per document and distinct ``term``, with its count ``tf``.

    With ``keep_documents``, each document also gets a ``DOCUMENT_SENTINEL`` row.

    Each document's n-grams are sorted and run-length encoded. The lookahead used to measure a run
    is at most eight times the run's length, so counting stays linear for long documents.
    """
    passthrough_cols = documents.drop("words").columns
    lookahead_cases = " ".join(
        f"WHEN {_differs_at_offset_sql(8**power)} THEN {8**power}"
        for power in range(1, 6)
    )
    lookahead = f"slice(runs, at + 1, CASE {lookahead_cases} ELSE size(runs) END)"
    tf = f"if({_differs_at_offset_sql(1)}, 1, size({lookahead}) - size(array_remove({lookahead}, run)))"
    posting = f"CASE WHEN {_differs_at_offset_sql(-1)} THEN array(struct({_ngram_term_sql(max_ngram)}, {tf})) END"
    # With a non-outer explode, the optimizer would add a filter that recomputes the n-grams.
    return (
        documents.selectExpr(
            "*", f"sort_array({_ngram_structs_sql(max_ngram, keep_documents)}) AS runs"
        )
        .selectExpr("*", "posexplode_outer(runs) AS (at, run)")
        .selectExpr("*", f"inline({posting}) AS (term, tf)")
        .select(*passthrough_cols, "term", "tf")
    )


def _ngram_structs_sql(max_ngram: int, include_sentinel: bool) -> str:
    """Build SQL for an array of all n-grams as null-padded structs, longest first.

    For the words a b c and ``max_ngram=2``, this zips [a, b, a, b, c] with [b, c].
    """
    fields = [
        [
            f"slice(words, {position}, greatest(size(words) - {size - 1}, 0))"
            for size in reversed(range(position, max_ngram + 1))
        ]
        for position in range(1, max_ngram + 1)
    ]
    if include_sentinel:
        fields[0].append(f"array('{DOCUMENT_SENTINEL}')")
    columns = ", ".join(f"concat({', '.join(slices)})" for slices in fields)
    return f"arrays_zip({columns})"


def _ngram_term_sql(size: int) -> str:
    """Build SQL that joins the first ``size`` words of the ``run`` struct into a term."""
    fields = ", ".join(f"run.`{position}`" for position in range(size))
    return f"concat_ws(' ', {fields})"


def _differs_at_offset_sql(offset: int) -> str:
    return f"run IS DISTINCT FROM get(runs, at + {offset})"
