"""DuckDB reference queries for the TF-IDF export jobs."""

from starcast.plans.shared_sql import (
    NGRAMS_CTES,
    LINE_TEXTS_CTE,
    STEMMED_NGRAMS_CTES,
    VALID_LINES_SQL,
    build_subset_cte,
    build_stem_ctes,
    vocabulary,
    weights,
)


def _build_export_sql(
    ngram_ctes: str, corpus: str = "split || '/' || category", fitted_on: str = "true"
) -> str:
    return f"""
WITH {ngram_ctes}, {build_subset_cte("training", fitted_on, corpus)}, {build_subset_cte("exported", "true", corpus)},
{vocabulary()}, {weights("weighted", "exported")}
SELECT doc_id AS line_id, category, split, stars, term, term_id + 1 AS feature,
       log2(1 + weight) / sqrt(sum(weight ^ 2) OVER (PARTITION BY doc_id)) AS weight
FROM texts JOIN weighted USING (doc_id)"""


TFIDF_EXPORT = _build_export_sql(f"{LINE_TEXTS_CTE}, {STEMMED_NGRAMS_CTES}")

TFIDF_EXPORT_SHARED_DICTIONARY = _build_export_sql(
    f"{LINE_TEXTS_CTE}, {STEMMED_NGRAMS_CTES}",
    corpus="category",
    fitted_on="split = 'train'",
)

TFIDF_EXPORT_LEGACY = _build_export_sql(f"""
whole AS (SELECT *, lower(stars || ',' || text) AS word FROM ({VALID_LINES_SQL})), {build_stem_ctes("whole")},
texts AS (
    SELECT doc_id, category, split, stars, string_split(stem, ',')[2] AS text
    FROM whole JOIN stems USING (word)),
{NGRAMS_CTES}""")
