"""DuckDB reference queries for the dictionary and vector jobs."""

from starcast.plans.shared_sql import (
    NGRAM_LLR_CTES,
    NGRAMS_CTES,
    REVIEW_TEXTS_CTE,
    STORED_VOCABULARY_CTE,
    build_subset_cte,
    vocabulary,
    weights,
)

_ALL_REVIEWS_CTES = (
    f"{REVIEW_TEXTS_CTE}, {NGRAMS_CTES}, {build_subset_cte('training', 'true')}"
)
_TRAINING_REVIEWS_CTES = f"""{REVIEW_TEXTS_CTE}, {NGRAMS_CTES}, {build_subset_cte("training", "split = 'train'")}"""

COLLOCATIONS = f"""
WITH {_ALL_REVIEWS_CTES}, {NGRAM_LLR_CTES}
SELECT term AS ngram, gram_size, k11, k12, k21, k22, llr
FROM associations WHERE gram_size > 1 AND k11 >= 2 AND llr >= 1"""

BUILD_DICTIONARY = f"""
WITH {_TRAINING_REVIEWS_CTES}, {vocabulary()}
SELECT term, term_id, occurrences FROM dictionary"""

TERM_FREQUENCIES = f"""
WITH {_TRAINING_REVIEWS_CTES}, {vocabulary()}
SELECT doc_id AS review_id, term, count(*) AS tf FROM held GROUP BY ALL"""

DOCUMENT_FREQUENCIES = f"""
WITH {_TRAINING_REVIEWS_CTES}, {vocabulary()}
SELECT term, df, n_docs FROM dictionary"""

PRUNE_BY_DF = f"""
WITH {REVIEW_TEXTS_CTE}, {NGRAMS_CTES},
{build_subset_cte("training", "split = 'train'", corpus="dense_rank() OVER (ORDER BY category)")},
{vocabulary()}
SELECT category, term, df, n_docs, kept
FROM dictionary JOIN (SELECT DISTINCT corpus, category FROM training) USING (corpus)"""

TFIDF_WEIGHTS = f"""
WITH {_TRAINING_REVIEWS_CTES}, {vocabulary(min_llr=1)}, {weights("weighted", "training")}
SELECT doc_id AS review_id, term, tf, df, weight FROM weighted"""

NORMALIZE_VECTORS = """
SELECT point_id, feature, weight / sum(abs(weight)) OVER point AS l1,
       weight / sqrt(sum(weight ^ 2) OVER point) AS l2,
       log2(1 + weight) / sqrt(sum(weight ^ 2) OVER point) AS log_l2
FROM (SELECT point_id, unnest(features, recursive := true) FROM labelled_points)
WHERE weight <> 0 WINDOW point AS (PARTITION BY point_id)"""

VECTORIZE_UNSEEN = f"""
WITH {_ALL_REVIEWS_CTES}, {STORED_VOCABULARY_CTE}, {weights("weighted", "training", max_size=2)}
SELECT review_id, term_id, coalesce(tf, 0) AS tf, coalesce(weight, 0) AS weight
FROM texts LEFT JOIN weighted USING (doc_id)"""

DICTIONARY_COVERAGE = f"""
WITH {REVIEW_TEXTS_CTE}, {NGRAMS_CTES}
SELECT category, count(DISTINCT doc_id) AS n_reviews,
       count(*) FILTER (gram_size = 1) AS n_words,
       count(*) FILTER (gram_size = 1 AND term_id IS NULL) AS n_unknown_words,
       count(*) FILTER (gram_size = 2) AS n_pairs,
       count(*) FILTER (gram_size = 2 AND term_id IS NULL) AS n_unknown_pairs,
       count(DISTINCT doc_id) - count(DISTINCT doc_id) FILTER (term_id IS NOT NULL) AS n_blind
FROM texts LEFT JOIN (SELECT * FROM grams WHERE gram_size <= 2) USING (doc_id)
LEFT JOIN saved_dictionary USING (term) GROUP BY category"""

BUSINESS_TOP_TERMS = f"""
WITH {_ALL_REVIEWS_CTES}, {vocabulary()}, {weights("weighted", "training")}
SELECT business_id, row_number() OVER (
           PARTITION BY business_id ORDER BY round(total, 6) DESC, term
       )::INT AS place, term, total, n_reviews
FROM (
    SELECT business_id, term, sum(weight) AS total, count(*) AS n_reviews
    FROM texts JOIN weighted USING (doc_id) WHERE business_id IS NOT NULL GROUP BY ALL)
QUALIFY place <= 5"""
