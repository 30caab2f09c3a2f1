"""DuckDB reference queries for the text jobs."""

from starcast.plans.shared_sql import (
    NGRAMS_CTES,
    TOKENS_EXPR,
    REVIEW_TEXTS_CTE,
    WORDS,
    build_stem_ctes,
)

TOKENIZE_CORPUS = f"""
WITH {REVIEW_TEXTS_CTE}, {WORDS}
SELECT review_id, count(word)::INT AS n_tokens,
       coalesce(string_agg(word, ' ' ORDER BY pos), '') AS tokens
FROM texts LEFT JOIN tokens USING (doc_id) GROUP BY review_id"""

REMOVE_STOP_WORDS = f"""
WITH {REVIEW_TEXTS_CTE}, {WORDS}
SELECT review_id, count(words.word)::INT AS n_words,
       (count(tokens.word) - count(words.word))::INT AS n_removed,
       coalesce(string_agg(words.word, ' ' ORDER BY pos), '') AS words
FROM texts LEFT JOIN tokens USING (doc_id) LEFT JOIN words USING (doc_id, pos)
GROUP BY review_id"""

WORD_NGRAMS = f"""
WITH {REVIEW_TEXTS_CTE}, {NGRAMS_CTES}
SELECT doc_id AS review_id, gram_size, start_word::INT AS start_word, term AS ngram FROM grams"""

STEM_VOCABULARY = f"""
WITH matches AS (SELECT unnest({TOKENS_EXPR}) AS word FROM reviews), {build_stem_ctes("matches")}
SELECT word, stem FROM stems"""

STEM_CORPUS = f"""
WITH {REVIEW_TEXTS_CTE}, {WORDS},
strings AS (SELECT word FROM words UNION SELECT lower(text) FROM texts), {build_stem_ctes("strings")},
by_word AS (
    SELECT doc_id, count(*) AS n, string_agg(stem, ' ' ORDER BY pos) AS joined
    FROM words JOIN stems USING (word) WHERE stem <> '' GROUP BY doc_id)
SELECT review_id, coalesce(n, 0)::INT AS n_stems, coalesce(joined, '') AS stems, stem AS whole_stem
FROM texts LEFT JOIN by_word USING (doc_id) LEFT JOIN stems ON word = lower(text)"""
