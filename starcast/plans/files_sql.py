"""DuckDB reference queries for the file jobs."""

from starcast.plans.shared_sql import LINE_TEXTS_CTE, PARSED_VECTORS_CTES

READ_REVIEW_LINES = f"""
WITH {LINE_TEXTS_CTE}
SELECT line_id, CASE
           WHEN regexp_full_match(coalesce(line, ''), ' *') THEN 'blank'
           WHEN line_no = 1 AND line = 'stars,text' THEN 'header'
           WHEN NOT contains(line, ',') THEN 'no_comma'
           WHEN stars IS NULL THEN 'bad_rating'
           ELSE 'ok' END AS status,
       stars, text, string_split(text, ',')[1] AS first_field
FROM review_lines LEFT JOIN texts ON doc_id = line_id"""

REVIEW_FILE_AUDIT = f"""
WITH {LINE_TEXTS_CTE}
SELECT file_name, count(*) AS n_lines, count(stars) AS n_valid,
       count(*) FILTER (text = '') AS n_empty, count(*) FILTER (contains(text, ',')) AS n_cut,
       avg(stars) AS mean_stars, coalesce(sum(length(text)), 0)::BIGINT AS text_chars,
       coalesce(sum(length(regexp_extract(text, '(?s),.*'))), 0)::BIGINT AS lost_chars
FROM review_lines LEFT JOIN texts ON doc_id = line_id GROUP BY file_name"""

WRITE_REVIEW_FILES = """
SELECT review_id, category, split,
       concat(stars, ',', translate(text, chr(10) || chr(13), '  ')) AS line
FROM reviews WHERE category IS NOT NULL AND stars BETWEEN 1 AND 5"""

READ_LIBSVM = f"""
WITH {PARSED_VECTORS_CTES},
entries AS (
    SELECT line_id, generate_subscripts(features, 1) AS pos, unnest(features, recursive := true)
    FROM vectors)
SELECT line_id, coalesce(pos, 0)::INT AS entry_no, status, label, feature, weight
FROM vectors LEFT JOIN entries USING (line_id)"""

VECTOR_WIDTH_CHECK = f"""
WITH {PARSED_VECTORS_CTES},
measured AS (
    SELECT category, if(status = 'ok', split, 'invalid') AS part,
           coalesce(features[-1].feature, 0) AS width,
           max(if(part = 'train', width, 0)) OVER (PARTITION BY category) AS train_width
    FROM vectors),
unseen AS (
    SELECT category, feature
    FROM (SELECT category, split, unnest(features, recursive := true) FROM vectors)
    GROUP BY ALL HAVING bool_and(split = 'test'))
SELECT category, count(*) FILTER (part = 'invalid') AS n_invalid,
       count(*) FILTER (part = 'train') AS n_train, count(*) FILTER (part = 'test') AS n_test,
       train_width, max(if(part = 'test', width, 0)) AS test_width,
       count(*) FILTER (part = 'test' AND width > train_width) AS n_test_wider,
       (SELECT count(*) FROM unseen WHERE unseen.category = measured.category) AS n_unseen_features
FROM measured GROUP BY category, train_width"""
