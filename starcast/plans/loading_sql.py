"""DuckDB reference queries for the loading jobs."""

from starcast.plans.shared_sql import PARSED_VECTORS_CTES, VECTOR_LINE_PATTERN

_REVIEW_STATUS = """CASE
    WHEN regexp_full_match(coalesce(line, ''), ' *') THEN 'blank'
    WHEN line_no = 1 AND line = 'stars,text' THEN 'header'
    WHEN NOT contains(line, ',') THEN 'no_comma'
    WHEN NOT regexp_matches(line, '^[1-5],') THEN 'bad_rating'
    ELSE 'ok' END"""

STRICT_LOAD_FILES = f"""
WITH {PARSED_VECTORS_CTES},
lines(source, file_name, line_id, line_no, status) AS (
    SELECT 'review_lines', file_name, line_id, line_no, {_REVIEW_STATUS} FROM review_lines
    UNION ALL
    SELECT 'new_review_lines', file_name, line_id, line_no, {_REVIEW_STATUS} FROM new_review_lines
    UNION ALL
    SELECT 'vector_lines', file_name, line_id, line_no, status
    FROM vector_lines JOIN vectors USING (line_id)),
judged AS (SELECT *, status NOT IN ('ok', 'header', 'skipped') AS bad FROM lines)
SELECT source, file_name,
       if(bool_or(bad), 'failed', if(bool_or(status = 'ok'), 'loaded', 'empty')) AS outcome,
       count(*) AS n_lines, count(*) FILTER (bad) AS n_bad,
       min(line_no) FILTER (bad) AS first_bad_line,
       first(status ORDER BY line_no, line_id) FILTER (bad) AS reason,
       if(outcome = 'loaded', count(*) FILTER (status = 'ok'), 0) AS n_loaded
FROM judged GROUP BY source, file_name"""

CONVERT_LEGACY_VECTORS = f"""
WITH {PARSED_VECTORS_CTES}
SELECT line_id, CASE
           WHEN coalesce(field[1], '#') LIKE '#%' THEN 'skipped'
           WHEN regexp_full_match(line, '{VECTOR_LINE_PATTERN}') AND isfinite(first_number)
               AND len(indexes) = len(list_distinct(list_filter(indexes, lambda value, i:
                   value < 2147483647 AND isfinite(amounts[i]))))
           THEN 'ok' ELSE 'malformed' END AS status,
       if(status = 'ok', array_to_string(field[:1] || [
           concat(pair[1] + 1, ':', split_part(pair[2], ':', 2))
           FOR pair IN list_sort(list_zip(indexes, field[2:]))], ' '), NULL) AS converted
FROM numbers"""
