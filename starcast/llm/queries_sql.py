"""DuckDB reference queries for the corpus jobs that can be expressed in SQL."""

ARCHIVE_ROUND_TRIP = """
WITH payloads AS (
    SELECT page_id, strlen(payload) AS payload_bytes, unhex(sha1(payload))::BIT::VARCHAR AS bits,
           max(page_id) OVER (PARTITION BY payload) AS last_id
    FROM (SELECT page_id, coalesce(html, '') AS payload FROM pages))
SELECT page_id, payload_bytes,
       array_to_string([
           'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[('0b' || five)::INT + 1]
           FOR five IN regexp_extract_all(bits, '.{5}')], '') AS payload_digest,
       if(page_id = last_id, 'response', 'revisit') AS record_type,
       nullif(last_id, page_id) AS refers_to, 'ok' AS status
FROM payloads"""

NEAREST_EMBEDDINGS = """
WITH signs AS (
    SELECT vec_id, [i FOR i IN generate_series(1, len(embedding))
                    IF embedding[i] > 0 AND NOT isnan(embedding[i])] AS positive
    FROM embeddings WHERE embedding IS NOT NULL),
distances AS (
    SELECT q.vec_id AS query_id, r.vec_id AS neighbor_id,
           (len(q.positive) + len(r.positive)
            - 2 * len(list_intersect(q.positive, r.positive)))::INT AS distance
    FROM signs AS q, signs AS r WHERE q.vec_id % 20 = 0)
SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY distance, neighbor_id)::INT AS place
FROM distances QUALIFY place <= 10"""
