-- Every rejected observation row copy with the first reason that applies.
WITH o AS (
    SELECT o.*, f.code AS fcode, f.status,
           row_number() OVER (PARTITION BY o.fetch_id, o.code, o.ts, o.value, o.loaded_at) AS copy
    FROM observations o LEFT JOIN fetches f ON f.fetch_id = o.fetch_id
),
r AS (
    SELECT fetch_id, code, ts, value, loaded_at,
           CASE WHEN status IS NULL THEN 'unknown_fetch'
                WHEN status = 'error' THEN 'failed_fetch'
                WHEN code IS DISTINCT FROM fcode THEN 'code_mismatch'
                WHEN isnan(value) THEN 'nan_value'
                WHEN copy > 1 THEN 'duplicate' END AS reason
    FROM o
)
SELECT * FROM r WHERE reason IS NOT NULL
