-- Latest request status per code, request and error counts, last successful fetch.
WITH r AS (
    SELECT *, row_number() OVER (PARTITION BY code ORDER BY fetched_at DESC, fetch_id DESC) AS rn
    FROM fetches
), agg AS (
    SELECT code, count(*) AS n_requests, count(*) FILTER (WHERE status = 'error') AS n_errors,
           max(fetched_at) FILTER (WHERE status = 'ok') AS last_ok_at
    FROM fetches GROUP BY code
)
SELECT r.code, r.fetch_id, r.fetched_at, r.status, r.http_status, r.message,
       a.n_requests, a.n_errors, a.last_ok_at
FROM r JOIN agg a USING (code) WHERE r.rn = 1
