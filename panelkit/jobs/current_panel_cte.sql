landed AS (
    SELECT o.code, o.ts,
           CASE WHEN isnan(o.value) THEN NULL ELSE o.value END AS value,
           o.fetch_id, f.fetched_at, o.loaded_at
    FROM observations o JOIN fetches f ON f.fetch_id = o.fetch_id
    WHERE f.status = 'ok'
),
landed_ranked AS (
    SELECT *, row_number() OVER (PARTITION BY code, ts
                                 ORDER BY fetched_at DESC, loaded_at DESC, fetch_id DESC) AS rn
    FROM landed
),
landed_fetch_counts AS (
    SELECT code, ts, count(DISTINCT fetch_id) AS n_fetches FROM landed GROUP BY code, ts
),
curated AS (
    SELECT r.code, r.ts, r.value, r.fetch_id, r.fetched_at, CAST(c.n_fetches AS INTEGER) AS n_fetches
    FROM landed_ranked r JOIN landed_fetch_counts c ON c.code = r.code AND c.ts = r.ts
    WHERE r.rn = 1
),
panel AS (SELECT code, ts, value FROM curated)
