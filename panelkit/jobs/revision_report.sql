-- Per code: how the first successful fetch's value of each date compares with the current one.
WITH landed AS (
    SELECT o.code, o.ts, CASE WHEN isnan(o.value) THEN NULL ELSE o.value END AS value,
           o.fetch_id, f.fetched_at, o.loaded_at
    FROM observations o JOIN fetches f ON f.fetch_id = o.fetch_id
    WHERE f.status = 'ok'
),
r AS (
    SELECT *,
        row_number() OVER (PARTITION BY code, ts ORDER BY fetched_at, loaded_at, fetch_id) AS first_rn,
        row_number() OVER (PARTITION BY code, ts ORDER BY fetched_at DESC, loaded_at DESC, fetch_id DESC) AS last_rn
    FROM landed
),
k AS (
    SELECT code, ts, count(DISTINCT fetch_id) AS n_fetches,
           max(value) FILTER (WHERE last_rn = 1) - max(value) FILTER (WHERE first_rn = 1) AS revision
    FROM r GROUP BY code, ts
)
SELECT code, count(*) AS n_dates, count(*) FILTER (WHERE n_fetches > 1) AS n_refetched,
       count(*) FILTER (WHERE revision IS NOT NULL AND revision <> 0) AS n_revised,
       avg(abs(revision)) FILTER (WHERE n_fetches > 1) AS mean_abs_revision, max(abs(revision)) AS max_abs_revision,
       max(ts) FILTER (WHERE revision IS NOT NULL AND revision <> 0) AS last_revised_ts
FROM k GROUP BY code
