-- Runs of days that a comparison or study needs and no successful fetch covered, day by day.
WITH bounds AS (SELECT min(requested_start) AS first, CAST(max(fetched_at) AS DATE) AS last FROM fetches),
wanted AS (
    SELECT code, start_date, end_date FROM comparison_members
    UNION ALL SELECT treated, start_date, end_date FROM studies
    UNION ALL SELECT unnest(donors), start_date, end_date FROM studies
),
needed AS (
    SELECT DISTINCT code, CAST(unnest(generate_series(coalesce(start_date, first),
                                                      least(coalesce(end_date, last), last), INTERVAL 1 DAY)) AS DATE) AS day
    FROM wanted, bounds WHERE code IS NOT NULL
),
covered AS (
    SELECT code, requested_start AS a, least(requested_end, CAST(fetched_at AS DATE)) AS b FROM fetches WHERE status = 'ok'
),
missing AS (SELECT * FROM needed n WHERE NOT EXISTS (FROM covered c WHERE c.code = n.code AND n.day BETWEEN c.a AND c.b)),
runs AS (SELECT code, day, day - CAST(row_number() OVER (PARTITION BY code ORDER BY day) AS INTEGER) AS run FROM missing),
latest AS (SELECT code, arg_max(status, (fetched_at, fetch_id)) AS last_status FROM fetches GROUP BY code)
SELECT r.code, min(day) AS first_day, max(day) AS last_day, any_value(last_status) AS last_status
FROM runs r LEFT JOIN latest USING (code) GROUP BY r.code, run
