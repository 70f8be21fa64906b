-- First/last date, row and null counts and first/last dated value per series.
WITH {panel}
SELECT code, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS n_obs,
       count(*) FILTER (WHERE value IS NULL) AS n_null,
       min(ts) FILTER (WHERE value IS NOT NULL) AS first_value_ts,
       max(ts) FILTER (WHERE value IS NOT NULL) AS last_value_ts
FROM panel GROUP BY code
