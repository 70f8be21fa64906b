-- Trailing 12-row mean and sample deviation of every quarterly series.
WITH {panel},
q AS (SELECT p.* FROM panel p WHERE p.code IN (SELECT code FROM series_meta WHERE frequency = 'Q'))
SELECT code, ts, value,
       CASE WHEN count(value) OVER w = 12 THEN avg(value) OVER w END AS mean,
       CASE WHEN count(value) OVER w = 12 THEN stddev_samp(value) OVER w END AS std
FROM q
WINDOW w AS (PARTITION BY code ORDER BY ts ROWS BETWEEN 11 PRECEDING AND CURRENT ROW)
