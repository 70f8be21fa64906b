-- Autocorrelation by lag with Bartlett's band, every quarterly landed series.
WITH {panel},
asrc AS (SELECT code AS k1, '' AS k2, ts, value FROM panel
         WHERE code IN (SELECT code FROM series_meta WHERE frequency = 'Q')),
{acf}
SELECT k1 AS code, CAST(k AS INTEGER) AS lag, r AS acf, r - band AS lower, r + band AS upper
FROM acfb
