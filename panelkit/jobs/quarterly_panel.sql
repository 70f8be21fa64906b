-- Every landed series by calendar quarter: mean and count of its non-null values.
WITH {panel}
SELECT code, CAST(date_trunc('quarter', ts) AS DATE) AS ts, avg(value) AS value,
       CAST(count(value) AS INTEGER) AS n_values
FROM panel GROUP BY ALL
