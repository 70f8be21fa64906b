-- Each loaded member's latest non-null index and its date, ranked within the comparison.
WITH {panel}, {indexed},
last AS (
    SELECT comparison_id, position, series,
           max(ts) FILTER (WHERE "index" IS NOT NULL) AS ts
    FROM indexed GROUP BY comparison_id, position, series
),
v AS (
    SELECT l.comparison_id, l.position, l.series, l.ts, i."index"
    FROM last l LEFT JOIN indexed i
      ON i.comparison_id = l.comparison_id AND i.position = l.position AND i.ts = l.ts
)
SELECT comparison_id, position, series, ts, "index",
       CAST(row_number() OVER (PARTITION BY comparison_id ORDER BY "index" DESC NULLS LAST, position)
            AS INTEGER) AS rank
FROM v
