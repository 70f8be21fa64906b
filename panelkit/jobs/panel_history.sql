-- The value each code and date had after every landing, merged into periods of one value.
WITH {panel},
moments AS (SELECT DISTINCT code, ts, loaded_at AS moment FROM landed),
known AS (
    SELECT m.code, m.ts, m.moment,
           arg_max(struct_pack(v := l.value), (l.fetched_at, l.loaded_at, l.fetch_id)).v AS value
    FROM moments m JOIN landed l ON l.code = m.code AND l.ts = m.ts AND l.loaded_at <= m.moment
    GROUP BY ALL
),
changes AS (
    SELECT * FROM known
    WINDOW k AS (PARTITION BY code, ts ORDER BY moment)
    QUALIFY row_number() OVER k = 1 OR value IS DISTINCT FROM lag(value) OVER k
)
SELECT code, ts, CAST(row_number() OVER k AS INTEGER) AS version, value, moment AS valid_from, lead(moment) OVER k AS valid_to
FROM changes WINDOW k AS (PARTITION BY code, ts ORDER BY moment)
