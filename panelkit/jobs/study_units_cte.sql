su AS (
    SELECT study_id, treated AS code, 'treated' AS role, treatment_date, n_pre, l2, base_date,
           start_date, end_date
    FROM studies
    UNION ALL
    SELECT DISTINCT study_id, d AS code, 'donor' AS role, treatment_date, n_pre, l2, base_date,
           start_date, end_date
    FROM (SELECT *, unnest(donors) AS d FROM studies)
    WHERE d IS DISTINCT FROM treated
),
sobs AS (
    SELECT su.*, p.ts, p.value,
           CASE WHEN p.ts < su.treatment_date THEN 'pre' ELSE 'post' END AS period
    FROM su JOIN panel p ON p.code = su.code
    WHERE (su.start_date IS NULL OR p.ts >= su.start_date) AND (su.end_date IS NULL OR p.ts <= su.end_date)
)
