-- Each study's treated series: its latest n_pre rows before treatment, rank 1 the latest.
WITH {panel}, {units},
r AS (
    SELECT study_id, ts, value, n_pre,
           row_number() OVER (PARTITION BY study_id ORDER BY ts DESC) AS rank
    FROM sobs WHERE role = 'treated' AND ts < treatment_date
)
SELECT study_id, ts, value, CAST(rank AS INTEGER) AS rank FROM r WHERE rank <= n_pre
