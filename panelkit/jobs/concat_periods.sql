-- The pre and post slices of every study unit stacked back together.
WITH {panel}, {units}
SELECT study_id, code, ts, value, period FROM sobs WHERE ts < treatment_date
UNION ALL
SELECT study_id, code, ts, value, period FROM sobs WHERE ts >= treatment_date
