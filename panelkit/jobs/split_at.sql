-- Every study unit's rows in the study range, labelled pre or post treatment.
WITH {panel}, {units}
SELECT study_id, code, role, ts, value, period FROM sobs
