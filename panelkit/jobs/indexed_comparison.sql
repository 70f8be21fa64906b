-- Index series (100 at the comparison date nearest the base date) of every loaded member.
WITH {panel}, {indexed}
SELECT comparison_id, position, series, code, ts, value, "index" FROM indexed
