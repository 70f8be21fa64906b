-- Observations from 2011-03-01 on.
WITH {panel}
SELECT code, ts, value FROM panel WHERE ts >= DATE '2011-03-01'
