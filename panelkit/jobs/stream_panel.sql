-- The streamed panel equals the curated panel of the whole input.
WITH {panel}
SELECT code, ts, value, fetch_id, fetched_at, n_fetches FROM curated
