-- Current panel with provenance: latest successful landed row per (code, ts).
WITH {panel}
SELECT code, ts, value, fetch_id, fetched_at, n_fetches FROM curated
