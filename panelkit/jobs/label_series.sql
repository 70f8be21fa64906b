-- Panel rows of each comparison's codes with their display names.
WITH {panel},
m AS (SELECT DISTINCT ON (comparison_id, position) * FROM comparison_members)
SELECT m.comparison_id, m.position,
       CASE WHEN regexp_replace(m.label, '^\s+|\s+$', '', 'g') IS NULL
                 OR regexp_replace(m.label, '^\s+|\s+$', '', 'g') = '' THEN m.code
            ELSE regexp_replace(m.label, '^\s+|\s+$', '', 'g') END AS series,
       m.code, p.ts, p.value
FROM m JOIN panel p ON p.code = m.code
