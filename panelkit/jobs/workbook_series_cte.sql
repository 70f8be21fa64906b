wb_dated AS (
    SELECT workbook, row_no, earn, unemp,
           make_date(CAST(substr(replace(year_quarter, ' ', ''), 1, 4) AS INTEGER),
                     CAST(substr(replace(year_quarter, ' ', ''), 6, 1) AS INTEGER) * 3 - 2, 1) AS ts
    FROM sheet_rows
    WHERE sheet = 'Sheet2' AND regexp_matches(replace(year_quarter, ' ', ''), '^[0-9]{4}Q[1-4]$')
),
wb_latest AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY workbook, ts ORDER BY row_no DESC) AS rn
                   FROM wb_dated) WHERE rn = 1
),
wb_panel AS (
    SELECT workbook, 'earn' AS series, ts, earn AS value, row_no FROM wb_latest
    UNION ALL
    SELECT workbook, 'unemp' AS series, ts, unemp AS value, row_no FROM wb_latest
)
