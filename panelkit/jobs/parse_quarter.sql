-- First day of the quarter named by each workbook row's label.
SELECT workbook, sheet, row_no, year_quarter,
       CASE WHEN regexp_matches(replace(year_quarter, ' ', ''), '^[0-9]{4}Q[1-4]$')
            THEN make_date(CAST(substr(replace(year_quarter, ' ', ''), 1, 4) AS INTEGER),
                           CAST(substr(replace(year_quarter, ' ', ''), 6, 1) AS INTEGER) * 3 - 2, 1)
       END AS ts
FROM sheet_rows
