-- Long earnings/unemployment panel of every workbook's Sheet2.
WITH {workbook}
SELECT workbook, series, ts, value, row_no FROM wb_panel
