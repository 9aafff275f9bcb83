SELECT date_key, date_id,
       CASE WHEN ytd_flag = 1 THEN 'CY' ELSE 'PY' END AS fy,
       CASE WHEN mtd_flag = 1 THEN 'CYFM' WHEN mtd_flag = -1 THEN 'PYFM' END AS fm,
       date_fiscal_yyyy AS yyyy,
       date_fiscal_yyyymm[-2:] AS mm
FROM dim_fiscaldates AS days
WHERE abs(ytd_flag) = 1
  AND date_id <= (SELECT ends.date_id FROM dim_fiscaldates AS ends WHERE ends.daily_flag = days.ytd_flag)
