-- Employees with a shift touching each date.
SELECT DISTINCT run_date, employee_sk FROM (
  SELECT CAST(shift_start AS DATE) AS run_date, employee_sk FROM segment_summaries WHERE shift_start IS NOT NULL
  UNION ALL
  SELECT CAST(shift_stop AS DATE), employee_sk FROM segment_summaries WHERE shift_stop IS NOT NULL
) WHERE employee_sk IS NOT NULL
