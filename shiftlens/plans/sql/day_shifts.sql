-- Distinct shifts per date of their start or stop.
SELECT DISTINCT run_date, employee_sk, nominal_date, shift_start, shift_stop FROM (
  SELECT CAST(shift_start AS DATE) AS run_date, * FROM segment_summaries WHERE shift_start IS NOT NULL
  UNION ALL
  SELECT CAST(shift_stop AS DATE), * FROM segment_summaries WHERE shift_stop IS NOT NULL
) WHERE employee_sk IS NOT NULL
