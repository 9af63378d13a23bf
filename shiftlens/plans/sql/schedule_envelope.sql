-- Earliest start, latest stop and employees of the shifts touching each date.
WITH d AS (
  SELECT DISTINCT run_date, employee_sk, nominal_date, shift_start, shift_stop FROM (
    SELECT CAST(shift_start AS DATE) AS run_date, * FROM segment_summaries WHERE shift_start IS NOT NULL
    UNION ALL
    SELECT CAST(shift_stop AS DATE), * FROM segment_summaries WHERE shift_stop IS NOT NULL
  ) WHERE employee_sk IS NOT NULL
)
SELECT run_date, min(shift_start) AS envelope_start, max(shift_stop) AS envelope_stop,
       CAST(count(DISTINCT employee_sk) AS BIGINT) AS employees
FROM d GROUP BY run_date
