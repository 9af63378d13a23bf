-- Shift bounds and worked minutes from working schedule spans against summaries.
WITH w AS (
  SELECT employee_sk, nominal_date, min(start) AS first_start, max(stop) AS last_stop,
         CAST(floor(sum(trunc((epoch_us(stop) - epoch_us(start)) / 1000000.0)) / 60) AS BIGINT) AS scheduled_minutes
  FROM schedule_spans
  WHERE perspective_sk = '5001' AND (state_sk IS NULL OR state_sk <> '7000') AND employee_sk IS NOT NULL
    AND nominal_date IS NOT NULL AND start IS NOT NULL AND stop IS NOT NULL
  GROUP BY ALL
),
s AS (
  SELECT * FROM (SELECT employee_sk, nominal_date, shift_start, shift_stop,
    row_number() OVER (PARTITION BY employee_sk, nominal_date ORDER BY shift_start NULLS FIRST, shift_stop NULLS FIRST) AS rn
    FROM segment_summaries WHERE employee_sk IS NOT NULL) WHERE rn = 1
)
SELECT w.*, s.shift_start AS summary_start, s.shift_stop AS summary_stop,
       coalesce(s.shift_start = w.first_start AND s.shift_stop = w.last_stop, FALSE) AS matches
FROM w LEFT JOIN s USING (employee_sk, nominal_date)
